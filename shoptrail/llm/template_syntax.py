"""Chat template parser for a small, restricted subset of Jinja.

``{{ value }}`` outputs a value and ``{# ... #}`` is a comment. The statements are ``if``, ``elif``,
``else``, ``for name in values``, ``set name = value`` and ``generation``, which marks the text that
a model is trained to generate. A ``-`` just inside a tag strips the whitespace on that side.

Expressions are strings, integers, ``true``, ``false``, ``none``, lists, names, fields (``a.b``,
``a[b]``), filters (``a | b``), the operators below and ``a if b else c``. Function calls are not
supported.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported operation."""


class Constant(NamedTuple):
    value: object


class Name(NamedTuple):
    name: str


class Operation(NamedTuple):
    """AST node for an operator, ``field``, ``list``, ``choice``, or a filter (``|name``)."""

    operator: str
    operands: tuple


class Write(NamedTuple):
    value: tuple


class If(NamedTuple):
    test: tuple
    then: tuple
    otherwise: tuple


class For(NamedTuple):
    name: str
    values: tuple
    body: tuple


class Set(NamedTuple):
    name: str
    value: tuple


class Generation(NamedTuple):
    body: tuple


# Ordered from lowest to highest precedence.
_PRECEDENCE = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", "<=", ">", ">=", "in", "not in"),
    ("+", "-"),
    ("~",),
    ("%",),
)
_KEYWORDS = {"true": True, "false": False, "none": None}
_STRING_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}

_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_CODE = rf"""(?:{_STRING}|[^'"])*?"""
_TAG = re.compile(r"(\{#.*?#\}|\{\{" + _CODE + r"\}\}|\{%" + _CODE + r"%\})", re.DOTALL)
_TOKEN = re.compile(rf"{_STRING}|not in\b|\w+|[=!<>]=|\S", re.DOTALL)


def parse(source: str) -> tuple:
    """Parse a template into a tuple of statement nodes."""
    return _parse_block(_tokenize_template(source))[0]


class _TagParser:
    """Recursive descent expression parser over the tokens of a single tag."""

    def __init__(self, source: str):
        self.source = source
        self.writes = source.startswith("{{")
        self._tokens = deque(
            _TOKEN.findall(source[2:-2].removeprefix("-").removesuffix("-"))
        )

    def take(self, *options: str) -> str | None:
        return (
            self._tokens.popleft()
            if self._tokens and self._tokens[0] in options
            else None
        )

    def expect(self, *options: str) -> str:
        return self.take(*options) or self._fail(" or ".join(map(repr, options)))

    def name(self) -> str:
        is_name = self._tokens and self._tokens[0].isidentifier()
        return self._tokens.popleft() if is_name else self._fail("a name")

    def end(self) -> None:
        if self._tokens:
            self._fail("the end of the tag")

    def last_value(self) -> tuple:
        expr = self._value()
        self.end()
        return expr

    def _value(self) -> tuple:
        expr = self._operation(0)
        if not self.take("if"):
            return expr
        test = self._operation(0)
        otherwise = self._value() if self.take("else") else Constant(None)
        return Operation("choice", (test, expr, otherwise))

    def _operation(self, level: int) -> tuple:
        if level == len(_PRECEDENCE):
            return self._suffixed(self._atom())
        if _PRECEDENCE[level] == ("not",):
            if self.take("not"):
                return Operation("not", (self._operation(level),))
            return self._operation(level + 1)
        expr = self._operation(level + 1)
        while operator := self.take(*_PRECEDENCE[level]):
            expr = Operation(operator, (expr, self._operation(level + 1)))
        return expr

    def _suffixed(self, expr: tuple) -> tuple:
        while suffix := self.take(".", "[", "|"):
            if suffix == "|":
                expr = Operation(f"|{self.name()}", (expr,))
            elif suffix == ".":
                expr = Operation("field", (expr, Constant(self.name())))
            else:
                expr = Operation("field", (expr, self._value()))
                self.expect("]")
        return expr

    def _atom(self) -> tuple:
        if self.take("("):
            expr = self._value()
            self.expect(")")
            return expr
        if self.take("["):
            items = []
            while not self.take("]"):
                if items:
                    self.expect(",")
                items.append(self._value())
            return Operation("list", tuple(items))
        if self.take("-"):
            return Operation("-", (Constant(0), self._suffixed(self._atom())))
        if self._tokens and self._tokens[0][0] in "'\"":
            text = self._tokens.popleft()[1:-1]
            return Constant(
                re.sub(r"(?s)\\(.)", lambda m: _STRING_ESCAPES.get(m[1], m[1]), text)
            )
        if self._tokens and self._tokens[0].isdecimal():
            return Constant(int(self._tokens.popleft()))
        name = self.name()
        return Constant(_KEYWORDS[name]) if name in _KEYWORDS else Name(name)

    def _fail(self, expected: str) -> None:
        raise TemplateError(f"expected {expected} in {self.source}")


def _tokenize_template(source: str) -> Iterator[str | _TagParser]:
    parts = ["", *_TAG.split(source), ""]
    for prev_tag, text, next_tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if unclosed := re.search(r"\{[{%#].{0,30}", text):
            raise TemplateError(f"this tag is never closed: {unclosed[0]}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield text.rstrip() if next_tag[2:3] == "-" else text
        if next_tag and not next_tag.startswith("{#"):
            yield _TagParser(next_tag)


def _parse_block(
    tokens: Iterator[str | _TagParser], *end_keywords: str
) -> tuple[tuple, str | None, _TagParser | None]:
    """Parse up to one of ``end_keywords``; return the statements, that keyword and its tag parser."""
    statements = []
    for token in tokens:
        if isinstance(token, str):
            statements.append(Write(Constant(token)))
        elif token.writes:
            statements.append(Write(token.last_value()))
        elif end_keyword := token.take(*end_keywords):
            if end_keyword != "elif":
                token.end()
            return tuple(statements), end_keyword, token
        else:
            statements.append(_parse_statement(token, tokens))
    if end_keywords:
        raise TemplateError(f"the template ends without {end_keywords[-1]}")
    return tuple(statements), None, None


def _parse_statement(tag: _TagParser, tokens: Iterator[str | _TagParser]) -> tuple:
    keyword = tag.expect("if", "for", "set", "generation")
    if keyword == "if":
        return _parse_conditional(tag, tokens)
    if keyword == "generation":
        tag.end()
        return Generation(_parse_block(tokens, "endgeneration")[0])
    name = tag.name()
    tag.expect("in" if keyword == "for" else "=")
    expr = tag.last_value()
    return (
        For(name, expr, _parse_block(tokens, "endfor")[0])
        if keyword == "for"
        else Set(name, expr)
    )


def _parse_conditional(tag: _TagParser, tokens: Iterator[str | _TagParser]) -> If:
    test = tag.last_value()
    then, end_keyword, end_tag = _parse_block(tokens, "elif", "else", "endif")
    if end_keyword == "elif":
        return If(test, then, (_parse_conditional(end_tag, tokens),))
    return If(
        test, then, _parse_block(tokens, "endif")[0] if end_keyword == "else" else ()
    )
