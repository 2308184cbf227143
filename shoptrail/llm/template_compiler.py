"""Chat template compiler: applies constant folding, then compiles the AST to Python closures.

Templates are sandboxed by construction. They only see strings, numbers, lists and dictionaries,
access them by key and never by attribute, and can only call the filters registered here.
Loops only iterate over the supplied lists, so rendering always terminates.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import NamedTuple

from shoptrail.llm.template_syntax import (
    Constant,
    For,
    Generation,
    If,
    Name,
    Operation,
    Set,
    TemplateError,
    Write,
    parse,
)


class RenderResult(NamedTuple):
    """Rendered text and the ``(start, stop)`` code point offsets of each ``generation`` block."""

    text: str
    generated: list[tuple[int, int]]


def as_text(value: object) -> str:
    return "" if value is None else str(value)


def _get_field(container: object, key: object) -> object:
    if isinstance(container, dict):
        return container.get(key)
    is_index = isinstance(container, list | str) and isinstance(key, int)
    return (
        container[key] if is_index and -len(container) <= key < len(container) else None
    )


FILTERS = {
    "trim": lambda value: as_text(value).strip(),
    "lower": lambda value: as_text(value).lower(),
    "upper": lambda value: as_text(value).upper(),
    "capitalize": lambda value: as_text(value).capitalize(),
    "length": len,
}

_OPERATORS = {
    "not": operator.not_,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not in": lambda item, container: item not in container,
    "+": operator.add,
    "-": operator.sub,
    "~": lambda left, right: as_text(left) + as_text(right),
    "%": lambda left, right: operator.index(left) % right,
    "field": _get_field,
    "list": lambda *items: list(items),
}


def compile_template(
    source: str,
    variables: Iterable[str],
    constants: Mapping[str, object] | None = None,
    filters: Mapping[str, Callable] | None = None,
) -> Callable[..., RenderResult]:
    """Compile ``source`` into a render function that takes ``variables`` as keyword arguments.

    Unknown names and filters are rejected at compile time. A missing field evaluates to ``none``,
    which renders as an empty string.
    """
    functions = _build_function_table(filters)
    render_body = _compile_block(
        fold(parse(source), constants, filters), set(variables), functions
    )

    def render(**values: object) -> RenderResult:
        page = _OutputBuffer()
        try:
            render_body(values, page)
        except (TypeError, ArithmeticError) as error:
            raise TemplateError(f"the template cannot be rendered: {error}") from error
        return RenderResult("".join(page.parts), page.generated)

    return render


def fold(
    statements: tuple,
    constants: Mapping[str, object] | None = None,
    filters: Mapping[str, Callable] | None = None,
) -> tuple:
    """Fold constant expressions, eliminate dead branches and merge adjacent literal text."""
    return _fold_block(
        statements, dict(constants or {}), _build_function_table(filters)
    )


class _OutputBuffer:
    def __init__(self):
        self.parts = []
        self.length = 0
        self.generated = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _build_function_table(
    filters: Mapping[str, Callable] | None,
) -> dict[str, Callable]:
    filters = {**FILTERS, **(filters or {})}
    return _OPERATORS | {f"|{name}": func for name, func in filters.items()}


def _fold_block(statements: tuple, constants: dict, functions: dict) -> tuple:
    """Fold a block, updating ``constants`` (the values known at compile time) in place."""
    folded = []
    for statement in statements:
        for node in _fold_statement(statement, constants, functions):
            match folded[-1:], node:
                case _, Write(Constant("" | None)):
                    pass
                case [Write(Constant(previous))], Write(Constant(current)):
                    folded[-1] = Write(Constant(as_text(previous) + as_text(current)))
                case _:
                    folded.append(node)
    return tuple(folded)


def _fold_statement(statement: tuple, constants: dict, functions: dict) -> tuple:
    match statement:
        case Write(value):
            return (Write(_fold_expression(value, constants, functions)),)
        case Set(name, value):
            value = _fold_expression(value, constants, functions)
            constants.pop(name, None)
            if isinstance(value, Constant):
                constants[name] = value.value
            return (Set(name, value),)
        case Generation(body):
            return (Generation(_fold_block(body, constants, functions)),)
        case For(name, values, body):
            body_constants = {
                key: value
                for key, value in constants.items()
                if key not in (name, "loop")
            }
            body = _fold_block(body, body_constants, functions)
            return (For(name, _fold_expression(values, constants, functions), body),)
        case If(test, then, otherwise):
            test = _fold_expression(test, constants, functions)
            if isinstance(test, Constant):
                return _fold_block(
                    then if test.value else otherwise, constants, functions
                )
            branches = [
                _fold_block(branch, dict(constants), functions)
                for branch in (then, otherwise)
            ]
            # A constant that either branch may reassign becomes a runtime variable from here on.
            reassigned = sorted(
                _collect_assigned_names((statement,)) & constants.keys()
            )
            return (
                *(Set(name, Constant(constants.pop(name))) for name in reassigned),
                If(test, *branches),
            )


def _collect_assigned_names(statements: tuple) -> set[str]:
    names = set()
    for statement in statements:
        match statement:
            case Set(name, _):
                names.add(name)
            case If(_, then, otherwise):
                names |= _collect_assigned_names(then + otherwise)
            case Generation(body):
                names |= _collect_assigned_names(body)
    return names


def _fold_expression(expr: tuple, constants: dict, functions: dict) -> tuple:
    if isinstance(expr, Name) and expr.name in constants:
        return Constant(constants[expr.name])
    if not isinstance(expr, Operation):
        return expr
    operands = tuple(
        _fold_expression(operand, constants, functions) for operand in expr.operands
    )
    match expr.operator, operands:
        case "choice", (Constant(test), then, otherwise):
            return then if test else otherwise
        case "and", (Constant(test), right):
            return right if test else operands[0]
        case "or", (Constant(test), right):
            return operands[0] if test else right
        case name, _ if name.startswith("|") and name not in functions:
            raise TemplateError(f"there is no filter {name[1:]!r}")
        case name, _ if all(isinstance(operand, Constant) for operand in operands):
            try:
                return Constant(
                    functions[name](*(operand.value for operand in operands))
                )
            except (TypeError, ArithmeticError) as error:
                raise TemplateError(f"cannot work out {name!r}: {error}") from error
    return Operation(expr.operator, operands)


def _compile_block(statements: tuple, names: set[str], functions: dict) -> Callable:
    steps = [
        _compile_statement(statement, names, functions) for statement in statements
    ]

    def run(scope: dict, page: _OutputBuffer) -> None:
        for step in steps:
            step(scope, page)

    return steps[0] if len(steps) == 1 else run


def _compile_statement(statement: tuple, names: set[str], functions: dict) -> Callable:
    match statement:
        case Write(Constant(value)):
            text = as_text(value)
            return lambda scope, page: page.write(text)
        case Write(value):
            evaluate = _compile_expression(value, names, functions)
            return lambda scope, page: page.write(as_text(evaluate(scope)))
        case Set(name, value):
            evaluate = _compile_expression(value, names, functions)
            names.add(name)
            return lambda scope, page: scope.update({name: evaluate(scope)})
        case If(test, then, otherwise):
            condition = _compile_expression(test, names, functions)
            run_then, run_else = (
                _compile_block(branch, names, functions) for branch in (then, otherwise)
            )
            return lambda scope, page: (run_then if condition(scope) else run_else)(
                scope, page
            )
        case For(name, values, body):
            run_body = _compile_block(body, names | {name, "loop"}, functions)
            return partial(
                _run_loop, name, _compile_expression(values, names, functions), run_body
            )
        case Generation(body):
            return partial(
                _run_generation_block, _compile_block(body, names, functions)
            )


def _run_loop(
    name: str, get: Callable, run: Callable, scope: dict, page: _OutputBuffer
) -> None:
    values = get(scope) or []
    for i, value in enumerate(values):
        loop = {
            "index": i + 1,
            "index0": i,
            "first": i == 0,
            "last": i == len(values) - 1,
        }
        run({**scope, name: value, "loop": loop}, page)


def _run_generation_block(run: Callable, scope: dict, page: _OutputBuffer) -> None:
    start = page.length
    span_index = len(page.generated)
    run(scope, page)
    page.generated[span_index:] = [(start, page.length)]


def _compile_expression(
    expr: tuple, names: set[str], functions: dict
) -> Callable[[dict], object]:
    if isinstance(expr, Constant):
        return lambda scope: expr.value
    if isinstance(expr, Name):
        if expr.name not in names:
            raise TemplateError(f"there is no name {expr.name!r}")
        return operator.methodcaller("get", expr.name)
    func = functions.get(expr.operator)
    match expr.operator, [
        _compile_expression(operand, names, functions) for operand in expr.operands
    ]:
        case "choice", [test, then, otherwise]:
            return lambda scope: then(scope) if test(scope) else otherwise(scope)
        case "and", [left, right]:
            return lambda scope: left(scope) and right(scope)
        case "or", [left, right]:
            return lambda scope: left(scope) or right(scope)
        case _, [left, right]:
            return lambda scope: func(left(scope), right(scope))
        case _, operands:
            return lambda scope: func(*[evaluate(scope) for evaluate in operands])
