"""Regex matching and text normalization.

Patterns are Java regular expressions with two fixed conventions, so that stray line breaks in
tracking data cannot change a match: ``.`` matches anything but a line feed, and ``$`` matches only
at the end of the input.
"""

from __future__ import annotations

import re

from shoptrail.functions.sql import quote

# Matches a $ anchor, or a construct in which $ is literal: a quoted span, escape or character class.
_DOLLAR_OR_LITERAL = re.compile(
    r"\\Q.*?(?:\\E|\Z)|\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|\$", re.DOTALL
)


def regex_literal(pattern: str) -> str:
    """Convert ``pattern`` to a SQL literal that follows this module's regex conventions."""
    anchored = _DOLLAR_OR_LITERAL.sub(
        lambda match: r"\z" if match[0] == "$" else match[0], pattern
    )
    return quote(f"(?d){anchored}")


def matches(text: str, pattern: str) -> str:
    """Check whether ``pattern`` matches anywhere in the text."""
    return f"regexp_like({text}, {regex_literal(pattern)})"


def extract(text: str, pattern: str) -> str:
    """Extract group 1 of the first match. Unlike ``regexp_extract``, return null on no match."""
    return f"get(regexp_extract_all({text}, {regex_literal(pattern)}, 1), 0)"


def fold(text: str) -> str:
    """Lowercase the text and trim leading and trailing Unicode whitespace."""
    trim_pattern = regex_literal(r"(?U)^\s+|(?<!\s)\s++$")
    return f"lower(regexp_replace({text}, {trim_pattern}, ''))"


def fold_and_squeeze(text: str) -> str:
    """Lowercase and trim like ``fold``, and collapse each run of whitespace to a single space."""
    whitespace_pattern = regex_literal(r"(?U)\s+")
    return f"lower(trim(regexp_replace({text}, {whitespace_pattern}, ' ')))"
