"""Normalized URL forms that reports group by. Nothing is decoded, trimmed or case-folded."""

from __future__ import annotations

from shoptrail.functions.sql import coalesce_string
from shoptrail.functions.text import extract, regex_literal


def join_key(url: str) -> str:
    """Strip the query string and fragment from a URL."""
    return f"substring_index(substring_index({url}, '?', 1), '#', 1)"


def page_path(url: str) -> str:
    """Extract the path: empty for a bare host, and ``/`` for a null or non-HTTP(S) URL."""
    return coalesce_string(extract(url, "https?://[^/]+([^?#]*)"), "/")


def full_path(url: str) -> str:
    """Strip the scheme and host from a URL, keeping the query string and fragment."""
    return f"regexp_replace({url}, {regex_literal('^https?://[^/]+')}, '')"


def category_slug(url: str) -> str:
    """The segment after ``/categories/``; null unless a slash closes it."""
    return extract(url, "/categories/([^/]+)/")
