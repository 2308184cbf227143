"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.literals import literal_table

_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "té", "ra", "on", "ß", "vi", "do", "pe")
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that operators use for their temporary columns, plus two that need special quoting.
CLASHING_COLUMNS = (
    "row",
    "_salt",
    "block",
    "lot",
    "label",
    "origin",
    "identity",
    "a.b",
    "back`tick",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        + rng.choices((" ", ", ", ". ", ".\n"), (30, 2, 3, 1))[0]
        for _ in range(num_words)
    ).rstrip()


def edge_case_rows(long_words: int = 120_000) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, plus null and duplicate IDs and rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\v\f\r"),
        (903, "One"),
        (904, "  Two  WORDS\r\n"),
        (905, "no\u00a0break\u2003space \x00 \x1c ÄÖ İ 漢字 🙂 ▁marker▁▁ <s> </s> "),
        (906, "x" * 5_000),
        (907, generate_text(907, long_words)),
        (908, generate_text(908, 40)),
        (908, generate_text(908, 40)),
        (908, generate_text(909, 40)),
        (None, generate_text(910, 40)),
        (None, None),
        (-5, "echo " * 60),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    return literal_table(spark, rows, "doc_id BIGINT, text STRING").coalesce(partitions)


def with_clashing_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that could cause name collisions, each with its own name as its value."""
    names = [*CLASHING_COLUMNS, *extra_columns]
    return docs.selectExpr("*", *(f"'{name}'" for name in names)).toDF(
        *docs.columns, *names
    )


def keeps_clashing_columns(rows: list, *extra_columns: str) -> bool:
    return all(
        row[name] == name
        for row in rows
        for name in (*CLASHING_COLUMNS, *extra_columns)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_TO_LOWER if lower else {}))
