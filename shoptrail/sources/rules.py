"""Manually maintained rule tables: marketing channels, brands and page categories.

Pattern rules are read once, validated, and compiled into a single expression. Applying them
requires no join, and each task compiles each pattern only once.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

from shoptrail.functions.sql import quote
from shoptrail.functions.text import matches

OTHER_CHANNEL = "Other"


class ChannelRule(NamedTuple):
    medium_pattern: str | None
    source_pattern: str | None
    channel_group: str | None

    @property
    def label(self) -> str:
        return OTHER_CHANNEL if self.channel_group is None else self.channel_group

    def condition(self, source: str = "source", medium: str = "medium") -> str:
        """Build a SQL predicate testing both patterns on lowercased values. Nulls never match."""
        if self.medium_pattern is None or self.source_pattern is None:
            return "false"
        medium_matches = matches(f"lower({medium})", self.medium_pattern)
        return (
            f"{medium_matches} AND {matches(f'lower({source})', self.source_pattern)}"
        )


@dataclass(frozen=True)
class ChannelRules:
    """Channel rules without precedence: traffic is assigned to every matching rule's channel."""

    rules: tuple[ChannelRule, ...]

    @classmethod
    def load(cls, rules_df: DataFrame, max_rules: int) -> ChannelRules:
        """Load the rules, raising ``ValueError`` on an invalid pattern before any write."""
        rows = _collect_rules(rules_df.select(*ChannelRule._fields), max_rules)
        rules = tuple(ChannelRule(*row) for row in rows)
        patterns = {rule.medium_pattern for rule in rules} | {
            rule.source_pattern for rule in rules
        }
        _validate_patterns(rules_df.sparkSession, patterns - {None})
        return cls(rules)

    @property
    def channels(self) -> list[str]:
        """All channel labels that the rules can assign."""
        return sorted({rule.label for rule in self.rules} | {OTHER_CHANNEL})

    def matching_labels(self, source: str = "source", medium: str = "medium") -> str:
        """Build a SQL array with one label per matching rule, without deduplication."""
        label_exprs = [
            f"IF({rule.condition(source, medium)}, array({quote(rule.label)}), array())"
            for rule in self.rules
        ]
        return f"concat({', '.join(['CAST(array() AS ARRAY<STRING>)', *label_exprs])})"

    def single_label(self) -> str:
        """Build a SQL expression that maps ``source`` and ``medium`` to a single channel.

        The lexicographically greatest matching label is used, falling back to Other.
        """
        labelled_rules = [rule for rule in self.rules if rule.channel_group is not None]
        label_exprs = [
            f"IF({rule.condition()}, {quote(rule.label)}, NULL)"
            for rule in sorted(
                labelled_rules, key=lambda rule: rule.label, reverse=True
            )
        ]
        return f"coalesce({', '.join([*label_exprs, quote(OTHER_CHANNEL)])})"


@dataclass(frozen=True)
class Taxonomy:
    """Brand (token, label) pairs in order of precedence, and the category slug lookup table."""

    brands: tuple[tuple[str, str], ...]
    categories: DataFrame

    @classmethod
    def load(
        cls, brand_rules: DataFrame, page_categories: DataFrame, max_rules: int
    ) -> Taxonomy:
        sorted_rules = sorted(
            _collect_rules(brand_rules, max_rules), key=lambda rule: rule.rule_order
        )
        return cls(
            tuple((rule.brand_token, rule.brand_label) for rule in sorted_rules),
            page_categories,
        )


def _collect_rules(rules_df: DataFrame, max_rules: int) -> list[Row]:
    rows = rules_df.take(max_rules + 1)
    if len(rows) > max_rules:
        raise ValueError(
            f"the rule table {rules_df.columns} holds more than {max_rules=} rules"
        )
    return rows


def _validate_patterns(spark: SparkSession, patterns: set[str]) -> None:
    match_exprs = ", ".join(matches("''", pattern) for pattern in patterns)
    try:
        spark.sql(f"VALUES (array({match_exprs}))").collect()
    except PySparkException as error:
        raise ValueError(
            f"invalid channel pattern: {str(error).splitlines()[0]}"
        ) from error
