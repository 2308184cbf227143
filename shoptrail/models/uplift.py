"""Add-to-cart uplift from viewing a brand or category.

Raw cart rates are biased towards pages that high-intent buyers visit. Sessions that view a brand
are therefore compared only with sessions that view other brands and have the same channel, market,
login status and prior behaviour, and likewise for categories. This is an observational estimate: it
controls for those confounders, but not for intent that the events do not capture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.functions.sql import columns, aliased_columns
from shoptrail.models.history import session_milestones, with_user_history
from shoptrail.operators.events import (
    FIELDS,
    IS_VIEW,
    NOT_SET,
    SESSION_COLUMNS,
    select_fields,
    timed_session_events,
)
from shoptrail.operators.joins import FILE_ROW_INDEX, salted_join
from shoptrail.reports.pages import classify_pages
from shoptrail.sources.rules import ChannelRules, Taxonomy
from shoptrail.sources.scratch import materialize

STRATUM_COLUMNS = ("channel_group", "market_id", "logged_in", "experience")

# z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def page_cart_uplift(
    events: DataFrame, rules: ChannelRules, taxonomy: Taxonomy
) -> DataFrame:
    """Compare the cart rate of each brand's and category's sessions with matched controls."""
    return stratified_uplift(session_exposures(events, rules, taxonomy))


def session_exposures(
    events: DataFrame, rules: ChannelRules, taxonomy: Taxonomy
) -> DataFrame:
    """Return the stratum, ``added`` outcome and viewed ``labels`` per session and ``page_kind``.

    Only events up to the first cart add are used, to avoid leakage from after the outcome. The size
    of the label sets is bounded by the rule tables.
    """
    fields = [
        "event_timestamp",
        "event_name",
        "source",
        "medium",
        "market_id",
        "logged_in_status",
    ]
    viewed_url = f"IF({IS_VIEW}, {FIELDS['page_location']}, NULL)"
    flat_events = select_fields(
        timed_session_events(events),
        *SESSION_COLUMNS,
        *fields,
        page_location=viewed_url,
    )
    label_columns = aliased_columns(
        brand="pdp_brand", category="IF(slug IS NULL, NULL, category_lookup)"
    )
    labelled_events = materialize(
        classify_pages(flat_events, taxonomy).select(
            *SESSION_COLUMNS, *fields, *label_columns
        )
    )
    milestones = session_milestones(labelled_events)

    def first_non_null(*names: str) -> str:
        all_non_null = " AND ".join(f"{name} IS NOT NULL" for name in names)
        return f"min(IF({all_non_null}, struct(event_timestamp, {', '.join(names)}), NULL))"

    sessions = (
        salted_join(
            labelled_events,
            milestones,
            SESSION_COLUMNS,
            "inner",
            spread_by=FILE_ROW_INDEX,
        )
        .filter("added_at IS NULL OR event_timestamp <= added_at")
        .groupBy(*milestones.columns)
        .agg(
            *aliased_columns(
                source=f"{first_non_null('source', 'medium')}.source",
                medium=f"{first_non_null('source', 'medium')}.medium",
                market_id=f"{first_non_null('market_id')}.market_id",
                logged_in=f"{first_non_null('logged_in_status')}.logged_in_status <=> 'true'",
                brands="collect_set(brand)",
                categories="collect_set(category)",
            )
        )
    )
    experience = (
        "IF(earlier_carts > 0, 'shopper', IF(earlier_sessions > 0, 'returning', 'new'))"
    )
    return (
        with_user_history(sessions)
        .fillna(NOT_SET, subset="market_id")
        .withColumns(
            columns(
                channel_group=rules.single_label(),
                experience=experience,
                added="added_at IS NOT NULL",
            )
        )
        .selectExpr(
            *STRATUM_COLUMNS,
            "added",
            "stack(2, 'brand', brands, 'category', categories) AS (page_kind, labels)",
        )
        .filter("size(labels) > 0")
    )


def stratified_uplift(exposures: DataFrame) -> DataFrame:
    """Estimate each label's average effect on exposed sessions by exact matching on the stratum.

    ``matched_sessions`` counts exposed sessions with a control in their stratum. ``uplift`` is their
    cart rate minus ``expected_rate``, the rate of their controls, and is null if none are matched.
    """
    count_aggs = aliased_columns(sessions="count(*)", adds="count_if(added)")
    # The null label holds the totals for the stratum.
    label_counts = materialize(
        exposures.withColumns(columns(page_label="explode(array_append(labels, NULL))"))
        .groupBy("page_kind", *STRATUM_COLUMNS, "page_label")
        .agg(*count_aggs)
    )
    stratum_totals = label_counts.filter("page_label IS NULL").selectExpr(
        "page_kind", *STRATUM_COLUMNS, "sessions AS all_sessions", "adds AS all_adds"
    )

    def rate_variance(adds: str, sessions: str) -> str:
        """Build SQL for a rate's variance, Laplace-smoothed so it is nonzero in tiny strata."""
        rate = f"(({adds} + 1) / ({sessions} + 2))"
        return f"{rate} * (1 - {rate}) / ({sessions} + 2)"

    matched_filter = "FILTER (WHERE others > 0)"
    difference_variance = (
        f"{rate_variance('adds', 'sessions')} + {rate_variance('other_adds', 'others')}"
    )
    weighted_variance = f"pow(sessions, 2) * ({difference_variance})"
    control_rate = "try_divide(other_adds, others)"
    return (
        label_counts.filter("page_label IS NOT NULL")
        .join(stratum_totals, ["page_kind", *STRATUM_COLUMNS])
        .withColumns(
            columns(others="all_sessions - sessions", other_adds="all_adds - adds")
        )
        .groupBy("page_kind", "page_label")
        .agg(
            *aliased_columns(
                exposed_sessions="sum(sessions)",
                cart_rate="sum(adds) / sum(sessions)",
                matched_sessions=f"coalesce(sum(sessions) {matched_filter}, 0)",
                matched_rate=f"sum(adds) {matched_filter} / sum(sessions) {matched_filter}",
                expected_rate=f"sum(sessions * {control_rate}) / sum(sessions) {matched_filter}",
                standard_error=f"sqrt(sum({weighted_variance}) {matched_filter}) / sum(sessions) {matched_filter}",
            )
        )
        .withColumns(columns(uplift="matched_rate - expected_rate"))
        .withColumns(
            columns(
                uplift_low=f"uplift - {_Z_95}D * standard_error",
                uplift_high=f"uplift + {_Z_95}D * standard_error",
            )
        )
    )
