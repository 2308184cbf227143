"""Purchase propensity model, scored 30 seconds into a session.

The model is a logistic regression on the session's early activity and the user's history. It is
stored as a table of weights and scored with a SQL expression.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.dates import SECOND
from shoptrail.functions.sql import format_per_column, aliased_columns
from shoptrail.models.history import (
    HISTORY_COLUMNS,
    session_milestones,
    with_user_history,
)
from shoptrail.operators.events import (
    IS_VIEW,
    SESSION_COLUMNS,
    select_fields,
    timed_session_events,
)
from shoptrail.operators.joins import FILE_ROW_INDEX, salted_join
from shoptrail.reports.facts import SEGMENTS
from shoptrail.sources.literals import literal_table
from shoptrail.sources.scratch import materialize

FEATURE_WINDOW = 30 * SECOND
REGULARISATION = 0.002

# Boolean signals evaluated on each event in the feature window.
SIGNALS = {
    "viewed": IS_VIEW,
    "saw_list": "event_name = 'view_item_list'",
    "saw_item": "event_name = 'view_item'",
    "added": "event_name = 'add_to_cart'",
    "went_to_cart": "event_name IN ('view_cart', 'begin_checkout')",
    "first_visit": "event_name = 'first_visit'",
    "registering": "event_name = 'registration_step'",
    "logged_in": "logged_in_status = 'true'",
    "engaged": "session_engaged = '1'",
    "searched": SEGMENTS["is_search"],
    "in_account": SEGMENTS["is_my_account"],
    "by_email": "contains(lower(medium), 'mail')",
    "by_ad": "lower(medium) IN ('cpc', 'ppc')",
    "by_search": "lower(medium) = 'organic'",
    "direct": "contains(lower(medium), 'none')",
}

# Counts are bucketed on a log2 scale to limit the number of distinct feature vectors.
FEATURES = {
    **format_per_column("IF({}, 1D, 0D)", SIGNALS),
    **format_per_column("double(ceil(log2(1 + {})))", HISTORY_COLUMNS),
}


def build_session_features(events: DataFrame, cutoff: int) -> DataFrame:
    """Materialize one row per session with its milestones and features.

    To prevent leakage, signals exclude purchase events, and sessions that started before ``cutoff``
    only use events from before it.
    """
    fields = [
        "event_timestamp",
        "event_name",
        "logged_in_status",
        "session_engaged",
        "medium",
        "page_path",
    ]
    flat_events = select_fields(timed_session_events(events), *SESSION_COLUMNS, *fields)
    event_signals = materialize(
        flat_events.select(
            *SESSION_COLUMNS,
            "event_timestamp",
            "event_name",
            *aliased_columns(**SIGNALS),
        )
    )
    milestones = session_milestones(event_signals)
    window_end = f"least(started_at + {FEATURE_WINDOW}, IF(started_at < {cutoff}, {cutoff}, NULL))"
    is_feature_event = (
        f"event_timestamp < {window_end} AND NOT event_name <=> 'purchase'"
    )
    sessions = (
        salted_join(
            event_signals,
            milestones,
            SESSION_COLUMNS,
            "inner",
            spread_by=FILE_ROW_INDEX,
        )
        .groupBy(*milestones.columns)
        .agg(
            *aliased_columns(
                **format_per_column(f"bool_or({{}} AND {is_feature_event})", SIGNALS)
            )
        )
    )
    return materialize(
        with_user_history(sessions).select(
            *milestones.columns, *aliased_columns(**FEATURES)
        )
    )


def train(session_features: DataFrame, cutoff: int) -> DataFrame:
    """Fit on data before ``cutoff`` and return a ``weight`` per ``feature``, plus the intercept.

    Identical examples are aggregated into weighted rows, so each optimiser iteration reads few rows.
    """
    examples = materialize(
        session_features.filter(f"started_at < {cutoff}")
        .groupBy(
            *FEATURES, *aliased_columns(label=f"IF(purchased_at < {cutoff}, 1D, 0D)")
        )
        .count()
    )
    labels = [row.label for row in examples.select("label").distinct().collect()]
    if len(labels) < 2:
        weights = [("intercept", math.inf if labels == [1] else -math.inf)]
    else:
        training_df = examples.withColumn(
            "features", array_to_vector(F.array(*FEATURES))
        )
        model = LogisticRegression(weightCol="count", regParam=REGULARISATION).fit(
            training_df
        )
        weights = [("intercept", model.intercept), *zip(FEATURES, model.coefficients)]
    return literal_table(
        session_features.sparkSession, weights, "feature STRING, weight DOUBLE"
    )


def score(session_features: DataFrame, model: DataFrame, cutoff: int) -> DataFrame:
    """Return the outcome and purchase probability of sessions starting at or after ``cutoff``."""
    weights = dict(model.take(len(FEATURES) + 1))
    logit_terms = [
        f"double('{weights.pop('intercept')}')",
        *(f"{weights[name]}D * {name}" for name in sorted(weights)),
    ]
    output_columns = aliased_columns(
        purchased="purchased_at IS NOT NULL",
        score=f"1 / (1 + exp(-({' + '.join(logit_terms)})))",
    )
    return session_features.filter(f"started_at >= {cutoff}").select(
        *SESSION_COLUMNS, "started_at", *output_columns
    )
