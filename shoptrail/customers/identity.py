"""Identity resolution: link browser IDs into customers through shared login accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.functions.dates import month_start
from shoptrail.functions.sql import format_per_column, aliased_columns
from shoptrail.operators.components import connected_components
from shoptrail.operators.distinct import distinct_counts
from shoptrail.operators.joins import salted_join
from shoptrail.sources.scratch import materialize


def stitch_identities(events: DataFrame) -> DataFrame:
    """Map each user to an identity: the connected component of users linked by shared accounts.

    Each account is represented by its minimum ``user_pseudo_id``, so the graph contains only user
    nodes and the many single-user accounts drop out.
    """
    user_accounts = materialize(
        events.filter("user_pseudo_id IS NOT NULL")
        .selectExpr("user_pseudo_id AS node", "nullif(user_id, '') AS account")
        .distinct()
    )
    logins = user_accounts.filter("account IS NOT NULL")
    account_owners = materialize(
        logins.groupBy("account").agg(*aliased_columns(owner="min(node)"))
    )
    logins_with_owner = salted_join(logins, account_owners, ["account"], "inner")
    edges = logins_with_owner.select(*aliased_columns(src="node", dst="owner"))
    users = materialize(
        user_accounts.selectExpr("node", "0 AS owned")
        .union(account_owners.selectExpr("owner", "1"))
        .groupBy("node")
        .agg(*aliased_columns(owned="sum(owned)"))
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "node AS user_pseudo_id", "owned", "coalesce(component, node) AS component"
        )
    )
    identity_aggs = {
        "identity_id": "min(user_pseudo_id)",
        "identity_users": "count(*)",
        "identity_accounts": "sum(owned)",
    }
    identities = users.groupBy("component").agg(*aliased_columns(**identity_aggs))
    return salted_join(users, identities, ["component"], "inner").select(
        "user_pseudo_id", *identity_aggs
    )


def customer_funnel(facts: DataFrame, identities: DataFrame) -> DataFrame:
    """Count distinct users and identities per month, overall and at each funnel stage."""
    stage_flags = {
        "atc_": "has_atc",
        "checkout_": "has_checkout",
        "purchase_": "has_purchase",
    }
    user_months = (
        facts.groupBy(
            *aliased_columns(report_month=month_start("date")), "user_pseudo_id"
        )
        .agg(*aliased_columns(**format_per_column("bool_or({})", stage_flags.values())))
        .join(identities, "user_pseudo_id")
    )
    count_specs = {
        id_col: {metric: "true"}
        | {prefix + metric: flag for prefix, flag in stage_flags.items()}
        for id_col, metric in [
            ("user_pseudo_id", "users"),
            ("identity_id", "customers"),
        ]
    }
    return distinct_counts(user_months, ["report_month"], count_specs)
