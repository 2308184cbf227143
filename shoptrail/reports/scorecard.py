"""Daily dashboard KPIs per market, queried from the report views with Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Unioning the reports takes one small shuffle and avoids a null-safe join on date.
MARKET_SCORECARD_SQL = """
    SELECT date, market_id, sum(sessions) AS sessions, sum(purchases) AS purchase_sessions,
           sum(revenue) AS revenue, sum(registrations) AS registrations, sum(views) AS page_views
    FROM (
        SELECT date, market_id, overall_sessions, overall_purchase_sessions, NULL, NULL, NULL
        FROM funnel_kpis_wide
        UNION ALL
        SELECT date, market_id, NULL, NULL, revenue, NULL, NULL FROM channel_ecommerce
        UNION ALL
        SELECT date, market_id, NULL, NULL, NULL, sessions_with_registration_complete, NULL
        FROM registration_funnel
        UNION ALL
        SELECT date, market_id, NULL, NULL, NULL, NULL, total_page_views FROM page_cart_influence
    ) AS figures(date, market_id, sessions, purchases, revenue, registrations, views)
    GROUP BY date, market_id
"""


def market_scorecard(spark: SparkSession) -> DataFrame:
    """Run the scorecard query. The report views must already be registered in ``spark``.

    A metric is null if its source report has no row for that date and market.
    """
    return spark.sql(MARKET_SCORECARD_SQL)
