"""Daily session forecasts per market.

Individual markets are too noisy to fit a trend, so the shop total is modelled as weekday
seasonality times a linear trend, then allocated by each market's share of sessions. All history is
used, with exponentially decaying weights. All window functions below run over one row per day or
per market.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

from shoptrail.functions.sql import columns, aliased_columns
from shoptrail.operators.events import NOT_SET
from shoptrail.settings import DateRange
from shoptrail.sources.scratch import materialize

# Half-life of the exponential decay applied to each day's weight.
HALF_LIFE_DAYS = 21
# Days beyond this factor of their weekday median (sales, outages) are excluded from the trend fit.
OUTLIER_FACTOR = 1.6
# Fraction of the fitted slope that is extrapolated into the forecast.
TREND_DAMPING = 0.5


def forecast_daily_sessions(facts: DataFrame, horizon: DateRange) -> DataFrame:
    """Return actual and forecast sessions per market and day of ``horizon``, fitted on prior days.

    Days without any facts are gaps in the export and are treated as missing, not as zeros.
    """
    daily_sessions = materialize(
        facts.fillna(NOT_SET, subset="market_id")
        .groupBy("market_id", "date")
        .agg(*aliased_columns(sessions="count(DISTINCT session_id)"))
    )
    history = daily_sessions.filter(f"date < DATE'{horizon.first}'")
    latest_date = history.selectExpr("max(date)").first()[0] or horizon.first
    day_offset = f"datediff(date, DATE'{latest_date}')"
    history = history.withColumns(
        columns(age=day_offset, weight=f"pow(2, {day_offset} / {HALF_LIFE_DAYS})")
    )
    model = _fit_seasonal_trend(
        history.groupBy("date", "age", "weight").agg(
            *aliased_columns(sessions="sum(sessions)")
        )
    )

    weekday_medians = ", ".join(f"{sessions}D" for sessions in model.by_weekday)
    trend = (
        f"greatest(0, {model.level}D + {TREND_DAMPING * model.slope}D * {day_offset})"
    )
    horizon_dates = f"explode(sequence(DATE'{horizon.first}', DATE'{horizon.last}'))"
    metrics = aliased_columns(
        actual_sessions="coalesce(sessions, 0)",
        forecast_sessions=f"share * array({weekday_medians})[weekday(date)] * {trend}",
    )
    return (
        history.groupBy("market_id")
        .agg(*aliased_columns(share=f"sum(weight * sessions) / {model.total or 1}D"))
        .withColumns(columns(date=horizon_dates))
        .join(daily_sessions, ["market_id", "date"], "left")
        .select("market_id", "date", *metrics)
    )


def _fit_seasonal_trend(daily_totals: DataFrame) -> Row:
    """Compute each weekday's weighted median and fit a linear trend to the deseasonalised totals."""
    weekday_median = "percentile(sessions, 0.5, ceil(1e9 * weight)) OVER (PARTITION BY weekday(date))"
    by_weekday = ", ".join(
        f"coalesce(max(usual) FILTER (WHERE weekday(date) = {day}), avg(usual), 0)"
        for day in range(7)
    )
    inlier_filter = (
        f"FILTER (WHERE ratio BETWEEN 1 / {OUTLIER_FACTOR} AND {OUTLIER_FACTOR})"
    )

    def weighted_mean(expr: str) -> str:
        return f"try_divide(sum(weight * {expr}) {inlier_filter}, sum(weight) {inlier_filter})"

    variance = f"{weighted_mean('age * age')} - pow({weighted_mean('age')}, 2)"
    covariance = f"{weighted_mean('age * ratio')} - {weighted_mean('age')} * {weighted_mean('ratio')}"
    slope = f"IF({variance} > 1e-6, ({covariance}) / ({variance}), 0)"
    parameters = aliased_columns(
        by_weekday=f"array({by_weekday})",
        level=f"coalesce({weighted_mean('ratio')} - {slope} * {weighted_mean('age')}, 1)",
        slope=slope,
        total="sum(weight * sessions)",
    )
    return (
        daily_totals.withColumns(columns(usual=weekday_median))
        .withColumns(columns(ratio="try_divide(sessions, usual)"))
        .agg(*parameters)
        .first()
    )
