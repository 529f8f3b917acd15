"""Forecast daily transfer counts one week ahead for each regularly traded token.

Per-token counts are too sparse to estimate weekly seasonality, so the model is top-down. The market (all tokens
combined) has a trend, a level per weekday, and a scale factor for recent activity relative to that baseline. The
trend and levels use medians to be robust to spikes and outages. Each token is then allocated its market share.
All estimates use the full history with exponential time decay.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenwharf.functions.days import EPOCH, block_date, date_literal
from tokenwharf.sources.storage import materialize

DAYS_PER_WEEK = 7
MIN_ACTIVE_DAYS = 14

_TOKEN_DAY_KEY = ["token_address", "block_date"]
_SEASONALITY_HALF_LIFE_DAYS = 28
_LEVEL_HALF_LIFE_DAYS = 5
_SHARE_HALF_LIFE_DAYS = 21


def backtest(transfers: DataFrame) -> DataFrame:
    """Forecast the latest week from earlier data, alongside `actual` counts and a previous-week `naive` baseline."""
    counts = materialize(daily_counts(transfers))
    actual = counts.withColumnRenamed("count", "actual")
    naive = counts.withColumnRenamed("count", "naive").withColumn(
        "block_date", F.date_add("block_date", DAYS_PER_WEEK)
    )
    return (
        forecast_week(counts, _last_day(counts) - timedelta(days=DAYS_PER_WEEK - 1))
        .join(actual, _TOKEN_DAY_KEY, "left")
        .join(naive, _TOKEN_DAY_KEY, "left")
        .select(*_TOKEN_DAY_KEY, "actual", "naive", "forecast")
        .fillna(0)
    )


def coming_week(transfers: DataFrame) -> DataFrame:
    """Forecast the seven days after the latest transfer, for capacity planning."""
    counts = materialize(daily_counts(transfers))
    return forecast_week(counts, _last_day(counts) + timedelta(days=1))


def daily_counts(transfers: DataFrame) -> DataFrame:
    """Return the `count` of distinct transfers per token and day."""
    deduplicated_df = transfers.dropna(
        subset=["token_address", "block_timestamp"]
    ).distinct()
    return deduplicated_df.groupBy("token_address", block_date()).count()


def forecast_week(counts: DataFrame, first_day: date) -> DataFrame:
    """Forecast the week starting on `first_day` from earlier `daily_counts`, for tokens meeting `MIN_ACTIVE_DAYS`."""
    start = date_literal(first_day)
    history = counts.withColumn("day", F.datediff("block_date", start)).filter(
        F.col("day") < 0
    )
    # Safe to collect: one row per calendar day, regardless of the number of tokens and transfers.
    daily_totals = dict(history.groupBy("day").sum("count").collect())
    decay = 0.5 ** (1 / _SHARE_HALF_LIFE_DAYS)
    weighted_total = (
        sum(total * decay**-day for day, total in daily_totals.items()) or 1.0
    )
    share = F.sum(F.col("count") * F.pow(decay, -F.col("day"))) / weighted_total
    shares = history.groupBy("token_address").agg(
        F.count("*").alias("active_days"), share.alias("share")
    )
    # The median minimizes absolute error, and for a Poisson count it is approximately the mean plus 1/3.
    forecast = F.floor(F.col("share") * F.col("market") + 1 / 3).cast("double")
    return (
        shares.filter(shares.active_days >= MIN_ACTIVE_DAYS)
        .select(
            "*",
            F.posexplode(F.lit(_forecast_market(daily_totals))).alias("day", "market"),
        )
        .select(
            "token_address",
            F.date_add(start, "day").alias("block_date"),
            forecast.alias("forecast"),
        )
    )


def _last_day(counts: DataFrame) -> date:
    """Return the latest date. Empty input has nothing to forecast, so the epoch serves as a placeholder."""
    return counts.agg(F.max("block_date")).first()[0] or EPOCH.date()


def _forecast_market(daily_totals: dict[int, int]) -> list[float]:
    """Forecast total transfers for days 0 to 6 from historical totals keyed by negative day offset."""
    if not daily_totals:
        return [0.0] * DAYS_PER_WEEK
    days = np.arange(min(daily_totals), 0)
    counts = np.array([daily_totals.get(day, 0) for day in days.tolist()], float)
    trend = _estimate_trend(days, counts)
    weekday_masks = [
        days % DAYS_PER_WEEK == weekday if len(days) >= DAYS_PER_WEEK else days < 0
        for weekday in range(DAYS_PER_WEEK)
    ]
    levels = np.array(
        [
            _decay_weighted_median((counts - trend * days)[mask], days[mask])
            for mask in weekday_masks
        ]
    )
    baseline = levels[days % DAYS_PER_WEEK] + trend * days
    is_positive = baseline > 0
    scale = _decay_weighted_median(
        counts[is_positive] / baseline[is_positive],
        days[is_positive],
        _LEVEL_HALF_LIFE_DAYS,
    )
    return np.maximum(scale * (levels + trend * np.arange(DAYS_PER_WEEK)), 0.0).tolist()


def _estimate_trend(days: np.ndarray, counts: np.ndarray) -> float:
    """Estimate the daily trend as the weighted median of same-weekday slopes at lags of 1, 2, 4, 8, ... weeks."""
    lags = [
        DAYS_PER_WEEK << power
        for power in range(max(len(days) // DAYS_PER_WEEK, 1).bit_length())
    ]
    slopes = np.concatenate([(counts[lag:] - counts[:-lag]) / lag for lag in lags])
    return _decay_weighted_median(slopes, np.concatenate([days[:-lag] for lag in lags]))


def _decay_weighted_median(
    values: np.ndarray, days: np.ndarray, half_life: float = _SEASONALITY_HALF_LIFE_DAYS
) -> float:
    """Return the weighted median, with weights halving every `half_life` days of age, or 0 for empty input."""
    if not len(values):
        return 0.0
    order = np.argsort(values)
    cumulative_weights = np.cumsum(0.5 ** ((days.max() - days[order]) / half_life))
    return float(
        values[order][np.searchsorted(cumulative_weights, cumulative_weights[-1] / 2)]
    )
