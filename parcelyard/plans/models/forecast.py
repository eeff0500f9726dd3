"""Daily parcel volume forecasts per branch.

Each forecast is the branch level multiplied by the network's daily profile (`shape`). Trend, weekday seasonality and
holiday effects are estimated across the whole network, because small branches have too little data. The full history
is used, with exponentially decaying weights that favour recent days.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    count,
    date_add,
    date_sub,
    datediff,
    exp,
    floor,
    least,
    lit,
    log,
    try_divide,
    weekday,
    when,
)

from parcelyard.functions.values import clamp, or_zero
from parcelyard.operators.periods import explode_date_range
from parcelyard.plans.calendars.days import build_date_range, with_day_type_flags
from parcelyard.plans.sla.shipments import filter_dated_parcels

TREND_HALF_LIFE_DAYS = 84
LEVEL_HALF_LIFE_DAYS = 42
MAX_DAILY_GROWTH = 0.02

# Added to the numerator and denominator so that small counts cannot produce extreme ratios.
_SMOOTHING_PARCELS = 5.0
# Caps the profile so that a negative trend does not blow up on an outlier date far in the past.
_MAX_LOG_SHAPE = 3.0


def compute_daily_volume(shipments: DataFrame) -> DataFrame:
    """Count the parcels created per branch and day."""
    parcels = filter_dated_parcels(shipments).dropna(subset=["sucursal"])
    return parcels.groupBy("sucursal", F.col("fecha_ge").alias("fecha")).agg(
        count("*").alias("volume")
    )


def forecast_volume(
    volume: DataFrame, holidays: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return `forecast` and `actual` per branch and day after `cutoff`, fitting only on rows up to that date."""
    training = volume.where(F.col("fecha") <= cutoff)
    end_date = cutoff + timedelta(days=horizon_days)
    profile = _estimate_network_profile(training, holidays, cutoff, end_date)

    weighted = training.join(profile, "fecha", "left")
    levels = weighted.groupBy("sucursal").agg(
        F.sum(or_zero(F.col("volume") * F.col("level_weight"))).alias("level")
    )
    days = levels.withColumn(
        "fecha", explode_date_range(lit(cutoff + timedelta(days=1)), lit(end_date))
    )
    return (
        days.join(profile, "fecha")
        .join(volume, ["sucursal", "fecha"], "left")
        .select(
            "sucursal",
            F.col("fecha").alias("day"),
            or_zero("volume").alias("actual"),
            (F.col("level") * F.col("shape")).alias("forecast"),
        )
    )


def _estimate_network_profile(
    training: DataFrame, holidays: DataFrame, cutoff: date, end_date: date
) -> DataFrame:
    """Estimate each day's relative volume (`shape`) and per-parcel contribution to a branch level (`level_weight`).

    Weeks are counted back from `cutoff`. A week with no parcels across the network is treated as missing data in the
    extract. The window functions operate on only one row per day.
    """
    totals = training.groupBy("fecha").agg(F.sum("volume").alias("volume"))
    age = datediff(lit(cutoff), "fecha")
    week_end = date_add("fecha", age % 7)
    history_dates = totals.select(
        explode_date_range(date_sub(week_end, 6), week_end).alias("fecha")
    ).distinct()
    forecast_dates = build_date_range(
        training.sparkSession, cutoff + timedelta(days=1), end_date
    )
    days = with_day_type_flags(history_dates.union(forecast_dates), holidays).join(
        totals, "fecha", "left"
    )
    days = days.select(
        "fecha", "is_holiday", or_zero("volume").alias("volume"), age.alias("age")
    )
    max_age = F.max(when(F.col("volume") > 0, F.col("age"))).over(Window.partitionBy())
    days = days.withColumn("observed", F.col("age").between(0, max_age))

    profile = (
        _with_growth(days)
        .withColumn(
            "shape", exp(least(-F.col("growth") * F.col("age"), lit(_MAX_LOG_SHAPE)))
        )
        .transform(_scale_to_volume)
        .transform(_scale_to_volume, weekday("fecha"))
        .transform(_scale_to_volume, F.col("is_holiday"))
    )
    recency_weight = when(
        F.col("observed"), F.pow(0.5, F.col("age") / LEVEL_HALF_LIFE_DAYS)
    )
    level_weight = try_divide(
        recency_weight,
        F.sum(recency_weight * F.col("shape")).over(Window.partitionBy()),
    )
    return profile.select("fecha", "shape", level_weight.alias("level_weight"))


def _with_growth(days: DataFrame) -> DataFrame:
    """Add daily `growth`: the regression slope of log volume over complete weeks, weighted by volume and recency."""
    age = F.col("age")
    week_window = Window.partitionBy(floor(F.col("age") / 7))
    global_window = Window.partitionBy()
    weekly_volume = when(
        bool_and("observed").over(week_window), F.sum("volume").over(week_window)
    )
    days = days.withColumns(
        {
            "weight": weekly_volume
            * F.pow(0.5, F.min(age).over(week_window) / TREND_HALF_LIFE_DAYS),
            "time": -F.min(age).over(week_window),
            "size": log(weekly_volume),
        }
    )

    def weighted_mean(value: Column) -> Column:
        return try_divide(
            F.sum(F.col("weight") * value).over(global_window),
            F.sum("weight").over(global_window),
        )

    time, log_volume = F.col("time"), F.col("size")
    centred = days.withColumns(
        {
            "time": time - weighted_mean(time),
            "size": log_volume - weighted_mean(log_volume),
        }
    )
    slope = or_zero(weighted_mean(time * log_volume) / (weighted_mean(time * time) + 1))
    return centred.withColumn(
        "growth", clamp(slope, -MAX_DAILY_GROWTH, MAX_DAILY_GROWTH)
    )


def _scale_to_volume(days: DataFrame, *alike: Column) -> DataFrame:
    """Rescale `shape` towards the total observed volume, partitioning by the `alike` columns."""
    shape = F.col("shape")
    return days.withColumn(
        "shape",
        shape * _ratio_of_sums(F.col("volume"), when(F.col("observed"), shape), *alike),
    )


def _ratio_of_sums(
    numerator: Column, denominator: Column, *partition_cols: Column
) -> Column:
    window = Window.partitionBy(*partition_cols)
    dividend, divisor = (
        F.sum(or_zero(col)).over(window) + _SMOOTHING_PARCELS
        for col in (numerator, denominator)
    )
    return dividend / divisor
