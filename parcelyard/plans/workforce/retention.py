"""Monthly cohort retention of contract drivers, based on manifest activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    months_between,
    sequence,
    struct,
    trunc,
)

from parcelyard.functions.dates import MISSING_DATE, month_label
from parcelyard.functions.values import or_zero
from parcelyard.operators.joins import lookup_join
from parcelyard.rules import WorkforceRules

_COHORT_KEY = ["branch", "cohort"]


def compute_cohort_retention(
    trip_headers: DataFrame, run_date: date, rules: WorkforceRules
) -> DataFrame:
    """Count `active` and churned (`gone`) drivers per month for each cohort (branch and month of first trip).

    A driver who pauses and later returns counts as neither during the gap. Trips are read once and aggregated to a
    set of months per driver; downstream aggregates have one row per branch, cohort and month.
    """
    trip_date = col("fecha_caratula")
    is_contractor = col("legajo_nro").startswith(rules.contract_prefix)
    trips = trip_headers.where(
        is_contractor & (trip_date > MISSING_DATE) & (trip_date <= run_date)
    )
    drivers = trips.groupBy("legajo_nro").agg(
        F.min(struct(trip_date, isnull("prov_codigo"), "prov_codigo"))[
            "prov_codigo"
        ].alias("branch"),
        collect_set(trunc(trip_date, "month")).alias("months"),
    )
    driver_months = drivers.select(
        "branch",
        array_min("months").alias("cohort"),
        array_max("months").alias("last"),
        explode("months").alias("month"),
    )
    month = col("month")
    counts = driver_months.groupBy(*_COHORT_KEY, "month").agg(
        count("*").alias("active"), count_if(month == col("last")).alias("leaving")
    )

    all_months = explode(
        sequence("cohort", lit(run_date), expr("INTERVAL 1 MONTH"))
    ).alias("month")
    spine = counts.where(month == col("cohort")).select(
        *_COHORT_KEY, col("active").alias("drivers"), all_months
    )
    prior_months = (
        Window.partitionBy(*_COHORT_KEY)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cohort_months = lookup_join(
        spine, counts, [*_COHORT_KEY, "month"], match_nulls=True
    )
    return cohort_months.withColumn(
        "gone", or_zero(F.sum("leaving").over(prior_months))
    ).select(
        "branch",
        month_label("cohort").alias("cohort"),
        month_label("month").alias("month"),
        months_between("month", "cohort").cast("int").alias("months_since"),
        "drivers",
        or_zero("active").alias("active"),
        "gone",
        (or_zero("active") / col("drivers")).alias("retention"),
    )
