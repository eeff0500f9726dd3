"""Freight cost aggregations and reconciliation checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    lit,
    max_by,
    try_divide,
    when,
)

from parcelyard.functions.dates import month_label
from parcelyard.functions.values import is_in_codes, or_zero, total
from parcelyard.operators.columns import union_by_name
from parcelyard.operators.joins import lookup_join
from parcelyard.operators.selection import first_per_key
from parcelyard.plans.freight.allocation import SHARE_COLUMNS, SURCHARGE_COLUMNS
from parcelyard.plans.freight.trips import CLOSING_CODES, TRIP_KEY
from parcelyard.plans.scan_codes import DELIVERED
from parcelyard.rules import FreightRules


def summarise_costs(costs: DataFrame) -> DataFrame:
    """Roll up costs by month, branch and segment; `level` is the number of grouping columns retained in a row.

    Surcharges are already included in the real cost, so they are reported but not added to the total. The rollup runs
    on pre-aggregated data to avoid processing each line four times. Empty input yields a grand total of zero.
    """
    group_cols = ["month", "prov_codigo", "segment"]
    measures = {
        "lines": count("*"),
        "closed_lines": count_if(is_in_codes("chk_codigo", CLOSING_CODES)),
        "real_cost": F.sum(or_zero("real_cost")),
        "surcharges": F.sum(total(*SURCHARGE_COLUMNS)),
        "total_cost": F.sum(total("real_cost", *SHARE_COLUMNS)),
    }
    monthly = costs.withColumn("month", month_label("fecha_caratula"))
    base_totals = monthly.groupBy(*group_cols).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    level = len(group_cols) - bit_count(grouping_id())
    zero_row = costs.sparkSession.range(1, numPartitions=1).select(
        *(lit(0).alias(name) for name in measures)
    )
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    summary = (
        union_by_name([base_totals, zero_row])
        .rollup(*group_cols)
        .agg(level.alias("level"), *sum_exprs)
    )
    summary = summary.where((col("lines") > 0) | (col("level") == 0))
    cost_per_closed = try_divide("total_cost", "closed_lines")
    return summary.select(
        "level", *group_cols, *measures, cost_per_closed.alias("cost_per_closed")
    )


def reconcile_trips(
    headers: DataFrame, lines: DataFrame, rules: FreightRules
) -> DataFrame:
    """Return one row per trip in either table, with the first failed reconciliation check as `finding`."""
    header_summary = (
        headers.dropna(subset=TRIP_KEY)
        .groupBy(*TRIP_KEY)
        .agg(
            count("*").alias("headers"),
            max_by("entregadas", "id_liquidacion").alias("entregadas"),
            max_by("tot_liqui", "id_liquidacion").alias("tot_liqui"),
        )
    )
    line_summary = (
        lines.dropna(subset=TRIP_KEY)
        .groupBy(*TRIP_KEY)
        .agg(
            count("*").alias("lines"),
            count_if(col("chk_codigo") == DELIVERED).alias("delivered_lines"),
            F.sum(col("costo_paq") * col("p_pagado")).alias("line_cost"),
        )
    )
    measures = [
        or_zero(name).alias(name)
        for name in ("headers", "lines", "delivered_lines", "line_cost")
    ]
    trips = header_summary.join(line_summary, TRIP_KEY, "full").select(
        *TRIP_KEY, *measures, "entregadas", "tot_liqui"
    )

    difference = F.abs(col("tot_liqui") - col("line_cost"))
    finding = (
        when(col("headers") == 0, "NO HEADER")
        .when(col("lines") == 0, "NO LINES")
        .when(col("headers") > 1, "SETTLED TWICE")
        .when(~col("entregadas").eqNullSafe(col("delivered_lines")), "COUNT")
        .when(difference.isNull() | (difference > rules.amount_tolerance), "AMOUNT")
        .otherwise("OK")
    )
    return trips.withColumn("finding", finding)


def find_duplicate_closures(
    lines: DataFrame, settlements: DataFrame, rules: FreightRules
) -> DataFrame:
    """Return barcodes with multiple closed, positive-cost lines, along with their `paid` and `overpaid` amounts.

    A parcel should be closed only once, so any payment beyond its highest-cost paid line is recoverable. However, the
    extract also contains duplicates of rows that were paid once. A settled trip therefore counts as paying a barcode
    multiple times only if its header's piece earnings reconcile with those payments. `finding` is TWO TRIPS if multiple
    settled trips closed the parcel, REPEAT PAID if one trip paid it multiple times, NOT SETTLED if the other trips have
    no header, and REPEATED ROW otherwise.
    """
    cost, row_count = col("cost"), col("count")
    distinct_lines = (
        lines.groupBy(*lines.columns)
        .count()
        .withColumn("cost", col("costo_paq") * col("p_pagado"))
    )
    cost_aggs = [
        F.sum(cost * row_count).alias("with_repeats"),
        F.sum(cost).alias("without_repeats"),
    ]

    raw_diff, deduped_diff = (
        F.abs(col("tot_liqui") - col(name))
        for name in ("with_repeats", "without_repeats")
    )
    trips = settlements.join(
        distinct_lines.groupBy(*TRIP_KEY).agg(*cost_aggs), TRIP_KEY
    ).select(
        *TRIP_KEY,
        lit(True).alias("settled"),
        (deduped_diff <= rules.amount_tolerance).alias("adds_up_without"),
        (raw_diff <= rules.amount_tolerance).alias("adds_up_with"),
    )
    closed = distinct_lines.where(
        is_in_codes("chk_codigo", CLOSING_CODES)
        & col("id_pieza").isNotNull()
        & (cost > 0)
    )
    closures = closed.groupBy("id_pieza", *TRIP_KEY).agg(
        F.sum(row_count).alias("lines"), F.max(cost).alias("dearest"), *cost_aggs
    )
    single_payment = when(col("settled"), col("dearest")).otherwise(0)
    paid = (
        when(col("adds_up_without"), col("without_repeats"))
        .when(col("adds_up_with"), col("with_repeats"))
        .otherwise(single_payment)
    )
    finding = (
        when(count("settled") > 1, "TWO TRIPS")
        .when(bool_or(paid > single_payment), "REPEAT PAID")
        .when(count("*") > 1, "NOT SETTLED")
        .otherwise("REPEATED ROW")
    )
    parcels = lookup_join(closures, trips, TRIP_KEY).groupBy("id_pieza")
    return parcels.agg(
        F.sum("lines").alias("closed_lines"),
        count("*").alias("trips"),
        F.sum(paid).alias("paid"),
        (F.sum(paid) - F.max(single_payment)).alias("overpaid"),
        finding.alias("finding"),
    ).where(col("closed_lines") > 1)


def get_latest_weights(measurements: DataFrame, rules: FreightRules) -> DataFrame:
    """Return the latest in-range `weight` for each barcode, keyed by `id_pieza`.

    Invalid barcodes, especially the machines' very frequent `NOREAD`, are filtered out before the shuffle.
    """
    code = col("codigo")
    weight = col("peso_final_cubi")
    barcode = when(code.rlike(r"\A(?:0|-?[1-9][0-9]*)\z"), code.try_cast("long"))
    in_range = measurements.where((weight > 0) & (weight < rules.max_credible_kg))
    readings = in_range.select(
        barcode.alias("id_pieza"), "aud_fecha_proc", weight.alias("weight")
    ).dropna()
    return first_per_key(
        readings, ["id_pieza"], [desc("aud_fecha_proc"), desc("weight")]
    ).drop("aud_fecha_proc")


def audit_billed_weights(
    lines: DataFrame, weights: DataFrame, rules: FreightRules
) -> DataFrame:
    """Compare billed and measured weights per shipper, counting underbilled lines and missed heavy surcharges."""
    billed_kg = col("peso_utiliza")
    measured_kg = col("weight")
    is_underbilled = measured_kg > rules.underbilling_factor * billed_kg
    return (
        lookup_join(lines, weights, "id_pieza")
        .groupBy("id_shipper")
        .agg(
            count("*").alias("lines"),
            count(measured_kg - billed_kg).alias("measured_lines"),
            count_if(is_underbilled).alias("underbilled"),
            F.sum(when(is_underbilled, measured_kg - billed_kg).otherwise(0.0)).alias(
                "excess_kg"
            ),
            count_if(
                (measured_kg >= rules.heavy_kg) & (billed_kg < rules.heavy_kg)
            ).alias("missed_heavy"),
        )
    )
