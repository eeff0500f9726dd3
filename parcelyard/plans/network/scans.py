"""Statistics over the full scan log, which is heavily skewed by a single waybill reused for loose bags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    struct,
    when,
)

from parcelyard.functions.dates import month_label, seconds_between, week_start
from parcelyard.operators.ranking import lower_median, with_row_index
from parcelyard.operators.selection import first_per_key
from parcelyard.operators.sequences import HOT_KEY_ROWS, find_hot_keys, with_next_value
from parcelyard.plans.scan_codes import (
    DELIVERY_CODES,
    NOT_VISITED_CODES,
    OUTCOME_CODES,
    PICKED_UP,
    RECIPIENT_ABSENT,
)

# Spark pads part-file numbers to five digits, so more files than this would not sort correctly by name.
MAX_EXPORT_FILES = 100_000

# 2^14 HyperLogLog registers give a standard error of 0.8%; an accuracy of 1,000 limits quantile rank error to 0.1%.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def sort_scans(scans: DataFrame) -> DataFrame:
    """Deduplicate scans, sort them by branch and then newest first, and add the row index as `position`."""
    deduplicated = scans.select(
        "id_movimiento", "prov_codigo", "chk_fecha", "gui_numero", "chk_codigo"
    ).distinct()
    sort_order = [
        asc_nulls_last("prov_codigo"),
        desc_nulls_last("chk_fecha"),
        asc("id_movimiento"),
    ]
    indexed = with_row_index(deduplicated, sort_order, "position", MAX_EXPORT_FILES)
    return indexed.select("id_movimiento", "position", *deduplicated.columns[1:])


def count_weekly_waybills(scans: DataFrame) -> DataFrame:
    """Count scans and approximate distinct waybills per week and branch. A null branch marks the network total.

    Network totals merge the per-branch HyperLogLog sketches, so the log is read once and waybills are not shuffled.
    """
    sketches = (
        scans.dropna(subset=["gui_numero", "prov_codigo", "chk_fecha"])
        .groupBy(week_start("chk_fecha").alias("week_start"), "prov_codigo")
        .agg(
            count("*").alias("scans"),
            hll_sketch_agg("gui_numero", SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        sketches.withColumn("prov_codigo", explode(array("prov_codigo", lit(None))))
        .groupBy("week_start", "prov_codigo")
        .agg(
            F.sum("scans").alias("scans"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("waybills"),
        )
    )


def compute_delivery_time_quantiles(scans: DataFrame) -> DataFrame:
    """Estimate quantiles of the seconds from first pickup to first delivery, per delivering branch and month."""
    code = col("chk_codigo")
    endpoint_scans = scans.dropna(subset=["gui_numero", "chk_fecha"]).where(
        code.isin(PICKED_UP, *DELIVERY_CODES)
    )
    journeys = endpoint_scans.groupBy("gui_numero").agg(
        F.min(when(code == PICKED_UP, col("chk_fecha"))).alias("picked_up"),
        F.min(
            when(code != PICKED_UP, struct("chk_fecha", "id_movimiento", "prov_codigo"))
        ).alias("delivery"),
    )
    delivered_at = col("delivery.chk_fecha")
    transit_seconds = seconds_between("picked_up", delivered_at)
    quantiles = percentile_approx(
        transit_seconds, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        journeys.where(delivered_at >= col("picked_up"))
        .groupBy("delivery.prov_codigo", month_label(delivered_at).alias("month"))
        .agg(
            count("*").alias("waybills"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def summarise_first_attempts(scans: DataFrame) -> DataFrame:
    """Count first delivery attempts by outcome and compute the success rate, per branch and week."""
    has_code = col("chk_codigo").isin
    outcomes = scans.dropna(subset=["gui_numero", "chk_fecha"]).where(
        has_code(*OUTCOME_CODES)
    )
    first_attempts = first_per_key(
        outcomes, ["gui_numero"], ["chk_fecha", "id_movimiento"]
    )
    weekly_counts = first_attempts.groupBy(
        "prov_codigo", week_start("chk_fecha").alias("week_start")
    ).agg(
        count("*").alias("waybills"),
        count_if(has_code(*DELIVERY_CODES)).alias("delivered"),
        count_if(has_code(RECIPIENT_ABSENT)).alias("absent"),
        count_if(has_code(*NOT_VISITED_CODES)).alias("not_visited"),
    )
    return weekly_counts.withColumn("success_rate", col("delivered") / col("waybills"))


def build_branch_links(
    scans: DataFrame, min_hops: int, hot_waybill_scans: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return directed links between branches with at least `min_hops` hops, and their median transit `seconds`.

    A hop is a pair of consecutive scans of the same waybill at different branches.
    """
    valid_scans = scans.select(
        "gui_numero", "chk_fecha", "id_movimiento", "prov_codigo"
    ).dropna()
    scan_pairs = with_next_value(
        valid_scans,
        "gui_numero",
        ["chk_fecha", "id_movimiento"],
        struct("prov_codigo", "chk_fecha"),
        find_hot_keys(scans, "gui_numero", hot_waybill_scans),
    )
    hops = scan_pairs.where(col("prov_codigo") != col("next.prov_codigo")).select(
        col("prov_codigo").alias("origin"),
        col("next.prov_codigo").alias("destination"),
        seconds_between("chk_fecha", "next.chk_fecha").alias("seconds"),
    )
    return lower_median(hops, ["origin", "destination"], "seconds").where(
        col("observations") >= min_hops
    )
