"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from parcelyard.operators.joins import broadcast_if_few, lookup_join
from parcelyard.operators.selection import top_per_key_with_ties, first_per_key
from parcelyard.plans.calendars import days
from parcelyard.plans.freight import jobs as freight
from parcelyard.plans.intake import jobs as intake
from parcelyard.plans.intake.quality import profile_cells
from parcelyard.plans.routes import jobs as routes
from parcelyard.plans.sla import jobs as sla
from parcelyard.sources import extracts as extracts_module
from parcelyard.sources import workbooks
from parcelyard.sources.extracts import ExtractReader
from tests.helpers import rows_of, settings
from tests.test_sheets import write_named_tables_workbook

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}

# Lower the AQE thresholds so a few megabytes behave like terabytes, and override the library's session defaults.
SKEW_JOIN_CONF = {
    **NO_BROADCAST,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_skew_join(df: DataFrame) -> bool:
    checksum_df = df.agg(F.max(xxhash64(*df.columns)))
    checksum_df.collect()
    return "skew=true" in get_executed_plan(checksum_df)


@pytest.fixture
def facts(spark) -> DataFrame:
    """Return a skewed DataFrame in which one key accounts for a third of the rows."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(0, 300_000, numPartitions=8).select(
        key.alias("k"), xxhash64("id").alias("v")
    )


def test_lookup_join_on_aggregate_uses_skew_join_unlike_plain_join(spark, facts):
    counts_df = facts.groupBy("k").count()
    with settings(spark, SKEW_JOIN_CONF):
        assert uses_skew_join(lookup_join(facts, counts_df, "k"))
        assert not uses_skew_join(facts.join(counts_df, "k", "left"))


def test_top_per_key_with_ties_uses_skew_join_for_hot_key_with_many_ties(spark, facts):
    with settings(spark, SKEW_JOIN_CONF):
        assert uses_skew_join(top_per_key_with_ties(facts, ["k"], col("v") > 0))


def test_first_per_key_reduces_before_the_shuffle(facts):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        get_executed_plan(first_per_key(facts, ["k"], ["v"])),
    )


def test_broadcast_is_skipped_above_row_limit(spark, facts):
    keys_df = spark.range(10).toDF("k")
    with settings(spark, NO_BROADCAST):
        assert "Broadcast" in get_executed_plan(
            facts.join(broadcast_if_few(keys_df, max_rows=10), "k")
        )
        assert "Broadcast" not in get_executed_plan(
            facts.join(broadcast_if_few(keys_df, max_rows=9), "k")
        )


def test_master_lists_are_broadcast_only_within_size_limit(spark, sample, monkeypatch):
    with settings(spark, NO_BROADCAST):
        assert "Broadcast" in get_executed_plan(routes.route_rate_match(spark, sample))
        monkeypatch.setattr(extracts_module, "MAX_BROADCAST_LIST_BYTES", 0)
        assert "Broadcast" not in get_executed_plan(
            routes.route_rate_match(spark, sample)
        )


def test_calendar_is_broadcast_only_within_day_limit(spark, sample, monkeypatch):
    monkeypatch.setattr(extracts_module, "MAX_BROADCAST_LIST_BYTES", 0)
    with settings(spark, NO_BROADCAST):
        assert "Broadcast" in get_executed_plan(
            sla.report_sla_business_days(spark, sample)
        )
        monkeypatch.setattr(days, "MAX_BROADCAST_DAYS", 10)
        assert "Broadcast" not in get_executed_plan(
            sla.report_sla_business_days(spark, sample)
        )


def test_named_table_scan_broadcasts_ranges_within_limit_but_never_workbook_rows(
    spark, tmp_path, monkeypatch
):
    write_named_tables_workbook(tmp_path / "needs.xlsx")
    within_limit_df = workbooks.scan_named_tables(spark, tmp_path)
    expected = rows_of(within_limit_df)
    assert len(expected) == 5
    assert "BuildRight" in get_executed_plan(
        within_limit_df
    ) and "BuildLeft" not in get_executed_plan(within_limit_df)

    monkeypatch.setattr(workbooks, "MAX_BROADCAST_TABLES", 1)
    over_limit_df = workbooks.scan_named_tables(spark, tmp_path)
    assert rows_of(over_limit_df) == expected
    assert "Broadcast" not in get_executed_plan(over_limit_df)


@pytest.mark.parametrize(
    "report, table, scans",
    [
        (routes.route_rate_match, "dispatch_reports", 1),
        (intake.master_list_gaps, "shipments", 1),
        (
            lambda spark, source: profile_cells(
                ExtractReader(spark, source).table("sheet_rows")
            ),
            "sheet_rows",
            2,
        ),
    ],
    ids=["both branch lookups", "five list lookups", "headers and records"],
)
def test_reports_avoid_redundant_scans_of_large_tables(
    spark, sample, report, table, scans
):
    with settings(spark, NO_BROADCAST):
        assert (
            get_executed_plan(report(spark, sample)).count(f"{table}.parquet") == scans
        )


def test_scan_log_is_read_once_with_column_pruning_and_predicate_pushdown(
    spark, sample
):
    with settings(spark, NO_BROADCAST):
        (scan_node,) = [
            line
            for line in get_executed_plan(
                sla.report_sla_scorecard(spark, sample)
            ).splitlines()
            if "scan_events" in line
        ]
    assert "GreaterThanOrEqual(chk_fecha" in scan_node and "In(chk_codigo" in scan_node
    assert scan_node.endswith(
        "struct<gui_numero:bigint,chk_codigo:string,chk_fecha:timestamp_ntz>"
    )


@pytest.mark.parametrize(
    "report",
    [freight.freight_cost_summary, routes.routes_without_rate, sla.open_parcel_backlog],
)
def test_reports_avoid_nested_loop_joins_python_udfs_and_single_partition_shuffles(
    spark, sample, report
):
    with settings(spark, NO_BROADCAST):
        assert not re.search(
            "CartesianProduct|NestedLoop|EvalPython|SinglePartition",
            get_executed_plan(report(spark, sample)),
        )
