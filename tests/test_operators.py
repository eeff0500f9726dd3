"""Tests for the generic operators against brute-force reference implementations in plain Python."""

from datetime import date, datetime, timedelta
from itertools import product
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from parcelyard.operators import graphs, periods, ranking, selection, sequences
from parcelyard.operators.columns import sanitize_column_names
from parcelyard.operators.joins import lookup_join
from tests.helpers import create_df, in_order, rows_of, settings

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def scores():
    rng = Random(3)
    return [
        (rng.choice(["a", "a", "b", None]), rng.choice([None, *range(12)]))
        for _ in range(200)
    ]


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    facts_df = create_df(spark, "k int", [(0,), (None,)])
    lookup_df = create_df(spark, "k int, v string", [(None, "x")])
    assert rows_of(lookup_join(facts_df, lookup_df, "k")) == [(0, None), (None, None)]
    assert rows_of(lookup_join(facts_df, lookup_df, "k", "left_anti")) == [
        (0,),
        (None,),
    ]
    assert rows_of(lookup_join(facts_df, lookup_df, "k", match_nulls=True)) == [
        (0, None),
        (None, "x"),
    ]


def test_deduplicate_by_key_breaks_ties_by_value_with_nulls_last(spark):
    df = create_df(
        spark,
        "k int, a int, b string",
        [(1, 5, None), (1, 5, "z"), (1, 4, "a"), (None, None, None)] * 2,
    )
    assert rows_of(selection.deduplicate_by_key(df, ["k"], [desc("a")])) == [
        (1, 5, "z"),
        (None, None, None),
    ]


def test_top_per_key_with_ties_keeps_duplicates_and_all_null_groups(spark):
    expected = [(1, 4), (1, 4), (2, None), (2, None), (None, 2)]
    df = create_df(spark, "k int, score int", [*expected, (1, 1), (1, None), (None, 1)])
    assert rows_of(selection.top_per_key_with_ties(df, ["k"], col("score"))) == expected


def test_select_preferred_or_first(spark):
    expected = [(1, 2, True), (1, 3, True), (None, 4, None)]
    df = create_df(
        spark,
        "k int, n int, good boolean",
        [*expected, (1, 1, False), (None, 5, False)],
    )
    assert (
        rows_of(selection.select_preferred_or_first(df, ["k"], col("good"))) == expected
    )


def test_sanitize_column_names_rejects_collisions(spark):
    df = create_df(spark, "a int, b int", [])
    assert sanitize_column_names(df.toDF("Obs. (interna)", "a,b")).columns == [
        "Obs_ _interna_",
        "a_b",
    ]
    with pytest.raises(ValueError, match="a_b"):
        sanitize_column_names(df.toDF("A.b", "a,b"))


def test_rank(spark, scores):
    def compute_expected_rank(key, score):
        return 1 + sum(
            k == key and s is not None and (score is None or s > score)
            for k, s in scores
        )

    ranked_df = ranking.with_rank(
        create_df(spark, "k string, score int", scores), ["k"], "score", "place"
    )
    assert rows_of(ranked_df) == in_order(
        (key, score, compute_expected_rank(key, score)) for key, score in scores
    )


def test_lower_median(spark, scores):
    scores += [("even", 1), ("even", 2), ("none", None)]
    groups = {
        key: [s for k, s in scores if k == key and s is not None] for key, _ in scores
    }
    medians_df = ranking.lower_median(
        create_df(spark, "k string, score int", scores), ["k"], "score"
    )
    assert rows_of(medians_df) == in_order(
        (key, len(values), median_low(values))
        for key, values in groups.items()
        if values
    )


def test_row_index_is_contiguous_across_partitions(spark):
    numbers = Random(5).sample(range(10_000), 500)
    with settings(spark, NO_COALESCING):
        indexed_df = ranking.with_row_index(
            create_df(spark, "n int", zip(numbers)), [desc("n")], "position"
        )
        assert indexed_df.select(spark_partition_id()).distinct().count() > 1
        assert indexed_df.collect() == [
            (n, index) for index, n in enumerate(sorted(numbers, reverse=True))
        ]


@pytest.mark.parametrize("hot", [[], [0], [0, 1, 2]])
def test_next_value_is_unaffected_by_hot_key_slicing(spark, hot):
    rng, start = Random(7), datetime(1969, 12, 31, 20)
    events = [
        (
            rng.choice([0, 0, 1, 2]),
            start + timedelta(minutes=rng.randrange(500)),
            n,
            rng.choice([n, None, None]),
        )
        for n in range(300)
    ]

    def find_next_value(event):
        later_events = (
            other
            for other in sorted(events)
            if other[0] == event[0] and other[1:3] > event[1:3]
        )
        return next((other[3] for other in later_events if other[3] is not None), None)

    df = create_df(spark, "k int, at timestamp_ntz, n int, v int", events + events[:40])
    result_df = sequences.with_next_value(df, "k", ["at", "n"], col("v"), hot)
    assert rows_of(result_df, "n", "next") == [
        (event[2], find_next_value(event)) for event in events
    ]


def test_hot_key_rows_with_identical_timestamps_are_split_across_slices(
    spark, monkeypatch
):
    monkeypatch.setattr(sequences, "HOT_KEY_ROWS", 20)
    repeated_timestamp = datetime(2026, 3, 8, 2, 30, 0, 5)
    events = sorted(
        (1, repeated_timestamp + timedelta(microseconds=(n % 10 == 0) * (n - 150)), n)
        for n in range(300)
    )
    df = create_df(spark, "k int, at timestamp_ntz, n int", events)
    assert (
        df.groupBy(sequences._slice(df, ["at", "n"]))
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 20
    )
    result_df = sequences.with_next_value(df, "k", ["at", "n"], col("n"), hot=[1])
    serials = [n for _, _, n in events]
    assert dict(rows_of(result_df, "n", "next")) == dict(
        zip(serials, [*serials[1:], None])
    )


def test_hot_keys_are_found_by_sampling(spark):
    remainder = col("id") % 3
    df = spark.range(300_000).select(
        when(remainder == 0, -1).when(remainder == 1, col("id")).alias("k")
    )
    assert sequences.find_hot_keys(df, "k") == [-1]


def test_recurring_value_starts_new_validity_period(spark):
    daily_df = create_df(
        spark,
        "day date, v int",
        [(date(2026, 12, d), v) for d, v in [(2, 1), (3, 1), (10, 2), (20, 1)]],
    )
    periods_df = periods.build_validity_periods(daily_df, "day", "v")
    assert rows_of(periods_df) == [
        (date(2026, 12, 2), date(2026, 12, 9), 1),
        (date(2026, 12, 10), date(2026, 12, 19), 2),
        (date(2026, 12, 20), date(9999, 12, 31), 1),
    ]
    expected = [
        (date(2026, 12, 1), None),
        (date(2026, 12, 19), 2),
        (date(2031, 1, 1), 1),
        (None, None),
    ]
    facts_df = create_df(spark, "day date", [(day,) for day, _ in expected])
    assert (
        rows_of(periods.join_period(facts_df, periods_df, "day"), "day", "v")
        == expected
    )


def test_split_overlapping_periods_preserves_date_coverage(spark):
    rng = Random(11)
    days = [date(2026, 1, d) for d in range(1, 21)]
    rows = [
        (rng.choice("ab"), rng.choice([None, *days]), rng.choice([None, *days]), n)
        for n in range(30)
    ]

    def expand_to_days(intervals):
        return sorted(
            (n, day)
            for start, end, n in intervals
            for day in days
            if start and start <= day <= (end or day)
        )

    split_df = periods.split_overlapping_periods(
        create_df(spark, "k string, desde date, hasta date, n int", rows), "k"
    )
    assert expand_to_days(
        rows_of(split_df, "valid_from", "valid_to", "n")
    ) == expand_to_days([row[1:] for row in rows])
    key_days = expand_to_days(set(rows_of(split_df, "valid_from", "valid_to", "k")))
    assert len(key_days) == len(set(key_days))


def test_count_active_by_day_counts_intervals_covering_each_day(spark):
    rng = Random(19)
    days = [date(2026, 1, d) for d in range(1, 21)]
    rows = [
        (rng.choice(["a", None]), rng.choice([None, *days]), rng.choice([None, *days]))
        for _ in range(60)
    ]
    rows.append(("never", None, None))

    def count_active(key, day):
        return sum(
            k == key and start is not None and start <= day <= (end or day)
            for k, start, end in rows
        )

    intervals = {"n": (col("start"), col("end"))}
    result_df = periods.count_active_by_day(
        create_df(spark, "k string, start date, end date", rows),
        "k",
        intervals,
        days[5],
        days[14],
    )
    assert rows_of(result_df) == [
        (key, day, count_active(key, day))
        for key in ("a", "never", None)
        for day in days[5:15]
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(13)
    chain = rng.sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), *((300, n) for n in range(200, 260)), (900, 900)]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(70)]

    root_by_node = {node: node for edge in edges for node in edge}
    for a, b in edges:
        merged_roots = {root_by_node[a], root_by_node[b]}
        root_by_node = {
            node: min(merged_roots) if old_root in merged_roots else old_root
            for node, old_root in root_by_node.items()
        }

    components_df = graphs.connected_components(create_df(spark, "a int, b int", edges))
    assert rows_of(components_df) == sorted(
        pair for pair in root_by_node.items() if pair[0] != pair[1]
    )


def test_shortest_paths_break_cost_ties_by_fewest_hops(spark):
    rng = Random(17)
    edge_costs = {(n, n + 1): 1 for n in range(11)}
    edge_costs |= {
        tuple(rng.sample(range(8, 20), 2)): rng.randrange(4) for _ in range(25)
    }

    shortest = {pair: (cost, 1) for pair, cost in edge_costs.items()}
    for via, a, b in product(range(20), repeat=3):
        if a != b and (a, via) in shortest and (via, b) in shortest:
            candidate = (
                shortest[a, via][0] + shortest[via, b][0],
                shortest[a, via][1] + shortest[via, b][1],
            )
            shortest[a, b] = min(shortest.get((a, b), candidate), candidate)

    edges_df = create_df(
        spark,
        "origin int, destination int, cost bigint",
        [(*pair, cost) for pair, cost in edge_costs.items()],
    )
    assert rows_of(graphs.shortest_paths(edges_df, "cost")) == sorted(
        (*pair, *path) for pair, path in shortest.items()
    )
