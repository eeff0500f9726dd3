"""Each live table must match a batch query over the full extract, regardless of arrival order."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from parcelyard.rules import DEFAULT_RULES
from parcelyard.sources.extracts import ExtractReader
from parcelyard.sources.schemas import EXTRACT_SCHEMAS
from parcelyard.sources.tables import Table
from parcelyard.streaming import attempts, live_tables, records, scans, sql
from parcelyard.streaming.upserts import serial_block
from tests.helpers import (
    assert_matches_sql,
    create_df,
    read_extract,
    rows_of,
    sheet,
    stopping_before_publishing,
    write_extract,
)
from tests.test_query_plans import get_executed_plan

# The low hot-key threshold also slices the waybill that holds a third of the scans in the messy dataset.
FREQUENT_MERGE_RULES = DEFAULT_RULES.override(
    {
        "streams": {
            "merge_every_batches": 2,
            "serials_per_block": 10_000,
            "hot_waybill_scans": 100,
        }
    }
)


def split_into_batches(source_dir, extract_name):
    """Split an extract into four out-of-order batches, keeping sheet rows from the same file together."""
    rows = read_extract(source_dir, extract_name)
    if extract_name != "sheet_rows":
        return [rows[n::4] for n in range(4)]
    files = sorted({row["file_path"] for row in rows})
    return [[row for row in rows if row["file_path"] in files[n::4]] for n in range(4)]


@pytest.mark.parametrize(
    "live, last_write, expected",
    [
        pytest.param(
            live_tables.MILESTONES,
            "scans_in_milestones",
            sql.LIVE_MILESTONES,
            id="milestones",
        ),
        pytest.param(
            live_tables.HOURLY_COUNTS,
            "scans_in_hourly_counts",
            sql.LIVE_HOURLY_COUNTS,
            id="hourly counts",
        ),
        pytest.param(
            live_tables.ATTEMPTS, "attempt_scans", sql.LIVE_ATTEMPTS, id="attempts"
        ),
        pytest.param(
            live_tables.CLAIM_CASES,
            "live_claim_cases",
            sql.LIVE_CLAIM_CASES,
            id="claim cases",
        ),
        pytest.param(
            live_tables.DIMENSIONS,
            "live_parcel_dimensions",
            sql.LIVE_DIMENSIONS,
            id="dimensions",
        ),
        pytest.param(
            live_tables.EARNINGS,
            "live_carrier_earnings",
            sql.LIVE_EARNINGS,
            id="earnings",
        ),
    ],
)
def test_live_table_matches_batch_query_after_out_of_order_input_and_mid_batch_failure(
    spark, messy, warehouse, tmp_path, live, last_write, expected
):
    landing_dir = tmp_path / "landing"

    def process_available_files():
        live.follow(
            landing_dir, warehouse, max_files_per_batch=1, rules=FREQUENT_MERGE_RULES
        ).awaitTermination()

    first_batch, *later_batches = split_into_batches(messy, live.extract)
    write_extract(landing_dir / "0.parquet", live.extract, first_batch)
    process_available_files()
    for batch_id, rows in enumerate(later_batches, 1):
        write_extract(landing_dir / f"{batch_id}.parquet", live.extract, rows)
    with stopping_before_publishing(last_write):
        process_available_files()
    process_available_files()

    assert_matches_sql(live.read(warehouse), messy, expected)
    if live is live_tables.HOURLY_COUNTS:
        assert_matches_sql(
            warehouse.read(scans.QUARANTINE_TABLE), messy, sql.REJECTED_SCANS
        )


def make_scan(scan_id, code, timestamp):
    return {
        "id_movimiento": scan_id,
        "gui_numero": 1,
        "chk_codigo": code,
        "chk_fecha": timestamp,
        "aud_fecha_proc": timestamp,
    }


def test_attempt_stays_open_until_outcome_arrives_and_earlier_late_arriving_outcome_replaces_it(
    spark, warehouse, tmp_path
):
    departure = datetime(2026, 8, 31, 23)
    day = timedelta(days=1)
    steps = [
        (
            [
                make_scan(1, "ER", departure),
                make_scan(2, "DL", departure),
                make_scan(3, "DL", departure + day + timedelta(microseconds=1)),
            ],
            (None, None),
        ),
        ([make_scan(4, "CA", departure + day)], ("CA", 86_400)),
        ([], ("CA", 86_400)),
        (
            [
                make_scan(6, "NT", departure + day / 2),
                make_scan(5, "ST", departure + day / 2),
                make_scan(1, "ER", departure),
            ],
            ("ST", 43_200),
        ),
    ]
    for batch_id, (batch, expected) in enumerate(steps):
        write_extract(
            tmp_path / "landing" / f"{batch_id}.parquet", "scan_events", batch
        )
        live_tables.ATTEMPTS.follow(tmp_path / "landing", warehouse).awaitTermination()
        assert rows_of(live_tables.ATTEMPTS.read(warehouse), "outcome", "seconds") == [
            expected
        ]


def test_running_stream_ingests_and_merges_new_files(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    timestamp = datetime(2026, 9, 1)
    landing_dir.mkdir()
    query = live_tables.MILESTONES.follow(
        landing_dir, warehouse, every="100 milliseconds", rules=FREQUENT_MERGE_RULES
    )
    try:
        for batch_id, batch in enumerate(
            [[make_scan(1, "RC", timestamp)], [make_scan(2, "AS", timestamp)], []]
        ):
            write_extract(tmp_path / "incoming.parquet", "scan_events", batch)
            (tmp_path / "incoming.parquet").rename(landing_dir / f"{batch_id}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(warehouse.read(scans.MILESTONES.name), "last_code", "scans") == [
        ("AS", 2)
    ]


@pytest.fixture
def feed(spark, extracts, warehouse):
    """Apply rows to a live table as its next micro-batch, without the cost of starting a stream."""
    batch_ids = iter(range(1_000))

    def apply_next_batch(live, rows, rules=DEFAULT_RULES):
        batch_df = ExtractReader(spark, extracts(**{live.extract: rows})).table(
            live.extract
        )
        live.apply_batch(warehouse, batch_df, next(batch_ids), rules)

    return apply_next_batch


def test_late_scans_read_only_adjacent_day_partitions_and_slicing_deduplicates_scans(
    feed, warehouse, monkeypatch
):
    noon = datetime(2026, 9, 1, 12)
    feed(
        live_tables.ATTEMPTS,
        [make_scan(n, "ER", noon + timedelta(days=n)) for n in range(20)] * 2,
    )

    scanned_loads = set()
    hot_keys = []
    original_read = Table.read_loads
    original_pair = attempts.pair_attempts
    monkeypatch.setattr(
        Table,
        "read_loads",
        lambda table, loads: scanned_loads.update(loads) or original_read(table, loads),
    )
    monkeypatch.setattr(
        attempts,
        "pair_attempts",
        lambda *args: hot_keys.extend(args[2]) or original_pair(*args),
    )
    late_scans = [
        make_scan(50, "DL", noon + timedelta(days=4, hours=1)),
        make_scan(51, "CA", noon + timedelta(days=15, hours=20)),
    ]
    feed(
        live_tables.ATTEMPTS,
        late_scans * 2,
        DEFAULT_RULES.override({"streams": {"hot_waybill_scans": 2}}),
    )

    assert sorted(load[-2:] for load in scanned_loads) == [
        "04",
        "05",
        "06",
        "16",
        "17",
        "18",
    ] and hot_keys == [1]
    expected_seconds = {4: 3_600, 15: 72_000}
    assert rows_of(
        live_tables.ATTEMPTS.read(warehouse), "id_movimiento", "seconds"
    ) == [(n, expected_seconds.get(n)) for n in range(20)]


def test_attempts_read_each_input_file_once(warehouse, tmp_path):
    noon = datetime(2026, 9, 1, 12)
    for i, code in enumerate(["ER", "DL"]):
        batch = [
            make_scan(i, code, noon + timedelta(hours=i)),
            make_scan(10 + i, "TR", noon),
        ]
        write_extract(tmp_path / "landing" / f"{i}.parquet", "scan_events", batch)
        query = live_tables.ATTEMPTS.follow(tmp_path / "landing", warehouse)
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            batch
        )
    assert rows_of(live_tables.ATTEMPTS.read(warehouse), "outcome", "seconds") == [
        ("DL", 3_600)
    ]


def test_attempts_batch_unpersists_cached_data_even_on_failure(spark, feed):
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    noon = datetime(2026, 9, 1, 12)
    initial_rdd_ids = set(get_persistent_rdds())
    feed(live_tables.ATTEMPTS, [make_scan(1, "ER", noon)])
    with stopping_before_publishing("attempt_scans"):
        feed(live_tables.ATTEMPTS, [make_scan(2, "DL", noon + timedelta(hours=1))])
    assert set(get_persistent_rdds()) <= initial_rdd_ids


def test_attempts_handle_null_duplicate_and_pre_epoch_scans(feed, warehouse):
    noon = datetime(2026, 9, 1, 12)
    hour = timedelta(hours=1)
    departure_scan = make_scan(1, "ER", noon)
    invalid_scans = [
        {**make_scan(2, "ER", noon), "gui_numero": None},
        {**make_scan(3, "DL", noon), "chk_fecha": None},
    ]
    feed(live_tables.ATTEMPTS, [])
    feed(
        live_tables.ATTEMPTS,
        [
            departure_scan,
            departure_scan,
            make_scan(4, None, noon + hour),
            *invalid_scans,
        ],
    )
    feed(live_tables.ATTEMPTS, invalid_scans)
    feed(live_tables.ATTEMPTS, [make_scan(5, "ER", datetime(1969, 12, 31, 23))])
    feed(
        live_tables.ATTEMPTS,
        [
            departure_scan,
            make_scan(6, "CA", noon + 2 * hour),
            make_scan(7, "DL", datetime(1970, 1, 1)),
        ],
    )
    assert rows_of(
        live_tables.ATTEMPTS.read(warehouse),
        "id_movimiento",
        "prov_codigo",
        "outcome",
        "seconds",
    ) == [
        (1, None, "CA", 7_200),
        (5, None, "DL", 3_600),
    ]


def test_late_settlement_rewrites_earnings_only_for_affected_driver(feed, warehouse):
    def make_settlement(settlement_id, driver, day, amount):
        keys = {
            "legajo_nro": driver,
            "prov_codigo": "BRU",
            "fecha_caratula": date(2026, 9, day),
        }
        return {**keys, "id_liquidacion": settlement_id, "tot_a_pagar": amount}

    first_batch = [
        make_settlement(1, "P1", 1, 10.0),
        make_settlement(2, "P1", 2, 20.0),
        make_settlement(3, "P1", 16, 1.0),
        make_settlement(4, "P2", 1, 5.0),
    ]
    feed(live_tables.EARNINGS, first_batch)
    feed(live_tables.EARNINGS, [make_settlement(5, "P1", 1, 15.0)])

    table = warehouse.table(records.EARNINGS.name)
    assert {period: len(loads) for period, loads in table.loads().items()} == {
        "2026-09 Q1": 2,
        "2026-09 Q2": 1,
    }
    assert rows_of(table.read_loads(table.loads()["2026-09 Q1"][1:]), "legajo_nro") == [
        ("P1",)
    ]
    assert rows_of(
        live_tables.EARNINGS.read(warehouse),
        "legajo_nro",
        "trips",
        "resettled",
        "earnings",
    ) == [
        ("P1", 1, 0, 1.0),
        ("P1", 2, 1, 35.0),
        ("P2", 1, 0, 5.0),
    ]


def test_partitions_grow_per_day_not_per_batch_and_late_rows_do_not_rewrite_their_block(
    feed, warehouse
):
    start = datetime(2026, 9, 1)
    feed(
        live_tables.MILESTONES,
        [{**make_scan(n, "RC", start), "gui_numero": n} for n in range(100, 50_000)],
    )
    (initial_load,) = warehouse.table(scans.MILESTONES.name).loads()["0"]
    for scan_id in range(1, 31):
        feed(
            live_tables.MILESTONES,
            [make_scan(scan_id, "TR", start + timedelta(hours=scan_id))] * 2,
        )
    feed(live_tables.MILESTONES, [make_scan(3, "TR", start + timedelta(hours=3))])

    max_loads = DEFAULT_RULES.streams.merge_every_batches
    ledger_loads, milestone_loads = (
        warehouse.table(name).loads()
        for name in ("silver.scans_in_milestones", scans.MILESTONES.name)
    )
    assert len(ledger_loads) == 2 and all(
        len(loads) <= max_loads
        for loads in [*ledger_loads.values(), *milestone_loads.values()]
    )
    assert milestone_loads["0"][0] == initial_load
    assert rows_of(
        live_tables.MILESTONES.read(warehouse).where("gui_numero = 1"), "scans"
    ) == [(30,)]


def count_scanned_rows(df):
    """Execute the DataFrame and return the total number of rows output by its file scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(n).metrics().apply("numOutputRows").value()
        for n in range(leaves.size())
    )


def test_in_order_batch_does_not_read_or_join_earlier_scans_from_same_day(
    feed, monkeypatch
):
    start = datetime(2026, 9, 1)
    second = timedelta(seconds=1)
    feed(
        live_tables.HOURLY_COUNTS,
        [make_scan(n, "RC", start + n * second) for n in range(100)],
    )

    lookup_dfs = []
    written_dfs = []
    original_broadcast = scans.broadcast_if_few
    original_write = Table._write
    monkeypatch.setattr(
        scans,
        "broadcast_if_few",
        lambda keys_df, **kwargs: lookup_dfs.append(keys_df)
        or original_broadcast(keys_df, **kwargs),
    )
    monkeypatch.setattr(
        Table,
        "_write",
        lambda *args: written_dfs.append(args[1]) or original_write(*args),
    )
    feed(live_tables.HOURLY_COUNTS, [make_scan(100, "RC", start + 100 * second)])

    assert [count_scanned_rows(keys_df) for keys_df in lookup_dfs] == [0]
    assert len(written_dfs) == 3 and not any(
        "Join" in get_executed_plan(df) for df in written_dfs
    )


def test_hourly_counts_handle_null_and_duplicate_scans_at_batch_time_boundaries(
    feed, warehouse
):
    # This hour falls in a daylight saving gap in the session time zone.
    hour = datetime(2026, 3, 8, 2)
    microsecond = timedelta(microseconds=1)
    first_scan = make_scan(1, None, hour + microsecond)
    last_scan = make_scan(2, "RC", hour + 3 * microsecond)
    undated_scan = {**make_scan(3, "RC", hour + 2 * microsecond), "chk_fecha": None}
    pre_epoch_scan = make_scan(4, "RC", datetime(1969, 1, 1))
    for batch in (
        [first_scan, first_scan, undated_scan, last_scan],
        [],
        [last_scan],
        [first_scan],
        [undated_scan] * 2,
        [pre_epoch_scan],
        [pre_epoch_scan, last_scan],
    ):
        feed(live_tables.HOURLY_COUNTS, batch)
    assert rows_of(live_tables.HOURLY_COUNTS.read(warehouse)) == [
        (None, datetime(1969, 1, 1), "RC", 1, 0),
        (None, hour, "RC", 1, 0),
        (None, hour, None, 1, 0),
    ]
    assert rows_of(warehouse.read(scans.QUARANTINE_TABLE), "id_movimiento") == [(3,)]


def test_ledger_with_timestamp_column_still_deduplicates_scans(spark, feed, warehouse):
    noon = datetime(2026, 9, 1, 12)
    schema = "id_movimiento bigint, aud_fecha_proc timestamp_ntz, days string"
    ledger = warehouse.table("silver.scans_in_hourly_counts", "days")
    ledger.append(create_df(spark, schema, [(1, noon, "2026-09-01_2026-09-01")]))
    for scan_ids in [1, 2], [1, 2, 3]:
        feed(
            live_tables.HOURLY_COUNTS,
            [make_scan(n, "RC", noon) for n in scan_ids],
            FREQUENT_MERGE_RULES,
        )
    assert rows_of(live_tables.HOURLY_COUNTS.read(warehouse), "scans") == [(2,)]


def test_ledger_shuffles_only_on_compaction_and_file_count_scales_with_batch_size(
    spark, warehouse, monkeypatch
):
    written_dfs, original_write = [], Table._write
    monkeypatch.setattr(
        Table,
        "_write",
        lambda *args: written_dfs.append(args[1]) or original_write(*args),
    )
    monkeypatch.setattr(scans, "MAX_ROWS_PER_FILE", 10)

    shuffled, file_counts = [], []
    for batch_id, scan_ids in enumerate([range(8), range(8, 38), range(38, 40)]):
        rows = [make_scan(n, "RC", datetime(2026, 9, 1, 12, n)) for n in scan_ids]
        batch_df = spark.createDataFrame(
            spark.sparkContext.parallelize(rows, 6), EXTRACT_SCHEMAS["scan_events"]
        )
        scans.update_milestones(warehouse, batch_df, batch_id, FREQUENT_MERGE_RULES)
        shuffled.append("Exchange" in get_executed_plan(written_dfs[-1]))
        file_counts.append(
            len(warehouse.read("silver.scans_in_milestones").inputFiles())
        )

    assert shuffled == [False, False, True] and file_counts == [1, 4, 1]
    assert rows_of(live_tables.MILESTONES.read(warehouse), "scans") == [(40,)]


def test_milestones_handle_null_duplicate_and_out_of_order_scans(feed, warehouse):
    noon = datetime(2026, 9, 1, 12)
    hour = timedelta(hours=1)
    received = make_scan(1, "RC", noon)
    delivered = make_scan(2, "DL", noon + hour)
    null_code = make_scan(3, None, noon + hour)
    invalid_scans = [
        {**make_scan(4, "AS", noon), "gui_numero": None},
        {**make_scan(5, "DV", noon), "chk_fecha": None},
    ]
    for batch in (
        [],
        [null_code, received, null_code],
        invalid_scans,
        [received, delivered],
        [delivered, *invalid_scans],
    ):
        feed(live_tables.MILESTONES, batch, FREQUENT_MERGE_RULES)
    assert rows_of(live_tables.MILESTONES.read(warehouse)) == [
        (1, noon.date(), None, None, noon.date(), None, noon + hour, 3)
    ]


def test_serial_blocks_increase_monotonically(spark):
    serials_df = spark.range(0, 10**12, 10**7).select(
        "id", serial_block("id", DEFAULT_RULES.streams)
    )
    blocks = [
        block
        for _, block in rows_of(
            serials_df.withColumn("block", col("block").cast("long"))
        )
    ]
    assert blocks == sorted(blocks) and 4_096 < len(set(blocks)) < 20_000


def test_claim_records_in_separate_batch_from_header_raise(feed):
    header, record = sheet("claims", ["ID DEL CASO"], ["1"])
    feed(live_tables.CLAIM_CASES, [header])
    with pytest.raises(ValueError, match="a.xlsx arrived in parts"):
        feed(live_tables.CLAIM_CASES, [record])
