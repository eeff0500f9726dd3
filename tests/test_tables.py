from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from parcelyard.sources.scratch import materialize, get_checkpoint_dir
from parcelyard.sources.tables import MissingTableError
from tests.helpers import inject_failure, create_df, rows_of


def test_overwrite_replaces_rows_and_schema_but_preserves_reader_snapshot(
    spark, warehouse
):
    snapshot_df = warehouse.publish("gold.t", create_df(spark, "a int", [(1,)]))
    warehouse.publish("gold.t", create_df(spark, "b string", [("x",), ("x",)]))
    assert rows_of(warehouse.read("gold.t")) == [("x",), ("x",)]
    assert rows_of(snapshot_df) == [(1,)]


@pytest.mark.parametrize("partition_by", [None, "p"])
def test_reading_table_directory_as_plain_parquet_fails(spark, warehouse, partition_by):
    table = warehouse.table("gold.t", partition_by)
    df = create_df(spark, "p string, n int", [("a", 1)])
    for _ in range(2):
        table.replace(df)
    for reader in (spark.read, spark.read.schema(df.schema)):
        with pytest.raises(Exception, match="read_through_warehouse"):
            reader.parquet(table.path).collect()


def test_version_files_are_sharded_across_directories(spark, warehouse):
    table = warehouse.table("gold.t")
    for version in range(1, 206):
        table._publish(StructType().add(f"version_{version}", "integer"), [])
    versions_dir = Path(table.path, "_versions")
    (versions_dir / "from-0000000300").mkdir()
    assert warehouse.read("gold.t").columns == ["version_205"]
    assert (
        max(
            len(list(folder.glob("*.json")))
            for folder in [versions_dir, *versions_dir.glob("from-*")]
        )
        == 100
    )
    assert len(table.old_version_files()) == 99 + 1 + 5


def test_tables_can_be_queried_in_sql(spark, warehouse):
    warehouse.publish("gold.numbers", spark.range(3))
    warehouse.register_views()
    assert rows_of(spark.sql("SELECT sum(id) FROM gold_numbers")) == [(3,)]


def test_failed_write_is_not_committed(spark, warehouse):
    with pytest.raises(Exception, match="made to fail"):
        warehouse.publish("gold.t", inject_failure(spark.range(100), col("id") == 99))
    with pytest.raises(MissingTableError):
        warehouse.read("gold.t")

    warehouse.publish("gold.t", spark.range(2))
    with pytest.raises(Exception, match="made to fail"):
        warehouse.publish("gold.t", inject_failure(spark.range(100), col("id") == 99))
    assert rows_of(warehouse.read("gold.t")) == [(0,), (1,)]


def test_append_merges_schema_by_name_without_rewriting_files(spark, warehouse):
    table = warehouse.table("silver.t")
    table.append(create_df(spark, "a int, b string", [(1, "x")]))
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(table.path).rglob("*.parquet")
    }

    table.append(create_df(spark, "c double, b string, a int", [(0.5, "y", 2)]))
    table.append(create_df(spark, "a int, d date", []))

    assert rows_of(warehouse.read("silver.t")) == [
        (1, "x", None, None),
        (2, "y", 0.5, None),
    ]
    assert original_mtimes and original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }


def test_append_rejects_column_type_change(spark, warehouse):
    warehouse.publish("silver.t", create_df(spark, "a int", [(1,)]))
    with pytest.raises(TypeError, match="column a"):
        warehouse.table("silver.t").append(create_df(spark, "a string", [("1",)]))


def test_replace_mapped_requires_target_table_and_preserves_schema(spark, warehouse):
    table = warehouse.table("gold.t")
    df = create_df(spark, "extra string, n int, name string", [("?", 1, "x")])
    with pytest.raises(MissingTableError):
        table.replace_mapped(df, {"number": "n"})

    table.create({"label": "string", "number": "bigint"})
    assert rows_of(table.read()) == []
    with pytest.raises(ValueError, match="exactly the columns"):
        table.replace_mapped(df, {"number": "n"})

    table.replace_mapped(df, {"number": "n", "label": "name"})
    assert table.read().dtypes == [("label", "string"), ("number", "bigint")]
    assert rows_of(table.read()) == [("x", 1)]


def test_partitions_with_edge_case_values_can_be_replaced_and_dropped(spark, warehouse):
    table = warehouse.table("silver.t", partition_by="p")
    table.replace(
        create_df(
            spark,
            "p string, n int",
            [("007", 1), ("a=b/c 100%", 2), (None, 3), ("gone", 4)],
        )
    )
    assert table.partitions() == {"007", "a=b/c 100%", None, "gone"}

    table.replace_partitions(
        create_df(spark, "p string, n int", [(None, 5)]), {None, "gone"}
    )
    assert rows_of(warehouse.read("silver.t")) == [
        ("007", 1),
        ("a=b/c 100%", 2),
        (None, 5),
    ]
    assert rows_of(spark.read.parquet(*table.unused_folders())) == [(3,), (4,)]


def test_append_skips_replayed_batch(spark, warehouse):
    for batch_id in (0, 0, 1, None, 1):
        warehouse.table("silver.t").append(
            create_df(spark, "n int", [(batch_id,)]), batch_id=batch_id
        )
    assert rows_of(warehouse.read("silver.t")) == [(0,), (1,), (None,)]


def test_append_rejects_batch_id_reset(spark, warehouse):
    warehouse.table("silver.t").append(spark.range(1), batch_id=5)
    with pytest.raises(ValueError, match="lost its progress"):
        warehouse.table("silver.t").append(spark.range(1), batch_id=0)


def test_concurrent_writer_is_rejected(spark, warehouse):
    first_writer = warehouse.table("gold.t")
    second_writer = warehouse.table("gold.t")
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))
    assert warehouse.read("gold.t").count() == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
