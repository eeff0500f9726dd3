"""Store intermediate results in the cluster's shared directory so that they survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from parcelyard.sources.files import Folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session on one machine may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelyard-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the checkpoint directory that lasts until the application exits."""
    return Folder(spark, get_checkpoint_dir(spark)).create_temporary(purpose)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as temporary Parquet, enabling column pruning and accurate size estimates downstream."""
    path = f"{create_scratch_dir(df.sparkSession, 'step')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitioning and the sort order within partitions."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()
