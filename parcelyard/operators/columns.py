"""Schema-level operators: column name sanitization, fixed column mappings and unions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from parcelyard.functions.text import UNSAFE_NAME_CHARS

_TO_UNDERSCORE = str.maketrans(dict.fromkeys(UNSAFE_NAME_CHARS, "_"))


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Replace `( ) , .` in column names with `_`, raising `ValueError` if the resulting names collide."""
    names = [name.translate(_TO_UNDERSCORE) for name in df.columns]
    duplicates = [
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    ]
    if duplicates:
        raise ValueError(
            f"column names collide once made safe: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def select_mapped_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename only the columns in a `{target: source}` mapping, so new source columns never reach a target."""
    return df.select(
        *(col(f"`{source}`").alias(target) for target, source in mapping.items())
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )
