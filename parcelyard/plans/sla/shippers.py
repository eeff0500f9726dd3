"""Shipper dimensions for the commercial reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, upper, when

from parcelyard.functions.text import remove, trim_white_space
from parcelyard.operators.joins import with_match_flag, lookup_join
from parcelyard.sources.extracts import MasterLists

UNGROUPED = "Sin Agrupar"


def build_shipper_directory(lists: MasterLists) -> DataFrame:
    """Return the health line's shippers with a display label and a normalized address.

    `AV` is removed even inside words to keep addresses consistent with earlier reports.
    """
    shippers = lists.rows("shipper", "id_shipper", "nombre", "direccion")
    members = lookup_join(
        shippers, lists.members("member", "id_shipper"), "id_shipper", "left_semi"
    ).select(
        "id_shipper",
        concat_ws(" - ", "id_shipper", "nombre").alias("label"),
        trim_white_space(remove(upper("direccion"), "AV", ".")).alias("address"),
    )
    return _with_paper_flag(members, lists)


def assign_commercial_groups(lists: MasterLists) -> DataFrame:
    """Return one row per shipper with its commercial group."""
    shippers = lists.rows("shipper", "id_shipper", "nombre").dropna(
        subset=["id_shipper"]
    )
    deduplicated = shippers.groupBy("id_shipper").agg(F.min("nombre").alias("nombre"))
    with_group = lookup_join(
        deduplicated,
        lists.mapping("shipper_group", "id_shipper", "grupo"),
        "id_shipper",
    )
    return _with_paper_flag(with_group.fillna({"grupo": UNGROUPED}), lists)


def _with_paper_flag(shippers: DataFrame, lists: MasterLists) -> DataFrame:
    flagged = with_match_flag(
        shippers, lists.members("paper", "id_shipper"), "id_shipper", "paper"
    )
    return flagged.withColumn("paper", when(col("paper"), "SI").otherwise("NO"))
