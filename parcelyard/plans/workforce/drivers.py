"""The driver master and clusters of personnel ids that share vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, upper

from parcelyard.functions.text import blank_to_null
from parcelyard.functions.values import is_in_codes
from parcelyard.operators.aggregates import totals_side_by_side
from parcelyard.operators.graphs import connected_components
from parcelyard.operators.joins import lookup_join
from parcelyard.operators.selection import top_per_key_with_ties, deduplicate_by_key
from parcelyard.rules import WorkforceRules

_MASTER_COLUMNS = [
    "legajo_nro",
    "empresa",
    "apellido_y_nombre",
    "ref_estado",
    "sucursal",
    "descripcion",
    "patente",
    "fecha_ingreso",
]


def get_current_drivers(personnel: DataFrame, rules: WorkforceRules) -> DataFrame:
    """Deduplicate contract drivers, preferring active records, then those with a plate, then the latest.

    Inactive drivers who share a plate with an active driver are dropped. Null plates compare as equal, and in-house
    staff are only filtered out after that step, to stay consistent with the master used in past settlements.
    """
    is_active = col("ref_estado").eqNullSafe("AC")
    records = personnel.where(
        ~is_in_codes("id_legajo", rules.excluded_records)
        & col("legajo_nro").startswith(rules.contract_prefix)
    ).withColumn("patente", blank_to_null("patente"))
    deduplicated = deduplicate_by_key(
        records.select(*_MASTER_COLUMNS, "id_legajo"),
        ["legajo_nro"],
        prefer=[is_active.desc(), col("patente").isNotNull().desc(), desc("id_legajo")],
    )
    drivers = top_per_key_with_ties(
        deduplicated.select(*_MASTER_COLUMNS), ["patente"], is_active
    )
    return drivers.withColumn("patente", upper("patente")).where(
        ~col("empresa").eqNullSafe(rules.in_house_company)
    )


def cluster_drivers_by_plate(personnel: DataFrame) -> DataFrame:
    """Cluster personnel ids connected by shared plates, returning each id with its cluster's minimum id and size.

    Each driver is linked only to the plate's minimum id, so a widely shared plate adds just one edge per driver.
    """
    plate = upper(blank_to_null("patente"))
    id_plates = personnel.dropna(subset=["legajo_nro"]).select(
        "legajo_nro", plate.alias("plate")
    )
    plates = (
        id_plates.dropna()
        .groupBy("plate")
        .agg(F.min("legajo_nro").alias("first_holder"))
    )
    roots = connected_components(
        lookup_join(id_plates, plates, "plate", "inner").select(
            "legajo_nro", "first_holder"
        )
    )

    # One row per id. Attribute each plate to its minimum id so that it is counted only once per cluster.
    plate_counts = totals_side_by_side(
        ["legajo_nro"],
        (id_plates, {}),
        (plates.withColumnRenamed("first_holder", "legajo_nro"), {"plates": lit(1)}),
    )
    with_root = lookup_join(
        plate_counts, roots.toDF("legajo_nro", "root"), "legajo_nro"
    )
    members = with_root.withColumn("cluster", coalesce("root", "legajo_nro"))
    cluster_sizes = members.groupBy("cluster").agg(
        count("*").alias("drivers"), F.sum("plates").alias("plates")
    )
    return lookup_join(
        members.select("legajo_nro", "cluster"), cluster_sizes, "cluster"
    )
