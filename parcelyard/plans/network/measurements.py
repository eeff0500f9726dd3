"""Parcel weights and dimensions from the measuring machines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, trim

from parcelyard.functions.dates import within_last_days
from parcelyard.functions.values import is_in_codes
from parcelyard.operators.selection import deduplicate_by_key
from parcelyard.rules import NetworkRules

MEASUREMENT_KEY = ["codigo", "ciu_codigo"]

# Target column -> (data type, source column) for the dimensions table. The "total" columns are not aggregates.
DIMENSION_COLUMNS = {
    "codigo": ("string", "codigo"),
    "sucursal": ("string", "ciu_codigo"),
    "aud_fecha_proc": ("timestamp_ntz", "aud_fecha_proc"),
    "id_shipper": ("bigint", "id_shipper"),
    "equipo": ("string", "equipo"),
    "total_peso": ("double", "peso_final_cubi"),
    "peso_volumetrico_total": ("double", "aforado"),
    "altura_total": ("double", "alto_cu"),
    "largo_total": ("double", "largo_cu"),
    "ancho_total": ("double", "ancho_cu"),
}


def filter_valid_measurements(
    measurements: DataFrame, rules: NetworkRules
) -> DataFrame:
    """Drop measurements with no timestamp, and sorter measurements whose shipper is null or excluded."""
    is_excluded = col("id_shipper").isNull() | is_in_codes(
        "id_shipper", rules.sorter_excluded_shippers
    )
    return measurements.dropna(subset=["aud_fecha_proc"]).where(
        ~((col("feed") == "sorter") & is_excluded)
    )


def latest_measurements(measurements: DataFrame) -> DataFrame:
    """Return the latest measurement per parcel and branch."""
    return deduplicate_by_key(
        measurements, MEASUREMENT_KEY, prefer=[desc("aud_fecha_proc")]
    )


def get_latest_parcel_dimensions(
    measurements: DataFrame, run_date: date, rules: NetworkRules
) -> DataFrame:
    """Return the dimensions table's source columns for the latest recent measurement per parcel and branch."""
    valid_measurements = filter_valid_measurements(measurements, rules)
    recent = valid_measurements.where(
        within_last_days("aud_fecha_proc", rules.measurement_days, run_date)
    )
    source_cols = [source for _, source in DIMENSION_COLUMNS.values()]
    return latest_measurements(
        recent.withColumn("equipo", trim("equipo")).select(*source_cols)
    )
