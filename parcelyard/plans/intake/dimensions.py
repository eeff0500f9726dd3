"""Small lookup dimensions for reports, all with the schema (`code`, `label`)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from parcelyard.functions.text import compose_id
from parcelyard.functions.values import ColumnOrName, as_column
from parcelyard.plans.calendars.days import HOLIDAYS_START_DATE
from parcelyard.sources.extracts import MasterLists


def build_lookup_dimensions(
    lists: MasterLists, fleet_documents: DataFrame
) -> dict[str, DataFrame]:
    """Return the dimensions keyed by name. Conflicting labels for a code are all kept so the conflict stays visible."""
    holidays = lists.rows("holiday", "fecha").where(col("fecha") >= HOLIDAYS_START_DATE)
    return {
        "holiday": _select_code_labels(holidays, "fecha", lit(None)),
        "city": _select_code_labels(
            lists.rows("city", "*"), "id_ciudad", "prov_codigo"
        ),
        "service_center": _select_code_labels(
            lists.rows("service_center", "*"), "svc", "prov_codigo"
        ),
        "service": _select_code_labels(
            lists.rows("service", "*"), "id_servicio", "nombre"
        ),
        "sla_target": _select_code_labels(
            lists.rows("sla_target", "*"), compose_id(" - ", "id_servicio", "cp"), "sla"
        ),
        "vehicle_type": _select_code_labels(
            fleet_documents, "cod_tipo_vehiculo", "tipo_vehiculo"
        ),
    }


def _select_code_labels(
    df: DataFrame, code: ColumnOrName, label: ColumnOrName
) -> DataFrame:
    pairs = df.select(
        as_column(code).cast("string").alias("code"),
        as_column(label).cast("string").alias("label"),
    )
    return pairs.dropna(subset=["code"]).distinct()
