"""Shipment volume by client and destination."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from parcelyard.functions.dates import within_last_days
from parcelyard.functions.parsing import day_text
from parcelyard.operators.columns import union_by_name
from parcelyard.operators.joins import lookup_join
from parcelyard.plans.sla.shipments import filter_dated_parcels
from parcelyard.rules import NetworkRules
from parcelyard.sources.extracts import MasterLists
from parcelyard.sources.sheets import RECORD_KEY

# Default weight for postal items and for parcels with a measured weight of 0.
NOMINAL_KG = 1.0


def combine_parcel_and_postal_volume(
    shipments: DataFrame, lists: MasterLists, rules: NetworkRules
) -> DataFrame:
    """Union parcels and postal items into one schema. Postal items use the branch of their destination city."""
    weight = when(col("peso_tomado") == 0, NOMINAL_KG).otherwise(col("peso_tomado"))
    parcels = filter_dated_parcels(shipments).withColumns(
        {"line": lit("Paquetería"), "branch": col("sucursal"), "weight": weight}
    )

    postal_items = shipments.where(
        (col("linea") == "POSTAL") & (col("aud_fecha_proc") >= rules.postal_from)
    )
    cities = lists.mapping("city", "id_ciudad", "prov_codigo").toDF(
        "id_ciudad_destino", "branch"
    )
    postal = lookup_join(postal_items, cities, "id_ciudad_destino").withColumns(
        {"line": lit("Postal"), "weight": lit(NOMINAL_KG)}
    )

    due = col("vto_sla_servicio").alias("due")
    return union_by_name([parcels, postal]).select(
        "id_informes_test", "line", "id_shipper", "cp", "branch", due, "weight"
    )


def get_client_linehauls(
    trips: DataFrame, consignments: DataFrame, run_date: date, rules: NetworkRules
) -> DataFrame:
    """Return recent line-haul trips with a consignment for the client. Departure times must match to the second."""
    join_keys = ["estado", "operacion", "nro_viaje", "departure"]
    recent = trips.where(
        within_last_days(day_text("departure"), rules.linehaul_days, run_date)
    )
    client_trips = (
        consignments.where(col("client") == rules.linehaul_client)
        .select(*join_keys)
        .distinct()
    )
    matched = lookup_join(recent, client_trips, join_keys, "left_semi").withColumn(
        "departure", day_text("departure")
    )
    return matched.select(*RECORD_KEY, *join_keys, "a_pagar", "km")


def find_top_shipper_postcodes(parcel_lines: DataFrame, min_share: float) -> DataFrame:
    """Return the shipper-postcode pairs that account for at least `min_share` of the parcel lines.

    The number of pairs does not scale with data volume, so map-side aggregation is as cheap as a sketch, and exact.
    """
    valid_lines = parcel_lines.select("id_shipper", "codigo_postal").dropna()
    pair_counts = valid_lines.groupBy("id_shipper", "codigo_postal").agg(
        count("*").alias("lines")
    )
    with_total = pair_counts.withColumn(
        "total_lines", pair_counts.agg(F.sum("lines")).scalar()
    )
    return with_total.where(col("lines") / col("total_lines") >= min_share)
