"""Margins and billing discrepancies. Lines and charges are reduced before being combined, to avoid join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from parcelyard.functions.dates import month_label
from parcelyard.functions.values import or_zero, total
from parcelyard.operators.aggregates import totals_side_by_side
from parcelyard.operators.columns import union_by_name
from parcelyard.operators.joins import lookup_join
from parcelyard.plans.freight.allocation import SHARE_COLUMNS
from parcelyard.plans.freight.trips import CLOSING_CODES

# Freight is due once for each closed parcel, and a cancellation reverses one freight charge.
FREIGHT = "FLETE"
CANCELLATION = "ANULACION"


def calculate_margins(
    charges: DataFrame, costs: DataFrame, lines: DataFrame
) -> DataFrame:
    """Calculate revenue minus allocated cost per shipper and month.

    A charge is attributed to the latest month in which its parcel appears in `lines`, regardless of the invoice date.
    Charges with no matching parcel fall back to the invoice month.
    """
    last_carried = lines.groupBy("id_pieza").agg(
        F.max("fecha_caratula").alias("carried_on")
    )
    distinct_charges = charges.select(
        "id_cargo", "id_shipper", "id_pieza", "fecha_factura", "importe"
    ).distinct()
    dated_charges = lookup_join(distinct_charges, last_carried, "id_pieza")
    revenue = dated_charges.withColumn(
        "month", month_label(coalesce("carried_on", "fecha_factura"))
    )
    costs_with_month = costs.withColumn("month", month_label("fecha_caratula"))
    totals = totals_side_by_side(
        ["id_shipper", "month"],
        (
            costs_with_month,
            {"lines": lit(1), "cost": total("real_cost", *SHARE_COLUMNS)},
        ),
        (revenue, {"charges": lit(1), "revenue": "importe"}),
    )
    margin = col("revenue") - col("cost")
    return totals.select(
        "id_shipper",
        "month",
        "lines",
        "charges",
        "revenue",
        "cost",
        margin.alias("margin"),
    )


def find_billing_discrepancies(charges: DataFrame, lines: DataFrame) -> DataFrame:
    """Find parcels with the wrong number of freight charges net of cancellations (expected: 1 if closed, else 0)."""
    charge_type = col("concepto")
    freight_charges = charges.where(charge_type.isin(FREIGHT, CANCELLATION)).select(
        "id_cargo",
        "id_pieza",
        "importe",
        col("id_shipper").alias("billed_to"),
        when(charge_type == FREIGHT, 1).otherwise(-1).alias("times"),
    )
    closing_lines = lines.where(col("chk_codigo").isin(*CLOSING_CODES)).select(
        "id_pieza", "id_shipper", "fecha_caratula", "chk_codigo"
    )
    times_billed = F.sum(or_zero("times"))
    is_closed = count("chk_codigo") > 0
    finding = (
        when(times_billed < 0, "OVER CREDITED")
        .when((times_billed > 0) & ~is_closed, "NOT CLOSED")
        .when((times_billed == 0) & is_closed, "NOT BILLED")
        .when(times_billed > 1, "BILLED TWICE")
    )
    by_parcel = (
        union_by_name([freight_charges.distinct(), closing_lines])
        .dropna(subset=["id_pieza"])
        .groupBy("id_pieza")
    )
    return by_parcel.agg(
        coalesce(F.min("id_shipper"), F.min("billed_to")).alias("id_shipper"),
        F.max("fecha_caratula").alias("closed_on"),
        times_billed.alias("times_billed"),
        F.sum(or_zero("importe")).alias("billed"),
        finding.alias("finding"),
    ).dropna(subset=["finding"])
