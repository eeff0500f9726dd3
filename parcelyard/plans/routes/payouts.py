"""Driver payout statements across all work types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from parcelyard.functions.dates import half_month_label
from parcelyard.functions.values import total
from parcelyard.operators.aggregates import totals_side_by_side


def build_payout_statement(
    trips: DataFrame, routes: DataFrame, unused_vehicles: DataFrame
) -> DataFrame:
    """Aggregate counts and pay for settled trips, settled routes and unused vehicles by driver and half-month."""

    def prepare_pay_items(df: DataFrame, date_col: str) -> DataFrame:
        return df.dropna(subset=["legajo_nro"]).withColumn(
            "period", half_month_label(date_col)
        )

    totals = totals_side_by_side(
        ["legajo_nro", "period"],
        (
            prepare_pay_items(trips, "fecha_caratula"),
            {"trips": lit(1), "trip_pay": "tot_a_pagar"},
        ),
        (prepare_pay_items(routes, "fecha"), {"routes": lit(1), "route_pay": "amount"}),
        (
            prepare_pay_items(unused_vehicles, "fecha"),
            {"unused": lit(1), "unused_pay": "amount"},
        ),
    )
    return totals.withColumn("total_pay", total("trip_pay", "route_pay", "unused_pay"))
