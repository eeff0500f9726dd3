"""Daily backlog of undelivered parcels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, date_sub, greatest, when

from parcelyard.operators.joins import lookup_join
from parcelyard.operators.periods import count_active_by_day
from parcelyard.plans.scan_codes import DELIVERY_CODES, RETURNED
from parcelyard.plans.sla.shipments import filter_dated_parcels, get_first_scan_dates


def compute_daily_backlog(
    shipments: DataFrame, scans: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count open (neither delivered nor returned) and overdue parcels per branch at the end of each day."""
    close_dates = get_first_scan_dates(scans, (*DELIVERY_CODES, RETURNED), "ended")
    parcels = lookup_join(
        filter_dated_parcels(shipments).dropna(subset=["sucursal"]),
        close_dates,
        "gui_numero",
    )
    created_date = col("fecha_ge")
    due_date = col("vto_sla_servicio")
    last_open_date = date_sub("ended", 1)
    overdue_from = when(
        due_date.isNotNull(), greatest(created_date, date_add(due_date, 1))
    )
    intervals = {
        "open_parcels": (created_date, last_open_date),
        "overdue_parcels": (overdue_from, last_open_date),
    }
    return count_active_by_day(parcels, "sucursal", intervals, start_date, end_date)
