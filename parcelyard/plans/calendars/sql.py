"""DuckDB reference queries for testing the calendar jobs with the default rules and run date."""

from parcelyard.functions.dates import SPANISH_MONTHS
from parcelyard.functions.sql import half_month_label
from parcelyard.plans.sla.sql import SHIPMENT_CALENDAR_SQL
from parcelyard.sources.sql import master_list_query

OPERATIONAL_CALENDAR_SQL = f"""
    WITH days AS (SELECT DATE '2026-01-01' + range::INT AS fecha FROM range(3652)),
    marked AS (
        SELECT fecha, isodow(fecha)::INT AS dow, fecha - (isodow(fecha) - 1)::INT AS monday,
            EXISTS (SELECT 1 FROM {master_list_query("holiday")} h WHERE h.fecha = days.fecha) AS holiday
        FROM days
    )
    SELECT fecha, year(fecha)::INT AS year, month(fecha)::INT AS month, day(fecha)::INT AS day, dow AS weekday,
        (dow > 5)::INT AS is_weekend, holiday::INT AS is_holiday, (dow <= 5 AND NOT holiday)::INT AS is_business,
        monday AS week_start, monday + 6 AS week_end,
        strftime(monday, '%W')::INT AS week, strftime(monday, '%Y%W') AS year_week,
        strftime(fecha, '%Y-%m') AS year_month, if(day(fecha) <= 15, 1, 2) AS half,
        {half_month_label("fecha")} AS half_label
    FROM marked
"""

REPORTING_CALENDAR_SQL = f"""
    SELECT *, year(fecha)::INT AS year, month(fecha)::INT AS month, lower({list(SPANISH_MONTHS)}[month]) AS month_name,
        (1 + (fecha - date_trunc('week', make_date(year, 1, 1))::DATE) // 7)::INT AS week,
        year || ' - ' || week AS week_label,
        'Tri' || quarter(fecha) || ' - ' || year AS quarter_label,
        'Sem ' || (month + 5) // 6 || ' - ' || year AS half_label,
        'Bi ' || (month + 1) // 2 || ' - ' || year AS bimester_label,
        'Cu ' || (month + 3) // 4 || ' - ' || year AS third_label
    FROM ({SHIPMENT_CALENDAR_SQL})
"""
