"""DuckDB reference queries for testing the branch jobs with the default rules and run date."""

from parcelyard.functions.dates import SPANISH_MONTHS
from parcelyard.functions.sql import comma_number, dot_number, whole_number
from parcelyard.plans.calendars.sql import OPERATIONAL_CALENDAR_SQL
from parcelyard.plans.workforce.attendance_sql import ATTENDANCE_SCORE_SQL
from parcelyard.sources.sql import master_list_query, records

BRANCH_LOCATIONS = f"""
    SELECT prov_codigo AS branch, nombre AS name, region,
        {dot_number("pieces[1]")} AS latitude, {dot_number("pieces[2]")} AS longitude
    FROM (SELECT *, string_split(lat_long, ', ') AS pieces FROM {master_list_query("branch")})
"""

_MONTHLY = records(
    "monthly",
    mes="Mes",
    anio="Año",
    branch="Sucursal",
    handled="Total PQ",
    dispatched="PQ Rodados",
    viajes="Viajes",
    runs="Q de MM",
    handling="Facturación Carga/Descarga",
    routes="Facturación Ruedas",
    middle_mile="Facturación Media Milla",
)

MONTHLY_VOLUME_PERIODS = f"""
    WITH numbered AS (
        SELECT *, list_position({list(SPANISH_MONTHS)}, mes) AS m, {whole_number("anio")} AS y FROM {_MONTHLY}
    )
    SELECT file_path, row_no, branch, lpad(m::VARCHAR, 2, '0') AS month_no,
        CASE WHEN y BETWEEN 1900 AND 9999 THEN make_date(y, m, 1) END AS month_start,
        strftime(month_start, '%Y%m') AS year_month,
        {whole_number("handled")} AS parcels, {whole_number("viajes")} AS trips
    FROM numbered
"""

BRANCH_UNIT_ECONOMICS = f"""
    SELECT file_path, row_no, mes AS month, {whole_number("anio")} AS year, branch,
        {whole_number("dispatched")} / nullif({whole_number("viajes")}, 0) AS parcels_per_trip,
        {comma_number("handling")} / nullif({whole_number("handled")}, 0) AS handling_per_parcel,
        {comma_number("routes")} / nullif({whole_number("viajes")}, 0) AS revenue_per_trip,
        {comma_number("middle_mile")} / nullif({whole_number("runs")}, 0) AS revenue_per_run,
        coalesce({comma_number("handling")}, 0) + coalesce({comma_number("routes")}, 0)
            + coalesce({comma_number("middle_mile")}, 0) AS total_revenue
    FROM {_MONTHLY} WHERE mes IS NOT NULL
"""

_NEEDS = records(
    "needs",
    branch="SUCURSALES",
    y="AÑO",
    w="SEMANA",
    s="CHICOS",
    l="GRANDES",
    t="NECESIDAD TOTAL",
)

VEHICLE_NEEDS = f"""
    SELECT file_path, row_no, branch, {whole_number("y")} AS year, {whole_number("w")} AS week,
        year::VARCHAR || if(length(week::VARCHAR) = 1, '0', '') || week AS year_week,
        {whole_number("s")} AS small, {whole_number("l")} AS large, {whole_number("t")} AS total
    FROM {_NEEDS}
"""

VEHICLE_NEEDS_COVERAGE_SQL = f"""
    WITH calendar AS ({OPERATIONAL_CALENDAR_SQL}),
    weeks AS (SELECT year_week, count(*) FILTER (is_business = 1) AS business_days FROM calendar GROUP BY ALL),
    needs AS (
        SELECT branch, year_week, coalesce(sum(total), 0)::BIGINT AS needed FROM ({VEHICLE_NEEDS})
        WHERE branch IS NOT NULL GROUP BY ALL
    ),
    worked AS (SELECT id, branch, year_week FROM ({ATTENDANCE_SCORE_SQL}) JOIN calendar USING (fecha) WHERE is_business = 1)
    SELECT branch, year_week, needed, business_days, count(id) AS present,
        count(id) / nullif(needed * business_days, 0) AS coverage
    FROM needs JOIN weeks USING (year_week) LEFT JOIN worked USING (branch, year_week)
    GROUP BY branch, year_week, needed, business_days
"""
