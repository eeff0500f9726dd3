"""Tests for the models, evaluated on held-out dates."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from parcelyard.plans.models import forecast, jobs, risk
from parcelyard.rules import DEFAULT_RULES
from parcelyard.sources.extracts import ExtractReader
from tests.helpers import assert_rows, create_df, rows_of, run_sql

CUTOFF = date(2026, 8, 15)
KNOWN_UNTIL = date(2026, 9, 2)


def area_under_curve(predictions, label_col):
    ranks = predictions["risk"].rank()
    num_positives = predictions[label_col].sum()
    return (
        ranks[predictions[label_col]].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * (len(predictions) - num_positives))


@pytest.mark.parametrize("scale, least_area", [("sf0.01", 0.56), ("sf0.1", 0.62)])
def test_late_parcels_get_higher_risk_scores(spark, data_dir, scale, least_area):
    predictions = (
        jobs.predict_late_delivery_risk(spark, data_dir / scale).toArrow().to_pandas()
    )
    assert (
        predictions["id_informes_test"].is_unique
        and predictions["risk"].between(0, 1).all()
    )
    assert area_under_curve(predictions, "late") >= least_area
    assert abs(predictions["risk"].mean() - predictions["late"].mean()) <= 0.08


def test_every_due_parcel_is_scored_and_labelled(spark, messy):
    expected_sql = """
        SELECT id_informes_test, NOT EXISTS (
            SELECT 1 FROM scan_events e
            WHERE e.gui_numero = s.gui_numero AND chk_codigo IN ('DL', 'EI') AND chk_fecha::DATE <= vto_sla_servicio
        )
        FROM shipments s WHERE linea = 'PAQUETERIA' AND gui_numero IS NOT NULL
            AND fecha_ge >= DATE '2026-08-15' AND vto_sla_servicio <= DATE '2026-09-30'
    """
    predictions_df = jobs.predict_late_delivery_risk(spark, messy).where(
        col("risk").between(0, 1)
    )
    assert rows_of(predictions_df, "id_informes_test", "late") == rows_of(
        run_sql(messy, expected_sql)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_low_performing_routes_get_higher_risk_scores(spark, data_dir, scale):
    predictions = (
        jobs.predict_route_low_performance_risk(spark, data_dir / scale)
        .toArrow()
        .to_pandas()
    )
    assert predictions["id_ruta"].is_unique and predictions["risk"].between(0, 1).all()
    assert area_under_curve(predictions, "low") >= 0.7
    assert abs(predictions["risk"].mean() - predictions["low"].mean()) <= 0.15


def test_labels_after_cutoff_do_not_leak_into_risk_scores(spark, messy):
    outcomes_df = risk.build_route_outcomes(
        ExtractReader(spark, messy).table("route_reports"), DEFAULT_RULES.routes
    )
    flipped_df = outcomes_df.withColumn("low", col("low") != (col("fecha") >= CUTOFF))
    original_scores, flipped_scores = (
        rows_of(risk.score_routes(df, CUTOFF), "id_ruta", "risk")
        for df in (outcomes_df, flipped_df)
    )
    assert dict(original_scores) == pytest.approx(dict(flipped_scores), abs=1e-3)


def test_route_risk_defaults_to_one_half_without_training_data(spark, extracts):
    source = extracts(
        route_reports=[{"id_ruta": 1, "fecha": CUTOFF, "no_visitado": 50.0}]
    )
    assert rows_of(jobs.predict_route_low_performance_risk(spark, source)) == [
        (1, True, 0.5)
    ]


@pytest.mark.parametrize("scale, most_error", [("sf0.01", 1.0), ("sf0.1", 0.7)])
def test_forecast_outperforms_recent_mean_baseline(spark, data_dir, scale, most_error):
    baseline_sql = """
        SELECT sucursal, count(*) FILTER (fecha_ge BETWEEN DATE '2026-08-06' AND DATE '2026-09-02') / 28
        FROM shipments WHERE linea = 'PAQUETERIA' AND sucursal IS NOT NULL GROUP BY sucursal
    """
    baseline = dict(rows_of(run_sql(data_dir / scale, baseline_sql)))
    predictions = (
        jobs.forecast_branch_volume(spark, data_dir / scale).toArrow().to_pandas()
    )
    assert (
        len(predictions) == 28 * len(baseline) and (predictions["forecast"] >= 0).all()
    )
    absolute_error = (predictions["forecast"] - predictions["actual"]).abs().sum()
    assert (
        absolute_error
        <= most_error
        * (predictions["sucursal"].map(baseline) - predictions["actual"]).abs().sum()
    )


def test_forecast_learns_weekday_and_holiday_effects_and_ignores_future_data(spark):
    holidays = [date(2026, 7, 9), date(2026, 8, 17), date(2026, 9, 17)]
    days = [KNOWN_UNTIL + timedelta(days=n) for n in range(-139, 29)]
    volume_by_day = {
        day: 100 if day in holidays or day.weekday() >= 5 else 1000 for day in days
    }
    rows = [
        ("BRU", day, volume if day <= KNOWN_UNTIL else 0)
        for day, volume in volume_by_day.items()
    ]
    rows += [("OLD", date(2020, 1, 1), 5), ("NEW", date(2026, 9, 3), 5)]

    volume_df = create_df(spark, "sucursal string, fecha date, volume bigint", rows)
    forecast_df = forecast.forecast_volume(
        volume_df, create_df(spark, "fecha date", zip(holidays)), KNOWN_UNTIL, 28
    )

    expected = {
        (branch, day): volume_by_day[day] * (branch == "BRU")
        for branch in ("BRU", "OLD")
        for day in days[-28:]
    }
    assert {
        (branch, day): value for branch, day, _, value in rows_of(forecast_df)
    } == pytest.approx(expected, rel=0.15)


def test_forecast_trains_on_full_history(spark):
    rows = [("BRU", KNOWN_UNTIL - timedelta(days=age), 100) for age in range(400)]
    volume_df = create_df(
        spark,
        "sucursal string, fecha date, volume bigint",
        [*rows, ("OLD", rows[-1][1], 50)],
    )
    forecast_df = forecast.forecast_volume(
        volume_df, create_df(spark, "fecha date", []), KNOWN_UNTIL, 1
    )
    (_, active_forecast), (_, inactive_forecast) = rows_of(
        forecast_df, "sucursal", "forecast"
    )
    assert (
        active_forecast == pytest.approx(100, rel=0.02) and 0 < inactive_forecast < 0.1
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_size_clusters_are_compact_and_numbered_by_ascending_size(
    spark, data_dir, scale
):
    sizes = jobs.classify_parcel_sizes(spark, data_dir / scale).toArrow().to_pandas()
    points = np.log(sizes.iloc[:, :3].to_numpy())
    weights = sizes["measurements"].to_numpy()
    labels = sizes["size_class"].to_numpy() - 1
    centroids = np.array(
        [
            np.average(points[labels == n], axis=0, weights=weights[labels == n])
            for n in range(5)
        ]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    squared_deviations = (
        (points - np.average(points, axis=0, weights=weights)) ** 2
    ).sum(axis=1)

    assert (np.diff(centroids.sum(axis=1)) > 0).all()
    assert (
        np.average(squared_distances.argmin(axis=1) == labels, weights=weights) >= 0.99
    )
    assert squared_distances[np.arange(len(labels)), labels] @ weights <= 0.15 * (
        squared_deviations @ weights
    )


def test_each_size_gets_its_own_class_when_there_are_few_distinct_sizes(
    spark, extracts
):
    heights = [30.0, 10.0, 10.0, 20.0, 0.0, None]
    source = extracts(
        parcel_measurements=[
            {"largo_cu": 1.0, "ancho_cu": 1.0, "alto_cu": height} for height in heights
        ]
    )
    classes = rows_of(
        jobs.classify_parcel_sizes(spark, source),
        "alto_cu",
        "measurements",
        "size_class",
    )
    assert_rows(classes, [(10, 2, 1), (20, 1, 2), (30, 1, 3)])
