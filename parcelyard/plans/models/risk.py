"""Risk models for late parcels and unpaid routes.

Both use logistic regression on bucketed features, plus a per-shipper or per-driver effect. The regression is fitted on
counts per feature combination, so its input does not scale with data volume. The entity effects are computed with an
aggregation and a join, which supports any cardinality.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, exp, lit, weekday

from parcelyard.functions.dates import MISSING_DATE
from parcelyard.functions.values import bucket_by_lower_bounds, clamp, or_zero
from parcelyard.operators.joins import lookup_join
from parcelyard.operators.selection import deduplicate_by_key
from parcelyard.plans.scan_codes import DELIVERY_CODES
from parcelyard.plans.sla.shipments import PARCEL_LINE, get_first_scan_dates
from parcelyard.rules import RouteRules
from parcelyard.sources.scratch import materialize

# Shrinks entity effects on the log-odds towards 0, equivalent to a prior with standard deviation 0.5.
PRIOR_PRECISION = 4.0

_NUM_HASHED_FEATURES = 2**13
_WEIGHT_THRESHOLDS_KG = (5, 15, 35)


def build_parcel_outcomes(
    shipments: DataFrame, scans: DataFrame, run_date: date
) -> DataFrame:
    """Return parcels due by the run date, with the attributes known at creation and a `late` label."""
    due_parcels = shipments.dropna(subset=["gui_numero"]).where(
        (col("linea") == PARCEL_LINE)
        & (col("fecha_ge") > MISSING_DATE)
        & (col("vto_sla_servicio") <= run_date)
    )
    is_late = coalesce(col("delivered") > col("vto_sla_servicio"), lit(True))
    return lookup_join(
        due_parcels,
        get_first_scan_dates(scans, DELIVERY_CODES, "delivered"),
        "gui_numero",
    ).select(
        "id_informes_test",
        "id_shipper",
        "sucursal",
        "peso_tomado",
        "fecha_ge",
        "vto_sla_servicio",
        is_late.alias("late"),
    )


def score_parcels(outcomes: DataFrame, cutoff: date) -> DataFrame:
    """Train on parcels created and due before `cutoff`, and predict `risk` for those created on or after it."""
    features = {
        "branch": col("sucursal"),
        "created_on": weekday("fecha_ge").cast("string"),
        "due_on": weekday("vto_sla_servicio").cast("string"),
        "days_allowed": clamp(datediff("vto_sla_servicio", "fecha_ge"), 0, 14).cast(
            "string"
        ),
        "weight": bucket_by_lower_bounds("peso_tomado", _WEIGHT_THRESHOLDS_KG).cast(
            "string"
        ),
    }
    training = outcomes.where(
        (col("fecha_ge") < cutoff) & (col("vto_sla_servicio") < cutoff)
    )
    scored = with_risk(
        training,
        outcomes.where(col("fecha_ge") >= cutoff),
        "late",
        features,
        "id_shipper",
    )
    return scored.select("id_informes_test", "late", "risk")


def build_route_outcomes(reports: DataFrame, rules: RouteRules) -> DataFrame:
    """Return one row per reported route, with the attributes known at departure and a `low` performance label."""
    valid_reports = reports.dropna(subset=["id_ruta", "fecha", "no_visitado"]).select(
        "id_ruta",
        "fecha",
        "no_visitado",
        "km",
        "despachados",
        "turno_despacho",
        "service_center",
        "id_transportista",
    )
    is_low_performance = col("no_visitado") > rules.max_unvisited_pct
    return (
        deduplicate_by_key(valid_reports, ["id_ruta"])
        .withColumn("low", is_low_performance)
        .drop("no_visitado")
    )


def score_routes(outcomes: DataFrame, cutoff: date) -> DataFrame:
    """Train on routes before `cutoff`, and predict `risk` for those on or after it."""
    features = {
        "centre": col("service_center"),
        "shift": col("turno_despacho"),
        # Centred on a typical route, so a missing value is treated as typical.
        "distance": F.round((clamp(col("km"), 0, 500) - 125) / 25) / 2,
        "load": F.round((clamp(col("despachados"), 0, 200) - 70) / 10) / 2,
    }
    training = outcomes.where(col("fecha") < cutoff)
    to_score = outcomes.where(col("fecha") >= cutoff)
    return with_risk(training, to_score, "low", features, "id_transportista").select(
        "id_ruta", "low", "risk"
    )


def with_risk(
    training: DataFrame,
    to_score: DataFrame,
    label_col: str,
    features: Mapping[str, Column],
    entity_col: str,
) -> DataFrame:
    """Fit on `training` and add `risk`, the predicted probability that `label_col` is true, to `to_score`.

    String features are categorical and the rest are numeric. Null or unseen values and entities have no effect.
    """
    training = training.withColumns(dict(features))
    to_score = to_score.withColumns(dict(features))
    with_log_odds = _fit_log_odds(training, label_col, list(features))
    prob = _sigmoid(col("log_odds"))
    effect = F.sum(col(label_col).cast("double") - prob) / (
        F.sum(prob * (1 - prob)) + PRIOR_PRECISION
    )
    entity_effects = (
        with_log_odds(training).groupBy(entity_col).agg(effect.alias("effect"))
    )
    risk = _sigmoid(col("log_odds") + or_zero("effect"))
    return lookup_join(with_log_odds(to_score), entity_effects, entity_col).withColumn(
        "risk", risk
    )


def _fit_log_odds(
    training: DataFrame, label_col: str, feature_cols: list[str]
) -> Callable[[DataFrame], DataFrame]:
    counts = materialize(
        training.groupBy(
            *feature_cols, col(label_col).cast("double").alias("label")
        ).count()
    )
    n_rows, n_positive = counts.agg(
        or_zero(F.sum("count")), or_zero(F.sum(col("count") * col("label")))
    ).first()
    if n_positive in (0, n_rows):
        base_log_odds = log((n_positive + 1) / (n_rows - n_positive + 1))
        return lambda df: df.withColumn("log_odds", lit(base_log_odds))

    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_PRECISION / n_rows,
        standardization=False,
        tol=1e-5,
    )
    model = regression.fit(hasher.transform(counts))
    log_odds = vector_to_array(col("rawPrediction"))[1]
    return lambda df: model.transform(hasher.transform(df)).withColumn(
        "log_odds", log_odds
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
