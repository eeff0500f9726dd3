"""Business parameters: rates, thresholds, cut-over dates and id lists.

Every job takes a `Rules`. Change values with `Rules.override`, or with `--rules file.json` on the command line.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import date
from typing import Any

# Used when the caller gives no run date. Jobs never read the system clock, so reruns are deterministic.
DEFAULT_RUN_DATE = date(2026, 9, 30)


@dataclass(frozen=True)
class FreightRules:
    """Parameters for allocating contract carrier pay to parcels and auditing it."""

    test_accounts: tuple[str, ...] = ("P29999999",)
    recent_from: date = date(2026, 1, 1)
    single_zone_branches: tuple[str, ...] = ("GUA",)

    parcel_product: int = 148
    heavy_kg: float = 35.0
    marketplace_shippers: tuple[int, ...] = (7001,)
    insurer_shippers: tuple[int, ...] = (7002,)
    cross_border_shippers: tuple[int, ...] = (7011, 7012, 7013, 7014, 7015, 7016)
    bulky_shippers: tuple[int, ...] = (7021, 7022, 7023, 7024, 7025)

    agency_prefix: str = "P1"
    insurer_rate: float = 0.2
    heavy_rate: float = 0.35
    agency_rate: float = 0.1
    absent_rate: float = 0.3
    postal_rate: float = 0.8
    pharma_rate: float = 0.25

    # Bands are (penalty below, bonus from). The eased band applies from `eased_from`, except in `strict_branches`.
    productivity_rate: float = 0.10
    strict_band: tuple[float, float] = (0.85, 0.95)
    eased_band: tuple[float, float] = (0.80, 0.90)
    eased_from: date = date(2025, 11, 1)
    strict_branches: tuple[str, ...] = ("BRU", "CEI", "DUN", "ESP")

    amount_tolerance: float = 1.001
    underbilling_factor: float = 1.25
    max_credible_kg: float = 1000.0


@dataclass(frozen=True)
class PieceRateRules:
    """Pay parameters for drivers without their own vehicle."""

    driver_prefix: str = "P2"
    rates_after: date = date(2026, 7, 1)
    trips_after: date = date(2026, 7, 15)
    share_of_base: float = 0.51
    guaranteed_deliveries: int = 64


@dataclass(frozen=True)
class RouteRules:
    """Settlement parameters for marketplace routes."""

    reports_after: date = date(2026, 1, 1)
    zone_limits_km: tuple[float, ...] = (50, 100, 150, 200, 250)
    max_unvisited_pct: float = 10.0
    special_class_from: date = date(2026, 7, 1)
    special_max_unvisited_pct: float = 20.0
    special_reduced_share: float = 0.5
    employee_company: str = "EMPLEADO"
    employee_share: float = 0.53
    unused_vehicle_share: float = 0.4


@dataclass(frozen=True)
class WorkforceRules:
    """Parameters for identifying contract drivers and scoring daily attendance."""

    excluded_records: tuple[int, ...] = (1000000007, 1000000011)
    contract_prefix: str = "P"
    in_house_company: str = "PROPIA"
    non_contract_companies: tuple[str, ...] = (
        "PROPIA",
        "GESTION",
        "EMPLEADO",
        "COLABORADOR",
        "",
    )
    manifest_days: int = 60
    app_trips_after: date = date(2026, 1, 1)

    # A non-null metric scores one point, plus one for each threshold it reaches.
    presence_points: int = 5
    volume_steps: tuple[int, ...] = (50, 70)
    productivity_steps: tuple[float, ...] = (0.7, 0.8, 0.9, 0.95)


@dataclass(frozen=True)
class FleetRules:
    """Document requirements for vehicles and personnel."""

    warning_days: int = 10
    outlook_days: int = 60
    never_mandatory: tuple[str, ...] = ("Ruta",)
    always_mandatory: tuple[str, ...] = ("ART/AP", "Form 005 (DDJJ)")
    # The trailing space is part of the name in the fleet system.
    satellite_certificate: str = "Certificado Satelital "


@dataclass(frozen=True)
class ClaimRules:
    """Parameters that determine the carrier's liability for losses."""

    own_linehaul_centres: tuple[str, ...] = ("SBRU1",)


@dataclass(frozen=True)
class SlaRules:
    """Scope of the delivery SLA reports."""

    health_services: tuple[int, ...] = (4, 5, 17)
    shipment_days: int = 100
    delivery_days: int = 180


@dataclass(frozen=True)
class NetworkRules:
    """Scope of the volume, measurement and line-haul tables."""

    measurement_days: int = 365
    sorter_excluded_shippers: tuple[int, ...] = (7003, 7004)
    linehaul_days: int = 365
    linehaul_client: str = "Troncales Propios"
    postal_from: date = date(2025, 12, 1)
    min_hops_per_link: int = 3
    major_flow_share: float = 0.0005


@dataclass(frozen=True)
class ModelRules:
    """Parameters for model training and prediction."""

    # Risk models train on data from more than this many days before the run date and score the rest.
    scored_days: int = 46
    forecast_days: int = 28
    size_classes: int = 5


@dataclass(frozen=True)
class StreamRules:
    """Late-data thresholds and storage layout for the streaming tables."""

    late_after_hours: int = 1
    rejected_after_days: int = 35
    attempt_hours: int = 24
    # A waybill with this many scans to pair at once is a hot key and is split into time buckets.
    hot_waybill_scans: int = 50_000
    # A partition's small files are compacted once this many batches have written to it.
    merge_every_batches: int = 8
    # About a day's worth of serial numbers. It must not change once a table exists.
    serials_per_block: int = 1_000_000


@dataclass(frozen=True)
class Rules:
    """All business parameters, by domain."""

    freight: FreightRules = FreightRules()
    piece_rate: PieceRateRules = PieceRateRules()
    routes: RouteRules = RouteRules()
    workforce: WorkforceRules = WorkforceRules()
    fleet: FleetRules = FleetRules()
    claims: ClaimRules = ClaimRules()
    sla: SlaRules = SlaRules()
    network: NetworkRules = NetworkRules()
    models: ModelRules = ModelRules()
    streams: StreamRules = StreamRules()

    def override(self, overrides: Mapping[str, Mapping[str, Any]]) -> Rules:
        """Return a copy with overrides applied, e.g. `{"freight": {"heavy_kg": 30, "eased_from": "2026-01-01"}}`."""
        return _changed(self, overrides)


def _changed(current: Any, value: Any) -> Any:
    if is_dataclass(current):
        unknown = set(value) - {field.name for field in fields(current)}
        if unknown:
            raise ValueError(
                f"{type(current).__name__} has no parameter {', '.join(sorted(unknown))}"
            )
        return replace(
            current,
            **{
                name: _changed(getattr(current, name), new)
                for name, new in value.items()
            },
        )
    if isinstance(current, date) and isinstance(value, str):
        return date.fromisoformat(value)
    if isinstance(current, tuple):
        if not isinstance(value, (list, tuple)):
            raise ValueError(f"expected a list, got {value!r}")
        return tuple(value)
    return value


DEFAULT_RULES = Rules()
