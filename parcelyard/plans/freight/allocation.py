"""Allocate each trip's carrier pay across its parcel lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, try_divide, upper, when

from parcelyard.functions.values import is_in_codes, or_zero, total
from parcelyard.operators.joins import lookup_join
from parcelyard.operators.periods import period_contains, merge_overlapping_periods
from parcelyard.plans.freight.trips import (
    TRIP_KEY,
    clean_lines,
    clean_trips,
    get_latest_settlements,
    with_header,
)
from parcelyard.plans.scan_codes import RECIPIENT_ABSENT
from parcelyard.rules import FreightRules
from parcelyard.sources.extracts import MasterLists

LARGE_VAN = "CAMIONETA GRANDE"
CHASSIS = "CHASIS"

# The third possible value of `cal_min`, in addition to SI and NO.
_NO_MINIMUM_DEFINED = "SE"

SHARE_COLUMNS = ["zone_share", "minimum_share", "day_rate_share", "productivity_share"]
SURCHARGE_COLUMNS = ["insurer", "heavy", "agency", "absent", "pharma"]


def compute_line_costs(
    headers: DataFrame, lines: DataFrame, lists: MasterLists, rules: FreightRules
) -> DataFrame:
    """Build the cost table from raw headers and lines, for reports that do not publish intermediate tables."""
    flagged_lines = flag_surcharged(clean_lines(lines, rules), lists)
    return allocate_costs(
        flagged_lines,
        trip_amounts(
            get_latest_settlements(clean_trips(headers, rules)), flagged_lines, rules
        ),
        rules,
    )


def allocate_costs(
    flagged_lines: DataFrame,
    amounts: DataFrame,
    rules: FreightRules,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the cost table from the output of `trip_amounts`: one row per line, with its shares, surcharges and classes.

    Lines are shuffled at most once, for the join to their trip; all other steps are row-level expressions.
    `extra_columns` lists additional line or trip columns to keep.
    """
    allocated = (
        with_header(flagged_lines, amounts)
        .transform(with_zone_share)
        .transform(with_piece_shares)
        .transform(with_surcharges, rules)
        .transform(with_classes, rules)
    )
    line_columns = [
        "id_pieza",
        "trip_id",
        "prov_codigo",
        "fecha_caratula",
        "id_shipper",
        "chk_codigo",
        "zona",
        "piezas",
    ]
    real_cost = col("costo_paq") * col("p_pagado")
    return allocated.select(
        *line_columns,
        *SHARE_COLUMNS,
        *SURCHARGE_COLUMNS,
        "parcel_type",
        "segment",
        real_cost.alias("real_cost"),
        *extra_columns,
    )


def trip_amounts(
    settlements: DataFrame, flagged_lines: DataFrame, rules: FreightRules
) -> DataFrame:
    """Precompute, once per trip, the amounts to be allocated across its lines."""
    return with_zone_amount(with_piece_amounts(settlements, rules), flagged_lines)


def flag_surcharged(lines: DataFrame, lists: MasterLists) -> DataFrame:
    """Set `flagged` on cleaned lines whose zone had at least one surcharge version in effect on the trip date."""
    zone_keys = ["prov_codigo", "zona"]
    surcharge_versions = lists.rows(
        "zone_surcharge", *zone_keys, "tot_zona", "desde", "hasta"
    ).dropna(subset=["tot_zona"])
    joined = lookup_join(
        lines,
        lists.for_join(merge_overlapping_periods(surcharge_versions, zone_keys)),
        zone_keys,
        where=period_contains("fecha_caratula"),
    )
    return joined.withColumn("flagged", isnotnull("desde")).drop("desde", "hasta")


def with_zone_amount(settlements: DataFrame, flagged_lines: DataFrame) -> DataFrame:
    """Divide each trip's zone surcharge by the number of its flagged lines.

    Lines are pre-aggregated on the trip key to avoid skew; a window would put all lines of a very large trip in one task.
    """
    flagged_counts = (
        flagged_lines.where("flagged")
        .groupBy(*TRIP_KEY)
        .agg(count("*").alias("flagged_lines"))
    )
    amount_per_line = col("tot_zona") / col("flagged_lines")
    return settlements.join(flagged_counts, TRIP_KEY, "left").withColumn(
        "zone_per_line", amount_per_line
    )


def with_zone_share(lines: DataFrame) -> DataFrame:
    """Allocate the zone surcharge to flagged lines. Only closed lines get a share, so part may remain unallocated."""
    share = when(col("flagged") & col("closed"), col("zone_per_line")).otherwise(0.0)
    return lines.withColumn("zone_share", share)


def with_piece_amounts(settlements: DataFrame, rules: FreightRules) -> DataFrame:
    """Add each trip's minimum, day rate and productivity amounts per closed piece; null if it has no closed pieces.

    Earnings are topped up to a minimum for small vehicles and to a day rate for large ones. The minimum excludes only
    an exact match on `CHASIS`, while the day rate uses a prefix match. A longer chassis name can therefore receive
    both, which matches the historical cost reports.
    """
    vehicle = col("vehicle")
    minimum_flag = col("cal_min")
    is_waived = minimum_flag.eqNullSafe("NO")
    payable = or_zero("tot_a_pagar")
    top_up = payable - or_zero("tot_pagado")

    minimum_mode = (
        when(~vehicle.isin(LARGE_VAN, CHASSIS), minimum_flag)
        .when((vehicle == LARGE_VAN) & is_waived, "NO")
        .otherwise(_NO_MINIMUM_DEFINED)
    )
    minimum_top_up = when(
        is_in_codes(minimum_mode, ("NO", _NO_MINIMUM_DEFINED)), 0.0
    ).otherwise(top_up)
    day_rate = (
        when(is_waived, None)
        .when(
            vehicle.startswith(CHASSIS),
            payable - total("tot_liqui", "peaje", "tot_zona"),
        )
        .when(vehicle == LARGE_VAN, top_up)
    )
    return settlements.withColumns(
        {
            "minimum_mode": minimum_mode,
            "minimum_per_piece": try_divide(minimum_top_up, "piezas"),
            "day_rate": day_rate,
            "day_rate_per_piece": try_divide(day_rate, "piezas"),
            "productivity_per_piece": _compute_productivity_per_piece(rules),
        }
    )


def _compute_productivity_per_piece(rules: FreightRules) -> Column:
    """Return the productivity bonus or penalty per piece, or zero for trips on a fixed minimum or chassis day rate.

    The payable amount already includes the adjustment, so it is back-calculated: a 10% bonus is 0.10/1.10 of the pay.
    """
    vehicle = col("vehicle")
    productivity = col("productivity")
    uses_eased_band = (col("fecha_caratula") >= rules.eased_from) & ~is_in_codes(
        upper("prov_codigo"), rules.strict_branches
    )
    penalty_threshold, bonus_threshold = (
        when(uses_eased_band, eased).otherwise(strict)
        for eased, strict in zip(rules.eased_band, rules.strict_band)
    )
    rate = rules.productivity_rate
    adjustment_fraction = (
        when(productivity >= bonus_threshold, rate / (1 + rate))
        .when(productivity >= penalty_threshold, 0.0)
        .when(productivity < penalty_threshold, -rate / (1 - rate))
    )
    has_fixed_pay = vehicle.startswith(CHASSIS) | (
        (col("cal_min") == "SI") & ~vehicle.eqNullSafe(LARGE_VAN)
    )
    return when(has_fixed_pay, 0.0).otherwise(
        try_divide(or_zero("tot_a_pagar") * adjustment_fraction, "piezas")
    )


def with_piece_shares(lines: DataFrame) -> DataFrame:
    """Allocate the trip's per-piece amounts to closed lines, weighting productivity by the line's paid fraction."""

    def zero_unless_closed(amount: Column) -> Column:
        return when(col("closed"), amount).otherwise(0.0)

    is_missing_header = col("id_liquidacion").isNull()
    return lines.withColumns(
        {
            "minimum_mode": when(is_missing_header, _NO_MINIMUM_DEFINED).otherwise(
                col("minimum_mode")
            ),
            "minimum_share": zero_unless_closed(col("minimum_per_piece")),
            "day_rate_share": zero_unless_closed(col("day_rate_per_piece")),
            "productivity_share": zero_unless_closed(
                col("productivity_per_piece") * or_zero("p_pagado")
            ),
        }
    )


def with_surcharges(lines: DataFrame, rules: FreightRules) -> DataFrame:
    """Itemize the five surcharges included in each line's cost. An applicable surcharge is null if the cost is null."""
    base_rate = col("tarifa_base")
    cost = col("costo_paq")
    paid_fraction = or_zero("p_pagado")
    is_absent = col("chk_codigo") == RECIPIENT_ABSENT
    visit_rate = when(is_absent, base_rate * rules.absent_rate).otherwise(base_rate)
    product_rate = when(
        col("id_producto") == rules.parcel_product, base_rate
    ).otherwise(base_rate * rules.postal_rate)

    def compute_surcharge(condition: Column, amount: Column) -> Column:
        return when(condition, when(cost > 0, amount).when(cost <= 0, 0.0)).otherwise(
            0.0
        )

    return lines.withColumns(
        {
            "insurer": compute_surcharge(
                _is_insurer(rules),
                when(is_absent, cost).otherwise(base_rate) * rules.insurer_rate,
            ),
            "heavy": compute_surcharge(_is_heavy(rules), visit_rate * rules.heavy_rate),
            "agency": compute_surcharge(
                col("legajo_nro").startswith(rules.agency_prefix),
                cost * rules.agency_rate * paid_fraction,
            ),
            "absent": compute_surcharge(
                is_absent, product_rate * rules.absent_rate * paid_fraction
            ),
            "pharma": compute_surcharge(
                _is_pharma(), visit_rate * rules.pharma_rate * paid_fraction
            ),
        }
    )


def with_classes(lines: DataFrame, rules: FreightRules) -> DataFrame:
    """Classify each line by `parcel_type` and commercial `segment`, using the first matching rule."""
    postal_or_insurer = when(col("id_producto") != rules.parcel_product, "Postal").when(
        _is_insurer(rules), "Insurer"
    )
    parcel_type = (
        postal_or_insurer.when(_is_pharma(), "Farma")
        .when(_is_heavy(rules), "PQ Grande")
        .otherwise("PQ Chico")
    )
    segment = (
        postal_or_insurer.when(
            is_in_codes("id_shipper", rules.marketplace_shippers), "Marketplace"
        )
        .when(is_in_codes("id_shipper", rules.cross_border_shippers), "CrossBorder")
        .when(_is_pharma(), "Salud")
        .when(is_in_codes("id_shipper", rules.bulky_shippers), "Bigger")
        .otherwise("Logística")
    )
    return lines.withColumns({"parcel_type": parcel_type, "segment": segment})


def _is_insurer(rules: FreightRules) -> Column:
    return is_in_codes("id_shipper", rules.insurer_shippers)


def _is_heavy(rules: FreightRules) -> Column:
    return col("peso_utiliza") >= rules.heavy_kg


def _is_pharma() -> Column:
    return col("farma") == "SI"
