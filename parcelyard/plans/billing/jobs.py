"""Entry points of the billing domain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelyard.plans.billing import invoices
from parcelyard.plans.freight.allocation import compute_line_costs
from parcelyard.plans.freight.trips import exclude_test_accounts
from parcelyard.rules import DEFAULT_RULES, Rules
from parcelyard.sources.extracts import ExtractReader


def shipper_margin(
    spark: SparkSession, source_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report revenue minus allocated delivery cost per shipper, by the month in which the parcels were carried."""
    extracts = ExtractReader(spark, source_dir)
    lines = _read_parcel_lines(extracts, rules)
    costs = compute_line_costs(
        extracts.table("trip_headers"), lines, extracts.lists, rules.freight
    )
    return invoices.calculate_margins(extracts.table("parcel_charges"), costs, lines)


def billing_reconciliation(
    spark: SparkSession, source_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the parcels whose freight was never billed, billed twice, or billed without a delivery or return."""
    extracts = ExtractReader(spark, source_dir)
    return invoices.find_billing_discrepancies(
        extracts.table("parcel_charges"), _read_parcel_lines(extracts, rules)
    )


def _read_parcel_lines(extracts: ExtractReader, rules: Rules) -> DataFrame:
    return exclude_test_accounts(extracts.table("parcel_lines"), rules.freight)
