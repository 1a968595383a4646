"""Frequency tier stability across rate definitions and across years."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stashlens.customers.frequency import owner_activity, default_frequency_tier
from stashlens.customers.value import tenure_months
from stashlens.functions import rules
from stashlens.functions.dates import as_of_date
from stashlens.operators.months import aggregate_with_active_months
from stashlens.sources.tables import CUSTOMERS, LEDGER, key_by_owner_id, read_tables

# Maps (row basis, month basis) to the rate's (numerator, denominator) columns.
RATE_DEFINITIONS = {
    ("all", "active"): ("txn_count", "active_months"),
    ("all", "tenure"): ("txn_count", "tenure"),
    ("inflows", "active"): ("inflow_count", "inflow_months"),
    ("inflows", "tenure"): ("inflow_count", "tenure"),
}


def frequency_rule_comparison(
    customers: DataFrame, txns: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Count customers per tier under four rate definitions, and those outside their standard tier."""
    tier_structs = [
        F.struct(
            F.lit(row_basis).alias("row_basis"),
            F.lit(month_basis).alias("month_basis"),
            default_frequency_tier(count_col, months_col).alias("frequency_category"),
        )
        for (row_basis, month_basis), (
            count_col,
            months_col,
        ) in RATE_DEFINITIONS.items()
    ]
    is_reclassified = F.col("frequency_category") != F.col("standard")
    return (
        key_by_owner_id(customers)
        .withColumn("tenure", tenure_months(run_date))
        .join(owner_activity(txns), "owner_id", "left")
        .withColumn("standard", default_frequency_tier())
        .select("standard", F.inline(F.array(*tier_structs)))
        .groupBy("row_basis", "month_basis", "frequency_category")
        .agg(
            F.count("*").alias("customer_count"),
            F.count_if(is_reclassified).alias("moved_count"),
        )
    )


def frequency_tier_migration(
    customers: DataFrame, txns: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Count customers per year-over-year tier transition, through the last complete year."""
    dated_txns = txns.filter(rules.all_not_null("txn_at")).withColumn(
        "year", F.year("txn_at")
    )
    yearly_tiers = (
        aggregate_with_active_months(
            dated_txns,
            ["owner_id", "year"],
            {"txn_count": F.count("*")},
            {"active_months": F.lit(True)},
        )
        .withColumn("tier", default_frequency_tier())
        .join(key_by_owner_id(customers), "owner_id", "left_semi")
    )
    year = F.col("year")
    tier = F.col("tier")
    inactive_tier = F.lit(rules.NO_ACTIVITY)
    window = Window.partitionBy("owner_id").orderBy("year")
    adjacent_year_cols = {
        "tier_before": F.when(
            F.lag(year).over(window) == year - 1, F.lag(tier).over(window)
        ),
        "goes_on": F.lead(year).over(window).eqNullSafe(year + 1),
    }
    # Emit a transition into each active year, plus a transition out if the next year is inactive.
    transition_in = F.struct(year, F.coalesce("tier_before", inactive_tier), tier)
    transition_out = F.when(~F.col("goes_on"), F.struct(year + 1, tier, inactive_tier))
    schema = "struct<to_year:int, from_tier:string, to_tier:string>"
    return (
        yearly_tiers.withColumns(adjacent_year_cols)
        .select(
            F.inline(F.array(transition_in.cast(schema), transition_out.cast(schema)))
        )
        .filter(F.col("to_year") < F.year(as_of_date(run_date)))
        .groupBy("to_year", "from_tier", "to_tier")
        .agg(F.count("*").alias("customer_count"))
    )


def run_frequency_rule_comparison(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Show how frequency tiers change when counting only inflows or including inactive months."""
    return frequency_rule_comparison(
        *read_tables(spark, data_dir, CUSTOMERS, LEDGER), run_date
    )


def run_frequency_tier_migration(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Count customers who move up, move down or stay in the same tier year over year."""
    return frequency_tier_migration(
        *read_tables(spark, data_dir, CUSTOMERS, LEDGER), run_date
    )
