"""Plan-level extracts and aggregates."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.defaults import HORIZON_MONTHS, MARGIN, MINOR_PER_MAJOR
from stashlens.functions import rules
from stashlens.functions.dates import (
    as_of_date,
    complete_months,
    days_between,
    start_of_day,
)
from stashlens.functions.money import (
    annualised_profit,
    exact_sum,
    safe_divide,
    to_major_units,
)
from stashlens.operators.skew import salted_lookup_join
from stashlens.plans.funding import plan_activity, with_activity
from stashlens.plans.inactivity import idle_since, last_inflow
from stashlens.sources.tables import (
    CUSTOMERS,
    LEDGER,
    PLANS,
    key_by_owner_id,
    read_tables,
)


def _age_months(run_date: date) -> Column:
    return complete_months(F.col("created_at"), start_of_day(run_date)).alias(
        "age_months"
    )


def run_closed_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the savings and investment plans that are marked as archived or deleted."""
    is_closed = (F.col("is_archived") == 1) | (F.col("is_deleted") == 1)
    is_known_product = rules.is_savings() | rules.is_investment()
    return PLANS.read(spark, data_dir).filter(is_known_product & is_closed)


def run_plan_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each plan to its owner's name, excluding plans with no matching customer."""
    customers, plans = read_tables(spark, data_dir, CUSTOMERS, PLANS)
    plan_types = plans.select("plan_id", "owner_id", rules.plan_type().alias("type"))
    owner_names = key_by_owner_id(customers).select(
        "owner_id", rules.full_name().alias("name")
    )
    return salted_lookup_join(plan_types, owner_names, "owner_id", "inner")


def run_plan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inflow count and balance of each plan in the ledger."""
    balance = to_major_units(F.col("balance_minor")).alias("balance")
    return plan_activity(LEDGER.read(spark, data_dir)).select(
        "plan_id", "inflow_count", balance
    )


def run_overdrawn_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List plans with a negative balance."""
    return run_plan_totals(spark, data_dir).filter(F.col("balance") < 0)


def run_mean_deposit_per_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean deposit of each known, funded plan, rounded once to six decimal places."""
    plans, txns = read_tables(spark, data_dir, PLANS, LEDGER)
    total = exact_sum(F.col("amount_minor"))
    mean = safe_divide(total, F.count("*") * MINOR_PER_MAJOR, places=6)
    mean_deposits = (
        txns.filter(rules.is_inflow()).groupBy("plan_id").agg(mean.alias("avg_inflow"))
    )
    return mean_deposits.join(plans, "plan_id", "left_semi")


def run_plan_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all plans sorted by owner, then newest first, with null owners and dates last."""
    plans = PLANS.read(spark, data_dir).select("owner_id", "created_at", "plan_id")
    return plans.orderBy(F.asc_nulls_last("owner_id"), F.desc("created_at"), "plan_id")


def run_plans_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plans by product, in report order: savings, investment, unknown."""
    by_product = PLANS.read(spark, data_dir).groupBy(rules.plan_type().alias("type"))
    counts = by_product.agg(F.count("*").alias("plan_count"))
    return counts.orderBy(rules.label_sort_key(F.col("type"), rules.PRODUCTS))


def run_archive_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each plan's archived flag to a label, marking anything other than 0 or 1 as invalid."""
    state = rules.map_labels(
        F.col("is_archived"), {0: "live", 1: "archived"}, default="invalid"
    )
    return PLANS.read(spark, data_dir).select("plan_id", state.alias("archive_state"))


def run_plan_idle_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's last inflow time, falling back to creation time. Includes closed plans."""
    plans, txns = read_tables(spark, data_dir, PLANS, LEDGER)
    plans_with_last_inflow = plans.join(last_inflow(txns), "plan_id", "left")
    return plans_with_last_inflow.select("plan_id", idle_since().alias("idle_since"))


def run_plans_opened_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plans opened on each day."""
    by_day = PLANS.read(spark, data_dir).groupBy(
        F.to_date("created_at").alias("opened_on")
    )
    return by_day.agg(F.count("*").alias("plan_count"))


def run_plan_age_days(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Return each plan's age in calendar days."""
    age = days_between(as_of_date(run_date), "created_at")
    return PLANS.read(spark, data_dir).select("plan_id", age.alias("age_days"))


def run_plan_age_months(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Return each plan's age in complete months."""
    return PLANS.read(spark, data_dir).select("plan_id", _age_months(run_date))


def run_plan_annual_profit(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = None,
    margin: Decimal = MARGIN,
    horizon_months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Project each plan's profit using the customer lifetime value formula."""
    plans, txns = read_tables(spark, data_dir, PLANS, LEDGER)
    deposits = (
        txns.filter(rules.is_inflow())
        .groupBy("plan_id")
        .agg(exact_sum(F.col("amount_minor")).alias("deposits_minor"))
    )
    profit = annualised_profit(
        F.col("deposits_minor"), _age_months(run_date), margin, horizon_months
    )
    return plans.join(deposits, "plan_id", "left").select(
        "plan_id", profit.alias("annual_profit")
    )


def run_plan_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of deposit attempts that failed for each plan."""
    total_attempts = F.col("attempt_count") + F.col("inflow_count")
    failed_percent = F.try_divide(
        F.col("attempt_count").cast("decimal(19,0)") * 100, total_attempts
    )
    return with_activity(*read_tables(spark, data_dir, PLANS, LEDGER)).select(
        "plan_id", failed_percent.cast("decimal(10,2)").alias("failed_percent")
    )
