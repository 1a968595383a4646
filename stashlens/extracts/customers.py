"""Customer- and owner-level extracts and aggregates."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.customers.deposits import deposit_totals, inflow_totals
from stashlens.customers.frequency import monthly_activity, monthly_rate
from stashlens.customers.holdings import plan_counts
from stashlens.customers.value import tenure_months
from stashlens.defaults import MINOR_PER_MAJOR
from stashlens.functions import rules
from stashlens.functions.money import safe_divide
from stashlens.plans.funding import funded_plans
from stashlens.sources.published import replace_table
from stashlens.sources.tables import (
    CUSTOMERS,
    LEDGER,
    PLANS,
    SNAPSHOT,
    key_by_customer_id,
    read_tables,
)
from stashlens.workspace import job_folder


def _full_name() -> Column:
    return rules.full_name().alias("name")


def _count_per_customer(df: DataFrame, count_col: str) -> DataFrame:
    return (
        key_by_customer_id(df).groupBy("customer_id").agg(F.count("*").alias(count_col))
    )


def _depositor_ids(txns: DataFrame) -> DataFrame:
    return (
        key_by_customer_id(txns)
        .filter(rules.is_inflow())
        .select("customer_id")
        .distinct()
    )


def run_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's display name."""
    return CUSTOMERS.read(spark, data_dir).select("customer_id", _full_name())


def run_customer_directory(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish customer names and signup timestamps as a table for downstream systems."""
    directory = CUSTOMERS.read(spark, data_dir).select(
        "customer_id", _full_name(), "joined_at"
    )
    return replace_table(directory, job_folder(spark, output_dir, "customer_directory"))


def run_depositing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers with at least one deposit."""
    depositors = _depositor_ids(LEDGER.read(spark, data_dir))
    return run_customer_names(spark, data_dir).join(
        depositors, "customer_id", "left_semi"
    )


def run_customers_without_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers with no deposits."""
    depositors = _depositor_ids(LEDGER.read(spark, data_dir))
    return run_customer_names(spark, data_dir).join(
        depositors, "customer_id", "left_anti"
    )


def run_customer_transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per customer, including customers with none."""
    counts = _count_per_customer(LEDGER.read(spark, data_dir), "txn_count")
    customer_names = run_customer_names(spark, data_dir)
    return customer_names.join(counts, "customer_id", "left").fillna({"txn_count": 0})


def run_depositor_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name, plan count and total deposits for customers with both plans and deposits."""
    customers, plans, txns = read_tables(spark, data_dir, *SNAPSHOT)
    return (
        customers.select("customer_id", _full_name())
        .join(_count_per_customer(plans, "plan_count"), "customer_id")
        .join(key_by_customer_id(deposit_totals(txns)), "customer_id")
    )


def run_largest_depositors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all owners by their total deposits, largest first."""
    totals = deposit_totals(LEDGER.read(spark, data_dir)).filter(
        rules.all_not_null("owner_id")
    )
    return totals.orderBy(F.desc("total_deposits"), "owner_id")


def run_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the owners who hold each combination of funded savings and investment plans."""
    plans, txns = read_tables(spark, data_dir, PLANS, LEDGER)
    return (
        plans.filter(rules.all_not_null("owner_id"))
        .transform(funded_plans, txns)
        .transform(plan_counts)
        .groupBy("savings_count", "investment_count")
        .agg(F.count("*").alias("owner_count"))
    )


def run_owner_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions, non-null amounts and non-null timestamps per owner."""
    count_cols = {
        "txn_count": "txn_id",
        "with_amount": "amount_minor",
        "with_time": "txn_at",
    }
    by_owner = LEDGER.read(spark, data_dir).groupBy("owner_id")
    return by_owner.agg(
        *(F.count(column).alias(name) for name, column in count_cols.items())
    )


def run_owner_plan_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct plans each owner has deposited into and those they have withdrawn from."""
    conditions = {
        "plans_paid_into": rules.is_inflow(),
        "plans_drawn_on": rules.is_withdrawal(),
    }
    # Aggregate in two stages: two distinct counts in one aggregation would duplicate every row.
    return (
        LEDGER.read(spark, data_dir)
        .filter(rules.all_not_null("plan_id"))
        .groupBy("owner_id", "plan_id")
        .agg(
            *(
                F.bool_or(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .groupBy("owner_id")
        .agg(*(F.count_if(name).alias(name) for name in conditions))
    )


def run_owner_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each owner's latest transaction of any type."""
    by_owner = LEDGER.read(spark, data_dir).groupBy("owner_id")
    return by_owner.agg(F.max("txn_at").alias("last_seen_at"))


def run_owner_display_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's monthly transaction rate, rounded to one decimal place for display."""
    display_rate = F.round("rate", 1).cast("decimal(20,1)")
    return monthly_rate(LEDGER.read(spark, data_dir)).select(
        "owner_id", display_rate.alias("rate")
    )


def run_yearly_mean_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transactions per active month, averaged across active owners for each year."""
    return (
        monthly_activity(
            LEDGER.read(spark, data_dir).filter(rules.all_not_null("owner_id"))
        )
        .groupBy("tx_year", "owner_id")
        .agg(F.avg("txn_count").alias("rate"))
        .groupBy("tx_year")
        .agg(F.count("*").alias("owner_count"), F.avg("rate").alias("mean_rate"))
    )


def run_signups_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer signups per year."""
    by_year = CUSTOMERS.read(spark, data_dir).groupBy(
        F.year("joined_at").alias("join_year")
    )
    return by_year.agg(F.count("*").alias("customer_count"))


def run_deposits_per_tenure_month(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Return each customer's deposits per complete month of tenure; 0 if tenure is under a month."""
    customers, txns = read_tables(spark, data_dir, CUSTOMERS, LEDGER)
    monthly_deposits = safe_divide(
        F.col("deposits_minor"), tenure_months(run_date) * MINOR_PER_MAJOR, 2
    )
    return customers.join(
        key_by_customer_id(inflow_totals(txns)), "customer_id", "left"
    ).select("customer_id", monthly_deposits.alias("monthly_deposits"))
