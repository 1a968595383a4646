"""Funded product holdings per customer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.customers.deposits import deposit_totals
from stashlens.functions import rules
from stashlens.functions.money import MONEY
from stashlens.plans.funding import funded_plans, with_activity
from stashlens.sources.tables import (
    LEDGER,
    PLANS,
    SNAPSHOT,
    key_by_owner_id,
    read_as_stored,
    read_tables,
)


def funded_plan_counts() -> list[Column]:
    """Return aggregate expressions that count funded plans by type in ``with_activity`` output."""
    return [
        F.count_if(F.col("is_funded") & rules.is_savings()).alias("savings_count"),
        F.count_if(F.col("is_funded") & rules.is_investment()).alias(
            "investment_count"
        ),
    ]


def plan_counts(
    funded: DataFrame, min_savings: int = 1, min_investments: int = 1
) -> DataFrame:
    """Count each owner's ``funded_plans`` by type and flag owners who meet both minimums."""
    n_savings = F.count_if(rules.is_savings())
    n_investments = F.count_if(rules.is_investment())
    return funded.groupBy("owner_id").agg(
        n_savings.alias("savings_count"),
        n_investments.alias("investment_count"),
        ((n_savings >= min_savings) & (n_investments >= min_investments)).alias(
            "is_multi_product"
        ),
    )


def multi_product_owners(
    funded: DataFrame, min_savings: int = 1, min_investments: int = 1
) -> DataFrame:
    """Return owners whose ``funded_plans`` meet the minimum for both plan types.

    A plan flagged as both savings and investment counts toward each type.
    """
    counts = plan_counts(funded, min_savings, min_investments)
    return counts.filter("is_multi_product").drop("is_multi_product")


def high_value_customers(
    customers: DataFrame,
    plans: DataFrame,
    txns: DataFrame,
    min_savings: int = 1,
    min_investments: int = 1,
) -> DataFrame:
    """Return multi-product customers with deposits of their own, sorted by total descending."""
    return (
        multi_product_owners(funded_plans(plans, txns), min_savings, min_investments)
        .join(deposit_totals(txns), "owner_id")
        .join(key_by_owner_id(customers), "owner_id")
        .select(
            "owner_id",
            rules.full_name().alias("name"),
            "savings_count",
            "investment_count",
            "total_deposits",
        )
        .orderBy(F.desc("total_deposits"), "owner_id")
    )


def cross_sell_candidates(
    customers: DataFrame, plans: DataFrame, txns: DataFrame
) -> DataFrame:
    """Return customers with one funded product, flagging those with an open plan of the other."""
    holdings = (
        with_activity(plans, txns.filter(rules.is_inflow()))
        .groupBy("owner_id")
        .agg(
            *funded_plan_counts(),
            F.bool_or(rules.is_open() & rules.is_savings()).alias("has_open_savings"),
            F.bool_or(rules.is_open() & rules.is_investment()).alias(
                "has_open_investment"
            ),
        )
    )
    is_saver = F.col("savings_count") > 0
    is_investor = F.col("investment_count") > 0
    has_unfunded_plan = F.when(is_saver, F.col("has_open_investment")).otherwise(
        F.col("has_open_savings")
    )
    return (
        holdings.filter(is_saver != is_investor)
        .join(key_by_owner_id(customers), "owner_id", "left_semi")
        .join(deposit_totals(txns), "owner_id", "left")
        .select(
            F.col("owner_id").alias("customer_id"),
            F.when(is_saver, rules.INVESTMENT)
            .otherwise(rules.SAVINGS)
            .alias("missing_type"),
            F.greatest("savings_count", "investment_count").alias("funded_count"),
            has_unfunded_plan.alias("has_unfunded_plan"),
            F.zeroifnull("total_deposits").cast(MONEY).alias("total_deposits"),
        )
    )


def run_plan_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_savings: int = 1,
    min_investments: int = 1
) -> DataFrame:
    """Count each owner's funded savings and investment plans."""
    funded = funded_plans(*read_tables(spark, data_dir, PLANS, LEDGER))
    return plan_counts(funded, min_savings, min_investments)


def run_multi_product_owners(
    spark: SparkSession,
    data_dir: str,
    *,
    min_savings: int = 1,
    min_investments: int = 1
) -> DataFrame:
    """List owners with both funded savings and funded investment plans."""
    funded = funded_plans(*read_tables(spark, data_dir, PLANS, LEDGER))
    return multi_product_owners(funded, min_savings, min_investments)


def run_high_value_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    min_savings: int = 1,
    min_investments: int = 1
) -> DataFrame:
    """Report customers who both save and invest, sorted by total deposits descending."""
    tables = read_as_stored(spark, data_dir, *SNAPSHOT)
    return high_value_customers(*tables, min_savings, min_investments)


def run_cross_sell_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List single-product customers and the product to cross-sell to each."""
    return cross_sell_candidates(*read_tables(spark, data_dir, *SNAPSHOT))
