"""Customer lifetime value (CLV): profit projected over a horizon at the historical deposit rate.

CLV is inflows per month of tenure, times the horizon in months, times the margin on the mean
inflow. The inflow count cancels out, so CLV is computed from the exact sum of inflows. Churn and
discounting are not modelled; see ``stashlens.models`` for versions that include them.
"""

from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.customers.deposits import inflow_totals
from stashlens.customers.frequency import owner_activity, default_frequency_tier
from stashlens.defaults import HORIZON_MONTHS, MARGIN
from stashlens.functions import rules
from stashlens.functions.dates import complete_months, start_of_day
from stashlens.functions.money import MONEY, annualised_profit
from stashlens.operators.ordered import (
    OrderedGroups,
    group_sum,
    running_max,
    running_sum,
)
from stashlens.operators.quantiles import cumulative_distribution, quantile
from stashlens.sources.tables import (
    CUSTOMERS,
    LEDGER,
    key_by_customer_id,
    read_as_stored,
    read_tables,
)
from stashlens.workspace import materialize


def tenure_months(run_date: date | None) -> Column:
    """Return complete months from signup to the start of the run date; negative if signup is later."""
    return complete_months(F.col("joined_at"), start_of_day(run_date))


def estimated_clv(run_date: date | None) -> Column:
    """Compute CLV from ``joined_at`` and ``deposits_minor`` with the default margin and horizon."""
    clv = annualised_profit(F.col("deposits_minor"), tenure_months(run_date))
    return clv.alias("estimated_clv")


def customer_tenure(customers: DataFrame, run_date: date | None = None) -> DataFrame:
    """Return each customer's display name and tenure in months."""
    return customers.select(
        "customer_id",
        rules.full_name().alias("name"),
        tenure_months(run_date).alias("tenure_months"),
    )


def customer_lifetime_value(
    customers: DataFrame,
    txns: DataFrame,
    run_date: date | None = None,
    margin: Decimal = MARGIN,
    horizon_months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Return each customer's CLV, highest first; 0.00 with no inflows or under a month of tenure.

    The run date only affects tenure. Inflows are included regardless of their date.
    """
    clv = annualised_profit(
        F.col("deposits_minor"), F.col("tenure_months"), margin, horizon_months
    )
    return (
        customer_tenure(customers, run_date)
        .join(key_by_customer_id(inflow_totals(txns)), "customer_id", "left")
        .select(
            "customer_id",
            "name",
            "tenure_months",
            F.zeroifnull("inflow_count").alias("total_transactions"),
            clv.alias("estimated_clv"),
        )
        .orderBy(F.desc("estimated_clv"), "customer_id")
    )


def clv_ranking(
    customers: DataFrame, txns: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Return each customer's row number, rank, decile and cumulative share of total CLV."""
    clv_df = materialize(
        customers.join(
            key_by_customer_id(inflow_totals(txns)), "customer_id", "left"
        ).select("customer_id", estimated_clv(run_date))
    )
    clv = F.col("estimated_clv")
    position = F.col("clv_position")
    # The running max of this struct is the first row of the current tie, whose position is the rank.
    tie_start = F.struct("descending", (-position).alias("negated_position"))
    ranked = (
        OrderedGroups.of(
            clv_df.withColumn("descending", -clv), [], ["descending", "customer_id"]
        )
        .with_columns(
            clv_position=running_sum(F.lit(1)),
            value_so_far=running_sum(clv),
            customer_count=group_sum(F.lit(1)),
            total_value=group_sum(clv),
        )
        .with_columns(tie_start=running_max(tie_start))
        .rows()
    )
    return ranked.select(
        "customer_id",
        "estimated_clv",
        "clv_position",
        (-F.col("tie_start.negated_position")).alias("clv_rank"),
        F.expr("1 + (10 * (clv_position - 1)) div customer_count")
        .cast("int")
        .alias("decile"),
        F.try_divide(F.col("value_so_far").cast("double"), "total_value").alias(
            "cumulative_share"
        ),
    )


def clv_by_frequency_tier(
    customers: DataFrame, txns: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Compute total, exact median and exact 90th percentile CLV by frequency tier and signup year."""
    group_cols = ["frequency_category", "join_year"]
    clv_df = customers.join(
        key_by_customer_id(owner_activity(txns)), "customer_id", "left"
    ).select(
        default_frequency_tier().alias("frequency_category"),
        F.year("joined_at").alias("join_year"),
        estimated_clv(run_date),
    )
    clv = F.col("estimated_clv")
    return (
        cumulative_distribution(clv_df, group_cols, "estimated_clv")
        .groupBy(*group_cols)
        .agg(
            F.sum("rows_at").alias("customer_count"),
            F.sum(clv * F.col("rows_at")).cast(MONEY).alias("total_clv"),
            quantile(clv, Fraction(1, 2)).alias("median_clv"),
            quantile(clv, Fraction(9, 10)).alias("p90_clv"),
        )
    )


def run_customer_tenure(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Report each customer's tenure as of the run date, which defaults to today."""
    return customer_tenure(CUSTOMERS.read(spark, data_dir), run_date)


def run_customer_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = None,
    margin: Decimal = MARGIN,
    horizon_months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Report each customer's estimated CLV, highest first."""
    customers, txns = read_as_stored(spark, data_dir, CUSTOMERS, LEDGER)
    return customer_lifetime_value(customers, txns, run_date, margin, horizon_months)


def run_clv_ranking(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Rank all customers by CLV to show how concentrated it is."""
    return clv_ranking(*read_tables(spark, data_dir, CUSTOMERS, LEDGER), run_date)


def run_clv_by_frequency_tier(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Compare CLV across frequency tiers within each signup year."""
    return clv_by_frequency_tier(
        *read_tables(spark, data_dir, CUSTOMERS, LEDGER), run_date
    )
