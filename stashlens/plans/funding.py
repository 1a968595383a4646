"""Plan funding status. A plan with any inflow is funded, regardless of its balance or state."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.functions import rules
from stashlens.functions.dates import as_of_date, days_between
from stashlens.functions.money import exact_sum
from stashlens.operators.skew import HotKeys, salted_lookup_join
from stashlens.sources.tables import LEDGER, PLANS, read_tables


def plan_activity(txns: DataFrame) -> DataFrame:
    """Aggregate the ledger to one row per plan. Spark prunes any unused aggregate columns."""
    inflow_at = F.when(rules.is_inflow(), F.col("txn_at"))
    return (
        txns.filter(rules.all_not_null("plan_id"))
        .groupBy("plan_id")
        .agg(
            F.count_if(rules.is_inflow()).alias("inflow_count"),
            F.count_if(rules.is_unsettled()).alias("attempt_count"),
            F.min(inflow_at).alias("first_inflow_at"),
            F.max(inflow_at).alias("last_inflow_at"),
            exact_sum(F.col("amount_minor")).alias("balance_minor"),
        )
    )


def with_activity(plans: DataFrame, txns: DataFrame) -> DataFrame:
    """Add the ``plan_activity`` columns (null for plans with no transactions) and ``is_funded``."""
    return plans.join(plan_activity(txns), "plan_id", "left").withColumn(
        "is_funded", F.zeroifnull("inflow_count") > 0
    )


def with_plan_type(
    df: DataFrame, plans: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add the product ``type`` of each row's plan, defaulting to unknown for unmatched rows."""
    plan_types = plans.filter(rules.is_savings() | rules.is_investment()).select(
        "plan_id", rules.plan_type().alias("type")
    )
    return salted_lookup_join(df, plan_types, "plan_id", hot=hot).fillna(
        {"type": rules.UNKNOWN}
    )


def funded_plans(plans: DataFrame, txns: DataFrame) -> DataFrame:
    """Return plans with at least one inflow, normalizing both product flags to 0 or 1."""
    funded_plan_ids = txns.filter(rules.is_inflow()).select("plan_id").distinct()
    return plans.join(funded_plan_ids, "plan_id", "left_semi").select(
        "plan_id",
        "owner_id",
        rules.is_savings().cast("int").alias("is_savings"),
        rules.is_investment().cast("int").alias("is_investment"),
    )


def never_funded_plans(
    plans: DataFrame, txns: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Return plans with no inflows, with their age and count of failed or pending payments."""
    return (
        with_activity(plans, txns)
        .filter(~F.col("is_funded"))
        .select(
            "plan_id",
            "owner_id",
            days_between(as_of_date(run_date), "created_at").alias("age_days"),
            F.zeroifnull("attempt_count").alias("attempt_count"),
        )
    )


def run_funded_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the plans that have received at least one deposit."""
    return funded_plans(*read_tables(spark, data_dir, PLANS, LEDGER))


def run_never_funded_plans(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """List the plans still waiting for a first deposit, to follow up on stalled sign-ups."""
    return never_funded_plans(*read_tables(spark, data_dir, PLANS, LEDGER), run_date)
