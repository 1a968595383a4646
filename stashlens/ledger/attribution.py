"""Payer and receiver attribution: deposit totals are attributed by payer, holdings by plan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.functions import rules
from stashlens.functions.money import exact_sum, to_major_units
from stashlens.operators.skew import find_hot_keys, salted_lookup_join
from stashlens.sources.tables import LEDGER, PLANS, read_tables


def inflows_by_plan_and_payer(plans: DataFrame, txns: DataFrame) -> DataFrame:
    """Sum inflows by plan and ``payer``, adding the plan's owner, if any, as ``receiver``."""
    deposits = (
        txns.filter(rules.is_inflow())
        .groupBy("plan_id", F.col("owner_id").alias("payer"))
        .agg(exact_sum(F.col("amount_minor")).alias("deposits_minor"))
    )
    receivers = plans.select("plan_id", F.col("owner_id").alias("receiver"))
    return salted_lookup_join(
        deposits, receivers, "plan_id", hot=find_hot_keys(txns, "plan_id")
    )


def owner_attribution_gap(plans: DataFrame, txns: DataFrame) -> DataFrame:
    """Return owners whose payer and receiver attributions differ, with the reconciling amounts."""

    def build_leg(party_col: str, counterparty_col: str, is_payer: bool) -> Column:
        return F.struct(
            F.col(party_col).alias("owner_id"),
            F.col(counterparty_col).alias("other"),
            F.lit(is_payer).alias("pays"),
        )

    def sum_deposits_if(condition: Column) -> Column:
        return to_major_units(
            F.zeroifnull(F.sum(F.when(condition, F.col("deposits_minor"))))
        )

    legs = F.array(
        build_leg("payer", "receiver", True), build_leg("receiver", "payer", False)
    )
    is_payer = F.col("pays")
    counterparty = F.col("other")
    is_own_plan = counterparty.eqNullSafe(F.col("owner_id"))
    return (
        inflows_by_plan_and_payer(plans, txns)
        .select("deposits_minor", F.inline(legs))
        .filter(rules.all_not_null("owner_id"))
        .groupBy("owner_id")
        .agg(
            sum_deposits_if(is_payer).alias("paid"),
            sum_deposits_if(~is_payer).alias("received"),
            sum_deposits_if(is_payer & ~is_own_plan & counterparty.isNotNull()).alias(
                "paid_to_others"
            ),
            sum_deposits_if(is_payer & counterparty.isNull()).alias("paid_unplaced"),
            sum_deposits_if(~is_payer & ~is_own_plan).alias("received_from_others"),
        )
        .filter(
            F.greatest("paid_to_others", "paid_unplaced", "received_from_others") > 0
        )
    )


def run_owner_attribution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """List owners whose totals depend on whether deposits are credited to payer or plan owner."""
    return owner_attribution_gap(*read_tables(spark, data_dir, PLANS, LEDGER))
