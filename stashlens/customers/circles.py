"""Households and savings circles: owners linked by paying into each other's plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.customers.deposits import inflow_totals
from stashlens.functions.money import to_major_units
from stashlens.ledger.attribution import inflows_by_plan_and_payer
from stashlens.operators.components import connected_components
from stashlens.operators.skew import salted_lookup_join
from stashlens.sources.tables import LEDGER, PLANS, read_tables


def cofunding_groups(plans: DataFrame, txns: DataFrame) -> DataFrame:
    """Return each linked owner with their group's ID (lowest owner ID), size and total deposits."""
    members = connected_components(
        inflows_by_plan_and_payer(plans, txns), "payer", "receiver"
    ).select(F.col("node").alias("owner_id"), F.col("component").alias("group_id"))
    group_stats = (
        members.join(inflow_totals(txns), "owner_id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_size"),
            to_major_units(F.sum("deposits_minor")).alias("group_deposits"),
        )
    )
    return salted_lookup_join(members, group_stats, "group_id", "inner").select(
        "owner_id", "group_id", "group_size", "group_deposits"
    )


def run_cofunding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group owners who fund one another, directly or transitively, to measure combined value."""
    return cofunding_groups(*read_tables(spark, data_dir, PLANS, LEDGER))
