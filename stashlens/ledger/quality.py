"""Data quality checks and profiling for source issues that silently distort reports."""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.functions import rules
from stashlens.functions.dates import start_of_day
from stashlens.operators.skew import salted_lookup_join
from stashlens.sources.tables import SNAPSHOT, read_tables

PLAN_FLAGS = ("is_savings", "is_investment", "is_archived", "is_deleted")


def source_integrity_audit(
    customers: DataFrame,
    plans: DataFrame,
    txns: DataFrame,
    run_date: date | None = None,
) -> DataFrame:
    """Return one row per check, with its failure count and the checked table's row count."""
    cutoff = start_of_day(run_date)
    flags_valid = reduce(
        and_, (F.col(flag).isin(0, 1).eqNullSafe(True) for flag in PLAN_FLAGS)
    )
    plan_lookup = plans.select(
        "plan_id", F.struct("owner_id", "created_at").alias("plan")
    )
    customer_checks = {
        "name_missing": rules.full_name().isNull(),
        "join_undated": F.isnull("joined_at"),
        "join_future": F.col("joined_at") >= cutoff,
    }
    plan_checks = {
        "plan_flag_invalid": ~flags_valid,
        "plan_undated": F.isnull("created_at"),
    }
    txn_checks = {
        "txn_plan_unknown": F.isnull("plan"),
        "txn_owner_differs": F.col("owner_id") != F.col("plan.owner_id"),
        "txn_amount_missing": F.isnull("amount_minor"),
        "txn_undated": F.isnull("txn_at"),
        "txn_future": F.col("txn_at") >= cutoff,
        "txn_before_plan": F.col("txn_at") < F.col("plan.created_at"),
    }
    results = [
        _count_failures(customers, customer_checks),
        _count_failures(plans, plan_checks),
        _count_failures(salted_lookup_join(txns, plan_lookup, "plan_id"), txn_checks),
        _count_orphan_rows(plans, customers, "plan_owner_unknown"),
        _count_orphan_rows(txns, customers, "txn_owner_unknown"),
    ]
    return reduce(DataFrame.unionByName, results)


def _count_failures(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    counts = df.agg(
        F.count("*").alias("table_rows"),
        *(F.count_if(is_failure).alias(name) for name, is_failure in checks.items()),
    )
    return counts.unpivot(
        "table_rows", list(checks), "check_name", "failed_rows"
    ).select("check_name", "failed_rows", "table_rows")


def _count_orphan_rows(
    df: DataFrame, customers: DataFrame, check_name: str
) -> DataFrame:
    """Count rows with no matching customer, pre-aggregating by owner to avoid join skew."""
    owner_counts = df.groupBy("owner_id").count()
    return owner_counts.join(
        customers, F.col("owner_id") == F.col("customer_id"), "left"
    ).agg(
        F.lit(check_name).alias("check_name"),
        F.zeroifnull(F.sum(F.when(F.isnull("customer_id"), F.col("count")))).alias(
            "failed_rows"
        ),
        F.zeroifnull(F.sum("count")).alias("table_rows"),
    )


def profile_column(df: DataFrame, column_name: str) -> DataFrame:
    """Return a column's row count, null count, exact distinct count and top value frequency."""
    count = F.col("count")
    non_null_count = F.when(rules.all_not_null("value"), count)
    frequencies = df.groupBy(F.col(column_name).alias("value")).count()
    return frequencies.agg(
        F.lit(column_name).alias("column_name"),
        F.zeroifnull(F.sum(count)).alias("row_count"),
        F.zeroifnull(F.sum(F.when(F.isnull("value"), count))).alias("null_count"),
        F.count(non_null_count).alias("distinct_count"),
        F.zeroifnull(F.max(non_null_count)).alias("top_count"),
    )


def profile_source_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``profile_column`` on every column of the given tables.

    Each scan is pruned to one column, so together they read a columnar table only once.
    """
    profiles = (
        profile_column(df, column_name).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name, df in tables.items()
        for column_name in df.columns
    )
    return reduce(DataFrame.unionByName, profiles)


def run_source_integrity_audit(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Count orphaned foreign keys, missing values and invalid dates before running reports."""
    return source_integrity_audit(*read_tables(spark, data_dir, *SNAPSHOT), run_date)


def run_source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and skew of every source column."""
    return profile_source_columns(
        {table.name: table.read(spark, data_dir) for table in SNAPSHOT}
    )
