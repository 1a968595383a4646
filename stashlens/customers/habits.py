"""Saving streaks and growth accounting, derived from each owner's monthly deposit activity.

Window functions run on one row per owner and month, so partitions stay small even for the most
active owners.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stashlens.functions import rules
from stashlens.functions.dates import last_month_index, month_from_index, month_index
from stashlens.sources.tables import LEDGER


def deposit_streaks(txns: DataFrame, run_date: date | None = None) -> DataFrame:
    """Return each owner's streaks of consecutive inflow months, as first and last month indexes."""
    inflow_months = (
        txns.filter(rules.is_inflow_before(run_date) & rules.all_not_null("owner_id"))
        .select("owner_id", month_index("txn_at").alias("month"))
        .distinct()
        .withColumn(
            "ordinal",
            F.row_number().over(Window.partitionBy("owner_id").orderBy("month")),
        )
    )
    # Gaps and islands: month minus ordinal is constant within a streak, so it is the grouping key.
    return inflow_months.groupBy(
        "owner_id", (F.col("month") - F.col("ordinal")).alias("streak")
    ).agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        (F.min("ordinal") == 1).alias("is_first"),
    )


def saving_streaks(txns: DataFrame, run_date: date | None = None) -> DataFrame:
    """Return each owner's streak count, longest streak (earliest on ties) and current streak."""
    length = F.col("last_month") - F.col("first_month") + 1
    longest_streak = F.min(F.struct((-length).alias("negated_length"), "first_month"))
    current_length = F.when(
        F.col("last_month") == last_month_index(run_date), length
    ).otherwise(0)
    return (
        deposit_streaks(txns, run_date)
        .groupBy("owner_id")
        .agg(
            F.count("*").cast("int").alias("streak_count"),
            F.max(length).alias("longest_months"),
            month_from_index(longest_streak["first_month"]).alias("longest_start"),
            F.max(current_length).alias("current_months"),
        )
    )


def saver_growth_accounting(txns: DataFrame, run_date: date | None = None) -> DataFrame:
    """Count new, retained, returned and newly lapsed depositors per month."""
    month = F.col("month")
    first_month = F.col("first_month")
    last_month = F.col("last_month")
    # Include the month after each streak ends, when its owner counts as lapsed.
    month_range = F.sequence(
        first_month, F.least(last_month + 1, last_month_index(run_date))
    )
    status_conditions = {
        "new_owners": (month == first_month) & F.col("is_first"),
        "retained_owners": (month > first_month) & (month <= last_month),
        "returned_owners": (month == first_month) & ~F.col("is_first"),
        "lapsed_owners": month > last_month,
    }
    return (
        deposit_streaks(txns, run_date)
        .withColumn("month", F.explode(month_range))
        .groupBy("month")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in status_conditions.items()
            )
        )
        .select(month_from_index(month).alias("txn_month"), *status_conditions)
    )


def run_saving_streaks(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Measure each owner's saving consistency by streaks of consecutive months with a deposit."""
    return saving_streaks(LEDGER.read(spark, data_dir), run_date)


def run_saver_growth_accounting(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Break down the month-over-month change in the number of depositors."""
    return saver_growth_accounting(LEDGER.read(spark, data_dir), run_date)
