"""CLV history: backfills for past run dates and incremental refreshes from the change log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.customers.value import estimated_clv
from stashlens.functions import rules
from stashlens.functions.dates import (
    as_of_date,
    complete_months,
    first_date_after,
    month_starts,
)
from stashlens.functions.money import (
    MINOR_TOTAL,
    annualised_profit,
    exact_sum,
    to_major_units,
)
from stashlens.ledger.totals import LedgerTotals
from stashlens.sources.published import read_with_schema_of, replace_partitions
from stashlens.sources.tables import (
    CUSTOMERS,
    LEDGER,
    TXN_CHANGES,
    key_by_customer_id,
    read_tables,
)
from stashlens.streaming.feeds import DEFAULT_NUM_BATCHES, drain, read_source_stream
from stashlens.workspace import job_folder


def clv_as_of_dates(
    customers: DataFrame, txns: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Compute each customer's CLV as of every run date after signup, using only earlier inflows.

    The ledger is scanned once: each inflow is aggregated under the first run date that follows it.
    """

    def cumulative_sums(col_name: str) -> Column:
        as_of_values = (
            F.when(F.col("first_seen") <= as_of_date(day), F.col(col_name))
            for day in run_dates
        )
        return F.array(*map(F.sum, as_of_values)).alias(col_name)

    totals = (
        key_by_customer_id(txns.filter(rules.is_inflow_before(max(run_dates))))
        .groupBy(
            "customer_id",
            first_date_after(F.col("txn_at"), run_dates).alias("first_seen"),
        )
        .agg(
            F.count("*").alias("counts"),
            exact_sum(F.col("amount_minor")).alias("deposits"),
        )
        .groupBy("customer_id")
        .agg(cumulative_sums("counts"), cumulative_sums("deposits"))
    )
    run_start = F.col("run_date").cast("timestamp_ntz")
    deposits = F.get("deposits", "run").cast(MINOR_TOTAL)
    return (
        customers.join(totals, "customer_id", "left")
        .select(
            "*",
            F.posexplode(F.array(*map(as_of_date, run_dates))).alias("run", "run_date"),
        )
        .filter(F.col("joined_at") < run_start)
        .withColumn("tenure_months", complete_months(F.col("joined_at"), run_start))
        .select(
            "run_date",
            "customer_id",
            "tenure_months",
            F.zeroifnull(F.get("counts", "run")).alias("total_transactions"),
            annualised_profit(deposits, F.col("tenure_months")).alias("estimated_clv"),
        )
    )


def owner_deposit_totals(snapshot: DataFrame, path: str) -> LedgerTotals:
    """Return persisted inflow counts and sums per owner, the only ledger aggregates CLV needs."""
    measures = ["inflow_count", "deposits_minor"]
    return LedgerTotals(snapshot, path, "owner_id", measures, keep_opening=True)


def refreshed_clv(
    customers: DataFrame, totals: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Compute CLV from ``owner_deposit_totals``, with the change in deposits since the snapshot."""
    deposits = F.zeroifnull("deposits_minor")
    return customers.join(key_by_customer_id(totals), "customer_id", "left").select(
        "customer_id",
        F.zeroifnull("inflow_count").alias("total_transactions"),
        to_major_units(deposits).alias("total_deposits"),
        to_major_units(deposits - F.zeroifnull("opening_deposits_minor")).alias(
            "deposit_change"
        ),
        estimated_clv(run_date),
    )


def run_clv_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    months: int = 12,
) -> DataFrame:
    """Backfill CLV for the first day of each recent month, overwriting only those partitions."""
    run_dates = month_starts(run_date or date.today(), months)
    clv_df = clv_as_of_dates(
        *read_tables(spark, data_dir, CUSTOMERS, LEDGER), run_dates
    )
    table_path = job_folder(spark, output_dir, "clv_backfill")
    replace_partitions(clv_df, table_path, "run_date", run_dates)
    return read_with_schema_of(clv_df, table_path).filter(
        F.col("run_date").isin(*map(as_of_date, run_dates))
    )


def run_clv_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally refresh CLV from change log files not processed by an earlier run."""
    job_dir = job_folder(spark, output_dir, "clv_incremental_refresh")
    totals = owner_deposit_totals(LEDGER.read_pinned(spark, data_dir, job_dir), job_dir)
    changes = read_source_stream(spark, data_dir, TXN_CHANGES, job_dir, batches)
    drain(changes, job_dir, totals.apply)
    return refreshed_clv(CUSTOMERS.read(spark, data_dir), totals.read(), run_date)
