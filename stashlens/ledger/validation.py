"""Ledger validation that splits transactions into accepted and quarantined rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.functions.dates import start_of_day, month_start
from stashlens.functions.money import exact_sum, to_major_units
from stashlens.operators.skew import find_hot_keys_from_counts, salted_lookup_join
from stashlens.sources.published import replace_table
from stashlens.sources.tables import LEDGER, SNAPSHOT, key_by_owner_id, read_tables
from stashlens.workspace import job_folder, materialize

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def validate_ledger(
    customers: DataFrame,
    plans: DataFrame,
    txns: DataFrame,
    run_date: date | None = None,
) -> DataFrame:
    """Label each transaction with an ``outcome``: its first failed check, or ``accepted``.

    A single pass counts rows per plan and per owner to find hot keys and orphaned foreign keys.
    Orphaned keys are usually few enough for Spark to broadcast, avoiding a shuffle of the ledger.
    """
    reference_tables = {"plan_id": plans, "owner_id": key_by_owner_id(customers)}
    counts = materialize(
        txns.groupingSets([[key] for key in reference_tables], *reference_tables).agg(
            F.count("*").alias("rows"),
            *(F.grouping(key).alias(f"ignores_{key}") for key in reference_tables),
        )
    )
    flagged_txns = txns
    for key, table in reference_tables.items():
        key_counts = counts.filter(F.col(f"ignores_{key}") == 0)
        orphan_keys = materialize(key_counts.select(key).join(table, key, "left_anti"))
        orphan_flags = orphan_keys.withColumn(f"unknown_{key}", F.lit(True))
        flagged_txns = salted_lookup_join(
            flagged_txns,
            orphan_flags,
            key,
            hot=find_hot_keys_from_counts(key_counts, key, "rows"),
        )
    outcome = (
        F.when(F.isnull("txn_at"), "undated")
        .when(F.col("txn_at") >= start_of_day(run_date), "future")
        .when(F.isnull("amount_minor"), "no_amount")
        .when(F.isnull("plan_id") | F.col("unknown_plan_id"), "unknown_plan")
        .when(F.isnull("owner_id") | F.col("unknown_owner_id"), "unknown_owner")
        .otherwise(ACCEPTED)
    )
    return flagged_txns.select(*txns.columns, outcome.alias("outcome"))


class ValidatedLedger:
    """Stores accepted rows, partitioned by month, alongside quarantined rows.

    Both are published in a single atomic write, so together they always reconcile to the ledger.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def publish(self, validated: DataFrame) -> None:
        is_accepted = F.col("outcome") == ACCEPTED
        partition_cols = {
            "area": F.when(is_accepted, ACCEPTED).otherwise(QUARANTINE),
            "txn_month": F.when(is_accepted, month_start("txn_at")),
        }
        replace_table(
            validated.withColumns(partition_cols), self._path, ["area", "txn_month"]
        )

    def accepted(self) -> DataFrame:
        return self._stored().filter(F.col("area") == ACCEPTED).drop("area", "outcome")

    def quarantine(self) -> DataFrame:
        return (
            self._stored().filter(F.col("area") == QUARANTINE).drop("area", "txn_month")
        )

    def control_totals(self) -> DataFrame:
        """Compute the row count and net amount per month and outcome from the written data."""
        return (
            self._stored()
            .groupBy(month_start("txn_at").alias("txn_month"), "outcome")
            .agg(
                F.count("*").alias("row_count"),
                to_major_units(exact_sum(F.col("amount_minor"))).alias("net_amount"),
            )
        )

    def _stored(self) -> DataFrame:
        schema = f"{LEDGER.schema}, outcome string, area string, txn_month date"
        return self._spark.read.schema(schema).parquet(self._path)


def run_ledger_validate_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Publish valid ledger rows by month, quarantine invalid rows and return control totals."""
    ledger = ValidatedLedger(
        spark, job_folder(spark, output_dir, "ledger_validate_publish")
    )
    ledger.publish(validate_ledger(*read_tables(spark, data_dir, *SNAPSHOT), run_date))
    return ledger.control_totals()
