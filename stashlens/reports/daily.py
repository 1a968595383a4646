"""Publish the four reports for a run date as a single unit."""

import hashlib
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens import reports
from stashlens.functions.dates import as_of_date
from stashlens.functions.money import get_decimal_scale
from stashlens.session import run_concurrently
from stashlens.sources.files import Location
from stashlens.sources.published import (
    has_partition,
    publish_staged,
    publish,
    unpublish,
)
from stashlens.sources.tables import SNAPSHOT, SourceTable, read_as_stored
from stashlens.workspace import job_folder

# Each report's key column, and the measure column summed for its control total.
REPORT_COLUMNS = {
    "high_value_customers": ("owner_id", "total_deposits"),
    "transaction_frequency": ("frequency_category", "customer_count"),
    "inactive_plans": ("plan_id", "inactivity_days"),
    "customer_lifetime_value": ("customer_id", "estimated_clv"),
}

_MANIFEST = "manifest"


def fingerprint_sources(
    spark: SparkSession, data_dir: str, tables: Sequence[SourceTable]
) -> str:
    """Return a fingerprint that changes when any of the source tables is rewritten."""
    table_fingerprints = [table.stamp(spark, data_dir) for table in tables]
    return hashlib.sha256(repr((data_dir, table_fingerprints)).encode()).hexdigest()[
        :16
    ]


class DailyReports:
    """Parquet tables at ``<name>/run_date=<date>``, with a manifest marking each completed date.

    All four reports are written to staging first. The date's existing manifest is then
    unpublished, the reports are moved into place, and the new manifest is published last.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def publish(self, data_dir: str, run_date: date) -> None:
        """Validate the sources and write the run date's reports, replacing any existing ones."""
        fingerprint = fingerprint_sources(self._spark, data_dir, SNAPSHOT)
        tables = read_as_stored(self._spark, data_dir, *SNAPSHOT, check_keys=True)
        self.publish_from(*tables, run_date, fingerprint)

    def publish_from(
        self,
        customers: DataFrame,
        plans: DataFrame,
        txns: DataFrame,
        run_date: date,
        fingerprint: str,
    ) -> None:
        """Build and publish the reports, resuming an interrupted run if ``fingerprint`` matches."""
        spark = self._spark
        partition = f"run_date={run_date}"
        staging_path = f"{self._path}/_staging/{run_date}-{fingerprint}"
        report_dfs = {
            "high_value_customers": reports.high_value_customers(
                customers, plans, txns
            ),
            "transaction_frequency": reports.transaction_frequency(customers, txns),
            "inactive_plans": reports.inactive_plans(plans, txns, run_date),
            "customer_lifetime_value": reports.customer_lifetime_value(
                customers, txns, run_date
            ),
        }

        def is_staged(name: str) -> bool:
            return Location(spark, f"{staging_path}/{name}").exists()

        def stage(name: str) -> DataFrame:
            if not is_staged(name):
                publish(spark, f"{staging_path}/{name}", report_dfs[name].write.parquet)
            return spark.read.schema(report_dfs[name].schema).parquet(
                f"{staging_path}/{name}"
            )

        def write_manifest(path: str) -> None:
            staged = dict(
                zip(report_dfs, run_concurrently(spark, stage, report_dfs), strict=True)
            )
            _control_totals(staged).write.parquet(path)
            Location(spark, f"{path}/_sources-{fingerprint}").create_text("")

        if not is_staged(_MANIFEST):
            publish(spark, f"{staging_path}/{_MANIFEST}", write_manifest)
        unpublish(spark, f"{self._path}/{_MANIFEST}", partition)
        for name in filter(is_staged, (*report_dfs, _MANIFEST)):
            publish_staged(
                spark, f"{staging_path}/{name}", f"{self._path}/{name}", partition
            )

    def is_current(self, run_date: date, fingerprint: str) -> bool:
        """Return whether the date has a completed run with this source fingerprint."""
        manifest_path = self._folder(_MANIFEST, run_date)
        return Location(self._spark, f"{manifest_path}/_sources-{fingerprint}").exists()

    def report(self, name: str, run_date: date) -> DataFrame:
        """Read one report from a completed run."""
        if not has_partition(
            self._spark, f"{self._path}/{_MANIFEST}", "run_date", run_date
        ):
            raise FileNotFoundError(f"No run has completed for {run_date}.")
        return self._spark.read.parquet(self._folder(name, run_date))

    def manifest(self, run_date: date) -> DataFrame:
        """Return each published report's row count and control total."""
        return self.report(_MANIFEST, run_date).select(
            "report_name",
            as_of_date(run_date).alias("run_date"),
            "row_count",
            "control_total",
        )

    def measures(self, run_date: date) -> DataFrame:
        """Union all reports into a common schema: ``report_name``, ``row_key``, ``measure``."""
        report_dfs = {name: self.report(name, run_date) for name in REPORT_COLUMNS}
        measure_dfs = (
            report_dfs[name].select(
                F.lit(name).alias("report_name"),
                F.col(key).cast("string").alias("row_key"),
                F.col(measure).cast(_measure_type(report_dfs)).alias("measure"),
            )
            for name, (key, measure) in REPORT_COLUMNS.items()
        )
        return reduce(DataFrame.unionByName, measure_dfs)

    def _folder(self, name: str, run_date: date) -> str:
        return f"{self._path}/{name}/run_date={run_date}"


def _measure_type(report_dfs: dict[str, DataFrame]) -> str:
    """Return a decimal type that represents every report's measure exactly."""
    scales = (
        get_decimal_scale(df, REPORT_COLUMNS[name][1])
        for name, df in report_dfs.items()
    )
    return f"decimal(38,{max(scales)})"


def _control_totals(report_dfs: dict[str, DataFrame]) -> DataFrame:
    totals = (
        report_dfs[name].agg(
            F.lit(name).alias("report_name"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(measure))
            .cast(_measure_type(report_dfs))
            .alias("control_total"),
        )
        for name, (_, measure) in REPORT_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, totals)


def run_daily_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Idempotently publish all four reports for a run date and return their manifest."""
    run_date = run_date or date.today()
    daily = DailyReports(spark, job_folder(spark, output_dir, "daily_report_run"))
    daily.publish(data_dir, run_date)
    return daily.manifest(run_date)
