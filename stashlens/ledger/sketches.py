"""Approximate aggregations using mergeable sketches with bounded memory and shuffle size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.functions import rules
from stashlens.functions.dates import month_start
from stashlens.functions.money import to_major_units
from stashlens.plans.funding import with_plan_type
from stashlens.sources.published import replace_table
from stashlens.sources.tables import LEDGER, PLANS, read_tables
from stashlens.workspace import job_folder

# 2^15 registers or entries give a standard error of about 0.6% on distinct owner counts.
_HLL_LG_CONFIG_K = 15
# Keeps the normalized rank error below 0.05% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

HEAVY_HITTER_SHARE = 0.005


def monthly_saver_sketches(txns: DataFrame) -> DataFrame:
    """Return each month's inflow count and a HyperLogLog sketch (up to 33 kB) of its depositors."""
    return (
        txns.filter(rules.is_inflow() & rules.all_not_null("owner_id", "txn_at"))
        .groupBy(month_start("txn_at").alias("txn_month"))
        .agg(
            F.count("*").alias("inflow_count"),
            F.hll_sketch_agg("owner_id", _HLL_LG_CONFIG_K).alias("owners"),
        )
    )


def active_savers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month depositor counts from ``monthly_saver_sketches``."""
    trailing_counts = (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .groupBy(F.add_months("txn_month", "age").alias("txn_month"))
        .agg(F.hll_sketch_estimate(F.hll_union_agg("owners")).alias("year_owners"))
    )
    return sketches.select(
        "txn_month",
        "inflow_count",
        F.hll_sketch_estimate("owners").alias("month_owners"),
    ).join(trailing_counts, "txn_month")


def deposit_quantiles(plans: DataFrame, txns: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 inflow amounts per product and year, without interpolation."""
    sketch = F.kll_sketch_agg_bigint("amount_minor", _QUANTILE_SKETCH_SIZE)
    amounts = F.kll_sketch_get_quantile_bigint(sketch, F.lit(list(_QUANTILES.values())))
    return (
        with_plan_type(txns.filter(rules.is_inflow()), plans)
        .groupBy("type", F.year("txn_at").alias("tx_year"))
        .agg(F.count("*").alias("inflow_count"), amounts.alias("amounts"))
        .withColumns(
            {
                name: to_major_units(F.get("amounts", index))
                for index, name in enumerate(_QUANTILES)
            }
        )
        .drop("amounts")
    )


def heavy_hitter_owners(
    txns: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return all owners with at least ``share`` of a year's rows, and none below ``share / 2``.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the rows. With 20/share
    counters that is under ``share / 4``, so a threshold of ``0.75 * share`` separates the groups.
    """
    sketch = F.call_function(
        "approx_top_k", F.col("owner_id"), F.lit(int(2 / share)), F.lit(int(20 / share))
    )
    return (
        txns.filter(rules.all_not_null("owner_id", "txn_at"))
        .groupBy(F.year("txn_at").alias("tx_year"))
        .agg(F.count("*").alias("year_rows"), sketch.alias("leaders"))
        .select(
            "tx_year",
            F.inline("leaders").alias("owner_id", "estimated_count"),
            "year_rows",
        )
        .filter(F.col("estimated_count") >= F.col("year_rows") * (0.75 * share))
    )


def product_overlap(plans: DataFrame, txns: DataFrame) -> DataFrame:
    """Estimate yearly counts of plan owners with inflows to savings, investments, both or either."""

    def build_owner_sketch(condition: Column) -> Column:
        return F.theta_sketch_agg(
            F.when(condition, F.col("owner_id")), _HLL_LG_CONFIG_K
        )

    plan_years = (
        txns.filter(rules.is_inflow() & rules.all_not_null("txn_at"))
        .select("plan_id", F.year("txn_at").alias("tx_year"))
        .distinct()
    )
    eligible_plans = plans.filter(
        rules.all_not_null("owner_id") & (rules.is_savings() | rules.is_investment())
    )
    saver_count = F.theta_sketch_estimate("savers")
    investor_count = F.theta_sketch_estimate("investors")
    union_count = F.theta_sketch_estimate(
        F.theta_union("savers", "investors", _HLL_LG_CONFIG_K)
    )
    overlap_count = F.theta_sketch_estimate(F.theta_intersection("savers", "investors"))
    return (
        plan_years.join(eligible_plans, "plan_id")
        .groupBy("tx_year")
        .agg(
            build_owner_sketch(rules.is_savings()).alias("savers"),
            build_owner_sketch(rules.is_investment()).alias("investors"),
        )
        .select(
            "tx_year",
            saver_count.alias("savings_owners"),
            investor_count.alias("investment_owners"),
            F.least(overlap_count, saver_count, investor_count, union_count).alias(
                "both_owners"
            ),
            union_count.alias("either_owners"),
        )
    )


def run_approx_active_savers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write one depositor sketch per month and estimate monthly and trailing 12-month counts."""
    table_path = job_folder(spark, output_dir, "approx_active_savers")
    return active_savers(
        replace_table(monthly_saver_sketches(LEDGER.read(spark, data_dir)), table_path)
    )


def run_approx_deposit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of deposit amounts, which a mean obscures."""
    return deposit_quantiles(*read_tables(spark, data_dir, PLANS, LEDGER))


def run_approx_heavy_owners(
    spark: SparkSession, data_dir: str, *, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find the pooled or automated accounts that make a large share of a year's transactions."""
    return heavy_hitter_owners(LEDGER.read(spark, data_dir), share)


def run_approx_product_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly overlap between savers and investors."""
    return product_overlap(*read_tables(spark, data_dir, PLANS, LEDGER))
