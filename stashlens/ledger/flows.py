"""Deposit and withdrawal aggregations by calendar period and sliding window."""

from datetime import timedelta
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stashlens.functions import rules
from stashlens.functions.dates import interval_literal
from stashlens.functions.money import MINOR_TOTAL, exact_sum, to_major_units
from stashlens.operators.ordered import OrderedGroups, running_sum
from stashlens.operators.skew import find_hot_keys
from stashlens.plans.funding import with_plan_type
from stashlens.sources.literals import from_rows
from stashlens.sources.tables import LEDGER, PLANS, read_tables

_ROLLUP_COLUMNS = ("type", "tx_year", "tx_month")
# Maps each grouping ID to its grain in a rollup over type, year and month.
_GRAINS = {0b000: "month", 0b001: "year", 0b011: "type"}


def net_flow_rollup(plans: DataFrame, txns: DataFrame) -> DataFrame:
    """Roll up cash flows and exact distinct depositor counts by product and month.

    Includes subtotals and a grand total. Flows and depositors are aggregated separately: combined
    with a distinct count, Spark would keep every sum once per owner at each grain.
    """
    txns = txns.withColumns(
        {"tx_year": F.year("txn_at"), "tx_month": F.month("txn_at")}
    )
    # A rollup over empty input has no grand total row, so add a placeholder.
    empty_total = from_rows(txns.sparkSession, [("total",)], "grain string")
    deposits = F.zeroifnull(F.sum("paid_in"))
    withdrawals = F.zeroifnull(F.sum("paid_out"))
    return (
        _flow_rollup(plans, txns)
        .unionByName(_depositor_rollup(plans, txns), allowMissingColumns=True)
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy("grain", *_ROLLUP_COLUMNS)
        .agg(
            F.zeroifnull(F.sum("txn_count")).alias("txn_count"),
            to_major_units(deposits).alias("deposits"),
            to_major_units(withdrawals).alias("withdrawals"),
            to_major_units(deposits - withdrawals).alias("net_flow"),
            F.zeroifnull(F.sum("depositors")).alias("depositors"),
        )
    )


def _flow_rollup(plans: DataFrame, txns: DataFrame) -> DataFrame:
    """Compute counts and sums at each grain, pre-aggregating by plan and month to avoid skew."""
    plan_months = txns.groupBy("plan_id", "tx_year", "tx_month").agg(
        F.count("*").alias("txn_count"),
        exact_sum(rules.inflow_amount()).alias("paid_in"),
        (-exact_sum(rules.withdrawal_amount())).alias("paid_out"),
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("txn_count", "paid_in", "paid_out")
    ]
    return (
        with_plan_type(plan_months, plans, hot={})
        .groupBy(*_ROLLUP_COLUMNS)
        .agg(*sum_exprs)
        .rollup(*_ROLLUP_COLUMNS)
        .agg(
            rules.map_labels(F.grouping_id(), _GRAINS, "total").alias("grain"),
            *sum_exprs,
        )
    )


def _depositor_rollup(plans: DataFrame, txns: DataFrame) -> DataFrame:
    """Return partial counts that sum to the exact distinct depositor count of each group.

    Each owner has one row per product and year, with a bitmask of active months (bit 0 for a null
    date). Only the owner's first row per product counts towards the product subtotal, and only
    their first row overall counts towards the grand total.
    """

    def count_depositors(grain: str, condition: Column, *group_keys: Column) -> Column:
        levels = zip_longest(_ROLLUP_COLUMNS, group_keys, fillvalue=F.lit(None))
        return F.struct(
            F.lit(grain).alias("grain"),
            *(value.alias(name) for name, value in levels),
            F.count_if(condition).alias("depositors"),
        )

    product, year = F.col("type"), F.col("tx_year")
    count_exprs = [
        count_depositors("total", F.isnull("previous_type")),
        count_depositors("type", ~product.eqNullSafe(F.col("previous_type")), product),
        count_depositors("year", F.lit(True), product, year),
        *(
            count_depositors(
                "month",
                F.bit_get("months", F.lit(bit)) == 1,
                product,
                year,
                F.lit(bit or None),
            )
            for bit in range(13)
        ),
    ]
    month_bit = F.call_function("shiftleft", F.lit(1), F.zeroifnull("tx_month"))
    depositor_years = (
        txns.filter(rules.is_inflow() & rules.all_not_null("owner_id"))
        .groupBy("plan_id", "owner_id", "tx_year")
        .agg(F.bit_or(month_bit).alias("months"))
    )
    owner_window = Window.partitionBy("owner_id").orderBy("type", "tx_year")
    return (
        with_plan_type(depositor_years, plans, find_hot_keys(txns, "plan_id"))
        .groupBy("owner_id", "type", "tx_year")
        .agg(F.bit_or("months").alias("months"))
        .withColumn("previous_type", F.lag("type").over(owner_window))
        .groupBy("type", "tx_year")
        .agg(F.array(*count_exprs).alias("counts"))
        .select(F.inline("counts"))
        .filter(F.col("depositors") > 0)
    )


def peak_inflow_velocity(txns: DataFrame, window_days: int = 30) -> DataFrame:
    """Return each owner's sliding window with the highest deposit total, the earliest on ties.

    Each inflow emits an entry event at its timestamp and an exit event ``window_days`` later, so a
    running sum over the events gives each window's totals. At equal timestamps, exits sort first.
    The sum then only increases, so it peaks after the last inflow at that timestamp.
    """

    def make_event(event_time: Column, step: int) -> Column:
        return F.struct(event_time.alias("at"), F.lit(step).alias("step"))

    txn_at = F.col("txn_at")
    event_pair = F.array(
        make_event(txn_at, 1),
        make_event(txn_at + interval_literal(timedelta(days=window_days)), -1),
    )
    events = txns.filter(
        rules.is_inflow() & rules.all_not_null("owner_id", "txn_at")
    ).select(
        "owner_id",
        "amount_minor",
        F.hash("txn_id").alias("tie_break"),
        F.inline(event_pair),
    )
    step = F.col("step")
    peak_sort_key = F.struct(
        (-F.col("deposits_minor")).alias("negated"), "at", "inflow_count"
    )
    return (
        OrderedGroups.of(events, ["owner_id"], ["at", "step", "tie_break"])
        .with_columns(
            inflow_count=running_sum(step),
            deposits_minor=running_sum(
                (F.col("amount_minor") * step).cast(MINOR_TOTAL)
            ),
        )
        .rows()
        .filter(step > 0)
        .groupBy("owner_id")
        .agg(F.min(peak_sort_key).alias("peak"))
        .select(
            "owner_id",
            F.col("peak.at").alias("window_end"),
            "peak.inflow_count",
            to_major_units(-F.col("peak.negated")).alias("deposits"),
        )
    )


def run_net_flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deposits, withdrawals and depositors by month, year, product and overall."""
    return net_flow_rollup(*read_tables(spark, data_dir, PLANS, LEDGER))


def run_peak_inflow_velocity(
    spark: SparkSession, data_dir: str, *, window_days: int = 30
) -> DataFrame:
    """Find each owner's peak deposit total over a sliding window, which may span months."""
    return peak_inflow_velocity(LEDGER.read(spark, data_dir), window_days)
