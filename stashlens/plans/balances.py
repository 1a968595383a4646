"""Plan balance metrics: running, month-end and average balances, and pass-through deposits."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stashlens.defaults import MINOR_PER_MAJOR
from stashlens.functions import rules
from stashlens.functions.dates import (
    as_of_date,
    last_month_index,
    days_between,
    interval_literal,
    start_of_day,
    month_from_index,
    month_index,
)
from stashlens.functions.money import (
    MINOR_TOTAL,
    exact_sum,
    safe_divide,
    to_major_units,
)
from stashlens.operators.ordered import OrderedGroups, SlicedWindowFunction, running_sum
from stashlens.sources.published import replace_table
from stashlens.sources.tables import LEDGER, PLANS, read_tables
from stashlens.workspace import job_folder

# Event types, in the order used to break ties between a plan's events with the same timestamp.
_COMES_WITHIN_REACH, _DEPOSIT, _WITHDRAWAL = range(3)


def plan_running_balance(txns: DataFrame) -> DataFrame:
    """Compute row numbers and running balances per plan, ordered by time (nulls first) and ID."""
    amount = F.zeroifnull("amount_minor").cast(MINOR_TOTAL)
    return (
        OrderedGroups.of(
            txns.filter(rules.all_not_null("plan_id")),
            ["plan_id"],
            ["txn_at", "txn_id"],
        )
        .with_columns(entry_no=running_sum(F.lit(1)), balance=running_sum(amount))
        .rows()
        .select(
            "txn_id",
            "plan_id",
            "entry_no",
            to_major_units(F.col("balance")).alias("balance"),
        )
    )


def plan_month_end_balances(
    plans: DataFrame, txns: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Compute each known plan's monthly flows and closing balance since its first transaction."""
    plan_window = Window.partitionBy("plan_id").orderBy("month")
    active_months = (
        txns.filter(F.col("txn_at") < start_of_day(run_date))
        .groupBy("plan_id", month_index("txn_at").alias("month"))
        .agg(
            exact_sum(rules.inflow_amount()).alias("paid_in"),
            (-exact_sum(rules.withdrawal_amount())).alias("paid_out"),
        )
        .join(plans, "plan_id", "left_semi")
        .withColumns(
            {
                "deposits": to_major_units(F.col("paid_in")),
                "withdrawals": to_major_units(F.col("paid_out")),
                "closing_balance": to_major_units(
                    F.sum(F.col("paid_in") - F.col("paid_out")).over(plan_window)
                ),
                "held_until": F.coalesce(
                    F.lead("month").over(plan_window) - 1, last_month_index(run_date)
                ),
            }
        )
    )

    def zero_if_inactive(column: str) -> Column:
        return (
            F.when(F.col("shown") == F.col("month"), F.col(column))
            .otherwise(0)
            .alias(column)
        )

    # Forward-fill each active month's balance into the following months with no transactions.
    return active_months.withColumn(
        "shown", F.explode(F.sequence("month", "held_until"))
    ).select(
        "plan_id",
        month_from_index(F.col("shown")).alias("txn_month"),
        zero_if_inactive("deposits"),
        zero_if_inactive("withdrawals"),
        "closing_balance",
    )


def plan_average_balances(
    txns: DataFrame, run_date: date | None = None, period_days: int = 365
) -> DataFrame:
    """Compute each plan's average daily and closing balances for the period before the run date.

    A transaction affects every end-of-day balance from its date onward, so weighting it by days
    held gives the average without a sort. Transactions with a null timestamp are excluded.
    """
    days_held = F.least(
        days_between(as_of_date(run_date), "txn_at"), F.lit(period_days)
    )
    amount = F.col("amount_minor")
    balance_days = F.sum(amount.cast("decimal(19,0)") * days_held)
    return (
        txns.filter(
            rules.all_not_null("plan_id") & (F.col("txn_at") < start_of_day(run_date))
        )
        .groupBy("plan_id")
        .agg(
            safe_divide(balance_days, F.lit(period_days * MINOR_PER_MAJOR), places=2),
            to_major_units(exact_sum(amount)),
        )
        .toDF("plan_id", "average_balance", "closing_balance")
    )


def pass_through_deposits(txns: DataFrame, within_days: int = 7) -> DataFrame:
    """Return plans with deposits withdrawn within ``within_days``, using FIFO matching.

    Each deposit covers a range of the plan's cumulative deposits, which withdrawals consume in
    order. The pass-through amount is the part of that range consumed between the deposit's
    timestamp and its deadline, inclusive. Amounts that only repay an overdraft are excluded.
    Each withdrawal also emits an event ``within_days`` earlier, so that all running totals are
    available on the deposit's row.
    """

    def build_event(timestamp: Column, event_type: int) -> Column:
        return F.struct(timestamp.alias("at"), F.lit(event_type).alias("kind"))

    def running_total(event_type: int) -> SlicedWindowFunction:
        return running_sum(F.when(F.col("kind") == event_type, abs_amount).otherwise(0))

    abs_amount = F.abs(F.col("amount_minor").cast("decimal(19,0)"))
    txn_at = F.col("txn_at")
    lookback_start = txn_at - interval_literal(timedelta(days=within_days))
    events = F.when(
        rules.is_inflow(), F.array(build_event(txn_at, _DEPOSIT))
    ).otherwise(
        F.array(
            build_event(lookback_start, _COMES_WITHIN_REACH),
            build_event(txn_at, _WITHDRAWAL),
        )
    )
    settled = txns.filter(
        rules.all_not_null("plan_id", "txn_at") & ~rules.is_unsettled()
    )
    overlap = F.least("paid_in", "out_by_deadline") - F.greatest(
        F.col("paid_in") - abs_amount, "out"
    )
    pass_through_amount = F.greatest(overlap, F.lit(0))
    return (
        OrderedGroups.of(
            settled.select("*", F.inline(events)), ["plan_id"], ["at", "kind", "txn_id"]
        )
        .with_columns(
            paid_in=running_total(_DEPOSIT),
            out=running_total(_WITHDRAWAL),
            out_by_deadline=running_total(_COMES_WITHIN_REACH),
        )
        .rows()
        .filter(F.col("kind") == _DEPOSIT)
        .groupBy("plan_id")
        .agg(
            to_major_units(exact_sum(F.col("amount_minor"))).alias("deposits"),
            to_major_units(F.sum(pass_through_amount)).alias("passed_through"),
        )
        .filter(F.col("passed_through") > 0)
    )


def run_plan_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce the statement lines of every plan."""
    return plan_running_balance(LEDGER.read(spark, data_dir))


def run_plan_month_end_balances(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Publish month-end balances, partitioned by month to allow partition pruning."""
    output_path = job_folder(spark, output_dir, "plan_month_end_balances")
    balances = plan_month_end_balances(
        *read_tables(spark, data_dir, PLANS, LEDGER), run_date
    )
    return replace_table(balances, output_path, ["txn_month"])


def run_plan_average_balances(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = None,
    period_days: int = 365,
) -> DataFrame:
    """Report each plan's average daily balance, the basis for interest earned and owed."""
    return plan_average_balances(LEDGER.read(spark, data_dir), run_date, period_days)


def run_pass_through_deposits(
    spark: SparkSession, data_dir: str, *, within_days: int = 7
) -> DataFrame:
    """Find quickly withdrawn deposits, which inflate deposit totals without adding to savings."""
    return pass_through_deposits(LEDGER.read(spark, data_dir), within_days)
