"""Business rules and labels shared by all reports."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from stashlens.defaults import HIGH_RATE, MEDIUM_RATE
from stashlens.functions.dates import start_of_day

# Product labels, in report order.
SAVINGS = "Savings"
INVESTMENT = "Investment"
UNKNOWN = "Unknown"
PRODUCTS = (SAVINGS, INVESTMENT, UNKNOWN)

# Frequency tier labels, in report order, and the label for a period with no transactions.
HIGH = "High Frequency"
MEDIUM = "Medium Frequency"
LOW = "Low Frequency"
TIERS = (HIGH, MEDIUM, LOW)
NO_ACTIVITY = "No Activity"


def all_not_null(*columns: str) -> Column:
    """Match rows with no nulls in ``columns``. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def is_inflow() -> Column:
    """Match transactions with a positive amount."""
    return F.col("amount_minor") > 0


def is_inflow_before(day: date | None) -> Column:
    """Match inflows with a timestamp before the start of ``day`` (default: today)."""
    return is_inflow() & (F.col("txn_at") < start_of_day(day))


def is_withdrawal() -> Column:
    """Match transactions with a negative amount."""
    return F.col("amount_minor") < 0


def is_unsettled() -> Column:
    """Match transactions with a zero or null amount (failed, pending or unknown)."""
    return F.zeroifnull("amount_minor") == 0


def inflow_amount() -> Column:
    """Return the amount for inflows and null for other transactions."""
    return F.when(is_inflow(), F.col("amount_minor"))


def withdrawal_amount() -> Column:
    """Return the (negative) amount for withdrawals and null for other transactions."""
    return F.when(is_withdrawal(), F.col("amount_minor"))


def is_savings() -> Column:
    """Match savings plans. A product flag is set only if it equals 1; the result is never null."""
    return F.col("is_savings").eqNullSafe(1)


def is_investment() -> Column:
    """Match investment plans. A plan may have both product flags set, or neither."""
    return F.col("is_investment").eqNullSafe(1)


def is_open() -> Column:
    """Match plans whose archived and deleted flags are both 0; null flags do not match."""
    return F.col("is_archived").eqNullSafe(0) & F.col("is_deleted").eqNullSafe(0)


def is_active() -> Column:
    """Match open savings or investment plans."""
    return is_open() & (is_savings() | is_investment())


def plan_type() -> Column:
    """Return the plan's product label; savings takes precedence if both flags are set."""
    return (
        F.when(is_savings(), SAVINGS)
        .when(is_investment(), INVESTMENT)
        .otherwise(UNKNOWN)
    )


def full_name() -> Column:
    """Concatenate first and last name without normalising them; null if either is null."""
    return F.concat("first_name", F.lit(" "), "last_name")


def frequency_tier(
    rate: Column, high: float = HIGH_RATE, medium: float = MEDIUM_RATE
) -> Column:
    """Map a monthly transaction rate to its frequency tier, treating null as 0."""
    rate = F.zeroifnull(rate)
    return F.when(rate >= high, HIGH).when(rate >= medium, MEDIUM).otherwise(LOW)


def map_labels(
    value: Column, labels: Mapping[object, object], default: object
) -> Column:
    """Look up each value in ``labels``, returning ``default`` for unmapped or null values."""
    return F.coalesce(
        *(F.when(value == key, label) for key, label in labels.items()), F.lit(default)
    )


def label_sort_key(label: Column, labels: Sequence[str]) -> Column:
    """Return a sort key that follows the order of ``labels`` and puts any other label last."""
    return map_labels(
        label, {name: rank for rank, name in enumerate(labels)}, len(labels)
    )
