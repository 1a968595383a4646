"""Lifetime value per frequency tier, with tier transitions modelled as a Markov chain."""

from datetime import date
from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stashlens.defaults import MARGIN, MONTHLY_DISCOUNT
from stashlens.functions import rules
from stashlens.functions.dates import last_month_index, start_of_day, month_index
from stashlens.functions.money import exact_sum, to_major_units
from stashlens.sources.literals import from_rows
from stashlens.sources.tables import LEDGER


def count_tier_transitions(txns: DataFrame, run_date: date | None = None) -> DataFrame:
    """Aggregate owner-months and deposits by ``state`` and ``next_state`` (at most 20 rows).

    Owners have a state in every month from their first transaction. The last month has a null next
    state. Inactive months are counted from the gaps between active ones, without a row per month.
    """

    def build_transition(
        state: Column, next_state: Column, months: Column, deposits: Column
    ) -> Column:
        return F.struct(
            state.alias("state"),
            next_state.alias("next_state"),
            months.alias("months"),
            deposits.alias("deposits_minor"),
        )

    window = Window.partitionBy("owner_id").orderBy("month")
    next_month = F.coalesce(
        F.lead("month").over(window), last_month_index(run_date) + 1
    )
    gap = F.col("gap")
    next_active_tier = F.col("resumes_as")
    inactive = F.lit(rules.NO_ACTIVITY)
    state_after_active = F.when(gap > 0, inactive).otherwise(next_active_tier)
    transitions = F.array(
        build_transition(
            F.col("tier"), state_after_active, F.lit(1), F.col("deposits_minor")
        ),
        build_transition(inactive, inactive, gap - 1, F.lit(0)),
        build_transition(inactive, next_active_tier, F.least(gap, F.lit(1)), F.lit(0)),
    )
    return (
        txns.filter(
            rules.all_not_null("owner_id") & (F.col("txn_at") < start_of_day(run_date))
        )
        .groupBy("owner_id", month_index("txn_at").alias("month"))
        .agg(
            rules.frequency_tier(F.count("*")).alias("tier"),
            exact_sum(rules.inflow_amount()).alias("deposits_minor"),
        )
        .withColumns(
            {
                "gap": next_month - F.col("month") - 1,
                "resumes_as": F.lead("tier").over(window),
            }
        )
        .select(F.inline(transitions))
        .filter(F.col("months") > 0)
        .groupBy("state", "next_state")
        .agg(
            F.sum("months").alias("owner_months"),
            to_major_units(F.sum("deposits_minor")).alias("deposits"),
        )
    )


def tier_chain_lifetime_value(
    txns: DataFrame,
    run_date: date | None = None,
    margin: Decimal = MARGIN,
    discount: float = MONTHLY_DISCOUNT,
) -> DataFrame:
    """Return the mean monthly profit and discounted lifetime value of each state."""
    if not 0 <= discount < 1:
        raise ValueError(
            f"The discount must be at least 0 and below 1, not {discount}."
        )
    transitions = count_tier_transitions(txns, run_date).collect()
    states = sorted({row.state for row in transitions})
    months = np.zeros(len(states), dtype=np.int64)
    deposits = np.zeros(len(states))
    transition_counts = np.zeros((len(states), len(states)))
    for row in transitions:
        state_index = states.index(row.state)
        months[state_index] += row.owner_months
        deposits[state_index] += float(row.deposits)
        if row.next_state is not None:
            transition_counts[state_index, states.index(row.next_state)] = (
                row.owner_months
            )
    # A state seen only in the last month has no outgoing transitions, so treat it as absorbing.
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    profit = float(margin) * deposits / months
    lifetime_value = np.linalg.solve(
        np.eye(len(states)) - discount * transition_matrix, profit
    )
    return from_rows(
        txns.sparkSession,
        zip(states, months, profit, lifetime_value, strict=True),
        "state string, owner_months bigint, monthly_profit double, discounted_value double",
    )


def run_tier_chain_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = None,
    margin: Decimal = MARGIN,
    discount: float = MONTHLY_DISCOUNT,
) -> DataFrame:
    """Estimate an owner's discounted lifetime value by tier, including churn and reactivation."""
    return tier_chain_lifetime_value(
        LEDGER.read(spark, data_dir), run_date, margin, discount
    )
