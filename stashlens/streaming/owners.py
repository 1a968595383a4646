"""Streaming jobs that maintain per-owner metrics from the ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.customers.deposits import inflow_totals
from stashlens.customers.frequency import per_month
from stashlens.customers.value import estimated_clv
from stashlens.functions import rules
from stashlens.functions.dates import month_index
from stashlens.sources.bucketed import create_bucketed_copy
from stashlens.sources.published import read_with_schema_of, replace_table
from stashlens.sources.state import Start, StateStore
from stashlens.sources.tables import (
    CUSTOMERS,
    LEDGER,
    PLANS,
    key_by_customer_id,
    key_by_owner_id,
    read_tables,
)
from stashlens.streaming.feeds import DEFAULT_NUM_BATCHES, drain, read_source_stream
from stashlens.workspace import job_folder, materialize

LEADERBOARD_SIZE = 100


def owner_frequency(txns: DataFrame) -> DataFrame:
    """Compute each owner's monthly rate and tier in a single aggregation, as streaming requires.

    Per-owner state is a count and a set of month indexes, so it is bounded by the number of months.
    """
    distinct_months = F.size(F.collect_set(month_index("txn_at")))
    null_month_count = F.bool_or(F.isnull("txn_at")).cast("bigint")
    return (
        txns.filter(rules.all_not_null("owner_id"))
        .groupBy("owner_id")
        .agg(
            F.count("*").alias("txn_count"),
            (distinct_months + null_month_count).alias("active_months"),
        )
        .withColumn("rate", per_month())
        .withColumn("frequency_category", rules.frequency_tier(F.col("rate")))
    )


def track_frequency_segments(txns: DataFrame, folder: str) -> DataFrame:
    """Maintain and return a table of ``owner_frequency`` over a transaction stream."""
    frequency = owner_frequency(txns)
    state = StateStore(
        txns.sparkSession,
        f"{folder}/state",
        segments=Start.empty(frequency, "owner_id"),
    )
    drain(frequency, folder, lambda batch: state.upsert(segments=batch), "update")
    return state.read("segments")


def _estimate_customer_clv(
    customers: DataFrame, totals: DataFrame, run_date: date
) -> DataFrame:
    return customers.join(key_by_customer_id(totals), "customer_id").select(
        "customer_id",
        F.col("inflow_count").alias("total_transactions"),
        estimated_clv(run_date),
    )


def _rank_top_customers(customer_clv: DataFrame, places: int) -> DataFrame:
    """Rank the top ``places`` customers by CLV. Each task keeps only its local top N before the merge."""
    entry = F.struct(
        (-F.col("estimated_clv")).alias("descending"), *customer_clv.columns
    )
    return (
        customer_clv.orderBy(F.desc("estimated_clv"), "customer_id")
        .limit(places)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries").alias("place", "entry"))
        .select((F.col("place") + 1).alias("place"), "entry.*")
        .drop("descending")
    )


def track_clv_leaders(
    customers: DataFrame,
    txns: DataFrame,
    folder: str,
    run_date: date,
    places: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Maintain and return a customer lifetime value (CLV) leaderboard over a transaction stream.

    For a fixed run date CLV can only increase, so each update needs only the previous leaders and
    the owners in the batch. Every run first re-ranks all stored totals, as tenures may have changed.
    """
    customers, leaders_path = (
        create_bucketed_copy(customers, "customer_id"),
        f"{folder}/leaders",
    )
    totals = inflow_totals(txns.filter(rules.all_not_null("owner_id")))
    state = StateStore(
        txns.sparkSession, f"{folder}/state", totals=Start.empty(totals, "owner_id")
    )
    leaders = _rank_top_customers(
        _estimate_customer_clv(customers, state.read("totals"), run_date), places
    )
    replace_table(leaders, leaders_path)

    def update_leaderboard(batch: DataFrame) -> None:
        updated_totals = materialize(batch)
        state.upsert(totals=updated_totals)
        candidates = (
            _rank_top_customers(
                _estimate_customer_clv(customers, updated_totals, run_date), places
            )
            .unionByName(read_with_schema_of(leaders, leaders_path))
            .groupBy("customer_id")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("total_transactions", "estimated_clv")
                )
            )
        )
        replace_table(_rank_top_customers(candidates, places), leaders_path)

    drain(totals, folder, update_leaderboard, "update")
    return read_with_schema_of(leaders, leaders_path)


def first_fundings(
    customers: DataFrame, plans: DataFrame, txns: DataFrame
) -> DataFrame:
    """Return whether and when each product was first funded, per customer with a funded plan."""
    funded_at = F.col("funded_at")
    return (
        txns.filter(rules.is_inflow())
        .groupBy("plan_id")
        .agg(F.min("txn_at").alias("funded_at"))
        .join(plans.filter(rules.is_savings() | rules.is_investment()), "plan_id")
        .groupBy("owner_id")
        .agg(
            F.bool_or(rules.is_savings()).alias("saves"),
            F.bool_or(rules.is_investment()).alias("invests"),
            F.min(F.when(rules.is_savings(), funded_at)).alias("first_savings_at"),
            F.min(F.when(rules.is_investment(), funded_at)).alias(
                "first_investment_at"
            ),
        )
        .join(key_by_owner_id(customers), "owner_id", "left_semi")
    )


def track_multi_product_owners(
    customers: DataFrame, plans: DataFrame, txns: DataFrame, folder: str
) -> DataFrame:
    """Maintain ``first_fundings`` over a stream and return the customers with both products funded.

    Merging flags and earliest timestamps is idempotent, so a replayed batch has no effect.
    """
    flag_cols = ("saves", "invests")
    time_cols = ("first_savings_at", "first_investment_at")
    customers, plans = create_bucketed_copy(
        customers, "customer_id"
    ), create_bucketed_copy(plans, "plan_id")
    initial_state = Start.empty(first_fundings(customers, plans, txns), "owner_id")
    state = StateStore(txns.sparkSession, f"{folder}/state", progress=initial_state)

    def process_batch(batch: DataFrame) -> None:
        batch_fundings = first_fundings(customers, plans, batch)
        stored = state.read("progress").select(
            "owner_id", F.struct("*").alias("stored")
        )
        updated = (
            batch_fundings.join(stored, "owner_id", "left")
            .withColumns(
                {name: F.greatest(name, f"stored.{name}") for name in flag_cols}
            )
            .withColumns({name: F.least(name, f"stored.{name}") for name in time_cols})
        )
        state.upsert(progress=updated)

    drain(txns, folder, process_batch)
    qualified_at = F.when(rules.all_not_null(*time_cols), F.greatest(*time_cols))
    qualified = state.read("progress").filter(F.col("saves") & F.col("invests"))
    return qualified.select("owner_id", *time_cols, qualified_at.alias("qualified_at"))


def run_stream_frequency_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Update each owner's monthly transaction rate and frequency tier as transactions arrive."""
    folder = job_folder(spark, output_dir, "stream_frequency_segments")
    return track_frequency_segments(
        read_source_stream(spark, data_dir, LEDGER, folder, batches), folder
    )


def run_stream_clv_leaders(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    places: int = LEADERBOARD_SIZE,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain a live leaderboard of the customers with the highest lifetime value."""
    folder = job_folder(spark, output_dir, "stream_clv_leaders")
    txns = read_source_stream(spark, data_dir, LEDGER, folder, batches)
    customers = CUSTOMERS.read(spark, data_dir).select("customer_id", "joined_at")
    return track_clv_leaders(customers, txns, folder, run_date or date.today(), places)


def run_stream_multi_product_owners(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Detect multi-product customers as soon as their second product receives its first deposit."""
    folder = job_folder(spark, output_dir, "stream_multi_product_owners")
    txns = read_source_stream(spark, data_dir, LEDGER, folder, batches)
    return track_multi_product_owners(
        *read_tables(spark, data_dir, CUSTOMERS, PLANS), txns, folder
    )
