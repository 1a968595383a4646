"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997).

A word budget is allocated to sources by weight. Every document first gets
``floor(target / source_size)`` full copies, and the remaining words are filled by sampling without
replacement. Each document has an inclusion probability proportional to its priority, and is ranked
by the odds of a random draw divided by the odds of that probability. The sample is a prefix of this
ranking. Its size is fixed in words, like the target, so a source misses its target by at most half
a document.

Only sizes and ranks are shuffled. They determine one cutoff rank per source, from which each
document's copy count is computed.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stashlens.llm.columns import document_key, pack_rows, unpack_rows, word_count
from stashlens.llm.sides import broadcast_if_small
from stashlens.operators.ordered import OrderedGroups, running_sum
from stashlens.workspace import materialize

MAX_COPIES = 3

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name; the key ``None`` matches the null source."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(default))
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_null", F.isnull("source"))
        ranked = OrderedGroups.of(flagged, by=[], order=["is_null", "source"])
        rows = ranked.with_columns(place=running_sum(F.lit(1))).rows()
        index = ((F.col("place") - 1) % len(cycle)).cast("int")
        return rows.select(
            *sources.columns, F.lit(list(map(float, cycle)))[index].alias("weight")
        )

    return assign_weights


def with_copy_counts(
    docs: DataFrame,
    weights: WeightFunction,
    budget_share: float = 1.0,
    max_copies: int = MAX_COPIES,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, and a ``copies`` count.

    The budget is ``budget_share`` of the total word count. Each target is capped at ``max_copies``
    times its source's size, and the excess is redistributed to other sources by weight.
    ``priority`` defaults to the square root of the size, which mildly favours documents over
    fragments. Null or non-positive priorities rank last.

    Null is treated as its own source. A source with no words or no weight has target 0 and no
    copies. Random draws are hashes of seed, id and text, so results are deterministic and rows with
    the same id, text and source get the same copy count.
    """
    planned = _build_sampling_plan(
        docs, weights, budget_share, max_copies, priority, seed
    )
    output_columns = ("size", "source_size", "target", "copies")
    return unpack_rows(planned, **{name: F.col(name) for name in output_columns})


def mix(
    docs: DataFrame,
    weights: WeightFunction,
    budget_share: float = 1.0,
    max_copies: int = MAX_COPIES,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged by its ``with_copy_counts`` count."""
    planned = _build_sampling_plan(
        docs, weights, budget_share, max_copies, priority, seed
    )
    return unpack_rows(
        planned.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _build_sampling_plan(
    docs: DataFrame,
    weights: WeightFunction,
    budget_share: float,
    max_copies: int,
    priority: Column | None,
    seed: int,
) -> DataFrame:
    """Return the packed rows with their source's sampling plan and their ``copies`` count."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), document_key()), 12) + 0.5) / (
        1 << 52
    )
    raw_priority = F.lit(priority).cast("double")
    rows = pack_rows(
        docs,
        source=F.col("source"),
        size=word_count(),
        draw=draw,
        priority=raw_priority,
    )
    clamped_priority = F.greatest(F.nanvl("priority", F.lit(0.0)), F.lit(0.0))
    rows = rows.withColumn(
        "priority", F.sqrt("size") if priority is None else clamped_priority
    )

    doc_stats = materialize(rows.drop("row"))
    sources = materialize(
        doc_stats.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            F.sum(_to_decimal(F.col("size") * F.col("priority")))
            .cast("double")
            .alias("mass"),
        )
    )
    targets = _broadcast_sources_if_small(
        _with_target_sizes(materialize(weights(sources)), budget_share, max_copies)
    )
    plan = _broadcast_sources_if_small(
        _join_on_source(
            targets, _compute_rank_cutoffs(_join_on_source(doc_stats, targets))
        )
    )
    is_sampled = F.coalesce(_sampling_rank() <= F.col("cutoff"), F.lit(False))
    copies = _full_copy_count() + is_sampled.cast("int")
    return _join_on_source(rows, plan).withColumn("copies", copies.cast("int"))


def _to_decimal(value: Column) -> Column:
    """Cast to decimal so that sums, and therefore ranks, do not depend on task execution order."""
    return value.cast("decimal(38,9)")


def _broadcast_sources_if_small(df: DataFrame) -> DataFrame:
    return broadcast_if_small(
        df, payload_bytes=F.octet_length(F.col("source").cast("string"))
    )


def _join_on_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    lookup = per_source.withColumnRenamed("source", "same_source")
    join_condition = F.col("source").eqNullSafe(F.col("same_source"))
    return df.join(lookup, join_condition, "left").drop("same_source")


def _with_target_sizes(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add ``target`` by water-filling: ``min(cap, weight * level)``, with one global level.

    Sources reach their caps in order of size-to-weight ratio. Capping a prefix of that order and
    dividing the remaining budget by the remaining weight gives a candidate level. The true level is
    the largest candidate.
    """
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum(_to_decimal(F.greatest(weight, F.lit(0.0))))
    ).first()
    weighted = sources.filter(weight > 0).withColumn(
        "fill", F.col("source_size") / weight
    )
    cumulative = OrderedGroups.of(
        weighted, by=[], order=["fill", "source"]
    ).with_columns(
        caps_so_far=running_sum(cap), weight_so_far=running_sum(_to_decimal(weight))
    )
    remaining_budget = (total_words or 0) * float(budget_share) - (
        F.col("caps_so_far") - cap
    )
    remaining_weight = (F.lit(total_weight) - F.col("weight_so_far")).cast(
        "double"
    ) + weight
    level = (
        cumulative.rows().agg(F.max(remaining_budget / remaining_weight)).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", F.least(cap, F.greatest(weight * level, F.lit(0.0)))
    )


def _full_copy_count() -> Column:
    return F.zeroifnull(F.floor(F.try_divide("target", "source_size")))


def _remaining_words() -> Column:
    return F.col("target") - _full_copy_count() * F.col("source_size")


def _sampling_rank() -> Column:
    """Return the Pareto rank: the odds of the random draw divided by the inclusion odds.

    The ratio is 0 if inclusion is certain and infinite if its probability is 0. Ties are broken by
    the draw itself.
    """
    draw = F.col("draw")
    inclusion_prob = F.try_divide(_remaining_words() * F.col("priority"), "mass")
    ratio = F.try_divide(
        draw * F.greatest(1 - inclusion_prob, F.lit(0.0)), (1 - draw) * inclusion_prob
    )
    return F.struct(F.coalesce(ratio, F.lit(float("inf"))).alias("odds_ratio"), draw)


def _compute_rank_cutoffs(doc_stats: DataFrame) -> DataFrame:
    """Return each source's last rank whose documents bring its word count closer to the target."""
    ranks = materialize(
        doc_stats.filter(_remaining_words() > 0)
        .select(
            "source",
            "size",
            _remaining_words().alias("missing"),
            _sampling_rank().alias("rank"),
        )
        .groupBy("source", "missing", "rank.odds_ratio", "rank.draw")
        .agg(F.sum("size").alias("size"))
    )
    ranking = OrderedGroups.of(ranks, by=["source"], order=["odds_ratio", "draw"])
    cumulative = ranking.with_columns(words=running_sum(F.col("size"))).rows()
    return (
        cumulative.filter(F.col("words") - F.col("size") / 2 <= F.col("missing"))
        .groupBy("source")
        .agg(F.max(F.struct("odds_ratio", "draw")).alias("cutoff"))
    )
