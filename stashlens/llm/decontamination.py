"""Benchmark contamination detection using only built-in Spark functions.

A passage leaks a benchmark item if the weighted Jaccard similarity of their word shingles meets a
threshold. A shingle's weight is its character length times its occurrence count. The search has no
false negatives:

1. Prefix filtering: index each item by enough of its rarest shingles that the rest cannot reach
   the threshold on their own. Every leak therefore contains an indexed shingle.
2. Candidate generation: look up every shingle of every document in that index.
3. Verification: find the exact best-matching passage around each hit, within the maximum possible
   length of a leak.

Words are lowercased runs of letters and digits, so matching ignores case, spacing and punctuation.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stashlens.llm.columns import (
    eval_once,
    document_key,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from stashlens.llm.sides import broadcast_if_small, split_for_broadcast
from stashlens.workspace import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

# More words than an array can hold, but small enough to triple without integer overflow.
_WHOLE_TEXT = 1 << 29


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    The output columns are ``doc_id``, ``item_id``, ``similarity`` and the best passage's
    ``start_word`` and ``end_word`` (zero-based, end-exclusive). Ties go to the earliest passage.
    Clean documents produce no rows, and items that are null or shorter than a shingle never match.
    Duplicate rows in either input count once, and null ids are preserved.
    """
    leaks = _find_verified_leaks(docs, benchmark, min_similarity, shingle_words)
    sort_key = F.struct(-F.col("similarity"), "start_word", "end_word")
    best = F.min_by(F.struct("similarity", "start_word", "end_word"), sort_key).alias(
        "best"
    )
    return (
        leaks.groupBy("key", "item_id")
        .agg(best)
        .select("key.doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the rows flagged by ``find_benchmark_leaks`` and return the rest unchanged."""
    leaks = _find_verified_leaks(docs, benchmark, min_similarity, shingle_words)
    contaminated = broadcast_if_small(leaks.select("key").distinct())
    return unpack_rows(
        pack_rows(docs, key=document_key()).join(contaminated, "key", "left_anti")
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _find_verified_leaks(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float, shingle_words: int
) -> DataFrame:
    """Return every verified passage with its document ``key``."""
    items = benchmark.select(
        "item_id", _tokenize(text_or_empty()).alias("item_words")
    ).distinct()
    items = broadcast_if_small(
        items.filter(F.size("item_words") >= shingle_words).withColumn(
            "item", F.xxhash64("item_words")
        ),
        payload_bytes=F.octet_length(F.array_join("item_words", ""))
        + 16 * F.size("item_words"),
    )
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    candidates = _find_candidates(
        texts, _build_shingle_index(items, shingle_words, min_similarity), shingle_words
    )
    candidates = broadcast_if_small(candidates, payload_bytes=48 * F.size("places"))

    candidate_regions = (
        texts.join(candidates, "key")
        .select("key", "places", _tokenize(F.col("text")).alias("words"))
        .withColumn("place", F.explode("places"))
        .select(
            "key",
            "place.item",
            "place.start",
            F.slice("words", F.col("place.start") + 1, F.col("place.length")).alias(
                "words"
            ),
        )
    )
    passage = _best_passage(
        F.col("words"),
        F.col("item_words"),
        F.col("start"),
        shingle_words,
        min_similarity,
    )
    scored = candidate_regions.join(items, "item").select(
        "key", "item_id", F.inline(F.array(passage))
    )
    return scored.filter(F.col("similarity") >= min_similarity)


def _build_shingle_index(
    items: DataFrame, width: int, min_similarity: float
) -> DataFrame:
    """Index each ``item`` by shingle hashes such that every leak contains at least one.

    ``reach`` is the maximum length of a leak, in shingles.
    """
    shingles = (
        items.select("item", "item_words")
        .distinct()
        .select(
            "item", F.explode(_shingles(F.col("item_words"), width)).alias("shingle")
        )
    )
    frequencies = shingles.groupBy("shingle").agg(F.count("*").alias("uses"))
    weight = F.length("shingle")
    item_window = Window.partitionBy("item")
    total = F.sum(weight).over(item_window)
    # Upper bound on the similarity of a passage that contains no shingle rarer than this one.
    max_similarity = (
        F.sum(weight).over(item_window.orderBy(F.desc("uses"), weight, "shingle"))
        / total
    )
    # A leak can contain the most non-matching shingles when all their words are single letters.
    max_unmatched = F.try_divide(
        total * (1 - min_similarity), F.lit(min_similarity * (2 * width - 1))
    )
    max_span = F.least(
        F.count("*").over(item_window) + F.ceil(max_unmatched), F.lit(_WHOLE_TEXT)
    ).cast("int")
    return (
        shingles.join(frequencies, "shingle")
        .withColumns({"attainable": max_similarity, "reach": max_span})
        .filter(F.col("attainable") >= min_similarity)
        .select(
            "item",
            "reach",
            _shingle_hash_at(F.split("shingle", " "), F.lit(0), width).alias("hash"),
        )
        .distinct()
    )


def _find_candidates(texts: DataFrame, index: DataFrame, width: int) -> DataFrame:
    """Return the word ranges to verify (``places``) for each document ``key``.

    Every leak is fully contained in at least one range. Shingles are larger than their source
    texts, so a large index is broadcast in chunks to avoid shuffling them.
    """
    words, position, max_span = map(F.col, ("words", "at", "reach"))
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width))
    shingles = (
        texts.select("key", _tokenize(F.col("text")).alias("words"))
        .withColumn("at", F.explode(starts))
        .select("key", "at", _shingle_hash_at(words, position, width).alias("hash"))
    )
    # Hits in the same block of ``reach`` shingles share a region: that block and both neighbours.
    start = F.greatest(position - position % max_span - max_span, F.lit(0))
    region = F.struct(
        "item", start.alias("start"), (3 * max_span + width - 1).alias("length")
    )
    passes = [
        shingles.join(index_chunk, "hash").select("key", region.alias("place"))
        for index_chunk in split_for_broadcast(index)
    ]
    # Materializing runs the passes sequentially, so a task holds only one index chunk in memory.
    hits = reduce(
        DataFrame.unionByName, map(materialize, passes) if len(passes) > 1 else passes
    )
    return hits.groupBy("key").agg(F.collect_set("place").alias("places"))


def _shingle_hash_at(words: Column, position: Column, width: int) -> Column:
    return F.xxhash64(*(words[position + n] for n in range(width)))


def _shingles(words: Column, width: int) -> Column:
    count = F.greatest(F.size(words) - width + 1, F.lit(0))
    ngrams = F.arrays_zip(
        *(F.slice(words, offset + 1, count) for offset in range(width))
    )
    return F.transform(
        ngrams, lambda ngram: F.concat_ws(" ", *(ngram[str(n)] for n in range(width)))
    )


def _total_weight(shingles: Column) -> Column:
    return F.length(F.array_join(shingles, ""))


def _count_occurrences(shingles: Column, shingle: Column) -> Column:
    return F.size(shingles) - F.size(F.array_remove(shingles, shingle))


def _intersection_weight(left: Column, right: Column) -> Column:
    """Return the weight of the multiset intersection of two shingle arrays."""

    def add_shingle(total: Column, shingle: Column) -> Column:
        return total + F.least(
            _count_occurrences(left, shingle), _count_occurrences(right, shingle)
        ) * F.length(shingle)

    return F.aggregate(F.array_intersect(left, right), F.lit(0), add_shingle)


def _span_struct(rank: Column, first: Column, last: Column) -> Column:
    """Build a struct for a span of shingles that sorts by ``rank``, then by position."""
    return F.struct(
        rank.cast("double").alias("rank"), first.alias("first"), last.alias("last")
    )


def _annotate_shingles(region: Column, item: Column) -> Column:
    """Annotate each shingle with its position, weight and the spans in which it matches the item.

    A shingle matches in spans that start at or after ``shared_from``; an earlier span has already
    consumed all its occurrences in the item. ``sure`` is true if the item has enough occurrences
    for it to match in any span.
    """

    def annotate(shingle: Column, position: Column) -> Column:
        def build_annotation(shared_from: Column, always_matches: bool) -> Column:
            return F.struct(
                position.alias("at"),
                F.length(shingle).alias("weight"),
                shared_from.alias("shared_from"),
                F.lit(always_matches).alias("sure"),
            )

        count_in_item = _count_occurrences(item, shingle)
        seen_positions = F.filter(
            F.sequence(F.lit(0), position), lambda i: region[i] == shingle
        )
        return (
            F.when(
                ~F.array_contains(item, shingle), build_annotation(position + 1, False)
            )
            .when(
                _count_occurrences(region, shingle) <= count_in_item,
                build_annotation(F.lit(0), True),
            )
            .otherwise(
                build_annotation(
                    F.coalesce(
                        F.get(F.reverse(seen_positions), count_in_item) + 1, F.lit(0)
                    ),
                    False,
                )
            )
        )

    return F.transform(region, annotate)


def _best_matching_span(annotated_shingles: Column, item_weight: Column) -> Column:
    """Return the span most similar to the item, with its negated similarity as ``rank``."""

    def is_candidate_start(shingle: Column) -> Column:
        # Any other span can be improved by dropping its first shingle or adding the previous one.
        prev_always_matches = F.get(annotated_shingles, shingle["at"] - 1)[
            "sure"
        ].eqNullSafe(True)
        return (shingle["shared_from"] <= shingle["at"]) & ~prev_always_matches

    def build_state(intersection: Column, union: Column, best: Column) -> Column:
        return F.struct(
            intersection.alias("shared"), union.alias("either"), best.alias("best")
        )

    def find_best_span_from(start: Column) -> Column:
        def extend_span(acc: Column, shingle: Column) -> Column:
            gain = F.when(shingle["shared_from"] <= start, shingle["weight"]).otherwise(
                0
            )
            intersection = acc["shared"] + gain
            union = acc["either"] + shingle["weight"] - gain
            span = _span_struct(-intersection / union, start, shingle["at"])
            return build_state(intersection, union, F.least(acc["best"], span))

        initial = build_state(
            F.lit(0), item_weight, _span_struct(F.lit(0), start, start)
        )
        return F.aggregate(
            F.slice(annotated_shingles, start + 1, F.size(annotated_shingles)),
            initial,
            extend_span,
        )["best"]

    return F.array_min(
        F.transform(
            F.filter(annotated_shingles, is_candidate_start),
            lambda shingle: find_best_span_from(shingle["at"]),
        )
    )


def _best_passage(
    words: Column, item_words: Column, start: Column, width: int, min_similarity: float
) -> Column:
    """Return the best passage's ``similarity``, ``start_word`` and ``end_word``.

    The result is null if the overlap with the item is too small to reach ``min_similarity``.
    """

    def to_passage(span: Column) -> Column:
        return F.struct(
            (-span["rank"]).alias("similarity"),
            (start + span["first"]).alias("start_word"),
            (start + span["last"] + width).alias("end_word"),
        )

    def score_pair(pair: Column) -> Column:
        region, item = pair["around"], pair["item"]
        best = eval_once(
            _annotate_shingles(region, item),
            lambda annotated: _best_matching_span(annotated, _total_weight(item)),
        )
        max_similarity = _intersection_weight(region, item) / _total_weight(item)
        return F.when(max_similarity >= min_similarity, eval_once(best, to_passage))

    region = _shingles(words, width)
    item = _shingles(item_words, width)
    return eval_once(F.struct(region.alias("around"), item.alias("item")), score_pair)
