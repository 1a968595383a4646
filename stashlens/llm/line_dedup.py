"""Corpus-wide passage deduplication using sliding windows of lines.

Every window of three consecutive lines is hashed. The first occurrence of each window, ordered by
document id and then position, is kept. Lines covered by later occurrences are merged into spans and
removed. Finding duplicates shuffles only 128-bit hashes and positions, and a window shared by
millions of documents is aggregated map-side first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stashlens.llm.columns import (
    eval_once,
    search_sorted,
    document_key,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from stashlens.llm.sides import broadcast_if_small
from stashlens.operators.skew import salted_lookup_join
from stashlens.workspace import materialize

WINDOW_LINES = 3

_WHITESPACE_CHARS = " \t\r\x0b\x0c"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def drop_duplicate_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``removed_spans`` and ``removed_lines``.

    Spans have ``start`` and ``end`` line numbers (zero-based, end-exclusive). Lines are split on
    line feeds and trimmed before comparison. A line is removed if any duplicate window covers it.
    Blank lines are skipped when forming windows and are removed only inside a removed window.

    Texts that are null, empty or shorter than a window are unchanged, and a fully duplicated text
    becomes empty. Null ids sort last, and ties on id are broken by text hash. Rows with the same id
    and text count as one document and get the same result.
    """
    windows = materialize(
        docs.select(
            document_key().alias("key"),
            F.inline(_hash_line_windows(_split_lines(), window_lines)),
        )
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("is_last"), "key", "start")
    repeated = (
        windows.groupBy("hash", "check")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    occurrences = salted_lookup_join(
        windows, repeated, "hash", "inner", and_on=["check"]
    )
    duplicate_spans = (
        occurrences.filter(sort_key != F.col("first"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("windows"))
        .select("key", eval_once(F.col("windows"), _merge_windows).alias("spans"))
    )
    duplicate_spans = broadcast_if_small(
        duplicate_spans, payload_bytes=32 * F.size("spans")
    )

    rows = pack_rows(docs, key=document_key(), text=F.col("text")).join(
        duplicate_spans, "key", "left"
    )
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    deduplicated_text = F.array_join(_lines_outside_spans(_split_lines(), spans), "\n")
    return unpack_rows(
        rows,
        text=F.when(F.isnull("spans"), F.col("text")).otherwise(deduplicated_text),
        removed_spans=spans,
        removed_lines=F.aggregate(
            spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
        ),
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_line_windows(lines: Column, width: int) -> Column:
    """Return ``hash``, ``check``, ``start`` and ``end`` per window of ``width`` non-blank lines."""

    def trim_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(_WHITESPACE_CHARS)).alias("line"),
            line_number.alias("number"),
        )

    def build_windows(non_blank: Column) -> Column:
        def hash_window(first_line: Column, index: Column) -> Column:
            content = F.concat_ws(
                "\n", *(non_blank[index + n]["line"] for n in range(width))
            )
            return F.struct(
                F.xxhash64(content).alias("hash"),
                F.xxhash64(F.lit(1), content).alias("check"),
                first_line["number"].alias("start"),
                (non_blank[index + (width - 1)]["number"] + 1).alias("end"),
            )

        window_count = F.greatest(F.size(non_blank) - (width - 1), F.lit(0))
        return F.transform(F.slice(non_blank, 1, window_count), hash_window)

    return eval_once(
        F.filter(F.transform(lines, trim_line), lambda entry: entry["line"] != ""),
        build_windows,
    )


def _merge_windows(windows: Column) -> Column:
    """Merge overlapping or adjacent windows. Both starts and ends must be in ascending order."""

    def is_span_start(window: Column, index: Column) -> Column:
        return F.coalesce(
            F.get(windows, index - 1)["end"] < window["start"], F.lit(True)
        )

    def is_span_end(window: Column, index: Column) -> Column:
        return F.coalesce(
            F.get(windows, index + 1)["start"] > window["end"], F.lit(True)
        )

    return F.zip_with(
        F.filter(windows, is_span_start),
        F.filter(windows, is_span_end),
        lambda first, last: F.struct(
            first["start"].alias("start"), last["end"].alias("end")
        ),
    )


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    """Return the lines outside all spans: those at or after an even number of span boundaries."""

    def filter_lines(boundaries: Column) -> Column:
        return F.filter(
            lines,
            lambda _, line_number: search_sorted(boundaries, line_number + 1) % 2 == 0,
        )

    return eval_once(F.sort_array(F.concat(spans["start"], spans["end"])), filter_lines)
