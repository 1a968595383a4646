"""Test line deduplication against a sequential, single-pass reference implementation."""

import random

import pytest

from stashlens.llm.line_dedup import drop_duplicate_lines
from stashlens.llm.sides import BROADCAST_BYTES
from stashlens.session import preferring
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, with_conflicting_columns
from tests.support import in_any_order, rows_of

NO_BROADCASTS = {BROADCAST_BYTES: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def reference_dedup(rows):
    seen = set()
    for doc_id, text in rows:
        lines, removed = (text or "").split("\n"), set()
        non_blank = [index for index, line in enumerate(lines) if line.encode().strip()]
        for indices in zip(non_blank, non_blank[1:], non_blank[2:], strict=False):
            window = tuple(lines[index].encode().strip() for index in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduplicated = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        yield doc_id, deduplicated if removed else text, len(removed)


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS])
def test_keeps_only_first_occurrence(spark, settings):
    rng = random.Random(0)
    lines = [*"abcdefghé", "", " ", " a\r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(15))) for _ in range(300)]
    texts += [f"own {n}\nhot\nfooter\nlines" for n in range(600)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, "same\n" * 5000]))
    docs = with_conflicting_columns(make_corpus(spark, rng.sample(rows, len(rows))))
    with preferring(spark, settings):
        result = in_any_order(
            drop_duplicate_lines(docs).select("doc_id", "text", "removed_lines")
        )
    assert result == list(reference_dedup(rows))


def test_handles_document_with_many_lines_and_spans(spark):
    rows = [(1, "".join(f"own {n}\na\nb\nc\n" for n in range(25_000)))]
    result = drop_duplicate_lines(make_corpus(spark, rows)).select(
        "doc_id", "text", "removed_lines"
    )
    assert rows_of(result) == list(reference_dedup(rows))


def test_merges_removed_lines_into_spans(spark):
    docs = make_corpus(spark, [(1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\nd\ny\nb\nc\nd")])
    assert rows_of(
        drop_duplicate_lines(docs).orderBy("doc_id").select("text", "removed_spans")
    ) == [
        ("a\nb\nc\nd", []),
        ("x\ny", [{"start": 1, "end": 6}, {"start": 7, "end": 10}]),
    ]


def test_null_ids_sort_last_and_identical_rows_count_as_one_document(spark):
    docs = make_corpus(
        spark, [(None, "a\nb\nc"), (5, "a\nb\nc"), (5, "a\nb\nc"), (6, "a\nb\nc")]
    )
    result = drop_duplicate_lines(docs).select("doc_id", "text")
    assert in_any_order(result) == [(None, ""), (5, "a\nb\nc"), (5, "a\nb\nc"), (6, "")]
    assert drop_duplicate_lines(docs.limit(0)).isEmpty()
