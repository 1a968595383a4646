"""Test mixing targets against iterative redistribution, and check sample sizes and rates."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stashlens.llm.mixing import (
    weights_by_source,
    mix,
    round_robin_weights,
    with_copy_counts,
)
from tests.llm.support import make_corpus
from tests.support import in_any_order, rows_of

DOCUMENTS_BY_SOURCE = {
    "B": 900,
    "a": 2,
    "b": 40,
    "c": 300,
    "z": 60,
    "é": 1,
    "😀": 200,
    None: 90,
}


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        budget = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = {
            name: 3 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = Counter(DOCUMENTS_BY_SOURCE).elements()
    rows = [
        (n, "w\t" * int(rng.lognormvariate(3, 1)), source)
        for n, source in enumerate(sources)
    ]
    return make_corpus(spark, [*rows, (-1, None, "silent"), (-2, " ", "c")])


def test_source_sizes_are_within_half_a_document_of_targets(docs):
    weights = round_robin_weights((1, 2, 3))
    rows = with_copy_counts(docs, weights).collect()
    names = [*sorted({row.source for row in rows} - {None}), None]
    by_source = {name: [row for row in rows if row.source == name] for name in names}
    sizes = {
        name: sum(len((r.text or "").split()) for r in group)
        for name, group in by_source.items()
    }
    targets = reference_targets(
        sizes, {name: index % 3 + 1 for index, name in enumerate(names)}
    )
    for name, group in by_source.items():
        (actual,) = {(row.source_size, row.target) for row in group}
        assert actual == (sizes[name], pytest.approx(targets[name]))
        sampled_size = sum(row.size * row.copies for row in group)
        assert abs(sampled_size - targets[name]) <= max(row.size for row in group) / 2
        full_copies = targets[name] // max(sizes[name], 1)
        assert {row.copies for row in group} <= {full_copies, min(full_copies + 1, 3)}

    mixed = mix(docs.repartition(5), weights)
    assert in_any_order(mixed) == in_any_order(
        row[:5] for row in rows for _ in range(row.copies)
    )


def test_sampling_rate_is_proportional_to_priority(spark):
    docs = make_corpus(spark, [(n, "one two") for n in range(8000)])
    priority = F.lit([None, 1, 3, 100])[(F.col("doc_id") % 4).cast("int")]
    result = with_copy_counts(
        docs, weights_by_source({"web": 1}), budget_share=0.13, priority=priority
    )
    rates = dict(rows_of(result.groupBy(priority).agg(F.avg("copies"))))
    assert rates == pytest.approx({None: 0, 1: 0.005, 3: 0.015, 100: 0.5}, abs=0.008)


def test_unlisted_sources_get_no_copies_and_duplicate_rows_get_equal_copies(spark):
    rows = [(None, "a b", None)] * 2 + [(1, "c d e", "unlisted"), (2, "f", None)]
    result = with_copy_counts(make_corpus(spark, rows), weights_by_source({None: 2}))
    first, second, unlisted, _ = in_any_order(
        result.select("doc_id", "target", "copies")
    )
    assert first == second and first[1] == 8 and unlisted == (1, 0, 0)
