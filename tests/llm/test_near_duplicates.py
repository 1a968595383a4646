"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from stashlens.llm.near_duplicates import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from stashlens.sources.literals import from_rows
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, prose
from tests.support import in_any_order, rows_of


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + 4]).encode(), 42) for n in starts
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def find_near_duplicate_pairs(fingerprints, radius: int):
    pairs = combinations(fingerprints, 2)
    return ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius)


@pytest.mark.parametrize(
    ("radius", "bucket_variants"), [(4, 40_000), (3, 10**6), (0, 10**6)]
)
def test_edges_produce_same_components_as_brute_force(spark, radius, bucket_variants):
    rng = random.Random(0)

    def flip_bits(value: int, num_bits: int, positions: range = range(64)) -> int:
        return to_signed_int64(
            value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))
        )

    values = [0, -1, *(to_signed_int64(rng.getrandbits(64)) for _ in range(60))]
    for _ in range(300):
        values.append(flip_bits(rng.choice(values), rng.randrange(1, 7)))
    dense_cluster = (
        flip_bits(values[5], rng.randrange(6), range(0, 64, 4)) for _ in range(200)
    )
    values = sorted({*values, *dense_cluster})
    df = from_rows(spark, [(value,) for value in values], "fingerprint long")
    edges = rows_of(build_fingerprint_edges(df, radius, bucket_variants))
    assert reference_components(values, edges) == reference_components(
        values, find_near_duplicate_pairs(values, radius)
    )


def test_groups_exact_duplicates_near_duplicates_and_edge_cases(spark):
    long_text = prose(0, 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.replace("ba", "BA"),
        "la " * 70_000,
        *[prose(1, 50)] * 30,
    ]
    texts += [f"{long_text} {prose(n, 3 * n)}" for n in range(25)] + [
        prose(n, 40) for n in range(2, 20)
    ]
    rows = [(doc_id - 5, text) for doc_id, text in enumerate(reversed(texts))]
    simhashes = {doc_id: reference_simhash(text) for doc_id, text in rows}
    components = reference_components(
        simhashes.values(), find_near_duplicate_pairs(simhashes.values(), 4)
    )
    assert max(map(len, components.values())) > 3
    assert in_any_order(near_duplicate_groups(make_corpus(spark, rows))) == [
        (
            doc_id,
            value,
            min(other for other in simhashes if simhashes[other] in components[value]),
        )
        for doc_id, value in simhashes.items()
    ]


def test_keeps_exactly_one_row_per_group(spark):
    a, b, c, d = (prose(name, 30) for name in "abcd")
    rows = [(3, a), (2, a), (2, a), (None, a), (2, b), (None, c), (None, c)]
    rows += [(7, d), (9, None), (8, "")]
    result = drop_near_duplicates(make_corpus(spark, rows)).select("doc_id", "text")
    assert in_any_order(result) == in_any_order(
        [(2, a), (2, b), (None, c), (7, d), (8, "")]
    )
