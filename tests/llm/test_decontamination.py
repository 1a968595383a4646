"""Test window fingerprints, the Hamming index and verification against reference versions."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from stashlens.llm.decontamination import find_benchmark_leaks, drop_contaminated
from stashlens.llm.sides import BROADCAST_BYTES
from stashlens.llm.window_simhash import (
    find_hamming_matches,
    compute_window_fingerprints,
)
from stashlens.session import preferring
from stashlens.sources.literals import from_rows
from tests.llm.support import EDGE_CASE_TEXTS, chained_hash, make_corpus, prose
from tests.plans import executed_plans
from tests.support import in_any_order, rows_of


def benchmark(spark, items):
    return from_rows(spark, items, "item_id long, text string")


def weighted_jaccard(left: list[str], right: list[str]) -> float:
    a, b = (
        Counter(" ".join(w[n : n + 5]) for n in range(len(w) - 4))
        for w in (left, right)
    )
    overlap, union = (
        sum(len(shingle) * n for shingle, n in c.items()) for c in (a & b, a | b)
    )
    return overlap / union


@pytest.mark.parametrize(("stride", "sizes"), [(6, [6, 30, 126]), (1, [5, 128])])
def test_window_fingerprints_match_reference_simhash(spark, stride, sizes):
    varied_words = prose(0, 700).replace("a ", "a of ").split()
    texts = [
        varied_words,
        ["same"] * 520,
        ["a", "b"] * 270,
        prose(1, 6).split(),
        ["few"],
        [],
    ]
    expected = []
    for text_id, words in enumerate(texts):
        features = (
            words[n : n + 1 + (len(word.encode()) <= 3)] for n, word in enumerate(words)
        )
        bits = [
            f"{chained_hash(*map(str.encode, feature)):064b}"[1:]
            for feature in features
        ]
        columns = list(map("".join, zip(*bits, strict=True)))
        for size in sizes:
            for start in range(0, len(words) - size + 1, stride):
                votes = (
                    2 * column.count("1", start, start + size) > size
                    for column in columns
                )
                expected.append(
                    (text_id, start, size, int("".join(str(int(v)) for v in votes), 2))
                )
    df = from_rows(spark, enumerate(texts), "number int, words array<string>")
    assert in_any_order(
        compute_window_fingerprints(df, F.lit(sizes), stride)
    ) == sorted(expected)


@pytest.mark.parametrize("radius", [0, 4, 7])
def test_hamming_index_finds_exactly_the_pairs_within_radius(spark, radius):
    rng = random.Random(0)
    items = [(6, rng.getrandbits(63)) for _ in range(20)]
    masks = (
        sum(1 << bit for bit in rng.sample(range(63), n % 10)) for n in range(3000)
    )
    windows = [(rng.choice([6, 6, 12]), rng.choice(items)[1] ^ mask) for mask in masks]
    matches = find_hamming_matches(
        from_rows(spark, windows, "size int, fingerprint long"),
        from_rows(spark, items, "size int, item_fingerprint long"),
        radius,
    )
    assert set(rows_of(matches.select("fingerprint", "item_fingerprint"))) == {
        (window, item)
        for size, window in windows
        for _, item in items
        if size == 6 and (window ^ item).bit_count() <= radius
    }


def test_large_index_finds_same_pairs_without_shuffling_windows(spark):
    rng = random.Random(0)
    items = [rng.getrandbits(63) for _ in range(40)]
    pairs = {
        (item ^ sum(1 << bit for bit in rng.sample(range(63), 7)), item)
        for item in items
    }
    df = from_rows(spark, pairs, "fingerprint long, item_fingerprint long")
    df = df.withColumn("size", F.lit(6))
    settings = {BROADCAST_BYTES: "128k", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with preferring(spark, settings), executed_plans(spark) as plans:
        matches = find_hamming_matches(
            df.drop("item_fingerprint"), df.drop("fingerprint"), 7
        )
        assert set(rows_of(matches.select("fingerprint", "item_fingerprint"))) == pairs
    joins = [plan for plan in plans if "Join" in plan]
    assert len(joins) == 3
    assert all(
        "BroadcastHashJoin" in plan and "hashpartitioning" not in plan for plan in joins
    )


@pytest.mark.parametrize("lengths", [(5, 9, 40), (12, 17, 18, 60, 133, 500)])
def test_finds_verbatim_items_at_every_offset_without_python_udfs(spark, lengths):
    items = {length: prose(f"item {length}", length - 1) + " of" for length in lengths}
    offsets = [*range(7), *range(370, 386), 5000]
    cases = list(
        enumerate((length, offset) for length in lengths for offset in offsets)
    )
    rows = [
        (n, f"{prose(n, pos)} {items[size]} {prose(-n, n % 3 * 9)}")
        for n, (size, pos) in cases
    ]
    clean = [
        (-1 - n, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, prose("clean", 3000)])
    ]
    with executed_plans(spark) as plans:
        leaks = find_benchmark_leaks(
            make_corpus(spark, rows + clean), benchmark(spark, items.items())
        )
        assert in_any_order(leaks) == [
            (n, size, 1.0, pos, pos + size) for n, (size, pos) in cases
        ]
    assert not any("Python" in plan for plan in plans)


def test_leaks_are_filtered_by_exact_similarity(spark):
    item = [*prose("item", 90).split(), *["la"] * 10]
    passages = {
        1: item[:-6],
        2: [*item[:50], "changed", *item[51:]],
        3: item[:45],
        4: random.Random(0).sample(item, len(item)),
    }
    rows = [
        (n, f"{prose(n, 20)} {' '.join(words)} end") for n, words in passages.items()
    ]
    rows.append((5, ",\n".join(item).upper()))
    leaks = find_benchmark_leaks(
        make_corpus(spark, rows), benchmark(spark, [(1, " ".join(item))])
    )
    assert in_any_order(leaks.select("doc_id", "similarity")) == [
        (1, pytest.approx(weighted_jaccard(passages[1], item))),
        (2, pytest.approx(weighted_jaccard(passages[2], item))),
        (5, 1.0),
    ]


def test_handles_edge_cases_and_duplicates_in_corpus_and_benchmark(spark):
    item = prose("item", 20)
    items = benchmark(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "one")]
    )
    clean = [(1, "one"), (None, None), (2, "fine"), (2, "fine")]
    docs = make_corpus(
        spark, [(1, f"{item} {prose(1, 99)} {item}")] * 2 + [(None, item), *clean]
    )
    leaks = find_benchmark_leaks(docs, items).select("doc_id", "item_id", "start_word")
    assert in_any_order(leaks) == in_any_order(
        (d, i, 0) for d in (1, None) for i in (1, None)
    )
    decontaminated = drop_contaminated(docs, items).select("doc_id", "text")
    assert in_any_order(decontaminated) == in_any_order(clean)
    assert drop_contaminated(docs, items.limit(0)).count() == 7


def test_finds_consecutively_repeated_item(spark):
    item = prose("item", 14)
    leaks = find_benchmark_leaks(
        make_corpus(spark, [(1, f"{item} " * 3)]), benchmark(spark, [(1, item)])
    )
    assert rows_of(leaks) == [(1, 1, 1.0, 0, 14)]


def test_matches_passage_longer_than_item(spark):
    item = prose("item", 50).split()
    passage = [*item[:25], "so", *item[25:]]
    docs = make_corpus(
        spark, [(1, f"{prose(1, 12)} {' '.join(passage)} {prose(2, 12)}")]
    )
    leaks = find_benchmark_leaks(docs, benchmark(spark, [(1, " ".join(item))]))
    assert rows_of(leaks) == [
        (1, 1, pytest.approx(weighted_jaccard(passage, item)), 12, 63)
    ]


def test_finds_all_items_when_benchmark_is_broadcast_in_chunks(spark):
    items = [(n, prose(f"item {n}", 24)) for n in range(4)]
    docs = make_corpus(spark, [(n, f"{prose(n, n)} {text}") for n, text in items])
    with preferring(spark, {BROADCAST_BYTES: "128k"}):
        leaks = in_any_order(find_benchmark_leaks(docs, benchmark(spark, items)))
    assert leaks == [(n, n, 1.0, n, n + 24) for n, _ in items]


def perturb_words(words: list[str], rng: random.Random) -> list[str]:
    """Truncate one end of ``words``, or replace, insert or delete about one word in sixty."""
    if rng.random() < 0.4:
        trim_count = rng.randint(1, len(words) // 5)
        return rng.choice([words[trim_count:], words[:-trim_count]])
    words = list(words)
    for _ in range(max(len(words) // 60, 1)):
        pos, (deleted, inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + deleted] = ["other"] * inserted
    return words


def test_recall_of_edited_items_against_reference_similarity(spark):
    rng = random.Random(0)
    lengths = (20, 45, 50, 60, 100, 150, 300)
    items = {length: prose(f"item {length}", length).split() for length in lengths}
    cases = list(
        enumerate(
            (length, perturb_words(items[length], rng)) for length in lengths * 60
        )
    )
    docs = [
        (n, f"{prose(n, n % 29)} {' '.join(words)} {prose(-n, 9)}")
        for n, (_, words) in cases
    ]
    texts = [(length, " ".join(words)) for length, words in items.items()]
    leaks = find_benchmark_leaks(
        make_corpus(spark, docs), benchmark(spark, texts)
    ).collect()
    for leak in leaks:
        passage = docs[leak.doc_id][1].split()[leak.start_word : leak.end_word]
        assert leak.similarity == pytest.approx(
            weighted_jaccard(passage, items[leak.item_id])
        )
    for item_id, item in items.items():
        variants = ((n, words) for n, (length, words) in cases if length == item_id)
        expected = {n for n, words in variants if weighted_jaccard(words, item) >= 0.8}
        assert (
            len(expected & {leak.doc_id for leak in leaks}) >= 0.9 * len(expected) > 10
        )


def test_finds_items_with_multi_word_edits_at_every_offset(spark):
    # The items and their corrupted copies are synthetic test data.
    rng = random.Random(0)
    items = {n: prose(f"item {n}", n).split() for n in (*range(20, 60, 2), 100, 150)}
    passages = []
    for (item_id, item), count in product(items.items(), (2, 3, 5, 8)):
        new_words, pos = prose(rng.random(), count).split(), rng.randrange(
            len(item) - count
        )
        prefix, suffix = item[:pos], item[pos + count :]
        replaced = [
            new_words + item[count:],
            prefix + new_words + suffix,
            item[:-count] + new_words,
        ]
        edits = [
            *replaced,
            item[count:],
            prefix + new_words + item[pos:],
            prefix + suffix,
        ]
        passages += [
            (item_id, edit) for edit in edits if weighted_jaccard(edit, item) >= 0.8
        ]
    cases = list(enumerate(product(passages, range(6))))
    docs = [
        (n, f"{prose(n, pos)} {' '.join(edit)} {prose(-n, 9)}")
        for n, ((_, edit), pos) in cases
    ]
    docs = make_corpus(spark, docs)
    items_df = benchmark(
        spark, [(item_id, " ".join(item)) for item_id, item in items.items()]
    )
    leaks = set(
        rows_of(find_benchmark_leaks(docs, items_df).select("doc_id", "item_id"))
    )
    assert len(leaks) == len(cases) > 1000
    assert leaks == {(n, item_id) for n, ((item_id, _), _) in cases}
    assert drop_contaminated(docs, items_df).count() == 0


@pytest.mark.parametrize("min_similarity", [0.3, 0.8, 1.0])
def test_reports_most_similar_passage(spark, min_similarity):
    # Synthetic texts, corrupted and repeated so that shingles occur more often than in their item.
    rng = random.Random(0)
    items = [prose("item", 48).split(), prose("short", 6).split(), ["la"] * 9]
    items += [rng.choices(["a", "longer"], k=length) for length in (8, 14)]
    texts = [perturb_words(item, rng) + perturb_words(item, rng) for item in items * 4]
    texts.append([*items[0][:24], "so", *items[0][24:]] * 2)
    expected = []
    for (n, words), (item_id, item) in product(enumerate(texts), enumerate(items)):
        spans = (
            combinations(range(len(words) + 1), 2)
            if set(words) & set(item)
            else [(0, 0)]
        )
        neg_score, start, end = min(
            (-weighted_jaccard(words[a:b], item), a, b) for a, b in spans
        )
        if -neg_score >= min_similarity:
            expected.append((n, item_id, -neg_score, start, end))
    doc_rows, item_rows = (
        list(enumerate(map(" ".join, dataset))) for dataset in (texts, items)
    )
    leaks = find_benchmark_leaks(
        make_corpus(spark, doc_rows), benchmark(spark, item_rows), min_similarity
    )
    assert in_any_order(leaks) == in_any_order(expected)


def test_match_spans_long_insertion_of_short_words(spark):
    # The item and its padded copies are synthetic test data.
    item = [word * 8 for word in prose("item", 80).split()]
    passage = [*item[:40], *["a"] * 150, *item[40:]]
    offsets = range(0, 900, 75)
    docs = make_corpus(
        spark, [(pos, f"{prose(pos, pos)} {' '.join(passage)} end") for pos in offsets]
    )
    leaks = find_benchmark_leaks(docs, benchmark(spark, [(1, " ".join(item))]))
    similarity = weighted_jaccard(passage, item)
    assert in_any_order(leaks) == [
        (pos, 1, similarity, pos, pos + 230) for pos in offsets
    ]


def test_finds_all_items_when_shingle_index_exceeds_broadcast_limit(spark):
    items = [(n, f"{prose('opening', 12)} {prose(f'item {n}', 24)}") for n in range(12)]
    docs = make_corpus(spark, [(n, f"{prose(n, n)} {text}") for n, text in items])
    with preferring(spark, {BROADCAST_BYTES: "4k"}):
        leaks = in_any_order(find_benchmark_leaks(docs, benchmark(spark, items)))
    assert leaks == [(n, n, 1.0, n, n + 36) for n, _ in items]
