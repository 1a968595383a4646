"""Tests for the toxicity and quality classifiers: accuracy, training limits and edge cases."""

from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from stashlens.llm import queries, tables
from stashlens.llm.factorisation import FactorisationMachine, SparseRow
from stashlens.llm.quality import fit_quality_model, quality
from stashlens.llm.toxicity import fit_toxicity, toxicity
from stashlens.llm.training import sample_labelled_docs
from stashlens.sources.literals import from_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    insulting,
    prose,
    with_conflicting_columns,
)
from tests.support import in_any_order, rows_of, sample_dir

CLASSIFIERS = [
    pytest.param(queries.run_toxicity_scores, "toxic", (5, 0), 0.5, id="toxicity"),
    pytest.param(queries.run_quality_scores, "quality", (4, 2), 0.7, id="quality"),
]


def make_labels(spark, rows):
    return from_rows(spark, rows, "doc_id long, toxic int").withColumn(
        "quality", F.col("toxic")
    )


@pytest.mark.parametrize(("job", "label", "fold", "cut"), CLASSIFIERS)
def test_held_out_accuracy(spark, job, label, fold, cut):
    data_dir = sample_dir("sf0.1")
    scored = (
        job(spark, data_dir).join(tables.labels(spark, data_dir), "doc_id").toPandas()
    )
    assert list(scored.held_out) == [
        crc32(b"%d" % n) % fold[0] == fold[1] for n in scored.doc_id
    ]
    assert (scored.predicted == (scored.score >= cut)).all()
    positive_rate = scored[scored.held_out].groupby(label).predicted.mean()
    assert positive_rate[1] > 0.9 and positive_rate[0] < 0.03


@pytest.mark.parametrize(("job", "label", "fold", "cut"), CLASSIFIERS)
def test_scores_ignore_held_out_labels_lang_and_source(
    spark, tmp_path, job, label, fold, cut
):
    data_dir = sample_dir("sf0.001")
    flipped = F.when(queries.is_held_out(*fold), 1 - F.col(label)).otherwise(
        F.col(label)
    )
    labels = tables.labels(spark, data_dir).withColumn(label, flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    blank_metadata = {"lang": F.lit(""), "source": F.lit("")}
    docs = tables.documents(spark, data_dir).withColumns(blank_metadata)
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert in_any_order(job(spark, str(tmp_path))) == in_any_order(job(spark, data_dir))


def test_detects_toxic_passage_in_long_text_and_ignores_substring_matches(spark):
    rows = [(n, (prose if n % 4 else insulting)(n, 60 + n % 200)) for n in range(400)]
    labels = make_labels(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    score = fit_toxicity(make_corpus(spark, rows), labels).scorer()
    long_text = prose("long", 20_000)
    assert (
        score(f"{long_text} {insulting('new', 30).upper()} {long_text}".encode()) > 0.5
    )
    assert score(long_text.encode()) < 0.1 and score(b"") < 0.1
    assert score(f"{prose(1, 40)} secreting secreting secreting".encode()) < 0.1


@pytest.mark.parametrize(
    "known", [[], [(0, 1)], [(0, 0), (4, 1), (4, 0), (5, None), (None, 1), (6, 7)]]
)
def test_scores_are_valid_with_missing_or_invalid_labels(spark, known):
    docs = with_conflicting_columns(
        make_corpus(spark, [*enumerate(EDGE_CASE_TEXTS), (None, ""), (4, "one")])
    )
    labels = make_labels(spark, known)
    score_cols = [
        toxicity(fit_toxicity(docs, labels)),
        quality(fit_quality_model(docs, labels, ["score"])),
    ]
    scores = np.array(rows_of(docs.select(*score_cols)))
    assert ((scores >= 0) & (scores <= 1)).all()
    assert (scores[0] == scores[1]).all() and (scores[4] == scores[-1]).all()
    assert docs.limit(0).select(*score_cols).isEmpty()


def test_sample_respects_limits_and_weights_preserve_class_ratio(spark):
    docs = make_corpus(
        spark, [(n, "x" * (5000 if n == 0 else 10)) for n in range(100)] * 2
    )
    labels = make_labels(spark, [(n, int(n < 10)) for n in range(100)])
    sample = sample_labelled_docs(
        docs, labels, "toxic", class_rows=30, class_bytes=200
    ).toPandas()
    assert list(np.bincount(sample.label)) == [20, 9]
    assert np.average(sample.label, weights=sample.weight) == pytest.approx(0.1)


def test_linear_time_logit_matches_pairwise_sum():
    rng = np.random.RandomState(0)
    model = FactorisationMachine(rng.normal(size=(50, 5)))
    row = SparseRow(rng.permutation(50)[:12], rng.normal(size=12))
    terms = [
        model.parameters[feature] * value for feature, value in zip(*row, strict=True)
    ]
    interactions = sum(left[1:] @ right[1:] for left, right in combinations(terms, 2))
    assert model.logit(row) == pytest.approx(
        sum(term[0] for term in terms) + interactions
    )


def test_factorisation_machine_learns_xor():
    cases = [(a, b) for a in (0, 1) for b in (0, 1)] * 16
    rows = [
        SparseRow(np.array([a, 2 + b, 4]), np.ones(3, np.float32)) for a, b in cases
    ]
    labels = np.array([a ^ b for a, b in cases])
    model = FactorisationMachine.fit(
        rows, labels, np.ones(64), features=5, rank=2, epochs=3
    )
    assert [model.logit(row) > 0 for row in rows] == list(labels)
