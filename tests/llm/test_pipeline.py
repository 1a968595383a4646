"""Test the pipeline on synthetic cases and compare reports with their reference SQL."""

import duckdb
import pytest

import corpus_pipeline
from stashlens.jobs import discover_jobs, plain_sql
from stashlens.llm import queries
from stashlens.llm.cli import main
from stashlens.sources.literals import from_rows
from stashlens.workspace import materialize
from tests.llm.support import make_corpus, insulting, prose, with_conflicting_columns
from tests.support import (
    Stopped,
    assert_same_table,
    in_any_order,
    rows_of,
    sample_dir,
    read_parquet_rows,
)

BENCHMARK_ITEM = prose("item", 30)
LONG_TEXT = prose("long", 20_000)
CLEAN_DOCS = [(n, prose(n, 80), ["a", "a", "b", None][n % 4]) for n in range(200)]
CLEAN_DOCS += [(200, LONG_TEXT), (201, None), (None, "no id")]
TOXIC_DOCS = [(n, insulting(n, 80)) for n in range(300, 350)]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[0][1]),
    (401, f"{LONG_TEXT} more"),
    (402, ""),
    CLEAN_DOCS[1],
]
CONTAMINATED_DOCS = [(500, f"{prose(500, 70)} {BENCHMARK_ITEM} {prose(501, 70)}")]


def write_corpus(spark, data_dir, rows) -> str:
    labels = [
        (doc_id, int(doc_id >= 300))
        for doc_id, *_ in CLEAN_DOCS[:150] + TOXIC_DOCS[:40]
    ]
    with_conflicting_columns(make_corpus(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    from_rows(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    items = from_rows(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    items.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    input_df, *filtered, mixed, sharded = results
    assert all(result.dtypes == input_df.dtypes for result in (*filtered, mixed))
    for result, rows in zip(
        filtered,
        (
            CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
            CLEAN_DOCS + CONTAMINATED_DOCS,
            CLEAN_DOCS,
        ),
        strict=True,
    ):
        assert in_any_order(result) == in_any_order(
            with_conflicting_columns(make_corpus(spark, rows))
        )

    assert set(rows_of(mixed)) <= set(rows_of(filtered[-1]))
    assert dict(rows_of(mixed.groupBy("source").count()))["b"] > 2 * 50
    assert in_any_order(sharded["doc_id", "text"]) == in_any_order(
        mixed["doc_id", "text"]
    )
    assert sharded.select("shard", "position").distinct().count() == mixed.count()


def test_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert result.isEmpty() and "shard" in result.columns


def test_resumes_after_crash_and_recomputes_when_input_changes(
    spark, tmp_path, monkeypatch, stop_before_commit
):
    calls = []

    def filter_even_ids(spark, docs, sf_dir):
        calls.append(sf_dir)
        return docs.filter("doc_id % 2 = 0")

    stages = [("even", filter_even_ids), corpus_pipeline.STAGES[-1]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    data_dir = write_corpus(spark, tmp_path / "in", CLEAN_DOCS[:6])
    output_dir = f"{tmp_path}/out"
    stop_before_commit("2-sharding")
    with pytest.raises(Stopped):
        corpus_pipeline.run_corpus_pipeline(spark, data_dir, output_dir)
    summary = corpus_pipeline.run_corpus_pipeline(spark, data_dir, output_dir)
    assert rows_of(summary) == [(1, "even", 3), (2, "sharding", 3)] and len(calls) == 1

    new_docs = with_conflicting_columns(make_corpus(spark, CLEAN_DOCS[6:8]))
    new_docs.write.parquet(f"{data_dir}/documents.parquet", "append")
    corpus_pipeline.run_corpus_pipeline(spark, data_dir, output_dir)
    shards = spark.read.parquet(f"{output_dir}/shards")
    assert in_any_order(shards.select("doc_id")) == [(0,), (2,), (4,), (6,)]


def test_reports_run_from_the_command_line(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, CLEAN_DOCS[:20])
    main(
        ["shard_assignment", data_dir, "--shards", "3", "--save", f"{tmp_path}/report"]
    )
    assert {row[4] for row in read_parquet_rows(tmp_path / "report")} == {0, 1, 2}


@pytest.mark.parametrize(
    "job", list(filter(plain_sql, discover_jobs(queries).values()))
)
def test_report_matches_reference_sql(spark, job):
    data_dir = sample_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(plain_sql(job)).to_arrow_table()
    assert_same_table(job(spark, data_dir).toArrow(), expected)
