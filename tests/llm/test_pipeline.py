"""Pipeline tests on a synthetic corpus seeded with a test case for each stage."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, corpus, random_text
from tests.support import assert_same_rows, create_df, collect_tuples
from tradeloom.sources.scratch import materialize

RNG = random.Random(0)
BENCHMARK_ITEM = random_text(RNG, 30)
CLEAN_ROWS = [(doc_id, random_text(RNG, 120)) for doc_id in range(100)]
TOXIC_ROWS = [
    (doc_id, f"{random_text(RNG, 50)} nitwit") for doc_id in range(100, 115)
] + [(115, f"n1tw1t {random_text(RNG, 50)}")]
REMOVED_BY_STAGE = {
    "toxicity": TOXIC_ROWS,
    "exact_dedup": [
        (-1, CLEAN_ROWS[0][1].upper()),
        EDGE_CASE_ROWS[0],
        *EDGE_CASE_ROWS[4:7],
    ],
    "near_dedup": [
        (200, f"{CLEAN_ROWS[1][1]} and more"),
        (201, f"more and {CLEAN_ROWS[1][1]}"),
    ],
    "decontamination": [(300, f"{random_text(RNG, 80)} {BENCHMARK_ITEM}")],
}
RETAINED_ROWS = [*CLEAN_ROWS, *EDGE_CASE_ROWS[1:4], *EDGE_CASE_ROWS[7:]]


def write_tables(spark, data_dir, rows):
    labels = [(doc_id, 1, int(doc_id >= 100)) for doc_id in range(115)]
    corpus(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, "doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(
        spark, "item_id bigint, text string", [(0, BENCHMARK_ITEM)]
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        sum(REMOVED_BY_STAGE.values(), RETAINED_ROWS),
    )


def test_each_stage_removes_only_expected_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    pending_removals = dict(REMOVED_BY_STAGE)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        del pending_removals[name]
        docs = materialize(stage(spark, docs, tables), name)
        expected = corpus(spark, sum(pending_removals.values(), RETAINED_ROWS))
        assert docs.dtypes == expected.dtypes
        assert_same_rows(docs, expected)


def test_run_packs_retained_documents(spark, tables):
    packed_df = corpus_pipeline.run(spark, tables).filter("start = 0").select("doc_id")
    assert_same_rows(packed_df, [(doc_id,) for doc_id, _ in RETAINED_ROWS])


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        collect_tuples(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])))
        == []
    )
