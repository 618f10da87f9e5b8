import hashlib
from collections import defaultdict

from tests.llm.support import EDGE_CASE_ROWS, ascii_lower, assert_matches_sql, corpus
from tests.support import assert_same_rows, executed_plan, collect_tuples
from tradeloom.llm.exact import DigestIndex
from tradeloom.llm.queries import exact_duplicates


def test_deduplicates_edge_case_rows_by_text(spark):
    ids_by_digest = defaultdict(list)
    for doc_id, text in EDGE_CASE_ROWS:
        ids_by_digest[hashlib.sha256(ascii_lower(text).encode()).hexdigest()].append(
            doc_id
        )
    expected = []
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        expected += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    docs = corpus(spark, EDGE_CASE_ROWS)
    index = DigestIndex(spark)
    assert_same_rows(index.add(docs), expected)
    deduped_df = index.deduplicate(docs)
    assert deduped_df.dtypes == docs.dtypes and not spark.catalog.tableExists(
        index.name
    )
    assert_same_rows(
        deduped_df.select("doc_id"), [(ids[0],) for ids in ids_by_digest.values()]
    )


def test_incremental_batches_use_persisted_index_and_replay_is_idempotent(
    spark, tmp_path
):
    index_dir = str(tmp_path / "it's an index")
    initial_index = DigestIndex(spark, index_dir, buckets=3)
    assert initial_index.add(corpus(spark, [])).count() == 0
    initial_index.add(corpus(spark, [(1, "Old"), (2, "old")]))
    spark.sql(f"DROP TABLE {initial_index.name}")

    reopened = DigestIndex(spark, index_dir, buckets=5)
    batch_df = corpus(spark, [(7, "OLD"), (8, "new"), (9, "New")])
    for _ in range(2):
        result_df = reopened.add(batch_df).drop("text_sha256")
        assert_same_rows(
            result_df, [(7, 2, 1, False), (8, 9, 2, False), (9, 9, 2, True)]
        )
    assert reopened.buckets == 3 and sorted(
        collect_tuples(reopened.entries().select("keep_id"))
    ) == [(2,), (9,)]


def test_bucketed_index_join_shuffles_only_incoming_batch(spark):
    index = DigestIndex(spark)
    index.add(corpus(spark, [(1, "stored")]))
    batch_df = spark.range(100).selectExpr("unhex(sha2(string(id), 256)) AS digest")
    plan = executed_plan(index.unseen(batch_df)).partition("== Initial Plan ==")[0]
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_query_matches_reference_sql(spark, sample_book):
    assert_matches_sql(
        exact_duplicates(spark, sample_book), sample_book, "exact_duplicates"
    )
