import zlib

from tests.llm.support import corpus, create_labels_df
from tests.support import assert_same_rows, create_df, physical_plan, collect_tuples
from tradeloom.llm.corpus import (
    in_fold,
    filter_by_document_keys,
    sample_labelled_docs,
    text_hash,
    select_texts,
)


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.range(1).selectExpr("int(id) AS doc_id", "string(x'61FF62') AS text")
    assert collect_tuples(select_texts(docs)) == [(0, "a�b")]


def test_folds_are_assigned_by_crc32_of_id_string(spark):
    ids = [*range(-3, 30), 2**62]
    fold_df = corpus(spark, [(doc_id, "") for doc_id in [*ids, None]]).select(
        "doc_id", in_fold(3, 1)
    )
    assert_same_rows(
        fold_df,
        [(n, zlib.crc32(str(n).encode()) % 3 == 1) for n in ids] + [(None, False)],
    )


def test_filter_by_document_keys_breaks_ties_deterministically(spark):
    rows = [(1, "same", "b"), (1, "same", "a"), (1, "other", "c")]
    for ordered_rows in (rows, rows[::-1]):
        docs = create_df(spark, "doc_id int, text string, source string", ordered_rows)
        keys_df = select_texts(docs, text_hash=text_hash()).filter("text = 'same'")
        assert collect_tuples(filter_by_document_keys(docs, keys_df)) == [
            (1, "same", "a")
        ]


def test_filter_by_document_keys_shuffles_text_once(spark, sample_book, like_a_cluster):
    docs = spark.read.parquet(f"{sample_book}/documents.parquet")
    plan = physical_plan(
        filter_by_document_keys(docs, docs.selectExpr("doc_id", "n_chars AS text_hash"))
    )
    assert plan.partition("FileScan")[0].count("Exchange") == 1


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(n % 50, f"text {n}") for n in range(100)]
    labels = create_labels_df(spark, [(n, n % 2) for n in range(500)])
    sample = collect_tuples(sample_labelled_docs(corpus(spark, rows), labels, 20))
    assert len({doc_id for doc_id, *_ in sample}) == len(sample) == 20
    assert_same_rows(
        sample_labelled_docs(corpus(spark, rows[::-1], 1), labels, 20), sample
    )
