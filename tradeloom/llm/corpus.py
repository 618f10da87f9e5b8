"""Input contract for corpus operators: any DataFrame with an integer `doc_id` and a `text` column.

Both are nullable, ids need not be unique, and extra columns are allowed. Operators read only these two columns.
Invalid UTF-8 bytes are decoded as the replacement character.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sanitize_text(text: Column) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def select_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select `doc_id` as a bigint, `text` cleaned by `sanitize_text`, and any `extra_columns` computed from `docs`."""
    aliased_columns = [column.alias(name) for name, column in extra_columns.items()]
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_text(F.col("text")).alias("text"),
        *aliased_columns
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_hash() -> Column:
    """Hash `text` to distinguish rows that share a `doc_id`. The id and hash together identify a document."""
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def document_key(hashed_text: Column) -> Column:
    """Combine `doc_id` and a `text_hash` into the null-safe composite key `document`."""
    # Using the same type on both sides of a join avoids an implicit cast, which would hide the partitioning from Spark.
    return (
        F.struct("doc_id", hashed_text)
        .cast("struct<doc_id: bigint, text_hash: bigint>")
        .alias("document")
    )


def wrap_with_document_key(docs: DataFrame) -> DataFrame:
    """Return the `document` key (id and text hash) and the full row, nested in a `row` struct to avoid name clashes."""
    return docs.select(document_key(text_hash()), F.struct("*").alias("row"))


def filter_by_document_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the full rows of `docs` whose `doc_id` and `text_hash` are in `keys`, deduplicated to one per document."""
    # Spark prunes duplicate rows before the shuffle, and the join reuses that shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("document").orderBy(
            F.to_json(F.col("row").dropFields("text"))
        )
    )
    deduplicated = (
        wrap_with_document_key(docs)
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
    )
    distinct_keys = keys.select(document_key(F.col("text_hash"))).distinct()
    return deduplicated.join(distinct_keys, "document", "semi").select("row.*")


def in_fold(n_folds: int, fold_index: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, is `fold_index`. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold_index)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample up to `sample_size` labelled documents by id hash, returning `doc_id`, boolean `label` and `text`.

    `labels` has `doc_id` and a `label` of 0 or 1. Null ids and labels are dropped. An id with multiple labels or
    texts is deduplicated by taking the maximum of each.
    """
    doc_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("label") > 0).alias("label"))
    )
    matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_size
    )
    return (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
