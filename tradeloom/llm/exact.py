"""Exact deduplication against a persistent digest index, using only DataFrame operations."""

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.text import sql_literal
from tradeloom.llm.corpus import (
    ascii_lower,
    filter_by_document_keys,
    text_hash,
    select_texts,
)
from tradeloom.operators.copies import repeat_rows
from tradeloom.operators.joins import salted_join
from tradeloom.session import shuffle_partitions
from tradeloom.sources.folders import Folder
from tradeloom.sources.scratch import materialize, release, scratch_folder

_LAYOUT_FILE = "_layout.json"


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of the ASCII-lowercased text."""
    return F.unhex(F.sha2(ascii_lower(text), 256))


class DigestIndex:
    """A Parquet table in `folder` that maps each text to its canonical document, bucketed and sorted by `digest`.

    Incoming batches use a bucketed join, so only the batch's digests are shuffled, regardless of the index size.
    Concurrent writers are not supported. `buckets` applies only when the index is created, and defaults to the
    session's shuffle partition count. Without a `folder`, the index lasts for the lifetime of the application.

    Text comparison ignores ASCII case and treats null as empty. A text that is already indexed keeps its canonical
    document. For a new text, the row with the largest id is kept, with null ids ranked lowest.
    Adding a batch is idempotent: a retry, such as after a failure, returns the same result and appends nothing.
    Texts are hashed without truncation. Other columns are ignored, and an empty batch returns no rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, buckets: int | None = None
    ) -> None:
        self.spark = spark
        index_dir = Folder(spark, folder or scratch_folder(spark, "digest-index"))
        if not index_dir.has(_LAYOUT_FILE):
            index_dir.add_text(
                _LAYOUT_FILE,
                json.dumps({"buckets": buckets or shuffle_partitions(spark)}),
            )
        self.buckets = json.loads(index_dir.read_text(_LAYOUT_FILE))["buckets"]
        self.name = (
            f"digest_index_{hashlib.sha256(index_dir.uri.encode()).hexdigest()[:16]}"
        )
        self._location = index_dir.uri
        self._is_temporary = folder is None

    def entries(self) -> DataFrame:
        """Return the index, registering it as an external table since Spark reads bucketing only from the catalog."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest binary, keep_id bigint, keep_hash bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {sql_literal(self._location)}"
        )
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index, using a sort-merge anti-join."""
        return digests.join(self.entries().hint("merge"), "digest", "anti")

    def _admit(self, docs: DataFrame) -> DataFrame:
        """Append new digests, and return each distinct row with `copies`, `group_size` and the keep flag `stays`."""
        hashed = (
            select_texts(docs, text_hash=text_hash())
            .withColumn("digest", text_digest(F.col("text")))
            .drop("text")
        )
        distinct_rows = materialize(
            hashed.groupBy(hashed.columns).agg(F.count("*").alias("copies")), "digests"
        )
        grouped = distinct_rows.groupBy("digest").agg(
            F.max(F.struct("doc_id", "text_hash")).alias("last"),
            F.sum("copies").alias("group_size"),
        )
        digest_groups = materialize(grouped, "groups")
        new_entries = self.unseen(digest_groups).select("digest", "last.*")
        new_entries.repartition(self.buckets, "digest").write.insertInto(self.name)
        canonical_docs = materialize(
            digest_groups.drop("last").join(self.entries().hint("merge"), "digest"),
            "keepers",
        )
        release(digest_groups)
        if self._is_temporary:
            self.spark.sql(f"DROP TABLE {self.name}")
        is_canonical = F.expr("doc_id <=> keep_id AND text_hash = keep_hash")
        return salted_join(distinct_rows, canonical_docs, "digest").withColumn(
            "stays", is_canonical
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch, and return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

        `group_size` counts the batch's rows with the same text. At most one copy of a duplicate row is marked `kept`.
        """
        return repeat_rows(self._admit(docs), "copies", "copy").selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "stays AND copy = 1 AS kept",
            "lower(hex(digest)) AS text_sha256",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Index a batch, and return its deduplicated rows with all their columns."""
        return filter_by_document_keys(docs, self._admit(docs).filter("stays"))
