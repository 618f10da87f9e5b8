"""Streaming jobs for allocations: ingestion, deduplication, data quality metrics and risk scoring."""

from collections.abc import Iterable, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradeloom.operators.validation import rows_to_quarantine
from tradeloom.risk.model import STANDARD_MODEL, RiskModel
from tradeloom.risk.scoring import (
    SCORE_COLUMNS,
    Scoring,
    rescale,
    score_counts,
    score_statistics,
)
from tradeloom.schemas import ALLOCATION_CELLS
from tradeloom.session import run_concurrently
from tradeloom.sources.warehouse import Transaction, Snapshot, Warehouse
from tradeloom.streaming.batches import exactly_once_writer, use_rocksdb_state_store
from tradeloom.trades.allocations import conform_allocations
from tradeloom.trades.links import enrich_with_master


def ingest(
    raw_feed: DataFrame, master: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Conform, enrich and append valid rows to `accepted_allocations`; quarantine the rest in `refused_allocations`."""

    def process_batch(txn: Transaction, raw_df: DataFrame) -> None:
        accepted_df = enrich_with_master(
            conform_allocations(raw_df), master, "allocation_lei"
        )
        run_concurrently(
            txn.spark,
            lambda: txn.append_batch("accepted_allocations", accepted_df),
            lambda: txn.append_batch(
                "refused_allocations", rows_to_quarantine(raw_df, ALLOCATION_CELLS)
            ),
        )

    return exactly_once_writer(raw_feed, warehouse, "ingest", process_batch)


def _row_digest(df: DataFrame) -> dict[str, Column]:
    """Return two columns that form a 128-bit row hash. The hash is null-aware and treats -0.0 and 0.0 as equal."""
    values = [
        F.col(name) + 0.0 if dtype == "double" else F.col(name)
        for name, dtype in df.dtypes
    ]
    hash_inputs = [expr for value in values for expr in (value, F.isnull(value))]
    return {f"_digest_{salt}": F.xxhash64(F.lit(salt), *hash_inputs) for salt in (1, 2)}


def _deduplicate_arrow_batches(feed: DataFrame, key_columns: list[str]) -> DataFrame:
    """Deduplicate within each Arrow batch. Spark's streaming deduplication would otherwise shuffle every duplicate."""

    # Nested so that it is pickled by value and executors do not need to import this module.
    def keep_first_per_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {
                    "row": np.arange(len(batch)),
                    **{name: batch[name] for name in key_columns},
                }
            )
            first_rows = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("row", "min")])
            yield batch.take(first_rows["row_min"].to_numpy())

    return feed.mapInArrow(keep_first_per_key, feed.schema)


def drop_redeliveries(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Deduplicate the stream on all columns and append each row's first occurrence to `distinct_allocations`.

    The state store holds a 16-byte digest per distinct row.
    """
    use_rocksdb_state_store(feed.sparkSession)
    digest = _row_digest(feed)
    deduplicated_df = (
        _deduplicate_arrow_batches(feed.withColumns(digest), list(digest))
        .dropDuplicates(list(digest))
        .drop(*digest)
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append_batch("distinct_allocations", batch_df)

    return exactly_once_writer(deduplicated_df, warehouse, "dedupe", process_batch)


def count_daily_defects(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `daily_quality`. State is one row per day and depository and never expires, so late rows are counted."""
    metrics_df = feed.groupBy(
        F.to_date("allocation_tradedatetime").alias("allocation_date"),
        "settlement_depository",
    ).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(
            "count_if(allocation_lei IS NULL OR allocation_lei = '') AS n_missing_lei"
        ),
        F.expr("count_if(gmei_entered IS NULL) AS n_unknown"),
        F.expr("count_if(settlement_confirm_date IS NULL) AS n_unconfirmed"),
        F.expr("count_if(price < 0) AS n_negative_price"),
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.replace("daily_quality", batch_df)

    return exactly_once_writer(
        metrics_df, warehouse, "daily_quality", process_batch
    ).outputMode("complete")


def score_arrivals(
    feed: DataFrame,
    blocks_df: DataFrame,
    today: date,
    warehouse: Warehouse,
    model: RiskModel = STANDARD_MODEL,
) -> DataStreamWriter:
    """Append scores to `risk_scores` and update `risk_statistics`.

    Statistics are computed from the `risk_score_counts` histogram (one row per score), so no batch rescans the book.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        scored_batch_df = Scoring(batch_df, blocks_df, today, model).rows(
            "trading_desk"
        )
        scores_df = scored_batch_df.select(*SCORE_COLUMNS, "trading_desk", "points")
        counts_df = txn.append_batch("risk_scores", scores_df).selectExpr(
            "points", "1L AS n_pairs"
        )
        if "risk_score_counts" in txn.tables:
            counts_df = counts_df.union(txn.read("risk_score_counts"))
        counts_df = txn.replace("risk_score_counts", score_counts(counts_df))
        txn.replace(
            "risk_statistics", score_statistics(counts_df, population=model.population)
        )

    input_df = feed.select(
        "allocation_id",
        "block_trade_id",
        "amount",
        "price",
        "gmei_entered",
        "settlement_date",
    )
    return exactly_once_writer(input_df, warehouse, "risk_scores", process_batch)


def current_scores(snapshot: Snapshot) -> DataFrame:
    """Return all scores written by `score_arrivals`, min-max scaled to 0-20 using the snapshot's statistics."""
    rescaled_df = rescale(
        snapshot.read("risk_scores"), snapshot.read("risk_statistics")
    )
    return rescaled_df.select(*SCORE_COLUMNS, "trading_desk", "min_max_dk_risk")
