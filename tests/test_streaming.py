"""Check that streaming results match batch results when input is split randomly and the job crashes midway."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    DuckDBRunner,
    arrow_table,
    assert_same_rows,
    stop,
    collect_tuples,
    write_book,
)
from tradeloom import Book, Warehouse
from tradeloom.sources.book import TABLES
from tradeloom.sources.folders import Folder
from tradeloom.sources.warehouse import Transaction
from tradeloom.statements import load_statement
from tradeloom.streaming import allocations, matching, queries, registry
from tradeloom.streaming.batches import run_available_now

NUM_BATCHES = 3

FEEDS = {
    "stream_ingest_allocations": ["raw_allocations"],
    "stream_dedupe_allocations": ["trade_allocations"],
    "stream_daily_quality": ["trade_allocations"],
    "stream_risk_scores": ["trade_allocations"],
    "stream_registry_upsert": ["raw_entities"],
    "stream_match_blocks": ["trade_allocations", "block_trades"],
}


def write_input_batch(
    source_dir: str, input_dir: Path, feeds: list[str], batch_id: int
) -> None:
    for table in TABLES:
        rows = pq.read_table(f"{source_dir}/{table}.parquet")
        table_dir = input_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        if table in feeds:
            shuffled_indices = np.random.default_rng(1).permutation(len(rows))
            pq.write_table(
                rows.take(shuffled_indices[batch_id::NUM_BATCHES]),
                table_dir / f"{batch_id}.parquet",
            )
        elif batch_id == 0:
            pq.write_table(rows, table_dir / "all.parquet")


@pytest.mark.parametrize("name", FEEDS)
def test_rows_are_processed_exactly_once_across_failures(
    spark, odd_book, tmp_path, monkeypatch, name
):
    input_dir = tmp_path / "inbox"
    commit = Folder.add_text

    def run_query():
        return getattr(queries, name)(
            spark, str(input_dir), output=str(tmp_path / "out")
        )

    def fail_after_commit(*args):
        commit(*args)
        stop()

    for batch_id, failing_commit in enumerate([stop, fail_after_commit]):
        write_input_batch(odd_book, input_dir, FEEDS[name], batch_id)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(Folder, "add_text", failing_commit)
            run_query()
        run_query()
    write_input_batch(odd_book, input_dir, FEEDS[name], NUM_BATCHES - 1)
    DuckDBRunner(odd_book).assert_returns(
        run_query(), load_statement(f"streaming/{name}")
    )


def random_row(rng: random.Random, table: str, row_id: int) -> dict:
    """Generate a row from low-cardinality values so that duplicates, ties and late-arriving matches are common."""
    key = rng.choice([None, "", *"ABCDEFGH"])
    event_time = datetime(2024, 1, 1) + timedelta(days=rng.choice([0, 31, 32]))
    if table == "raw_entities":
        updated_at = rng.choice(
            [None, "bad", f"{event_time.isoformat()}Z", f"{event_time.isoformat()}Z"]
        )
        timestamp_fields = {
            "publicationdatetime": "2024-01-01T00:00:00Z",
            "lastupdatedate": updated_at,
        }
        return {
            "line_no": row_id * 37 % 101,
            "ns1_lei": key,
            "ns1_legalname": str(row_id),
            **timestamp_fields,
        }
    if table == "block_trades":
        return {
            "block_trade_id": key if row_id % 4 == 0 else "unused",
            "tradedatetime": event_time,
        }
    allocation_fields = {
        "allocation_tradedatetime": rng.choice([event_time, event_time, None]),
        "price": rng.choice([0.0, -0.0]),
    }
    return {"block_trade_id": key, "manual_lei": False, **allocation_fields}


@pytest.mark.parametrize(
    "name, job, table",
    [
        ("stream_registry_upsert", registry.upsert_registry, registry.TABLE),
        (
            "stream_dedupe_allocations",
            allocations.drop_redeliveries,
            "distinct_allocations",
        ),
        ("stream_match_blocks", matching.match_feeds, matching.TABLE),
    ],
)
def test_each_batch_updates_target_table_correctly_without_reading_it(
    spark, configure, tmp_path, monkeypatch, name, job, table
):
    configure({"spark.sql.shuffle.partitions": "2"})
    rng = random.Random(0)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    for source_table, schema in TABLES.items():
        (tmp_path / f"{source_table}.parquet").mkdir()
        pq.write_table(
            arrow_table(schema, []), tmp_path / f"{source_table}.parquet/none.parquet"
        )
    monkeypatch.setattr(Transaction, "read", stop)
    db = DuckDBRunner(str(tmp_path))
    stream = job(*map(Book(spark, str(tmp_path)).feed, FEEDS[name]), warehouse).start()
    try:
        for batch_id in range(20):
            feed = FEEDS[name][batch_id % len(FEEDS[name])]
            rows = [random_row(rng, feed, 5 * batch_id + i) for i in range(5)]
            pq.write_table(arrow_table(TABLES[feed], rows), tmp_path / "arriving")
            (tmp_path / "arriving").rename(
                tmp_path / f"{feed}.parquet/{batch_id}.parquet"
            )
            stream.processAllAvailable()
            db.assert_returns(
                warehouse.read(table), load_statement(f"streaming/{name}")
            )
    finally:
        stream.stop()
    assert all(
        len(metadata.parts) <= 8 for metadata in warehouse.snapshot().tables.values()
    )


def test_invalid_registry_records_are_quarantined_with_reason(spark, tmp_path):
    base_record = {"publicationdatetime": "2024-01-01T00:00:00Z"}
    records = [
        {"line_no": 1, "ns1_lei": "A", **base_record},
        {"line_no": 2, "ns1_lei": "", **base_record},
        {"line_no": 3, **base_record},
        {"line_no": 4, "ns1_lei": "A", "lastupdatedate": "soon"},
    ]
    queries.stream_registry_upsert(
        spark, write_book(tmp_path / "in", raw_entities=records), str(tmp_path / "out")
    )
    assert_same_rows(
        Warehouse(spark, str(tmp_path / "out"))
        .read("refused_entities")
        .select("line_no", "reason", "detail"),
        [
            (2, "no_key", "ns1_lei: missing"),
            (3, "no_key", "ns1_lei: missing"),
            (4, "invalid", "publicationdatetime: missing; lastupdatedate: malformed"),
        ],
    )


def test_risk_statistics_accumulate_across_batches(spark, tmp_path):
    static_book = Book(
        spark,
        write_book(
            tmp_path / "still",
            block_trades=[{"block_trade_id": "B", "base_product": "Spot"}],
        ),
    )
    input_dir = tmp_path / "trade_allocations.parquet"
    input_dir.mkdir()
    # With an unknown fund and no settlement date, these prices score 2, 2, 4 and 8.
    for batch_id, prices in enumerate([[1, 1], [1e5], [1e7]]):
        rows = [
            {"block_trade_id": "B", "amount": 1, "price": price} for price in prices
        ]
        pq.write_table(
            arrow_table(TABLES["trade_allocations"], rows),
            input_dir / f"{batch_id}.parquet",
        )
    warehouse = Warehouse(spark)
    feed = Book(spark, str(tmp_path)).feed("trade_allocations", batch_bytes=1)
    run_available_now(
        allocations.score_arrivals(
            feed, static_book.blocks, datetime(2024, 6, 14).date(), warehouse
        )
    )
    assert collect_tuples(warehouse.read("risk_statistics")) == [
        (4, 2.0, 8.0, 4.0, pytest.approx(8**0.5))
    ]


def test_new_checkpoint_is_rejected_instead_of_treated_as_replay(
    spark, sample_book, tmp_path
):
    book = Book(spark, sample_book)
    warehouse = Warehouse(spark)
    writer = allocations.ingest(book.feed("raw_allocations"), book.master, warehouse)
    run_available_now(writer)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_available_now(writer.option("checkpointLocation", str(tmp_path)))
