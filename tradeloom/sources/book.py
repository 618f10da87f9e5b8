"""Readers for the input tables of a trading book."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tradeloom import schemas
from tradeloom.sources.folders import Folder

TABLES = {
    "raw_entities": schemas.RAW_ENTITIES,
    "raw_blocks": schemas.RAW_BLOCKS,
    "raw_allocations": schemas.RAW_ALLOCATIONS,
    "extract_records": schemas.EXTRACT_RECORDS,
    "entity_master": schemas.MASTER,
    "block_trades": schemas.BLOCKS,
    "trade_allocations": schemas.ALLOCATIONS,
    "future_block_lines": schemas.LINES,
    "future_allocation_lines": schemas.LINES,
}


class Source(Protocol):
    """A job's input source: a `Book`, a `Warehouse`, or the extracts loaded into one."""

    def read(self, table: str, /) -> DataFrame: ...

    def signature(self, table: str, /) -> str:
        """Return a fingerprint for detecting changes to the table."""


class Book:
    """A read-only input directory containing `<table>.parquet` (a file or directory) for any of `TABLES`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLES[table]).parquet(self.path(table))

    def signature(self, table: str) -> str:
        return Folder(self.spark, self.path(table)).signature()

    def feed(self, table: str, batch_bytes: int = 64 * 2**30) -> DataFrame:
        """Stream the table's existing and new files. Each micro-batch reads up to `batch_bytes`, or one larger file."""
        reader = self.spark.readStream.schema(TABLES[table]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # The streaming file source accepts a single file only if its path is a glob pattern.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")

    @property
    def master(self) -> DataFrame:
        return self.read("entity_master")

    @property
    def blocks(self) -> DataFrame:
        return self.read("block_trades")

    @property
    def allocations(self) -> DataFrame:
        return self.read("trade_allocations")
