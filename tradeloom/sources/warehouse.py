"""Storage with atomic commits for the Parquet tables and exports that jobs write.

Every write goes to a new directory under `tables/<name>/` or `exports/<name>/`. A small versioned JSON file under
`_commits/` then records which directories are current. As a result, a job can overwrite a table it is reading, a
failure at any point leaves either the old or the new state, and a job's progress is committed together with its data.
Data files are never overwritten or deleted; `Warehouse.obsolete_folders` lists the directories safe to clean up.

After each commit, `exports/current.json` and the published tables are updated to point to the current exports.
"""

import dataclasses
import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tradeloom.functions.text import quoted
from tradeloom.sources import catalog
from tradeloom.sources.book import TABLES, Book
from tradeloom.sources.folders import Folder
from tradeloom.sources.scratch import scratch_folder
from tradeloom.sources.tsv import record_text, write_records

log = logging.getLogger(__name__)

CURRENT_EXPORTS = "current.json"

# `Transaction.append_batch` compacts this many parts from the same tier into one.
PARTS_PER_MERGE = 8

_EMPTY = json.dumps({"tables": {}, "exports": {}, "notes": {}})


class NotStoredError(LookupError):
    """Raised when a table or export is missing because the job that writes it has not run in this warehouse."""


@dataclasses.dataclass
class Table:
    """Table metadata: the file `schema` (as JSON), the non-audit `columns`, and the data directories (`parts`)."""

    schema: dict
    columns: list[str]
    partition_by: str | None
    parts: list[str]
    batches: int = 0

    def layout(self) -> tuple:
        column_types = {field["name"]: field["type"] for field in self.schema["fields"]}
        return [
            (column, column_types[column]) for column in self.columns
        ], self.partition_by


class Snapshot:
    """A point-in-time view of a warehouse: its `tables`, the paths of its `exports`, and job metadata (`notes`).

    `merged` defines each merge-on-read table as a query over a stored log table. `published` maps each catalog table
    to its export name and directory.
    """

    def __init__(self, spark: SparkSession, folder: str, state: str) -> None:
        manifest = json.loads(state)
        self.spark = spark
        self.folder = folder
        self.tables = {
            name: Table(**table) for name, table in manifest["tables"].items()
        }
        self.exports: dict[str, str] = manifest["exports"]
        self.notes: dict[str, Any] = manifest["notes"]
        self.merged: dict[str, dict[str, str]] = manifest.get("merged", {})
        self.published: dict[str, dict[str, str]] = manifest.get("published", {})

    def state(self) -> str:
        """Serialize the snapshot to the JSON stored in a commit file."""
        state = {
            name: getattr(self, name)
            for name in ("tables", "exports", "notes", "merged", "published")
        }
        return json.dumps(state, default=dataclasses.asdict)

    def read(self, name: str, audit: bool = False) -> DataFrame:
        """Read a table. If `audit` is set, include the audit columns added by the job that wrote it."""
        if name in self.merged:
            return self.spark.sql(
                self.merged[name]["query"], log=self.read(self.merged[name]["log"])
            )
        if name not in self.tables:
            raise NotStoredError(
                f"{self.folder} has no table {name}; it has {sorted(self.tables | self.merged)}"
            )
        table = self.tables[name]
        df = self._scan(name, table)
        return (
            df
            if audit or df.columns == table.columns
            else df.selectExpr(*map(quoted, table.columns))
        )

    def parts(self, name: str) -> list[str]:
        """Return the table's data directories, or an empty list if the table does not exist."""
        return self.tables[name].parts if name in self.tables else []

    def _scan(self, name: str, table: Table) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        reader = self.spark.read.schema(schema)
        if not table.partition_by:
            return reader.parquet(*table.parts)
        return (
            reader.option("basePath", f"{self.folder}/tables/{name}")
            .parquet(*table.parts)
            .select(schema.names)
        )


class Transaction(Snapshot):
    """A set of writes committed atomically. A transaction can read its own writes to validate them before commit.

    Multiple threads may write through one transaction, including to the same table.
    """

    def replace(
        self,
        name: str,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        **options: str,
    ) -> DataFrame:
        """Overwrite the table with `df`, using any extra Parquet `options`, and read back the written rows.

        If `columns` is given, the table exposes only those; the rest remain in its files as audit columns.
        """
        self.tables[name] = self._write(name, df, columns, None, **options)
        return self._scan(name, self.tables[name])

    def append(
        self,
        name: str,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Append `df` to the table, creating the table if needed, and read back the appended rows."""
        appended = self._write(name, df, columns, partition_by)
        table = self.tables.setdefault(name, dataclasses.replace(appended, parts=[]))
        if table.layout() != appended.layout():
            raise ValueError(
                f"the rows do not have the columns or the partitioning of table {name}"
            )
        table.parts.extend(appended.parts)
        return self._scan(name, appended)

    def append_batch(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Append a micro-batch like `append`, then apply tiered compaction to the most recent parts.

        The number of parts and the write amplification both grow only logarithmically with the number of batches.
        """
        appended_df = self.append(name, df, partition_by=partition_by)
        self.tables[name].batches += 1
        num_batches = self.tables[name].batches
        num_parts = 1
        while num_batches % PARTS_PER_MERGE == 0:
            num_batches = num_batches // PARTS_PER_MERGE
            num_parts = num_parts + PARTS_PER_MERGE - 1
        if num_parts > 1:
            self.compact(name, num_parts, condense)
        return appended_df

    def merge_on_read(self, name: str, log: str, query: str) -> None:
        """Define `name` as a SQL `query` evaluated on every read, where `{log}` refers to the stored table `log`."""
        self.merged[name] = {"log": log, "query": query}

    def export(self, name: str, df: DataFrame) -> str:
        """Export `df` as TSV, superseding any previous export of that name, and return the output directory."""
        return self.export_records(name, df.select(record_text(df.schema)))

    def export_records(self, name: str, records_df: DataFrame) -> str:
        """Like `export`, but for a single column of already serialized records."""
        folder = f"{self.folder}/exports/{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        write_records(records_df, folder)
        self.exports[name] = folder
        log.info("exported %s to %s", name, folder)
        return folder

    def publish(self, name: str, schema: StructType, database: str = "default") -> str:
        """Register an export as a typed catalog table that tracks later exports, and return its qualified name."""
        if name not in self.exports:
            raise NotStoredError(f"{self.folder} has no export of {name}")
        table = catalog.publish_export(
            self.spark, name, schema, self.exports[name], database
        )
        self.published[table] = {"export": name, "folder": self.exports[name]}
        return table

    def unpublish(self, name: str, database: str = "default") -> None:
        """Drop a published table from the catalog without deleting its data files."""
        catalog.unpublish(self.spark, name, database)
        self.published.pop(catalog.qualified_name(name, database), None)

    def announce_exports(self) -> None:
        """Sync the pointer file and published tables with the current exports, which must already be committed.

        A table missing from this session's catalog may exist in another, so its entry is left unchanged. A table
        that was recreated over files outside the exports directory is no longer tracked by this warehouse.
        """
        exports_dir = Folder(self.spark, f"{self.folder}/exports")
        pointer_json = json.dumps(self.exports, indent=2, sort_keys=True)
        if (
            not exports_dir.has(CURRENT_EXPORTS)
            or exports_dir.read_text(CURRENT_EXPORTS) != pointer_json
        ):
            exports_dir.set_pointer(CURRENT_EXPORTS, pointer_json)
        new_locations = {}
        for table, entry in list(self.published.items()):
            current_path = self.exports[entry["export"]]
            if entry["folder"] == current_path or not self.spark.catalog.tableExists(
                table
            ):
                continue
            if (catalog.get_table_location(self.spark, table) or "").startswith(
                f"{exports_dir.uri}/"
            ):
                new_locations[table] = entry["folder"] = current_path
            else:
                del self.published[table]
        catalog.set_table_locations(self.spark, new_locations)

    def drop(self, name: str) -> None:
        """Remove the table's metadata if it exists, so the next append creates a new table."""
        self.tables.pop(name, None)

    def adopt(self, book: Book, name: str) -> None:
        """Create a shallow clone of the book's table. Data files are immutable, so they are safe to share."""
        source_uri = Folder(self.spark, book.path(name)).uri
        self.tables[name] = Table(
            TABLES[name].jsonValue(), TABLES[name].names, None, [source_uri]
        )

    def compact(
        self,
        name: str,
        num_parts: int | None = None,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact all of a table's parts, or only the latest `num_parts`, into one part with well-sized files.

        `condense` may reduce the rows of a log table, provided the merge-on-read result stays the same.
        """
        table = self.tables[name]
        part_slice = slice(-num_parts if num_parts else 0, None)
        df = self._scan(name, dataclasses.replace(table, parts=table.parts[part_slice]))
        rebalanced_df = (condense(df) if condense else df).hint(
            "rebalance", *filter(None, [table.partition_by])
        )
        table.parts[part_slice] = self._write(
            name, rebalanced_df, None, table.partition_by
        ).parts

    def report(self, **counts: int) -> None:
        """Log a job's counts and record them in `notes["counts"]`."""
        log.info("%s", ", ".join(f"{name}={count}" for name, count in counts.items()))
        self.notes.setdefault("counts", {}).update(counts)

    def _write(
        self,
        name: str,
        df: DataFrame,
        columns: Sequence[str] | None,
        partition_by: str | None,
        **options: str,
    ) -> Table:
        part_path = f"{self.folder}/tables/{name}/part=p{uuid.uuid4().hex}"
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.options(**_dictionary_options(df.schema), **options).parquet(part_path)
        return Table(
            df.schema.jsonValue(),
            list(columns or df.columns),
            partition_by,
            [part_path],
        )


class Warehouse:
    """An output directory of tables that supports concurrent readers and a single writer.

    If `folder` is omitted, an empty warehouse is created in scratch space and deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            Folder(spark, folder).uri if folder else scratch_folder(spark, "warehouse")
        )
        self._commits = Folder(spark, f"{self.folder}/_commits")
        self._version = self._commits.count("*.json")

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit."""
        return Snapshot(self.spark, self.folder, self._latest()[1])

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def signature(self, name: str) -> str:
        """Return a fingerprint for detecting changes to the table."""
        return " ".join(self.snapshot().parts(name))

    def start_from(self, book: Book, *table_names: str) -> "Warehouse":
        """Shallow-clone the named tables from the book, skipping any that already exist."""
        with self.change() as txn:
            for name in set(table_names) - set(txn.tables):
                txn.adopt(book, name)
        return self

    def obsolete_folders(self) -> list[str]:
        """List the orphaned directories left by replaced tables, superseded exports and interrupted jobs.

        They are safe to delete while no job is running. Directories a published table may still read are excluded.
        """
        snapshot = self.snapshot()
        in_use = {
            part for table in snapshot.tables.values() for part in table.parts
        } | set(snapshot.exports.values())
        in_use |= {entry["folder"] for entry in snapshot.published.values()}
        return sorted(
            set(Folder(self.spark, self.folder).find("{tables,exports}/*/*")) - in_use
        )

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit it if the block exits without an exception."""
        with self._commit() as txn:
            yield txn
        if txn.exports:
            with self._commit() as publish_txn:
                publish_txn.announce_exports()

    @contextmanager
    def _commit(self) -> Iterator[Transaction]:
        version, state = self._latest()
        txn = Transaction(self.spark, self.folder, state)
        yield txn
        if txn.state() != state:
            self._commits.add_text(_commit_name(version + 1), txn.state())

    def _latest(self) -> tuple[int, str]:
        version = self._version
        while self._commits.has(_commit_name(version + 1)):
            version += 1
        self._version = version
        return version, (
            self._commits.read_text(_commit_name(version)) if version else _EMPTY
        )


def _dictionary_options(schema: StructType) -> dict[str, bool]:
    """Return options that disable costly dictionary encoding for high-cardinality timestamps, numbers and IDs."""
    columns = [
        field.name
        for field in schema
        if field.dataType != StringType() or field.name.endswith("id")
    ]
    return {f"parquet.enable.dictionary#{name}": False for name in columns}


def _commit_name(version: int) -> str:
    return f"{version:010d}.json"
