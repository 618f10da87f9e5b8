"""Load CSV extracts into raw tables, keeping all fields as strings."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.joins import attach_summary, skew_join
from tradeloom.operators.ordering import running_totals
from tradeloom.quality.constraints import labelled, text_profile
from tradeloom.session import run_concurrently
from tradeloom.sources.book import TABLES
from tradeloom.sources.extracts import (
    POSITIONS_PER_FILE,
    PROVENANCE,
    read_csv_records,
    split_records,
)
from tradeloom.sources.scratch import materialize
from tradeloom.sources.warehouse import Transaction, Warehouse

PROFILE_COLUMNS = """extract_name string, column_name string, n_rows bigint, n_empty bigint, n_distinct bigint,
                     n_chars bigint, max_length int, n_rejected bigint"""


def _store_extract(change: Transaction, name: str, path: str) -> DataFrame:
    extract = split_records(
        materialize(read_csv_records(change.spark, path), "records")
    )
    columns = extract.rows.drop(*PROVENANCE).columns
    raw_df, rejected_df = run_concurrently(
        change.spark,
        lambda: change.replace(f"raw_{name}", extract.rows, columns),
        lambda: change.replace(f"rejected_{name}", extract.rejected),
    )
    return attach_summary(
        text_profile(raw_df.drop(*PROVENANCE)),
        rejected_df.selectExpr("count(*) AS n_rejected"),
    )


def run_loading(paths: Mapping[str, str], warehouse: Warehouse) -> DataFrame:
    """Load each extract's CSV files into `raw_<name>` and return a profile of every loaded column.

    Records with the wrong number of fields go to `rejected_<name>`. All tables are replaced in one transaction.
    """
    if not paths:
        return warehouse.spark.createDataFrame([], PROFILE_COLUMNS)
    with warehouse.change() as change:
        profiles = run_concurrently(
            change.spark,
            *(
                partial(_store_extract, change, name, path)
                for name, path in paths.items()
            ),
        )
    return labelled("extract_name", dict(zip(paths, profiles)))


class LoadedExtracts:
    """A source that exposes the tables written by `run_loading` to downstream jobs.

    For registry records, `line_no` is derived from file name order and the record's position within its file.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse

    def signature(self, table: str) -> str:
        return self._warehouse.signature(table)

    def read(self, table: str) -> DataFrame:
        df = self._warehouse.snapshot().read(table, audit=True)
        if "line_no" in TABLES[table].names:
            file_numbers, _ = running_totals(
                df.select("source_file").distinct(), ["source_file"], file_no=F.lit(1)
            )
            line_no = F.expr(f"file_no * {POSITIONS_PER_FILE} + source_position")
            df = skew_join(df, file_numbers, "source_file").withColumn(
                "line_no", line_no
            )
        return df.select(TABLES[table].names)
