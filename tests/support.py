"""Test helpers for building small tables and comparing results."""

import io
import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tradeloom.sources.book import TABLES
from tradeloom.sources.tsv import read_tsv
from tradeloom.sources.warehouse import Warehouse


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


def stop(*_arguments, **_options):
    raise SimulatedJobFailure("stopped by the test")


def arrow_table(schema: StructType, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    assert all(record.keys() <= set(schema.names) for record in records)
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_book(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write a book as Parquet files and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def exported(warehouse: Warehouse, name: str, schema: StructType) -> DataFrame:
    return read_tsv(warehouse.spark, warehouse.snapshot().exports[name], schema)


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return physical_plan(df)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def get_shuffle_stats(df: DataFrame) -> list[tuple[set[str], int]]:
    """Execute `df` and return the column names and number of records written for each shuffle."""
    df.collect()
    shuffle_stats = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            shuffle_stats.append(
                (
                    set(node.schema().fieldNames()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
    return shuffle_stats


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Doubles use a tolerance as summation order can vary."""
    left, right = (
        sorted(rows if isinstance(rows, list) else collect_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for actual_row, expected_row in zip(left, right):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_counts_within_tolerance(
    observed: Iterable | Mapping, expected: Mapping[object, float]
) -> None:
    """Assert that each observed count is within five standard deviations, plus five, of its expected value."""
    counts = Counter(observed)
    assert (
        counts.keys() <= expected.keys()
    ), f"unexpected values: {counts.keys() - expected.keys()}"
    for value, mean in expected.items():
        assert (
            abs(counts[value] - mean) <= 5 * math.sqrt(mean) + 5
        ), f"{value}: {counts[value]}, expected {mean:.1f}"


def assert_uniform(observed: Iterable, values: Iterable) -> None:
    samples, choices = list(observed), list(values)
    assert_counts_within_tolerance(
        samples,
        {
            value: n * len(samples) / len(choices)
            for value, n in Counter(choices).items()
        },
    )


class DuckDBRunner:
    """Run DuckDB queries against a book's tables and named Spark DataFrames."""

    def __init__(self, book_path: str, **result_dfs: DataFrame) -> None:
        self.connection = duckdb.connect()
        for name in TABLES:
            self.connection.read_parquet(f"{book_path}/{name}.parquet").create_view(
                name
            )
        for name, df in result_dfs.items():
            self.connection.from_arrow(df.toArrow()).create(name)

    def rows(self, query: str) -> list[tuple]:
        return self.connection.sql(query).fetchall()

    def column(self, query: str) -> list:
        return [row[0] for row in self.rows(query)]

    def value(self, query: str):
        return self.rows(query)[0][0]

    def assert_all(self, source: str, *conditions: str) -> None:
        """Assert that `source` is non-empty and every row satisfies all conditions."""
        assert self.value(f"SELECT count(*) FROM {source}") > 0
        for condition in conditions:
            assert (
                self.rows(
                    f"SELECT * FROM {source} WHERE ({condition}) IS NOT TRUE LIMIT 3"
                )
                == []
            ), condition

    def assert_same(self, actual_query: str, expected_query: str) -> None:
        assert_same_rows(self.rows(actual_query), self.rows(expected_query))

    def assert_returns(self, result_df: DataFrame, query: str) -> None:
        assert result_df.columns == self.connection.sql(query).columns
        assert_same_rows(result_df, self.rows(query))
