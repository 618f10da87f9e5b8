"""Run this package's NumPy code in Spark tasks on size-bounded batches, and materialize the results."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

import tradeloom
from tradeloom.llm.arrays import lengths_to_offsets, changes
from tradeloom.sources.folders import Folder
from tradeloom.sources.scratch import materialize, scratch_folder

Columns = Mapping[str, object]

# Target bytes of text per batch. Each row counts as at least `_MIN_ROW_BYTES`, which also bounds the row count.
PART_BYTES = 2**20
_MIN_ROW_BYTES = 256

# A single row can be several megabytes, so the writer checks the row group size after every row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors. If imported from an archive, it already shipped with the application."""
    package_dir = Path(tradeloom.__file__).parent
    if not package_dir.is_dir() or any(
        path.endswith("/tradeloom.zip") for path in spark.sparkContext.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    scratch_dir = scratch_folder(spark, "code")
    Folder(spark, scratch_dir).add_bytes("tradeloom.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{scratch_dir}/tradeloom.zip")


def _arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(columns))


def part_slices(values: pa.Array, limit: int = PART_BYTES) -> list[slice]:
    """Split a string or binary array into slices of about `limit` bytes. Individual values are never split."""
    sizes = np.maximum(pc.binary_length(values).fill_null(0).to_numpy(), _MIN_ROW_BYTES)
    starts = np.flatnonzero(changes(lengths_to_offsets(sizes)[:-1] // limit)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(values)])]


def map_parts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    columns: str,
    by: str = "text",
    limit: int = PART_BYTES,
) -> DataFrame:
    """Apply `func` to batches with about `limit` bytes in the column `by`. `columns` is the output DDL schema."""
    ship_package(df.sparkSession)
    schema = _arrow_schema(columns)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in part_slices(batch[by], limit):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), schema)

    return df.mapInArrow(process_batches, columns)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], columns: str
) -> DataFrame:
    """Apply `func` to each group, which must be of bounded size. `columns` is the output DDL schema."""
    ship_package(groups.session)
    schema = _arrow_schema(columns)

    def process_group(rows: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(rows), schema)

    return groups.applyInArrow(process_group, columns)


def map_cogroups(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], Columns],
    columns: str,
) -> DataFrame:
    """Like `map_groups`, but apply `func` to each pair of groups that share a key."""
    ship_package(left.session)
    schema = _arrow_schema(columns)

    def process_cogroup(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(left_rows, right_rows), schema)

    return left.cogroup(right).applyInArrow(process_cogroup, columns)


def list_column(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list column from flattened `values` and per-row `lengths`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary column with the bytes of `values[start:end]` for each consecutive pair of `bounds`."""
    offsets = bounds.astype(np.int64) * values[:1].nbytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def binary_values(column: pa.Array | pa.ChunkedArray, dtype: type | str) -> np.ndarray:
    """Decode a `binary_column` into a flat array of `dtype`."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def materialize_large(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize the result of a step that moves a corpus-sized amount of data.

    Uses stronger compression than `materialize`, and has Spark delete the step's shuffle files immediately rather
    than at a later garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, purpose, _WRITE_OPTIONS)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
