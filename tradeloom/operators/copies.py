"""Telling identical rows apart without sending all copies of a row to one task.

Rows are ordered by a hash of their values, and that order is cut into slices. A hash spreads different rows evenly,
so a slice that is far fuller than the rest holds a heavily repeated row. Only such slices take the costlier
path: their copies are counted before the shuffle, and made anew, spread over the cluster, after it.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tradeloom.functions.draws import ROW_KEY
from tradeloom.functions.text import quoted
from tradeloom.session import shuffle_partitions

FINGERPRINT = "_fingerprint"
SLICE = "_slice"
COPIES = "_copies"
COPY = "_copy"

# Maximum copies of a row that a task generates in one chunk. Also the excess row count above which a slice is hot.
RUN_LENGTH = 10_000


def _double_columns(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    return [
        column
        for column in columns
        if isinstance(rows.schema[column].dataType, DoubleType)
    ]


def fingerprint(rows: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a 64-bit row hash that, unlike plain `xxhash64`, distinguishes null positions and signed zeros."""
    columns = sorted(columns or rows.columns)
    value_exprs = [f"{name}, {name} IS NULL" for name in map(quoted, columns)]
    sign_exprs = [
        f"{name} = 0 AND pow({name}, -1) < 0"
        for name in map(quoted, _double_columns(rows, columns))
    ]
    return F.expr(f"xxhash64({', '.join(value_exprs + sign_exprs)})")


def _slice_bits(rows: DataFrame) -> int:
    """Return the number of hash bits needed for a few dozen slices per shuffle partition, capped at 65,536 slices."""
    return min((16 * shuffle_partitions(rows.sparkSession)).bit_length(), 16)


def with_hash_slice(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add the `FINGERPRINT` of `columns` and a zero-based, order-preserving `SLICE` ID from its leading bits."""
    num_bits = _slice_bits(rows)
    leading_bits = F.expr(
        f"int(shiftright({FINGERPRINT}, {64 - num_bits}) + {2 ** (num_bits - 1)})"
    )
    return rows.withColumn(FINGERPRINT, fingerprint(rows, columns)).withColumn(
        SLICE, leading_bits
    )


def count_duplicates(rows: DataFrame) -> DataFrame:
    """Return the distinct rows with their counts in `COPIES`, using partial aggregation before the shuffle."""
    # Grouping normalises -0.0 to 0.0, so group doubles under an alias and preserve the originals as aggregates.
    double_cols = _double_columns(rows, rows.columns)
    keys = [
        F.col(column).alias(f"_grouped_{column}") if column in double_cols else column
        for column in rows.columns
    ]
    double_aggs = [F.min(column).alias(column) for column in double_cols]
    return (
        rows.groupBy(keys)
        .agg(F.count("*").alias(COPIES), *double_aggs)
        .select(*rows.columns, COPIES)
    )


class HashSlices(NamedTuple):
    """Rows of the `ordinary` slices, `count_duplicates` of the `hot` slices (if any), and row counts per slice in `sizes`."""

    ordinary: DataFrame
    hot: DataFrame | None
    sizes: dict[int, int]


def split_hot_slices(rows: DataFrame) -> HashSlices:
    """Count the rows in each `with_hash_slice` slice in one scan, and separate the hot slices from the rest."""
    sliced = with_hash_slice(rows)
    slice_sizes = dict(sliced.groupBy(SLICE).count().collect())
    mean_size = sum(slice_sizes.values()) / 2 ** _slice_bits(rows)
    hot_slice_ids = [
        slice_id
        for slice_id, size in slice_sizes.items()
        if size > 4 * mean_size + RUN_LENGTH
    ]
    if not hot_slice_ids:
        return HashSlices(sliced, None, slice_sizes)
    is_hot = F.col(SLICE).isin(hot_slice_ids)
    return HashSlices(
        sliced.filter(~is_hot), count_duplicates(sliced.filter(is_hot)), slice_sizes
    )


def repeat_rows(rows: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 1 in `index_col`.

    Large repeat counts are first split into chunks, which are repartitioned across the cluster.
    """
    count = quoted(count_col)
    unchunked = rows.filter(f"{count} BETWEEN 1 AND {RUN_LENGTH}").selectExpr(
        "*", "1L AS _run_start"
    )
    chunked = (
        rows.filter(f"{count} > {RUN_LENGTH}")
        .selectExpr("*", f"explode(sequence(1L, {count}, {RUN_LENGTH})) AS _run_start")
        .repartition(shuffle_partitions(rows.sparkSession), "_run_start", count_col)
    )
    indices = F.expr(
        f"sequence(_run_start, least(_run_start + {RUN_LENGTH - 1}, {count}))"
    )
    return (
        unchunked.union(chunked)
        .withColumn(index_col, F.explode(indices))
        .drop("_run_start")
    )


def copy_row_key() -> Column:
    """Compute `ROW_KEY` from a row's `FINGERPRINT` and `COPY` number."""
    return F.expr(f"xxhash64({FINGERPRINT}, bigint({COPY}))")


def with_row_key(rows: DataFrame) -> DataFrame:
    """Add `ROW_KEY`, unless it is there: a key for random draws that differs even between identical rows.

    It depends only on the rows' values, not on their order or partitioning. The rows are read twice.
    """
    if ROW_KEY in rows.columns:
        return rows
    ordinary_df, hot_df, _ = split_hot_slices(rows)
    # Fingerprints can collide. Ordering by value keeps the numbering consistent between hot and ordinary slices.
    hash_window = Window.partitionBy(FINGERPRINT).orderBy(sorted(rows.columns))
    numbered = ordinary_df.withColumn(COPY, F.row_number().over(hash_window))
    if hot_df is not None:
        with_offsets = hot_df.withColumn(
            "_earlier", F.sum(COPIES).over(hash_window) - F.col(COPIES)
        )
        expanded = repeat_rows(with_offsets, COPIES, COPY).withColumn(
            COPY, F.expr(f"_earlier + {COPY}")
        )
        numbered = numbered.union(expanded.select(numbered.columns))
    return numbered.withColumn(ROW_KEY, copy_row_key()).drop(FINGERPRINT, SLICE, COPY)
