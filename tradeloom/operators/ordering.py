"""Row numbers and running totals over a whole table or a very large group, without a single-partition window.

The sort order is split into contiguous slices. Each slice is summed independently and offset by the total of the
preceding slices. Only those totals, one row per slice, are ever collected in one place.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.arrays import long_array
from tradeloom.operators.copies import (
    COPIES,
    COPY,
    FINGERPRINT,
    SLICE,
    repeat_rows,
    split_hot_slices,
    with_hash_slice,
)
from tradeloom.sources.scratch import materialize

NUMBER = "_number"
GROUP_SIZE = "_group_size"

Order = Sequence[Column | str]


class NumberedRows(NamedTuple):
    """Rows whose `NUMBER` column runs from 1 to `size` without gaps."""

    rows: DataFrame
    size: int


def with_range_slice(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition `df` by `order_by` into slices of similar size and add the partition ID as `SLICE`.

    Range boundaries are sampled, so the result is materialized to ensure all downstream steps see the same slices.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(SLICE, F.spark_partition_id()),
        "slices",
    )


def _slice_offset(slice_sums: Mapping[int, int]) -> Column:
    """Return the total of `slice_sums` over all slices preceding the row's slice."""
    ordered_sums = (
        slice_sums.get(slice_id, 0) for slice_id in range(max(slice_sums, default=0))
    )
    return F.get(long_array(accumulate(ordered_sums, initial=0)), SLICE)


def _cumulative_sum(
    amount: Column, order_by: Order, group_by: Sequence[str] = ()
) -> Column:
    window = Window.partitionBy(*group_by, SLICE).orderBy(*order_by)
    return F.sum(amount).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def running_totals(
    df: DataFrame, order_by: Order, **amounts: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Add an inclusive running total for each integer amount, and also return the grand totals.

    Pass `position=lit(1)` to number the rows. `order_by` must have no ties, and the amounts must be non-null.
    """
    sliced = with_range_slice(df, order_by)
    per_slice = (
        sliced.groupBy(SLICE)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .collect()
    )
    sums = {name: {row[SLICE]: row[name] for row in per_slice} for name in amounts}
    running_sums = {
        name: _slice_offset(sums[name]) + _cumulative_sum(amount, order_by)
        for name, amount in amounts.items()
    }
    return sliced.withColumns(running_sums).drop(SLICE), {
        name: sum(sums[name].values()) for name in amounts
    }


def number_by_key(df: DataFrame, keys: Sequence[str]) -> NumberedRows:
    """Number rows that are unique on `keys`, in a pseudorandom order that depends only on the key values."""
    sliced = with_hash_slice(df, keys)
    slice_sizes = dict(sliced.groupBy(SLICE).count().collect())
    row_number = _slice_offset(slice_sizes) + _cumulative_sum(
        F.lit(1), [FINGERPRINT, *keys]
    )
    return NumberedRows(
        sliced.withColumn(NUMBER, row_number).drop(FINGERPRINT, SLICE),
        sum(slice_sizes.values()),
    )


def number_rows(df: DataFrame) -> NumberedRows:
    """Number all rows, including duplicates, in an order that depends only on their values."""
    ordinary_df, hot_df, slice_sizes = split_hot_slices(df)
    offset = _slice_offset(slice_sizes)
    order_by = [FINGERPRINT, *sorted(df.columns)]
    numbered = ordinary_df.withColumn(
        NUMBER, offset + _cumulative_sum(F.lit(1), order_by)
    )
    if hot_df is not None:
        with_offsets = hot_df.withColumn(
            "_earlier",
            offset + _cumulative_sum(F.col(COPIES), order_by) - F.col(COPIES),
        )
        expanded = repeat_rows(with_offsets, COPIES, COPY).withColumn(
            NUMBER, F.expr(f"_earlier + {COPY}")
        )
        numbered = numbered.union(expanded.select(numbered.columns))
    return NumberedRows(numbered.drop(FINGERPRINT, SLICE), sum(slice_sizes.values()))


def number_in_groups(
    df: DataFrame, group_by: Sequence[str], keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Number rows within each group as in `number_by_key`, adding `NUMBER` (from 1 per group) and `GROUP_SIZE`.

    With a `weight` column, each row spans that many consecutive numbers and `NUMBER` is the last of them.
    """
    weight_expr = F.expr(weight)
    sliced = with_hash_slice(df, keys).withColumn("_group", F.struct(*group_by))
    slice_window = Window.partitionBy("_group").orderBy(SLICE)
    offsets = (
        sliced.groupBy("_group", SLICE)
        .agg(F.sum(weight_expr).alias("_size"))
        .select(
            "_group",
            SLICE,
            (F.sum("_size").over(slice_window) - F.col("_size")).alias("_start"),
            F.sum("_size").over(Window.partitionBy("_group")).alias(GROUP_SIZE),
        )
    )
    numbered_in_slice = sliced.withColumn(
        NUMBER, _cumulative_sum(weight_expr, [FINGERPRINT, *keys], ["_group"])
    )
    numbered = numbered_in_slice.join(offsets, ["_group", SLICE]).withColumn(
        NUMBER, F.expr(f"_start + {NUMBER}")
    )
    return numbered.drop("_group", FINGERPRINT, SLICE, "_start")


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `position`.

    Each task emits only its local top `limit` rows per group, so a large group is never shuffled in full.
    """

    def take_top_rows(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn("position", position).filter(
            f"position <= {limit:d}"
        )

    # Up to this threshold, Spark applies the per-group limit before the shuffle automatically.
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_rows(
            df.withColumn("_task", F.spark_partition_id()), [*group_by, "_task"]
        ).drop("_task")
    return take_top_rows(df, group_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key, sorted by `order_by` with nulls first, plus any per-key `aggregates`.

    This is implemented as an aggregation, so each key's rows are reduced before the shuffle.
    """
    value_cols = [
        column
        for column in df.columns
        if column not in keys and column not in aggregates
    ]
    # If `order_by` covers every value column, the sort key already holds the row, so `max` avoids shuffling it twice.
    last_row = (
        F.max(F.struct(*order_by))
        if set(value_cols) <= set(order_by)
        else F.max_by(F.struct(*value_cols), F.struct(*order_by))
    )
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    unpacked_cols = [F.col("_last")[column].alias(column) for column in value_cols]
    return (
        df.groupBy(*keys)
        .agg(last_row.alias("_last"), *extra_aggs)
        .select(*keys, *unpacked_cols, *aggregates)
    )
