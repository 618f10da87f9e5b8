"""Per-key record history: change detection, validity intervals and as-of joins.

The data may be heavily skewed towards one key. Windows over a hot key are limited to one slice (a range partition
on key and time), and values needed from other slices are carried across the slice boundaries.
All functions expect (key, time) to be unique and both columns to be non-null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.operators.joins import find_hot_keys, salted_join
from tradeloom.operators.ordering import SLICE, with_range_slice
from tradeloom.sources.scratch import materialize

# Maximum number of records compared with each row in one step of the as-of join.
PAGE_SIZE = 64


def _with_slice_boundaries(
    df: DataFrame,
    source_df: DataFrame,
    key: str,
    aggregates: Sequence[Column],
    **boundary_cols: Column,
) -> DataFrame:
    """Add `boundary_cols`, computed from `aggregates` per key and slice. They are null for single-slice keys."""
    boundaries = (
        source_df.groupBy(key, SLICE)
        .agg(*aggregates)
        .withColumns(
            {**boundary_cols, "_slices": F.count("*").over(Window.partitionBy(key))}
        )
        .filter("_slices > 1")
        .select(key, SLICE, *boundary_cols)
    )
    # Safe to broadcast: only a slice's first and last key can span slices, so there are at most two rows per slice.
    return df.join(F.broadcast(boundaries), [key, SLICE], "left")


def _drop_consecutive_duplicates(
    sliced: DataFrame, key: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Keep records whose `columns` differ from the previous record for the same key."""
    values = F.struct(*columns)
    lagged = sliced.withColumn(
        "_before", F.lag(values).over(Window.partitionBy(key, SLICE).orderBy(time_col))
    )
    previous = F.lag("_last").over(Window.partitionBy(key).orderBy(SLICE))
    joined = _with_slice_boundaries(
        lagged,
        sliced,
        key,
        [F.max_by(values, time_col).alias("_last")],
        _carried=previous,
    )
    return joined.filter(~values.eqNullSafe(F.coalesce("_before", "_carried"))).drop(
        "_before", "_carried"
    )


def _versions_of_hot_keys(
    df: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    sliced = with_range_slice(df, [key, time_col])
    if tracked_cols:
        sliced = materialize(
            _drop_consecutive_duplicates(sliced, key, time_col, tracked_cols), "changes"
        )
    slice_window = Window.partitionBy(key, SLICE).orderBy(time_col)
    key_window = Window.partitionBy(key).orderBy(SLICE)
    joined = _with_slice_boundaries(
        sliced.withColumns(
            {
                "version_no": F.row_number().over(slice_window),
                "valid_to": F.lead(time_col).over(slice_window),
            }
        ),
        sliced,
        key,
        [F.count("*").alias("_size"), F.min(time_col).alias("_start")],
        _earlier=F.sum("_size").over(key_window) - F.col("_size"),
        _next_start=F.lead("_start").over(key_window),
    )
    global_cols = {
        "version_no": F.expr("version_no + nvl(_earlier, 0)"),
        "valid_to": F.coalesce("valid_to", "_next_start"),
    }
    return joined.withColumns(global_cols).drop(SLICE, "_earlier", "_next_start")


def _versions_of_ordinary_keys(
    df: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    key_window = Window.partitionBy(key).orderBy(time_col)
    if tracked_cols:
        values = F.struct(*tracked_cols)
        is_unchanged = values.eqNullSafe(F.lag(values).over(key_window))
        df = (
            df.withColumn("_repeats", is_unchanged)
            .filter("NOT _repeats")
            .drop("_repeats")
        )
    numbered = df.withColumn("version_no", F.row_number().over(key_window).cast("long"))
    return numbered.withColumn("valid_to", F.lead(time_col).over(key_window))


def versions(
    df: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `version_no` (1-based, in time order) and `valid_to` (the start of the key's next version, or null).

    If `tracked_cols` is given, keep only the records that change at least one of those columns.
    """
    df = materialize(df, "records")
    hot_keys = find_hot_keys(df, [key])
    if not hot_keys:
        return _versions_of_ordinary_keys(df, key, time_col, tracked_cols)
    unskewed = _versions_of_ordinary_keys(
        df.filter(~hot_keys.condition), key, time_col, tracked_cols
    )
    return unskewed.unionByName(
        _versions_of_hot_keys(
            df.filter(hot_keys.condition), key, time_col, tracked_cols
        )
    )


def as_of_join(
    df: DataFrame, history_df: DataFrame, key: str, time_col: str, start_col: str
) -> DataFrame:
    """Left join each row to the latest history record for its key with `start_col` <= `time_col`.

    Each key's history is split into pages, and a row is compared only with the page covering its time. That page is
    found by a recursive as-of join on the pages' first records, which adds one join for each factor of `PAGE_SIZE`
    in the longest history. `df` is never sorted by time.
    """
    periods = versions(history_df, key, start_col).selectExpr(
        "*", f"(version_no - 1) div {PAGE_SIZE} AS _page"
    )
    periods = materialize(periods, "periods")
    later_pages = periods.filter(f"_page > 0 AND (version_no - 1) % {PAGE_SIZE} = 0")
    if later_pages.isEmpty():
        paged = df.withColumn("_page", F.lit(0).cast("long"))
    else:
        page_starts = later_pages.select(
            key, start_col, F.col("_page").alias("_found_page")
        )
        joined = as_of_join(df, page_starts, key, time_col, start_col)
        paged = joined.withColumn("_page", F.expr("nvl(_found_page, 0)")).drop(
            start_col, "_found_page"
        )
    is_active = (F.col(start_col) <= F.col(time_col)) & (
        F.isnull("valid_to") | (F.col(time_col) < F.col("valid_to"))
    )
    return salted_join(
        paged, periods.drop("version_no"), [key, "_page"], "left", is_active
    ).drop("_page", "valid_to")
