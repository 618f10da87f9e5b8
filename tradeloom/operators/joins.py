"""Joins that stay parallel when the join key is heavily skewed."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.draws import ROW_KEY
from tradeloom.functions.text import quoted
from tradeloom.operators.copies import COPIES, COPY, count_duplicates, repeat_rows
from tradeloom.session import shuffle_partitions
from tradeloom.sources.scratch import materialize

# Hot key detection samples this fraction of the rows. It ignores keys with too few sampled join pairs, and keys outside
# the 1,000 most frequent, which each hold under 0.1% of the rows. These values affect performance only, not results.
SAMPLED_SHARE = 0.002
MIN_SAMPLE_OCCURRENCES = 20
MAX_HOT_KEYS = 1000

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys. It does not affect join results either.
FILTER_WORDS = 2**19

SALT = "_salt"


def skew_join(
    df: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which adaptive query execution (AQE) can always split a hot key.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and no downstream operator relies
    on the join's partitioning. A plain join fails this condition when an adjacent operator groups by the same key, which
    is how most lookup tables are built. Null-safe equality partitions by a derived key that no such operator shares.

    `where` is an additional join condition. Null keys never match unless `nulls_match` is set.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match:
        other = other.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
    key_aliases = {key: f"_other_{key}" for key in keys}
    keys_match = F.expr(
        " AND ".join(
            f"{quoted(key)} <=> {quoted(alias)}" for key, alias in key_aliases.items()
        )
    )
    joined = df.join(
        other.withColumnsRenamed(key_aliases),
        keys_match if where is None else keys_match & where,
        how,
    )
    return joined.drop(*key_aliases.values())


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


class HotKeys(NamedTuple):
    """Salting plan for the hot values of `keys`. `salts` maps each salt count to the key hashes that need it.

    The salt is a hash of the `spread_by` columns. `crowds` lists the hashes whose rows alone would overfill a partition.
    """

    keys: Sequence[str]
    spread_by: Sequence[str]
    salts: dict[int, list[int]]
    crowds: list[int]

    def __bool__(self) -> bool:
        return bool(self.salts)

    @property
    def condition(self) -> Column:
        return F.xxhash64(*self.keys).isin(
            [key_hash for key_hashes in self.salts.values() for key_hash in key_hashes]
        )

    @property
    def salt_count(self) -> Column:
        counts = [
            F.when(F.xxhash64(*self.keys).isin(key_hashes), count)
            for count, key_hashes in self.salts.items()
        ]
        return F.coalesce(*counts, F.lit(1))

    def salt_apart(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Add `SALT` and split `df` into ordinary rows and any rows in `crowds`, which also get a `COPY` number.

        The salt depends only on row values, so it allows predicate pushdown and is stable across task retries.
        """
        salt_hash = F.xxhash64(*self.keys, *self.spread_by)
        salted = df.withColumn(SALT, F.pmod(salt_hash, self.salt_count))
        if not self.crowds:
            return salted, None
        duplicates = repeat_rows(
            count_duplicates(df.filter(salt_hash.isin(self.crowds))), COPIES, COPY
        ).drop(COPIES)
        salted_duplicates = duplicates.withColumn(
            SALT, F.pmod(F.xxhash64("*"), self.salt_count)
        )
        return salted.filter(~salt_hash.isin(self.crowds)), salted_duplicates

    def with_salt(self, df: DataFrame) -> DataFrame:
        ordinary_df, duplicates_df = self.salt_apart(df)
        return (
            ordinary_df
            if duplicates_df is None
            else ordinary_df.unionByName(duplicates_df.drop(COPY))
        )

    def for_each_salt(self, other: DataFrame) -> DataFrame:
        return other.withColumn(
            SALT, F.explode(F.sequence(F.lit(0).cast("bigint"), self.salt_count - 1))
        )


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
    other: DataFrame | None = None,
) -> HotKeys:
    """Sample `df` to find the keys that would each fill more than one shuffle partition.

    If `other` is given, each key is weighted by the product of its row counts on both sides. `spread_by` columns that
    are not yet in `df` are assumed to be unique per row.
    """
    key_hash = F.xxhash64(*keys)
    has_salt_cols = set(spread_by) <= set(df.columns)
    salt_hash = F.xxhash64(*keys, *spread_by) if has_salt_cols else key_hash
    sample = df.sample(SAMPLED_SHARE, seed=0).select(
        key_hash.alias("key"), salt_hash.alias("spread")
    )
    frequencies = (
        sample.rollup("key", "spread")
        .count()
        .filter("count > 1")
        .orderBy(F.desc("count"))
    )
    top_counts = frequencies.take(2 * MAX_HOT_KEYS + 1)
    key_counts = {
        key: count for key, salt_value, count in top_counts if salt_value is None
    }
    sample_size, fanout = key_counts.pop(None, 0), {}
    if other is not None and key_counts:
        fanout = dict(
            other.filter(key_hash.isin(list(key_counts)))
            .groupBy(key_hash)
            .count()
            .collect()
        )
    pair_counts = {key: count * fanout.get(key, 1) for key, count in key_counts.items()}
    partition_size = (
        sample_size + sum(pair_counts.values()) - sum(key_counts.values())
    ) / shuffle_partitions(df.sparkSession)
    skew_threshold = max(MIN_SAMPLE_OCCURRENCES, partition_size)
    salts = {}
    for key, count in pair_counts.items():
        if count > skew_threshold:
            target_salt_count = min(
                4 * count / partition_size, key_counts[key] / SAMPLED_SHARE
            )
            salts.setdefault(2 ** math.ceil(math.log2(target_salt_count)), []).append(
                key
            )
    hot_salt_hashes = [
        salt_value
        for key, salt_value, count in top_counts
        if has_salt_cols
        and salt_value is not None
        and count * fanout.get(key, 1) > skew_threshold
    ]
    return HotKeys(keys, spread_by, salts, hot_salt_hashes)


def hot_join_keys(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    other_repeats: bool = False,
) -> HotKeys:
    """Run `find_hot_keys` for a join, skipping detection if `other` is small enough to broadcast."""
    # Both sides identify a hot key by its hash, which depends on its data type.
    same_types = df.select(keys).dtypes == other.select(keys).dtypes
    if not same_types or _fits_broadcast(other):
        return HotKeys(keys, spread_by, {}, [])
    return find_hot_keys(df, keys, spread_by, other if other_repeats else None)


def salted_join(
    df: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    keys_from: DataFrame | None = None,
    spread_by: Sequence[str] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform a `skew_join` on large tables, salting the hot keys of `df` to distribute them across tasks up front.

    AQE measures skew in compressed bytes and can miss a hot key because its rows compress so well. Hot keys are
    therefore detected by sampling, unless supplied in `hot`. Their rows are salted, and the matching rows in `other`
    are replicated for each salt value. Duplicate rows are numbered so that they get different salts.

    The salt is a hash of `ROW_KEY` if present, otherwise of all columns. Listing a few columns in `spread_by` lets
    Spark prune the others. If `df` is expensive to compute, pass a table with similar keys as `keys_from` to sample instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if hot is None:
        spread_by = spread_by or ([ROW_KEY] if ROW_KEY in df.columns else df.columns)
        hot = hot_join_keys(
            df if keys_from is None else keys_from, other, keys, spread_by
        )
    if not hot:
        return skew_join(df, other, keys, how, where)
    return skew_join(
        hot.with_salt(df), hot.for_each_salt(other), [*keys, SALT], how, where
    ).drop(SALT)


def common_keys(df: DataFrame, other: DataFrame, on: str) -> DataFrame:
    """Return the distinct keys present in both tables, shuffling only the key column.

    The result is materialized so Spark knows its size and, if it is small, can join it to either table without a shuffle.
    """
    return materialize(
        skew_join(
            df.select(on).distinct(), other.select(on).distinct(), on, "left_semi"
        ),
        "common",
    )


def flag_matches(
    df: DataFrame,
    keys: DataFrame,
    on: str,
    flag_col: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether the row's key is in `keys`. Duplicate keys do not add rows."""
    flagged_keys = keys.select(on).distinct().withColumn(flag_col, F.lit(True))
    return salted_join(df, flagged_keys, on, "left", keys_from=keys_from).withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def flag_possible_matches(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean `flag_col` that is true for every row with a null-safe match on all columns of `keys`.

    The flag comes from a Bloom filter, so false positives are possible. `df` is not shuffled, and a subsequent exact
    join needs to shuffle only the flagged rows. Column types must match in both tables.
    """
    hash_sql = f"xxhash64({', '.join(map(quoted, keys.columns))})"
    word_index = F.expr(f"pmod({hash_sql}, {FILTER_WORDS})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = materialize(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits")),
        "filter",
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    return probed.withColumn(
        flag_col, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    ).drop("_word", "_bits")


def null_where_key_in(
    df: DataFrame, keys: DataFrame, on: str, columns: Sequence[str], also: str = "false"
) -> DataFrame:
    """Set `columns` to null where the row's key is in `keys` or the SQL condition `also` holds. `keys` must be distinct."""
    flagged = salted_join(df, keys.select(on, F.lit(True).alias("_listed")), on, "left")
    null_exprs = {
        column: F.expr(f"if(_listed OR {also}, NULL, {quoted(column)})")
        for column in columns
    }
    return flagged.withColumns(null_exprs).drop("_listed")


def attach_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a single-row `summary` to every row, using a scalar subquery instead of a join."""
    with_summary = df.withColumn("_summary", summary.select(F.struct("*")).scalar())
    return with_summary.select("*", "_summary.*").drop("_summary")
