"""Exact-size random sampling and random row assignment for tables of any size.

Random assignment is an equi-join: candidates are numbered once, and each input row draws a candidate number
to use as the join key. Spark broadcasts the candidates if they are small and shuffles them otherwise.
"""

from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.dates import calendar_days
from tradeloom.functions.draws import ROW_KEY, Draws
from tradeloom.operators.copies import (
    COPIES,
    COPY,
    FINGERPRINT,
    count_duplicates,
    fingerprint,
    copy_row_key,
    repeat_rows,
    with_row_key,
)
from tradeloom.operators.joins import salted_join, skew_join
from tradeloom.operators.ordering import GROUP_SIZE, NUMBER, NumberedRows, top_per_group
from tradeloom.settings import DaySpan
from tradeloom.sources.scratch import materialize

# The search for the sampling threshold narrows the range of random values by this many bits per pass,
# until at most `_SORTABLE_TICKETS` values remain to be sorted.
_BITS_PER_PASS = 10
_SORTABLE_TICKETS = 100_000


def fraction_to_count(count: int, fraction: float) -> int:
    """Return `count * fraction`, computed in decimal arithmetic and rounded half up."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    return int((count * Decimal(str(fraction))).to_integral_value(ROUND_HALF_UP))


def _lowest_fraction_condition(
    df: DataFrame, random_value: Column, fraction: float
) -> Column | None:
    """Return a predicate matching exactly the lowest `fraction` of values, or None on a tie at the threshold."""
    values_df = df.select(random_value.alias("ticket"))
    target_rank = None
    for shift in range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        bucket = F.shiftright("ticket", shift)
        histogram = sorted(values_df.groupBy(bucket).count().collect())
        if target_rank is None:
            target_rank = fraction_to_count(
                sum(bucket_size for _, bucket_size in histogram), fraction
            )
        if not target_rank:
            return F.lit(False)
        while target_rank > histogram[0][1]:
            target_rank -= histogram.pop(0)[1]
        threshold_bucket, bucket_size = histogram[0]
        values_df = values_df.filter(bucket == threshold_bucket)
        if bucket_size <= _SORTABLE_TICKETS:
            threshold_row, *next_rows = (
                values_df.orderBy("ticket").offset(target_rank - 1).limit(2).collect()
            )
            return (
                None
                if threshold_row in next_rows
                else random_value <= threshold_row.ticket
            )
    return None


def exact_sample_condition(df: DataFrame, fraction: float, draws: Draws) -> Column:
    """Return a predicate matching a uniform sample of exactly `fraction_to_count(n, fraction)` rows.

    Each row gets a random value and the lowest values are selected. The threshold is found with histograms, so the
    rows are neither sorted nor shuffled. Their key columns are scanned several times, so pass a materialized table.
    """
    for attempt in range(3):
        condition = _lowest_fraction_condition(
            df, draws.bits(f"ticket {attempt}"), fraction
        )
        if condition is not None:
            return condition
    raise ValueError("an exact sample needs draws with a unique key")


def sample_exact_fraction(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Uniformly sample exactly `fraction` of the rows without replacement. Duplicate rows count separately.

    Sampling runs on row hashes, so only the rows with a sampled hash need a unique row key.
    """
    hashed = df.withColumn(FINGERPRINT, fingerprint(df))
    hash_counts = materialize(count_duplicates(hashed.select(FINGERPRINT)), "hashes")
    row_keys = repeat_rows(hash_counts, COPIES, COPY).withColumn(
        ROW_KEY, copy_row_key()
    )
    is_sampled = exact_sample_condition(row_keys, fraction, Draws(seed, "exact sample"))
    sampled = materialize(
        row_keys.filter(is_sampled).select(FINGERPRINT).distinct(), "chosen"
    )
    candidates = materialize(
        salted_join(hashed, sampled, FINGERPRINT, "left_semi").drop(FINGERPRINT),
        "candidates",
    )
    return with_row_key(candidates).filter(is_sampled).drop(ROW_KEY)


def sample_each_day(
    df: DataFrame,
    key: str,
    span: DaySpan,
    day_col: str,
    probability: float,
    limit: int,
    seed: int,
) -> DataFrame:
    """For each day in `span`, sample rows with `probability`, then uniformly downsample to at most `limit` rows.

    Rows are numbered within each day for use with `pick_in_group`.
    """
    # Each day keeps its `limit` lowest random values. In a large table the probability that any of them exceeds
    # this threshold is under 1e-200, so higher values are filtered out early.
    threshold = df.agg(F.try_divide(F.lit(2.0 * limit + 1000), F.count("*"))).scalar()
    candidates = (
        df.withColumn(ROW_KEY, F.xxhash64(key))
        .withColumn(day_col, F.explode(calendar_days(span)))
        .withColumn(
            "_ticket", Draws(seed, "daily sample", ROW_KEY, day_col).uniform("ticket")
        )
        .filter(F.col("_ticket") < F.least(F.lit(probability), threshold))
    )
    sampled = top_per_group(candidates, [day_col], ["_ticket", key], limit)
    numbering = {
        NUMBER: F.col("position").cast("long"),
        GROUP_SIZE: F.count("*").over(Window.partitionBy(day_col)),
    }
    return sampled.withColumns(numbering).drop(ROW_KEY, "_ticket", "position")


def pick(df: DataFrame, candidates: NumberedRows, random_bits: Column) -> DataFrame:
    """Left join each row to a candidate chosen uniformly by `random_bits`. Adds nulls if there are no candidates."""
    assigned = df.withColumn(NUMBER, F.pmod(random_bits, max(candidates.size, 1)) + 1)
    return skew_join(assigned, candidates.rows, NUMBER, "left").drop(NUMBER)


def pick_in_group(
    df: DataFrame, candidates: DataFrame, on: Sequence[str], random_bits: Column
) -> DataFrame:
    """Like `pick`, but among candidates matching the join keys `on`. `candidates` comes from `number_in_groups`."""
    group_sizes = candidates.filter(f"{NUMBER} = 1").select(*on, GROUP_SIZE)
    assigned = skew_join(df, group_sizes, on, "left").withColumn(
        NUMBER, F.pmod(random_bits, GROUP_SIZE) + 1
    )
    return skew_join(assigned, candidates.drop(GROUP_SIZE), [*on, NUMBER], "left").drop(
        NUMBER, GROUP_SIZE
    )


def sample_with_replacement(count: int, seed: int, *tables: NumberedRows) -> DataFrame:
    """Return `count` rows numbered by `draw_no`, each combining an independent uniform draw from every table.

    The result is empty if any table is empty.
    """
    count = count if all(table.size for table in tables) else 0
    sample = tables[0].rows.sparkSession.range(1, count + 1).toDF("draw_no")
    draws = Draws(seed, "sample with replacement", "draw_no")
    for index, table in enumerate(tables):
        sample = pick(sample, table, draws.bits(f"table {index}"))
    return sample
