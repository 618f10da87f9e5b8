"""Helpers for building small test corpora. All words and pages are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df
from tradeloom.statements import load_statement

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "class copies digest document first held_out host ids label path repeat row rule score shard size text_hash _salt"
).split() + ["odd.name"]

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (None, "a row without an id"),
    (None, None),
    (9004, "A repeated row, word for word"),
    (9004, "A repeated row, word for word"),
    (9004, "the same id with another text"),
    (9005, "a REPEATED row, word for word"),
    (9006, "Éa ÉA éa\u00a0éa İ 日本語 😀 \x00 end\x00"),
    (-7, "one"),
    (9007, "x" * 100_000),
]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    unhashable_col = F.expr("map('key', 'value') AS metadata")
    return df.select(
        "*",
        unhashable_col,
        *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES),
    )


def corpus(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, plus conflicting columns that every operator must tolerate."""
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows).repartition(num_partitions)
    )


def create_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id bigint, label int", rows)


def assert_matches_sql(result_df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that the result matches a DuckDB reference query on the same tables, comparing the query's columns."""
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(load_statement(f"llm/{query_name}"))
    assert_same_rows(result_df.select(expected.columns), expected.fetchall())
