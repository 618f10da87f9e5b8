"""Reports and fail-fast checks for uniqueness, not-null, format and length constraints."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.text import sql_literal, quoted
from tradeloom.sources.serials import generate_sequential_ids


class ConstraintError(ValueError):
    """Raised when rows about to be written violate a constraint."""


def labelled(label_column: str, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports by column position, prepending a `label_column` that holds each report's name."""
    return reduce(
        DataFrame.union,
        (
            df.select(F.lit(name).alias(label_column), "*")
            for name, df in reports.items()
        ),
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count (`n_rows`) for each `table_name`."""
    return labelled(
        "table_name",
        {name: df.agg(F.count("*").alias("n_rows")) for name, df in tables.items()},
    )


def find_duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each non-null `key_value` that is duplicated within one of the string `columns`, with its row count."""
    values = df.unpivot([], list(columns), "column_name", "key_value").filter(
        "key_value IS NOT NULL"
    )
    return (
        values.groupBy("column_name", "key_value")
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )


def require_unique(df: DataFrame, columns: Sequence[str], new: str = "true") -> None:
    """Raise `ConstraintError` if any of the string `columns` contains duplicate non-null values.

    `new` is a SQL predicate that identifies new rows. Duplicates involving only existing rows are ignored.
    """
    values = df.withColumn("is_new", F.expr(new)).unpivot(
        "is_new", list(columns), "column_name", "key_value"
    )
    duplicates = (
        values.filter("key_value IS NOT NULL")
        .groupBy("column_name", "key_value")
        .agg(F.expr("count(*) > 1 AND bool_or(is_new) AS repeated"))
        .filter("repeated")
        .take(5)
    )
    if duplicates:
        raise ConstraintError(
            "repeated values: "
            + ", ".join(f"{row.column_name}={row.key_value!r}" for row in duplicates)
        )


def profile_column_constraints(
    df: DataFrame, limits: Mapping[str, int], required: Sequence[str] = ()
) -> DataFrame:
    """Return the null count, maximum string length and constraint violation count per column of a typed table."""

    def build_metrics_expr(column: str) -> str:
        quoted_column = quoted(column)
        length_expr = f"length({quoted_column})" if column in limits else "int(NULL)"
        limit = limits.get(column, "int(NULL)")
        return (
            f"struct({sql_literal(column)} AS column_name, count_if({quoted_column} IS NULL) AS n_null, "
            f"max({length_expr}) AS max_length, {limit} AS length_limit, "
            f"count_if({length_expr} > {limit} OR {column in required} AND {quoted_column} IS NULL) AS n_violations)"
        )

    return df.selectExpr(
        f"array({', '.join(map(build_metrics_expr, df.columns))}) AS columns"
    ).selectExpr("inline(columns)")


def text_profile(df: DataFrame) -> DataFrame:
    """Profile each column of an all-string table: row, empty and distinct counts, and total and maximum length."""
    cells = df.unpivot([], list(map(quoted, df.columns)), "column_name", "cell")
    value_counts = cells.groupBy("column_name", "cell").count()
    # Add a zero-count placeholder so that every column appears in the report even if the table is empty.
    column_names = F.explode(F.lit(df.columns))
    placeholders = generate_sequential_ids(df.sparkSession, 1).select(
        column_names, F.lit(""), F.lit(0)
    )
    return (
        value_counts.union(placeholders)
        .groupBy("column_name")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(cell = '', count, 0)) AS n_empty"),
            F.expr("count_if(count > 0) AS n_distinct"),
            F.expr("sum(count * length(cell)) AS n_chars"),
            F.expr("max(length(cell)) AS max_length"),
        )
    )
