"""Read and write the export format: lossless, headerless, UTF-8 TSV.

Nulls are written as empty fields. A string is double-quoted, with embedded quotes doubled, if and only if it is empty
or contains a tab, quote or line break. Timestamps use `yyyy-MM-dd HH:mm:ss` plus fractional seconds without trailing
zeros.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tradeloom.functions import parsing
from tradeloom.functions.text import sql_literal, quoted
from tradeloom.schemas import DOUBLE, INT, TEXT, TIME

# Files with multiline records are not splittable, so each is kept small enough for one task.
RECORDS_PER_FILE = 1_000_000

# Spark's CSV reader distinguishes `""` from an empty field only if `nullValue` is non-empty.
# The sentinel is a pair of Unicode noncharacters, which do not occur in real text.
READER_OPTIONS = {
    "sep": "\t",
    "escape": '"',
    "nullValue": chr(0xFDD0) + chr(0xFDD1),
    "lineSep": "\n",
}

_PARSERS = {
    INT: parsing.whole_number,
    DOUBLE: parsing.number,
    TIME: parsing.export_time,
}


def _needs_quotes(expr: str) -> str:
    return " OR ".join(
        f"contains({expr}, '{char}')" for char in (r"\t", '"', r"\r", r"\n")
    )


def _record_with_quoting(schema: StructType) -> str:
    fields = ", ".join(f"string({quoted(name)})" for name in schema.names)
    quoted_field = """concat('"', replace(field, '"', '""'), '"')"""
    quote_lambda = (
        f"field -> if(field = '' OR {_needs_quotes('field')}, {quoted_field}, field)"
    )
    return rf"array_join(transform(array({fields}), {quote_lambda}), '\t', '')"


def _plain_field(field: StructField) -> str:
    column = quoted(field.name)
    string_expr = f"nvl(string({column}), '')"
    return (
        f"""if({column} = '', '""', {string_expr})"""
        if field.dataType == TEXT
        else string_expr
    )


def record_text(schema: StructType) -> Column:
    """Return an expression that serializes a row as a TSV record, without the line terminator."""
    string_args = "".join(
        f", {quoted(field.name)}" for field in schema if field.dataType == TEXT
    )
    # Few rows contain special characters, so check once per row and skip the per-field checks for the rest.
    needs_quoting = F.expr(_needs_quotes(f"concat_ws(''{string_args})"))
    plain_record = F.expr(rf"concat_ws('\t', {', '.join(map(_plain_field, schema))})")
    return F.when(needs_quoting, F.expr(_record_with_quoting(schema))).otherwise(
        plain_record
    )


def write_records(records_df: DataFrame, path: str) -> None:
    """Write a single string column as text files in a new directory."""
    records_df.write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def write_tsv(df: DataFrame, path: str) -> None:
    """Write all columns, in order, as TSV to a new directory. Use `Transaction.export` to replace an export."""
    write_records(df.select(record_text(df.schema)), path)


def text_columns_ddl(schema: StructType) -> str:
    """Return the schema's DDL with every column typed as STRING."""
    return ", ".join(f"{quoted(name)} STRING" for name in schema.names)


def typed_column_exprs(schema: StructType) -> list[str]:
    """Return SQL expressions that cast string columns to the schema's types. Invalid values become null."""

    def build_cast_expr(field: StructField) -> str:
        column = quoted(field.name)
        if field.dataType in _PARSERS:
            return _PARSERS[field.dataType](column)
        return (
            column
            if field.dataType == TEXT
            else f"try_cast({column} AS {field.dataType.simpleString()})"
        )

    return [f"{build_cast_expr(field)} AS {quoted(field.name)}" for field in schema]


def _line_fields(schema: StructType) -> str:
    """Return a SQL expression that splits the `line` column into one string column per schema field."""
    options = ", ".join(
        f"{sql_literal(key)}, {sql_literal(value)}"
        for key, value in READER_OPTIONS.items()
    )
    # Wrapping from_csv in a generator parses each line once, rather than again for every filter on a parsed field.
    return f"inline(array(from_csv(line, {sql_literal(text_columns_ddl(schema))}, map({options}))))"


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the TSV records in the `line` column, using the same rules as `read_tsv`."""
    return lines_df.selectExpr(_line_fields(schema)).selectExpr(
        *typed_column_exprs(schema)
    )


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a TSV export. Fields are matched by position; missing trailing fields are null and extras are ignored."""
    raw_df = (
        spark.read.schema(text_columns_ddl(schema))
        .options(**READER_OPTIONS, multiLine=True)
        .csv(path)
    )
    return raw_df.selectExpr(*typed_column_exprs(schema))
