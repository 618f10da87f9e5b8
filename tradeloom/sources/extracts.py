"""Readers for raw extracts, which are delivered as CSV files with a header row."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.text import quoted
from tradeloom.operators.joins import skew_join
from tradeloom.sources.tsv import RECORDS_PER_FILE

PROVENANCE = ("source_file", "source_position")
POSITIONS_PER_FILE = 2**33

_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "columnNameOfCorruptRecord": "_misfit",
}


class Extract(NamedTuple):
    """An extract's well-formed `rows` (all string columns) and the records `rejected` for a wrong field count."""

    rows: DataFrame
    rejected: DataFrame


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the CSV files at `path` as string columns. The files must share the same header.

    Values are preserved verbatim, and empty fields become ''. The `PROVENANCE` columns hold each record's file and
    position. `record_text` holds the raw record if its field count differs from the header's, and is null otherwise.
    Spark checks the field count only when no columns are pruned, so materialize the result before `split_records`.
    """
    columns = spark.read.options(**_OPTIONS).csv(path).columns
    schema = ", ".join(f"{quoted(name)} STRING" for name in [*columns, "_misfit"])
    # Multiline CSV files are not splittable, so the low bits of Spark's row ID increase with position in the file.
    return (
        spark.read.schema(schema)
        .options(**_OPTIONS)
        .csv(path)
        .selectExpr(
            *(f"nvl({name}, '') AS {name}" for name in map(quoted, columns)),
            "_metadata.file_path AS source_file",
            f"monotonically_increasing_id() & {POSITIONS_PER_FILE - 1} AS source_position",
            "_misfit AS record_text",
        )
    )


def split_records(records_df: DataFrame) -> Extract:
    """Split the materialized output of `read_csv_records` into well-formed and rejected records."""
    rejected_df = records_df.filter("record_text IS NOT NULL").selectExpr(
        r"btrim(record_text, '\r\n') AS record_text", *PROVENANCE
    )
    return Extract(
        records_df.filter("record_text IS NULL").drop("record_text"), rejected_df
    )


def unpack_delivery(df: DataFrame, folder: str) -> dict[str, str]:
    """Rebuild CSV files from a DataFrame with one row per record, and return each extract's path glob.

    Large files are split into chunks, each with its own header row, so they can be read in parallel.
    """
    extract_names = sorted(
        row[0]
        for row in df.filter("record_no = 0")
        .select("extract_name")
        .distinct()
        .collect()
    )
    chunked_df = df.withColumns(
        {
            "extract": F.array_position(F.lit(extract_names), F.col("extract_name")),
            "piece": F.expr(f"xxhash64(file_name, record_no div {RECORDS_PER_FILE})"),
        }
    )
    file_headers_df = df.filter("record_no = 0").select(
        "file_name", "record_no", "record_text"
    )
    headers_df = skew_join(
        chunked_df.select("file_name", "extract", "piece").distinct(),
        file_headers_df,
        "file_name",
    )
    (
        chunked_df.filter("record_no <> 0")
        .drop("extract_name")
        .unionByName(headers_df)
        .repartition("piece")
        .sortWithinPartitions("extract", "piece", F.col("record_no") != 0, "record_no")
        .select("extract", "piece", "record_text")
        .write.partitionBy("extract", "piece")
        .text(folder)
    )
    return {
        name: f"{folder}/extract={position}/*"
        for position, name in enumerate(extract_names, 1)
    }
