"""Register export directories in the Spark catalog so SQL users can query them in place."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tradeloom.functions.text import sql_literal, quoted
from tradeloom.sources.folders import Folder
from tradeloom.sources.tsv import READER_OPTIONS, text_columns_ddl, typed_column_exprs


def qualified_name(name: str, database: str) -> str:
    """Return the quoted, database-qualified table name, which a temporary view cannot shadow."""
    return f"{quoted(database)}.{quoted(name)}"


def unpublish(spark: SparkSession, name: str, database: str = "default") -> None:
    """Drop a published table or view from the catalog if it exists, without deleting its data files."""
    existing = filter(
        spark.catalog.tableExists,
        (qualified_name(name, database), qualified_name(f"{name}_files", database)),
    )
    table_types = {table: spark.catalog.getTable(table).tableType for table in existing}
    for table, table_type in table_types.items():
        if table_type not in ("EXTERNAL", "VIEW"):
            raise ValueError(
                f"{table} is not an external table, and dropping it would delete its data"
            )
    for table, table_type in table_types.items():
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {table}")


def _create_external_table(
    spark: SparkSession, table: str, columns: str, folder: str
) -> None:
    options = ", ".join(
        f"{key} {sql_literal(value)}" for key, value in READER_OPTIONS.items()
    )
    location = sql_literal(Folder(spark, folder).uri)
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING csv OPTIONS ({options}, multiLine true) LOCATION {location}"
    )


def publish_export(
    spark: SparkSession,
    name: str,
    schema: StructType,
    folder: str,
    database: str = "default",
) -> str:
    """Create a typed external table over an export written by this library and return its qualified name.

    Replaces any existing external table or view with that name. Dropping the table does not delete its files.
    """
    unpublish(spark, name, database)
    columns = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    _create_external_table(spark, qualified_name(name, database), columns, folder)
    return qualified_name(name, database)


def publish_unchecked(
    spark: SparkSession,
    name: str,
    schema: StructType,
    folder: str,
    database: str = "default",
) -> str:
    """Like `publish_export`, but for externally produced files whose values may not match the schema.

    A typed table would accept `NaN` or `1d` as numbers and reject integers with surrounding spaces. Instead, `name`
    is a view that parses the all-string external table `<name>_files`. `unpublish` drops both.
    """
    unpublish(spark, name, database)
    view = qualified_name(name, database)
    raw_table = qualified_name(f"{name}_files", database)
    _create_external_table(spark, raw_table, text_columns_ddl(schema), folder)
    spark.sql(
        f"CREATE VIEW {view} AS SELECT {', '.join(typed_column_exprs(schema))} FROM {raw_table}"
    )
    return view


def get_table_location(spark: SparkSession, table: str) -> str | None:
    """Return a catalog table's location URI, or None for a view."""
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    }
    return Folder(spark, details["Location"]).uri if "Location" in details else None


def set_table_locations(spark: SparkSession, new_locations: Mapping[str, str]) -> None:
    """Update the locations of external tables, rolling all of them back if any update fails."""
    original_locations = {
        table: get_table_location(spark, table) for table in new_locations
    }

    def apply_locations(locations: Mapping[str, str]) -> None:
        for table, location in locations.items():
            spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_literal(location)}")

    try:
        apply_locations(new_locations)
    except BaseException:
        apply_locations(original_locations)
        raise
