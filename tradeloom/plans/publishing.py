"""Third pipeline job: publish the exported future tables as typed tables and risk views for SQL queries."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.plans.future_tables import FUTURE_TABLES, delivered_rows
from tradeloom.risk.model import STANDARD_MODEL, RiskModel
from tradeloom.risk.views import RiskViews, publish_views
from tradeloom.session import run_concurrently
from tradeloom.sources.book import Source
from tradeloom.sources.catalog import publish_unchecked, qualified_name
from tradeloom.sources.warehouse import Transaction

_SCORED_TABLES = ("future_allocations", "future_blocks")


def export_delivered_lines(change: Transaction, source: Source, *tables: str) -> None:
    """Export future tables from their delivered lines. Fields that cannot be cast to their type are left empty."""
    run_concurrently(
        change.spark,
        *(
            partial(change.export, table, delivered_rows(source, table))
            for table in tables
        ),
    )


def publish_exports(
    change: Transaction,
    scoring_date: date | None,
    database: str = "default",
    model: RiskModel = STANDARD_MODEL,
) -> RiskViews:
    """Publish both exported tables and the four risk views, replacing existing ones. They reflect all later exports."""
    allocations, blocks = (
        change.publish(table, FUTURE_TABLES[table], database)
        for table in _SCORED_TABLES
    )
    return publish_views(
        change.spark, allocations, blocks, scoring_date, database, model
    )


def publish_folders(
    spark: SparkSession,
    allocations_folder: str,
    blocks_folder: str,
    scoring_date: date | None,
    database: str = "default",
    model: RiskModel = STANDARD_MODEL,
) -> RiskViews:
    """Publish two externally managed folders like `publish_exports`. Files are read in place with strict parsing."""
    allocations, blocks = (
        publish_unchecked(spark, table, FUTURE_TABLES[table], folder, database)
        for table, folder in zip(_SCORED_TABLES, (allocations_folder, blocks_folder))
    )
    return publish_views(spark, allocations, blocks, scoring_date, database, model)


def published_risk(spark: SparkSession, database: str = "default") -> DataFrame:
    """Read the final (rescaled) risk view from the catalog."""
    return spark.sql(f"SELECT * FROM {qualified_name(RiskViews().rescaled, database)}")


def summarize_by_product_risk(risk_df: DataFrame, model: RiskModel) -> DataFrame:
    """Aggregate the published scores by `product_risk`, returning `n_rows` and the total `overdue_risk`."""
    risk_expr = f"sum(if(due_date_risk = {model.overdue_risk}, bigint(rint(dk_risk * 100)), 0)) / 100D AS overdue_risk"
    return risk_df.groupBy("product_risk").agg(
        F.count("*").alias("n_rows"), F.expr(risk_expr)
    )
