"""Multi-job pipelines that publish risk views from raw extracts, or regenerate an already published book."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.joins import attach_summary, skew_join
from tradeloom.plans.base_tables import RAW_TABLES, base_counts, base_stages
from tradeloom.plans.future_tables import (
    FUTURE_TABLES,
    future_stages,
    run_future_tables,
)
from tradeloom.plans.publishing import (
    export_delivered_lines,
    summarize_by_product_risk,
    publish_exports,
    published_risk,
)
from tradeloom.plans.stages import run_stages
from tradeloom.risk.model import RiskModel
from tradeloom.settings import Settings
from tradeloom.sources.book import Source
from tradeloom.sources.serials import generate_sequential_ids
from tradeloom.sources.warehouse import Warehouse


def _sums_by_origin(risk_df: DataFrame, future_allocations: DataFrame) -> DataFrame:
    """Return partial sums of the final risk view by product risk, due-date risk and a `generated` flag."""
    # The view identifies rows only by ID. Generated IDs have 32 characters, and the settings bound their count.
    # Aggregating before the join reduces each hot ID, and all IDs of other lengths, to one row per risk group.
    candidate_id = F.expr(
        "if(length(allocation_id) = 32, allocation_id, NULL) AS allocation_id"
    )
    partial_sums = risk_df.groupBy("product_risk", "due_date_risk", candidate_id).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("sum(bigint(rint(value_risk * 10))) AS value_tenths"),
        F.expr("sum(min_max_dk_risk) AS min_max"),
        F.expr("sum(dk_risk * dk_risk) AS squares"),
        F.expr("max(avg_dk_risk) AS avg_dk_risk"),
        F.expr("max(stddev_risk) AS stddev_risk"),
    )
    generated_ids = future_allocations.filter("origin = 'generated'").select(
        "allocation_id", "origin"
    )
    return skew_join(partial_sums, generated_ids, "allocation_id", "left").withColumn(
        "generated", F.isnotnull("origin")
    )


def risk_grid(
    risk_df: DataFrame, future_allocations: DataFrame, model: RiskModel
) -> DataFrame:
    """Aggregate the final risk view for every possible combination of product risk and due-date risk.

    Shifted and generated rows are counted separately.
    """
    product_risks = sorted({0.0, *map(float, model.product_weights.values())})
    risk_combinations = (
        generate_sequential_ids(risk_df.sparkSession, 1)
        .select(F.explode(F.lit(product_risks)).alias("product_risk"))
        .withColumn("due_date_risk", F.explode(F.lit(model.due_date_risks)))
    )
    return (
        _sums_by_origin(risk_df, future_allocations)
        .unionByName(risk_combinations, allowMissingColumns=True)
        .groupBy("product_risk", "due_date_risk")
        .agg(
            F.expr("sum(if(NOT generated, n_rows, 0)) AS n_shifted"),
            F.expr(
                "sum(if(NOT generated, value_tenths, 0)) / 10D AS shifted_value_risk"
            ),
            F.expr("sum(if(generated, n_rows, 0)) AS n_generated"),
            F.expr("sum(min_max) / sum(n_rows) AS avg_min_max"),
        )
    )


def _run_all_jobs(
    source: Source, warehouse: Warehouse, settings: Settings, database: str
) -> DataFrame:
    stages = {
        **base_stages(source, settings),
        **future_stages(warehouse, settings),
        "publish": lambda change: publish_exports(
            change, settings.today, database, settings.risk
        ),
    }
    run_stages(warehouse, stages, settings, *map(source.signature, RAW_TABLES))
    return published_risk(warehouse.spark, database)


def run_end_to_end(
    source: Source, warehouse: Warehouse, settings: Settings, database: str = "default"
) -> DataFrame:
    """Run all three jobs, or resume an interrupted run from its last committed stage. Return the `risk_grid`."""
    risk_df = _run_all_jobs(source, warehouse, settings, database)
    return risk_grid(risk_df, warehouse.read("future_allocations"), settings.risk)


def run_with_settings_report(
    source: Source, warehouse: Warehouse, settings: Settings, database: str = "default"
) -> DataFrame:
    """Like `run_end_to_end`, but return a single-row summary of each setting's effect."""
    risk_df = _run_all_jobs(source, warehouse, settings, database)
    snapshot = warehouse.snapshot()
    counts = dict(snapshot.notes["counts"])
    if not settings.dedupe_registry:
        counts["deduped_entities"] = source.read("raw_entities").count()
    if settings.recent_registry_share is None:
        counts["kept_entities"] = counts["deduped_entities"]
    is_overdue = f"due_date_risk = {settings.risk.overdue_risk}"
    risk_metrics = _sums_by_origin(
        risk_df, snapshot.read("future_allocations")
    ).selectExpr(
        f"nvl(sum(if(NOT generated AND {is_overdue}, n_rows, 0)), 0) AS shifted_overdue",
        "nvl(sum(if(generated, 0, n_rows * bigint(rint(product_risk * 10)))), 0) / 10D AS shifted_product_risk",
        "max(avg_dk_risk) AS avg_dk_risk",
        "max(stddev_risk) AS stddev_risk",
        "sum(squares) / sum(n_rows) AS mean_square",
    )
    master_counts = base_counts(snapshot).select(
        "master_rows", "reconstructed_rows", "dropped_leis"
    )
    return attach_summary(risk_metrics, master_counts).selectExpr(
        *(
            f"{counts[f'{step}_entities']}L AS {step}_entities"
            for step in ("deduped", "kept")
        ),
        *master_counts.columns,
        *(
            f"{counts[f'{step}_allocations']}L AS {step}_allocations"
            for step in ("shifted", "sampled", "generated")
        ),
        *risk_metrics.columns,
    )


def run_republishing(
    source: Source, warehouse: Warehouse, settings: Settings, database: str = "default"
) -> DataFrame:
    """Publish the delivered future book, regenerate it, and return a before/after summary of the SQL risk view.

    The regenerated book needs no separate publish step. A restarted run republishes first, since the catalog may
    have been lost, and then resumes the regeneration.
    """
    with warehouse.change() as change:
        export_delivered_lines(change, source, *FUTURE_TABLES)
    with warehouse.change() as change:
        publish_exports(change, settings.today, database, settings.risk)
        change.replace(
            "previous_reading",
            summarize_by_product_risk(
                published_risk(change.spark, database), settings.risk
            ),
        )
    run_future_tables(source, warehouse, settings)
    before = warehouse.read("previous_reading").toDF(
        "product_risk", "n_before", "overdue_risk_before"
    )
    after = summarize_by_product_risk(
        published_risk(warehouse.spark, database), settings.risk
    )
    joined = before.join(
        after.toDF("product_risk", "n_after", "overdue_risk_after"),
        "product_risk",
        "full",
    ).fillna(0)
    return joined.select(
        "product_risk",
        "n_before",
        "n_after",
        "overdue_risk_before",
        "overdue_risk_after",
    )
