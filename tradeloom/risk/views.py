"""Four layered catalog views that expose the risk score to dashboards and other SQL consumers."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from tradeloom.operators.joins import MAX_HOT_KEYS
from tradeloom.risk.model import POINTS, RESCALED, STANDARD_MODEL, RiskModel
from tradeloom.risk.scoring import SCORE_COLUMNS, SCORE_SUMS, mean_and_deviation
from tradeloom.sources.catalog import qualified_name

# Target number of joined rows per salt value for a hot block id. Does not affect results.
PAIRS_PER_SALT = 1_000_000


class RiskViews(NamedTuple):
    """The view names, in dependency order."""

    factors: str = "allocation_risk_factors"
    scores: str = "allocation_risk_scores"
    statistics: str = "allocation_risk_statistics"
    rescaled: str = "future_allocation_risk"


def publish_views(
    spark: SparkSession,
    allocations: str,
    blocks: str,
    scoring_date: date | None,
    database: str = "default",
    model: RiskModel = STANDARD_MODEL,
) -> RiskViews:
    """Create or replace the views over two catalog tables and return their qualified names.

    The views are not materialized, so they reflect table changes. With no `scoring_date`, they use the query date.
    """
    views = RiskViews(*(qualified_name(name, database) for name in RiskViews()))
    as_of = f"DATE '{scoring_date}'" if scoring_date else "current_date()"
    # Pre-aggregate both sides by block id and factor before joining. This yields the statistics without expanding
    # pairs, and detects hot keys in the current files. A query that uses both views computes the counts only once.
    shared_ctes = f"""
        WITH own AS (SELECT block_trade_id, allocation_id, price, amount, {", ".join(model.allocation_factors(as_of))}
                     FROM {allocations} WHERE block_trade_id IS NOT NULL),
        products AS (SELECT block_trade_id, {model.product_risk()} AS product_risk
                     FROM {blocks} WHERE block_trade_id IS NOT NULL),
        counted AS (SELECT block_trade_id, {POINTS} AS points, n_allocations, n_allocations * n_blocks AS n_pairs
                    FROM (SELECT block_trade_id, value_risk, ctpty_risk, due_date_risk, count(*) AS n_allocations
                          FROM own GROUP BY ALL)
                    JOIN (SELECT block_trade_id, product_risk, count(*) AS n_blocks FROM products GROUP BY ALL)
                    USING (block_trade_id))"""
    n_salts = "nvl(try_element_at((SELECT salts FROM hot), block_trade_id), 1)"
    definitions = {
        views.factors: f"""{shared_ctes},
            hottest AS (SELECT block_trade_id, least(ceil(sum(n_pairs) / {PAIRS_PER_SALT}), sum(n_allocations)) AS salts
                        FROM counted GROUP BY ALL HAVING salts > 1
                        ORDER BY salts DESC, block_trade_id LIMIT {MAX_HOT_KEYS}),
            hot AS (SELECT map_from_entries(collect_list(struct(block_trade_id, salts))) AS salts FROM hottest)
            SELECT allocation_id, value_risk, ctpty_risk, product_risk, due_date_risk
            FROM (SELECT *, pmod(xxhash64(allocation_id, price, amount), {n_salts}) AS salt FROM own)
            JOIN (SELECT *, explode(sequence(0L, salts - 1)) AS salt FROM (SELECT *, {n_salts} AS salts FROM products))
            USING (block_trade_id, salt)""",
        views.scores: f"SELECT *, {POINTS} / 100D AS dk_risk FROM {views.factors}",
        views.statistics: f"""{shared_ctes}
            SELECT min_dk_risk, max_dk_risk, {", ".join(mean_and_deviation(model.population))}
            FROM (SELECT {", ".join(SCORE_SUMS)} FROM counted)""",
        views.rescaled: f"""
            WITH with_book AS (SELECT *, (SELECT struct(*) FROM {views.statistics}) AS book FROM {views.scores})
            SELECT {", ".join(SCORE_COLUMNS)}, avg_dk_risk, stddev_risk, {RESCALED} AS min_max_dk_risk
            FROM (SELECT *, book.* FROM with_book)""",
    }
    for name, query in definitions.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return views
