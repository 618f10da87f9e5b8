"""Streaming upsert of the latest registry record for each LEI, allowing for out-of-order arrival."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tradeloom.entities.registry import RECENCY_COLUMNS, get_latest_records
from tradeloom.operators.validation import missing_key_rule, rows_to_quarantine
from tradeloom.schemas import ENTITY_CELLS
from tradeloom.session import run_concurrently
from tradeloom.sources.warehouse import Transaction, Warehouse
from tradeloom.streaming.batches import exactly_once_writer

TABLE = "registry_records"

_LOG_TABLE = "registry_record_log"
_MERGE_ON_READ_SQL = f"""
    WITH grouped AS (SELECT max_by(struct(*), struct({", ".join(RECENCY_COLUMNS)})) AS newest, sum(n_records) AS total
                     FROM {{log}} GROUP BY lei)
    SELECT * EXCEPT (n_records, total), total AS n_records FROM (SELECT newest.*, total FROM grouped)"""


def upsert_registry(raw_feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `registry_records`: the latest record for each LEI, with its total record count in `n_records`.

    Each micro-batch appends only its own latest records to a log that is merged on read, so it never rewrites the
    table. Invalid records are quarantined in `refused_entities`.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        rejected = rows_to_quarantine(batch, ENTITY_CELLS, missing_key_rule("ns1_lei"))
        run_concurrently(
            txn.spark,
            lambda: txn.append_batch(
                _LOG_TABLE, get_latest_records(batch), condense=_merge
            ),
            lambda: txn.append_batch("refused_entities", rejected),
        )
        txn.merge_on_read(TABLE, _LOG_TABLE, _MERGE_ON_READ_SQL)

    return exactly_once_writer(raw_feed, warehouse, "registry", process_batch)


def _merge(log: DataFrame) -> DataFrame:
    return log.sparkSession.sql(_MERGE_ON_READ_SQL, log=log)
