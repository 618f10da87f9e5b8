"""Stream-stream matching of allocations to blocks, regardless of arrival order.

A stream-stream outer join would require a watermark, which would drop late rows and report an allocation as
unmatched when its block is only delayed. Instead, an inner join logs each match once both sides have arrived, and
every incoming allocation is logged as well. An allocation is reported as unmatched until the log has a match for it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradeloom.functions.dates import days
from tradeloom.sources.warehouse import Transaction, Warehouse
from tradeloom.streaming.batches import exactly_once_writer, use_rocksdb_state_store

TABLE = "allocation_matches"

# An allocation matches a block traded up to this many days before it.
MATCH_DAYS = 31

_ALLOCATION_COLUMNS = ("allocation_id", "block_trade_id", "allocation_tradedatetime")
_BLOCK_COLUMNS = ("tradedatetime", "base_product", "trading_desk")

_LOG_TABLE = "allocation_match_log"
_MERGE_ON_READ_SQL = """
    SELECT * FROM {log} WHERE matched
    UNION ALL
    SELECT * FROM (SELECT * FROM {log} WHERE NOT matched) arrival
    ANTI JOIN (SELECT DISTINCT allocation_id, block_trade_id, allocation_tradedatetime FROM {log} WHERE matched) pair
      ON arrival.allocation_id <=> pair.allocation_id AND arrival.block_trade_id = pair.block_trade_id
     AND arrival.allocation_tradedatetime = pair.allocation_tradedatetime"""


def match_feeds(
    allocation_feed: DataFrame,
    block_feed: DataFrame,
    warehouse: Warehouse,
    salts: int = 8,
) -> DataStreamWriter:
    """Maintain `allocation_matches`: matched pairs and unmatched allocations, distinguished by `matched`.

    Any block id can become a hot key, so each block's allocations are salted across `salts` state keys. `salts`
    must not change for the lifetime of the warehouse.
    """
    use_rocksdb_state_store(allocation_feed.sparkSession)
    incoming = allocation_feed.select(*_ALLOCATION_COLUMNS)
    salt = F.pmod(F.xxhash64(*_ALLOCATION_COLUMNS, F.spark_partition_id()), salts).cast(
        "int"
    )
    allocations = incoming.dropna(subset=_ALLOCATION_COLUMNS[1:]).withColumn(
        "salt", salt
    )
    blocks = block_feed.select(
        "block_trade_id",
        *_BLOCK_COLUMNS,
        F.expr(f"explode(sequence(0, {salts - 1:d})) AS salt"),
    )
    trade_time = F.col("tradedatetime")
    matches = (
        allocations.join(blocks, ["block_trade_id", "salt"])
        .filter(
            F.col("allocation_tradedatetime").between(
                trade_time, trade_time + days(MATCH_DAYS)
            )
        )
        .select(*_ALLOCATION_COLUMNS, F.lit(True).alias("matched"), *_BLOCK_COLUMNS)
    )
    log_entries = matches.unionByName(
        incoming.withColumn("matched", F.lit(False)), allowMissingColumns=True
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        if txn.notes.setdefault("match salts", salts) != salts:
            raise ValueError(
                f"the stream's state was built with {txn.notes['match salts']} salts"
            )
        txn.append_batch(_LOG_TABLE, batch, partition_by="matched")
        txn.merge_on_read(TABLE, _LOG_TABLE, _MERGE_ON_READ_SQL)

    return exactly_once_writer(log_entries, warehouse, "match", process_batch)
