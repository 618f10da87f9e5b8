"""Write streaming micro-batches to a warehouse with exactly-once semantics.

The jobs guarantee the same result no matter how late data arrives, so none uses a watermark. Per-row state lives in a
keyed state store on disk, so a batch's cost depends on its size and not on how long the stream has been running.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tradeloom.sources.warehouse import Transaction, Warehouse

ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only each batch's changes instead of a snapshot of the state store.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Stream-stream joins use four stores per partition, and each would preallocate megabytes of disk even when small.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store for the session's new streaming queries, without overriding existing settings."""
    for key, value in ROCKSDB_STATE_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def exactly_once_writer(
    feed: DataFrame,
    warehouse: Warehouse,
    job: str,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Return an idempotent writer that commits each micro-batch together with its batch ID and skips replays.

    Pass it to `run_available_now`, or set a trigger and start it as a long-running query.
    """
    note_key = f"stream {job}"

    def commit(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with warehouse.change() as txn:
            last_commit = txn.notes.get(note_key, {"id": query_id, "batch": -1})
            if last_commit["id"] != query_id:
                raise RuntimeError(
                    f"the tables of {note_key} were written with another checkpoint; use a new warehouse"
                )
            if batch_id > last_commit["batch"]:
                process_batch(txn, batch_df)
                txn.notes[note_key] = {"id": query_id, "batch": batch_id}
            else:
                # A replayed batch must still be evaluated, or a stateful query would not commit its state.
                batch_df.write.format("noop").mode("append").save()

    return feed.writeStream.foreachBatch(commit).option(
        "checkpointLocation", f"{warehouse.folder}/_checkpoints/{job}"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process every file that has arrived since the job last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
