"""Sequential IDs used as the base rows for data generators."""

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 2_000_000


def generate_sequential_ids(spark: SparkSession, num_rows: int) -> DataFrame:
    """Return `num_rows` rows with a zero-based `id`, partitioned to use all cores and keep tasks short."""
    num_partitions = max(
        min(num_rows, spark.sparkContext.defaultParallelism),
        num_rows // ROWS_PER_TASK,
        1,
    )
    return spark.range(0, num_rows, numPartitions=num_partitions)
