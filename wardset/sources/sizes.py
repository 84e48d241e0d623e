"""Helpers based on Spark's table size estimates. None of them triggers a job."""

from pyspark.sql import DataFrame


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size, scaled to the selected columns."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def will_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_if_small(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition ``df`` across all cores if it (or ``like``, if given) is too small to use them.

    Image processing costs far more per byte than Spark assumes when it sizes partitions. A table
    with at least one full partition per core already has enough parallelism and is not shuffled.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size = estimated_bytes(df if like is None else like)
    return (
        df.repartition(cores)
        if size < cores * spark._jconf.filesMaxPartitionBytes()
        else df
    )
