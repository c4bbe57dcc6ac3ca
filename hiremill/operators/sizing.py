"""Broadcast, materialization and repartitioning decisions based on input size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from hiremill.scratch import materialize

# Below this size, repartitioning an input costs more than parsing it.
_MIN_REPARTITION_BYTES = 256 << 10

# Spark's default minimum and maximum split size for a file scan task.
_MIN_SPLIT_BYTES = 4 << 20
_MAX_SPLIT_BYTES = 128 << 20


def get_input_bytes(rows: DataFrame) -> int:
    """Return the stored size of all source tables of ``rows``, before any filtering or pruning."""
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether the source tables, and so any subset or aggregate of them, can be broadcast.

    The size limit is the session's ``spark.sql.autoBroadcastJoinThreshold``.
    """
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return get_input_bytes(rows) <= conf.autoBroadcastJoinThreshold()


def materialize_if_large(aggregated: DataFrame) -> DataFrame:
    """Materialize an aggregate of a large input so its actual size determines the join strategy."""
    return aggregated if is_broadcastable(aggregated) else materialize(aggregated)


def repartition_for_parallelism(
    rows: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, if most would be idle.

    A small file or a large row group is read by one task, however long its rows take to parse.
    A stream has no size statistics, so its size is estimated from the files of ``sized_like``.
    """
    scan = rows if sized_like is None else sized_like
    cores = rows.sparkSession.sparkContext.defaultParallelism
    input_bytes = get_input_bytes(scan)
    if not _MIN_REPARTITION_BYTES <= input_bytes < cores * _MAX_SPLIT_BYTES:
        return rows
    num_tasks = input_bytes / _MIN_SPLIT_BYTES
    if num_tasks > cores / 2:
        num_tasks = scan.select(spark_partition_id()).distinct().count()
    return rows if num_tasks > cores / 2 else rows.repartition(cores)
