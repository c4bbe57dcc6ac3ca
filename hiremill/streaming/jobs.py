"""Write streams to the warehouse, applying each micro-batch exactly once.

A batch's table changes and its batch id are published in one release. After a restart Spark replays
the last batch, which is skipped if its id is already published. No job sets a watermark, because a
late-arriving posting must still count towards its own date.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from hiremill.operators.sizing import repartition_for_parallelism
from hiremill.scratch import scratch_table
from hiremill.sources.tables import SCHEMAS, read_table
from hiremill.warehouse.runlog import run_job
from hiremill.warehouse.store import LoadCounts, Release, Warehouse
from hiremill.warehouse.tables import Table

# Approximate micro-batch size when processing a backlog, in on-disk bytes per core.
BATCH_BYTES_PER_CORE = 1 << 30


def bounded_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that limits micro-batches by file count if given, else by bytes."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    num_cores = spark.sparkContext.defaultParallelism
    return spark.readStream.option(
        "maxBytesPerTrigger", BATCH_BYTES_PER_CORE * num_cores
    )


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path`` using the named input table's schema."""
    return (
        bounded_reader(spark, files_per_batch).schema(SCHEMAS[table_name]).parquet(path)
    )


def stream_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Stream an input table, using a glob pattern so it can be a single file or a directory."""
    stream = read_parquet_stream(
        spark, f"{input_dir.rstrip('/')}/{{{name}.parquet}}", name
    )
    return repartition_for_parallelism(
        stream, sized_like=read_table(spark, input_dir, name)
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies each micro-batch to the warehouse.

    The checkpoint is stored in the warehouse under ``_streams/<name>``; keep the two together.
    """

    name: str
    stream: DataFrame
    apply: Callable[[Release, DataFrame], LoadCounts]
    output_mode: str = "append"

    def start(
        self, warehouse: Warehouse, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the job. Without ``interval``, process the available data and stop."""
        trigger = {"availableNow": True}
        if interval is not None:
            trigger = {"processingTime": f"{interval.total_seconds()} seconds"}
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{warehouse.root}/_streams/{self.name}")
            .trigger(**trigger)
            .foreachBatch(partial(self.publish, warehouse))
            .start()
        )

    def catch_up(self, warehouse: Warehouse) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(warehouse).awaitTermination()

    def publish(self, warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch, unless it was already published before a restart."""
        progress_key = f"last_batch/{self.name}"
        last_batch_id = warehouse.snapshot().progress.get(progress_key, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint of {self.name} is behind the tables that it wrote"
            )
        if batch_id == last_batch_id:
            # Spark commits aggregation state only if the batch is fully consumed.
            batch.write.format("noop").mode("overwrite").save()
            return

        def process_batch(release: Release) -> LoadCounts:
            release.progress[progress_key] = batch_id
            counts = self.apply(release, batch)
            for table in list(release.written):
                release.merge_recent_parts(table)
            return counts

        run_job(
            warehouse, f"stream_{self.name}", warehouse.clock().date(), process_batch
        )


def combine_and_upsert(
    release: Release,
    table: Table,
    batch: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> LoadCounts:
    """Combine a batch with the existing rows that match its keys, and upsert the result.

    ``combine`` must take and return the table's columns, and be associative and commutative.
    """
    updates = combine(batch.select(*table.columns))
    if not release.parts_of(table):
        return LoadCounts(release.append(table, updates))
    with scratch_table(updates) as updates:
        existing = release.read_matching(table, updates)
        return LoadCounts(release.upsert(table, combine(updates.unionByName(existing))))
