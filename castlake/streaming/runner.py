"""Read file streams and apply each micro-batch to a warehouse exactly once."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from castlake.operators.relational import (
    filter_equals,
    prepend_literal_columns,
    union_all,
)
from castlake.runtime.scratch import MaterializedTable, save, scratch_scope
from castlake.runtime.session import ROCKSDB_STATE_SETTINGS, default_settings
from castlake.schema import TableSpec
from castlake.sources.warehouse import Warehouse

ApplyBatch = Callable[[Warehouse, DataFrame], None]


def read_feed(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema."""
    reader = spark.readStream.schema(spec.schema)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(path)


def combine_feeds(feeds: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Union feeds into one stream so they share micro-batches and a checkpoint."""
    return union_all(
        prepend_literal_columns(feed, feed=spec.name) for spec, feed in feeds.items()
    )


def select_feed_rows(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Select one feed's rows from a batch of combined feeds."""
    return filter_equals(batch, "feed", spec.name).select(*spec.names)


def start_job(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    apply_batch: ApplyBatch,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming job, or resume it from its checkpoint in the warehouse.

    The job triggers every ``interval``; without one, it processes the available files and stops.
    On restart, Spark retries the unfinished batch. ``apply_batch`` receives a warehouse tagged for
    that batch, so tables it has already written are skipped. State is stored in RocksDB unless the
    session configures another state store.
    """
    checkpoint = warehouse.folder.child(f"_checkpoints/{name}")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 with a new checkpoint, so include its query ID to keep tags unique.
        query_id = json.loads(checkpoint.read_text("metadata"))["id"]
        with scratch_scope(warehouse.spark):
            apply_batch(warehouse.tagged(f"{name}#{query_id}#{batch_id}"), batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with default_settings(stream.sparkSession, ROCKSDB_STATE_SETTINGS):
        return writer.option("checkpointLocation", checkpoint.path).start()


def dedupe_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them map-side first. In a stream, ``current_timestamp`` is the batch timestamp.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    is_first_batch = F.min("_batch_time") == F.max("_batch_time")
    aggregated = timestamped.groupBy(*stream.columns).agg(
        is_first_batch.alias("_is_first")
    )
    return aggregated.where("_is_first").drop("_is_first")


class BatchDeduplicator:
    """Deduplicates a batch. Rows with the same ``id_column`` value are assumed to be identical."""

    def __init__(self, batch: DataFrame, id_column: str):
        self._id = id_column
        self._saved: MaterializedTable = save(
            batch.distinct(), low=F.min(id_column), high=F.max(id_column)
        )
        self.rows = self._saved.rows

    def not_in(self, warehouse: Warehouse, table: str) -> DataFrame:
        """Return rows whose ID is not already in the table, with no limit on lookback.

        IDs mostly increase over time, so filtering on the batch's ID range skips nearly all files.
        """
        if not warehouse.exists(table):
            return self.rows
        in_range = F.col(self._id).between(
            self._saved.metrics["low"], self._saved.metrics["high"]
        )
        existing_ids = warehouse.read(table).where(in_range).select(self._id)
        return self.rows.join(existing_ids, self._id, "left_anti").select(
            *self.rows.columns
        )
