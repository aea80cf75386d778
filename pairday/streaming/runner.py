"""Shared helpers for streaming jobs: reading sources, managing state and running queries."""

import json
import logging
import zlib
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from threading import Lock
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    greatest,
    inline_outer,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from pairday.functions.days import SECONDS_PER_DAY, SECONDS_PER_HOUR
from pairday.operators.orders import (
    Reason,
    reject_if,
    filter_rejected,
    clear_accepted_raw_values,
)
from pairday.session import cached, session_settings
from pairday.settings import StreamSettings
from pairday.sinks.tables import append_batch
from pairday.sources.streams import Source
from pairday.storage import Folder

log = logging.getLogger(__name__)

ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_PROGRESS_POLL_SECONDS = 30
_QUERY_START_LOCK = Lock()
_WATERMARK_DELAY_KEY = "spark.watermarkDelayMs"
_MILLENNIUM_MS = 365_250 * SECONDS_PER_DAY * 1000


class Job(Protocol):
    """A streaming job."""

    def start(self, spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
        """Start the job, or resume it if its checkpoint exists."""


def open_stream(
    spark: SparkSession, source: Source, settings: StreamSettings
) -> DataFrame:
    """Read the source with a watermark that all records advance, including non-order records."""
    return source.read(spark).withWatermark("arrived_at", settings.lateness)


def arrival_order(source: Source) -> list[str]:
    """Return the columns that sort a source's records by arrival."""
    return ["arrived_at", *source.record_id]


def processing_order(sort_cols: Sequence[str]) -> list[str]:
    """Return the sort key for ``repartition_for_reuse`` output: micro-batch, then ``sort_cols``.

    For a source that delivers in order, this is equivalent to ``sort_cols``. A record from a
    lagging partition must sort after those already processed, or it would change their results.
    """
    return ["read_at", *sort_cols]


def expiry_column(timestamp: Column, delay_ms: int = 0) -> Column:
    """Alias ``timestamp`` as ``expires_at``, so state expires when the watermark reaches it.

    This replaces the end of a ``window``, which cannot represent variable-length days.
    Only deduplication honors ``delay_ms``, retaining its state that much longer.
    """
    return timestamp.alias("expires_at", metadata={_WATERMARK_DELAY_KEY: delay_ms})


def get_batch_watermark(
    spark: SparkSession, settings: StreamSettings, batch_id: int
) -> datetime:
    """Return a batch's state eviction watermark, which is the next batch's late-data cutoff."""
    watermark_ms = 0
    if batch_id >= 0:
        offset_log = (
            Folder(spark, settings.checkpoint) / "offsets" / str(batch_id)
        ).read_text()
        watermark_ms = json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]
    return datetime.fromtimestamp(watermark_ms / 1000, UTC)


def project_records(
    records: DataFrame, key_cols: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Select ``key_cols``, ``columns`` and the columns needed for deduplication and quarantine."""
    delivery_cols = ["delivered_at"] if "delivered_at" in records.columns else []
    pruned = clear_accepted_raw_values(records)
    return pruned.select(*key_cols, *columns, *delivery_cols, "reason", "record_value")


def repartition_for_reuse(records: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition ``records`` evenly so that all branches share a single read and decode.

    Spark reuses a shuffle only between branches with identical upstream plans. To stop the
    optimizer from rewriting them per branch, the keys are aliased and the other columns are packed
    into one value. The micro-batch timestamp, which is stable on replay, is added as ``read_at``.
    """
    aliases = {f"_{name}": name for name in key_cols}
    read_at = current_timestamp().alias("read_at")
    packed = array(struct(read_at, *records.drop(*key_cols).columns)).alias("_packed")
    return (
        records.select(
            *(col(name).alias(alias) for alias, name in aliases.items()), packed
        )
        .repartition(*aliases)
        .select(
            *(col(alias).alias(name) for alias, name in aliases.items()),
            inline_outer("_packed"),
        )
    )


def deduplicate_deliveries(records: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Drop redelivered records if the source provides ``delivered_at``.

    A key stays in state until the watermark passes its delivery time by the allowed lateness, or by
    an hour for a job that uses its own clock. Late records are never dropped: the event time is
    shifted a millennium ahead, and a negative watermark delay cancels the shift for eviction.
    """
    if "delivered_at" not in records.columns:
        return records
    lateness_ms = records.schema["arrived_at"].metadata.get(
        _WATERMARK_DELAY_KEY, SECONDS_PER_HOUR * 1000
    )
    shifted_ms = unix_millis(greatest("delivered_at", "arrived_at")) + _MILLENNIUM_MS
    return (
        records.select(
            "*",
            expiry_column(timestamp_millis(shifted_ms), lateness_ms - _MILLENNIUM_MS),
        )
        .drop("delivered_at")
        .withMetadata("arrived_at", {})
        .dropDuplicatesWithinWatermark(list(key_cols))
        .drop("expires_at")
    )


def reject_late_records(records: DataFrame, state: DataFrame, day: Column) -> DataFrame:
    """Mark a batch's records as late if the state for their ``day`` was already evicted.

    Evicted days produce no ``state`` rows, so any day before the earliest one in ``state`` is late.
    """
    is_on_time = day >= state.agg(F.min(day)).scalar()
    return records.withColumn(
        "reason", reject_if(~is_on_time.eqNullSafe(True), Reason.LATE)
    )


def set_aside(
    records: DataFrame, id_cols: Sequence[str], path: str, batch_id: int
) -> None:
    """Append a batch's rejected records, with reason and original bytes, to a quarantine table."""
    append_batch(
        filter_rejected(records).select(*id_cols, "reason", "record_value"),
        path,
        batch_id,
    )


def start_stream(
    stream: DataFrame,
    name: str,
    settings: StreamSettings,
    write_batch: Callable[[DataFrame, int], None],
    *,
    emits_on_expiry: bool = False,
    expires_at_once: bool = False,
) -> StreamingQuery:
    """Start ``stream`` and pass each micro-batch to ``write_batch``.

    The query name is stable across restarts and differs between deployments of the same job.
    Stateful operators emit rows on update by default, or only on expiry with ``emits_on_expiry``.
    In update mode, eviction waits for the next batch with data unless ``expires_at_once`` is set.
    """

    def write_and_notify(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id)
        if settings.after_batch:
            settings.after_batch(batch_id)

    writer = (
        stream.writeStream.queryName(
            f"{name}_{zlib.crc32(settings.checkpoint.encode()):08x}"
        )
        .outputMode("append" if emits_on_expiry else "update")
        .option("checkpointLocation", settings.checkpoint)
        .foreachBatch(write_and_notify)
    )
    if settings.trigger_interval:
        writer = writer.trigger(processingTime=settings.trigger_interval)
    else:
        writer = writer.trigger(availableNow=True)

    query_config = {
        **ROCKSDB_STATE_CONFIG,
        # Batches are cached for only seconds and are mostly unique text, so skip compression.
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
        "spark.sql.inMemoryColumnarStorage.batchSize": "1000",
        "spark.sql.streaming.noDataMicroBatches.enabled": str(
            emits_on_expiry or expires_at_once
        ),
    }
    if settings.state_partitions:
        query_config["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    # A query copies the session config at startup, so the overrides are only needed until then.
    with _QUERY_START_LOCK, session_settings(stream.sparkSession, query_config):
        return writer.start()


def start_with_state(
    records: DataFrame,
    state: DataFrame,
    name: str,
    settings: StreamSettings,
    write_batch: Callable[[DataFrame, DataFrame, int], None],
    **options: bool,
) -> StreamingQuery:
    """Start a stream that passes each batch's ``records`` and their ``state`` to ``write_batch``.

    Both are branches of one query, so they advance and recover together. Keeping the records out
    of the stateful branch lets a hot key spread across the cluster: only an aggregate of its
    records goes to the task that holds its state. ``options`` are forwarded to ``start_stream``.
    """

    def split_and_write(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            is_state = col("_is_state")
            write_batch(
                batch.filter(~is_state).select(*records.columns),
                batch.filter(is_state).select(*state.columns),
                batch_id,
            )

    # The state branch must come first. When Spark checks whether to run a no-data micro-batch, a
    # later branch that reuses a shuffle gets no watermark, so its state would never expire.
    combined = state.withColumn("_is_state", lit(True)).unionByName(
        records.withColumn("_is_state", lit(False)), allowMissingColumns=True
    )
    return start_stream(combined, name, settings, split_and_write, **options)


def run_job(
    spark: SparkSession,
    job: Job,
    settings: StreamSettings,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Run ``job`` until it terminates or, with ``until_caught_up``, has drained its backlog."""
    # By default the file source launches one listing task per file in a batch.
    parallelism = str(spark.sparkContext.defaultParallelism)
    listing_config = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    with session_settings(spark, listing_config):
        query = job.start(spark, settings)
        try:
            if until_caught_up and settings.trigger_interval:
                query.processAllAvailable()
                query.stop()
            _await_termination(query)
        finally:
            query.stop()
    return query


def _await_termination(query: StreamingQuery) -> None:
    """Block until ``query`` terminates, logging a warning when the watermark drops late rows."""
    last_warned_batch, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(_PROGRESS_POLL_SECONDS)
        for progress in query.recentProgress:
            has_late_rows = any(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            )
            if has_late_rows and progress.batchId > last_warned_batch:
                last_warned_batch = progress.batchId
                log.warning(
                    "%s: batch %d had records that came too late",
                    query.name,
                    last_warned_batch,
                )
