"""Streaming sources. Each provides ``arrived_at``, ``record_value`` and record ID columns."""

import json
import posixpath
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    least,
    lit,
    posexplode,
    replace,
    split,
    timestamp_seconds,
    unix_seconds,
    url_decode,
)

from pairday.functions.days import SECONDS_PER_DAY
from pairday.functions.encoding import to_base64
from pairday.operators.orders import Reason
from pairday.operators.skew import broadcast_if_small
from pairday.schemas import RECORD_ID, TOPIC_ORDER, topic_schema
from pairday.session import get_shuffle_partitions
from pairday.storage import Folder


class Source(Protocol):
    """An input source for a streaming job.

    A source that may deliver duplicates also provides ``delivered_at``, which marks the start of
    the record's deduplication window.

    Attributes:
        record_id: Columns that identify a record and break ties on arrival time.
    """

    record_id: ClassVar[tuple[str, ...]]

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the records as a streaming DataFrame."""


@dataclass(frozen=True)
class BrokerTopic:
    """A Kafka topic source. Requires Spark's Kafka connector on the classpath.

    Attributes:
        group: Consumer group ID sent to the broker. Spark tracks progress in its checkpoint; use
            ``pairday.sources.commits`` to start a job from the group's offsets.
        consumer: Consumer settings such as ``security.protocol``, passed through unchanged.
        start_offsets: Starting offset per partition for the first run, where -1 means latest.
            If unset, every partition starts at its latest offset.
        records_per_batch: Maximum records per micro-batch; the rest are deferred. This also limits
            how many records a single producer has to publish for a hot customer key.
    """

    servers: str
    topic: str
    group: str | None = None
    consumer: Mapping[str, str] = field(default_factory=dict, repr=False)
    start_offsets: Mapping[int, int] | None = None
    records_per_batch: int | None = 1_000_000

    record_id: ClassVar = RECORD_ID

    def options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka reader."""
        options = {f"kafka.{name}": value for name, value in self.consumer.items()}
        options["kafka.bootstrap.servers"] = self.servers
        options["subscribe"] = self.topic
        options["startingOffsets"] = (
            json.dumps({self.topic: dict(self.start_offsets)})
            if self.start_offsets
            else "latest"
        )
        if self.group:
            options["kafka.group.id"] = self.group
        if self.records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return options

    def read(self, spark: SparkSession) -> DataFrame:
        """Stream the topic, clamping future producer timestamps so they cannot close a day."""
        # Without minPartitions, one task reads a skewed partition, even if it is a third of a batch.
        reader = spark.readStream.format("kafka").option(
            "minPartitions", get_shuffle_partitions(spark)
        )
        messages_df = reader.options(**self.options()).load()
        return messages_df.select(
            col("partition").cast("long").alias("partition_id"),
            col("offset").alias("log_offset"),
            least("timestamp", current_timestamp()).alias("arrived_at"),
            col("value").alias("record_value"),
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic mirrored to Parquet files that land roughly in arrival order.

    For a static table with unordered rows, see ``pairday.streaming.replay``.

    Attributes:
        start_offsets: Path to a table of ``partition_id`` and ``start_offset``. Records before
            their partition's starting offset are skipped.
        repeat_days: Number of days after arrival in which a duplicate may be written. This caps
            deduplication state retention, so state stays bounded while a job processes a backlog.
    """

    path: str
    time_column: str = "arrived_at"
    files_per_batch: int | None = None
    start_offsets: str | None = None
    repeat_days: int = 7

    record_id: ClassVar = RECORD_ID

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Read the currently stored records as a batch DataFrame."""
        reader = spark.read.schema(topic_schema(self.time_column))
        records_df = reader.parquet(self.path, recursiveFileLookup=True)
        return self._from_start(
            records_df.withColumnRenamed(self.time_column, "arrived_at")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Stream records from existing and newly arriving files."""
        path = self.path
        if Folder(spark, path).is_file():
            # The file source only accepts directories and globs, so pass a single file as a glob.
            parent, name = posixpath.split(path)
            path = posixpath.join(parent, f"{{{name}}}")
        reader = spark.readStream.schema(topic_schema(self.time_column))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        max_delivered_at = timestamp_seconds(
            unix_seconds("arrived_at") + self.repeat_days * SECONDS_PER_DAY
        )
        return self._from_start(
            reader.parquet(path, recursiveFileLookup=True)
            .withColumnRenamed(self.time_column, "arrived_at")
            .withColumn(
                "delivered_at",
                least("_metadata.file_modification_time", max_delivered_at),
            )
            .drop("record_key")
        )

    def starts(self, spark: SparkSession) -> DataFrame:
        """Read the ``start_offsets`` table."""
        return spark.read.schema("partition_id long, start_offset long").parquet(
            self.start_offsets
        )

    def _from_start(self, records_df: DataFrame) -> DataFrame:
        if not self.start_offsets:
            return records_df
        start_offsets_df = self.starts(records_df.sparkSession)
        start_offset = col("start_offset")
        return (
            records_df.join(
                broadcast_if_small(start_offsets_df), "partition_id", "left"
            )
            .filter(start_offset.isNull() | (col("log_offset") >= start_offset))
            .drop("start_offset")
        )


@dataclass(frozen=True)
class LateOrders:
    """Orders that a promotion job quarantined as late, re-encoded as topic records."""

    path: str

    record_id: ClassVar = RECORD_ID
    _layout: ClassVar = f"{topic_schema()}, reason string, payload string"

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Read the currently quarantined late orders as a batch DataFrame."""
        return self._as_records(spark.read)

    def read(self, spark: SparkSession) -> DataFrame:
        """Stream existing and newly quarantined late orders."""
        return self._as_records(spark.readStream)

    def _as_records(self, reader) -> DataFrame:
        quarantine_df = reader.schema(self._layout).parquet(
            self.path, recursiveFileLookup=True
        )
        value = to_base64(col("payload")).cast("binary").alias("record_value")
        return quarantine_df.filter(col("reason") == Reason.LATE.value).select(
            *TOPIC_ORDER, value
        )


def name_and_modification_time(metadata: Column) -> tuple[Column, Column]:
    """Return a file's name and its modification time, which serves as the arrival time."""
    # Spark returns a URI-encoded name, where a plus sign is literal rather than a space.
    file_name = url_decode(replace(metadata["file_name"], lit("+"), lit("%2B")))
    return file_name, metadata["file_modification_time"]


@dataclass(frozen=True)
class TextFolder:
    """Text files with one record per non-empty line. Line numbers start at 1 and count empty lines.

    The stream reads all available files in one batch, because Spark's per-trigger limit would split
    files with the same timestamp. Use ``Replay`` to batch a large directory and keep them together.

    Attributes:
        describe: Extracts a file's name and arrival time from its ``_metadata``. Copied files lose
            their modification times, so an archive may encode them in its paths instead.
    """

    path: str
    describe: Callable[[Column], tuple[Column, Column]] = name_and_modification_time

    record_id: ClassVar = ("file_name", "line_no")

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Read the lines of the existing files as a batch DataFrame."""
        return self._lines(spark.read)

    def read(self, spark: SparkSession) -> DataFrame:
        """Stream the lines of the files in the directory."""
        # One task must number a file's lines, so repartition to parallelize the costly decoding.
        return self._lines(spark.readStream).repartition(*self.record_id)

    def _lines(self, reader) -> DataFrame:
        file_name, arrived_at = self.describe(col("_metadata"))
        lines_df = reader.text(
            self.path, wholetext=True, recursiveFileLookup=True
        ).select(
            file_name.alias("file_name"),
            arrived_at.alias("arrived_at"),
            posexplode(split("value", r"\r\n?|\n")).alias("index", "line"),
        )
        return lines_df.filter(col("line") != "").select(
            "file_name",
            (col("index") + 1).alias("line_no"),
            "arrived_at",
            col("line").cast("binary").alias("record_value"),
        )
