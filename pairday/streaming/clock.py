"""Clocks that timestamp a job's records and keep advancing while the source is idle."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from pairday.functions.expressions import with_pushdown_barrier
from pairday.settings import StreamSettings
from pairday.sources.streams import Source


class Clock(Protocol):
    """A job's time source, which must be monotonic."""

    def now(self) -> Column:
        """Return the clock time at which a record or tick is processed."""

    def ticks(self, spark: SparkSession, settings: StreamSettings) -> DataFrame | None:
        """Return an optional heartbeat stream that makes the job read the clock while idle."""


class WallClock:
    """A processing-time clock. A retried micro-batch keeps the timestamp of its first attempt."""

    def now(self) -> Column:
        """Return the start time of the micro-batch."""
        return current_timestamp()

    def ticks(self, spark: SparkSession, settings: StreamSettings) -> DataFrame | None:
        """Return a stream of one tick per second if the job has a trigger interval."""
        reader = spark.readStream.format("rate").option("numPartitions", 1)
        return reader.load() if settings.trigger_interval else None


@dataclass(frozen=True)
class RecordedClock:
    """A clock driven by a timestamp ``column`` in the records and an optional ``heartbeat``."""

    column: str = "arrived_at"
    heartbeat: Source | None = None

    def now(self) -> Column:
        """Return the recorded timestamp."""
        return col(self.column)

    def ticks(self, spark: SparkSession, settings: StreamSettings) -> DataFrame | None:
        """Return the heartbeat stream, if one is configured."""
        return self.heartbeat.read(spark) if self.heartbeat else None


def with_clock_watermark(
    records_df: DataFrame, clock: Clock, settings: StreamSettings
) -> DataFrame:
    """Add ``clock_at`` to a stream, with a watermark that advances on both records and ticks."""
    timestamped_df = records_df.withColumns(
        {"clock_at": clock.now(), "is_record": lit(True)}
    )
    if "delivered_at" in records_df.columns:
        timestamped_df = timestamped_df.withColumn("delivered_at", col("clock_at"))
    if (ticks_df := clock.ticks(records_df.sparkSession, settings)) is not None:
        tick_times_df = ticks_df.select(clock.now().alias("clock_at"))
        timestamped_df = timestamped_df.unionByName(
            tick_times_df, allowMissingColumns=True
        )
    return (
        timestamped_df.withWatermark("clock_at", "0 seconds")
        .withColumn("is_record", with_pushdown_barrier(col("is_record")))
        .filter("is_record")
        .drop("is_record")
    )
