"""Read a promotion job's flags from its state store."""

from dataclasses import dataclass
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, timestamp_seconds, when
from pyspark.sql.types import StructField, StructType

from pairday.functions.days import last_millisecond_before
from pairday.operators.pairs import CUSTOMER_DAY
from pairday.schemas import SAVED_FLAGS_SCHEMA
from pairday.session import cached, session_settings
from pairday.settings import StreamSettings
from pairday.sinks.tables import append_batch, read_parquet
from pairday.streaming import runner

# The first aggregates in the job's state. The order must match the state schema.
EXPORTED_COLUMNS = ("seen_a", "seen_b", "last_arrival")


def export_flags(spark: SparkSession, checkpoint: str, path: str) -> None:
    """Export a stopped job's active flags to a table that another job can load as ``saved_flags``.

    Flags are active if their day had not ended when the last record arrived. An unset flag is null.
    """
    with session_settings(spark, runner.ROCKSDB_STATE_CONFIG):
        state = _read_state_store(spark, checkpoint)
        last_arrival = state.agg(
            coalesce(F.max("last_arrival"), timestamp_seconds(lit(0)))
        ).scalar()
        _to_saved_flags(
            _filter_flagged(state).filter(col("expires_at") > last_arrival)
        ).write.parquet(path)


@dataclass(frozen=True)
class ReleaseLog:
    """Audit tables for the flags evicted from state at midnight and the count still active."""

    path: str

    def record(
        self, flags: DataFrame, settings: StreamSettings, zone: str, batch_id: int
    ) -> None:
        """Log the flags a batch evicts if its watermark crosses midnight.

        ``flags`` holds the flags set by that batch.
        """
        spark = flags.sparkSession
        prev_watermark, watermark = (
            runner.get_batch_watermark(spark, settings, n)
            for n in (batch_id - 1, batch_id)
        )
        if (
            prev_watermark.astimezone(ZoneInfo(zone)).date()
            == watermark.astimezone(ZoneInfo(zone)).date()
        ):
            return
        with cached(
            _filter_flagged(_read_state_store(spark, settings.checkpoint, batch_id - 1))
        ) as prev_state:
            is_expired = col("expires_at") <= watermark
            is_first_watermark = not prev_watermark.timestamp()
            if is_first_watermark and prev_state.filter(is_expired).isEmpty():
                return
            append_batch(
                _to_saved_flags(prev_state.filter(is_expired)),
                f"{self.path}/released",
                batch_id,
            )
            active_keys = prev_state.filter(~is_expired).select(*CUSTOMER_DAY)
            active_keys = active_keys.union(
                _filter_flagged(flags).select(*CUSTOMER_DAY)
            ).distinct()
            append_batch(
                _count_active_flags(active_keys, watermark),
                f"{self.path}/held",
                batch_id,
            )

    def released(self, spark: SparkSession) -> DataFrame:
        """Return all evicted flags, using the saved flags schema."""
        return read_parquet(spark, [f"{self.path}/released"], SAVED_FLAGS_SCHEMA)

    def held(self, spark: SparkSession) -> DataFrame:
        """Return each eviction's watermark and the number of customer days still flagged after it."""
        return read_parquet(
            spark, [f"{self.path}/held"], "released_until timestamp, held long"
        )


def _count_active_flags(active_keys: DataFrame, watermark: datetime) -> DataFrame:
    return active_keys.agg(
        lit(watermark).alias("released_until"), count("*").alias("held")
    )


def _read_state_store(
    spark: SparkSession, checkpoint: str, batch_id: int | None = None
) -> DataFrame:
    """Read the flag aggregation state as of ``batch_id``, defaulting to the latest batch."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    agg_operator = operators.filter(col("operatorName") == "stateStoreSave").first()
    if agg_operator is None:
        raise ValueError(f"no promotion job has finished a batch in {checkpoint}")
    reader = spark.read if batch_id is None else spark.read.option("batchId", batch_id)
    state = reader.load(checkpoint, "statestore", operatorId=agg_operator["operatorId"])
    # Spark names stored aggregates after their functions, so identify them by position.
    value_schema = state.schema["value"].dataType
    names = [
        *EXPORTED_COLUMNS,
        *(f"other_{index}" for index in range(len(value_schema))),
    ]
    renamed_schema = StructType(
        [StructField(name, f.dataType) for name, f in zip(names, value_schema)]
    )
    return state.withColumn("value", col("value").cast(renamed_schema)).select(
        "key.*", "value.*"
    )


def _filter_flagged(state: DataFrame) -> DataFrame:
    return state.filter(col("seen_a") | col("seen_b")).dropna(subset="customer_number")


def _to_saved_flags(state: DataFrame) -> DataFrame:
    return state.select(
        "customer_number",
        when(col("seen_a"), True).alias("product_one"),
        when(col("seen_b"), True).alias("product_two"),
        last_millisecond_before("expires_at").alias("expires_at"),
    )
