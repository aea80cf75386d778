"""Sinks that publish keyed records to a Kafka topic or a file-backed equivalent."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct, unix_millis
from pyspark.sql.types import StructField, TimestampType

from pairday.functions.compression import to_gzip
from pairday.functions.encoding import to_string_literal
from pairday.settings import ValueFormat
from pairday.sinks.tables import append_batch, read_parquet

CONTENT_COLUMNS = ("customer_number", "payload")


class Sink(Protocol):
    """A destination for orders, with the customer as record key and the payload as value."""

    def publish(
        self, orders_df: DataFrame, order_by: Sequence[str], batch_id: int
    ) -> None:
        """Publish a batch so that consumers see each customer's records sorted by ``order_by``.

        All columns other than ``customer_number`` and ``payload`` are record metadata.
        ``orders_df`` may be evaluated more than once, so derive it from stored or cached data.
        """


def _to_keyed_records(orders_df: DataFrame, value_format: ValueFormat) -> DataFrame:
    value = col("payload")
    match ValueFormat(value_format):
        case ValueFormat.JSON_STRING:
            value = to_string_literal(value)
        case ValueFormat.GZIP:
            value = to_gzip(value.cast("binary"))
    return orders_df.select(
        col("customer_number").cast("binary").alias("record_key"),
        value.cast("binary").alias("record_value"),
        *(name for name in orders_df.columns if name not in CONTENT_COLUMNS),
    )


def _to_kafka_header(column: StructField) -> Column:
    """Encode a metadata column as a text Kafka header, with timestamps in epoch milliseconds."""
    value = (
        unix_millis(column.name)
        if isinstance(column.dataType, TimestampType)
        else col(column.name)
    )
    encoded_value = value.cast("string").cast("binary")
    return struct(lit(column.name).alias("key"), encoded_value.alias("value"))


@dataclass(frozen=True)
class FolderSink:
    """Exactly-once delivery to a Parquet-backed topic that downstream jobs can read.

    Reading the files in path order preserves per-key ordering. A second job that publishes to the
    same directory needs a ``writer`` name to avoid batch ID collisions.
    """

    path: str
    value_format: ValueFormat = ValueFormat.JSON_STRING
    writer: str = ""

    def publish(
        self, orders_df: DataFrame, order_by: Sequence[str], batch_id: int
    ) -> None:
        """Write one batch. A hot key spans several consecutive files."""
        # The sort samples its input first, which recomputes only the stage after the last shuffle
        # or cache. Caching here would store a copy of the payload for every record that has it.
        records_df = _to_keyed_records(
            orders_df.orderBy("customer_number", *order_by), self.value_format
        )
        append_batch(records_df, self.path, batch_id, writer=self.writer)

    def read(
        self,
        spark: SparkSession,
        metadata_ddl: str,
        key: str = "record_key",
        value: str = "record_value",
    ) -> DataFrame:
        """Read published records: the ``metadata_ddl`` columns, then key and value as strings."""
        schema = f"{metadata_ddl}, record_key string, record_value string"
        column_mapping = {"record_key": key, "record_value": value}
        return read_parquet(spark, [self.path], schema).withColumnsRenamed(
            column_mapping
        )


@dataclass(frozen=True)
class BrokerSink:
    """At-least-once delivery to Kafka. ``producer`` settings are passed through unchanged."""

    servers: str
    topic: str
    producer: Mapping[str, str] = field(default_factory=dict, repr=False)
    value_format: ValueFormat = ValueFormat.JSON_STRING

    def options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka writer."""
        producer_config = {"enable.idempotence": "true", **self.producer}
        return {
            **{f"kafka.{name}": value for name, value in producer_config.items()},
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
        }

    def publish(
        self, orders_df: DataFrame, order_by: Sequence[str], batch_id: int
    ) -> None:
        """Publish one batch. Metadata columns become headers that consumers can deduplicate on.

        Kafka only guarantees ordering per producer, so all of a key's records in the batch must go
        through one task. That task's sort can spill to disk and is bounded by the batch size.
        """
        headers = [
            _to_kafka_header(column)
            for column in orders_df.drop(*CONTENT_COLUMNS).schema
        ]
        sorted_df = orders_df.repartition("customer_number").sortWithinPartitions(
            *order_by
        )
        records_df = _to_keyed_records(sorted_df, self.value_format)
        projected_df = records_df.select("record_key", "record_value", array(*headers))
        messages_df = projected_df.toDF("key", "value", "headers")
        messages_df.write.format("kafka").options(**self.options()).mode(
            "append"
        ).save()


@dataclass(frozen=True)
class ConsoleSink:
    """A debugging sink that prints the first ``rows`` orders of each batch."""

    rows: int = 20

    def publish(
        self, orders_df: DataFrame, order_by: Sequence[str], batch_id: int
    ) -> None:
        """Print one batch."""
        orders_df.orderBy(*order_by).show(self.rows, truncate=False)
