"""Ingest the encoded order stream into a typed table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pairday.functions.days import created_time, local_day
from pairday.operators.orders import filter_accepted, parse_orders, decode_records
from pairday.schemas import ORDER_TABLE_SCHEMA, ORDER_DDL, ORDER_JSON_SCHEMA
from pairday.session import cached
from pairday.settings import Codec, StreamSettings
from pairday.sinks.tables import append_batch
from pairday.sources.streams import Source
from pairday.streaming import runner

TYPED_ORDER_SCHEMA = (
    "partition_id long, log_offset long, arrived_at timestamp, customer_number string, "
    f"{ORDER_DDL}, created_time timestamp, order_day date"
)


@dataclass(frozen=True)
class IngestJob:
    """Append fully parsed, typed orders to ``table``, partitioned by UTC arrival date.

    The nested columns match the order archive schema. Invalid records go to ``quarantine``.
    """

    source: Source
    table: str
    quarantine: str
    codec: Codec = Codec.BASE64
    name: str = "order_ingest"

    def start(self, spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
        """Start the job, or resume it if its checkpoint exists."""
        stream = runner.open_stream(spark, self.source, settings)
        parsed = parse_orders(
            decode_records(stream, self.codec), *ORDER_JSON_SCHEMA.fieldNames()
        )
        sort_cols = runner.arrival_order(self.source)
        projected = runner.project_records(
            parsed, sort_cols, "customer_number", "order"
        )
        records = runner.deduplicate_deliveries(projected, sort_cols)
        return runner.start_stream(records, self.name, settings, self._write)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        sort_cols = runner.arrival_order(self.source)
        with cached(batch_df) as records:
            runner.set_aside(records, sort_cols, self.quarantine, batch_id)
            typed_df = filter_accepted(records).withColumn(
                "order", col("order").cast(ORDER_TABLE_SCHEMA)
            )
            orders = typed_df.select(
                *sort_cols,
                "customer_number",
                "order.*",
                created_time(col("order.created_at")).alias("created_time"),
                local_day("arrived_at").alias("order_day"),
            )
            append_batch(orders, self.table, batch_id, partition_by=["order_day"])
