"""Backfill promotions that were missed because orders arrived after their day was closed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from pairday.functions.days import day_end, day_start, local_day
from pairday.operators.orders import SKU_PATH, parse_topic_orders
from pairday.operators.pairs import (
    CUSTOMER_DAY,
    SKU_FLAG_COLUMNS,
    pair_completion_position,
    should_emit,
    with_sku_flags,
)
from pairday.operators.skew import lookup_join, with_group_aggregates
from pairday.schemas import RECORD_ID, TOPIC_ORDER
from pairday.settings import STANDARD_PROMOTION, Emit, Promotion, StreamSettings
from pairday.sinks.tables import append_batch, read_parquet
from pairday.sinks.topics import CONTENT_COLUMNS, Sink
from pairday.sources.streams import FolderTopic, LateOrders
from pairday.storage import materialize
from pairday.streaming import runner

_LIVE = -1


@dataclass(frozen=True)
class CatchUpJob:
    """Ingest late orders and publish the orders that newly qualify as a result.

    Each batch recomputes the affected customer-days with and without its orders and publishes the
    difference, with ``outcome`` set to ``late`` or ``unlocked``. Duplicate deliveries therefore
    have no effect, and delivery order does not matter. With ``Emit.FIRST``, a customer-day that
    already has a promotion does not get another.

    Attributes:
        late: Recovered records, or the late output of a promotion job.
        topic: File-backed topic consumed by the live job. Late orders in it do not count as live.
        taken: Path to the table of late orders ingested so far.
    """

    late: FolderTopic | LateOrders
    topic: FolderTopic
    sink: Sink
    taken: str
    promotion: Promotion = STANDARD_PROMOTION
    name: str = "promotion_catch_up"

    def start(self, spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
        """Start the job, or resume it if its checkpoint exists."""
        orders_df = self._orders(self.late.read(spark))
        return runner.start_stream(orders_df, self.name, settings, self._write)

    def _orders(self, records_df: DataFrame) -> DataFrame:
        orders_df = with_sku_flags(
            parse_topic_orders(records_df, SKU_PATH), self.promotion
        )
        return orders_df.select(
            *TOPIC_ORDER, *CUSTOMER_DAY, *SKU_FLAG_COLUMNS, "payload"
        )

    def _live_orders(self, days_df: DataFrame) -> DataFrame:
        """Return the live job's orders for the given customer-days, decoding only those dates."""
        spark = days_df.sparkSession
        zone = self.promotion.zone
        dates = [day for (day,) in days_df.select("order_day").distinct().collect()]
        min_date, max_date = (
            lit(agg_fn(dates, default=None)).cast("date") for agg_fn in (min, max)
        )
        records_df = self.topic.snapshot(spark).filter(
            col("arrived_at").between(
                day_start(min_date, zone), day_end(max_date, zone)
            )
            & local_day("arrived_at", zone).isin(dates)
        )
        orders_df = lookup_join(
            self._orders(records_df), days_df, CUSTOMER_DAY, RECORD_ID, "left_semi"
        )
        late_ids_df = self.late.snapshot(spark).select(*RECORD_ID)
        return orders_df.join(late_ids_df, list(RECORD_ID), "left_anti")

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df, self.taken, batch_id)
        schema = f"{batch_df.schema.toNullable().toDDL()}, batch int"
        batch_col = col("batch")
        ingested_df = read_parquet(batch_df.sparkSession, [self.taken], schema).filter(
            batch_col <= batch_id
        )
        days_df = materialize(
            ingested_df.filter(batch_col == batch_id).select(*CUSTOMER_DAY).distinct()
        )
        orders_df = materialize(
            lookup_join(ingested_df, days_df, CUSTOMER_DAY, RECORD_ID, "left_semi")
            .unionByName(self._live_orders(days_df).withColumn("batch", lit(_LIVE)))
            .groupBy(*batch_df.columns)
            .agg(F.min(batch_col).alias("batch"))
        )

        position = struct(*TOPIC_ORDER)
        already_seen = batch_col < batch_id
        emit = self.promotion.emit
        completion_aggs = {
            "now": pair_completion_position(position),
            "before": pair_completion_position(when(already_seen, position)),
        }
        prev_completion = col("before")
        already_emitted = (
            already_seen & (position >= prev_completion)
            if emit == Emit.ALL
            else prev_completion.isNotNull()
        )
        outcome = (
            when(batch_col == _LIVE, "unlocked").otherwise("late").alias("outcome")
        )
        missed_df = with_group_aggregates(
            orders_df, CUSTOMER_DAY, completion_aggs, RECORD_ID
        ).filter(
            should_emit(position, col("now"), emit) & ~already_emitted.eqNullSafe(True)
        )
        output_df = missed_df.select(
            *CONTENT_COLUMNS, *TOPIC_ORDER, "order_day", outcome
        )
        self.sink.publish(output_df, TOPIC_ORDER, batch_id)
