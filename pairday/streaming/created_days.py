"""Streaming SKU pair detection by order creation day, with a side output for late orders."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from pairday.functions.days import created_time
from pairday.operators.created_days import CREATED_DAY_KEYS, Outcome, with_outcomes
from pairday.operators.orders import (
    SKU_PATH,
    filter_accepted,
    parse_orders,
    decode_records,
)
from pairday.operators.pairs import SKU_FLAG_COLUMNS, with_sku_flags
from pairday.operators.skew import broadcast_if_small
from pairday.session import cached
from pairday.settings import STANDARD_PROMOTION, Codec, Promotion, StreamSettings
from pairday.sinks.tables import UpsertTable, append_batch
from pairday.sinks.topics import CONTENT_COLUMNS, Sink
from pairday.sources.streams import Source
from pairday.streaming import runner

# Each customer's latest order creation day, overall and for each promoted SKU.
_DAY_COLUMNS = ("created_day", "day_a", "day_b")


def _get_latest_days(days: DataFrame) -> DataFrame:
    return days.groupBy("customer_number").agg(
        *(F.max(name).alias(name) for name in _DAY_COLUMNS)
    )


def _advance_day_state(
    state_table: UpsertTable, orders_df: DataFrame, batch_id: int
) -> DataFrame:
    """Upsert a batch into ``state_table`` and return its customers' pre-batch day and SKU flags."""
    day = col("created_day")
    days_df = orders_df.dropna(subset="created_day").select(
        "customer_number",
        day,
        when(col("has_a"), day).alias("day_a"),
        when(col("has_b"), day).alias("day_b"),
    )
    state_table.upsert(days_df, batch_id)
    customers_df = broadcast_if_small(days_df.select("customer_number").distinct())
    return (
        state_table.read(orders_df.sparkSession, days_df.schema, before=batch_id)
        .join(customers_df, "customer_number", "left_semi")
        .withColumns({"has_a": col("day_a") == day, "has_b": col("day_b") == day})
        .select(*CREATED_DAY_KEYS, *SKU_FLAG_COLUMNS)
    )


@dataclass(frozen=True)
class CreatedDayJob:
    """Publish the orders that qualify within their customer's current creation day.

    Per-customer day state never expires, and each batch needs the pre-batch state, which a
    streaming aggregation does not expose. It is therefore kept in a table under the checkpoint.

    Attributes:
        late_orders: Table for orders whose day is already closed or that have no creation time.
        quarantine: Table for records that are not valid orders.
    """

    source: Source
    sink: Sink
    late_orders: str
    quarantine: str
    promotion: Promotion = STANDARD_PROMOTION
    codec: Codec = Codec.BASE64
    name: str = "promotion_by_created_day"

    def start(self, spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
        """Start the job, or resume it if its checkpoint exists."""
        stream_df = runner.open_stream(spark, self.source, settings)
        parsed_df = parse_orders(
            decode_records(stream_df, self.codec), SKU_PATH, "created_at"
        )
        flagged_df = with_sku_flags(
            parsed_df, self.promotion, created_time(col("order.created_at"))
        )
        flagged_df = flagged_df.withColumnRenamed("order_day", "created_day")
        order_by = runner.arrival_order(self.source)
        records_df = runner.project_records(
            flagged_df, order_by, *CREATED_DAY_KEYS, *SKU_FLAG_COLUMNS, "payload"
        )
        write_batch = partial(
            self._write, UpsertTable(f"{settings.checkpoint}/days", _get_latest_days)
        )
        return runner.start_stream(
            runner.deduplicate_deliveries(records_df, order_by),
            self.name,
            settings,
            write_batch,
        )

    def _write(self, days: UpsertTable, batch_df: DataFrame, batch_id: int) -> None:
        order_by = runner.arrival_order(self.source)
        with cached(batch_df):
            runner.set_aside(batch_df, order_by, self.quarantine, batch_id)
            prev_state_df = _advance_day_state(
                days, filter_accepted(batch_df), batch_id
            )
            outcomes_df = with_outcomes(
                filter_accepted(batch_df), order_by, prev_state_df, self.promotion.emit
            )
            outcomes_df = outcomes_df.select(
                *CONTENT_COLUMNS, *order_by, "created_day", "outcome"
            )
            with cached(outcomes_df.dropna(subset="outcome")) as orders_df:
                is_qualified = col("outcome") == Outcome.QUALIFIED.value
                append_batch(
                    orders_df.filter(~is_qualified), self.late_orders, batch_id
                )
                self.sink.publish(orders_df.filter(is_qualified), order_by, batch_id)
