"""Reminders for customers who bought only one of the two products by the end of the day."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from pairday.functions.days import day_end
from pairday.operators.orders import (
    SKU_PATH,
    filter_accepted,
    parse_orders,
    decode_records,
)
from pairday.operators.pairs import CUSTOMER_DAY, SKU_FLAG_COLUMNS, with_sku_flags
from pairday.settings import STANDARD_PROMOTION, Codec, Promotion, StreamSettings
from pairday.sinks.tables import append_batch
from pairday.sources.streams import Source
from pairday.streaming import runner

REMINDER_SCHEMA = (
    "customer_number string, order_day date, missing_sku string, email string"
)


@dataclass(frozen=True)
class ReminderJob:
    """Append a reminder to ``table`` for each customer whose day closes with an incomplete pair.

    A day closes when a record from any customer arrives at least the stream's ``lateness`` after
    midnight. The email address comes from that day's latest order of the purchased product.

    Attributes:
        late_orders: Table for orders of either product delivered after their day closed, so that
            any affected reminders can be corrected.
    """

    source: Source
    table: str
    late_orders: str
    promotion: Promotion = STANDARD_PROMOTION
    codec: Codec = Codec.BASE64
    name: str = "half_pair_reminders"

    def start(self, spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
        """Start the job, or resume it if its checkpoint exists."""
        stream = runner.open_stream(spark, self.source, settings)
        orders = filter_accepted(
            parse_orders(decode_records(stream, self.codec), SKU_PATH, "customer.email")
        )
        sort_cols = runner.arrival_order(self.source)
        matched_orders = (
            with_sku_flags(orders, self.promotion)
            .filter(col("has_a") | col("has_b"))
            .select(
                *sort_cols, *CUSTOMER_DAY, *SKU_FLAG_COLUMNS, "order.customer.email"
            )
        )
        matched_orders = runner.repartition_for_reuse(matched_orders, sort_cols).drop(
            "read_at"
        )
        missing_sku = when(~bool_or("has_a"), self.promotion.sku_a).when(
            ~bool_or("has_b"), self.promotion.sku_b
        )
        reminders = (
            matched_orders.select("*", runner.expiry_column(self._midnight()))
            .groupBy(*CUSTOMER_DAY, "expires_at")
            .agg(
                missing_sku.alias("missing_sku"),
                max_by("email", struct(*sort_cols)).alias("email"),
            )
            .dropna(subset="missing_sku")
            .drop("expires_at")
        )
        write_batch = partial(self._write, settings)
        return runner.start_with_state(
            matched_orders,
            reminders,
            self.name,
            settings,
            write_batch,
            emits_on_expiry=True,
        )

    def _midnight(self) -> Column:
        return day_end("order_day", self.promotion.zone)

    def _write(
        self,
        settings: StreamSettings,
        matched_orders: DataFrame,
        reminders: DataFrame,
        batch_id: int,
    ) -> None:
        prev_watermark = runner.get_batch_watermark(
            matched_orders.sparkSession, settings, batch_id - 1
        )
        late_df = matched_orders.filter(self._midnight() <= prev_watermark).distinct()
        append_batch(late_df, self.late_orders, batch_id)
        append_batch(reminders, self.table, batch_id)
