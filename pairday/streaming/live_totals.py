"""Streaming jobs that maintain tables of running totals."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from pairday.functions.days import (
    SECONDS_PER_HOUR,
    created_time,
    seconds_between,
    time_bucket,
)
from pairday.operators.orders import (
    SKU_PATH,
    filter_accepted,
    parse_orders,
    decode_records,
)
from pairday.operators.pairs import CUSTOMER_DAY, SKU_FLAG_COLUMNS, with_sku_flags
from pairday.settings import STANDARD_PROMOTION, Codec, Promotion, StreamSettings
from pairday.sinks.tables import UpsertTable, merge_by_max
from pairday.sources.streams import Source
from pairday.streaming import runner

_DAILY_PARTIAL_SCHEMA = (
    "customer_number string, order_day date, first_a timestamp, first_b timestamp, orders long, "
    "last_order_at timestamp"
)


def _merge_daily_partials(parts: DataFrame) -> DataFrame:
    agg_funcs = {
        "first_a": F.min,
        "first_b": F.min,
        "orders": F.sum,
        "last_order_at": F.max,
    }
    return parts.groupBy(*CUSTOMER_DAY).agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    )


@dataclass(frozen=True)
class QualifiedDaysJob:
    """Maintain a table of qualified customers per day, with their running order counts.

    Each batch upserts partial aggregates per customer and day, which are merged on read. The job
    therefore keeps no per-day state, and late orders are always counted.
    """

    source: Source
    table: str
    promotion: Promotion = STANDARD_PROMOTION
    codec: Codec = Codec.BASE64
    name: str = "qualified_days"

    @property
    def _stored(self) -> UpsertTable:
        return UpsertTable(self.table, _merge_daily_partials)

    def start(self, spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
        """Start the job, or resume it if its checkpoint exists."""
        stream = runner.open_stream(spark, self.source, settings)
        orders = filter_accepted(
            parse_orders(decode_records(stream, self.codec), SKU_PATH)
        )
        sort_cols = runner.arrival_order(self.source)
        flagged_orders = with_sku_flags(orders, self.promotion)
        records = runner.project_records(
            flagged_orders, sort_cols, *CUSTOMER_DAY, *SKU_FLAG_COLUMNS
        )
        partials = runner.deduplicate_deliveries(records, sort_cols).select(
            *CUSTOMER_DAY,
            when(col("has_a"), col("arrived_at")).alias("first_a"),
            when(col("has_b"), col("arrived_at")).alias("first_b"),
            lit(1).cast("long").alias("orders"),
            col("arrived_at").alias("last_order_at"),
        )
        return runner.start_stream(partials, self.name, settings, self._stored.upsert)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current totals for each qualified customer and day."""
        qualified_days = self._stored.read(spark, _DAILY_PARTIAL_SCHEMA).dropna(
            subset=["first_a", "first_b"]
        )
        qualified_at = greatest("first_a", "first_b").alias("qualified_at")
        return qualified_days.select(
            *CUSTOMER_DAY, qualified_at, "orders", "last_order_at"
        )


@dataclass(frozen=True)
class FeedHealthJob:
    """Maintain a table of data quality metrics for a feed, by arrival hour.

    The state is one row per hour and never expires, so late records are always counted.

    Attributes:
        delay_limit: Seconds from creation to arrival beyond which an order counts as delayed.
    """

    source: Source
    table: str
    codec: Codec = Codec.BASE64
    delay_limit: int = SECONDS_PER_HOUR
    name: str = "feed_health"

    @property
    def _stored(self) -> UpsertTable:
        return UpsertTable(self.table, merge_by_max(["hour_start"], "records"))

    def start(self, spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
        """Start the job, or resume it if its checkpoint exists."""
        stream = runner.open_stream(spark, self.source, settings)
        sort_cols = runner.arrival_order(self.source)
        records = runner.project_records(
            parse_orders(decode_records(stream, self.codec), "created_at"),
            sort_cols,
            col("payload").isNotNull().alias("decoded"),
            seconds_between(created_time(col("order.created_at")), "arrived_at").alias(
                "delay"
            ),
        )
        is_decoded = col("decoded")
        is_order = col("reason").isNull()
        delay = col("delay")
        metrics = {
            "records": count("*"),
            "undecodable": count_if(~is_decoded),
            "unusable": count_if(is_decoded & ~is_order),
            "orders": count_if(is_order),
            "delayed_orders": count_if(is_order & (delay > self.delay_limit)),
            "undated_orders": count_if(is_order & delay.isNull()),
        }
        hour_start = timestamp_seconds(
            time_bucket("arrived_at", SECONDS_PER_HOUR) * SECONDS_PER_HOUR
        )
        hourly_metrics = (
            runner.deduplicate_deliveries(records, sort_cols)
            .groupBy(hour_start.alias("hour_start"))
            .agg(*(metric.alias(name) for name, metric in metrics.items()))
        )
        return runner.start_stream(
            hourly_metrics, self.name, settings, self._stored.upsert
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current hourly metrics."""
        return self._stored.read(
            spark,
            "hour_start timestamp, records long, undecodable long, unusable long, orders long, "
            "delayed_orders long, undated_orders long",
        )
