"""The production job: publish the orders of customers who have bought both products that day.

Flags are a streaming aggregate per customer and day that tracks the first position of each
product. Spark partially aggregates it before the shuffle, keeps it in the state store and evicts
it when the day ends. Each batch's orders are then joined to their customers' flags.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from pairday.functions.days import day_end, local_day
from pairday.operators.offsets import get_next_offsets
from pairday.operators.orders import (
    SKU_PATH,
    filter_accepted,
    parse_orders,
    decode_records,
    with_legacy_keys,
)
from pairday.operators.pairs import (
    CUSTOMER_DAY,
    SKU_FLAG_COLUMNS,
    pair_completion_position,
    should_emit,
    with_sku_flags,
)
from pairday.operators.skew import lookup_join
from pairday.schemas import SAVED_FLAGS_SCHEMA
from pairday.settings import STANDARD_PROMOTION, Codec, Promotion, StreamSettings
from pairday.sinks.tables import append_batch, write_once
from pairday.sinks.topics import CONTENT_COLUMNS, Sink
from pairday.sources.commits import CommitLog
from pairday.sources.streams import Source
from pairday.storage import Folder
from pairday.streaming import runner
from pairday.streaming.clock import Clock, with_clock_watermark
from pairday.streaming.flag_state import EXPORTED_COLUMNS, ReleaseLog

_INHERITED_FLAGS = "inherited_flags"


@dataclass(frozen=True)
class Feed:
    """A source of orders with its own encoding.

    Attributes:
        name: Identifies the feed's records in every output.
        commits: Log to which each batch's offsets are committed after its output is published.
    """

    source: Source
    codec: Codec = Codec.BASE64
    name: str = "plain"
    commits: CommitLog | None = None


@dataclass(frozen=True)
class PromotionJob:
    """Read encoded orders and publish those that qualify for ``promotion``, keyed by customer.

    Attributes:
        feeds: Input feeds. Ties in arrival time are broken by feed order.
        quarantine: Table for invalid records, each with its rejection reason, and for late orders
            delivered after the flags for their day expired.
        saved_flags: Table of flags from another deployment, loaded as initial state on first start.
            Published records then indicate in ``needs_saved_flags`` whether they depend on it.
        legacy_keys: Handle payloads without a customer as older deployments did, publishing a
            record with a null key and value in the same cases. See ``with_legacy_keys``.
        clock: Date orders by this clock's processing time instead of their arrival time.
            Flags then expire at the clock's midnight, even if no records arrive.
        releases: Audit log for evicted flags.
        report: Table for per-batch counts of read, dropped and keyless records, by partition.
    """

    feeds: Sequence[Feed]
    sink: Sink
    quarantine: str
    promotion: Promotion = STANDARD_PROMOTION
    saved_flags: str | None = None
    legacy_keys: bool = False
    clock: Clock | None = None
    releases: ReleaseLog | None = None
    report: str | None = None
    name: str = "promotion"

    def __post_init__(self) -> None:
        if len({feed.source.record_id for feed in self.feeds}) != 1:
            raise ValueError(
                "a job needs one or more feeds that identify their records alike"
            )
        if len({feed.name for feed in self.feeds}) < len(self.feeds):
            raise ValueError("each feed needs a name of its own")

    @property
    def _order(self) -> list[str]:
        rank_cols = ["feed_rank"] if len(self.feeds) > 1 else []
        return ["arrived_at", *rank_cols, *self.feeds[0].source.record_id]

    def start(self, spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
        """Start the job, or resume it if its checkpoint exists."""
        columns = ("feed", *CUSTOMER_DAY, *SKU_FLAG_COLUMNS, "payload", "keyless")
        records = runner.project_records(
            self._records(spark, settings), self._order, *columns
        )
        if self.clock and "delivered_at" in records.columns:
            # Both branches hold state that the clock must expire, so they cannot share a shuffle.
            records = records.withColumn("read_at", current_timestamp())
        else:
            records = runner.repartition_for_reuse(records, self._order)
        flags = self._flags(records, self._inherited_flags(spark, settings))
        records = runner.deduplicate_deliveries(records, self._order)
        write_batch = partial(self._write, settings)
        has_clock = bool(self.clock)
        return runner.start_with_state(
            records, flags, self.name, settings, write_batch, expires_at_once=has_clock
        )

    def _records(self, spark: SparkSession, settings: StreamSettings) -> DataFrame:
        def read_source(source: Source) -> DataFrame:
            return (
                source.read(spark)
                if self.clock
                else runner.open_stream(spark, source, settings)
            )

        feed_dfs = (
            decode_records(read_source(feed.source), feed.codec).withColumns(
                {"feed": lit(feed.name), "feed_rank": lit(rank)}
            )
            for rank, feed in enumerate(self.feeds)
        )
        records = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), feed_dfs
        )
        records = parse_orders(records, SKU_PATH)
        if self.legacy_keys:
            records = with_legacy_keys(records)
        else:
            records = records.withColumn("keyless", lit(False))
        if not self.clock:
            return with_sku_flags(records, self.promotion)
        return with_sku_flags(
            with_clock_watermark(records, self.clock, settings),
            self.promotion,
            "clock_at",
        )

    def _inherited_flags(
        self, spark: SparkSession, settings: StreamSettings
    ) -> DataFrame | None:
        """Load saved flags as a one-time stream of rows that sort before all orders of their day."""
        checkpoint = Folder(spark, settings.checkpoint)
        snapshot_dir = checkpoint / _INHERITED_FLAGS
        if self.saved_flags and not (checkpoint / "offsets").exists():
            saved_df = spark.read.schema(SAVED_FLAGS_SCHEMA).parquet(self.saved_flags)
            write_once(
                saved_df.dropna(subset="expires_at"), checkpoint.path, _INHERITED_FLAGS
            )
        if not snapshot_dir.exists():
            return None
        flags = spark.readStream.schema(SAVED_FLAGS_SCHEMA).parquet(snapshot_dir.path)
        return flags.select(
            "customer_number",
            local_day("expires_at", self.promotion.zone).alias("order_day"),
            col("product_one").alias("has_a"),
            col("product_two").alias("has_b"),
        )

    def _flags(
        self, records: DataFrame, inherited_flags: DataFrame | None
    ) -> DataFrame:
        """Aggregate the SKU flags and pair completion position for each customer day in a batch."""
        position = struct(*runner.processing_order(self._order))
        # ``flag_state`` reads the first three aggregates from the state store by position.
        agg_exprs = [
            bool_or("has_a").alias("seen_a"),
            bool_or("has_b").alias("seen_b"),
            F.max("arrived_at").alias("last_arrival"),
            pair_completion_position(position).alias("completed_at"),
        ]
        expires_at = runner.expiry_column(day_end("order_day", self.promotion.zone))
        if inherited_flags is not None:
            records = records.unionByName(inherited_flags, allowMissingColumns=True)
            non_inherited_position = when(col("arrived_at").isNotNull(), position)
            agg_exprs.append(
                pair_completion_position(non_inherited_position).alias(
                    "completed_unaided_at"
                )
            )
        return (
            records.select("*", expires_at)
            .groupBy(*CUSTOMER_DAY, "expires_at")
            .agg(*agg_exprs)
            .drop("expires_at")
        )

    def _write(
        self,
        settings: StreamSettings,
        records: DataFrame,
        flags: DataFrame,
        batch_id: int,
    ) -> None:
        self._publish(records, flags, batch_id)
        if self.releases:
            self.releases.record(flags, settings, self.promotion.zone, batch_id)
        if self.report:
            counts = records.groupBy("feed", self.feeds[0].source.record_id[0]).agg(
                count("*").alias("records"),
                count("reason").alias("dropped"),
                count_if("keyless").alias("keyless"),
            )
            append_batch(counts, self.report, batch_id)
        for feed in self.feeds:
            if feed.commits:
                feed.commits.advance(
                    get_next_offsets(records.filter(col("feed") == feed.name))
                )

    def _publish(self, records: DataFrame, flags: DataFrame, batch_id: int) -> None:
        validated = runner.reject_late_records(records, flags, col("order_day"))
        metadata_cols = ["feed", *self._order]
        runner.set_aside(
            validated, [*metadata_cols, "payload"], self.quarantine, batch_id
        )

        completions = flags.dropna(subset="completed_at").drop(*EXPORTED_COLUMNS)
        position = struct(*runner.processing_order(self._order))
        orders_to_emit = lookup_join(
            filter_accepted(records), completions, CUSTOMER_DAY, self._order
        ).filter(should_emit(position, col("completed_at"), self.promotion.emit))
        metadata_cols.append("order_day")
        if "completed_unaided_at" in completions.columns:
            qualifies_without_saved_flags = (
                position >= col("completed_unaided_at")
            ).eqNullSafe(True)
            orders_to_emit = orders_to_emit.withColumn(
                "needs_saved_flags", ~qualifies_without_saved_flags
            )
            metadata_cols.append("needs_saved_flags")
        if self.legacy_keys:
            has_key = ~col("keyless")
            orders_to_emit = orders_to_emit.withColumns(
                {name: when(has_key, col(name)) for name in CONTENT_COLUMNS}
            )
        self.sink.publish(
            orders_to_emit.select(*CONTENT_COLUMNS, *metadata_cols),
            self._order,
            batch_id,
        )
