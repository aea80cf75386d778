"""Apply every promotion in a rules table to a single order stream."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_add,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from pairday.functions.days import day_end, day_start, local_day
from pairday.operators.orders import (
    SKU_PATH,
    Reason,
    filter_accepted,
    parse_orders,
    reject_if,
    decode_records,
)
from pairday.operators.pairs import (
    SKU_FLAG_COLUMNS,
    has_both_skus,
    pair_completion_position,
)
from pairday.operators.rules import (
    RULE_WINDOW,
    get_orders_to_emit,
    match_orders_to_rules,
    overlapping_utc_days,
)
from pairday.session import cached
from pairday.settings import Codec, Emit, StreamSettings
from pairday.sinks.topics import CONTENT_COLUMNS, Sink
from pairday.sources.rules import load_rules
from pairday.sources.streams import Source
from pairday.streaming import runner


@dataclass(frozen=True)
class RulesJob:
    """Publish each order once per rule it qualifies for, keyed by customer and tagged by rule.

    Attributes:
        rules: Path of the rules table, read at every start. Invalid rules are logged and skipped.
        quarantine: Table for invalid records and for late orders delivered after their day expired
            in any rule's time zone. A late order is still processed normally for rules whose day
            ended after the row's ``closed_until`` watermark.
    """

    source: Source
    rules: str
    sink: Sink
    quarantine: str
    codec: Codec = Codec.BASE64
    name: str = "promotion_rules"

    def start(self, spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
        """Start the job, or resume it if its checkpoint exists."""
        rules = load_rules(spark, self.rules)
        sort_cols = runner.arrival_order(self.source)
        stream = runner.open_stream(spark, self.source, settings)
        parsed = parse_orders(decode_records(stream, self.codec), SKU_PATH)
        records = runner.project_records(
            parsed, sort_cols, "customer_number", "skus", "payload"
        )
        records = runner.repartition_for_reuse(records, sort_cols)
        flags = self._flags(filter_accepted(records), rules)
        records = runner.deduplicate_deliveries(records, sort_cols)
        write_batch = partial(self._write, rules, settings)
        return runner.start_with_state(
            records.drop("skus"), flags, self.name, settings, write_batch
        )

    def _flags(self, orders: DataFrame, rules: DataFrame) -> DataFrame:
        """Return the rule window state for a batch's customers, as a union of two aggregates.

        The first keeps the minimum position per rule, customer, day and product until the rule's
        local midnight. An order with none of a rule's products would not update that state, so for
        rules that emit all orders, the second collects each customer's flags per UTC day.
        """
        sort_cols = runner.processing_order(runner.arrival_order(self.source))
        matched_orders = match_orders_to_rules(orders, rules, sort_cols).withMetadata(
            "arrived_at", {}
        )
        completions = (
            matched_orders.select("*", runner.expiry_column(col("midnight")))
            .groupBy(*RULE_WINDOW, "expires_at")
            .agg(pair_completion_position(struct(*sort_cols)).alias("completed_at"))
            .select(*RULE_WINDOW, "completed_at")
            .dropna(subset="completed_at")
        )
        emit_all_flags = matched_orders.filter(
            col("emit_mode") == Emit.ALL.value
        ).select(
            "customer_number",
            struct(*RULE_WINDOW, *SKU_FLAG_COLUMNS).alias("flag"),
            explode(overlapping_utc_days()).alias("utc_day"),
        )
        customer_days = orders.select(
            "customer_number", local_day("arrived_at").alias("utc_day")
        )
        # Retain each flag set for one extra day, until all local days overlapping its UTC day end.
        collected_flags = (
            emit_all_flags.unionByName(customer_days, allowMissingColumns=True)
            .select("*", runner.expiry_column(day_end(date_add("utc_day", 1))))
            .groupBy("customer_number", "expires_at")
            .agg(collect_set("flag").alias("flags"))
            .select(inline("flags"))
        )
        return completions.unionByName(collected_flags, allowMissingColumns=True)

    def _write(
        self,
        rules: DataFrame,
        settings: StreamSettings,
        records: DataFrame,
        flags: DataFrame,
        batch_id: int,
    ) -> None:
        sort_cols = runner.arrival_order(self.source)
        zone = col("time_zone")
        prev_watermark = lit(
            runner.get_batch_watermark(records.sparkSession, settings, batch_id - 1)
        )
        late_cutoff = rules.agg(
            F.max(day_start(local_day(prev_watermark, zone), zone))
        ).scalar()
        reason = reject_if(col("arrived_at") < late_cutoff, Reason.LATE)
        validated = records.withColumns(
            {"reason": reason, "closed_until": prev_watermark}
        )
        runner.set_aside(
            validated,
            [*sort_cols, "closed_until", "payload"],
            self.quarantine,
            batch_id,
        )

        completions = (
            flags.filter(col("midnight") > prev_watermark)
            .groupBy(*RULE_WINDOW)
            .agg(
                F.min("completed_at").alias("completed_at"),
                has_both_skus().alias("listed"),
            )
            .filter(isnotnull("completed_at") | col("listed"))
        )
        with cached(completions):
            orders_to_emit = get_orders_to_emit(
                filter_accepted(records),
                completions,
                runner.processing_order(sort_cols),
            )
            output_df = orders_to_emit.select(
                *CONTENT_COLUMNS, *sort_cols, "rule_id", "local_day"
            )
            self.sink.publish(output_df, [*sort_cols, "rule_id"], batch_id)
