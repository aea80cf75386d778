"""Daily deduplication jobs that keep only the first record per key and day.

``dropDuplicates`` would keep an arbitrary record among duplicates in the same batch, and send all
rows of a hot key to one task. The state is instead an aggregate: the minimum position per key and day.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct, unhex
from pyspark.sql.streaming import StreamingQuery

from pairday.functions.days import UTC, day_end, local_day
from pairday.operators.orders import (
    Reason,
    filter_accepted,
    normalize_email,
    parse_orders,
    reject_if,
    decode_records,
)
from pairday.operators.published import unquote_records
from pairday.operators.skew import broadcast_if_small
from pairday.settings import Codec, StreamSettings
from pairday.sinks.tables import append_batch
from pairday.sources.streams import Source
from pairday.streaming import runner

MESSAGE_SCHEMA = "customer_number string, mail_day date, email string, first_name string, order_number string"


def _find_first_occurrences(
    records: DataFrame, key_col: str, sort_cols: Sequence[str], zone: str
) -> DataFrame:
    """Return the first position per ``key_col`` and day. The state expires when that day ends."""
    midnight = day_end(local_day("arrived_at", zone), zone)
    return (
        records.select("*", runner.expiry_column(midnight))
        .groupBy(key_col, "expires_at")
        .agg(F.min(struct(*runner.processing_order(sort_cols))).alias("first"))
        .select(*(f"first.{name}" for name in sort_cols))
    )


def _keep_first_occurrences(
    records: DataFrame, first_positions: DataFrame
) -> DataFrame:
    output_df = records.drop("read_at", "reason", "record_value")
    return output_df.join(
        broadcast_if_small(first_positions), first_positions.columns, "left_semi"
    )


@dataclass(frozen=True)
class ResendDedupJob:
    """Append orders to ``table``, deduplicated by exact payload within each day.

    Attributes:
        quarantine: Table for invalid records and for late orders delivered after the state for
            their day expired.
    """

    source: Source
    table: str
    quarantine: str
    zone: str = UTC
    codec: Codec = Codec.BASE64
    name: str = "resend_filter"

    def start(self, spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
        """Start the job, or resume it if its checkpoint exists."""
        stream = runner.open_stream(spark, self.source, settings)
        sort_cols = runner.arrival_order(self.source)
        records = runner.project_records(
            parse_orders(decode_records(stream, self.codec)),
            sort_cols,
            "customer_number",
            local_day("arrived_at", self.zone).alias("order_day"),
            "payload",
            unhex(sha2("payload", 256)).alias("digest"),
        )
        records = runner.repartition_for_reuse(records, sort_cols)
        first_positions = _find_first_occurrences(
            filter_accepted(records), "digest", sort_cols, self.zone
        )
        records = runner.deduplicate_deliveries(records.drop("digest"), sort_cols)
        return runner.start_with_state(
            records, first_positions, self.name, settings, self._write
        )

    def _write(
        self, records: DataFrame, first_positions: DataFrame, batch_id: int
    ) -> None:
        validated = runner.reject_late_records(
            records, first_positions, local_day("arrived_at", self.zone)
        )
        runner.set_aside(
            validated, [*first_positions.columns, "payload"], self.quarantine, batch_id
        )
        append_batch(
            _keep_first_occurrences(records, first_positions), self.table, batch_id
        )


@dataclass(frozen=True)
class MailingJob:
    """Read published records and append one message per customer and day to ``outbox``.

    Attributes:
        set_aside: Quarantine table for records that are not valid quoted orders, have no email
            address, or were delivered after the state for their day expired.
    """

    source: Source
    outbox: str
    set_aside: str
    zone: str = UTC
    name: str = "mailing_list"

    def start(self, spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
        """Start the job, or resume it if its checkpoint exists."""
        stream = runner.open_stream(spark, self.source, settings)
        parsed = parse_orders(
            unquote_records(stream),
            "order_number",
            "customer.email",
            "customer.first_name",
        )
        email = normalize_email(col("order.customer.email"))
        message_cols = {
            "mail_day": local_day("arrived_at", self.zone),
            "email": email,
            "first_name": col("order.customer.first_name"),
            "order_number": col("order.order_number"),
        }
        reason = reject_if(email.isNull(), Reason.NO_EMAIL)
        validated = parsed.withColumns({**message_cols, "reason": reason})
        sort_cols = runner.arrival_order(self.source)
        records = runner.repartition_for_reuse(
            runner.project_records(
                validated, sort_cols, "customer_number", *message_cols
            ),
            sort_cols,
        )
        first_positions = _find_first_occurrences(
            filter_accepted(records), "customer_number", sort_cols, self.zone
        )
        records = runner.deduplicate_deliveries(records, sort_cols)
        return runner.start_with_state(
            records, first_positions, self.name, settings, self._write
        )

    def _write(
        self, records: DataFrame, first_positions: DataFrame, batch_id: int
    ) -> None:
        validated = runner.reject_late_records(
            records, first_positions, local_day("arrived_at", self.zone)
        )
        quarantine_cols = [*first_positions.columns, "customer_number", "email"]
        runner.set_aside(validated, quarantine_cols, self.set_aside, batch_id)
        append_batch(
            _keep_first_occurrences(records, first_positions), self.outbox, batch_id
        )
