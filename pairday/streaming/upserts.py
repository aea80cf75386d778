"""Upsert tables that are bootstrapped from the order archive and updated from the order stream.

Merges use only max and min aggregates, so a late-arriving old order or a replayed batch cannot
overwrite a row with stale values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from pairday.functions.days import created_time
from pairday.operators.orders import (
    Reason,
    filter_accepted,
    filter_archived_orders,
    normalize_email,
    parse_orders,
    reject_if,
    decode_records,
)
from pairday.schemas import ARCHIVE_ORDER, TABLE_SCHEMAS, TOPIC_ORDER
from pairday.session import cached
from pairday.settings import Codec, StreamSettings
from pairday.sinks.tables import UpsertTable, write_once
from pairday.sources.streams import BrokerTopic, FolderTopic, Source
from pairday.streaming import runner

# The archive is version 0 of a table, and micro-batch n is version n + 1.
_ARCHIVE_VERSION = 0


def _read_archive(spark: SparkSession, path: str) -> DataFrame:
    return filter_archived_orders(
        spark.read.schema(TABLE_SCHEMAS["order_history"]).parquet(path)
    )


def _to_purchase_versions(
    orders: DataFrame, is_streamed: bool, partition: Column, offset: Column
) -> DataFrame:
    """Convert orders to purchase table rows. ``origin`` breaks ties on arrival time."""
    origin = struct(
        lit(is_streamed).alias("streamed"),
        partition.alias("partition"),
        offset.alias("offset"),
    )
    return orders.select(
        "customer_number",
        "order_number",
        "status",
        col("totals.grand").alias("grand"),
        col("arrived_at").alias("updated_at"),
        col("arrived_at").alias("first_seen_at"),
        origin.alias("origin"),
    )


def _merge_purchases(versions: DataFrame) -> DataFrame:
    latest = F.max(struct("updated_at", "origin", "status", "grand")).alias("current")
    return (
        versions.groupBy("customer_number", "order_number")
        .agg(latest, F.min("first_seen_at").alias("first_seen_at"))
        .select("*", "current.*")
        .select(*versions.columns)
    )


@dataclass(frozen=True)
class CurrentOrdersJob:
    """Upsert orders into ``table``, keeping the latest arrival per customer and order number.

    Attributes:
        archive: Path of the order archive, loaded on the first start.
        set_aside: Quarantine directory for orders without an order number and non-order records.
            Archive rejects go to its ``archive`` table and stream rejects to its ``stream`` table.
    """

    source: BrokerTopic | FolderTopic
    archive: str
    table: str
    set_aside: str
    codec: Codec = Codec.BASE64
    name: str = "current_orders"

    @property
    def _stored(self) -> UpsertTable:
        return UpsertTable(self.table, _merge_purchases)

    def start(self, spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
        """Start the job, or resume it if its checkpoint exists."""
        if not self._stored.exists(spark):
            self._load(_read_archive(spark, self.archive))
        stream = runner.open_stream(spark, self.source, settings)
        parsed = parse_orders(
            decode_records(stream, self.codec), "order_number", "status", "totals.grand"
        )
        missing_number = col("order.order_number").isNull()
        validated = parsed.withColumn(
            "reason", reject_if(missing_number, Reason.NO_ORDER_NUMBER)
        )
        projected = runner.project_records(
            validated, TOPIC_ORDER, "customer_number", "order"
        )
        records = runner.deduplicate_deliveries(projected, TOPIC_ORDER)
        return runner.start_stream(records, self.name, settings, self._write)

    def _load(self, orders: DataFrame) -> None:
        has_number = col("order_number").isNotNull()
        reason = lit(Reason.NO_ORDER_NUMBER.value).alias("reason")
        rejected = orders.filter(~has_number).select(
            *ARCHIVE_ORDER, "customer_number", reason
        )
        write_once(rejected.distinct(), self.set_aside, "archive")
        versions = _to_purchase_versions(
            orders.filter(has_number), False, lit(0).cast("long"), col("message_id")
        )
        self._stored.upsert(versions, _ARCHIVE_VERSION)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as records:
            runner.set_aside(records, TOPIC_ORDER, f"{self.set_aside}/stream", batch_id)
            orders = filter_accepted(records).select("*", "order.*")
            versions = _to_purchase_versions(
                orders, True, col("partition_id"), col("log_offset")
            )
            self._stored.upsert(versions, batch_id + 1)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._stored.read(
            spark,
            "customer_number string, order_number string, status string, grand decimal(18,2), "
            "updated_at timestamp, first_seen_at timestamp, "
            "origin struct<streamed: boolean, partition: long, offset: long>",
        ).drop("origin")


def _extract_contacts(orders: DataFrame) -> DataFrame:
    email = normalize_email(col("customer.email"))
    order_time = coalesce(created_time(col("created_at")), "arrived_at")
    return orders.select(
        "customer_number",
        email.alias("email"),
        when(email.isNotNull(), order_time).alias("email_as_of"),
        col("arrived_at").alias("last_order_at"),
    )


def _merge_contacts(contacts: DataFrame) -> DataFrame:
    latest_first = struct(-unix_micros("email_as_of"), "email")
    return contacts.groupBy("customer_number").agg(
        F.min(when(col("email").isNotNull(), latest_first))["email"].alias("email"),
        F.max("email_as_of").alias("email_as_of"),
        F.max("last_order_at").alias("last_order_at"),
    )


@dataclass(frozen=True)
class ContactsJob:
    """Upsert each customer's latest email address into ``table``.

    Orders are ranked by creation time, falling back to arrival time; ties go to the
    lexicographically smallest address. An order without an address never clears an existing one.

    Attributes:
        archive: Path of the order archive, loaded on the first start.
    """

    source: Source
    archive: str
    table: str
    codec: Codec = Codec.BASE64
    name: str = "customer_contacts"

    @property
    def _stored(self) -> UpsertTable:
        return UpsertTable(self.table, _merge_contacts)

    def start(self, spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
        """Start the job, or resume it if its checkpoint exists."""
        if not self._stored.exists(spark):
            self._stored.upsert(
                _extract_contacts(_read_archive(spark, self.archive)), _ARCHIVE_VERSION
            )
        parsed = parse_orders(
            decode_records(self.source.read(spark), self.codec),
            "created_at",
            "customer.email",
        )
        contacts = _extract_contacts(filter_accepted(parsed).select("*", "order.*"))
        return runner.start_stream(contacts, self.name, settings, self._write)

    def _write(self, contacts: DataFrame, batch_id: int) -> None:
        self._stored.upsert(contacts, batch_id + 1)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._stored.read(
            spark,
            "customer_number string, email string, email_as_of timestamp, last_order_at timestamp",
        )
