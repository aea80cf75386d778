"""Decode and audit the sink topic, whose values are orders encoded as JSON string literals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, unhex, when

from pairday.functions.encoding import from_string_literal, utf8_text
from pairday.functions.expressions import with_pushdown_barrier
from pairday.operators.orders import SKU_PATH, Reason, filter_accepted, parse_orders
from pairday.operators.pairs import CUSTOMER_DAY, with_sku_flags
from pairday.operators.skew import with_group_aggregates
from pairday.schemas import RECORD_ID
from pairday.settings import STANDARD_PROMOTION, Promotion
from pairday.storage import materialize

_PUBLISH_ORDER = ("published_at", *RECORD_ID)


def unquote_records(records: DataFrame) -> DataFrame:
    """Decode each ``record_value`` into ``payload``, setting ``reason`` if it is null or invalid."""
    value = col("record_value")
    reason = when(value.isNull(), Reason.NO_VALUE.value).when(
        col("payload").isNull(), Reason.BAD_LITERAL.value
    )
    payload = with_pushdown_barrier(from_string_literal(utf8_text(value)))
    return records.withColumn("payload", payload).withColumn("reason", reason)


def audit_published(topic_df: DataFrame) -> DataFrame:
    """Classify each record as ``empty``, ``bad_value``, ``wrong_key``, ``repeat`` or ``ok``.

    A ``repeat`` is a byte-for-byte duplicate of an earlier valid record. Values are compared by
    SHA-256 digest to avoid shuffling the full payloads.
    """
    error_code = (
        when(col("record_value").isNull(), "empty")
        .when(col("reason").isNotNull(), "bad_value")
        .when(~col("record_key").eqNullSafe(col("customer_number")), "wrong_key")
    )
    digest = unhex(coalesce(sha2("record_value", 256), lit("")))
    records = materialize(
        parse_orders(unquote_records(topic_df))
        .select(
            *_PUBLISH_ORDER,
            "customer_number",
            error_code.alias("fault"),
            digest.alias("digest"),
        )
        .distinct()
    )
    position = struct(*_PUBLISH_ORDER)
    first_valid_agg = {"original": F.min(when(col("fault").isNull(), position))}
    verdict = coalesce(
        "fault", when(position > col("original"), "repeat").otherwise("ok")
    )
    return with_group_aggregates(
        records, ["digest"], first_valid_agg, RECORD_ID
    ).select(*RECORD_ID, verdict.alias("verdict"), "customer_number")


def find_days_with_lost_records(
    topic_df: DataFrame, promotion: Promotion = STANDARD_PROMOTION
) -> DataFrame:
    """Return the customer-days whose first parseable record contains neither promoted SKU.

    The order that completes a pair always contains one, so either an earlier record is missing or
    unparseable, or the publisher's flags did not expire at the end of their day.
    """
    orders = with_sku_flags(
        filter_accepted(parse_orders(unquote_records(topic_df), SKU_PATH)),
        promotion,
        "published_at",
    )
    record_struct = struct(
        *_PUBLISH_ORDER, (col("has_a") | col("has_b")).alias("promoted")
    )
    return (
        orders.groupBy(*CUSTOMER_DAY)
        .agg(F.min(record_struct).alias("first"))
        .filter(~col("first.promoted"))
        .select(*CUSTOMER_DAY, *(f"first.{name}" for name in _PUBLISH_ORDER))
    )
