"""Decode and parse records into orders, tagging invalid records with a rejection reason.

Orders from every source have the columns ``arrived_at``, ``customer_number`` and ``skus``.
"""

from enum import StrEnum
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    lit,
    map_contains_key,
    trim,
    when,
)

from pairday.functions import json_nodes
from pairday.functions.compression import from_gzip
from pairday.functions.encoding import from_base64, utf8_text, remove_line_breaks
from pairday.functions.expressions import bind, with_pushdown_barrier
from pairday.functions.json_shapes import parse_with_schema
from pairday.schemas import project_order_schema
from pairday.settings import Codec

CUSTOMER_PATH = "customer.customerNumber"
SKU_PATH = "products.sku"


class Reason(StrEnum):
    """Reason a record was rejected."""

    NO_VALUE = "no_value"
    BAD_BASE64 = "bad_base64"
    BAD_GZIP = "bad_gzip"
    BAD_LITERAL = "bad_literal"
    NOT_JSON = "not_json"
    NO_CUSTOMER = "no_customer"
    NO_EMAIL = "no_email"
    NO_ORDER_NUMBER = "no_order_number"
    LATE = "late"


def reject_if(condition: Column, reason: Reason) -> Column:
    """Return ``reason`` where ``condition`` holds, preserving any earlier rejection reason."""
    return coalesce("reason", when(condition, reason.value))


def filter_accepted(records: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records.filter(col("reason").isNull())


def filter_rejected(records: DataFrame) -> DataFrame:
    """Return the records that failed validation."""
    return records.filter(col("reason").isNotNull())


def clear_accepted_raw_values(records: DataFrame) -> DataFrame:
    """Null out ``record_value`` for accepted records to reduce shuffle and cache size."""
    value = when(col("reason").isNotNull(), col("record_value"))
    return records.withColumn("record_value", value)


def decode_records(records: DataFrame, codec: Codec = Codec.BASE64) -> DataFrame:
    """Decode ``record_value`` into a ``payload`` string, setting ``reason`` on failure.

    Line breaks are removed from gzip payloads so that each is a single line of text.
    """
    value = col("record_value")
    records = records.withColumn("_bytes", with_pushdown_barrier(from_base64(value)))
    failure_reason = when(value.isNull(), Reason.NO_VALUE.value).otherwise(
        Reason.BAD_BASE64.value
    )
    records = records.withColumn("reason", when(col("_bytes").isNull(), failure_reason))
    payload = utf8_text(col("_bytes"))
    if Codec(codec) is Codec.GZIP:
        records = records.withColumn(
            "_bytes", with_pushdown_barrier(from_gzip("_bytes"))
        )
        records = records.withColumn(
            "reason", reject_if(col("_bytes").isNull(), Reason.BAD_GZIP)
        )
        payload = remove_line_breaks(payload)
    return records.withColumn("payload", payload).drop("_bytes")


def extract_customer_number(payload: Column) -> Column:
    """Return the customer number in ``payload``, or null if it is not a valid order."""
    return bind(
        parse_with_schema(payload, project_order_schema(CUSTOMER_PATH)),
        _customer_number,
    )


def _customer_number(order: Column) -> Column:
    return _null_if_empty(order["customer"]["customerNumber"])


def _null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def normalize_email(email: Column) -> Column:
    """Trim spaces from ``email``, returning null if the result is empty."""
    return _null_if_empty(trim(email))


def extract_distinct_skus(products: Column) -> Column:
    """Return an order's distinct non-empty SKUs, or an empty array (never null) if it has none."""
    return coalesce(array_except(products["sku"], array(lit(""), lit(None))), array())


def parse_orders(records: DataFrame, *paths: str) -> DataFrame:
    """Add ``customer_number`` and an ``order`` struct containing ``paths`` to decoded records.

    ``skus`` is also added if the paths include the SKU field. Payloads that are not JSON objects or
    have no customer number get a rejection ``reason``.
    """
    order = col("order")
    failure_reason = when(order.isNull(), Reason.NOT_JSON.value).when(
        _customer_number(order).isNull(), Reason.NO_CUSTOMER.value
    )
    columns = {
        "customer_number": _customer_number(order),
        "reason": coalesce("reason", failure_reason),
    }
    if {"products", SKU_PATH}.intersection(paths):
        columns["skus"] = extract_distinct_skus(order["products"])
    parsed = records.withColumn("order", _build_parse_expr(records.sparkSession, paths))
    return parsed.withColumns(columns)


@lru_cache(maxsize=32)
def _build_parse_expr(session: SparkSession, paths: tuple[str, ...]) -> Column:
    """Build the parse expression, cached per ``session`` as it takes hundreds of JVM calls."""
    return with_pushdown_barrier(
        parse_with_schema(col("payload"), project_order_schema(CUSTOMER_PATH, *paths))
    )


def with_legacy_keys(records: DataFrame) -> DataFrame:
    """Re-key parsed records to match legacy deployments, which accepted every decodable record.

    A JSON null customer number maps to the key ``'null'``. All other payloads without a customer
    share the key ``''``, and are flagged ``keyless`` if the field is missing.
    """

    def get_fallback_key(customer: Column) -> Column:
        key = when(customer["customerNumber"].isNull(), "null").otherwise("")
        return when(map_contains_key(customer, "customerNumber"), key)

    customer = bind(
        json_nodes.parse_document(col("payload"))["customer"], json_nodes.members
    )
    is_decoded = col("payload").isNotNull()
    keyed = records.withColumn(
        "_key", coalesce("customer_number", bind(customer, get_fallback_key))
    )
    return keyed.withColumns(
        {
            "keyless": is_decoded & col("_key").isNull(),
            "customer_number": when(is_decoded, coalesce("_key", lit(""))),
            "reason": when(~is_decoded, col("reason")),
        }
    ).drop("_key")


def parse_topic_orders(topic: DataFrame, *paths: str) -> DataFrame:
    """Return the valid orders from a stored base64 topic, parsing the fields in ``paths``.

    The result is not deduplicated. Deduplicate after projecting to fewer columns, or skip it if the
    next step is unaffected by duplicates.
    """
    return filter_accepted(parse_orders(decode_records(topic), *paths))


def filter_archived_orders(archive: DataFrame) -> DataFrame:
    """Return the archived orders that have a customer number, without deduplicating."""
    customer_number = col("customer.customer_number")
    return archive.filter(customer_number != "").withColumns(
        {
            "customer_number": customer_number,
            "skus": extract_distinct_skus(col("products")),
        }
    )
