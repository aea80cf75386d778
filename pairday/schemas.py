"""Schemas for orders and stored tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

RECORD_ID = ("partition_id", "log_offset")
TOPIC_ORDER = ("arrived_at", *RECORD_ID)
ARCHIVE_ORDER = ("arrived_at", "message_id")


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


def _decimal_fields(*names: str) -> list[StructField]:
    return [StructField(name, DecimalType(18, 2)) for name in names]


def _order(customer_number_field: str, additional_shipping_field: str) -> StructType:
    """Build the order schema, given the two field names that differ between JSON and tables."""
    customer = _string_fields(
        "first_name", "last_name", "email", "phone", customer_number_field
    )
    address = _string_fields(
        "address1", "address2", "city", "state", "country_code", "zip"
    )
    method = _string_fields("description", "carrier", "carrier_code")
    line_item = [
        *_string_fields("sku", "item_name", "sku_name"),
        StructField("quantity", LongType()),
        *_decimal_fields("weight", "sale_price", "subtotal", "sales_tax_collected"),
    ]
    totals = _decimal_fields(
        "items", "shipping", additional_shipping_field, "tax", "grand"
    )
    shipping = (
        StructType()
        .add("address", StructType(address))
        .add("method", StructType(method))
    )
    return (
        StructType(_string_fields("order_number", "created_at", "status"))
        .add("customer", StructType(customer))
        .add("shipping", shipping)
        .add("products", ArrayType(StructType(line_item)))
        .add("totals", StructType(totals))
        .add("payment_details", StructType(_string_fields("brand", "last_4", "status")))
    )


ORDER_JSON_SCHEMA = _order("customerNumber", "additional shipping")
ORDER_TABLE_SCHEMA = _order("customer_number", "additional_shipping")
ORDER_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in ORDER_TABLE_SCHEMA
)


def project_order_schema(*paths: str) -> StructType:
    """The part of the JSON order format named by dotted ``paths``, such as ``products.sku``."""
    return _prune_schema(ORDER_JSON_SCHEMA, [path.split(".") for path in paths])


def _prune_schema(data_type: DataType, paths: list[list[str]]) -> DataType:
    if [] in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_schema(data_type.elementType, paths))
    requested_fields = {path[0] for path in paths}
    known_fields = data_type.fieldNames() if isinstance(data_type, StructType) else []
    if unknown_fields := requested_fields.difference(known_fields):
        raise ValueError(f"not in the order format: {sorted(unknown_fields)}")
    return StructType(
        [
            StructField(
                f.name,
                _prune_schema(f.dataType, [p[1:] for p in paths if p[0] == f.name]),
            )
            for f in data_type
            if f.name in requested_fields
        ]
    )


def topic_schema(time_column: str = "arrived_at") -> str:
    """Return the DDL schema of a topic that was copied to storage."""
    return (
        f"partition_id long, log_offset long, {time_column} timestamp, "
        "record_key string, record_value binary"
    )


SAVED_FLAGS_SCHEMA = "customer_number string, product_one boolean, product_two boolean, expires_at timestamp"

TABLE_SCHEMAS = {
    "order_topic": topic_schema(),
    "gzip_topic": topic_schema(),
    "promo_topic": topic_schema("published_at"),
    "order_history": f"message_id long, arrived_at timestamp, {ORDER_DDL}",
    "order_payloads": "payload_id long, arrived_at timestamp, payload string",
    "offset_commits": (
        "consumer_group string, partition_id long, next_offset long, committed_at timestamp"
    ),
    "saved_flags": SAVED_FLAGS_SCHEMA,
    "promo_rules": (
        "rule_id long, sku_a string, sku_b string, time_zone string, emit_mode string, "
        "valid_from date, valid_to date"
    ),
}
