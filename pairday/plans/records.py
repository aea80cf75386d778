"""Plans to decode, encode, repair and inspect stored records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from pairday.functions.json_nodes import JsonPath
from pairday.jobs import dead_letters, order_tables, payloads
from pairday.operators import payload_fields
from pairday.operators.census import profile_json_fields
from pairday.operators.orders import parse_orders, decode_records
from pairday.schemas import RECORD_ID, topic_schema
from pairday.settings import STANDARD_PROMOTION
from pairday.sinks.tables import read_parquet
from pairday.sinks.topics import FolderSink
from pairday.sources.tables import read_for_decoding, read_table
from pairday.storage import work_folder

VALUE_PATHS = {
    "order_number": ["order_number"],
    "email": ["customer", "email"],
    "city": ["shipping", "address", "city"],
    "additional_shipping": ["totals", "additional shipping"],
    "last_4": ["payment_details", "last_4"],
    "first_sku": ["products", 0, "sku"],
    "coupon_code": ["coupon.code"],
}
OBJECT_PATHS = {
    "address": ["shipping", "address"],
    "totals": ["totals"],
    "payment": ["payment_details"],
}
PROMOTED_SKUS = (STANDARD_PROMOTION.sku_a, STANDARD_PROMOTION.sku_b)

_RECORD_ID_DDL = "partition_id long, log_offset long"


def payload_base64_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload text of every record that decodes from Base64."""
    output_path = work_folder(spark, "payloads")
    payloads.decode_topic(
        read_for_decoding(spark, data_dir, "order_topic"), output_path
    )
    schema = f"{_RECORD_ID_DDL}, payload string, byte_count int, well_formed boolean"
    return read_parquet(spark, [output_path], schema)


def gzip_payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompress each record, returning outcome ``ok`` and its payload, or the failure reason."""
    work_dir = work_folder(spark, "unpacked")
    output_path = f"{work_dir}/payloads"
    quarantine_path = f"{work_dir}/quarantine"
    payloads.decompress_topic(
        read_table(spark, data_dir, "gzip_topic"), output_path, quarantine_path
    )
    results = read_parquet(
        spark,
        [output_path, quarantine_path],
        f"{_RECORD_ID_DDL}, reason string, payload string",
    )
    return results.select(
        *RECORD_ID, coalesce("reason", lit("ok")).alias("outcome"), "payload"
    )


def gzip_payload_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each order payload and return it with its uncompressed size."""
    output_path = work_folder(spark, "compressed")
    payloads.compress_payloads(
        read_for_decoding(spark, data_dir, "order_payloads"), output_path
    )
    return read_parquet(
        spark, [output_path], "payload_id long, raw_bytes int, compressed binary"
    )


def output_record_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each order payload as a keyed record, marking keyless ones as failed."""
    work_dir = work_folder(spark, "records")
    sink = FolderSink(f"{work_dir}/published")
    dead_letter_path = f"{work_dir}/dead_letters"
    order_payloads = read_for_decoding(spark, data_dir, "order_payloads")
    payloads.publish_payloads(
        order_payloads, ["arrived_at", "payload_id"], sink, dead_letter_path
    )
    published = sink.read(spark, "payload_id long")
    failed = read_parquet(spark, [dead_letter_path], "payload_id long")
    results = published.unionByName(failed, allowMissingColumns=True)
    return results.withColumn("failed", col("record_key").isNull())


def order_history_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode archived orders as source topic records."""
    output_path = work_folder(spark, "republished")
    payloads.republish_archive(
        read_table(spark, data_dir, "order_history"), output_path
    )
    return read_parquet(spark, [output_path], topic_schema()).select(
        col("log_offset").alias("message_id"),
        "arrived_at",
        "record_key",
        col("record_value").cast("string"),
    )


def dead_letter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that are not valid orders, with the rejection reason and original bytes."""
    output_path = work_folder(spark, "dead-letters")
    dead_letters.collect_dead_letters(
        read_for_decoding(spark, data_dir, "order_topic"), output_path
    )
    return read_parquet(spark, [output_path], dead_letters.DEAD_LETTER_SCHEMA).drop(
        "day"
    )


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected records that parse as orders once their encoding is repaired."""
    work_dir = work_folder(spark, "redrive")
    topic = read_for_decoding(spark, data_dir, "order_topic")
    rejected = dead_letters.extract_dead_letters(parse_orders(decode_records(topic)))
    dead_letters.redrive(rejected, f"{work_dir}/recovered", f"{work_dir}/dead_letters")
    recovered = read_parquet(
        spark, [f"{work_dir}/recovered"], f"{topic_schema()}, repair string"
    )
    customer_number = col("record_key").alias("customer_number")
    return decode_records(recovered).select(
        *RECORD_ID, "repair", customer_number, "payload"
    )


def order_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten orders into one typed row per line item."""
    output_path = work_folder(spark, "order-lines")
    order_tables.write_order_lines(
        read_for_decoding(spark, data_dir, "order_topic"), output_path
    )
    return read_parquet(spark, [output_path], order_tables.ORDER_LINE_SCHEMA)


def order_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived records with invalid line items or mismatched totals."""
    output_path = work_folder(spark, "findings")
    order_tables.write_failed_total_checks(
        read_table(spark, data_dir, "order_history"), output_path
    )
    return read_parquet(spark, [output_path], order_tables.FAILED_CHECK_SCHEMA)


def json_path_values(
    spark: SparkSession, data_dir: str, paths: Mapping[str, JsonPath] = VALUE_PATHS
) -> DataFrame:
    """Extract the value at each of ``paths`` from every order payload, or ``''`` if missing."""
    order_payloads = read_for_decoding(spark, data_dir, "order_payloads")
    return payload_fields.with_path_values(order_payloads, paths).select(
        "payload_id", *paths
    )


def json_path_objects(
    spark: SparkSession, data_dir: str, paths: Mapping[str, JsonPath] = OBJECT_PATHS
) -> DataFrame:
    """Extract all members of the JSON object at each of ``paths`` from every order payload."""
    order_payloads = read_for_decoding(spark, data_dir, "order_payloads")
    return payload_fields.with_path_objects(order_payloads, paths).select(
        "payload_id", *paths
    )


def json_path_product_lists(
    spark: SparkSession, data_dir: str, skus: Sequence[str] = PROMOTED_SKUS
) -> DataFrame:
    """Extract the line items matching any of ``skus`` from every order payload."""
    order_payloads = read_for_decoding(spark, data_dir, "order_payloads")
    matched = payload_fields.with_matching_lines(
        order_payloads, skus, ["quantity", "sale_price"]
    )
    return matched.select("payload_id", "matches")


def json_path_string_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract arrays of SKUs and item names from every order payload."""
    fields = {"skus": "sku", "item_names": "item_name"}
    order_payloads = read_for_decoding(spark, data_dir, "order_payloads")
    return payload_fields.with_line_field_arrays(order_payloads, fields).select(
        "payload_id", *fields
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types that occur in the order payloads."""
    return profile_json_fields(read_for_decoding(spark, data_dir, "order_payloads"))
