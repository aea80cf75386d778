"""Tables derived from orders: line items and failed checks on order totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from pairday.functions.days import local_day
from pairday.operators.orders import filter_accepted, parse_orders, decode_records
from pairday.operators.totals import find_failed_checks
from pairday.schemas import RECORD_ID
from pairday.settings import Codec
from pairday.sinks.tables import overwrite_day_partitions

ORDER_LINE_SCHEMA = (
    "partition_id long, log_offset long, line_no int, customer_number string, order_day date, "
    "sku string, item_name string, quantity long, sale_price decimal(18,2), subtotal decimal(18,2)"
)
FAILED_CHECK_SCHEMA = "message_id long, failed_check string, difference decimal(38,2)"

_LINE_FIELDS = ("sku", "item_name", "quantity", "sale_price", "subtotal")


def write_order_lines(
    topic_df: DataFrame, output_path: str, codec: Codec = Codec.BASE64
) -> None:
    """Write one row per line item, partitioned by day, overwriting every day in the input."""
    day = local_day("arrived_at").alias("order_day")
    orders_df = filter_accepted(
        parse_orders(
            decode_records(topic_df, codec),
            *(f"products.{name}" for name in _LINE_FIELDS),
        )
    )
    lines_df = (
        orders_df.select(*RECORD_ID, "customer_number", day, "order.products")
        .distinct()
        .select("*", posexplode("products").alias("index", "line"))
        .withColumn("line_no", col("index") + 1)
        .select(*RECORD_ID, "line_no", "customer_number", "order_day", "line.*")
    )
    overwrite_day_partitions(lines_df, output_path, topic_df.select(day))


def write_failed_total_checks(archive_df: DataFrame, output_path: str) -> None:
    """Write a new table of failed checks for archived records, with or without a customer."""
    find_failed_checks(archive_df, "message_id").write.parquet(output_path)
