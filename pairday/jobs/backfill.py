"""Batch backfill of qualifying orders from stored data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pairday.functions.days import created_time, day_end, day_start
from pairday.jobs.dead_letters import write_dead_letters
from pairday.operators.orders import (
    SKU_PATH,
    filter_accepted,
    filter_archived_orders,
    parse_orders,
    decode_records,
    clear_accepted_raw_values,
)
from pairday.operators.pairs import (
    CUSTOMER_DAY,
    SKU_FLAG_COLUMNS,
    filter_qualifying_rows,
    with_sku_flags,
)
from pairday.operators.promotion_variants import qualify_by_shopper_day
from pairday.operators.skew import broadcast_if_small
from pairday.schemas import RECORD_ID, TOPIC_ORDER
from pairday.settings import STANDARD_PROMOTION, Codec, Promotion
from pairday.sinks.tables import overwrite_day_partitions
from pairday.storage import materialize

QUALIFYING_ORDER_SCHEMA = "partition_id long, log_offset long, local_day date, customer_number string, payload string"


def backfill(
    topic_df: DataFrame,
    output_path: str,
    quarantine_path: str,
    promotion: Promotion = STANDARD_PROMOTION,
    first_day: date | None = None,
    last_day: date | None = None,
    codec: Codec = Codec.BASE64,
) -> None:
    """Write a stored topic's qualifying orders to ``output_path``, partitioned by local day.

    Only days present in the input are overwritten in the output and quarantine tables. Orders are
    parsed once and compared on a narrow projection; payloads are reread only for qualifying orders.
    """
    if first_day:
        topic_df = topic_df.filter(
            col("arrived_at") >= day_start(lit(first_day), promotion.zone)
        )
    if last_day:
        topic_df = topic_df.filter(
            col("arrived_at") < day_end(lit(last_day), promotion.zone)
        )

    records_df = project_records(topic_df, promotion, codec)
    write_dead_letters(records_df, quarantine_path, promotion.zone)
    input_days_df = records_df.select(col("order_day").alias("local_day"))
    overwrite_day_partitions(
        find_qualifying_orders(topic_df, records_df, promotion, codec),
        output_path,
        input_days_df,
    )


def project_records(
    topic_df: DataFrame, promotion: Promotion, codec: Codec = Codec.BASE64
) -> DataFrame:
    """Materialize distinct records with their customer, day and SKU flags, or rejection reason."""
    parsed_df = with_sku_flags(
        parse_orders(decode_records(topic_df, codec), SKU_PATH), promotion
    )
    columns = (*TOPIC_ORDER, *CUSTOMER_DAY, *SKU_FLAG_COLUMNS, "reason", "record_value")
    return materialize(clear_accepted_raw_values(parsed_df).select(*columns).distinct())


def find_qualifying_orders(
    topic_df: DataFrame,
    records_df: DataFrame,
    promotion: Promotion,
    codec: Codec = Codec.BASE64,
) -> DataFrame:
    """Return the qualifying orders in the output of ``project_records``, with their payloads."""
    qualifying_df = filter_qualifying_rows(
        filter_accepted(records_df), CUSTOMER_DAY, TOPIC_ORDER, promotion.emit
    )
    day = col("order_day").alias("local_day")
    qualifying_df = materialize(
        qualifying_df.select(*RECORD_ID, "customer_number", day)
    )
    joined_df = topic_df.select(*TOPIC_ORDER, "record_value").join(
        broadcast_if_small(qualifying_df), list(RECORD_ID)
    )
    return decode_records(joined_df, codec).drop("record_value", "reason").distinct()


def backfill_shopper_days(
    archive_df: DataFrame, undated_path: str, promotion: Promotion = STANDARD_PROMOTION
) -> DataFrame:
    """Return the archived orders that qualify based on the shopper's local day.

    Orders without a creation time have no local day and go to a new table at ``undated_path``.
    """
    orders_df = filter_archived_orders(archive_df)
    orders_df.filter(created_time(col("created_at")).isNull()).select(
        "message_id", "arrived_at", "customer_number", "created_at"
    ).distinct().write.parquet(undated_path)
    return qualify_by_shopper_day(orders_df, "message_id", promotion)
