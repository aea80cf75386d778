"""Convert stored orders between encoded, compressed, text and record formats.

Each job writes new tables and fails if an output table already exists.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    col,
    count_if,
    is_valid_utf8,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from pairday.functions.compression import to_gzip
from pairday.functions.encoding import from_base64, to_base64, utf8_text
from pairday.operators.orders import (
    Reason,
    filter_accepted,
    filter_archived_orders,
    parse_orders,
    filter_rejected,
    decode_records,
    clear_accepted_raw_values,
)
from pairday.operators.repeats import deduplicate_rows
from pairday.schemas import ARCHIVE_ORDER, ORDER_JSON_SCHEMA, RECORD_ID, TOPIC_ORDER
from pairday.session import cached
from pairday.settings import Codec
from pairday.sinks.topics import CONTENT_COLUMNS, Sink

log = logging.getLogger(__name__)


def decode_topic(topic_df: DataFrame, output_path: str) -> int:
    """Decode and write every strict base64 record, JSON or not, and return the number dropped.

    ``well_formed`` is false if invalid UTF-8 bytes were replaced with U+FFFD.
    """
    data = col("data")
    observation = Observation()
    records_df = deduplicate_rows(
        topic_df.select(*RECORD_ID, "record_value"), RECORD_ID
    )
    decoded_df = records_df.select(
        *RECORD_ID, from_base64(col("record_value")).alias("data")
    )
    decoded_df.observe(
        observation, count_if(data.isNull()).alias("dropped")
    ).dropna().select(
        *RECORD_ID,
        utf8_text(data).alias("payload"),
        octet_length(data).alias("byte_count"),
        is_valid_utf8(data.cast("string")).alias("well_formed"),
    ).write.parquet(
        output_path
    )
    dropped_count = observation.get["dropped"]
    log.info("dropped %d records that are not strict base64", dropped_count)
    return dropped_count


def decompress_topic(
    topic_df: DataFrame, output_path: str, quarantine_path: str
) -> None:
    """Decompress valid gzip records to ``output_path`` and quarantine the rest."""
    records_df = deduplicate_rows(
        topic_df.select(*TOPIC_ORDER, "record_value"), RECORD_ID
    )
    with cached(
        clear_accepted_raw_values(decode_records(records_df, Codec.GZIP))
    ) as decompressed_df:
        filter_accepted(decompressed_df).select(*TOPIC_ORDER, "payload").write.parquet(
            output_path
        )
        filter_rejected(decompressed_df).drop("payload").write.parquet(quarantine_path)


def compress_payloads(payloads_df: DataFrame, output_path: str) -> None:
    """Write rows with ``payload`` replaced by its gzipped bytes (null if empty) and raw size."""
    payloads_df.withColumns(
        {
            "raw_bytes": octet_length("payload"),
            "compressed": to_gzip(col("payload").cast("binary")),
        }
    ).drop("payload").write.parquet(output_path)


def publish_payloads(
    payloads_df: DataFrame, order_by: Sequence[str], sink: Sink, dead_letter_path: str
) -> None:
    """Publish valid orders keyed by customer and sorted by ``order_by``; dead-letter the rest."""
    missing_reason = when(col("payload").isNull(), Reason.NO_VALUE.value)
    with cached(
        parse_orders(payloads_df.withColumn("reason", missing_reason)).drop("order")
    ) as parsed_df:
        filter_rejected(parsed_df).select(*order_by, "reason", "payload").write.parquet(
            dead_letter_path
        )
        sink.publish(
            filter_accepted(parsed_df).select(*CONTENT_COLUMNS, *order_by),
            order_by,
            batch_id=0,
        )


def republish_archive(
    archive_df: DataFrame, output_path: str, num_partitions: int = 1024
) -> None:
    """Encode archived orders as a stored topic that any job can replay.

    The topic is hash-partitioned by customer and uses the message id as the offset, preserving
    the archive's arrival order. The output files are sorted in the same order.
    """
    order = struct(*ORDER_JSON_SCHEMA.fieldNames()).cast(ORDER_JSON_SCHEMA)
    records_df = filter_archived_orders(archive_df).select(
        *ARCHIVE_ORDER,
        col("customer_number").alias("record_key"),
        to_json(order).alias("text"),
    )
    # Duplicates land in the same range partition, so sorting and deduplication share one shuffle.
    partitioned_df = records_df.repartitionByRange(*ARCHIVE_ORDER).distinct()
    partitioned_df.sortWithinPartitions(*ARCHIVE_ORDER).select(
        pmod(xxhash64("record_key"), lit(num_partitions)).alias("partition_id"),
        col("message_id").alias("log_offset"),
        "arrived_at",
        "record_key",
        to_base64(col("text")).cast("binary").alias("record_value"),
    ).write.parquet(output_path)
