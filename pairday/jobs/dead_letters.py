"""Store invalid order records as dead letters and redrive those with encoding errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, struct, transform

from pairday.functions.days import UTC, local_day
from pairday.functions.encoding import (
    from_base64,
    from_lenient_base64,
    to_base64,
    utf8_text,
)
from pairday.functions.expressions import with_pushdown_barrier
from pairday.operators.orders import (
    extract_customer_number,
    parse_orders,
    filter_rejected,
    decode_records,
)
from pairday.schemas import TOPIC_ORDER
from pairday.session import cached
from pairday.settings import Codec
from pairday.sinks.tables import overwrite_day_partitions

DEAD_LETTER_SCHEMA = (
    "partition_id long, log_offset long, arrived_at timestamp, reason string, "
    "record_value binary, day date"
)


def extract_dead_letters(parsed_df: DataFrame, zone: str = UTC) -> DataFrame:
    """Return the deduplicated rejected records, with their arrival ``day`` in ``zone``."""
    day = local_day("arrived_at", zone).alias("day")
    return (
        filter_rejected(parsed_df)
        .select(*TOPIC_ORDER, "reason", "record_value", day)
        .distinct()
    )


def write_dead_letters(parsed_df: DataFrame, output_path: str, zone: str = UTC) -> None:
    """Write dead letters partitioned by day and reason, overwriting every day in ``parsed_df``."""
    input_days_df = parsed_df.select(local_day("arrived_at", zone).alias("day"))
    overwrite_day_partitions(
        extract_dead_letters(parsed_df, zone),
        output_path,
        input_days_df,
        also_by=["reason"],
    )


def collect_dead_letters(
    topic_df: DataFrame, output_path: str, codec: Codec = Codec.BASE64
) -> None:
    """Write a topic's invalid records to the dead-letter table. Reruns are idempotent."""
    write_dead_letters(parse_orders(decode_records(topic_df, codec)), output_path)


def _try_repair(value: Column) -> Column:
    """Return (repair, payload, customer_number) for the first decoding that yields an order."""
    decodings = {
        "plain": value,
        "relaxed": from_lenient_base64(value),
        "double": from_base64(from_base64(value)),
    }
    attempts = array(
        *(
            struct(lit(repair).alias("repair"), utf8_text(data).alias("payload"))
            for repair, data in decodings.items()
        )
    )
    parsed = transform(
        attempts,
        lambda attempt: attempt.withField(
            "customer_number", extract_customer_number(attempt["payload"])
        ),
    )
    return get(
        F.filter(parsed, lambda attempt: attempt["customer_number"].isNotNull()), 0
    )


def redrive(
    dead_letters_df: DataFrame, recovered_path: str, dead_letter_path: str
) -> None:
    """Repair dead letters, leaving only unrecoverable records at ``dead_letter_path``.

    Recovered records are written to a new stored topic at ``recovered_path`` as strict base64, with
    their original partition, offset and arrival time. ``repair`` identifies the fix: ``plain`` for
    an unencoded value, ``relaxed`` for non-strict base64, or ``double`` for a double-encoded value.
    """
    with cached(
        dead_letters_df.withColumn(
            "fix", with_pushdown_barrier(_try_repair(col("record_value")))
        )
    ) as attempts_df:
        attempts_df.dropna(subset="fix").select(
            *TOPIC_ORDER,
            col("fix.customer_number").alias("record_key"),
            to_base64(col("fix.payload")).cast("binary").alias("record_value"),
            "fix.repair",
        ).write.parquet(recovered_path)
        unrecoverable_df = attempts_df.filter(col("fix").isNull()).drop("fix")
        overwrite_day_partitions(
            unrecoverable_df,
            dead_letter_path,
            attempts_df.select("day"),
            also_by=["reason"],
        )
