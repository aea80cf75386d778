"""Reconcile a sink topic against the expected output recomputed from its source topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from pairday.jobs.backfill import project_records, find_qualifying_orders
from pairday.operators.orders import (
    filter_accepted,
    parse_orders,
    filter_rejected,
    clear_accepted_raw_values,
)
from pairday.operators.published import unquote_records
from pairday.schemas import RECORD_ID
from pairday.settings import STANDARD_PROMOTION, Promotion
from pairday.sinks.topics import CONTENT_COLUMNS
from pairday.storage import materialize

DISCREPANCY_SCHEMA = "customer_number string, payload string, expected long, published long, verdict string"


def reconcile(
    source_df: DataFrame,
    sink_df: DataFrame,
    output_path: str,
    quarantine_path: str,
    promotion: Promotion = STANDARD_PROMOTION,
) -> None:
    """Write each (customer, payload) pair whose published and expected counts differ.

    Published records have no source offset, so they are matched on exact text and every resend is
    counted. The verdict is ``missing`` if too few were published, ``unexpected`` if none were
    expected, and otherwise ``repeated``. Invalid sink records are written to ``quarantine_path``.
    """
    parsed_df = clear_accepted_raw_values(parse_orders(unquote_records(sink_df)))
    columns = (*RECORD_ID, "published_at", *CONTENT_COLUMNS, "reason", "record_value")
    published_df = materialize(parsed_df.select(*columns).distinct())
    filter_rejected(published_df).drop(*CONTENT_COLUMNS).write.parquet(quarantine_path)

    expected_df = find_qualifying_orders(
        source_df, project_records(source_df, promotion), promotion
    )
    expected = col("expected")
    published = col("published")
    verdict = when(published < expected, "missing").when(expected == 0, "unexpected")
    is_expected = col("is_due")
    (
        expected_df.select(*CONTENT_COLUMNS, lit(True).alias("is_due"))
        .union(filter_accepted(published_df).select(*CONTENT_COLUMNS, lit(False)))
        .groupBy(*CONTENT_COLUMNS)
        .agg(
            count_if(is_expected).alias("expected"),
            count_if(~is_expected).alias("published"),
        )
        .filter(expected != published)
        .withColumn("verdict", verdict.otherwise("repeated"))
        .write.parquet(output_path)
    )
