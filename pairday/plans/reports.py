"""Promotion reports, feed statistics and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pairday.jobs.backfill import backfill_shopper_days
from pairday.operators import (
    baskets,
    feed_statistics,
    households,
    offsets,
    promotion_reports,
    promotion_variants,
)
from pairday.operators.orders import (
    SKU_PATH,
    parse_orders,
    parse_topic_orders,
    decode_records,
)
from pairday.operators.pairs import find_same_day_events
from pairday.operators.published import audit_published, find_days_with_lost_records
from pairday.operators.rules import backtest_rules
from pairday.schemas import ARCHIVE_ORDER, RECORD_ID, TOPIC_ORDER
from pairday.settings import Promotion
from pairday.sources.rules import load_rules
from pairday.sources.tables import (
    read_archive,
    read_for_decoding,
    read_table,
    table_path,
)
from pairday.storage import work_folder


def _read_topic_orders(spark: SparkSession, data_dir: str, *paths: str) -> DataFrame:
    return parse_topic_orders(read_for_decoding(spark, data_dir, "order_topic"), *paths)


def order_flag_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each order's SKU matches and cumulative flags to show why it was or wasn't published."""
    trace = promotion_reports.trace_order_flags(
        _read_topic_orders(spark, data_dir, SKU_PATH), TOPIC_ORDER
    )
    flag_cols = trace.colRegex("`(has|seen)_.*`")
    return trace.select(
        *RECORD_ID, "customer_number", "order_day", "day_seq", flag_cols
    )


def promo_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of customers who bought one or both products and of published orders."""
    return promotion_reports.compute_daily_funnel(
        _read_topic_orders(spark, data_dir, SKU_PATH), TOPIC_ORDER
    )


def flag_expiry_timers(
    spark: SparkSession, data_dir: str, zone: str = "Australia/Sydney"
) -> DataFrame:
    """Return when each customer's flags are set and expire, with day boundaries in ``zone``."""
    topic = read_for_decoding(spark, data_dir, "order_topic")
    orders = parse_topic_orders(topic, SKU_PATH)
    return promotion_reports.compute_flag_lifetimes(orders, topic, Promotion(zone=zone))


def flag_state_load(
    spark: SparkSession, data_dir: str, lateness_seconds: int = 3600
) -> DataFrame:
    """Count the detector's state rows per hour, for sizing the state store."""
    records = parse_orders(
        decode_records(read_for_decoding(spark, data_dir, "order_topic")), SKU_PATH
    )
    return promotion_reports.compute_hourly_state_size(
        records, lateness_seconds=lateness_seconds
    )


def qualified_customer_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's customer-days with both products, with supporting order details."""
    return promotion_reports.find_qualified_days(
        read_archive(spark, data_dir), ARCHIVE_ORDER
    )


def promo_revocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promotions that depend on purchases that were ultimately cancelled or declined."""
    return promotion_reports.find_revocations(
        read_archive(spark, data_dir), ARCHIVE_ORDER
    )


def promo_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven-day repeat purchase rates for buyers of both, one or neither product."""
    return promotion_reports.compute_return_rates(read_archive(spark, data_dir))


def promo_shopper_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that qualify by the shopper's local date and order creation time."""
    history = read_table(spark, data_dir, "order_history")
    return backfill_shopper_days(history, work_folder(spark, "undated-orders"))


def promo_rolling_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that would qualify under a rolling 24-hour window."""
    qualified = promotion_variants.qualify_by_rolling_window(
        read_archive(spark, data_dir), ARCHIVE_ORDER
    )
    return qualified.select("message_id", "customer_number", "arrived_at", "same_day")


def promo_clock_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promotions granted or missed only because orders arrived after their creation day."""
    return promotion_variants.find_clock_mismatches(read_archive(spark, data_dir))


def promo_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark which qualifying days trigger a mail under a seven-day cooldown per customer."""
    return promotion_variants.apply_cooldown(read_archive(spark, data_dir))


def promo_rules_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each promotion rule against the archive, returning customer and message counts."""
    orders = read_archive(spark, data_dir).select(
        *ARCHIVE_ORDER, "customer_number", "skus"
    )
    rules = load_rules(spark, table_path(data_dir, "promo_rules"))
    return backtest_rules(orders.distinct(), rules, ARCHIVE_ORDER)


def same_day_event_pair(
    spark: SparkSession,
    data_dir: str,
    key: str = "user_id",
    time: str = "ts",
    condition_a: str = "event_type = 'view'",
    condition_b: str = "event_type = 'purchase'",
) -> DataFrame:
    """Return the events for each ``key`` from the point both SQL conditions are met that day."""
    conditions = expr(condition_a).alias("meets_a"), expr(condition_b).alias("meets_b")
    events = read_table(spark, data_dir, "events")
    events = events.select("event_id", key, time, "event_type", *conditions)
    qualified = find_same_day_events(
        events, key, time, "event_id", col("meets_a"), col("meets_b")
    )
    return qualified.select("event_id", key, "event_day", "event_type")


def same_day_sku_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKU pairs bought by a customer on the same day, as candidates for the next promotion."""
    return baskets.find_sku_pairs(read_archive(spark, data_dir))


def same_day_frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products bought by a customer on the same day."""
    return baskets.find_frequent_bundles(read_archive(spark, data_dir))


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer number to a household based on shared emails and phone numbers."""
    return households.assign_households(read_archive(spark, data_dir))


def promo_linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return household-days with both products, flagging those where no single account qualified."""
    return households.find_qualified_household_days(read_archive(spark, data_dir))


def approx_sku_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count for each product, per week and overall."""
    return feed_statistics.estimate_sku_reach(read_archive(spark, data_dir))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay between order creation and arrival, per day."""
    orders = _read_topic_orders(spark, data_dir, "created_at").select(
        "*", "order.created_at"
    )
    return feed_statistics.estimate_arrival_delays(orders, TOPIC_ORDER)


def approx_hot_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that send at least one percent of a day's orders."""
    return feed_statistics.find_hot_customers(
        _read_topic_orders(spark, data_dir), TOPIC_ORDER
    )


def promo_topic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit result for every record in the sink topic."""
    return audit_published(read_for_decoding(spark, data_dir, "promo_topic"))


def promo_topic_lost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer-days in the sink topic that are missing the order that completed the pair."""
    return find_days_with_lost_records(
        read_for_decoding(spark, data_dir, "promo_topic")
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and duplicate records for each partition of the source topic."""
    return offsets.audit_offsets(read_table(spark, data_dir, "order_topic"))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag for every partition where it has committed an offset."""
    commits = read_table(spark, data_dir, "offset_commits")
    return offsets.compute_consumer_lag(
        commits, read_table(spark, data_dir, "order_topic")
    )
