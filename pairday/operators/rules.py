"""Evaluate a table of promotion rules, each with its own SKUs, time zone, dates and emit mode.

Orders are matched to rules with an equi-join on SKU, so an order incurs no cost for rules whose
SKUs it does not contain.
"""

import zoneinfo
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    split,
    struct,
    when,
    zeroifnull,
)

from pairday.functions.days import (
    UTC,
    day_end,
    day_start,
    last_millisecond_before,
    local_day,
)
from pairday.functions.expressions import with_pushdown_barrier
from pairday.operators.orders import filter_accepted
from pairday.operators.pairs import pair_completion_position, should_emit
from pairday.operators.skew import broadcast_if_small, lookup_join
from pairday.settings import Emit
from pairday.storage import materialize

RULE_DAY = ("rule_id", "customer_number", "local_day")
RULE_WINDOW = (*RULE_DAY, "day_start", "midnight", "emit_mode")

# IANA names that Java does not list but Spark resolves.
_FIXED_ZONES = ("EST", "MST", "HST", "GMT+0", "GMT-0")
_iana_names = cache(zoneinfo.available_timezones)


def _get_supported_time_zones(spark: SparkSession) -> list[str]:
    """Return the IANA zone names the JVM supports. Spark itself also accepts offsets like +02:00."""
    jvm_zones = (
        spark._jvm.java.time.ZoneId.getAvailableZoneIds()
        .toString()
        .strip("[]")
        .split(", ")
    )
    return sorted(_iana_names().intersection([*jvm_zones, *_FIXED_ZONES]))


def validate_rules(rules: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each rule's validation error, or null if the rule is valid."""
    supported_zones = split(
        lit(",".join(_get_supported_time_zones(rules.sparkSession))), ","
    )
    is_known_mode = col("emit_mode").isin(*(mode.value for mode in Emit))
    reason = (
        when(col("sku_a").isNull() | col("sku_b").isNull(), "missing_sku")
        .when(~is_known_mode.eqNullSafe(True), "unknown_mode")
        .when(~array_contains(supported_zones, col("time_zone")), "unknown_zone")
    )
    return rules.withColumn("reason", reason)


def filter_valid_rules(validated_rules: DataFrame) -> DataFrame:
    """Return the rules that passed ``validate_rules``, ready to be joined to orders."""
    rules = filter_accepted(validated_rules).drop("reason").fillna({"time_zone": UTC})
    return broadcast_if_small(rules)


def match_orders_to_rules(
    orders: DataFrame, rules: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Return one narrow row per order, active rule and matching SKU."""
    rules_by_sku = rules.withColumn(
        "sku", explode(array_distinct(array("sku_a", "sku_b")))
    )
    zone, day = col("time_zone"), col("local_day")
    return (
        orders.select("customer_number", *order_cols, explode("skus").alias("sku"))
        .join(rules_by_sku, "sku")
        .withColumn("local_day", with_pushdown_barrier(local_day("arrived_at", zone)))
        .filter(day.between(coalesce("valid_from", day), coalesce("valid_to", day)))
        .select(
            *RULE_DAY,
            day_start(day, zone).alias("day_start"),
            day_end(day, zone).alias("midnight"),
            "emit_mode",
            (col("sku") == col("sku_a")).alias("has_a"),
            (col("sku") == col("sku_b")).alias("has_b"),
            *order_cols,
        )
    )


def overlapping_utc_days() -> Column:
    """Return the UTC dates that overlap a rule's local day, used as join keys to find its orders."""
    return sequence(
        local_day("day_start"), local_day(last_millisecond_before("midnight"))
    )


def get_orders_to_emit(
    orders: DataFrame, completed_windows: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Return each order once per rule that emits it, with ``rule_id`` and ``local_day``.

    ``completed_windows`` must be materialized or cached. It lists each ``RULE_WINDOW`` containing
    both SKUs and its ``completed_at`` position, which is null if it precedes all of ``orders``.
    """
    arrived_at = col("arrived_at")
    windows_by_day = completed_windows.withColumn(
        "utc_day", explode(overlapping_utc_days())
    )
    dated_orders = orders.withColumn("utc_day", local_day("arrived_at"))
    emit_condition = should_emit(
        struct(*order_cols), col("completed_at"), col("emit_mode")
    )
    return (
        lookup_join(
            dated_orders, windows_by_day, ["customer_number", "utc_day"], order_cols
        )
        .filter((arrived_at >= col("day_start")) & (arrived_at < col("midnight")))
        .filter(coalesce(emit_condition, col("emit_mode") == Emit.ALL.value))
        .select("rule_id", "local_day", *orders.columns)
    )


def backtest_rules(
    orders: DataFrame, rules: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Count the customers, customer-days and emitted orders each valid rule would have produced."""
    completed_windows = materialize(
        match_orders_to_rules(orders, rules, order_cols)
        .groupBy(*RULE_WINDOW)
        .agg(pair_completion_position(struct(*order_cols)).alias("completed_at"))
        .dropna(subset="completed_at")
    )
    totals = (
        get_orders_to_emit(orders, completed_windows, order_cols)
        .groupBy(*RULE_DAY)
        .agg(count("*").alias("orders"))
        .groupBy("rule_id")
        .agg(
            count_distinct("customer_number").alias("customers"),
            count("*").alias("customer_days"),
            F.sum("orders").alias("emitted_orders"),
        )
    )
    all_rule_totals = rules.select("rule_id").unionByName(
        totals, allowMissingColumns=True
    )
    counts = (zeroifnull(F.max(name)).alias(name) for name in totals.columns[1:])
    return all_rule_totals.groupBy("rule_id").agg(*counts)
