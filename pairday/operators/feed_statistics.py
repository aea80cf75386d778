"""Statistics for sizing a promotion and monitoring its order feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
)

from pairday.functions.days import created_time, local_day, seconds_between
from pairday.operators.pairs import CUSTOMER_DAY
from pairday.operators.skew import with_group_aggregates

# 2**14 registers give a standard error of about 0.8%.
_REACH_HLL_PRECISION = 14
# The relative rank error of the quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_sku_reach(orders: DataFrame) -> DataFrame:
    """Estimate distinct buyers per SKU, by week (labelled with its Monday) and overall (``all``).

    The orders are scanned once; the overall estimate merges the weekly HyperLogLog sketches.
    """
    week = trunc(local_day("arrived_at"), "week").alias("week")
    periods = array(col("week").cast("string"), lit("all"))
    return (
        orders.select("customer_number", week, explode("skus").alias("sku"))
        .groupBy("sku", "week")
        .agg(hll_sketch_agg("customer_number", _REACH_HLL_PRECISION).alias("buyers"))
        .withColumn("period", explode(periods))
        .groupBy("sku", "period")
        .agg(hll_sketch_estimate(hll_union_agg("buyers")).alias("customers"))
    )


def estimate_arrival_delays(orders: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Estimate daily quantiles of the delay between ``created_at`` and arrival, in seconds."""
    delay = seconds_between(created_time(col("created_at")), "arrived_at")
    quantiles = percentile_approx(
        "delay", list(_DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        orders.select(*order_by, delay.alias("delay"))
        .distinct()
        .groupBy(local_day("arrived_at").alias("order_day"))
        .agg(
            count("delay").alias("orders"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_DELAY_QUANTILES)
            ),
        )
        .filter(col("orders") > 0)
    )


def find_hot_customers(
    orders: DataFrame, order_by: Sequence[str], min_percent: float = 1
) -> DataFrame:
    """Find customers who account for at least ``min_percent`` percent of a day's orders.

    Deduplication already requires the only large shuffle, after which exact counts cost no more
    than an approximate sketch.
    """
    order_counts = (
        orders.select(
            *order_by, "customer_number", local_day("arrived_at").alias("order_day")
        )
        .distinct()
        .groupBy(*CUSTOMER_DAY)
        .agg(count("*").alias("orders"))
    )
    return (
        with_group_aggregates(
            order_counts, ["order_day"], {"day_orders": F.sum("orders")}, CUSTOMER_DAY
        )
        .filter(col("orders") * 100 >= col("day_orders") * min_percent)
        .select("order_day", "customer_number", "orders", "day_orders")
    )
