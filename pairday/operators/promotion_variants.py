"""What-if variants of the promotion: a different time basis, a rolling window or a mailing cooldown.

Arguments follow the conventions of ``pairday.operators.promotion_reports``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    least,
    lit,
    sort_array,
    substring,
    try_element_at,
    when,
)

from pairday.functions.days import (
    SECONDS_PER_DAY,
    created_time,
    local_day,
    seconds_between,
)
from pairday.operators.pairs import (
    CUSTOMER_DAY,
    SKU_FLAG_COLUMNS,
    has_both_skus,
    filter_qualifying_rows,
    get_distinct_order_flags,
    with_sku_flags,
)
from pairday.operators.skew import with_running_aggregates
from pairday.settings import STANDARD_PROMOTION, Promotion


def qualify_by_shopper_day(
    orders: DataFrame, order_id_col: str, promotion: Promotion = STANDARD_PROMOTION
) -> DataFrame:
    """Return the orders that qualify by creation time, using the local date in ``created_at``."""
    dated_orders = (
        with_sku_flags(orders, promotion)
        .select(
            order_id_col,
            "customer_number",
            substring("created_at", 1, len("YYYY-MM-DD"))
            .try_cast("date")
            .alias("shopper_day"),
            created_time(col("created_at")).alias("created_time"),
            *SKU_FLAG_COLUMNS,
        )
        .dropna(subset="created_time")
        .distinct()
    )
    keys = ["customer_number", "shopper_day"]
    order_cols = ["created_time", order_id_col]
    return filter_qualifying_rows(dated_orders, keys, order_cols, promotion.emit).drop(
        *SKU_FLAG_COLUMNS
    )


def qualify_by_rolling_window(
    orders: DataFrame,
    order_cols: Sequence[str],
    promotion: Promotion = STANDARD_PROMOTION,
    window_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Return the orders whose customer bought both SKUs less than ``window_seconds`` earlier.

    ``same_day`` indicates whether the order would also qualify within its calendar day.
    """
    last_purchase_exprs = {
        f"last_{flag}": when(col(flag), col("arrived_at")) for flag in SKU_FLAG_COLUMNS
    }
    running_df = with_running_aggregates(
        get_distinct_order_flags(orders, order_cols, promotion),
        ["customer_number"],
        order_cols,
        maxima=last_purchase_exprs,
    )
    earlier_purchase_at = least(*last_purchase_exprs)
    is_same_day = local_day(earlier_purchase_at, promotion.zone) == col("order_day")
    return (
        running_df.dropna(subset=list(last_purchase_exprs))
        .filter(seconds_between(earlier_purchase_at, "arrived_at") < window_seconds)
        .select(*order_cols, "customer_number", is_same_day.alias("same_day"))
    )


def find_clock_mismatches(
    orders: DataFrame, promotion: Promotion = STANDARD_PROMOTION
) -> DataFrame:
    """Return the customer-days that qualify by arrival time or by creation time, but not both.

    An order with no creation time falls back to its arrival date.
    """
    created_day = local_day(created_time(col("created_at")), promotion.zone)
    return (
        with_sku_flags(orders, promotion)
        .filter(col("has_a") | col("has_b"))
        .withColumns(
            {"arrival": col("order_day"), "created": coalesce(created_day, "order_day")}
        )
        .unpivot(
            ["customer_number", *SKU_FLAG_COLUMNS],
            ["arrival", "created"],
            "clock",
            "order_day",
        )
        .groupBy(*CUSTOMER_DAY, "clock")
        .agg(has_both_skus().alias("qualified"))
        .filter("qualified")
        .groupBy(*CUSTOMER_DAY)
        .agg(when(count("*") == 1, F.min("clock")).alias("found_by"))
        .dropna(subset="found_by")
    )


def apply_cooldown(
    orders: DataFrame, promotion: Promotion = STANDARD_PROMOTION, cooldown_days: int = 7
) -> DataFrame:
    """Flag which qualified days are mailed when mailings must be at least ``cooldown_days`` apart.

    Each decision depends on the previous one, so a customer's days are folded in date order. The
    collected array has at most one entry per calendar day, regardless of order count.
    """

    def append_if_cooldown_elapsed(acc: Column, day: Column) -> Column:
        in_cooldown = datediff(day, try_element_at(acc, lit(-1))) < cooldown_days
        return when(in_cooldown, acc).otherwise(array_append(acc, day))

    mailed_days = aggregate(
        "days", array().cast("array<date>"), append_if_cooldown_elapsed
    )
    prior_mailed_days = F.filter("mailed_days", lambda day: day < col("order_day"))
    return (
        with_sku_flags(orders, promotion)
        .filter(col("has_a") | col("has_b"))
        .groupBy(*CUSTOMER_DAY)
        .agg(has_both_skus().alias("qualified"))
        .filter("qualified")
        .groupBy("customer_number")
        .agg(sort_array(collect_list("order_day")).alias("days"))
        .withColumn("mailed_days", mailed_days)
        .withColumn("order_day", explode("days"))
        .select(
            *CUSTOMER_DAY,
            array_contains("mailed_days", col("order_day")).alias("mailed"),
            array_max(prior_mailed_days).alias("last_mailed_day"),
        )
    )
