"""Reports that explain the same-day promotion and measure its impact.

Inputs are orders as returned by ``pairday.operators.orders`` and may contain duplicate rows.
``order_cols`` lists the columns that identify an order and sort it by arrival, ``arrived_at`` first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    inline,
    isnull,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from pairday.functions.days import (
    SECONDS_PER_HOUR,
    day_end,
    day_start,
    last_millisecond_before,
    seconds_between,
    time_bucket,
)
from pairday.operators.pairs import (
    CUSTOMER_DAY,
    SKU_FLAG_COLUMNS,
    pair_completion_position,
    first_flagged_position,
    get_distinct_order_flags,
    with_sku_flags,
)
from pairday.operators.skew import with_group_aggregates, with_running_aggregates
from pairday.settings import STANDARD_PROMOTION, Promotion
from pairday.storage import materialize


def trace_order_flags(
    orders: DataFrame,
    order_cols: Sequence[str],
    promotion: Promotion = STANDARD_PROMOTION,
) -> DataFrame:
    """Return each order's sequence number, SKU flags and cumulative flags within its customer-day."""
    seen_flags = {
        f"seen_{promotion.sku_a}": col("has_a"),
        f"seen_{promotion.sku_b}": col("has_b"),
    }
    traced = with_running_aggregates(
        get_distinct_order_flags(orders, order_cols, promotion),
        CUSTOMER_DAY,
        order_cols,
        {"day_seq": lit(1)},
        seen_flags,
    )
    return traced.withColumnsRenamed(
        {"has_a": f"has_{promotion.sku_a}", "has_b": f"has_{promotion.sku_b}"}
    )


def find_qualified_days(
    orders: DataFrame,
    order_cols: Sequence[str],
    promotion: Promotion = STANDARD_PROMOTION,
) -> DataFrame:
    """Return the customer-days with both SKUs, including each SKU's first purchase time."""
    first_a_col = f"first_{promotion.sku_a}_at"
    first_b_col = f"first_{promotion.sku_b}_at"
    return (
        get_distinct_order_flags(orders, order_cols, promotion)
        .groupBy(*CUSTOMER_DAY)
        .agg(
            first_flagged_position("has_a", col("arrived_at")).alias(first_a_col),
            first_flagged_position("has_b", col("arrived_at")).alias(first_b_col),
            count("*").alias("orders"),
            bool_or(col("has_a") & col("has_b")).alias("in_one_order"),
        )
        .dropna(subset=[first_a_col, first_b_col])
    )


def compute_flag_lifetimes(
    orders: DataFrame, records: DataFrame, promotion: Promotion = STANDARD_PROMOTION
) -> DataFrame:
    """Return when each customer's flags are set and when they expire.

    ``expired`` is evaluated as of the latest arrival time in ``records``.
    """
    start = day_start("order_day", promotion.zone)
    end = day_end("order_day", promotion.zone)
    expires_at = last_millisecond_before(end)
    latest_arrival = records.agg(F.max("arrived_at")).scalar()
    return (
        with_sku_flags(orders, promotion)
        .filter(col("has_a") | col("has_b"))
        .groupBy(*CUSTOMER_DAY)
        .agg(
            F.min("arrived_at").alias("set_at"),
            *(bool_or(flag).alias(flag) for flag in SKU_FLAG_COLUMNS),
        )
        .select(
            "customer_number",
            col("order_day").alias("local_day"),
            "set_at",
            expires_at.alias("expires_at"),
            F.round(seconds_between(start, end) / SECONDS_PER_HOUR)
            .cast("int")
            .alias("day_hours"),
            (col("has_a") & col("has_b")).alias("both_seen"),
            (latest_arrival > expires_at).alias("expired"),
        )
    )


def compute_hourly_state_size(
    records: DataFrame,
    promotion: Promotion = STANDARD_PROMOTION,
    lateness_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Return the detector's peak ``state_rows`` per hour, and how many of them have a flag set.

    State holds one row per customer-day, plus one per day for all ``records`` that are not orders.
    Each row is retained from its first record until the end of its day plus the allowed lateness,
    so state size peaks while two days overlap. The output covers every hour up to the last arrival.
    """
    arrival_hour = time_bucket("arrived_at", SECONDS_PER_HOUR)
    flagged_hour = when(isnull("reason") & (col("has_a") | col("has_b")), arrival_hour)
    first_hour_aggs = {
        "state_rows": F.min(arrival_hour),
        "flagged_rows": F.min(flagged_hour),
    }
    added_state = materialize(
        with_sku_flags(records, promotion)
        .groupBy(*CUSTOMER_DAY)
        .agg(
            F.max(arrival_hour).alias("last"),
            *(expr.alias(name) for name, expr in first_hour_aggs.items()),
        )
        .unpivot(["order_day", "last"], list(first_hour_aggs), "counted_in", "since")
        .dropna(subset="since")
        .groupBy("order_day", "counted_in", "since")
        .agg(count("*").alias("rows"), F.max("last").alias("last"))
    )
    evicted_at = unix_seconds(day_end("order_day", promotion.zone)) + lateness_seconds
    hourly_state = added_state.withColumn(
        "hour", explode(sequence("since", ceil(evicted_at / SECONDS_PER_HOUR) - 1))
    )
    hours = added_state.agg(sequence(F.min("since"), F.max("last")).alias("hours"))
    totals = (
        F.sum(when(col("counted_in") == name, col("rows"))) for name in first_hour_aggs
    )
    return (
        hours.select(explode("hours").alias("hour"))
        .join(hourly_state, "hour", "left")
        .groupBy(timestamp_seconds(col("hour") * SECONDS_PER_HOUR).alias("hour_start"))
        .agg(
            *(
                zeroifnull(total).alias(name)
                for name, total in zip(first_hour_aggs, totals)
            )
        )
    )


def compute_daily_funnel(
    orders: DataFrame,
    order_cols: Sequence[str],
    promotion: Promotion = STANDARD_PROMOTION,
) -> DataFrame:
    """Count orders, customers, customers with one or both SKUs, and qualifying orders per day."""
    position = struct(*order_cols)
    customer_day_aggs = {
        "opened_at": F.min(position),
        "completed_at": pair_completion_position(position),
        "seen_a": bool_or("has_a"),
        "seen_b": bool_or("has_b"),
    }
    # Counting a customer at their first order of the day avoids a second shuffle by customer.
    is_first_order = position == col("opened_at")
    is_qualifying = position >= col("completed_at")
    seen_a, seen_b = col("seen_a"), col("seen_b")
    has_neither_sku = ~col("has_a") & ~col("has_b")
    # The order flags are read twice, so materialize them to decode the orders only once.
    order_flags = materialize(get_distinct_order_flags(orders, order_cols, promotion))
    return (
        with_group_aggregates(order_flags, CUSTOMER_DAY, customer_day_aggs, order_cols)
        .groupBy("order_day")
        .agg(
            count("*").alias("orders"),
            count_if(is_first_order).alias("customers"),
            count_if(is_first_order & seen_a & ~seen_b).alias(
                f"only_{promotion.sku_a}"
            ),
            count_if(is_first_order & seen_b & ~seen_a).alias(
                f"only_{promotion.sku_b}"
            ),
            count_if(is_first_order & seen_a & seen_b).alias("both_skus"),
            count_if(is_qualifying).alias("qualifying_orders"),
            count_if(is_qualifying & has_neither_sku).alias("qualifying_without_sku"),
        )
    )


def find_revocations(
    orders: DataFrame,
    order_cols: Sequence[str],
    promotion: Promotion = STANDARD_PROMOTION,
) -> DataFrame:
    """Return customer-days that stop qualifying once cancelled and declined purchases are excluded.

    Orders with the same customer and order number are versions of one purchase, and the latest
    version's status applies to all of them. An order with no order number is a separate purchase.
    """
    position = struct(*order_cols)
    is_cancelled = col("status").eqNullSafe("cancelled")
    is_declined = col("payment_details.status").eqNullSafe("declined")
    versions = orders.select(
        *order_cols,
        "customer_number",
        "order_number",
        "skus",
        (is_cancelled | is_declined).alias("void"),
    )
    day_flags = when(
        col("has_a") | col("has_b"), struct("order_day", *SKU_FLAG_COLUMNS)
    )
    purchase_flags = (
        with_sku_flags(versions, promotion)
        .groupBy(
            "customer_number", "order_number", when(isnull("order_number"), position)
        )
        # The set is bounded: at most three flag combinations per day, regardless of version count.
        .agg(
            max_by("void", position).alias("void"),
            collect_set(day_flags).alias("sightings"),
        )
        .select("customer_number", "void", inline("sightings"))
    )
    lost_a_col = f"lost_{promotion.sku_a}"
    lost_b_col = f"lost_{promotion.sku_b}"
    customer_days = purchase_flags.groupBy(*CUSTOMER_DAY).agg(
        bool_and(when(col("has_a"), col("void"))).alias(lost_a_col),
        bool_and(when(col("has_b"), col("void"))).alias(lost_b_col),
    )
    return customer_days.dropna(subset=[lost_a_col, lost_b_col]).filter(
        customer_days[lost_a_col] | customer_days[lost_b_col]
    )


def compute_return_rates(
    orders: DataFrame, promotion: Promotion = STANDARD_PROMOTION, within_days: int = 7
) -> DataFrame:
    """Compute daily repeat-purchase rates for customers who bought both, one or neither SKU.

    Days without a full observation window of ``within_days`` are excluded.
    """
    placed_orders = with_sku_flags(orders.filter(col("status") == "placed"), promotion)
    seen_a, seen_b = (bool_or(flag) for flag in SKU_FLAG_COLUMNS)
    segment = (
        when(seen_a & seen_b, "both").when(seen_a | seen_b, "one").otherwise("neither")
    )
    next_order_day = lead("order_day").over(
        Window.partitionBy("customer_number").orderBy("order_day")
    )
    max_order_day = placed_orders.agg(F.max("order_day")).scalar()
    return (
        placed_orders.groupBy(*CUSTOMER_DAY)
        .agg(segment.alias("segment"))
        .withColumn("came_back", datediff(next_order_day, "order_day") <= within_days)
        .filter(datediff(max_order_day, "order_day") >= within_days)
        .groupBy("order_day", "segment")
        .agg(count("*").alias("customers"), count_if("came_back").alias("returned"))
        .withColumn("return_rate", col("returned") / col("customers"))
    )
