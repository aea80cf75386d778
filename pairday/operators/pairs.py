"""The same-day pair rule.

Within each key and day, a row qualifies once both conditions have been met by the rows up to and
including it. No ordered scan is needed: the pair is completed at the later of the two conditions'
first matches, and every row at or after that position qualifies.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    greatest,
    lit,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import TimestampType

from pairday.functions.days import UTC, local_day
from pairday.operators.skew import with_group_aggregates
from pairday.settings import Emit, Promotion

CUSTOMER_DAY = ("customer_number", "order_day")
SKU_FLAG_COLUMNS = ("has_a", "has_b")


def with_sku_flags(
    orders: DataFrame, promotion: Promotion, time_col: Column | str = "arrived_at"
) -> DataFrame:
    """Add ``order_day`` from ``time_col``, and ``has_a`` and ``has_b`` for the promoted SKUs."""
    return orders.withColumns(
        {
            "order_day": local_day(time_col, promotion.zone),
            "has_a": array_contains("skus", promotion.sku_a).eqNullSafe(True),
            "has_b": array_contains("skus", promotion.sku_b).eqNullSafe(True),
        }
    )


def get_distinct_order_flags(
    orders: DataFrame, order_by: Sequence[str], promotion: Promotion
) -> DataFrame:
    """Return one row per order with only its ``order_by`` columns, customer, day and SKU flags."""
    return (
        with_sku_flags(orders, promotion)
        .select(*order_by, *CUSTOMER_DAY, *SKU_FLAG_COLUMNS)
        .distinct()
    )


def first_flagged_position(flag_col: str, position: Column) -> Column:
    """Aggregate function: return the minimum ``position`` among rows where ``flag_col`` is true."""
    return F.min(when(col(flag_col), position))


def pair_completion_position(position: Column) -> Column:
    """Aggregate function: return the ``position`` that completes the pair, or null if none does."""
    first_a, first_b = (
        first_flagged_position(flag, position) for flag in SKU_FLAG_COLUMNS
    )
    return when(first_a.isNotNull() & first_b.isNotNull(), greatest(first_a, first_b))


def has_both_skus() -> Column:
    """Aggregate function: return whether the group contains both SKUs."""
    return bool_or("has_a") & bool_or("has_b")


def should_emit(position: Column, completed_at: Column, emit: Column | Emit) -> Column:
    """Return whether to emit the row at ``position``, given its pair's completion position."""
    only_first = lit(emit) == Emit.FIRST.value
    return when(only_first, position == completed_at).otherwise(
        position >= completed_at
    )


def filter_qualifying_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], emit: Emit = Emit.ALL
) -> DataFrame:
    """Return each group's rows from the point where both ``has_a`` and ``has_b`` have occurred.

    With ``Emit.FIRST``, return only the row that completes the pair. Rows tied on ``order_by`` are
    treated as simultaneous.
    """
    position = struct(*order_by)
    completed_at = col("_completed_at")
    df = with_group_aggregates(
        df,
        keys,
        {"_completed_at": pair_completion_position(position)},
        order_by,
        having=completed_at.isNotNull(),
    )
    return df.filter(should_emit(position, completed_at, emit)).drop("_completed_at")


def find_same_day_events(
    events: DataFrame,
    key_col: str,
    time_col: str,
    tie_breaker: str,
    condition_a: Column,
    condition_b: Column,
    time_zone: str = UTC,
    emit: Emit = Emit.ALL,
) -> DataFrame:
    """Apply the pair rule to any keyed event table, adding ``event_day``.

    Rows are deduplicated, and those with a null key or time are dropped. ``time_zone`` applies only
    if ``time_col`` is a ``TimestampType``; timezone-naive values are converted to dates as stored.
    """
    is_tz_aware = isinstance(events.schema[time_col].dataType, TimestampType)
    flagged = (
        events.filter(col(key_col).isNotNull() & col(time_col).isNotNull())
        .withColumns(
            {
                "event_day": (
                    local_day(time_col, time_zone) if is_tz_aware else to_date(time_col)
                ),
                "has_a": condition_a,
                "has_b": condition_b,
            }
        )
        .distinct()
    )
    return filter_qualifying_rows(
        flagged, [key_col, "event_day"], [time_col, tie_breaker], emit
    ).drop(*SKU_FLAG_COLUMNS)
