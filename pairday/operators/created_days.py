"""Apply the pair rule by creation day (event time) to orders that may arrive out of order.

Each customer's current day is the latest creation day among their orders so far. An order from an
earlier day is late and does not count towards a pair; an order from a later day advances the
current day and resets the state.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, when

from pairday.operators.pairs import (
    SKU_FLAG_COLUMNS,
    pair_completion_position,
    should_emit,
)
from pairday.operators.skew import salted_join
from pairday.settings import Emit

CREATED_DAY_KEYS = ("customer_number", "created_day")


class Outcome(StrEnum):
    """Result of evaluating an order. The ``outcome`` column is null if none of these applies."""

    QUALIFIED = "qualified"
    LATE = "late"
    UNDATED = "undated"


def with_outcomes(
    orders: DataFrame,
    order_by: Sequence[str],
    previous_state: DataFrame | None = None,
    emit: Emit = Emit.ALL,
) -> DataFrame:
    """Add ``outcome`` to orders with SKU flags and a ``created_day``, sequenced by ``order_by``.

    A day closes at the customer's first order from any later day, so one summary row per day
    determines every outcome. ``previous_state`` holds each customer's current day and flags from
    before these orders.
    """
    position = struct(*order_by)
    sku_flags = orders.select(*CREATED_DAY_KEYS, *SKU_FLAG_COLUMNS, *order_by).dropna(
        subset="created_day"
    )
    if previous_state is not None:
        sku_flags = sku_flags.unionByName(previous_state, allowMissingColumns=True)
    later_days_window = (
        Window.partitionBy("customer_number")
        .orderBy(desc("created_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    day_summaries = (
        sku_flags.groupBy(*CREATED_DAY_KEYS)
        .agg(
            F.min(position).alias("opened_at"),
            pair_completion_position(position).alias("completed_at"),
        )
        .withColumn("closed_at", F.min("opened_at").over(later_days_window))
    )
    outcome = (
        when(col("created_day").isNull(), Outcome.UNDATED.value)
        .when(position > col("closed_at"), Outcome.LATE.value)
        .when(should_emit(position, col("completed_at"), emit), Outcome.QUALIFIED.value)
    )
    joined = salted_join(orders, day_summaries, CREATED_DAY_KEYS, order_by, "left")
    return joined.select(*orders.columns, outcome.alias("outcome"))
