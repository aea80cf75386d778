"""Validate the line items of typed orders and reconcile their totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    exists,
    inline,
    lit,
    size,
    struct,
    try_add,
    try_subtract,
)

_DIFFERENCE_TYPE = "decimal(38,2)"


def find_failed_checks(orders: DataFrame, order_id_col: str) -> DataFrame:
    """Return one row per order and failed check: ``no_lines``, ``bad_line``, ``items`` or ``grand``.

    For ``items`` and ``grand``, ``difference`` is the stated total minus the computed total. These
    two checks also fail, with a null difference, when a required value is missing.
    """
    lines = coalesce(array_compact("products"), array())
    totals = col("totals")
    line_sum = aggregate(lines, lit(0).cast(_DIFFERENCE_TYPE), _add_line_amount)
    expected_grand_total = (
        totals["items"]
        + totals["shipping"]
        + totals["additional_shipping"]
        + totals["tax"]
    )
    metrics = orders.select(
        order_id_col,
        (size(lines) == 0).alias("no_lines"),
        exists(lines, _is_bad_line).alias("bad_line"),
        try_subtract(totals["items"], line_sum).alias("items"),
        (totals["grand"] - expected_grand_total).alias("grand"),
    )
    checks = [
        _build_check_result(name, col(name), lit(None))
        for name in ("no_lines", "bad_line")
    ]
    checks += [
        _build_check_result(name, ~col(name).eqNullSafe(0), col(name))
        for name in ("items", "grand")
    ]
    failures = metrics.select(order_id_col, inline(array(*checks))).filter("failed")
    return failures.drop("failed").distinct()


def _add_line_amount(total: Column, line: Column) -> Column:
    return try_add(total, line["quantity"] * line["sale_price"]).cast(_DIFFERENCE_TYPE)


def _is_bad_line(line: Column) -> Column:
    is_valid = (
        (line["sku"] != "") & line["sale_price"].isNotNull() & (line["quantity"] >= 1)
    )
    return ~is_valid.eqNullSafe(True)


def _build_check_result(name: str, failed: Column, difference: Column) -> Column:
    return struct(
        lit(name).alias("failed_check"),
        difference.cast(_DIFFERENCE_TYPE).alias("difference"),
        failed.alias("failed"),
    )
