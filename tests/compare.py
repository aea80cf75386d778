"""Helpers for order-independent comparison of a DataFrame with expected rows."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, with timestamps as UTC instants."""
    return [_normalize_value(row) for row in df.toArrow().to_pylist()]


def assert_rows_equal(df: DataFrame, expected: Iterable) -> None:
    """Assert that ``df`` has exactly the ``expected`` rows, including duplicates, in any order."""
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(map(_normalize_value, expected))
    missing = list(expected_counts - actual_counts)
    unexpected = list(actual_counts - expected_counts)
    assert not missing and not unexpected, (
        f"{len(missing)} missing, such as {missing[:3]}; "
        f"{len(unexpected)} surplus, such as {unexpected[:3]}"
    )
