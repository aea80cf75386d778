"""Extract fields from the schemaless order JSON in a DataFrame's ``payload`` column."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pairday.functions import json_paths
from pairday.functions.expressions import with_pushdown_barrier
from pairday.functions.json_nodes import JsonPath, parse_document
from pairday.functions.json_shapes import parse_with_schema
from pairday.schemas import project_order_schema


def with_path_values(df: DataFrame, paths: Mapping[str, JsonPath]) -> DataFrame:
    """Add a string column for each named path, defaulting to ``''`` if the value is missing."""
    return _with_path_lookups(df, paths, json_paths.value_or_empty)


def with_path_objects(df: DataFrame, paths: Mapping[str, JsonPath]) -> DataFrame:
    """Add an array of (name, value) pairs per named path, empty if the path is not an object."""
    return _with_path_lookups(df, paths, json_paths.object_or_empty)


def _with_path_lookups(
    df: DataFrame,
    paths: Mapping[str, JsonPath],
    lookup_fn: Callable[[Column, JsonPath], Column],
) -> DataFrame:
    columns = {name: lookup_fn(col("_root"), path) for name, path in paths.items()}
    parsed = df.withColumn(
        "_root", with_pushdown_barrier(parse_document(col("payload")))
    )
    return parsed.withColumns(columns).drop("_root")


def _lines(fields: Sequence[str]) -> Column:
    schema = project_order_schema(*(f"products.{field}" for field in fields))
    return parse_with_schema(col("payload"), schema)["products"]


def with_matching_lines(
    df: DataFrame, skus: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Add ``matches``: the SKU and ``fields`` of each line item whose SKU is in ``skus``."""
    return df.withColumn(
        "matches", json_paths.filter_by_field(_lines(["sku", *fields]), "sku", skus)
    )


def with_line_field_arrays(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add an array column per named string field, with its values across the order's line items."""
    columns = {
        name: json_paths.extract_field_values(col("_lines"), field)
        for name, field in fields.items()
    }
    parsed = df.withColumn(
        "_lines", with_pushdown_barrier(_lines(list(fields.values())))
    )
    return parsed.withColumns(columns).drop("_lines")
