"""JSON path lookups that return an empty value instead of null for missing data."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    lit,
    map_entries,
    sort_array,
    struct,
    transform,
)

from pairday.functions import json_nodes
from pairday.functions.expressions import bind
from pairday.functions.json_nodes import JsonPath


def value_or_empty(root: Column, path: JsonPath) -> Column:
    """Return the value at ``path`` as a string (compact JSON for objects and arrays), or ``''``."""
    return coalesce(
        bind(json_nodes.get_node(root, path), json_nodes.as_text_or_json), lit("")
    )


def object_or_empty(root: Column, path: JsonPath) -> Column:
    """Return the object at ``path`` as (name, value) pairs sorted by name, or an empty array."""
    pairs = transform(
        map_entries(bind(json_nodes.get_node(root, path), json_nodes.members)),
        lambda entry: struct(
            entry["key"].alias("name"),
            json_nodes.as_text_or_json(entry["value"]).alias("value"),
        ),
    )
    return coalesce(sort_array(pairs), array())


def filter_by_field(items: Column, field: str, allowed_values: Sequence[str]) -> Column:
    """Return the structs whose ``field`` is in ``allowed_values``, or an empty array."""
    return coalesce(
        F.filter(items, lambda item: item[field].isin(*allowed_values)), array()
    )


def extract_field_values(items: Column, field: str) -> Column:
    """Return the non-null ``field`` values from the structs in ``items``, or an empty array."""
    return coalesce(array_compact(items[field]), array())
