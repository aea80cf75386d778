"""A census of the fields that senders actually use."""

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_micros, unix_micros

from pairday.functions.encoding import JSON_TOKEN

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_FIELD_STATS_SCHEMA = (
    "path string, json_type string, occurrences long, documents long, first_seen long"
)
_TOKEN_PATTERN = re.compile(JSON_TOKEN)
# Python's decoder takes a few constants that JSON lacks. One serves as a marker, so none may occur.
_MARKER = "NaN"
_CONSTANT = re.compile(r'[^"]*?(NaN|Infinity)')


def profile_json_fields(payloads: DataFrame) -> DataFrame:
    """Every path and JSON type below the root: how often, in how many documents, and since when.

    Documents nest to any depth, which no built-in can walk, so Python does that part. It tallies
    each Arrow batch, and only the tallies are shuffled.
    """
    return (
        payloads.select("payload", unix_micros("arrived_at"))
        .dropna(subset="payload")
        .mapInArrow(_profile_batches, _FIELD_STATS_SCHEMA)
        .groupBy("path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("documents").alias("documents"),
            timestamp_micros(F.min("first_seen")).alias("first_seen_at"),
        )
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _decode(text: str, decoder: json.JSONDecoder) -> object:
    """The JSON value that ``text`` starts with, at any depth."""
    try:
        return decoder.raw_decode(text)[0]
    except RecursionError:
        return _decode_iteratively(text)


def _decode_iteratively(text: str) -> object:
    """Decode each object and array as it closes, with a marker in place of each one within it."""
    # The text so far and the finished inner values of everything that is still open.
    open_values: list[tuple[list[str], list[object]]] = []
    for token in _TOKEN_PATTERN.findall(text):
        if token in ("{", "["):
            open_values.append(([], []))
        elif not open_values or _CONSTANT.match(token):
            break
        open_values[-1][0].append(token)
        if token in ("}", "]"):
            parts, inner = open_values.pop()
            next_inner = partial(next, iter(inner))
            value = json.loads(
                "".join(parts), parse_int=float, parse_constant=next_inner
            )
            if not open_values:
                return value
            open_values[-1][0].append(f" {_MARKER} ")
            open_values[-1][1].append(value)
    raise ValueError("the text is no JSON object or array")


def _iter_fields(payload: str, decoder: json.JSONDecoder) -> Iterator[tuple[str, str]]:
    """The path and type of every value in the object that ``payload`` starts with, if any."""
    try:
        root = _decode(payload.lstrip(" \t\r\n"), decoder)
    except ValueError:
        return
    pending = [("$", root)] if isinstance(root, dict) else []
    while pending:
        path, value = pending.pop()
        if value is not root:
            yield path, _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            pending += [(f"{path}.{name}", member) for name, member in value.items()]
        elif isinstance(value, list):
            pending += [(f"{path}[]", element) for element in value]


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant)
    for batch in batches:
        occurrences, documents, first_seen = Counter(), Counter(), {}
        rows = zip(batch[0].to_pylist(), batch[1].to_pylist())
        for payload, arrived in sorted(rows, key=lambda row: row[1], reverse=True):
            fields = list(_iter_fields(payload, decoder))
            seen = dict.fromkeys(fields, arrived)
            occurrences.update(fields)
            documents.update(seen.keys())
            first_seen.update(seen)
        if first_seen:
            yield pa.record_batch(
                {
                    # An escape in a name can stand for half a character, which UTF-8 cannot hold.
                    "path": [
                        path.encode(errors="replace").decode() for path, _ in first_seen
                    ],
                    "json_type": [json_type for _, json_type in first_seen],
                    "occurrences": [occurrences[field] for field in first_seen],
                    "documents": [documents[field] for field in first_seen],
                    "first_seen": list(first_seen.values()),
                }
            )
