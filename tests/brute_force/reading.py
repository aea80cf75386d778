"""Tables, encodings and orders, read with the standard library."""

import base64
import gzip
import json
import re
import zlib
from dataclasses import dataclass
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import cache, cached_property

import pyarrow.parquet as pq

A, B = "542", "723"
PAIR = {A, B}


class JsonNumber(str):
    """A JSON number, kept as it was spelled."""


def _reject_constant(constant):
    raise ValueError(constant)


_DECODER = json.JSONDecoder(
    parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=_reject_constant
)
_BASE64 = re.compile(rb"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}(==)?|[A-Za-z0-9+/]{3}=?)?")
_ISO_TIMESTAMP = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)", re.ASCII
)


def unbase64(value):
    if value is None or not _BASE64.fullmatch(value):
        return None
    return base64.b64decode(value + b"==")


def utf8(data):
    return None if data is None else data.decode(errors="replace")


def plain_payload(value):
    return utf8(unbase64(value))


def gzip_payload(value):
    data = unbase64(value)
    try:
        return re.sub("[\r\n]", "", utf8(gzip.decompress(data))) if data else None
    except (OSError, EOFError, zlib.error):
        return None


def quoted_payload(value):
    literal = utf8(value) or ""
    try:
        return (
            json.loads(literal)
            if literal.startswith('"') and literal.endswith('"')
            else None
        )
    except ValueError:
        return None


def quote(payload):
    """JSON for a scalar, with the upper-case hex digits that published records have."""
    literal = json.dumps(payload, ensure_ascii=False)
    return re.sub(
        r"\\(?:u(....)|.)", lambda m: f"\\u{m[1].upper()}" if m[1] else m[0], literal
    )


def parse_json_object(payload):
    try:
        root, _ = _DECODER.raw_decode((payload or "").lstrip(" \t\r\n"))
    except ValueError:
        return None
    return root if isinstance(root, dict) else None


def get_path(value, *path):
    for step in path:
        if isinstance(step, int):
            value = (
                value[step] if isinstance(value, list) and step < len(value) else None
            )
        else:
            value = value.get(step) if isinstance(value, dict) else None
    return value


def compact(value):
    if isinstance(value, dict):
        return (
            "{" + ",".join(f"{quote(k)}:{compact(v)}" for k, v in value.items()) + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return str(value) if isinstance(value, JsonNumber) else quote(value)


def text(value, *path):
    value = get_path(value, *path)
    if isinstance(value, bool):
        return compact(value)
    return str(value) if isinstance(value, str) else None


def text_or_json(value):
    return compact(value) if isinstance(value, dict | list) else text(value)


def _parse_decimal(value):
    spelled = isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value)
    return Decimal(value) if spelled or isinstance(value, JsonNumber) else None


def get_amount(value, *path):
    value = get_path(value, *path)
    number = value if isinstance(value, Decimal) else _parse_decimal(value)
    if number is None or number.copy_abs() >= Decimal("9999999999999999.995"):
        return None
    return number.quantize(Decimal("0.01"), ROUND_HALF_UP)


def get_int(value, *path):
    number = _parse_decimal(get_path(value, *path))
    fits = number is not None and -(2**63) <= number < 2**63 and number == int(number)
    return int(number) if fits else None


def get_order_lines(root):
    products = get_path(root, "products")
    items = products if isinstance(products, list) else [products]
    return [item for item in items if isinstance(item, dict)]


def parse_timestamp(spelled):
    try:
        valid = _ISO_TIMESTAMP.fullmatch(spelled or "")
        return datetime.fromisoformat(spelled).astimezone(UTC) if valid else None
    except ValueError:
        return None


@dataclass
class Record:
    id: tuple
    arrived: datetime
    root: dict | None
    payload: str | None = None
    value: bytes | None = None
    key: str | None = None
    customer_member: str = "customerNumber"

    @cached_property
    def customer(self):
        return text(self.root, "customer", self.customer_member) or None

    @cached_property
    def skus(self):
        return {text(line, "sku") for line in get_order_lines(self.root)} - {None, ""}

    @cached_property
    def created(self):
        return parse_timestamp(text(self.root, "created_at"))

    @property
    def day(self) -> date:
        return self.arrived.date()


@cache
def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _deduplicate_and_sort(found):
    return sorted(
        {record.id: record for record in found}.values(),
        key=lambda r: (r.arrived, r.id),
    )


@cache
def records(data_dir, name="order_topic"):
    """A table's records, each once, in order of arrival."""
    if name == "order_history":
        return _deduplicate_and_sort(
            Record(
                (row["message_id"],),
                row["arrived_at"],
                row,
                customer_member="customer_number",
            )
            for row in table(data_dir, name)
        )
    decode = {"gzip_topic": gzip_payload, "promo_topic": quoted_payload}.get(
        name, plain_payload
    )
    found = []
    for partition, offset, arrived, key, value in map(
        dict.values, table(data_dir, name)
    ):
        payload = decode(value)
        found.append(
            Record(
                (partition, offset),
                arrived,
                parse_json_object(payload),
                payload,
                value,
                key,
            )
        )
    return _deduplicate_and_sort(found)


def orders(data_dir, name="order_topic"):
    return [record for record in records(data_dir, name) if record.customer]


def archive(data_dir):
    return orders(data_dir, "order_history")


def customer_day(order):
    return order.customer, order.day


def group_by(items, key):
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups


def held(group):
    return set().union(*(order.skus for order in group))


def iter_qualifying_orders(
    sequence, key=customer_day, pair=frozenset(PAIR), first_only=False, flags=()
):
    """Go through orders one by one, keeping flags per key."""
    seen = dict(flags)
    for order in sequence:
        before = seen.get(key(order), set())
        seen[key(order)] = before | (order.skus & pair)
        if seen[key(order)] == pair and not (first_only and before == pair):
            yield order
