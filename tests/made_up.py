"""Builders for small test datasets.

All names, addresses, phone numbers and corrupted records are synthetic.
"""

import base64
import gzip
import json
import random
import zlib
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairday.schemas import TABLE_SCHEMAS
from tests.brute_force.reading import A, B, JsonNumber, compact, quote

EVENTS_SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string"
START = datetime(2024, 3, 29, tzinfo=UTC)

EDGE_CASE_VALUES = [
    *(
        None,
        True,
        "",
        " ",
        " 542",
        "0542",
        "542.0",
        "12.345",
        "1,000",
        "1e2",
        "free",
        "null",
    ),
    *("{}", '{"id":1}', "[542]", "~1~", "~~", '"', "\\", "a\tb\x01/é", "７２３"),
    *map(
        JsonNumber,
        ("542", "723", "542.0", "1.50", "2.675", "-0", "0", "1e2", "1E+400", "2.0"),
    ),
    *map(
        JsonNumber,
        ("12345678901234567", "1234567890123456.78", "2.67499999999999999", "-3"),
    ),
    *(
        {},
        [],
        {"id": JsonNumber("1.10"), "~n": ["~~x", None]},
        [{"sku": A}],
        [[{"sku": B}]],
    ),
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2024-03-30",
    "2024-02-30T10:00:00Z",
    "2024-03-30T10:00:00",
]


def timestamp_at(day: int, hour: float = 12) -> datetime:
    """Return the timestamp ``day`` days and ``hour`` hours after ``START``."""
    return START + timedelta(days=day, hours=hour)


def make_order_json(
    customer: str, *skus: str, email: str | None = None, **fields
) -> str:
    """Build a minimal order as a JSON string."""
    customer_info = {"customerNumber": customer, "email": email}
    return json.dumps(
        {
            "customer": customer_info,
            "products": [{"sku": sku} for sku in skus],
            **fields,
        }
    )


def record(
    offset: int, arrived_at: datetime, payload: str, partition: int = 0
) -> tuple:
    """Build a topic table row with a null key and a base64-encoded payload."""
    return partition, offset, arrived_at, None, base64.b64encode(payload.encode())


def write_rows(path: Path, schema_ddl: str, rows: list) -> None:
    """Write tuples or dicts to a single Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(row_dicts, schema), path)


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write all tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name, schema_ddl in {**TABLE_SCHEMAS, "events": EVENTS_SCHEMA}.items():
        write_rows(data_dir / f"{name}.parquet", schema_ddl, tables.get(name, []))
    return str(data_dir)


class EdgeCaseShop(random.Random):
    """Random shop data generator with few customers, many ties and a range of malformed records.

    The data is skewed: one customer places a third of the orders. The date range covers daylight
    saving time transitions in Berlin and Sydney.
    """

    def customer(self) -> str:
        other_ids = [f"c{i}" for i in range(10)] + [
            " ",
            "C1",
            "null",
            "é",
            "😀",
            "\uff5a",
        ]
        return "hot" if self.random() < 1 / 3 else self.choice(other_ids)

    def instant(self) -> datetime:
        hour = self.choice([0, 0, 5, 12, 13, 14, 18.5, 22, 23])
        return timestamp_at(self.randrange(12), hour) + timedelta(
            milliseconds=self.choice([-1, 0, 0, 1])
        )

    def price(self) -> Decimal:
        return Decimal(self.randrange(0, 500, 50)) / 100

    def order(self, arrived_at: datetime) -> dict:
        created_at = arrived_at - timedelta(hours=self.choice([0, 0, 0, 1, 2, 30, -20]))
        created_iso = created_at.isoformat().replace(
            "+00:00", self.choice(["Z", "+10:00", "-05:30"])
        )
        line_items = [
            {
                "sku": self.choice(
                    [A, A, B, B, "x", "y", "z", "é", "😀", "\uff5a", ""]
                ),
                "item_name": "Made-up item",
                "quantity": self.choice([1, 1, 1, 2, 0]),
                "sale_price": self.price(),
                "subtotal": self.price(),
            }
            for _ in range(self.choice([0, 1, 1, 1, 2, 5]))
        ]
        items_total = sum(
            (item["quantity"] * item["sale_price"] for item in line_items), Decimal(0)
        )
        contact_id = self.randrange(15_000)
        return {
            "order_number": f"n{self.randrange(25)}",
            "created_at": (
                created_iso
                if self.random() < 0.9
                else self.choice(EDGE_CASE_TIMESTAMPS)
            ),
            "status": self.choice(
                ["placed", "placed", "placed", "cancelled", "Cancelled"]
            ),
            "customer": {
                "first_name": "Zoë",
                "email": self.choice(
                    [f"u{contact_id}@example.org", f" U{contact_id}@example.org ", " "]
                ),
                "phone": self.choice([f"+0 {contact_id}", f"(0){contact_id}", "none"]),
                "customer_number": self.customer(),
            },
            "shipping": {"address": {"city": 'Ex "Ample"', "country_code": "ZZ"}},
            "products": line_items,
            "totals": {
                "items": items_total,
                "shipping": Decimal(1),
                "additional_shipping": Decimal(0),
                "tax": Decimal(0),
                "grand": items_total + self.choice([1, 1, 1, 2]),
            },
            "payment_details": {
                "last_4": "0000",
                "status": self.choice(["captured", "declined"]),
            },
        }

    def damaged(self, value, replacements: list):
        """Recursively copy ``value``, randomly dropping fields and replacing fields or elements."""

        def corrupt_child(child):
            should_replace = self.random() < 0.04
            return (
                self.choice(replacements)
                if should_replace
                else self.damaged(child, replacements)
            )

        if isinstance(value, dict):
            return {
                key: corrupt_child(child)
                for key, child in value.items()
                if self.random() > 0.01
            }
        return (
            [corrupt_child(child) for child in value]
            if isinstance(value, list)
            else value
        )

    def payload(self, arrived_at: datetime) -> str:
        order_json = json.dumps(self.order(arrived_at), default=float)
        order_json = order_json.replace("customer_number", "customerNumber")
        order_json = order_json.replace("additional_shipping", "additional shipping")
        order = json.loads(order_json, parse_int=JsonNumber, parse_float=JsonNumber)
        if order["products"] and self.random() < 0.05:
            order["products"] = order["products"][0]
        if self.random() < 0.1:
            order["coupon.code"] = self.choice(EDGE_CASE_VALUES)
        text = compact(self.damaged(order, EDGE_CASE_VALUES))
        variants = [
            f"\r\n {text} #retry",
            text.replace('":', '":\n'),
            f"[{text}]",
            text[:-1],
            "",
        ]
        return (
            text
            if self.random() < 0.88
            else self.choice([*variants, text.replace('"', "'")])
        )

    def base64_value(self, data: bytes) -> bytes | None:
        encoded = base64.b64encode(data)
        variants = [
            None,
            data,
            encoded.rstrip(b"="),
            encoded + b"=",
            encoded[:-1],
            b"\xff\x00",
        ]
        variants += [base64.encodebytes(data), base64.urlsafe_b64encode(data)]
        variants += [
            base64.b64encode(encoded),
            base64.b64encode(data.replace(b"\xc3", b"")),
        ]
        return encoded if self.random() < 0.85 else self.choice(variants)

    def plain_record(self, payload: str) -> tuple:
        return "ignored", self.base64_value(payload.encode())

    def gzip_record(self, payload: str) -> tuple:
        data = payload.encode()
        gzipped = gzip.compress(data)
        multi_member = gzip.compress(data[:9]) + gzip.compress(data[9:])
        bad_checksum = gzipped[:-8] + bytes(8)
        variants = [
            data,
            gzipped[:-3],
            bad_checksum,
            zlib.compress(data),
            multi_member,
            b"",
        ]
        return None, self.base64_value(
            gzipped if self.random() < 0.8 else self.choice(variants)
        )

    def published_record(self, payload: str) -> tuple:
        literal = quote(payload).encode()
        variants = [
            None,
            literal[:-1],
            payload.encode(),
            literal + b']"',
            literal + b"," + literal,
        ]
        value = self.choice([literal] * 12 + [json.dumps(payload).encode(), *variants])
        return self.choice(["hot", "hot", "c1", None]), value

    def with_repeats(self, rows: list) -> list:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def topic(self, num_records: int, encode) -> list:
        rows, payloads = [], []
        offsets = [0, 65_500, 2**40]
        for arrived_at in sorted(self.instant() for _ in range(num_records)):
            is_resend = payloads and self.random() < 0.15
            payloads.append(
                self.choice(payloads[-20:]) if is_resend else self.payload(arrived_at)
            )
            partition = self.randrange(len(offsets))
            offsets[partition] += self.choice([1] * 30 + [2, 5, 200_000])
            rows.append(
                (partition, offsets[partition], arrived_at, *encode(payloads[-1]))
            )
        return self.with_repeats(rows)

    def tables(self) -> dict[str, list]:
        order_topic = self.topic(900, self.plain_record)
        archived = [
            (message_id, self.instant())
            for message_id in self.sample(range(10**6), 700)
        ]
        commits = [
            (
                self.choice(["promo-mail", "Promo-Mail", "other"]),
                *row[:2],
                timestamp_at(self.randrange(3)),
            )
            for row in self.sample(order_topic, 40)
            if row[0] != 1
        ]
        flags = [True, True, False, None]
        event_types = ["view", "purchase", "View", "click", None]
        return {
            "order_topic": order_topic,
            "gzip_topic": self.topic(300, self.gzip_record),
            "promo_topic": self.topic(300, self.published_record),
            "order_history": self.with_repeats(
                [
                    {"message_id": message_id, "arrived_at": arrived_at}
                    | self.damaged(self.order(arrived_at), [None])
                    for message_id, arrived_at in archived
                ]
            ),
            "order_payloads": [(0, timestamp_at(0), None)]
            + [
                (i, self.instant(), self.payload(timestamp_at(0)))
                for i in range(1, 900)
            ],
            "offset_commits": self.with_repeats(
                [*commits, ("promo-mail", 9, 0, timestamp_at(0))]
            ),
            "saved_flags": [("", True, True, timestamp_at(0)), ("c9", True, True, None)]
            + [
                (f"c{i}", self.choice(flags), self.choice(flags), timestamp_at(i, 23.9))
                for i in range(9)
            ],
            "promo_rules": [
                (1, A, B, None, "all", None, None),
                (2, B, A, "Australia/Sydney", "first", None, date(2024, 4, 7)),
                (3, A, A, "Europe/Berlin", "all", date(2024, 3, 31), None),
                (
                    4,
                    "x",
                    "😀",
                    "Asia/Kolkata",
                    "all",
                    date(2024, 4, 1),
                    date(2024, 4, 5),
                ),
                (5, A, B, "UTC", "all", None, None),
                (6, A, B, "UTC", "all", date(2024, 4, 5), date(2024, 4, 1)),
                (7, A, "", "EST", "first", None, None),
                (8, A, None, None, "all", None, None),
                (9, A, B, "+02:00", "all", None, None),
                (10, A, B, "Nowhere/Depot", "all", None, None),
                (11, A, B, "UTC", "ALL", None, None),
                (12, A, B, "UTC", None, None, None),
            ],
            "events": self.with_repeats(
                [
                    (
                        self.randrange(4),
                        self.choice([self.instant().replace(tzinfo=None)] * 9 + [None]),
                        self.choice([1, 1, 2, 3, None]),
                        self.choice(event_types),
                    )
                    for _ in range(900)
                ]
            ),
        }
