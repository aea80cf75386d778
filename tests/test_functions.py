"""Compare the column functions with the standard library on generated input."""

import base64
import gzip
import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, current_timestamp, datediff

from pairday.functions import days, encoding, json_nodes, json_paths
from pairday.functions.compression import from_gzip, to_gzip
from pairday.functions.json_shapes import parse_with_schema
from pairday.operators.census import profile_json_fields
from pairday.schemas import project_order_schema
from tests.brute_force import reading
from tests.brute_force.reading import JsonNumber
from tests.made_up import EDGE_CASE_VALUES


def evaluate(spark, column_fn, inputs, value_type=pa.string()):
    df = spark.createDataFrame(pa.table({"value": pa.array(inputs, value_type)}))
    return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


def generate_examples(strategy, max_examples):
    """Collect Hypothesis examples into a list so Spark can process them in a single job."""
    examples = []

    @settings(
        max_examples=max_examples,
        derandomize=True,
        database=None,
        phases=[Phase.generate],
        suppress_health_check=list(HealthCheck),
    )
    @given(strategy)
    def gather(value):
        examples.append(value)

    gather()
    return examples


def assert_results_match(inputs, results, reference_fn):
    mismatches = [
        (value, actual)
        for value, actual in zip(inputs, results)
        if actual != reference_fn(value)
    ]
    assert not mismatches, mismatches[:3]


texts = st.text('ab~{}[]:,"\\ \n\x1f0-.eé', max_size=6)
numbers = st.from_regex(
    r"-?(0|[1-9][0-9]{0,19})(\.[0-9]{1,18})?([eE][+-]?[0-9]{1,2})?", fullmatch=True
)
scalars = st.one_of(
    texts, numbers, numbers.map(JsonNumber), st.sampled_from(EDGE_CASE_VALUES)
)
values = st.recursive(
    scalars,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(texts, children, max_size=3),
    max_leaves=4,
)
order_lines = st.fixed_dictionaries(
    {}, optional=dict.fromkeys(["sku", "quantity", "weight"], values)
)
orders = st.fixed_dictionaries(
    {},
    optional={
        "unknown": values,
        "status": values,
        "customer": values | st.fixed_dictionaries({"email": values}),
        "products": values
        | order_lines
        | st.lists(order_lines | order_lines | values, max_size=3),
    },
).map(reading.compact)


@st.composite
def edited(draw, originals):
    """Corrupt a generated string by inserting, deleting or replacing one character."""
    original = draw(originals)
    position = draw(st.integers(0, len(original)))
    replacement = draw(st.sampled_from(["", *"{}[]:,\"\\ 0-.e\t'"]))
    return (
        original[:position]
        + replacement
        + original[position + draw(st.integers(0, 1)) :]
    )


def _has_duplicate_keys(payload):
    duplicate_flags = []

    def track_duplicates(pairs):
        duplicate_flags.append(len(dict(pairs)) < len(pairs))

    try:
        json.JSONDecoder(object_pairs_hook=track_duplicates).raw_decode(
            payload.lstrip()
        )
    except ValueError:
        return False
    return any(duplicate_flags)


@pytest.fixture(scope="module")
def payloads():
    edge_cases = [
        "",
        " ",
        "null",
        '{"a":NaN}',
        "\ufeff{}",
        '{"a":{"b":1,}}',
        '{"a":[1,}}',
        "{1:2}",
    ]
    generated = generate_examples(orders, 1000) + generate_examples(
        edited(orders), 1500
    )
    return [
        None,
        *edge_cases,
        *(payload for payload in generated if not _has_duplicate_keys(payload)),
    ]


def test_parse_with_schema_matches_reference_parser(spark, payloads):
    def get_expected(payload):
        if (root := reading.parse_json_object(payload)) is None:
            return None
        products = [
            (
                reading.text(p, "sku"),
                reading.get_int(p, "quantity"),
                reading.get_amount(p, "weight"),
            )
            for p in reading.get_order_lines(root)
        ]
        return (
            reading.text(root, "status"),
            reading.text(root, "customer", "email"),
            products,
        )

    def flatten_order(order):
        products = [tuple(line.values()) for line in order["products"] or []]
        return order["status"], reading.get_path(order, "customer", "email"), products

    schema = project_order_schema(
        "status",
        "customer.email",
        "products.sku",
        "products.quantity",
        "products.weight",
    )
    actual = evaluate(
        spark, lambda payload: parse_with_schema(payload, schema), payloads
    )
    assert_results_match(
        payloads, [order and flatten_order(order) for order in actual], get_expected
    )


def test_numeric_parsing_uses_exact_literal_digits(spark):
    cases = {
        "5081E-33": (None, "0"),
        "1.00000000000000000001": (None, "1"),
        '"2.99999999999999999999"': (None, "3"),
        "1e0001": (10, "10"),
        "-1250E-0003": (None, "-1.25"),
        "0e99999999999999999999": (0, "0"),
        "1e-99999999999999999999": (None, "0"),
        "1e99999999999999999999": (None, None),
        "7" + "0" * 1500 + "e-1500": (7, "7"),
        "-9223372036854775808.0": (-(2**63), None),
        "9223372036854775808": (None, None),
    }
    payloads = [f'{{"products":[{{"quantity":{n},"weight":{n}}}]}}' for n in cases]
    schema = project_order_schema("products.quantity", "products.weight")
    actual = evaluate(
        spark,
        lambda payload: parse_with_schema(payload, schema)["products"][0],
        payloads,
    )
    expected = [
        (quantity, weight and Decimal(weight)) for quantity, weight in cases.values()
    ]
    assert [tuple(line.values()) for line in actual] == expected


@pytest.mark.parametrize("sku", ['"542"', "5.420"])
def test_deeply_nested_field_does_not_affect_sibling_fields(spark, sku):
    def make_payload(nested_json):
        return f'{{"unused":{nested_json},"products":[{{"sku":{sku},"unused":{nested_json}}}]}}'

    valid_values = [
        '[{"a":' * depth + '"]"' + "}]" * depth for depth in (450, 550, 10_000)
    ]
    schema = project_order_schema("products.sku")
    payloads = [
        *map(make_payload, valid_values),
        make_payload(valid_values[1].replace('"]"', "1 2")),
    ]
    actual = evaluate(
        spark,
        lambda payload: parse_with_schema(payload, schema)["products"]["sku"],
        payloads,
    )
    assert actual == [[sku.strip('"')]] * 3 + [None]


def test_profile_json_fields_handles_arbitrary_nesting_depth(spark):
    depth = 12_000
    parseable = '{"a":' + "[" * depth + '"NaN ]",1' + "]" * depth + "} [NaN"
    payloads = [
        parseable,
        parseable.replace(",1", ",NaN"),
        parseable.replace("]}", "}}"),
        parseable[:depth],
    ]
    payloads_df = spark.createDataFrame(
        [(text,) for text in payloads], "payload string"
    )
    profile_df = profile_json_fields(
        payloads_df.withColumn("arrived_at", current_timestamp())
    )
    actual = dict(profile_df.groupBy("json_type").sum("occurrences").collect())
    assert actual == {"array": depth, "string": 1, "number": 1}


@pytest.mark.parametrize(
    "path", [["unknown"], ["products", 0, "sku"], ["customer", "a"]]
)
def test_json_path_preserves_original_literals(spark, payloads, path):
    def extract_value(payload):
        return json_paths.value_or_empty(json_nodes.parse_document(payload), path)

    def get_expected(payload):
        return (
            reading.text_or_json(
                reading.get_path(reading.parse_json_object(payload), *path)
            )
            or ""
        )

    assert_results_match(
        payloads, evaluate(spark, extract_value, payloads), get_expected
    )


def test_large_documents_are_not_truncated(spark):
    products = [{"sku": n, "note": 'a "b" \\'} for n in range(20_000)]
    payload = json.dumps({"note": '\\"' * 200_000, "products": [None, *products]})
    schema = project_order_schema("products.sku")

    (order,) = evaluate(spark, lambda text: parse_with_schema(text, schema), [payload])

    assert [line["sku"] for line in order["products"]] == [
        str(n) for n in range(20_000)
    ]
    assert evaluate(spark, encoding.from_string_literal, [json.dumps(payload)]) == [
        payload
    ]


def test_project_order_schema_rejects_unknown_fields():
    with pytest.raises(ValueError, match="colour"):
        project_order_schema("products.colour")


def test_only_strict_base64_decodes(spark):
    base64_like = st.text("QUJD+/-_= \r\n\u2003", max_size=9).map(str.encode)
    encoded = st.binary(max_size=70).map(base64.b64encode)
    inputs = [
        None,
        *generate_examples(base64_like, 3000),
        *generate_examples(encoded | st.binary(max_size=4), 300),
    ]

    actual = evaluate(spark, encoding.from_base64, inputs, pa.binary())

    assert_results_match(inputs, actual, reading.unbase64)


def test_converts_bytes_to_utf8_text_and_single_line_base64(spark):
    utf8_edge_cases = st.lists(
        st.sampled_from(b"a\x80\xbf\xc3\xe0\xa0\xed\xf0\x90\xf4\xff"), max_size=6
    )
    inputs = [bytes(range(256)), *generate_examples(utf8_edge_cases.map(bytes), 1500)]

    assert_results_match(
        inputs, evaluate(spark, encoding.utf8_text, inputs, pa.binary()), reading.utf8
    )
    encoded = evaluate(spark, encoding.to_base64, inputs, pa.binary())
    assert_results_match(inputs, encoded, lambda data: base64.b64encode(data).decode())


def test_string_literals_use_minimal_escaping(spark):
    inputs = [None, "", '[a"\\/\b\t\n\f\r\x1f\x7fé😀\u2028]']
    literals = [None, '""', '"[a\\"\\\\/\\b\\t\\n\\f\\r\\u001F\x7fé😀\u2028]"']

    assert evaluate(spark, encoding.to_string_literal, inputs) == literals
    assert evaluate(spark, encoding.from_string_literal, literals) == inputs
    invalid_literals = [
        "a",
        "'a'",
        '"a',
        '"a"]"',
        '"a","b"',
        '"\\q"',
        '"\n"',
        "{}",
        "1",
    ]
    assert evaluate(spark, encoding.from_string_literal, invalid_literals) == [None] * 9


def test_gzip_round_trips_and_returns_null_for_corrupt_streams(spark):
    data = "made-up text é\r\n".encode() * 5000
    compressed = evaluate(spark, to_gzip, [data, b"", None], pa.binary())
    assert (gzip.decompress(compressed[0]), *compressed[1:]) == (data, None, None)

    valid_gzip = compressed[0]
    streams = [
        valid_gzip + valid_gzip,
        gzip.compress(b""),
        valid_gzip[:-1],
        valid_gzip[:-8] + bytes(8),
        data,
        b"",
    ]
    assert evaluate(spark, from_gzip, streams, pa.binary()) == [
        data * 2,
        b"",
        *[None] * 4,
    ]


@pytest.mark.parametrize(
    ("zone", "day", "hours"),
    [
        ("Europe/Berlin", date(2024, 3, 31), 23),
        ("Australia/Sydney", date(2024, 4, 7), 25),
        ("America/Havana", date(2024, 3, 10), 23),
        ("Asia/Kolkata", date(1969, 12, 31), 24),
    ],
)
def test_local_day_is_half_open_interval(spark, zone, day, hours):
    def compute_duration_and_offsets(day_col):
        start = days.day_start(day_col, zone)
        end = days.day_end(day_col, zone)
        instants = start, days.last_millisecond_before(end), end
        offsets = (
            datediff(days.local_day(instant, zone), day_col) for instant in instants
        )
        return array(days.seconds_between(start, end) / days.SECONDS_PER_HOUR, *offsets)

    assert evaluate(spark, compute_duration_and_offsets, [day], pa.date32()) == [
        [hours, 0, 0, 1]
    ]


def test_created_time_requires_valid_timestamp_with_utc_offset(spark):
    invalid_timestamps = [
        "2024-02-30T10:00:00Z",
        "2024-03-01T24:00:00Z",
        "2024-03-01T10:00:60Z",
        "2024-03-01T10:00:00",
        "2024-03-01 10:00:00Z",
        "2024-03-01T10:00:00.1234567Z",
        "2024-03-01T10:00:00+25:00",
        "2024-03-01T10:00:00Z\n",
    ]
    actual = evaluate(
        spark, days.created_time, ["2024-03-01T00:30:00.25+05:30", *invalid_timestamps]
    )
    assert actual == [
        datetime(2024, 2, 29, 19, 0, 0, 250_000, UTC),
        *[None] * len(invalid_timestamps),
    ]


def test_amounts_round_half_up_from_exact_literals(spark):
    literals = [
        "2.675",
        '"-0.005"',
        "2.67499999999999999",
        "1234567890123456.78",
        "1e16",
        '"1e2"',
    ]
    schema = project_order_schema("totals.grand")
    payloads = [f'{{"totals": {{"grand": {number}}}}}' for number in literals]

    actual = evaluate(
        spark, lambda text: parse_with_schema(text, schema)["totals"]["grand"], payloads
    )

    assert actual == [
        *map(Decimal, ["2.68", "-0.01", "2.67", "1234567890123456.78"]),
        None,
        None,
    ]
