"""Reference implementations for decoding, encoding and inspecting records."""

from collections import Counter

from tests.brute_force.reading import (
    PAIR,
    JsonNumber,
    get_amount,
    get_path,
    parse_json_object,
    group_by,
    get_order_lines,
    orders,
    quote,
    records,
    table,
    text,
    text_or_json,
    unbase64,
    utf8,
    get_int,
)


def _read_documents(data):
    return [
        (row["payload_id"], parse_json_object(row["payload"]))
        for row in table(data, "order_payloads")
    ]


def _extract_customer_number(payload):
    return text(parse_json_object(payload), "customer", "customerNumber")


def _get_decode_error(record):
    if record.value is None:
        return "no_value"
    return "bad_base64" if unbase64(record.value) is None else None


def payload_base64_decode(data):
    for record in records(data):
        if (raw := unbase64(record.value)) is not None:
            yield *record.id, record.payload, len(raw), record.payload.encode() == raw


def gzip_payload_decode(data):
    for record in records(data, "gzip_topic"):
        outcome = _get_decode_error(record) or (
            "bad_gzip" if record.payload is None else "ok"
        )
        yield *record.id, outcome, record.payload


def output_record_encode(data):
    for row in table(data, "order_payloads"):
        if customer := _extract_customer_number(row["payload"]):
            yield row["payload_id"], customer, quote(row["payload"]), False
        else:
            yield row["payload_id"], None, None, True


def dead_letter_records(data):
    for record in records(data):
        if not record.customer:
            reason = _get_decode_error(record) or (
                "not_json" if record.root is None else "no_customer"
            )
            yield *record.id, record.arrived, reason, record.value


def dead_letter_redrive(data):
    for record in records(data):
        if record.customer or record.value is None:
            continue
        candidates = {
            "plain": record.value,
            "relaxed": unbase64(
                record.value.translate(bytes.maketrans(b"-_", b"+/"), b" \t\r\n=")
            ),
            "double": unbase64(unbase64(record.value)),
        }
        for repair_strategy, raw in candidates.items():
            if customer := _extract_customer_number(utf8(raw)):
                yield *record.id, repair_strategy, customer, utf8(raw)
                break


def order_lines_table(data):
    for order in orders(data):
        for line_number, line in enumerate(get_order_lines(order.root), 1):
            text_fields = text(line, "sku"), text(line, "item_name")
            numeric_fields = (
                get_int(line, "quantity"),
                get_amount(line, "sale_price"),
                get_amount(line, "subtotal"),
            )
            yield *order.id, line_number, order.customer, order.day, *text_fields, *numeric_fields


def _difference(reported_total, addends):
    return None if None in (reported_total, *addends) else reported_total - sum(addends)


def order_totals_check(data):
    for record in records(data, "order_history"):
        items = [
            (line["sku"], line["quantity"], line["sale_price"])
            for line in get_order_lines(record.root)
        ]
        if not items:
            yield *record.id, "no_lines", None
        if any(not sku or price is None or (qty or 0) < 1 for sku, qty, price in items):
            yield *record.id, "bad_line", None
        totals = record.root["totals"] or {}
        line_totals = [
            None if None in (qty, price) else qty * price for _, qty, price in items
        ]
        subtotals = [
            totals.get(name)
            for name in ("items", "shipping", "additional_shipping", "tax")
        ]
        for check, addends in (("items", line_totals), ("grand", subtotals)):
            if (difference := _difference(totals.get(check), addends)) != 0:
                yield *record.id, check, difference


def json_path_values(data):
    paths = [
        ["order_number"],
        ["customer", "email"],
        ["shipping", "address", "city"],
        ["totals", "additional shipping"],
        ["payment_details", "last_4"],
        ["products", 0, "sku"],
        ["coupon.code"],
    ]
    for payload_id, root in _read_documents(data):
        yield payload_id, *(text_or_json(get_path(root, *path)) or "" for path in paths)


def _get_object_members(value):
    names = sorted(value) if isinstance(value, dict) else []
    return [(name, text_or_json(value[name])) for name in names]


def json_path_objects(data):
    paths = [["shipping", "address"], ["totals"], ["payment_details"]]
    for payload_id, root in _read_documents(data):
        yield payload_id, *(
            _get_object_members(get_path(root, *path)) for path in paths
        )


def json_path_product_lists(data):
    for payload_id, root in _read_documents(data):
        products = [
            (
                text(line, "sku"),
                get_int(line, "quantity"),
                get_amount(line, "sale_price"),
            )
            for line in get_order_lines(root)
        ]
        yield payload_id, [product for product in products if product[0] in PAIR]


def json_path_string_lists(data):
    for payload_id, root in _read_documents(data):
        field_values = (
            [text(line, field) for line in get_order_lines(root)]
            for field in ("sku", "item_name")
        )
        yield payload_id, *(
            [value for value in values if value is not None] for values in field_values
        )


def _walk_field_types(path, value):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        JsonNumber: "number",
        bool: "boolean",
    }
    children = []
    if isinstance(value, dict):
        children = [(f"{path}.{name}", member) for name, member in value.items()]
    elif isinstance(value, list):
        children = [(f"{path}[]", element) for element in value]
    for child_path, child in children:
        yield child_path, json_types.get(type(child), "null")
        yield from _walk_field_types(child_path, child)


def payload_field_census(data):
    occurrences = [
        (field, count, row["arrived_at"])
        for row in table(data, "order_payloads")
        for field, count in Counter(
            _walk_field_types("$", parse_json_object(row["payload"]))
        ).items()
    ]
    for field, group in group_by(occurrences, lambda occurrence: occurrence[0]).items():
        _, counts, arrival_times = zip(*group)
        yield *field, sum(counts), len(group), min(arrival_times)
