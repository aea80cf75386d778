"""Reference implementations for each configuration of the promotion detector."""

from datetime import UTC, datetime, time
from operator import itemgetter
from zoneinfo import ZoneInfo, available_timezones

from tests.brute_force.reading import (
    PAIR,
    A,
    B,
    Record,
    get_path,
    parse_json_object,
    group_by,
    held,
    orders,
    iter_qualifying_orders,
    quote,
    records,
    table,
    text,
    unbase64,
    utf8,
)


def local_day(order, zone):
    return order.arrived.astimezone(ZoneInfo(zone)).date()


def promo_order_job(data):
    return [
        (*o.id, o.customer, quote(o.payload))
        for o in iter_qualifying_orders(orders(data))
    ]


def promo_gzip_order_job(data):
    return [
        (*o.id, o.customer, quote(o.payload))
        for o in iter_qualifying_orders(orders(data, "gzip_topic"))
    ]


promo_live_broker_job = promo_order_job


def promo_late_catchup_job(data):
    def recover_order(record):
        value = record.value or b""
        normalized = value.translate(bytes.maketrans(b"-_", b"+/"), b" \t\r\n=")
        payloads = (
            utf8(raw)
            for raw in (value, unbase64(normalized), unbase64(unbase64(value)))
        )
        candidates = (
            Record(record.id, record.arrived, parse_json_object(payload))
            for payload in payloads
        )
        return next((candidate for candidate in candidates if candidate.customer), None)

    on_time_ids = {order.id for order in orders(data)}
    live_ids = {order.id for order in iter_qualifying_orders(orders(data))}
    for o in iter_qualifying_orders(
        filter(None, (r if r.customer else recover_order(r) for r in records(data)))
    ):
        outcome = (
            "live"
            if o.id in live_ids
            else "unlocked" if o.id in on_time_ids else "late"
        )
        yield *o.id, o.customer, o.day, outcome


def legacy_key(record):
    customer = get_path(record.root, "customer")
    if not isinstance(customer, dict) or "customerNumber" not in customer:
        return None
    return (
        "null"
        if customer["customerNumber"] is None
        else text(customer, "customerNumber") or ""
    )


def promo_order_job_compat(data):
    decoded = [record for record in records(data) if record.payload is not None]
    return [
        (*r.id, legacy_key(r), None if legacy_key(r) is None else quote(r.payload))
        for r in iter_qualifying_orders(decoded, lambda r: (legacy_key(r) or "", r.day))
    ]


def promo_once_per_day_job(data):
    qualifying = iter_qualifying_orders(orders(data), first_only=True)
    return [(o.customer, o.day, *o.id, o.payload) for o in qualifying]


def promo_backfill_job(data, zone="Europe/Berlin"):
    qualifying = iter_qualifying_orders(
        orders(data), lambda o: (o.customer, local_day(o, zone))
    )
    return [(*o.id, local_day(o, zone), o.customer, o.payload) for o in qualifying]


def current_commits(data):
    rows = sorted(
        table(data, "offset_commits"), key=itemgetter("committed_at", "next_offset")
    )
    return {(row["consumer_group"], row["partition_id"]): row for row in rows}


def promo_resume_from_offsets_job(data):
    start_offsets = {
        partition: commit["next_offset"]
        for (group, partition), commit in current_commits(data).items()
        if group == "promo-mail"
    }
    unconsumed = [
        o
        for o in orders(data)
        if o.id[0] in start_offsets and o.id[1] >= start_offsets[o.id[0]]
    ]
    return [(*o.id, o.customer, o.day) for o in iter_qualifying_orders(unconsumed)]


def promo_resume_from_saved_flags_job(data):
    flags = {
        (row["customer_number"], row["expires_at"].date()): {
            sku
            for sku, flag in ((A, row["product_one"]), (B, row["product_two"]))
            if flag
        }
        for row in table(data, "saved_flags")
        if row["expires_at"]
    }
    cold_start_ids = {order.id for order in iter_qualifying_orders(orders(data))}
    qualifying = iter_qualifying_orders(orders(data), flags=flags)
    return [(*o.id, o.customer, o.day, o.id not in cold_start_ids) for o in qualifying]


def open_flag_state(data):
    latest_day = max((record.day for record in records(data)), default=None)
    active_orders = [
        order for order in orders(data) if order.day == latest_day and order.skus & PAIR
    ]
    return [
        (
            customer,
            A in held(group) or None,
            B in held(group) or None,
            datetime.combine(latest_day, time(23, 59, 59, 999_000), UTC),
        )
        for customer, group in group_by(
            active_orders, lambda order: order.customer
        ).items()
    ]


def promo_merged_feeds_job(data):
    plain = orders(data)
    compressed = orders(data, "gzip_topic")
    feeds = {id(order): "gzip" for order in compressed}
    merged = sorted(plain + compressed, key=lambda order: order.arrived)
    return [
        (feeds.get(id(o), "plain"), *o.id, o.customer, o.day)
        for o in iter_qualifying_orders(merged)
    ]


def promo_event_time_stream(data):
    state = {}
    for order in orders(data):
        if order.created is None:
            yield *order.id, order.customer, None, "undated"
            continue
        day = order.created.date()
        current_day, seen_skus = state.get(order.customer, (day, set()))
        if day < current_day:
            yield *order.id, order.customer, day, "late"
            continue
        seen_skus = (seen_skus if day == current_day else set()) | order.skus
        state[order.customer] = day, seen_skus
        if seen_skus >= PAIR:
            yield *order.id, order.customer, day, "qualified"


def usable_rules(data):
    valid_zones = available_timezones() | {None}
    return [
        rule
        for rule in table(data, "promo_rules")
        if None not in (rule["sku_a"], rule["sku_b"])
        and rule["emit_mode"] in ("all", "first")
        and rule["time_zone"] in valid_zones
    ]


def apply_rule(rule, orders):
    zone = rule["time_zone"] or "UTC"
    pair = {rule["sku_a"], rule["sku_b"]}
    first_only = rule["emit_mode"] == "first"
    for order in iter_qualifying_orders(
        orders, lambda o: (o.customer, local_day(o, zone)), pair, first_only
    ):
        day = local_day(order, zone)
        if (rule["valid_from"] or day) <= day <= (rule["valid_to"] or day):
            yield order, day


def promo_rules_stream(data):
    return [
        (rule["rule_id"], *order.id, order.customer, day)
        for rule in usable_rules(data)
        for order, day in apply_rule(rule, orders(data))
    ]
