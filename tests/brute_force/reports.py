"""Brute-force reference implementations of the reports."""

import re
from collections import Counter
from datetime import UTC, datetime, time, timedelta
from itertools import combinations, pairwise
from zoneinfo import ZoneInfo

from tests.brute_force.promotions import (
    current_commits,
    local_day,
    apply_rule,
    usable_rules,
)
from tests.brute_force.reading import (
    PAIR,
    A,
    B,
    archive,
    customer_day,
    group_by,
    held,
    orders,
    iter_qualifying_orders,
    records,
    table,
    text,
)


def _find_qualified_groups(orders, key=customer_day):
    return {
        group_key: group
        for group_key, group in group_by(orders, key).items()
        if held(group) >= PAIR
    }


def order_flag_trace(data):
    for key, group in group_by(orders(data), customer_day).items():
        seen = set()
        for position, order in enumerate(group, 1):
            seen |= order.skus
            yield *order.id, *key, position, A in order.skus, B in order.skus, A in seen, B in seen


def promo_daily_funnel(data):
    for day, group in group_by(orders(data), lambda order: order.day).items():
        promo_skus = [
            held(orders) & PAIR for orders in group_by(group, customer_day).values()
        ]
        qualifying = list(iter_qualifying_orders(group))
        buyer_counts = (
            promo_skus.count({A}),
            promo_skus.count({B}),
            promo_skus.count(PAIR),
        )
        yield day, len(group), len(promo_skus), *buyer_counts, len(qualifying), sum(
            not o.skus & PAIR for o in qualifying
        )


def flag_expiry_timers(data, zone="Australia/Sydney"):
    flagged = [order for order in orders(data) if order.skus & PAIR]
    for (customer, day), group in group_by(
        flagged, lambda o: (o.customer, local_day(o, zone))
    ).items():
        start, end = (
            datetime.combine(day + timedelta(days), time(), ZoneInfo(zone)).astimezone(
                UTC
            )
            for days in (0, 1)
        )
        expires_at = end - timedelta(milliseconds=1)
        hours = (end - start) // timedelta(hours=1)
        expired = records(data)[-1].arrived > expires_at
        yield customer, day, group[0].arrived, expires_at, hours, held(
            group
        ) >= PAIR, expired


def flag_state_load(data):
    by_hour = group_by(
        records(data), lambda r: r.arrived.replace(minute=0, second=0, microsecond=0)
    )
    hour, state = min(by_hour, default=None), {}
    while by_hour and hour <= max(by_hour):
        oldest_open_day = (hour - timedelta(hours=1)).date()
        state = {
            key: flagged for key, flagged in state.items() if key[1] >= oldest_open_day
        }
        for record in by_hour.get(hour, []):
            key = customer_day(record)
            state[key] = state.get(key) or bool(record.customer and record.skus & PAIR)
        yield hour, len(state), sum(state.values())
        hour += timedelta(hours=1)


def qualified_customer_days(data):
    for key, group in _find_qualified_groups(archive(data)).items():
        first_arrivals = (
            min(order.arrived for order in group if sku in order.skus) for sku in (A, B)
        )
        yield *key, *first_arrivals, len(group), any(
            order.skus >= PAIR for order in group
        )


def promo_revocations(data):
    def purchase_key(order):
        order_number = order.root["order_number"]
        return order.customer, order.id if order_number is None else order_number

    is_voided = {
        purchase_key(order): order.root["status"] == "cancelled"
        or text(order.root, "payment_details", "status") == "declined"
        for order in archive(data)
    }
    for key, group in _find_qualified_groups(archive(data)).items():
        remaining_skus = held(
            order for order in group if not is_voided[purchase_key(order)]
        )
        if not remaining_skus >= PAIR:
            yield *key, A not in remaining_skus, B not in remaining_skus


def promo_return_rate(data):
    placed_orders = [
        order for order in archive(data) if order.root["status"] == "placed"
    ]
    by_customer_day = group_by(placed_orders, customer_day)
    outcomes = {}
    for (customer, day), group in by_customer_day.items():
        if day + timedelta(7) <= placed_orders[-1].day:
            segment = ("neither", "one", "both")[len(held(group) & PAIR)]
            returned = any(
                (customer, day + timedelta(offset)) in by_customer_day
                for offset in range(1, 8)
            )
            outcomes.setdefault((day, segment), []).append(returned)
    return [
        (*key, len(returned), sum(returned), sum(returned) / len(returned))
        for key, returned in outcomes.items()
    ]


def promo_shopper_day(data):
    def shopper_day_key(order):
        return order.customer, datetime.fromisoformat(order.root["created_at"]).date()

    sorted_orders = sorted(
        (o for o in archive(data) if o.created), key=lambda o: (o.created, o.id)
    )
    return [
        (*o.id, *shopper_day_key(o), o.created)
        for o in iter_qualifying_orders(sorted_orders, shopper_day_key)
    ]


def promo_rolling_24h(data):
    for customer, group in group_by(
        archive(data), lambda order: order.customer
    ).items():
        window = []
        for order in group:
            window = [
                o for o in (*window, order) if order.arrived - o.arrived < timedelta(1)
            ]
            if held(window) >= PAIR:
                same_day = held(o for o in window if o.day == order.day) >= PAIR
                yield *order.id, customer, order.arrived, same_day


def promo_clock_disagreements(data):
    def created_day_key(order):
        return order.customer, (order.created or order.arrived).date()

    arrival_keys = set(_find_qualified_groups(archive(data)))
    created_keys = set(_find_qualified_groups(archive(data), created_day_key))
    return [
        (*key, "arrival" if key in arrival_keys else "created")
        for key in arrival_keys ^ created_keys
    ]


def promo_cooldown(data):
    last_mailed = {}
    for customer, day in sorted(_find_qualified_groups(archive(data))):
        last_mailed_day = last_mailed.get(customer)
        mailed = last_mailed_day is None or (day - last_mailed_day).days >= 7
        if mailed:
            last_mailed[customer] = day
        yield customer, day, mailed, last_mailed_day


def promo_rules_backtest(data):
    for rule in usable_rules(data):
        matches = [
            (order.customer, day) for order, day in apply_rule(rule, archive(data))
        ]
        yield rule["rule_id"], len(dict(matches)), len(set(matches)), len(matches)


def same_day_event_pair(data):
    events = {
        (row["ts"], row["event_id"], row["user_id"], row["event_type"])
        for row in table(data, "events")
        if None not in (row["ts"], row["user_id"])
    }
    for (user, day), group in group_by(
        events, lambda event: (event[2], event[0].date())
    ).items():
        for event in group:
            if {other[3] for other in group if other[:2] <= event[:2]} >= {
                "view",
                "purchase",
            }:
                yield event[1], user, day, event[3]


def _baskets(data):
    return [
        group for group in group_by(archive(data), customer_day).values() if held(group)
    ]


def same_day_sku_pairs(data):
    baskets, baskets_by_pair = _baskets(data), {}
    sku_counts = Counter(sku for basket in baskets for sku in held(basket))
    for basket in baskets:
        for pair in combinations(sorted(held(basket)), 2):
            baskets_by_pair.setdefault(pair, []).append(basket)
    for (a, b), pair_baskets in baskets_by_pair.items():
        if len(pair_baskets) >= 3:
            split_count = sum(
                not any({a, b} <= order.skus for order in basket)
                for basket in pair_baskets
            )
            customer_count = len({basket[0].customer for basket in pair_baskets})
            lift = len(pair_baskets) * len(baskets) / (sku_counts[a] * sku_counts[b])
            yield a, b, len(pair_baskets), split_count, customer_count, lift


def same_day_frequent_bundles(data):
    baskets = [held(group) for group in _baskets(data)]

    def extend_itemset(itemset, supporting_baskets):
        candidates = (
            sku
            for basket in supporting_baskets
            for sku in basket
            if not itemset or sku > itemset[-1]
        )
        for sku, count in Counter(candidates).items():
            if count >= max(3, len(baskets) / 500):
                extended = [*itemset, sku]
                if itemset:
                    yield extended, len(extended), count, count / len(baskets)
                if len(extended) < 4:
                    yield from extend_itemset(
                        extended,
                        [basket for basket in supporting_baskets if sku in basket],
                    )

    return extend_itemset([], baskets)


def _assign_households(data):
    households = {order.customer: {order.customer} for order in archive(data)}
    first_customer_by_contact = {}
    for order in archive(data):
        email = (
            (text(order.root, "customer", "email") or "").strip(" ").encode().lower()
        )
        phone = re.sub("[^0-9]", "", text(order.root, "customer", "phone") or "")
        for contact in filter(None, (email, phone)):
            linked_customer = first_customer_by_contact.setdefault(
                contact, order.customer
            )
            merged = households[order.customer] | households[linked_customer]
            households.update(dict.fromkeys(merged, merged))
    return households


def linked_customer_accounts(data):
    return [
        (customer, min(group), len(group))
        for customer, group in _assign_households(data).items()
    ]


def promo_linked_accounts(data):
    households = _assign_households(data)
    for key, group in _find_qualified_groups(
        archive(data), lambda o: (min(households[o.customer]), o.day)
    ).items():
        accounts = {order.customer for order in group if order.skus & PAIR}
        yield *key, len(accounts), not _find_qualified_groups(group)


def approx_hot_customers(data):
    for day, group in group_by(orders(data), lambda order: order.day).items():
        for customer, count in Counter(order.customer for order in group).items():
            if count * 100 >= len(group):
                yield day, customer, count, len(group)


def promo_topic_audit(data):
    seen = set()
    for record in records(data, "promo_topic"):
        if not record.customer:
            verdict = "empty" if record.value is None else "bad_value"
        elif record.key != record.customer:
            verdict = "wrong_key"
        else:
            verdict = "repeat" if record.value in seen else "ok"
            seen.add(record.value)
        yield *record.id, verdict, record.customer


def promo_topic_lost_records(data):
    for key, (first, *_) in group_by(orders(data, "promo_topic"), customer_day).items():
        if not first.skus & PAIR:
            yield *key, first.arrived, *first.id


def topic_offset_audit(data):
    for partition, rows in group_by(
        table(data, "order_topic"), lambda r: r["partition_id"]
    ).items():
        offsets = sorted({row["log_offset"] for row in rows})
        gaps = [
            current - previous - 1
            for previous, current in pairwise(offsets)
            if current - previous > 1
        ]
        counts = len(offsets), len(rows) - len(offsets)
        yield partition, offsets[0], offsets[-1], *counts, sum(gaps), len(gaps), max(
            [0, *gaps]
        )


def consumer_group_lag(data):
    for (group, partition), commit in current_commits(data).items():
        offset = commit["next_offset"]
        pending_arrivals = [
            r.arrived
            for r in records(data)
            if r.id[0] == partition and r.id[1] >= offset
        ]
        oldest_arrival = min(pending_arrivals, default=None)
        yield group, partition, offset, commit["committed_at"], len(
            pending_arrivals
        ), oldest_arrival
