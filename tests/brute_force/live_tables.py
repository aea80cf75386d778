"""Reference implementations of the tables that streaming jobs maintain."""

from tests.brute_force.reading import (
    PAIR,
    get_amount,
    archive,
    customer_day,
    group_by,
    held,
    get_order_lines,
    orders,
    iter_qualifying_orders,
    records,
    text,
)


def _email(order):
    return (text(order.root, "customer", "email") or "").strip(" ")


def order_ingest_job(data):
    for order in orders(data):
        root = order.root
        yield (
            *order.id,
            order.arrived,
            order.customer,
            text(root, "order_number"),
            text(root, "status"),
            text(root, "customer", "email"),
            text(root, "shipping", "address", "country_code"),
            text(root, "payment_details", "status"),
            order.created,
            len(get_order_lines(root)),
            get_amount(root, "totals", "additional shipping"),
            get_amount(root, "totals", "grand"),
        )


def qualified_customer_days_stream(data):
    for key, group in group_by(orders(data), customer_day).items():
        if held(group) >= PAIR:
            yield *key, next(iter_qualifying_orders(group)).arrived, len(group), group[
                -1
            ].arrived


def feed_health_stream(data):
    by_hour = group_by(
        records(data), lambda r: r.arrived.replace(minute=0, second=0, microsecond=0)
    )
    for hour, group in by_hour.items():
        orders = [record for record in group if record.customer]
        undecodable = sum(record.payload is None for record in group)
        delayed = sum(
            (o.arrived - o.created).total_seconds() > 3600 for o in orders if o.created
        )
        undated = sum(order.created is None for order in orders)
        invalid = len(group) - undecodable - len(orders)
        yield hour, len(group), undecodable, invalid, len(orders), delayed, undated


def promo_half_pair_reminders(data):
    for (customer, day), group in group_by(orders(data), customer_day).items():
        missing_skus = PAIR - held(group)
        if len(missing_skus) == 1 and day < records(data)[-1].day:
            latest = [order for order in group if order.skus & PAIR][-1]
            yield customer, day, missing_skus.pop(), text(
                latest.root, "customer", "email"
            )


def order_current_upsert(data):
    versions = sorted(archive(data) + orders(data), key=lambda order: order.arrived)
    purchases = group_by(versions, lambda o: (o.customer, text(o.root, "order_number")))
    for key, group in purchases.items():
        if key[1] is not None:
            latest = group[-1]
            status = text(latest.root, "status")
            grand_total = get_amount(latest.root, "totals", "grand")
            yield *key, status, grand_total, latest.arrived, group[0].arrived


def customer_contact_upsert(data):
    for customer, group in group_by(
        archive(data) + orders(data), lambda o: o.customer
    ).items():
        candidates = [(o.created or o.arrived, _email(o)) for o in group if _email(o)]
        email_as_of = max((time for time, _ in candidates), default=None)
        email = min(
            (email for time, email in candidates if time == email_as_of), default=None
        )
        yield customer, email, email_as_of, max(order.arrived for order in group)


def order_resend_dedup_stream(data):
    by_dedup_key = group_by(orders(data), lambda order: (order.day, order.payload))
    return [
        (*first.id, first.customer, first.day) for first, *_ in by_dedup_key.values()
    ]


def promo_mailing_list(data):
    orders_with_email = [
        order for order in orders(data, "promo_topic") if _email(order)
    ]
    for key, (first, *_) in group_by(orders_with_email, customer_day).items():
        name = text(first.root, "customer", "first_name")
        order_number = text(first.root, "order_number")
        yield *key, _email(first), name, order_number
