"""Tests for clock-driven end-of-day state expiry, late-order catch-up and output reconciliation."""

import json
import time
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import timestamp_seconds

from pairday.jobs.reconcile import DISCREPANCY_SCHEMA, reconcile
from pairday.schemas import TABLE_SCHEMAS
from pairday.settings import Emit, Promotion
from pairday.sources.streams import LateOrders
from pairday.streaming.catch_up import CatchUpJob
from pairday.streaming.clock import RecordedClock, WallClock
from pairday.streaming.flag_state import ReleaseLog
from pairday.streaming.promotion import Feed, PromotionJob
from tests.brute_force.reading import A, B
from tests.compare import assert_rows_equal
from tests.made_up import timestamp_at, make_order_json, record
from tests.streams import Deployment, count_state_rows


@pytest.fixture
def shop(spark, tmp_path):
    return Deployment(spark, tmp_path / "shop")


@pytest.fixture
def other(spark, tmp_path):
    return Deployment(spark, tmp_path / "other")


def make_promotion_job(shop, **options):
    return PromotionJob(
        [Feed(shop.topic)], shop.sink, shop.path("quarantine"), **options
    )


def test_midnight_heartbeat_expires_flags_without_new_orders(spark, shop, other):
    release_log = ReleaseLog(shop.path("flags"))
    clock = RecordedClock(heartbeat=other.topic)
    promotion = Promotion(zone="Asia/Tokyo")
    job = make_promotion_job(
        shop, clock=clock, releases=release_log, promotion=promotion
    )
    midnight = timestamp_at(0, 15)

    shop.run(
        job,
        record(1, timestamp_at(0, 9), make_order_json("c1", A)),
        record(2, timestamp_at(0), make_order_json("c2", B)),
    )
    before = shop.run(job, record(3, timestamp_at(0, 14.9), make_order_json("c1", B)))
    other.land((0, 1, midnight, None, None))
    after = shop.run(job)
    shop.forget_last_commit()
    shop.run(job, record(4, timestamp_at(0, 15.1), make_order_json("c2", A)))

    assert [count_state_rows(query, "stateStoreSave") for query in (before, after)] == [
        2,
        0,
    ]
    assert shop.published_offsets() == [3]
    expiry = midnight - timedelta(milliseconds=1)
    assert_rows_equal(
        release_log.released(spark),
        [("c1", True, True, expiry), ("c2", None, True, expiry)],
    )
    assert_rows_equal(release_log.held(spark), [(midnight, 0)])


class AcceleratedWallClock(WallClock):
    """Wall clock that advances one day per second of real time."""

    def __init__(self):
        self._start = time.time()

    def now(self):
        return timestamp_seconds(
            (super().now().cast("double") - self._start + 1) * 86_400
        )


def test_wall_clock_expires_flags_when_feed_is_idle(spark, shop):
    release_log = ReleaseLog(shop.path("flags"))
    shop.land(record(1, timestamp_at(0), make_order_json("c1", A)))
    job = make_promotion_job(shop, clock=AcceleratedWallClock(), releases=release_log)

    query = job.start(spark, replace(shop.settings, trigger_interval="0 seconds"))
    deadline = time.time() + 120
    try:
        while not query.awaitTermination(0.2) and time.time() < deadline:
            if query.lastProgress and not count_state_rows(query, "stateStoreSave"):
                break
    finally:
        query.stop()

    assert count_state_rows(query, "stateStoreSave") == 0
    assert_rows_equal(
        release_log.released(spark).drop("expires_at"), [("c1", True, None)]
    )


@pytest.mark.parametrize(
    ("emit", "missed"),
    [
        (Emit.ALL, [(2, "late"), (3, "unlocked"), (4, "late"), (6, "late")]),
        (Emit.FIRST, [(2, "late"), (6, "late")]),
    ],
)
def test_catch_up_publishes_missed_orders_without_duplicates(shop, other, emit, missed):
    promotion = Promotion(emit=emit)
    live_job = make_promotion_job(shop, promotion=promotion)
    sink = replace(shop.sink, writer="late-")
    catch_up_job = CatchUpJob(
        LateOrders(live_job.quarantine), shop.topic, sink, shop.path("taken"), promotion
    )
    order_args = [
        ("c3", A),
        ("c1", A),
        ("c1", B),
        ("c1",),
        ("c2", A, B),
        ("c2", A, B),
        ("c3", B),
    ]
    orders = [
        record(n, timestamp_at(0, n), make_order_json(*args))
        for n, args in enumerate(order_args)
    ]

    shop.run(
        live_job, orders[1], orders[3], orders[5], record(8, timestamp_at(20), "{}")
    )
    shop.run(live_job, record(9, timestamp_at(20), "{}"))
    shop.run(live_job, orders[2], orders[4], orders[6])
    other.run(catch_up_job)
    other.forget_last_commit()
    shop.run(live_job, orders[0], orders[2])
    other.run(catch_up_job)
    other.run(catch_up_job)

    published_df = shop.table(
        "published", "log_offset long, outcome string, record_value string"
    )
    expected = [
        (n, outcome, json.dumps(make_order_json(*order_args[n])))
        for n, outcome in [(5, None), *missed]
    ]
    assert_rows_equal(published_df, expected)


def test_reconcile_classifies_discrepancies_and_quarantines_malformed_records(
    spark, shop
):
    missing, duplicate, matched, unexpected = (
        make_order_json(f"c{n}", "x", "y"[: 3 - n]) for n in range(4)
    )
    source_rows = [
        record(n, timestamp_at(0), p)
        for n, p in enumerate([missing, missing, duplicate, matched, unexpected])
    ]
    values = [
        json.dumps(p).encode()
        for p in (missing, duplicate, duplicate, matched, unexpected)
    ]
    sink_rows = [
        (0, n, timestamp_at(0), None, value)
        for n, value in enumerate([*values, None, b'"cut'])
    ]

    reconcile(
        spark.createDataFrame(source_rows * 2, TABLE_SCHEMAS["order_topic"]),
        spark.createDataFrame(sink_rows * 2, TABLE_SCHEMAS["promo_topic"]),
        shop.path("differences"),
        shop.path("quarantine"),
        Promotion("x", "y"),
    )

    assert_rows_equal(
        shop.table("differences", DISCREPANCY_SCHEMA).drop("customer_number"),
        [
            (missing, 2, 1, "missing"),
            (duplicate, 1, 2, "repeated"),
            (unexpected, 0, 1, "unexpected"),
        ],
    )
    assert_rows_equal(
        shop.table("quarantine", "reason string"), [("no_value",), ("bad_literal",)]
    )
