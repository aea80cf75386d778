"""Tests for crash recovery, late data and state eviction in the remaining streaming jobs."""

import json
from datetime import date

import pytest

from pairday.schemas import TABLE_SCHEMAS
from pairday.sinks.tables import append_batch
from pairday.streaming.created_days import CreatedDayJob
from pairday.streaming.first_of_day import MailingJob, ResendDedupJob
from pairday.streaming.ingest import IngestJob
from pairday.streaming.live_totals import FeedHealthJob, QualifiedDaysJob
from pairday.streaming.reminders import REMINDER_SCHEMA, ReminderJob
from pairday.streaming.rules import RulesJob
from pairday.streaming.upserts import ContactsJob, CurrentOrdersJob
from tests.brute_force.reading import A, B
from tests.compare import assert_rows_equal
from tests.made_up import timestamp_at, make_order_json, record, write_rows
from tests.streams import Deployment, get_cache_sizes, count_state_rows

DAY_0 = date(2024, 3, 29)
DAY_1 = date(2024, 3, 30)


@pytest.fixture
def shop(spark, tmp_path):
    return Deployment(spark, tmp_path)


def crash_and_recover(shop, job):
    shop.forget_last_commit()
    shop.run(job)


def test_ingest_writes_each_record_exactly_once_even_if_days_late(spark, shop):
    job = IngestJob(shop.topic, shop.path("orders"), shop.path("quarantine"))
    totals = {"additional shipping": "2.5", "grand": "n/a"}
    first_record = record(5, timestamp_at(4), make_order_json("c1", A, totals=totals))

    shop.run(job, first_record, record(6, timestamp_at(4), "{}"))
    crash_and_recover(shop, job)
    shop.run(job, record(7, timestamp_at(5), make_order_json("c2")))
    shop.run(job, first_record, record(1, timestamp_at(0), make_order_json("c3")))

    orders_df = spark.read.parquet(job.table)
    assert_rows_equal(
        orders_df.selectExpr(
            "log_offset", "order_day", "products.sku", "totals.additional_shipping"
        ),
        [
            (5, timestamp_at(4).date(), [A], 2.5),
            (7, timestamp_at(5).date(), [], None),
            (1, DAY_0, [], None),
        ],
    )
    assert_rows_equal(
        shop.table("quarantine", "log_offset long, reason string"), [(6, "no_customer")]
    )


def test_qualified_days_deduplicates_orders_and_evicts_closed_days(spark, shop):
    job = QualifiedDaysJob(shop.topic, shop.path("days"))
    second_record = record(2, timestamp_at(0, 10), make_order_json("c1", B))

    shop.land(
        record(1, timestamp_at(0, 9), make_order_json("c1", A)),
        second_record,
        time=timestamp_at(0, 10),
    )
    shop.run(job)
    crash_and_recover(shop, job)
    assert_rows_equal(
        job.read(spark), [("c1", DAY_0, timestamp_at(0, 10), 2, timestamp_at(0, 10))]
    )
    shop.land(
        second_record,
        record(3, timestamp_at(0, 11), make_order_json("c1")),
        time=timestamp_at(0, 11),
    )
    shop.run(job, record(4, timestamp_at(1), "{}"))
    query = shop.run(job, record(5, timestamp_at(1, 13), make_order_json("c2")))

    assert_rows_equal(
        job.read(spark), [("c1", DAY_0, timestamp_at(0, 10), 3, timestamp_at(0, 11))]
    )
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1]


def test_qualified_days_counts_orders_stored_two_days_late(spark, shop):
    job = QualifiedDaysJob(shop.topic, shop.path("days"))

    shop.run(
        job,
        record(1, timestamp_at(0, 9), make_order_json("c1", A)),
        record(4, timestamp_at(2), "{}"),
    )
    shop.run(job, record(5, timestamp_at(2), "{}"))
    late_records = record(2, timestamp_at(0, 8), make_order_json("c1", B)), record(
        3, timestamp_at(0), make_order_json("c2", A, B)
    )
    shop.run(job, *late_records)

    expected = [
        ("c1", DAY_0, timestamp_at(0, 9), 2, timestamp_at(0, 9)),
        ("c2", DAY_0, timestamp_at(0), 1, timestamp_at(0)),
    ]
    assert_rows_equal(job.read(spark), expected)


def test_backlog_keeps_dedup_state_bounded_without_dropping_records(spark, shop):
    job = FeedHealthJob(shop.topic, shop.path("health"))

    shop.run(job, *(record(day, timestamp_at(day), "[]") for day in range(1, 31)))
    query = shop.run(
        job, record(0, timestamp_at(0), "[]"), record(30, timestamp_at(30), "[]")
    )
    shop.run(job, record(99, timestamp_at(-50), "[]"))

    assert (
        count_state_rows(query, "dedupeWithinWatermark") == shop.topic.repeat_days + 1
    )
    assert_rows_equal(job.read(spark).groupBy().sum("records"), [(32,)])


def test_feed_health_updates_hourly_totals_without_double_counting(spark, shop):
    job = FeedHealthJob(shop.topic, shop.path("health"))
    delayed_record = record(
        1,
        timestamp_at(0, 9.1),
        make_order_json("c1", created_at="2024-03-29T01:00:00Z"),
    )

    shop.run(job, delayed_record)
    crash_and_recover(shop, job)
    shop.run(
        job,
        delayed_record,
        record(2, timestamp_at(0, 9.5), "[]"),
        (0, 3, timestamp_at(0, 10), None, None),
    )

    assert_rows_equal(
        job.read(spark),
        [
            (timestamp_at(0, 9), 2, 0, 1, 1, 1, 0),
            (timestamp_at(0, 10), 1, 1, 0, 0, 0, 0),
        ],
    )


def test_feed_health_counts_records_stored_days_late(spark, shop):
    job = FeedHealthJob(shop.topic, shop.path("health"))

    shop.run(job, record(1, timestamp_at(0), "[]"), record(3, timestamp_at(4), "[]"))
    shop.run(job, record(4, timestamp_at(4), "[]"))
    shop.run(job, record(2, timestamp_at(0), "[]"))

    assert_rows_equal(
        job.read(spark).select("hour_start", "records"),
        [(timestamp_at(0), 2), (timestamp_at(4), 2)],
    )


def test_reminder_is_emitted_once_any_record_from_later_day_arrives(spark, tmp_path):
    shop = Deployment(spark, tmp_path, lateness="0 seconds")
    job = ReminderJob(shop.topic, shop.path("reminders"), shop.path("late"))

    shop.run(
        job,
        record(
            1, timestamp_at(0, 9), make_order_json("c1", A, email="old@example.org")
        ),
    )
    shop.run(
        job,
        record(
            2, timestamp_at(0, 23.99), make_order_json("c1", A, email="new@example.org")
        ),
    )
    assert_rows_equal(shop.table("reminders", REMINDER_SCHEMA), [])
    shop.run(job, (0, 3, timestamp_at(1, 0), None, None))
    crash_and_recover(shop, job)
    shop.run(job, record(4, timestamp_at(1, 1), make_order_json("c1", B)))
    shop.run(
        job,
        record(0, timestamp_at(0, 8), make_order_json("c1", B)),
        record(5, timestamp_at(1), make_order_json("c2", B)),
    )

    assert_rows_equal(
        shop.table("reminders", REMINDER_SCHEMA), [("c1", DAY_0, B, "new@example.org")]
    )
    assert_rows_equal(
        shop.table("late", "log_offset long, order_day date"), [(0, DAY_0)]
    )


def test_resend_dedup_state_survives_restart_and_expires_when_day_closes(shop):
    job = ResendDedupJob(shop.topic, shop.path("kept"), shop.path("quarantine"))
    payload_a = make_order_json("c1", A)
    payload_b = make_order_json("c1", B)

    shop.run(
        job,
        record(2, timestamp_at(0, 10), payload_a),
        record(1, timestamp_at(0, 9), payload_a),
    )
    crash_and_recover(shop, job)
    shop.run(
        job,
        record(3, timestamp_at(0, 11), payload_a),
        record(4, timestamp_at(0, 11), payload_b),
        record(5, timestamp_at(1), payload_a),
    )
    query = shop.run(job, record(6, timestamp_at(1, 13), payload_a))
    shop.run(job, record(0, timestamp_at(0, 8), payload_b))

    deduplicated_df = shop.table("kept", "log_offset long, payload string")
    assert_rows_equal(deduplicated_df, [(1, payload_a), (4, payload_b), (5, payload_a)])
    assert_rows_equal(
        shop.table("quarantine", "reason string, payload string"), [("late", payload_b)]
    )
    assert count_state_rows(query, "stateStoreSave") == 1


def test_mailing_sends_no_duplicate_email_after_restart(shop):
    def make_published_record(offset, timestamp, email):
        return (
            0,
            offset,
            timestamp,
            None,
            json.dumps(make_order_json("c1", email=email)).encode(),
        )

    job = MailingJob(shop.topic, shop.path("outbox"), shop.path("set_aside"))

    shop.run(
        job,
        make_published_record(1, timestamp_at(0, 8), " "),
        make_published_record(2, timestamp_at(0, 9), "first@example.org"),
    )
    crash_and_recover(shop, job)
    shop.run(job, make_published_record(0, timestamp_at(0, 8.5), "lagging@example.org"))
    shop.run(
        job,
        make_published_record(3, timestamp_at(0, 10), "b@example.org"),
        make_published_record(4, timestamp_at(1), "c@example.org"),
    )

    outbox_df = shop.table("outbox", "mail_day date, email string")
    assert_rows_equal(
        outbox_df, [(DAY_0, "first@example.org"), (DAY_1, "c@example.org")]
    )
    assert_rows_equal(
        shop.table("set_aside", "log_offset long, reason string"), [(1, "no_email")]
    )


@pytest.fixture
def archive(shop):
    customer = {"customer_number": "c1", "email": "archived@example.org"}
    order = {"arrived_at": timestamp_at(-9), "status": "placed", "customer": customer}
    rows = [order | {"message_id": 1, "order_number": "n1"}, order | {"message_id": 2}]
    write_rows(shop.folder / "archive.parquet", TABLE_SCHEMAS["order_history"], rows)
    return shop.path("archive.parquet")


def test_stale_order_version_does_not_overwrite_newer_version(spark, shop, archive):
    job = CurrentOrdersJob(
        shop.topic, archive, shop.path("purchases"), shop.path("set_aside")
    )

    shop.run(
        job,
        record(
            2,
            timestamp_at(0, 10),
            make_order_json("c1", order_number="n1", status="shipped"),
        ),
    )
    crash_and_recover(shop, job)
    shop.run(
        job,
        record(
            1,
            timestamp_at(0, 9.5),
            make_order_json("c1", order_number="n1", status="packed"),
        ),
        record(3, timestamp_at(0, 11), make_order_json("c1")),
    )

    assert_rows_equal(
        job.read(spark),
        [("c1", "n1", "shipped", None, timestamp_at(0, 10), timestamp_at(-9))],
    )
    assert_rows_equal(shop.table("set_aside/archive", "message_id long"), [(2,)])
    assert_rows_equal(shop.table("set_aside/stream", "log_offset long"), [(3,)])


def test_late_arriving_stale_order_does_not_overwrite_contact_email(
    spark, shop, archive
):
    job = ContactsJob(shop.topic, archive, shop.path("contacts"))
    stale_payload = make_order_json(
        "c1", email="stale@example.org", created_at="2024-03-25T00:00:00Z"
    )

    shop.run(
        job,
        record(1, timestamp_at(0), make_order_json("c1", email=" New@example.org ")),
    )
    crash_and_recover(shop, job)
    shop.run(
        job,
        record(2, timestamp_at(1), stale_payload),
        record(3, timestamp_at(2), make_order_json("c1")),
    )

    assert_rows_equal(
        job.read(spark), [("c1", "New@example.org", timestamp_at(0), timestamp_at(2))]
    )


def test_customer_current_day_survives_restart_and_long_inactivity(shop):
    def make_order_record(offset, arrival_day, created_day, *skus):
        payload = make_order_json(
            "c1", *skus, created_at=timestamp_at(created_day).isoformat()
        )
        return record(offset, timestamp_at(arrival_day), payload)

    job = CreatedDayJob(
        shop.topic, shop.sink, shop.path("late"), shop.path("quarantine")
    )

    shop.run(job, make_order_record(1, 1, 1, A))
    crash_and_recover(shop, job)
    shop.run(
        job,
        make_order_record(2, 90, 0, A, B),
        make_order_record(3, 90, 1, B),
        make_order_record(4, 90, 2),
        make_order_record(5, 90, 1),
    )

    assert shop.published_offsets() == [3]
    assert_rows_equal(
        shop.table("late", "log_offset long, outcome string"),
        [(2, "late"), (5, "late")],
    )


def test_extreme_created_at_timestamps_do_not_fail_job(shop):
    timestamps = [
        "0001-01-01T00:00:00+10:00",
        "9999-12-31T23:59:59-05:00",
        "1970-01-01T00:00:00Z",
    ]
    records = [
        record(offset, timestamp_at(0), make_order_json("c1", A, B, created_at=ts))
        for offset, ts in enumerate(timestamps)
    ]
    job = CreatedDayJob(
        shop.topic, shop.sink, shop.path("late"), shop.path("quarantine")
    )

    shop.run(job, *records)

    assert shop.published_offsets() == [0, 1]


def test_each_rule_evicts_state_at_local_midnight(shop, caplog):
    rules = [
        (1, A, B, "UTC", "all", None, None),
        (2, "x", "y", "Asia/Tokyo", "first", None, None),
        (3, A, B, "Nowhere/Depot", "all", None, None),
    ]
    write_rows(shop.folder / "rules.parquet", TABLE_SCHEMAS["promo_rules"], rules)
    job = RulesJob(
        shop.topic, shop.path("rules.parquet"), shop.sink, shop.path("quarantine")
    )
    after_tokyo_midnight = timestamp_at(0, 17)

    first_query = shop.run(
        job,
        record(1, timestamp_at(0, 9), make_order_json("c1", A, "x")),
        record(2, timestamp_at(0, 9), make_order_json("c2", "x")),
        record(3, after_tokyo_midnight, make_order_json("c3")),
    )
    second_query = shop.run(
        job,
        record(4, timestamp_at(0, 18), make_order_json("c1", B, "y")),
        record(5, timestamp_at(0, 19), make_order_json("c1")),
    )

    assert_rows_equal(
        shop.table("published", "rule_id long, log_offset long"), [(1, 4), (1, 5)]
    )
    # Customer state holds three rows throughout. Rule-day state starts with three rows; the
    # second batch evicts the two that expired at midnight in Tokyo and adds one.
    for query, expected_counts in (
        (first_query, [3, 3]),
        (second_query, [3 - 2 + 1, 3]),
    ):
        state_operators = (
            s
            for s in query.lastProgress.stateOperators
            if s.operatorName == "stateStoreSave"
        )
        assert (
            sorted(state.numRowsTotal for state in state_operators) == expected_counts
        )
    assert "rule 3 is not used: unknown_zone" in caplog.text


def test_out_of_order_record_completes_rule_only_within_its_local_day(shop):
    rules = [(1, A, B, "Asia/Tokyo", "all", None, None)]
    write_rows(shop.folder / "rules.parquet", TABLE_SCHEMAS["promo_rules"], rules)
    job = RulesJob(
        shop.topic, shop.path("rules.parquet"), shop.sink, shop.path("quarantine")
    )
    before_midnight = timestamp_at(0, 14.9)
    after_midnight = timestamp_at(0, 15.1)

    shop.run(job, record(1, timestamp_at(0, 15.5), make_order_json("c1", B)))
    shop.run(job, record(2, after_midnight, make_order_json("c1", A), partition=1))
    shop.run(job, record(3, before_midnight, make_order_json("c1"), partition=2))

    assert shop.published_offsets() == [2]


def test_late_order_is_quarantined_and_counts_only_for_open_rule_days(shop):
    timezones = {1: "UTC", 2: "America/Los_Angeles"}
    rules = [
        (rule_id, A, B, timezone, "first", None, None)
        for rule_id, timezone in timezones.items()
    ]
    write_rows(shop.folder / "rules.parquet", TABLE_SCHEMAS["promo_rules"], rules)
    job = RulesJob(
        shop.topic, shop.path("rules.parquet"), shop.sink, shop.path("quarantine")
    )
    repeated_payload = make_order_json("c1", A, B)
    new_payload = make_order_json("c2", A, B)

    shop.run(
        job,
        record(1, timestamp_at(0), repeated_payload),
        record(4, timestamp_at(2, 3), make_order_json("c3")),
    )
    shop.run(job, record(5, timestamp_at(2, 3), make_order_json("c3")))
    shop.run(
        job,
        record(2, timestamp_at(0, 13), repeated_payload),
        record(3, timestamp_at(1, 20), new_payload),
    )

    published_df = shop.table("published", "rule_id long, log_offset long")
    assert_rows_equal(published_df, [(1, 1), (2, 1), (2, 3)])
    quarantined_df = shop.table(
        "quarantine", "reason string, payload string, closed_until timestamp"
    )
    assert_rows_equal(
        quarantined_df,
        [
            ("late", repeated_payload, timestamp_at(2, 2)),
            ("late", new_payload, timestamp_at(2, 2)),
        ],
    )


def test_order_is_cached_once_when_published_by_multiple_rules(shop, monkeypatch):
    rule_ids = range(30)
    offsets = range(20)
    padding_size = 50_000
    rules = [(rule_id, A, B, "UTC", "all", None, None) for rule_id in rule_ids]
    write_rows(shop.folder / "rules.parquet", TABLE_SCHEMAS["promo_rules"], rules)
    job = RulesJob(
        shop.topic, shop.path("rules.parquet"), shop.sink, shop.path("quarantine")
    )
    existing_caches = get_cache_sizes(shop.spark)
    cache_sizes = {}

    def append_and_measure_cache(*args, **kwargs):
        append_batch(*args, **kwargs)
        cache_sizes.update(get_cache_sizes(shop.spark))

    monkeypatch.setattr("pairday.sinks.topics.append_batch", append_and_measure_cache)
    # Pad the synthetic order so that its payload dominates the cache size.
    payload = make_order_json("c1", A, B, note="x" * padding_size)
    shop.run(job, *(record(offset, timestamp_at(0), payload) for offset in offsets))

    published_df = shop.table("published", "rule_id long, log_offset long")
    assert_rows_equal(
        published_df, [(rule_id, offset) for rule_id in rule_ids for offset in offsets]
    )
    assert (
        0
        < sum(cache_sizes[cache] for cache in cache_sizes.keys() - existing_caches)
        < 2 * len(offsets) * padding_size
    )
