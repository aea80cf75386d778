"""Test the production job across micro-batches, restarts and failures."""

import base64
import gzip
import json
import os
from dataclasses import dataclass, replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pairday.schemas import SAVED_FLAGS_SCHEMA, TABLE_SCHEMAS
from pairday.settings import Emit, Promotion, ValueFormat
from pairday.sinks.topics import Sink
from pairday.sources.commits import resume_folder_topic
from pairday.sources.streams import TextFolder
from pairday.streaming.flag_state import export_flags
from pairday.streaming.promotion import Feed, PromotionJob
from tests.brute_force.reading import A, B
from tests.compare import assert_rows_equal
from tests.made_up import timestamp_at, make_order_json, record, write_rows
from tests.streams import Deployment, count_state_rows


@pytest.fixture
def shop(spark, tmp_path):
    return Deployment(spark, tmp_path)


def make_promotion_job(deployment, source=None, **options):
    return PromotionJob(
        [Feed(source or deployment.topic)],
        deployment.sink,
        deployment.path("quarantine"),
        **options,
    )


@dataclass
class FailingSink:
    sink: Sink
    after_publishing: bool

    def publish(self, records_df, order_by, batch_id):
        if self.after_publishing:
            self.sink.publish(records_df, order_by, batch_id)
        raise OSError("the sink is down")


def test_order_completing_pair_is_published_unchanged(shop):
    second_order = json.dumps(
        json.loads(make_order_json("c1", B, order_number="n1")), indent=2
    )
    first_order = make_order_json("c1", "other", A, order_number="n1")

    shop.run(
        make_promotion_job(shop),
        record(1, timestamp_at(0, 9), first_order),
        record(2, timestamp_at(0, 10), second_order),
    )

    published_df = shop.table("published", "record_key binary, record_value binary")
    assert_rows_equal(published_df, [(b"c1", json.dumps(second_order).encode())])


@pytest.mark.parametrize(
    ("emit", "offsets"), [(Emit.ALL, [3, 4, 6, 8]), (Emit.FIRST, [3, 8])]
)
def test_flags_persist_across_restarts_and_expire_at_end_of_day(shop, emit, offsets):
    job = make_promotion_job(shop, promotion=Promotion(emit=emit))
    order_a = make_order_json("c1", A)
    order_b = make_order_json("c1", B)
    order_ab = make_order_json("c1", A, B)
    completing_record = record(3, timestamp_at(0, 10), order_b)

    shop.run(
        job,
        record(1, timestamp_at(0, 9), order_a),
        record(2, timestamp_at(0, 9), make_order_json("c2", B)),
    )
    shop.run(job, completing_record)
    shop.run(
        job, completing_record, record(4, timestamp_at(0, 10), make_order_json("c1"))
    )
    shop.run(
        job,
        record(6, timestamp_at(0, 23.9), order_ab),
        record(7, timestamp_at(1, 0), order_b),
    )
    shop.run(job, record(8, timestamp_at(1, 5), order_a))
    last_query = shop.run(job, record(9, timestamp_at(1, 6), make_order_json("c2", A)))

    assert shop.published_offsets() == offsets
    assert count_state_rows(last_query, "stateStoreSave") == 2


@pytest.mark.parametrize(("emit", "offsets"), [(Emit.ALL, [2, 3]), (Emit.FIRST, [2])])
def test_lagging_partition_does_not_drop_or_duplicate_promotions(shop, emit, offsets):
    job = make_promotion_job(shop, promotion=Promotion(emit=emit))

    shop.run(job, record(1, timestamp_at(0, 10), make_order_json("c1", B)))
    shop.run(
        job, record(2, timestamp_at(0, 9.8), make_order_json("c1", A), partition=1)
    )
    shop.run(
        job, record(3, timestamp_at(0, 9.9), make_order_json("c1", B), partition=1)
    )

    assert shop.published_offsets() == offsets


def test_flags_persist_until_end_of_25_hour_dst_day(shop):
    job = make_promotion_job(shop, promotion=Promotion(zone="Australia/Sydney"))
    day_start = timestamp_at(8, 13)
    day_end = timestamp_at(9, 14)

    shop.run(job, record(1, day_start, make_order_json("c1", A)))
    shop.run(job, record(2, day_end - timedelta(minutes=1), make_order_json("c2")))
    shop.run(
        job,
        record(3, day_end - timedelta(milliseconds=1), make_order_json("c1", B)),
        record(4, day_end, make_order_json("c1", B)),
    )

    assert shop.published_offsets() == [3]


@pytest.mark.parametrize("after_publishing", [False, True])
def test_output_is_exactly_once_after_mid_batch_failure(shop, after_publishing):
    job = make_promotion_job(shop)
    shop.run(job, record(1, timestamp_at(0, 9), make_order_json("c1", A)))
    batch = record(2, timestamp_at(0, 10), make_order_json("c1", B)), record(
        3, timestamp_at(0, 10), "made-up junk"
    )

    with pytest.raises(StreamingQueryException, match="the sink is down"):
        shop.run(replace(job, sink=FailingSink(shop.sink, after_publishing)), *batch)
    shop.run(job)
    shop.run(job, record(4, timestamp_at(0, 11), make_order_json("c1")))

    assert shop.published_offsets() == [2, 4]
    assert_rows_equal(
        shop.table("quarantine", "log_offset long, reason string"), [(3, "not_json")]
    )


@dataclass
class CacheEvictingSink:
    """Sink that evicts all cached blocks before publishing to simulate executor loss."""

    sink: Sink

    def publish(self, records_df, order_by, batch_id):
        sc = records_df.sparkSession.sparkContext
        block_manager_master = (
            sc._jvm.org.apache.spark.SparkEnv.get().blockManager().master()
        )
        for rdd_id in sc._jsc.getPersistentRDDs():
            block_manager_master.removeRdd(rdd_id, True)
        self.sink.publish(records_df, order_by, batch_id)


def test_batch_is_recomputed_identically_after_cache_eviction(shop):
    job = replace(make_promotion_job(shop), sink=CacheEvictingSink(shop.sink))
    completing_record = record(2, timestamp_at(0, 10), make_order_json("c1", B))

    shop.run(job, record(1, timestamp_at(0, 9), make_order_json("c1", A)))
    shop.run(job, completing_record, completing_record)
    shop.run(
        job, completing_record, record(3, timestamp_at(0, 11), make_order_json("c1"))
    )

    assert shop.published_offsets() == [2, 3]


def test_orders_can_be_published_compressed(shop):
    shop.sink = replace(shop.sink, value_format=ValueFormat.GZIP)
    shop.run(
        make_promotion_job(shop),
        record(1, timestamp_at(0), make_order_json("c1", A, B)),
    )

    (value,) = shop.table("published", "record_value binary").first()
    assert gzip.decompress(value).decode() == make_order_json("c1", A, B)


def test_late_order_is_quarantined_after_state_eviction(shop, caplog):
    job = make_promotion_job(shop)
    late_order = make_order_json("c1", A, B)

    shop.run(job, record(5, timestamp_at(3), make_order_json("c2")))
    shop.run(job, record(6, timestamp_at(3), make_order_json("c2")))
    shop.run(
        job,
        record(1, timestamp_at(0), late_order),
        record(7, timestamp_at(3), make_order_json("c2", A, B)),
    )

    quarantined_df = shop.table(
        "quarantine", "log_offset long, reason string, payload string"
    )
    assert_rows_equal(quarantined_df, [(1, "late", late_order)])
    assert shop.published_offsets() == [7]
    assert "too late" in caplog.text


def test_records_are_published_in_arrival_order_per_customer(shop):
    arrivals = [
        (offset, timestamp_at(0, offset // 7 / 10), f"c{offset % 3 // 2}")
        for offset in range(600)
    ]
    records = [
        record(offset, arrived_at, make_order_json(customer, A, B))
        for offset, arrived_at, customer in arrivals
    ]

    shop.run(make_promotion_job(shop), *reversed(records))

    files = sorted(shop.folder.glob("published/batch=*/*.parquet"))
    published_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    for customer in ("c0", "c1"):
        offsets = [
            row["log_offset"]
            for row in published_rows
            if row["record_key"] == customer.encode()
        ]
        assert offsets == [
            offset
            for offset, _, record_customer in arrivals
            if record_customer == customer
        ]


def test_rejects_output_written_under_another_checkpoint(shop):
    shop.run(
        make_promotion_job(shop),
        record(1, timestamp_at(0), make_order_json("c1", A, B)),
    )
    shop.settings = replace(shop.settings, checkpoint=shop.path("another_checkpoint"))

    with pytest.raises(
        StreamingQueryException, match="written under another checkpoint"
    ):
        shop.run(make_promotion_job(shop))


def test_flag_state_migrates_between_deployments(spark, tmp_path):
    old_deployment = Deployment(spark, tmp_path / "old")
    new_deployment = Deployment(spark, tmp_path / "new")
    old_deployment.run(
        make_promotion_job(old_deployment),
        record(1, timestamp_at(0), make_order_json("c2", A)),
        record(2, timestamp_at(1), make_order_json("c1", A)),
    )
    export_flags(
        spark, old_deployment.settings.checkpoint, old_deployment.path("flags")
    )
    end_of_day = timestamp_at(2, 0) - timedelta(milliseconds=1)
    assert_rows_equal(
        old_deployment.table("flags", SAVED_FLAGS_SCHEMA),
        [("c1", True, None, end_of_day)],
    )

    job = make_promotion_job(new_deployment, saved_flags=old_deployment.path("flags"))
    new_deployment.run(job, record(3, timestamp_at(1, 13), make_order_json("c2", B)))
    flags_saved_after_start = [("c2", True, True, end_of_day)]
    write_rows(
        old_deployment.folder / "flags" / "later.parquet",
        SAVED_FLAGS_SCHEMA,
        flags_saved_after_start,
    )
    new_deployment.run(
        job,
        record(4, timestamp_at(1, 14), make_order_json("c1", B)),
        record(5, timestamp_at(1, 14), make_order_json("c2")),
        record(6, timestamp_at(1, 15), make_order_json("c1", A)),
        record(7, timestamp_at(2, 1), make_order_json("c1", B)),
    )

    published_df = new_deployment.table(
        "published", "log_offset long, needs_saved_flags boolean"
    )
    assert_rows_equal(published_df, [(4, True), (6, False)])


def test_committed_offsets_apply_only_on_first_start(spark, shop, caplog):
    def make_job_from_commits(*commits):
        commits_df = spark.createDataFrame(commits, TABLE_SCHEMAS["offset_commits"])
        return make_promotion_job(
            shop,
            resume_folder_topic(shop.topic, commits_df, "g", shop.settings.checkpoint),
        )

    order_ab = make_order_json("c1", A, B)
    shop.land(
        record(1, timestamp_at(0), order_ab),
        record(2, timestamp_at(0), order_ab),
        record(11, timestamp_at(0), order_ab, partition=1),
    )
    shop.run(make_job_from_commits(("g", 0, 2, timestamp_at(0))))
    shop.land(
        record(3, timestamp_at(0, 13), order_ab),
        record(12, timestamp_at(0, 13), order_ab, partition=1),
    )
    shop.run(make_job_from_commits(("g", 0, 99, timestamp_at(1))))

    assert shop.published_offsets() == [2, 3, 12]
    assert "g has no commit for partitions [1]" in caplog.text


def test_legacy_keys_publish_null_records_and_report_counts(shop):
    keyless_order = json.dumps({"products": [{"sku": A}]})
    shop.sink = replace(shop.sink, value_format=ValueFormat.RAW)

    shop.run(
        make_promotion_job(shop, legacy_keys=True, report=shop.path("report")),
        record(1, timestamp_at(0), keyless_order),
        record(2, timestamp_at(0), make_order_json("", B)),
        record(3, timestamp_at(0), "made-up junk"),
        (0, 4, timestamp_at(0), None, b"$"),
    )

    published_df = shop.sink.read(shop.spark, "log_offset long")
    assert_rows_equal(published_df, [(2, "", make_order_json("", B)), (3, None, None)])
    assert_rows_equal(
        shop.table("report", "records long, dropped long, keyless long"), [(4, 1, 2)]
    )


def test_text_files_are_read_once_and_invalid_lines_keep_line_numbers(shop):
    def add_file(name, hour, *lines):
        file = shop.folder / "topic" / name
        file.write_bytes(b"".join(lines))
        os.utime(file, (timestamp_at(0, hour).timestamp(),) * 2)

    order_a, order_b = (
        base64.b64encode(make_order_json("c1", sku).encode()) for sku in (A, B)
    )
    job = make_promotion_job(shop, TextFolder(shop.topic.path))

    add_file("b 1+1%.txt", 9, order_b, b"\r\n\r ", order_b, b"\n", order_b)
    add_file("a.txt", 9, order_a, b"\n")
    add_file("empty.txt", 9)
    shop.run(job)
    add_file("0.txt", 10, order_a)
    shop.run(job)

    published_df = shop.table("published", "file_name string, line_no int")
    assert_rows_equal(
        published_df, [("b 1+1%.txt", 1), ("b 1+1%.txt", 4), ("0.txt", 1)]
    )
    quarantined_df = shop.table(
        "quarantine", "file_name string, line_no int, reason string"
    )
    assert_rows_equal(quarantined_df, [("b 1+1%.txt", 3, "bad_base64")])


def test_source_is_read_once_for_flags_and_orders(shop):
    query = shop.run(
        make_promotion_job(shop),
        *(record(n, timestamp_at(0), make_order_json("c1", A)) for n in range(5)),
    )
    assert query.lastProgress.numInputRows == 5


def test_starting_job_preserves_session_config(spark, shop):
    original_conf = spark.conf.getAll
    shop.run(
        make_promotion_job(shop), record(1, timestamp_at(0), make_order_json("c1"))
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "settings", [{"sku_a": ""}, {"zone": "Nowhere/Depot"}, {"emit": "sometimes"}]
)
def test_promotion_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Promotion(**settings)
