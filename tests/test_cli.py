"""Tests for the CLI and the Kafka options it passes through. No broker is contacted."""

import json
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from pairday.cli import build_parser, main
from pairday.cli.endpoints import build_sink, build_source
from pairday.operators.offsets import compute_consumer_lag
from pairday.schemas import TABLE_SCHEMAS
from pairday.sources.commits import FolderCommitLog
from pairday.sources.streams import FolderTopic
from pairday.sources.tables import table_path
from tests.brute_force import promotions as slow_promotions
from tests.brute_force import records as slow_records
from tests.brute_force import reports as slow_reports
from tests.brute_force.reading import A, B
from tests.compare import assert_rows_equal, collect_rows
from tests.made_up import (
    timestamp_at,
    make_order_json,
    record,
    write_rows,
    write_tables,
)

STREAM_ARGS = "--source {order_topic} --checkpoint {out}/checkpoint"
COMMANDS = [
    f"promote {STREAM_ARGS} --skus x y --zone Asia/Tokyo --emit first --sink {{table}} {{aside}}",
    f"promote-by-rules {STREAM_ARGS} --rules {{promo_rules}} --sink {{table}} {{aside}}",
    f"promote-by-created-day {STREAM_ARGS} --sink console --late-orders {{table}} {{aside}}",
    f"remind {STREAM_ARGS} --table {{table}} --late-orders {{out}}/late",
    f"catch-up {STREAM_ARGS} --topic {{gzip_topic}} --sink {{table}} --table {{out}}/taken",
    "reconcile --source {order_topic} --published {promo_topic} --table {table} {aside}",
    f"qualified-days {STREAM_ARGS} --table {{table}}",
    f"feed-health {STREAM_ARGS} --table {{table}}",
    f"ingest {STREAM_ARGS} --table {{table}} {{aside}}",
    f"current-orders {STREAM_ARGS} --archive {{order_history}} --table {{table}} {{aside}}",
    f"contacts {STREAM_ARGS} --archive {{order_history}} --table {{table}}",
    f"drop-resends {STREAM_ARGS} --table {{table}} {{aside}}",
    "mail --source {promo_topic} --checkpoint {out}/checkpoint --outbox {table} {aside}",
    "backfill --source {gzip_topic} --codec gzip --first-day 2024-04-01 --table {table} {aside}",
    "dead-letters --source {order_topic} --table {table}",
    "order-lines --source {order_topic} --table {table}",
    "decode --source {order_topic} --table {table}",
    "unpack --source {gzip_topic} --table {table} {aside}",
    "compress --source {order_payloads} --table {table}",
    "publish --source {order_payloads} --sink {table} {aside}",
    "republish --source {order_history} --table {table}",
    "run promo_daily_funnel --data {data} --table {table}",
]


def run(command, data_dir, out_dir):
    class Placeholders(dict):
        def __missing__(self, table_name):
            return table_path(data_dir, table_name)

    placeholders = Placeholders(
        data=data_dir,
        out=out_dir,
        table=out_dir / "table",
        aside=f"--quarantine {out_dir}/aside",
    )
    main(command.format_map(placeholders).split())


@pytest.mark.parametrize("line", COMMANDS, ids=lambda line: line.split()[0])
def test_command_writes_non_empty_table(spark, odd_data, tmp_path, line):
    run(line, odd_data, tmp_path)
    assert not spark.read.parquet(
        str(tmp_path / "table"), recursiveFileLookup=True
    ).isEmpty()


def test_merges_feeds_with_different_codecs_and_exports_flags(
    spark, odd_data, tmp_path
):
    merge_args = "--merge gzip {gzip_topic} gzip --replay --sink {table} {aside}"
    run(f"promote {STREAM_ARGS} {merge_args}", odd_data, tmp_path)
    run(
        "export-flags --checkpoint {out}/checkpoint --table {out}/flags",
        odd_data,
        tmp_path,
    )

    published_df = spark.read.parquet(str(tmp_path / "table"))
    expected = [row[:3] for row in slow_promotions.promo_merged_feeds_job(odd_data)]
    assert_rows_equal(
        published_df.select("feed", "partition_id", "log_offset"), expected
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "aside"))
    assert_rows_equal(quarantined_df.select("feed").distinct(), [("plain",), ("gzip",)])
    assert not spark.read.parquet(str(tmp_path / "flags")).isEmpty()


def test_mail_job_consumes_promotion_job_output(spark, tmp_path):
    payloads = [
        make_order_json("c1", sku, email=f"{n}@example.org")
        for n, sku in enumerate([A, B, "x"])
    ]
    data_dir = write_tables(
        tmp_path,
        order_topic=[record(n, timestamp_at(0), p) for n, p in enumerate(payloads)],
    )

    run(f"promote {STREAM_ARGS} --sink {{out}}/published {{aside}}", data_dir, tmp_path)
    source_args = (
        "--source {out}/published --time-column arrived_at --checkpoint {out}/mail"
    )
    run(
        f"mail {source_args} --outbox {{table}} --quarantine {{out}}/unusable",
        data_dir,
        tmp_path,
    )

    outbox_df = spark.read.parquet(str(tmp_path / "table"))
    assert_rows_equal(
        outbox_df.select("customer_number", "email"), [("c1", "1@example.org")]
    )


def test_plan_accepts_cli_parameters(spark, odd_data, tmp_path):
    def run_plan(plan, *params):
        out_path = str(tmp_path / plan)
        main(
            [
                "run",
                plan,
                "--data",
                odd_data,
                "--table",
                out_path,
                *(f"--set={p}" for p in params),
            ]
        )
        return spark.read.parquet(out_path)

    zone = "Europe/Berlin"
    expected = slow_reports.flag_expiry_timers(odd_data, zone)
    assert_rows_equal(run_plan("flag_expiry_timers", f"zone={zone}"), expected)

    cities_df = run_plan(
        "json_path_values", 'paths={"town": ["shipping", "address", "city"]}'
    )
    assert cities_df.columns == ["payload_id", "town"]
    assert_rows_equal(
        cities_df, [(row[0], row[3]) for row in slow_records.json_path_values(odd_data)]
    )

    assert run_plan("same_day_event_pair", "condition_a=event_id < 0").isEmpty()
    with pytest.raises(SystemExit, match="zone"):
        run_plan("promo_backfill_job", "colour=red")


def make_java_stub(**return_values):
    """Mock a Java object whose named methods return the given values."""
    return Mock(
        **{f"{method}.return_value": value for method, value in return_values.items()}
    )


@pytest.fixture
def admin(monkeypatch):
    topic_description = make_java_stub(
        partitions=[make_java_stub(partition=i) for i in range(3)]
    )
    offsets = {
        make_java_stub(topic="orders", partition=0): make_java_stub(offset=7),
        make_java_stub(topic="orders", partition=1): None,
        make_java_stub(topic="other", partition=2): make_java_stub(offset=5),
    }
    admin = make_java_stub(
        describeTopics=make_java_stub(
            allTopicNames=make_java_stub(get={"orders": topic_description})
        ),
        listConsumerGroupOffsets=make_java_stub(
            partitionsToOffsetAndMetadata=make_java_stub(get=offsets)
        ),
    )
    monkeypatch.setattr(
        "pairday.sources.commits._admin_client", lambda spark, topic: admin
    )
    kafka = Mock()
    kafka.common.TopicPartition = lambda topic, partition: (topic, partition)
    kafka.clients.consumer.OffsetAndMetadata = int
    monkeypatch.setattr("pairday.sources.commits._kafka", lambda spark: kafka)
    return admin


@pytest.fixture
def kafka_arguments(tmp_path, admin):
    # The broker address is a test placeholder.
    args_file = tmp_path / "job.args"
    args_file.write_text(f"""
        --brokers broker.invalid:9093 --group promo-mail  # a comment
        --source kafka:orders --sink kafka:promotions
        --kafka security.protocol=SSL --consumer metadata.max.age.ms=10000 --producer acks=all
        --checkpoint {tmp_path}/checkpoint --quarantine {tmp_path}/quarantine
        """)
    return ["promote", f"@{args_file}"]


def test_kafka_settings_and_committed_offsets_are_passed_through(
    spark, kafka_arguments
):
    args = build_parser().parse_args([*kafka_arguments, "--batch-limit", "1000"])

    assert build_source(spark, args, args.source).options() == {
        "kafka.bootstrap.servers": "broker.invalid:9093",
        "kafka.security.protocol": "SSL",
        "kafka.metadata.max.age.ms": "10000",
        "kafka.group.id": "promo-mail",
        "subscribe": "orders",
        "startingOffsets": '{"orders": {"0": 7, "1": -1, "2": -1}}',
        "maxOffsetsPerTrigger": "1000",
    }
    assert build_sink(args).options() == {
        "kafka.bootstrap.servers": "broker.invalid:9093",
        "kafka.security.protocol": "SSL",
        "kafka.enable.idempotence": "true",
        "kafka.acks": "all",
        "topic": "promotions",
    }


def test_job_runs_with_mocked_kafka_source_and_sink(
    spark, tmp_path, kafka_arguments, admin, monkeypatch
):
    schema = "partition int, offset long, timestamp timestamp, key string, value binary"
    payloads = [
        make_order_json("c1", A),
        make_order_json("c1", B),
        make_order_json("c1"),
    ]
    messages = [
        record(n, timestamp_at(0, n), p, partition=2 - n)
        for n, p in enumerate(payloads)
    ]
    write_rows(tmp_path / "orders" / "0.parquet", schema, messages[::-1])
    sent_rows = []
    monkeypatch.setattr(
        DataStreamReader,
        "load",
        lambda reader: reader.schema(schema).parquet(f"{tmp_path}/orders"),
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer: sent_rows.extend(collect_rows(writer._df)),
    )

    main(kafka_arguments)

    assert [row[:2] for row in sent_rows] == [
        (b"c1", json.dumps(p).encode()) for p in payloads[1:]
    ]
    assert [dict(headers)["log_offset"] for *_, headers in sent_rows] == [b"1", b"2"]
    expected_offsets = {("orders", 2): 1, ("orders", 1): 2, ("orders", 0): 3}
    admin.alterConsumerGroupOffsets.assert_called_once_with(
        "promo-mail", expected_offsets
    )


def test_kafka_batch_size_is_limited_by_default(spark, kafka_arguments):
    args = build_parser().parse_args(kafka_arguments)
    assert (
        build_source(spark, args, args.source).options()["maxOffsetsPerTrigger"]
        == "1000000"
    )


def test_new_job_resumes_from_committed_offsets_and_clears_lag(spark, tmp_path):
    def run_promote(name, *offsets):
        records = [
            record(offset, timestamp_at(0), make_order_json("c1", A, B))
            for offset in offsets
        ]
        write_rows(
            tmp_path / "topic" / f"{name}.parquet",
            TABLE_SCHEMAS["order_topic"],
            records,
        )
        source_args = "--source {out}/topic --group g --commits {out}/log"
        output_args = (
            f"--{opt} {{out}}/{name}/{opt}"
            for opt in ("checkpoint", "sink", "quarantine")
        )
        run(" ".join(["promote", source_args, *output_args]), None, tmp_path)
        return spark.read.parquet(f"{tmp_path}/{name}/sink").select("log_offset")

    commits = [("g", 0, 2, timestamp_at(10_000)), ("other", 0, 1, timestamp_at(0))]
    write_rows(tmp_path / "log" / "0.parquet", TABLE_SCHEMAS["offset_commits"], commits)

    assert_rows_equal(run_promote("first", 1, 2, 3), [(2,), (3,)])
    assert_rows_equal(run_promote("second", 4), [(4,)])

    commit_log = FolderCommitLog(f"{tmp_path}/log", "g")
    topic = FolderTopic(f"{tmp_path}/topic")
    lag_df = compute_consumer_lag(commit_log.read(spark), topic.snapshot(spark))
    assert_rows_equal(
        lag_df.select("consumer_group", "records_behind"), [("g", 0), ("other", 4)]
    )


def test_kafka_source_requires_brokers(spark, tmp_path):
    command = (
        f"ingest --source kafka:orders --checkpoint {tmp_path} --table t --quarantine q"
    )
    with pytest.raises(SystemExit, match="--brokers is needed"):
        main(command.split())
