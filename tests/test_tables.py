"""Tests for table writes across reruns and for the location of intermediate files."""

from datetime import date
from types import SimpleNamespace

import pytest

from pairday.jobs import dead_letters, order_tables, payloads
from pairday.jobs.backfill import backfill, backfill_shopper_days
from pairday.operators import repeats
from pairday.schemas import topic_schema
from pairday.session import session_settings
from pairday.settings import Promotion
from pairday.sinks.tables import (
    UpsertTable,
    complete_pending_overwrite,
    merge_by_max,
    read_parquet,
    overwrite_day_partitions,
)
from pairday.sources.tables import read_table
from pairday.storage import CHECKPOINT_DIR_CONF, Folder, materialize, work_folder
from tests.brute_force import reading
from tests.brute_force.reading import A, B
from tests.compare import assert_rows_equal
from tests.made_up import timestamp_at, make_order_json, record


def make_topic_df(spark, *records):
    return spark.createDataFrame(records, topic_schema())


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    table_path = str(tmp_path / "orders")
    quarantine_path = str(tmp_path / "quarantine")
    topic_df = make_topic_df(
        spark,
        record(1, timestamp_at(0), make_order_json("c1", A, B)),
        record(2, timestamp_at(1), make_order_json("c1", A, B)),
        record(3, timestamp_at(2), make_order_json("c1", A, B)),
        record(4, timestamp_at(2), make_order_json("c2", "x", "y")),
        record(5, timestamp_at(3), make_order_json("c2", "x", "y")),
        record(6, timestamp_at(1), "{}"),
    )

    backfill(topic_df, table_path, quarantine_path)
    backfill(
        topic_df,
        table_path,
        quarantine_path,
        Promotion("x", "y"),
        timestamp_at(1).date(),
        timestamp_at(2).date(),
    )

    stored_df = spark.read.parquet(table_path).select("log_offset", "local_day")
    assert_rows_equal(stored_df, [(1, date(2024, 3, 29)), (4, date(2024, 3, 31))])
    assert_rows_equal(
        spark.read.parquet(quarantine_path).select("log_offset", "reason"),
        [(6, "no_customer")],
    )


def test_utc_backfill_selects_same_orders_as_stream(spark, odd_data, tmp_path):
    table_path = str(tmp_path / "orders")
    backfill(
        read_table(spark, odd_data, "order_topic"),
        table_path,
        str(tmp_path / "quarantine"),
    )

    expected = [
        order.id for order in reading.iter_qualifying_orders(reading.orders(odd_data))
    ]
    assert_rows_equal(
        spark.read.parquet(table_path).select("partition_id", "log_offset"), expected
    )


def test_rerun_does_not_duplicate_order_lines(spark, tmp_path):
    table_path = str(tmp_path / "lines")
    first_record = record(1, timestamp_at(0), make_order_json("c1", A, B))
    second_record = record(2, timestamp_at(1), make_order_json("c1", A))

    order_tables.write_order_lines(
        make_topic_df(spark, first_record, second_record), table_path
    )
    order_tables.write_order_lines(make_topic_df(spark, second_record), table_path)

    stored_df = spark.read.parquet(table_path).select("log_offset", "line_no")
    assert_rows_equal(stored_df, [(1, 1), (1, 2), (2, 1)])


@pytest.mark.parametrize("renames", range(6))
def test_partition_overwrite_recovers_atomically_from_crash_at_any_rename(
    spark, tmp_path, monkeypatch, renames
):
    table_path = str(tmp_path)
    original_move = Folder.move_to
    allowed_renames = iter(range(renames))

    def make_days_df(start, stop, version):
        return spark.range(start, stop, 1, 1).selectExpr(
            "id AS day", f"'{version}' AS version"
        )

    def move_or_crash(folder, target):
        if next(allowed_renames, None) is None:
            raise OSError("crash")
        original_move(folder, target)

    overwrite_day_partitions(
        make_days_df(0, 3, "old"), table_path, make_days_df(0, 3, "old").select("day")
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(Folder, "move_to", move_or_crash)
        overwrite_day_partitions(
            make_days_df(2, 4, "new"),
            table_path,
            make_days_df(1, 4, "new").select("day"),
        )
    complete_pending_overwrite(spark, table_path)

    expected_affected_rows = (
        [(2, "new"), (3, "new")] if renames else [(1, "old"), (2, "old")]
    )
    assert_rows_equal(
        read_parquet(spark, [table_path], "day long, version string"),
        [(0, "old"), *expected_affected_rows],
    )


@pytest.mark.parametrize(
    "words, most_compared", [(repeats.FILTER_WORDS, 210), (1, 10_100)]
)
def test_deduplicate_rows_compares_only_candidate_duplicates(
    spark, monkeypatch, words, most_compared
):
    input_df = spark.range(10_100).selectExpr(
        "nullif(id % 10000, 0) AS key", "id = 7 AS value"
    )
    original_distinct = type(input_df).distinct
    compared_dfs = []
    monkeypatch.setattr(repeats, "FILTER_WORDS", words)
    monkeypatch.setattr(
        type(input_df),
        "distinct",
        lambda df: compared_dfs.append(df) or original_distinct(df),
    )

    assert_rows_equal(
        repeats.deduplicate_rows(input_df, ["key"]),
        original_distinct(input_df).collect(),
    )
    assert 200 <= compared_dfs[0].count() <= most_compared


def test_redrive_moves_repaired_records_out_of_dead_letter_table(spark, tmp_path):
    table_path = str(tmp_path / "dead")
    recovered_path = str(tmp_path / "recovered")
    payload = make_order_json("c1", A)
    topic_df = make_topic_df(
        spark,
        (0, 1, timestamp_at(0), None, payload.encode()),
        record(2, timestamp_at(1), "made-up junk"),
    )

    dead_letters.collect_dead_letters(topic_df, table_path)
    dead_letters.collect_dead_letters(topic_df, table_path)
    assert (tmp_path / "dead" / "day=2024-03-29" / "reason=bad_base64").is_dir()
    assert spark.read.parquet(table_path).count() == 2
    dead_letters.redrive(
        read_parquet(spark, [table_path], dead_letters.DEAD_LETTER_SCHEMA),
        recovered_path,
        table_path,
    )

    repaired_df = read_parquet(spark, [recovered_path], topic_schema())
    assert_rows_equal(
        repaired_df,
        [(0, 1, timestamp_at(0), "c1", record(1, timestamp_at(0), payload)[-1])],
    )
    assert_rows_equal(
        spark.read.parquet(table_path).select("log_offset", "reason"), [(2, "not_json")]
    )


def test_decode_topic_returns_dropped_record_count(spark, odd_data, tmp_path):
    topic_df = read_table(spark, odd_data, "order_topic")
    dropped_count = payloads.decode_topic(topic_df, str(tmp_path / "payloads"))
    assert dropped_count == sum(
        topic_record.payload is None for topic_record in reading.records(odd_data)
    )


def test_orders_without_created_time_are_quarantined(spark, odd_data, tmp_path):
    undated_path = str(tmp_path / "undated")
    backfill_shopper_days(read_table(spark, odd_data, "order_history"), undated_path)

    expected = [
        order.id for order in reading.archive(odd_data) if order.created is None
    ]
    assert_rows_equal(spark.read.parquet(undated_path).select("message_id"), expected)


def test_replaying_republished_archive_yields_same_qualifying_orders(
    spark, odd_data, tmp_path
):
    topic_path = str(tmp_path / "topic")
    table_path = str(tmp_path / "orders")

    payloads.republish_archive(read_table(spark, odd_data, "order_history"), topic_path)
    backfill(spark.read.parquet(topic_path), table_path, str(tmp_path / "quarantine"))

    expected = [
        order.id for order in reading.iter_qualifying_orders(reading.archive(odd_data))
    ]
    assert_rows_equal(spark.read.parquet(table_path).select("log_offset"), expected)


def test_upsert_table_compacts_versions_and_ignores_duplicate_version(spark, tmp_path):
    table = UpsertTable(str(tmp_path), merge_by_max(["key"], "total"), fold_every=2)

    for version in (0, 1, 2, 3, 3, 4, 5, 6):
        changes_df = spark.createDataFrame(
            [(version % 3, version)], "key int, total int"
        )
        table.upsert(changes_df, version)

    current_df = table.read(spark)
    assert_rows_equal(current_df, [(0, 6), (1, 4), (2, 5)])
    version_dirs = {path.split("/")[-2] for path in current_df.inputFiles()}
    assert version_dirs == {"versions-0-3", "versions-4-5", "versions-6-6"}


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, settings), session_settings(
        spark, {CHECKPOINT_DIR_CONF: str(tmp_path)}
    ):
        materialized_df = materialize(spark.range(3))
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_work_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(conf={}, sparkContext=mock_context)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_CONF):
        work_folder(mock_spark, "rows")
