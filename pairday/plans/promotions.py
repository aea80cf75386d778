"""Run each configuration of the promotion detector against stored topics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pairday.functions.days import day_end, last_millisecond_before
from pairday.jobs.backfill import QUALIFYING_ORDER_SCHEMA, backfill
from pairday.jobs.dead_letters import extract_dead_letters, redrive
from pairday.jobs.reconcile import DISCREPANCY_SCHEMA, reconcile
from pairday.plans.trial import Trial, get_stored_topic
from pairday.schemas import SAVED_FLAGS_SCHEMA
from pairday.settings import (
    STANDARD_PROMOTION,
    Codec,
    Emit,
    Promotion,
    StreamSettings,
    ValueFormat,
)
from pairday.sinks.tables import read_parquet
from pairday.sinks.topics import FolderSink, Sink
from pairday.sources.commits import FolderCommitLog, resume_folder_topic
from pairday.sources.streams import FolderTopic, TextFolder
from pairday.sources.tables import read_for_decoding, read_table, table_path
from pairday.storage import materialize, work_folder
from pairday.streaming.catch_up import CatchUpJob
from pairday.streaming.clock import Clock, RecordedClock, WallClock
from pairday.streaming.created_days import CreatedDayJob
from pairday.streaming.flag_state import ReleaseLog, export_flags
from pairday.streaming.promotion import Feed, PromotionJob
from pairday.streaming.replay import StoredSource
from pairday.streaming.rules import RulesJob
from pairday.streaming.runner import run_job

_RECORD_ID_DDL = "partition_id long, log_offset long"


def _build_job(
    trial: Trial,
    *feeds: Feed,
    value_format: ValueFormat = ValueFormat.JSON_STRING,
    **options,
) -> PromotionJob:
    """Build a job that writes to the trial's folder and defaults to its first source as input."""
    sink = FolderSink(trial.folder("published"), value_format)
    feeds = feeds or [Feed(trial.sources[0])]
    return PromotionJob(feeds, sink, trial.folder("quarantine"), **options)


def _read_published_orders(
    spark: SparkSession, sink: FolderSink, tags: str
) -> DataFrame:
    published = sink.read(spark, f"{_RECORD_ID_DDL}, {tags}", key="customer_number")
    id_cols = ["partition_id", "log_offset", "customer_number"]
    return published.select(*id_cols, *published.drop(*id_cols, "record_value").columns)


def promo_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records published for each order once its customer has bought both products."""
    trial = Trial.of(spark, data_dir, "order_topic")
    job = _build_job(trial)
    trial.run(job)
    return job.sink.read(spark, _RECORD_ID_DDL)


def promo_order_job_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job with legacy keys for orders without a customer, to compare deployments."""
    trial = Trial.of(spark, data_dir, "order_topic")
    job = _build_job(trial, legacy_keys=True, report=trial.folder("report"))
    trial.run(job)
    return job.sink.read(spark, _RECORD_ID_DDL)


def promo_gzip_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records published for gzip-compressed orders from external producers."""
    trial = Trial.of(spark, data_dir, "gzip_topic")
    job = _build_job(trial, Feed(trial.sources[0], Codec.GZIP, "gzip"))
    trial.run(job)
    return job.sink.read(spark, _RECORD_ID_DDL)


def promo_once_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the order that completes the pair, so a customer gets one promotion a day."""
    trial = Trial.of(spark, data_dir, "order_topic")
    job = _build_job(
        trial, promotion=Promotion(emit=Emit.FIRST), value_format=ValueFormat.RAW
    )
    trial.run(job)
    published = job.sink.read(
        spark, f"order_day date, {_RECORD_ID_DDL}", "customer_number", "payload"
    )
    return published.select(
        "customer_number", "order_day", "partition_id", "log_offset", "payload"
    )


def promo_merged_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return qualifying orders from the union of the plain and compressed feeds."""
    trial = Trial.of(spark, data_dir, "order_topic", "gzip_topic")
    plain_source, gzip_source = trial.sources
    job = _build_job(trial, Feed(plain_source), Feed(gzip_source, Codec.GZIP, "gzip"))
    trial.run(job)
    published = _read_published_orders(spark, job.sink, "order_day date, feed string")
    return published.select("feed", *published.drop("feed").columns)


def promo_resume_from_offsets_job(
    spark: SparkSession, data_dir: str, group: str = "promo-mail"
) -> DataFrame:
    """Return qualifying orders, resuming with empty state from the offsets ``group`` committed."""
    topic = get_stored_topic(data_dir, "order_topic")
    work_dir = work_folder(spark, "start")
    commits = read_table(spark, data_dir, "offset_commits")
    trial = Trial(spark, [resume_folder_topic(topic, commits, group, work_dir)])
    job = _build_job(trial)
    trial.run(job)
    return _read_published_orders(spark, job.sink, "order_day date")


def promo_resume_from_saved_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return qualifying orders after restoring the flag state of a stopped deployment."""
    trial = Trial.of(spark, data_dir, "order_topic")
    job = _build_job(trial, saved_flags=table_path(data_dir, "saved_flags"))
    trial.run(job)
    return _read_published_orders(
        spark, job.sink, "order_day date, needs_saved_flags boolean"
    )


def open_flag_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the whole topic and export the unexpired flags for another deployment to restore."""
    trial = Trial.of(spark, data_dir, "order_topic")
    trial.run(_build_job(trial))
    flags_path = trial.folder("saved_flags")
    export_flags(spark, trial.settings.checkpoint, flags_path)
    return read_parquet(spark, [flags_path], SAVED_FLAGS_SCHEMA)


def build_live_job(
    feed: Feed, sink: Sink, quarantine: str, clock: Clock | None = None, **options
) -> PromotionJob:
    """Build the long-running job for any source and sink, using the wall clock by default."""
    return PromotionJob([feed], sink, quarantine, clock=clock or WallClock(), **options)


def promo_live_broker_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job from ``build_live_job`` with a simulated broker and clock and return its output.

    Folders replace the two topics and the consumer group's offsets, the clock follows each record's
    arrival time, and the streaming query stops once it has caught up. To run the same job on Kafka
    with the wall clock, use ``python -m pairday promote --wall-clock --every``.
    """
    trial = Trial.of(spark, data_dir, "order_topic")
    feed = Feed(
        trial.sources[0], commits=FolderCommitLog(trial.folder("commits"), "promo-mail")
    )
    sink = FolderSink(trial.folder("published"))
    trial.run(build_live_job(feed, sink, trial.folder("quarantine"), RecordedClock()))
    return sink.read(spark, _RECORD_ID_DDL)


def release_flags_by_clock(
    spark: SparkSession,
    topic: StoredSource,
    heartbeat: StoredSource,
    time: str,
    cuts: Sequence[datetime] = (),
    log: str | None = None,
    promotion: Promotion = STANDARD_PROMOTION,
) -> DataFrame:
    """Return the flags released by the live job, each with its ``published`` order count.

    The column named by ``time`` in ``topic`` and ``heartbeat`` drives the job's clock.
    """
    trial = Trial(spark, [topic, heartbeat], time=time, cuts=cuts)
    order_source, heartbeat_source = trial.sources
    sink = FolderSink(trial.folder("published"))
    release_log = ReleaseLog(log or trial.folder("flags"))
    options = {
        "clock": RecordedClock(time, heartbeat_source),
        "releases": release_log,
        "promotion": promotion,
    }
    trial.run(
        build_live_job(Feed(order_source), sink, trial.folder("quarantine"), **options)
    )

    expires_at = last_millisecond_before(day_end("order_day", promotion.zone))
    counts = (
        sink.read(spark, "order_day date", key="customer_number")
        .groupBy("customer_number", expires_at.alias("expires_at"))
        .agg(count("*").alias("published"))
    )
    released_flags = release_log.released(spark).join(
        counts, ["customer_number", "expires_at"], "left"
    )
    return released_flags.fillna({"published": 0})


def run_as_consumer_group(
    spark: SparkSession, topic: FolderTopic, log: str, group: str
) -> DataFrame:
    """Run a new job from the offsets of ``group`` in ``log``, committing back to the same log.

    Return one row per topic partition with the start offset, the number of records read and
    published, and the group's final committed offset.
    """
    commits = FolderCommitLog(log, group)
    resumed_topic = resume_folder_topic(
        topic, commits.read(spark), group, work_folder(spark, "start")
    )
    partitions = topic.snapshot(spark).select("partition_id").distinct()
    start_offsets = resumed_topic.starts(spark).join(partitions, "partition_id")
    commits.advance(start_offsets.withColumnRenamed("start_offset", "next_offset"))

    trial = Trial(spark, [resumed_topic])
    job = _build_job(
        trial, Feed(trial.sources[0], commits=commits), report=trial.folder("report")
    )
    trial.run(job)

    report = read_parquet(spark, [job.report], "partition_id long, records long")
    read_counts = report.groupBy("partition_id").agg(
        F.sum("records").alias("records_read")
    )
    published = job.sink.read(spark, "partition_id long").groupBy("partition_id")
    # Materialize because Spark treats two reads of one path as identical, even if the log has grown.
    return materialize(
        start_offsets.join(read_counts, "partition_id", "left")
        .join(published.agg(count("*").alias("published")), "partition_id", "left")
        .join(
            commits.current(spark).select("partition_id", "next_offset"), "partition_id"
        )
        .fillna(0)
    )


def promo_late_catchup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all qualifying orders after redriving incorrectly encoded records as late data.

    ``outcome`` is ``live`` for orders published by the live job, ``late`` for recovered orders,
    and ``unlocked`` for orders that qualify only because of a recovered order.
    """
    trial = Trial.of(spark, data_dir, "order_topic")
    live_job = _build_job(trial)
    trial.run(live_job)

    late_topic = FolderTopic(trial.folder("recovered"))
    topic = get_stored_topic(data_dir, "order_topic")
    redrive(
        extract_dead_letters(spark.read.parquet(live_job.quarantine)),
        late_topic.path,
        trial.folder("dead"),
    )
    sink = FolderSink(live_job.sink.path, writer="late-")
    catch_up_job = CatchUpJob(late_topic, topic, sink, trial.folder("taken"))
    checkpoint = trial.folder("catch_up")
    partitions = trial.settings.state_partitions
    run_job(
        spark, catch_up_job, StreamSettings(checkpoint, state_partitions=partitions)
    )
    return _read_published_orders(spark, sink, "order_day date, outcome string").fillna(
        {"outcome": "live"}
    )


def reconcile_sink(source: DataFrame, sink: DataFrame) -> DataFrame:
    """Return the missing, duplicate and unexpected promotions in a stored ``sink`` topic."""
    work_dir = work_folder(source.sparkSession, "reconcile")
    reconcile(source, sink, f"{work_dir}/differences", f"{work_dir}/quarantine")
    return read_parquet(
        source.sparkSession, [f"{work_dir}/differences"], DISCREPANCY_SCHEMA
    )


def promo_event_time_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that qualify by creation date, plus late and undated orders."""
    trial = Trial.of(spark, data_dir, "order_topic")
    sink = FolderSink(trial.folder("published"))
    job = CreatedDayJob(
        trial.sources[0], sink, trial.folder("late"), trial.folder("quarantine")
    )
    trial.run(job)
    qualified = _read_published_orders(spark, sink, "created_day date, outcome string")
    return qualified.unionByName(
        read_parquet(spark, [job.late_orders], qualified.schema)
    )


def promo_rules_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order and promotion rule that publishes it."""
    trial = Trial.of(spark, data_dir, "order_topic")
    sink = FolderSink(trial.folder("published"))
    rules_path = table_path(data_dir, "promo_rules")
    trial.run(RulesJob(trial.sources[0], rules_path, sink, trial.folder("quarantine")))
    published = _read_published_orders(spark, sink, "local_day date, rule_id long")
    return published.select("rule_id", *published.drop("rule_id").columns)


def promo_backfill_job(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Backfill qualifying orders in batch, with day boundaries in the shop's time ``zone``."""
    work_dir = work_folder(spark, "backfill")
    topic = read_for_decoding(spark, data_dir, "order_topic")
    backfill(
        topic, f"{work_dir}/orders", f"{work_dir}/quarantine", Promotion(zone=zone)
    )
    return read_parquet(spark, [f"{work_dir}/orders"], QUALIFYING_ORDER_SCHEMA)


def replay_text_files(spark: SparkSession, folder: TextFolder) -> DataFrame:
    """Return qualifying orders from a ``folder`` of text files with one encoded order per line."""
    trial = Trial(spark, [folder])
    job = _build_job(trial, value_format=ValueFormat.RAW)
    trial.run(job)
    return job.sink.read(
        spark, "file_name string, line_no int", "customer_number", "payload"
    )
