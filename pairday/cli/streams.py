"""Subcommands that run streaming jobs."""

from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from pairday.cli.endpoints import (
    build_commit_log,
    publishing,
    reading,
    build_stream_settings,
    build_sink,
    build_source,
)
from pairday.cli.options import codec, command, emit, pair, build_promotion, zone
from pairday.settings import Codec
from pairday.sinks.topics import FolderSink
from pairday.sources.streams import BrokerTopic, FolderTopic, LateOrders, Source
from pairday.streaming.catch_up import CatchUpJob
from pairday.streaming.clock import WallClock
from pairday.streaming.created_days import CreatedDayJob
from pairday.streaming.first_of_day import MailingJob, ResendDedupJob
from pairday.streaming.flag_state import ReleaseLog, export_flags
from pairday.streaming.ingest import IngestJob
from pairday.streaming.live_totals import FeedHealthJob, QualifiedDaysJob
from pairday.streaming.promotion import Feed, PromotionJob
from pairday.streaming.reminders import ReminderJob
from pairday.streaming.replay import Replay
from pairday.streaming.rules import RulesJob
from pairday.streaming.runner import Job, run_job
from pairday.streaming.upserts import ContactsJob, CurrentOrdersJob

_QUARANTINE_HELP = "table for the records that cannot be used"
_TABLE_HELP = "the table to maintain"
_ARCHIVE_HELP = "the order archive to start the table from"


def _run_streaming_job(
    spark: SparkSession,
    args: Namespace,
    build_job: Callable[..., Job],
    sources: Sequence[Source] = (),
) -> None:
    """Build a job with ``build_job`` and run it on ``sources``, which defaults to ``--source``."""
    sources = sources or [build_source(spark, args, args.source)]
    if not args.replay:
        run_job(spark, build_job(*sources), build_stream_settings(args))
    elif any(isinstance(source, BrokerTopic) for source in sources):
        raise SystemExit("pairday: --replay is for folders only")
    else:
        replay = Replay(spark, sources, build_stream_settings(args))
        replay.run(build_job(*replay.sources))


def _promote(spark: SparkSession, args: Namespace) -> None:
    """Publish orders from customers who have bought both promoted products on the same day."""
    feeds = []
    for name, address, codec_name in [
        (Feed.name, args.source, args.codec),
        *args.merge,
    ]:
        source = build_source(spark, args, address)
        feeds.append(
            Feed(source, Codec(codec_name), name, build_commit_log(spark, args, source))
        )

    def build_job(*sources: Source) -> PromotionJob:
        return PromotionJob(
            [replace(feed, source=source) for feed, source in zip(feeds, sources)],
            build_sink(args),
            args.quarantine,
            build_promotion(args),
            saved_flags=args.saved_flags,
            legacy_keys=args.legacy_keys,
            clock=WallClock() if args.wall_clock else None,
            releases=args.releases and ReleaseLog(args.releases),
            report=args.report,
        )

    _run_streaming_job(spark, args, build_job, [feed.source for feed in feeds])


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Process late orders that arrived after their day closed, and publish missed promotions."""
    late_source = (
        LateOrders(args.source) if args.quarantined else FolderTopic(args.source)
    )
    sink = build_sink(args)
    if isinstance(sink, FolderSink):
        sink = replace(sink, writer="late-")
    job = CatchUpJob(
        late_source, FolderTopic(args.topic), sink, args.table, build_promotion(args)
    )
    run_job(spark, job, build_stream_settings(args))


def _export_flags(spark: SparkSession, args: Namespace) -> None:
    """Export the active flag state of a stopped promote job to initialize another job."""
    export_flags(spark, args.checkpoint, args.table)


def _promote_by_rules(spark: SparkSession, args: Namespace) -> None:
    """Run every promotion in a rules table, tagging records with the matching rule."""
    job_args = args.rules, build_sink(args), args.quarantine, args.codec
    _run_streaming_job(spark, args, lambda source: RulesJob(source, *job_args))


def _promote_by_created_day(spark: SparkSession, args: Namespace) -> None:
    """Detect the product pair by order creation date instead of arrival date."""
    outputs = build_sink(args), args.late_orders, args.quarantine
    job_args = build_promotion(args), args.codec
    _run_streaming_job(
        spark, args, lambda source: CreatedDayJob(source, *outputs, *job_args)
    )


def _remind(spark: SparkSession, args: Namespace) -> None:
    """List customers who bought only one of the two products by the end of the day."""
    job_args = args.table, args.late_orders, build_promotion(args), args.codec
    _run_streaming_job(spark, args, lambda source: ReminderJob(source, *job_args))


def _qualified_days(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of qualifying customers per day."""
    promotion = build_promotion(args)
    _run_streaming_job(
        spark,
        args,
        lambda source: QualifiedDaysJob(source, args.table, promotion, args.codec),
    )


def _feed_health(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly counts of undecodable, unusable and delayed records."""
    _run_streaming_job(
        spark, args, lambda source: FeedHealthJob(source, args.table, args.codec)
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append every order to a typed table."""
    _run_streaming_job(
        spark,
        args,
        lambda source: IngestJob(source, args.table, args.quarantine, args.codec),
    )


def _current_orders(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest version of each purchase."""
    job_args = args.archive, args.table, args.quarantine, args.codec
    _run_streaming_job(spark, args, lambda source: CurrentOrdersJob(source, *job_args))


def _contacts(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest email address for each customer."""
    _run_streaming_job(
        spark,
        args,
        lambda source: ContactsJob(source, args.archive, args.table, args.codec),
    )


def _drop_resends(spark: SparkSession, args: Namespace) -> None:
    """Append orders to a table, deduplicating same-day resends."""
    job_args = args.table, args.quarantine, args.zone, args.codec
    _run_streaming_job(spark, args, lambda source: ResendDedupJob(source, *job_args))


def _mail(spark: SparkSession, args: Namespace) -> None:
    """Create one message per customer per day from published records."""
    job_args = args.outbox, args.quarantine, args.zone
    _run_streaming_job(spark, args, lambda source: MailingJob(source, *job_args))


def add_commands(subparsers) -> None:
    """Register the streaming subcommands on ``subparsers``."""
    source_options = (reading, codec)
    detector_options = (*source_options, publishing)

    add_arg = command(
        subparsers,
        "promote",
        _promote,
        *detector_options,
        pair,
        emit,
        quarantine=_QUARANTINE_HELP
    ).add_argument
    add_arg(
        "--merge",
        nargs=3,
        action="append",
        default=[],
        metavar=("NAME", "SOURCE", "CODEC"),
        help="another feed whose orders count together with those of --source",
    )
    add_arg(
        "--wall-clock",
        action="store_true",
        help="date orders by when they are processed",
    )
    add_arg(
        "--releases",
        metavar="PATH",
        help="folder for the flags released at each midnight",
    )
    add_arg(
        "--saved-flags", metavar="PATH", help="flags to take over on the first start"
    )
    add_arg(
        "--legacy-keys",
        action="store_true",
        help="keep orders without a customer, as of old",
    )
    add_arg(
        "--report",
        metavar="PATH",
        help="table for counts of dropped and keyless records",
    )

    path_help = {"checkpoint": "the job's checkpoint", "table": "the table to create"}
    command(subparsers, "export-flags", _export_flags, **path_help)
    path_help = {"rules": "the rules table", "quarantine": _QUARANTINE_HELP}
    command(
        subparsers,
        "promote-by-rules",
        _promote_by_rules,
        *detector_options,
        **path_help
    )
    path_help = {
        "late_orders": "table for late and undated orders",
        "quarantine": _QUARANTINE_HELP,
    }
    options = (*detector_options, pair, emit)
    command(
        subparsers,
        "promote-by-created-day",
        _promote_by_created_day,
        *options,
        **path_help
    )

    path_help = {
        "topic": "the stored topic of the live job",
        "table": "the late orders taken in",
    }
    catch_up_parser = command(
        subparsers, "catch-up", _catch_up, reading, publishing, pair, emit, **path_help
    )
    catch_up_parser.add_argument(
        "--quarantined", action="store_true", help="--source is a quarantine"
    )

    path_help = {
        "table": _TABLE_HELP,
        "late_orders": "table for orders of days that had ended",
    }
    command(subparsers, "remind", _remind, *source_options, pair, **path_help)
    command(
        subparsers,
        "qualified-days",
        _qualified_days,
        *source_options,
        pair,
        table=_TABLE_HELP
    )
    command(subparsers, "feed-health", _feed_health, *source_options, table=_TABLE_HELP)
    path_help = {"table": _TABLE_HELP, "quarantine": _QUARANTINE_HELP}
    command(subparsers, "ingest", _ingest, *source_options, **path_help)
    command(
        subparsers, "drop-resends", _drop_resends, *source_options, zone, **path_help
    )
    command(
        subparsers,
        "current-orders",
        _current_orders,
        *source_options,
        archive=_ARCHIVE_HELP,
        **path_help
    )
    command(
        subparsers,
        "contacts",
        _contacts,
        *source_options,
        archive=_ARCHIVE_HELP,
        table=_TABLE_HELP
    )
    mail_parser = command(
        subparsers,
        "mail",
        _mail,
        reading,
        zone,
        outbox=_TABLE_HELP,
        quarantine=_QUARANTINE_HELP,
    )
    mail_parser.set_defaults(time_column="published_at")
