"""Command-line options for a streaming job's source, sink and runtime settings."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from pairday.cli.options import KEY_VALUE_OPTION_KWARGS, value_format
from pairday.settings import StreamSettings
from pairday.sinks.topics import BrokerSink, ConsoleSink, FolderSink, Sink
from pairday.sources.commits import (
    BrokerCommitLog,
    CommitLog,
    FolderCommitLog,
    resume_broker_topic,
    resume_folder_topic,
)
from pairday.sources.streams import BrokerTopic, FolderTopic, Source, TextFolder
from pairday.storage import Folder

_KAFKA_PREFIX = "kafka:"
_TEXT_PREFIX = "text:"


def reading(parser: ArgumentParser) -> None:
    """Add the options used by ``build_source`` and ``build_stream_settings``."""
    add_arg = parser.add_argument_group("reading").add_argument
    add_arg(
        "--source",
        required=True,
        help="kafka:TOPIC, text:FOLDER or the path of a stored topic",
    )
    add_arg(
        "--time-column",
        default="arrived_at",
        help="of a stored topic (default: %(default)s)",
    )
    add_arg("--brokers", help="Kafka bootstrap servers")
    add_arg(
        "--group", help="consumer group, from whose committed offsets a new job starts"
    )
    add_arg(
        "--kafka",
        **KEY_VALUE_OPTION_KWARGS,
        help="a setting for consumer and producer, such as for security",
    )
    add_arg(
        "--consumer", **KEY_VALUE_OPTION_KWARGS, help="a setting for the consumer alone"
    )
    add_arg(
        "--commits",
        metavar="PATH",
        help="the log of the group's offsets in a stored topic",
    )
    add_arg(
        "--batch-limit",
        type=int,
        help="most Kafka records, or Parquet files, in one micro-batch",
    )

    add_arg = parser.add_argument_group("running").add_argument
    add_arg(
        "--checkpoint",
        required=True,
        metavar="PATH",
        help="shared folder to resume from",
    )
    add_arg(
        "--every",
        metavar="INTERVAL",
        help="run without end, such as every '10 seconds'",
    )
    add_arg(
        "--lateness",
        default=StreamSettings.lateness,
        help="how late records may be delivered",
    )
    add_arg(
        "--replay",
        action="store_true",
        help="the folder is finished; cut it into batches",
    )


def publishing(parser: ArgumentParser) -> None:
    """Add the options used by ``build_sink``."""
    add_arg = parser.add_argument_group("publishing").add_argument
    add_arg(
        "--sink", required=True, help="kafka:TOPIC, console or the path of a folder"
    )
    add_arg(
        "--producer", **KEY_VALUE_OPTION_KWARGS, help="a setting for the producer alone"
    )
    value_format(parser)


def _require_option(args: Namespace, option: str, purpose: str) -> str:
    if (value := getattr(args, option)) is None:
        raise SystemExit(f"pairday: --{option} is needed {purpose}")
    return value


def build_source(spark: SparkSession, args: Namespace, address: str) -> Source:
    """Build the source for ``address``, resuming from the offsets of ``--group`` if set."""
    if address.startswith(_TEXT_PREFIX):
        return TextFolder(address.removeprefix(_TEXT_PREFIX))
    if address.startswith(_KAFKA_PREFIX):
        broker_topic = BrokerTopic(
            _require_option(args, "brokers", "to read from Kafka"),
            address.removeprefix(_KAFKA_PREFIX),
            args.group,
            dict(args.kafka + args.consumer),
            records_per_batch=args.batch_limit or BrokerTopic.records_per_batch,
        )
        return resume_broker_topic(spark, broker_topic) if args.group else broker_topic
    folder_topic = FolderTopic(address, args.time_column, args.batch_limit)
    if not args.commits or address != args.source:
        return folder_topic
    commit_log = FolderCommitLog(
        args.commits, _require_option(args, "group", "with --commits")
    )
    return resume_folder_topic(
        folder_topic, commit_log.read(spark), commit_log.group, args.checkpoint
    )


def build_commit_log(
    spark: SparkSession, args: Namespace, source: Source
) -> CommitLog | None:
    """Build the offset commit log, if any: the consumer group or a ``--commits`` directory."""
    if isinstance(source, BrokerTopic):
        return BrokerCommitLog(source) if source.group else None
    if (
        not getattr(source, "start_offsets", None)
        or Folder(spark, args.commits).is_file()
    ):
        return None
    commit_log = FolderCommitLog(args.commits, args.group)
    commit_log.advance(
        source.starts(spark).withColumnRenamed("start_offset", "next_offset")
    )
    return commit_log


def build_sink(args: Namespace) -> Sink:
    """Build the sink specified by ``--sink``."""
    if args.sink.startswith(_KAFKA_PREFIX):
        brokers = _require_option(args, "brokers", "to publish to Kafka")
        producer_config = dict(args.kafka + args.producer)
        return BrokerSink(
            brokers,
            args.sink.removeprefix(_KAFKA_PREFIX),
            producer_config,
            args.value_format,
        )
    return (
        ConsoleSink()
        if args.sink == "console"
        else FolderSink(args.sink, args.value_format)
    )


def build_stream_settings(args: Namespace) -> StreamSettings:
    """Build the checkpoint, trigger interval and allowed lateness settings."""
    return StreamSettings(args.checkpoint, args.every, args.lateness)
