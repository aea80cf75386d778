"""Subcommands that run batch jobs and predefined plans."""

import inspect
import json
from argparse import Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pairday.cli.options import (
    KEY_VALUE_OPTION_KWARGS,
    codec,
    command,
    emit,
    pair,
    build_promotion,
    value_format,
)
from pairday.jobs import dead_letters, order_tables, payloads
from pairday.jobs.backfill import backfill
from pairday.jobs.reconcile import reconcile
from pairday.plans import live_tables, promotions, records, reports, targeting
from pairday.schemas import TABLE_SCHEMAS
from pairday.sinks.tables import complete_pending_overwrite, read_parquet
from pairday.sinks.topics import FolderSink
from pairday.sources.streams import FolderTopic

_TOPIC_HELP = "the stored topic"
_PAYLOADS_HELP = "the table of order texts"
_ARCHIVE_HELP = "the order archive"
_NEW_TABLE_HELP = "the table to create"
_DAILY_TABLE_HELP = "the table whose days are replaced"


def discover_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public plan functions that take a session and a data directory, keyed by name."""
    return {
        name: plan
        for module in (promotions, live_tables, records, reports, targeting)
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(plan).parameters
    }


def _parse_plan_parameters(
    plan: Callable[..., DataFrame], raw_params: dict[str, str]
) -> dict[str, object]:
    """Parse each raw string according to the type of that plan parameter's default value."""
    _, _, *optional_params = inspect.signature(plan).parameters.values()
    type_parsers = {str: str, date: date.fromisoformat}
    parsers = {
        param.name: type_parsers.get(type(param.default), json.loads)
        for param in optional_params
    }
    if raw_params.keys() - parsers.keys():
        raise SystemExit(
            f"pairday: the parameters of {plan.__name__} are {list(parsers)}"
        )
    return {name: parsers[name](value) for name, value in raw_params.items()}


def _read_topic(spark: SparkSession, args: Namespace) -> DataFrame:
    return FolderTopic(args.source).snapshot(spark)


def _read_table(spark: SparkSession, args: Namespace, schema_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[schema_name]).parquet(args.source)


def _run_plan(spark: SparkSession, args: Namespace) -> None:
    """Run a report, model or trial on a data directory, and print or save the result."""
    plan = discover_plans()[args.plan]
    result_df = plan(spark, args.data, **_parse_plan_parameters(plan, dict(args.set)))
    if args.table:
        result_df.write.parquet(args.table)
    else:
        result_df.show(truncate=60)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute qualifying orders from a stored topic."""
    output_paths = (args.table, args.quarantine)
    date_range = (args.first_day, args.last_day)
    backfill(
        _read_topic(spark, args),
        *output_paths,
        build_promotion(args),
        *date_range,
        args.codec,
    )


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Find missing, duplicate and unexpected promotions in a stored sink topic."""
    published_df = spark.read.schema(TABLE_SCHEMAS["promo_topic"]).parquet(
        args.published
    )
    reconcile(
        _read_topic(spark, args),
        published_df,
        args.table,
        args.quarantine,
        build_promotion(args),
    )


def _dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Write a stored topic's invalid records to a dead-letter table with reason and raw bytes."""
    dead_letters.collect_dead_letters(_read_topic(spark, args), args.table, args.codec)


def _redrive(spark: SparkSession, args: Namespace) -> None:
    """Move dead letters with repairable encoding errors into a new stored topic."""
    complete_pending_overwrite(spark, args.table)
    dead_letters_df = read_parquet(spark, [args.table], dead_letters.DEAD_LETTER_SCHEMA)
    dead_letters.redrive(dead_letters_df, args.recovered, args.table)


def _order_lines(spark: SparkSession, args: Namespace) -> None:
    """Flatten the orders in a stored topic into line items."""
    order_tables.write_order_lines(_read_topic(spark, args), args.table, args.codec)


def _decode(spark: SparkSession, args: Namespace) -> None:
    """Decode a stored base64 topic into text."""
    payloads.decode_topic(_read_topic(spark, args), args.table)


def _unpack(spark: SparkSession, args: Namespace) -> None:
    """Decompress a stored gzip topic into text."""
    payloads.decompress_topic(_read_topic(spark, args), args.table, args.quarantine)


def _compress(spark: SparkSession, args: Namespace) -> None:
    """Compress order payloads."""
    payloads.compress_payloads(_read_table(spark, args, "order_payloads"), args.table)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish order payloads as keyed records."""
    payloads_df = _read_table(spark, args, "order_payloads")
    sort_cols = ["arrived_at", "payload_id"]
    sink = FolderSink(args.sink, args.value_format)
    payloads.publish_payloads(payloads_df, sort_cols, sink, args.quarantine)


def _republish(spark: SparkSession, args: Namespace) -> None:
    """Encode the order archive as a stored topic."""
    payloads.republish_archive(_read_table(spark, args, "order_history"), args.table)


def add_commands(subparsers) -> None:
    """Register the batch subcommands on ``subparsers``."""
    path_help = {"source": _TOPIC_HELP, "table": _DAILY_TABLE_HELP}
    add_arg = command(
        subparsers,
        "backfill",
        _backfill,
        codec,
        pair,
        emit,
        **path_help,
        quarantine=_DAILY_TABLE_HELP,
    ).add_argument
    add_arg("--first-day", type=date.fromisoformat, help="first local day to recompute")
    add_arg("--last-day", type=date.fromisoformat, help="last local day to recompute")
    command(subparsers, "dead-letters", _dead_letters, codec, **path_help)
    command(subparsers, "order-lines", _order_lines, codec, **path_help)
    command(
        subparsers,
        "redrive",
        _redrive,
        table="the dead-letter table",
        recovered=_NEW_TABLE_HELP,
    )
    path_help = {
        "source": _TOPIC_HELP,
        "published": "the stored sink topic",
        "table": _NEW_TABLE_HELP,
    }
    command(
        subparsers,
        "reconcile",
        _reconcile,
        pair,
        emit,
        **path_help,
        quarantine=_NEW_TABLE_HELP,
    )

    command(subparsers, "decode", _decode, source=_TOPIC_HELP, table=_NEW_TABLE_HELP)
    command(
        subparsers,
        "unpack",
        _unpack,
        source=_TOPIC_HELP,
        table=_NEW_TABLE_HELP,
        quarantine=_NEW_TABLE_HELP,
    )
    command(
        subparsers, "compress", _compress, source=_PAYLOADS_HELP, table=_NEW_TABLE_HELP
    )
    path_help = {
        "source": _PAYLOADS_HELP,
        "sink": "the folder to publish to",
        "quarantine": _NEW_TABLE_HELP,
    }
    command(subparsers, "publish", _publish, value_format, **path_help)
    command(
        subparsers, "republish", _republish, source=_ARCHIVE_HELP, table=_NEW_TABLE_HELP
    )

    add_arg = command(
        subparsers, "run", _run_plan, data="the folder of tables"
    ).add_argument
    add_arg(
        "plan",
        choices=sorted(discover_plans()),
        metavar="PLAN",
        help="one of: %(choices)s",
    )
    add_arg(
        "--table",
        metavar="PATH",
        help="store the result here instead of printing its first rows",
    )
    add_arg(
        "--set",
        **KEY_VALUE_OPTION_KWARGS,
        help="a parameter of the plan; lists and mappings as JSON",
    )
