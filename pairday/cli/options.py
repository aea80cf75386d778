"""Command-line options shared across subcommands."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from pairday.settings import STANDARD_PROMOTION, Codec, Emit, Promotion, ValueFormat

Option = Callable[[ArgumentParser], None]


def command(
    subparsers,
    name: str,
    run: Callable[[SparkSession, Namespace], None],
    *options: Option,
    **path_help: str,
) -> ArgumentParser:
    """Add a subcommand with ``run``'s docstring as its help and a required option for each path."""
    parser = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
    parser.set_defaults(run=run)
    for option_name, help_text in path_help.items():
        flag = f"--{option_name.replace('_', '-')}"
        parser.add_argument(flag, required=True, metavar="PATH", help=help_text)
    for add_option in options:
        add_option(parser)
    return parser


def name_and_value(text: str) -> tuple[str, str]:
    """Parse a ``NAME=VALUE`` argument into a (name, value) tuple."""
    name, separator, value = text.partition("=")
    if not name or not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value


KEY_VALUE_OPTION_KWARGS = {
    "type": name_and_value,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}


def codec(parser: ArgumentParser) -> None:
    """Add the ``--codec`` option."""
    parser.add_argument(
        "--codec",
        type=Codec,
        choices=list(Codec),
        default=Codec.BASE64,
        help="whether values are base64 of the order, or base64 of its gzip",
    )


def zone(parser: ArgumentParser) -> None:
    """Add the ``--zone`` option."""
    parser.add_argument(
        "--zone", default=STANDARD_PROMOTION.zone, help="IANA zone of the days"
    )


def pair(parser: ArgumentParser) -> None:
    """Add the ``--skus`` and ``--zone`` options used by ``build_promotion``."""
    parser.add_argument(
        "--skus",
        nargs=2,
        metavar="SKU",
        default=[STANDARD_PROMOTION.sku_a, STANDARD_PROMOTION.sku_b],
        help="the two promoted products",
    )
    parser.set_defaults(emit=Emit.ALL)
    zone(parser)


def emit(parser: ArgumentParser) -> None:
    """Add the ``--emit`` option."""
    parser.add_argument(
        "--emit",
        type=Emit,
        choices=list(Emit),
        default=Emit.ALL,
        help="every order once the pair is complete, or only the one that completes it",
    )


def value_format(parser: ArgumentParser) -> None:
    """Add the ``--value-format`` option."""
    parser.add_argument(
        "--value-format",
        type=ValueFormat,
        choices=list(ValueFormat),
        default=ValueFormat.JSON_STRING,
        help="publish the order quoted as one JSON string, as it came, or gzipped",
    )


def build_promotion(args: Namespace) -> Promotion:
    """Build a promotion from the parsed arguments."""
    return Promotion(*args.skus, args.zone, args.emit)
