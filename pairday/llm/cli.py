"""Apply one corpus operator to a Parquet table, and write its result as a new table."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pairday.cli.options import KEY_VALUE_OPTION_KWARGS, command
from pairday.llm import pieces, url_filter
from pairday.llm.exact_dedup import drop_exact_duplicates
from pairday.llm.jaccard_join import (
    DEFAULT_SIMILARITY,
    SimilarityConfig,
    drop_near_duplicates,
)
from pairday.llm.language_id import fit_filters, identify_languages
from pairday.llm.line_dedup import DedupUnits, remove_duplicate_spans
from pairday.llm.mixing import MixConfig, mix_sources
from pairday.llm.quality import fit_profiles, filter_by_quality
from pairday.llm.secret_scan import ScanLedger, scan_secrets
from pairday.llm.toxicity import learn_lexicon, score_toxicity


def _quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return filter_by_quality(docs, fit_profiles(docs))


def _languages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Identify each document's language, training on documents with a lang label."""
    return identify_languages(docs, fit_filters(docs))


def _toxicity(docs: DataFrame, args: Namespace) -> DataFrame:
    """Score each document's toxicity using a lexicon learned from labelled documents."""
    return score_toxicity(
        docs, learn_lexicon(docs, docs.sparkSession.read.parquet(args.labels))
    )


def _secrets(docs: DataFrame, args: Namespace) -> DataFrame:
    """Detect secrets in each text, scanning only content not yet recorded in the ledger."""
    return scan_secrets(docs, ScanLedger(args.ledger), path=args.path)


def _urls(pages: DataFrame, args: Namespace) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL tokens."""
    tokens_df = url_filter.tokenize_urls(pages, url_filter.count_words(pages))
    if args.listed:
        labels_df = url_filter.label_by_list(
            pages.sparkSession.read.parquet(args.listed)
        )
    else:
        labels_df = url_filter.label_by_keywords(tokens_df)
    return url_filter.classify_urls(
        pages, tokens_df, url_filter.fit_naive_bayes(tokens_df, labels_df)
    )


def _exact_copies(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop exact duplicates, keeping the smallest id in each group."""
    return drop_exact_duplicates(docs)


def _near_copies(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(docs, SimilarityConfig(args.words, args.percent))


def _repeats(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove duplicate lines and passages, keeping the first occurrence in the corpus."""
    return remove_duplicate_spans(docs, DedupUnits(paragraphs=args.paragraphs))


def _mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Mix the sources into shards of blocks, using equal weights by default."""
    weights = {source: float(weight) for source, weight in args.weight} or (1,)
    return mix_sources(docs, MixConfig(weights, args.volume, seed=args.seed)).blocks()


def _encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Encode each text as SentencePiece ids."""
    return pieces.encode(docs, pieces.load_model(args.model, "."))


def _decode(encoded: DataFrame, args: Namespace) -> DataFrame:
    """Decode SentencePiece ids to text."""
    text = pieces.decode("ids", pieces.load_model(args.model, "."))
    return encoded.select("doc_id", text.alias("text"))


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed arguments expose the selected operator as ``run``."""
    parser = ArgumentParser(prog="pairday.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, **path_args: str) -> Callable:
        table_args = {"source": "the table to read", "table": "the table to create"}
        return command(
            subparsers, name, handler, **table_args, **path_args
        ).add_argument

    add_command("quality", _quality)
    add_command("languages", _languages)
    add_command("toxicity", _toxicity, labels="a table of doc_id and toxic")
    add_argument = add_command(
        "secrets", _secrets, ledger="the ledger, which is created or added to"
    )
    add_argument(
        "--path",
        nargs="+",
        default=["doc_id"],
        metavar="COLUMN",
        help="what names a text",
    )
    add_argument = add_command("urls", _urls)
    add_argument(
        "--listed",
        metavar="PATH",
        help="url and blocked of some pages; else keywords teach",
    )
    add_command("exact-copies", _exact_copies)
    add_argument = add_command("near-copies", _near_copies)
    add_argument(
        "--words",
        type=int,
        default=DEFAULT_SIMILARITY.words,
        help="the length of a shingle",
    )
    add_argument(
        "--percent",
        type=int,
        default=DEFAULT_SIMILARITY.percent,
        help="the least Jaccard similarity",
    )
    add_argument = add_command("repeats", _repeats)
    add_argument(
        "--paragraphs", action="store_true", help="compare paragraphs instead of lines"
    )
    add_argument = add_command("mix", _mix)
    add_argument(
        "--weight",
        **KEY_VALUE_OPTION_KWARGS,
        help="a source and its weight; those not named are left out",
    )
    add_argument(
        "--volume",
        type=float,
        default=1.0,
        help="the size of the mix, as a multiple of the input",
    )
    add_argument(
        "--seed", type=int, default=0, help="which of the possible mixes to draw"
    )
    add_command("encode", _encode, model="the SentencePiece model file")
    add_command("decode", _decode, model="the SentencePiece model file")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a session that uses the existing Spark configuration."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"pairday.llm {args.command}").getOrCreate()
    args.run(spark.read.parquet(args.source), args).write.parquet(args.table)
