"""Plans that run each corpus operator with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from pairday.llm import url_filter
from pairday.llm.exact_dedup import find_exact_duplicates
from pairday.llm.jaccard_join import SimilarityConfig, find_near_duplicates
from pairday.llm.language_id import fit_filters, identify_languages
from pairday.llm.line_dedup import remove_duplicate_spans
from pairday.llm.mixing import MixConfig, mix_sources
from pairday.llm.pieces import encode, load_model
from pairday.llm.quality import fit_profiles, evaluate_quality
from pairday.llm.secret_scan import BASE_RULES, ScanLedger, scan_secrets
from pairday.llm.toxicity import learn_lexicon, score_toxicity
from pairday.llm.url_filter import ALLOW, BLOCK, UrlRule
from pairday.sources.tables import read_table, table_path
from pairday.storage import Folder, work_folder

TOXICITY_THRESHOLD = 0.3
PIECE_MODEL_FILE = "piece_bpe_32k.model"
MIX_CONFIG = MixConfig(weights=(1, 2, 3))
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if the scan would not use all cores."""
    docs = read_table(spark, data_dir, "documents")
    if Folder(spark, table_path(data_dir, "documents")).is_read_by_few_tasks():
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, which is excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learned from the training split's labels."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    lexicon = learn_lexicon(docs.filter(~is_held_out()), labels.filter(~is_held_out()))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = score_toxicity(docs, lexicon)
    return scores.select("doc_id", is_held_out(), "score", predicted, "n_hits", "terms")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages, keeping first occurrences, and report the removed spans."""
    deduplicated = remove_duplicate_spans(read_documents(spark, data_dir))
    return deduplicated.withColumn("n_removed", size("removed").cast("long"))


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, with a round-trip check."""
    return encode(
        read_documents(spark, data_dir), load_model(PIECE_MODEL_FILE, tokenizer_dir)
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and number of near-duplicates.

    Near-duplicates have a Jaccard similarity of at least 0.9 on 3-word shingles.
    """
    components = find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(words=3, percent=90)
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters fitted on the training split."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(docs, fit_filters(docs.filter(~is_held_out())))
    return predictions.select("doc_id", is_held_out(), "lang_pred", "score")


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, plus base-rule counts and a digest.

    If the ``ledger`` of a previous run is given, only new texts are scanned.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    scan_ledger = ScanLedger(ledger or work_folder(spark, "ledger"))
    return scan_secrets(read_documents(spark, data_dir), scan_ledger).select(
        "path.doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages by URL rules, falling back to a model bootstrapped from blocked keywords."""
    pages = read_table(spark, data_dir, "pages")
    url_tokens = url_filter.tokenize_urls(pages, url_filter.count_words(pages))
    model = url_filter.fit_naive_bayes(
        url_tokens, url_filter.label_by_keywords(url_tokens)
    )
    return url_filter.classify_urls(pages, url_tokens, model, URL_RULES)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the document with the largest id in each group as kept."""
    duplicates = find_exact_duplicates(
        read_documents(spark, data_dir), keep_largest=True
    )
    return duplicates.withColumnRenamed("sha256", "text_sha256")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter for its language."""
    docs = read_documents(spark, data_dir)
    return evaluate_quality(docs, fit_profiles(docs))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with round-robin source weights of 1, 2, 3."""
    return mix_sources(read_documents(spark, data_dir), MIX_CONFIG).usage()
