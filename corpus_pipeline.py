"""Pipeline that turns raw documents into a tokenized training mix.

Each stage is a function of ``(spark, docs, sf_dir)`` applied to the full output of the previous
stage. Every stage except the last preserves its input columns, regardless of their names, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from pairday.llm.exact_dedup import drop_exact_duplicates
from pairday.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from pairday.llm.mixing import mix_sources
from pairday.llm.pieces import encode, load_model
from pairday.llm.plans import MIX_CONFIG, PIECE_MODEL_FILE, read_documents
from pairday.llm.quality import fit_profiles, filter_by_quality
from pairday.storage import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or outliers for their language."""
    return filter_by_quality(docs, fit_profiles(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, including duplicate rows, keeping one row with the largest id."""
    return drop_exact_duplicates(docs, keep_largest=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their weights; a document may appear partially or up to three times."""
    return mix_sources(docs, MIX_CONFIG).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row with the model in ``TOKENIZER_DIR``; null text yields no token ids."""
    return encode(docs, load_model(PIECE_MODEL_FILE))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
