"""Column expressions and helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

# Patterns for a word delimiter (ASCII whitespace) and a word (a run of any other characters).
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def clean_text_column(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def document_key(*extra_columns: str) -> Column:
    """Build a key from the id and content hash to distinguish rows with null or duplicate ids."""
    content_hash = xxhash64(
        *(col(name).cast("string") for name in ("text", *extra_columns))
    )
    return struct(doc_id(), content_hash.alias("content")).alias("identity")


def deduplicate_by_document_key(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per ``document_key``, with all input columns in a ``document`` struct."""
    keyed_df = docs.select(document_key(*extra_columns), struct("*").alias("document"))
    return keyed_df.dropDuplicates(["identity"])


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a model table to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"a model can hold {max_rows} {description}, but the data has more"
        )
    return rows
