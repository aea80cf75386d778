"""Small test corpora. All texts and their data quality issues are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally or that need escaping.
CONFLICTING_COLUMNS = (
    *(
        "identity",
        "document",
        "content",
        "hash",
        "length",
        "members",
        "copies",
        "row",
        "size",
    ),
    *(
        "rank",
        "score",
        "kept",
        "verdict",
        "blob",
        "path",
        "host",
        "toxic",
        "n",
        "a.b",
        "c`d",
    ),
)
_SYLLABLES = {
    "en": ("the of and to a in is it", "th er on an re ing ed sh wh ly"),
    "de": ("der die und das im von zu mit", "sch ung keit ein ach pf tz ü ö ß"),
    "ru": ("и в не на я что с он", "ст но то на ен ов ни ра во ко"),
}


def words(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate one line of synthetic sentences; about a third of the words are stop words."""
    stop_words, syllables = (part.split() for part in _SYLLABLES[lang])
    sentences = []
    while num_words > 0:
        sentence_words = [
            (
                rng.choice(stop_words)
                if rng.random() < 0.35
                else "".join(rng.choices(syllables, k=4))
            )
            for _ in range(min(num_words, rng.randint(6, 14)))
        ]
        sentences.append(" ".join(sentence_words).capitalize() + ".")
        num_words -= len(sentence_words)
    return " ".join(sentences)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from texts, or from tuples that start with an ID and a text."""
    records = []
    for doc_id, row in enumerate(rows):
        row = row if isinstance(row, tuple) else (doc_id, row)
        records.append(
            (
                *row,
                *("en", "web")[len(row) - 2 :],
                None if row[1] is None else len(row[1]),
            )
        )
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in every column, empty and very long texts, ties, and duplicate IDs and rows."""
    rng = random.Random(7)
    duplicate_text = generate_text(rng, 80)
    long_text = "\n".join(generate_text(rng, 200) for _ in range(1000))
    return [
        *((doc_id, generate_text(rng, 90), "en", "web") for doc_id in range(20, 30)),
        (1, None, None, None),
        (2, "", "en", "web"),
        (3, " \t\r\n\v\f ", "de", None),
        (4, duplicate_text, None, "books"),
        (5, duplicate_text, "en", "books"),
        (5, duplicate_text, "en", "books"),
        (5, generate_text(rng, 70), "en", "web"),
        (None, duplicate_text, "en", "web"),
        (None, None, None, None),
        (6, long_text, "en", "web"),
        (7, "one", "en", ""),
        (8, "İ\u00a0ß\u2028😀\x00 ▁ 字", "ru", "web"),
        (-(2**63), "a b", "en", "web"),
        (2**63 - 1, "A  b", "en", "web"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns or need escaping."""
    extra_columns = (name for name in CONFLICTING_COLUMNS if name not in df.columns)
    return df.select("*", *(lit(f"extra {name}").alias(name) for name in extra_columns))
