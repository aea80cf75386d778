"""Quality filtering based on count heuristics and a text's distance from its language profile.

A language profile holds the median frequency of each character class and the mean frequency of each
common word across its documents. Documents are weighted equally regardless of length, which keeps
the profile robust to junk, very long texts and duplicates. Each document is then compared with the
profile using the Jensen-Shannon distance of both histograms.
"""

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, percentile, row_number

from pairday.llm import batches
from pairday.llm.batches import Tokens
from pairday.llm.documents import collect_at_most, doc_id, clean_text_column
from pairday.storage import materialize

MAX_LANGUAGES = 1000
CHAR_CLASSES = (
    "space",
    "symbol",
    "lower",
    "upper",
    "caseless",
    "digit",
    "punctuation",
    "other",
)
# The first two classes list their characters explicitly; the rest are defined by Unicode category.
_CHARS_BY_CLASS = {"space": " \t\n\v\f\r", "symbol": "#*$%&|<>"}
_CLASS_BY_UNICODE_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "caseless",
    "M": "caseless",
    "N": "digit",
    "P": "punctuation",
}
_SPACE = CHAR_CLASSES.index("space")
_SYMBOL = CHAR_CLASSES.index("symbol")
# Sum frequencies as scaled integers so that profiles do not depend on summation order.
_DOCUMENT_WEIGHT = 2**26
# Documents shorter than this carry little signal and are down-weighted proportionally.
_FULL_WEIGHT_WORDS = 100

_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Attributes:
        min_words: Minimum word count. Shorter documents are always rejected.
        max_repeat_percent: Maximum percentage of words in repeated trigrams. Documents above it
            are always rejected.
        common_words: Number of most frequent words that a language profile tracks individually.
        max_char_distance: Maximum distance, from 0 to 1, between character class distributions.
        max_word_distance: Maximum distance between common word distributions.
        min_sample: Minimum number of characters or words needed to compare a histogram. When it
            is compared, the thresholds are relaxed by ``noise`` times the divergence expected from
            sampling error at that sample size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 16
    max_char_distance: float = 0.3
    max_word_distance: float = 0.35
    min_sample: int = 50
    noise: float = 1.5


DEFAULT_QUALITY_RULES = QualityRules()


@dataclass(frozen=True)
class LanguageProfile:
    """A language's relative frequencies of ``CHAR_CLASSES`` and of its common ``words``.

    ``word_shares`` ends with two extra bins: all other words, and tokens without a letter or digit.
    """

    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


LanguageProfiles = Mapping[str | None, LanguageProfile]


def fit_profiles(
    docs: DataFrame, rules: QualityRules = DEFAULT_QUALITY_RULES
) -> LanguageProfiles:
    """Fit a profile for each ``lang`` value using all documents.

    Documents without a language get a profile only if no document containing words has a language.
    Having more than ``MAX_LANGUAGES`` languages is an error.
    """
    texts = docs.select(clean_text_column(), _language_column(docs))
    stats = materialize(
        batches.aggregate_counts(
            texts, _compute_profile_stats, "lang string, kind string, name string"
        )
    )
    medians = (
        stats.filter(col("kind").isin(*CHAR_CLASSES, "wordless"))
        .groupBy("lang", "kind")
        .agg(percentile(col("name").cast("int"), 0.5, col("n")).cast("long").alias("n"))
        .select("lang", lit("median").alias("kind"), col("kind").alias("name"), "n")
    )
    # Spark keeps only the top rows per language before the shuffle for this window.
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "name"))
    ranked_words = stats.filter("kind = 'word'").withColumn("place", rank)
    top_words = ranked_words.filter(col("place") <= rules.common_words).drop("place")
    profile_stats = medians.union(top_words).union(stats.filter("kind = 'words'"))
    max_rows = MAX_LANGUAGES * (rules.common_words + len(CHAR_CLASSES) + 2)

    stats_by_lang = defaultdict(lambda: defaultdict(dict))
    for row in collect_at_most(profile_stats, max_rows, "shares"):
        stats_by_lang[row.lang][row.kind][row.name] = row.n
    profiles = {}
    for lang, lang_stats in stats_by_lang.items():
        if total := lang_stats["words"].get("all"):
            class_medians = np.array(
                [lang_stats["median"][name] for name in CHAR_CLASSES]
            )
            common_words, non_word_share = (
                sorted(lang_stats["word"]),
                lang_stats["median"]["wordless"] / 1000,
            )
            weighted_counts = [lang_stats["word"][word] for word in common_words]
            word_freqs = (
                np.array([*weighted_counts, total - sum(weighted_counts)]) / total
            )
            word_shares = np.append(word_freqs * (1 - non_word_share), non_word_share)
            profiles[lang] = LanguageProfile(
                class_medians / max(class_medians.sum(), 1), common_words, word_shares
            )
    return {
        lang: profiles[lang] for lang in sorted(profiles.keys() - {None})
    } or profiles


def evaluate_quality(
    docs: DataFrame,
    profiles: LanguageProfiles,
    rules: QualityRules = DEFAULT_QUALITY_RULES,
) -> DataFrame:
    """Return one row per document with its ``doc_id``, counts, distances and ``kept`` flag.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words in trigrams that occur more than once).
    ``base_failed`` is true if the counts alone reject the document, as for a null or empty text.
    A document whose ``lang`` is null, missing or has no profile is compared with the nearest
    profile. If there is too little data to compare, the distance is null and never causes rejection.
    """
    quality = _quality_column(docs, profiles, rules).alias("verdict")
    return docs.select(doc_id(), quality).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame,
    profiles: LanguageProfiles,
    rules: QualityRules = DEFAULT_QUALITY_RULES,
) -> DataFrame:
    """Filter ``docs`` to the rows that ``evaluate_quality`` marks as kept, without a shuffle."""
    return docs.filter(_quality_column(docs, profiles, rules)["kept"])


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the distance (0 to 1) from each row of ``counts`` to the ``reference`` distribution."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    divergence = (
        entropy((observed + reference) / 2)
        - (entropy(observed) + entropy(reference)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


def _language_column(docs: DataFrame) -> Column:
    return (
        (col("lang") if "lang" in docs.columns else lit(None))
        .cast("string")
        .alias("lang")
    )


def _quality_column(
    docs: DataFrame, profiles: LanguageProfiles, rules: QualityRules
) -> Column:
    return batches.map_text_batches(
        partial(_evaluate_batch, profiles, rules),
        _QUALITY_SCHEMA,
        clean_text_column(),
        _language_column(docs),
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    explicit_classes = (
        name for name, chars in _CHARS_BY_CLASS.items() if character in chars
    )
    fallback_class = _CLASS_BY_UNICODE_CATEGORY.get(
        category
    ) or _CLASS_BY_UNICODE_CATEGORY.get(category[0], "other")
    return CHAR_CLASSES.index(next(explicit_classes, fallback_class))


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    class_ids, row_indices = batches.map_characters(texts, _classify_character)
    return batches.compute_histograms(
        row_indices, class_ids, len(texts), len(CHAR_CLASSES)
    )


def _is_non_word(tokens: pa.Array) -> np.ndarray:
    return ~pc.match_substring_regex(tokens, r"[\pL\pN]").to_numpy(zero_copy_only=False)


def _compute_profile_stats(part: pa.RecordBatch) -> pa.Table:
    tables = []
    for lang in part["lang"].unique():
        texts = part["text"].filter(pc.is_in(part["lang"], pa.repeat(lang, 1)))
        for kind, names, counts in _compute_language_stats(texts):
            constant_columns = {
                "lang": pa.repeat(lang, len(counts)),
                "kind": pa.repeat(kind, len(counts)),
            }
            tables.append(
                pa.table(
                    {**constant_columns, "name": names, "n": counts.astype(np.int64)}
                ).filter(counts > 0)
            )
    return pa.concat_tables(tables)


def _compute_language_stats(
    texts: pa.Array,
) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Yield the partial aggregates that texts in one language contribute to its profile.

    For the medians, these are weighted histograms of per-text frequencies in thousandths. For the
    means, they are the summed frequencies of each alphabetic word and of all words combined.
    """
    class_counts = _count_char_classes(texts)
    words = batches.tokenize_words(texts)
    is_non_word = _is_non_word(words.vocabulary)
    non_word_counts = np.bincount(
        words.rows[is_non_word[words.ids]], minlength=len(texts)
    )
    class_stats = [
        (name, counts, class_counts.sum(axis=1))
        for name, counts in zip(CHAR_CLASSES, class_counts.T)
    ]
    for kind, kind_counts, totals in (
        *class_stats,
        ("wordless", non_word_counts, words.counts),
    ):
        thousandths = 1000 * kind_counts // np.maximum(totals, 1)
        weights = np.bincount(thousandths, np.minimum(words.counts, _FULL_WEIGHT_WORDS))
        yield kind, pa.array(np.arange(len(weights))).cast(pa.string()), weights

    weights = np.maximum(
        _DOCUMENT_WEIGHT // np.maximum(words.counts, _FULL_WEIGHT_WORDS), 1
    )
    lowercase_vocab = pc.utf8_lower(words.vocabulary)
    weighted_counts = (
        np.bincount(words.ids, weights[words.rows], len(lowercase_vocab)) * ~is_non_word
    )
    yield "word", lowercase_vocab, weighted_counts * pc.utf8_is_alpha(
        lowercase_vocab
    ).to_numpy(zero_copy_only=False)
    yield "words", pa.array(["all"]), weighted_counts.sum(keepdims=True)


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode ``values`` as dense integer codes, one per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_repeated_words(words: Tokens) -> np.ndarray:
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(words.rows[:-2] == words.rows[2:])
    bigram_ids = _factorize(words.ids[starts] * vocab_size + words.ids[starts + 1])
    trigram_ids = bigram_ids * vocab_size + words.ids[starts + 2]
    doc_trigram_ids = _factorize(trigram_ids * len(words.counts) + words.rows[starts])
    repeat_starts = starts[np.bincount(doc_trigram_ids)[doc_trigram_ids] > 1]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[repeat_starts[:, None] + np.arange(3)] = True
    return np.bincount(words.rows[is_repeated], minlength=len(words.counts))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = Tokens.of(pc.split_pattern(texts, "\n"))
    distinct_keys = np.unique(lines.ids * len(texts) + lines.rows)
    return lines.counts - np.bincount(distinct_keys % len(texts), minlength=len(texts))


def _compute_profile_distances(
    profiles: LanguageProfiles,
    languages: np.ndarray,
    class_counts: np.ndarray,
    words: Tokens,
) -> np.ndarray:
    """Return each text's character and word distances, or infinity if there is no profile."""
    lowercase_vocab = pc.utf8_lower(words.vocabulary)
    is_non_word = _is_non_word(words.vocabulary)
    is_unknown = np.array([lang not in profiles for lang in languages])
    best_distances = np.full((len(languages), 2), np.inf)
    for lang, profile in profiles.items():
        is_candidate = is_unknown | (languages == lang)
        if not is_candidate.any():
            continue
        other_bin = len(profile.words)
        bins = pc.index_in(
            lowercase_vocab, pa.array(profile.words, pa.string())
        ).fill_null(other_bin)
        bins = bins.to_numpy() + is_non_word
        word_counts = batches.compute_histograms(
            words.rows, bins[words.ids], len(languages), other_bin + 2
        )
        char_distances = jensen_shannon_distance(class_counts, profile.class_shares)
        distances = np.column_stack(
            [char_distances, jensen_shannon_distance(word_counts, profile.word_shares)]
        )
        is_closer = is_candidate & (distances.sum(axis=1) < best_distances.sum(axis=1))
        best_distances[is_closer] = distances[is_closer]
    return best_distances


def _evaluate_batch(
    profiles: LanguageProfiles, rules: QualityRules, part: pa.RecordBatch
) -> pa.Array:
    class_counts = _count_char_classes(part["text"])
    words = batches.tokenize_words(part["text"])
    repeat_counts = _count_repeated_words(words)
    is_repetitive = 100 * repeat_counts > rules.max_repeat_percent * words.counts
    base_failed = (words.counts < rules.min_words) | is_repetitive

    distances = _compute_profile_distances(
        profiles, part["lang"].to_numpy(zero_copy_only=False), class_counts, words
    )
    sample_sizes = np.column_stack([class_counts.sum(axis=1), words.counts])
    is_comparable = (sample_sizes >= rules.min_sample) & np.isfinite(distances)
    # The expected divergence of n samples over k + 1 bins is about k / (8 n ln 2) bits.
    degrees_of_freedom = np.array([len(CHAR_CLASSES) - 1, rules.common_words])
    expected_divergence = degrees_of_freedom / (
        8 * math.log(2) * np.maximum(sample_sizes, 1)
    )
    thresholds = np.array([rules.max_char_distance, rules.max_word_distance])
    is_outlier = is_comparable & (
        distances**2 > thresholds**2 + rules.noise * expected_divergence
    )
    return batches.to_struct_array(
        n_words=words.counts,
        word_chars=sample_sizes[:, 0] - class_counts[:, _SPACE],
        n_symbols=class_counts[:, _SYMBOL],
        n_dup_lines=_count_duplicate_lines(part["text"]),
        n_repeat_words=repeat_counts,
        base_failed=base_failed,
        kept=~base_failed & ~is_outlier.any(axis=1),
        char_distance=pa.array(distances[:, 0], mask=~is_comparable[:, 0]),
        word_distance=pa.array(distances[:, 1], mask=~is_comparable[:, 1]),
    )
