"""Toxicity scoring with a weighted lexicon, matched against normalized text by Aho-Corasick.

A lexicon can be written by hand or learned from labelled documents. A document's score increases
with its matched term weight per word. Matches inside an exception phrase are ignored.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count_if,
    explode,
    lit,
    log,
    substring,
    when,
    zeroifnull,
)

from pairday.llm import batches
from pairday.llm.documents import doc_id, clean_text_column
from pairday.llm.folding import fold, spelling_variants
from pairday.operators.skew import broadcast_if_small
from pairday.storage import materialize

# Common English phrases that use a potentially insulting word harmlessly.
HARMLESS_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)
STEM_WILDCARD = "*"
_STEM_LENGTHS = range(4, 10)
_MIN_STEM_FORMS = 3
_SCORE_SCHEMA = "score double, density double, n_hits long, terms array<string>"


@dataclass(frozen=True)
class Lexicon:
    """Weighted toxic terms, exception phrases and scoring parameters.

    Attributes:
        weights: The positive weight of each word or phrase. A term ending in ``*`` is a stem and
            matches every word with that prefix. When several terms match at the same position,
            the longest is used.
        exceptions: Phrases within which term matches are ignored.
        half_density: The weight per word at which a text scores 0.5.
        prior_words: A pseudo-count added to each text's word count, so that a single low-weight
            term does not give a short text a high score.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = HARMLESS_PHRASES
    half_density: float = 0.005
    prior_words: int = 30

    def __post_init__(self) -> None:
        if min([self.half_density, self.prior_words, *self.weights.values()]) <= 0:
            raise ValueError("weights, half_density and prior_words must be positive")


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per document with its ``doc_id`` and a toxicity ``score`` from 0 to 1.

    Each row also has the ``density`` (weight per word), ``n_hits`` and the distinct matched
    ``terms``. Text without matches, including null or empty text, scores 0.
    """
    scores = batches.map_text_batches(
        _LexiconMatcher(lexicon).rate, _SCORE_SCHEMA, clean_text_column()
    )
    return docs.select(doc_id(), scores.alias("rating")).select("doc_id", "rating.*")


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    min_precision: float = 0.7,
    max_terms: int = 50_000,
) -> Lexicon:
    """Learn a lexicon from all documents whose ID has a non-null ``toxic`` value in ``labels``.

    A word becomes a term if at least ``min_precision`` of its occurrences are in toxic documents
    and the association is statistically significant. Toxic occurrences count once per context (the
    two adjacent words), so duplicates of a toxic document do not make its rare words look toxic.
    Words too rare to qualify may share a stem that passes the same test. At most ``max_terms``
    terms are kept, ranked by log-likelihood ratio.

    An ID with conflicting labels is treated as toxic. The lexicon is empty unless both classes
    have examples.
    """
    is_toxic = (F.max(col("toxic").cast("int")) > 0).alias("toxic")
    doc_labels = labels.dropna(subset="toxic").groupBy(doc_id()).agg(is_toxic)
    texts = docs.select(doc_id(), clean_text_column())
    examples = materialize(
        texts.join(broadcast_if_small(materialize(doc_labels)), "doc_id")
    )

    context_counts = batches.aggregate_counts(
        examples, _count_word_occurrences, "word string, toxic boolean, context long"
    )
    word_counts = materialize(
        context_counts.groupBy("word").agg(
            count_if("toxic").alias("toxic"),
            F.sum(when(col("toxic"), 0).otherwise(col("n"))).alias("clean"),
        )
    )
    n_toxic, n_clean, n_candidates = word_counts.agg(
        F.sum("toxic"), F.sum("clean"), count_if(col("toxic") > 0)
    ).first()
    if not n_toxic or not n_clean:
        return Lexicon({})

    llr = _log_likelihood_ratio(n_toxic / (n_toxic + n_clean))
    precision = col("toxic") / (col("toxic") + col("clean") + 1)
    # Correct for multiple testing: about one candidate would reach this likelihood ratio by chance.
    qualifies = (precision >= min_precision) & (llr >= math.log(n_candidates))
    terms = word_counts.unionByName(
        _aggregate_stems(word_counts.filter(~qualifies))
    ).filter(qualifies)
    top_terms = terms.orderBy(llr.desc(), F.length("word").desc(), "word").limit(
        max_terms
    )
    lexicon = Lexicon(_drop_nested_stems(top_terms.select("word", precision).collect()))

    toxic_scores = score_toxicity(examples.filter("toxic"), lexicon)
    (mean_density,) = toxic_scores.agg(
        avg(col("density").cast("decimal(18,9)"))
    ).first()
    # Calibrate so the mean toxic density is three times half_density, which scores 0.9.
    return (
        replace(lexicon, half_density=float(mean_density) / 3)
        if mean_density
        else lexicon
    )


def _log_likelihood_ratio(toxic_rate: float) -> Column:
    """Return the log-likelihood ratio of a word's toxic rate versus the overall ``toxic_rate``."""
    total = col("toxic") + col("clean")
    base_rates = {"toxic": toxic_rate, "clean": 1 - toxic_rate}
    return sum(
        zeroifnull(col(label) * log(col(label) / total / base_rate))
        for label, base_rate in base_rates.items()
    )


def _aggregate_stems(word_counts: DataFrame) -> DataFrame:
    """Sum ``word_counts`` by prefix, keeping stems with enough word forms in toxic documents."""
    stem = concat(substring("word", 1, "length"), lit(STEM_WILDCARD)).alias("word")
    n_forms = count_if(col("toxic") > 0).alias("forms")
    return (
        word_counts.withColumn("length", explode(lit(list(_STEM_LENGTHS))))
        .filter(col("length") <= F.length("word"))
        .groupBy(stem)
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), n_forms)
        .filter(col("forms") >= _MIN_STEM_FORMS)
        .drop("forms")
    )


def _drop_nested_stems(ranked_terms: Sequence[Row]) -> dict[str, float]:
    """Where one stem is a prefix of another, keep the higher ranked; both cover the same words."""
    weights, seen_prefixes = {}, set()
    for term, weight in ranked_terms:
        if term.endswith(STEM_WILDCARD):
            prefixes = {term[:length] + STEM_WILDCARD for length in range(len(term))}
            if term in seen_prefixes or prefixes & weights.keys():
                continue
            seen_prefixes |= prefixes
        weights[term] = weight
    return weights


def _count_word_occurrences(part: pa.RecordBatch) -> pa.Table:
    """Count each word's clean occurrences and hash the adjacent words of each toxic occurrence."""

    def tokenize_class(is_toxic: bool) -> batches.Tokens:
        rows = zip(part["text"].to_pylist(), part["toxic"].to_pylist())
        normalized = [fold(text) for text, label in rows if label == is_toxic]
        return batches.tokenize_words(pa.array(normalized, pa.string()))

    def to_table(
        words: pa.Array, is_toxic: bool, context: np.ndarray, n: np.ndarray
    ) -> pa.Table:
        columns = {
            "word": words,
            "toxic": np.full(len(n), is_toxic),
            "context": context,
            "n": n,
        }
        return pa.table(columns).filter(n > 0)

    clean = tokenize_class(False)
    toxic = tokenize_class(True)
    hashes = toxic.hashes()
    same_doc = toxic.rows[:-1] == toxic.rows[1:]
    context = np.zeros_like(hashes)
    context[1:] += hashes[:-1] * same_doc * batches.GOLDEN_GAMMA
    context[:-1] += hashes[1:] * same_doc
    clean_counts = clean.frequencies()
    toxic_counts = np.ones_like(toxic.ids)
    return pa.concat_tables(
        [
            to_table(
                clean.vocabulary, False, np.zeros_like(clean_counts), clean_counts
            ),
            to_table(
                toxic.vocabulary.take(toxic.ids),
                True,
                context.view(np.int64),
                toxic_counts,
            ),
        ]
    )


@dataclass(frozen=True)
class _LexiconMatcher:
    """Matches a lexicon's terms and exceptions in one pass per spelling variant of a text."""

    lexicon: Lexicon

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        entries = [(term, term) for term in self.lexicon.weights]
        entries += [(phrase, None) for phrase in self.lexicon.exceptions]
        for pattern, term in entries:
            if normalized := fold(pattern):
                key = (
                    f" {normalized}"
                    if pattern.endswith(STEM_WILDCARD)
                    else f" {normalized} "
                )
                automaton.add_word(key, (len(key), term))
        automaton.make_automaton()
        return automaton

    def _terms_in(self, normalized: str) -> list[str]:
        if not len(self._automaton):
            return []
        matches = [
            (last_index + 1 - length, last_index + 1, term)
            for variant in sorted(spelling_variants(f" {normalized} "))
            for last_index, (length, term) in self._automaton.iter(variant)
        ]
        matches.sort(key=lambda match: (match[0], -match[1], match[2] is not None))
        terms, max_end = [], 0
        for _, end, term in matches:
            if end > max_end:
                max_end = end
                if term:
                    terms.append(term)
        return terms

    def rate(self, part: pa.RecordBatch) -> pa.Array:
        """Return the toxicity score and match statistics for each text in the batch."""
        densities, hits = [], []
        for normalized in map(fold, part["text"].to_pylist()):
            hits.append(self._terms_in(normalized))
            n_words = normalized.count(" ") + bool(normalized)
            total_weight = sum(self.lexicon.weights[term] for term in hits[-1])
            densities.append(total_weight / (n_words + self.lexicon.prior_words))
        odds = (np.array(densities) / self.lexicon.half_density) ** 2
        return batches.to_struct_array(
            score=odds / (1 + odds),
            density=densities,
            n_hits=list(map(len, hits)),
            terms=pa.array(
                [sorted(set(terms)) for terms in hits], pa.list_(pa.string())
            ),
        )
