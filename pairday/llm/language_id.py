"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are stored together,
with one bit per language in every slot, so ANDing an n-gram's slots gives a bitmask of all
languages that contain it. The predicted language is the one with the most hits, after correcting
for the false positives expected at its filter's fill ratio.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    explode,
    expr,
    lit,
    shiftright,
)

from pairday.llm import batches
from pairday.llm.documents import collect_at_most, doc_id, clean_text_column
from pairday.storage import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Bit offsets at which an n-gram's three slot indices are extracted from its 64-bit hash.
_PROBE_SHIFTS = (0, 21, 42)
_MAX_SLOT_BITS = 21
_BITS_OF_MASK = (np.arange(256)[:, None] >> np.arange(8)) & 1


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages``, which are sorted by descending training data size.

    Language ``i`` is bit ``i % 8`` of row ``i // 8`` of ``planes``, which has a column per slot.
    """

    languages: Sequence[str]
    planes: np.ndarray
    lengths: Sequence[int]

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The false positive rate of each language's filter, estimated from its fill ratio."""
        set_bit_counts = [
            np.bincount(plane, minlength=256) @ _BITS_OF_MASK for plane in self.planes
        ]
        fill_ratios = (
            np.concatenate(set_bit_counts)[: len(self.languages)] / self.planes.shape[1]
        )
        return fill_ratios ** len(_PROBE_SHIFTS)

    def coverage(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        mask_counts = np.zeros((len(self.planes), len(texts), 256), np.int64)
        for hashes, rows in _hash_ngrams(texts, self.lengths):
            slots = [
                (hashes >> shift) & (self.planes.shape[1] - 1)
                for shift in _PROBE_SHIFTS
            ]
            for plane, plane_counts in zip(self.planes, mask_counts):
                mask = reduce(np.bitwise_and, (plane[slot] for slot in slots))
                plane_counts += batches.compute_histograms(rows, mask, len(texts), 256)
        hits = np.hstack(mask_counts @ _BITS_OF_MASK)[:, : len(self.languages)]
        hit_rates = hits / np.maximum(mask_counts[0].sum(axis=1, keepdims=True), 1)
        fp_rates = self.false_positive_rates
        return ((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9)).clip(0, 1)


def fit_filters(
    docs: DataFrame,
    lengths: Sequence[int] = (2, 4),
    slot_bits: int = 20,
    min_frequency: float = 5e-6,
    max_frequency_ratio: float = 4.0,
) -> LanguageFilters:
    """Fit filters of ``2 ** slot_bits`` slots on the ``text`` of rows with a non-null ``lang``.

    Large corpora contain foreign-language quotations, so a single occurrence is not enough. An
    n-gram is added to a language's filter if its relative frequency is at least ``min_frequency``,
    which bounds the fill ratio, and it is at most ``max_frequency_ratio`` times as frequent in any
    other language. Raises an error if there are more than ``MAX_LANGUAGES`` languages.
    """
    if not 0 < slot_bits <= _MAX_SLOT_BITS:
        raise ValueError(f"slot_bits must lie between 1 and {_MAX_SLOT_BITS}")
    labelled = docs.select(clean_text_column(), col("lang").cast("string")).dropna(
        subset="lang"
    )
    count_ngrams = partial(_count, lengths)
    counts = materialize(
        batches.aggregate_counts(labelled, count_ngrams, "lang string, gram long")
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    language_rows = collect_at_most(totals, MAX_LANGUAGES, "languages")
    languages = [
        row.lang
        for row in sorted(language_rows, key=lambda row: (-row.total, row.lang))
    ]
    planes = np.zeros((-(-len(languages) // 8), 2**slot_bits), np.uint8)
    if not languages:
        return LanguageFilters(languages, planes, lengths)

    frequency = col("n") / col("total")
    language_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
    slots = [
        shiftright("gram", shift).bitwiseAND(2**slot_bits - 1)
        for shift in _PROBE_SHIFTS
    ]
    # The collected result has at most one row per byte of the filters.
    slot_masks = (
        counts.join(broadcast(totals), "lang")
        .filter(frequency >= min_frequency)
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
        .filter(frequency * max_frequency_ratio >= col("highest"))
        .select(language_index.alias("index"), explode(array(*slots)).alias("slot"))
        .groupBy(
            shiftright("index", 3).cast("byte").alias("plane"), col("slot").cast("int")
        )
        .agg(expr("bit_or(shiftleft(1, index % 8))").cast("short"))
        .toArrow()
    )
    plane, slot, mask = (column.to_numpy() for column in slot_masks.columns)
    planes[plane, slot] = mask
    return LanguageFilters(languages, planes, lengths)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each document's language, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the estimated fraction of the text's n-grams that belong to the language. Ties go
    to the language with more training data. Texts that are null or have no letters get ``und`` with
    score 0, as do all texts if ``filters`` has no languages.
    """
    prediction = batches.map_text_batches(
        partial(_predict_batch, filters),
        "lang_pred string, score double",
        clean_text_column(),
    )
    return docs.select(doc_id(), prediction.alias("guess")).select("doc_id", "guess.*")


def _letter_code(character: str) -> int:
    """Return the lowercase code point of a letter or mark, or that of a space otherwise."""
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )


def _hash_ngrams(
    texts: pa.Array, lengths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and their row indices per length, with one space around each word."""
    padded = pc.binary_join_element_wise("", texts, "", " ")
    codes, rows = batches.map_characters(padded, _letter_code)
    is_space = codes == ord(" ")
    keep_mask = ~np.append(
        False, is_space[1:] & is_space[:-1] & (rows[1:] == rows[:-1])
    )
    codes = codes[keep_mask].view(np.uint64)
    rows = rows[keep_mask]
    hashes = codes
    for length in range(1, max(lengths) + 1):
        if length in lengths:
            end_rows = rows[length - 1 :]
            is_same_row = rows[: len(end_rows)] == end_rows
            yield batches.mix_hashes(hashes[is_same_row]).view(np.int64), end_rows[
                is_same_row
            ]
        hashes = hashes[:-1] * batches.GOLDEN_GAMMA + codes[length:]


def _count(lengths: Sequence[int], part: pa.RecordBatch) -> pa.Table:
    tables = []
    for lang in part["lang"].unique():
        for hashes, _ in _hash_ngrams(
            part["text"].filter(pc.equal(part["lang"], lang)), lengths
        ):
            ngrams, counts = pa.array(hashes).value_counts().flatten()
            tables.append(
                pa.table(
                    {"lang": pa.repeat(lang, len(counts)), "gram": ngrams, "n": counts}
                )
            )
    return pa.concat_tables(tables)


def _predict_batch(filters: LanguageFilters, part: pa.RecordBatch) -> pa.Array:
    texts = part["text"]
    coverage = (
        filters.coverage(texts) if filters.languages else np.zeros((len(texts), 1))
    )
    predictions = pa.array(filters.languages or [UNDETERMINED]).take(
        coverage.argmax(axis=1)
    )
    has_letter = pc.match_substring_regex(texts, r"\pL")
    return batches.to_struct_array(
        lang_pred=pc.if_else(has_letter, predictions, UNDETERMINED),
        score=pc.if_else(has_letter, coverage.max(axis=1), 0.0),
    )
