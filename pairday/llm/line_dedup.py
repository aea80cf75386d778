"""Hash-based deduplication of lines, paragraphs and passages across a corpus.

Each unit is normalised and hashed, digests are grouped across the corpus, and all but the earliest
occurrence of each are removed. Each task first deduplicates its own documents locally, so a very
common line reaches its group only about once per task. Only digests and offsets are grouped.

A sliding window starts at every word, which produces too many windows to shuffle. They are first
compared as stretches of consecutive windows (see ``word_windows``), and duplicate stretches are
removed. A window in any remaining stretch can only duplicate one in a different stretch with the
same anchor, so windows are hashed individually only in those stretches. The result is the same as
hashing every window. Each text is shuffled at most twice: to join with those stretches, and to
join with the spans to remove.
"""

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from pairday.llm import batches
from pairday.llm.documents import document_key, clean_text_column
from pairday.llm.word_windows import WordWindows
from pairday.operators.skew import with_group_aggregates
from pairday.storage import materialize

_LINE_END = re.compile(r"\n")
_PARAGRAPH_END = re.compile(r"\n(?:[^\S\n]*\n)+")
# Latin, Greek and Cyrillic capitals.
_CAPITALS = "A-ZÀ-ÖØ-ÞΑ-ΩЀ-Я"
# A sentence may start after a full stop or line break, and at any capitalised word.
_SENTENCE_END = re.compile(
    rf"[\s。！？](?:(?<=[.!?]\s)|(?<=[\n。！？])|(?=[{_CAPITALS}][^{_CAPITALS}]))\s*"
)
_SPAN = pa.struct({"start": pa.int32(), "end": pa.int32()})
_SORT_KEYS = ["rank", "doc_id", "content"]
_MAX_CACHED_DIGESTS = 1_000_000
_RESULT_SCHEMA = (
    "text string, removed array<struct<start: int, end: int>>, removed_chars long"
)
# Splits a row's ``text`` into units to hash, yielding (content, start, end, optional anchor).
_Splitter = Callable[[dict], Iterator[tuple[str, int, int, int | None]]]


@dataclass(frozen=True)
class DedupUnits:
    """Settings for splitting a text into the units to deduplicate.

    Attributes:
        paragraphs: Compare blocks between blank lines instead of lines.
        min_chars: Minimum line or paragraph length. Shorter ones repeat by chance and are skipped.
        passage_chars: Each minimal run of sentences that reaches this length is also a unit. This
            catches passages pasted into the middle of a line, which line hashes miss. ``None``
            disables both sentence-based and word-based passages.
        passage_words: Sliding window size in words. Each window is also a unit, so a duplicate at
            least this long is removed from its first word to its last, regardless of punctuation.
    """

    paragraphs: bool = False
    min_chars: int = 25
    passage_chars: int | None = 100
    passage_words: int = 51

    def of(self, text: str) -> Iterator[tuple[str, int, int]]:
        """Yield each unit's normalised content and its start and end offsets in ``text``."""
        yield from self.delimited(text)
        if self.passage_chars:
            yield from WordWindows(text, self.passage_words)

    def delimited(self, text: str) -> Iterator[tuple[str, int, int]]:
        """Yield the units aligned to line, paragraph or sentence boundaries."""
        for start, end in _split_spans(
            text, _PARAGRAPH_END if self.paragraphs else _LINE_END
        ):
            if len(content := normalise(text[start:end])) >= max(self.min_chars, 1):
                yield content, start, end
        if self.passage_chars:
            yield from self._passages(text)

    def _passages(self, text: str) -> Iterator[tuple[str, int, int]]:
        segments = (
            (normalise(text[slice(*span)]), span)
            for span in _split_spans(text, _SENTENCE_END)
        )
        sentences = [(f"{content}\n", *span) for content, span in segments if content]
        joined = "".join(content for content, _, _ in sentences)
        offsets = [0, *accumulate(len(content) for content, _, _ in sentences)]
        indices = range(len(offsets))
        # The shortest runs starting and ending at each sentence cover any longer duplicate.
        runs = {
            (i, bisect_left(offsets, offsets[i] + self.passage_chars)) for i in indices
        }
        runs |= {
            (bisect_right(offsets, offsets[i] - self.passage_chars) - 1, i)
            for i in indices
        }
        for first, stop in sorted(runs):
            if first >= 0 and stop <= len(sentences):
                start = sentences[first][1]
                end = start + len(text[start : sentences[stop - 1][2]].rstrip("\r\n"))
                yield joined[offsets[first] : offsets[stop]], start, end


DEFAULT_DEDUP_UNITS = DedupUnits()


def normalise(unit: str) -> str:
    """Apply NFKC normalisation and case folding to ``unit``, and collapse its whitespace."""
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())


def find_duplicate_spans(
    docs: DataFrame, units: DedupUnits = DEFAULT_DEDUP_UNITS, rank: Column | None = None
) -> DataFrame:
    """Return the possibly overlapping spans of all but the earliest occurrence of each unit.

    Occurrences are ordered by document ``rank``, then by id, with nulls last in both, and then by
    offset, so duplicates within a single text are found too. The columns are the document's
    ``identity``, and ``start`` and ``end`` in code points, end exclusive. Rows with the same rank,
    id and text count as one document, not as duplicates of each other. Occurrences may overlap, so
    only the first instance of a consecutively repeated phrase is kept.
    """

    def split_units_and_stretches(row: dict) -> Iterator[tuple]:
        yield from ((*unit, None) for unit in units.delimited(row["text"]))
        if units.passage_chars:
            yield from WordWindows(row["text"], units.passage_words).stretches()

    def split_windows(row: dict) -> Iterator[tuple]:
        for span_start, span_end in sorted(
            (span["start"], span["end"]) for span in row["spans"]
        ):
            for content, start, end in WordWindows(
                row["text"][span_start:span_end], units.passage_words
            ):
                yield content, span_start + start, span_start + end, None

    ranked = docs.select(
        (lit(0) if rank is None else rank).alias("rank"),
        document_key(),
        clean_text_column(),
    )
    flagged_spans = _flag_duplicate_spans(ranked, split_units_and_stretches)
    if units.passage_chars:
        flagged_spans = materialize(
            flagged_spans.filter(col("is_repeat") | isnotnull("anchor"))
        )
        candidate_spans = with_group_aggregates(
            flagged_spans.filter(~col("is_repeat")),
            ["anchor"],
            {"stretches": count("*")},
            spread_by=["identity", "start"],
            having=col("stretches") > 1,
        )
        flagged_spans = flagged_spans.union(
            _flag_duplicate_spans(
                ranked.join(_materialize_spans(candidate_spans), "identity"),
                split_windows,
            )
        )
    return flagged_spans.filter("is_repeat").select("identity", "start", "end")


def remove_duplicate_spans(
    docs: DataFrame, units: DedupUnits = DEFAULT_DEDUP_UNITS, rank: Column | None = None
) -> DataFrame:
    """Return one row per document with ``doc_id``, the deduplicated ``text`` and the removed spans.

    ``removed`` lists the spans in order as offsets into the original text, with overlapping or
    adjacent spans merged, and ``removed_chars`` is their total length. A line is removed with its
    line break. All other text is unchanged, and a null text stays null. See
    ``find_duplicate_spans`` for what counts as a duplicate.
    """
    duplicate_spans = _materialize_spans(find_duplicate_spans(docs, units, rank))
    texts = docs.select(
        document_key(), clean_text_column(), isnotnull("text").alias("has_text")
    )
    result = batches.map_text_batches(
        _cut, _RESULT_SCHEMA, col("text"), col("spans")
    ).alias("result")
    return (
        texts.join(duplicate_spans, "identity", "left")
        .select("identity.doc_id", "has_text", result)
        .select(
            "doc_id",
            when(col("has_text"), col("result.text")).alias("text"),
            "result.removed",
            "result.removed_chars",
        )
    )


def _materialize_spans(occurrences: DataFrame) -> DataFrame:
    spans = collect_set(struct("start", "end")).alias("spans")
    return materialize(occurrences.groupBy("identity").agg(spans))


def _flag_duplicate_spans(ranked: DataFrame, splitter: _Splitter) -> DataFrame:
    """Split rows into spans with ``splitter`` and flag those whose content occurs earlier."""

    def hash_units(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hasher = _UnitHasher(splitter)
        return (
            hasher.occurrences(part)
            for batch in record_batches
            for part in batches.slice_batch(batch)
        )

    sort_order = [asc_nulls_last(name) for name in _SORT_KEYS]
    ranked = (
        ranked.select("*", "identity.*")
        .drop("identity")
        .sortWithinPartitions(*sort_order)
    )
    key_schema = ranked.select(*_SORT_KEYS).schema.toNullable().toDDL()
    schema = f"{key_schema}, digest binary, start int, end int, anchor long"

    is_local_duplicate = isnull("digest")
    # Duplicates found within a task have a null digest, so partition them by document to avoid skew.
    digest_window = Window.partitionBy(
        "digest", when(is_local_duplicate, xxhash64("doc_id", "content"))
    )
    occurrence_rank = F.rank().over(digest_window.orderBy(*sort_order, "start"))
    return ranked.mapInArrow(hash_units, schema).select(
        struct("doc_id", "content").alias("identity"),
        "start",
        "end",
        "anchor",
        (is_local_duplicate | (occurrence_rank > 1)).alias("is_repeat"),
    )


class _UnitHasher:
    """Hashes the units of one task's documents, which must arrive sorted by ``_SORT_KEYS``."""

    def __init__(self, splitter: _Splitter) -> None:
        self._split = splitter
        self._seen = set()
        self._previous = None

    def occurrences(self, part: pa.RecordBatch) -> pa.RecordBatch:
        """Return span rows, with a digest for units new to this task and null for duplicates."""
        records = [
            (row_index, *occurrence)
            for row_index, row in enumerate(part.to_pylist())
            for occurrence in self._in_row(row)
        ]
        rows, digests, starts, ends, anchors = zip(*records) if records else [()] * 5
        return (
            part.select(_SORT_KEYS)
            .take(pa.array(rows, pa.int32()))
            .append_column("digest", pa.array(digests, pa.binary()))
            .append_column("start", pa.array(starts, pa.int32()))
            .append_column("end", pa.array(ends, pa.int32()))
            .append_column("anchor", pa.array(anchors, pa.int64()))
        )

    def _in_row(self, row: dict) -> Iterator[tuple[bytes | None, int, int, int | None]]:
        if (sort_key := [row[name] for name in _SORT_KEYS]) == self._previous:
            return
        self._previous, duplicate_spans = sort_key, []
        if len(self._seen) > _MAX_CACHED_DIGESTS:
            self._seen.clear()
        for content, start, end, anchor in self._split(row):
            if (digest := xxhash.xxh3_128_digest(content.encode())) in self._seen:
                duplicate_spans.append((start, end))
            else:
                self._seen.add(digest)
                yield digest, start, end, anchor
        yield from ((None, *span, None) for span in _merge_spans(duplicate_spans))


def _split_spans(text: str, delimiter: re.Pattern) -> Iterator[tuple[int, int]]:
    """Return the spans produced by splitting ``text`` after each ``delimiter`` match."""
    return pairwise(
        [0, *(match.end() for match in delimiter.finditer(text)), len(text)]
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _cut(part: pa.RecordBatch) -> pa.Array:
    removed_spans = [
        _merge_spans((span["start"], span["end"]) for span in spans or [])
        for spans in part["spans"].to_pylist()
    ]
    deduplicated_texts = [
        "".join(
            text[start:end]
            for (_, start), (end, _) in pairwise([(0, 0), *spans, (len(text), 0)])
        )
        for text, spans in zip(part["text"].to_pylist(), removed_spans)
    ]
    return batches.to_struct_array(
        text=deduplicated_texts,
        removed=pa.array(removed_spans, pa.list_(_SPAN)),
        removed_chars=[
            sum(end - start for start, end in spans) for spans in removed_spans
        ],
    )
