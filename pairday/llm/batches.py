"""Vectorized text processing within a task, slicing Arrow batches to bound memory usage."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, struct

MAX_SLICE_BYTES = 2**20
_MAX_BUFFERED_COUNTS = 2**20
# The odd 64-bit multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices with up to ``MAX_SLICE_BYTES`` of ``text``; a larger row gets its own slice."""
    offsets = np.append(
        0, np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
    )
    start = 0
    while start < len(batch):
        stop_at_limit = (
            int(np.searchsorted(offsets, offsets[start] + MAX_SLICE_BYTES, "right")) - 1
        )
        stop = max(start + 1, stop_at_limit)
        yield batch.slice(start, stop - start)
        start = stop
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory, which a reused worker would otherwise retain between tasks."""
    pa.default_memory_pool().release_unused()


def map_text_batches(
    func: Callable[[pa.RecordBatch], pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of ``columns``, which must include ``text``."""

    def apply_to_slices(rows: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(func, slice_batch(pa.RecordBatch.from_struct_array(rows))))
        )

    return arrow_udf(apply_to_slices, return_type)(struct(*columns))


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def aggregate_counts(
    df: DataFrame, count_func: Callable[[pa.RecordBatch], pa.Table], key_schema: str
) -> DataFrame:
    """Apply ``count_func`` to slices of ``df`` and sum ``n`` by the columns in ``key_schema``.

    Each task pre-aggregates its slices and flushes the partial sums when its buffer gets too large.
    """

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        names = tables[0].column_names
        groups = pa.concat_tables(tables).group_by(names[:-1], use_threads=False)
        return (
            groups.aggregate([("n", "sum")])
            .select([*names[:-1], "n_sum"])
            .rename_columns(names)
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch_slice in (
            batch_slice for batch in batches for batch_slice in slice_batch(batch)
        ):
            buffer.append(count_func(batch_slice))
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                buffer = [merge_counts(buffer)]
                if len(buffer[0]) > _MAX_BUFFERED_COUNTS // 2:
                    yield from buffer.pop().to_batches()
        if buffer:
            buffer = [merge_counts(buffer)]
            yield from buffer.pop().to_batches()
        release_memory()

    counts_df = df.mapInArrow(count_partition, f"{key_schema}, n long")
    return counts_df.groupBy(*counts_df.columns[:-1]).agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Tokens:
    """Flattened, dictionary-encoded tokens (words or lines) for a batch of texts.

    Attributes:
        vocabulary: The distinct tokens.
        ids: The index of each token in ``vocabulary``.
        rows: The index of each token's source text.
        counts: The number of tokens in each text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, split_texts: pa.ListArray) -> "Tokens":
        """Build from ``split_texts``, dropping tokens that are empty or only ASCII whitespace."""
        encoded = split_texts.flatten().dictionary_encode()
        is_token = (
            pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()
            > 0
        )
        ids = encoded.indices.to_numpy().astype(np.int64)
        token_mask = is_token[ids]
        rows = pc.list_parent_indices(split_texts).to_numpy()[token_mask]
        return cls(
            encoded.dictionary,
            ids[token_mask],
            rows,
            np.bincount(rows, minlength=len(split_texts)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, deterministic across tasks."""
        vocabulary_bytes = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary_bytes), np.uint64)[
            self.ids
        ]

    def frequencies(self) -> np.ndarray:
        """Count the occurrences of each ``vocabulary`` entry."""
        return np.bincount(self.ids, minlength=len(self.vocabulary))


def tokenize_words(texts: pa.Array) -> Tokens:
    """Split texts into words on ASCII whitespace."""
    return Tokens.of(pc.ascii_split_whitespace(texts))


def map_characters(
    texts: pa.Array, func: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Map each character through ``func`` and return the values and their source row indices."""
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    lookup = np.bincount(code_points)
    unique_code_points = np.flatnonzero(lookup)
    lookup[unique_code_points] = [
        func(chr(code_point)) for code_point in unique_code_points
    ]
    return lookup[code_points], np.repeat(
        np.arange(len(texts)), pc.utf8_length(texts).to_numpy()
    )


def compute_histograms(
    rows: np.ndarray, bins: np.ndarray, num_rows: int, num_bins: int
) -> np.ndarray:
    """Return per-row bin counts as an array of shape ``(num_rows, num_bins)``."""
    return np.bincount(rows * num_bins + bins, minlength=num_rows * num_bins).reshape(
        num_rows, num_bins
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 mixer so that each output bit depends on every input bit."""
    for multiplier in _SPLITMIX_MULTIPLIERS:
        hashes = hashes * multiplier
        hashes ^= hashes >> np.uint64(32)
    return hashes
