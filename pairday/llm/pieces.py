"""SentencePiece encoding and decoding of a text column using streaming Viterbi search.

The search runs over the lattice of vocabulary pieces. A new piece can only extend a path that ends
within the maximum piece length of the current position. Once all such paths converge on one
boundary, the ids before it are final and can be emitted and dropped from memory. Convergence is
guaranteed between two bytes that are never adjacent in any piece, such as at the end of a word.
Texts are pre-split into segments at those points, so a task searches each distinct segment once.

For a unigram model, the best path has the highest total score. BPE scores are merge priorities and
cannot be summed. However, BPE produces the unique segmentation in which every pair of adjacent
pieces, re-encoded in isolation, yields the same two pieces (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). For BPE the search therefore allows only those transitions,
and the ids match the SentencePiece library for both model types.
"""

import math
import os
import re
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from pairday.llm import batches
from pairday.llm.documents import doc_id, clean_text_column

_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHE_KEY_LENGTH = 64
_CONTINUATION_BYTES = slice(0x80, 0xC0)
# The best path to a boundary: its score and its last piece, which is also its backpointer.
_ViterbiPath = tuple[float, str]


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary of a SentencePiece model, with the word boundary marker replaced by a space.

    Attributes:
        ids: The id of each text piece.
        scores: The score of each text piece.
        surfaces: The bytes that each id decodes to.
        byte_ids: The fallback id of each byte, used for out-of-vocabulary characters.
        unknown_id: The id substituted for invalid ids when decoding. Encoding never produces it.
        merges: Whether this is a BPE model rather than a unigram model.
        prefix: The string prepended to every non-empty text.
    """

    ids: Mapping[str, int]
    scores: Mapping[str, float]
    surfaces: Sequence[bytes]
    byte_ids: Mapping[int, int]
    unknown_id: int
    merges: bool
    prefix: str


def load_model(name: str, model_dir: str | None = None) -> PieceModel:
    """Load a model file from ``model_dir``, which defaults to ``$TOKENIZER_DIR``.

    Models that normalize text, lack byte fallback or have user-defined pieces are rejected.
    """
    proto = ModelProto.FromString(
        Path(model_dir or os.environ["TOKENIZER_DIR"], name).read_bytes()
    )
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    piece_types = proto.SentencePiece
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or not trainer.byte_fallback
        or trainer.treat_whitespace_as_suffix
        or normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in proto.pieces
        )
    ):
        raise ValueError(f"{name} is not a plain, lossless unigram or BPE model")
    ids = {}
    scores = {}
    byte_ids = {}
    surfaces = [b""] * len(proto.pieces)
    surfaces[trainer.unk_id] = trainer.unk_surface.encode()
    for piece_id, piece in enumerate(proto.pieces):
        if piece.type == piece_types.NORMAL:
            text = piece.piece.replace("▁", " ")
            ids[text], scores[text], surfaces[piece_id] = (
                piece_id,
                piece.score,
                text.encode(),
            )
        elif piece.type == piece_types.BYTE:
            byte = int(piece.piece.strip("<>"), 16)
            byte_ids[byte], surfaces[piece_id] = piece_id, bytes([byte])
    is_bpe = trainer.model_type == TrainerSpec.BPE
    prefix = " " * normalizer.add_dummy_prefix
    return PieceModel(ids, scores, surfaces, byte_ids, trainer.unk_id, is_bpe, prefix)


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to the original text. A null or empty text has no ids.
    The SentencePiece library treats a literal U+2581 as a space; this function preserves it by
    encoding its bytes.
    """
    schema = "ids array<int>, n_tokens long, round_trip boolean"
    encoded = batches.map_text_batches(
        Segmenter(model).encode_all, schema, clean_text_column()
    )
    return docs.select(doc_id(), encoded.alias("encoded")).select("doc_id", "encoded.*")


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Control ids are skipped, null or out-of-range ids are treated as unknown, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    segmenter = Segmenter(model)

    def decode_all(id_lists: pa.Array) -> pa.Array:
        return segmenter.decode_all(id_lists)

    return arrow_udf(decode_all, "string")(ids)


class _BoundedCache(dict):
    """A cache that memoizes ``compute`` for short keys and is cleared when full."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        value = self._compute(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class Segmenter:
    """A tokenizer holding a model and the lookup tables each task builds from it."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._reach = max(map(len, model.ids))
        alphabet = re.escape("".join(piece for piece in model.ids if len(piece) == 1))
        self._unknown = re.compile(f"([^{alphabet}]+)")
        self._inseparable = np.zeros((256, 256), bool)
        self._inseparable[:, _CONTINUATION_BYTES] = True
        for pair in {pair for piece in model.ids for pair in pairwise(piece.encode())}:
            self._inseparable[pair] = True

    @cached_property
    def _lattice(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._model.scores.items():
            automaton.add_word(
                piece, (piece, len(piece), 0.0 if self._model.merges else score)
            )
        automaton.make_automaton()
        return automaton

    @cached_property
    def _may_follow(self) -> Mapping[tuple[str, str], bool] | None:
        return _BoundedCache(self._survives_merging) if self._model.merges else None

    @cached_property
    def _packed_ids(self) -> Mapping[str, bytes]:
        return _BoundedCache(self._encode_stretch)

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(self._model.surfaces, pa.binary())

    def best_path(self, text: str) -> Iterator[list[str]]:
        """Yield lists of pieces as they become final. All characters must be in the vocabulary."""
        valid_transitions = self._may_follow
        unreached = (-math.inf, "")
        # Best paths to each boundary since the last yield; the first is at ``window_start``.
        window: list[_ViterbiPath] = [(0.0, "")]
        window_start, next_check = 0, 2 * self._reach
        for last_index, (piece, length, piece_score) in self._lattice.iter(text):
            end = last_index + 1 - window_start
            if end == len(window):
                if end >= next_check:
                    boundary = _find_convergence_point(window, self._reach)
                    yield _backtrack_pieces(window, boundary)
                    del window[:boundary]
                    window_start = window_start + boundary
                    end = end - boundary
                    next_check = 2 * end
                window.append(unreached)
            score, prev_piece = window[end - length]
            score += piece_score
            if score > window[end][0] and (
                valid_transitions is None or valid_transitions[prev_piece, piece]
            ):
                window[end] = score, piece
        yield _backtrack_pieces(window, len(window) - 1)

    def encode_all(self, batch: pa.RecordBatch) -> pa.Array:
        """Return the token ids, token count and round-trip check for each text in ``batch``."""
        texts = batch["text"]
        prefixed = pc.binary_join_element_wise(self._model.prefix, texts, "")
        segments, segment_offsets = self._cut(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        dict_encoded = segments.dictionary_encode()
        cached_ids = map(
            self._packed_ids.__getitem__, dict_encoded.dictionary.to_pylist()
        )
        packed_ids = pa.array(cached_ids, pa.binary()).take(dict_encoded.indices)
        data, offsets = _get_string_buffers(packed_ids)
        flat_ids = data.view(np.int32)
        ids = pa.ListArray.from_arrays(
            offsets[segment_offsets] // flat_ids.itemsize, flat_ids
        )
        n_tokens = ids.value_lengths().cast(pa.int64())
        round_trip = pc.equal(self.decode_all(ids), texts)
        return batches.to_struct_array(
            ids=ids, n_tokens=n_tokens, round_trip=round_trip
        )

    def decode_all(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unknown_id
        )
        offsets = np.append(
            0, id_lists.value_lengths().fill_null(0).to_numpy().cumsum()
        )
        piece_bytes = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._surfaces.take(ids), mask=id_lists.is_null()
        )
        texts = [
            (
                None
                if data is None
                else data.decode(errors="replace").removeprefix(self._model.prefix)
            )
            for data in pc.binary_join(piece_bytes, b"").to_pylist()
        ]
        return pa.array(texts, pa.string())

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries that no piece can span.

        Return the segments and the index of each text's first segment, followed by an end index.
        """
        data, offsets = _get_string_buffers(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inseparable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
        )
        return segments, np.searchsorted(boundaries, offsets)

    def _encode_stretch(self, segment: str) -> bytes:
        model, ids = self._model, array("i")
        for index, chunk in enumerate(self._unknown.split(segment)):
            if index % 2:
                ids.extend(map(model.byte_ids.__getitem__, chunk.encode()))
            else:
                for pieces in self.best_path(chunk):
                    ids.extend(map(model.ids.__getitem__, pieces))
        return ids.tobytes()

    def _survives_merging(self, pair: tuple[str, str]) -> bool:
        """Return whether running BPE on two concatenated pieces yields the same pieces."""
        get_score = self._model.scores.get
        symbols = list("".join(pair))
        while scores := [
            get_score(left + right, -math.inf) for left, right in pairwise(symbols)
        ]:
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == [piece for piece in pair if piece]


def _get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a newly built (unsliced) string array without nulls."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def _find_convergence_point(
    window: Sequence[_ViterbiPath], max_piece_length: int
) -> int:
    """Return the latest boundary shared by the last ``max_piece_length`` paths in ``window``."""
    frontier = set(range(len(window) - max_piece_length, len(window)))
    while len(frontier) > 1:
        latest = max(frontier)
        frontier.remove(latest)
        frontier.add(latest - len(window[latest][1]))
    return frontier.pop()


def _backtrack_pieces(window: Sequence[_ViterbiPath], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(window[boundary][1])
        boundary -= len(pieces[-1])
    return pieces[::-1]
