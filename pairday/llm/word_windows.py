"""Fixed-size sliding word windows (shingles) over a text, grouped by winnowing.

A window's fingerprint is its minimum n-gram hash, so identical windows have the same fingerprint
regardless of position. Adjacent windows usually select the same n-gram and merge into one span.
"""

import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pairday.llm import batches

# Thai, Lao, Tibetan, Burmese, Khmer, kana and Han do not separate words with spaces.
_UNSPACED_CODE_POINTS = np.r_[
    0x0E00:0x10A0,
    0x1780:0x1800,
    0x3040:0x3100,
    0x3400:0xA000,
    0xF900:0xFB00,
    0xFF66:0xFFA0,
    0x20000:0x40000,
]
_LETTER, _WHOLE_WORD, _BLANK, _LINE_BREAK = range(4)
_CHAR_TYPES = np.full(sys.maxunicode + 1, _LETTER, np.uint8)
_CHAR_TYPES[_UNSPACED_CODE_POINTS] = _WHOLE_WORD
_CHAR_TYPES[[code for code in range(0x10000) if chr(code).isspace()]] = _BLANK
_CHAR_TYPES[[ord("\r"), ord("\n")]] = _LINE_BREAK


class WordWindows:
    """Sliding windows of ``size`` words over ``text``, NFKC-normalized and case-folded.

    Words are split on whitespace; in scripts without spaces, each character counts as a word. A
    span includes the whitespace after its last word, up to but excluding any line break.
    """

    def __init__(self, text: str, size: int) -> None:
        char_types = _CHAR_TYPES.take(_code_points(f"\n{text}\n"))
        is_letter = char_types == _LETTER
        is_unspaced = char_types[1:] == _WHOLE_WORD
        is_word_start = is_unspaced | (is_letter[1:] & ~is_letter[:-1])
        boundaries = np.flatnonzero(is_word_start | (char_types[1:] == _LINE_BREAK))
        start_indices = np.flatnonzero(is_word_start[boundaries])
        self._starts = boundaries[start_indices]
        self._ends = boundaries[start_indices + 1]
        self._size = size
        self._count = len(start_indices) - size + 1

        words = text.split()
        if is_unspaced.any():
            words = [
                text[start:end].rstrip() for start, end in zip(self._starts, self._ends)
            ]
        # Prefix words with a newline so a window never equals a line or sentence of the same words.
        self._folded = unicodedata.normalize(
            "NFKC", "\n".join(["", *words, ""])
        ).casefold()
        self._codes = _code_points(self._folded)
        self._offsets = np.flatnonzero(self._codes == ord("\n"))

    def __iter__(self) -> Iterator[tuple[str, int, int]]:
        """Iterate over the content, start offset and end offset of each window."""
        window_indices = np.arange(self._count)
        return zip(*self._runs(window_indices, window_indices))

    def stretches(self) -> Iterator[tuple[str, int, int, int]]:
        """Iterate over the content, start offset, end offset and fingerprint of each merged span.

        Every window belongs to exactly one span, and a span has no duplicate windows. N-gram hashes
        can collide, so equal fingerprints alone do not prove a match.
        """
        if self._count < 1:
            return iter(())
        char_bigrams = (
            self._codes[:-1].astype(np.uint64) << np.uint64(32) | self._codes[1:]
        )
        word_hashes = np.add.reduceat(
            batches.mix_hashes(char_bigrams), self._offsets[:-1]
        )
        ngram_size = max(1, self._size * 2 // 5)
        weights = np.full(ngram_size, batches.GOLDEN_GAMMA).cumprod()
        ngram_hashes = np.convolve(word_hashes, weights, "valid").view(np.int64)
        min_indices = sliding_window_view(
            ngram_hashes, self._size - ngram_size + 1
        ).argmin(axis=1)
        min_indices += np.arange(self._count)
        boundaries = np.flatnonzero(
            np.concatenate(([True], min_indices[1:] != min_indices[:-1], [True]))
        )
        first_windows = boundaries[:-1]
        last_windows = boundaries[1:] - 1
        return zip(
            *self._runs(first_windows, last_windows),
            ngram_hashes[min_indices[first_windows]].tolist(),
        )

    def _runs(
        self, first_windows: np.ndarray, last_windows: np.ndarray
    ) -> tuple[Iterator[str], list, list]:
        """Return the contents, start offsets and end offsets of inclusive ranges of windows."""
        stops = last_windows + self._size
        spans = zip(
            self._offsets[first_windows].tolist(), self._offsets[stops].tolist()
        )
        contents = (self._folded[start:end] for start, end in spans)
        return (
            contents,
            self._starts[first_windows].tolist(),
            self._ends[stops - 1].tolist(),
        )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
