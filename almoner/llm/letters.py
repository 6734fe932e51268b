"""Vectorized tokenization of a batch of texts into single-script words."""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from almoner.llm.workers import lengths_to_offsets, positions_within_runs

# Unicode blocks of the most common scripts. All other letters map to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NO_LETTER, MARK, OTHER_SCRIPT, FIRST_SCRIPT = range(4)
NUM_SCRIPTS = FIRST_SCRIPT + len(SCRIPT_RANGES)
# Only the first four Unicode planes contain letters.
_LETTER_LIMIT = 0x40000


@dataclass(frozen=True)
class Vocabulary:
    """Distinct words, stored as concatenated lowercase code points with lengths and scripts."""

    letters: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray

    def hashes(self, prefix_length: int | Sequence[int] = sys.maxsize) -> np.ndarray:
        """Return a stable 64-bit hash of each word, or of its first `prefix_length` letters.

        A sequence of prefix lengths returns one row of hashes per length, in a single pass.
        """
        terms = mix64(
            (positions_within_runs(self.lengths) << 21 | self.letters).view(np.uint64)
        )
        sums = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(terms, out=sums[1:])
        starts = lengths_to_offsets(self.lengths)[:-1]
        return (
            sums[starts + np.minimum.outer(prefix_length, self.lengths)] - sums[starts]
        )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order, encoded as indices into `vocabulary`.

    `counts` holds the word count of each text, and `starts` each word's offset within its text.
    """

    vocabulary: Vocabulary
    entries: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: Sequence[str]) -> Words:
    """Split texts into maximal runs of same-script letters, including their combining marks."""
    script_table, lowercase_table = _character_tables()
    code_points = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    scripts = script_table.take(code_points)
    if (is_mark := scripts == MARK).any():
        scripts = scripts[
            np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(code_points))))
        ]
    bounds = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    is_word = scripts[bounds[:-1]] != NO_LETTER
    starts = bounds[np.flatnonzero(is_word)]

    letters, lengths, entries = _deduplicate_runs(
        lowercase_table.take(code_points), bounds, is_word
    )
    entry_starts = np.empty(len(lengths), np.int64)
    entry_starts[entries] = starts
    vocabulary = Vocabulary(letters, lengths, scripts[entry_starts])

    text_starts = lengths_to_offsets(np.array([len(text) + 1 for text in texts])) + 1
    counts = np.diff(np.searchsorted(starts, text_starts))
    return Words(
        vocabulary, entries, starts - np.repeat(text_starts[:-1], counts), counts
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    return values ^ values >> 31


def _deduplicate_runs(
    values: np.ndarray, bounds: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode the runs selected by `mask`.

    Returns the concatenated distinct runs, their lengths, and each selected run's dictionary index.
    """
    if not mask.any():
        return values[:0], np.empty(0, np.int64), np.empty(0, np.int32)
    downcast = values.astype(np.min_scalar_type(values.max()), copy=False)
    buffers = np.packbits(mask, bitorder="little"), bounds * downcast.itemsize, downcast
    runs = pa.Array.from_buffers(
        pa.large_binary(), len(mask), list(map(pa.py_buffer, buffers))
    )
    encoded = runs.dictionary_encode()
    lengths = pc.binary_length(encoded.dictionary).to_numpy() // downcast.itemsize
    distinct = np.frombuffer(
        encoded.dictionary.buffers()[2], downcast.dtype, lengths.sum()
    )
    return (
        distinct.astype(values.dtype),
        lengths,
        encoded.indices.drop_null().to_numpy(),
    )


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables mapping code points to scripts, and letters and marks to lowercase."""
    characters = [chr(code_point) for code_point in range(_LETTER_LIMIT)]
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    scripts = np.zeros(sys.maxunicode + 1, np.uint8)
    letter_planes = scripts[:_LETTER_LIMIT]
    letter_planes[:] = OTHER_SCRIPT
    for script, ranges in enumerate(SCRIPT_RANGES.values(), FIRST_SCRIPT):
        for first, last in ranges:
            letter_planes[first : last + 1] = script
    letter_planes[categories != "L"] = NO_LETTER
    letter_planes[categories == "M"] = MARK
    lowercase_table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    lowercase_table[:_LETTER_LIMIT] = [
        ord(character.lower()[0]) for character in characters
    ]
    lowercase_table[scripts == NO_LETTER] = 0
    return scripts, lowercase_table
