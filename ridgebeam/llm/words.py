"""Vectorized tokenization of text batches into 64-bit word hashes, without a Python object per word."""

from collections.abc import Callable
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ridgebeam.llm.batches import split_at_word_ends

STEM_LENGTH = 5

_CHUNK_LENGTH = 1 << 16
_NUM_CODE_POINTS = 0x110000
_BASIC_PLANE_SIZE = 0x10000


class Words(NamedTuple):
    """The words of a batch of texts, in order. Positions are character offsets within each word's own text."""

    hashes: np.ndarray
    stems: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    by_text: list[slice]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class WordHasher:
    """Splits texts into words, and hashes each word and its first ``STEM_LENGTH`` characters.

    ``fold`` maps a character to its normalized form, or to "" for separators, which must include space and
    line feed. It is applied only to the Basic Multilingual Plane; other characters are left unchanged.
    """

    def __init__(self, fold: Callable[[str], str]):
        self._fold = fold

    def __call__(self, texts: list[str]) -> Words:
        hashed_chunks, offset = [], 0
        for chunk in split_at_word_ends(" ".join(texts), _CHUNK_LENGTH):
            hashed_chunks.append(self._hash_part(chunk, offset))
            offset += len(chunk)
        hashes, stems, starts, ends = map(
            np.concatenate, zip(*hashed_chunks, strict=True)
        )
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        bounds = np.searchsorted(starts, text_starts)
        shift = np.repeat(text_starts[:-1], np.diff(bounds))
        return Words(
            hashes,
            stems,
            starts - shift,
            ends - shift,
            [slice(*pair) for pair in pairwise(bounds.tolist())],
        )

    @cached_property
    def _values(self) -> np.ndarray:
        """Lookup table with a pseudorandom value for each code point, and 0 for separators."""
        folded = np.arange(1, _NUM_CODE_POINTS + 1, dtype=np.uint64)
        folded[:_BASIC_PLANE_SIZE] = [
            ord(char) + 1 if char else 0
            for char in map(self._fold, map(chr, range(_BASIC_PLANE_SIZE)))
        ]
        return mix64(folded) * (folded > 0)

    def _hash_part(self, chunk: str, offset: int) -> tuple[np.ndarray, ...]:
        values = self._values.take(np.frombuffer(chunk.encode("utf-32-le"), np.uint32))
        in_word = values > 0
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        lengths = ends - starts
        packed_starts = np.cumsum(lengths) - lengths
        # Hash each word as the sum of its character values, each times a pseudorandom odd multiplier for its position.
        positions = np.arange(lengths.sum()) - np.repeat(packed_starts, lengths)
        multipliers = mix64(~np.arange(lengths.max(initial=0), dtype=np.uint64)) | 1
        prefix_sums = np.zeros(len(positions) + 1, np.uint64)
        np.cumsum(values[in_word] * multipliers.take(positions), out=prefix_sums[1:])
        word_end_sums = prefix_sums[packed_starts + lengths]
        stem_end_sums = prefix_sums[packed_starts + np.minimum(lengths, STEM_LENGTH)]
        return (
            mix64(word_end_sums - prefix_sums[packed_starts]),
            mix64(~(stem_end_sums - prefix_sums[packed_starts])),
            starts + offset,
            ends + offset,
        )
