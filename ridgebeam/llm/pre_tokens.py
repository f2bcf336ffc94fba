"""Pre-tokenization of text into contractions, letters, digits, other symbols and whitespace.

Regex engines classify letters differently depending on the Unicode version they were built with,
and different split points produce different token ids. The character classes are therefore expanded
explicitly to match tiktoken, the intended consumer of the rank files.
"""

import re
import sys
from functools import cache
from typing import NamedTuple

import numpy as np
from tiktoken import Encoding

from ridgebeam.llm.batches import WHITE_SPACE

# The GPT-2 split pattern, and an equivalent template with placeholders for its character classes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPLIT_PATTERN_TEMPLATE = """'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{s}{L}{N}]+|[{s}]+(?![^{s}])|[{s}]+"""

_UNICODE_PLANE_SIZE = 0x10000


class PreTokenizer(NamedTuple):
    """Splits text into pre-tokens, with a fast path for the Basic Multilingual Plane (BMP).

    ``re`` uses a lookup table for the BMP but checks supplementary ranges one by one. Most texts do not need them.
    """

    basic: re.Pattern
    complete: re.Pattern
    needs_complete: re.Pattern

    def split(self, text: str) -> list[str]:
        """Return the matches of ``SPLIT_PATTERN``, which concatenate to the original text."""
        is_basic = text.isascii() or not self.needs_complete.search(text)
        return (self.basic if is_basic else self.complete).findall(text)


@cache
def splitter() -> PreTokenizer:
    """Build the pre-tokenizer for ``SPLIT_PATTERN``. It is only a few kilobytes, so each task receives a copy."""
    letters = _get_code_points(r"\p{L}")
    digits = _get_code_points(r"\p{N}")

    def compile_pattern(upper_bound: int) -> re.Pattern:
        classes = {
            "L": _format_regex_ranges(letters[letters < upper_bound]),
            "N": _format_regex_ranges(digits[digits < upper_bound]),
            "s": WHITE_SPACE,
        }
        return re.compile(_SPLIT_PATTERN_TEMPLATE.format(**classes))

    supplementary_pattern = re.compile(
        rf"[^\x00-\uffff](?<=[{_format_regex_ranges(np.union1d(letters, digits))}])"
    )
    return PreTokenizer(
        compile_pattern(_UNICODE_PLANE_SIZE),
        compile_pattern(sys.maxunicode + 1),
        supplementary_pattern,
    )


def _get_code_points(character_class: str) -> np.ndarray:
    """Return the sorted code points in a character class.

    With a byte-only vocabulary, encoding returns exactly the bytes that the pattern matches.
    """
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = Encoding(
        "sieve", pat_str=character_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    planes = (
        np.arange(start, start + _UNICODE_PLANE_SIZE, dtype="<u4")
        for start in range(0, sys.maxunicode, _UNICODE_PLANE_SIZE)
    )
    # Skip surrogates, which are not valid characters and cannot be decoded.
    matched_bytes = b"".join(
        bytes(encoding.encode_ordinary(plane.tobytes().decode("utf-32-le", "ignore")))
        for plane in planes
    )
    return np.frombuffer(matched_bytes.decode().encode("utf-32-le"), "<u4")


def _format_regex_ranges(code_points: np.ndarray) -> str:
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
