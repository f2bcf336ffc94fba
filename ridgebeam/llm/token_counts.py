"""Token counting with a Hugging Face or SentencePiece tokenizer, without storing the tokens."""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ridgebeam.llm.batches import (
    WHITE_SPACE,
    make_balanced_slices,
    split_at_word_ends,
    map_texts,
)

# The tokenizer libraries use a few hundred bytes of memory per input byte.
_BATCH_BYTES = 1 << 16
_MAX_CACHE_CHARS = 1 << 22
_SPACED_WORD = re.compile(f"[{WHITE_SPACE}]*+[^{WHITE_SPACE}]++|[{WHITE_SPACE}]++")
_LONE_SPACE = re.compile(r"(?<=\w) (?=\w)")


def with_token_counts(
    docs: DataFrame, tokenizer_file: str, limit: int = 1024
) -> DataFrame:
    """Add or replace the ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` columns, computed from ``text``.

    Each text is counted independently and in full, including duplicates. Null text has zero bytes and
    zero tokens. ``over_limit`` is false at exactly ``limit`` tokens. Empty input produces empty output.
    """
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    docs_with_counts = docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count("text", tokenizer_file)}
    )
    return docs_with_counts.withColumn("over_limit", col("n_tokens") > limit)


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """Return the number of tokens that the tokenizer's library produces for the full text.

    ``tokenizer_file`` is a local ``.json`` (tokenizers) or ``.model`` (SentencePiece) file; each task receives a copy.
    No tokens are added, truncated or padded. Special token strings in the text get the library's default handling.
    """
    path = Path(tokenizer_file)
    if path.suffix == ".model":
        model = SentencePieceProcessor(model_proto=path.read_bytes())
        counter_cls = (
            _ChunkedTokenCounter
            if _can_split_at_spaces(model)
            else _WholeTextTokenCounter
        )
        counter = counter_cls(lambda batch: model.encode(batch, num_threads=1))
    elif path.suffix == ".json":
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        counter_cls = (
            _CachedWordTokenCounter
            if _can_split_at_word_ends(json.loads(tokenizer.to_str()))
            else _WholeTextTokenCounter
        )
        counter = counter_cls(partial(_encode_batch, tokenizer))
    else:
        raise ValueError(f"{tokenizer_file} is neither a .json nor a .model tokenizer")
    return map_texts(text, counter, "long")


def _encode_batch(tokenizer: Tokenizer, texts: list[str]) -> list:
    # Spark already runs one task per core, so disable the library's thread pool to avoid oversubscription.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return tokenizer.encode_batch_fast(texts, add_special_tokens=False)


def _can_split_at_word_ends(config: dict) -> bool:
    """Return whether splitting between a word and its trailing whitespace is guaranteed to preserve tokenization."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"] or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )


def _can_split_at_spaces(model: SentencePieceProcessor) -> bool:
    """Return whether the model prepends a space to every text and has no piece spanning a word and the next space."""
    pieces = model.id_to_piece(list(range(len(model))))
    return (
        model.normalize("1 2") == "▁1▁2"
        and "▁" in pieces
        and not any("▁" in piece.lstrip("▁") for piece in pieces)
    )


def _split_at_spaces(text: str, chunk_size: int) -> Iterator[str]:
    """Yield chunks of about ``chunk_size`` characters. Each split drops a single space between two words."""
    start = 0
    while space := _LONE_SPACE.search(text, start + chunk_size):
        yield text[start : space.start()]
        start = space.end()
    yield text[start:]


class _WholeTextTokenCounter:
    """Encodes each text without splitting it, for tokenizers with no known safe split point."""

    def __init__(self, encode: Callable[[list[str]], Iterable]):
        self._encode = encode

    def __call__(self, texts: list[str]) -> pa.Array:
        return pa.array(self._lengths(texts), pa.int64())

    def _lengths(self, texts: list[str]) -> list[int]:
        batches = make_balanced_slices(
            [len(text.encode()) for text in texts], _BATCH_BYTES
        )
        return [
            len(tokens) for batch in batches for tokens in self._encode(texts[batch])
        ]


class _ChunkedTokenCounter(_WholeTextTokenCounter):
    """Splits long texts at spaces, which the model restores by prepending one to each chunk."""

    def __call__(self, texts: list[str]) -> pa.Array:
        chunks = [
            (row, chunk)
            for row, text in enumerate(texts)
            for chunk in _split_at_spaces(text, _BATCH_BYTES)
        ]
        counts = np.zeros(len(texts), np.int64)
        np.add.at(
            counts,
            [row for row, _ in chunks],
            self._lengths([chunk for _, chunk in chunks]),
        )
        return pa.array(counts)


class _CachedWordTokenCounter(_WholeTextTokenCounter):
    """Splits texts after each word and caches token counts per task, encoding only cache misses."""

    def __init__(self, encode: Callable[[list[str]], Iterable]):
        super().__init__(encode)
        self._known: dict[str, int] = {}
        self._known_characters = 0

    def __call__(self, texts: list[str]) -> pa.Array:
        chunks = [
            (row, chunk)
            for row, text in enumerate(texts)
            for chunk in split_at_word_ends(text, _BATCH_BYTES)
        ]
        counts = np.zeros(len(texts), np.int64)
        for batch in make_balanced_slices(
            [len(chunk) for _, chunk in chunks], _BATCH_BYTES
        ):
            chunk_words = [
                (row, _SPACED_WORD.findall(chunk)) for row, chunk in chunks[batch]
            ]
            self._learn(set().union(*(words for _, words in chunk_words)))
            for row, words in chunk_words:
                counts[row] += sum(map(self._known.__getitem__, words))
        return pa.array(counts)

    def _learn(self, words: set[str]) -> None:
        if self._known_characters > _MAX_CACHE_CHARS:
            self._known, self._known_characters = {}, 0
        uncached_words = list(words.difference(self._known))
        self._known.update(
            zip(uncached_words, self._lengths(uncached_words), strict=True)
        )
        self._known_characters += sum(map(len, uncached_words))
