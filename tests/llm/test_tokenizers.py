"""Tests comparing byte-level BPE with tiktoken, and token counts with the reference tokenizer libraries."""

import base64
import random
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ridgebeam.llm import jobs, token_counts
from ridgebeam.llm.byte_bpe import ByteBpe, with_token_ids
from ridgebeam.llm.inputs import RANK_FILE, resolve_tokenizer_path
from ridgebeam.llm.pre_tokens import SPLIT_PATTERN
from ridgebeam.llm.token_counts import token_count, with_token_counts
from ridgebeam.sources.schemas import InputError
from ridgebeam.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    make_table,
    with_extra_columns,
)
from tests.support import assert_same_rows, read_rows

_TEXT_FRAGMENTS = [
    *"aab1'.!é漢😀\t\n\r\xa0\x1c\u2028",
    " ",
    " ",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
_RANDOM_TEXTS = [
    "".join(random.Random(seed).choices(_TEXT_FRAGMENTS, k=40)) for seed in range(300)
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *_RANDOM_TEXTS,
    "".join(_RANDOM_TEXTS) * 6,
    generate_prose(1, 30_000),
]
BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def load_reference_encoding(name: str) -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_reference_token_counter(name: str):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=resolve_tokenizer_path(name))
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    bpe = ByteBpe.from_rank_file(resolve_tokenizer_path(name))
    reference = load_reference_encoding(name)
    encoded_df = with_token_ids(make_documents(spark, TEXTS), bpe).withColumn(
        "decoded", bpe.decode("token_ids")
    )
    for row in encoded_df.collect():
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert (row.n_tokens, row.decoded) == (
            len(row.token_ids),
            (row.text or "").encode(),
        )


def test_pre_tokenizer_character_classes_match_tiktoken(spark):
    # A character's first byte merges with the preceding probe byte only if both are in the same pre-token.
    tokens = [
        *BYTE_TOKENS,
        *(bytes([probe, byte]) for probe in b"a1!" for byte in range(256)),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "probes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    block_starts = [
        *range(0, 0xD800, 256),
        *range(0xE000, 0x40000, 256),
        0xE0000,
        0x10FF00,
    ]
    texts = [
        "".join(
            "a{0}1{0}!{0}".format(chr(code_point))
            for code_point in range(start, start + 256)
        )
        for start in block_starts
    ]
    encoded_rows = (
        with_token_ids(make_documents(spark, texts), ByteBpe(tokens))
        .toArrow()
        .to_pylist()
    )
    assert len(encoded_rows) == len(texts)
    assert [
        row["doc_id"]
        for row in encoded_rows
        if row["token_ids"] != reference.encode_ordinary(row["text"])
    ] == []


def test_pre_token_in_vocabulary_encodes_as_one_token_without_merge_path(spark):
    bpe = ByteBpe([*BYTE_TOKENS, b"aa", b"xyz"])
    encoded_df = with_token_ids(make_documents(spark, ["xyz", "xyzx", "aaa"]), bpe)
    assert [row.token_ids for row in encoded_df.collect()] == [
        [257],
        [*b"xyzx"],
        [256, 97],
    ]


def test_decode_returns_null_for_unknown_ids_and_raw_bytes_for_partial_utf8(spark):
    ids_df = create_small_table(
        spark,
        [([104, 105],), ([],), (None,), ([256],), ([-1],), ([None],), ([0xC3],)],
        "ids array<int>",
    )
    decoded_df = ids_df.coalesce(1).select(ByteBpe(BYTE_TOKENS).decode("ids"))
    assert [value for (value,) in decoded_df.collect()] == [
        b"hi",
        b"",
        None,
        None,
        None,
        None,
        b"\xc3",
    ]


@pytest.mark.parametrize("tokens", [BYTE_TOKENS[1:], [*BYTE_TOKENS, b"ab", b"ab"]])
def test_rejects_vocabulary_with_missing_bytes_or_duplicate_tokens(tokens):
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe(tokens)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer(spark, name):
    count_tokens = make_reference_token_counter(name)
    for row in with_token_counts(
        make_documents(spark, TEXTS), resolve_tokenizer_path(name), limit=40
    ).collect():
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len(text.encode()),
            count_tokens(text),
            count_tokens(text) > 40,
        )


def test_splitting_at_spaces_preserves_sentencepiece_token_ids():
    model = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    assert token_counts._can_split_at_spaces(model)
    assert not token_counts._can_split_at_spaces(
        SentencePieceProcessor(model_proto=ByteBpe(BYTE_TOKENS).model_proto)
    )
    assert list(token_counts._split_at_spaces("a b  c, d e ", 1)) == [
        "a",
        "b  c, d",
        "e ",
    ]
    for text in filter(None, TEXTS):
        parts = model.encode(
            list(token_counts._split_at_spaces(text, 1)), num_threads=1
        )
        assert [token for part in parts for token in part] == model.encode(text)


def test_ignores_truncation_and_padding_in_tokenizer_file(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=9)
    tokenizer.save(str(tmp_path / "cut.json"))
    counts_df = make_documents(spark, [generate_prose(1)]).select(
        token_count("text", tmp_path / "cut.json")
    )
    assert counts_df.first()[0] == make_reference_token_counter("byte_bpe_50k.json")(
        generate_prose(1)
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs_df = make_table(spark, "documents", [(1, "a b"), (1, "a b"), (None, "a")])
    docs_df = with_extra_columns(docs_df, "n_tokens", "token_ids", "n_bytes", "other")
    counts_df = with_token_counts(
        docs_df, resolve_tokenizer_path("byte_bpe_50k.json")
    ).select("doc_id", "n_tokens", "other")
    assert_same_rows(counts_df, [(1, 2, "extra"), (1, 2, "extra"), (None, 1, "extra")])
    encoded_df = with_token_ids(docs_df, ByteBpe(BYTE_TOKENS)).select(
        "doc_id", "n_tokens", "other"
    )
    assert_same_rows(encoded_df, [(1, 3, "extra"), (1, 3, "extra"), (None, 1, "extra")])


def test_error_names_missing_or_unsupported_tokenizer_file():
    with pytest.raises(InputError, match="absent.json"):
        resolve_tokenizer_path("absent.json")
    with pytest.raises(ValueError, match=RANK_FILE):
        token_count("text", resolve_tokenizer_path(RANK_FILE))


def test_jobs_match_reference_tokenizers_on_sample_data(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}
    reference = load_reference_encoding(RANK_FILE)
    count_tokens = make_reference_token_counter("byte_bpe_50k.json")
    expected_digests = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(
            texts.items(), map(reference.encode_ordinary, texts.values()), strict=True
        )
    ]
    assert_same_rows(jobs.byte_bpe_round_trip(spark, small_dir), expected_digests)
    expected_counts = [
        (doc_id, len(text.encode()), count_tokens(text), count_tokens(text) > 1024)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(jobs.token_counts(spark, small_dir), expected_counts)
