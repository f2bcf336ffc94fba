"""Tests for batch slicing, text splitting, word hashing, the join prefilter and example sampling."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, repeat

from ridgebeam.llm.batches import (
    SLICE_BYTES,
    make_balanced_slices,
    split_at_word_ends,
    map_texts,
)
from ridgebeam.llm.examples import sample_examples
from ridgebeam.llm.keys import FILTER_WORDS_SETTING, prefilter, row_key
from ridgebeam.llm.words import WordHasher
from ridgebeam.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    make_table,
)
from tests.support import session_settings


@given(st.lists(st.integers(0, 50)), st.integers(1, 60))
@settings(database=None, deadline=None)
def test_slices_cover_all_items_and_exceed_target_by_at_most_one_item(sizes, target):
    slices = make_balanced_slices(sizes, target)
    assert [size for part in slices for size in sizes[part]] == sizes
    assert all(sum(sizes[part][:-1]) < target for part in slices)


@given(st.text("ab \n\t\xa0"), st.integers(1, 5))
@settings(database=None, deadline=None)
def test_splits_are_lossless_and_fall_on_word_ends(text, length):
    parts = list(split_at_word_ends(text, length))
    assert "".join(parts) == text
    assert all(not part[-1].isspace() for part in parts[:-1])
    assert all(part[0] in " \n" for part in parts[1:])


def test_word_hashes_match_iff_words_are_equal():
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        generate_prose(1, 40_000),
        "ab ba aab aba baa",
    ]
    words = WordHasher(lambda char: "" if char in " \n" else char)(texts)
    expected = [re.findall(r"[^ \n]+", text) for text in texts]
    for text, span, tokens in zip(texts, words.by_text, expected, strict=True):
        assert [
            text[start:end]
            for start, end in zip(words.starts[span], words.ends[span], strict=True)
        ] == tokens
    all_tokens = [word for tokens in expected for word in tokens]
    for hashes, forms in (
        (words.hashes, all_tokens),
        (words.stems, [word[:5] for word in all_tokens]),
    ):
        assert (
            len(set(zip(hashes, forms, strict=True)))
            == len(set(hashes))
            == len(set(forms))
        )


def test_map_texts_bounds_slice_size(spark):
    def measure_slice_bytes(texts):
        return pa.array([sum(map(len, texts))] * len(texts))

    df = spark.range(0, 40, 1, 1).select(repeat(lit("a"), 100_000).alias("text"))
    sizes = [
        size
        for (size,) in df.select(
            map_texts("text", measure_slice_bytes, "long")
        ).collect()
    ]
    assert len(sizes) == 40
    assert max(sizes) <= SLICE_BYTES + 100_000


def test_map_texts_decodes_invalid_utf8_as_replacement_characters(spark):
    invalid_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert (
        invalid_df.select(map_texts("text", pa.array, "string")).first()[0]
        == "a\ufffdb"
    )


def test_prefilter_has_no_false_negatives_when_saturated(spark):
    df = spark.range(-5000, 5000)
    join_keys = spark.range(-5000, 5000, 50)
    assert 200 <= prefilter(df, join_keys, "id").count() < 210
    with session_settings(spark, {FILTER_WORDS_SETTING: "2"}):
        saturated = prefilter(df, join_keys, "id")
    assert saturated.count() > 5000
    assert join_keys.subtract(saturated).isEmpty()


def test_row_keys_differ_unless_id_and_text_are_equal(spark):
    docs = make_table(
        spark,
        "documents",
        [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (None, "a"), (None, None), (1, None)],
    )
    assert docs.select(row_key()).dropna().distinct().count() == 6


def test_sample_is_bounded_deterministic_and_excludes_invalid_labels(spark):
    docs = make_documents(spark, [f"text {doc_id}" for doc_id in range(30)])
    edge_cases = [(0, None), (1, 7), (None, 1), (99, 1), (2, 0), (2, 1)]
    labels = create_small_table(
        spark,
        edge_cases + [(doc_id, 0) for doc_id in range(3, 30)],
        "doc_id long, label int",
    )
    labels_by_id = {
        row.doc_id: row.label
        for row in sample_examples(docs.union(docs), labels, 100).collect()
    }
    assert labels_by_id == {2: 1} | dict.fromkeys(range(3, 30), 0)
    samples = [
        sorted(sample_examples(docs.repartition(n_partitions), labels, 10).collect())
        for n_partitions in (1, 3)
    ]
    assert samples[0] == samples[1]
    assert len(samples[0]) == 10
