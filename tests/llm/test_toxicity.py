"""Tests for toxicity scoring: maximal segments, passage detection in synthetic texts and held-out accuracy."""

import random
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgebeam.llm import jobs
from ridgebeam.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    find_maximal_segments,
    with_toxicity,
)
from ridgebeam.sources.tables import create_small_table
from tests.conftest import get_sample_data_dir
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    make_table,
    with_extra_columns,
    write_corpus,
)
from tests.support import assert_same_rows, read_rows

# Placeholder words used in place of real abusive terms.
INSULTS = ("grumbleworm", "snarkfish", "écumeur")
LABELS_SCHEMA = "doc_id long, label int"


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_prose(seed).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


TEXTS = [
    generate_prose(doc_id) if doc_id % 5 else generate_toxic_text(doc_id)
    for doc_id in range(400)
]
TOXIC_LABELS = [int(doc_id % 5 == 0) for doc_id in range(400)]


@pytest.fixture(scope="module")
def model(spark):
    duplicates = [
        generate_toxic_text(1000) + " bystander " + generate_prose(1001, 5)
    ] * 40
    labels_df = create_small_table(
        spark, list(enumerate(TOXIC_LABELS + [1] * len(duplicates))), LABELS_SCHEMA
    )
    return fit_toxicity_model(
        with_extra_columns(make_documents(spark, TEXTS + duplicates), "label", "spare"),
        labels_df,
    )


def assess(spark, model, texts):
    return [
        row.toxicity
        for row in with_toxicity(
            with_extra_columns(make_documents(spark, texts), "toxicity"), model
        ).collect()
    ]


@given(st.lists(st.integers(-4, 4), max_size=14))
@settings(database=None, deadline=None, max_examples=300)
def test_maximal_segments_match_brute_force(scores):
    def outscores_all_subsegments(start, end):
        subsegment_scores = (
            sum(scores[a:b])
            for a, b in combinations(range(start, end + 1), 2)
            if (a, b) != (start, end)
        )
        return sum(scores[start:end]) > max([0, *subsegment_scores])

    candidates = [
        span
        for span in combinations(range(len(scores) + 1), 2)
        if outscores_all_subsegments(*span)
    ]
    maximal_spans = [
        (a, b)
        for a, b in candidates
        if not any(c <= a and b <= d and (a, b) != (c, d) for c, d in candidates)
    ]
    segments = find_maximal_segments(np.array(scores, float))
    assert [
        (segment.first, segment.last + 1, segment.score) for segment in segments
    ] == [(a, b, sum(scores[a:b])) for a, b in maximal_spans]


def test_finds_all_toxic_passages_in_long_text(spark, model):
    first = "Snarkfish, you GRUMBLEWORM"
    second = "ÉCUMEUR ba re grumbleworms"
    text = (
        f"😀 {generate_prose(1, 500)} {first} {generate_prose(2, 200_000)} “{second}”"
    )
    (toxicity,) = assess(spark, model, [text])
    assert [text[passage.start : passage.end] for passage in toxicity.passages] == [
        first,
        second,
    ]
    assert toxicity.score >= 0.7


def test_passage_e_value_scales_with_text_length(spark, model):
    short_result, long_result = assess(
        spark,
        model,
        [
            f"snarkfish snarkfish {generate_prose(1, n_words - 2)}"
            for n_words in (100, 10_000)
        ],
    )
    assert long_result.passages[0].e_value == pytest.approx(
        100 * short_result.passages[0].e_value
    )


def test_does_not_flag_clean_text_edge_cases_or_benign_words_from_toxic_duplicates(
    spark, model
):
    for toxicity in assess(
        spark,
        model,
        [
            *EDGE_CASE_TEXTS,
            generate_prose(9, 100_000),
            "a bystander and another bystander",
        ],
    ):
        assert 0 <= toxicity.score < 0.1
        assert toxicity.passages == []


def test_filter_returns_clean_rows_unchanged(spark, model):
    clean_rows = [(1, generate_prose(501)), (1, generate_prose(501)), (None, None)]
    docs_df = with_extra_columns(
        make_table(
            spark,
            "documents",
            [
                *clean_rows,
                (1, generate_toxic_text(502)),
                (None, generate_toxic_text(503)),
            ],
        ),
        "score",
    )
    assert_same_rows(
        drop_toxic(docs_df, model), [(*row, "extra") for row in clean_rows]
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1), (2, 0)]])
def test_filter_keeps_all_rows_when_a_class_has_no_training_words(spark, labels):
    docs_df = make_documents(
        spark, [generate_toxic_text(1), generate_toxic_text(2), None]
    )
    assert (
        drop_toxic(
            docs_df,
            fit_toxicity_model(
                docs_df, create_small_table(spark, labels, LABELS_SCHEMA)
            ),
        ).count()
        == 3
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    def compute_scores(flip_held_out: bool):
        labels = [
            (
                doc_id,
                1,
                toxic ^ (flip_held_out and crc32(str(doc_id).encode()) % 3 == 1),
            )
            for doc_id, toxic in enumerate(TOXIC_LABELS)
        ]
        input_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"),
            documents=list(enumerate(TEXTS)),
            labels=labels,
        )
        return jobs.toxicity_scores(spark, input_dir)

    assert_same_rows(compute_scores(False), compute_scores(True))


def test_held_out_accuracy_on_large_sample(spark):
    input_dir = get_sample_data_dir("sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(input_dir, "labels")
    }
    rows = jobs.toxicity_scores(spark, input_dir).where("held_out").collect()
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if true_labels.get(row.doc_id) == label
                ]
            )
            >= min_recall
        )
