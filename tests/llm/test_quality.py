"""Tests for the byte-level quality classifier: gradients, chunk coverage and held-out accuracy."""

from zlib import crc32

import numpy as np
import pytest

from ridgebeam.llm import jobs
from ridgebeam.llm.quality import (
    CHUNK_BYTES,
    QualityModel,
    QualityTrainingSettings,
    split_into_chunks,
    fit_quality_model,
    filter_by_quality,
    train,
)
from ridgebeam.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    make_table,
    with_extra_columns,
)
from tests.support import assert_same_rows, read_rows

FAST_TRAINING = QualityTrainingSettings(steps=80)
LABELS_SCHEMA = "doc_id long, label int"


def generate_low_quality_text(seed: int, n_words: int = 120) -> str:
    return generate_prose(seed, n_words).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def examples(spark):
    docs_df = make_documents(
        spark,
        [
            generate_prose(doc_id) if doc_id % 3 else generate_low_quality_text(doc_id)
            for doc_id in range(60)
        ],
    )
    return docs_df, create_small_table(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(60)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality_model(*examples, FAST_TRAINING)


@pytest.mark.parametrize("length", [0, 1, 79, 80, 81, 127])
def test_chunks_cover_every_byte_and_overlap(length):
    chunks = split_into_chunks("".join(map(chr, range(length))))
    assert set(chunks.ravel()) - {0xFF} == set(range(length))
    assert all(
        current[0] < previous[-4]
        for previous, current in zip(chunks, chunks[1:], strict=False)
    )


def test_gradients_match_finite_differences():
    texts = [
        generate_prose(1)[:CHUNK_BYTES],
        generate_low_quality_text(2)[:CHUNK_BYTES],
    ]
    labels = np.array([1, 0])
    chunks = [split_into_chunks(text) for text in texts]
    model = QualityModel(
        *(
            weights.astype(float)
            for weights in train(chunks, labels, QualityTrainingSettings(steps=1))
        )
    )
    rng = np.random.default_rng(0)
    for name, gradient in model.gradients(np.stack(chunks), labels)._asdict().items():
        delta = 1e-7 * rng.standard_normal(gradient.shape)
        model_plus, model_minus = (
            model._replace(**{name: getattr(model, name) + step})
            for step in (delta, -delta)
        )
        losses = [
            -np.log(abs(1 - labels - perturbed.probabilities(texts))).mean()
            for perturbed in (model_plus, model_minus)
        ]
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        ), name


def test_long_text_is_scored_without_truncation(model):
    good_start = generate_prose(1, 5000) + generate_low_quality_text(2, 200_000)
    bad_start = generate_low_quality_text(3, 5000) + generate_prose(4, 200_000)
    scores = model.probabilities([good_start, bad_start])
    assert scores[0] < 0.1 < 0.9 < scores[1]


def test_scores_are_valid_probabilities_independent_of_batching(spark, model):
    scores = [
        score
        for (score,) in make_documents(spark, EDGE_CASE_TEXTS)
        .select(model.score("text"))
        .collect()
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores == pytest.approx(
        [model.probabilities([text or ""])[0] for text in EDGE_CASE_TEXTS], rel=1e-4
    )
    assert scores[0] == scores[1]


def test_training_is_independent_of_row_order_and_duplicates(examples, model):
    docs_df, labels_df = examples
    refit_model = fit_quality_model(
        with_extra_columns(docs_df.union(docs_df), "label").repartition(5),
        labels_df.union(labels_df),
        FAST_TRAINING,
    )
    assert all(np.array_equal(*pair) for pair in zip(model, refit_model, strict=True))


def test_filter_returns_high_quality_rows_unchanged(spark, model):
    high_quality_rows = [
        (1, generate_prose(100)),
        (1, generate_prose(100)),
        (None, generate_prose(101)),
    ]
    docs_df = with_extra_columns(
        make_table(
            spark,
            "documents",
            [*high_quality_rows, (1, generate_low_quality_text(102))],
        ),
        "score",
    )
    assert_same_rows(
        filter_by_quality(docs_df, model),
        [(*row, "extra") for row in high_quality_rows],
    )


@pytest.mark.parametrize(("labels", "kept"), [([], 2), ([(0, 1)], 2), ([(0, 0)], 0)])
def test_filter_keeps_all_or_no_rows_with_empty_or_single_class_labels(
    spark, labels, kept
):
    docs_df = make_documents(spark, [generate_prose(1), generate_low_quality_text(2)])
    assert (
        filter_by_quality(
            docs_df,
            fit_quality_model(
                docs_df, create_small_table(spark, labels, LABELS_SCHEMA)
            ),
        ).count()
        == kept
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")
    }
    rows = jobs.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.9
