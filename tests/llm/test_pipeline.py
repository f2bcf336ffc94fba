"""Tests for the corpus pipeline on synthetic documents and for every job on empty tables."""

import pytest

import corpus_pipeline
from ridgebeam.llm import jobs
from ridgebeam.llm.byte_bpe import ByteBpe
from ridgebeam.llm.inputs import RANK_FILE, read, resolve_tokenizer_path
from ridgebeam.sources.folders import materialize
from ridgebeam.sources.schemas import InputError
from tests.llm.support import (
    generate_prose,
    make_table,
    with_extra_columns,
    write_corpus,
)
from tests.llm.test_decontamination import QUESTION
from tests.llm.test_near_duplicates import apply_random_edits
from tests.llm.test_quality import generate_low_quality_text
from tests.llm.test_toxicity import generate_toxic_text

CLEAN_DOCS = {doc_id: generate_prose(doc_id) for doc_id in range(200)} | {
    200: generate_prose(200, 100_000),
    None: generate_prose(201),
}
DROPPED_DOCS_BY_STAGE = {
    "quality": {
        doc_id: generate_low_quality_text(doc_id) for doc_id in range(300, 340)
    },
    "toxicity": {doc_id: generate_toxic_text(doc_id) for doc_id in range(400, 460)},
    "near_duplicates": {
        500: CLEAN_DOCS[1],
        501: apply_random_edits(CLEAN_DOCS[2], 1, 1),
    },
    "decontamination": {600: f"{generate_prose(600, 200)} {QUESTION}"},
}


def test_each_stage_drops_expected_docs_and_handles_edge_case_rows(spark, tmp_path):
    texts = CLEAN_DOCS | {
        doc_id: text
        for stage_docs in DROPPED_DOCS_BY_STAGE.values()
        for doc_id, text in stage_docs.items()
    }
    labels = [
        (
            doc_id,
            int(doc_id not in DROPPED_DOCS_BY_STAGE["quality"]),
            int(doc_id in DROPPED_DOCS_BY_STAGE["toxicity"]),
        )
        for doc_id in texts
    ]
    input_dir = write_corpus(
        tmp_path,
        documents=[*texts.items(), (3, CLEAN_DOCS[3])],
        labels=labels,
        benchmark=[(1, QUESTION)],
    )
    extra_columns = ("label", "score", "kept", "n_tokens")
    docs_df = with_extra_columns(read(spark, input_dir, "documents"), *extra_columns)
    blank_docs_df = with_extra_columns(
        make_table(spark, "documents", [(-1, None), (-2, ""), (-2, "")]), *extra_columns
    )

    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered_df = materialize(
            stage(spark, docs_df.union(blank_docs_df), input_dir)
        ).where("doc_id >= 0 OR doc_id IS NULL")
        assert filtered_df.columns == docs_df.columns
        assert {
            row.doc_id for row in docs_df.subtract(filtered_df).collect()
        } == DROPPED_DOCS_BY_STAGE[name].keys(), name
        docs_df = filtered_df

    decoded = (
        ByteBpe.from_rank_file(resolve_tokenizer_path(RANK_FILE))
        .decode("token_ids")
        .cast("string")
    )
    rows = (
        tokenize(spark, docs_df.union(blank_docs_df), input_dir)
        .select("doc_id", decoded)
        .collect()
    )
    assert len(rows) == len(CLEAN_DOCS) + 3
    assert dict(rows) == CLEAN_DOCS | {-1: "", -2: ""}


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.quality_scores,
        jobs.toxicity_scores,
        jobs.near_duplicates,
        jobs.benchmark_contamination,
        jobs.byte_bpe_round_trip,
        jobs.token_counts,
        jobs.license_scan,
        jobs.url_verdicts,
        jobs.top_inner_products,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_input_error_names_missing_table_or_column(spark, tmp_path):
    with pytest.raises(InputError, match="no table documents"):
        corpus_pipeline.run(spark, str(tmp_path))
    spark.range(1).toDF("doc_id").write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(InputError, match="'text'"):
        corpus_pipeline.run(spark, str(tmp_path))
