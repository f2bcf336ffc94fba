"""Tests that compare phrase search and contamination detection with brute-force scans."""

import random

import pytest

from ridgebeam.llm import jobs
from ridgebeam.llm.decontamination import build_contamination_report, drop_contaminated
from ridgebeam.llm.jobs_sql import BENCHMARK_CONTAMINATION_SQL
from ridgebeam.llm.phrase_index import build_index, find_phrases, get_indexed_documents
from ridgebeam.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    fetch_sql_rows,
    make_table,
    with_extra_columns,
    write_corpus,
)
from tests.support import assert_same_rows, get_final_plan

# A synthetic 15-word benchmark item.
QUESTION = (
    "Which river of Upper Zembla freezes first when the north wind blows for nine days?"
)


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_search_matches_brute_force_scan(spark, slop):
    rng = random.Random(slop)
    texts = [rng.choices("aaaabbbccde", k=rng.randrange(40)) for _ in range(30)]
    phrases = [rng.choices("aaaabbbccdez", k=rng.randrange(6)) for _ in range(40)]
    term_counts = {term: sum(text.count(term) for text in texts) for term in "abcdez"}

    expected = []
    for phrase_id, phrase in enumerate(phrases):
        rarest_offset = min(
            range(len(phrase)),
            key=lambda offset: term_counts[phrase[offset]],
            default=None,
        )
        for doc_id, text in enumerate(texts):
            for start in (
                pos - rarest_offset
                for pos, term in enumerate(text)
                if phrase and term == phrase[rarest_offset]
            ):
                distance = max(
                    min(
                        (
                            abs(pos - start - offset)
                            for pos, word in enumerate(text)
                            if word == term
                        ),
                        default=99,
                    )
                    for offset, term in enumerate(phrase)
                )
                expected += [(doc_id, phrase_id, start, len(phrase), distance)] * (
                    distance <= slop
                )

    index = build_index(make_documents(spark, [" ".join(text) for text in texts]))
    queries = create_small_table(
        spark, list(enumerate(phrases)), "phrase_id long, terms array<string>"
    )
    matches = find_phrases(index, queries, slop).join(
        get_indexed_documents(index), "doc_no"
    )
    assert_same_rows(
        matches.select("doc_id", "phrase_id", "start", "length", "distance"), expected
    )
    assert "Python" not in get_final_plan(matches)


def test_job_matches_sql_on_edge_cases(spark, tmp_path):
    quotes = [
        QUESTION.upper().replace(" ", " -\n"),
        f"{QUESTION} {QUESTION}",
        QUESTION[6:],
        QUESTION[15:],
    ]
    threshold_cases = [
        f"{generate_prose(1, n_words - 15)} {QUESTION}"
        for n_words in (300, 301, 50_000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *quotes,
        *threshold_cases,
        "naïve école",
        "NAïVE ÉCOLE",
        "la " * 40,
    ]
    items = [
        (10, QUESTION),
        (9, QUESTION),
        (9, QUESTION),
        (3, "naïve École"),
        (4, None),
        (5, "?!"),
        (None, "la " * 20),
    ]
    folder = write_corpus(tmp_path, documents=list(enumerate(texts)), benchmark=items)
    report = jobs.benchmark_contamination(spark, folder)
    assert_same_rows(
        report.select(report.columns[:6]),
        fetch_sql_rows(folder, BENCHMARK_CONTAMINATION_SQL),
    )


def test_job_matches_sql_on_sample_data(spark, sample_dir):
    report = jobs.benchmark_contamination(spark, sample_dir)
    assert_same_rows(
        report.select(report.columns[:6]),
        fetch_sql_rows(sample_dir, BENCHMARK_CONTAMINATION_SQL),
    )


def test_report_treats_near_match_as_clean_and_keeps_duplicate_and_null_ids(spark):
    rows = [
        (1, QUESTION.replace("first", "over first")),
        (2, QUESTION),
        (2, QUESTION),
        (None, QUESTION),
    ]
    report = build_contamination_report(
        make_table(spark, "documents", rows),
        make_table(spark, "benchmark", [(7, QUESTION)]),
    )
    exact_match = (2, 15, 15, [7], [], True)
    assert_same_rows(
        report,
        [
            (1, 16, 0, [], [7], False),
            exact_match,
            exact_match,
            (None, *exact_match[1:]),
        ],
    )


def test_prebuilt_index_separates_duplicate_ids_and_needs_no_source_text(spark):
    words = QUESTION.split()
    halves = [" ".join(words[:8]), " ".join(["other"] * 8 + words[8:])]
    docs = with_extra_columns(
        make_table(spark, "documents", [(1, text) for text in (*halves, None)]),
        "doc_no",
        "document",
        "words",
    )
    report = build_contamination_report(
        docs.limit(0),
        make_table(spark, "benchmark", [(7, QUESTION)]),
        index=build_index(docs),
    )
    assert_same_rows(report, [(1, n_words, 0, [], [], False) for n_words in (8, 15, 0)])


def test_drop_contaminated_evaluates_each_row_independently(spark):
    clean_rows = [
        (1, generate_prose(1)),
        (1, generate_prose(1)),
        (None, generate_prose(2)),
        (2, None),
        (3, f"{generate_prose(3, 400)} {QUESTION}"),
    ]
    extra_columns = ("term", "position", "contaminated", "item_id")
    docs = with_extra_columns(
        make_table(
            spark,
            "documents",
            [*clean_rows, (1, QUESTION), (None, QUESTION), (None, QUESTION)],
        ),
        *extra_columns,
    )
    benchmark = with_extra_columns(
        make_table(spark, "benchmark", [(7, QUESTION)]), "doc_id", "terms"
    )
    assert_same_rows(
        drop_contaminated(docs, benchmark),
        [(*row, *["extra"] * len(extra_columns)) for row in clean_rows],
    )
