"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations
from math import comb

import pytest

from ridgebeam.llm import jobs
from ridgebeam.llm.crowds import find_large_bucket_edges
from ridgebeam.llm.jobs_sql import NEAR_DUPLICATES_SQL
from ridgebeam.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from ridgebeam.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    fetch_sql_rows,
    make_table,
    with_extra_columns,
)
from tests.support import assert_same_rows


def compute_brute_force_groups(
    texts: list[str | None], similarity: SimilaritySettings
) -> list[tuple]:
    width, shingle_sets = similarity.shingle_words, []
    for words in ((text or "").encode().lower().split() for text in texts):
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    groups = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= similarity.percent * (
            len(a) + len(b) - len(a & b)
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def apply_random_edits(
    text: str, n_edits: int, seed: int, n_choices: int = 10**6
) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(n_choices)}"
    return " ".join(words)


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def assert_groups_are_exact(spark, texts, similarity):
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts), similarity
    ).drop("row_key")
    assert_same_rows(groups_df, compute_brute_force_groups(texts, similarity))


def test_groups_match_brute_force_for_edge_cases_chains_and_threshold_pairs(spark):
    variants = [
        "A b\tC",
        "a\nb  c",
        "a b",
        "É b c",
        "é b c",
        "a\xa0b c",
        "la " * 50,
        "la " * 9,
    ]
    near_threshold = [
        make_numbered_words(1000 * n + shift, 1000 * n + shift + 94)
        for n in range(40)
        for shift in (0, 10 + n % 2)
    ]
    short_texts = [
        make_numbered_words(-20, -12),
        make_numbered_words(-20, -11),
        make_numbered_words(-40, -33),
        make_numbered_words(-40, -32),
    ]
    chain = [
        make_numbered_words(90_000 + 8 * step, 90_100 + 8 * step)
        for step in (3, 0, 5, 1, 4, 2)
    ]
    long_text = generate_prose(1, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *variants,
        *near_threshold,
        *short_texts,
        *chain,
        long_text,
        apply_random_edits(long_text, 1500, 1),
    ]
    assert_groups_are_exact(
        spark,
        [*texts, long_text[:300_000] + generate_prose(2, 50_000)],
        SimilaritySettings(),
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilaritySettings(4),
        SimilaritySettings(3, 70, short_list=2, block_shingles=4000),
    ],
)
def test_large_groups_of_near_duplicates_and_templated_pages_match_brute_force(
    spark, similarity
):
    base = generate_prose(1)
    boilerplate = generate_prose(2, 100)
    variant = " ".join(base.split()[:100]) + " " + generate_prose(3, 20)
    texts = [
        *[base] * 30,
        *(apply_random_edits(base, seed % 9, seed) for seed in range(150)),
        *(
            apply_random_edits(variant, seed % 7, seed, n_choices=1)
            for seed in range(100)
        ),
        *(
            apply_random_edits(apply_random_edits(base, 5, 7), 2, seed)
            for seed in range(20)
        ),
        *(
            f"{boilerplate} {generate_prose(1000 + seed // 2, seed)}"
            for seed in range(100)
        ),
    ]
    random.Random(0).shuffle(texts)
    assert_groups_are_exact(spark, texts, similarity)


def test_large_bucket_edges_link_across_clusters_and_exclude_known_edges(spark):
    shingles = {
        1: range(10),
        2: range(1, 11),
        3: range(2, 12),
        4: range(3, 13),
        5: range(10),
        6: range(8, 18),
    }
    shingle_rows = [
        (node, len(hashes), list(hashes)) for node, hashes in shingles.items()
    ]
    edges_df = find_large_bucket_edges(
        create_small_table(
            spark, [(9, node) for node in shingles], "value long, node long"
        ),
        create_small_table(
            spark,
            [(1, 1), (2, 1), (5, 1), (3, 4), (4, 4), (6, 4)],
            "node long, home long",
        ),
        create_small_table(
            spark, shingle_rows, "node long, size long, hashes array<long>"
        ),
        create_small_table(spark, [(1, 2), (1, 5), (3, 4)], "left long, right long"),
        percent=80,
        block_shingles=1000,
    )
    assert_same_rows(edges_df, [(2, 3)])


def test_keeps_one_full_row_per_group_with_duplicate_or_null_ids(spark):
    a, b, c, d = (generate_prose(seed) for seed in range(4))
    expected_rows = [(5, a), (7, b), (7, c), (None, d), (1, None), (2, None), (3, "")]
    duplicate_rows = [
        (5, a),
        (6, a),
        (None, a),
        (9, apply_random_edits(b, 1, 1)),
        (None, d),
        (1, None),
    ]
    extra_columns = ("row_key", "kept", "node", "shingles", "size", "count")
    docs_df = with_extra_columns(
        make_table(spark, "documents", duplicate_rows + expected_rows), *extra_columns
    )
    assert_same_rows(
        drop_near_duplicates(docs_df),
        [(*row, *["extra"] * len(extra_columns)) for row in expected_rows],
    )


def test_candidate_threshold_is_strictest_within_false_negative_bound():
    def false_negative_rate(threshold):
        return sum(comb(64, hits) * 4**hits for hits in range(threshold)) / 5**64

    min_shared = SimilaritySettings().shared_values
    assert false_negative_rate(min_shared) <= 1e-9 < false_negative_rate(min_shared + 1)
    assert SimilaritySettings(percent=100).shared_values == 64


def test_job_matches_sql_on_sample_data(spark, sample_dir):
    assert_same_rows(
        jobs.near_duplicates(spark, sample_dir),
        fetch_sql_rows(sample_dir, NEAR_DUPLICATES_SQL),
    )
