"""Tests for URL parsing, rule matching and reputation scoring on simulated hosts with known bad-page rates."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from ridgebeam.llm import jobs
from ridgebeam.llm.url_filters import (
    UrlRule,
    beta_quantile,
    fit_reputation,
    classify_urls,
    label_spam,
)
from ridgebeam.sources.tables import create_small_table
from tests.llm.support import make_table, with_extra_columns, write_corpus
from tests.support import assert_same_rows

OUTCOMES_SCHEMA = "url string, is_bad boolean"

EXPECTED_BY_URL = {
    "https://Shop.COM/Ä?x#y": ("shop.com", "/Ä", "com/", "allow"),
    "http://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "http://a.www.example.com/en/1": (
        "a.www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
    "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "ftp://É.net/fr/a\nb://c/d#e": ("É.net", "/fr/a\nb://c/d", "net/fr/", "block"),
    "://net/es/": ("net", "/es/", "net/es/", "block"),
    "http://a.net/es": ("a.net", "/es", None, "allow"),
    f"http://{'a.' * 50_000}org/": (f"{'a.' * 50_000}org", "/", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_outcomes(spark, counts: dict[str, tuple[int, int]]):
    rows = [
        (f"http://{host}/", i < n_bad)
        for host, (n_bad, n_pages) in counts.items()
        for i in range(n_pages)
    ]
    return create_small_table(
        spark,
        [*rows, (None, True), ("no host", True), ("http://unlabelled.org/", None)],
        OUTCOMES_SCHEMA,
    )


def classify_hosts(spark, reputation, hosts, rules=()):
    urls_df = create_small_table(
        spark, [(f"http://{host}/",) for host in hosts], "url string"
    )
    return {
        row.host: row for row in classify_urls(urls_df, reputation, rules).collect()
    }


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, tmp_path):
    input_dir = write_corpus(
        tmp_path,
        pages=[
            (page_id, url, "<p>fine") for page_id, url in enumerate(EXPECTED_BY_URL)
        ],
    )
    verdicts_df = jobs.url_verdicts(spark, input_dir).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert_same_rows(
        verdicts_df,
        [(page_id, *row) for page_id, row in enumerate(EXPECTED_BY_URL.values())],
    )


def test_reputation_is_pooled_across_hosts_of_a_registered_domain(spark):
    counts = {
        f"{subdomain}.good{i}.co.uk": (i % 2, 20)
        for i in range(20)
        for subdomain in ("a", "b")
    }
    counts |= {f"h{i}.spam.co.uk": (19, 20) for i in range(8)}
    counts |= {
        "once.good1.co.uk": (1, 1),
        "hacked.good2.co.uk": (3000, 3000),
        "10.0.0.1": (200, 200),
    }
    expected = {
        "h1.spam.co.uk": "block",
        "new.spam.co.uk": "block",
        "me@h1.spam.co.uk.:8080": "block",
        "h2.spam.co.uk": "allow",
        "once.good1.co.uk": "allow",
        "hacked.good2.co.uk": "block",
        "new.good2.co.uk": "allow",
        "stranger.co.uk": "allow",
        "stranger.example": "allow",
        "10.0.0.1": "block",
        "10.9.0.1": "allow",
    }
    rows_by_host = classify_hosts(
        spark,
        fit_reputation(make_outcomes(spark, counts)),
        expected,
        [UrlRule("allow", "h2.spam.co.uk")],
    )
    assert {host: row.verdict for host, row in rows_by_host.items()} == expected


def test_shrinkage_reduces_error_and_lower_bound_covers_true_rates(spark):
    rng, prior_weight = np.random.default_rng(0), 12
    domain_rates = rng.beta(2, 4, 150)
    true_rates = {
        f"h{host}.d{domain}.org": rng.beta(
            prior_weight * rate, prior_weight * (1 - rate)
        )
        for domain, rate in enumerate(domain_rates)
        for host in range(8)
    }
    page_counts = dict(
        zip(true_rates, rng.integers(1, 30, len(true_rates)).tolist(), strict=True)
    )
    counts = {
        host: (rng.binomial(page_counts[host], rate), page_counts[host])
        for host, rate in true_rates.items()
    }
    reputation = fit_reputation(make_outcomes(spark, counts))
    rows_by_host = classify_hosts(spark, reputation, true_rates)

    assert reputation.prior_weight == pytest.approx(prior_weight, rel=0.3)
    raw_mse = np.mean(
        [
            (n_bad / n_pages - true_rates[host]) ** 2
            for host, (n_bad, n_pages) in counts.items()
        ]
    )
    assert (
        np.mean(
            [
                (rows_by_host[host].bad_rate - rate) ** 2
                for host, rate in true_rates.items()
            ]
        )
        < raw_mse / 2
    )
    assert (
        np.mean(
            [
                rows_by_host[host].bad_rate_bound <= rate
                for host, rate in true_rates.items()
            ]
        )
        >= 0.9
    )


def test_beta_quantiles_match_empirical_quantiles(spark):
    shapes = [
        (a, b) for a in (0.02, 0.5, 3.0, 400.0, 1e9) for b in (0.1, 1.0, 25.0, 1e9)
    ]
    shapes_df = create_small_table(spark, shapes, "a double, b double").coalesce(1)
    quantiles_df = shapes_df.select(beta_quantile(col("a"), col("b"), 0.1))
    expected = [
        np.quantile(np.random.default_rng(0).beta(a, b, 1_000_000), 0.1)
        for a, b in shapes
    ]
    assert [value for (value,) in quantiles_df.collect()] == pytest.approx(
        expected, abs=0.005
    )


def test_handles_tied_rules_duplicate_rows_column_name_collisions_and_no_labels(spark):
    extra_columns = ("site", "domain", "rate", "host", "rule", "verdict", "bad_rate")
    rows = [(None, "http://a.org/", None)] * 2 + [(1, "http://b.org/", None)]
    pages_df = with_extra_columns(make_table(spark, "pages", rows), *extra_columns)
    rules = [UrlRule("allow", "a.org"), UrlRule("block", "a.org")]
    verdicts_df = classify_urls(pages_df, fit_reputation(label_spam(pages_df)), rules)
    expected = [(None, "extra", "block", 0.5)] * 2 + [(1, "extra", "allow", 0.5)]
    assert_same_rows(
        verdicts_df.select("page_id", "site", "verdict", "bad_rate"), expected
    )


def test_spam_terms_match_only_whole_words_in_page_text(spark):
    pages = [
        "<b>CASINO</b>",
        "casinos and alphabets",
        "<a href='/casino'>news</a>",
        "",
        None,
    ]
    labelled_df = label_spam(
        make_table(spark, "pages", [(1, "http://a.org/", html) for html in pages])
    )
    assert [row.is_bad for row in labelled_df.collect()] == [
        True,
        False,
        False,
        False,
        None,
    ]
