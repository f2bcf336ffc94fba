"""Tests for parsing every known kind of malformed HTML. All test pages are synthetic."""

import random

from ridgebeam.crawl.markup import Selector, select_elements
from ridgebeam.plans import pages
from ridgebeam.sources.tables import create_small_table
from ridgebeam.streaming.jobs import stream_profile_records
from tests.support import assert_same_rows, make_page, write_rows, write_tables

URL = "https://directory.example/city/builders?page=1"
PERMIT_URL = "https://permits.example/detail?id1=1&id2=2&id3=3"


def search(spark, selector, documents):
    pages_df = create_small_table(
        spark,
        [(i, URL, html) for i, html in enumerate(documents)],
        "at int, url string, html string",
    )
    return [
        row.found
        for row in sorted(
            select_elements(pages_df.coalesce(1), {"found": selector}).collect()
        )
    ]


def assert_cases(spark, selector, cases):
    assert dict(zip(cases, search(spark, selector, list(cases)), strict=True)) == cases


def test_selects_elements_by_class_and_extracts_text(spark):
    cases = {
        None: [],
        "upstream timed out": [],
        '<div class="x-y yx">no</div><DIV CLASS="a\tx">yes</DIV><i class=x>too</i>': [
            "yes",
            "too",
        ],
        "<p title='a > b' class='x' class='y'>1 < 2 &amp; &lt;b&gt;&nbsp;&#x41;": [
            "1 < 2 & <b>\u00a0A"
        ],
        '<p title="class=x">no</p><p data-class="x">no</p>': [],
        "<div class=x>a<!-- <div class=x>b</div> -->c<script>'</div><p class=x>'</script>d</div>": [
            "acd"
        ],
        "<div class=x>a<div>b</div><br>c<img src=/a/>d</div>e": ["abcd"],
        "<p class=x>a<p class=x>b<div>c</div>": ["a", "b"],
        "<ul><li class=x>a<ul><li>b</ul>c<li class=x>d</ul>e": ["abc", "d"],
        "<dl><dt>a<dd class=x><b>b<dt>c<dd class=x></dl>": ["b", ""],
        "<div class=x>a</span></td>b<span>c</div>d": ["abc"],
        "<div class=x><table><td>a</div>b</table>c</div>d": ["abc"],
        "<span class=x>a<div>b</span>c</div></span>d": ["abc"],
        "<body><div class=x>a</body></html>b": ["ab"],
        '<div class=x>cut<b class="x': ["cut"],
        "<div class=x>cut<!-- <p class=x>": ["cut"],
        "<div class=x>cut<script><p class=x>": ["cut"],
        "<div class=x><TEXTAREA rows='>'>\n<b>A &amp;lt; B</b></textarea>!</div>": [
            "<b>A &lt; B</b>!"
        ],
        "<div class=x><title>&amp;</title><style>&amp;</div></style><template>no</template>": [
            "&&amp;</div>"
        ],
    }
    assert_cases(spark, Selector(has_class="x"), cases)


def test_tables_with_omitted_tags(spark):
    row_selector = Selector(
        "tr", children_only=True, take=Selector("td", children_only=True)
    )
    cases = {
        "<table><tr><td>a<td>b<tr><th>c<td>d</table>": [[["a", "b"], ["d"]]],
        "<table><td>a</tr><td><b>b<td>c": [[["a"], ["b", "c"]]],
        "<table><caption>x<thead><tr><td>head<tbody><tr><tr><td>a<tfoot><tr><td>foot": [
            [[], ["a"]]
        ],
        "<table><thead><tr><td>head</thead><tr><td>a": [[["a"]]],
        "<table><tr><td>a<table><tr><td>b</table>c<td>d</table>": [
            [["abc", "d"]],
            [["b"]],
        ],
        "<table><tr><td>a</td></tr><table><tr><td>b</table><tr><td>c": [
            [["a"]],
            [["b"]],
        ],
    }
    assert_cases(spark, Selector("tbody", take=row_selector), cases)


def test_content_outside_cells_is_moved_before_table(spark):
    cases = {
        "<table><tr><td><i class=x>cell</i></tr><i class=x>stray</i><tr><td><i class=x>next": [
            "stray",
            "cell",
            "next",
        ],
        "<div class=x>a<table>b<tr><td>e</td>c<b>d<tr><td>f</table>g</div>": [
            "abcdefg"
        ],
        "<table class=x><div class=x>open<p>too<tr><td>cell</table>after": [
            "opentoo",
            "cell",
        ],
        "<table><td class=x>a<table class=x><td>c</td>b</table>d": ["abcd", "c"],
        "<table class=x> <tr> <td>cell</td> </tr><b class=x>cut": ["cut", "  cell "],
    }
    assert_cases(spark, Selector(has_class="x"), cases)


def test_extracts_only_matches_at_requested_indices(spark):
    cases = {"": [], "<p>a": ["a"], "<p>a<p>b<p>c": ["a", None, "c"]}
    assert_cases(spark, Selector("p", only=(0, -1)), cases)


def test_jobs_tolerate_thousands_of_unclosed_matching_tags(spark, tmp_path):
    def repeat_unclosed_tag(tag):
        return f"{tag}{'x' * 100}" * 6700

    profile = "<table class=bz-info-table><td>License #<td>7</table>"
    card = "<div class=contractor-details>"
    details = '<table class="table table-details"><td>'
    html_by_table = {
        "profile_pages": [
            profile,
            profile
            + repeat_unclosed_tag(
                "<span class='badge-text-value contractor-rating-review-count'>"
            ),
            repeat_unclosed_tag("<table class=bz-info-table><td>label<td>"),
        ],
        "listing_pages": [
            card,
            card + repeat_unclosed_tag("<div itemprop=name>"),
            repeat_unclosed_tag(f"{card}<div itemprop=name>"),
        ],
        "permit_pages": [
            details,
            repeat_unclosed_tag(details),
            repeat_unclosed_tag('<dl class="dl-horizontal xs-datalist"><dd>'),
        ],
    }
    tables = {
        name: [make_page(i, PERMIT_URL, html) for i, html in enumerate(documents)]
        for name, documents in html_by_table.items()
    }
    input_dir = write_tables(tmp_path / "in", **tables)
    write_rows(
        tmp_path / "arrivals" / "profile_pages.parquet" / "0.parquet",
        "profile_pages",
        tables["profile_pages"],
    )

    streamed_df = stream_profile_records(
        spark, str(tmp_path / "arrivals"), str(tmp_path / "out")
    )
    for records_df in (pages.profile_records(spark, input_dir), streamed_df):
        badges_df = records_df.selectExpr("page_id", "license_no", "len(numb_permits)")
        assert_same_rows(badges_df, [(0, 7, None), (1, 7, 669_900)])
    assert_same_rows(
        pages.listing_cards(spark, input_dir).selectExpr("page_id", "len(name)"),
        [(0, None), (1, 670_000)],
    )
    expected_outcomes = [
        (0, "one_table", 1, 0, 0),
        (1, "ok", 1, 1, 0),
        (2, "no_table", 0, 0, 1),
    ]
    assert_same_rows(
        pages.permit_page_harvest(spark, input_dir).drop("permit_id"), expected_outcomes
    )
    unreadable_df = pages.unreadable_pages(spark, input_dir).select(
        "table_name", "page_id"
    )
    assert_same_rows(unreadable_df, [("profile_pages", 2), ("listing_pages", 2)])


def test_links_are_resolved_against_page_url(spark):
    cases = {
        '<a href="../c/1?a=1&amp;b=2&region=3&copy=4">': [
            "https://directory.example/c/1?a=1&b=2&region=3&copy=4"
        ],
        '<a href=" //other.example/c "></a><a href=""></a><a>': [
            "https://other.example/c",
            URL,
            None,
        ],
        '<a href="http://[broken">': ["http://[broken"],
    }
    assert_cases(spark, Selector("a", take="href"), cases)


def test_parser_tolerates_fuzzed_html_and_fully_parses_long_pages(spark):
    rng = random.Random(7)
    tags = (
        "table tr td th tbody caption colgroup div p li dd h1 b br script html".split()
    )
    tokens = [
        *(f"<{tag}>" for tag in tags),
        *(f"</{tag}>" for tag in tags),
        *"<>\"'=& x\0",
        "<!--",
        "-->",
        "<![",
        "&#",
    ]
    fuzzed_pages = ["".join(rng.choices(tokens, k=40)) for _ in range(2000)]
    end_marker = "<i class=x>end</i>"
    long_pages = [
        fragment * 100_000 + end_marker
        for fragment in ("<div>", "<b></i>", "<table><td>", "< ")
    ]
    long_pages.append(
        f"<i class=x title='&#{'9' * 5000};'>end</i><u class=y>&#{'9' * 5000};"
    )
    matches = search(spark, Selector(has_class="x"), fuzzed_pages + long_pages)
    assert matches == [[]] * len(fuzzed_pages) + [["end"]] * len(long_pages)
    assert search(spark, Selector(has_class="y"), long_pages[-1:]) == [["\ufffd"]]


def test_listing_cards_with_missing_fields(spark, tmp_path):
    html = """
    <div class="contractor-details"><div class="contractor-details-header"></div></div>
    <div class="contractor-details"><a class="contractor-name-link"><div itemprop="name"> A&nbsp; B </div></a>
      <div itemprop="name">Second</div><div class="bz-score-label">Score:<b> 12 </b>: top</div>
      <div class="project-stat-item-label">1 Deck</div><div class="project-stat-item-label"></div></div>
    <div class="contractor-details"><div class="bz-score-label">Score: 1.5</div><a class=contractor-name-link href=/c>
    """
    cards_df = pages.listing_cards(
        spark,
        write_tables(
            tmp_path, listing_pages=[make_page(1, URL, html), make_page(2, URL, None)]
        ),
    )
    assert_same_rows(
        cards_df.drop("page_id"),
        [
            (1, None, -1, "", None),
            (2, "A B", 12, "1 Deck &  & ", None),
            (3, None, -1, "", "https://directory.example/c"),
        ],
    )


def test_profile_keeps_last_value_per_field_and_pairs_bars_by_position(spark, tmp_path):
    html = """
    <span class="badge-text-value">1</span><span class="contractor-rating-review-count">8</span>
    <table class="bz-info-table"><tr><td>License #<td>11<tr><td>License #<td>12<td>extra<tr><td>Insurer<td>
      <tr><td>Status<tr><td>status<td>lower<tr><td>rate<td>5<tr><td>2019<td>from the table</table>
    <span class="bar-graph-fill-text">stray</span>
    <table class="bar-graph-set">
      <tr><td><span class="bar-graph-fill-text">2 projects</span><td><span class="bar-graph-right-text">2019</span>
      <tr><td><span class="bar-graph-right-text">first cell</span>
      <tr><td><td><span class="bar-graph-right-text">&lt; $5k</span>
    """
    input_dir = write_tables(
        tmp_path,
        profile_pages=[
            make_page(1, URL, html),
            make_page(2, URL, "<table class=bz-info-tables>"),
        ],
    )
    expected_bars = [
        (1, 1, "2019", "stray"),
        (1, 2, None, "2 projects"),
        (1, 3, "< $5k", None),
    ]
    assert_same_rows(pages.profile_activity(spark, input_dir), expected_bars)
    (record,) = (
        pages.profile_records(spark, input_dir).drop("page_id", "link").collect()
    )
    non_null_fields = {
        name: value for name, value in record.asDict().items() if value is not None
    }
    assert non_null_fields == {
        "license_no": 12,
        "insurer": "",
        "numb_revs": 0,
        "rate": -1.0,
        "projects_2019": "stray",
    }
    assert_same_rows(
        pages.linked_licenses(spark, input_dir), [(11, 11, 2), (12, 11, 2)]
    )


def test_permit_page_parsing_covers_all_outcomes(spark, tmp_path):
    table_tag = '<table class="table table-details">'
    details_html = (
        f'<dl class="dl-horizontal xs-datalist">{"<dd>" * 7} Two\n lines&nbsp;</dl>'
    )
    full_html = f"{details_html}{table_tag}<tr><td>Issued</table>{table_tag}<tr><td>&nbsp;<td>1/2/2019<td>Approved<tr><td></table>"
    page_rows = [
        make_page(1, PERMIT_URL, full_html),
        make_page(
            2,
            PERMIT_URL,
            f"{table_tag}<thead><tr><td>Action<tbody><tr><td>a<td>b<td>c<td>d",
        ),
        make_page(
            3, PERMIT_URL, f'{details_html}<table class="table-details table"><tr><td>a'
        ),
        make_page(4, PERMIT_URL, None),
        make_page(5, PERMIT_URL.replace("id2=2", "id2="), full_html),
    ]
    input_dir = write_tables(tmp_path, permit_pages=page_rows)
    assert_same_rows(
        pages.permit_page_harvest(spark, input_dir).drop("permit_id"),
        [
            (1, "ok", 1, 2, 1),
            (2, "one_table", 1, 0, 0),
            (3, "no_table", 0, 0, 1),
            (4, "no_table", 0, 0, 0),
        ]
        + [(5, "bad_url", 0, 0, 0)],
    )
    assert_same_rows(
        pages.permit_page_inspections(spark, input_dir),
        [
            (1, 1, "1-2-3", "1/2/2019", "Approved", None, None),
            (1, 2, "1-2-3", None, None, None, None),
        ],
    )
    descriptions_df = pages.permit_page_descriptions(spark, input_dir)
    assert_same_rows(
        descriptions_df, [(1, "1-2-3", "Two\n lines"), (3, "1-2-3", "Two\n lines")]
    )
