"""Slow, simple reference parser for the sample pages, built on the standard library to verify the page jobs."""

import re
from html.parser import HTMLParser
from urllib.parse import parse_qs, urljoin, urlsplit
from xml.etree.ElementTree import Element, SubElement

from ridgebeam.sources.schemas import PROFILES


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.stack = [Element("page")]

    def handle_starttag(self, tag, attrs):
        while self.stack[-1].tag in {
            "td": ["td"],
            "tr": ["td", "tr"],
            "li": ["li"],
            "p": ["p"],
        }.get(tag, []):
            self.stack.pop()
        element = SubElement(self.stack[-1], tag, dict(attrs))
        if tag not in ("meta", "img", "br"):
            self.stack.append(element)

    def handle_endtag(self, tag):
        if tag in [element.tag for element in self.stack]:
            while self.stack.pop().tag != tag:
                pass

    def handle_data(self, data):
        SubElement(self.stack[-1], "text").text = data


def _parse_html(page: dict) -> Element:
    builder = _TreeBuilder()
    builder.feed(page["html"] or "")
    return builder.stack[0]


def _find_by_class(element: Element, class_name: str) -> list[Element]:
    return [
        node for node in element.iter() if class_name in node.get("class", "").split()
    ]


def _get_text(element: Element) -> str:
    return " ".join("".join(element.itertext()).split())


def _get_nth_text(elements: list[Element], index: int) -> str | None:
    return _get_text(elements[index]) if index < len(elements) else None


def _parse_int(text: str | None) -> int | None:
    return int(text) if re.fullmatch("[0-9]{1,18}", text or "") else None


def parse_cards(page: dict) -> list[dict]:
    records = []
    for card in _find_by_class(_parse_html(page), "contractor-details"):
        score_match = re.fullmatch(
            r"[^:]*: ?(-?\d+) ?(:.*)?",
            _get_nth_text(_find_by_class(card, "bz-score-label"), 0) or "",
        )
        links = _find_by_class(card, "contractor-name-link")
        records.append(
            {
                "page_id": page["page_id"],
                "card_no": len(records) + 1,
                "name": _get_nth_text(card.findall(".//div[@itemprop='name']"), 0),
                "bz_score": int(score_match[1]) if score_match else -1,
                "projects": "".join(
                    f"{_get_text(label)} & "
                    for label in _find_by_class(card, "project-stat-item-label")
                ),
                "link": urljoin(page["url"], links[0].get("href")) if links else None,
            }
        )
    return records


def parse_info_rows(page: dict) -> list[tuple[str, str]]:
    rows = [
        row.findall("td")
        for table in _find_by_class(_parse_html(page), "bz-info-table")
        for row in table.iter("tr")
    ]
    return [
        (_get_text(cells[0]), _get_text(cells[1])) for cells in rows if len(cells) > 1
    ]


def parse_chart_bars(page: dict) -> list[tuple[str | None, str | None]]:
    tree = _parse_html(page)
    rows = [
        row
        for table in _find_by_class(tree, "bar-graph-set")
        for row in table.iter("tr")
    ]
    values = _find_by_class(tree, "bar-graph-fill-text")
    labels = [
        _get_nth_text(_find_by_class(row, "bar-graph-right-text"), 0) for row in rows
    ]
    return [(label, _get_nth_text(values, i)) for i, label in enumerate(labels)]


def profile(page: dict) -> dict | None:
    tree = _parse_html(page)
    if not _find_by_class(tree, "bz-info-table"):
        return None
    values_by_label = dict(parse_info_rows(page) + parse_chart_bars(page))
    review_count = _parse_int(
        _get_nth_text(_find_by_class(tree, "contractor-rating-review-count"), 0)
    )
    rating = next(
        (
            meta.get("content")
            for meta in tree.findall(".//meta[@itemprop='ratingValue']")
        ),
        "",
    )
    is_rated = review_count is not None and re.fullmatch(r"\d+(\.\d+)?", rating)
    return (
        {"page_id": page["page_id"], "link": page["url"]}
        | {field.name: values_by_label.get(field.header) for field in PROFILES.fields}
        | {"license_no": _parse_int(values_by_label.get("License #"))}
        | {"numb_permits": _get_nth_text(_find_by_class(tree, "badge-text-value"), 1)}
        | (
            {"numb_revs": review_count, "rate": float(rating)}
            if is_rated
            else {"numb_revs": 0, "rate": -1.0}
        )
    )


def get_first_fetched_profiles(pages: list[dict]) -> dict[int | None, dict]:
    latest_first = sorted(
        pages, key=lambda page: (page["fetched_at"], page["page_id"]), reverse=True
    )
    return {
        record["license_no"]: record for record in map(profile, latest_first) if record
    }


def permit(page: dict) -> dict:
    query = parse_qs(urlsplit(page["url"]).query)
    id_parts = [query.get(name, [None])[0] for name in ("id1", "id2", "id3")]
    permit_id = "-".join(id_parts) if all(id_parts) else None
    tree = _parse_html(page if permit_id else {"html": None})
    tables = tree.findall(".//table[@class='table table-details']")
    entries = tree.findall(".//dl[@class='dl-horizontal xs-datalist']/dd")

    def parse_table_rows(table: Element, n_columns: int) -> list[tuple]:
        texts = [
            ["".join(cell.itertext()).strip() for cell in row.findall("td")]
            for row in table.findall("tbody/tr")
        ]
        padded = [
            ([text for text in row if text] + [None] * n_columns)[:n_columns]
            for row in texts
        ]
        return [
            (page["page_id"], row_no, permit_id, *row)
            for row_no, row in enumerate(padded, 1)
        ]

    return page | {
        "permit_id": permit_id,
        "outcome": (
            ["no_table", "one_table", "ok"][min(len(tables), 2)]
            if permit_id
            else "bad_url"
        ),
        "statuses": parse_table_rows(tables[0], 3) if tables else [],
        "inspections": parse_table_rows(tables[-1], 4) if len(tables) > 1 else [],
        "descriptions": [
            (page["page_id"], permit_id, "".join(entry.itertext()).strip())
            for entry in entries[6:7]
        ],
    }


def get_latest_permits(pages: list[dict]) -> list[dict]:
    oldest_first = sorted(
        map(permit, pages), key=lambda page: (page["fetched_at"], page["page_id"])
    )
    return list(
        {
            page["permit_id"]: page for page in oldest_first if page["outcome"] == "ok"
        }.values()
    )
