"""HTML parsing and element selection, the only step of page extraction that needs Python.

:func:`select_elements` parses each page once and returns raw text in nested arrays. The logic that
interprets this text is implemented as Spark expressions in the sibling modules.
"""

import re
import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from html import escape, unescape
from html.entities import html5
from urllib.parse import urljoin

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TAG_BODY = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?+[^>=]*+)*+"""
# Elements whose content is not parsed as HTML. The first two produce no text; the last two skip entity decoding.
_RAW_TEXT_TAGS = ("script", "template", "title", "textarea", "style", "iframe")
# Splits a page into text segments, capturing between them a raw text element's name and content, or a tag's body.
_MARKUP = re.compile(
    rf"<(?:(?i:({'|'.join(_RAW_TEXT_TAGS)})(?=[\s/>]){_TAG_BODY}>?(.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z))"
    rf"|(/?[a-zA-Z]{_TAG_BODY})>|/?[a-zA-Z].*|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.ASCII | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#\w+;?|\w+;|\w++(?!=))", re.ASCII)
# These references are outside the Unicode range, and a long enough one would make ``unescape`` raise.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{20,}")
_TAG_CACHE_SIZE = 4096
# Nested matches duplicate content, so cap each page's output at factor * page length + allowance.
_YIELD_FACTOR, _YIELD_ALLOWANCE = 16, 1 << 22

# Tag categories from the HTML standard, limited to those needed to infer omitted end tags.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = _HEADING_TAGS | set(
    "article aside blockquote dd div dl dt fieldset figure footer form header li main nav ol p section table ul".split()
)
_TABLE_PARENTS = {"td": ["tr"], "th": ["tr"], "tr": ["tbody", "thead", "tfoot"]}
_TABLE_PARENTS |= dict.fromkeys(
    ["tbody", "thead", "tfoot", "caption", "colgroup"], ["table"]
)
_TABLE_STRUCTURE_TAGS = {"table", "tbody", "thead", "tfoot", "tr", "colgroup"}
# Synthetic tag that wraps content foster-parented out of a table, preserving its end boundary.
_FOSTER_PARENT_MARKER = "#moved"
_TABLE_SCOPE_BOUNDARIES = {"table", "td", "th", _FOSTER_PARENT_MARKER}
_INLINE_SCOPE_BOUNDARIES = _TABLE_SCOPE_BOUNDARIES | _BLOCK_TAGS
_LIST_SCOPE_BOUNDARIES = _INLINE_SCOPE_BOUNDARIES - {"div", "p"}
_CLOSED_BY_SIBLING = {
    "li": (["li"], _LIST_SCOPE_BOUNDARIES),
    "dd": (["dd", "dt"], _LIST_SCOPE_BOUNDARIES),
    "dt": (["dd", "dt"], _LIST_SCOPE_BOUNDARIES),
    "table": (["table"], ["td", "th"]),
}


@dataclass(frozen=True, eq=False)
class Selector:
    """Selects matching descendants in document order and specifies what to extract from each.

    ``take`` is None for the element's raw text, an attribute name for its value (``href`` is resolved
    against the page URL), a nested selector, or a dict of named selectors. ``only`` limits extraction to
    the given match indexes (negative ones count from the end); earlier unselected matches are null.
    """

    tag: str | None = None
    has_class: str | None = None
    where: tuple[str, str] | None = None
    children_only: bool = False
    take: "str | Find | dict[str, Find] | None" = None
    only: tuple[int, ...] | None = None


def select_elements(pages: DataFrame, selectors: dict[str, Selector]) -> DataFrame:
    """Replace ``html`` with one array column per selector and an ``is_readable`` flag. Supports streaming.

    Thousands of unclosed matching tags can make a page's output grow quadratically. Such a page is
    marked unreadable and, like a failed fetch, returns no matches. Pages are never truncated.
    """
    passthrough_schema = pages.drop("html").schema
    result_schema = _infer_spark_type(selectors).add("is_readable", BooleanType())
    passthrough_columns = passthrough_schema.names
    result_arrow_type = to_arrow_type(result_schema)
    output_columns = [*passthrough_columns, *result_schema.names]
    unreadable_result = dict.fromkeys(selectors, ()) | {"is_readable": False}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A site's pages share a few templates, so nearly every tag is a cache hit.
        parse_tag = lru_cache(_TAG_CACHE_SIZE)(_parse_tag)
        for batch in batches:
            results, buffered_size = [], 0
            for rows_processed, (html, url) in enumerate(
                zip(batch["html"], batch["url"], strict=True), start=1
            ):
                page = _Page(html.as_py() or "", url.as_py() or "", parse_tag)
                try:
                    results.append(
                        page.take(page.root, selectors) | {"is_readable": True}
                    )
                except OverflowError:
                    results.append(unreadable_result)
                buffered_size += page.yielded
                if buffered_size > _YIELD_ALLOWANCE or rows_processed == len(batch):
                    rows = batch.select(passthrough_columns)[
                        rows_processed - len(results) : rows_processed
                    ]
                    yield pa.record_batch(
                        [
                            *rows.columns,
                            *pa.array(results, result_arrow_type).flatten(),
                        ],
                        output_columns,
                    )
                    results, buffered_size = [], 0

    return pages.mapInArrow(
        parse_batches, StructType([*passthrough_schema, *result_schema])
    )


def _infer_spark_type(spec: str | Selector | dict[str, Selector] | None) -> DataType:
    if isinstance(spec, dict):
        return StructType(
            [
                StructField(name, _infer_spark_type(selector))
                for name, selector in spec.items()
            ]
        )
    return (
        ArrayType(_infer_spark_type(spec.take))
        if isinstance(spec, Selector)
        else StringType()
    )


@dataclass(slots=True)
class _Tag:
    name: str
    is_end: bool
    attributes: dict[str, str]
    classes: list[str]


def _parse_tag(inside: str) -> _Tag:
    def decode_entity(entity: re.Match) -> str:
        # Only complete entity names are decoded in attributes, so "?a=1&region=2" stays intact.
        return (
            unescape(entity[0])
            if entity[1][0] == "#"
            else html5.get(entity[1], entity[0])
        )

    (name, *_), *raw_attributes = _ATTRIBUTE.findall(inside)
    attributes = {
        key.lower(): _ENTITY.sub(decode_entity, "".join(value))
        for key, *value in reversed(raw_attributes)
    }
    return _Tag(
        name.lower(),
        inside[0] == "/",
        attributes,
        re.findall(r"(?a)\S+", attributes.get("class", "")),
    )


def _extract_raw_text(name: str, content: str) -> str:
    if name == "textarea":
        content = content.removeprefix("\n")
    return (
        ""
        if name in _RAW_TEXT_TAGS[:2]
        else content if name in _RAW_TEXT_TAGS[-2:] else unescape(content)
    )


@dataclass(slots=True)
class _Element:
    """An HTML element whose contents are index ranges into the page's element and text lists."""

    tag: _Tag
    depth: int
    first_element: int
    first_text: int
    end_element: int | None = None
    end_text: int | None = None


class _Page:
    """An HTML page parsed with browser-style error recovery for omitted end tags and truncated markup."""

    def __init__(self, html: str, url: str, parse_tag: Callable[[str], _Tag]):
        parts = _MARKUP.split(
            _OVERLONG_CHAR_REF.sub(
                "&#xFFFD", html.replace("\r\n", "\n").replace("\r", "\n")
            )
        )
        texts = parts[::4]
        tags = [None, *(tag_body and parse_tag(tag_body) for tag_body in parts[3::4])]
        for i, name in enumerate(parts[1::4]):
            if name:
                texts[i + 1] = (
                    escape(_extract_raw_text(name.lower(), parts[4 * i + 2]))
                    + texts[i + 1]
                )
        self._build(tags, texts)
        if self.strays:
            self._build(*self._with_strays_moved(tags, texts))
        self.url, self.matches = url, {}
        self.yielded = 0
        self.most_to_yield = _YIELD_FACTOR * len(html) + _YIELD_ALLOWANCE

    def take(
        self, element: _Element, spec: str | Selector | dict[str, Selector] | None
    ) -> str | list | dict | None:
        if spec is None:
            texts = self._counted(self.texts[element.first_text : element.end_text])
            return self._counted("".join(map(unescape, texts)))
        if isinstance(spec, dict):
            return {
                name: self.take(element, selector) for name, selector in spec.items()
            }
        if isinstance(spec, str):
            value = element.tag.attributes.get(spec)
            return (
                value
                if value is None
                else self._counted(self._resolve(value) if spec == "href" else value)
            )
        matches = self._matches(spec)[element.depth + 1 if spec.children_only else None]
        end = len(self.elements) if element.end_element is None else element.end_element
        match_range = range(
            bisect_left(matches, element.first_element), bisect_left(matches, end)
        )
        selected = (
            match_range
            if spec.only is None
            else [
                match_range[i]
                for i in spec.only
                if -len(match_range) <= i < len(match_range)
            ]
        )
        output_range = self._counted(
            range(match_range.start, max(selected, default=-1) + 1)
        )
        return [
            self.take(self.elements[matches[i]], spec.take) if i in selected else None
            for i in output_range
        ]

    def _matches(self, selector: Selector) -> dict[int | None, list[int]]:
        """Return the indexes of all matching elements, keyed by depth if ``children_only`` is set, else by None."""
        if selector not in self.matches:
            self.matches[selector] = indexes_by_depth = defaultdict(list)
            for i, element in enumerate(self.elements):
                tag = element.tag
                if (
                    (not selector.tag or tag.name == selector.tag)
                    and (not selector.has_class or selector.has_class in tag.classes)
                    and (not selector.where or selector.where in tag.attributes.items())
                ):
                    indexes_by_depth[
                        element.depth if selector.children_only else None
                    ].append(i)
        return self.matches[selector]

    def _counted(self, output: Sequence) -> Sequence:
        self.yielded += len(output)
        if self.yielded > self.most_to_yield:
            raise OverflowError("The page yields many times its own length")
        return output

    def _build(self, tags: list[_Tag | None], texts: list[str]) -> None:
        """Build elements from tags and their trailing text, recording misplaced table content in ``strays``."""
        self.texts, self.root, self.strays = (
            texts,
            _Element(_Tag("#page", False, {}, []), 0, 0, 0),
            [],
        )
        self.elements, self.open, self.open_depths = [], [self.root], defaultdict(list)
        for position, tag in enumerate(tags):
            self.position = position
            if tag:
                if not tag.is_end:
                    self._start(tag)
                elif tag.name == self.open[-1].tag.name:
                    self._close_innermost()
                else:
                    self._end(tag.name)
            if (
                texts[position]
                and self.open[-1].tag.name in _TABLE_STRUCTURE_TAGS
                and texts[position].strip(" \t\n\f")
            ):
                self.strays.append((self._open_table(), position, None))

    def _with_strays_moved(
        self, tags: list[_Tag | None], texts: list[str]
    ) -> tuple[list[_Tag | None], list[str]]:
        """Apply HTML foster parenting: move table content that is outside any cell to just before the table."""
        slots = [[token] for token in zip(tags, texts, strict=True)]
        for table, start, element in self.strays:
            if element:
                end = element.end_text or len(slots)
                element_tokens = zip(tags[start:end], texts[start:end], strict=True)
                moved_tokens = [
                    (_parse_tag(_FOSTER_PARENT_MARKER), ""),
                    *element_tokens,
                    (_parse_tag(f"/{_FOSTER_PARENT_MARKER}"), ""),
                ]
                slots[start:end] = [[]] * (end - start)
            else:
                moved_tokens, slots[start][-1] = [(None, texts[start])], (
                    tags[start],
                    "",
                )
            slots[table.first_text][-1:-1] = moved_tokens
        return [tag for slot in slots for tag, _ in slot], [
            text for slot in slots for _, text in slot
        ]

    def _open_table(self) -> _Element:
        return self.open[self.open_depths["table"][-1]]

    def _resolve(self, href: str) -> str:
        try:
            return urljoin(self.url, href.strip())
        except ValueError:
            return href

    def _start(self, tag: _Tag) -> None:
        name, parent = tag.name, self.open[-1].tag.name
        if name in _TABLE_PARENTS and parent not in _TABLE_PARENTS[name]:
            if not self.open_depths["table"]:
                return
            self._enter_table(name)
        elif name in _BLOCK_TAGS:
            if name in _CLOSED_BY_SIBLING:
                self._close(*_CLOSED_BY_SIBLING[name])
            if self.open_depths["p"]:
                self._close(["p"], _TABLE_SCOPE_BOUNDARIES)
        element = _Element(tag, len(self.open), len(self.elements) + 1, self.position)
        if (
            name not in _TABLE_PARENTS
            and self.open[-1].tag.name in _TABLE_STRUCTURE_TAGS
        ):
            self.strays.append((self._open_table(), self.position, element))
        self.elements.append(element)
        self.open.append(element)
        self.open_depths[name].append(element.depth)
        if name in _VOID_TAGS:
            self._close_innermost()

    def _enter_table(self, name: str) -> None:
        """Close open elements up to a table tag's required parent, inserting any missing parent elements."""
        parents = _TABLE_PARENTS[name]
        depth = self._innermost(parents)
        if depth < self.open_depths["table"][-1]:
            self._start(_parse_tag(parents[0]))
        else:
            self._close_from(depth + 1)

    def _end(self, name: str) -> None:
        if name in ("table", _FOSTER_PARENT_MARKER) or name in _TABLE_PARENTS:
            self._close([name], ["table"])
        elif name not in ("body", "html"):
            self._close(
                _HEADING_TAGS if name in _HEADING_TAGS else [name],
                (
                    _TABLE_SCOPE_BOUNDARIES
                    if name in _BLOCK_TAGS
                    else _INLINE_SCOPE_BOUNDARIES
                ),
            )

    def _innermost(self, names: Iterable[str]) -> int:
        return max(
            [depths[-1] for name in names if (depths := self.open_depths.get(name))],
            default=0,
        )

    def _close(self, names: Iterable[str], scope_boundaries: Iterable[str]) -> None:
        """Close the innermost open element in ``names``, unless one of ``scope_boundaries`` is open inside it."""
        depth = self._innermost(names)
        if depth and depth >= self._innermost(scope_boundaries):
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            self._close_innermost()

    def _close_innermost(self) -> None:
        element = self.open.pop()
        element.end_element, element.end_text = len(self.elements), self.position
        self.open_depths[element.tag.name].pop()
