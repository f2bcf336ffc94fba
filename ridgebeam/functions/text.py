"""Whitespace normalization, keyword matching and number parsing for free text."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, trim, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Check whether the text contains any of the terms as a substring, ignoring word boundaries."""
    return any_of(text.contains(term) for term in terms)


def has_text(text: Column) -> Column:
    """Check whether the text is non-null and non-empty. Never returns null."""
    return text.isNotNull() & (text != "")


def strip_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    # The lookbehind keeps matching linear-time on long runs of internal whitespace.
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def squeeze_space(text: Column) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim, as a browser does when rendering."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def parse_digits(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint, returning null for anything else."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text).try_cast("bigint")


def parse_integer(text: Column) -> Column:
    """Parse an integer like :func:`parse_digits`, allowing an optional sign."""
    return when(text.rlike(r"\A[+-]?[0-9]{1,18}\z"), text).try_cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal such as ``5`` or ``4.5``. Anything else, including exponents and NaN, returns null."""
    return when(text.rlike(r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"), text).try_cast("double")


def parse_whole_number(text: Column) -> Column:
    """Parse an integer that may have been exported as a float, e.g. ``1027193.0`` becomes 1027193."""
    return regexp_replace(text, r"\.0*\z", "").try_cast("bigint")


def parse_project_count(text: Column) -> Column:
    """The number in ``1 project`` or ``9 projects``; null for texts such as ``1.2K projects``."""
    return parse_integer(
        trim(replace(replace(text, lit(" projects")), lit(" project")))
    )
