"""Column expressions for permit IDs, such as ``18016-10000-000004711``, and their page URLs.

Characters 1-2 are the application year, 3-5 the work code and 9-11 the supplement number.
"""

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    regexp_extract,
    replace,
    split,
    when,
)

from ridgebeam.config import Rules
from ridgebeam.functions.text import any_of

# Query parameters of a permit page URL, one per ID segment.
URL_PARAMETERS = ("id1", "id2", "id3")
NO_SUPPLEMENT = "000"


def normalize_permit_id(raw_id: Column) -> Column:
    """Replace each space with a dash, since the public inspection feed uses space-separated IDs."""
    return replace(raw_id, lit(" "), lit("-"))


def has_adu_code(permit_id: Column, rules: Rules) -> Column:
    """Check whether the ID's year and work code indicate ADU construction."""
    years = rules.adu_application_years
    unconditional_matches = (
        permit_id.startswith(year + code)
        for year, code in product(years, rules.adu_work_codes)
    )
    matches_unless_supplement = (
        permit_id.startswith(year + code)
        for year, code in product(years, rules.adu_work_codes_unless_supplement)
    )
    return any_of(unconditional_matches) | (
        any_of(matches_unless_supplement) & (permit_id.substr(9, 3) == NO_SUPPLEMENT)
    )


def split_permit_id(permit_id: Column) -> dict[str, Column]:
    """Return the ID's first three dash-separated segments, keyed by URL parameter. Missing segments are null."""
    segments = split(permit_id, "-")
    return {name: get(segments, index) for index, name in enumerate(URL_PARAMETERS)}


def has_page_url(permit_id: Column) -> Column:
    """Check whether the ID has enough segments to build a page URL. Never returns null."""
    return get(split(permit_id, "-"), len(URL_PARAMETERS) - 1).isNotNull()


def build_page_url(permit_id: Column, base_url: str) -> Column:
    """Build the permit's page URL, or return null if the ID has too few segments."""
    query_params = [
        concat(lit(f"{name}="), segment)
        for name, segment in split_permit_id(permit_id).items()
    ]
    return when(
        has_page_url(permit_id),
        concat(lit(f"{base_url}?"), concat_ws("&", *query_params)),
    )


def permit_id_from_url(url: Column) -> Column:
    """Extract the permit ID from a page URL, or return null if any ID parameter is missing or empty."""
    # Avoid parse_url, which rejects the whole URL if it contains an invalid character anywhere.
    query = regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)
    first, second, third = (
        nullif(
            regexp_extract(query, rf"(?:\A|&){name}(?:=|(?![^&]))([^&]*)", 1), lit("")
        )
        for name in URL_PARAMETERS
    )
    return concat(first, lit("-"), second, lit("-"), third)
