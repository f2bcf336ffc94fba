"""The declared input tables: their columns, types and the headers they carry in CSV files."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


class InputError(ValueError):
    """An input is absent or does not have the columns that a job needs."""


def require_columns(found: Iterable[str], needed: Iterable[str], source: str) -> None:
    """Raise an :class:`InputError` that names every needed column that ``source`` lacks."""
    present = set(found)
    missing = [repr(name) for name in needed if name not in present]
    if missing:
        raise InputError(f"{source} lacks the needed column(s) {', '.join(missing)}")


class Field(NamedTuple):
    """A column. ``label`` is what CSV files and web pages call it, where that is not its name."""

    name: str
    type: DataType
    label: str | None = None

    @property
    def header(self) -> str:
        """The column's header in a CSV file."""
        return self.name if self.label is None else self.label


# A crawler's shard carries its number in the file name, and row positions in an unnamed column.
SHARD = Field("shard", LONG)
ROW_NO = Field("row_no", LONG, "")


@dataclass(frozen=True)
class Table:
    """An input table. With a ``shard_prefix`` its CSV form is the files ``<prefix><N>.csv``."""

    name: str
    fields: tuple[Field, ...]
    shard_prefix: str | None = None

    @property
    def schema(self) -> StructType:
        """All columns, ending in shard and position if the table has shards."""
        fields = (*self.fields, SHARD, ROW_NO) if self.shard_prefix else self.fields
        return StructType([StructField(field.name, field.type) for field in fields])


PERMITS = Table(
    "permits",
    (
        Field("permit_id", TEXT, "PCIS Permit #"),
        Field("license_no", LONG, "License #"),
        Field("permit_type", TEXT, "Permit Type"),
        Field("permit_sub_type", TEXT, "Permit Sub-Type"),
        Field("status", TEXT, "Status"),
        Field("issue_date", TEXT, "Issue Date"),
        Field("status_date", TEXT, "Status Date"),
        Field("work_description", TEXT, "Work Description"),
        Field("valuation", DOUBLE, "Valuation"),
    ),
)

INSPECTIONS = Table(
    "inspections",
    (
        Field("permit", TEXT, "PERMIT"),
        Field("inspection_date", TEXT, "Inspection Date"),
        Field("inspection_type", TEXT, "Inspection Type"),
        Field("inspection_result", TEXT, "Inspection Result"),
    ),
)

INSPECTION_REQUESTS = Table(
    "inspection_requests",
    (
        Field("permit_id", TEXT, "permit_ID"),
        Field("section_name", TEXT, "section"),
        Field("request_date", TEXT, "date"),
        Field("request_status", TEXT, "status"),
        Field("inspector", TEXT),
    ),
    shard_prefix="inspection_requests",
)

FULL_DESCRIPTIONS = Table(
    "full_descriptions",
    (Field("permit_id", TEXT, "permit_ID"), Field("full_description", TEXT)),
    shard_prefix="full_descriptions",
)

LICENSE_REGISTRY = Table(
    "license_registry",
    (
        Field("license_no", LONG, "LicenseNumber"),
        Field("business_name", TEXT),
        Field("city", TEXT),
        Field("classification", TEXT),
        Field("registry_status", TEXT),
        Field("expires_on", DATE),
    ),
)

PROFILES = Table(
    "profiles",
    (
        Field("license_no", LONG, "License #"),
        Field("license_status", TEXT, "Status"),
        Field("insurer", TEXT, "Insurer"),
        Field("insured_up_to", TEXT, "Insured up to"),
        Field("bonded_agent", TEXT, "Bonded Agent"),
        Field("bonded_value", TEXT, "Bonded Value"),
        Field("workers_comp_value", TEXT, "Workers Comp Value"),
        Field("workers_comp", TEXT, "Workers Comp"),
        Field("numb_permits", TEXT),
        Field("numb_revs", LONG),
        Field("rate", DOUBLE),
        Field("projects_2020", TEXT, "2020"),
        Field("projects_2019", TEXT, "2019"),
        Field("projects_2018", TEXT, "2018"),
        Field("projects_2017", TEXT, "2017"),
        Field("projects_2016", TEXT, "2016"),
        Field("home_additions", TEXT, "Home Additions"),
        Field("new_constructions", TEXT, "New Constructions"),
        Field("kitchen_remodels", TEXT, "Kitchen remodels"),
        Field("garage_constructions", TEXT, "Garage Constructions"),
        Field("price_lt_5k", TEXT, "< $5k"),
        Field("price_5k_20k", TEXT, "$5k-$20k"),
        Field("price_20k_50k", TEXT, "$20k-$50k"),
        Field("price_50k_100k", TEXT, "$50k-$100k"),
        Field("price_100k_250k", TEXT, "$100k-$250k"),
        Field("price_250k_500k", TEXT, "$250k-$500k"),
        Field("price_500k_1m", TEXT, "$500k-$1mil"),
    ),
    shard_prefix="details",
)

LISTING_LINES = Table(
    "listing_lines", (Field("line_no", LONG), Field("line_text", TEXT))
)

_PAGE_FIELDS = (
    Field("page_id", LONG),
    Field("url", TEXT),
    Field("html", TEXT),
    Field("fetched_at", TIMESTAMP),
)
LISTING_PAGES = Table("listing_pages", _PAGE_FIELDS)
PROFILE_PAGES = Table("profile_pages", _PAGE_FIELDS)
PERMIT_PAGES = Table("permit_pages", _PAGE_FIELDS)
PERMIT_RECRAWL_PAGES = Table("permit_recrawl_pages", _PAGE_FIELDS)
