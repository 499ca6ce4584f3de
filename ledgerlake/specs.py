"""Declarative feed specifications.

A feed is a family of JSON documents (company profiles, corporate groups).
Its spec names the required document paths, the document schema used when
parsing landing files, and the warehouse tables it is flattened into. Every
operator in the library is generic over these specs; the two bundled feeds
are plain values that a user can copy and change.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    """One warehouse column: a dotted document path, its output name and type.

    A path starting with ``[].`` resolves against the exploded array element;
    any other path resolves against the whole document.
    """

    path: str
    alias: str
    dtype: T.DataType = field(default_factory=T.StringType)

    @property
    def on_element(self) -> bool:
        return self.path == "[]" or self.path.startswith("[].")

    @property
    def element_path(self) -> str:
        """Path under the element; empty when the column is the element itself."""
        if self.path == "[]":
            return ""
        return self.path[3:] if self.on_element else self.path


@dataclass(frozen=True)
class TableSpec:
    """A flattened warehouse table: optional array to explode plus columns."""

    name: str
    columns: tuple[ColumnSpec, ...]
    explode: str | None = None

    def __post_init__(self) -> None:
        if not self.columns:
            raise ValueError(f"table {self.name!r} maps no columns")
        if self.explode is None and any(c.on_element for c in self.columns):
            raise ValueError(f"table {self.name!r} maps element paths but explodes no array")


@dataclass(frozen=True)
class FeedSpec:
    """A document feed: name, ledger label, required paths, schema and tables."""

    name: str
    label: str
    required: tuple[str, ...]
    key_path: str
    schema: T.StructType
    tables: tuple[TableSpec, ...]

    def table(self, name: str) -> TableSpec:
        for t in self.tables:
            if t.name == name:
                return t
        raise KeyError(f"feed {self.name!r} has no table {name!r}")


S, L = T.StringType(), T.LongType()


def _st(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _arr(t: T.DataType) -> T.ArrayType:
    return T.ArrayType(t, True)


def _named(name: str = "name") -> T.StructType:
    return _st((name, S))


# Company profile document (feed data_blocks), as the landing job parses it.
COMPANY_SCHEMA = _st(
    ("duns", S),
    ("primaryName", S),
    ("registeredName", S),
    ("defaultCurrency", S),
    ("incorporatedDate", S),
    ("fiscalYearEnd", S),
    ("legalEntityIdentifier", S),
    ("primaryIndustryCode", _st(("usSicV4", S), ("usSicV4Description", S))),
    ("businessEntityType", _st(("description", S), ("dnbCode", L))),
    (
        "primaryAddress",
        _st(
            ("addressCountry", _named()),
            ("addressRegion", _named()),
            ("continentalRegion", _named()),
            ("streetAddress", _named("line1")),
            ("postalCode", S),
        ),
    ),
    (
        "industryCodes",
        _arr(_st(("code", S), ("description", S), ("typeDescription", S), ("typeDnBCode", L), ("priority", L))),
    ),
    (
        "stockExchanges",
        _arr(
            _st(
                ("tickerName", S),
                ("exchangeName", _named("description")),
                ("exchangeCountry", _named("isoAlpha2Code")),
            )
        ),
    ),
    ("_corrupt_record", S),
)

# Corporate group document (feed family_tree).
FAMILY_SCHEMA = _st(
    ("globalUltimateDuns", S),
    ("transactionDetail", _st(("inLanguage", S), ("transactionID", S), ("transactionTimestamp", S))),
    (
        "familyTreeMembers",
        _arr(
            _st(
                ("duns", S),
                ("primaryName", S),
                ("startDate", S),
                (
                    "primaryAddress",
                    _st(
                        ("addressCountry", _named()),
                        ("addressLocality", S),
                        ("postalCode", S),
                        ("streetAddress", _st(("line1", S), ("line2", S))),
                    ),
                ),
                ("primaryIndustryCode", _st(("usSicV4", S), ("usSicV4Description", S))),
                ("corporateLinkage", _st(("hierarchyLevel", L))),
            )
        ),
    ),
)

# Required document paths per feed, in the order rejections name them.
COMPANY_REQUIRED = (
    "duns",
    "primaryName",
    "registeredName",
    "primaryAddress.addressCountry.name",
    "primaryAddress.addressRegion.name",
    "primaryAddress.streetAddress.line1",
)
FAMILY_REQUIRED = ("transactionDetail.transactionID", "globalUltimateDuns")

# Column mappings: document path -> warehouse column, in table column order.
COMPANY_DATA = TableSpec(
    "company_data",
    (
        ColumnSpec("duns", "duns"),
        ColumnSpec("primaryName", "primary_name"),
        ColumnSpec("registeredName", "registered_name"),
        ColumnSpec("primaryIndustryCode.usSicV4", "sic_id"),
        ColumnSpec("primaryIndustryCode.usSicV4Description", "sic_description"),
        ColumnSpec("defaultCurrency", "default_currency"),
        ColumnSpec("primaryAddress.addressCountry.name", "primary_address_country"),
        ColumnSpec("primaryAddress.continentalRegion.name", "primary_address_region"),
        ColumnSpec("primaryAddress.streetAddress.line1", "primary_address_street"),
        ColumnSpec("primaryAddress.postalCode", "postal_code"),
        ColumnSpec("businessEntityType.description", "business_entity_type"),
        ColumnSpec("businessEntityType.dnbCode", "business_dnb_code", L),
        ColumnSpec("incorporatedDate", "incorporated_date"),
        ColumnSpec("fiscalYearEnd", "fiscal_year_end"),
        ColumnSpec("legalEntityIdentifier", "legal_entity_identifier"),
    ),
)
INDUSTRY_CODES = TableSpec(
    "industry_codes",
    (
        ColumnSpec("[].code", "code"),
        ColumnSpec("duns", "duns"),
        ColumnSpec("[].description", "description"),
        ColumnSpec("[].typeDescription", "type_description"),
        ColumnSpec("[].typeDnBCode", "type_dnb_code", L),
        ColumnSpec("[].priority", "priority", L),
    ),
    explode="industryCodes",
)
STOCK_EXCHANGES = TableSpec(
    "stock_exchanges",
    (
        ColumnSpec("duns", "duns"),
        ColumnSpec("[].tickerName", "stock_name"),
        ColumnSpec("[].exchangeCountry.isoAlpha2Code", "country"),
        ColumnSpec("[].exchangeName.description", "exchange_name"),
    ),
    explode="stockExchanges",
)
FAMILY_TREE = TableSpec(
    "family_tree",
    (
        ColumnSpec("globalUltimateDuns", "global_duns"),
        ColumnSpec("transactionDetail.inLanguage", "in_language"),
        ColumnSpec("transactionDetail.transactionID", "transaction_id"),
        ColumnSpec("transactionDetail.transactionTimestamp", "transaction_timestamp"),
    ),
)
FAMILY_TREE_MEMBERS = TableSpec(
    "family_tree_members",
    (
        ColumnSpec("[].duns", "duns"),
        ColumnSpec("globalUltimateDuns", "global_duns"),
        ColumnSpec("[].primaryName", "primary_name"),
        ColumnSpec("[].startDate", "start_date"),
        ColumnSpec("[].primaryAddress.addressCountry.name", "address_country"),
        ColumnSpec("[].primaryAddress.addressLocality", "address_locality"),
        ColumnSpec("[].primaryAddress.postalCode", "postal_code"),
        ColumnSpec("[].primaryAddress.streetAddress.line1", "street1"),
        ColumnSpec("[].primaryAddress.streetAddress.line2", "street2"),
        ColumnSpec("[].primaryIndustryCode.usSicV4", "sic_id"),
        ColumnSpec("[].primaryIndustryCode.usSicV4Description", "sic_description"),
        ColumnSpec("[].corporateLinkage.hierarchyLevel", "hierarchy_level", L),
    ),
    explode="familyTreeMembers",
)

COMPANY = FeedSpec(
    name="data_blocks",
    label="DataBlocks",
    required=COMPANY_REQUIRED,
    key_path="duns",
    schema=COMPANY_SCHEMA,
    tables=(COMPANY_DATA, INDUSTRY_CODES, STOCK_EXCHANGES),
)
FAMILY = FeedSpec(
    name="family_tree",
    label="FamilyTree",
    required=FAMILY_REQUIRED,
    key_path="globalUltimateDuns",
    schema=FAMILY_SCHEMA,
    tables=(FAMILY_TREE, FAMILY_TREE_MEMBERS),
)
FEEDS = (COMPANY, FAMILY)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}

# The raw table that holds each feed's landed documents.
RAW_TABLE = {"data_blocks": "company_raw", "family_tree": "family_raw"}
