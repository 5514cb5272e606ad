"""Declared specifications of the nine venture-capital source tables.

Each spec carries the source schema as delivered, the staging types, the
primary and unique keys, character limits and the declared references. The
quality checks, the staging refresh and the profiles all read these specs, so
the rules live in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(15,2)": T.DecimalType(15, 2),
    "decimal(9,6)": T.DecimalType(9, 6),
}


def struct_of(columns) -> T.StructType:
    """StructType from (name, type name) pairs."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])

UNBOUNDED = None


@dataclass(frozen=True)
class Reference:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    kind: str  # 'database', 'csv' or 'api'
    columns: tuple  # (name, source type) in source order
    primary_key: tuple
    unique_keys: tuple = ()
    int32_columns: tuple = ()  # bigint in the source, int in staging
    text_limits: dict = field(default_factory=dict)  # column -> max characters (None = unbounded)
    has_row_times: bool = True

    @property
    def schema(self) -> T.StructType:
        return struct_of(self.columns)

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    def staging_type(self, column: str) -> str:
        t = dict(self.columns)[column]
        return "int" if column in self.int32_columns else t

    @property
    def staging_columns(self) -> list[tuple[str, str]]:
        cols = [(n, self.staging_type(n)) for n, _ in self.columns]
        if not self.has_row_times:
            cols += [("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz")]
        return cols

    @property
    def staging_schema(self) -> T.StructType:
        return struct_of(self.staging_columns)

    @property
    def not_null(self) -> tuple:
        return self.primary_key

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv" if self.kind == "csv" else self.name

    @property
    def source_label(self) -> str:
        return {"database": "source_db", "csv": "csv", "api": "api"}[self.kind]


def _limits(columns, bounded=255, overrides=None, unbounded=()):
    out = {}
    for n, t in columns:
        if t == "string":
            out[n] = UNBOUNDED if n in unbounded else bounded
    out.update(overrides or {})
    return out


_TS = "timestamp_ntz"
_MONEY = "decimal(15,2)"

_COMPANY = (
    ("office_id", "bigint"), ("object_id", "string"), ("description", "string"), ("region", "string"),
    ("address1", "string"), ("address2", "string"), ("city", "string"), ("zip_code", "string"),
    ("state_code", "string"), ("country_code", "string"), ("latitude", "decimal(9,6)"),
    ("longitude", "decimal(9,6)"), ("created_at", _TS), ("updated_at", _TS),
)
_PEOPLE = (
    ("people_id", "string"), ("object_id", "string"), ("first_name", "string"), ("last_name", "string"),
    ("birthplace", "string"), ("affiliation_name", "string"),
)
_FUNDS = (
    ("fund_id", "string"), ("object_id", "string"), ("name", "string"), ("funded_at", "date"),
    ("raised_amount", _MONEY), ("raised_currency_code", "string"), ("source_url", "string"),
    ("source_description", "string"), ("created_at", _TS), ("updated_at", _TS),
)
_ROUNDS = (
    ("funding_round_id", "bigint"), ("object_id", "string"), ("funded_at", "date"),
    ("funding_round_type", "string"), ("funding_round_code", "string"), ("raised_amount_usd", _MONEY),
    ("raised_amount", _MONEY), ("raised_currency_code", "string"), ("pre_money_valuation_usd", _MONEY),
    ("pre_money_valuation", _MONEY), ("pre_money_currency_code", "string"),
    ("post_money_valuation_usd", _MONEY), ("post_money_valuation", _MONEY),
    ("post_money_currency_code", "string"), ("participants", "string"), ("is_first_round", "boolean"),
    ("is_last_round", "boolean"), ("source_url", "string"), ("source_description", "string"),
    ("created_by", "string"), ("created_at", _TS), ("updated_at", _TS),
)
_INVESTMENTS = (
    ("investment_id", "bigint"), ("funding_round_id", "bigint"), ("funded_object_id", "string"),
    ("investor_object_id", "string"), ("created_at", _TS), ("updated_at", _TS),
)
_IPOS = (
    ("ipo_id", "string"), ("object_id", "string"), ("valuation_amount", _MONEY),
    ("valuation_currency_code", "string"), ("raised_amount", _MONEY), ("raised_currency_code", "string"),
    ("public_at", _TS), ("stock_symbol", "string"), ("source_url", "string"),
    ("source_description", "string"), ("created_at", _TS), ("updated_at", _TS),
)
_ACQUISITION = (
    ("acquisition_id", "bigint"), ("acquiring_object_id", "string"), ("acquired_object_id", "string"),
    ("term_code", "string"), ("price_amount", _MONEY), ("price_currency_code", "string"),
    ("acquired_at", _TS), ("source_url", "string"), ("source_description", "string"),
    ("created_at", _TS), ("updated_at", _TS),
)
_RELATIONSHIPS = tuple(
    (n, "string")
    for n in (
        "relationship_id", "person_object_id", "relationship_object_id", "start_at", "end_at",
        "is_past", "sequence", "title", "created_at", "updated_at",
    )
)
_MILESTONES = (
    ("created_at", "string"), ("description", "string"), ("milestone_at", "string"),
    ("milestone_code", "string"), ("milestone_id", "bigint"), ("object_id", "string"),
    ("source_description", "string"), ("source_url", "string"), ("updated_at", "string"),
)

_FREE_TEXT = ("description", "source_url", "source_description", "address1", "address2", "participants")

SOURCES: dict[str, TableSpec] = {
    "company": TableSpec(
        "company", "database", _COMPANY, ("office_id",), unique_keys=(("object_id",),),
        int32_columns=("office_id",),
        text_limits=_limits(_COMPANY, overrides={"zip_code": 200}, unbounded=_FREE_TEXT),
    ),
    "people": TableSpec(
        "people", "csv", _PEOPLE, ("people_id", "object_id"),
        text_limits=_limits(_PEOPLE), has_row_times=False,
    ),
    "funds": TableSpec(
        "funds", "database", _FUNDS, ("fund_id",),
        text_limits=_limits(_FUNDS, overrides={"raised_currency_code": 3}, unbounded=_FREE_TEXT),
    ),
    "funding_rounds": TableSpec(
        "funding_rounds", "database", _ROUNDS, ("funding_round_id",), int32_columns=("funding_round_id",),
        text_limits=_limits(_ROUNDS, unbounded=_FREE_TEXT),
    ),
    "investments": TableSpec(
        "investments", "database", _INVESTMENTS, ("investment_id",),
        int32_columns=("investment_id", "funding_round_id"),
        text_limits=_limits(_INVESTMENTS, unbounded=_FREE_TEXT + ("funded_object_id", "investor_object_id")),
    ),
    "ipos": TableSpec(
        "ipos", "database", _IPOS, ("ipo_id",),
        text_limits=_limits(
            _IPOS, overrides={"valuation_currency_code": 3, "raised_currency_code": 3}, unbounded=_FREE_TEXT
        ),
    ),
    "acquisition": TableSpec(
        "acquisition", "database", _ACQUISITION, ("acquisition_id",), int32_columns=("acquisition_id",),
        text_limits=_limits(_ACQUISITION, overrides={"price_currency_code": 3}, unbounded=_FREE_TEXT),
    ),
    "relationships": TableSpec(
        "relationships", "csv", _RELATIONSHIPS, ("relationship_id",), text_limits=_limits(_RELATIONSHIPS),
    ),
    "milestones": TableSpec(
        "milestones", "api", _MILESTONES, ("milestone_id",), int32_columns=("milestone_id",),
        text_limits=_limits(_MILESTONES, unbounded=_FREE_TEXT),
    ),
}

# Source order used by reports.
SOURCE_NAMES = [
    "acquisition", "company", "funding_rounds", "funds", "investments", "ipos",
    "people", "relationships", "milestones",
]

# Parents before children, so references can be checked against staged parents.
LOAD_ORDER = [
    "people", "relationships", "company", "funding_rounds", "funds", "acquisition", "ipos",
    "investments", "milestones",
]

# Declared references (the staging foreign keys).
REFERENCES = [
    Reference("acquisition", "acquiring_object_id", "company", "object_id"),
    Reference("acquisition", "acquired_object_id", "company", "object_id"),
    Reference("funding_rounds", "object_id", "company", "object_id"),
    Reference("funds", "object_id", "company", "object_id"),
    Reference("investments", "funded_object_id", "company", "object_id"),
    Reference("investments", "investor_object_id", "company", "object_id"),
    Reference("ipos", "object_id", "company", "object_id"),
    Reference("milestones", "object_id", "company", "object_id"),
    Reference("investments", "funding_round_id", "funding_rounds", "funding_round_id"),
]

# Undeclared references the warehouse joins silently drop.
SOFT_REFERENCES = [
    Reference("relationships", "person_object_id", "people", "object_id"),
    Reference("relationships", "relationship_object_id", "company", "object_id"),
    Reference("investments", "investor_object_id", "funds", "object_id"),
]

# The feed range staged by the full refresh.
FEED_START = "2014-01-01"
FEED_END = "2015-01-01"


def dependants(table: str) -> list[str]:
    """Tables that reference ``table`` directly or transitively."""
    out: list[str] = []
    frontier = [table]
    while frontier:
        parent = frontier.pop()
        for ref in REFERENCES:
            if ref.parent_table == parent and ref.child_table not in out and ref.child_table != table:
                out.append(ref.child_table)
                frontier.append(ref.child_table)
    return sorted(out)
