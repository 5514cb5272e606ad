"""The star schema: three dimensions, a bridge and three facts.

Builders take source DataFrames (and the keyed dimensions they look up) and
return keyed tables; they do no I/O. Every table gets a dense surrogate key
1..N over a stated total order and the run time as ``created_at`` and
``updated_at``.

Builders that look up dimensions take ``part``, a number made from source columns
and dimension keys. Rows are numbered part by part, and those without a part are
left out, so that a table can be extended by just the rows it lacks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import text
from starloom.functions.dates import date_key, dim_date
from starloom.functions.money import to_usd
from starloom.operators import keys
from starloom.operators.lookups import enrich_left, lookup_roles, lookup_surrogate, require_calendar
from starloom.session import run_time as default_run_time
from starloom.sources.readers import read_table_files

DIM_COMPANY_COLUMNS = [
    "sk_company_id", "nk_company_id", "entity_type", "full_address", "region", "city", "country_code",
    "created_at", "updated_at",
]
DIM_PEOPLE_COLUMNS = ["sk_people_id", "nk_people_id", "full_name", "affiliation_name", "created_at", "updated_at"]
DIM_FUNDS_COLUMNS = [
    "sk_fund_id", "nk_fund_id", "fund_name", "raised_amount_usd", "funded_at", "fund_description",
    "created_at", "updated_at",
]
BRIDGE_COLUMNS = [
    "sk_company_people_id", "sk_company_id", "sk_people_id", "title", "is_past", "relationship_start_at",
    "relationship_end_at", "created_at", "updated_at",
]
FCT_INVESTMENTS_COLUMNS = [
    "sk_investment_id", "dd_investment_id", "sk_company_id", "sk_fund_id", "funded_at", "funding_round_type",
    "num_of_participants", "raised_amount_usd", "pre_money_valuation_usd", "post_money_valuation_usd",
    "created_at", "updated_at",
]
FCT_IPOS_COLUMNS = [
    "sk_ipo_id", "dd_ipo_id", "sk_company_id", "valuation_amount_usd", "raised_amount_usd", "public_at",
    "stock_symbol", "ipo_description", "created_at", "updated_at",
]
FCT_ACQUISITION_COLUMNS = [
    "sk_acquisition_id", "dd_acquisition_id", "sk_acquiring_company_id", "sk_acquired_company_id",
    "price_amount_usd", "acquired_at", "term_code", "acquisition_description", "created_at", "updated_at",
]

WAREHOUSE_TABLES = [
    "dim_company", "dim_people", "dim_funds", "bridge_company_people", "fct_investments", "fct_ipos",
    "fct_acquisition",
]


def _stamp(df: DataFrame, run_time: dt.datetime | None) -> DataFrame:
    t = F.lit(run_time or default_run_time()).cast("timestamp_ntz")
    return df.withColumn("created_at", t).withColumn("updated_at", t)


def _tiebreak(df: DataFrame, first: list[str]) -> list[str]:
    """``first`` followed by every other column, making the order total over distinct rows."""
    return first + [c for c in df.columns if c not in first and not c.startswith("_")]


def _in_parts(rows: DataFrame, part: Column | None) -> tuple[DataFrame, list[str]]:
    """``rows`` without those whose ``part`` is null, and the columns that put one part after the other."""
    if part is None:
        return rows, []
    return rows.withColumn("_part", part).where(F.col("_part").isNotNull()), ["_part"]


def company_attributes(rows: DataFrame, *keep: str) -> DataFrame:
    """Cleaned company attributes of office rows, keeping office_id and the columns ``keep`` (and ``_row`` for ordering)."""
    return rows.select(
        *keep,
        "office_id",
        F.col("object_id").alias("nk_company_id"),
        text.entity_type("object_id").alias("entity_type"),
        text.concat_present(", ", text.clean_address("address1"), text.clean_address("address2")).alias("full_address"),
        text.blank_to_null("region").alias("region"),
        text.blank_to_null("city").alias("city"),
        text.upper_code("country_code").alias("country_code"),
        # order tie-breakers for offices that share an office_id
        F.struct(*[F.col(c) for c in rows.columns if c != "office_id"]).alias("_row"),
    )


def build_dim_company(company: DataFrame, run_time=None) -> DataFrame:
    """One cleaned row per distinct office row, keyed by office_id order."""
    keyed = keys.assign_surrogate_key(company, "sk_company_id", _tiebreak(company, ["office_id", "object_id"]), distinct=True)
    return _stamp(company_attributes(keyed, "sk_company_id"), run_time).select(DIM_COMPANY_COLUMNS)


def build_dim_people(people: DataFrame, run_time=None) -> DataFrame:
    """One row per distinct person row, keyed by (people_id, object_id) order."""
    keyed = keys.assign_surrogate_key(people, "sk_people_id", _tiebreak(people, ["people_id", "object_id"]), distinct=True)
    cleaned = keyed.select(
        "sk_people_id",
        "people_id",
        F.col("object_id").alias("nk_people_id"),
        text.concat_present(" ", text.clean_name("first_name"), text.clean_name("last_name")).alias("full_name"),
        text.lower_trim("affiliation_name").alias("affiliation_name"),
    )
    return _stamp(cleaned, run_time).select(DIM_PEOPLE_COLUMNS)


def build_dim_funds(funds: DataFrame, run_time=None) -> DataFrame:
    """One row per distinct fund row, keyed by fund_id order; amounts in US dollars."""
    rows = funds.distinct()
    cleaned = rows.select(
        "fund_id",
        F.col("object_id").alias("nk_fund_id"),
        text.lower_trim("name").alias("fund_name"),
        to_usd("raised_amount", "raised_currency_code").alias("raised_amount_usd"),
        date_key("funded_at").alias("funded_at"),
        text.blank_to_null("source_description").alias("fund_description"),
        F.struct(*[F.col(c) for c in funds.columns if c != "fund_id"]).alias("_row"),
    )
    keyed = keys.assign_surrogate_key(cleaned, "sk_fund_id", ["fund_id", "_row"])
    return _stamp(keyed, run_time).select(DIM_FUNDS_COLUMNS)


def build_bridge_company_people(
    relationships: DataFrame,
    dim_company: DataFrame,
    dim_people: DataFrame,
    calendar: DataFrame | None,
    run_time=None,
    finished_only: bool = True,
    part: Column | None = None,
) -> DataFrame:
    """Roles linking people to organisations, with both dimension keys.

    With ``finished_only`` (the default) a role is kept only when both its start
    and end dates are in the calendar, so ongoing roles drop out; without it,
    every matched role is kept with whatever date keys it has.
    """
    rows = relationships.distinct()
    joined = lookup_surrogate(rows, dim_company, "relationship_object_id", "nk_company_id", "sk_company_id")
    joined = lookup_surrogate(joined, dim_people, "person_object_id", "nk_people_id", "sk_people_id")
    joined, parts = _in_parts(joined, part)
    shaped = joined.select(
        *parts,
        "relationship_id",
        "sk_company_id",
        "sk_people_id",
        text.sentinel_to_null("title").alias("title"),
        F.col("is_past"),
        date_key("start_at", "string").alias("relationship_start_at"),
        date_key("end_at", "string").alias("relationship_end_at"),
        F.struct(*[F.col(c) for c in relationships.columns if c != "relationship_id"]).alias("_row"),
    )
    if finished_only:
        shaped = require_calendar(shaped, calendar, ["relationship_start_at", "relationship_end_at"])
    keyed = keys.assign_surrogate_key(
        shaped, "sk_company_people_id", [*parts, "relationship_id", "sk_people_id", "sk_company_id", "_row"]
    )
    return _stamp(keyed, run_time).select(BRIDGE_COLUMNS)


ROUND_ATTRIBUTES = [
    "funded_at", "funding_round_type", "num_of_participants", "raised_amount_usd", "pre_money_valuation_usd",
    "post_money_valuation_usd",
]


def round_attributes(funding_rounds: DataFrame, calendar: DataFrame) -> DataFrame:
    """What investments take over from their round (funding_round_id); only rounds whose date is in the calendar."""
    rounds = funding_rounds.select(
        "funding_round_id",
        date_key("funded_at").alias("funded_at"),
        "funding_round_type",
        F.col("participants").alias("num_of_participants"),
        "raised_amount_usd",
        "pre_money_valuation_usd",
        "post_money_valuation_usd",
    ).where(F.col("funding_round_id").isNotNull())
    return require_calendar(rounds, calendar, ["funded_at"])


def build_fct_investments(
    investments: DataFrame,
    funding_rounds: DataFrame,
    dim_company: DataFrame,
    dim_funds: DataFrame,
    calendar: DataFrame,
    run_time=None,
    part: Column | None = None,
) -> DataFrame:
    """One row per investment and matching fund of its investor, with the round's attributes.

    The round attributes come only from rounds whose date is in the calendar;
    other investments keep their row with NULL round attributes. Round amounts
    are copied, not converted, and repeat on every investor's row.
    """
    inv = lookup_surrogate(investments, dim_company, "funded_object_id", "nk_company_id", "sk_company_id")
    inv = lookup_surrogate(inv, dim_funds, "investor_object_id", "nk_fund_id", "sk_fund_id")
    inv, parts = _in_parts(inv, part)
    inv = inv.select(*parts, "investment_id", "funding_round_id", "funded_object_id", "investor_object_id", "sk_company_id", "sk_fund_id")
    enriched = enrich_left(inv, round_attributes(funding_rounds, calendar), "funding_round_id", ROUND_ATTRIBUTES)
    shaped = enriched.withColumn("dd_investment_id", F.col("investment_id").cast("long"))
    keyed = keys.assign_surrogate_key(
        shaped, "sk_investment_id",
        [*parts, "investment_id", "sk_fund_id", "sk_company_id", "funding_round_id", "funded_object_id",
         "investor_object_id", *ROUND_ATTRIBUTES],
    )
    return _stamp(keyed, run_time).select(FCT_INVESTMENTS_COLUMNS)


def build_fct_ipos(ipos: DataFrame, dim_company: DataFrame, run_time=None, part: Column | None = None) -> DataFrame:
    """One row per offering and matching company; amounts in US dollars, cleaned symbol."""
    joined = lookup_surrogate(ipos, dim_company, "object_id", "nk_company_id", "sk_company_id")
    joined, parts = _in_parts(joined, part)
    shaped = joined.select(
        *parts,
        "ipo_id",
        F.trim(F.col("ipo_id")).try_cast("int").alias("dd_ipo_id"),
        "sk_company_id",
        to_usd("valuation_amount", "valuation_currency_code").alias("valuation_amount_usd"),
        to_usd("raised_amount", "raised_currency_code").alias("raised_amount_usd"),
        date_key("public_at").alias("public_at"),
        text.clean_stock_symbol("stock_symbol").alias("stock_symbol"),
        text.lower_trim("source_description").alias("ipo_description"),
        F.struct(*[F.col(c) for c in ipos.columns if c != "ipo_id"]).alias("_row"),
    )
    keyed = keys.assign_surrogate_key(shaped, "sk_ipo_id", [*parts, "ipo_id", "sk_company_id", "_row"])
    return _stamp(keyed, run_time).select(FCT_IPOS_COLUMNS)


def build_fct_acquisition(acquisition: DataFrame, dim_company: DataFrame, run_time=None, part: Column | None = None) -> DataFrame:
    """One row per acquisition and pair of matching companies (acquirer, acquired)."""
    joined = lookup_roles(
        acquisition,
        dim_company,
        {"acquiring_object_id": "sk_acquiring_company_id", "acquired_object_id": "sk_acquired_company_id"},
        "nk_company_id",
        "sk_company_id",
    )
    joined, parts = _in_parts(joined, part)
    shaped = joined.select(
        *parts,
        "acquisition_id",
        F.col("acquisition_id").cast("long").alias("dd_acquisition_id"),
        "sk_acquiring_company_id",
        "sk_acquired_company_id",
        to_usd("price_amount", "price_currency_code").alias("price_amount_usd"),
        date_key("acquired_at").alias("acquired_at"),
        text.blank_to_null("term_code").alias("term_code"),
        text.blank_to_null("source_description").alias("acquisition_description"),
        F.struct(*[F.col(c) for c in acquisition.columns if c != "acquisition_id"]).alias("_row"),
    )
    keyed = keys.assign_surrogate_key(
        shaped, "sk_acquisition_id", [*parts, "acquisition_id", "sk_acquiring_company_id", "sk_acquired_company_id", "_row"]
    )
    return _stamp(keyed, run_time).select(FCT_ACQUISITION_COLUMNS)


def build_star(sources: dict[str, DataFrame], spark: SparkSession, run_time=None) -> dict[str, DataFrame]:
    """All seven warehouse tables from source (or staged) frames.

    Dimensions are built first; the bridge and facts look up those same
    dimension frames, so their keys always belong to this run.
    """
    run_time = run_time or default_run_time()
    cal = dim_date(spark)
    dc = build_dim_company(sources["company"], run_time)
    dp = build_dim_people(sources["people"], run_time)
    dfu = build_dim_funds(sources["funds"], run_time)
    return {
        "dim_company": dc,
        "dim_people": dp,
        "dim_funds": dfu,
        "bridge_company_people": build_bridge_company_people(sources["relationships"], dc, dp, cal, run_time),
        "fct_investments": build_fct_investments(sources["investments"], sources["funding_rounds"], dc, dfu, cal, run_time),
        "fct_ipos": build_fct_ipos(sources["ipos"], dc, run_time),
        "fct_acquisition": build_fct_acquisition(sources["acquisition"], dc, run_time),
    }


# Jobs over a folder of source table files -------------------------------------------------------


def _src(spark, source_dir, name):
    return read_table_files(spark, source_dir, name)


def dim_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company dimension built from the company source."""
    return build_dim_company(_src(spark, source_dir, "company"))


def dim_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """People dimension built from the people source."""
    return build_dim_people(_src(spark, source_dir, "people"))


def dim_funds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund dimension built from the funds source."""
    return build_dim_funds(_src(spark, source_dir, "funds"))


def bridge_company_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finished roles between companies and people, both dates in the calendar."""
    rt = default_run_time()
    dc = build_dim_company(_src(spark, source_dir, "company"), rt)
    dp = build_dim_people(_src(spark, source_dir, "people"), rt)
    return build_bridge_company_people(_src(spark, source_dir, "relationships"), dc, dp, dim_date(spark), rt)


def bridge_company_people_all_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """All matched roles, ongoing and undated ones included."""
    rt = default_run_time()
    dc = build_dim_company(_src(spark, source_dir, "company"), rt)
    dp = build_dim_people(_src(spark, source_dir, "people"), rt)
    return build_bridge_company_people(_src(spark, source_dir, "relationships"), dc, dp, None, rt, finished_only=False)


def fct_investments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Investment fact: which funds invested in which companies, when, and in what size of round."""
    rt = default_run_time()
    dc = build_dim_company(_src(spark, source_dir, "company"), rt)
    dfu = build_dim_funds(_src(spark, source_dir, "funds"), rt)
    return build_fct_investments(
        _src(spark, source_dir, "investments"), _src(spark, source_dir, "funding_rounds"), dc, dfu, dim_date(spark), rt
    )


def fct_ipos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Public offering fact."""
    rt = default_run_time()
    dc = build_dim_company(_src(spark, source_dir, "company"), rt)
    return build_fct_ipos(_src(spark, source_dir, "ipos"), dc, rt)


def fct_acquisition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acquisition fact."""
    rt = default_run_time()
    dc = build_dim_company(_src(spark, source_dir, "company"), rt)
    return build_fct_acquisition(_src(spark, source_dir, "acquisition"), dc, rt)


def assign_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Investments numbered 1..N by investment_id, densely and repeatably under any partitioning."""
    inv = _src(spark, source_dir, "investments")
    keyed = keys.assign_surrogate_key(inv.select("investment_id"), "surrogate_key", ["investment_id"])
    return keyed.select("investment_id", "surrogate_key")
