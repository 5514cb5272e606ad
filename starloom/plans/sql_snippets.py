"""DuckDB spellings of the cleaning rules, used to state expected results as plain SQL.

These mirror ``starloom.functions`` rule for rule so a test can compare a
Spark job with an independent SQL statement over the same tables.
"""

from __future__ import annotations

from starloom.functions.money import USD_RATES


def lower_trim(c: str) -> str:
    return f"trim(lower({c}))"


def blank_to_null(c: str) -> str:
    return f"nullif(trim(lower({c})), '')"


def upper_code(c: str) -> str:
    return f"nullif(trim(upper({c})), '')"


def clean_address(c: str) -> str:
    s = f"trim(regexp_replace(lower({c}), '^[#.]+', ''))"
    return f"(CASE WHEN regexp_matches({s}, '[a-z]') AND length({s}) >= 3 THEN {s} END)"


def clean_name(c: str) -> str:
    s = f"trim(regexp_replace(lower({c}), '[^a-z \\t\\n\\x0B\\f\\r-]', '', 'g'))"
    return f"(CASE WHEN regexp_matches({c}, '^[A-Za-z]') AND length({s}) >= 3 THEN {s} END)"


def concat_present(sep: str, a: str, b: str) -> str:
    return f"nullif(concat_ws('{sep}', nullif({a}, ''), nullif({b}, '')), '')"


def entity_type(c: str) -> str:
    return f"(CASE WHEN starts_with({c}, 'c:') THEN 'company' WHEN starts_with({c}, 'f:') THEN 'fund' END)"


def usd_rate(code: str) -> str:
    whens = " ".join(f"WHEN {code} = '{k}' THEN CAST({v} AS DECIMAL(10,4))" for k, v in USD_RATES.items())
    return f"(CASE {whens} END)"


def to_usd(amount: str, code: str) -> str:
    return f"CAST(round(CAST({amount} AS DECIMAL(15,2)) * coalesce({usd_rate(code)}, CAST(1 AS DECIMAL(10,4))), 2) AS DECIMAL(18,2))"


def parse_date_text(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]+)?)?(Z|[+-][0-9]{{2}}:?[0-9]{{2}})?)?') THEN TRY_CAST(substr({c}, 1, 10) AS DATE) END)"


def strict_date(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END)"


def date_key_of(d: str) -> str:
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"


def date_key_text(c: str) -> str:
    return date_key_of(parse_date_text(c))


CALENDAR_BOUNDS = (19000101, 21001231)


def in_calendar(k: str) -> str:
    return f"({k} IS NOT NULL AND {k} BETWEEN {CALENDAR_BOUNDS[0]} AND {CALENDAR_BOUNDS[1]})"
