"""Expected results of the profiles and quality reports, stated in DuckDB SQL."""

from starloom.functions.money import USD_RATES
from starloom.plans.quality import ENTITY_COLUMNS, MONEY_COLUMNS, UNIQUE_CHECKS
from starloom.plans.sql_snippets import clean_name, concat_present, lower_trim, parse_date_text, to_usd
from starloom.sources.tables import FEED_END, FEED_START, REFERENCES, SOFT_REFERENCES, SOURCE_NAMES, SOURCES


def _profiled(name: str) -> str:
    if name == "milestones":
        return (f"(SELECT * FROM milestones WHERE {parse_date_text('milestone_at')} "
                f"BETWEEN DATE '{FEED_START}' AND DATE '{FEED_END}')")
    return name


def _missing(col: str, dtype: str, kind: str) -> str:
    if kind == "missing" and dtype == "string":
        return f"({col} IS NULL OR {col} = '')"
    return f"{col} IS NULL"


def _pct(m: str, t: str) -> str:
    return f"CASE WHEN {t} > 0 THEN CAST((20000 * {m} + {t}) // (2 * {t}) AS DOUBLE) / 100 END"


def _profile(kind: str) -> str:
    parts = []
    for n in SOURCE_NAMES:
        for i, (c, t) in enumerate(SOURCES[n].columns):
            parts.append(
                f"SELECT '{n}' AS table_name, {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, "
                f"{len(SOURCES[n].columns)} AS column_count, count(*) AS row_count, "
                f"count(*) FILTER (WHERE {_missing(c, t, kind)}) AS missing_count FROM {_profiled(n)}"
            )
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT *, {_pct('missing_count', 'row_count')} AS missing_pct FROM ({body})"


SOURCE_PROFILE_SQL = _profile("missing")

PROFILE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {_profiled(n)}" for n in SOURCE_NAMES
)

PROFILE_MISSING_PCT_SQL = f"SELECT table_name, column_name, missing_count, missing_pct FROM ({SOURCE_PROFILE_SQL})"

PROFILE_NULL_PCT_SQL = (
    f"SELECT table_name, column_name, missing_count AS null_count, missing_pct AS null_pct FROM ({_profile('null')})"
)

PROFILE_SCHEMA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"{len(SOURCES[n].columns)} AS column_count"
    for n in SOURCE_NAMES for i, (c, t) in enumerate(SOURCES[n].columns)
)


def _key_text(cols) -> str:
    if len(cols) == 1:
        return f"CAST({cols[0]} AS VARCHAR)"
    return "concat_ws('|', " + ", ".join(f"CAST({c} AS VARCHAR)" for c in cols) + ")"


CHECK_UNIQUE_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, '{','.join(k)}' AS key_name, {_key_text(k)} AS key_value, count(*) AS row_count "
    f"FROM {n} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in k)} GROUP BY {', '.join(k)} HAVING count(*) > 1"
    for n, k in UNIQUE_CHECKS
)

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {n}"
    for n in SOURCE_NAMES for c in SOURCES[n].not_null
)


def _orphans(refs, with_ref_name: bool) -> str:
    parts = []
    for r in refs:
        head = (f"'{r.child_table}.{r.child_column}' AS reference" if with_ref_name
                else f"'{r.child_table}' AS child_table, '{r.child_column}' AS child_column")
        parts.append(
            f"SELECT {head}, CAST({r.child_column} AS VARCHAR) AS orphan_value, count(*) AS orphan_rows "
            f"FROM {r.child_table} c WHERE {r.child_column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {r.parent_table} p WHERE p.{r.parent_column} = c.{r.child_column}) GROUP BY {r.child_column}"
        )
    return "\nUNION ALL\n".join(parts)


CHECK_FOREIGN_KEY_SQL = _orphans(REFERENCES, False)
ORPHAN_REFERENCE_REPORT_SQL = _orphans(SOFT_REFERENCES, True)


def _fit_checks(n):
    spec = SOURCES[n]
    out = []
    for c in spec.int32_columns:
        out.append((c, f"{c} IS NOT NULL AND {c} NOT BETWEEN -2147483648 AND 2147483647", "overflow"))
    for c, lim in spec.text_limits.items():
        if lim is not None:
            out.append((c, f"length({c}) > {lim}", "too_long"))
    return out


CONFORM_SCHEMA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, {_key_text(SOURCES[n].primary_key)} AS row_key, '{c}' AS column_name, "
    f"CAST({c} AS VARCHAR) AS value, '{rule}' AS rule FROM {n} WHERE {cond}"
    for n in SOURCE_NAMES for c, cond, rule in _fit_checks(n)
)

STAMP_ROW_TIMES_SQL = """
SELECT *, TIMESTAMP '2020-01-01 00:00:00' AS created_at, TIMESTAMP '2020-01-01 00:00:00' AS updated_at FROM people
"""

DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS total_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS distinct_rows, "
    f"(SELECT count(*) FROM {n}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS repeated_rows"
    for n in SOURCE_NAMES
)


def _scorecard(n: str) -> str:
    spec = SOURCES[n]
    keys = [list(spec.primary_key)] + [list(k) for k in spec.unique_keys]
    rep = " OR ".join(
        f"(({' AND '.join(f't.{c} IS NOT NULL' for c in k)}) AND "
        f"(SELECT count(*) FROM {n} u WHERE {' AND '.join(f'u.{c} = t.{c}' for c in k)}) > 1)"
        for k in keys
    )
    nullk = " OR ".join(f"t.{c} IS NULL" for c in spec.not_null)
    fits = _fit_checks(n)
    over = " OR ".join(f"coalesce({cond.replace(c, 't.' + c)}, false)" for c, cond, rule in fits if rule == "overflow") or "false"
    long_ = " OR ".join(f"coalesce({cond.replace(c, 't.' + c)}, false)" for c, cond, rule in fits if rule == "too_long") or "false"
    refs = [r for r in REFERENCES if r.child_table == n]
    orph = " OR ".join(
        f"(t.{r.child_column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {r.parent_table} p WHERE p.{r.parent_column} = t.{r.child_column}))"
        for r in refs
    ) or "false"
    rules = [("repeated_key", rep), ("null_key", nullk), ("overflow", over), ("too_long", long_), ("orphan", orph)]
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, '{rule}' AS rule, count(*) FILTER (WHERE {cond}) AS violating_rows FROM {n} t"
        for rule, cond in rules
    )


QUALITY_SCORECARD_SQL = "\nUNION ALL\n".join(_scorecard(n) for n in SOURCE_NAMES)


def _entity_class(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN 'null' WHEN starts_with({c}, 'c:') THEN 'company' "
            f"WHEN starts_with({c}, 'f:') THEN 'fund' WHEN starts_with({c}, 'p:') THEN 'person' ELSE 'other' END")


CLASSIFY_ENTITY_PREFIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS column_ref, {_entity_class(c)} AS entity_type, count(*) AS rows, "
    f"count(DISTINCT {c}) AS distinct_ids FROM {t} GROUP BY 2"
    for t, c in ENTITY_COLUMNS
)

_KNOWN = "(" + ", ".join(f"'{k}'" for k in USD_RATES) + ")"

CONVERT_MONEY_USD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {_key_text(SOURCES[t].primary_key)} AS row_id, '{a}' AS amount_column, "
    f"CAST({a} AS DECIMAL(15,2)) AS amount, {code} AS currency_code, {to_usd(a, code)} AS amount_usd, "
    f"coalesce({code} IN {_KNOWN}, false) AS known_rate FROM {t} WHERE {a} IS NOT NULL"
    for t, a, code in MONEY_COLUMNS
)

CURRENCY_EXPOSURE_SQL = f"""
SELECT table_name, currency_code, count(*) AS rows, CAST(sum(amount) AS DECIMAL(28,2)) AS amount_total,
       CAST(sum(amount_usd) AS DECIMAL(28,2)) AS usd_total, bool_or(known_rate) AS known_rate
FROM ({CONVERT_MONEY_USD_SQL}) GROUP BY 1, 2
"""

PERSON_DEDUP_CLUSTERS_SQL = f"""
WITH r AS (
  SELECT DISTINCT object_id, {concat_present(' ', clean_name('first_name'), clean_name('last_name'))} AS full_name,
         {lower_trim('affiliation_name')} AS affiliation
  FROM (SELECT DISTINCT * FROM people)
), k AS (
  SELECT * FROM r WHERE full_name IS NOT NULL AND affiliation IS NOT NULL
    AND affiliation NOT IN ('', 'unaffiliated') AND object_id IS NOT NULL
), c AS (
  SELECT full_name, affiliation, min(object_id) AS cluster_id, count(*) AS cluster_size FROM k GROUP BY 1, 2
  HAVING count(*) >= 2
)
SELECT k.object_id, c.cluster_id, c.cluster_size, k.full_name, k.affiliation FROM k JOIN c USING (full_name, affiliation)
"""

FUND_NAME_DEDUP_SQL = f"""
SELECT regexp_replace({lower_trim('name')}, ' {{2,}}', ' ', 'g') AS name_key, count(DISTINCT fund_id) AS funds,
       count(DISTINCT object_id) AS managers, min(fund_id) AS first_fund_id
FROM (SELECT DISTINCT * FROM funds) WHERE name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT fund_id) >= 2
"""

SOURCE_PROFILE_REPORT_SQL = SOURCE_PROFILE_SQL
