"""Expected results of the exchange and colleague reports, stated in DuckDB SQL over the source tables."""

from starloom.plans.exchange import AMOUNTS

_AMOUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS row_id, '{amount}' AS amount_column, CAST({amount} AS DECIMAL(15,2)) AS amount, "
    f"{code} AS currency_code, CAST({date} AS DATE) AS d FROM {table} WHERE {amount} IS NOT NULL" for table, key, amount, code, date in AMOUNTS)

MONEY_USD_AT_DEAL_DATE_SQL = f"""
WITH rates AS (
  SELECT raised_currency_code AS code, CAST(funded_at AS DATE) AS rate_date, CAST(sum(raised_amount_usd) AS DOUBLE) / CAST(sum(raised_amount) AS DOUBLE) AS rate
  FROM funding_rounds WHERE raised_amount > 0 AND raised_amount_usd > 0 AND raised_currency_code <> 'USD' AND funded_at IS NOT NULL GROUP BY 1, 2),
found AS (SELECT a.*, rate_date, CASE WHEN currency_code = 'USD' THEN 1 ELSE rate END AS rate
          FROM ({_AMOUNTS}) a ASOF LEFT JOIN rates ON code = currency_code AND d >= rate_date)
SELECT table_name, row_id, amount_column, amount, currency_code, rate_date, rate, round(CAST(amount AS DOUBLE) * coalesce(rate, 1), 2) AS amount_usd
FROM found
"""

COLLEAGUE_PAIRS_SQL = r"""
WITH parsed AS (
  SELECT person_object_id AS p, relationship_object_id AS o, trim(lower(is_past)) = 'false' AS running,
         CASE WHEN regexp_full_match(start_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(start_at AS DATE) END AS s,
         CASE WHEN regexp_full_match(end_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(end_at AS DATE) END AS e FROM relationships),
roles AS (SELECT DISTINCT p, o, s, CASE WHEN e IS NULL AND running THEN DATE '9999-12-31' ELSE e END AS e FROM parsed WHERE p IS NOT NULL AND o IS NOT NULL)
SELECT a.p AS person_a, b.p AS person_b, count(DISTINCT a.o) AS organisations, min(greatest(a.s, b.s)) AS first_together
FROM roles a JOIN roles b ON a.o = b.o AND a.p < b.p AND a.s <= b.e AND b.s <= a.e AND a.s <= a.e AND b.s <= b.e GROUP BY 1, 2
"""

NEAREST_INVESTORS_SQL = """
WITH offices AS (
    SELECT DISTINCT object_id, radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lon FROM company
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)),
investors AS (SELECT * FROM offices WHERE object_id IN (SELECT investor_object_id FROM investments)),
pairs AS (
    SELECT c.object_id, i.object_id AS investor_object_id,
        min(2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((c.lat - i.lat) / 2), 2) + cos(c.lat) * cos(i.lat) * pow(sin((c.lon - i.lon) / 2), 2))))) AS distance_km
    FROM offices c JOIN investors i ON c.object_id <> i.object_id WHERE starts_with(c.object_id, 'c:') GROUP BY ALL)
SELECT object_id, place::INT AS place, investor_object_id, distance_km
FROM (SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY distance_km, investor_object_id) AS place FROM pairs) WHERE place <= 5
"""
