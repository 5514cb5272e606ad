"""Expected results of the analytic reports, stated in DuckDB SQL over the source tables."""

from starloom.plans.sql_snippets import lower_trim, strict_date, to_usd, upper_code

INVESTOR_ACTIVITY_BY_YEAR_SQL = """
WITH j AS (
  SELECT i.investor_object_id, CAST(year(r.funded_at) AS INTEGER) AS year, i.funding_round_id,
         i.funded_object_id, r.raised_amount_usd
  FROM investments i JOIN funding_rounds r ON r.funding_round_id = i.funding_round_id
  WHERE r.funded_at IS NOT NULL
), c AS (
  SELECT investor_object_id, year, count(*) AS investments, count(DISTINCT funding_round_id) AS rounds,
         count(DISTINCT funded_object_id) AS companies
  FROM j GROUP BY 1, 2
), a AS (
  SELECT investor_object_id, year, CAST(sum(raised_amount_usd) AS DECIMAL(25,2)) AS round_amount_usd
  FROM (SELECT DISTINCT investor_object_id, year, funding_round_id, raised_amount_usd FROM j) GROUP BY 1, 2
)
SELECT c.*, a.round_amount_usd FROM c JOIN a ON a.year = c.year AND a.investor_object_id IS NOT DISTINCT FROM c.investor_object_id
"""

TOP_INVESTORS_BY_DEALS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rounds DESC, companies DESC, investor_object_id ASC NULLS FIRST) AS INTEGER) AS rank,
       investor_object_id, rounds, companies
FROM (SELECT investor_object_id, count(DISTINCT funding_round_id) AS rounds,
             count(DISTINCT funded_object_id) AS companies
      FROM investments GROUP BY 1)
ORDER BY rank LIMIT 100
"""

CO_INVESTOR_PAIRS_SQL = """
WITH m AS (SELECT DISTINCT funding_round_id, investor_object_id FROM investments
           WHERE funding_round_id IS NOT NULL AND investor_object_id IS NOT NULL),
p AS (SELECT a.funding_round_id, a.investor_object_id AS investor_a, b.investor_object_id AS investor_b
      FROM m a JOIN m b ON a.funding_round_id = b.funding_round_id AND a.investor_object_id < b.investor_object_id),
rc AS (SELECT DISTINCT funding_round_id, funded_object_id FROM investments)
SELECT investor_a, investor_b, count(DISTINCT p.funding_round_id) AS shared_rounds,
       count(DISTINCT rc.funded_object_id) AS shared_companies
FROM p LEFT JOIN rc ON rc.funding_round_id = p.funding_round_id
GROUP BY 1, 2 HAVING count(DISTINCT p.funding_round_id) >= 3
"""

COMPANY_FUNDING_HISTORY_SQL = """
SELECT object_id, funding_round_id, funded_at, funding_round_type,
       CAST(row_number() OVER w AS INTEGER) AS round_number,
       CAST(sum(raised_amount_usd) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(25,2)) AS cumulative_raised_usd,
       CAST(funded_at - lag(funded_at) OVER w AS INTEGER) AS days_since_previous
FROM funding_rounds WHERE funded_at IS NOT NULL
WINDOW w AS (PARTITION BY object_id ORDER BY funded_at, funding_round_id)
"""

VALUATION_STEP_UP_SQL = """
WITH o AS (
  SELECT object_id, funding_round_id, pre_money_valuation_usd,
         lag(funding_round_id) OVER w AS previous_round_id,
         lag(post_money_valuation_usd) OVER w AS prev_post,
         row_number() OVER w AS rn
  FROM funding_rounds WHERE funded_at IS NOT NULL
  WINDOW w AS (PARTITION BY object_id ORDER BY funded_at, funding_round_id)
)
SELECT object_id, funding_round_id, previous_round_id,
       CAST(pre_money_valuation_usd AS DOUBLE) / CAST(prev_post AS DOUBLE) AS step_up,
       CAST(pre_money_valuation_usd AS DOUBLE) / CAST(prev_post AS DOUBLE) < 1 AS down_round
FROM o WHERE rn > 1 AND prev_post > 0 AND pre_money_valuation_usd > 0
"""

ROUND_TYPE_PROGRESSION_SQL = """
WITH pairs(from_type, to_type) AS (VALUES ('angel', 'series-a'), ('series-a', 'series-b'), ('series-b', 'series-c+')),
f AS (SELECT p.from_type, p.to_type, r.object_id, min(r.funded_at) AS first_from
      FROM pairs p JOIN funding_rounds r ON r.funding_round_type = p.from_type
      WHERE r.funded_at IS NOT NULL GROUP BY 1, 2, 3),
g AS (SELECT f.from_type, f.to_type, f.object_id,
             EXISTS (SELECT 1 FROM funding_rounds r2 WHERE r2.object_id = f.object_id
                     AND r2.funding_round_type = f.to_type AND r2.funded_at > f.first_from) AS progressed
      FROM f)
SELECT p.from_type, p.to_type, count(g.object_id) AS companies_from,
       count(g.object_id) FILTER (WHERE g.progressed) AS progressed,
       CASE WHEN count(g.object_id) > 0 THEN (count(g.object_id) FILTER (WHERE g.progressed)) / count(g.object_id) END AS rate
FROM pairs p LEFT JOIN g ON g.from_type = p.from_type AND g.to_type = p.to_type
GROUP BY 1, 2
"""

TIME_TO_EXIT_SQL = """
WITH ev AS (
  SELECT acquired_object_id AS object_id, CAST(acquired_at AS DATE) AS d, 0 AS rk, 'acquisition' AS exit_type FROM acquisition
  UNION ALL
  SELECT object_id, CAST(public_at AS DATE), 1, 'ipo' FROM ipos
), e AS (
  SELECT object_id, d AS exit_date, exit_type FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY d, rk) AS rn FROM ev
    WHERE d IS NOT NULL AND object_id IS NOT NULL) WHERE rn = 1
), f AS (SELECT object_id, min(funded_at) AS first_round_date FROM funding_rounds WHERE funded_at IS NOT NULL GROUP BY 1)
SELECT f.object_id, f.first_round_date, e.exit_date, e.exit_type,
       CAST(e.exit_date - f.first_round_date AS INTEGER) AS days_to_exit
FROM f JOIN e USING (object_id)
"""

EXIT_COHORTS_BY_FIRST_ROUND_YEAR_SQL = """
WITH f AS (SELECT object_id, CAST(year(min(funded_at)) AS INTEGER) AS cohort_year FROM funding_rounds
           WHERE funded_at IS NOT NULL GROUP BY 1),
a AS (SELECT DISTINCT acquired_object_id AS object_id FROM acquisition),
p AS (SELECT DISTINCT object_id FROM ipos)
SELECT cohort_year, count(*) AS companies,
       count(*) FILTER (WHERE a.object_id IS NOT NULL) AS acquired,
       count(*) FILTER (WHERE p.object_id IS NOT NULL) AS went_public,
       count(*) FILTER (WHERE a.object_id IS NOT NULL OR p.object_id IS NOT NULL) AS exited,
       (count(*) FILTER (WHERE a.object_id IS NOT NULL OR p.object_id IS NOT NULL)) / count(*) AS exit_rate
FROM f LEFT JOIN a ON a.object_id = f.object_id LEFT JOIN p ON p.object_id = f.object_id
GROUP BY 1
"""

INVESTOR_PORTFOLIO_EXITS_SQL = """
WITH pf AS (SELECT DISTINCT investor_object_id, funded_object_id FROM investments
            ),
x AS (SELECT acquired_object_id AS object_id FROM acquisition UNION SELECT object_id FROM ipos)
SELECT investor_object_id, count(funded_object_id) AS portfolio_companies,
       count(*) FILTER (WHERE funded_object_id IN (SELECT object_id FROM x WHERE object_id IS NOT NULL)) AS exited_companies,
       (count(*) FILTER (WHERE funded_object_id IN (SELECT object_id FROM x WHERE object_id IS NOT NULL))) / nullif(count(funded_object_id), 0) AS exit_rate
FROM pf GROUP BY 1
"""

ACQUIRER_LEAGUE_TABLE_SQL = f"""
WITH a AS (
  SELECT acquiring_object_id, count(*) AS acquisitions, count(DISTINCT acquired_object_id) AS distinct_targets,
         count(*) FILTER (WHERE price_amount > 0) AS priced_deals,
         CAST(sum({to_usd('price_amount', 'price_currency_code')}) AS DECIMAL(28,2)) AS total_price_usd,
         min(acquired_at) AS first_acquired_at, max(acquired_at) AS last_acquired_at
  FROM acquisition GROUP BY 1
)
SELECT acquiring_object_id,
       CAST(row_number() OVER (ORDER BY acquisitions DESC, total_price_usd DESC NULLS LAST,
                                acquiring_object_id ASC NULLS FIRST) AS INTEGER) AS rank,
       acquisitions, distinct_targets, priced_deals, total_price_usd, first_acquired_at, last_acquired_at
FROM a
"""

IPO_YEAR_SUMMARY_SQL = f"""
SELECT CAST(year(public_at) AS INTEGER) AS year, count(*) AS offerings,
       count(*) FILTER (WHERE valuation_amount > 0) AS priced,
       CAST(sum({to_usd('valuation_amount', 'valuation_currency_code')}) AS DECIMAL(28,2)) AS valuation_usd,
       CAST(sum({to_usd('raised_amount', 'raised_currency_code')}) AS DECIMAL(28,2)) AS raised_usd
FROM ipos GROUP BY 1
"""

ROUND_SIZE_PERCENTILES_SQL = """
WITH r AS (
  SELECT funding_round_type, raised_amount_usd,
         row_number() OVER (PARTITION BY funding_round_type ORDER BY raised_amount_usd, funding_round_id) AS pos,
         count(*) OVER (PARTITION BY funding_round_type) AS n
  FROM funding_rounds WHERE raised_amount_usd > 0
)
SELECT funding_round_type, max(n) AS rounds,
       max(raised_amount_usd) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS p50,
       max(raised_amount_usd) FILTER (WHERE pos = CAST(ceil(0.9 * n) AS BIGINT)) AS p90,
       max(raised_amount_usd) AS max_usd
FROM r GROUP BY 1
"""

COUNTRY_FUNDING_SUMMARY_SQL = f"""
WITH oc AS (SELECT DISTINCT object_id, {upper_code('country_code')} AS country_code FROM company WHERE object_id IS NOT NULL)
SELECT oc.country_code, CAST(year(r.funded_at) AS INTEGER) AS year, count(*) AS rounds,
       count(DISTINCT r.object_id) AS companies, CAST(sum(r.raised_amount_usd) AS DECIMAL(28,2)) AS raised_usd
FROM funding_rounds r LEFT JOIN oc ON oc.object_id = r.object_id
WHERE r.funded_at IS NOT NULL GROUP BY 1, 2
"""



def _direct_subtotal(country: bool, kind: bool, year: bool) -> str:
    """Funding split by the chosen columns, counted directly from the rounds."""
    columns = {"country_code": ("VARCHAR", country), "funding_round_type": ("VARCHAR", kind), "year": ("INTEGER", year)}
    values = ", ".join(c if used else f"CAST(NULL AS {t}) AS {c}" for c, (t, used) in columns.items())
    chosen = [c for c, (_, used) in columns.items() if used]
    group = f"GROUP BY {', '.join(chosen)}" if chosen else "HAVING count(*) > 0"
    rows = "located" if country else "r"
    return f"""
SELECT {country} AS by_country, {kind} AS by_type, {year} AS by_year, {values}, count(*) AS rounds, count(DISTINCT object_id) AS companies,
       len(list_distinct(flatten(list((SELECT list(i.investor_object_id) FROM investments i WHERE i.funding_round_id = x.funding_round_id AND i.investor_object_id IS NOT NULL))))) AS investors,
       CAST(sum(raised_amount_usd) AS DECIMAL(28,2)) AS raised_usd
FROM {rows} x {group}"""


FUNDING_SUBTOTALS_SQL = f"""
WITH oc AS (SELECT DISTINCT object_id, {upper_code('country_code')} AS country_code FROM company WHERE object_id IS NOT NULL),
r AS (SELECT *, CAST(year(funded_at) AS INTEGER) AS year FROM funding_rounds),
located AS (SELECT r.*, oc.country_code FROM r LEFT JOIN oc ON oc.object_id = r.object_id)
""" + " UNION ALL ".join(_direct_subtotal(c, t, y) for c in (True, False) for t in (True, False) for y in (True, False))

CROSS_BORDER_SHARE_SQL = f"""
WITH codes AS (SELECT object_id, {upper_code('country_code')} AS c FROM company WHERE object_id IS NOT NULL),
ec AS (SELECT object_id, CASE WHEN count(*) FILTER (WHERE c IS NULL) = 0 AND min(c) = max(c) THEN min(c) END AS country
       FROM codes GROUP BY 1),
j AS (SELECT CAST(year(r.funded_at) AS INTEGER) AS year, ic.country AS ci, cc.country AS cc
      FROM investments i JOIN funding_rounds r ON r.funding_round_id = i.funding_round_id
      LEFT JOIN ec ic ON ic.object_id = i.investor_object_id
      LEFT JOIN ec cc ON cc.object_id = i.funded_object_id
      WHERE r.funded_at IS NOT NULL)
SELECT year, count(*) FILTER (WHERE ci IS NOT NULL AND cc IS NOT NULL) AS known,
       count(*) FILTER (WHERE ci IS NOT NULL AND cc IS NOT NULL AND ci <> cc) AS cross_border,
       CASE WHEN count(*) FILTER (WHERE ci IS NOT NULL AND cc IS NOT NULL) > 0
            THEN (count(*) FILTER (WHERE ci IS NOT NULL AND cc IS NOT NULL AND ci <> cc))
                 / (count(*) FILTER (WHERE ci IS NOT NULL AND cc IS NOT NULL)) END AS share
FROM j GROUP BY 1
"""

PERSON_CAREER_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM relationships)
SELECT person_object_id, count(DISTINCT relationship_id) AS roles,
       count(DISTINCT relationship_object_id) AS organisations,
       count(DISTINCT relationship_id) FILTER (WHERE {lower_trim('is_past')} = 'false') AS current_roles,
       min({strict_date('start_at')}) AS earliest_start,
       coalesce(person_object_id IN (SELECT object_id FROM people WHERE object_id IS NOT NULL), false) AS known_person
FROM r GROUP BY person_object_id
"""

SERIAL_FOUNDERS_SQL = f"""
SELECT person_object_id, count(DISTINCT relationship_object_id) AS founded_organisations,
       min({strict_date('start_at')}) AS first_start
FROM (SELECT DISTINCT * FROM relationships) WHERE contains(lower(title), 'founder')
GROUP BY 1 HAVING count(DISTINCT relationship_object_id) >= 2
"""

COMPANY_HEADCOUNT_CURRENT_SQL = f"""
SELECT relationship_object_id, count(DISTINCT person_object_id) AS total_people,
       count(DISTINCT person_object_id) FILTER (WHERE {lower_trim('is_past')} = 'false') AS current_people,
       count(DISTINCT person_object_id) FILTER (WHERE {lower_trim('is_past')} = 'true') AS past_people
FROM (SELECT DISTINCT * FROM relationships) GROUP BY 1
"""

BOARD_INTERLOCKS_SQL = f"""
WITH c AS (SELECT DISTINCT relationship_object_id AS org, person_object_id AS p FROM relationships
           WHERE {lower_trim('is_past')} = 'false' AND relationship_object_id IS NOT NULL AND person_object_id IS NOT NULL)
SELECT a.org AS org_a, b.org AS org_b, count(*) AS shared_people
FROM c a JOIN c b ON a.p = b.p AND a.org < b.org
GROUP BY 1, 2 HAVING count(*) >= 2
"""

MILESTONE_MONTHLY_COUNTS_SQL = f"""
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY milestone_id ORDER BY updated_at DESC NULLS LAST,
      created_at DESC NULLS LAST, description DESC NULLS LAST, milestone_at DESC NULLS LAST,
      milestone_code DESC NULLS LAST, object_id DESC NULLS LAST, source_description DESC NULLS LAST,
      source_url DESC NULLS LAST) AS rn
    FROM milestones) WHERE rn = 1
)
SELECT substr(milestone_at, 1, 7) AS month, milestone_code, count(DISTINCT milestone_id) AS milestones,
       count(DISTINCT object_id) AS companies
FROM l WHERE {strict_date('milestone_at')} IS NOT NULL GROUP BY 1, 2
"""

ACQUISITION_CHAINS_SQL = """
WITH v AS (SELECT * FROM acquisition WHERE acquired_at IS NOT NULL AND acquiring_object_id <> acquired_object_id)
SELECT o.acquisition_id AS outer_acquisition_id, i.acquisition_id AS inner_acquisition_id,
       o.acquiring_object_id AS top_acquirer, o.acquired_object_id AS middle, i.acquired_object_id AS target,
       o.acquired_at AS middle_acquired_at, i.acquired_at AS target_acquired_at
FROM v o JOIN v i ON o.acquired_object_id = i.acquiring_object_id AND i.acquired_at < o.acquired_at
"""

INVESTOR_FOLLOW_ON_RATE_SQL = """
WITH h AS (SELECT DISTINCT investor_object_id, funded_object_id, funding_round_id FROM investments
           WHERE investor_object_id IS NOT NULL AND funded_object_id IS NOT NULL AND funding_round_id IS NOT NULL),
c AS (SELECT investor_object_id, funded_object_id, count(*) AS rounds FROM h GROUP BY 1, 2)
SELECT investor_object_id, count(funded_object_id) AS portfolio_companies, count(*) FILTER (WHERE rounds >= 2) AS follow_on_companies,
       (count(*) FILTER (WHERE rounds >= 2)) / count(*) AS follow_on_rate
FROM c GROUP BY 1
"""

ROUND_GAP_BY_TYPE_SQL = f"""
WITH g AS (SELECT funding_round_type, funding_round_id, days_since_previous AS d
           FROM ({COMPANY_FUNDING_HISTORY_SQL}) WHERE days_since_previous IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY funding_round_type ORDER BY d, funding_round_id) AS pos,
             count(*) OVER (PARTITION BY funding_round_type) AS n FROM g)
SELECT funding_round_type, max(n) AS rounds_with_previous,
       CAST(max(d) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS INTEGER) AS p50_days, avg(d) AS mean_days
FROM r GROUP BY 1
"""

INVESTOR_EXIT_MULTIPLES_SQL = f"""
WITH ev AS (
  SELECT acquired_object_id AS object_id, CAST(acquired_at AS DATE) AS d, 0 AS rk, acquisition_id AS a, NULL AS i,
         {to_usd("price_amount", "price_currency_code")} AS exit_value FROM acquisition
  UNION ALL
  SELECT object_id, CAST(public_at AS DATE), 1, NULL, ipo_id, {to_usd("valuation_amount", "valuation_currency_code")} FROM ipos
), e AS (
  SELECT * FROM ev WHERE d IS NOT NULL AND object_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY d, rk, a, i) = 1
), m AS (
  SELECT i.investor_object_id, CAST(e.exit_value AS DOUBLE) / CAST(r.post_money_valuation_usd AS DOUBLE) AS multiple
  FROM (SELECT DISTINCT investor_object_id, funding_round_id FROM investments) i
  JOIN funding_rounds r USING (funding_round_id) JOIN e ON e.object_id = r.object_id
  WHERE e.exit_value > 0 AND r.post_money_valuation_usd > 0 AND r.funded_at <= e.d
)
SELECT investor_object_id, count(*) AS valued_deals, quantile_disc(multiple, 0.5) AS median_multiple,
       count(*) FILTER (WHERE multiple < 1) AS losing_deals
FROM m GROUP BY 1
"""
