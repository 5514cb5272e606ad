"""Expected final results of the streaming jobs, stated in DuckDB SQL over the source tables."""

from starloom.plans.sql_snippets import parse_date_text

MILESTONES_STREAM_LATEST_SQL = """
SELECT CAST(milestone_id AS INTEGER) AS milestone_id, created_at, description, milestone_at, milestone_code,
       object_id, source_description, source_url, updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY milestone_id ORDER BY updated_at DESC NULLS LAST,
    created_at DESC NULLS LAST, description DESC NULLS LAST, milestone_at DESC NULLS LAST,
    milestone_code DESC NULLS LAST, object_id DESC NULLS LAST, source_description DESC NULLS LAST,
    source_url DESC NULLS LAST) AS rn
  FROM milestones) WHERE rn = 1
"""

MILESTONES_STREAM_DAILY_COUNTS_SQL = f"""
WITH r AS (
  SELECT milestone_id, milestone_code, {parse_date_text('milestone_at')} AS event_day,
         TRY_CAST(try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS arrival
  FROM milestones)
SELECT event_day, milestone_code, count(DISTINCT milestone_id) AS milestones
FROM r WHERE event_day IS NOT NULL AND arrival IS NOT NULL
  AND arrival <= CAST(event_day AS TIMESTAMP) + INTERVAL 31 DAY
GROUP BY 1, 2
"""

INVESTMENTS_STREAM_RUNNING_TOTALS_SQL = """
SELECT investor_object_id, count(DISTINCT investment_id) AS investments, count(DISTINCT funding_round_id) AS rounds,
       count(DISTINCT funded_object_id) AS companies, max(created_at) AS last_created_at
FROM investments GROUP BY 1
"""
