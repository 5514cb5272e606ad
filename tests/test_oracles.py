"""Every job with an SQL statement of its result matches DuckDB, on sf0.01 and on the odd tables."""

import pytest

from starloom.plans import analytics, analytics_sql, colleagues, deals_sql, exchange, nearby, quality, quality_sql, warehouse, warehouse_sql
from starloom.streaming import expected_sql, jobs
from tests.oracle import assert_same, data_dir, duck_rows

CASES = [
    (warehouse, warehouse_sql, n) for n in [
        "dim_company", "dim_people", "dim_funds", "bridge_company_people", "bridge_company_people_all_roles",
        "fct_investments", "fct_ipos", "fct_acquisition", "assign_surrogate_key",
    ]
] + [
    (analytics, analytics_sql, n) for n in [
        "investor_activity_by_year", "top_investors_by_deals", "co_investor_pairs", "company_funding_history",
        "valuation_step_up", "round_type_progression", "time_to_exit", "exit_cohorts_by_first_round_year",
        "investor_portfolio_exits", "acquirer_league_table", "ipo_year_summary", "round_size_percentiles",
        "country_funding_summary", "cross_border_share", "person_career_summary", "serial_founders",
        "company_headcount_current", "board_interlocks", "milestone_monthly_counts", "acquisition_chains",
        "investor_follow_on_rate", "round_gap_by_type", "investor_exit_multiples", "funding_subtotals",
    ]
] + [
    (quality, quality_sql, n) for n in [
        "profile_row_counts", "profile_missing_pct", "profile_null_pct", "profile_schema", "source_profile",
        "check_unique_key", "check_not_null", "check_foreign_key", "orphan_reference_report", "conform_schema",
        "stamp_row_times", "duplicate_row_report", "quality_scorecard", "classify_entity_prefix",
        "convert_money_usd", "currency_exposure", "person_dedup_clusters", "fund_name_dedup",
    ]
] + [
    (exchange, deals_sql, "money_usd_at_deal_date"), (colleagues, deals_sql, "colleague_pairs"), (nearby, deals_sql, "nearest_investors"),
] + [
    (jobs, expected_sql, n) for n in [
        "milestones_stream_latest", "milestones_stream_daily_counts", "investments_stream_running_totals",
    ]
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,sql_module,name", CASES, ids=[c[2] for c in CASES])
def test_job_matches_sql(spark, module, sql_module, name, folder):
    src = data_dir(folder)
    sql = getattr(sql_module, name.upper() + "_SQL")
    df = getattr(module, name)(spark, src)
    cols, _ = duck_rows(sql, src)
    assert_same(df, sql, src, cols)
