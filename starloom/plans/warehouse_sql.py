"""Expected results of the star builds, stated in DuckDB SQL over the source tables.

Row times are the run time and are left out; every other column is stated.
"""

from starloom.plans.sql_snippets import (
    blank_to_null, clean_address, clean_name, concat_present, date_key_of, date_key_text, entity_type,
    in_calendar, lower_trim, to_usd, upper_code,
)

DIM_COMPANY_SQL = f"""
SELECT row_number() OVER (ORDER BY office_id, object_id) AS sk_company_id,
       object_id AS nk_company_id,
       {entity_type('object_id')} AS entity_type,
       {concat_present(', ', clean_address('address1'), clean_address('address2'))} AS full_address,
       {blank_to_null('region')} AS region,
       {blank_to_null('city')} AS city,
       {upper_code('country_code')} AS country_code
FROM (SELECT DISTINCT * FROM company)
"""

DIM_PEOPLE_SQL = f"""
SELECT row_number() OVER (ORDER BY people_id, object_id, first_name NULLS FIRST, last_name NULLS FIRST,
                          birthplace NULLS FIRST, affiliation_name NULLS FIRST) AS sk_people_id,
       object_id AS nk_people_id,
       {concat_present(' ', clean_name('first_name'), clean_name('last_name'))} AS full_name,
       {lower_trim('affiliation_name')} AS affiliation_name
FROM (SELECT DISTINCT * FROM people)
"""

DIM_FUNDS_SQL = f"""
SELECT row_number() OVER (ORDER BY fund_id) AS sk_fund_id,
       object_id AS nk_fund_id,
       {lower_trim('name')} AS fund_name,
       {to_usd('raised_amount', 'raised_currency_code')} AS raised_amount_usd,
       {date_key_of('funded_at')} AS funded_at,
       {blank_to_null('source_description')} AS fund_description
FROM (SELECT DISTINCT * FROM funds)
"""

_BRIDGE_ROWS = f"""
SELECT r.relationship_id, dc.sk_company_id, dp.sk_people_id, r.person_object_id, r.relationship_object_id,
       r.start_at, r.end_at, r.sequence, r.title AS raw_title, r.created_at, r.updated_at,
       trim(lower(nullif(r.title, '.'))) AS title, r.is_past,
       {date_key_text('r.start_at')} AS relationship_start_at,
       {date_key_text('r.end_at')} AS relationship_end_at
FROM (SELECT DISTINCT * FROM relationships) r
JOIN ({DIM_COMPANY_SQL}) dc ON dc.nk_company_id = r.relationship_object_id
JOIN ({DIM_PEOPLE_SQL}) dp ON dp.nk_people_id = r.person_object_id
"""

# relationship_id, then sk_people_id; then the remaining columns break ties between repeated ids
_BRIDGE_ORDER = (
    "relationship_id, sk_people_id, sk_company_id, person_object_id NULLS FIRST, relationship_object_id NULLS FIRST, "
    "start_at NULLS FIRST, end_at NULLS FIRST, is_past NULLS FIRST, sequence NULLS FIRST, raw_title NULLS FIRST, "
    "created_at NULLS FIRST, updated_at NULLS FIRST"
)

BRIDGE_COMPANY_PEOPLE_SQL = f"""
SELECT row_number() OVER (ORDER BY {_BRIDGE_ORDER}) AS sk_company_people_id,
       sk_company_id, sk_people_id, title, is_past, relationship_start_at, relationship_end_at
FROM ({_BRIDGE_ROWS})
WHERE {in_calendar('relationship_start_at')} AND {in_calendar('relationship_end_at')}
"""

BRIDGE_COMPANY_PEOPLE_ALL_ROLES_SQL = f"""
SELECT row_number() OVER (ORDER BY {_BRIDGE_ORDER}) AS sk_company_people_id,
       sk_company_id, sk_people_id, title, is_past, relationship_start_at, relationship_end_at
FROM ({_BRIDGE_ROWS})
"""

FCT_INVESTMENTS_SQL = f"""
WITH rounds AS (
  SELECT funding_round_id, {date_key_of('funded_at')} AS funded_at, funding_round_type,
         participants AS num_of_participants, raised_amount_usd, pre_money_valuation_usd,
         post_money_valuation_usd
  FROM funding_rounds
  WHERE {in_calendar(date_key_of('funded_at'))}
), inv AS (
  SELECT i.investment_id, dc.sk_company_id, df.sk_fund_id, r.*
  FROM investments i
  JOIN ({DIM_COMPANY_SQL}) dc ON dc.nk_company_id = i.funded_object_id
  JOIN ({DIM_FUNDS_SQL}) df ON df.nk_fund_id = i.investor_object_id
  LEFT JOIN rounds r ON r.funding_round_id = i.funding_round_id
)
SELECT row_number() OVER (ORDER BY investment_id, sk_fund_id, sk_company_id) AS sk_investment_id,
       investment_id AS dd_investment_id, sk_company_id, sk_fund_id, funded_at, funding_round_type,
       num_of_participants, raised_amount_usd, pre_money_valuation_usd, post_money_valuation_usd
FROM inv
"""

FCT_IPOS_SQL = f"""
SELECT row_number() OVER (ORDER BY i.ipo_id, dc.sk_company_id) AS sk_ipo_id,
       TRY_CAST(CASE WHEN regexp_full_match(trim(i.ipo_id, ' \\t\\n\\r'), '[+-]?[0-9]+')
                     THEN trim(i.ipo_id, ' \\t\\n\\r') END AS INTEGER) AS dd_ipo_id,
       dc.sk_company_id,
       {to_usd('i.valuation_amount', 'i.valuation_currency_code')} AS valuation_amount_usd,
       {to_usd('i.raised_amount', 'i.raised_currency_code')} AS raised_amount_usd,
       {date_key_of('CAST(i.public_at AS DATE)')} AS public_at,
       CASE WHEN {lower_trim('i.stock_symbol')} <> '' AND NOT regexp_matches({lower_trim('i.stock_symbol')}, '[a-z]')
            THEN NULL ELSE {lower_trim('i.stock_symbol')} END AS stock_symbol,
       {lower_trim('i.source_description')} AS ipo_description
FROM ipos i JOIN ({DIM_COMPANY_SQL}) dc ON dc.nk_company_id = i.object_id
"""

FCT_ACQUISITION_SQL = f"""
SELECT row_number() OVER (ORDER BY a.acquisition_id, c1.sk_company_id, c2.sk_company_id) AS sk_acquisition_id,
       a.acquisition_id AS dd_acquisition_id,
       c1.sk_company_id AS sk_acquiring_company_id,
       c2.sk_company_id AS sk_acquired_company_id,
       {to_usd('a.price_amount', 'a.price_currency_code')} AS price_amount_usd,
       {date_key_of('CAST(a.acquired_at AS DATE)')} AS acquired_at,
       {blank_to_null('a.term_code')} AS term_code,
       {blank_to_null('a.source_description')} AS acquisition_description
FROM acquisition a
JOIN ({DIM_COMPANY_SQL}) c1 ON c1.nk_company_id = a.acquiring_object_id
JOIN ({DIM_COMPANY_SQL}) c2 ON c2.nk_company_id = a.acquired_object_id
"""

ASSIGN_SURROGATE_KEY_SQL = """
SELECT investment_id, row_number() OVER (ORDER BY investment_id) AS surrogate_key FROM investments
"""
