"""Reference SQL (DuckDB dialect) restating what the core jobs return.

Each constant is one self-contained statement over the landing tables,
registered as views under their own names (``project_filings``,
``complaint_filings``, ``deed_registrations``). They are independent
restatements used to test the Spark jobs; exact rounding is written in
integer arithmetic because DuckDB divides decimals as doubles.
"""

from __future__ import annotations

from deedline.functions.text import WHITE_SPACE

_WS = "||".join(f"chr({ord(c)})" for c in WHITE_SPACE)


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def _title(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"regexp_extract_all({_strip(x)}, '(\\p{{L}}+|\\P{{L}}+)'), lambda t: CASE WHEN regexp_matches(t, '^\\p{{L}}') "
            f"THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') END")


def _date(x: str) -> str:
    return (f"coalesce(try_strptime({x}, '%d/%m/%Y'), try_strptime({x}, '%d-%m-%Y'), "
            f"try_strptime({x}, '%Y-%m-%d'))::DATE")


def _amount(x: str, t: str) -> str:
    s = _strip(f"replace(replace({x}, '₹', ''), ',', '')")
    lakh = _strip(f"left({s}, length({s}) - 1)")
    return (f"try_cast(CASE WHEN {s} IS NULL THEN NULL WHEN right({s}, 1) IN ('L', 'l') "
            f"THEN try_cast({lakh} AS DECIMAL(38,10)) * 100000 ELSE try_cast({s} AS DECIMAL(38,10)) END AS {t})")


def _units(x: str) -> str:
    s = _strip(f"replace({x}, ',', '')")
    return (f"coalesce(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"THEN try_cast(trunc(try_cast({s} AS DECIMAL(38,10))) AS INTEGER) END, 0)")


def _days(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*') "
            f"THEN try_cast(round(try_cast(trim({x}) AS DECIMAL(38,10)), 0) AS INTEGER) END")


def _status(x: str) -> str:
    low = f"lower({x})"
    return (f"CASE WHEN contains({low}, 'complet') THEN 'completed' "
            f"WHEN contains({low}, 'ongoing') OR contains({low}, 'progress') OR contains({low}, 'active') "
            f"OR contains({low}, 'under') THEN 'ongoing' "
            f"WHEN contains({low}, 'lapse') OR contains({low}, 'cancel') OR contains({low}, 'revoke') THEN 'lapsed' "
            f"WHEN contains({low}, 'new') OR contains({low}, 'launch') OR contains({low}, 'register') THEN 'new_launch' "
            f"ELSE {low} END")


def _r(n: str, d: str, s: int) -> str:
    """round(n ÷ d, s) half away from zero for integers, as a double; null on a zero divisor."""
    p = 10 ** s
    return (f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL ELSE "
            f"(sign({n}) * sign({d}) * ((2 * abs(({n})::HUGEINT) * {p} + abs({d})) // (2 * abs(({d})::HUGEINT)))) / {p}.0 END)::DOUBLE")


RAW_PROJECTS_CTE = f"""
raw_projects AS (
  SELECT project_id, project_name, builder_name, district, locality, project_type, approved_units,
         registration_date, expected_completion_date, actual_completion_date, project_status, launch_price_psf
  FROM (
    SELECT {_strip('project_id')} AS project_id,
           {_title('project_name')} AS project_name, {_title('builder_name')} AS builder_name,
           {_title('district')} AS district, {_title('locality')} AS locality, project_type,
           {_units('approved_units')} AS approved_units,
           {_date('registration_date')} AS registration_date,
           {_date('expected_completion_date')} AS expected_completion_date,
           {_date('actual_completion_date')} AS actual_completion_date,
           {_status('project_status')} AS project_status,
           {_amount('launch_price_psf', 'DECIMAL(12,2)')} AS launch_price_psf,
           row_number() OVER (PARTITION BY {_strip('project_id')} ORDER BY landed_at, source_file, line_no) AS rn
    FROM project_filings
    WHERE {_strip('project_id')} IS NOT NULL AND {_strip('project_id')} <> '' AND {_strip('project_id')} <> 'nan'
  ) WHERE rn = 1
)"""

RAW_COMPLAINTS_CTE = f"""
raw_complaints AS (
  SELECT complaint_id, builder_name, project_name, complaint_category, complaint_date, resolution_status,
         days_to_resolution
  FROM (
    SELECT {_strip('complaint_id')} AS complaint_id, {_title('builder_name')} AS builder_name,
           project_name, complaint_category, {_date('complaint_date')} AS complaint_date, resolution_status,
           {_days('days_to_resolution')} AS days_to_resolution,
           row_number() OVER (PARTITION BY {_strip('complaint_id')} ORDER BY landed_at, source_file, line_no) AS rn
    FROM complaint_filings
    WHERE {_strip('complaint_id')} IS NOT NULL AND {_strip('complaint_id')} <> ''
  ) WHERE rn = 1
)"""

RAW_TRANSACTIONS_CTE = f"""
deed_amounts AS (
  SELECT *, CASE WHEN area > 0 AND price > 0
                 THEN ((2 * (price * 100)::HUGEINT * 100 + (area * 100)::HUGEINT) // (2 * (area * 100)::HUGEINT))
            END AS ppsf_cents
  FROM (
    SELECT d.*, {_amount('area_sqft', 'DECIMAL(12,2)')} AS area, {_amount('total_price_inr', 'DECIMAL(16,2)')} AS price
    FROM deed_registrations d
  )
),
raw_transactions AS (
  SELECT transaction_id, registration_doc_no, locality, district, registration_date, area_sqft, total_price_inr,
         price_per_sqft, property_type
  FROM (
    SELECT {_strip('transaction_id')} AS transaction_id, registration_doc_no, {_title('locality')} AS locality,
           district, {_date('registration_date')} AS registration_date, area AS area_sqft, price AS total_price_inr,
           (ppsf_cents::DECIMAL(20,0) * 0.01)::DECIMAL(10,2) AS price_per_sqft, property_type,
           row_number() OVER (PARTITION BY {_strip('transaction_id')} ORDER BY landed_at, source_file, line_no) AS rn
    FROM deed_amounts
    WHERE ppsf_cents BETWEEN 50000 AND 10000000
      AND {_strip('transaction_id')} IS NOT NULL AND {_strip('transaction_id')} <> ''
  ) WHERE rn = 1
)"""

STAGING_CTE = """
stg_projects AS (
  SELECT project_id, project_name, builder_name AS builder_name_raw, lower(trim(builder_name)) AS builder_key,
         district, locality, project_type, coalesce(approved_units, 0) AS approved_units, registration_date,
         expected_completion_date, actual_completion_date, project_status
  FROM raw_projects WHERE project_id IS NOT NULL AND registration_date IS NOT NULL
),
stg_complaints AS (
  SELECT complaint_id, builder_name, lower(trim(builder_name)) AS builder_key, project_name, complaint_category,
         complaint_date, resolution_status, days_to_resolution
  FROM raw_complaints WHERE complaint_id IS NOT NULL
),
stg_transactions AS (
  SELECT coalesce(transaction_id, registration_doc_no) AS transaction_id, locality, district, registration_date,
         date_trunc('quarter', registration_date)::DATE AS registration_quarter, area_sqft, total_price_inr,
         price_per_sqft, property_type
  FROM raw_transactions WHERE price_per_sqft BETWEEN 500 AND 100000
),
outcomes AS (
  SELECT *, datediff('day', expected_completion_date, actual_completion_date)::INTEGER AS delay_days,
         coalesce(actual_completion_date <= expected_completion_date, false) AS delivered_on_time,
         (CASE WHEN actual_completion_date > expected_completion_date THEN 1
               WHEN actual_completion_date <= expected_completion_date THEN 0 END)::INTEGER AS is_delayed
  FROM stg_projects
)"""

_ALL = "WITH " + ",".join([RAW_PROJECTS_CTE, RAW_COMPLAINTS_CTE, RAW_TRANSACTIONS_CTE, STAGING_CTE])

SCORECARD_CTE = f"""
complaint_summary AS (
  SELECT builder_key, count(*) AS total_complaints,
         count(*) FILTER (WHERE resolution_status = 'pending') AS pending_complaints,
         {_r('sum(days_to_resolution)', 'count(days_to_resolution)', 0)} AS avg_resolution_days
  FROM stg_complaints GROUP BY builder_key
),
builder_groups AS (
  SELECT builder_key, builder_name_raw AS builder_name, district, count(*) AS total_projects,
         sum(approved_units)::BIGINT AS total_units, sum(delay_days) AS delay_sum, count(delay_days) AS delay_n,
         max(delay_days) AS max_delay_days, count(actual_completion_date) AS delivered_projects,
         count(*) FILTER (WHERE delivered_on_time) AS on_time_count
  FROM outcomes GROUP BY builder_key, builder_name_raw, district HAVING count(*) >= 3
),
scored AS (
  SELECT g.*, coalesce(c.total_complaints, 0)::BIGINT AS total_complaints,
         coalesce(c.pending_complaints, 0)::BIGINT AS pending_complaints, c.avg_resolution_days,
         {_r('g.delay_sum', 'g.delay_n', 1)} AS avg_delay_days,
         {_r('g.delay_sum', 'g.delay_n * 30', 1)} AS avg_delay_months,
         {_r('100 * g.on_time_count', 'g.total_projects', 1)} AS on_time_pct,
         {_r('100 * coalesce(c.total_complaints, 0)', 'g.total_units', 2)} AS complaints_per_100_units
  FROM builder_groups g LEFT JOIN complaint_summary c ON g.builder_key = c.builder_key
),
builder_scorecard AS (
  SELECT builder_key, builder_name, district, total_projects, total_units, avg_delay_days, avg_delay_months,
         on_time_count, on_time_pct, total_complaints, complaints_per_100_units,
         delay_quartile, reliability_quartile, complaint_quartile,
         ((delay_quartile + complaint_quartile + 1) // 2)::INTEGER AS risk_tier
  FROM (
    SELECT *,
      ntile(4) OVER (ORDER BY avg_delay_days ASC NULLS LAST, builder_key ASC NULLS LAST, builder_name ASC NULLS LAST, district ASC NULLS LAST)::INTEGER AS delay_quartile,
      ntile(4) OVER (ORDER BY on_time_pct DESC NULLS LAST, builder_key ASC NULLS LAST, builder_name ASC NULLS LAST, district ASC NULLS LAST)::INTEGER AS reliability_quartile,
      ntile(4) OVER (ORDER BY complaints_per_100_units ASC NULLS LAST, builder_key ASC NULLS LAST, builder_name ASC NULLS LAST, district ASC NULLS LAST)::INTEGER AS complaint_quartile
    FROM scored
  )
)"""

MARKET_CTE = f"""
supply AS (
  SELECT locality, district, date_trunc('quarter', registration_date)::DATE AS q,
         sum(approved_units)::BIGINT AS units_approved, count(*) AS projects_launched
  FROM stg_projects GROUP BY ALL
),
demand AS (
  SELECT locality, registration_quarter AS q, count(transaction_id) AS units_sold,
         {_r('2 * quantile_cont((price_per_sqft * 100)::BIGINT, 0.5)', '200', 0)} AS median_price_per_sqft,
         sum(total_price_inr)::DECIMAL(26,2) AS total_transaction_value_inr
  FROM stg_transactions GROUP BY ALL
),
joined AS (
  SELECT coalesce(s.locality, d.locality) AS locality, coalesce(s.district, 'Hyderabad') AS district,
         coalesce(s.q, d.q) AS report_quarter, coalesce(s.units_approved, 0)::BIGINT AS units_approved,
         coalesce(s.projects_launched, 0)::BIGINT AS projects_launched, coalesce(d.units_sold, 0)::BIGINT AS units_sold,
         coalesce(d.median_price_per_sqft, 0.0) AS median_price_per_sqft,
         coalesce(d.total_transaction_value_inr, 0)::DECIMAL(26,2) AS total_transaction_value_inr
  FROM supply s FULL OUTER JOIN demand d ON s.locality = d.locality AND s.q = d.q
),
rolled AS (
  SELECT *,
    sum(units_approved) OVER w4 AS rolling_4q_supply, sum(units_sold) OVER w4 AS rolling_4q_demand,
    lag(units_sold) OVER w AS prev_q_units_sold
  FROM joined
  WINDOW w AS (PARTITION BY locality ORDER BY report_quarter ASC NULLS LAST, district ASC NULLS LAST),
         w4 AS (PARTITION BY locality ORDER BY report_quarter ASC NULLS LAST, district ASC NULLS LAST ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
),
supply_demand AS (
  SELECT locality, district, report_quarter, units_approved, projects_launched, units_sold, median_price_per_sqft,
         total_transaction_value_inr, rolling_4q_supply::BIGINT AS rolling_4q_supply,
         rolling_4q_demand::BIGINT AS rolling_4q_demand, prev_q_units_sold::BIGINT AS prev_q_units_sold,
         {_r('100 * rolling_4q_demand', 'rolling_4q_supply', 1)} AS absorption_rate_pct,
         {_r('4 * rolling_4q_supply', 'rolling_4q_demand', 1)} AS months_of_inventory,
         {_r('100 * (units_sold - prev_q_units_sold)', 'prev_q_units_sold', 1)} AS qoq_demand_growth_pct,
         coalesce({_r('4 * rolling_4q_supply', 'rolling_4q_demand', 1)} > 18, false) AS oversupply_flag
  FROM rolled
)"""

CLEAN_PROJECTS_SQL = _ALL + "\nSELECT * FROM raw_projects"
CLEAN_COMPLAINTS_SQL = _ALL + "\nSELECT * FROM raw_complaints"
CLEAN_TRANSACTIONS_SQL = _ALL + "\nSELECT * FROM raw_transactions"
STG_PROJECTS_SQL = _ALL + "\nSELECT * FROM stg_projects"
STG_COMPLAINTS_SQL = _ALL + "\nSELECT * FROM stg_complaints"
STG_TRANSACTIONS_SQL = _ALL + "\nSELECT * FROM stg_transactions"
STG_BUILDERS_SQL = _ALL + """
SELECT (row_number() OVER (ORDER BY builder_key ASC NULLS LAST, builder_name ASC NULLS LAST, district ASC NULLS LAST))::BIGINT AS builder_id,
       builder_key, builder_name, district
FROM (SELECT DISTINCT builder_key, builder_name_raw AS builder_name, district FROM stg_projects)"""
PROJECT_OUTCOMES_SQL = _ALL + "\nSELECT project_id, builder_key, delay_days, delivered_on_time, is_delayed FROM outcomes"
COMPLAINT_SUMMARY_SQL = _ALL + "," + SCORECARD_CTE + "\nSELECT * FROM complaint_summary"
BUILDER_SCORECARD_SQL = _ALL + "," + SCORECARD_CTE + "\nSELECT * FROM builder_scorecard"
BUILDER_STATS_SQL = _ALL + "," + SCORECARD_CTE + f"""
SELECT builder_key, builder_name, district, total_projects, total_units, avg_delay_days, max_delay_days,
       delivered_projects, on_time_count, on_time_pct AS on_time_pct_all,
       {_r('100 * on_time_count', 'delivered_projects', 1)} AS on_time_pct_delivered,
       total_complaints, pending_complaints, avg_resolution_days
FROM scored"""
BUILDER_HISTORY_SQL = _ALL + f"""
SELECT lower(trim(builder_name)) AS builder_key, count(*) AS historical_project_count,
       {_r("sum(datediff('day', expected_completion_date, actual_completion_date))", "count(datediff('day', expected_completion_date, actual_completion_date))", 0)} AS builder_avg_delay_days,
       {_r('100 * count(*) FILTER (WHERE actual_completion_date > expected_completion_date)', 'count(actual_completion_date)', 1)} AS builder_delay_rate_pct
FROM raw_projects WHERE project_status = 'completed' GROUP BY 1"""
BUILDER_DELAY_TIER_SQL = _ALL + """
SELECT builder_key, mean_delay_days,
       (ntile(4) OVER (ORDER BY mean_delay_days ASC NULLS LAST, builder_key ASC NULLS LAST))::INTEGER AS risk_tier
FROM (SELECT lower(trim(builder_name)) AS builder_key,
             avg(datediff('day', expected_completion_date, actual_completion_date))::DOUBLE AS mean_delay_days
      FROM raw_projects GROUP BY 1)"""
COMPLAINT_DENSITY_SQL = _ALL + f"""
SELECT c.builder_key, c.total_complaints, p.total_units,
       {_r('100 * c.total_complaints', 'p.total_units', 2)} AS complaints_per_100_units
FROM (SELECT lower(trim(builder_name)) AS builder_key, count(complaint_id) AS total_complaints FROM raw_complaints GROUP BY 1) c
LEFT JOIN (SELECT lower(trim(builder_name)) AS builder_key, sum(approved_units)::BIGINT AS total_units FROM raw_projects GROUP BY 1) p
  ON c.builder_key = p.builder_key"""
SUPPLY_BY_QUARTER_SQL = _ALL + "," + MARKET_CTE + "\nSELECT locality, district, q AS supply_quarter, units_approved, projects_launched FROM supply"
DEMAND_BY_QUARTER_SQL = _ALL + "," + MARKET_CTE + "\nSELECT locality, q AS demand_quarter, units_sold, median_price_per_sqft, total_transaction_value_inr FROM demand"
SUPPLY_DEMAND_SQL = _ALL + "," + MARKET_CTE + "\nSELECT * FROM supply_demand"
LATEST_LOCALITY_SNAPSHOT_SQL = _ALL + "," + MARKET_CTE + """
SELECT locality, report_quarter, district, months_of_inventory, absorption_rate_pct, oversupply_flag
FROM (SELECT *, row_number() OVER (PARTITION BY locality ORDER BY report_quarter DESC NULLS FIRST, district ASC NULLS LAST) AS rn
      FROM supply_demand) WHERE rn = 1"""
LOCALITY_PRICE_STATS_SQL = _ALL + """
SELECT locality, registration_quarter,
       (2 * quantile_cont((price_per_sqft * 100)::BIGINT, 0.5))::DOUBLE / 200.0 AS median_price_per_sqft,
       count(*) AS transaction_count, avg(price_per_sqft)::DOUBLE AS avg_price_per_sqft,
       min(price_per_sqft) AS min_price_per_sqft, max(price_per_sqft) AS max_price_per_sqft
FROM stg_transactions GROUP BY ALL"""
FAIRNESS_CTE = f"""
market AS (
  SELECT locality, registration_quarter, med2,
         sum(med2) OVER w AS mkt_sum, count(*) OVER w AS mkt_rows, (sum(n) OVER w)::BIGINT AS market_txn_count
  FROM (SELECT locality, registration_quarter, (2 * quantile_cont((price_per_sqft * 100)::BIGINT, 0.5))::BIGINT AS med2,
               count(*) AS n FROM stg_transactions GROUP BY ALL)
  WINDOW w AS (PARTITION BY locality ORDER BY registration_quarter ASC NULLS LAST ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
),
price_fairness AS (
  SELECT p.project_id, p.project_name, p.builder_name_raw AS builder_name, p.builder_key, p.locality, p.district,
         p.registration_date, date_trunc('quarter', p.registration_date)::DATE AS launch_quarter, p.approved_units,
         p.project_status, {_r('m.med2', '200', 0)} AS launch_price_per_sqft,
         {_r('m.mkt_sum', 'm.mkt_rows * 200', 0)} AS market_median_per_sqft, m.market_txn_count,
         {_r('100 * (m.med2 * m.mkt_rows - m.mkt_sum)', 'm.mkt_sum', 1)} AS premium_over_market_pct,
         coalesce({_r('100 * (m.med2 * m.mkt_rows - m.mkt_sum)', 'm.mkt_sum', 1)} > 20, false) AS overpriced_flag
  FROM stg_projects p JOIN market m
    ON p.locality = m.locality AND date_trunc('quarter', p.registration_date)::DATE = m.registration_quarter
)"""

FEATURES_CTE = f"""
history AS (
  SELECT builder_key, count(*) AS n, {_r('sum(delay_days)', 'count(delay_days)', 0)} AS avg_delay,
         {_r('100 * count(*) FILTER (WHERE is_delayed = 1)', 'count(actual_completion_date)', 1)} AS rate
  FROM outcomes WHERE project_status = 'completed' AND builder_key IS NOT NULL GROUP BY builder_key
),
card AS (
  SELECT builder_key, complaints_per_100_units, risk_tier FROM (
    SELECT *, row_number() OVER (PARTITION BY builder_key ORDER BY total_projects DESC, district ASC NULLS LAST,
                                 builder_name ASC NULLS LAST) AS rn
    FROM builder_scorecard WHERE builder_key IS NOT NULL) WHERE rn = 1
),
snapshot AS (
  SELECT locality, months_of_inventory, absorption_rate_pct, oversupply_flag FROM (
    SELECT *, row_number() OVER (PARTITION BY locality ORDER BY report_quarter DESC NULLS FIRST, district ASC NULLS LAST) AS rn
    FROM supply_demand WHERE locality IS NOT NULL) WHERE rn = 1
),
delay_features AS (
  SELECT o.project_id, o.project_name, o.builder_name_raw AS builder_name, o.locality, o.district,
         o.expected_completion_date, o.is_delayed, o.approved_units AS feat_approved_units,
         datediff('day', o.registration_date, o.expected_completion_date)::INTEGER AS feat_planned_duration_days,
         coalesce(h.avg_delay, 0.0) AS feat_builder_avg_delay_days, coalesce(h.rate, 50.0) AS feat_builder_delay_rate_pct,
         coalesce(h.n, 0)::BIGINT AS feat_builder_experience,
         coalesce(c.complaints_per_100_units, 0.0) AS feat_complaints_per_100_units,
         coalesce(c.risk_tier, 2)::INTEGER AS feat_builder_risk_tier,
         coalesce(s.months_of_inventory, 12.0) AS feat_locality_inventory_months,
         coalesce(s.absorption_rate_pct, 50.0) AS feat_locality_absorption_rate,
         coalesce(s.oversupply_flag::INTEGER, 0) AS feat_oversupply_flag, 0 AS feat_approval_lag_days
  FROM outcomes o LEFT JOIN history h ON o.builder_key = h.builder_key
       LEFT JOIN card c ON o.builder_key = c.builder_key LEFT JOIN snapshot s ON o.locality = s.locality
  WHERE o.project_status IN ('ongoing', 'completed', 'new_launch')
)"""

_MARTS = _ALL + "," + SCORECARD_CTE + "," + MARKET_CTE + "," + FAIRNESS_CTE + "," + FEATURES_CTE

PRICE_FAIRNESS_SQL = _MARTS + "\nSELECT * FROM price_fairness"
DELAY_FEATURES_SQL = _MARTS + "\nSELECT * FROM delay_features"
ENCODE_RISK_TIER_SQL = _MARTS + """
SELECT project_id, (feat_builder_risk_tier = 1)::INTEGER AS tier_1, (feat_builder_risk_tier = 2)::INTEGER AS tier_2,
       (feat_builder_risk_tier = 3)::INTEGER AS tier_3, (feat_builder_risk_tier = 4)::INTEGER AS tier_4
FROM delay_features"""
KPI_OVERVIEW_SQL = _MARTS + """
SELECT (SELECT count(*) FROM price_fairness) AS total_projects,
       (SELECT count(DISTINCT coalesce(builder_key, chr(0) || 'null')) FROM builder_scorecard) AS total_builders,
       (SELECT coalesce(sum(units_sold), 0)::BIGINT FROM supply_demand) AS total_transactions,
       (SELECT avg(avg_delay_days)::DOUBLE FROM builder_scorecard) AS avg_delay_days"""
KPI_PRICING_SQL = _MARTS + """
SELECT count(*) FILTER (WHERE overpriced_flag) AS overpriced_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE overpriced_flag) / count(*) END AS overpriced_pct,
       avg(premium_over_market_pct)::DOUBLE AS avg_premium_pct, avg(launch_price_per_sqft)::DOUBLE AS avg_launch_price,
       avg(market_median_per_sqft)::DOUBLE AS avg_market_price
FROM price_fairness"""
KPI_DELAY_SQL = _MARTS + """
SELECT count(*) FILTER (WHERE is_delayed = 1) AS delayed_projects,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE is_delayed = 1) / count(*) END AS delay_rate,
       avg(feat_builder_experience)::DOUBLE AS avg_builder_experience,
       avg(feat_planned_duration_days)::DOUBLE AS avg_planned_duration
FROM delay_features"""
PROJECTS_BY_LOCALITY_SQL = _MARTS + "\nSELECT locality, count(*) AS project_count FROM price_fairness GROUP BY locality"
STATUS_DISTRIBUTION_SQL = _MARTS + """
SELECT project_status, count(*) AS project_count, 100.0 * count(*) / (SELECT count(*) FROM price_fairness) AS share_pct
FROM price_fairness GROUP BY project_status"""
RISK_TIER_BY_DISTRICT_SQL = _MARTS + """
SELECT district, risk_tier, CASE risk_tier WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium' WHEN 3 THEN 'High' WHEN 4 THEN 'Critical' END AS tier_label,
       count(*) AS builder_count
FROM builder_scorecard GROUP BY district, risk_tier"""
TOP_DELAYED_BUILDERS_SQL = _MARTS + """
SELECT (row_number() OVER (ORDER BY avg_delay_months DESC, builder_key ASC NULLS LAST, builder_name ASC NULLS LAST, district ASC NULLS LAST))::INTEGER AS rank_no,
       builder_key, builder_name, district, avg_delay_months
FROM builder_scorecard WHERE avg_delay_months IS NOT NULL
QUALIFY rank_no <= 10"""
BUILDER_TABLE_SQL = _MARTS + """
SELECT builder_name, district, total_projects, total_units, avg_delay_months, on_time_pct, complaints_per_100_units, risk_tier
FROM builder_scorecard"""
SUPPLY_VS_DEMAND_SQL = _MARTS + """
SELECT report_quarter, sum(units_approved)::BIGINT AS units_approved, sum(units_sold)::BIGINT AS units_sold
FROM supply_demand GROUP BY report_quarter"""
ABSORPTION_TREND_SQL = _MARTS + """
SELECT locality, report_quarter, avg(absorption_rate_pct)::DOUBLE AS avg_absorption_rate_pct FROM supply_demand GROUP BY ALL"""
INVENTORY_HEATMAP_SQL = _MARTS + """
SELECT locality, report_quarter, m AS avg_months_of_inventory,
       CASE WHEN m IS NULL THEN NULL WHEN m < 6 THEN 'green' WHEN m <= 12 THEN 'yellow' WHEN m <= 18 THEN 'orange' ELSE 'red' END AS band
FROM (SELECT locality, report_quarter, avg(months_of_inventory)::DOUBLE AS m FROM supply_demand GROUP BY ALL)"""
PRICE_SCATTER_SQL = _MARTS + """
SELECT project_id, project_name, builder_name, locality, market_median_per_sqft, launch_price_per_sqft, overpriced_flag,
       approved_units, premium_over_market_pct FROM price_fairness"""
TOP_OVERPRICED_SQL = _MARTS + """
SELECT (row_number() OVER (ORDER BY premium_over_market_pct DESC NULLS LAST, project_id))::INTEGER AS rank_no,
       project_id, project_name, premium_over_market_pct
FROM price_fairness WHERE overpriced_flag QUALIFY rank_no <= 15"""
HIGH_RISK_PROJECTS_SQL = _MARTS + """
SELECT project_id, project_name, builder_name, locality, feat_builder_risk_tier, is_delayed, feat_approved_units,
       feat_builder_avg_delay_days, feat_builder_delay_rate_pct, feat_complaints_per_100_units,
       feat_locality_inventory_months, feat_locality_absorption_rate, feat_oversupply_flag
FROM delay_features WHERE feat_builder_risk_tier IN (3, 4)"""
CROSS_FILTER_BUILDERS_SQL = _MARTS + """
SELECT * FROM delay_features
WHERE lower(trim(builder_name)) IN (SELECT builder_key FROM builder_scorecard WHERE risk_tier = 4 AND builder_key IS NOT NULL)"""
MART_ROW_COUNTS_SQL = _MARTS + """
SELECT 'mart_builder_scorecard' AS table_name, count(*) AS row_count FROM builder_scorecard
UNION ALL SELECT 'mart_supply_demand', count(*) FROM supply_demand
UNION ALL SELECT 'mart_price_fairness', count(*) FROM price_fairness
UNION ALL SELECT 'mart_delay_features', count(*) FROM delay_features"""
LABEL_SUMMARY_SQL = _MARTS + """
SELECT feat_builder_risk_tier, count(is_delayed) AS labelled_rows, count(*) FILTER (WHERE is_delayed = 1) AS delayed_rows,
       count(*) FILTER (WHERE is_delayed IS NULL) AS active_rows,
       CASE WHEN count(is_delayed) > 0 THEN 100.0 * count(*) FILTER (WHERE is_delayed = 1) / count(is_delayed) END AS delay_rate_pct
FROM delay_features GROUP BY ROLLUP (feat_builder_risk_tier)"""
CHECK_ACCEPTED_VALUES_SQL = _MARTS + """
SELECT risk_tier, count(*) AS n_records FROM builder_scorecard
WHERE risk_tier IS NOT NULL AND risk_tier NOT IN (1, 2, 3, 4) GROUP BY risk_tier"""


def _fixed(x: str, places: int) -> str:
    return f"coalesce(printf('%.{places}f', {x}), 'N/A')"


BUILDER_LEADERBOARD_SQL = _ALL + f""",
lb_rows AS (
  SELECT lower(trim(builder_name)) AS builder_key, trim(builder_name) AS builder_name, district,
         coalesce(approved_units, 0) AS approved_units, actual_completion_date, expected_completion_date,
         datediff('day', expected_completion_date, actual_completion_date) AS delay
  FROM raw_projects
),
lb_groups AS (
  SELECT builder_key, builder_name, district, count(*) AS total_projects, sum(approved_units)::BIGINT AS total_units,
         sum(delay) AS delay_sum, count(delay) AS delay_n, count(actual_completion_date) AS completed_projects,
         count(*) FILTER (WHERE actual_completion_date <= expected_completion_date) AS on_time_count
  FROM lb_rows GROUP BY ALL HAVING count(*) >= 3
),
lb_complaints AS (
  SELECT lower(trim(builder_name)) AS builder_key, count(*) AS n FROM raw_complaints
  WHERE complaint_id IS NOT NULL AND lower(trim(builder_name)) IS NOT NULL GROUP BY 1
),
lb AS (
  SELECT g.*, coalesce(c.n, 0)::BIGINT AS total_complaints,
         {_r('g.delay_sum', 'g.delay_n', 0)} AS delay_num, {_r('g.delay_sum', 'g.delay_n * 30', 1)} AS months_num,
         {_r('100 * g.on_time_count', 'g.completed_projects', 1)} AS on_time_num,
         {_r('100 * coalesce(c.n, 0)', 'g.total_units', 2)} AS complaints_per_100_units
  FROM lb_groups g LEFT JOIN lb_complaints c ON g.builder_key = c.builder_key
),
lbq AS (
  SELECT *,
    ntile(4) OVER (ORDER BY delay_num ASC NULLS LAST, builder_key ASC NULLS LAST, builder_name ASC NULLS LAST, district ASC NULLS LAST)::INTEGER AS delay_quartile,
    ntile(4) OVER (ORDER BY on_time_num DESC NULLS LAST, builder_key ASC NULLS LAST, builder_name ASC NULLS LAST, district ASC NULLS LAST)::INTEGER AS reliability_quartile,
    ntile(4) OVER (ORDER BY complaints_per_100_units ASC NULLS LAST, builder_key ASC NULLS LAST, builder_name ASC NULLS LAST, district ASC NULLS LAST)::INTEGER AS complaint_quartile,
    (rank() OVER (ORDER BY delay_num ASC NULLS LAST))::BIGINT AS overall_rank
  FROM lb
)
SELECT overall_rank, builder_name, district, total_projects, total_units, completed_projects,
       {_fixed('delay_num', 0)} AS avg_delay_days, {_fixed('months_num', 1)} AS avg_delay_months, on_time_count,
       {_fixed('on_time_num', 1)} AS on_time_pct, total_complaints, complaints_per_100_units,
       delay_quartile, reliability_quartile, complaint_quartile,
       ((delay_quartile + complaint_quartile + 1) // 2)::INTEGER AS risk_tier,
       CASE (delay_quartile + complaint_quartile + 1) // 2 WHEN 1 THEN 'Low Risk' WHEN 2 THEN 'Moderate'
            WHEN 3 THEN 'High Risk' WHEN 4 THEN 'Very High Risk' END AS risk_label
FROM lbq"""

MARKET_HEALTH_SQL = _ALL + f""",
mh_supply AS (
  SELECT trim(locality) AS locality, district, date_trunc('quarter', registration_date)::DATE AS q,
         coalesce(sum(approved_units), 0)::BIGINT AS units_approved
  FROM raw_projects WHERE registration_date IS NOT NULL GROUP BY ALL
),
mh_demand AS (
  SELECT trim(locality) AS locality, date_trunc('quarter', registration_date)::DATE AS q, count(transaction_id) AS units_sold,
         {_r('2 * quantile_cont((price_per_sqft * 100)::BIGINT, 0.5)', '200', 0)} AS median_price_psf,
         sum(total_price_inr) AS value
  FROM raw_transactions WHERE registration_date IS NOT NULL AND price_per_sqft BETWEEN 500 AND 100000 GROUP BY ALL
),
mh_joined AS (
  SELECT coalesce(s.locality, d.locality) AS locality, coalesce(s.district, 'Hyderabad') AS district,
         coalesce(s.q, d.q) AS report_quarter, coalesce(s.units_approved, 0)::BIGINT AS units_approved,
         coalesce(d.units_sold, 0)::BIGINT AS units_sold, coalesce(d.median_price_psf, 0.0) AS median_price_psf,
         coalesce(d.value, 0) AS value
  FROM mh_supply s FULL OUTER JOIN mh_demand d ON s.locality = d.locality AND s.q = d.q
),
mh AS (
  SELECT *, sum(units_approved) OVER w4 AS s4, sum(units_sold) OVER w4 AS d4, lag(units_sold) OVER w AS prev
  FROM mh_joined
  WINDOW w AS (PARTITION BY locality ORDER BY report_quarter ASC NULLS LAST, district ASC NULLS LAST),
         w4 AS (PARTITION BY locality ORDER BY report_quarter ASC NULLS LAST, district ASC NULLS LAST ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
)
SELECT locality, district, report_quarter, units_approved, units_sold, median_price_psf,
       {_r('(value * 100)::HUGEINT', '1000000000', 2)} AS total_txn_value_cr,
       s4::BIGINT AS rolling_4q_supply, d4::BIGINT AS rolling_4q_demand,
       {_r('100 * d4', 's4', 1)} AS absorption_rate_pct, {_r('4 * s4', 'd4', 1)} AS months_of_inventory,
       {_r('100 * (units_sold - prev)', 'prev', 1)} AS qoq_demand_growth_pct,
       coalesce({_r('4 * s4', 'd4', 1)} > 18, false) AS oversupply_flag,
       CASE WHEN {_r('4 * s4', 'd4', 1)} <= 6 THEN 'Undersupplied' WHEN {_r('4 * s4', 'd4', 1)} <= 12 THEN 'Healthy'
            WHEN {_r('4 * s4', 'd4', 1)} <= 18 THEN 'Watch' ELSE 'Oversupplied' END AS market_health
FROM mh"""

SUPPLY_DEMAND_GAP_FILLED_SQL = _ALL + "," + MARKET_CTE + f""",
gf_rows AS (
  SELECT locality, district, report_quarter, sum(units_approved) AS units_approved, sum(projects_launched) AS projects_launched
  FROM joined WHERE report_quarter IS NOT NULL AND locality IS NOT NULL GROUP BY ALL
),
gf_spine AS (
  SELECT locality, district, unnest(generate_series(min(report_quarter), max(report_quarter), INTERVAL 3 MONTH))::DATE AS report_quarter
  FROM gf_rows GROUP BY locality, district
),
gf AS (
  SELECT sp.locality, sp.district, sp.report_quarter,
         coalesce(r.units_approved, 0)::BIGINT AS units_approved, coalesce(r.projects_launched, 0)::BIGINT AS projects_launched,
         coalesce(d.units_sold, 0)::BIGINT AS units_sold, coalesce(d.median_price_per_sqft, 0.0) AS median_price_per_sqft,
         coalesce(d.total_transaction_value_inr, 0)::DECIMAL(26,2) AS total_transaction_value_inr
  FROM gf_spine sp LEFT JOIN gf_rows r
    ON sp.locality = r.locality AND sp.district = r.district AND sp.report_quarter = r.report_quarter
  LEFT JOIN demand d ON sp.locality = d.locality AND sp.report_quarter = d.q
),
gfw AS (
  SELECT *, sum(units_approved) OVER w4 AS s4, sum(units_sold) OVER w4 AS d4, lag(units_sold) OVER w AS prev
  FROM gf
  WINDOW w AS (PARTITION BY locality, district ORDER BY report_quarter),
         w4 AS (PARTITION BY locality, district ORDER BY report_quarter ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
)
SELECT locality, district, report_quarter, units_approved, projects_launched, units_sold, median_price_per_sqft,
       total_transaction_value_inr, s4::BIGINT AS rolling_4q_supply, d4::BIGINT AS rolling_4q_demand,
       prev::BIGINT AS prev_q_units_sold, {_r('100 * d4', 's4', 1)} AS absorption_rate_pct,
       {_r('4 * s4', 'd4', 1)} AS months_of_inventory, {_r('100 * (units_sold - prev)', 'prev', 1)} AS qoq_demand_growth_pct,
       coalesce({_r('4 * s4', 'd4', 1)} > 18, false) AS oversupply_flag
FROM gfw"""

HISTORY_CTE = f"""
quarter_ends AS (
  SELECT (q + INTERVAL 3 MONTH - INTERVAL 1 DAY)::DATE AS quarter_end
  FROM (SELECT unnest(generate_series(date_trunc('quarter', min(registration_date))::DATE, DATE '2026-12-31', INTERVAL 3 MONTH))::DATE AS q FROM stg_projects)
),
complaints_then AS (
  SELECT quarter_end, builder_key, count(*) AS n FROM quarter_ends JOIN stg_complaints ON complaint_date <= quarter_end GROUP BY ALL
),
groups_then AS (
  SELECT quarter_end, builder_key, builder_name_raw AS builder_name, district, count(*) AS total_projects,
         sum(approved_units)::BIGINT AS total_units,
         sum(delay_days) FILTER (WHERE actual_completion_date <= quarter_end) AS delay_sum,
         count(delay_days) FILTER (WHERE actual_completion_date <= quarter_end) AS delay_n,
         count(*) FILTER (WHERE delivered_on_time AND actual_completion_date <= quarter_end) AS on_time_count
  FROM quarter_ends JOIN outcomes ON registration_date <= quarter_end
  GROUP BY ALL HAVING count(*) >= 3
),
scored_then AS (
  SELECT g.*, coalesce(c.n, 0)::BIGINT AS total_complaints,
         {_r('g.delay_sum', 'g.delay_n', 1)} AS avg_delay_days, {_r('g.delay_sum', 'g.delay_n * 30', 1)} AS avg_delay_months,
         {_r('100 * g.on_time_count', 'g.total_projects', 1)} AS on_time_pct,
         {_r('100 * coalesce(c.n, 0)', 'g.total_units', 2)} AS complaints_per_100_units
  FROM groups_then g LEFT JOIN complaints_then c ON g.builder_key = c.builder_key AND g.quarter_end = c.quarter_end
),
tiers_then AS (
  SELECT *,
    ntile(4) OVER (PARTITION BY quarter_end ORDER BY avg_delay_days ASC NULLS LAST, builder_key ASC NULLS LAST, builder_name ASC NULLS LAST, district ASC NULLS LAST)::INTEGER AS delay_quartile,
    ntile(4) OVER (PARTITION BY quarter_end ORDER BY on_time_pct DESC NULLS LAST, builder_key ASC NULLS LAST, builder_name ASC NULLS LAST, district ASC NULLS LAST)::INTEGER AS reliability_quartile,
    ntile(4) OVER (PARTITION BY quarter_end ORDER BY complaints_per_100_units ASC NULLS LAST, builder_key ASC NULLS LAST, builder_name ASC NULLS LAST, district ASC NULLS LAST)::INTEGER AS complaint_quartile
  FROM scored_then
),
builder_scorecard_by_quarter AS (
  SELECT quarter_end, builder_key, builder_name, district, total_projects, total_units, avg_delay_days, avg_delay_months,
         on_time_count, on_time_pct, total_complaints, complaints_per_100_units,
         delay_quartile, reliability_quartile, complaint_quartile,
         ((delay_quartile + complaint_quartile + 1) // 2)::INTEGER AS risk_tier
  FROM tiers_then
)"""

BUILDER_SCORECARD_BY_QUARTER_SQL = _ALL + "," + HISTORY_CTE + "\nSELECT * FROM builder_scorecard_by_quarter"

DELAY_FEATURES_NO_LEAK_SQL = _ALL + "," + HISTORY_CTE + "," + MARKET_CTE + f""",
known AS (
  SELECT p.project_id, count(h.project_id) AS done,
         {_r('sum(h.delay_days)', 'count(h.delay_days)', 0)} AS avg_delay,
         {_r('100 * count(*) FILTER (WHERE h.is_delayed = 1)', 'count(h.project_id)', 1)} AS late_rate
  FROM outcomes p LEFT JOIN outcomes h
    ON h.builder_key = p.builder_key AND h.project_id <> p.project_id AND h.project_status = 'completed'
       AND h.actual_completion_date < p.registration_date
  GROUP BY p.project_id
),
cards AS (
  SELECT * FROM builder_scorecard_by_quarter
  QUALIFY row_number() OVER (PARTITION BY quarter_end, builder_key
    ORDER BY total_projects DESC, district ASC NULLS LAST, builder_name ASC NULLS LAST) = 1
),
markets AS (
  SELECT p.project_id, m.*
  FROM stg_projects p JOIN supply_demand m ON m.locality = p.locality AND m.report_quarter < date_trunc('quarter', p.registration_date)
  QUALIFY row_number() OVER (PARTITION BY p.project_id ORDER BY m.report_quarter DESC, m.district ASC NULLS LAST) = 1
)
SELECT p.project_id, p.project_name, p.builder_name_raw AS builder_name, p.locality, p.district, p.registration_date,
       p.expected_completion_date, p.is_delayed, p.approved_units AS feat_approved_units,
       datediff('day', p.registration_date, p.expected_completion_date)::INTEGER AS feat_planned_duration_days,
       coalesce(k.avg_delay, 0.0) AS feat_builder_avg_delay_days, coalesce(k.late_rate, 50.0) AS feat_builder_delay_rate_pct,
       k.done AS feat_builder_experience, coalesce(c.complaints_per_100_units, 0.0) AS feat_complaints_per_100_units,
       coalesce(c.risk_tier, 2)::INTEGER AS feat_builder_risk_tier,
       coalesce(m.months_of_inventory, 12.0) AS feat_locality_inventory_months,
       coalesce(m.absorption_rate_pct, 50.0) AS feat_locality_absorption_rate,
       coalesce(m.oversupply_flag::INTEGER, 0)::INTEGER AS feat_oversupply_flag, 0::INTEGER AS feat_approval_lag_days
FROM outcomes p JOIN known k USING (project_id)
LEFT JOIN cards c ON c.builder_key = p.builder_key AND c.quarter_end = (date_trunc('quarter', p.registration_date) - INTERVAL 1 DAY)::DATE
LEFT JOIN markets m ON m.project_id = p.project_id
WHERE p.project_status IN ('ongoing', 'completed', 'new_launch')"""

DELAY_FEATURES_STANDALONE_SQL = _ALL + f""",
sa_history AS (
  SELECT lower(trim(builder_name)) AS builder_key, count(*) AS n,
         {_r("sum(datediff('day', expected_completion_date, actual_completion_date))", "count(datediff('day', expected_completion_date, actual_completion_date))", 0)} AS avg_delay,
         {_r('100 * count(*) FILTER (WHERE actual_completion_date > expected_completion_date)', 'count(actual_completion_date)', 1)} AS rate
  FROM raw_projects WHERE project_status = 'completed' GROUP BY 1
),
sa_density AS (
  SELECT c.builder_key, {_r('100 * c.n', 'p.units', 2)} AS rate
  FROM (SELECT lower(trim(builder_name)) AS builder_key, count(complaint_id) AS n FROM raw_complaints GROUP BY 1) c
  LEFT JOIN (SELECT lower(trim(builder_name)) AS builder_key, sum(approved_units)::BIGINT AS units FROM raw_projects GROUP BY 1) p
    ON c.builder_key = p.builder_key
),
sa_tier AS (
  SELECT builder_key, ntile(4) OVER (ORDER BY mean_delay ASC NULLS LAST, builder_key ASC NULLS LAST) AS tier
  FROM (SELECT lower(trim(builder_name)) AS builder_key,
               avg(datediff('day', expected_completion_date, actual_completion_date)) AS mean_delay
        FROM raw_projects GROUP BY 1)
),
sa_activity AS (
  SELECT trim(locality) AS loc, count(transaction_id) AS ids, count(*) AS sales FROM raw_transactions GROUP BY 1
),
sa AS (
  SELECT * FROM raw_projects
  WHERE project_status IN ('ongoing', 'completed', 'new_launch') AND registration_date IS NOT NULL
    AND expected_completion_date IS NOT NULL
)
SELECT p.project_id, p.project_name, trim(p.builder_name) AS builder_name, p.locality, p.district, p.registration_date,
       p.expected_completion_date, p.actual_completion_date, p.project_status,
       (CASE WHEN p.actual_completion_date > p.expected_completion_date THEN 1
             WHEN p.actual_completion_date <= p.expected_completion_date THEN 0 END)::INTEGER AS is_delayed,
       p.approved_units AS feat_approved_units,
       datediff('day', p.registration_date, p.expected_completion_date)::INTEGER AS feat_planned_duration_days,
       coalesce(h.avg_delay, 0.0) AS feat_builder_avg_delay_days, coalesce(h.rate, 50.0) AS feat_builder_delay_rate_pct,
       coalesce(h.n, 0)::BIGINT AS feat_builder_experience, coalesce(d.rate, 0.0) AS feat_complaints_per_100_units,
       coalesce(t.tier, 2)::INTEGER AS feat_builder_risk_tier,
       (CASE WHEN a.sales > 0 AND a.ids = 0 THEN 18.0 ELSE 12.0 END)::DOUBLE AS feat_locality_inventory_months,
       50.0::DOUBLE AS feat_locality_absorption_rate, 0 AS feat_oversupply_flag,
       datediff('day', (SELECT min(registration_date) FROM sa), p.registration_date)::INTEGER AS feat_approval_lag_days
FROM sa p
LEFT JOIN sa_history h ON lower(trim(p.builder_name)) = h.builder_key
LEFT JOIN sa_density d ON lower(trim(p.builder_name)) = d.builder_key
LEFT JOIN sa_tier t ON lower(trim(p.builder_name)) = t.builder_key
LEFT JOIN sa_activity a ON trim(p.locality) = a.loc"""

REGISTRATION_TREND_SQL = _MARTS + """,
rt AS (
  SELECT date_trunc('quarter', registration_date)::DATE AS period_start, count(*) AS project_count
  FROM price_fairness WHERE registration_date IS NOT NULL GROUP BY 1
),
rtx AS (SELECT *, (datediff('month', (SELECT min(period_start) FROM rt), period_start) // 3)::DOUBLE AS x FROM rt),
fit AS (SELECT regr_slope(project_count::DOUBLE, x) AS b, regr_intercept(project_count::DOUBLE, x) AS a,
               avg(project_count::DOUBLE) AS m FROM rtx)
SELECT period_start, project_count, CASE WHEN b IS NULL THEN m ELSE a + b * x END AS trend_count FROM rtx, fit"""

DELAY_BOX_STATS_SQL = _MARTS + """,
bx AS (SELECT is_delayed, feat_builder_avg_delay_days::DOUBLE AS x FROM delay_features
       WHERE is_delayed IS NOT NULL AND feat_builder_avg_delay_days IS NOT NULL),
q AS (SELECT is_delayed, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM bx GROUP BY 1),
w AS (SELECT q.*, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM q JOIN bx USING (is_delayed) GROUP BY ALL)
SELECT w.is_delayed, w.n, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high,
       count(*) FILTER (WHERE x < whisker_low OR x > whisker_high) AS outlier_count
FROM w JOIN bx USING (is_delayed) GROUP BY ALL"""


def _nn(table: str, cols: list[str]) -> list[str]:
    return [f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'not_null' AS check_name, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {table}" for c in cols]


def _uq(table: str, col: str, rows: bool = False) -> str:
    extra = ", coalesce(sum(n), 0) AS duplicate_rows" if rows else ""
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, 'unique' AS check_name, count(*) AS failures{extra} "
            f"FROM (SELECT {col}, count(*) AS n FROM {table} WHERE {col} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)")


_CHECK_PARTS = (
    _nn("raw_projects", ["project_id", "builder_name", "registration_date"]) + [_uq("raw_projects", "project_id")]
    + _nn("raw_complaints", ["complaint_id"]) + [_uq("raw_complaints", "complaint_id")]
    + _nn("raw_transactions", ["transaction_id"])
    + _nn("stg_projects", ["project_id", "builder_name_raw", "registration_date"]) + [_uq("stg_projects", "project_id")]
    + _nn("stg_builders", ["builder_id", "builder_key"]) + [_uq("stg_builders", "builder_id"), _uq("stg_builders", "builder_key")]
    + _nn("stg_complaints", ["complaint_id"]) + [_uq("stg_complaints", "complaint_id")]
    + _nn("stg_transactions", ["transaction_id", "price_per_sqft"]) + [_uq("stg_transactions", "transaction_id")]
    + _nn("builder_scorecard", ["builder_key"]) + [_uq("builder_scorecard", "builder_key")]
    + ["SELECT 'builder_scorecard', 'risk_tier', 'accepted_values', count(DISTINCT risk_tier) FILTER "
       "(WHERE risk_tier IS NOT NULL AND risk_tier NOT IN (1, 2, 3, 4)) FROM builder_scorecard"]
    + _nn("supply_demand", ["locality", "report_quarter"])
    + _nn("price_fairness", ["project_id", "market_median_per_sqft"]) + [_uq("price_fairness", "project_id")]
    + _nn("delay_features", ["project_id"]) + [_uq("delay_features", "project_id")]
)

_BUILDERS_VIEW = """,
stg_builders AS (
  SELECT row_number() OVER (ORDER BY builder_key ASC NULLS LAST, builder_name ASC NULLS LAST, district ASC NULLS LAST) AS builder_id,
         builder_key, builder_name, district
  FROM (SELECT DISTINCT builder_key, builder_name_raw AS builder_name, district FROM stg_projects)
),
checks AS (""" + "\nUNION ALL ".join(_CHECK_PARTS) + ")"

_UNIQUE_CHECKS = [
    ("raw_projects", "project_id"), ("raw_complaints", "complaint_id"), ("stg_projects", "project_id"),
    ("stg_builders", "builder_id"), ("stg_builders", "builder_key"), ("stg_complaints", "complaint_id"),
    ("stg_transactions", "transaction_id"), ("builder_scorecard", "builder_key"), ("price_fairness", "project_id"),
    ("delay_features", "project_id"),
]
CHECK_UNIQUE_SQL = _MARTS + _BUILDERS_VIEW + """,
uniq AS (""" + "\nUNION ALL ".join(_uq(t, c, rows=True) for t, c in _UNIQUE_CHECKS) + """)
SELECT table_name, column_name, failures::BIGINT AS failures, duplicate_rows::BIGINT AS duplicate_rows FROM uniq"""

QUALITY_REPORT_SQL = _MARTS + _BUILDERS_VIEW + """
SELECT table_name, column_name, check_name, failures::BIGINT AS failures, failures = 0 AS passed FROM checks"""
CHECK_NOT_NULL_SQL = _MARTS + _BUILDERS_VIEW + """
SELECT table_name, column_name, failures::BIGINT AS failures FROM checks WHERE check_name = 'not_null'"""

_SPINE_CTE = """,
bounds AS (
  SELECT date_trunc('quarter', min(registration_date))::DATE AS lo, date_trunc('quarter', {as_of})::DATE AS hi
  FROM raw_transactions HAVING min(registration_date) IS NOT NULL
),
spine AS (
  SELECT unnest(generate_series(lo, greatest(lo, hi), INTERVAL 3 MONTH))::DATE AS quarter_start FROM bounds
)"""


def _spine(as_of: str) -> str:
    return _SPINE_CTE.format(as_of=as_of)


_BENCH_CTE = f""",
pooled AS (
  SELECT s.quarter_start AS benchmark_quarter, t.locality, t.transaction_id, (t.price_per_sqft * 100)::BIGINT AS paise
  FROM raw_transactions t JOIN spine s
    ON date_trunc('quarter', t.registration_date)::DATE BETWEEN (s.quarter_start - INTERVAL 9 MONTH)::DATE AND s.quarter_start
  WHERE t.registration_date IS NOT NULL AND t.price_per_sqft BETWEEN 500 AND 100000
),
benchmark AS (
  SELECT benchmark_quarter, locality,
         {_r('round(quantile_cont(paise, 0.5) * 10)::BIGINT', '1000', 0)} AS market_median_psf,
         {_r('sum(paise)', 'count(*) * 100', 0)} AS market_avg_psf,
         {_r('round(quantile_cont(paise, 0.1) * 10)::BIGINT', '1000', 0)} AS market_p10_psf,
         {_r('round(quantile_cont(paise, 0.9) * 10)::BIGINT', '1000', 0)} AS market_p90_psf,
         count(transaction_id) AS comparable_txn_count
  FROM pooled GROUP BY ALL HAVING count(transaction_id) >= 10
)"""


def quarter_spine_sql(as_of: str = "DATE '2026-12-31'") -> str:
    return _ALL + _spine(as_of) + "\nSELECT quarter_start FROM spine"


def trailing_price_benchmark_sql(as_of: str = "DATE '2026-12-31'") -> str:
    return _ALL + _spine(as_of) + _BENCH_CTE + "\nSELECT * FROM benchmark"


def price_benchmark_sql(as_of: str = "DATE '2026-12-31'") -> str:
    p, m = "p.launch_price_psf", "b.market_median_psf"
    return _ALL + _spine(as_of) + _BENCH_CTE + f"""
SELECT p.project_id, p.project_name, trim(p.builder_name) AS builder_name, trim(p.locality) AS locality, p.district,
       date_trunc('quarter', p.registration_date)::DATE AS launch_quarter, p.approved_units, p.project_status,
       p.expected_completion_date, b.market_median_psf, b.market_avg_psf, b.market_p10_psf, b.market_p90_psf,
       b.comparable_txn_count, p.launch_price_psf,
       {_r(f'100 * ({p} * 100 - ({m})::BIGINT * 100)::BIGINT', f'({m})::BIGINT * 100', 1)} AS price_premium_pct,
       CASE WHEN {p} IS NULL THEN 'benchmark_only' WHEN {p} * 10 > {m} * 12 THEN 'overpriced'
            WHEN {p} * 10 > {m} * 11 THEN 'premium' WHEN {p} * 10 >= {m} * 9 THEN 'fair_value'
            ELSE 'below_market' END AS price_classification
FROM raw_projects p LEFT JOIN benchmark b
  ON trim(p.locality) = b.locality AND date_trunc('quarter', p.registration_date)::DATE = b.benchmark_quarter
WHERE p.registration_date IS NOT NULL AND p.project_status IN ('ongoing', 'new_launch')"""


QUARTER_SPINE_SQL = quarter_spine_sql()
TRAILING_PRICE_BENCHMARK_SQL = trailing_price_benchmark_sql()
PRICE_BENCHMARK_SQL = price_benchmark_sql()

KPI_BUILDERS_SQL = _ALL + "," + SCORECARD_CTE + """
SELECT avg(avg_delay_months)::DOUBLE AS avg_delay_months, avg(on_time_pct)::DOUBLE AS avg_on_time_pct,
       avg(complaints_per_100_units)::DOUBLE AS avg_complaint_rate,
       count(*) FILTER (WHERE risk_tier = 4) AS critical_builders,
       count(*) FILTER (WHERE risk_tier IN (3, 4)) AS high_risk_builders
FROM builder_scorecard"""
KPI_MARKET_SQL = _ALL + "," + MARKET_CTE + """
SELECT avg(months_of_inventory)::DOUBLE AS total_inventory_months, avg(absorption_rate_pct)::DOUBLE AS avg_absorption_rate,
       count(DISTINCT coalesce(locality, chr(0) || 'null')) FILTER (WHERE oversupply_flag) AS oversupplied_localities,
       coalesce(sum(units_approved), 0)::BIGINT AS total_supply, coalesce(sum(units_sold), 0)::BIGINT AS total_demand,
       CASE WHEN coalesce(sum(units_sold), 0) = 0 THEN 0.0 ELSE sum(units_approved)::DOUBLE / sum(units_sold) END AS supply_demand_ratio
FROM supply_demand"""

BUILD_MARTS_SQL = _MARTS + """
SELECT 'builder_scorecard' AS mart_name, count(*) AS row_count FROM builder_scorecard
UNION ALL SELECT 'supply_demand', count(*) FROM supply_demand
UNION ALL SELECT 'price_fairness', count(*) FROM price_fairness
UNION ALL SELECT 'delay_features', count(*) FROM delay_features"""
INGEST_FEEDS_SQL = _ALL + """
SELECT 'projects' AS feed, (SELECT count(*) FROM project_filings) AS rows_landed, (SELECT count(*) FROM raw_projects) AS rows_loaded
UNION ALL SELECT 'complaints', (SELECT count(*) FROM complaint_filings), (SELECT count(*) FROM raw_complaints)
UNION ALL SELECT 'transactions', (SELECT count(*) FROM deed_registrations), (SELECT count(*) FROM raw_transactions)"""

# What is still to come, as of the end of 2026 (sales: of 2025).
_FOLLOWED_CTE = """
followed AS (
  SELECT p.*, coalesce(c.risk_tier, 2)::INTEGER AS tier,
         CASE WHEN actual_completion_date <= DATE '2026-12-31' THEN actual_completion_date - expected_completion_date END AS delay,
         CASE WHEN actual_completion_date > DATE '2026-12-31'
                OR (actual_completion_date IS NULL AND project_status IN ('ongoing', 'new_launch'))
              THEN DATE '2026-12-31' - expected_completion_date END AS waited
  FROM stg_projects p LEFT JOIN card c ON p.builder_key = c.builder_key
  WHERE registration_date <= DATE '2026-12-31' AND expected_completion_date IS NOT NULL
),
deliveries AS (SELECT tier, delay AS d, count(*) AS n FROM followed WHERE delay IS NOT NULL GROUP BY ALL),
curve AS (
  SELECT tier, d, product(1 - n / (SELECT count(*) FROM followed f WHERE f.tier = e.tier AND coalesce(f.delay, f.waited) >= e.d))
                  OVER (PARTITION BY tier ORDER BY d) AS s
  FROM deliveries e
),
waiting AS (
  SELECT f.*, coalesce((SELECT min(s) FROM curve c WHERE c.tier = f.tier AND d <= waited), 1) AS s_now FROM followed f WHERE waited IS NOT NULL
)"""
DELIVERY_FORECAST_SQL = _MARTS + "," + _FOLLOWED_CTE + """
SELECT project_id, project_name, builder_name_raw AS builder_name, locality, expected_completion_date, tier AS builder_risk_tier,
       waited::INTEGER AS overdue_days,
       CASE WHEN waited >= 0 THEN 0.0 WHEN tier IN (SELECT tier FROM curve)
            THEN 1 - coalesce((SELECT min(s) FROM curve c WHERE c.tier = w.tier AND d <= 0), 1) / s_now END::DOUBLE AS on_time_probability,
       (expected_completion_date + (SELECT min(d) FROM curve c WHERE c.tier = w.tier AND d > waited AND s / s_now <= 0.5 + 1e-9)::INTEGER)::DATE AS likely_date,
       (expected_completion_date + (SELECT min(d) FROM curve c WHERE c.tier = w.tier AND d > waited AND s / s_now <= 0.25 + 1e-9)::INTEGER)::DATE AS late_date
FROM waiting w"""
UPCOMING_SUPPLY_SQL = _MARTS + "," + _FOLLOWED_CTE + """,
quarters AS (SELECT unnest(generate_series(DATE '2027-01-01', DATE '2060-01-01', INTERVAL 3 MONTH))::DATE AS q),
spread AS (
  SELECT locality, approved_units, q, date_trunc('quarter', expected_completion_date)::DATE = q AS promised,
         ((CASE WHEN q = DATE '2027-01-01' THEN s_now ELSE coalesce((SELECT min(s) FROM curve c WHERE c.tier = w.tier AND d < q - expected_completion_date), 1) END)
          - coalesce((SELECT min(s) FROM curve c WHERE c.tier = w.tier AND d < (q + INTERVAL 3 MONTH)::DATE - expected_completion_date), 1)) / s_now AS chance
  FROM waiting w CROSS JOIN quarters
)
SELECT locality, q AS quarter, sum(CASE WHEN promised THEN approved_units ELSE 0 END)::BIGINT AS promised_units,
       sum(approved_units * chance)::DOUBLE AS expected_units,
       (SELECT count(*) FROM stg_transactions t WHERE t.locality = spread.locality
        AND registration_date > DATE '2025-12-31' AND registration_date <= DATE '2026-12-31') AS sold_last_year
FROM spread WHERE q <= (SELECT max(q) FROM spread WHERE promised OR chance > 0) GROUP BY locality, q"""
SALES_NOWCAST_SQL = _ALL + f""",
arrived AS (
  SELECT {_strip('transaction_id')} AS transaction_id, date_trunc('quarter', min(landed_at))::DATE AS known
  FROM deed_amounts WHERE ppsf_cents BETWEEN 50000 AND 10000000 GROUP BY 1
),
dated AS (
  SELECT locality, registration_quarter AS q, datediff('quarter', registration_quarter, DATE '2025-10-01') AS age,
         greatest(datediff('quarter', registration_quarter, known), 0) AS lag
  FROM stg_transactions JOIN arrived USING (transaction_id) WHERE registration_quarter IS NOT NULL
),
known AS (SELECT * FROM dated WHERE lag <= age),
step AS (
  SELECT a, count(*) FILTER (WHERE lag <= a) AS before, count(*) FILTER (WHERE lag <= a + 1) AS after
  FROM known JOIN (SELECT unnest(range(0, 400)) AS a) ON age >= a + 1 GROUP BY a
),
expected AS (
  SELECT locality, q, age, count(*) AS units_known,
         count(*) * coalesce((SELECT product(CASE WHEN before > 0 THEN after / before ELSE 1 END) FROM step WHERE a >= age), 1) AS units_expected
  FROM known GROUP BY locality, q, age
)
SELECT e.locality, e.q AS quarter, e.age::INTEGER AS age, e.units_known, e.units_expected::DOUBLE AS units_expected,
       (100 * (e.units_expected / p.units_expected - 1))::DOUBLE AS growth_pct
FROM expected e LEFT JOIN expected p ON e.locality IS NOT DISTINCT FROM p.locality AND p.age = e.age + 1"""
COMPLAINT_BACKLOG_SQL = _ALL + f""",
filed AS (
  SELECT lower({_strip('complaint_category')}) AS category, complaint_date AS since,
         CASE WHEN lower({_strip('resolution_status')}) IS DISTINCT FROM 'pending' AND days_to_resolution IS NOT NULL
              THEN complaint_date + greatest(days_to_resolution, 0) END AS closed_on
  FROM stg_complaints WHERE complaint_date <= DATE '2026-12-31'
),
ends AS (
  SELECT last_day((q + INTERVAL 2 MONTH)::DATE) AS quarter_end, q::DATE AS q
  FROM (SELECT unnest(generate_series(date_trunc('quarter', min(since)), TIMESTAMP '2026-10-01', INTERVAL 3 MONTH)) AS q FROM filed)
)
SELECT category, quarter_end, count(*) FILTER (WHERE since BETWEEN q AND quarter_end) AS filed,
       count(*) FILTER (WHERE closed_on BETWEEN q AND quarter_end) AS closed,
       count(*) FILTER (WHERE since <= quarter_end AND (closed_on IS NULL OR closed_on > quarter_end)) AS open_at_end,
       (quantile_cont(quarter_end - since, 0.5) FILTER (WHERE since <= quarter_end AND (closed_on IS NULL OR closed_on > quarter_end)))::DOUBLE AS median_open_days
FROM filed CROSS JOIN ends GROUP BY category, quarter_end"""

# Query name → reference statement.
REFERENCE_SQL = {
    "clean_projects": CLEAN_PROJECTS_SQL,
    "clean_complaints": CLEAN_COMPLAINTS_SQL,
    "clean_transactions": CLEAN_TRANSACTIONS_SQL,
    "stg_projects": STG_PROJECTS_SQL,
    "stg_complaints": STG_COMPLAINTS_SQL,
    "stg_transactions": STG_TRANSACTIONS_SQL,
    "stg_builders": STG_BUILDERS_SQL,
    "project_outcomes": PROJECT_OUTCOMES_SQL,
    "complaint_summary": COMPLAINT_SUMMARY_SQL,
    "builder_stats": BUILDER_STATS_SQL,
    "builder_scorecard": BUILDER_SCORECARD_SQL,
    "builder_history": BUILDER_HISTORY_SQL,
    "builder_delay_tier": BUILDER_DELAY_TIER_SQL,
    "complaint_density": COMPLAINT_DENSITY_SQL,
    "supply_by_quarter": SUPPLY_BY_QUARTER_SQL,
    "demand_by_quarter": DEMAND_BY_QUARTER_SQL,
    "supply_demand": SUPPLY_DEMAND_SQL,
    "latest_locality_snapshot": LATEST_LOCALITY_SNAPSHOT_SQL,
    "locality_price_stats": LOCALITY_PRICE_STATS_SQL,
    "price_fairness": PRICE_FAIRNESS_SQL,
    "delay_features": DELAY_FEATURES_SQL,
    "encode_risk_tier": ENCODE_RISK_TIER_SQL,
    "kpi_overview": KPI_OVERVIEW_SQL,
    "kpi_pricing": KPI_PRICING_SQL,
    "kpi_delay": KPI_DELAY_SQL,
    "projects_by_locality": PROJECTS_BY_LOCALITY_SQL,
    "status_distribution": STATUS_DISTRIBUTION_SQL,
    "risk_tier_by_district": RISK_TIER_BY_DISTRICT_SQL,
    "top_delayed_builders": TOP_DELAYED_BUILDERS_SQL,
    "builder_table": BUILDER_TABLE_SQL,
    "supply_vs_demand": SUPPLY_VS_DEMAND_SQL,
    "absorption_trend": ABSORPTION_TREND_SQL,
    "inventory_heatmap": INVENTORY_HEATMAP_SQL,
    "price_scatter": PRICE_SCATTER_SQL,
    "top_overpriced": TOP_OVERPRICED_SQL,
    "high_risk_projects": HIGH_RISK_PROJECTS_SQL,
    "cross_filter_builders": CROSS_FILTER_BUILDERS_SQL,
    "mart_row_counts": MART_ROW_COUNTS_SQL,
    "label_summary": LABEL_SUMMARY_SQL,
    "builder_leaderboard": BUILDER_LEADERBOARD_SQL,
    "market_health": MARKET_HEALTH_SQL,
    "supply_demand_gap_filled": SUPPLY_DEMAND_GAP_FILLED_SQL,
    "builder_scorecard_by_quarter": BUILDER_SCORECARD_BY_QUARTER_SQL,
    "delay_features_no_leak": DELAY_FEATURES_NO_LEAK_SQL,
    "delay_features_standalone": DELAY_FEATURES_STANDALONE_SQL,
    "registration_trend": REGISTRATION_TREND_SQL,
    "delay_box_stats": DELAY_BOX_STATS_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "incremental_deed_load": CLEAN_TRANSACTIONS_SQL,
    "build_marts": BUILD_MARTS_SQL,
    "ingest_feeds": INGEST_FEEDS_SQL,
    "nightly_refresh": QUALITY_REPORT_SQL,
    "check_accepted_values": CHECK_ACCEPTED_VALUES_SQL,
    "quarter_spine": QUARTER_SPINE_SQL,
    "trailing_price_benchmark": TRAILING_PRICE_BENCHMARK_SQL,
    "price_benchmark": PRICE_BENCHMARK_SQL,
    "kpi_builders": KPI_BUILDERS_SQL,
    "kpi_market": KPI_MARKET_SQL,
    "delivery_forecast": DELIVERY_FORECAST_SQL,
    "upcoming_supply": UPCOMING_SUPPLY_SQL,
    "sales_nowcast": SALES_NOWCAST_SQL,
    "complaint_backlog": COMPLAINT_BACKLOG_SQL,
}
