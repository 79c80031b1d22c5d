"""Reference SQL for the reports, written for DuckDB over the exported tables.

Each constant restates one report in plain SQL (tables registered as views
under their own names).  The test suite runs both and compares the results;
the SQL is a second, independent statement of what each report returns.
"""

# Current rows of the purchase log, and the approved ones with their cents.
CURRENT = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY recorded_at DESC) AS rn FROM purchases
  ) WHERE rn = 1
),
ok AS (
  SELECT *, CAST(round(list_price * 100) AS BIGINT) AS cents FROM cur WHERE lower(trim(status)) = 'approved'
)"""

BRAND = "upper(substr(trim(brand), 1, 1)) || lower(substr(trim(brand), 2))"

SEGMENT_PURCHASE_TOTALS_SQL = """
SELECT m.wealth_segment, count(*) AS n_transactions,
       CAST(sum(CAST(round(p.list_price * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM purchases p JOIN members m ON p.member_id = m.member_id
GROUP BY m.wealth_segment
"""

BRAND_REVENUE_SQL = f"""
WITH {CURRENT}
SELECT {BRAND} AS brand, count(*) AS n_purchases, CAST(sum(cents) AS BIGINT) AS revenue_cents,
       CAST(coalesce(sum(CASE WHEN standard_cost IS NOT NULL
                         THEN cents - CAST(round(standard_cost * 100) AS BIGINT) END), 0) AS BIGINT) AS margin_cents,
       count(DISTINCT member_id) AS n_buyers
FROM ok GROUP BY 1
"""

MONTHLY_REVENUE_SQL = f"""
WITH {CURRENT}
SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month, count(*) AS n_purchases,
       CAST(sum(cents) AS BIGINT) AS revenue_cents, count(DISTINCT member_id) AS n_buyers,
       CAST(sum(CASE WHEN online_order THEN 1 ELSE 0 END) AS DOUBLE) / nullif(count(online_order), 0) AS online_share
FROM ok GROUP BY 1
"""

INDUSTRY_MONTHLY_REVENUE_SQL = f"""
WITH {CURRENT}
SELECT CASE WHEN m.job_industry IS NULL OR m.job_industry = 'n/a' THEN 'Unknown' ELSE m.job_industry END AS job_industry,
       CAST(date_trunc('month', ok.purchased_at) AS DATE) AS month, count(*) AS n_purchases,
       CAST(sum(cents) AS BIGINT) AS revenue_cents
FROM ok JOIN members m ON ok.member_id = m.member_id GROUP BY 1, 2
"""

MEMBERS_WITHOUT_PURCHASES_SQL = """
SELECT member_id, created_at, wealth_segment FROM members m
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.member_id = m.member_id)
"""

OFFLINE_ONLY_MEMBERS_SQL = f"""
WITH {CURRENT}
SELECT member_id, count(*) AS n_purchases,
       CAST(sum(CASE WHEN online_order IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_unknown_channel
FROM ok WHERE member_id IN (SELECT member_id FROM members)
GROUP BY member_id HAVING sum(CASE WHEN online_order THEN 1 ELSE 0 END) = 0
"""

TOP_MEMBERS_BY_REVENUE_SQL = f"""
WITH {CURRENT},
per AS (SELECT member_id, CAST(sum(cents) AS BIGINT) AS revenue_cents, count(*) AS n_purchases
        FROM ok WHERE member_id IS NOT NULL AND member_id <> 1000000 GROUP BY member_id),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY revenue_cents DESC, per.member_id) AS INTEGER) AS rank,
                  per.member_id, m.first_name, m.last_name, revenue_cents, n_purchases
           FROM per JOIN members m ON per.member_id = m.member_id)
SELECT * FROM ranked WHERE rank <= 100
"""

MEMBER_PURCHASE_SUMMARY_SQL = f"""
WITH {CURRENT}
SELECT member_id, min(purchased_at) AS first_purchase_at, max(purchased_at) AS last_purchase_at,
       count(*) AS n_purchases, CAST(sum(cents) AS BIGINT) AS revenue_cents,
       count(DISTINCT lower(trim(brand))) AS n_brands,
       CAST(sum(CASE WHEN online_order THEN 1 ELSE 0 END) AS BIGINT) AS online_purchases
FROM ok WHERE member_id IS NOT NULL GROUP BY member_id
"""

REVENUE_ROLLUP_BRAND_LINE_SQL = f"""
WITH {CURRENT}, b AS (SELECT {BRAND} AS brand, product_line, cents FROM ok)
SELECT brand, product_line, false AS brand_total, false AS product_line_total,
       count(*) AS n_purchases, CAST(sum(cents) AS BIGINT) AS revenue_cents FROM b GROUP BY 1, 2
UNION ALL
SELECT brand, NULL, false, true, count(*), CAST(sum(cents) AS BIGINT) FROM b GROUP BY 1
UNION ALL
SELECT NULL, NULL, true, true, count(*), CAST(sum(cents) AS BIGINT) FROM b
"""

REVENUE_CUBE_GENDER_SEGMENT_SQL = f"""
WITH {CURRENT},
j AS (SELECT CASE WHEN lower(trim(m.gender)) IN ('female', 'f', 'femal') THEN 'Female'
                  WHEN lower(trim(m.gender)) IN ('male', 'm') THEN 'Male' ELSE 'Unknown' END AS gender,
             m.wealth_segment, ok.member_id, cents
      FROM ok JOIN members m ON ok.member_id = m.member_id)
SELECT gender, wealth_segment, false AS gender_total, false AS segment_total, count(*) AS n_purchases,
       CAST(sum(cents) AS BIGINT) AS revenue_cents, count(DISTINCT member_id) AS n_buyers FROM j GROUP BY 1, 2
UNION ALL SELECT gender, NULL, false, true, count(*), CAST(sum(cents) AS BIGINT), count(DISTINCT member_id) FROM j GROUP BY 1
UNION ALL SELECT NULL, wealth_segment, true, false, count(*), CAST(sum(cents) AS BIGINT), count(DISTINCT member_id) FROM j GROUP BY 2
UNION ALL SELECT NULL, NULL, true, true, count(*), CAST(sum(cents) AS BIGINT), count(DISTINCT member_id) FROM j
"""

REPEAT_BUYER_RATE_BY_SEGMENT_SQL = f"""
WITH {CURRENT},
per AS (SELECT m.wealth_segment, ok.member_id, count(*) AS n FROM ok JOIN members m ON ok.member_id = m.member_id
        GROUP BY 1, 2)
SELECT wealth_segment, count(*) AS n_buyers, CAST(sum(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS n_repeat,
       CAST(sum(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS repeat_rate
FROM per GROUP BY 1
"""

STATES = """
states AS (SELECT DISTINCT lower(trim(state_code)) AS k, state_code FROM postal_areas
           UNION SELECT DISTINCT lower(trim(state_name)), state_code FROM postal_areas)"""

STATE_REVENUE_SQL = f"""
WITH {CURRENT}, {STATES},
j AS (SELECT coalesce(s.state_code, 'Unknown') AS state_code, ok.member_id, cents
      FROM ok JOIN members m ON ok.member_id = m.member_id LEFT JOIN states s ON lower(trim(m.state)) = s.k),
g AS (SELECT state_code, count(*) AS n_purchases, CAST(sum(cents) AS BIGINT) AS revenue_cents,
             count(DISTINCT member_id) AS n_buyers FROM j GROUP BY 1)
SELECT *, CAST(revenue_cents AS DOUBLE) / sum(revenue_cents) OVER () AS revenue_share FROM g
"""

CLASS_SIZE_MARGIN_SQL = f"""
WITH {CURRENT},
g AS (SELECT product_class, product_size, count(*) AS n_purchases, CAST(sum(cents) AS BIGINT) AS revenue_cents,
             CAST(sum(CAST(round(standard_cost * 100) AS BIGINT)) AS BIGINT) AS cost_cents
      FROM ok WHERE standard_cost IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN revenue_cents <> 0 THEN CAST(revenue_cents - cost_cents AS DOUBLE) / revenue_cents END AS margin_rate
FROM g
"""

MEDIAN_PRICE_BY_BRAND_SQL = f"""
WITH {CURRENT}
SELECT {BRAND} AS brand, count(*) AS n_purchases,
       quantile_cont(list_price, 0.25) AS p25, quantile_cont(list_price, 0.5) AS p50,
       quantile_cont(list_price, 0.75) AS p75
FROM ok WHERE brand IS NOT NULL GROUP BY 1
"""

CHANNEL_BY_BRAND_SQL = f"""
WITH {CURRENT}
SELECT {BRAND} AS brand,
       CAST(sum(CASE WHEN online_order THEN 1 ELSE 0 END) AS BIGINT) AS online,
       CAST(sum(CASE WHEN NOT online_order THEN 1 ELSE 0 END) AS BIGINT) AS in_store,
       CAST(sum(CASE WHEN online_order IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unknown,
       count(*) AS total
FROM ok GROUP BY 1
"""

LATE_ARRIVAL_DAILY_SQL = """
WITH l AS (SELECT CAST(purchased_at AS DATE) AS purchase_date,
                  epoch_us(recorded_at) - epoch_us(purchased_at) AS lag FROM purchases)
SELECT purchase_date, count(*) AS n_rows, CAST(sum(CASE WHEN lag > 86400000000 THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
       CAST(sum(CASE WHEN lag > 86400000000 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS late_share,
       max(lag) / 3600000000.0 AS max_lag_hours
FROM l GROUP BY 1
"""

CANCELLATION_RATE_BY_BRAND_SQL = f"""
WITH {CURRENT}
SELECT {BRAND} AS brand,
       CASE WHEN online_order THEN 'online' WHEN NOT online_order THEN 'store' ELSE 'unknown' END AS channel,
       count(*) AS n_purchases,
       CAST(sum(CASE WHEN lower(trim(status)) = 'cancelled' THEN 1 ELSE 0 END) AS BIGINT) AS n_cancelled,
       CAST(sum(CASE WHEN lower(trim(status)) = 'cancelled' THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS cancel_rate
FROM cur GROUP BY 1, 2
"""

BRAND_MONTHLY_SHARE_SQL = f"""
WITH {CURRENT},
g AS (SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month, {BRAND} AS brand,
             CAST(sum(cents) AS BIGINT) AS revenue_cents FROM ok WHERE brand IS NOT NULL GROUP BY 1, 2)
SELECT g.month, g.brand, g.revenue_cents,
       CAST(g.revenue_cents AS DOUBLE) / sum(g.revenue_cents) OVER (PARTITION BY g.month) AS share,
       CAST(rank() OVER (PARTITION BY g.month ORDER BY g.revenue_cents DESC) AS INTEGER) AS rank_in_month,
       g.revenue_cents - p.revenue_cents AS change_cents
FROM g LEFT JOIN g p ON p.brand = g.brand AND p.month = CAST(g.month - INTERVAL 1 MONTH AS DATE)
"""

ORPHAN_PURCHASES_SQL = f"""
WITH {CURRENT}
SELECT member_id, count(*) AS n_purchases, min(purchased_at) AS first_purchased_at,
       max(purchased_at) AS last_purchased_at,
       CAST(sum(CASE WHEN lower(trim(status)) = 'approved' THEN 1 ELSE 0 END) AS BIGINT) AS approved
FROM cur WHERE member_id IS NULL OR member_id NOT IN (SELECT member_id FROM members)
GROUP BY member_id
"""

MEMBER_LIFETIME_MARGIN_SQL = f"""
WITH {CURRENT},
per AS (SELECT member_id, sum(cents) AS rev,
               sum(CASE WHEN standard_cost IS NOT NULL THEN cents - CAST(round(standard_cost * 100) AS BIGINT) END) AS margin,
               count(*) AS n FROM ok GROUP BY member_id)
SELECT m.member_id, CAST(coalesce(rev, 0) AS BIGINT) AS revenue_cents, CAST(coalesce(margin, 0) AS BIGINT) AS margin_cents,
       CAST(coalesce(n, 0) AS BIGINT) AS n_purchases,
       CAST(date_diff('day', CAST(m.created_at AS DATE), DATE '2026-07-01') AS INTEGER) AS tenure_days
FROM members m LEFT JOIN per ON per.member_id = m.member_id
"""

SEQ = """
seq AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY purchased_at, purchase_id) AS seq
        FROM ok WHERE member_id IS NOT NULL)"""

RUNNING_SPEND_SQL = f"""
WITH {CURRENT}, {SEQ}
SELECT purchase_id, member_id, purchased_at, cents,
       CAST(sum(cents) OVER (PARTITION BY member_id ORDER BY seq) AS BIGINT) AS cumulative_cents,
       CAST(seq AS BIGINT) AS cumulative_count
FROM seq
"""

PURCHASE_RANK_IN_MEMBER_SQL = f"""
WITH {CURRENT}, {SEQ}
SELECT purchase_id, member_id,
       CAST(dense_rank() OVER (PARTITION BY member_id ORDER BY list_price DESC) AS INTEGER) AS price_rank,
       CAST(seq AS INTEGER) AS seq, seq = 1 AS is_first,
       list_price / sum(list_price) OVER (PARTITION BY member_id) AS price_share
FROM seq
"""

PRICE_VS_MEMBER_RANGE_SQL = f"""
WITH {CURRENT}
SELECT purchase_id, member_id, list_price,
       min(list_price) OVER w AS member_min_price, max(list_price) OVER w AS member_max_price,
       avg(list_price) OVER w AS member_avg_price, list_price > avg(list_price) OVER w AS above_average
FROM ok WHERE member_id IS NOT NULL
WINDOW w AS (PARTITION BY member_id)
"""

PURCHASE_GAPS_SQL = f"""
WITH {CURRENT}, {SEQ},
g AS (SELECT member_id, (epoch_us(purchased_at) - epoch_us(lag(purchased_at) OVER (PARTITION BY member_id ORDER BY seq)))
             / 86400000000.0 AS gap FROM seq)
SELECT member_id, count(gap) AS n_gaps, min(gap) AS min_gap_days, max(gap) AS max_gap_days, avg(gap) AS avg_gap_days
FROM g GROUP BY member_id HAVING count(gap) > 0
"""

PURCHASE_SESSIONS_SQL = f"""
WITH {CURRENT}, {SEQ},
f AS (SELECT *, CASE WHEN lag(purchased_at) OVER w IS NULL
                       OR epoch_us(purchased_at) - epoch_us(lag(purchased_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
      FROM seq WINDOW w AS (PARTITION BY member_id ORDER BY seq)),
n AS (SELECT *, sum(s) OVER (PARTITION BY member_id ORDER BY seq) AS session FROM f)
SELECT member_id, min(purchased_at) AS session_start, max(purchased_at) AS session_end, count(*) AS n_purchases,
       CAST(sum(cents) AS BIGINT) AS session_cents, arg_min(purchase_id, seq) AS first_purchase_id
FROM n GROUP BY member_id, session
"""

SESSION_BASKET_PAIRS_SQL = f"""
WITH {CURRENT}, {SEQ},
f AS (SELECT *, CASE WHEN lag(purchased_at) OVER w IS NULL
                       OR epoch_us(purchased_at) - epoch_us(lag(purchased_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
      FROM seq WINDOW w AS (PARTITION BY member_id ORDER BY seq)),
n AS (SELECT *, sum(s) OVER (PARTITION BY member_id ORDER BY seq) AS session FROM f),
b AS (SELECT DISTINCT member_id, session, product_line AS line FROM n WHERE product_line IS NOT NULL),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT member_id, session FROM b)),
single AS (SELECT line, count(*) AS n FROM b GROUP BY 1)
SELECT x.line AS line_a, y.line AS line_b, count(*) AS n_both, any_value(a.n) AS n_a, any_value(c.n) AS n_b,
       count(*) / any_value(total.n) AS support, count(*) * any_value(total.n) / (any_value(a.n) * any_value(c.n)) AS lift
FROM b x JOIN b y ON x.member_id = y.member_id AND x.session = y.session AND x.line < y.line
JOIN single a ON a.line = x.line JOIN single c ON c.line = y.line CROSS JOIN total
GROUP BY 1, 2
"""

ROLLING_ACTIVE_BUYERS_SQL = f"""
WITH {CURRENT},
d AS (SELECT member_id, CAST(purchased_at AS DATE) AS day FROM ok WHERE member_id IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT cal.day,
       (SELECT count(DISTINCT member_id) FROM d WHERE d.day = cal.day) AS buyers_1d,
       (SELECT count(DISTINCT member_id) FROM d WHERE d.day BETWEEN cal.day - 6 AND cal.day) AS buyers_7d,
       (SELECT count(*) FROM d WHERE d.day BETWEEN cal.day - 6 AND cal.day) AS purchases_7d
FROM cal
"""

FIRST_BRAND_PER_MEMBER_SQL = f"""
WITH {CURRENT},
b AS (SELECT member_id, purchase_id, purchased_at, {BRAND} AS brand FROM ok
      WHERE member_id IS NOT NULL AND brand IS NOT NULL)
SELECT member_id, arg_min(brand, (purchased_at, purchase_id)) AS first_brand, min(purchased_at) AS first_purchased_at,
       count(*) AS n_purchases, count(DISTINCT brand) > 1 AS switched
FROM b GROUP BY member_id
"""

MONTHLY_COHORT_RETENTION_SQL = f"""
WITH {CURRENT},
mm AS (SELECT DISTINCT member_id, CAST(date_trunc('month', purchased_at) AS DATE) AS month FROM ok
       WHERE member_id IS NOT NULL),
c AS (SELECT member_id, min(month) AS cohort_month FROM mm GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, mm.month) AS INTEGER) AS month_offset,
       s.cohort_size, count(*) AS active_members, CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM mm JOIN c USING (member_id) JOIN s USING (cohort_month)
GROUP BY 1, 2, 3
"""

RFM_SCORES_SQL = f"""
WITH {CURRENT},
per AS (SELECT member_id, CAST(date_diff('day', CAST(max(purchased_at) AS DATE), DATE '2026-07-01') AS INTEGER) AS recency_days,
               count(*) AS frequency, CAST(sum(cents) AS BIGINT) AS monetary_cents
        FROM ok WHERE member_id IS NOT NULL GROUP BY 1),
s AS (SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC, member_id) AS INTEGER) AS r_score,
                CAST(ntile(5) OVER (ORDER BY frequency, member_id) AS INTEGER) AS f_score,
                CAST(ntile(5) OVER (ORDER BY monetary_cents, member_id) AS INTEGER) AS m_score FROM per)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm FROM s
"""

BRAND_PAIR_AFFINITY_SQL = f"""
WITH {CURRENT},
mb AS (SELECT DISTINCT member_id, {BRAND} AS brand FROM ok WHERE member_id IS NOT NULL AND brand IS NOT NULL),
n AS (SELECT brand, count(*) AS n FROM mb GROUP BY 1),
tot AS (SELECT count(DISTINCT member_id) AS t FROM mb),
p AS (SELECT a.brand AS brand_a, b.brand AS brand_b, count(*) AS n_both FROM mb a JOIN mb b
      ON a.member_id = b.member_id AND a.brand < b.brand GROUP BY 1, 2)
SELECT p.brand_a, p.brand_b, p.n_both, na.n AS n_a, nb.n AS n_b,
       CAST(p.n_both AS DOUBLE) * tot.t / (na.n * nb.n) AS lift
FROM p JOIN n na ON na.brand = p.brand_a JOIN n nb ON nb.brand = p.brand_b, tot
"""

AGE = """(date_part('year', DATE '2026-07-01') - date_part('year', birth_date)
  - CASE WHEN (date_part('month', DATE '2026-07-01'), date_part('day', DATE '2026-07-01'))
              < (date_part('month', birth_date), date_part('day', birth_date)) THEN 1 ELSE 0 END)"""


def _band(age: str, birth: str = "birth_date", on: str = "DATE '2026-07-01'") -> str:
    return f"""CASE WHEN {birth} IS NULL OR {birth} > {on} OR {age} > 110 THEN 'unknown'
  WHEN {age} < 20 THEN 'under_20' WHEN {age} < 30 THEN '20_29' WHEN {age} < 40 THEN '30_39'
  WHEN {age} < 50 THEN '40_49' WHEN {age} < 60 THEN '50_59' WHEN {age} < 70 THEN '60_69' ELSE '70_plus' END"""


AGE_BAND_COUNTS_SQL = f"""
SELECT {_band(AGE)} AS age_band, count(*) AS n_members,
       CAST(sum(CASE WHEN owns_car = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS n_car_owners
FROM members WHERE deceased <> 'Y' GROUP BY 1
"""

AGE_AT_PURCHASE = """(date_part('year', d) - date_part('year', birth_date)
  - CASE WHEN (date_part('month', d), date_part('day', d)) < (date_part('month', birth_date), date_part('day', birth_date))
    THEN 1 ELSE 0 END)"""

ONLINE_SHARE_BY_AGE_BAND_SQL = f"""
WITH {CURRENT},
j AS (SELECT CAST(ok.purchased_at AS DATE) AS d, m.birth_date, ok.online_order
      FROM ok JOIN members m ON ok.member_id = m.member_id)
SELECT {_band(AGE_AT_PURCHASE, on='d')} AS age_band, count(*) AS n_purchases,
       CAST(sum(CASE WHEN online_order THEN 1 ELSE 0 END) AS BIGINT) AS n_online,
       count(online_order) AS n_known,
       CAST(sum(CASE WHEN online_order THEN 1 ELSE 0 END) AS DOUBLE) / nullif(count(online_order), 0) AS online_share
FROM j GROUP BY 1
"""

REGISTRATIONS_BY_MONTH_SQL = """
WITH r AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, owns_car FROM members),
cal AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM r),
g AS (SELECT cal.month, count(r.month) AS new_members,
             CAST(coalesce(sum(CASE WHEN r.owns_car = 'Yes' THEN 1 ELSE 0 END), 0) AS BIGINT) AS new_car_owners
      FROM cal LEFT JOIN r ON r.month = cal.month GROUP BY 1)
SELECT month, new_members, CAST(sum(new_members) OVER (ORDER BY month) AS BIGINT) AS total_members, new_car_owners FROM g
"""

EMAIL_DOMAIN_COUNTS_SQL = """
WITH e AS (SELECT lower(trim(email)) AS email FROM members WHERE email IS NOT NULL),
d AS (SELECT email, string_split(email, '@')[-1] AS domain FROM e WHERE email LIKE '%@%')
SELECT domain, count(*) AS n_members, count(DISTINCT email) AS n_distinct_emails FROM d WHERE domain <> '' GROUP BY 1
"""

JOB_TITLE_COUNTS_SQL = """
WITH t AS (SELECT lower(trim(regexp_replace(job_title, '\\s+', ' ', 'g'))) AS title,
                  CASE WHEN job_industry <> 'n/a' THEN job_industry END AS ind FROM members)
SELECT title, count(*) AS n_members, starts_with(title, 'senior') AS senior, count(DISTINCT ind) AS industries
FROM t WHERE title IS NOT NULL AND title <> '' GROUP BY 1
"""

SEGMENT_MIX_BY_STATE_SQL = f"""
WITH {STATES},
j AS (SELECT coalesce(s.state_code, 'Unknown') AS state_code, m.wealth_segment
      FROM members m LEFT JOIN states s ON lower(trim(m.state)) = s.k),
g AS (SELECT state_code, wealth_segment, count(*) AS n_members FROM j GROUP BY 1, 2)
SELECT *, CAST(n_members AS DOUBLE) / sum(n_members) OVER (PARTITION BY state_code) AS share FROM g
"""

MEMBER_LOCALITIES_SQL = """
WITH l AS (SELECT postcode, list_sort(list(DISTINCT locality)) AS localities FROM postal_areas GROUP BY 1)
SELECT m.member_id, m.postcode, coalesce(l.localities, []) AS localities,
       CAST(len(coalesce(l.localities, [])) AS INTEGER) AS n_localities
FROM members m LEFT JOIN l ON l.postcode = m.postcode
"""

STATE_POSTCODE_MISMATCH_SQL = f"""
WITH {STATES},
pc AS (SELECT postcode, min(state_code) AS postcode_state FROM postal_areas GROUP BY 1)
SELECT m.member_id, s.state_code AS declared_state, pc.postcode_state, m.postcode
FROM members m JOIN states s ON lower(trim(m.state)) = s.k JOIN pc ON pc.postcode = m.postcode
WHERE s.state_code <> pc.postcode_state
"""

INTEREST_REVENUE_SQL = f"""
WITH {CURRENT},
t AS (SELECT DISTINCT member_id, unnest(interests) AS interest FROM members),
r AS (SELECT member_id, sum(cents) AS rev FROM ok WHERE member_id IS NOT NULL GROUP BY 1)
SELECT interest, count(*) AS n_members, count(r.rev) AS n_buyers, CAST(coalesce(sum(r.rev), 0) AS BIGINT) AS revenue_cents
FROM t LEFT JOIN r USING (member_id) WHERE interest IS NOT NULL GROUP BY 1
"""


CURRENT_PURCHASES_SQL = f"""
WITH {CURRENT},
c AS (SELECT purchase_id, CAST(count(DISTINCT recorded_at) AS INTEGER) AS n_versions,
             CAST(count(*) AS INTEGER) AS n_copies FROM purchases GROUP BY 1)
SELECT cur.*, c.n_versions, c.n_copies FROM cur JOIN c USING (purchase_id)
"""

STATUS_LABEL = "upper(substr(trim({0}), 1, 1)) || lower(substr(trim({0}), 2))"

PURCHASE_CORRECTIONS_SQL = f"""
WITH v AS (SELECT DISTINCT purchase_id, recorded_at, status, list_price FROM purchases),
g AS (SELECT purchase_id, count(*) AS n, min(recorded_at) AS fr, max(recorded_at) AS lr,
             arg_min(status, recorded_at) AS fs, arg_max(status, recorded_at) AS ls,
             arg_min(list_price, recorded_at) AS fp, arg_max(list_price, recorded_at) AS lp
      FROM v GROUP BY 1)
SELECT purchase_id, fr AS first_recorded_at, lr AS last_recorded_at,
       {STATUS_LABEL.format('fs')} AS first_status, {STATUS_LABEL.format('ls')} AS last_status,
       CAST(round(fp * 100) AS BIGINT) AS first_price_cents, CAST(round(lp * 100) AS BIGINT) AS last_price_cents
FROM g WHERE n >= 2 AND (lower(trim(fs)) <> lower(trim(ls)) OR fp <> lp)
"""

RESENT_PURCHASE_ROWS_SQL = """
SELECT purchase_id, recorded_at, count(*) AS copies FROM purchases
GROUP BY purchase_id, member_id, product_id, purchased_at, recorded_at, online_order, status, brand,
         product_line, product_class, product_size, list_price, standard_cost
HAVING count(*) >= 2
"""

PURCHASE_QUALITY_ISSUES_SQL = """
WITH p AS (SELECT p.*, m.member_id AS known FROM purchases p LEFT JOIN members m ON p.member_id = m.member_id)
SELECT DISTINCT purchase_id, recorded_at, rule FROM (
  SELECT purchase_id, recorded_at, 'member_missing' AS rule FROM p WHERE member_id IS NULL
  UNION ALL SELECT purchase_id, recorded_at, 'member_unknown' FROM p WHERE member_id IS NOT NULL AND known IS NULL
  UNION ALL SELECT purchase_id, recorded_at, 'status_noncanonical' FROM p WHERE status NOT IN ('Approved', 'Cancelled')
  UNION ALL SELECT purchase_id, recorded_at, 'brand_missing' FROM p WHERE brand IS NULL
  UNION ALL SELECT purchase_id, recorded_at, 'cost_missing' FROM p WHERE standard_cost IS NULL
  UNION ALL SELECT purchase_id, recorded_at, 'cost_above_price' FROM p WHERE standard_cost > list_price
  UNION ALL SELECT purchase_id, recorded_at, 'late' FROM p WHERE epoch_us(recorded_at) - epoch_us(purchased_at) > 86400000000
)
"""

ENRICH_PURCHASES_SQL = f"""
WITH {CURRENT},
pc AS (SELECT postcode, min(state_code) AS postcode_state FROM postal_areas GROUP BY 1)
SELECT cur.purchase_id, cur.member_id, cur.purchased_at, cur.status, cur.brand, cur.list_price, cur.standard_cost,
       m.wealth_segment, m.job_industry, m.gender, m.birth_date, pc.postcode_state, m.member_id IS NOT NULL AS member_known
FROM cur LEFT JOIN members m ON cur.member_id = m.member_id LEFT JOIN pc ON pc.postcode = m.postcode
"""

PURCHASES_AS_OF_SQL = """
WITH k AS (SELECT * FROM purchases WHERE recorded_at <= TIMESTAMP '2026-01-01 00:00:00'),
latest AS (SELECT purchase_id, arg_max(recorded_at, recorded_at) AS recorded_at, arg_max(status, recorded_at) AS status,
                  arg_max(list_price, recorded_at) AS list_price FROM k GROUP BY 1),
later AS (SELECT purchase_id, count(DISTINCT recorded_at) AS n FROM purchases
          WHERE recorded_at > TIMESTAMP '2026-01-01 00:00:00' GROUP BY 1)
SELECT latest.*, CAST(coalesce(later.n, 0) AS INTEGER) AS later_versions FROM latest LEFT JOIN later USING (purchase_id)
"""

EXPORT_PURCHASES_BY_MONTH_SQL = f"""
WITH {CURRENT}
SELECT strftime(purchased_at, '%Y-%m') AS year_month, count(*) AS n_rows,
       min(purchase_id) AS min_purchase_id, max(purchase_id) AS max_purchase_id
FROM cur GROUP BY 1
"""

MEMBER_QUALITY_ISSUES_SQL = f"""
WITH {STATES},
m AS (SELECT m.*, lower(trim(gender)) AS g,
             EXISTS (SELECT 1 FROM postal_areas p WHERE p.postcode = m.postcode) AS pc_known,
             EXISTS (SELECT 1 FROM states s WHERE s.k = lower(trim(m.state))) AS state_known
      FROM members m)
SELECT DISTINCT member_id, rule FROM (
  SELECT member_id, 'last_name_missing' AS rule FROM m WHERE last_name IS NULL OR trim(last_name) = ''
  UNION ALL SELECT member_id, 'gender_unknown' FROM m WHERE g IS NULL OR g NOT IN ('female', 'male', 'f', 'm')
  UNION ALL SELECT member_id, 'birth_date_implausible' FROM m
    WHERE birth_date IS NULL OR birth_date < DATE '1900-01-01' OR birth_date > DATE '2026-07-01'
  UNION ALL SELECT member_id, 'email_invalid' FROM m
    WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[^ @]+@[^ @]*\\.[^ @]*')
  UNION ALL SELECT member_id, 'postcode_unknown' FROM m WHERE postcode IS NOT NULL AND NOT pc_known
  UNION ALL SELECT member_id, 'state_unknown' FROM m WHERE NOT state_known
  UNION ALL SELECT member_id, 'names_untidy' FROM m WHERE first_name <> trim(first_name) OR last_name <> trim(last_name)
)
"""

TIDY = "nullif(trim(regexp_replace({0}, '\\s+', ' ', 'g')), '')"

STANDARDIZE_MEMBERS_SQL = f"""
WITH {STATES}
SELECT m.member_id, {TIDY.format('m.first_name')} AS first_name, {TIDY.format('m.last_name')} AS last_name,
       CASE WHEN lower(trim(m.gender)) IN ('female', 'f', 'femal') THEN 'Female'
            WHEN lower(trim(m.gender)) IN ('male', 'm') THEN 'Male' ELSE 'Unknown' END AS gender,
       m.birth_date, {TIDY.format('m.job_title')} AS job_title,
       CASE WHEN m.job_industry = 'n/a' THEN NULL ELSE m.job_industry END AS job_industry,
       m.wealth_segment,
       CASE WHEN m.deceased IN ('Y', 'Yes') THEN true WHEN m.deceased IN ('N', 'No') THEN false END AS deceased,
       CASE WHEN m.owns_car IN ('Y', 'Yes') THEN true WHEN m.owns_car IN ('N', 'No') THEN false END AS owns_car,
       lower(trim(m.email)) AS email, m.postcode, s.state_code,
       CASE WHEN lower(trim(m.country)) IN ('avalonia', 'avl') THEN 'Avalonia' ELSE m.country END AS country,
       m.created_at
FROM members m LEFT JOIN states s ON s.k = lower(trim(m.state))
"""

KEYS = """
k AS (
  SELECT member_id, 'email' AS kind, nullif(lower(trim(email)), '') AS key FROM members
  UNION
  SELECT member_id, 'phone', nullif(CASE WHEN regexp_replace(phone, '[^0-9]', '', 'g') LIKE '99%'
                                         THEN '0' || substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3)
                                         ELSE regexp_replace(phone, '[^0-9]', '', 'g') END, '')
  FROM members
)"""

DUPLICATE_MEMBER_PAIRS_SQL = f"""
WITH {KEYS},
p AS (SELECT a.member_id AS member_id_a, b.member_id AS member_id_b,
             bool_or(a.kind = 'email') AS same_email, bool_or(a.kind = 'phone') AS same_phone
      FROM k a JOIN k b ON a.kind = b.kind AND a.key = b.key AND a.member_id < b.member_id
      WHERE a.key IS NOT NULL GROUP BY 1, 2)
SELECT p.*, coalesce(ma.birth_date = mb.birth_date, false) AS same_birth_date,
       coalesce(ma.first_name IS NOT NULL AND ma.last_name IS NOT NULL
                AND lower(trim(ma.first_name)) = lower(trim(mb.first_name))
                AND lower(trim(ma.last_name)) = lower(trim(mb.last_name)), false) AS same_name
FROM p JOIN members ma ON ma.member_id = p.member_id_a JOIN members mb ON mb.member_id = p.member_id_b
"""

SIMILAR_NAME_MEMBERS_SQL = """
WITH n AS (SELECT member_id, birth_date, postcode, lower(trim(first_name)) || ' ' || lower(trim(last_name)) AS name
           FROM members WHERE first_name IS NOT NULL AND last_name IS NOT NULL
             AND birth_date IS NOT NULL AND postcode IS NOT NULL)
SELECT a.member_id AS member_id_a, b.member_id AS member_id_b, CAST(levenshtein(a.name, b.name) AS INTEGER) AS distance
FROM n a JOIN n b ON a.birth_date = b.birth_date AND a.postcode = b.postcode AND a.member_id < b.member_id
WHERE levenshtein(a.name, b.name) <= 2
"""

MEMBER_REACTIVATIONS_SQL = f"""
WITH {CURRENT},
seq AS (
  SELECT member_id, purchase_id, purchased_at, brand, product_id, cents,
         lag(purchased_at) OVER w AS prev_at,
         row_number() OVER w AS seq,
         sum(cents) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM ok WHERE member_id IS NOT NULL
  WINDOW w AS (PARTITION BY member_id ORDER BY purchased_at, purchase_id)
),
back AS (
  SELECT *, date_diff('day', CAST(prev_at AS DATE), CAST(purchased_at AS DATE)) AS gap_days
  FROM seq WHERE prev_at IS NOT NULL
)
SELECT member_id,
       CAST(row_number() OVER (PARTITION BY member_id ORDER BY purchased_at, purchase_id) AS INT) AS return_no,
       prev_at AS last_purchase_before, purchased_at AS returned_at, CAST(gap_days AS INT) AS gap_days,
       purchase_id AS first_purchase_id, {BRAND} AS first_brand, product_id, cents AS first_cents,
       CAST(seq - 1 AS INT) AS purchases_before, CAST(cum - cents AS BIGINT) AS spend_before_cents
FROM back WHERE gap_days >= 180
"""

BRAND_SWITCHING_MATRIX_SQL = f"""
WITH {CURRENT},
per_brand AS (
  SELECT member_id, CAST(date_trunc('month', purchased_at) AS DATE) AS month, {BRAND} AS brand,
         count(*) AS n, sum(cents) AS cents
  FROM ok WHERE member_id IS NOT NULL AND brand IS NOT NULL GROUP BY 1, 2, 3
),
dominant AS (
  SELECT member_id, month, brand FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id, month ORDER BY n DESC, cents DESC, brand) AS rn
    FROM per_brand
  ) WHERE rn = 1
),
steps AS (
  SELECT month, brand AS to_brand, lag(brand) OVER (PARTITION BY member_id ORDER BY month) AS from_brand
  FROM dominant
)
SELECT month, from_brand, to_brand, count(*) AS n_members
FROM steps WHERE from_brand IS NOT NULL AND from_brand <> to_brand
GROUP BY 1, 2, 3
"""

PURCHASE_INTERVAL_BY_SEGMENT_SQL = f"""
WITH {CURRENT},
seq AS (
  SELECT member_id, purchased_at,
         lag(purchased_at) OVER (PARTITION BY member_id ORDER BY purchased_at, purchase_id) AS prev_at
  FROM ok WHERE member_id IS NOT NULL
),
gaps AS (
  SELECT member_id, CAST(date_trunc('month', purchased_at) AS DATE) AS month,
         date_diff('day', CAST(prev_at AS DATE), CAST(purchased_at AS DATE)) AS gap_days
  FROM seq WHERE prev_at IS NOT NULL
)
SELECT m.wealth_segment, g.month, count(*) AS n_gaps,
       CAST(quantile_cont(g.gap_days, 0.5) AS DOUBLE) AS median_gap_days,
       CAST(quantile_cont(g.gap_days, 0.9) AS DOUBLE) AS p90_gap_days,
       CAST(avg(g.gap_days) AS DOUBLE) AS avg_gap_days
FROM gaps g JOIN members m ON g.member_id = m.member_id
GROUP BY 1, 2
"""

TIME_TO_FIRST_PURCHASE_SQL = f"""
WITH {CURRENT},
firsts AS (SELECT member_id, min(purchased_at) AS first_at FROM ok WHERE member_id IS NOT NULL GROUP BY 1),
j AS (
  SELECT CAST(date_trunc('month', m.created_at) AS DATE) AS registration_month, f.first_at,
         date_diff('day', CAST(m.created_at AS DATE), CAST(f.first_at AS DATE)) AS days
  FROM members m LEFT JOIN firsts f ON m.member_id = f.member_id
)
SELECT registration_month, count(*) AS n_members, count(first_at) AS n_buyers,
       CAST(quantile_cont(days, 0.5) AS DOUBLE) AS median_days_to_first,
       CAST(avg(days) AS DOUBLE) AS avg_days_to_first,
       CAST(sum(CASE WHEN days < 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_bought_before_registration
FROM j GROUP BY 1
"""

REVENUE_CONCENTRATION_DECILES_SQL = f"""
WITH {CURRENT},
per_member AS (
  SELECT member_id, sum(cents) AS revenue_cents FROM ok
  WHERE member_id IS NOT NULL AND member_id <> 1000000 GROUP BY 1
),
ranked AS (
  SELECT revenue_cents, ntile(10) OVER (ORDER BY revenue_cents DESC, member_id) AS decile FROM per_member
),
per_decile AS (
  SELECT CAST(decile AS INT) AS decile, count(*) AS n_members, CAST(sum(revenue_cents) AS BIGINT) AS revenue_cents
  FROM ranked GROUP BY 1
)
SELECT decile, n_members, revenue_cents,
       CAST(revenue_cents / sum(revenue_cents) OVER () AS DOUBLE) AS revenue_share,
       CAST(sum(revenue_cents) OVER (ORDER BY decile ROWS UNBOUNDED PRECEDING) / sum(revenue_cents) OVER () AS DOUBLE)
         AS cumulative_share
FROM per_decile
"""

# Counts of one attribute's values per product, and the most frequent one.
_ATTRIBUTE = """
{name}_n AS (SELECT product_id, {value} AS v, count(*) AS n FROM cur WHERE {value} IS NOT NULL GROUP BY 1, 2),
{name}_top AS (
  SELECT product_id, v, count(*) OVER (PARTITION BY product_id) AS kinds,
         row_number() OVER (PARTITION BY product_id ORDER BY n DESC, v) AS rn FROM {name}_n
)"""

BUILD_PRODUCT_CATALOGUE_SQL = f"""
WITH {CURRENT}, {_ATTRIBUTE.format(name="brand", value=BRAND)}, {_ATTRIBUTE.format(name="line", value="product_line")},
{_ATTRIBUTE.format(name="class", value="product_class")}, {_ATTRIBUTE.format(name="size", value="product_size")},
latest AS (
  SELECT product_id, CAST(round(list_price * 100) AS BIGINT) AS last_price_cents, count(*) OVER (PARTITION BY product_id) AS n_purchases,
         row_number() OVER (PARTITION BY product_id ORDER BY purchased_at DESC, purchase_id DESC) AS rn FROM cur
)
SELECT l.product_id, b.v AS brand, i.v AS product_line, c.v AS product_class, s.v AS product_size, last_price_cents, n_purchases,
       CAST(coalesce(b.kinds > 1, false) AS INT) + CAST(coalesce(i.kinds > 1, false) AS INT)
       + CAST(coalesce(c.kinds > 1, false) AS INT) + CAST(coalesce(s.kinds > 1, false) AS INT) AS n_conflicts
FROM latest l
LEFT JOIN brand_top b ON b.product_id = l.product_id AND b.rn = 1
LEFT JOIN line_top i ON i.product_id = l.product_id AND i.rn = 1
LEFT JOIN class_top c ON c.product_id = l.product_id AND c.rn = 1
LEFT JOIN size_top s ON s.product_id = l.product_id AND s.rn = 1
WHERE l.rn = 1
"""

RECOMMEND_PRODUCTS_SQL = f"""
WITH {CURRENT}, bought AS (SELECT DISTINCT member_id, product_id FROM ok WHERE member_id IS NOT NULL),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
likeness AS (
  SELECT both_.a, both_.b, both_.n * 1000000 // (x.n + y.n - both_.n) AS likeness FROM (
    SELECT s.product_id AS a, t.product_id AS b, count(*) AS n FROM bought s JOIN bought t USING (member_id)
    WHERE s.product_id <> t.product_id GROUP BY 1, 2
  ) both_ JOIN buyers x ON x.product_id = a JOIN buyers y ON y.product_id = b
),
scores AS (
  SELECT member_id, b AS product_id, CAST(sum(likeness) AS BIGINT) AS score FROM bought JOIN likeness ON a = product_id
  GROUP BY 1, 2 HAVING sum(likeness) > 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY score DESC, product_id) AS rank
  FROM scores ANTI JOIN bought USING (member_id, product_id)
)
SELECT member_id, CAST(rank AS INT) AS rank, product_id, score FROM ranked WHERE rank <= 5
"""

POST_REVENUE_JOURNAL_SQL = """
WITH versions AS (
  SELECT DISTINCT purchase_id, recorded_at, purchased_at,
         CASE WHEN lower(trim(status)) = 'approved' THEN CAST(round(list_price * 100) AS BIGINT) ELSE 0 END AS worth
  FROM purchases
),
steps AS (
  SELECT recorded_at, first_value(purchased_at) OVER w AS sold_at, worth - lag(worth, 1, 0) OVER w AS amount
  FROM versions WINDOW w AS (PARTITION BY purchase_id ORDER BY recorded_at)
)
SELECT CAST(date_trunc('month', sold_at) AS DATE) AS sales_month, CAST(date_trunc('month', recorded_at) AS DATE) AS booked_month,
       count(*) AS n_entries, CAST(sum(amount) AS BIGINT) AS amount_cents
FROM steps WHERE amount <> 0 GROUP BY 1, 2
"""

PUBLISH_ANONYMOUS_SALES_SQL = f"""
WITH {CURRENT},
bought AS (SELECT member_id, count(*) AS n, sum(cents) AS cents FROM ok GROUP BY 1),
known AS (
  SELECT member_id, year(birth_date) AS born, postcode,
         CASE WHEN lower(trim(gender)) IN ('female', 'f', 'femal') THEN 'Female'
              WHEN lower(trim(gender)) IN ('male', 'm') THEN 'Male' ELSE 'Unknown' END AS gender
  FROM members
),
one AS (
  SELECT *, count(*) OVER (PARTITION BY gender, born // 5, left(postcode, 2)) >= 10 AS fits FROM known
),
two AS (
  SELECT * REPLACE (count(*) OVER (PARTITION BY gender, born // 10, left(postcode, 1)) >= 10 AS fits) FROM one WHERE NOT fits
),
three AS (
  SELECT * REPLACE (count(*) OVER (PARTITION BY gender, born // 10) >= 10 AS fits) FROM two WHERE NOT fits
),
published AS (
  SELECT 1 AS level, member_id, gender, born // 5 * 5 AS birth_from, left(postcode, 2) AS area FROM one WHERE fits
  UNION ALL SELECT 2, member_id, gender, born // 10 * 10, left(postcode, 1) FROM two WHERE fits
  UNION ALL SELECT 3, member_id, gender, born // 10 * 10, NULL FROM three WHERE fits
)
SELECT level, gender, birth_from, area, count(*) AS n_members, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_purchases,
       CAST(coalesce(sum(cents), 0) AS BIGINT) AS revenue_cents
FROM published LEFT JOIN bought USING (member_id) GROUP BY 1, 2, 3, 4
"""

STREAM_ACCOUNT_TAKEOVER_ALERTS_SQL = """
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY recorded_at) AS rn FROM purchases
  ) WHERE rn = 1
),
changes AS (
  SELECT DISTINCT change_id, member_id, changed_at FROM member_updates
  WHERE op = 'update' AND (email IS NOT NULL OR phone IS NOT NULL OR address IS NOT NULL)
)
SELECT f.purchase_id, f.member_id, f.purchased_at, CAST(round(f.list_price * 100) AS BIGINT) AS price_cents,
       max(c.changed_at) AS last_changed_at, count(*) AS n_changes
FROM first f JOIN changes c ON f.member_id = c.member_id
 AND c.changed_at <= f.purchased_at AND c.changed_at >= f.purchased_at - INTERVAL 72 HOUR
WHERE f.online_order GROUP BY ALL
"""

REFERENCE_SQL = {
    "build_product_catalogue": BUILD_PRODUCT_CATALOGUE_SQL,
    "recommend_products": RECOMMEND_PRODUCTS_SQL,
    "segment_purchase_totals": SEGMENT_PURCHASE_TOTALS_SQL,
    "brand_revenue": BRAND_REVENUE_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "industry_monthly_revenue": INDUSTRY_MONTHLY_REVENUE_SQL,
    "members_without_purchases": MEMBERS_WITHOUT_PURCHASES_SQL,
    "offline_only_members": OFFLINE_ONLY_MEMBERS_SQL,
    "top_members_by_revenue": TOP_MEMBERS_BY_REVENUE_SQL,
    "revenue_concentration_deciles": REVENUE_CONCENTRATION_DECILES_SQL,
    "member_purchase_summary": MEMBER_PURCHASE_SUMMARY_SQL,
    "revenue_rollup_brand_line": REVENUE_ROLLUP_BRAND_LINE_SQL,
    "revenue_cube_gender_segment": REVENUE_CUBE_GENDER_SEGMENT_SQL,
    "repeat_buyer_rate_by_segment": REPEAT_BUYER_RATE_BY_SEGMENT_SQL,
    "state_revenue": STATE_REVENUE_SQL,
    "class_size_margin": CLASS_SIZE_MARGIN_SQL,
    "median_price_by_brand": MEDIAN_PRICE_BY_BRAND_SQL,
    "channel_by_brand": CHANNEL_BY_BRAND_SQL,
    "late_arrival_daily": LATE_ARRIVAL_DAILY_SQL,
    "cancellation_rate_by_brand": CANCELLATION_RATE_BY_BRAND_SQL,
    "brand_monthly_share": BRAND_MONTHLY_SHARE_SQL,
    "orphan_purchases": ORPHAN_PURCHASES_SQL,
    "member_lifetime_margin": MEMBER_LIFETIME_MARGIN_SQL,
    "running_spend": RUNNING_SPEND_SQL,
    "purchase_rank_in_member": PURCHASE_RANK_IN_MEMBER_SQL,
    "price_vs_member_range": PRICE_VS_MEMBER_RANGE_SQL,
    "purchase_gaps": PURCHASE_GAPS_SQL,
    "purchase_sessions": PURCHASE_SESSIONS_SQL,
    "session_basket_pairs": SESSION_BASKET_PAIRS_SQL,
    "purchase_interval_by_segment": PURCHASE_INTERVAL_BY_SEGMENT_SQL,
    "member_reactivations": MEMBER_REACTIVATIONS_SQL,
    "rolling_active_buyers": ROLLING_ACTIVE_BUYERS_SQL,
    "first_brand_per_member": FIRST_BRAND_PER_MEMBER_SQL,
    "monthly_cohort_retention": MONTHLY_COHORT_RETENTION_SQL,
    "brand_switching_matrix": BRAND_SWITCHING_MATRIX_SQL,
    "rfm_scores": RFM_SCORES_SQL,
    "brand_pair_affinity": BRAND_PAIR_AFFINITY_SQL,
    "age_band_counts": AGE_BAND_COUNTS_SQL,
    "online_share_by_age_band": ONLINE_SHARE_BY_AGE_BAND_SQL,
    "registrations_by_month": REGISTRATIONS_BY_MONTH_SQL,
    "time_to_first_purchase": TIME_TO_FIRST_PURCHASE_SQL,
    "email_domain_counts": EMAIL_DOMAIN_COUNTS_SQL,
    "job_title_counts": JOB_TITLE_COUNTS_SQL,
    "segment_mix_by_state": SEGMENT_MIX_BY_STATE_SQL,
    "member_localities": MEMBER_LOCALITIES_SQL,
    "state_postcode_mismatch": STATE_POSTCODE_MISMATCH_SQL,
    "interest_revenue": INTEREST_REVENUE_SQL,
    "post_revenue_journal": POST_REVENUE_JOURNAL_SQL,
    "publish_anonymous_sales": PUBLISH_ANONYMOUS_SALES_SQL,
    "stream_account_takeover_alerts": STREAM_ACCOUNT_TAKEOVER_ALERTS_SQL,
    "current_purchases": CURRENT_PURCHASES_SQL,
    "purchase_corrections": PURCHASE_CORRECTIONS_SQL,
    "resent_purchase_rows": RESENT_PURCHASE_ROWS_SQL,
    "purchase_quality_issues": PURCHASE_QUALITY_ISSUES_SQL,
    "enrich_purchases": ENRICH_PURCHASES_SQL,
    "purchases_as_of": PURCHASES_AS_OF_SQL,
    "export_purchases_by_month": EXPORT_PURCHASES_BY_MONTH_SQL,
    "member_quality_issues": MEMBER_QUALITY_ISSUES_SQL,
    "standardize_members": STANDARDIZE_MEMBERS_SQL,
    "duplicate_member_pairs": DUPLICATE_MEMBER_PAIRS_SQL,
    "similar_name_members": SIMILAR_NAME_MEMBERS_SQL,
}
