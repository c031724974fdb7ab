"""Exact analytics restated as DuckDB SQL over the raw tables (test oracle).

Written the direct way (per-customer windows, correlated filters) so that they check
the distributed formulations of the Spark jobs independently.
"""

from __future__ import annotations

from lottoflow.plans.star_sql import _TIME, star_sql

_DAY = "CAST(make_timestamp(timestamp * 1000000) AS DATE)"
_AS_OF = 1580515200  # 2020-02-01 00:00:00 UTC

ACTIVE_CUSTOMERS_BY_MONTH = star_sql("""
SELECT year, month, count(DISTINCT customernumber) AS active_customers FROM kept_logins GROUP BY year, month
""")

LOGIN_RETENTION_COHORTS = star_sql("""
, act AS (SELECT DISTINCT customernumber, year * 12 + month - 1 AS mi FROM kept_logins),
coh AS (SELECT customernumber, min(mi) AS cmi FROM act GROUP BY customernumber),
sz AS (SELECT cmi, count(*) AS size FROM coh GROUP BY cmi)
SELECT CAST(cmi // 12 AS INTEGER) AS cohort_year, CAST(cmi % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(mi - cmi AS INTEGER) AS month_offset, count(*) AS active_customers, size AS cohort_size
FROM act JOIN coh USING (customernumber) JOIN sz USING (cmi)
GROUP BY cmi, mi - cmi, size
""")

HOURLY_LOGIN_PROFILE = star_sql("""
SELECT weekday, hour, count(*) AS logins, count(DISTINCT customernumber) AS customers
FROM kept_logins GROUP BY weekday, hour
""")

LOGIN_SESSIONS = star_sql("""
SELECT customernumber, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*) AS n_logins, count(DISTINCT website_id) AS n_websites
FROM (
  SELECT *, sum(st) OVER (PARTITION BY customernumber ORDER BY timestamp, website_id
                          ROWS UNBOUNDED PRECEDING) AS sid
  FROM (
    SELECT customernumber, timestamp, website_id,
           CASE WHEN lag(timestamp) OVER w IS NULL OR timestamp - lag(timestamp) OVER w > 1800 THEN 1 ELSE 0 END
             AS st
    FROM logins_f WINDOW w AS (PARTITION BY customernumber ORDER BY timestamp, website_id)
  )
) GROUP BY customernumber, sid
""")

DAILY_KPIS = star_sql(f"""
SELECT d.day, coalesce(l.n, 0) AS logins, coalesce(r.n, 0) AS registrations, coalesce(b.n, 0) AS bookings,
       CAST(coalesce(b.s, 0) AS DECIMAL(38,2)) AS billing, coalesce(a.n, 0) AS active_customers
FROM (SELECT {_DAY} AS day FROM kept_logins UNION SELECT {_DAY} FROM kept_registrations
      UNION SELECT {_DAY} FROM kept_bookings) d
LEFT JOIN (SELECT {_DAY} AS day, count(*) AS n FROM kept_logins GROUP BY 1) l USING (day)
LEFT JOIN (SELECT {_DAY} AS day, count(*) AS n FROM kept_registrations GROUP BY 1) r USING (day)
LEFT JOIN (SELECT {_DAY} AS day, count(*) AS n, sum(amount) AS s FROM kept_bookings GROUP BY 1) b USING (day)
LEFT JOIN (SELECT day, count(DISTINCT customernumber) AS n FROM (
             SELECT {_DAY} AS day, customernumber FROM kept_logins
             UNION ALL SELECT {_DAY}, customernumber FROM kept_bookings) GROUP BY day) a USING (day)
""")

MULTI_FEED_CUSTOMER_ACTIVITY = star_sql("""
SELECT c.customernumber, l.first_login, l.last_login, r.first_registration, b.first_booking, b.last_booking,
       c.customernumber IN (SELECT id FROM customers) AS registered
FROM (SELECT customernumber FROM logins_f UNION SELECT customernumber FROM registrations_f
      UNION SELECT customernumber FROM bookings_f) c
LEFT JOIN (SELECT customernumber, min(timestamp) AS first_login, max(timestamp) AS last_login
           FROM logins_f GROUP BY 1) l USING (customernumber)
LEFT JOIN (SELECT customernumber, min(timestamp) AS first_registration FROM registrations_f GROUP BY 1) r
  USING (customernumber)
LEFT JOIN (SELECT customernumber, min(timestamp) AS first_booking, max(timestamp) AS last_booking
           FROM bookings_f GROUP BY 1) b USING (customernumber)
""")

LOGIN_PURCHASE_CONVERSION = star_sql("""
SELECT w.name, v.year, v.month, count(*) AS visitors, count(b.customernumber) AS buyers,
       count(b.customernumber) / count(*) AS rate
FROM (SELECT DISTINCT website_id, year, month, customernumber FROM kept_logins) v
LEFT JOIN (SELECT DISTINCT website_id, year, month, customernumber FROM kept_bookings) b
  USING (website_id, year, month, customernumber)
JOIN websites w ON w.id = v.website_id
GROUP BY w.name, v.year, v.month
""")

MISSING_LOGINS = star_sql("""
, checked AS (
  SELECT website_id, make_timestamp(timestamp * 1000000) AS booked, EXISTS (
    SELECT 1 FROM logins_f l WHERE l.customernumber = b.customernumber AND l.website_id = b.website_id
      AND l.timestamp BETWEEN b.timestamp - 2592000 AND b.timestamp) AS explained
  FROM bookings_f b)
SELECT w.name, year(booked) AS year, month(booked) AS month, count(*) AS bookings,
       count(*) FILTER (NOT explained) AS unexplained, count(*) FILTER (NOT explained) / count(*) AS share
FROM checked c JOIN websites w ON w.id = c.website_id
GROUP BY ALL
""")

_SITE_MONTH = """
site_month AS (
  SELECT website_id, year, month, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS billing
  FROM kept_bookings GROUP BY website_id, year, month
)"""

BILLING_TREND_BY_SITE = star_sql(f""", {_SITE_MONTH}
SELECT w.name, regr_slope(CAST(billing AS DOUBLE), CAST(year * 12 + month - 1 AS DOUBLE)) AS slope,
       regr_intercept(CAST(billing AS DOUBLE), CAST(year * 12 + month - 1 AS DOUBLE)) AS intercept,
       count(*) AS n_months
FROM site_month s JOIN websites w ON w.id = s.website_id
GROUP BY w.name HAVING count(*) >= 2
""")

SITE_LOGIN_ANOMALIES = star_sql(f""", daily AS (
  SELECT website_id, {_DAY} AS day, count(*) AS c FROM kept_logins GROUP BY 1, 2
), spine AS (
  SELECT website_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM daily GROUP BY website_id
), full_days AS (
  SELECT s.website_id, s.day, coalesce(d.c, 0) AS c FROM spine s LEFT JOIN daily d USING (website_id, day)
), stats AS (
  SELECT *, avg(c) OVER w AS m, stddev_pop(c) OVER w AS s, count(c) OVER w AS k FROM full_days
  WINDOW w AS (PARTITION BY website_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT w.name, st.day, st.c AS logins, st.m AS baseline FROM stats st JOIN websites w ON w.id = st.website_id
WHERE st.k = 28 AND st.c > st.m + 3 * st.s AND st.c > 0
""")

SITE_SHARE_OF_BILLING = star_sql(f""", {_SITE_MONTH}
SELECT s.year, s.month, w.name, s.billing,
       CASE WHEN sum(s.billing) OVER (PARTITION BY s.year, s.month) <> 0
            THEN CAST(s.billing AS DOUBLE) / sum(s.billing) OVER (PARTITION BY s.year, s.month) END AS share
FROM site_month s JOIN websites w ON w.id = s.website_id
""")

PRODUCT_RANK_BY_MONTH = star_sql("""
SELECT year, month, CAST(rank AS INTEGER) AS rank, name, type, items_sold FROM (
  SELECT b.year, b.month, p.name, p.type, count(*) AS items_sold,
         row_number() OVER (PARTITION BY b.year, b.month ORDER BY count(*) DESC, p.name) AS rank
  FROM kept_bookings b JOIN products p ON p.id = b.product_id
  GROUP BY b.year, b.month, p.name, p.type
) WHERE rank <= 3
""")

ROLLING_30DAY_BILLING = star_sql(f""", daily AS (
  SELECT website_id, {_DAY} AS day, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS day_billing
  FROM kept_bookings GROUP BY 1, 2
)
SELECT w.name, d.day, d.day_billing,
       CAST(sum(d.day_billing) OVER (PARTITION BY d.website_id ORDER BY d.day
            RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS billing_30d
FROM daily d JOIN websites w ON w.id = d.website_id
""")

_REG_MONTH = """
reg_month AS (
  SELECT year, month, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS billing
  FROM kept_bookings WHERE customernumber IN (SELECT id FROM customers) GROUP BY year, month
)"""

CUMULATIVE_BILLING_BY_YEAR = star_sql(f""", {_REG_MONTH}
SELECT year, month, billing,
       CAST(sum(billing) OVER (PARTITION BY year ORDER BY month) AS DECIMAL(38,2)) AS year_to_date
FROM reg_month ORDER BY year, month
""")

YOY_BILLING_BY_MONTH = star_sql(f""", {_REG_MONTH}
SELECT a.year, a.month, a.billing, p.billing AS previous_year,
       CAST(a.billing - p.billing AS DECIMAL(38,2)) AS change,
       CASE WHEN p.billing <> 0 THEN CAST(a.billing - p.billing AS DOUBLE) / CAST(p.billing AS DOUBLE) END
         AS change_ratio
FROM reg_month a LEFT JOIN reg_month p ON p.year = a.year - 1 AND p.month = a.month
""")

FEE_RATIO_BY_PRODUCT = star_sql("""
SELECT p.name, p.type, count(*) AS bookings, CAST(coalesce(sum(t.amount), 0) AS DECIMAL(38,2)) AS amount,
       CAST(coalesce(sum(t.fee), 0) AS DECIMAL(38,2)) AS fee,
       CASE WHEN coalesce(sum(t.amount), 0) <> 0
            THEN CAST(coalesce(sum(t.fee), 0) AS DOUBLE) / CAST(sum(t.amount) AS DOUBLE) END AS fee_ratio
FROM bookings_f b JOIN tickets t ON t.id = b.ticket_id JOIN products p ON p.id = b.product_id
GROUP BY p.name, p.type
""")

PAYOUT_RATIO_BY_GAME = star_sql("""
SELECT p.name, CAST(coalesce(sum(t.amount), 0) AS DECIMAL(38,2)) AS stakes,
       CAST(coalesce(sum(t.winnings), 0) AS DECIMAL(38,2)) AS winnings,
       CASE WHEN coalesce(sum(t.amount), 0) <> 0
            THEN CAST(coalesce(sum(t.winnings), 0) AS DOUBLE) / CAST(sum(t.amount) AS DOUBLE) END AS payout_ratio,
       count(*) FILTER (WHERE t.winnings > 0) AS wins
FROM bookings_f b JOIN tickets t ON t.id = b.ticket_id JOIN products p ON p.id = b.product_id
WHERE p.type = 'instant_game'
GROUP BY p.name
""")

TICKETS_PER_ORDER = """
SELECT tickets, count(*) AS orders FROM (
  SELECT orderidentifier, count(DISTINCT ticketid) AS tickets FROM lottery_purchases
  WHERE orderidentifier IS NOT NULL AND ticketid IS NOT NULL GROUP BY orderidentifier
) GROUP BY tickets
"""

CUSTOMER_LIFETIME_VALUE = star_sql("""
SELECT customernumber, count(*) AS bookings, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount,
       make_timestamp(min(timestamp) * 1000000) AS first_booking,
       make_timestamp(max(timestamp) * 1000000) AS last_booking,
       count(DISTINCT product_id) AS n_products, count(DISTINCT website_id) AS n_websites
FROM bookings_f GROUP BY customernumber
""")

TOP_CUSTOMERS_BY_BILLING = star_sql("""
SELECT CAST(row_number() OVER (ORDER BY total_bill DESC, customernumber) AS INTEGER) AS rank,
       customernumber, total_bill
FROM (SELECT customernumber, CAST(sum(amount) AS DECIMAL(38,2)) AS total_bill FROM kept_bookings
      WHERE customernumber IN (SELECT id FROM customers) GROUP BY customernumber)
WHERE total_bill IS NOT NULL
ORDER BY rank LIMIT 100
""")

CUSTOMERS_WITHOUT_BOOKINGS = star_sql("""
SELECT id AS customernumber, email FROM customers WHERE id NOT IN (SELECT customernumber FROM bookings_f)
""")

ORPHAN_BOOKINGS = star_sql("""
SELECT customernumber, count(*) AS bookings, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount
FROM bookings_f WHERE customernumber NOT IN (SELECT id FROM customers) GROUP BY customernumber
""")

DAYS_TO_FIRST_BOOKING = star_sql("""
SELECT c.id AS customernumber, r.registered, b.first_booking,
       CAST(floor((b.first_booking - r.registered) / 86400) AS INTEGER) AS days
FROM customers c
LEFT JOIN (SELECT customernumber, min(timestamp) AS registered FROM registrations_f GROUP BY 1) r
  ON r.customernumber = c.id
LEFT JOIN (SELECT customernumber, min(timestamp) AS first_booking FROM bookings_f GROUP BY 1) b
  ON b.customernumber = c.id
""")

REGISTRATION_CONVERSION = star_sql("""
, reg AS (
  SELECT c.id, min(r.timestamp) AS registered FROM customers c JOIN registrations_f r ON r.customernumber = c.id
  GROUP BY c.id
)
SELECT CAST(year(make_timestamp(registered * 1000000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(registered * 1000000)) AS INTEGER) AS month,
       count(*) AS registered_customers,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM bookings_f b WHERE b.customernumber = reg.id
                                      AND b.timestamp >= reg.registered
                                      AND b.timestamp < reg.registered + 30 * 86400)) AS converted,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM bookings_f b WHERE b.customernumber = reg.id
                                      AND b.timestamp >= reg.registered
                                      AND b.timestamp < reg.registered + 30 * 86400)) / count(*) AS rate
FROM reg GROUP BY 1, 2
""")

MULTI_SITE_CUSTOMERS = star_sql("""
SELECT customernumber, count(DISTINCT website_id) AS n_websites, count(*) AS n_logins
FROM logins_f GROUP BY customernumber HAVING count(DISTINCT website_id) >= 2
""")

AGE_BAND_BILLING = star_sql(f"""
, aged AS (
  SELECT b.year, b.amount, year(bt) - year(dob)
           - CASE WHEN strftime(bt, '%m%d') < strftime(dob, '%m%d') THEN 1 ELSE 0 END AS age
  FROM (SELECT b.*, make_timestamp(b.timestamp * 1000000) AS bt FROM kept_bookings b) b
  JOIN (SELECT id, CASE WHEN regexp_full_match(dateofbirth, '{_TIME}')
                        THEN try_strptime(substr(dateofbirth, 1, 19), '%Y-%m-%d %H:%M:%S') END AS dob
        FROM customers) c ON c.id = b.customernumber
)
SELECT year,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34'
            WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS band,
       count(*) AS bookings, CAST(sum(amount) AS DECIMAL(38,2)) AS total_bill
FROM aged GROUP BY 1, 2
""")

INACTIVE_CUSTOMERS = star_sql(f"""
SELECT c.id AS customernumber, max(l.timestamp) AS last_login
FROM customers c LEFT JOIN logins_f l ON l.customernumber = c.id AND l.timestamp < {_AS_OF}
GROUP BY c.id
HAVING max(l.timestamp) IS NULL OR max(l.timestamp) < {_AS_OF} - 90 * 86400
""")

RFM_SCORES = star_sql(f"""
, base AS (
  SELECT customernumber, CAST(floor(({_AS_OF} - max(timestamp)) / 86400) AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS monetary
  FROM bookings_f WHERE timestamp < {_AS_OF} AND customernumber IN (SELECT id FROM customers)
  GROUP BY customernumber
)
SELECT customernumber, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / (SELECT count(*) FROM base))
            AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / (SELECT count(*) FROM base)) AS INTEGER)
         AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / (SELECT count(*) FROM base)) AS INTEGER)
         AS m_score
FROM base
""")

LOGIN_TREND_BY_SITE = star_sql("""
SELECT w.name, regr_slope(CAST(n AS DOUBLE), CAST(year * 12 + month - 1 AS DOUBLE)) AS slope,
       regr_intercept(CAST(n AS DOUBLE), CAST(year * 12 + month - 1 AS DOUBLE)) AS intercept,
       count(*) AS n_months
FROM (SELECT website_id, year, month, count(*) AS n FROM kept_logins GROUP BY 1, 2, 3) m
JOIN websites w ON w.id = m.website_id
GROUP BY w.name HAVING count(*) >= 2
""")
