"""The reports restated as DuckDB SQL over the raw feed tables (test oracle)."""

from __future__ import annotations

from lottoflow.plans.star_sql import star_sql

REPORT_BILLING_BY_YEAR = star_sql("""
SELECT year, CAST(sum(amount) AS DECIMAL(38,2)) AS total_bill
FROM kept_bookings WHERE customernumber IN (SELECT id FROM customers)
GROUP BY year
""")

REPORT_BILLING_BY_MONTH = star_sql("""
SELECT year || '-' || month AS year_month, CAST(sum(amount) AS DECIMAL(38,2)) AS total_bill
FROM kept_bookings WHERE customernumber IN (SELECT id FROM customers)
GROUP BY year, month ORDER BY year, month
""")

REPORT_BILLING_MONTHLY_DIFF = star_sql("""
SELECT year || '-' || month AS year_month,
       CAST(total - lag(total) OVER (ORDER BY year, month) AS DECIMAL(38,2)) AS monthly_diff
FROM (SELECT year, month, sum(amount) AS total FROM kept_bookings GROUP BY year, month)
ORDER BY year, month
""")

REPORT_ITEMS_BY_TYPE_MONTH = star_sql("""
SELECT p.type, b.month, count(*) AS items_sold
FROM kept_bookings b JOIN products p ON b.product_id = p.id
GROUP BY p.type, b.month
""")

REPORT_ITEMS_BY_TYPE_YEAR_MONTH = star_sql("""
SELECT p.type, b.year, b.month, count(*) AS items_sold
FROM kept_bookings b JOIN products p ON b.product_id = p.id
GROUP BY p.type, b.year, b.month
""")

REPORT_LOGINS_BY_SITE_MONTH = star_sql("""
SELECT w.name, l.year || '-' || l.month AS year_month, count(*) AS num_access
FROM kept_logins l JOIN websites w ON l.website_id = w.id
GROUP BY w.name, l.year, l.month
""")

REPORT_REGISTRATIONS_BY_SITE_WEEKDAY = star_sql("""
SELECT w.name, r.weekday, count(*) AS num_registrations
FROM kept_registrations r JOIN websites w ON r.website_id = w.id
GROUP BY w.name, r.weekday
""")

REPORT_REGISTRATIONS_BY_LOCATION = star_sql("""
SELECT r.year, r.month, c.federalstate, count(*) AS num_registrations
FROM kept_registrations r JOIN customers c ON r.customernumber = c.id
GROUP BY r.year, r.month, c.federalstate
""")

REGISTRATIONS_BY_COUNTRY_MONTH = star_sql("""
SELECT r.year, r.month, c.sovereignstate, count(*) AS num_registrations
FROM kept_registrations r JOIN customers c ON r.customernumber = c.id
GROUP BY r.year, r.month, c.sovereignstate
""")

PIVOT_ITEMS_BY_TYPE = star_sql("""
SELECT b.month, count(*) FILTER (WHERE p.type = 'instant_game') AS instant_games
FROM kept_bookings b JOIN products p ON b.product_id = p.id
GROUP BY b.month ORDER BY b.month
""")

PIVOT_LOGINS_BY_SITE = star_sql("""
SELECT l.year || '-' || l.month AS year_month,
       count(*) FILTER (WHERE w.name = 'websiteA') AS "websiteA",
       count(*) FILTER (WHERE w.name = 'websiteB') AS "websiteB",
       count(*) FILTER (WHERE w.name = 'websiteC') AS "websiteC",
       count(*) FILTER (WHERE w.name = 'websiteD') AS "websiteD"
FROM kept_logins l JOIN websites w ON l.website_id = w.id
GROUP BY l.year, l.month ORDER BY l.year, l.month
""")

PIVOT_REGISTRATIONS_BY_WEEKDAY = star_sql("""
SELECT d.weekday,
       count(r.website_id) FILTER (WHERE w.name = 'websiteE') AS "websiteE",
       count(r.website_id) FILTER (WHERE w.name = 'websiteF') AS "websiteF",
       count(r.website_id) FILTER (WHERE w.name = 'websiteG') AS "websiteG",
       count(r.website_id) FILTER (WHERE w.name = 'websiteH') AS "websiteH"
FROM (SELECT unnest(['Mon','Tue','Wed','Thu','Fri','Sat','Sun']) AS weekday,
             unnest([1,2,3,4,5,6,7]) AS pos) d
LEFT JOIN kept_registrations r ON r.weekday = d.weekday
LEFT JOIN websites w ON r.website_id = w.id
GROUP BY d.weekday, d.pos ORDER BY d.pos
""")

BILLING_BY_PRODUCT_TYPE_MONTH = star_sql("""
SELECT p.type, b.year, b.month, count(*) AS bookings, CAST(sum(b.amount) AS DECIMAL(38,2)) AS total_bill
FROM kept_bookings b JOIN products p ON b.product_id = p.id
WHERE b.customernumber IN (SELECT id FROM customers)
GROUP BY p.type, b.year, b.month
""")

BILLING_BY_CURRENCY_MONTH = star_sql("""
SELECT currency, year, month, count(*) AS bookings, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount
FROM kept_bookings GROUP BY currency, year, month
""")

RECONCILE_PURCHASES = star_sql("""
, delivered AS (
  SELECT 'lottery' AS feed, timestamp, amountineur AS amount, ticketid IS NOT NULL AND customernumber IS NOT NULL
    AND site IS NOT NULL AND game IS NOT NULL AND timestamp IS NOT NULL AS valid FROM lottery_t
  UNION ALL
  SELECT 'instant', timestamp, priceineur, ticketexternalid IS NOT NULL AND aggregationkey IS NOT NULL
    AND customernumber IS NOT NULL AND site IS NOT NULL AND gamename IS NOT NULL AND timestamp IS NOT NULL FROM instant_t
), tagged AS (
  SELECT 'lottery' AS feed, * FROM lottery_b UNION ALL SELECT 'instant', * FROM instant_b
), booked AS (
  SELECT * FROM tagged QUALIFY row_number() OVER (PARTITION BY customernumber, site, timestamp, ticket_id
    ORDER BY game NULLS LAST, currency NULLS LAST, amount NULLS LAST, feed) = 1
), parts AS (
  SELECT feed, timestamp, 'booked' AS outcome, 1 AS n, amount FROM booked
  UNION ALL SELECT feed, timestamp, 'repeated', -1, -amount FROM booked
  UNION ALL SELECT feed, timestamp, CASE WHEN valid THEN 'repeated' ELSE 'rejected' END, 1, amount FROM delivered
)
SELECT feed, year(make_timestamp(timestamp * 1000000)) || '-' || month(make_timestamp(timestamp * 1000000)) AS year_month,
  outcome, CAST(sum(n) AS BIGINT) AS n_rows, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount
FROM parts GROUP BY ALL HAVING sum(n) > 0
""")

BOOKING_DETAILS = star_sql("""
SELECT b.customernumber, w.name AS site, b.timestamp, b.ticket_id, p.name AS product, p.type, b.currency, b.amount, c.email, t.fee
FROM bookings_f b JOIN websites w ON b.website_id = w.id JOIN products p ON b.product_id = p.id
LEFT JOIN customers c ON b.customernumber = c.id LEFT JOIN tickets t ON b.ticket_id = t.id
""")
