"""The star-schema rules restated as DuckDB SQL over the raw feed tables.

These statements are an independent second implementation used to test the Spark
jobs: tests register the four raw tables as DuckDB views under their stored names
(customer_logins, customer_registrations, lottery_purchases, instant_purchases),
run a statement and compare its rows with the Spark result. Fact ids are hashes that
DuckDB cannot reproduce, so the SQL facts leave the id out.
"""

from __future__ import annotations

_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,7})?"
_EMAIL = r"[a-z0-9]+[\._]?[a-z0-9]+[@]\w+[.]\w{2,3}"
_MONEY = r"-?[0-9]+(\.[0-9]{1,2})?"
_UP = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LO = "abcdefghijklmnopqrstuvwxyz"


def _dt(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{_TIME}') "
        f"THEN try_strptime(substr({col}, 1, 19), '%Y-%m-%d %H:%M:%S') END"
    )


def _money(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_MONEY}') THEN TRY_CAST({col} AS DECIMAL(18,2)) END"


FLOOR = 1514808000

# Typed feeds, dimensions and facts as common table expressions.
STAR_CTES = f"""
WITH
logins_t AS (
  SELECT dt AS datetime, CAST(epoch(dt) AS BIGINT) AS timestamp, site,
         CASE WHEN regexp_full_match(customernumber, '[0-9]{{1,18}}') THEN CAST(customernumber AS BIGINT) END
           AS customernumber
  FROM (SELECT {_dt('timestamp')} AS dt, * EXCLUDE (timestamp) FROM customer_logins)
),
registrations_t AS (
  SELECT dt AS datetime, CAST(epoch(dt) AS BIGINT) AS timestamp, site, customeremail, dateofbirth,
         familyname, givennames, primaryaddress_addressline AS address, primaryaddress_city AS city,
         primaryaddress_federalstate AS federalstate, primaryaddress_postalcode AS postalcode,
         primaryaddress_sovereignstate AS sovereignstate, primaryaddress_street AS street,
         CAST(customernumber AS BIGINT) AS customernumber
  FROM (SELECT {_dt('timestamp')} AS dt, * EXCLUDE (timestamp) FROM customer_registrations)
),
lottery_t AS (
  SELECT CAST(timestampunix AS BIGINT) AS timestamp, site, CAST(customernumber AS BIGINT) AS customernumber,
         currency, CAST(CAST(amountincents AS DECIMAL(20,0)) / 100 AS DECIMAL(18,2)) AS amountineur,
         CAST(CAST(feeamountincents AS DECIMAL(20,0)) / 100 AS DECIMAL(18,2)) AS feeineur,
         CAST(NULL AS DECIMAL(18,2)) AS winningsineur, game, orderidentifier, ticketid, betindex, discount
  FROM lottery_purchases
),
instant_t AS (
  SELECT dt AS datetime, CAST(epoch(dt) AS BIGINT) AS timestamp, sitetid AS site,
         CAST(customernumber AS BIGINT) AS customernumber, currency, gamename,
         {_money('priceineur')} AS priceineur, {_money('feeineur')} AS feeineur,
         {_money('winningsineur')} AS winningsineur, ticketexternalid, aggregationkey
  FROM (SELECT {_dt('timestamp')} AS dt, * EXCLUDE (timestamp) FROM instant_purchases)
),
customers AS (
  SELECT customernumber AS id, customeremail AS email, dateofbirth, familyname, givennames, address, city,
         federalstate, postalcode, sovereignstate, street
  FROM registrations_t
  WHERE customernumber IS NOT NULL AND customeremail IS NOT NULL AND regexp_full_match(customeremail, '{_EMAIL}')
    AND givennames IS NOT NULL AND familyname IS NOT NULL AND dateofbirth IS NOT NULL AND timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customernumber ORDER BY timestamp NULLS LAST,
    customeremail NULLS LAST, dateofbirth NULLS LAST, familyname NULLS LAST, givennames NULLS LAST,
    address NULLS LAST, city NULLS LAST, federalstate NULLS LAST, postalcode NULLS LAST,
    sovereignstate NULLS LAST, street NULLS LAST, site NULLS LAST) = 1
),
site_names AS (
  SELECT site AS name FROM logins_t UNION SELECT site FROM registrations_t
  UNION SELECT site FROM lottery_t UNION SELECT site FROM instant_t
),
websites AS (
  SELECT CAST(row_number() OVER (ORDER BY name) - 1 AS BIGINT) AS id, name
  FROM site_names WHERE name IS NOT NULL
),
product_names AS (
  SELECT translate(game, '{_UP}', '{_LO}') AS name, 1 AS is_lottery FROM lottery_t WHERE game IS NOT NULL
  UNION ALL
  SELECT translate(gamename, '{_UP}', '{_LO}'), 0 FROM instant_t WHERE gamename IS NOT NULL
),
products AS (
  SELECT CAST(row_number() OVER (ORDER BY name) - 1 AS BIGINT) AS id, name,
         CASE WHEN max(is_lottery) = 1 THEN 'lottery_game' ELSE 'instant_game' END AS type
  FROM product_names GROUP BY name
),
ticket_rows AS (
  SELECT ticketid AS id, timestamp, amountineur AS amount, feeineur AS fee, winningsineur AS winnings
  FROM lottery_t
  WHERE timestamp IS NOT NULL AND site IS NOT NULL AND customernumber IS NOT NULL AND game IS NOT NULL
    AND orderidentifier IS NOT NULL AND ticketid IS NOT NULL AND amountineur IS NOT NULL AND feeineur IS NOT NULL
  UNION ALL
  SELECT ticketexternalid || aggregationkey, timestamp, priceineur, feeineur, winningsineur
  FROM instant_t
  WHERE timestamp IS NOT NULL AND site IS NOT NULL AND customernumber IS NOT NULL AND gamename IS NOT NULL
    AND ticketexternalid IS NOT NULL AND aggregationkey IS NOT NULL AND priceineur IS NOT NULL
    AND feeineur IS NOT NULL
),
tickets AS (
  SELECT id, amount, fee, winnings FROM ticket_rows
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp NULLS LAST, amount NULLS LAST,
    fee NULLS LAST, winnings NULLS LAST) = 1
),
event_seconds AS (
  SELECT timestamp FROM logins_t UNION SELECT timestamp FROM registrations_t
  UNION SELECT timestamp FROM lottery_t UNION SELECT timestamp FROM instant_t
),
times AS (
  SELECT timestamp, CAST(hour(ts) AS INTEGER) AS hour, CAST(day(ts) AS INTEGER) AS day,
         CAST(weekofyear(ts) AS INTEGER) AS week, CAST(month(ts) AS INTEGER) AS month,
         CAST(year(ts) AS INTEGER) AS year, strftime(ts, '%a') AS weekday
  FROM (SELECT timestamp, make_timestamp(timestamp * 1000000) AS ts FROM event_seconds
        WHERE timestamp >= {FLOOR} AND timestamp <= 253402300799)
),
registrations_f AS (
  SELECT DISTINCT r.customernumber, w.id AS website_id, r.timestamp
  FROM registrations_t r JOIN websites w ON r.site = w.name
  WHERE r.customernumber IS NOT NULL AND r.timestamp IS NOT NULL
),
logins_f AS (
  SELECT DISTINCT l.customernumber, w.id AS website_id, l.timestamp
  FROM logins_t l JOIN websites w ON l.site = w.name
  WHERE l.customernumber IS NOT NULL AND l.timestamp IS NOT NULL
),
lottery_b AS (
  SELECT customernumber, site, timestamp, ticketid AS ticket_id, game, currency, amountineur AS amount
  FROM lottery_t
  WHERE ticketid IS NOT NULL AND customernumber IS NOT NULL AND site IS NOT NULL AND game IS NOT NULL
    AND timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticketid ORDER BY timestamp NULLS LAST, site NULLS LAST,
    customernumber NULLS LAST, currency NULLS LAST, amountineur NULLS LAST, feeineur NULLS LAST,
    game NULLS LAST, orderidentifier NULLS LAST, betindex NULLS LAST, discount NULLS LAST) = 1
),
instant_b AS (
  SELECT customernumber, site, timestamp, ticketexternalid || aggregationkey AS ticket_id, gamename AS game,
         currency, priceineur AS amount
  FROM instant_t
  WHERE ticketexternalid IS NOT NULL AND aggregationkey IS NOT NULL AND customernumber IS NOT NULL
    AND site IS NOT NULL AND gamename IS NOT NULL AND timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticketexternalid, aggregationkey ORDER BY timestamp NULLS LAST,
    site NULLS LAST, customernumber NULLS LAST, currency NULLS LAST, gamename NULLS LAST,
    priceineur NULLS LAST, feeineur NULLS LAST, winningsineur NULLS LAST) = 1
),
stacked_b AS (
  SELECT * FROM lottery_b UNION ALL SELECT * FROM instant_b
),
bookings_f AS (
  SELECT s.customernumber, w.id AS website_id, s.timestamp, s.ticket_id, p.id AS product_id, s.currency, s.amount
  FROM (SELECT * FROM stacked_b
        QUALIFY row_number() OVER (PARTITION BY customernumber, site, timestamp, ticket_id
          ORDER BY game NULLS LAST, currency NULLS LAST, amount NULLS LAST) = 1) s
  JOIN websites w ON s.site = w.name
  JOIN products p ON translate(s.game, '{_UP}', '{_LO}') = p.name
),
kept_bookings AS (
  SELECT b.*, t.year, t.month, t.day, t.hour, t.weekday FROM bookings_f b JOIN times t USING (timestamp)
),
kept_logins AS (
  SELECT f.*, t.year, t.month, t.day, t.hour, t.weekday FROM logins_f f JOIN times t USING (timestamp)
),
kept_registrations AS (
  SELECT f.*, t.year, t.month, t.day, t.hour, t.weekday FROM registrations_f f JOIN times t USING (timestamp)
)
"""


def star_sql(select: str) -> str:
    """A complete statement: the star CTEs followed by ``select``."""
    return STAR_CTES + select


CONFORM_LOGINS = star_sql("SELECT datetime, timestamp, site, customernumber FROM logins_t")
CONFORM_REGISTRATIONS = star_sql("SELECT * FROM registrations_t")
CONFORM_LOTTERY = star_sql(
    "SELECT timestamp, to_timestamp(timestamp) AS datetime, * EXCLUDE (timestamp) FROM lottery_t"
)
CONFORM_INSTANT = star_sql("SELECT * FROM instant_t")
DIM_CUSTOMERS = star_sql("SELECT * FROM customers")
DIM_WEBSITES = star_sql("SELECT * FROM websites")
DIM_TICKETS = star_sql("SELECT * FROM tickets")
DIM_PRODUCTS = star_sql("SELECT * FROM products")
DIM_TIMES = star_sql("SELECT * FROM times")
FACT_REGISTRATIONS = star_sql("SELECT * FROM registrations_f")
FACT_LOGINS = star_sql("SELECT * FROM logins_f")
FACT_BOOKINGS = star_sql("SELECT * FROM bookings_f")
