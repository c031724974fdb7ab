"""DuckDB restatement of the customer history, to test it against."""

from lottoflow.plans.star_sql import _EMAIL, star_sql

_DETAILS = "email, dateofbirth, familyname, givennames, address, city, federalstate, postalcode, sovereignstate, street"

CUSTOMER_HISTORY = star_sql(f"""
, counted AS (
  SELECT customernumber AS id, timestamp, customeremail AS email, * EXCLUDE (customernumber, timestamp, customeremail, datetime, site)
  FROM registrations_t
  WHERE regexp_full_match(customeremail, '{_EMAIL}') AND givennames IS NOT NULL AND familyname IS NOT NULL
    AND dateofbirth IS NOT NULL AND timestamp IS NOT NULL AND customernumber IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customernumber, timestamp ORDER BY
    {", ".join(f"{c} NULLS LAST" for c in _DETAILS.replace("email", "customeremail", 1).split(", "))}) = 1
), versions AS (
  SELECT * FROM counted WINDOW w AS (PARTITION BY id ORDER BY timestamp)
  QUALIFY row_number() OVER w = 1 OR row({_DETAILS}) IS DISTINCT FROM lag(row({_DETAILS})) OVER w
)
SELECT id, {_DETAILS}, timestamp AS valid_from, lead(timestamp) OVER (PARTITION BY id ORDER BY timestamp) AS valid_to FROM versions
""")
