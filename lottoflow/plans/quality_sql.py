"""The raw-feed quality checks restated as DuckDB SQL over the raw tables (test oracle)."""

from __future__ import annotations

from lottoflow.plans.star_sql import _EMAIL, star_sql

_PLAIN = r"-?[0-9]+(\.[0-9]+)?"


def _nulls(feed: str, table: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{feed}' AS feed, 'nulls' AS check, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n "
        f"FROM {table}"
        for c in cols
    )


DQ_SHAPE = """
SELECT 'logins' AS feed, 'rows' AS check, '*' AS column_name, count(*) AS n FROM customer_logins
UNION ALL SELECT 'logins', 'columns', '*', 3
UNION ALL SELECT 'registrations', 'rows', '*', count(*) FROM customer_registrations
UNION ALL SELECT 'registrations', 'columns', '*', 14
UNION ALL SELECT 'lottery', 'rows', '*', count(*) FROM lottery_purchases
UNION ALL SELECT 'lottery', 'columns', '*', 12
UNION ALL SELECT 'instant', 'rows', '*', count(*) FROM instant_purchases
UNION ALL SELECT 'instant', 'columns', '*', 10
"""

DQ_NULL_COUNTS = " UNION ALL ".join(
    [
        _nulls("logins", "customer_logins", ["timestamp", "site", "customernumber"]),
        _nulls("registrations", "customer_registrations",
               ["timestamp", "site", "customeremail", "familyname", "givennames", "customernumber", "dateofbirth"]),
        _nulls("instant", "instant_purchases",
               ["timestamp", "sitetid", "customernumber", "gamename", "priceineur", "feeineur", "ticketexternalid"]),
        _nulls("lottery", "lottery_purchases",
               ["timestampunix", "site", "customernumber", "amountincents", "feeamountincents", "game",
                "orderidentifier", "ticketid"]),
    ]
)

DQ_NUMERIC_SITES = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, 'numeric_sites' AS check, '{col}' AS column_name, "
    f"count(DISTINCT {col}) FILTER (WHERE regexp_full_match({col}, '[0-9]+')) AS n FROM {table}"
    for feed, table, col in [
        ("logins", "customer_logins", "site"),
        ("registrations", "customer_registrations", "site"),
        ("lottery", "lottery_purchases", "site"),
        ("instant", "instant_purchases", "sitetid"),
    ]
)

DQ_NONNUMERIC_IDS = """
SELECT 'logins' AS feed, 'nonnumeric_ids' AS check, 'customernumber' AS column_name,
       count(DISTINCT customernumber) FILTER (WHERE NOT regexp_full_match(customernumber, '[0-9]*')) AS n
FROM customer_logins
"""

DQ_INVALID_EMAILS = f"""
SELECT 'registrations' AS feed, 'invalid_emails' AS check, 'customeremail' AS column_name,
       count(*) FILTER (WHERE customeremail IS NOT NULL AND NOT regexp_full_match(customeremail, '{_EMAIL}')) AS n
FROM customer_registrations
"""

DQ_DUPLICATE_COUNT = """
SELECT 'registrations' AS feed, 'duplicates' AS check, 'customernumber' AS column_name,
       count(*) - count(DISTINCT customernumber)
         - CASE WHEN count(*) FILTER (WHERE customernumber IS NULL) > 0 THEN 1 ELSE 0 END AS n
FROM customer_registrations
"""

DQ_NEGATIVE_VALUES = " UNION ALL ".join(
    [
        f"SELECT 'lottery' AS feed, 'negative' AS check, '{c}' AS column_name, count(*) FILTER (WHERE {c} < 0) AS n "
        f"FROM lottery_purchases"
        for c in ["amountincents", "feeamountincents", "paymentamountincents"]
    ]
    + [
        f"SELECT 'instant', 'negative', '{c}', count(*) FILTER (WHERE regexp_full_match({c}, '{_PLAIN}') "
        f"AND TRY_CAST({c} AS DOUBLE) < 0) FROM instant_purchases"
        for c in ["priceineur", "feeineur", "winningsineur"]
    ]
)

DUPLICATE_KEYS = """
SELECT feed, key_value, count(*) AS n FROM (
  SELECT 'registrations' AS feed, CAST(customernumber AS VARCHAR) AS key_value FROM customer_registrations
  WHERE customernumber IS NOT NULL
  UNION ALL SELECT 'lottery', ticketid FROM lottery_purchases WHERE ticketid IS NOT NULL
  UNION ALL SELECT 'instant', ticketexternalid || '|' || aggregationkey FROM instant_purchases
  WHERE ticketexternalid IS NOT NULL AND aggregationkey IS NOT NULL
) GROUP BY feed, key_value HAVING count(*) > 1
"""

TICKET_ID_COLLISIONS = """
SELECT ticket_id, count(*) AS n_sources FROM (
  SELECT DISTINCT 'lottery' AS f, ticketid AS a, NULL AS b, ticketid AS ticket_id FROM lottery_purchases
  WHERE ticketid IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'instant', ticketexternalid, aggregationkey, ticketexternalid || aggregationkey
  FROM instant_purchases WHERE ticketexternalid IS NOT NULL AND aggregationkey IS NOT NULL
) GROUP BY ticket_id HAVING count(*) >= 2
"""

PREVIEW_FEED = """
SELECT timestamp, site, customernumber FROM customer_logins
ORDER BY timestamp NULLS FIRST, site NULLS FIRST, customernumber NULLS FIRST LIMIT 10
"""


def _reasons(rules: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in rules)
    return f"list_sort(list_filter([{items}], lambda x: x IS NOT NULL))"


def _record(cols: list[str]) -> str:
    return "concat_ws(';', " + ", ".join(f"coalesce(CAST(\"{c}\" AS VARCHAR), '')" for c in cols) + ")"


_LOGIN_COLS = ["timestamp", "site", "customernumber"]
_REG_COLS = ["timestamp", "site", "customeremail", "dateofbirth", "familyname", "givennames",
             "primaryaddress_addressline", "primaryaddress_city", "primaryaddress_federalstate",
             "primaryaddress_postalcode", "primaryaddress_sovereignstate", "primaryaddress_street",
             "registrationdate", "customernumber"]
_LOT_COLS = ["timestampunix", "site", "customernumber", "currency", "amountincents", "feeamountincents", "game",
             "orderidentifier", "paymentamountincents", "ticketid", "betindex", "discount"]
_INS_COLS = ["timestamp", "sitetid", "customernumber", "currency", "gamename", "priceineur", "feeineur",
             "winningsineur", "ticketexternalid", "aggregationkey"]

_COMMON = [("time", "t.timestamp IS NULL"), ("site", "t.site IS NULL"), ("customer", "t.customernumber IS NULL")]

def _typed_sql(feed: str) -> str:
    """Raw rows with their record text and typed columns, one row per raw row."""
    if feed == "logins":
        return f"""SELECT {_record(_LOGIN_COLS)} AS record,
          CAST(epoch(CASE WHEN regexp_full_match(timestamp, '{_time()}')
            THEN try_strptime(substr(timestamp, 1, 19), '%Y-%m-%d %H:%M:%S') END) AS BIGINT) AS timestamp,
          site,
          CASE WHEN regexp_full_match(customernumber, '[0-9]{{1,18}}') THEN CAST(customernumber AS BIGINT) END
            AS customernumber
          FROM customer_logins"""
    if feed == "registrations":
        return f"""SELECT {_record(_REG_COLS)} AS record,
          CAST(epoch(CASE WHEN regexp_full_match(timestamp, '{_time()}')
            THEN try_strptime(substr(timestamp, 1, 19), '%Y-%m-%d %H:%M:%S') END) AS BIGINT) AS timestamp,
          site, customernumber, customeremail, familyname, givennames, dateofbirth
          FROM customer_registrations"""
    if feed == "lottery":
        return f"""SELECT {_record(_LOT_COLS)} AS record, timestampunix AS timestamp, site, customernumber, game,
          ticketid, orderidentifier, amountincents AS amount, feeamountincents AS fee
          FROM lottery_purchases"""
    return f"""SELECT {_record(_INS_COLS)} AS record,
          CAST(epoch(CASE WHEN regexp_full_match(timestamp, '{_time()}')
            THEN try_strptime(substr(timestamp, 1, 19), '%Y-%m-%d %H:%M:%S') END) AS BIGINT) AS timestamp,
          sitetid AS site, customernumber, gamename, ticketexternalid, aggregationkey,
          CASE WHEN regexp_full_match(priceineur, '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN priceineur END AS amount,
          CASE WHEN regexp_full_match(feeineur, '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN feeineur END AS fee
          FROM instant_purchases"""


def _time() -> str:
    from lottoflow.plans.star_sql import _TIME

    return _TIME


_RULES = {
    "logins": _COMMON,
    "registrations": _COMMON
    + [
        ("email", f"t.customeremail IS NULL OR NOT regexp_full_match(t.customeremail, '{_EMAIL}')"),
        ("name", "t.familyname IS NULL OR t.givennames IS NULL"),
        ("birth", "t.dateofbirth IS NULL"),
    ],
    "lottery": _COMMON
    + [
        ("game", "t.game IS NULL"),
        ("ticket", "t.ticketid IS NULL"),
        ("order", "t.orderidentifier IS NULL"),
        ("amount", "t.amount IS NULL OR t.fee IS NULL"),
    ],
    "instant": _COMMON
    + [
        ("game", "t.gamename IS NULL"),
        ("ticket", "t.ticketexternalid IS NULL OR t.aggregationkey IS NULL"),
        ("amount", "t.amount IS NULL OR t.fee IS NULL"),
    ],
}

QUARANTINE_FEEDS = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, record, len(reasons) = 0 AS accepted, reasons FROM "
    f"(SELECT t.record, {_reasons(rules)} AS reasons FROM ({_typed_sql(feed)}) t)"
    for feed, rules in _RULES.items()
)

PROFILE_FEEDS = " UNION ALL ".join(
    f"SELECT * FROM ({q})"
    for q in [DQ_SHAPE, DQ_NULL_COUNTS, DQ_NUMERIC_SITES, DQ_NONNUMERIC_IDS, DQ_INVALID_EMAILS, DQ_DUPLICATE_COUNT,
              DQ_NEGATIVE_VALUES]
)

_PK = [("customers", "id"), ("websites", "id"), ("tickets", "id"), ("products", "id"), ("times", "timestamp")]
_FACT_KEYS = {
    "registrations": "customernumber, website_id, timestamp",
    "logins": "customernumber, website_id, timestamp",
    "bookings": "customernumber, website_id, timestamp, ticket_id",
}
_FK = {
    "registrations": [("customernumber", "customers", "id"), ("website_id", "websites", "id"),
                      ("timestamp", "times", "timestamp")],
    "logins": [("customernumber", "customers", "id"), ("website_id", "websites", "id"),
               ("timestamp", "times", "timestamp")],
    "bookings": [("customernumber", "customers", "id"), ("website_id", "websites", "id"),
                 ("timestamp", "times", "timestamp"), ("ticket_id", "tickets", "id"),
                 ("product_id", "products", "id")],
}
_FACT_CTE = {"registrations": "registrations_f", "logins": "logins_f", "bookings": "bookings_f"}


def _audit() -> str:
    parts = []
    for table, key in _PK:
        parts.append(
            f"SELECT '{table}' AS table_name, 'primary_key' AS kind, '{key}' AS column_name, "
            f"CAST(coalesce(sum(CASE WHEN k IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations "
            f"FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY {key})"
        )
    for table, keys in _FACT_KEYS.items():
        # Fact ids are a function of the natural key, so shared ids mean shared keys.
        parts.append(
            f"SELECT '{table}', 'primary_key', 'id', "
            f"CAST(coalesce(sum(CASE WHEN n > 1 THEN n ELSE 0 END), 0) AS BIGINT) "
            f"FROM (SELECT count(*) AS n FROM {_FACT_CTE[table]} GROUP BY {keys})"
        )
    for table, fks in _FK.items():
        f = _FACT_CTE[table]
        for col, parent, pkey in fks:
            parts.append(
                f"SELECT '{table}', 'foreign_key', '{col}', CAST(count(*) AS BIGINT) FROM {f} c "
                f"WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {pkey} FROM {parent} WHERE {pkey} IS NOT NULL)"
            )
            parts.append(
                f"SELECT '{table}', 'not_null', '{col}', CAST(count(*) AS BIGINT) FROM {f} WHERE {col} IS NULL"
            )
    return star_sql(" UNION ALL ".join(parts))


AUDIT_CONSTRAINTS = _audit()

SITE_NAME_VARIANTS = """
WITH s AS (
  SELECT 'logins' AS feed, site FROM customer_logins WHERE site IS NOT NULL
  UNION ALL SELECT 'registrations', site FROM customer_registrations WHERE site IS NOT NULL
  UNION ALL SELECT 'lottery', site FROM lottery_purchases WHERE site IS NOT NULL
  UNION ALL SELECT 'instant', sitetid FROM instant_purchases WHERE sitetid IS NOT NULL
), c AS (
  SELECT feed, site, lower(regexp_replace(site, '^\\s+|\\s+$', '', 'g')) AS canonical, count(*) AS rows
  FROM s GROUP BY feed, site
)
SELECT feed, site, canonical, rows FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING count(DISTINCT site) > 1)
"""

REJECTIONS_BY_SITE = "WITH classified AS (" + " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, t.site, {_reasons(rules)} AS reasons FROM ({_typed_sql(feed)}) t"
    for feed, rules in _RULES.items()
) + """), failed AS (
  SELECT feed, site, reason, count(*) AS n FROM (SELECT feed, site, unnest(reasons) AS reason FROM classified) GROUP BY ALL
), sites AS (SELECT feed, site, count(*) AS n FROM classified GROUP BY ALL)
SELECT f.feed, f.site, f.reason, s.n AS n_rows, f.n AS rejected, f.n / s.n AS share,
  CAST(sum(f.n) OVER (PARTITION BY f.feed, f.reason) AS DOUBLE) / (SELECT sum(n) FROM sites a WHERE a.feed = f.feed) AS feed_share
FROM failed f JOIN sites s ON f.feed = s.feed AND f.site IS NOT DISTINCT FROM s.site
"""
