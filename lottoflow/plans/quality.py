"""Data-quality checks on the raw feeds and the loaded tables.

Profile checks return rows ``(feed, check, column_name, n)``. All checks of one feed
are computed by a single aggregation over one scan of that feed, then unpivoted, so a
full profile costs four scans however many checks it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lottoflow.functions import (
    EMAIL_PATTERN,
    ascii_lower,
    glued_ticket_id,
    has_non_digit,
    is_negative_number_text,
    money_text_to_decimal,
    only_digits,
    text_to_customer_number,
    text_to_datetime,
    valid_email,
)
from lottoflow.sources.feeds import Feeds

# Mandatory raw columns per feed, checked for NULLs.
MANDATORY = {
    "logins": ["timestamp", "site", "customernumber"],
    "registrations": ["timestamp", "site", "customeremail", "familyname", "givennames", "customernumber", "dateofbirth"],
    "lottery": ["timestamp", "site", "customernumber", "amountincents", "feeamountincents", "game", "orderidentifier",
                "ticketid"],
    "instant": ["timestamp", "sitetid", "customernumber", "gamename", "priceineur", "feeineur", "ticketexternalid"],
}
# The raw time column of each feed.
TIME_COLUMN = {"logins": "timestamp", "registrations": "timestamp", "lottery": "timestampunix", "instant": "timestamp"}
SITE_COLUMN = {"logins": "site", "registrations": "site", "lottery": "site", "instant": "sitetid"}
NEGATIVE_COLUMNS = {
    "lottery": ["amountincents", "feeamountincents", "paymentamountincents"],
    "instant": ["priceineur", "feeineur", "winningsineur"],
}

Check = tuple[str, str, Column]  # (check, column_name, aggregate expression)


def _raw_column(feed: str, column: str) -> str:
    return TIME_COLUMN[feed] if column == "timestamp" else column


def shape_checks(df: DataFrame) -> list[Check]:
    return [("rows", "*", F.count(F.lit(1))), ("columns", "*", F.lit(len(df.columns)))]


def null_checks(feed: str) -> list[Check]:
    return [
        ("nulls", _raw_column(feed, c), F.count_if(F.col(_raw_column(feed, c)).isNull()))
        for c in MANDATORY[feed]
    ]


def numeric_site_checks(feed: str) -> list[Check]:
    site = F.col(SITE_COLUMN[feed])
    return [("numeric_sites", SITE_COLUMN[feed], F.count_distinct(F.when(only_digits(site), site)))]


def nonnumeric_id_checks() -> list[Check]:
    c = F.col("customernumber")
    return [("nonnumeric_ids", "customernumber", F.count_distinct(F.when(has_non_digit(c), c)))]


def invalid_email_checks(pattern: str = EMAIL_PATTERN) -> list[Check]:
    e = F.col("customeremail")
    return [("invalid_emails", "customeremail", F.count_if(e.isNotNull() & ~valid_email(e, pattern)))]


def duplicate_checks() -> list[Check]:
    # NULL counts as one value: a struct holding NULL is itself not NULL.
    n = F.count(F.lit(1)) - F.count_distinct(F.struct(F.col("customernumber")))
    return [("duplicates", "customernumber", n)]


def negative_checks(feed: str) -> list[Check]:
    out = []
    for c in NEGATIVE_COLUMNS[feed]:
        neg = is_negative_number_text(c) if feed == "instant" else (F.col(c) < 0)
        out.append(("negative", c, F.count_if(neg)))
    return out


def run_checks(feed: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One aggregation over ``df`` computing every check, unpivoted to rows."""
    aggs = [expr.cast("long").alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)]
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(check).alias("check"), F.lit(col).alias("column_name"), F.col(f"c{i}").alias("n"))
        for i, (check, col, _) in enumerate(checks)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("r")).select(
        F.lit(feed).alias("feed"), "r.check", "r.column_name", F.col("r.n").cast("long").alias("n")
    )


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def checks_by_feed(feeds: Feeds, kinds: Sequence[str], email_pattern: str = EMAIL_PATTERN) -> DataFrame:
    """Run the named kinds of check on every feed they apply to."""
    frames = []
    for feed, df in feeds.items():
        checks: list[Check] = []
        if "shape" in kinds:
            checks += shape_checks(df)
        if "nulls" in kinds:
            checks += null_checks(feed)
        if "numeric_sites" in kinds:
            checks += numeric_site_checks(feed)
        if "nonnumeric_ids" in kinds and feed == "logins":
            checks += nonnumeric_id_checks()
        if "invalid_emails" in kinds and feed == "registrations":
            checks += invalid_email_checks(email_pattern)
        if "duplicates" in kinds and feed == "registrations":
            checks += duplicate_checks()
        if "negative" in kinds and feed in NEGATIVE_COLUMNS:
            checks += negative_checks(feed)
        if checks:
            frames.append(run_checks(feed, df, checks))
    return _union(frames)


ALL_CHECKS = ["shape", "nulls", "numeric_sites", "nonnumeric_ids", "invalid_emails", "duplicates", "negative"]


def profile_feeds(feeds: Feeds) -> DataFrame:
    """Every profile check of every raw feed, one scan per feed."""
    return checks_by_feed(feeds, ALL_CHECKS)


def dq_shape(feeds: Feeds) -> DataFrame:
    return checks_by_feed(feeds, ["shape"])


def dq_null_counts(feeds: Feeds) -> DataFrame:
    return checks_by_feed(feeds, ["nulls"])


def dq_numeric_sites(feeds: Feeds) -> DataFrame:
    return checks_by_feed(feeds, ["numeric_sites"])


def dq_nonnumeric_ids(feeds: Feeds) -> DataFrame:
    return run_checks("logins", feeds.logins, nonnumeric_id_checks())


def dq_invalid_emails(feeds: Feeds) -> DataFrame:
    return run_checks("registrations", feeds.registrations, invalid_email_checks())


def dq_duplicate_count(feeds: Feeds) -> DataFrame:
    return run_checks("registrations", feeds.registrations, duplicate_checks())


def dq_negative_values(feeds: Feeds) -> DataFrame:
    return run_checks("lottery", feeds.lottery, negative_checks("lottery")).unionByName(
        run_checks("instant", feeds.instant, negative_checks("instant"))
    )


def duplicate_keys(feeds: Feeds) -> DataFrame:
    """Business keys held by more than one raw row, with how many rows hold them."""
    reg = feeds.registrations.where(F.col("customernumber").isNotNull()).select(
        F.lit("registrations").alias("feed"), F.col("customernumber").cast("string").alias("key_value")
    )
    lot = feeds.lottery.where(F.col("ticketid").isNotNull()).select(
        F.lit("lottery").alias("feed"), F.col("ticketid").alias("key_value")
    )
    ins = feeds.instant.where(F.col("ticketexternalid").isNotNull() & F.col("aggregationkey").isNotNull()).select(
        F.lit("instant").alias("feed"),
        F.concat(F.col("ticketexternalid"), F.lit("|"), F.col("aggregationkey")).alias("key_value"),
    )
    keys = reg.unionByName(lot).unionByName(ins)
    return keys.groupBy("feed", "key_value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def ticket_id_collisions(feeds: Feeds) -> DataFrame:
    """Glued booking ticket ids produced by two or more distinct source tickets."""
    lot = (
        feeds.lottery.where(F.col("ticketid").isNotNull())
        .select(F.lit("lottery").alias("src_feed"), F.col("ticketid").alias("src_a"), F.lit(None).cast("string")
                .alias("src_b"))
        .distinct()
    )
    ins = (
        feeds.instant.where(F.col("ticketexternalid").isNotNull() & F.col("aggregationkey").isNotNull())
        .select(F.lit("instant").alias("src_feed"), F.col("ticketexternalid").alias("src_a"),
                F.col("aggregationkey").alias("src_b"))
        .distinct()
    )
    sources = lot.unionByName(ins).select(
        F.when(F.col("src_feed") == "lottery", F.col("src_a"))
        .otherwise(glued_ticket_id("src_a", "src_b"))
        .alias("ticket_id")
    )
    return sources.groupBy("ticket_id").agg(F.count(F.lit(1)).alias("n_sources")).where(F.col("n_sources") >= 2)


def site_name_variants(feeds: Feeds) -> DataFrame:
    """Delivered site spellings per feed with the canonical site they would roll up to.

    canonical: the spelling trimmed of surrounding white space and lower-cased. Only
    spellings whose canonical form is shared by more than one spelling (across all
    feeds) are listed, with their row count per feed, so variant spellings of one site
    can be reviewed before deciding to merge them.
    """
    frames = [
        df.where(F.col(SITE_COLUMN[feed]).isNotNull()).select(
            F.lit(feed).alias("feed"), F.col(SITE_COLUMN[feed]).alias("site")
        )
        for feed, df in feeds.items()
    ]
    sites = _union(frames)
    counts = sites.groupBy("feed", "site").agg(F.count(F.lit(1)).alias("rows"))
    canonical = F.lower(F.regexp_replace(F.col("site"), r"^\s+|\s+$", ""))
    with_canon = counts.withColumn("canonical", canonical)
    spellings = with_canon.groupBy("canonical").agg(F.count_distinct("site").alias("spellings"))
    shared = spellings.where(F.col("spellings") > 1).select("canonical")
    return with_canon.join(shared, "canonical").select("feed", "site", "canonical", F.col("rows").cast("long"))


def preview_feed(logins: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` raw login rows by timestamp text, site, customer number (NULLs first)."""
    order = [F.col(c).asc_nulls_first() for c in ["timestamp", "site", "customernumber"]]
    return logins.orderBy(*order).limit(n)


def _record(df: DataFrame) -> Column:
    return F.concat_ws(";", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])


def _reasons(rules: Sequence[tuple[str, Column]]) -> Column:
    """The names of the failed rules, ascending.

    Nearly all rows fail none, so nothing is built or sorted for them: names are put in order here.
    """
    failed = F.concat_ws(";", *[F.when(bad, F.lit(name)) for name, bad in sorted(rules, key=lambda rule: rule[0])])
    return F.when(failed == "", F.array().cast("array<string>")).otherwise(F.split(failed, ";"))


def _isnull(*cols: str) -> Column:
    out = F.col(cols[0]).isNull()
    for c in cols[1:]:
        out = out | F.col(c).isNull()
    return out


def quarantine_rules(email_pattern: str = EMAIL_PATTERN) -> dict[str, list[tuple[str, Column]]]:
    """Rejection rules per feed, over the typed columns: (reason, failing condition)."""
    common = [("time", _isnull("timestamp")), ("site", _isnull("site")), ("customer", _isnull("customernumber"))]
    return {
        "logins": common,
        "registrations": common
        + [
            ("email", ~valid_email("customeremail", email_pattern)),
            ("name", _isnull("familyname", "givennames")),
            ("birth", _isnull("dateofbirth")),
        ],
        "lottery": common
        + [
            ("game", _isnull("game")),
            ("ticket", _isnull("ticketid")),
            ("order", _isnull("orderidentifier")),
            ("amount", _isnull("amountineur", "feeineur")),
        ],
        "instant": common
        + [
            ("game", _isnull("gamename")),
            ("ticket", _isnull("ticketexternalid", "aggregationkey")),
            ("amount", _isnull("priceineur", "feeineur")),
        ],
    }


def _typers(epoch_unit: str) -> dict:
    from lottoflow.plans import conform

    return {
        "logins": conform.conform_logins,
        "registrations": conform.conform_registrations,
        "lottery": lambda d, keep: conform.conform_lottery(d, epoch_unit, keep),
        "instant": conform.conform_instant,
    }


def classified(feeds: Feeds, epoch_unit: str = "s", email_pattern: str = EMAIL_PATTERN) -> dict[str, DataFrame]:
    """Every raw row of each feed as delivered, with its failed rules in ``reasons``."""
    rules, out = quarantine_rules(email_pattern), {}
    for feed, raw in feeds.items():
        delivered = raw.withColumn("__raw", F.struct(*raw.columns))
        typed = _typers(epoch_unit)[feed](delivered, keep=["__raw"])
        out[feed] = typed.select("__raw.*", _reasons(rules[feed]).alias("reasons"))
    return out


def quarantine_feeds(feeds: Feeds, epoch_unit: str = "s", email_pattern: str = EMAIL_PATTERN) -> DataFrame:
    """Every raw row with its delivered record, whether it is accepted, and every failed rule.

    One row per input row, repeats included: accepted plus rejected rows equal each
    feed's rows. ``record`` joins the delivered values with ';' (NULL as empty text).
    """
    return _union([
        rows.select(F.lit(feed).alias("feed"), _record(rows.drop("reasons")).alias("record"),
                    (F.size("reasons") == 0).alias("accepted"), "reasons")
        for feed, rows in classified(feeds, epoch_unit, email_pattern).items()
    ])


def write_quarantine(rows: DataFrame, path: str) -> DataFrame:
    """Write classified rows once, in folders ``accepted=true`` and ``accepted=false`` by feed; read them back.

    The path must be new: existing data is never replaced.
    """
    rows.write.partitionBy("accepted", "feed").parquet(path)
    kind = "record string, reasons array<string>, accepted boolean, feed string"
    return rows.sparkSession.read.schema(kind).parquet(path).select("feed", "record", "accepted", "reasons")


def rejections_by_site(feeds: Feeds) -> DataFrame:
    """Rejected rows per feed, site as delivered and reason, with the site's share and the whole feed's.

    One scan per feed: rows are counted per site and set of reasons, and all else follows
    from these counts. A row with several reasons counts under each.
    """
    sets = _union([
        rows.groupBy(F.col(SITE_COLUMN[feed]).alias("site"), "reasons").agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(feed).alias("feed"), "site", "reasons", "n")
        for feed, rows in classified(feeds).items()
    ])
    counted = sets.select("feed", "site", "n", F.explode(F.concat("reasons", F.array(F.lit("")))).alias("reason"))
    counted = counted.groupBy("feed", "site", "reason").agg(F.sum("n").alias("n"))  # reason '' counts all rows
    site, feed = Window.partitionBy("feed", "site"), Window.partitionBy("feed")
    whole = F.when(F.col("reason") == "", F.col("n"))
    shares = counted.select(
        "feed", "site", "reason", F.col("n").alias("rejected"), F.max(whole).over(site).alias("n_rows"),
        (F.sum("n").over(Window.partitionBy("feed", "reason")) / F.sum(whole).over(feed)).alias("feed_share"),
    )
    return shares.where("reason != ''").select(
        "feed", "site", "reason", "n_rows", "rejected", (F.col("rejected") / F.col("n_rows")).alias("share"), "feed_share"
    )


def _mended_time(text: Column) -> Column:
    dashes = F.translate(F.trim(text), "/", "-")
    return F.regexp_replace(F.regexp_replace(dashes, r"^([0-9-]+)T", "$1 "), r"Z$", "")


# Text columns that can be mended: how, and what makes a value valid.
def _repairs(email_pattern: str) -> dict[str, dict[str, tuple]]:
    time = (_mended_time, lambda c: text_to_datetime(c).isNotNull())
    money = (lambda c: F.translate(F.trim(c), ",", "."), lambda c: money_text_to_decimal(c).isNotNull())
    return {
        "logins": {"timestamp": time, "customernumber": (F.trim, lambda c: text_to_customer_number(c).isNotNull())},
        "registrations": {
            "timestamp": time, "customeremail": (lambda c: ascii_lower(F.trim(c)), lambda c: valid_email(c, email_pattern)),
        },
        "lottery": {},
        "instant": {"timestamp": time, "priceineur": money, "feeineur": money, "winningsineur": money},
    }


def repair_feeds(feeds: Feeds, email_pattern: str = EMAIL_PATTERN) -> Feeds:
    """The feeds with faults of notation mended; a change stays only if it makes an invalid value valid."""
    def mended(feed: str, df: DataFrame) -> DataFrame:
        fixed = {}
        for column, (mend, valid) in _repairs(email_pattern)[feed].items():
            value = F.col(column)
            fixed[column] = F.when(~F.coalesce(valid(value), F.lit(False)) & valid(mend(value)), mend(value)).otherwise(value)
        return df.withColumns(fixed) if fixed else df

    return feeds.map(mended)


def repair_quarantine(feeds: Feeds, email_pattern: str = EMAIL_PATTERN) -> Feeds:
    """The rejected rows of each feed, mended: ``record`` as delivered, ``reasons`` that are left, and all columns."""
    found = Feeds(**classified(feeds, email_pattern=email_pattern))
    refused = found.map(lambda _, df: df.where(F.size("reasons") > 0).drop("reasons"))
    named = refused.map(lambda _, df: df.withColumn("record", _record(df)))
    return Feeds(**classified(repair_feeds(named, email_pattern), email_pattern=email_pattern))


def repaired_records(repaired: Feeds) -> DataFrame:
    """Mended rows of all feeds in one list: the record as delivered and as mended, and what is still wrong."""
    return _union([
        df.select(F.lit(feed).alias("feed"), "record", _record(df.drop("record", "reasons")).alias("repaired"),
                  (F.size("reasons") == 0).alias("accepted"), "reasons")
        for feed, df in repaired.items()
    ])


# Declared foreign keys of the facts: (column, parent table, parent key).
FOREIGN_KEYS = {
    "registrations": [("customernumber", "customers", "id"), ("website_id", "websites", "id"),
                      ("timestamp", "times", "timestamp")],
    "logins": [("customernumber", "customers", "id"), ("website_id", "websites", "id"),
               ("timestamp", "times", "timestamp")],
    "bookings": [("customernumber", "customers", "id"), ("website_id", "websites", "id"),
                 ("timestamp", "times", "timestamp"), ("ticket_id", "tickets", "id"),
                 ("product_id", "products", "id")],
}
PRIMARY_KEYS = [("customers", "id"), ("websites", "id"), ("tickets", "id"), ("products", "id"),
                ("times", "timestamp"), ("registrations", "id"), ("logins", "id"), ("bookings", "id")]


def _rule(table: str, kind: str, column: str, violations: Column) -> list[Column]:
    return [F.lit(table).alias("table_name"), F.lit(kind).alias("kind"), F.lit(column).alias("column_name"),
            violations.cast("long").alias("violations")]


def primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose key is NULL or shared with another row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n")).otherwise(0)
    return per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).alias("v")).select(*_rule(table, "primary_key", key,
                                                                                    F.col("v")))


def foreign_key_violations(child: DataFrame, table: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose non-NULL value is missing from the parent key.

    The child is first counted per value, so a value held by a third of the rows
    crosses the join as a single row.
    """
    per_value = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull())
    orphans = per_value.join(keys, column, "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v")).select(*_rule(table, "foreign_key", column,
                                                                                   F.col("v")))


def not_null_violations(child: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: rows where it is NULL (one scan for all columns)."""
    checks = [(c, F.count_if(F.col(c).isNull())) for c in columns]
    wide = child.agg(*[expr.cast("long").alias(f"c{i}") for i, (_, expr) in enumerate(checks)])
    entries = [F.struct(*_rule(table, "not_null", c, F.col(f"c{i}"))) for i, (c, _) in enumerate(checks)]
    return wide.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def own_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, the violations of its primary key and not-null rules added up: ``table_name, violations``."""
    frames = [primary_key_violations(tables[t], t, k) for t, k in PRIMARY_KEYS]
    frames += [not_null_violations(tables[t], t, [c for c, _, _ in fks]) for t, fks in FOREIGN_KEYS.items()]
    return _union(frames).groupBy("table_name").agg(F.sum("violations").alias("violations"))


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of every declared primary key, foreign key and not-null rule (30 rows)."""
    frames = [primary_key_violations(tables[t], t, k) for t, k in PRIMARY_KEYS]
    for table, fks in FOREIGN_KEYS.items():
        child = tables[table]
        for column, parent, parent_key in fks:
            frames.append(foreign_key_violations(child, table, column, tables[parent], parent_key))
        frames.append(not_null_violations(child, table, [c for c, _, _ in fks]))
    return _union(frames)
