"""Column functions for identifiers, names, e-mail addresses and money."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted e-mail shape: lower-case local part with at most one '.' or '_' inside, '@',
# one domain label, a dot and a two- or three-character ending. Java's ``\w`` is
# ASCII-only; ``\z`` anchors at the very end of the text.
EMAIL_PATTERN = r"^[a-z0-9]+[\._]?[a-z0-9]+[@]\w+[.]\w{2,3}\z"

# A customer number written as text: one to eighteen ASCII digits, leading zeros allowed.
CUSTOMER_NUMBER_PATTERN = r"^[0-9]{1,18}\z"

# Money written in euros: optional minus, digits, optionally '.' and one or two digits.
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"

# Any plain decimal number (used only to spot negative values while profiling).
PLAIN_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

MONEY_TYPE = "decimal(18,2)"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(text: Column | str) -> Column:
    """Lower-case ASCII letters only; every other character is kept as it is."""
    t = _col(text)
    # In pure ASCII text the much faster ``lower`` changes the same letters.
    return F.when(F.octet_length(t) == F.length(t), F.lower(t)).otherwise(F.translate(t, _UPPER, _LOWER))


def only_digits(text: Column | str) -> Column:
    """True when the text is one or more ASCII digits."""
    return _col(text).rlike(r"^[0-9]+\z")


def has_non_digit(text: Column | str) -> Column:
    """True when the text holds at least one character that is not an ASCII digit."""
    return ~_col(text).rlike(r"^[0-9]*\z")


def text_to_customer_number(text: Column | str) -> Column:
    """Customer number text to bigint; NULL for anything but 1-18 ASCII digits."""
    t = _col(text)
    return F.when(t.rlike(CUSTOMER_NUMBER_PATTERN), t.cast("long"))


def valid_email(email: Column | str, pattern: str = EMAIL_PATTERN) -> Column:
    """True when a non-NULL e-mail matches the accepted pattern over its whole text."""
    e = _col(email)
    return e.isNotNull() & e.rlike(pattern)


def money_text_to_decimal(text: Column | str) -> Column:
    """Euro text to an exact decimal(18,2); NULL for a decimal comma, spaces or junk."""
    t = _col(text)
    return F.when(t.rlike(MONEY_PATTERN), t.try_cast(MONEY_TYPE))


def cents_to_euros(cents: Column | str) -> Column:
    """Integer cents to exact euros (333 gives 3.33)."""
    c = _col(cents).try_cast("decimal(20,0)")
    return (c * F.lit(Decimal("0.01"))).try_cast(MONEY_TYPE)


def is_negative_number_text(text: Column | str) -> Column:
    """True when the text is a plain decimal number below zero ('-0,50' is not)."""
    t = _col(text)
    return t.rlike(PLAIN_NUMBER_PATTERN) & (t.try_cast("double") < 0)


def glued_ticket_id(external_id: Column | str, line: Column | str) -> Column:
    """Instant ticket id: external id immediately followed by its line key.

    No separator is used, so 'T011'+'23' and 'T0112'+'3' give the same id; NULL when
    either part is NULL.
    """
    return F.concat(_col(external_id), _col(line))


def natural_key_id(*cols: Column | str) -> Column:
    """A bigint id computed from the natural key alone.

    The same key always gives the same id, whatever the partitioning or run. It is a
    64-bit hash, so uniqueness is checked by the constraint audit.
    """
    return F.xxhash64(*[_col(c) for c in cols])
