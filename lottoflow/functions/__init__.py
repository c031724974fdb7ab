"""Native column functions: time parsing, calendar parts, identifiers and money."""

from lottoflow.functions.text import (
    EMAIL_PATTERN,
    ascii_lower,
    cents_to_euros,
    glued_ticket_id,
    has_non_digit,
    is_negative_number_text,
    money_text_to_decimal,
    natural_key_id,
    only_digits,
    text_to_customer_number,
    valid_email,
)
from lottoflow.functions.times import (
    CALENDAR_FLOOR,
    WEEKDAYS,
    calendar_parts,
    epoch_seconds,
    in_calendar,
    seconds_to_datetime,
    text_to_datetime,
    unix_to_seconds,
    utc_date,
    year_month_label,
)

__all__ = [
    "CALENDAR_FLOOR",
    "EMAIL_PATTERN",
    "WEEKDAYS",
    "ascii_lower",
    "calendar_parts",
    "cents_to_euros",
    "epoch_seconds",
    "glued_ticket_id",
    "has_non_digit",
    "in_calendar",
    "is_negative_number_text",
    "money_text_to_decimal",
    "natural_key_id",
    "only_digits",
    "seconds_to_datetime",
    "text_to_customer_number",
    "text_to_datetime",
    "unix_to_seconds",
    "utc_date",
    "valid_email",
    "year_month_label",
]
