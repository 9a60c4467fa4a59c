"""Validation rules for emails, phone numbers and birth dates.

Missing values are not considered malformed: the ``is_bad_*`` and ``is_invalid_birth_date``
predicates return null for null input, which filters and ``count_if`` both treat as false.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyroster.functions.text import extract_digits, is_blank

# Valid formats and limits. The patterns use ``\z`` because ``$`` would allow a trailing newline.
EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
PHONE_PATTERN = r"\A\+?[0-9]{10,15}\z"
MIN_PHONE_DIGITS = 10
EARLIEST_BIRTH_DATE = date(1900, 1, 1)


def is_email(text: Column | str) -> Column:
    """Check that the entire string is an email address, in any case and without whitespace."""
    return F.rlike(text, F.lit(EMAIL_PATTERN))


def is_phone(text: Column | str) -> Column:
    """Check that the entire string is an optional plus sign followed by 10 to 15 digits."""
    return F.rlike(text, F.lit(PHONE_PATTERN))


def is_bad_email(text: Column | str) -> Column:
    return ~is_email(text)


def is_bad_phone(text: Column | str) -> Column:
    return ~is_phone(text)


def is_invalid_birth_date(column: str, today: date) -> Column:
    """Return true for dates outside the inclusive range from 1900-01-01 to ``today``."""
    birth_date = F.col(column)
    return (birth_date > today) | (birth_date < EARLIEST_BIRTH_DATE)


def extract_phone_characters(text: Column | str) -> Column:
    """Keep only digits and plus signs, regardless of their position."""
    return F.regexp_replace(text, "[^0-9+]", "")


def has_enough_digits(text: Column | str) -> Column:
    """Check that a phone number has enough digits to be retained during cleaning."""
    return F.length(extract_digits(text)) >= MIN_PHONE_DIGITS


def user_quality_checks(today: date) -> dict[str, Column]:
    """Return row-level predicates for the ``users`` violations counted by reports and monitors."""
    return {
        "null_auth_id": F.isnull("auth_id"),
        "null_full_name": is_blank("full_name"),
        "null_username": is_blank("username"),
        "invalid_phone": is_bad_phone("phone_number"),
        "invalid_birth_date": is_invalid_birth_date("birth_date", today),
    }
