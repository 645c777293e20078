"""Normalization and validation of phone numbers and email addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    regexp_replace,
    replace,
    substring,
    when,
)

from patronlake.functions.text import empty_as_null
from patronlake.rules import UNKNOWN_PHONE

MIN_PHONE_DIGITS = 7


def phone_or_unknown(phone: Column | str) -> Column:
    """Replace null phone numbers with UNKNOWN."""
    return coalesce(phone, lit(UNKNOWN_PHONE))


def normalized_phone(phone: Column | str) -> Column:
    """Return a phone number's ASCII digits, including leading zeros and country code, or UNKNOWN if it has none."""
    return phone_or_unknown(empty_as_null(_extract_digits(phone)))


def usable_phone(phone: Column | str) -> Column:
    """Return a phone number's digits for identity matching, or null if too short or a placeholder like 0000000."""
    digits = _extract_digits(phone)
    has_different_digits = replace(digits, substring(digits, 1, 1)) != ""
    return when((length(digits) >= MIN_PHONE_DIGITS) & has_different_digits, digits)


def usable_email(email: Column) -> Column:
    """Return the email if it has exactly one @ and non-empty local and domain parts, otherwise null."""
    return when(email.rlike(r"\A[^@]++@[^@]++\z"), email)


def _extract_digits(text: Column | str) -> Column:
    return regexp_replace(text, "[^0-9]+", "")
