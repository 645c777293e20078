"""Strict parsing of CSV lines, dates and amounts.

Spark's built-in casts are too permissive for a lossless load: they accept `2020` as
a date, ignore trailing text and drop extra decimal places.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from patronlake.feeds import MONEY

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(?:\.[0-9]{1,2})?\z"


def split_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields, with empty fields as null. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    fields = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), transform(quoted_fields, _unquote)
    )
    return transform(fields, lambda field: when(field != "", field))


def read_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null if the format or date is invalid."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def read_amount(text: Column) -> Column:
    """Parse a plain decimal amount, returning null if it is malformed or `MONEY` cannot represent it exactly."""
    return when(text.rlike(_AMOUNT_PATTERN), text.try_cast(MONEY))


def _unquote(field: Column) -> Column:
    content = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
