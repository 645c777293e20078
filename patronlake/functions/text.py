"""Trimming and case normalization."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, collate, lit, nullif, when

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"


def trimmed(text: Column | str) -> Column:
    """Trim leading and trailing Unicode space separators; `F.trim` only removes ASCII spaces."""
    return btrim(text, lit(SPACE_SEPARATORS))


def lower(text: Column | str) -> Column:
    """Lowercase text regardless of locale. For non-ASCII text, `F.lower` alone depends on the executor's locale."""
    return F.lower(collate(text, "UNICODE")).cast("string")


def upper(text: Column | str) -> Column:
    """Uppercase text regardless of locale."""
    return F.upper(collate(text, "UNICODE")).cast("string")


def lower_trimmed(text: Column | str) -> Column:
    """Trim and lowercase text."""
    return lower(trimmed(text))


def upper_trimmed(text: Column | str) -> Column:
    """Trim and uppercase text."""
    return upper(trimmed(text))


def normalize_label(label: Column, canonical_labels: Sequence[str]) -> Column:
    """Trim and uppercase a label, short-circuiting in the common case where it is already canonical."""
    return when(label.isin(*canonical_labels), label).otherwise(upper_trimmed(label))


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))
