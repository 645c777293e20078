"""Format-preserving pseudonyms for personal data in texts, in built-in functions alone.

A value that has the shape of personal data and passes its check is replaced by another valid value of the same
shape. The same secret gives the same pseudonym in every document, so records stay linked, and it undoes the
replacement. Each text is handled where it is read: there is no table of values and no shuffle.
"""

import hmac
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, timedelta
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    left,
    lit,
    lpad,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    try_to_date,
    when,
    zip_with,
)

from patronlake.llm.feistel import FeistelCipher, let, replace_matches

_DIGIT_ALPHABETS = (digits,)
_ALPHANUMERIC_ALPHABETS = (digits, ascii_lowercase, ascii_uppercase)
_NAME_ALPHABETS = (
    *_ALPHANUMERIC_ALPHABETS,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
)
# These keep hexadecimal secrets hexadecimal, and base-32 ones base 32.
_SECRET_ALPHABETS = (
    digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
)
_KEY_ID_ALPHABETS = ("0189", "234567", ascii_uppercase)

_FIRST_DAY = date(1900, 1, 1)
_YEARS = range(1900, 2100)
_LEAP_YEARS = range(1904, 2100, 4)
# These years have 73,049 days.
_DAY_FACTORS = (17, 4297)

_YEAR_PATTERN = r"(?:19|20)\d\d"
_MONTH_NAME_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SECRET_LABEL_PATTERN = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
)

# A value is not part of a longer word or of a longer dotted number.
_LEFT_BOUNDARY = r"(?<![\p{L}\p{N}])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?![\p{L}\p{N}]|\.\d)"
_PII_PREFILTER_PATTERN = "[0-9@=:]|A[KS]IA"


@dataclass(frozen=True)
class PiiFormat:
    """A way to write a `kind` of data. `rewrite` gives a match's pseudonym, or null if it fails its check."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, FeistelCipher], Column]


def _make_partial_rewriter(
    head: str, tail: str, alphabets: tuple[str, ...]
) -> Callable[[Column, FeistelCipher], Column]:
    """Permute what lies between a leading and a trailing pattern."""

    def rewrite(value: Column, cipher: FeistelCipher) -> Column:
        before, body, after = (
            regexp_extract(value, f"^({head})(.*?)({tail})$", group)
            for group in (1, 2, 3)
        )
        return concat(before, cipher.permute_text(body, alphabets), after)

    return rewrite


def _luhn_check_digit(payload: Column) -> Column:
    backwards = reverse(regexp_extract_all(payload, lit(r"\d"), 0).cast("array<int>"))
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        backwards,
        lambda digit, place: when(place % 2 == 0, doubled[digit]).otherwise(digit),
    )
    return pmod(
        -aggregate(terms, lit(0), lambda total, term: total + term), lit(10)
    ).cast("string")


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """The first digit, which tells the industry, stays. The check digit is worked out anew."""
    payload = left(value, F.length(value) - 1)
    new = let(
        _make_partial_rewriter(r"\d", "", _DIGIT_ALPHABETS)(payload, cipher),
        lambda moved: concat(moved, _luhn_check_digit(moved)),
    )
    return when(_luhn_check_digit(payload) == right(value, lit(1)), new)


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    country = left(value, lit(2))
    account = substr(value, lit(5))

    def check_digits(number: Column) -> Column:
        symbols = regexp_extract_all(concat(number, country, lit("00")), lit(r"\w"), 0)
        numbers = transform(symbols, lambda symbol: conv(symbol, 36, 10))
        rest = aggregate(
            numbers,
            lit(0),
            lambda head, tail: concat(head.cast("string"), tail).cast("int") % 97,
        )
        return lpad((98 - rest).cast("string"), 2, "0")

    new = let(
        cipher.permute_text(account, _ALPHANUMERIC_ALPHABETS),
        lambda moved: concat(country, check_digits(moved), moved),
    )
    return when(check_digits(account) == substring(value, 3, 2), new)


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Each of the four numbers keeps its count of digits."""
    octets = split(value, r"\.").cast("array<int>")
    firsts = transform(
        octets, lambda octet: when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = transform(
        octets, lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
    )
    moved = cipher.permute(
        zip_with(octets, firsts, lambda octet, first: octet - first), radices
    )
    new = zip_with(moved, firsts, lambda digit, first: (digit + first).cast("string"))
    return when(array_max(octets) < 256, array_join(new, "."))


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """No part is zero, and the areas 666 and from 900 are never issued."""
    area, group, serial = (split(value, "-")[part].cast("int") for part in range(3))
    without_gap = area - (area > 666).cast("int")
    moved = cipher.permute_numbers(
        [without_gap, group, serial], [range(1, 899), range(1, 100), range(1, 10_000)]
    )
    new = let(
        moved,
        lambda at: format_string(
            "%03d-%02d-%04d", at[0] + (at[0] >= 666).cast("int"), at[1], at[2]
        ),
    )
    return when(area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), new)


def _pseudonymize_international_phone(value: Column, cipher: FeistelCipher) -> Column:
    """The first digit, which tells the part of the world, stays. A number has 9 to 15 digits."""
    return when(
        regexp_count(value, lit(r"\d")).between(9, 15),
        _make_partial_rewriter(r"\+\d", "", _DIGIT_ALPHABETS)(value, cipher),
    )


def _make_date_rewriter(layout: str) -> Callable[[Column, FeistelCipher], Column]:
    """Days are permuted, not their spellings, so a day stays linked across layouts."""

    def rewrite(value: Column, cipher: FeistelCipher) -> Column:
        day, (many, length) = (
            datediff(try_to_date(value, layout), lit(_FIRST_DAY)),
            _DAY_FACTORS,
        )
        moved = cipher.permute_numbers(
            [floor(day / length), day % length], [range(many), range(length)]
        )
        new = let(
            moved,
            lambda at: date_add(lit(_FIRST_DAY), (at[0] * length + at[1]).cast("int")),
        )
        return when(day.isNotNull(), date_format(new, layout))

    return rewrite


def _pseudonymize_slash_date(value: Column, cipher: FeistelCipher) -> Column:
    """The month comes first. Dates that can only be read day first are permuted among themselves."""
    common_year = (_FIRST_DAY + timedelta(days) for days in range(365))
    late_days = [f"{day:%d/%m/}" for day in common_year if day.day > 12]
    listed = split(lit(" ".join(late_days)), " ")
    place = array_position(listed, left(value, lit(6))) - 1
    year = right(value, lit(4)).cast("int")

    moved = cipher.permute_numbers([place, year], [range(len(late_days)), _YEARS])
    day_first = let(
        moved, lambda at: concat(listed[at[0].cast("int")], at[1].cast("string"))
    )
    leap_day = concat(
        lit("29/02/"), cipher.permute_numbers([year], [_LEAP_YEARS])[0].cast("string")
    )
    is_leap_day = (
        value.startswith("29/02/") & (year % 4 == 0) & (year >= _LEAP_YEARS.start)
    )
    return (
        when(place >= 0, day_first)
        .when(is_leap_day, leap_day)
        .otherwise(_make_date_rewriter("MM/dd/yyyy")(value, cipher))
    )


# Where several patterns match at the same place, the first one counts.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _make_partial_rewriter("", r"\.[A-Za-z]+", _NAME_ALPHABETS),
    ),
    PiiFormat(
        "secret",
        _SECRET_LABEL_PATTERN + r"(?=[\w+/-]{0,64}\d)[\w+/-]{8,512}+",
        _make_partial_rewriter(_SECRET_LABEL_PATTERN, "", _SECRET_ALPHABETS),
    ),
    PiiFormat(
        "secret",
        "A[KS]IA[A-Z0-9]{16}",
        _make_partial_rewriter("....", "", _KEY_ID_ALPHABETS),
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    PiiFormat(
        "ip_address",
        r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})",
        _pseudonymize_ip_address,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
        _make_partial_rewriter(r"(?:\+1)?", "", _DIGIT_ALPHABETS),
    ),
    PiiFormat(
        "phone",
        r"\+[1-9](?:\d{8,14}|\d{0,2}(?: ?\(\d{1,4}\))?(?:[ -]\d{1,8}){1,5})",
        _pseudonymize_international_phone,
    ),
    PiiFormat("date", rf"{_YEAR_PATTERN}-\d\d-\d\d", _make_date_rewriter("yyyy-MM-dd")),
    PiiFormat(
        "date", rf"\d\d\.\d\d\.{_YEAR_PATTERN}", _make_date_rewriter("dd.MM.yyyy")
    ),
    PiiFormat("date", rf"\d\d/\d\d/{_YEAR_PATTERN}", _pseudonymize_slash_date),
    PiiFormat(
        "date",
        rf"{_MONTH_NAME_PATTERN} [1-9]\d?, {_YEAR_PATTERN}",
        _make_date_rewriter("MMMM d, yyyy"),
    ),
    PiiFormat(
        "date",
        rf"[1-9]\d? {_MONTH_NAME_PATTERN} {_YEAR_PATTERN}",
        _make_date_rewriter("d MMMM yyyy"),
    ),
)
PII_KINDS = tuple(dict.fromkeys(form.kind for form in PII_FORMATS))


def pseudonymize(
    docs: DataFrame,
    secret: str,
    kinds: Collection[str] = PII_KINDS,
    *,
    inverse: bool = False,
) -> DataFrame:
    """Replace personal data in `text`, and list each replacement's kind and new value in `pseudonyms`.

    Cards must pass the Luhn check, bank accounts the mod-97 check, and dates must exist between 1900 and 2099.
    What fails its check stays, like all other text. With `inverse`, the same secret brings the values back.

    A null text stays null, with an empty list. Every row and column stays, except that a column named
    `pseudonyms` is replaced. Keys derived from the secret are part of the query plan, so keep plans and event
    logs as private as the secret.
    """
    if not secret or not kinds or not set(kinds) <= set(PII_KINDS):
        raise ValueError(f"Give a secret, and kinds from {', '.join(PII_KINDS)}.")
    formats = [form for form in PII_FORMATS if form.kind in kinds]
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(form.pattern for form in formats)}){_RIGHT_BOUNDARY}"

    def examine(value: Column) -> Column:
        outcome = when(lit(False), None)
        for form in formats:
            cipher = FeistelCipher(
                hmac.new(secret.encode(), form.kind.encode(), "sha256").hexdigest(),
                inverse,
            )
            found = struct(
                lit(form.kind).alias("kind"), form.rewrite(value, cipher).alias("value")
            )
            outcome = outcome.when(value.rlike(f"^(?:{form.pattern})$"), found)
        return struct(value.alias("original"), outcome.alias("pseudonym"))

    def rewritten(matches: Column) -> Column:
        values = transform(
            matches,
            lambda match: coalesce(match["pseudonym"]["value"], match["original"]),
        )
        new_text = when(
            size(matches) > 0, replace_matches(text, pattern, values)
        ).otherwise(text)
        made = F.filter(
            matches["pseudonym"], lambda pseudonym: pseudonym["value"].isNotNull()
        )
        return struct(new_text.alias("text"), made.alias("pseudonyms"))

    text = col("text")
    candidates = when(
        text.rlike(_PII_PREFILTER_PATTERN), regexp_extract_all(text, lit(pattern), 0)
    ).otherwise(array())
    result = let(transform(candidates, examine), rewritten)
    both = docs.select(struct("*").alias("row"), result.alias("result"))
    updated = (
        col("row")
        .withField("text", col("result.text"))
        .withField("pseudonyms", col("result.pseudonyms"))
    )
    return both.select(updated.alias("row")).select("row.*")
