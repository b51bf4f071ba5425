"""PII formats: how to match and validate a value, and how to encode it as digits."""

from __future__ import annotations

from dataclasses import dataclass

from roadstead.llm.expressions import let, replace_matches


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one kind of PII. ``pattern`` is a Java regex; expressions are Spark SQL.

    ``parse`` converts the matched ``value`` to an integer array, available to the other expressions
    as ``parts``. ``digits`` are the digits to permute, each less than its entry in ``radices``.
    ``render`` formats ``permuted``, an array shaped like ``digits``, as a valid value. Formats of
    the same kind share a permutation, so a value maps consistently across formats.
    """

    kind: str
    pattern: str
    parse: str
    valid: str
    digits: str
    radices: str
    render: str


def _replace_digits(digits: str) -> str:
    return replace_matches("value", r"\d", f"CAST({digits} AS array<string>)")


_EXTRACT_DIGITS = r"CAST(regexp_extract_all(value, r'\d', 0) AS array<int>)"
_EXTRACT_NUMBERS = r"CAST(regexp_extract_all(value, r'\d+', 0) AS array<int>)"


def _luhn_digit(payload: str) -> str:
    weight_fn = (
        "(digit, place) -> if(place % 2 = 0, 2 * digit - if(digit > 4, 9, 0), digit)"
    )
    return f"pmod(-aggregate(transform(reverse({payload}), {weight_fn}), 0, (sum, n) -> sum + n), 10)"


# Preserve the first digit, which identifies the card network, and recompute the check digit.
CARD = PiiFormat(
    kind="card",
    pattern=r"[2-6](?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{5})",
    parse=_EXTRACT_DIGITS,
    valid=f"element_at(parts, -1) = {_luhn_digit('slice(parts, 1, size(parts) - 1)')}",
    digits="slice(parts, 2, size(parts) - 2)",
    radices="array_repeat(10, size(parts) - 2)",
    render=let(
        "payload",
        "concat(array(parts[0]), permuted)",
        _replace_digits(f"concat(payload, array({_luhn_digit('payload')}))"),
    ),
)


def _iban_remainder(iban: str) -> str:
    symbols = (
        f"regexp_extract_all(concat(substr({iban}, 5), left({iban}, 4)), '[A-Z0-9]', 0)"
    )
    step = "(rest * if(symbol >= 'A', 100, 10) + int(conv(symbol, 36, 10))) % 97"
    return f"aggregate({symbols}, 0, (rest, symbol) -> {step})"


# Preserve the country code and all letters, and recompute the two check digits.
IBAN = PiiFormat(
    kind="iban",
    pattern=(
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}"
        r"| [A-Z0-9]{4}(?: (?![A-Z]{4})[A-Z0-9]{4}){1,6}(?: \d{1,3})?)"
    ),
    parse=_EXTRACT_DIGITS,
    valid=f"size(parts) >= 8 AND {_iban_remainder('value')} = 1",
    digits="slice(parts, 3, size(parts) - 2)",
    radices="array_repeat(10, size(parts) - 2)",
    render=let(
        "draft",
        _replace_digits("concat(array(0, 0), permuted)"),
        f"overlay(draft, lpad(98 - {_iban_remainder('draft')}, 2, '0'), 3)",
    ),
)

# US Social Security numbers: no part can be zero, and the area cannot be 666 or 900 and above.
SOCIAL_SECURITY = PiiFormat(
    kind="ssn",
    pattern=r"(?<!\d-)\d{3}-\d\d-\d{4}(?!-\d)",
    parse=_EXTRACT_NUMBERS,
    valid="array_min(parts) > 0 AND parts[0] < 900 AND parts[0] != 666",
    digits="array(parts[0] - if(parts[0] > 666, 2, 1), parts[1] - 1, parts[2] - 1)",
    radices="array(898, 99, 9999)",
    render=(
        "format_string('%03d-%02d-%04d', "
        "permuted[0] + if(permuted[0] >= 665, 2, 1), permuted[1] + 1, permuted[2] + 1)"
    ),
)

# Match ten digits in North American grouping, or any number with a leading plus. Permute the last
# ten digits and preserve the country code before them.
_COUNTRY_CODE_LENGTH = "greatest(size(parts) - 10, if(startswith(value, '+'), 1, 0))"
PHONE = PiiFormat(
    kind="phone",
    pattern=(
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ .-]?\d){7,14}"
    ),
    parse=_EXTRACT_DIGITS,
    valid="true",
    digits=f"slice(parts, {_COUNTRY_CODE_LENGTH} + 1, 10)",
    radices=f"array_repeat(10, size(parts) - {_COUNTRY_CODE_LENGTH})",
    render=_replace_digits(
        f"concat(slice(parts, 1, {_COUNTRY_CODE_LENGTH}), permuted)"
    ),
)

# Each octet keeps its number of digits.
_OCTET_LOWER_BOUND = "CASE WHEN part < 10 THEN 0 WHEN part < 100 THEN 10 ELSE 100 END"
IPV4 = PiiFormat(
    kind="ipv4",
    pattern=r"(?<!\d\.)(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})(?!\.\d)",
    parse=_EXTRACT_NUMBERS,
    valid="array_max(parts) <= 255",
    digits=f"transform(parts, part -> part - {_OCTET_LOWER_BOUND})",
    radices="transform(parts, part -> array(10, 90, 156)[length(part) - 1])",
    render=f"array_join(zip_with(parts, permuted, (part, new) -> new + {_OCTET_LOWER_BOUND}), '.')",
)

# Permute the ASCII letters and digits before the TLD, preserving character class and case.
_TOP_LEVEL_DOMAIN = "substring_index(value, '.', -1)"
_EMAIL_WITHOUT_TLD = f"left(value, length(value) - length({_TOP_LEVEL_DOMAIN}))"
_CHAR_CLASS_BASE = "CASE WHEN part >= 97 THEN 97 WHEN part >= 65 THEN 65 ELSE 48 END"
_PERMUTED_CHARS = (
    f"zip_with(parts, permuted, (part, new) -> char(new + {_CHAR_CLASS_BASE}))"
)
EMAIL = PiiFormat(
    kind="email",
    pattern=r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
    parse=f"transform(regexp_extract_all({_EMAIL_WITHOUT_TLD}, '[A-Za-z0-9]', 0), letter -> ascii(letter))",
    valid="size(parts) >= 2",
    digits=f"transform(parts, part -> part - {_CHAR_CLASS_BASE})",
    radices="transform(parts, part -> if(part >= 65, 26, 10))",
    render=f"concat({replace_matches(_EMAIL_WITHOUT_TLD, '[A-Za-z0-9]', _PERMUTED_CHARS)}, {_TOP_LEVEL_DOMAIN})",
)

_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
_MONTH_NAMES = f"split('{_MONTHS}', '[|]')"


def date_format(pattern: str, order: str, template: str) -> PiiFormat:
    """Build a PII format for dates from 1900 to 2099.

    ``pattern`` has three capture groups, which ``order`` identifies by the letters y, m and d.
    ``template`` is a Java format string whose arguments are the year, month, day and month name.
    """
    year, month, day = (
        f"regexp_extract(value, r'{pattern}', {order.index(part) + 1})"
        for part in "ymd"
    )
    month = (
        f"coalesce(try_cast({month} AS int), array_position({_MONTH_NAMES}, {month}))"
    )
    date = f"try_cast(concat_ws('-', {year}, {month}, {day}) AS date)"
    format_args = (
        f"year(moved), month(moved), day(moved), {_MONTH_NAMES}[month(moved) - 1]"
    )
    # These two centuries span 17 * 4297 days.
    return PiiFormat(
        kind="date",
        pattern=pattern,
        parse=f"array(datediff({date}, DATE'1900-01-01'))",
        valid="parts[0] >= 0 AND parts[0] < 17 * 4297",
        digits="array(parts[0] % 17, int(parts[0] div 17))",
        radices="array(17, 4297)",
        render=let(
            "moved",
            "date_add(DATE'1900-01-01', permuted[0] + 17 * permuted[1])",
            f"format_string('{template}', {format_args})",
        ),
    )


DATES = (
    date_format(r"(\d{4})-(\d\d)-(\d\d)", "ymd", "%1$d-%2$02d-%3$02d"),
    date_format(r"(\d\d)\.(\d\d)\.(\d{4})", "dmy", "%3$02d.%2$02d.%1$d"),
    date_format(r"(\d\d)/(\d\d)/(\d{4})", "mdy", "%2$02d/%3$02d/%1$d"),
    date_format(rf"({_MONTHS}) ([1-9]\d?), (\d{{4}})", "mdy", "%4$s %3$d, %1$d"),
    date_format(rf"([1-9]\d?) ({_MONTHS}) (\d{{4}})", "dmy", "%3$d %4$s %1$d"),
)

FORMATS = (EMAIL, IBAN, CARD, PHONE, SOCIAL_SECURITY, IPV4, *DATES)
