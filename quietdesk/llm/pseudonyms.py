"""Pseudonymize personally identifiable information (PII) with keyed, format-preserving permutations.

Card numbers, IBANs, social security numbers, phone numbers, IPv4 addresses and dates are validated,
then mapped to valid values of the same kind: a card still passes the Luhn check and a date is still a
calendar date. Email addresses and hexadecimal secrets keep the character class at each position.
The mapping is one-to-one and consistent across documents, and requires no lookup table or shuffle.
Only native Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    greatest,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from quietdesk.llm.columns import let, with_struct_fields
from quietdesk.llm.feistel import Feistel

_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
# The product of these radices is the number of days from _FIRST_DAY to _LAST_DAY, inclusive.
_DAY_RADICES = (17, 4297)


def pseudonymize(
    docs: DataFrame, key: str, kinds: Collection[str] | None = None
) -> DataFrame:
    """Pseudonymize values of ``kinds`` (default: all ``PII_KINDS``) in ``text``, and count them in ``n_replaced``.

    Null texts, invalid values and values adjacent to a letter or digit are left unchanged.
    Rows are processed independently. Keys derived from ``key`` appear in the query plan, so protect
    plans and event logs as you would the key itself.
    """
    return with_struct_fields(docs, _replace(col("text"), Feistel(key), kinds))


def restore(
    docs: DataFrame, key: str, kinds: Collection[str] | None = None
) -> DataFrame:
    """Reverse ``pseudonymize``. Single-digit days and months are restored zero-padded."""
    return with_struct_fields(
        docs, _replace(col("text"), Feistel(key, inverse=True), kinds)
    )


def _replace(
    text: Column, cipher: Feistel, kind_names: Collection[str] | None
) -> Column:
    if kind_names is not None and (not kind_names or set(kind_names) - set(PII_KINDS)):
        raise ValueError(f"kinds must be some of {', '.join(PII_KINDS)}")
    kinds = [
        kind
        for name, kind in PII_KINDS.items()
        if kind_names is None or name in kind_names
    ]
    pattern = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(kind.pattern for kind in kinds)})(?![\p{{L}}\p{{N}}])"

    def pseudonymize_value(value: Column) -> Column:
        """Return the pseudonym for ``value``, or null if it fails validation."""
        candidates = [
            when(value.rlike(rf"\A(?:{kind.pattern})\z"), kind.permute(value, cipher))
            for kind in kinds
        ]
        return coalesce(*candidates)

    def build_result(values: Column, pseudonyms: Column) -> Column:
        n_replaced = size(array_compact(pseudonyms)).cast("long")
        replaced_text = _replace_matches(
            text,
            pattern,
            zip_with(pseudonyms, values, lambda new, old: coalesce(new, old)),
        )
        return struct(
            when(n_replaced > 0, replaced_text).otherwise(text).alias("text"),
            n_replaced.alias("n_replaced"),
        )

    # Most texts contain no digit or "@", so pre-filter to skip the expensive regex.
    matches = when(text.rlike("[0-9@]"), _extract_matches(text, pattern)).otherwise(
        array()
    )
    return let(
        matches,
        lambda values: let(
            transform(values, pseudonymize_value),
            lambda pseudonyms: build_result(values, pseudonyms),
        ),
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    return array_join(
        zip_with(
            split(text, pattern),
            replacements,
            lambda segment, replacement: concat_ws("", segment, replacement),
        ),
        "",
    )


def _numbers(text: Column, pattern: str = "[0-9]") -> Column:
    return _extract_matches(text, pattern).cast("array<long>")


def _permute_characters(text: Column, cipher: Feistel, domain: str) -> Column:
    """Permute ASCII digits and letters, preserving character class and case. Other characters are unchanged."""

    def permute_code_points(code_points: Column) -> Column:
        base_codes = transform(
            code_points,
            lambda code: greatest(
                *(when(code >= ord(base_char), ord(base_char)) for base_char in "0Aa")
            ),
        )
        radices = transform(
            code_points, lambda code: when(code <= ord("9"), 10).otherwise(26)
        )
        digits = zip_with(
            code_points, base_codes, lambda code, base_code: code - base_code
        )
        permuted = let(
            radices, lambda bound_radices: cipher.permute(digits, bound_radices, domain)
        )
        return zip_with(
            permuted, base_codes, lambda digit, base_code: F.char(digit + base_code)
        )

    return _replace_matches(
        text,
        "[0-9A-Za-z]",
        let(
            transform(
                _extract_matches(text, "[0-9A-Za-z]"), lambda char: F.ascii(char)
            ),
            permute_code_points,
        ),
    )


def _permute_email(value: Column, cipher: Feistel) -> Column:
    """Permute an email address, preserving the top-level domain."""
    prefix, tld = (regexp_extract(value, r"(.*)(\.[^.]+)", group) for group in (1, 2))
    return concat(_permute_characters(prefix, cipher, "email"), tld)


def _permute_secret(value: Column, cipher: Feistel) -> Column:
    """Permute a hexadecimal secret, preserving each character's class (0-9, a-f or A-F)."""

    def permute_hex_chars(chars: Column) -> Column:
        digits = transform(chars, lambda char: conv(char, 16, 10).cast("long") % 10)
        radices = transform(chars, lambda char: when(char <= "9", 10).otherwise(6))
        permuted = let(
            radices,
            lambda bound_radices: cipher.permute(digits, bound_radices, "secret"),
        )
        deltas = zip_with(permuted, digits, lambda new, old: new - old)
        return array_join(
            zip_with(chars, deltas, lambda char, delta: F.char(F.ascii(char) + delta)),
            "",
        )

    return when(
        value.rlike("[0-9]") & value.rlike("[^0-9]"),
        let(_extract_matches(value, "."), permute_hex_chars),
    )


def _permute_iban(value: Column, cipher: Feistel) -> Column:
    """Permute an IBAN, preserving the country code and recomputing the check digits."""
    country_code = substring(value, 1, 2)
    check_digits = substring(value, 3, 2)
    account = substr(value, lit(5))

    def compute_check_digits(account_number: Column) -> Column:
        chars = _extract_matches(
            concat(account_number, country_code, lit("00")), "[0-9A-Z]"
        )
        digits = _numbers(
            array_join(transform(chars, lambda char: conv(char, 36, 10)), "")
        )
        remainder = aggregate(
            digits, lit(0).cast("long"), lambda acc, digit: (acc * 10 + digit) % 97
        )
        return lpad(98 - remainder, 2, "0")

    pseudonym = let(
        _permute_characters(account, cipher, "iban"),
        lambda new_account: concat(
            country_code, compute_check_digits(new_account), new_account
        ),
    )
    return when(compute_check_digits(account) == check_digits, pseudonym)


def _permute_card_number(value: Column, cipher: Feistel) -> Column:
    """Permute a card number, preserving the first digit (industry identifier) and recomputing the Luhn check digit."""

    def append_luhn_digit(payload: Column) -> Column:
        def apply_luhn_weight(digit: Column, index: Column) -> Column:
            return (
                when(index % 2 == 1, digit)
                .when(digit < 5, 2 * digit)
                .otherwise(2 * digit - 9)
            )

        total = aggregate(
            transform(reverse(payload), apply_luhn_weight),
            lit(0).cast("long"),
            lambda acc, x: acc + x,
        )
        return array_append(payload, pmod(-total, lit(10)))

    def permute_digits(digits: Column) -> Column:
        n_digits = size(digits)
        middle_digits = cipher.permute(
            F.slice(digits, 2, n_digits - 2), array_repeat(lit(10), n_digits), "card"
        )
        pseudonym = _replace_matches(
            value,
            "[0-9]",
            let(array_prepend(middle_digits, digits[0]), append_luhn_digit),
        )
        return when(
            append_luhn_digit(F.slice(digits, 1, n_digits - 1)) == digits, pseudonym
        )

    return let(_numbers(value), permute_digits)


def _permute_ssn(value: Column, cipher: Feistel) -> Column:
    """Permute among valid SSNs: no part is zero, and the area number is neither 666 nor above 899."""

    def format_ssn(digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)

    def permute_parts(parts: Column) -> Column:
        area = parts[0]
        digits = array(area - 1 - (area > 666).cast("int"), parts[1] - 1, parts[2] - 1)
        is_valid = (array_min(parts) > 0) & (area != 666) & (area < 900)
        return when(
            is_valid,
            let(cipher.permute(digits, lit([898, 99, 9999]), "ssn"), format_ssn),
        )

    return let(_numbers(value, "[0-9]+"), permute_parts)


def _permute_phone(value: Column, cipher: Feistel) -> Column:
    """Permute a phone number, preserving the country code (only its first digit if no separator follows it)."""
    country_code, number = (
        regexp_extract(value, r"(\+\d{1,3}(?=\D)|\+\d|)(.*)", group) for group in (1, 2)
    )
    return when(
        size(_numbers(value)).between(8, 15),
        concat(country_code, _permute_characters(number, cipher, "phone")),
    )


def _permute_ipv4(value: Column, cipher: Feistel) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""

    def permute_octets(octets: Column) -> Column:
        lower_bounds = transform(
            octets,
            lambda octet: when(octet < 10, 0).when(octet < 100, 10).otherwise(100),
        )
        radices = transform(
            octets,
            lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )
        permuted = cipher.permute(
            zip_with(octets, lower_bounds, lambda octet, lower: octet - lower),
            radices,
            "ipv4",
        )
        is_valid = (array_max(octets) < 256) & ~value.rlike(r"\b0\d")
        return when(
            is_valid,
            _replace_matches(
                value,
                "[0-9]+",
                zip_with(permuted, lower_bounds, lambda digit, lower: digit + lower),
            ),
        )

    return let(_numbers(value, "[0-9]+"), permute_octets)


def _permute_date(value: Column, cipher: Feistel) -> Column:
    """Permute a year-month-day, day.month.year or month/day/year date, using the same mapping for all formats."""
    iso_date = regexp_replace(value, r"(\d+)\.(\d+)\.(\d+)", "$3-$2-$1")
    iso_date = regexp_replace(iso_date, r"(\d+)/(\d+)/(\d+)", "$3-$1-$2")
    radix = _DAY_RADICES[1]
    formats = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}

    def format_date(digits: Column) -> Column:
        day = date_add(lit(_FIRST_DAY), (digits[0] * radix + digits[1]).cast("int"))
        return coalesce(
            *(
                when(value.contains(separator), date_format(day, fmt))
                for separator, fmt in formats.items()
            )
        )

    def permute_day(day: Column) -> Column:
        day_offset = datediff(day, lit(_FIRST_DAY))
        permuted = cipher.permute(
            array(floor(day_offset / radix), day_offset % radix),
            lit(list(_DAY_RADICES)),
            "date",
        )
        return when(day.between(_FIRST_DAY, _LAST_DAY), let(permuted, format_date))

    return let(iso_date.try_cast("date"), permute_day)


@dataclass(frozen=True)
class _PiiKind:
    pattern: str
    permute: Callable[[Column, Feistel], Column]


# Regex and permutation for each PII kind. If two patterns match at the same position, the earlier takes precedence.
PII_KINDS = {
    "email": _PiiKind(
        r"[\p{L}\p{N}][\p{L}\p{N}_.%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    "secret": _PiiKind(r"[0-9A-Fa-f]{32,}+", _permute_secret),
    "iban": _PiiKind(
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
        _permute_iban,
    ),
    "card": _PiiKind(
        r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})",
        _permute_card_number,
    ),
    "ssn": _PiiKind(r"\d{3}-\d\d-\d{4}", _permute_ssn),
    "phone": _PiiKind(
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d{8,15}|\+\d{1,3}(?:[ .-]\d{1,8}){2,5}",
        _permute_phone,
    ),
    "ipv4": _PiiKind(r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _permute_ipv4),
    "date": _PiiKind(
        r"\d{4}-\d\d-\d\d|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4}", _permute_date
    ),
}
