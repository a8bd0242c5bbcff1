"""Regex patterns for PII, with Spark expressions to validate and normalise the matches."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class PiiType(NamedTuple):
    """A regex and an ``entity`` function that normalises a match, or returns null if invalid."""

    pattern: str
    entity: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _normalize_ip_address(match: Column) -> Column:
    octet_pattern = r"0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"
    is_valid = match.rlike(rf"^{octet_pattern}(\.{octet_pattern}){{3}}\z")
    return F.when(is_valid, F.regexp_replace(match, r"(?<![0-9])0+(?=[0-9])", ""))


def _normalize_card_number(match: Column) -> Column:
    def compute_luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = _extract_digits(match)
    terms = F.transform(F.split(F.reverse(digits), ""), compute_luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.when(F.length(digits).between(16, 19), F.when(checksum % 10 == 0, digits))


def _normalize_phone_number(match: Column) -> Column:
    return F.when(
        F.length(_extract_digits(match)).between(8, 15), _extract_digits(match)
    )


# The possessive quantifiers and lookbehinds do not change what these patterns match. They keep
# matching time linear and stack depth constant on very long runs of letters or digits.
PII_TYPES = {
    "email": PiiType(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.lower,
    ),
    "ip": PiiType(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _normalize_ip_address),
    "card": PiiType(r"[0-9](?:[\x20-]?[0-9])++", _normalize_card_number),
    "phone": PiiType(r"\+[0-9][\x20().0-9-]+[0-9]", _normalize_phone_number),
}

# Cheap prefilter: every valid match of any PII type contains a match of this pattern.
_PREFILTER_PATTERN = (
    r"[@+0-9](?:(?<=@)|(?<=\+)[0-9]|\.[0-9]++\.[0-9]|(?:[\x20-]?[0-9]){15})"
)


def may_contain_pii(text: Column) -> Column:
    """Check whether a text may contain a valid PII match, with no false negatives."""
    return text.rlike(_PREFILTER_PATTERN)
