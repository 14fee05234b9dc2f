"""Normalisation of Brazilian phone numbers to country code, area code and subscriber number, digits only."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from centavo.functions.columns import ColumnOrName

COUNTRY_CODE = "55"
FULL_LENGTHS = (12, 13)
NATIONAL_LENGTHS = (10, 11)


class PhoneRule(NamedTuple):
    """A rule that replaces ``prefix`` with the country code, optionally limited to numbers of the given ``lengths``."""

    name: str
    prefix: str
    lengths: tuple[int, ...] | None

    def matches(self, digits: Column) -> Column:
        has_prefix = digits.startswith(self.prefix)
        return (
            has_prefix & F.length(digits).isin(*self.lengths)
            if self.lengths
            else has_prefix
        )

    def apply(self, digits: Column) -> Column:
        return F.concat(
            F.lit(COUNTRY_CODE), F.substr(digits, F.lit(len(self.prefix) + 1))
        )


# Known input formats in priority order. Only the first matching rule is applied.
PHONE_RULES = (
    PhoneRule("fix_550", "550", None),
    PhoneRule("already_valid", "55", FULL_LENGTHS),
    PhoneRule("drop_zero", "0", NATIONAL_LENGTHS),
    PhoneRule("add_country", "", NATIONAL_LENGTHS),
)


def extract_digits(phone: ColumnOrName) -> Column:
    """Remove all characters except 0-9. Project the result as its own column, as the rules reference it repeatedly."""
    return F.regexp_replace(phone, "[^0-9]", "")


def normalize_phone(digits: Column) -> Column:
    """Normalise a digits-only phone number. Numbers that match no rule are left unchanged for investigation."""
    return _apply_first_matching_rule(
        digits, lambda rule: rule.apply(digits), otherwise=digits
    )


def phone_rule_name(digits: Column) -> Column:
    """Return the name of the rule ``normalize_phone`` applies, 'unchanged' if none matches, or 'missing' for null."""
    fallback = F.when(digits.isNull(), "missing").otherwise("unchanged")
    return _apply_first_matching_rule(
        digits, lambda rule: F.lit(rule.name), otherwise=fallback
    )


def has_full_length(phone: Column) -> Column:
    """Check whether the length is valid for a country code, area code and subscriber number."""
    return F.length(phone).isin(*FULL_LENGTHS)


def _apply_first_matching_rule(
    digits: Column, result_fn: Callable[[PhoneRule], Column], otherwise: Column
) -> Column:
    return F.coalesce(
        *(F.when(rule.matches(digits), result_fn(rule)) for rule in PHONE_RULES),
        otherwise
    )
