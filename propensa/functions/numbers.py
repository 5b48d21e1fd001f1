"""Numeric parsing and null-safe arithmetic."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,2)"

# An optional sign, ASCII digits with at most one decimal point, and an optional exponent.
DECIMAL_NUMBER_PATTERN = (
    r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
)


def parse_number(text: Column) -> Column:
    """Trim ``text`` and parse it as a finite decimal number, returning null if invalid.

    A plain cast is too permissive: it also accepts 'NaN', 'Infinity', '1d' and hexadecimal.
    """
    trimmed = F.trim(text)
    number = trimmed.try_cast("double")
    return F.when(
        trimmed.rlike(DECIMAL_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number
    )


def number_status(text: Column) -> Column:
    """Return 'missing' for null or blank text, 'ok' for a valid number, and 'bad' otherwise."""
    return (
        F.when(text.isNull() | (F.trim(text) == ""), "missing")
        .when(parse_number(text).isNotNull(), "ok")
        .otherwise("bad")
    )


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, so aggregates skip it instead of treating it as the largest value."""
    return F.nanvl(value, F.lit(None).cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part, total) * 100


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a column, treating nulls as 0."""
    return F.coalesce(F.sum(amount), F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum a monetary column as a decimal with two fractional digits, treating nulls as 0."""
    return sum_or_zero(amount).cast(MONEY_TYPE)


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal from one string, because ``lit`` makes a JVM call per element."""
    text = ",".join(repr(float(value)) for value in values)
    return (F.split(F.lit(text), ",") if text else F.array()).cast("array<double>")
