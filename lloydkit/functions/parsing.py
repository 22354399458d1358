"""Strict text-to-number parsing shared by the CSV loaders and the results readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Words such as nan, inf or N/A do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Words a float parser reads as NaN or infinity, with an optional sign, in any case.
NON_FINITE_PATTERN = r"^[+-]?(nan|inf|infinity)$"


def parse_decimal(text: Column) -> Column:
    """The value of the trimmed text when it is a finite decimal number, else NULL.

    Values too large for a double (such as ``1e309``) are NULL as well.
    """
    t = F.trim(text)
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def is_decimal(text: Column) -> Column:
    return F.coalesce(F.trim(text).rlike(DECIMAL_PATTERN), F.lit(False))


def is_non_finite_word(text: Column) -> Column:
    return F.coalesce(F.lower(F.trim(text)).rlike(NON_FINITE_PATTERN), F.lit(False))


def parse_int(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))
