"""Numeric parsing and exact arithmetic on counts, independent of row order."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from tallyward.functions.codegen import isolate_codegen
from tallyward.functions.text import WHITESPACE, quoted, strip

_WIDE_INTEGER = "decimal(38,0)"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
# From this magnitude up, a double has no fractional part to round, and scaling to thousandths can overflow a bigint.
_DOUBLE_INTEGRAL_THRESHOLD = 2.0**52
_WHITESPACE_SQL = "".join(f"\\u{ord(character):04x}" for character in WHITESPACE)


def whole_number(name: str) -> Column:
    """Parse the string column ``name`` as a bigint, or null if the value is not an exact integer.

    Accepts ``-5``, ``+07``, ``12.0`` and ``1.2E+03``; rejects ``12.5``, ``1,234``, ``12d`` and ``NaN``.
    Nearly all values are plain integers and need only one cast. The rest are rounded to the nearest integer
    and accepted only if their significant digits are unchanged.
    """
    col_sql = quoted(name)
    rounded_sql = f"try_cast(try_cast(btrim({col_sql}, '{_WHITESPACE_SQL}') AS decimal(19,0)) AS bigint)"
    input_digits = f"btrim(regexp_replace({col_sql}, '[eE].*|[^0-9]', ''), '0')"
    rounded_digits = f"btrim(cast({rounded_sql} AS string), '-0')"
    fallback_sql = f"CASE WHEN {input_digits} = {rounded_digits} THEN {rounded_sql} END"
    return isolate_codegen(
        expr(f"coalesce(try_cast({col_sql} AS bigint), {fallback_sql})")
    )


def finite_number(name: str) -> Column:
    """Parse the string column ``name`` as a double, or null if not finite. Use for measures that may be fractional."""
    text = strip(quoted(name))
    value = text.try_cast("double")
    return isolate_codegen(
        when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)
    )


def sum_or_zero(values: Column | str) -> Column:
    """Aggregate: sum the values, treating nulls as 0. The result is never null."""
    return coalesce(F.sum(values), lit(0))


@dataclass(frozen=True, eq=False)
class Ratio:
    """A ratio of two integer columns that stays exact until it is rounded or compared.

    The last digits of a floating-point mean depend on how the data is partitioned, which is enough to
    change a rounded value or swap two ranks. The denominator is never negative; if it is 0, all results
    are null.
    """

    numerator: Column
    denominator: Column

    @classmethod
    def constant(cls, value: float) -> Ratio:
        """Build an exact ratio from the decimal representation of ``value``."""
        fraction = Fraction(str(value))
        return cls(lit(fraction.numerator), lit(fraction.denominator))

    @classmethod
    def unpack(cls, name: str) -> Ratio:
        """Read a ratio from a struct column created by :meth:`packed`."""
        return cls(col(f"{name}.numerator"), col(f"{name}.denominator"))

    def packed(self) -> Column:
        """Pack the numerator and denominator into a struct column to pass the ratio between transformations."""
        return struct(
            self.numerator.alias("numerator"), self.denominator.alias("denominator")
        )

    def __sub__(self, other: Ratio) -> Ratio:
        return Ratio(
            _to_wide_integer(self.numerator) * other.denominator
            - _to_wide_integer(other.numerator) * self.denominator,
            _to_wide_integer(self.denominator) * other.denominator,
        )

    def value(self) -> Column:
        """Convert the ratio to the nearest double."""
        return try_divide(
            self.numerator.cast("double"), self.denominator.cast("double")
        )

    def rounded(self, scale: int) -> Column:
        """Round to ``scale`` decimal places (half away from zero) and return a double."""
        return when(self._is_huge(), self.value()).otherwise(
            self._in_units_of(scale) / 10**scale
        )

    def whole(self) -> Column:
        """Round to the nearest bigint (half away from zero)."""
        return self._in_units_of(0)

    def sort_key(self) -> list[Column]:
        """Return sort keys for the exact ratio: the integer part as a double, then two 18-digit fractional blocks."""
        parts = []
        remainder = _to_wide_integer(self.numerator)
        for _ in range(3):
            parts.append(self._quotient(remainder))
            remainder = remainder % self.denominator * 10**18
        return [when(self._is_huge(), self.value()).otherwise(parts[0]), *parts[1:]]

    def _is_huge(self) -> Column:
        return F.abs(self.value()) >= _DOUBLE_INTEGRAL_THRESHOLD

    def _in_units_of(self, scale: int) -> Column:
        with_guard_digit = self._quotient(
            _to_wide_integer(self.numerator) * 10 ** (scale + 1)
        )
        return call_function("div", F.round(with_guard_digit, -1), lit(10))

    def _quotient(self, dividend: Column) -> Column:
        return when(
            self.denominator != 0, call_function("div", dividend, self.denominator)
        )


def _to_wide_integer(number: Column) -> Column:
    return number.cast(_WIDE_INTEGER)


def mean_count(counts: Column | str) -> Ratio:
    """Aggregate: return the exact mean of an integer column, ignoring nulls."""
    return Ratio(F.sum(counts), F.count(counts))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place."""
    return Ratio(part * 100, total).rounded(1)


def to_millions(count: Column) -> Column:
    """Convert a count to millions, rounded to two decimal places."""
    return Ratio(count, lit(1_000_000)).rounded(2)
