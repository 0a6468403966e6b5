"""Four-hour rate expressions. Rates are stored to one decimal place, so sums and comparisons use integer tenths."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, rint, try_divide

from tallyward.functions.numbers import Ratio

_SPLIT_MODULUS = 2**36


def within_target_pct(attendances: Column, breaches: Column) -> Column:
    """Return the percentage of attendances without a breach, to one decimal place; null if there are no attendances.

    Published rates scale the double by ten and round half to even. Spark's ``round`` and ``bround`` use the
    decimal representation instead and can differ: 721 breaches in 2,000 must give 64.0, not 63.9.
    """
    total = attendances.cast("double")
    return rint(try_divide(total - breaches, total) * 100 * 10) / 10


def to_tenths(rate: Column) -> Column:
    """Convert a rate with one decimal place to an integer number of tenths, stored as a double."""
    return rint(rate * 10)


def rate_sum(rate: Column) -> Column:
    """Aggregate: return the exact sum of the non-null rates, in tenths.

    An extreme breach count can make the tenths overflow a bigint. Summing decimals is slow, so the high and low
    bits are summed separately as bigints.
    """
    high = (to_tenths(rate) / _SPLIT_MODULUS).cast("bigint")
    low = (to_tenths(rate) - high * float(_SPLIT_MODULUS)).cast("bigint")
    return F.sum(high).cast("decimal(19,0)") * _SPLIT_MODULUS + F.sum(low)


def mean_rate(rate: Column) -> Ratio:
    """Aggregate: return the exact, unweighted mean of the non-null rates."""
    return Ratio(rate_sum(rate), count(rate) * 10)


def rate_difference(rate: Column, other: Column) -> Column:
    """Return ``rate`` minus ``other``, exact to one decimal place."""
    return (to_tenths(rate) - to_tenths(other)) / 10
