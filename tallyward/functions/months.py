"""Date expressions for reporting months, financial years and arrival dates, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    make_date,
    min_by,
    month,
    regexp_extract,
    struct,
    substring_index,
    try_element_at,
    unix_seconds,
    upper,
    when,
)

# Full English month names in calendar order, as they appear in period strings.
MONTH_NAMES = (
    "JANUARY FEBRUARY MARCH APRIL MAY JUNE JULY AUGUST SEPTEMBER OCTOBER NOVEMBER DECEMBER"
).split()

_YEAR_AFTER_SECOND_HYPHEN = r"^[^-]*+-[^-]*+-(?!0000)([0-9]{4})"
_SECONDS_PER_DAY = 86_400


def parse_period_month(period: Column | str) -> Column:
    """Parse a period like ``EDRet-April-2023-REVISED`` into the first day of its month, or null if invalid.

    Years have four digits, so a table with one row per month never exceeds 120,000 rows regardless of input
    size. This bound makes it safe to broadcast such tables or sort them in a single task.
    """
    map_entries = ", ".join(
        f"'{name}', {number}" for number, name in enumerate(MONTH_NAMES, start=1)
    )
    month_name = upper(substring_index(substring_index(period, "-", 2), "-", -1))
    year = regexp_extract(period, _YEAR_AFTER_SECOND_HYPHEN, 1).try_cast("int")
    return make_date(
        year, try_element_at(expr(f"map({map_entries})"), month_name), lit(1)
    )


def month_label(date: Column | str) -> Column:
    """Format a date as a month label like ``Apr 2023``."""
    return date_format(date, "MMM yyyy")


def month_index(date: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date) * 12 + month(date)


def financial_year_start(date: Column | str, first_month: int) -> Column:
    """Return the calendar year in which the date's financial year starts."""
    return F.year(date) - (month(date) < first_month).cast("int")


def financial_year_label(start_year: Column) -> Column:
    """Format a financial year as a label like ``2023-24``."""
    return format_string("%d-%02d", start_year, (start_year + 1) % 100)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_of_min(value: Column) -> Column:
    """Aggregate: return the ``date`` of the minimum non-null value, breaking ties by earliest date."""
    return min_by("date", when(value.isNotNull(), struct(value, "date")))


def month_of_max(value: Column) -> Column:
    """Aggregate: return the ``date`` of the maximum non-null value, breaking ties by earliest date."""
    return month_of_min(-value)
