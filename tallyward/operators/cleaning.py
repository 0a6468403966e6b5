"""Cleaning of raw string-typed returns into the typed provider-by-month panel.

Every step is a narrow transformation, so the whole chain runs in the scan stage without a shuffle, on both batch
and streaming DataFrames. Nothing is deduplicated: duplicate and revised returns are all kept.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, upper, when

from tallyward.functions.codegen import isolate_codegen
from tallyward.functions.months import parse_period_month
from tallyward.functions.numbers import finite_number, whole_number
from tallyward.functions.rates import within_target_pct
from tallyward.functions.text import WHITESPACE, has_text, quoted, normalize_text
from tallyward.plans.shapes import evaluate_once
from tallyward.schema import (
    DERIVED_METRICS,
    FILE_HEADERS,
    IDENTIFIER_COLUMNS,
    LONG_WAITS,
    RATE,
    TEXT_COLUMNS,
    TOTAL_COMPONENTS,
)
from tallyward.settings import DEFAULTS, Settings

SUMMARY_ROW = "summary_row"
UNDATED = "undated"
IMPOSSIBLE_RATE = "rate_above_100"

_DIAGNOSTIC_COLUMNS = (
    "row_id",
    "revision_id",
    "file_name",
    "record_no",
    "org_code",
    "period",
)


def standardise_headers(
    returns: DataFrame, headers: Mapping[str, str] = FILE_HEADERS
) -> DataFrame:
    """Trim column names and map known file headers to their short names; others pass through."""
    stripped = (name.strip(WHITESPACE) for name in returns.columns)
    names = [headers.get(name, name) for name in stripped]
    return returns if names == returns.columns else returns.toDF(*names)


def drop_summary_rows(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Drop the rows that hold a file's totals. Codes are compared untrimmed, and rows with null codes are kept."""
    return raw_df.filter(~_is_summary_row(settings))


def get_measure_parser(settings: Settings = DEFAULTS) -> Callable[[str], Column]:
    """Return the configured parser for converting a string column to a numeric measure."""
    return finite_number if settings.fractional_measures else whole_number


def coerce_measures(
    returns: DataFrame,
    columns: Sequence[str] | None = None,
    read: Callable[[str], Column] = whole_number,
) -> DataFrame:
    """Parse string columns as numbers, with null for unparseable values.

    Defaults to every string column that does not identify the return, including unknown columns.
    """
    if columns is None:
        columns = [
            name
            for name, dtype in returns.dtypes
            if dtype == "string" and name not in TEXT_COLUMNS
        ]
    return returns.withColumns({name: read(name) for name in columns})


def period_to_month(returns: DataFrame) -> DataFrame:
    """Add ``date``, the first day of the month parsed from ``period``, or null if it cannot be parsed."""
    return returns.withColumn("date", parse_period_month("period"))


def drop_undated(returns: DataFrame) -> DataFrame:
    """Drop rows whose period could not be parsed as a month."""
    return returns.filter(col("date").isNotNull())


def normalise_identifiers(
    returns: DataFrame, columns: Sequence[str] = IDENTIFIER_COLUMNS
) -> DataFrame:
    """Trim and upper-case codes, names and regions."""
    return returns.withColumns({name: normalize_text(name) for name in columns})


def row_totals(
    returns: DataFrame, totals: Mapping[str, Sequence[str]] = TOTAL_COMPONENTS
) -> DataFrame:
    """Add total attendances, breaches and admissions across departments, treating nulls as 0.

    An integer total that overflows 64 bits raises an error identifying the return.
    """
    return returns.withColumns(
        {
            name: _row_total(returns, name, components)
            for name, components in totals.items()
        }
    )


def within_target_rate(returns: DataFrame) -> DataFrame:
    """Add the Type 1 four-hour rate; null unless there are attendances and a breach count."""
    return returns.withColumn(
        RATE, _return_rate(col("att_type1"), col("over4hr_type1"))
    )


def fill_missing_zero(
    returns: DataFrame, columns: Sequence[str] = (LONG_WAITS,)
) -> DataFrame:
    """Fill nulls with 0 in the columns that providers leave blank when the count is zero."""
    return returns.fillna(0, subset=list(columns))


def drop_impossible_rates(
    enriched_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Drop returns with a rate above 100. Null and negative rates are kept."""
    return enriched_df.filter(col(RATE).isNull() | (col(RATE) <= settings.high_rate))


def parse_returns(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse every row and derive its month, totals and rate, without dropping any."""
    return (
        raw_df.transform(coerce_measures, read=get_measure_parser(settings))
        .transform(period_to_month)
        .transform(normalise_identifiers)
        .transform(evaluate_once, "date", "att_type1", "over4hr_type1")
        .transform(row_totals)
        .transform(within_target_rate)
        .transform(fill_missing_zero)
        .select(*map(quoted, raw_df.columns), "date", *DERIVED_METRICS)
    )


def enrich_returns(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse returns, dropping summary and undated rows. Impossible rates are kept for the quality checks."""
    return drop_undated(
        parse_returns(
            drop_summary_rows(standardise_headers(raw_df), settings), settings
        )
    )


def clean_panel(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the panel used by all reports: the enriched returns, excluding those with impossible rates."""
    return drop_impossible_rates(enrich_returns(raw_df, settings), settings)


def parse_and_flag_returns(
    raw_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse every row, flagging rejected rows with a ``reason`` and keeping their raw values in ``as_received``."""
    flagged_df = raw_df.withColumns(
        {"_is_summary": _is_summary_row(settings), "as_received": struct("*")}
    )
    parsed_df = parse_returns(flagged_df, settings)
    reason = _rejection_reason(col("_is_summary"), col("date"), col(RATE), settings)
    as_received = when(reason.isNotNull(), col("as_received"))
    return parsed_df.withColumns({"reason": reason, "as_received": as_received}).drop(
        "_is_summary"
    )


def mark_rejections(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add a rejection ``reason``, null for valid rows, leaving the raw columns unchanged."""
    parse_measure = get_measure_parser(settings)
    parsed_columns = {
        "_date": parse_period_month("period"),
        "_attendances": parse_measure("att_type1"),
        "_breaches": parse_measure("over4hr_type1"),
    }
    rate = _return_rate(col("_attendances"), col("_breaches"))
    reason = _rejection_reason(_is_summary_row(settings), col("_date"), rate, settings)
    return (
        evaluate_once(raw_df.withColumns(parsed_columns), *parsed_columns)
        .withColumn("reason", reason)
        .drop(*parsed_columns)
    )


def rejected_returns(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the raw rows that cleaning rejects, with the first ``reason`` that applies."""
    return mark_rejections(raw_df, settings).filter(col("reason").isNotNull())


def eligible_months(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter to returns of major departments that meet the minimum volume for comparison and have a rate."""
    return panel.filter(
        (col("att_type1") >= settings.min_volume) & col(RATE).isNotNull()
    )


def drop_missing_org_codes(panel: DataFrame) -> DataFrame:
    """Drop returns with a null or empty code, which cannot be attributed to a provider."""
    return panel.filter(has_text("org_code"))


def _is_summary_row(settings: Settings) -> Column:
    return upper("org_code").eqNullSafe(settings.summary_code)


def _row_total(returns: DataFrame, name: str, components: Sequence[str]) -> Column:
    terms = [f"coalesce({component}, 0)" for component in components]
    fast_sum = reduce("try_add({}, {})".format, terms)
    decimal_sum = " + ".join(f"cast({term} AS decimal(19,0))" for term in terms)
    diagnostic_columns = ", ".join(
        column for column in _DIAGNOSTIC_COLUMNS if column in returns.columns
    )
    overflow_error = f"raise_error('{name} does not fit 64 bits in the return ' || to_json(struct({diagnostic_columns})))"
    return isolate_codegen(
        expr(
            f"coalesce({fast_sum}, try_cast({decimal_sum} AS bigint), {overflow_error})"
        )
    )


def _return_rate(attendances: Column, breaches: Column) -> Column:
    return when(attendances > 0, within_target_pct(attendances, breaches))


def _rejection_reason(
    is_summary: Column, date: Column, rate: Column, settings: Settings
) -> Column:
    return (
        when(is_summary, SUMMARY_ROW)
        .when(date.isNull(), UNDATED)
        .when(rate > settings.high_rate, IMPOSSIBLE_RATE)
    )
