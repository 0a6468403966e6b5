"""Audit reports for ingestion and cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    max_by,
    min_by,
    posexplode,
    sha2,
    sort_array,
    struct,
    upper,
    when,
)

from tallyward.functions.months import month_index, utc_day
from tallyward.functions.numbers import sum_or_zero, whole_number
from tallyward.functions.text import has_text, normalize_text
from tallyward.operators import cleaning
from tallyward.plans.joins import salted_join
from tallyward.plans.lineage import checkpoint
from tallyward.plans.shapes import explode_rows
from tallyward.schema import MEASURE_COLUMNS, RATE
from tallyward.settings import DEFAULTS, Settings

# A return is due the month after its reporting month, so it is late from the second month onwards.
_LATE_THRESHOLD_MONTHS = 2


def stage_count_aggregates() -> list[Column]:
    """Build aggregate expressions over flagged returns for the row counts at each cleaning stage."""
    loaded_count = count("*")
    summary_count = _count_rejected(cleaning.SUMMARY_ROW)
    undated_count = _count_rejected(cleaning.UNDATED)
    invalid_rate_count = _count_rejected(cleaning.IMPOSSIBLE_RATE)
    return [
        loaded_count.alias("rows_loaded"),
        (loaded_count - summary_count).alias("after_total_removal"),
        undated_count.alias("undated"),
        (loaded_count - summary_count - undated_count).alias("clean_rows"),
        invalid_rate_count.alias("removed_above_100"),
        (loaded_count - summary_count - undated_count - invalid_rate_count).alias(
            "final_rows"
        ),
    ]


def ingest_audit(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row with the source file count and the row count at each cleaning stage."""
    file_count = count_distinct("source_file").alias("files")
    return cleaning.parse_and_flag_returns(raw, settings).agg(
        file_count, *stage_count_aggregates()
    )


def daily_intake(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count rows per UTC arrival date: received, rejected by reason, accepted, and accepted but late."""
    is_accepted = col("reason").isNull()
    is_late = month_index("day") - month_index("date") >= _LATE_THRESHOLD_MONTHS
    return (
        cleaning.parse_and_flag_returns(raw, settings)
        .withColumn("day", utc_day("received_at"))
        .groupBy("day")
        .agg(
            count("*").alias("rows_loaded"),
            _count_rejected(cleaning.SUMMARY_ROW).alias("summary_rows"),
            _count_rejected(cleaning.UNDATED).alias("undated"),
            _count_rejected(cleaning.IMPOSSIBLE_RATE).alias("above_100"),
            count_if(is_accepted).alias("accepted"),
            count_if(is_accepted & is_late).alias("late_rows"),
        )
    )


def coverage_summary(enriched: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarise rows, providers and date range before (``cleaned``) and after (``stored``) dropping invalid rates.

    Reports use the ``stored`` figures, which count all returns with a null code as one provider.
    The ``cleaned`` provider count excludes null codes.
    """
    has_invalid_rate = coalesce(col(RATE) > settings.high_rate, lit(False))
    stage_dates = {
        "cleaned": col("date"),
        "stored": when(~has_invalid_rate, col("date")),
    }
    is_provider = {
        "cleaned": col("org_code").isNotNull(),
        "stored": col("stored.n_rows") > 0,
    }
    provider_stats = enriched.groupBy("org_code").agg(
        *(
            struct(
                count(date).alias("n_rows"),
                F.min(date).alias("first"),
                F.max(date).alias("last"),
            ).alias(stage)
            for stage, date in stage_dates.items()
        )
    )
    return provider_stats.select(
        explode_rows(
            {
                "stage": lit(stage),
                "n_rows": sum_or_zero(f"{stage}.n_rows"),
                "providers": count_if(is_provider[stage]),
                "first_date": F.min(f"{stage}.first"),
                "last_date": F.max(f"{stage}.last"),
            }
            for stage in stage_dates
        )
    )


def period_spellings(raw: DataFrame) -> DataFrame:
    """Return each distinct period string with its parsed month and row count."""
    period_counts = raw.groupBy("period").agg(count("*").alias("n_rows"))
    return cleaning.period_to_month(period_counts).select("period", "date", "n_rows")


def coercion_losses(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the values of each measure that were null, parsed as numbers, or failed to parse."""
    parsed = cleaning.drop_summary_rows(raw, settings).withColumns(
        {f"{measure}_read": whole_number(measure) for measure in MEASURE_COLUMNS}
    )
    return parsed.select(
        explode_rows(
            {
                "measure": lit(measure),
                "n_null": count("*") - count(measure),
                "n_read": count(f"{measure}_read"),
                "n_lost": count(measure) - count(f"{measure}_read"),
                "n_negative": count_if(col(f"{measure}_read") < 0),
                "total": sum_or_zero(f"{measure}_read"),
            }
            for measure in MEASURE_COLUMNS
        )
    )


def file_total_check(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find files and measures whose last summary row is unparseable, missing, or differs from the detail row sum.

    Padded summary codes also match here, since treating such a row as detail would double the file's sums.
    """
    is_summary = normalize_text("org_code").eqNullSafe(settings.summary_code)
    rows = cleaning.coerce_measures(raw, MEASURE_COLUMNS).withColumn(
        "summary_id", when(is_summary, col("row_id"))
    )
    file_totals = rows.groupBy("source_file").agg(
        *(
            struct(
                max_by(measure, "summary_id").alias("stated"),
                sum_or_zero(when(col("summary_id").isNull(), col(measure))).alias(
                    "summed"
                ),
            ).alias(measure)
            for measure in MEASURE_COLUMNS
        )
    )
    return (
        file_totals.unpivot("source_file", list(MEASURE_COLUMNS), "measure", "sums")
        .select("source_file", "measure", "sums.stated", "sums.summed")
        .filter(~col("stated").eqNullSafe(col("summed")))
        .withColumn("difference", col("stated") - col("summed"))
    )


def duplicate_returns(panel: DataFrame) -> DataFrame:
    """Find provider-months with multiple returns and count their distinct sets of measure values."""
    versions = (
        cleaning.drop_missing_org_codes(panel)
        .groupBy("org_code", "date", *MEASURE_COLUMNS)
        .agg(
            count("*").alias("n_rows"),
            count_if(upper("period").contains("REVISED")).alias("n_revised"),
            F.sum("total_attendances").alias("total_attendances"),
        )
    )
    return (
        versions.groupBy("org_code", "date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_versions"),
            F.sum("n_revised").alias("n_revised"),
            F.sum("total_attendances").alias("total_attendances"),
        )
        .filter(col("n_rows") > 1)
    )


def duplicate_files(files: DataFrame) -> DataFrame:
    """Find files that duplicate the content of an ``original`` (the first received); loading both doubles its rows.

    Only a SHA-256 digest of the content is shuffled. Empty files are never treated as duplicates.
    """
    digest = when(has_text("content"), sha2("content", 256))
    return find_duplicates_by_digest(
        checkpoint(files.select("file_name", "received_at", digest.alias("digest")))
    )


def find_duplicates_by_digest(files: DataFrame) -> DataFrame:
    """Find duplicates as in :func:`duplicate_files`, using ``received_at`` and ``digest`` (null for empty files)."""
    digests = files.filter(col("digest").isNotNull())
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(
            min_by("file_name", struct("received_at", "file_name")).alias("original"),
            count("*").alias("files"),
        )
        .filter(col("files") > 1)
    )
    matched_files = salted_join(
        digests, duplicate_digests, ["digest"], ["file_name"], "inner"
    )
    return matched_files.filter(col("file_name") != col("original")).select(
        "file_name", "original"
    )


def reporting_gaps(panel: DataFrame) -> DataFrame:
    """Find months between each provider's first and last return in which only other providers reported."""
    # The arrays hold distinct months, so their size is bounded by the date range regardless of row count.
    provider_dates = checkpoint(
        panel.groupBy("org_code").agg(sort_array(collect_set("date")).alias("dates"))
    )
    collection_months = (
        provider_dates.select(explode("dates").alias("date"))
        .agg(collect_set("date"))
        .scalar()
    )
    previous_date = col("previous_date")
    next_date = col("next_date")
    missing_months = F.filter(
        "collection_months", lambda month: (month > previous_date) & (month < next_date)
    )
    return (
        provider_dates.filter(has_text("org_code"))
        .select(
            "org_code", "dates", posexplode("dates").alias("index", "previous_date")
        )
        .withColumn("next_date", get("dates", col("index") + 1))
        .filter(next_date > add_months(previous_date, 1))
        .withColumn("collection_months", collection_months)
        .select(
            "org_code", explode(missing_months).alias("date"), previous_date, next_date
        )
    )


def _count_rejected(reason: str) -> Column:
    return count_if(col("reason") == reason)
