"""The overall ranking of providers by their mean four-hour rate.

Providers are keyed by code only, so a rename cannot split one into two short series. Means are compared
exactly and ties go to the lower code. The panel is first aggregated to *standings*, one row per provider. These
can still be too large for one task, so none of these operators sorts them in a single partition.
"""

from collections.abc import Callable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc_nulls_last,
    first,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    substring,
    unix_date,
    when,
)

from tallyward.functions.numbers import Ratio
from tallyward.functions.rates import mean_rate, rate_sum, to_tenths
from tallyward.operators.focus import meets_national_rate
from tallyward.operators.national import activity_sums, national_mean, pooled_rate
from tallyward.plans.joins import join_months, salted_join
from tallyward.plans.lineage import checkpoint
from tallyward.plans.numbering import number_rows, global_row_number
from tallyward.plans.shapes import aggregate_by_each_key, combine_summaries
from tallyward.schema import NATIONAL_RATE, RATE, row_key_columns
from tallyward.settings import DEFAULTS, Settings

# Maps an output column name to its aggregate expression and the function that merges partial aggregates.
AggregateSpecs = Mapping[str, tuple[Column, Callable[[str], Column]]]

# As an offset from _DAY_ZERO, every date with a four-digit year is a positive number below _DAYS.
_DAY_ZERO, _DAYS = -1_000_000, 10_000_000


def provider_standings(
    panel: DataFrame, extra: AggregateSpecs | None = None
) -> DataFrame:
    """Aggregate to one row per code, including null, in a single scan that also computes any ``extra`` aggregates.

    ``n_rows`` counts all of a provider's rows and ``months`` those with a rate. ``mean_rate`` and ``mean_att`` are
    packed :class:`Ratio` columns over the rows with a rate. ``org_name`` is the provider's latest name.
    """
    return _aggregate_with_latest_name(panel, {**_sum_specs(), **(extra or {})}).select(
        *_mean_columns(), "org_name", *(extra or ())
    )


def provider_means(panel: DataFrame) -> DataFrame:
    """Return the standings without names, which avoids reading and cleaning the widest column."""
    return (
        panel.groupBy("org_code")
        .agg(*_aggregate_columns(_sum_specs()))
        .select(*_mean_columns())
    )


def aggregate_means_and_national(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`provider_means` and the national table in a single scan."""
    provider_sums, monthly_sums = aggregate_by_each_key(
        panel, {"org_code": _aggregate_columns(_sum_specs()), "date": activity_sums()}
    )
    return provider_sums.select(*_mean_columns()), monthly_sums.withColumn(
        NATIONAL_RATE, pooled_rate()
    )


def get_top_standings(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return standings for the :func:`leaderboard` providers only, skipping the name lookup for the rest."""
    providers, sort_order = _prepare_rank_order(
        filter_rated_providers(provider_means(panel))
    )
    top_codes = [
        row.org_code for row in providers.orderBy(*sort_order).take(settings.table_size)
    ]
    is_top_provider = col("org_code").isin(top_codes) | (
        col("org_code").isNull() & lit(None in top_codes)
    )
    top_providers = (
        panel.filter(is_top_provider)
        .groupBy("org_code")
        .agg(*_aggregate_columns(_sum_specs()), _latest_name(panel))
    )
    return top_providers.select(*_mean_columns(), "org_name")


def filter_rated_providers(standings: DataFrame) -> DataFrame:
    """Keep providers with at least one rate. The others have no major department and are not comparable."""
    return standings.filter(col("months") > 0)


def with_rank(
    standings: DataFrame, mean: str = "mean_rate", name: str = "rank"
) -> DataFrame:
    """Add every provider's rank by a packed mean; null for those without that mean."""
    rank = when(Ratio.unpack(mean).denominator > 0, col(name))
    return number_rows(*_prepare_rank_order(standings, mean), name).select(
        *standings.columns, rank.alias(name)
    )


def compute_provider_rank(
    standings: DataFrame, org_code: str, mean: str = "mean_rate", name: str = "rank"
) -> DataFrame:
    """Return one row with a provider's rank, or null. Counts the providers ranked at or above it to avoid a sort."""
    provider_mean = (
        standings.filter(col("org_code") == org_code).agg(first(mean)).scalar()
    )
    mean_diff = (Ratio.unpack(mean) - Ratio.unpack("own_mean")).numerator
    rank = count_if(
        (mean_diff > 0) | ((mean_diff == 0) & (col("org_code") <= org_code))
    )
    return standings.withColumn("own_mean", provider_mean).agg(
        when(rank > 0, rank).alias(name)
    )


def latest_name(panel: DataFrame) -> DataFrame:
    """Return each code's latest non-null name and its month. Ties go to the first row loaded."""
    named_df = panel.filter(col("org_name").isNotNull())
    return _aggregate_with_latest_name(
        named_df, {"date": (F.max("date"), F.max)}
    ).select("org_code", "org_name", "date")


def entity_means(standings: DataFrame) -> DataFrame:
    """Return each rated provider's unrounded means, count of rated rows and, if present, latest name."""
    return filter_rated_providers(standings).select(
        *_unpacked_metric_columns(), *{"org_name"}.intersection(standings.columns)
    )


def entity_ranking(ranked_standings: DataFrame) -> DataFrame:
    """Return the :func:`entity_means` metrics plus the rank, given the output of :func:`with_rank`."""
    return filter_rated_providers(ranked_standings).select(
        *_unpacked_metric_columns(), "org_name", "rank"
    )


def attach_latest_name(df: DataFrame, latest_names: DataFrame) -> DataFrame:
    """Add the names from :func:`latest_name` to a table with one row per code, using a null-safe left join."""
    lookup_df = latest_names.select(col("org_code").alias("named_code"), "org_name")
    return df.join(
        lookup_df, col("org_code").eqNullSafe(col("named_code")), "left"
    ).drop("named_code")


def leaderboard(standings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the top-ranked providers, formatted for display."""
    providers, sort_order = _prepare_rank_order(filter_rated_providers(standings))
    top_providers = providers.orderBy(*sort_order).limit(settings.table_size)
    return top_providers.select(
        global_row_number(*sort_order).alias("rank"),
        "org_code",
        substring("org_name", 1, settings.name_width).alias("org_name"),
        Ratio.unpack("mean_rate").rounded(1).alias("mean_4hr"),
    )


def entity_rank_card(
    standings: DataFrame, national: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the focus provider's means, signed gap to the national mean and rank. Empty if it has no rate."""
    providers = checkpoint(
        filter_rated_providers(standings).select("org_code", "mean_rate", "mean_att")
    )
    card = combine_summaries(
        providers.filter(col("org_code") == settings.focus_code),
        providers.agg(count("*").alias("ranked_orgs")),
        compute_provider_rank(providers, settings.focus_code),
        national_mean(national),
    )
    return card.filter(col("org_code").isNotNull()).select(
        "org_code",
        Ratio.unpack("mean_att").whole().alias("mean_att"),
        Ratio.unpack("mean_rate").rounded(2).alias("mean_4hr"),
        _gap_to_national_mean().alias("gap"),
        "rank",
        "ranked_orgs",
    )


def provider_benchmark_cards(
    panel: DataFrame, national: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Benchmark each ranked provider: gap to the national mean, months ahead and on target, best and worst month."""
    rate = col(RATE)
    national_rates = checkpoint(national.select("date", NATIONAL_RATE))
    # Encode the rate and date in one number, so that min() selects the earliest month with the best or worst rate.
    scaled_rate = (
        coalesce(
            to_tenths(rate).try_cast("bigint"), to_tenths(rate).cast("decimal(24,0)")
        )
        * _DAYS
    )
    benchmark_specs = {
        "months_ahead": (count_if(meets_national_rate()), F.sum),
        "months_on_target": (count_if(rate >= settings.target), F.sum),
        "best_date": (F.min(_day_offset() - scaled_rate), F.min),
        "worst_date": (F.min(_day_offset() + scaled_rate), F.min),
    }
    decoded_dates = {
        name: date_from_unix_date(pmod(name, lit(_DAYS)).cast("int") + _DAY_ZERO)
        for name in ("best_date", "worst_date")
    }
    standings = provider_standings(
        join_months(panel, national_rates), benchmark_specs
    ).withColumns(decoded_dates)
    ranked_standings = with_rank(filter_rated_providers(standings).drop("mean_att"))
    return ranked_standings.withColumn(
        "national_mean", national_mean(national_rates).scalar()
    ).select(
        "org_code",
        "org_name",
        "rank",
        "months",
        Ratio.unpack("mean_rate").value().alias("mean_4hr"),
        _gap_to_national_mean().alias("gap"),
        *benchmark_specs,
    )


def rename_split_impact(panel: DataFrame) -> DataFrame:
    """Compare each renamed provider's true rank with the rank each of its names would have as a separate provider."""
    mean = Ratio.unpack("mean_rate")
    per_name = (
        panel.filter(col(RATE).isNotNull())
        .groupBy("org_code", "org_name")
        .agg(
            count("*").alias("months"), mean_rate(col(RATE)).packed().alias("mean_rate")
        )
    )
    per_name, sort_order = _prepare_rank_order(per_name)
    split_ranks = number_rows(
        per_name, [*sort_order, col("org_name").asc_nulls_last()], "split_rank"
    )
    providers = split_ranks.groupBy("org_code").agg(
        count("*").alias("n_names"),
        Ratio(F.sum(mean.numerator), F.sum(mean.denominator))
        .packed()
        .alias("mean_rate"),
    )
    renamed_providers = with_rank(providers, name="true_rank").filter(
        col("n_names") > 1
    )
    joined_df = salted_join(
        split_ranks,
        renamed_providers.select("org_code", "true_rank"),
        ["org_code"],
        ["org_name"],
        "inner",
    )
    return joined_df.select(
        "org_code",
        "org_name",
        "months",
        mean.value().alias("mean_4hr"),
        "split_rank",
        "true_rank",
    )


def _prepare_rank_order(
    standings: DataFrame, mean: str = "mean_rate"
) -> tuple[DataFrame, list[Column]]:
    """Return the standings with sort key columns added, and the rank ordering on them. Missing means sort last.

    Sorting directly on the key expressions would re-evaluate them for every comparison.
    """
    sort_keys = {
        f"sort_key_{index}": expr
        for index, expr in enumerate(Ratio.unpack(mean).sort_key())
    }
    return standings.withColumns(sort_keys), [
        *map(desc_nulls_last, sort_keys),
        asc_nulls_last("org_code"),
    ]


def _sum_specs() -> AggregateSpecs:
    rate = col(RATE)
    return {
        "n_rows": (count("*"), F.sum),
        "months": (count(rate), F.sum),
        "rate_sum": (rate_sum(rate), F.sum),
        "att_sum": (F.sum(when(rate.isNotNull(), col("total_attendances"))), F.sum),
    }


def _mean_columns() -> list[Column | str]:
    months = col("months")
    means = {
        "mean_rate": Ratio(col("rate_sum"), months * 10),
        "mean_att": Ratio(col("att_sum"), months),
    }
    return [
        "org_code",
        "n_rows",
        "months",
        *(mean.packed().alias(name) for name, mean in means.items()),
    ]


def _aggregate_columns(specs: AggregateSpecs) -> list[Column]:
    return [aggregate.alias(name) for name, (aggregate, _) in specs.items()]


def _aggregate_with_latest_name(panel: DataFrame, specs: AggregateSpecs) -> DataFrame:
    """Compute the given aggregates and the latest ``org_name`` for each code.

    Aggregating strings forces a sort-based aggregation, so the panel is first hash-aggregated by code and name, with
    recency encoded as a number. Streams (one aggregation only) and file name row keys (not encodable) skip this step.
    """
    if panel.isStreaming or row_key_columns(panel) != ["row_id"]:
        return panel.groupBy("org_code").agg(
            *_aggregate_columns(specs), _latest_name(panel)
        )
    recency = _day_offset().cast("decimal(7,0)") * lit(Decimal(2**64)) - col("row_id")
    per_name = panel.groupBy("org_code", "org_name").agg(
        *_aggregate_columns(specs), F.max(recency).alias("recency")
    )
    latest_org_name = max_by(
        "org_name", when(col("org_name").isNotNull(), col("recency"))
    ).alias("org_name")
    return per_name.groupBy("org_code").agg(
        *(merge(name).alias(name) for name, (_, merge) in specs.items()),
        latest_org_name,
    )


def _latest_name(panel: DataFrame) -> Column:
    sort_key = struct(-unix_date("date"), *row_key_columns(panel))
    return min_by("org_name", when(col("org_name").isNotNull(), sort_key)).alias(
        "org_name"
    )


def _day_offset() -> Column:
    return unix_date("date") - _DAY_ZERO


def _unpacked_metric_columns() -> list[Column]:
    return [
        col("org_code"),
        Ratio.unpack("mean_rate").value().alias("mean_4hr"),
        Ratio.unpack("mean_att").value().alias("mean_att"),
        col("months"),
    ]


def _gap_to_national_mean() -> Column:
    return (Ratio.unpack("mean_rate") - Ratio.unpack("national_mean")).rounded(1)
