"""CSV exports for the dashboard: KPI cards, the top ten providers and the national extracts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyward.jobs.tables import TABLES
from tallyward.operators.focus import kpi_cards
from tallyward.operators.national import bi_extract, labelled_month_extract
from tallyward.operators.ranking import leaderboard, get_top_standings
from tallyward.plans.concurrency import run_concurrently
from tallyward.plans.lineage import checkpoint
from tallyward.plans.shapes import explode_rows, union_by_name
from tallyward.settings import DEFAULTS, Settings
from tallyward.sources.csv_export import export_csv_file
from tallyward.sources.store import Store


def publish_dashboard(
    store: Store, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the five CSV files in ``folder`` and return all values displayed on the dashboard."""
    panel, national, focus = map(store.read, TABLES)
    kpi_df = kpi_cards(focus, national, settings)
    monthly_df = bi_extract(national)
    top_providers_df = checkpoint(
        leaderboard(get_top_standings(panel, settings), settings)
    )
    exports = {
        "national_monthly": (national, "date"),
        "labelled_month_extract": (labelled_month_extract(national), "sort_order"),
        "bi_extract": (monthly_df, "sort_order"),
        "kpi_cards": (kpi_df, "target"),
        "top_providers": (top_providers_df, "rank"),
    }
    run_concurrently(
        store.spark,
        *(
            partial(export_csv_file, df, f"{folder}/{name}.csv", [sort_col])
            for name, (df, sort_col) in exports.items()
        ),
    )
    unpivoted_kpis = explode_rows(
        {"position": lit(position), "label": lit(name), "value": col(name)}
        for position, name in enumerate(kpi_df.columns, start=1)
    )
    return union_by_name(
        [
            _build_visual_rows("kpi", kpi_df.select(unpivoted_kpis)),
            _build_visual_rows(
                "attendances",
                monthly_df.select("sort_order", "month_label", "total_attendances"),
            ),
            _build_visual_rows(
                "top_providers", top_providers_df.select("rank", "org_name", "mean_4hr")
            ),
        ]
    )


def _build_visual_rows(visual_name: str, df: DataFrame) -> DataFrame:
    return df.toDF("position", "label", "value").select(
        lit(visual_name).alias("visual"),
        col("position").cast("bigint"),
        "label",
        col("value").cast("double"),
    )
