"""Build the six standard reports using only the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyward.jobs.tables import TABLES
from tallyward.operators.breakdowns import regional_performance
from tallyward.operators.focus import entity_trend
from tallyward.operators.league import bottom_entities, top_entities
from tallyward.operators.national import fiscal_year_summary, national_trend
from tallyward.plans.shapes import union_by_name
from tallyward.settings import DEFAULTS, Settings
from tallyward.sources.store import Store

# Maps each report name to its row label column, in presentation order.
REPORTS = {
    "national_trend": "month",
    "bottom_entities": "org_name",
    "top_entities": "org_name",
    "entity_trend": "month",
    "fiscal_year_summary": "financial_year",
    "regional_performance": "region",
}


def publish_reports(store: Store, output: Store, settings: Settings = DEFAULTS) -> None:
    """Overwrite the ``REPORTS`` in ``output``. Each report stores its row order in a ``position`` column."""
    panel, national, focus = map(store.read, TABLES)
    output.publish_all(
        {
            "national_trend": national_trend(national, settings),
            "bottom_entities": bottom_entities(panel, settings),
            "top_entities": top_entities(panel, settings),
            "entity_trend": entity_trend(focus),
            "fiscal_year_summary": fiscal_year_summary(national, settings),
            "regional_performance": regional_performance(panel, settings),
        }
    )


def read_report_figures(output: Store) -> DataFrame:
    """Return all published report figures as one long-format table, for comparing runs."""
    return union_by_name(
        _unpivot_report(output.read(name), name, label_col)
        for name, label_col in REPORTS.items()
    )


def _unpivot_report(report: DataFrame, name: str, label_col: str) -> DataFrame:
    measures = [
        column
        for column, dtype in report.dtypes
        if dtype != "string" and column != "position"
    ]
    id_cols = [
        lit(name).alias("report"),
        col("position"),
        col(label_col).alias("label"),
    ]
    value_cols = [col(measure).cast("double").alias(measure) for measure in measures]
    return report.unpivot(id_cols, value_cols, "measure", "value")
