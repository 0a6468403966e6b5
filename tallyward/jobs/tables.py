"""Publish the three stored tables that reports read from, and keep them in sync.

``panel`` holds the clean returns, partitioned by month. ``national`` and ``focus`` are derived from it, and the rows
of ``focus`` are returned in date order.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyward.operators.focus import date_sort_columns, entity_subset
from tallyward.operators.national import merge_national_partials, national_monthly
from tallyward.plans.concurrency import run_concurrently
from tallyward.plans.shapes import union_by_name
from tallyward.settings import DEFAULTS, Settings
from tallyward.sources.store import Store

PANEL, NATIONAL, FOCUS = TABLES = ("panel", "national", "focus")


def publish_panel(store: Store, panel: DataFrame) -> None:
    """Overwrite the panel without a shuffle. Apply :func:`repartition_by_month` first if read from many small files."""
    store.publish(PANEL, panel, partition_by="date", rebalance=False)


def repartition_by_month(panel: DataFrame) -> DataFrame:
    """Rebalance the rows so that each month is written as a few evenly sized files."""
    return panel.hint("rebalance", "date")


def publish_tables(
    store: Store, panel: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Overwrite all three tables and register them for SQL queries. ``panel`` is computed only once."""
    store = store.pinned(*TABLES)
    publish_panel(store, panel)
    refresh_months(store, None, settings)
    store.register(*TABLES)


def refresh_months(
    store: Store, months: Sequence[date] | None, settings: Settings = DEFAULTS
) -> None:
    """Recompute ``months`` in the derived tables, reading only those panel partitions. Pass None for a full refresh."""
    panel = store.read(PANEL)
    if months is None or not (store.has(NATIONAL) and store.has(FOCUS)):
        national, focus = national_monthly(panel), entity_subset(panel, settings)
    else:
        is_stale = col("date").isin(list(months))
        national = union_by_name(
            [
                national_monthly(panel.filter(is_stale)),
                store.read(NATIONAL).filter(~is_stale),
            ]
        )
        focus = union_by_name(
            [
                entity_subset(panel.filter(is_stale), settings),
                store.read(FOCUS).filter(~is_stale),
            ]
        )
    run_concurrently(
        store.spark,
        lambda: store.publish(NATIONAL, national),
        lambda: store.publish(
            FOCUS, _rebalance(focus), order_by=date_sort_columns(panel)
        ),
    )


def update_derived_tables(
    store: Store, added: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Incrementally update the derived tables with newly appended panel rows, without scanning the panel.

    The tables must have been in sync with the panel before the append.
    """
    if not (store.has(NATIONAL) and store.has(FOCUS)):
        refresh_months(store, None, settings)
        return
    run_concurrently(
        store.spark,
        lambda: store.publish(
            NATIONAL,
            merge_national_partials(
                store.read(NATIONAL).unionByName(national_monthly(added))
            ),
        ),
        lambda: store.append(FOCUS, _rebalance(entity_subset(added, settings))),
    )


def collect_distinct_months(returns: DataFrame) -> list[date]:
    """Collect the distinct months in ``returns`` as a sorted list."""
    return sorted(row.date for row in returns.select("date").distinct().collect())


def _rebalance(focus: DataFrame) -> DataFrame:
    # One provider's rows are spread across all tasks, so without a rebalance each task would write a tiny file.
    return focus.hint("rebalance")
