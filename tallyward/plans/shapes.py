"""DataFrame reshaping helpers shared by several operators."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, first, grouping, inline, struct, when

from tallyward.functions.text import quoted
from tallyward.plans.lineage import checkpoint


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine summaries of at most one row each into a single row. An empty summary's columns are null."""
    union_df = union_by_name(summaries)
    return union_df.agg(
        *(first(name, ignorenulls=True).alias(name) for name in union_df.columns)
    )


def aggregate_by_each_key(
    rows: DataFrame, aggregates_by_key: Mapping[str, Sequence[Column]]
) -> list[DataFrame]:
    """Eagerly compute ``rows.groupBy(key).agg(*aggregates)`` for each ``key: aggregates`` in a single scan."""
    aggregate_structs = [
        when(grouping(key) == 0, struct(*aggregates)).alias(f"by_{key}")
        for key, aggregates in aggregates_by_key.items()
    ]
    aggregated_df = checkpoint(
        rows.groupingSets([[key] for key in aggregates_by_key], *aggregates_by_key).agg(
            *aggregate_structs
        )
    )
    return [
        aggregated_df.filter(col(f"by_{key}").isNotNull()).select(key, f"by_{key}.*")
        for key in aggregates_by_key
    ]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Build a generator for ``select`` that emits one row for each mapping of column names to values."""
    structs = (
        struct(*(value.alias(name) for name, value in row.items())) for row in rows
    )
    return inline(array(*structs))


def evaluate_once(rows: DataFrame, *names: str) -> DataFrame:
    """Block predicate pushdown on the named columns so that each is evaluated once, and move them last.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which repeats
    costly parsing for every reference to a column. It does not push down filters on a generator's output.
    Predicate pushdown and column pruning still apply to the other columns.
    """
    other_columns = [quoted(name) for name in rows.columns if name not in names]
    return rows.select(*other_columns, inline(array(struct(*names))))
