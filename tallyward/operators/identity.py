"""Provider name history and entity resolution across name and code changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
)

from tallyward.functions.text import has_text
from tallyward.operators.cleaning import drop_missing_org_codes
from tallyward.plans.components import connected_components, with_group_minimum
from tallyward.plans.joins import salted_join
from tallyward.plans.lineage import checkpoint
from tallyward.schema import row_key_columns


def provider_name_history(panel: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history per code. Each version is valid from its first month until the next starts.

    Each month uses its first non-null name in load order. Missing months do not start a new version.
    """
    monthly_names = (
        drop_missing_org_codes(panel)
        .filter(col("org_name").isNotNull())
        .groupBy("org_code", "date")
        .agg(min_by("org_name", struct(*row_key_columns(panel))).alias("org_name"))
    )
    provider_window = Window.partitionBy("org_code").orderBy("date")
    unbounded_window = provider_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    name_changes = monthly_names.withColumns(
        {
            "months_left": count("*").over(unbounded_window)
            - row_number().over(provider_window)
            + 1,
            "is_new": ~col("org_name").eqNullSafe(
                lag("org_name").over(provider_window)
            ),
        }
    ).filter("is_new")
    return name_changes.select(
        "org_code",
        col("date").alias("valid_from"),
        lead("date").over(provider_window).alias("valid_to"),
        "org_name",
        (
            col("months_left") - lead("months_left", default=0).over(provider_window)
        ).alias("months"),
    )


def provider_identity_groups(panel: DataFrame) -> DataFrame:
    """Group provider codes into connected components, linked transitively by shared names.

    Each code gets an edge only to the smallest code with the same name. This gives the same components as
    linking all pairs, with just one edge per code and name regardless of how common the name is.
    """
    aliases = checkpoint(
        drop_missing_org_codes(panel).select("org_code", "org_name").distinct()
    )
    edges = with_group_minimum(
        aliases.filter(has_text("org_name")), "org_name", "org_code"
    )
    components = connected_components(edges.select("org_code", "minimum")).toDF(
        "org_code", "group_code"
    )
    component_sizes = components.groupBy("group_code").agg(
        count("*").alias("group_size")
    )
    components_with_size = salted_join(
        components, component_sizes, ["group_code"], ["org_code"]
    )
    return (
        aliases.select("org_code")
        .distinct()
        .join(components_with_size, "org_code", "left")
        .select(
            "org_code",
            coalesce("group_code", "org_code").alias("group_code"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
