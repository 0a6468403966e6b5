"""Read quoted figures from Parquet or hand-edited CSV and JSON Lines files, and export them for editing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    size,
    when,
)

from tallyward.functions.numbers import finite_number, whole_number
from tallyward.functions.text import strip, raise_unreadable_file
from tallyward.paths import HadoopPath
from tallyward.plans.lineage import stage
from tallyward.plans.shapes import union_by_name
from tallyward.sources.csv_export import export_csv
from tallyward.sources.csv_folder import (
    CSV_GLOB,
    UNKNOWN_CELLS,
    csv_folder_scan,
    scanned_file_name,
)
from tallyward.sources.tables import read_input

FORMATS = ("csv", "json")

_FIELDS = ("figure_id", "report_id", "org_code", "metric", "expected")
_NUMERIC_PARSERS = {
    "figure_id": whole_number,
    "report_id": whole_number,
    "expected": finite_number,
}
_JSON_GLOB = "[!_.]*.{json,jsonl}"


def read_figures(spark: SparkSession, path: str) -> DataFrame:
    """Read figures from all ``.csv``, ``.json`` and ``.jsonl`` files at a path, or as Parquet if there are none.

    Fields are matched by name; missing fields, empty cells and JSON nulls become null. A malformed record raises an
    error naming its file. Text files are read eagerly so that a downstream filter cannot hide malformed records.
    """
    location = HadoopPath(spark, path)
    readers = {CSV_GLOB: _read_csv_fields, _JSON_GLOB: _read_json_fields}
    raw_dfs = [
        read(spark, path)
        for pattern, read in readers.items()
        if location.count(pattern)
    ]
    if not raw_dfs:
        return read_input(spark, "quoted_figures", path)
    typed_df = union_by_name(raw_dfs).withColumns(
        {name: _parse_numeric_field(name) for name in _NUMERIC_PARSERS}
    )
    return stage(typed_df.select(*_FIELDS), "figures")


def export_figures(figures: DataFrame, folder: str, file_format: str) -> None:
    """Export figures for manual editing in one of ``FORMATS``. Neither supports NaN or infinity, which become null."""
    finite_df = figures.withColumn(
        "expected", when(F.abs("expected") < float("inf"), col("expected"))
    )
    if file_format == "csv":
        export_csv(finite_df.select(*_FIELDS), folder)
    else:
        finite_df.select(*_FIELDS).write.json(folder)


def _read_csv_fields(spark: SparkSession, path: str) -> DataFrame:
    cells = col(UNKNOWN_CELLS)
    has_fields = arrays_overlap(map_keys(cells), lit(list(_FIELDS)))
    validated = when(has_fields, cells).otherwise(
        raise_unreadable_file(f"its header names none of {', '.join(_FIELDS)}")
    )
    return csv_folder_scan(spark, path).select(
        "file_name", *(validated[name].alias(name) for name in _FIELDS)
    )


def _read_json_fields(spark: SparkSession, path: str) -> DataFrame:
    # Wrap each line in an array; otherwise from_json would silently drop anything after the first object.
    fields_ddl = ", ".join(f"{name}: string" for name in _FIELDS)
    objects = from_json(
        concat(lit("["), "value", lit(",null]")), f"array<struct<{fields_ddl}>>"
    )
    is_one_object = (
        (size("objects") == 2)
        & get("objects", 0).isNotNull()
        & get("objects", 1).isNull()
    )
    figure = when(is_one_object, get("objects", 0)).otherwise(
        raise_unreadable_file("a line is not one JSON object")
    )
    lines = spark.read.text(path, pathGlobFilter=_JSON_GLOB).filter(
        strip("value") != ""
    )
    parsed_df = lines.select(scanned_file_name(), objects.alias("objects"))
    return parsed_df.select("file_name", figure.alias("figure")).select(
        "file_name", "figure.*"
    )


def _parse_numeric_field(name: str) -> Column:
    number = coalesce(
        _NUMERIC_PARSERS[name](name),
        raise_unreadable_file(f"a value of {name} is no valid number"),
    )
    return when(col(name).isNotNull(), number)
