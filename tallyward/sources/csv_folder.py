"""Read folders of CSV returns whose headers drift from file to file.

Spark's CSV reader matches columns by position across files, so a reordered file would silently swap its values.
This module resolves each record's cells by its own file's header. Normal-sized files are read whole, in one scan with
no shuffle regardless of the number of layouts. Larger files are read in blocks, so no file has to fit in one task.
"""

import re
import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    map_keys,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    transform,
    transform_values,
    when,
)

from tallyward.functions.codegen import isolate_codegen
from tallyward.functions.text import strip
from tallyward.paths import HadoopPath
from tallyward.plans.joins import salted_join
from tallyward.plans.lineage import stage
from tallyward.schema import FILE_HEADERS, RETURN_COLUMNS
from tallyward.sources import csv_text

CSV_GLOB = "[!.]*.csv"
UNKNOWN_CELLS = "unknown_cells"

# Pack input partitions by actual file size. With Spark's default 4 MB open cost, a task would get about 30 small files,
# spend as long setting up the parsing and cleaning as running them, and write a tiny file for the next step.
SMALL_FILES_CONFIG = {
    "spark.sql.files.openCostInBytes": "4k",
    "spark.sql.files.maxPartitionBytes": "16m",
}

_MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024
_MAX_UNKNOWN_HEADERS = 1000

# Spark percent-encodes file names as URI paths, where a plus sign is literal, so escape it before decoding.
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B'))"

# Matches headers that are empty or could collide with the library's own column names.
_RESERVED_NAME_PATTERN = re.compile(
    r"|date|period|reason|region|\w*_\w*", re.IGNORECASE
)


class UnreadableFolderError(ValueError):
    """Raised when reading a folder would drop a file or some of its columns."""


def csv_folder_scan(
    spark: SparkSession,
    folder: str,
    file_names: Sequence[str] | None = None,
    split_above: int = _MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the records of a folder's ``*.csv`` files, in the format returned by :func:`parse_file_records`.

    If ``file_names`` is given, only those files are opened and the folder is not listed. Files larger than
    ``split_above`` bytes are read in blocks, with the same result.
    """
    if file_names is None:
        raise_on_skipped_files(spark, folder)
    elif not file_names:
        return parse_file_records(
            spark.createDataFrame([], "file_name string, content string").limit(0)
        )
    paths = (
        [folder]
        if file_names is None
        else [f"{folder}/{_escape_glob(name)}" for name in file_names]
    )
    files = spark.read.load(paths, "binaryFile", pathGlobFilter=CSV_GLOB)
    is_large = col("_metadata.file_size") > split_above
    records = parse_file_records(
        files.filter(~is_large).select(
            scanned_file_name(), col("content").cast("string")
        )
    )
    if files.filter(is_large).isEmpty():
        return records
    large_files = spark.read.text(paths, lineSep="\n", pathGlobFilter=CSV_GLOB).filter(
        is_large
    )
    return records.unionByName(_parse_large_file_records(large_files))


def raise_on_skipped_files(spark: SparkSession, folder: str) -> None:
    """Raise if the folder has CSV files with a leading underscore, which Spark would silently skip."""
    if names := HadoopPath(spark, folder).names("_*.csv"):
        raise UnreadableFolderError(
            f"cannot read files whose names start with '_'; rename {', '.join(names)}"
        )


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Keep the rows whose ``file_name`` ends in ``.csv``."""
    return files.filter(col("file_name").endswith(".csv"))


def parse_file_records(files: DataFrame) -> DataFrame:
    """Parse rows of ``file_name`` and ``content`` into one row per record, excluding the header.

    The result has ``file_name``, a 1-based ``record_no``, the 22 return columns as untrimmed strings, and an
    ``unknown_cells`` map from each remaining header to its cell. Headers are trimmed and matched case-sensitively,
    using the first occurrence of a duplicate header. Empty and missing cells are null.
    """
    # With a plain posexplode, Catalyst would infer a filter for empty files that parses every file two more times.
    return (
        files.select("file_name", csv_text.records("content").alias("records"))
        .withColumn("records", csv_text.complete("records"))
        .transform(_with_header_indices, get("records", 0))
        .select("*", posexplode_outer("records").alias("record_no", "record"))
        .transform(_align_to_schema)
    )


def expand_unknown_cells(records: DataFrame, existing: Sequence[str] = ()) -> DataFrame:
    """Expand ``unknown_cells`` into one string column per header, named by :func:`map_unknown_headers`."""
    names = map_unknown_headers(
        records.select(explode(map_keys(UNKNOWN_CELLS))), existing
    )
    columns = {name: col(UNKNOWN_CELLS)[header] for header, name in names.items()}
    return records.withColumns(columns).drop(UNKNOWN_CELLS)


def map_unknown_headers(
    headers: DataFrame, existing: Sequence[str] = ()
) -> dict[str, str]:
    """A column name for every spelling in a table of unknown headers. Over a thousand are an error.

    A header keeps its name, with the prefix ``extra_`` if it is empty or could be a panel column. Spark ignores case in
    names, so a spelling whose name is held by an ``existing`` column or an earlier header gets its checksum appended.
    """
    distinct_headers = sorted(
        header for (header,) in headers.distinct().take(_MAX_UNKNOWN_HEADERS + 1)
    )
    if len(distinct_headers) > _MAX_UNKNOWN_HEADERS:
        raise UnreadableFolderError(
            f"over {_MAX_UNKNOWN_HEADERS} unknown headers: do some files lack a header line?"
        )
    used_names = {name.lower(): name for name in existing}
    names = {}
    for header in distinct_headers:
        name = f"extra_{header}" if _RESERVED_NAME_PATTERN.fullmatch(header) else header
        while used_names.setdefault(name.lower(), name) != name:
            name = f"{name}_{zlib.crc32(header.encode()):08x}"
        names[header] = name
    return names


def header_drift_report(files: DataFrame) -> DataFrame:
    """Report how each file's header differs from the expected one, given rows of ``file_name`` and ``content``."""
    expected = _expected_headers()
    positions = transform("headers", lambda header: array_position(expected, header))
    unknown = F.filter("headers", lambda header: ~array_contains(expected, header))
    return (
        _extract_raw_headers(files)
        .withColumn("headers", transform("as_written", strip))
        .withColumn("places", array_remove(positions, 0))
        .select(
            "file_name",
            size("headers").cast("bigint").alias("n_headers"),
            size(array_except(expected, "headers")).cast("bigint").alias("n_missing"),
            array_join(unknown, "|").alias("unknown_headers"),
            (col("as_written") != col("headers")).alias("padded"),
            (col("places") != sort_array("places")).alias("reordered"),
        )
    )


def header_columns(files: DataFrame) -> DataFrame:
    """List each file's headers with their 1-based position and target column, which is null for a repeated header."""
    headers = _extract_raw_headers(files).withColumn(
        "headers", transform("as_written", strip)
    )
    headers = stage(headers, "headers")
    names = FILE_HEADERS | map_unknown_headers(
        headers.select(explode(array_except("headers", _expected_headers())))
    )
    column_name = element_at(
        map_from_arrays(lit(list(names)), lit(list(names.values()))), strip("header")
    )
    position = (col("index") + 1).cast("bigint")
    return headers.select(
        "*", posexplode("as_written").alias("index", "header")
    ).select(
        "file_name",
        position.alias("position"),
        "header",
        when(array_position("headers", strip("header")) == position, column_name).alias(
            "column_name"
        ),
    )


def scanned_file_name() -> Column:
    """Return the base name of each row's source file, aliased as ``file_name``."""
    return expr(_FILE_NAME_EXPR).alias("file_name")


def _escape_glob(name: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


def _parse_large_file_records(large_files: DataFrame) -> DataFrame:
    lines = large_files.select(
        scanned_file_name(),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line_id"),
        col("value").alias("line"),
    )
    records = stage(csv_text.records_from_lines(lines), "records")
    layouts = _with_header_indices(
        records.filter(col("record_no") == 0), col("record")
    ).drop("record_no", "record")
    return _align_to_schema(salted_join(records, layouts, ["file_name"], ["record_no"]))


def _expected_headers() -> Column:
    return lit(list(FILE_HEADERS))


def _extract_raw_headers(files: DataFrame) -> DataFrame:
    cells = coalesce(
        transform(csv_text.cells(col("record")), csv_text.unescaped), array()
    )
    return files.withColumn("record", csv_text.first_record("content")).select(
        "file_name", cells.alias("as_written")
    )


def _with_header_indices(files: DataFrame, header_record: Column) -> DataFrame:
    """Add the index of each expected header (-1 if missing) and a map from each unknown header to its index."""
    expected = _expected_headers()
    unknown = array_except("headers", expected)

    def to_indices(headers: Column) -> Column:
        return transform(
            headers, lambda header: array_position("headers", header).cast("int") - 1
        )

    headers = transform(
        csv_text.cells(header_record), lambda cell: strip(csv_text.unescaped(cell))
    )
    layout = {
        "known_indexes": to_indices(expected),
        "unknown_indexes": map_from_arrays(unknown, to_indices(unknown)),
    }
    return files.withColumn("headers", headers).withColumns(layout).drop("headers")


def _align_to_schema(records: DataFrame) -> DataFrame:
    def get_cell(index: Column) -> Column:
        text = get("cells", index)
        return isolate_codegen(when(~text.isin("", '""'), csv_text.unescaped(text)))

    return (
        records.filter(col("record_no") > 0)
        .withColumn("cells", csv_text.cells(col("record")))
        .select(
            "file_name",
            col("record_no").cast("bigint"),
            *(
                get_cell(col("known_indexes")[position]).alias(name)
                for position, name in enumerate(RETURN_COLUMNS)
            ),
            transform_values("unknown_indexes", lambda _, index: get_cell(index)).alias(
                UNKNOWN_CELLS
            ),
        )
    )
