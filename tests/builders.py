"""Builders for small test inputs. All providers and figures are synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.months import MONTH_NAMES
from tallyward.operators.cleaning import clean_panel
from tallyward.schema import FILE_HEADERS, INPUT_SCHEMAS, MEASURE_COLUMNS
from tallyward.sources.tables import table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def month(offset: int) -> date:
    """Return the first day of the month at ``offset``. Month 0 is April 2023, the start of a financial year."""
    years, month_index = divmod(offset + 3, 12)
    return date(2023 + years, month_index + 1, 1)


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_return(
    code: str | None = "AAA",
    when: int = 0,
    att: object = 1000,
    over: object = 250,
    **overrides: object,
) -> dict:
    """Build a raw return for month ``when`` with the given Type 1 attendances and breaches; other measures default to 0."""
    record = {
        "period": f"EDRet-{MONTH_NAMES[month(when).month - 1]}-{month(when).year}",
        "org_code": code,
        "parent_org": "NORTH",
        "org_name": f"{code} HOSPITAL",
        **dict.fromkeys(MEASURE_COLUMNS, 0),
        "att_type1": att,
        "over4hr_type1": over,
        "source_file": "desk.csv",
        "received_at": parse_utc_timestamp(f"{month(when + 1)} 12:00"),
        "submitted_at": parse_utc_timestamp("2025-06-01"),
        **overrides,
    }
    return {
        name: str(value) if name in MEASURE_COLUMNS and value is not None else value
        for name, value in record.items()
    }


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    fields = dict(field.split() for field in schema.split(", "))
    records = [
        row if isinstance(row, Mapping) else dict(zip(fields, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields.items()}),
    )


def table(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def add_sequential_ids(rows: Iterable[Mapping], id_column: str) -> list[dict]:
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, start=1)]


def make_raw_returns(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(
        spark, INPUT_SCHEMAS["monthly_returns"], add_sequential_ids(rows, "row_id")
    )


def make_raw_revisions(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(
        spark,
        INPUT_SCHEMAS["return_revisions"],
        add_sequential_ids(rows, "revision_id"),
    )


def make_panel(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return clean_panel(make_raw_returns(spark, *rows))


def write_input_tables(
    folder: Path, **rows_by_table: Iterable[Mapping | Sequence]
) -> str:
    """Write every input table to a folder. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(table_name, [])),
            table_path(str(folder), table_name),
        )
    return str(folder)


def make_csv_text(*rows: Mapping, headers: Sequence[str] = tuple(FILE_HEADERS)) -> str:
    """Build the CSV content of a return file from the given rows and headers."""
    buffer = io.StringIO()
    columns = [FILE_HEADERS.get(header.strip(), header) for header in headers]
    csv.writer(buffer).writerows(
        [headers, *([row.get(name) for name in columns] for row in rows)]
    )
    return buffer.getvalue()


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)
