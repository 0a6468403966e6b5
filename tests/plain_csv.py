"""Reference parser for return files, built on Python's csv module and used to verify the Spark reader."""

import csv
import io
from collections.abc import Mapping

import pyarrow.parquet as pq

from tallyward.schema import FILE_HEADERS
from tallyward.sources.tables import table_path

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_archived_files(data_dir: str) -> dict[str, str]:
    """Return the content of each archived ``.csv`` file, keyed by file name."""
    files = pq.read_table(table_path(data_dir, "return_files")).to_pylist()
    return {
        file["file_name"]: file["content"]
        for file in files
        if file["file_name"].endswith(".csv")
    }


def parse_csv(content: str) -> tuple[list[str], list[list[str]]]:
    """Parse CSV text into its raw headers and data rows."""
    records = [
        cells
        for cells in csv.reader(
            io.StringIO(content.removeprefix(BYTE_ORDER_MARK), newline="")
        )
        if cells
    ]
    return (records[0], records[1:]) if records else ([], [])


def read_records(files: Mapping[str, str]) -> list[dict]:
    """Return all records with standard column names, ordered by file name and record number."""
    rows = []
    for name, content in sorted(files.items()):
        headers, records = parse_csv(content)
        for record_no, cells in enumerate(records, start=1):
            by_header = {}
            for header, cell in zip(headers, cells + [""] * len(headers)):
                by_header.setdefault(header.strip(), cell or None)
            known_cells = {
                column: by_header.pop(header, None)
                for header, column in FILE_HEADERS.items()
            }
            rows.append(
                {
                    "file_name": name,
                    "record_no": record_no,
                    **known_cells,
                    "unknown_cells": by_header,
                }
            )
    return rows
