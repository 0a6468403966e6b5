import random

import pytest
from pyspark.errors import SparkRuntimeException

from tallyward.queries import files as file_queries
from tallyward.schema import FILE_HEADERS, RETURN_COLUMNS
from tallyward.session import configured
from tallyward.sources import csv_folder
from tallyward.sources import csv_text as grammar
from tallyward.sources.archive import extract_files
from tallyward.sources.tables import read_table
from tests.builders import make_csv_text, make_return, table, write_files
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.plain_csv import (
    BYTE_ORDER_MARK,
    read_archived_files,
    read_records,
    parse_csv,
)

# Synthetic files that deliberately cover CSV edge cases.
ORG_NAMES = [
    'a, "b"',
    "two\nlines",
    "two\r\nlines",
    "gap\n\nbetween\n",
    "back\\",
    '"',
    '""',
    ',"',
    " padded ",
    "é",
]
CSV_FILES = {
    "plain.csv": make_csv_text(
        *(make_return(f"C{n}", org_name=name) for n, name in enumerate(ORG_NAMES * 3))
    ),
    "reordered (1) + 50%.csv": make_csv_text(
        make_return(Beds="7"), headers=["Beds", *reversed(FILE_HEADERS)]
    ),
    "marked[1].csv": BYTE_ORDER_MARK
    + '"Org Code"," Period\t"\r\n"A",""\r\n\r\n"B","x"',
    "ragged.csv": '\n\nOrg Code,Org name,Org Code,,org code\nA\n\r\n,,\n""\n \nB,b,C,d,e,surplus\r\n#no comment\n',
    "stray.csv": 'Org Code,Org name\nA,5" pipe\nB,a""b\nC,"open\nshut"and"after\nD,"x\n","y\n"\nE,last\n',
    "header_only.csv": make_csv_text(),
    "blank.csv": "\r\n",
    "empty.csv": "",
}
IGNORED_FILES = dict.fromkeys(
    ["old.csv.bak", "notes.txt", "LOUD.CSV"], make_csv_text(make_return())
)


def create_files_df(spark, files):
    return table(spark, "file_name string, content string", files.items())


def collect_in_file_order(records):
    return [row.asDict() for row in records.orderBy("file_name", "record_no").collect()]


def test_records_match_python_csv_parser(spark, tmp_path):
    folder = write_files(tmp_path, CSV_FILES | IGNORED_FILES)
    assert collect_in_file_order(
        csv_folder.csv_folder_scan(spark, folder)
    ) == read_records(CSV_FILES)


@pytest.mark.parametrize("split_above, block_bytes", [(0, 37), (100, 1000)])
def test_splitting_files_into_blocks_preserves_records(
    spark, tmp_path, split_above, block_bytes
):
    folder = write_files(tmp_path, CSV_FILES | IGNORED_FILES)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}):
        assert collect_in_file_order(
            csv_folder.csv_folder_scan(spark, folder, split_above=split_above)
        ) == read_records(CSV_FILES)


def test_parses_unescaped_quote_and_very_long_cell(spark):
    long_name = 'x"\n' * 40_000
    content = 'Org Code,Org name\nA,5" pipe\nB,"' + long_name.replace('"', '""') + '"\n'
    records = csv_folder.parse_file_records(create_files_df(spark, {"a.csv": content}))
    assert collect_sorted_rows(records, "org_code", "org_name") == [
        ("A", '5" pipe'),
        ("B", long_name),
    ]


def has_closed_quotes(content):
    return parse_csv(content + "\nend")[1][-1] == ["end"]


@pytest.mark.parametrize(
    "split_above, block_bytes", [(10**6, 10**6), (0, 90), (0, 10**6)]
)
def test_random_files_match_python_csv_parser_at_any_block_size(
    spark, tmp_path, split_above, block_bytes
):
    rng = random.Random(block_bytes)
    texts = (
        "".join(rng.choices(['"', '"', ",", "\n", "\r\n", "a", "é"], k=200))
        for _ in range(24)
    )
    files = {
        f"{n}.csv": f"Org Code,Org name,Period\n{text}" for n, text in enumerate(texts)
    }
    files = {
        name: content for name, content in files.items() if has_closed_quotes(content)
    }
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": str(block_bytes),
        "spark.sql.files.openCostInBytes": "1",
    }
    with configured(spark, partition_conf):
        records = csv_folder.csv_folder_scan(
            spark, write_files(tmp_path, files), split_above=split_above
        )
        assert len(files) > 8 and collect_in_file_order(records) == read_records(files)


@pytest.mark.parametrize("split_above", [0, 10**6])
def test_unclosed_quote_raises_error_with_file_name(spark, tmp_path, split_above):
    folder = write_files(
        tmp_path,
        {"good.csv": make_csv_text(make_return()), "bad.csv": 'Org Code\nA\n"B""\nC\n'},
    )
    with pytest.raises(
        SparkRuntimeException, match="bad.csv: a quoted cell is never closed"
    ):
        csv_folder.csv_folder_scan(spark, folder, split_above=split_above).count()


def test_rejects_record_exceeding_max_length(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(grammar, "_LONGEST_RECORD", 100)
    with pytest.raises(SparkRuntimeException, match="long.csv: a record runs on"):
        csv_folder.csv_folder_scan(
            spark,
            write_files(tmp_path, {"long.csv": '"' + "x\n" * 80 + '"'}),
            split_above=0,
        )


def test_reports_file_that_spark_would_skip(spark, tmp_path):
    with pytest.raises(csv_folder.UnreadableFolderError, match="_b.csv"):
        csv_folder.csv_folder_scan(
            spark,
            write_files(
                tmp_path,
                {"a.csv": make_csv_text(), "_b.csv": make_csv_text(make_return())},
            ),
        )


def test_header_mapping_matches_populated_columns(spark):
    headers = [
        "Org Code",
        "Beds",
        "BEDS",
        "date",
        "Date",
        "org_code",
        "",
        "No. `x`",
        " Org Code",
    ]
    files = create_files_df(
        spark, {"a.csv": ",".join(headers) + "\n1,2,3,4,5,6,7,8,9\n"}
    )
    row = (
        csv_folder.expand_unknown_cells(csv_folder.parse_file_records(files))
        .drop("file_name", "record_no")
        .first()
    )
    column_by_position = {
        int(cell): name for name, cell in row.asDict().items() if cell
    }
    assert dict(
        collect_sorted_rows(csv_folder.header_columns(files), "position", "column_name")
    ) == column_by_position | {9: None}
    assert [column_by_position[position] for position in (1, 3, 6, 7, 8)] == [
        "org_code",
        "BEDS",
        "extra_org_code",
        "extra_",
        "No. `x`",
    ]


def test_header_case_variants_map_to_stable_columns_across_loads(spark):
    first_mapping = csv_folder.map_unknown_headers(
        table(spark, "header string", [("Beds",), ("BEDS",)]), existing=["Beds"]
    )
    second_mapping = csv_folder.map_unknown_headers(
        table(spark, "header string", [("BEDS",)]),
        existing=list(first_mapping.values()),
    )
    assert (
        first_mapping["Beds"] == "Beds"
        and second_mapping["BEDS"] == first_mapping["BEDS"] != "BEDS"
    )


def test_rejects_too_many_unknown_headers(spark):
    with pytest.raises(csv_folder.UnreadableFolderError, match="unknown headers"):
        csv_folder.map_unknown_headers(spark.range(1001).selectExpr("string(id)"))


def test_header_drift(spark):
    assert collect_sorted_rows(
        csv_folder.header_drift_report(create_files_df(spark, CSV_FILES))
    ) == [
        ("blank.csv", 0, 22, "", False, False),
        ("empty.csv", 0, 22, "", False, False),
        ("header_only.csv", 22, 0, "", False, False),
        ("marked[1].csv", 2, 20, "", True, True),
        ("plain.csv", 22, 0, "", False, False),
        ("ragged.csv", 5, 20, "|org code", False, True),
        ("reordered (1) + 50%.csv", 23, 0, "Beds", False, True),
        ("stray.csv", 2, 20, "", False, False),
    ]


def test_extract_files_preserves_content(spark, tmp_path):
    folder = tmp_path / "drop folder"
    extract_files(create_files_df(spark, CSV_FILES | IGNORED_FILES), str(folder))
    assert {
        path.name: path.read_bytes().decode() for path in folder.iterdir()
    } == CSV_FILES | IGNORED_FILES


def test_extract_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a plain file name"):
        extract_files(
            create_files_df(spark, {"../escape.csv": ""}), str(tmp_path / "drop")
        )
    assert not (tmp_path / "escape.csv").exists()


def test_sample_archive_matches_python_csv_parser(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    files = read_archived_files(data_dir)
    records = read_records(files)
    scanned_df = file_queries.csv_folder_scan(spark, data_dir)
    assert_same_rows(
        scanned_df.collect(),
        ([row[name] for name in ("file_name", *RETURN_COLUMNS)] for row in records),
    )

    headers = {name: parse_csv(content)[0] for name, content in files.items()}
    assert_same_rows(
        file_queries.standardise_headers(spark, data_dir).collect(),
        (
            (name, position, header, FILE_HEADERS.get(header.strip(), header.strip()))
            for name, raw_headers in headers.items()
            for position, header in enumerate(raw_headers, start=1)
        ),
    )
    assert_same_rows(
        collect_sorted_rows(
            file_queries.header_drift_report(spark, data_dir),
            "file_name",
            "n_headers",
            "n_missing",
        ),
        (
            (name, len(cells), len(FILE_HEADERS.keys() - map(str.strip, cells)))
            for name, cells in headers.items()
        ),
    )

    source_counts = [
        read_table(spark, data_dir, table_name).count()
        for table_name in ("monthly_returns", "return_revisions")
    ]
    union_df = file_queries.union_returns(spark, data_dir)
    counts = union_df.selectExpr(
        "count(row_id)", "count(revision_id)", "count(file_name)", "count(*)"
    )
    assert collect_sorted_rows(counts) == [
        (*source_counts, len(records), sum(source_counts) + len(records))
    ]
