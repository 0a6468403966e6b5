"""Tests for manually entered quoted figures. All data is synthetic, and malformed records are intentional."""

import pytest
from pyspark.errors import SparkRuntimeException

from tallyward.schema import INPUT_SCHEMAS
from tallyward.sources.figures import FORMATS, export_figures, read_figures
from tests.builders import table, write_files
from tests.comparing import collect_sorted_rows


def test_fields_are_matched_by_name_in_csv_and_json(spark, tmp_path):
    files = {
        "a.csv": 'expected,metric,figure_id,org_code,remark\r\n6,focus_rank,1," r\ntf",x\r\n,,2\r\n',
        "b.json": '{"expected": 6, "figure_id": 3, "org_code": ""}\n\n{"figure_id": 4, "metric": null}\n',
    }
    assert collect_sorted_rows(read_figures(spark, write_files(tmp_path, files))) == [
        (1, None, " r\ntf", "focus_rank", 6.0),
        (2, None, None, None, None),
        (3, None, "", None, 6.0),
        (4, None, None, None, None),
    ]
    assert read_figures(spark, str(tmp_path / "a.csv")).count() == 2


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trip_preserves_precision_and_special_characters(
    spark, tmp_path, file_format
):
    rows = [(2**63 - 1, -(2**63), ' a,"b"\r\n\\', "é\r", 0.1 + 0.2)]
    rows += [(1, 2, '"', "NULL", 5e-324), (2, 3, "#", " ", 1.7e308)]
    figures = table(
        spark,
        INPUT_SCHEMAS["quoted_figures"],
        [*rows, (3, 4, None, None, float("nan"))],
    )
    export_figures(figures, str(tmp_path / "figures"), file_format)
    assert collect_sorted_rows(
        read_figures(spark, str(tmp_path / "figures"))
    ) == sorted([*rows, (3, 4, None, None, None)])


@pytest.mark.parametrize(
    "name, content",
    [
        ("word.csv", "figure_id,expected\n1,six\n"),
        ("headless.csv", "1,1,RTF,rows,6\n2,1,RTF,rows,6\n"),
        ("cut.json", '{"figure_id": 1}\n{"figure_id": 2, "expected":\n'),
        ("two.json", '{"figure_id": 1} {"figure_id": 2}\n'),
        ("fraction.json", '{"figure_id": 1.5}\n'),
    ],
)
def test_malformed_record_raises_error_with_file_name(spark, tmp_path, name, content):
    with pytest.raises(SparkRuntimeException, match=f"cannot read {name}"):
        read_figures(spark, write_files(tmp_path, {name: content}))
