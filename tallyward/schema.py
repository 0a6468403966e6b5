"""Column names, column groups and schemas for the returns, the panel built from them and the input tables."""

from pyspark.sql import DataFrame

# Maps the exact source file headers, in their usual order, to standard column names.
FILE_HEADERS = {
    "Period": "period",
    "Org Code": "org_code",
    "Parent Org": "parent_org",
    "Org name": "org_name",
    "A&E attendances Type 1": "att_type1",
    "A&E attendances Type 2": "att_type2",
    "A&E attendances Other A&E Department": "att_other",
    "A&E attendances Booked Appointments Type 1": "att_booked_type1",
    "A&E attendances Booked Appointments Type 2": "att_booked_type2",
    "A&E attendances Booked Appointments Other Department": "att_booked_other",
    "Attendances over 4hrs Type 1": "over4hr_type1",
    "Attendances over 4hrs Type 2": "over4hr_type2",
    "Attendances over 4hrs Other Department": "over4hr_other",
    "Attendances over 4hrs Booked Appointments Type 1": "over4hr_booked_type1",
    "Attendances over 4hrs Booked Appointments Type 2": "over4hr_booked_type2",
    "Attendances over 4hrs Booked Appointments Other Department": "over4hr_booked_other",
    "Patients who have waited 4-12 hs from DTA to admission": "wait_4_12hr_dta",
    "Patients who have waited 12+ hrs from DTA to admission": "wait_12hr_plus_dta",
    "Emergency admissions via A&E - Type 1": "emerg_adm_type1",
    "Emergency admissions via A&E - Type 2": "emerg_adm_type2",
    "Emergency admissions via A&E - Other A&E department": "emerg_adm_other",
    "Other emergency admissions": "emerg_adm_other2",
}

RETURN_COLUMNS = tuple(FILE_HEADERS.values())
IDENTIFIER_COLUMNS = ("org_code", "parent_org", "org_name")
MEASURE_COLUMNS = tuple(
    name for name in RETURN_COLUMNS if name not in ("period", *IDENTIFIER_COLUMNS)
)
LOAD_ORDER_COLUMNS = ("row_id", "file_name", "record_no")
TEXT_COLUMNS = ("period", *IDENTIFIER_COLUMNS, "source_file", "file_name")

# Booked appointments are retained during cleaning but excluded from all totals.
TOTAL_COMPONENTS = {
    "total_attendances": ("att_type1", "att_type2", "att_other"),
    "total_over4hr": ("over4hr_type1", "over4hr_type2", "over4hr_other"),
    "total_emerg_adm": (
        "emerg_adm_type1",
        "emerg_adm_type2",
        "emerg_adm_other",
        "emerg_adm_other2",
    ),
}

RATE = "type1_4hr_pct"
NATIONAL_RATE = "national_4hr_pct"
LONG_WAITS = "wait_12hr_plus_dta"
DERIVED_METRICS = ("total_attendances", "total_over4hr", RATE, "total_emerg_adm")

# Per-return metrics used by the reports.
KEY_METRICS = (
    "att_type1",
    "over4hr_type1",
    "total_attendances",
    "total_over4hr",
    RATE,
    LONG_WAITS,
    "total_emerg_adm",
)

_RAW_RETURN_DDL = ", ".join(f"{name} string" for name in RETURN_COLUMNS)

INPUT_SCHEMAS = {
    "monthly_returns": f"row_id bigint, {_RAW_RETURN_DDL}, source_file string, received_at timestamp",
    "return_revisions": f"revision_id bigint, {_RAW_RETURN_DDL}, submitted_at timestamp",
    "return_files": "file_id bigint, file_name string, received_at timestamp, content string",
    "return_audits": "audit_id bigint, row_id bigint, audited_at timestamp, under_reported boolean",
    "quoted_figures": "figure_id bigint, report_id bigint, org_code string, metric string, expected double",
}


def row_key_columns(df: DataFrame) -> list[str]:
    """Get the key columns that identify a return and define its load order.

    Rows read from a table have ``row_id``; rows read from files have ``file_name`` and ``record_no``.
    """
    columns = [name for name in LOAD_ORDER_COLUMNS if name in df.columns]
    if not columns:
        raise ValueError(
            "returns need a row_id column, or file_name and record_no columns"
        )
    return columns
