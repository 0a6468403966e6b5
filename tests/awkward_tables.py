"""Synthetic, deliberately corrupted input tables covering ties, nulls and boundary values in a few hundred rows."""

import random
from pathlib import Path

from tallyward.schema import MEASURE_COLUMNS
from tests.builders import (
    parse_utc_timestamp,
    make_return,
    month,
    add_sequential_ids,
    write_input_tables,
)

_CODES = [
    "RTF",
    " rtf\t",
    *["HOT"] * 4,
    "A1",
    "A2",
    "B1",
    "É1",
    "",
    " ",
    None,
    "TOTAL",
    "total",
    "TOTAL ",
]
_NAMES = [
    "Alpha",
    " alpha ",
    'Beta, "B"',
    "Gam\nma",
    "Back\\slash",
    "\U0001f3e5" * 50,
    "",
    None,
]
_REGIONS = ["North", "North", "South", "Subtotal", "", None]
_VOLUMES = [
    (2000, 721),
    (2000, 11),
    (1000, 250),
    (501, 0),
    (500, 0),
    (800, 480),
    (800, 400),
    (500, 300),
    (1000, 50),
]
_EDGE_CASE_VOLUMES = [
    (0, 0),
    (None, None),
    (700, None),
    (100, 150),
    (100, -10),
    (10000, -1),
    (-40, 3),
    ("1.2E+03", "+07"),
]
_MEASURE_VALUES = [
    0,
    0,
    0,
    3,
    40,
    60000,
    -5000,
    None,
    "",
    " 12 ",
    "12.0",
    "12.5",
    "1,234",
    "NaN",
    "-",
]
_PERIODS = [None, "unknown", "X-APR-2023", "-may-2023v2", " x-June-2023-REVISED\t"]


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(11)
    constant_breaches = {"S1": 600, "S2": 600, "S3": 0}
    constant_returns = [
        make_return(code, offset, 1000, breaches)
        for code, breaches in constant_breaches.items()
        for offset in range(18)
    ]
    unrated_returns = [
        make_return("RTF", 30, 0, 0),
        make_return("W1", 30, 0, 0, att_other=5000),
    ]
    revisions = add_sequential_ids(
        (_make_random_return(rng, range(28)) for _ in range(120)), "revision_id"
    )
    metrics = [
        "rows",
        "providers",
        "nat_4hr",
        "focus_4hr",
        "focus_rank",
        "ranked_orgs",
        "ROWS",
        None,
    ]
    figures = [
        {
            "report_id": report_id,
            "org_code": code,
            "metric": metric,
            "expected": expected,
        }
        for report_id, code in enumerate(["RTF", "rtf", "S1", "W1", "", None])
        for metric in metrics
        for expected in (None, 0.0, 40.00001, 11.0, float("inf"))
    ]
    return write_input_tables(
        folder,
        monthly_returns=add_sequential_ids(
            [
                *constant_returns,
                *unrated_returns,
                *(_make_random_return(rng, [*range(20), 25, 26]) for _ in range(500)),
            ],
            "row_id",
        ),
        return_revisions=revisions + revisions[::7],
        return_files=[
            (
                n,
                f"f{n}.{rng.choice(['csv', 'csv', 'txt'])}",
                parse_utc_timestamp(f"2025-01-0{3 - n % 3}"),
                "ab"[: n % 4],
            )
            for n in range(24)
        ],
        quoted_figures=add_sequential_ids(figures, "figure_id"),
    )


def _make_random_return(rng: random.Random, month_offsets: list[int] | range) -> dict:
    offset = rng.choice(month_offsets)
    overrides = {
        "org_name": rng.choice(_NAMES),
        "parent_org": rng.choice(_REGIONS),
        "source_file": f"desk{rng.randrange(60)}.csv",
        "received_at": parse_utc_timestamp(
            f"{month(offset + rng.choice([1, 1, 2, 5]))} 00:00"
        ),
        "submitted_at": parse_utc_timestamp(f"2025-06-0{rng.randint(1, 2)}"),
        **{
            name: rng.choice(_MEASURE_VALUES)
            for name in MEASURE_COLUMNS
            if not name.endswith(("att_type1", "over4hr_type1"))
        },
    }
    if rng.random() < 0.1:
        overrides["period"] = rng.choice(_PERIODS)
    return make_return(
        rng.choice(_CODES),
        offset,
        *rng.choice(_VOLUMES * 2 + _EDGE_CASE_VOLUMES),
        **overrides,
    )
