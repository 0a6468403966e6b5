"""Configurable thresholds and conventions for quality checks and reports."""

from dataclasses import dataclass, field
from typing import Any


def _setting(default: Any, description: str) -> Any:
    return field(default=default, metadata={"meaning": description})


@dataclass(frozen=True)
class Settings:
    """Reporting configuration. Every field is also a command-line option."""

    focus_code: str = _setting("RTF", "code of the provider under study")
    summary_code: str = _setting(
        "TOTAL", "code of the row that closes each file with its sums"
    )
    target: float = _setting(
        95.0, "percentage of Type 1 attendances to be seen within four hours"
    )
    min_volume: int = _setting(
        500, "monthly Type 1 attendances that make a department comparable"
    )
    low_rate: float = _setting(50.0, "rates below this are outliers")
    high_rate: float = _setting(
        100.0, "rates above this are impossible and void their return"
    )
    min_months: int = _setting(
        18, "returns a provider needs to enter the league tables"
    )
    table_size: int = _setting(10, "places in a league table")
    name_width: int = _setting(45, "characters of a name shown on the leaderboard")
    fy_start_month: int = _setting(4, "calendar month that opens the financial year")
    wait_threshold: int = _setting(
        50_000, "national twelve-hour waits in a month that raise the alarm"
    )
    tolerance: float = _setting(
        1e-6, "relative difference allowed between quoted and recomputed figures"
    )
    fractional_measures: bool = _setting(
        False, "keep measures such as 12.5, instead of whole numbers only"
    )

    def __post_init__(self) -> None:
        if not 1 <= self.fy_start_month <= 12:
            raise ValueError(
                f"fy_start_month must be between 1 and 12, not {self.fy_start_month}"
            )
        for code in (self.focus_code, self.summary_code):
            if code != code.strip().upper():
                raise ValueError(
                    f"codes are compared trimmed and in upper case, so {code!r} cannot match"
                )


DEFAULTS = Settings()
