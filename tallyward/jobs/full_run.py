"""Resumable end-to-end pipeline that runs all stages in order.

Stages exchange data only through stored outputs, and each fully overwrites its own, so an interrupted stage is
safe to rerun. A stage is marked as finished only after all its outputs have been written.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tallyward.jobs import charts, prepare, reports, validate
from tallyward.jobs.tables import PANEL, TABLES
from tallyward.paths import HadoopPath
from tallyward.plans.shapes import union_by_name
from tallyward.settings import DEFAULTS, Settings
from tallyward.sources.csv_export import read_export
from tallyward.sources.figures import read_figures
from tallyward.sources.store import Store

STAGES = ("prepare", "reports", "charts", "validate")

_log = logging.getLogger(__name__)


class StageOrderError(RuntimeError):
    """Raised when a stage is requested before its upstream stage has finished."""


@dataclass(frozen=True)
class FullRun:
    """A pipeline run that builds validated reports from a folder of CSV returns and the quoted figures."""

    input_folder: str
    figures_path: str
    store: Store
    output: Store
    settings: Settings = DEFAULTS

    def run(
        self,
        stages: Sequence[str] = STAGES,
        redo: bool = False,
        after_stage: Callable[[str], None] | None = None,
    ) -> None:
        """Call :meth:`advance`, then raise if ``stages`` includes validation and any check failed."""
        self.advance(stages, redo, after_stage)
        if "validate" in stages:
            validate.raise_on_validation_failures(self.output)

    def advance(
        self,
        stages: Sequence[str] = STAGES,
        redo: bool = False,
        after_stage: Callable[[str], None] | None = None,
    ) -> list[str]:
        """Run the requested stages, skipping finished ones unless ``redo`` is set. Return the stages that ran."""
        if unknown_stages := set(stages) - set(STAGES):
            raise ValueError(
                f"unknown stages {sorted(unknown_stages)}: choose from {STAGES}"
            )
        executed = []
        for stage in (stage for stage in STAGES if stage in stages):
            finished = self.finished()
            if stage in finished and not redo:
                _log.info("stage %s is already finished", stage)
                continue
            if stage != "prepare" and "prepare" not in finished:
                raise StageOrderError(
                    f"stage '{stage}' needs the tables of a finished 'prepare' stage"
                )
            # Rerunning "prepare" rebuilds the tables, which invalidates all downstream stages.
            valid_stages = (
                []
                if stage == "prepare"
                else [other for other in finished if other != stage]
            )
            self._record(valid_stages)
            _log.info("running stage %s", stage)
            self._run_stage(stage)
            self._record([*valid_stages, stage])
            executed.append(stage)
            if after_stage:
                after_stage(stage)
        return executed

    def finished(self) -> list[str]:
        """Return the stages that have already finished with the same paths and settings."""
        progress = self._progress_file().read_json()
        return (
            progress["finished"]
            if progress and progress["run"] == self._description()
            else []
        )

    def output_counts(self) -> DataFrame:
        """Return the row count of each output of a finished run, read back from storage."""
        tables = {name: self.store.read(name) for name in TABLES}
        clean_csv_df = read_export(
            self.store.spark, prepare.clean_csv_folder(self.store), tables[PANEL].schema
        )
        outputs = {
            "prepare": {**tables, "clean_csv": clean_csv_df},
            "reports": {name: self.output.read(name) for name in reports.REPORTS},
            "charts": {"chart_feeds": charts.read_chart_points(self.output)},
            "validate": {validate.VERDICTS: self.output.read(validate.VERDICTS)},
        }
        return union_by_name(
            df.agg(
                lit(stage).alias("stage"),
                lit(name).alias("output"),
                count("*").alias("row_count"),
            )
            for stage, stage_outputs in outputs.items()
            for name, df in stage_outputs.items()
        )

    def _run_stage(self, stage: str) -> None:
        match stage:
            case "prepare":
                prepare.prepare_returns(self.input_folder, self.store, self.settings)
            case "reports":
                reports.publish_reports(self.store, self.output, self.settings)
            case "charts":
                charts.publish_chart_feeds(self.store, self.output, self.settings)
            case "validate":
                figures_df = read_figures(self.store.spark, self.figures_path)
                validate.publish_validation(
                    self.store, figures_df, self.output, self.settings
                )

    def _record(self, finished: list[str]) -> None:
        self._progress_file().write_json(
            {"run": self._description(), "finished": finished}
        )

    def _progress_file(self) -> HadoopPath:
        return self.output.root / "_progress.json"

    def _description(self) -> dict[str, object]:
        paths = {
            "input": self.input_folder,
            "figures": self.figures_path,
            "store": str(self.store.root),
        }
        return {**paths, **asdict(self.settings)}
