"""Command-line interface: ``python -m tallyward <command> --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, fields
from functools import cached_property

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from tallyward.jobs import (
    analyses,
    charts,
    dashboard,
    modelling,
    own_sql,
    prepare,
    reports,
    screening,
    updates,
    validate,
)
from tallyward.jobs.full_run import STAGES, FullRun, StageOrderError
from tallyward.jobs.tables import PANEL
from tallyward.models.under_reporting import UnauditablePanelError
from tallyward.operators.validation import ValidationError
from tallyward.queries import build_catalogue
from tallyward.session import build_session
from tallyward.settings import Settings
from tallyward.sources.csv_folder import UnreadableFolderError
from tallyward.sources.figures import read_figures
from tallyward.sources.store import ConcurrentWriteError, MissingTableError, Store
from tallyward.sources.tables import read_input
from tallyward.streaming.runner import Feed
from tallyward.streaming.streams import STREAMS

# Tables are sorted for display by the first of these columns that they contain.
_ORDER_COLUMNS = (
    "position",
    "issue_no",
    "rank",
    "sort_order",
    "financial_year",
    "stage",
    "date",
)

_REPORTS_BY_STAGE = {
    "prepare": prepare.RUN_REPORTS,
    "reports": reports.REPORTS,
    "validate": validate.VALIDATION_REPORTS,
}

# Errors the user can fix, so they are reported without a traceback.
_HANDLED_ERRORS = (
    AnalysisException,
    ConcurrentWriteError,
    MissingTableError,
    SparkRuntimeException,
    StageOrderError,
    UnauditablePanelError,
    UnreadableFolderError,
)

_OPTIONS = {
    "--input": {"required": True, "help": "folder of monthly CSV returns"},
    "--store": {
        "required": True,
        "help": "folder of the panel, national and focus tables",
    },
    "--output": {"required": True, "help": "folder for the results"},
    "--figures": {
        "required": True,
        "help": "quoted figures as Parquet, CSV or JSON lines",
    },
    "--returns": {"required": True, "help": "Parquet table of raw returns"},
    "--revisions": {"required": True, "help": "Parquet table of resubmitted returns"},
    "--audits": {
        "required": True,
        "help": "Parquet table of audit verdicts on single returns",
    },
    "--quarantine": {
        "required": True,
        "help": "folder for copies of the refused files",
    },
    "--arrivals": {
        "help": "Parquet table of file_name and received_at, in place of modification times"
    },
    "--load-name": {
        "required": True,
        "help": "name under which the added rows are recorded",
    },
    "--inbox": {"required": True, "help": "folder in which new files arrive"},
    "--interval": {
        "help": "keep running and look for new files this often, such as '5 minutes'"
    },
    "--data": {"required": True, "help": "folder of the Parquet input tables"},
    "--save-to": {"help": "store in which to publish the result under its name"},
    "--name": {
        "default": own_sql.RESULT_TABLE,
        "help": "name of the result (default: %(default)s)",
    },
    "--stage": {
        "choices": STAGES,
        "action": "append",
        "help": "run only this stage; may be repeated",
    },
    "--redo": {
        "action": "store_true",
        "help": "run finished stages again, as after new files have arrived",
    },
    "analyses": {
        "choices": analyses.ANALYSES,
        "nargs": "+",
        "metavar": "analysis",
        "help": "any of: %(choices)s",
    },
    "stream": {"choices": STREAMS},
    "query": {
        "choices": build_catalogue(),
        "metavar": "query",
        "help": "a name from the 'queries' command",
    },
    "statement": {"help": "Spark SQL over the store's tables"},
}


@dataclass
class _Commands:
    """Subcommand handlers. Each method's docstring is used as its help text."""

    args: argparse.Namespace
    settings: Settings

    def run(self) -> None:
        """Run the prepare, reports, charts and validate stages, resuming where an earlier run stopped."""
        pipeline = FullRun(
            self.args.input, self.args.figures, self._store, self._output, self.settings
        )
        pipeline.run(
            self.args.stage or STAGES, self.args.redo, after_stage=self._show_stage
        )

    def prepare(self) -> None:
        """Build the stored tables and a clean CSV from a folder of CSV returns."""
        prepare.prepare_returns(self.args.input, self._store, self.settings)
        self._show_stage("prepare")

    def screen(self) -> None:
        """Load the valid files from a folder of CSV returns and quarantine the rest."""
        arrivals_df = (
            read_input(self._spark, "return_files", self.args.arrivals)
            if self.args.arrivals
            else None
        )
        screening.screen_files(
            self.args.input,
            self._store,
            self.args.quarantine,
            arrivals_df,
            self.settings,
        )
        self._show(
            screening.FILE_VERDICTS,
            self._store.read(screening.FILE_VERDICTS).groupBy("verdict").count(),
        )

    def reports(self) -> None:
        """Publish the six standard reports."""
        reports.publish_reports(self._store, self._output, self.settings)
        self._show_stage("reports")

    def charts(self) -> None:
        """Publish the data for the four charts."""
        charts.publish_chart_feeds(self._store, self._output, self.settings)

    def dashboard(self) -> None:
        """Write the dashboard's CSV files."""
        dashboard.publish_dashboard(self._store, self.args.output, self.settings)

    def validate(self) -> None:
        """Validate the stored tables and reconcile the quoted figures; exit with an error if any check fails."""
        figures_df = read_figures(self._spark, self.args.figures)
        validate.publish_validation(
            self._store, figures_df, self._output, self.settings
        )
        self._show_stage("validate")
        validate.raise_on_validation_failures(self._output)

    def analyse(self) -> None:
        """Publish additional analyses of the stored tables."""
        table_names = analyses.publish_analyses(
            self._store, self._output, self.args.analyses, self.settings
        )
        self._show_tables(self._output, table_names)

    def models(self) -> None:
        """Train the ML models and publish their predictions and test-set metrics."""
        audits_df = read_input(self._spark, "return_audits", self.args.audits)
        modelling.publish_models(self._store, audits_df, self._output, self.settings)
        self._show_tables(self._output, [modelling.MODEL_QUALITY])

    def load(self) -> None:
        """Incrementally load new and late-arriving returns into the stored tables."""
        raw_df = read_input(self._spark, "monthly_returns", self.args.returns)
        updates.load_increment(self._store, raw_df, self.args.load_name, self.settings)
        self._show(
            self.args.load_name,
            _sort_for_display(updates.load_summary(self._store, self.args.load_name)),
        )

    def revise(self) -> None:
        """Merge resubmitted returns into the stored tables."""
        revisions_df = read_input(self._spark, "return_revisions", self.args.revisions)
        updates.merge_revisions(self._store, revisions_df, self.settings)

    def close(self) -> None:
        """Update the stored tables with both new returns and revisions."""
        raw_df = read_input(self._spark, "monthly_returns", self.args.returns)
        revisions_df = read_input(self._spark, "return_revisions", self.args.revisions)
        updates.close_month(
            self._store, raw_df, revisions_df, self.args.load_name, self.settings
        )

    def stream(self) -> None:
        """Start or resume a stream that keeps a stored table up to date."""
        feed = Feed(self.args.inbox, self._store, self.settings, self.args.interval)
        STREAMS[self.args.stream](feed).awaitTermination()

    def compact(self) -> None:
        """Compact the panel into large files and list the store's folders that no table references any more."""
        self._store.compact(PANEL)
        for name in self._store.tables():
            for folder in self._store.superseded(name):
                print(folder)

    def sql(self) -> None:
        """Run a SQL query over the stored tables, and show the first rows or save the full result."""
        if self.args.save_to:
            own_sql.save_result(
                self._store,
                self.args.statement,
                Store(self._spark, self.args.save_to),
                self.args.name,
            )
        else:
            self._show(
                self.args.name, own_sql.query_store(self._store, self.args.statement)
            )

    def query(self) -> None:
        """Run one of the built-in queries."""
        name = self.args.query
        results = {name: build_catalogue()[name](self._spark, self.args.data)}
        if name in modelling.QUALITY_MEASURES:
            results[modelling.quality_table_name(name)] = self._spark.table(
                modelling.quality_table_name(name)
            )
        if self.args.save_to:
            Store(self._spark, self.args.save_to).publish_all(results)
        else:
            for title, df in results.items():
                self._show(title, _sort_for_display(df))

    def queries(self) -> None:
        """List the built-in queries."""
        for name, query in build_catalogue().items():
            print(f"{name}: {inspect.getdoc(query)}")

    @cached_property
    def _spark(self) -> SparkSession:
        return build_session(master=self.args.master)

    @cached_property
    def _store(self) -> Store:
        return Store(self._spark, self.args.store)

    @cached_property
    def _output(self) -> Store:
        return Store(self._spark, self.args.output)

    def _show_stage(self, stage: str) -> None:
        self._show_tables(
            self._store if stage == "prepare" else self._output,
            _REPORTS_BY_STAGE.get(stage, ()),
        )

    def _show_tables(self, store: Store, table_names: Iterable[str]) -> None:
        for name in table_names:
            self._show(name, _sort_for_display(store.read(name)))

    def _show(self, title: str, df: DataFrame) -> None:
        print(title)
        df.show(self.args.show, truncate=120)


# One entry per subcommand: (handler, options, whether it accepts the reporting settings).
_COMMANDS: Sequence[tuple[Callable[[_Commands], None], str, bool]] = (
    (_Commands.run, "--input --figures --store --output --stage --redo", True),
    (_Commands.prepare, "--input --store", True),
    (_Commands.screen, "--input --store --quarantine --arrivals", True),
    (_Commands.reports, "--store --output", True),
    (_Commands.charts, "--store --output", True),
    (_Commands.dashboard, "--store --output", True),
    (_Commands.validate, "--store --figures --output", True),
    (_Commands.analyse, "analyses --store --output", True),
    (_Commands.models, "--store --audits --output", True),
    (_Commands.load, "--store --returns --load-name", True),
    (_Commands.revise, "--store --revisions", True),
    (_Commands.close, "--store --returns --revisions --load-name", True),
    (_Commands.stream, "stream --inbox --store --interval", True),
    (_Commands.compact, "--store", False),
    (_Commands.sql, "statement --store --save-to --name", False),
    (_Commands.query, "query --data --save-to", False),
    (_Commands.queries, "", False),
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 1 if validation fails or the input is missing or unreadable."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = Settings(
            **{
                field.name: getattr(args, field.name, field.default)
                for field in fields(Settings)
            }
        )
    except ValueError as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.command(_Commands(args, settings))
    except ValidationError as exc:
        print("error: validation failed:", file=sys.stderr)
        sys.stderr.writelines(f"  {failure}\n" for failure in exc.faults())
        return 1
    except _HANDLED_ERRORS as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyward", description="Clean, check and report monthly returns."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options, takes_settings in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=60,
            metavar="ROWS",
            help="rows to print of each table",
        )
        if takes_settings:
            group = subparser.add_argument_group("settings")
            for field in fields(Settings):
                help_text = f"{field.metadata['meaning']} (default: {field.default})"
                flag = "--" + field.name.replace("_", "-")
                arg_kwargs = (
                    {"action": "store_true"}
                    if field.type is bool
                    else {"type": field.type}
                )
                group.add_argument(
                    flag, default=field.default, help=help_text, **arg_kwargs
                )
    return parser


def _sort_for_display(df: DataFrame) -> DataFrame:
    return next((df.orderBy(name) for name in _ORDER_COLUMNS if name in df.columns), df)
