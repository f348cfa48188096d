"""The command line: `python -m starsmith <command>`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.analytics import ANALYSES, run_job
from starsmith.loads.bronze import refresh_bronze
from starsmith.loads.gold import export_wide, refresh_gold
from starsmith.loads.incremental import (
    add_late_customers,
    apply_late_sales,
    merge_customers,
)
from starsmith.loads.refresh import refresh_reports, refresh_warehouse, run_checks
from starsmith.loads.silver import refresh_silver, start_of
from starsmith.loads.steps import LoadError, LoadReport
from starsmith.plans.silver import cleanse_customers
from starsmith.profiling.findings import count_findings
from starsmith.quality.suites import RULE_NAMES
from starsmith.registry import JOBS
from starsmith.session import start_session
from starsmith.sources import schemas
from starsmith.sources.delivery import (
    build_csv_globs,
    list_delivery_files,
    read_csv_files,
)
from starsmith.streaming.batches import ExistingRowsPolicy
from starsmith.streaming.ingest import read_file_log, start_bronze_stream
from starsmith.warehouse import Warehouse

log = logging.getLogger(__name__)

# Exit statuses. 2 is taken by wrong usage.
LOAD_STOPPED, CHECKS_FAILED = 1, 3


class Commands:
    """What each command does. A method that returns a number sets the exit status."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options
        self.loaded_at = (
            start_of(options.run_date) if options.run_date else datetime.now()
        )
        self.run_date = self.loaded_at.date()
        location = options.warehouse
        self.warehouse = (
            Warehouse.at(spark, location, options.prefix) if location else None
        )

    def init(self) -> None:
        """Create the three layers and their typed tables. Existing rows are kept."""
        self.warehouse.create()

    def refresh(self) -> None:
        """Load a CSV delivery through bronze and silver to gold, and check the result."""
        report = refresh_warehouse(
            self.warehouse,
            self._delivery(),
            self.loaded_at,
            max_rejects=self.options.max_rejects,
            delivery_id=self.options.delivery_id,
            required_checks=self.options.require,
        )
        self.show_report(report)

    def bronze(self) -> None:
        """Replace the raw tables with a CSV delivery."""
        limit = self.options.max_rejects
        delivery_id = self.options.delivery_id
        self.show_report(
            refresh_bronze(self.warehouse, self._delivery(), limit, delivery_id)
        )

    def watch(self) -> None:
        """Append the CSV files that have arrived since the last time to the raw tables."""
        lines = read_csv_files(self.spark, self._delivery(), streaming=True)
        interval = self.options.every
        other_rows = self.options.other_rows
        start_bronze_stream(
            lines, self.warehouse, interval, other_rows
        ).awaitTermination()
        self._show(read_file_log(self.warehouse))

    def silver(self) -> None:
        """Replace the cleansed tables from the stored raw ones."""
        bronze = self.warehouse.read_bronze()
        self.show_report(refresh_silver(self.warehouse, bronze, self.loaded_at))

    def gold(self) -> None:
        """Replace the star schema from the stored cleansed tables."""
        self.show_report(refresh_gold(self.warehouse, self.warehouse.read_silver()))

    def reports(self) -> None:
        """Publish the five standard reports from the stored star."""
        self.show_report(refresh_reports(self.warehouse, self.run_date))

    def export(self) -> None:
        """Export the stored star as one wide table, and print its folder."""
        export = export_wide(self.warehouse, self.warehouse.read_star())
        print(f"{export.root}/{export.state().folder}")

    def profile(self) -> None:
        """Count the known kinds of problem in the stored raw tables."""
        self._show(
            count_findings(self.warehouse, self.warehouse.read_bronze(), self.run_date)
        )

    def check(self) -> int:
        """Run the quality checks on the stored layers; exit with status 3 if any fails."""
        verdicts = run_checks(self.warehouse, self.run_date)
        self._show(verdicts)
        return 0 if verdicts.where("NOT passed").isEmpty() else CHECKS_FAILED

    def late_sales(self) -> None:
        """Merge a Parquet delivery of late and corrected orders into silver and gold, once."""
        late = self._parquet(schemas.SALES)
        apply_late_sales(self.warehouse, late, self.loaded_at, self.options.delivery_id)

    def new_customers(self) -> None:
        """Merge a Parquet extract of raw customers into silver, and add new ones to the star."""
        customers = cleanse_customers(self._parquet(schemas.CUSTOMERS))
        merge_customers(self.warehouse, customers, self.loaded_at)
        if self.warehouse.gold(schemas.FACT_SALES).exists():
            add_late_customers(self.warehouse, self.warehouse.read_silver())

    def sql(self) -> None:
        """Run a SQL query over the published tables."""
        self.warehouse.attach()
        self._show(self.spark.sql(self.options.query))

    def run(self) -> None:
        """Run one named job on the stored layers, or on a folder of Parquet extracts."""
        name = self.options.job
        data_dir = self.options.data_dir
        if not data_dir and not (self.warehouse and name in ANALYSES):
            raise SystemExit(
                f"{name} needs a data folder" + " or --warehouse" * (name in ANALYSES)
            )
        source = data_dir or self.warehouse
        result = run_job(self.spark, JOBS[name], source, self.run_date, self.warehouse)
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            self._show(result)

    def show_report(self, report: LoadReport) -> None:
        """Print what became of each table of a load."""
        outcomes = report.to_frame(self.spark).drop("started_at")
        self._show(outcomes.withColumn("seconds", F.round("seconds", 1)))

    def _show(self, rows: DataFrame) -> None:
        rows.show(self.options.rows, truncate=False)

    def _delivery(self) -> dict[str, str]:
        files = list_delivery_files(self.spark, self.options.delivery)
        for stray in (path for path, table in files.items() if table is None):
            log.warning("%s is named after no source table", stray)
        return {**build_csv_globs(self.options.delivery), **dict(self.options.file)}

    def _parquet(self, table: str) -> DataFrame:
        return self.spark.read.schema(schemas.BRONZE[table]).parquet(self.options.path)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starsmith").setLevel(logging.INFO)
    commands = Commands(start_session(options.master, dict(options.conf)), options)
    try:
        return options.action(commands) or 0
    except LoadError as stop:
        commands.show_report(stop.report)
        return LOAD_STOPPED


def build_parser() -> argparse.ArgumentParser:
    """One subcommand for each method of `Commands`, described by its docstring."""
    parser = argparse.ArgumentParser(prog="starsmith")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(action: Callable, needs_warehouse: bool = True) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        purpose = action.__doc__
        command = subparsers.add_parser(name, help=purpose, description=purpose)
        command.set_defaults(action=action)
        _add_common_options(command, needs_warehouse)
        return command

    add(Commands.init)
    refresh, bronze, watch = map(
        add, (Commands.refresh, Commands.bronze, Commands.watch)
    )
    for command in (refresh, bronze, watch):
        command.add_argument("delivery", help="the folder with the CSV files")
        _add_repeatable_option(
            command, "--file", "TABLE=PATH", "an extract elsewhere", type=_table_path
        )
    for command in (refresh, bronze):
        command.add_argument(
            "--max-rejects", type=int, help="the bad lines allowed per table"
        )
        command.add_argument(
            "--delivery-id", help="lets a restart pass over loaded tables"
        )
    _add_repeatable_option(
        refresh, "--require", "CHECK", "a check that must pass", choices=RULE_NAMES
    )
    watch.add_argument(
        "--every", help='keep looking at this interval, such as "1 minute"'
    )
    watch.add_argument(
        "--other-rows",
        choices=get_args(ExistingRowsPolicy),
        default="refuse",
        help="after a full load: keep its rows if the folder has only newer files, else replace",
    )

    for action in (Commands.silver, Commands.gold, Commands.reports, Commands.export):
        add(action)
    for action in (Commands.profile, Commands.check):
        add(action)
    add(Commands.sql).add_argument("query")

    late_sales = add(Commands.late_sales)
    new_customers = add(Commands.new_customers)
    for command in (late_sales, new_customers):
        command.add_argument("path", help="a Parquet file or folder")
    late_sales.add_argument("--delivery-id", help="default: a checksum of the rows")

    run = add(Commands.run, needs_warehouse=False)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument(
        "data_dir",
        nargs="?",
        help="a folder with <extract>.parquet; default: the warehouse",
    )
    run.add_argument("--output", help="write the result to this new Parquet folder")
    purposes = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    run.epilog = "jobs:\n" + "\n".join(purposes)
    run.formatter_class = argparse.RawDescriptionHelpFormatter
    return parser


def _add_common_options(
    command: argparse.ArgumentParser, needs_warehouse: bool
) -> None:
    command.add_argument(
        "--warehouse", required=needs_warehouse, help="where tables are stored"
    )
    command.add_argument(
        "--prefix", default="", help="put before the layers' database names"
    )
    command.add_argument("--run-date", type=date.fromisoformat, help="default: today")
    command.add_argument(
        "--rows", type=int, default=40, help="how many result rows to print"
    )
    command.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    _add_repeatable_option(
        command, "--conf", "NAME=VALUE", "a Spark setting", type=_pair
    )


def _add_repeatable_option(
    command: argparse.ArgumentParser, flag: str, form: str, purpose: str, **details
) -> None:
    command.add_argument(
        flag, action="append", default=[], metavar=form, help=purpose, **details
    )


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _table_path(text: str) -> tuple[str, str]:
    table, path = _pair(text)
    if table not in schemas.BRONZE:
        raise argparse.ArgumentTypeError(
            f"{table!r} is none of {', '.join(schemas.BRONZE)}"
        )
    return table, path
