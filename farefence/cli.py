"""Compare our bus fares with competitor fares and flag outliers."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from farefence.catalog import JOBS
from farefence.config import DEFAULTS, PricingConfig
from farefence.plans.reports import (
    publish_dashboard,
    publish_peer_filter,
    publish_report,
)
from farefence.plans.run import STAGES, StageError, run_pricing, run_stage
from farefence.plans.uploads import ingest_csv_folder
from farefence.session import build_session
from farefence.sources.literals import create_literal_df
from farefence.sources.outputs import OutputFolder
from farefence.sources.tables import LEGEND_SCHEMA
from farefence.stages.ingest import MissingColumnsError
from farefence.stages.markets import Markets
from farefence.streaming.drop_folder import DropFolder

log = logging.getLogger(__name__)


def _cmd_run(args: argparse.Namespace) -> None:
    """Run the full pipeline on scraped input, reusing stored tables that are up to date."""
    options = {"file_format": args.format, "multi_line": args.multi_line}
    run_pricing(
        build_session(), args.input, args.output_dir, args.config or DEFAULTS, **options
    )


def _cmd_stage(args: argparse.Namespace) -> None:
    """Run a single stage from its stored upstream table."""
    run_stage(build_session(), args.output_dir, args.table, args.config or DEFAULTS)


def _cmd_report(args: argparse.Namespace) -> None:
    """Write the report and dashboard tables for a completed run."""
    spark = build_session()
    folder = OutputFolder(spark, args.output_dir)
    if args.legend:
        legend = spark.read.schema(LEGEND_SCHEMA).parquet(args.legend)
    else:
        legend = create_literal_df(spark, [], LEGEND_SCHEMA)
    config = args.config or DEFAULTS
    publish_report(folder, legend)
    publish_dashboard(folder.read_table("final_output"), legend, folder, config)
    publish_peer_filter(Markets.of(folder.read_table("featured"), config), folder)


def _cmd_watch(args: argparse.Namespace) -> None:
    """Run the pricing pipeline on each new file in a folder."""
    folder = OutputFolder(build_session(), args.output_dir)
    drop_folder = DropFolder(
        args.inbox, folder, args.config or DEFAULTS, args.multi_line
    )
    drop_folder.catch_up()
    while args.every:
        time.sleep(args.every)
        drop_folder.catch_up()


def _cmd_uploads(args: argparse.Namespace) -> None:
    """Load a folder of small CSV files with differing headers."""
    _preview(ingest_csv_folder(build_session(), args.csv_dir, args.output_dir))


def _cmd_show(args: argparse.Namespace) -> None:
    """Print the row count, column count and first rows of a stored table."""
    _preview(
        OutputFolder(build_session(), args.output_dir).read_table(args.table), args.rows
    )


def _cmd_export(args: argparse.Namespace) -> None:
    """Export a stored table as CSV to the same output folder."""
    folder = OutputFolder(build_session(), args.output_dir)
    folder.write_csv(args.table, folder.read_table(args.table))


def _cmd_job(args: argparse.Namespace) -> None:
    """Run a job on the tables in a data folder and store the result under the job's name."""
    spark, job = build_session(), JOBS[args.name]
    cli_options = {
        "config": args.config,
        "output_dir": f"{args.output_dir}/{args.name}",
    }
    job_params = inspect.signature(job).parameters
    options = {
        name: value
        for name, value in cli_options.items()
        if value and name in job_params
    }
    result = job(spark, args.data_dir, **options)
    _preview(OutputFolder(spark, args.output_dir).write_table(args.name, result))


def _cmd_jobs(_: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in JOBS.items():
        print(f"{name}: {job.__doc__}")


def _preview(df: DataFrame, num_rows: int = 3) -> None:
    print(f"{df.count()} rows, {len(df.columns)} columns")
    df.show(num_rows, truncate=60, vertical=True)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farefence", description=__doc__)
    parser.add_argument(
        "--config", type=PricingConfig.from_file, help="a file of thresholds"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    run = add_command("run", _cmd_run, "input", "output_dir")
    run.add_argument(
        "--format", choices=["csv", "parquet"], help="default: by the input's ending"
    )
    stage = add_command("stage", _cmd_stage, "output_dir")
    stage.add_argument(
        "table", choices=[stage.table for stage in STAGES if stage.reads]
    )
    report = add_command("report", _cmd_report, "output_dir")
    report.add_argument(
        "--legend", help="a Parquet table with the meaning of each label"
    )
    watch = add_command("watch", _cmd_watch, "inbox", "output_dir")
    watch.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep looking this often"
    )
    for command_parser in (run, watch):
        command_parser.add_argument(
            "--split-lines",
            dest="multi_line",
            action="store_false",
            help="no CSV cell holds a line break, so one file may be read by many tasks",
        )
    add_command("uploads", _cmd_uploads, "csv_dir", "output_dir")
    add_command("show", _cmd_show, "output_dir", "table").add_argument(
        "--rows", type=int, default=3
    )
    add_command("export", _cmd_export, "output_dir", "table")
    job = add_command("job", _cmd_job)
    job.add_argument("name", choices=JOBS, metavar="name")
    job.add_argument("data_dir")
    job.add_argument("output_dir")
    add_command("jobs", _cmd_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farefence").setLevel(logging.INFO)
    try:
        args.action(args)
    except StageError as error:
        log.error("%s: %s", error, error.__cause__)
        return 1
    except MissingColumnsError as error:
        log.error("%s", error)
        return 1
    return 0
