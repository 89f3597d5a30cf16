"""Run the crash-record jobs from a shell or through spark-submit."""

import argparse
import inspect
import json
from collections.abc import Sequence
from pathlib import Path

from roadledger.jobs import discover_batch_jobs
from roadledger.plans.standard.registry import resolve_analyses
from roadledger.plans.standard.reports import run_reports
from roadledger.schemas import RECORD_TABLES
from roadledger.session import session_builder
from roadledger.sources.archive import YearArchive
from roadledger.sources.catalog import load_catalog
from roadledger.sources.record_store import RecordStore
from roadledger.sources.tables import replace_table
from roadledger.sources.text_files import read_delivered_files


def _load_manifest(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _run_report(args: argparse.Namespace) -> None:
    """Run the standard analyses on CSV inputs and write the CSV reports."""
    analysis_numbers = [analysis.number for analysis in resolve_analyses(args.analyses)]
    inputs = _load_manifest(args.inputs)
    outputs = (
        _load_manifest(args.outputs) if args.outputs.endswith(".json") else args.outputs
    )
    report_paths = run_reports(
        session_builder().getOrCreate(), inputs, outputs, analysis_numbers
    )
    print(*report_paths.values(), sep="\n")


def _load(args: argparse.Namespace) -> None:
    """Validate delivered CSV files and append the new ones to a record store."""
    spark = session_builder().getOrCreate()
    lines = read_delivered_files(spark, args.files, args.table)
    print(f"{RecordStore(spark, args.store).append(lines)} new files loaded")


def _archive_year(args: argparse.Namespace) -> None:
    """Move crashes up to and including the given year from the live tables to the archive."""
    archive = YearArchive(session_builder().getOrCreate(), args.archive)
    if args.tables:
        archive.seed(args.tables)
    archive.close(args.year)


def _run_job(args: argparse.Namespace) -> None:
    """Run a batch job and write or preview its result."""
    job = discover_batch_jobs().get(args.job)
    if job is None:
        raise ValueError(f"no job {args.job!r}; the list command names them all")
    # Some jobs also write reports or quarantined records, which must persist after the session.
    folder_params = {"folder", "outputs"} & inspect.signature(job).parameters.keys()
    folder = args.folder or (args.output and f"{args.output.rstrip('/')}-files")
    if folder_params and not folder:
        raise ValueError(
            f"no place for the files of {args.job}; give --folder or --output"
        )
    spark = session_builder().getOrCreate()
    if args.store:
        source = RecordStore(spark, args.store).tables()
    else:
        source = args.tables or load_catalog(spark, _load_manifest(args.inputs))
    result_df = job(spark, source, **dict.fromkeys(folder_params, folder))
    if args.output:
        replace_table(result_df, args.output)
    else:
        result_df.show(truncate=60)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the batch jobs with a one-line description of each."""
    for name, job in discover_batch_jobs().items():
        print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roadledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    report = add_command("report", _run_report)
    report.add_argument(
        "--inputs", required=True, help="JSON manifest of the CSV tables"
    )
    report.add_argument(
        "--outputs", required=True, help="folder, or JSON manifest of report paths"
    )
    report.add_argument(
        "-n", "--analyses", default="all", help="'all', or numbers such as 4,6,7"
    )

    load = add_command("load", _load)
    load.add_argument("table", choices=RECORD_TABLES)
    load.add_argument(
        "--files", required=True, help="file or folder of deliveries for that table"
    )
    load.add_argument("--store", required=True, help="folder of the record store")

    close = add_command("close", _archive_year)
    close.add_argument("year", type=int)
    close.add_argument(
        "--archive", required=True, help="folder of the live and archived tables"
    )
    close.add_argument(
        "--tables", help="folder of Parquet tables that a new archive starts from"
    )

    run = add_command("run", _run_job)
    run.add_argument("job")
    source_group = run.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", help="folder of Parquet tables")
    source_group.add_argument("--inputs", help="JSON manifest of the CSV tables")
    source_group.add_argument("--store", help="folder of a record store")
    run.add_argument("--output", help="where to write the result as Parquet")
    run.add_argument(
        "--folder", help="for a job's reports or quarantine; default: OUTPUT-files"
    )

    add_command("list", _list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, exiting with a one-line error on invalid arguments or paths."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.action(args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
