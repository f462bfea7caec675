"""Command-line entry point for the file-based jobs. See `python -m ledgerloom --help`."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgerloom.jobs import (
    balance_report,
    export_reports,
    ledger_import,
    overlap_search,
)
from ledgerloom.jobs.ledger_review import review_against_files
from ledgerloom.jobs.statement_archive import convert_archive
from ledgerloom.operators.columns import format_cells
from ledgerloom.session import build_session
from ledgerloom.sinks.outputs import write_table
from ledgerloom.sinks.store import DEFAULT_BUCKETS
from ledgerloom.sources.export_files import ExportFile


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.job(build_session(), args)
    except FileNotFoundError as error:
        parser.exit(1, f"error: no such file: {error}\n")
    except ValueError as error:
        parser.exit(1, f"error: {error}\n")


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the newest balance of each file in a manifest."""
    sep = "\t" if args.tabs else ","
    report = balance_report.report_from_manifest(
        spark, args.manifest, args.categories, args.output, sep, args.strict
    )
    format_cells(report.rows.orderBy("line_no").drop("line_no")).show(truncate=False)
    format_cells(report.subtotals.orderBy("sort_no").drop("sort_no")).show(
        truncate=False
    )


def _run_import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge bank exports into a stored ledger, and list them in the store's import_log."""
    exports = [ExportFile(path, args.ledger, args.sidecar) for path in args.exports]
    import_log = ledger_import.import_files(spark, exports, args.store, args.buckets)
    import_log.orderBy("file_id").show(truncate=False)


def _run_overlap(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find the statement that overlaps most with a given one."""
    probe_path = _resolve_input_path(spark, args, args.probe)
    results = overlap_search.find_overlap(spark, probe_path, args.pattern, args.output)
    results.best.drop("search_id").show(truncate=False)


def _run_profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give the date range and column statistics of bank exports."""
    profiles = export_reports.profile_files(
        spark, _get_export_files(spark, args), args.output
    )
    saved_profiles = write_table(profiles, f"{args.output}/profiles")
    saved_profiles.orderBy("file_id").show(truncate=False, vertical=True)


def _run_convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite bank exports as CSV with the canonical names and formats."""
    export_reports.convert_files(spark, _get_export_files(spark, args), args.output)


def _run_download(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one stored ledger as CSV."""
    export_reports.download_ledger(spark, args.store, args.ledger, args.output)


def _run_review(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile every stored ledger, and find the statement most like it."""
    review = review_against_files(spark, args.store, args.pattern, args.output)
    write_table(review, f"{args.output}/review").orderBy("ledger_name").show(
        truncate=False
    )


def _run_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert statement files of any format into one Parquet table."""
    convert_archive(spark, args.pattern, args.output)


def _resolve_input_path(
    spark: SparkSession, args: argparse.Namespace, source: str
) -> str:
    """Return the input path. With `--from-store`, `source` names a ledger to download first."""
    if args.from_store is None:
        return source
    return export_reports.download_ledger(spark, args.from_store, source)


def _get_export_files(
    spark: SparkSession, args: argparse.Namespace
) -> list[ExportFile]:
    paths = (_resolve_input_path(spark, args, source) for source in args.exports)
    return [ExportFile(path, sidecar_path=args.sidecar) for path in paths]


_ARGUMENTS = {
    "manifest": {"help": "text file with the path of one balance history per line"},
    "categories": {"help": "CSV file of account names and their types"},
    "exports": {"nargs": "+", "help": "CSV files from a bank"},
    "probe": {"help": "the statement to compare"},
    "pattern": {"help": "glob pattern of the statement files; quote it"},
    "--output": {"required": True, "help": "folder for the results"},
    "--store": {"required": True, "help": "folder of the ledger store"},
    "--from-store": {
        "help": "take the exports or the probe as names of ledgers in this store"
    },
    "--ledger": {"required": True, "help": "name of the ledger"},
    "--sidecar": {
        "help": "layout of the exports; by default the .json file beside each"
    },
    "--buckets": {
        "type": int,
        "default": DEFAULT_BUCKETS,
        "help": "hash buckets of a new store",
    },
    "--tabs": {"action": "store_true", "help": "separate fields by tabs"},
    "--strict": {"action": "store_true", "help": "fail on a malformed row"},
}

_COMMANDS = {
    "report": (
        _run_report,
        ["manifest", "categories", "--output", "--tabs", "--strict"],
    ),
    "import": (
        _run_import,
        ["exports", "--ledger", "--store", "--sidecar", "--buckets"],
    ),
    "overlap": (_run_overlap, ["probe", "pattern", "--output", "--from-store"]),
    "profile": (_run_profile, ["exports", "--output", "--sidecar", "--from-store"]),
    "convert": (_run_convert, ["exports", "--output", "--sidecar", "--from-store"]),
    "download": (_run_download, ["--ledger", "--store", "--output"]),
    "review": (_run_review, ["pattern", "--store", "--output"]),
    "archive": (_run_archive, ["pattern", "--output"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Bookkeeping jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


if __name__ == "__main__":
    main()
