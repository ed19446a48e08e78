"""Command-line interface. See `python -m blotter --help`."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from blotter.arguments import ALL_MONTHS
from blotter.domain import DEFAULT_YEAR, GRAND_LARCENY
from blotter.export.shipping import ship_export
from blotter.ingest.pending import receipt, reception_status
from blotter.plans.batch import JOBS, run_all_jobs
from blotter.plans.registry import registered_jobs, store_job_result
from blotter.sources.store import Store
from blotter.sources.tables import scan_catalogs
from blotter.streaming.feeds import stream_import_inbox, stream_receive_exported_days


def build_arg_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="blotter",
        description="Load, export and analyse a city's incident records.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="say what each job does")
    job = subparsers.add_parser("job", help="run any one job and store its result")
    job.add_argument("name", help="a job from the list")
    batch = subparsers.add_parser(
        "batch",
        help="load a store, add both feeds, export the year and write five reports",
    )
    receive = subparsers.add_parser(
        "receive", help="store each document of a watched folder once it is complete"
    )
    for subparser in (job, batch, receive):
        subparser.add_argument("source", help="folder with the input tables")
        subparser.add_argument(
            "output", help="folder of the store that receives everything written"
        )
    batch.add_argument("--job", choices=JOBS, help="run this part alone")
    batch.add_argument(
        "--run-id",
        default="first",
        help="each feed is appended once per id (default: %(default)s)",
    )
    batch.add_argument(
        "--year",
        type=int,
        default=DEFAULT_YEAR,
        help="year of the documents and the reports",
    )
    batch.add_argument(
        "--days",
        nargs="+",
        metavar="M/D",
        help="days to export and count (default: the whole year)",
    )
    batch.add_argument(
        "--months",
        nargs="+",
        default=ALL_MONTHS,
        metavar="M",
        help="months to break down",
    )
    batch.add_argument(
        "--category",
        default=GRAND_LARCENY,
        help="category to break down (default: %(default)s)",
    )
    batch.add_argument(
        "--inbox",
        help="import this folder of XML files and not the source's delivery table",
    )
    batch.add_argument(
        "--positional",
        action="store_true",
        help="read the documents' fields by order and not by tag",
    )
    batch.add_argument(
        "--join-into",
        metavar="FOLDER",
        help="also leave each exported day there as one plain file",
    )
    receive.add_argument(
        "inbox", help="folder in which files and exported parts arrive"
    )
    receive.add_argument(
        "--year", type=int, default=DEFAULT_YEAR, help="year of the documents"
    )
    receive.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep watching, and look this often, as in '1 minute'",
    )
    receive.add_argument(
        "--append",
        action="store_true",
        help="add a re-sent document instead of replacing the old",
    )
    ship = subparsers.add_parser(
        "ship", help="send an export to a receiver's watched folder"
    )
    ship.add_argument("export", help="folder of the exported documents")
    ship.add_argument("inbox", help="this sender's own folder in the receiver's inbox")
    ship.add_argument(
        "--receiver", metavar="STORE", help="send only what this store has not received"
    )
    return parser


def receive_documents(
    spark: SparkSession,
    source: str,
    output: str,
    inbox: str,
    year: int,
    every: str | None,
    append: bool,
) -> DataFrame:
    """Ingest the files added to `inbox` since the last run and return the status of each file name."""
    store = Store(spark, output)
    start_stream = stream_import_inbox if append else stream_receive_exported_days
    start_stream(
        inbox, *scan_catalogs(spark, source), store, year, every
    ).awaitTermination()
    return reception_status(store).orderBy(
        "status", "file_name", ascending=[False, True]
    )


def ship_documents(
    spark: SparkSession, export: str, inbox: str, receiver: str | None
) -> DataFrame:
    """Send an export, skipping what the optional `receiver` store already has. Return a summary per document."""
    sent = ship_export(
        spark, export, inbox, receipt(Store(spark, receiver)) if receiver else None
    )
    return sent.orderBy("n_sent", "file_name", ascending=[False, True])


COMMANDS = {
    "job": store_job_result,
    "batch": run_all_jobs,
    "receive": receive_documents,
    "ship": ship_documents,
}


def main(argv: list[str] | None = None) -> None:
    parser = build_arg_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, job in registered_jobs().items():
            print(f"{name:32}{job.__doc__.splitlines()[0]}")
        return
    spark = (
        SparkSession.builder.appName("blotter")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    try:
        result = COMMANDS[command](spark, **options)
    except ValueError as exc:
        parser.error(str(exc))
    result.show(truncate=60)


if __name__ == "__main__":
    main()
