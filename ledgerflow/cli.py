"""Command-line interface. Run with ``python -m ledgerflow COMMAND ...`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pkgutil import resolve_name
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.audits import queries as audit_queries
from ledgerflow.config import DEFAULTS, load_settings
from ledgerflow.models import queries as model_queries
from ledgerflow.plans import maintenance, settlement, step_queries
from ledgerflow.plans.backfill import backfill
from ledgerflow.plans.cycle import run_cycle
from ledgerflow.plans.intake import merge_delivery
from ledgerflow.plans.posting import PostingJob
from ledgerflow.reports import queries as report_queries
from ledgerflow.session import build_session
from ledgerflow.sources.books import Books, open_books
from ledgerflow.sources.feed_files import read_deliveries
from ledgerflow.sources.schemas import DISTRIBUTIONS, FEED, LINES
from ledgerflow.streaming import feed as feed_streams
from ledgerflow.streaming import interface as interface_streams
from ledgerflow.streaming.batches import read_parquet_stream
from ledgerflow.streaming.posting import post_incrementally

Subparsers = argparse._SubParsersAction


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given query modules, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


REPORTS = discover_queries(step_queries, audit_queries, report_queries, model_queries)

# Maps each streaming job name to its start function and the tables it reads as file streams.
STREAMS = {
    "post": (post_incrementally, [FEED]),
    "daily-totals": (feed_streams.total_by_day, [FEED]),
    "drop-resent": (feed_streams.drop_resent_lines, [FEED]),
    "deliveries": (feed_streams.gather_deliveries, [FEED]),
    "invalid-items": (feed_streams.watch_invalid_items, [FEED]),
    "balances": (interface_streams.keep_balances, [DISTRIBUTIONS]),
    "mixed-invoices": (interface_streams.watch_mixed_invoices, [LINES]),
    "pair-entries": (interface_streams.pair_entries, [LINES, DISTRIBUTIONS]),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = build_session(f"ledgerflow {args.command}")
    args.run(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerflow", description="Post a sales feed to receivables and audit it."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    _add_posting_commands(subparsers)
    _add_maintenance_commands(subparsers)
    _add_settlement_commands(subparsers)

    report_parser = _add_command(
        subparsers, "report", "run a preview, audit, report or model", _report
    )
    report_parser.add_argument(
        "name", choices=sorted(REPORTS), metavar="NAME", help=", ".join(sorted(REPORTS))
    )
    report_parser.add_argument(
        "--output", help="new folder for the result (default: print its first rows)"
    )
    report_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "csv", "json"]
    )
    report_parser.add_argument(
        "--target", help="folder at which a report that stores tables publishes them"
    )
    _add_options(report_parser, "parameter of the report, such as as_of=2024-06-30")

    stream_parser = _add_command(subparsers, "stream", "run a streaming job", _stream)
    stream_parser.add_argument("name", choices=list(STREAMS))
    stream_parser.add_argument(
        "--arrivals",
        required=True,
        help="folder with one subfolder of arriving files per table",
    )
    stream_parser.add_argument(
        "--target", required=True, help="folder at which this stream alone publishes"
    )
    stream_parser.add_argument(
        "--interval",
        help='keep running, such as every "1 minute" (default: catch up and stop)',
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="most new files to take at a time (default: all)",
    )
    _add_options(stream_parser, "parameter of the job, such as quiet_minutes=45")
    return parser


def _add_posting_commands(subparsers: Subparsers) -> None:
    post_parser = _add_job_command(
        subparsers,
        "post",
        "post the pending feed",
        lambda books, args: _build_posting_job(books, args).post(books),
    )
    retry_parser = _add_job_command(
        subparsers,
        "retry",
        "post rejected rows again",
        lambda books, args: _build_posting_job(books, args).retry(books),
    )
    backfill_parser = _add_job_command(
        subparsers,
        "backfill",
        "post a backlog as one run per load month",
        lambda books, args: backfill(
            books, _build_posting_job(books, args), args.months_per_step
        ),
    )
    backfill_parser.add_argument(
        "--months-per-step", type=int, help="months to publish at a time (default: all)"
    )
    cycle_parser = _add_job_command(
        subparsers,
        "cycle",
        "post, retry, reprice and archive",
        lambda books, args: run_cycle(
            books, _build_posting_job(books, args), args.cutoff
        ),
    )
    cycle_parser.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        required=True,
        help="rows loaded from then on stay",
    )
    for parser in (post_parser, retry_parser, backfill_parser, cycle_parser):
        parser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            help="stamp on new lines (default: now)",
        )
        parser.add_argument(
            "--documents",
            help="text file of the only document numbers to post, one per line",
        )
        parser.add_argument(
            "--pricing",
            type=resolve_name,
            metavar="MODULE:FUNCTION",
            help="pricing rule to use",
        )


def _add_maintenance_commands(subparsers: Subparsers) -> None:
    load_parser = _add_job_command(
        subparsers,
        "load",
        "load CSV extracts into the feed",
        lambda books, args: merge_delivery(
            books, read_deliveries(books.spark, args.deliveries, **dict(args.set))
        ),
    )
    load_parser.add_argument(
        "--deliveries", nargs="+", required=True, help="folders of CSV files"
    )
    _add_options(load_parser, "option of Spark's CSV reader")
    merge_parser = _add_job_command(
        subparsers,
        "merge",
        "merge Parquet deliveries into the feed",
        lambda books, args: merge_delivery(
            books, books.spark.read.parquet(*args.deliveries, mergeSchema=True)
        ),
    )
    merge_parser.add_argument(
        "--deliveries", nargs="+", required=True, help="Parquet files or folders"
    )

    for name, description, maintenance_func in (
        (
            "close-zero",
            "close pending rows of quantity zero",
            maintenance.close_zero_rows,
        ),
        ("split", "split mixed invoices", maintenance.split_invoices),
        (
            "repair",
            "add missing revenue distributions",
            maintenance.repair_distributions,
        ),
        (
            "reprice",
            "bring waiting lines up to the price list",
            maintenance.reprice_lines,
        ),
    ):
        _add_job_command(
            subparsers,
            name,
            description,
            lambda books, args: args.upkeep(books, args.settings),
        ).set_defaults(upkeep=maintenance_func)

    archive_parser = _add_job_command(
        subparsers,
        "archive",
        "archive settled documents",
        lambda books, args: maintenance.archive_documents(books, args.cutoff),
    )
    archive_parser.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        required=True,
        help="rows loaded from then on stay",
    )
    _add_job_command(
        subparsers,
        "compact",
        "merge the folders that appends left",
        lambda books, _: maintenance.compact_tables(books),
    )


def _add_settlement_commands(subparsers: Subparsers) -> None:
    _add_job_command(
        subparsers,
        "release",
        "hand sound invoices over to receivables",
        lambda books, args: settlement.release_invoices(books, args.settings),
    )
    _add_job_command(
        subparsers,
        "reverse",
        "credit sales that were billed twice",
        lambda books, args: settlement.reverse_excess_lines(
            books, args.settings, datetime.now()
        ),
    )
    back_out_parser = _add_job_command(
        subparsers,
        "back-out",
        "undo posting runs",
        lambda books, args: settlement.back_out_runs(books, args.settings, args.since),
    )
    back_out_parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        required=True,
        help="time of the first run to undo",
    )


def _add_command(
    subparsers: Subparsers, name: str, description: str, run: Callable[..., None]
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(name, help=description, description=description)
    parser.add_argument(
        "--source",
        required=True,
        help="folder of <table>.parquet files, or another job's target",
    )
    parser.add_argument(
        "--settings", type=load_settings, default=DEFAULTS, help="TOML file of settings"
    )
    parser.set_defaults(run=run)
    return parser


def _add_job_command(
    subparsers: Subparsers, name: str, description: str, change: Callable[..., Books]
) -> argparse.ArgumentParser:
    """Add a subcommand that runs ``change(books, args)`` to update and publish the books."""
    parser = _add_command(subparsers, name, description, _change_books)
    parser.add_argument(
        "--target", required=True, help="folder at which the books are published"
    )
    parser.set_defaults(change=change)
    return parser


def _add_options(parser: argparse.ArgumentParser, help_text: str) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        "--set",
        type=parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _build_posting_job(books: Books, args: argparse.Namespace) -> PostingJob:
    document_numbers_df = (
        books.spark.read.text(args.documents) if args.documents else None
    )
    return PostingJob(
        args.settings,
        args.run_time or datetime.now(),
        document_numbers_df,
        args.pricing,
    )


def _change_books(spark: SparkSession, args: argparse.Namespace) -> None:
    books = args.change(open_books(spark, args.source, args.target), args)
    print(f"{books.location} is at version {books.version}: {dict(books.state)}")


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    query = REPORTS[args.name]
    result_df = query(
        spark,
        args.source,
        **_build_kwargs(query, args.set, settings=args.settings, target=args.target),
    )
    if args.output:
        result_df.write.option("header", True).save(args.output, args.format)
    else:
        result_df.show(truncate=False)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    start_stream, tables = STREAMS[args.name]
    input_streams = [
        read_parquet_stream(
            spark, f"{args.arrivals}/{table}", table, args.files_per_batch
        )
        for table in tables
    ]
    candidate_kwargs = {
        "settings": args.settings,
        "job": PostingJob(args.settings),
        "clock": datetime.now,
    }
    books = open_books(spark, args.source, args.target)
    start_stream(
        *input_streams,
        books,
        interval=args.interval,
        **_build_kwargs(start_stream, args.set, **candidate_kwargs),
    ).awaitTermination()


def _build_kwargs(
    func: Callable[..., Any],
    options: Sequence[tuple[str, str]],
    **candidate_kwargs: Any,
) -> dict[str, Any]:
    """Merge the ``candidate_kwargs`` that ``func`` accepts with CLI options parsed to the types of its defaults."""
    parameters = inspect.signature(func).parameters
    kwargs = {
        name: value for name, value in candidate_kwargs.items() if name in parameters
    }
    parsers = {int: int, float: float, date: date.fromisoformat}
    for name, raw_value in options:
        if name not in parameters or type(parameters[name].default) not in parsers:
            raise SystemExit(f"{func.__name__} has no option {name}.")
        kwargs[name] = parsers[type(parameters[name].default)](raw_value)
    return kwargs
