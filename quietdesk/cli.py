"""Command-line interface. Run with ``python -m quietdesk`` or ``spark-submit quietdesk/__main__.py``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame

from quietdesk.models.base import DEFAULT_POLICY, CallPolicy
from quietdesk.models.chat_endpoint import ChatEndpoint
from quietdesk.operators.cleaning import KEEP_EVERYTHING, MAIL_AND_PHISHING
from quietdesk.operators.patterns import DEFAULT_TOP_N
from quietdesk.periods import ReviewWindow
from quietdesk.plans.review import Desk
from quietdesk.runtime.scratch import scratch_scope
from quietdesk.runtime.session import build_session
from quietdesk.streaming.exports import ExportImporter

MAX_DISPLAY_ROWS = 100

NamedTables = Iterator[tuple[str, DataFrame]]
Command = Callable[[Desk, argparse.Namespace], NamedTables]


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.run is _run_review:
        if (options.model is None) != (options.endpoint is None):
            parser.error("--model and --endpoint go together")
        try:
            options.window = ReviewWindow.of(
                days=options.window, since=options.since, as_of=options.as_of
            )
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("quietdesk").setLevel(logging.INFO)
    with scratch_scope():
        for name, table in options.run(Desk(build_session(), options.desk), options):
            if options.output is None:
                print(name)
                table.show(
                    MAX_DISPLAY_ROWS, truncate=False, vertical=name == "recommendations"
                )
            else:
                table.write.parquet(f"{options.output}/{name}")


def _run_import(desk: Desk, options: argparse.Namespace) -> NamedTables:
    import_result = desk.import_exports(
        options.exports, options.noise, options.time_formats
    )
    yield "import_report", import_result.report.orderBy("file_id")
    yield from _run_status(desk, options)


def _run_watch(desk: Desk, options: argparse.Namespace) -> NamedTables:
    importer = ExportImporter(
        desk.store,
        options.inbox,
        f"{desk.path}/importer",
        options.noise,
        options.time_formats,
    )
    importer.run(importer.arrivals(), options.every)
    yield "rejected_files", importer.rejected_files()
    yield from _run_status(desk, options)


def _run_review(desk: Desk, options: argparse.Namespace) -> NamedTables:
    endpoint = ChatEndpoint(options.endpoint, options.key_variable, options.key_header)
    review = desk.review(
        options.window,
        exports=options.exports,
        noise=options.noise,
        time_formats=options.time_formats,
        top=options.top,
        model=None if options.model is None else endpoint.model(options.model),
        max_patterns=options.max_patterns,
        force_refresh=options.force_refresh,
        policy=CallPolicy(concurrency=options.concurrency),
    )
    yield from review.tables().items()


def _run_status(desk: Desk, options: argparse.Namespace) -> NamedTables:
    yield "status", desk.status()


def _run_compact(desk: Desk, options: argparse.Namespace) -> NamedTables:
    desk.compact()
    yield from _run_status(desk, options)


def _find(desk: Desk, options: argparse.Namespace) -> NamedTables:
    if options.cache_key:
        yield "cache_entries", desk.cache.entries(options.cache_key)
    else:
        yield "tickets", desk.store.find(
            numbers=options.number,
            account=options.account,
            issue_type=options.issue_type,
        )


def _run_clear_cache(desk: Desk, options: argparse.Namespace) -> NamedTables:
    print(f"removed {desk.cache.clear()} cached recommendations")
    yield from _run_status(desk, options)


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive number")
    return int(text)


def _parse_limit(text: str) -> int | None:
    return None if text == "all" else _parse_positive_int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "quietdesk", description="Find preventable work in help-desk tickets."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "desk", help="folder of the ticket store and the answer cache"
        )
        subparser.add_argument(
            "--output",
            help=f"write the tables here instead of showing {MAX_DISPLAY_ROWS} rows of each",
        )
        subparser.set_defaults(run=handler)
        return subparser

    import_parser = add_command("import", _run_import, "import CSV exports")
    import_parser.add_argument(
        "exports", nargs="+", help="files or folders, in import order"
    )

    watch_parser = add_command(
        "watch", _run_watch, "import the CSV exports that are new in a folder"
    )
    watch_parser.add_argument("inbox", help="the folder to watch")
    watch_parser.add_argument(
        "--every", metavar="INTERVAL", help='keep looking, such as every "5 minutes"'
    )

    review_parser = add_command(
        "review",
        _run_review,
        "list the leading patterns and, given a model, recommend on them",
    )
    review_parser.add_argument(
        "exports", nargs="*", help="files or folders to import first"
    )
    review_parser.add_argument(
        "--window", type=int, metavar="DAYS", help="review only the last DAYS days"
    )
    review_parser.add_argument(
        "--since", metavar="DATE", help="review only the tickets from DATE on"
    )
    review_parser.add_argument(
        "--as-of", metavar="DATE", help="the day of the review (default: today)"
    )
    review_parser.add_argument(
        "--top",
        type=_parse_limit,
        default=DEFAULT_TOP_N,
        help='patterns to list, or "all"',
    )
    review_parser.add_argument("--model", help="name of the model to ask")
    review_parser.add_argument(
        "--endpoint", metavar="URL", help="base address of its chat-completions service"
    )
    review_parser.add_argument(
        "--key-variable",
        metavar="NAME",
        help="executor environment variable with its key",
    )
    review_parser.add_argument(
        "--key-header",
        metavar="NAME",
        help="header for the key, if it is no bearer token",
    )
    review_parser.add_argument(
        "--max-patterns",
        type=_parse_limit,
        default=DEFAULT_TOP_N,
        help='listed patterns to recommend on, or "all"',
    )
    review_parser.add_argument(
        "--concurrency",
        type=_parse_positive_int,
        default=DEFAULT_POLICY.concurrency,
        help="model calls at a time",
    )
    review_parser.add_argument(
        "--force-refresh", action="store_true", help="ask again despite cached answers"
    )

    for ingest_parser in (import_parser, watch_parser, review_parser):
        ingest_parser.add_argument(
            "--keep-noise",
            dest="noise",
            action="store_const",
            const=KEEP_EVERYTHING,
            default=MAIL_AND_PHISHING,
            help="import mail and phishing tickets too",
        )
        ingest_parser.add_argument(
            "--time-format",
            dest="time_formats",
            action="append",
            default=[],
            metavar="PATTERN",
            help='a further format of the Created column, such as "d/M/yyyy H:mm"; may be repeated',
        )

    find_parser = add_command("find", _find, "fetch stored tickets, or cache entries")
    find_parser.add_argument(
        "--number", nargs="+", help="only the tickets with these numbers"
    )
    find_parser.add_argument("--account", help="only this account's tickets")
    find_parser.add_argument("--issue-type", help="only the tickets of this issue type")
    find_parser.add_argument(
        "--cache-key", nargs="+", help="fetch these cache entries instead of tickets"
    )

    add_command(
        "compact",
        _run_compact,
        "rewrite the store and the cache in order, which speeds up lookups",
    )
    add_command(
        "status", _run_status, "count the stored tickets and cached recommendations"
    )
    add_command(
        "clear-cache",
        _run_clear_cache,
        "forget all cached recommendations and keep the tickets",
    )
    return parser
