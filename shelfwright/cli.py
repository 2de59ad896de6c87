"""Command-line interface: ``python -m shelfwright <job> ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwright.functions.charsets import CP932, SHIFT_JIS
from shelfwright.operators.dedup import POLICIES
from shelfwright.operators.worklists import (
    DEFAULT_WORKERS,
    build_maker_list,
    deduplicate_in_order,
)
from shelfwright.plans import refresh
from shelfwright.plans.archive import ExportHistory
from shelfwright.plans.discovery import discover_searches
from shelfwright.plans.frontier import complete_makers, plan_next_requests
from shelfwright.plans.full_run import run_crawl
from shelfwright.plans.harvest import harvest_pages
from shelfwright.plans.narrowing import narrow_searches
from shelfwright.plans.progress import Progress
from shelfwright.queries import (
    catalog,
    duplicates,
    estimates,
    lines,
    pages,
    planning,
    searches,
    snapshots,
    streams,
)
from shelfwright.session import build_session
from shelfwright.shop import DEFAULT_SHOP, RESULT_CAP, Shop
from shelfwright.sources.growing_files import BATCH_BYTES, stream_worker_files
from shelfwright.sources.lists import read_maker_list
from shelfwright.sources.run_folder import RunFolder
from shelfwright.sources.tables import read_pages, read_table, save_table
from shelfwright.sources.worker_files import write_worker_files
from shelfwright.storage import Folder
from shelfwright.streaming.lines import LineRoutingJob

_MODULES = (
    catalog,
    duplicates,
    estimates,
    lines,
    pages,
    planning,
    searches,
    snapshots,
    streams,
)
QUERIES = {
    name: query
    for module in _MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_CHARSETS_BY_NAME = {"shift-jis": SHIFT_JIS, "cp932": CP932}

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _build_shop(args: argparse.Namespace) -> Shop:
    return Shop(args.host, args.search_path, tuple(args.placeholder_images))


def _build_export_rules(args: argparse.Namespace) -> refresh.ExportRules:
    return refresh.ExportRules(
        dedup=args.dedup,
        margin_test=args.margin_test,
        reject_zero_cost=args.reject_zero_cost,
        shop=_build_shop(args),
        charset=_CHARSETS_BY_NAME[args.charset],
        in_order=args.in_order,
    )


def _load_maker_list(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if not args.maker_list:
        return build_maker_list(read_table(spark, args.tables, "maker_suggestions"))
    list_location = Folder(spark, args.maker_list)
    if not list_location.exists():
        raise FileNotFoundError(list_location.path)
    return deduplicate_in_order(read_maker_list(list_location), "maker", "line_id")


def _load_discovery_inputs(spark: SparkSession, args: argparse.Namespace) -> dict:
    makers_df = _load_maker_list(spark, args)
    listings_df = read_table(spark, args.tables, "site_listings")
    return {
        "maker_list": makers_df,
        "listings": listings_df,
        "cap": args.cap,
        "workers": args.workers,
    }


def _load_run_and_progress(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[RunFolder, Progress]:
    """Return the run folder and archived progress: all lists if resuming, else only to-do lists."""
    run = RunFolder(Folder(spark, args.root))
    progress = Progress.of_tables(spark, args.tables)
    if not args.resume:
        return run, progress.restarted()
    run.state.mark_interrupted()
    lines_df = read_table(spark, args.tables, "worker_lines", missing_ok=True)
    run.output.publish(
        "archived", lambda target: write_worker_files(lines_df, target, "line_id")
    )
    return run, progress._replace(written_jans=progress.written_jans.limit(0))


def _discover(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start or resume a run and add searches for pending makers to its to-do lists."""
    inputs, (run, progress) = _load_discovery_inputs(
        spark, args
    ), _load_run_and_progress(spark, args)
    run.begin()
    return discover_searches(run, shop=_build_shop(args), inherited=progress, **inputs)


def _harvest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract products from the pages of pending searches and append them to the worker output."""
    run, progress = _load_run_and_progress(spark, args)
    return harvest_pages(run, read_pages(spark, args.tables), inherited=progress)


def _narrow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add narrower searches to the to-do lists for all pages with too many results."""
    return narrow_searches(
        RunFolder(Folder(spark, args.root)), read_pages(spark, args.tables)
    )


def _frontier(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start or resume a run and write each worker's list of URLs to fetch next."""
    makers_df, (run, progress) = _load_maker_list(spark, args), _load_run_and_progress(
        spark, args
    )
    run.begin()
    pages_df = read_pages(spark, args.tables, missing_ok=True)
    search_urls_df = read_table(spark, args.tables, "search_urls", missing_ok=True)
    options = {
        "workers": args.workers,
        "shop": _build_shop(args),
        "attempt_limit": args.attempt_limit,
    }
    return plan_next_requests(
        run, pages_df, search_urls_df, makers_df, inherited=progress, **options
    ).requests


def _complete(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Record the searches that returned complete results and mark finished makers as done."""
    makers_df = _load_maker_list(spark, args)
    run = RunFolder(Folder(spark, args.root))
    run.begin()
    pages_df = read_pages(spark, args.tables, missing_ok=True)
    return complete_makers(
        run, pages_df, makers_df, workers=args.workers, shop=_build_shop(args)
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start or resume the full pipeline: discover, harvest, queue new product pages and export."""
    inputs, (run, progress) = _load_discovery_inputs(
        spark, args
    ), _load_run_and_progress(spark, args)
    return run_crawl(
        run,
        read_pages(spark, args.tables),
        rules=_build_export_rules(args),
        inherited=progress,
        require_complete=args.require_complete,
        attempt_limit=args.attempt_limit,
        **inputs,
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the worker files, replace the snapshot and write the export."""
    folders = (
        Folder(spark, path) for path in (args.worker_files, args.snapshot, args.exports)
    )
    return refresh.refresh_catalog(*folders, _build_export_rules(args))


def _reclean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write an export from a single merged text file."""
    return refresh.reclean_file(
        Folder(spark, args.file), Folder(spark, args.exports), _build_export_rules(args)
    )


def _export_pages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write an export directly from the stored result pages."""
    export_folder = Folder(spark, args.exports)
    return refresh.export_pages(
        read_pages(spark, args.tables), export_folder, _build_export_rules(args)
    )


def _diff(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the products that are in the newer export but not in the older one."""
    folders = (Folder(spark, path) for path in (args.older, args.newer, args.exports))
    return refresh.diff_exports(*folders, _CHARSETS_BY_NAME[args.charset])


def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally load new exports from ARCHIVE/csv into the history table."""
    history = ExportHistory(Folder(spark, args.history))
    return history.load(Folder(spark, args.archive), _CHARSETS_BY_NAME[args.charset])


def _follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Route worker lines completed since the last invocation to records or rejects."""
    job = LineRoutingJob(Folder(spark, args.output))
    stream = stream_worker_files(
        Folder(spark, args.worker_files), batch_bytes=args.batch_bytes
    )
    if args.every:
        job.start(stream, processingTime=args.every).awaitTermination()
    return job.catch_up(stream)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query and save its rows to OUTPUT/result."""
    query = QUERIES[args.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result_df = query(
        spark,
        args.tables,
        **({"output_dir": args.output} if accepts_output_dir else {}),
    )
    return save_table(result_df, Folder(spark, args.output) / "result")


def _add_shop_options(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument("--host", default=DEFAULT_SHOP.host)
    subparser.add_argument("--search-path", default=DEFAULT_SHOP.search_path)
    subparser.add_argument(
        "--placeholder-images", nargs="*", default=DEFAULT_SHOP.placeholder_images
    )


def _add_charset_option(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument("--charset", choices=_CHARSETS_BY_NAME, default="shift-jis")


def _add_rule_options(
    subparser: argparse.ArgumentParser, rules: refresh.ExportRules
) -> None:
    bool_action = argparse.BooleanOptionalAction
    subparser.add_argument("--dedup", choices=POLICIES, default=rules.dedup)
    subparser.add_argument(
        "--margin-test", action=bool_action, default=rules.margin_test
    )
    subparser.add_argument(
        "--reject-zero-cost", action=bool_action, default=rules.reject_zero_cost
    )
    subparser.add_argument("--in-order", action=bool_action, default=True)
    _add_charset_option(subparser)
    _add_shop_options(subparser)


def _add_maker_options(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "--maker-list", help="a saved list to use instead of the suggestions"
    )
    subparser.add_argument("--workers", type=int, default=DEFAULT_WORKERS)


def _add_discovery_options(subparser: argparse.ArgumentParser) -> None:
    _add_maker_options(subparser)
    subparser.add_argument("--cap", type=int, default=RESULT_CAP)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, which stores the selected job function in ``args.job``."""
    parser = argparse.ArgumentParser(prog="shelfwright")
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(name: str, job: Job, *path_options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True)
        return subparser

    run_parser = add_command("run", _run, "tables", "root")
    _add_discovery_options(run_parser)
    _add_rule_options(run_parser, refresh.ALL_PRODUCTS)
    discover_parser = add_command("discover", _discover, "tables", "root")
    _add_discovery_options(discover_parser)
    _add_shop_options(discover_parser)
    run_parser.add_argument(
        "--require-complete",
        action="store_true",
        help="do not export while searches are open",
    )
    frontier_parser = add_command("frontier", _frontier, "tables", "root")
    for subparser in (
        frontier_parser,
        add_command("complete", _complete, "tables", "root"),
    ):
        _add_maker_options(subparser)
        _add_shop_options(subparser)
    for subparser in (
        run_parser,
        discover_parser,
        frontier_parser,
        add_command("harvest", _harvest, "tables", "root"),
    ):
        subparser.add_argument(
            "--resume",
            action="store_true",
            help="carry on from the lists and lines in TABLES",
        )
    for subparser in (run_parser, frontier_parser):
        subparser.add_argument(
            "--attempt-limit", type=int, help="give a page up after so many failures"
        )
    add_command("narrow", _narrow, "tables", "root")
    for subparser, rules in (
        (
            add_command("refresh", _refresh, "worker-files", "snapshot", "exports"),
            refresh.ALL_PRODUCTS,
        ),
        (add_command("reclean", _reclean, "file", "exports"), refresh.SELLABLE_ONLY),
        (
            add_command("export-pages", _export_pages, "tables", "exports"),
            refresh.SELLABLE_ONLY,
        ),
    ):
        _add_rule_options(subparser, rules)
    _add_charset_option(add_command("diff", _diff, "older", "newer", "exports"))
    _add_charset_option(add_command("history", _history, "archive", "history"))
    follow_parser = add_command("follow", _follow, "worker-files", "output")
    follow_parser.add_argument(
        "--every", help="keep running, and look this often, such as '10 seconds'"
    )
    follow_parser.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="most bytes a batch"
    )
    add_command("query", _query, "tables", "output").add_argument(
        "name", choices=sorted(QUERIES)
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print its output row count."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfwright").setLevel(logging.INFO)
    print(f"{args.job(build_session(), args).count()} rows")
