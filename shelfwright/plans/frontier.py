"""Jobs that run between crawl rounds when the shop's catalogue is not known in advance."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.fetches import materialize_fetches
from shelfwright.operators.frontier import (
    count_by_status,
    is_retry_exhausted,
    find_reachable_searches,
    build_pending_requests,
    summarize_search_status,
)
from shelfwright.operators.narrowing import search_keys
from shelfwright.operators.worklists import (
    DEFAULT_WORKERS,
    assign_workers_by_range,
    skip_done,
)
from shelfwright.plans.progress import Passes, Progress
from shelfwright.shop import DEFAULT_SHOP, Shop
from shelfwright.sources.lists import read_list, write_list
from shelfwright.sources.run_folder import RunFolder
from shelfwright.storage import materialize, release, write_and_read

logger = logging.getLogger(__name__)

_COMPLETION_SCHEMA = """maker string, split_searches bigint, stuck_searches bigint,
    fitting_searches bigint, empty_searches bigint, open_searches bigint, done boolean"""
_MAX_URL_ID = 2**63 - 1


class Frontier(NamedTuple):
    """Pending requests, retry-exhausted pages with attempt counts, and the status of each search."""

    requests: DataFrame
    given_up: DataFrame
    searches: DataFrame


def _read_run_todo_urls(run: RunFolder) -> DataFrame:
    """Read the run's to-do lists at the lowest priority; unassigned lists default to worker 0."""
    worker = F.regexp_extract("line_id.file", r"/worker=(-?\d+)/[^/]+$", 1).try_cast(
        "bigint"
    )
    return read_list(run.todo_urls).select(
        F.lit(_MAX_URL_ID).alias("url_id"),
        F.coalesce(worker, F.lit(0)).alias("process_no"),
        F.col("entry").alias("url"),
    )


def plan_next_requests(
    run: RunFolder,
    pages: DataFrame,
    listed: DataFrame,
    maker_list: DataFrame,
    *,
    workers: int = DEFAULT_WORKERS,
    shop: Shop = DEFAULT_SHOP,
    inherited: Progress | None = None,
    attempt_limit: int | None = None,
) -> Frontier:
    """Compute and publish the next requests for each worker.

    To-do URLs come from ``listed`` and the run's own lists; completed work comes from the run's
    lists and ``inherited``. A page that has failed ``attempt_limit`` times is reported and no
    longer queued, so the crawl terminates even if some pages fail permanently.

    Each call publishes a new version of ``current/frontier`` containing the :class:`Frontier`
    tables and the workers' ``lists``. Each version atomically supersedes the previous one, so an
    interruption cannot lose or duplicate a URL.
    """
    progress = Progress.of_run(run, inherited)
    is_exhausted = is_retry_exhausted(attempt_limit)
    makers = skip_done(
        assign_workers_by_range(maker_list, workers), "maker", progress.done_makers
    )
    todo_urls = listed.unionByName(_read_run_todo_urls(run))
    fetches = materialize_fetches(pages)
    pending_requests = materialize(
        build_pending_requests(fetches, todo_urls, progress.done_urls, makers, shop)
    )
    tables = Frontier(
        requests=pending_requests.filter(~is_exhausted).drop("attempts", "last_state"),
        given_up=pending_requests.filter(is_exhausted).drop("reason"),
        searches=summarize_search_status(pending_requests, fetches, attempt_limit),
    )._asdict()

    def write_frontier(path: str) -> None:
        for name, table in tables.items():
            table.write.parquet(f"{path}/{name}")
        worker_requests = tables["requests"].withColumnRenamed("process_no", "worker")
        write_list(worker_requests, f"{path}/lists", "url", header="URL", per="worker")

    version = (run.current / "frontier").publish_version(write_frontier)
    spark = run.root.spark
    release(pending_requests, fetches)

    def read_published_table(name: str) -> DataFrame:
        return spark.read.schema(tables[name].schema).parquet((version / name).path)

    return Frontier(*map(read_published_table, tables))


def complete_makers(
    run: RunFolder,
    pages: DataFrame,
    maker_list: DataFrame,
    *,
    workers: int = DEFAULT_WORKERS,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Queue the makers' searches that fit within the result cap, then mark finished makers done.

    Searches already queued under an equivalent URL are skipped, and no maker is marked twice.
    Returns each maker's search counts by status and a ``done`` flag.
    """
    passes = Passes.of_completion(run)

    def stage_pass(path: str) -> None:
        progress = Progress.of_run(run)
        makers = assign_workers_by_range(maker_list, workers).select("maker", "worker")
        reachable_searches = find_reachable_searches(makers, pages, shop)
        queued_urls = progress.todo_urls.union(search_keys(progress.todo_urls))
        new_searches = skip_done(
            reachable_searches.filter("status = 'fitting'"), "url", queued_urls
        )
        new_searches.select("url", "worker").write.parquet(f"{path}/urls")
        status_counts = write_and_read(
            count_by_status(reachable_searches), f"{path}/completion"
        )
        finished_makers = skip_done(
            status_counts.filter("done"), "maker", progress.done_makers
        )
        finished_makers.select("maker").write.parquet(f"{path}/makers")
        release(reachable_searches)
        if stuck_maker_count := status_counts.filter("stuck_searches > 0").count():
            logger.warning(
                "%d makers have over-full searches that cannot be narrowed",
                stuck_maker_count,
            )

    def publish_pass(pass_name: str) -> None:
        urls = passes.read("urls", "url string, worker int", pass_name)
        makers = passes.read("makers", "maker string", pass_name)
        run.todo_urls.publish(
            pass_name,
            lambda path: write_list(urls, path, "url", header="URL", per="worker"),
        )
        run.done_makers.publish(
            pass_name, lambda path: write_list(makers, path, "maker")
        )

    return passes.read(
        "completion", _COMPLETION_SCHEMA, passes.run(stage_pass, publish_pass)
    )
