"""Generate search URLs for pending makers that stay within the shop's result cap."""

import logging

from pyspark.sql import DataFrame

from shelfwright.operators.searches import with_normal_url, with_params
from shelfwright.operators.segments import CatalogSplit, segment_url
from shelfwright.operators.worklists import (
    DEFAULT_WORKERS,
    assign_workers_by_range,
    skip_done,
)
from shelfwright.plans.progress import Passes, Progress
from shelfwright.scaling.keyed import salted_join
from shelfwright.shop import DEFAULT_SHOP, RESULT_CAP, Shop
from shelfwright.sources.lists import write_list
from shelfwright.sources.run_folder import RunFolder
from shelfwright.storage import write_and_read

logger = logging.getLogger(__name__)

_URLS_SCHEMA = "url string, maker string, worker int, level string, hits bigint"
_MAKERS_SCHEMA = "maker string, worker int"


def discover_searches(
    run: RunFolder,
    maker_list: DataFrame,
    listings: DataFrame,
    *,
    cap: int = RESULT_CAP,
    workers: int = DEFAULT_WORKERS,
    shop: Shop = DEFAULT_SHOP,
    inherited: Progress | None = None,
) -> DataFrame:
    """Add searches for all pending makers to their workers' to-do lists, then mark the makers done.

    ``maker_list`` has columns ``maker`` and ``position``. Searches already queued are skipped,
    matching on canonical URL. Segments that cannot be narrowed are counted in the log and kept in
    the pass's ``segments`` table. Returns all URLs added by this run, including earlier attempts.
    """
    passes = Passes.of_discovery(run)

    def stage_pass(path: str) -> None:
        progress = Progress.of_run(run, inherited)
        pending_makers = skip_done(
            assign_workers_by_range(maker_list, workers), "maker", progress.done_makers
        )
        makers = write_and_read(
            pending_makers.select("maker", "worker"), f"{path}/makers"
        )

        maker_listings = salted_join(
            listings, makers, ["maker"], "left_semi", spread_by="listing_id"
        )
        planned_segments = (
            CatalogSplit(maker_listings, cap)
            .segments()
            .withColumn("url", segment_url(shop))
        )
        segments = write_and_read(planned_segments, f"{path}/segments")
        if over_full_count := segments.filter("over_full").count():
            logger.warning(
                "%d segments cannot be narrowed; see %s",
                over_full_count,
                passes.folder.path,
            )

        todo_urls = with_params(progress.todo_urls.toDF("url"), "url")
        queued_urls = with_normal_url(todo_urls).selectExpr("normal_url AS entry")
        new_searches = skip_done(segments.filter("NOT over_full"), "url", queued_urls)
        assigned = salted_join(new_searches, makers, ["maker"], spread_by="url")
        assigned.select("url", "maker", "worker", "level", "hits").write.parquet(
            f"{path}/urls"
        )

    def publish_pass(pass_name: str) -> None:
        urls = passes.read("urls", _URLS_SCHEMA, pass_name)
        makers = passes.read("makers", _MAKERS_SCHEMA, pass_name)
        run.todo_urls.publish(
            pass_name,
            lambda path: write_list(urls, path, "url", header="URL", per="worker"),
        )
        run.done_makers.publish(
            pass_name, lambda path: write_list(makers, path, "maker", per="worker")
        )

    passes.run(stage_pass, publish_pass)
    return passes.read("urls", _URLS_SCHEMA)
