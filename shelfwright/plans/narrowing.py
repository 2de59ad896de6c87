"""Queue refinements of searches that exceed the result cap, so that no product is missed."""

import logging

from pyspark.sql import DataFrame

from shelfwright.operators.narrowing import (
    build_refined_searches,
    find_over_full_searches,
    search_keys,
)
from shelfwright.operators.pages import deduplicate_pages, with_state
from shelfwright.operators.searches import with_search
from shelfwright.plans.progress import Passes, Progress
from shelfwright.scaling.keyed import salted_join
from shelfwright.sources.lists import write_list
from shelfwright.sources.run_folder import RunFolder
from shelfwright.storage import materialize, write_and_read

logger = logging.getLogger(__name__)

_REFINED_SEARCH_SCHEMA = (
    "url string, maker string, level string, parent_page_id bigint, process_no bigint"
)


def stage_refined_searches(
    path: str, classified_pages: DataFrame, pages: DataFrame, progress: Progress
) -> None:
    """Stage unqueued refined searches in ``finer`` and unrefinable searches in ``dead_ends``."""
    over_full_searches = materialize(find_over_full_searches(classified_pages))
    new_searches = build_refined_searches(over_full_searches, pages).join(
        search_keys(progress.todo_urls), "url", "left_anti"
    )
    new_searches.write.parquet(f"{path}/finer")
    unrefinable = over_full_searches.filter("refinements IS NULL").select(
        "search_key", "page_id", "process_no"
    )
    if unrefinable_count := write_and_read(unrefinable, f"{path}/dead_ends").count():
        logger.warning(
            "%d over-full searches cannot be narrowed; see the pass's dead_ends",
            unrefinable_count,
        )


def publish_refined_searches(run: RunFolder, passes: Passes, pass_name: str) -> None:
    """Queue each search staged by :func:`stage_refined_searches` for its parent search's worker."""
    refined_searches = passes.read(
        "finer", _REFINED_SEARCH_SCHEMA, pass_name
    ).withColumnRenamed("process_no", "worker")
    run.todo_urls.publish(
        f"finer-{pass_name}",
        lambda path: write_list(
            refined_searches, path, "url", header="URL", per="worker"
        ),
    )


def narrow_searches(run: RunFolder, pages: DataFrame) -> DataFrame:
    """Queue refined searches for each page that exceeds the result cap, then mark its request done.

    A search that also has a page with products stays pending for the harvest. Returns all URLs
    added by this job in this run, including earlier attempts.
    """
    passes = Passes.of_narrowing(run)

    def stage_pass(path: str) -> None:
        classified_pages = materialize(
            deduplicate_pages(with_state(pages), "process_no", "request_url", "state")
        )
        stage_refined_searches(
            path, classified_pages, classified_pages, Progress.of_run(run)
        )
        requests = with_search(
            classified_pages.selectExpr("request_url AS url", "state").distinct(), "url"
        )
        successful_searches = (
            requests.filter("state = 'ok'").select("search_key").distinct()
        )
        over_full_requests = requests.filter("state = 'over_full'")
        finished_urls = salted_join(
            over_full_requests,
            successful_searches,
            ["search_key"],
            "left_anti",
            spread_by="url",
        )
        finished_urls.select("url").write.parquet(f"{path}/finished")

    def publish_pass(pass_name: str) -> None:
        publish_refined_searches(run, passes, pass_name)
        finished_urls = passes.read("finished", "url string", pass_name)
        run.done_urls.publish(
            pass_name, lambda path: write_list(finished_urls, path, "url")
        )

    passes.run(stage_pass, publish_pass)
    return passes.read("finer", _REFINED_SEARCH_SCHEMA)
