"""End-to-end pipeline: discover searches, harvest pages, queue new products and refresh."""

import logging

from pyspark.sql import DataFrame

from shelfwright.operators.worklists import DEFAULT_WORKERS
from shelfwright.plans.delta import queue_product_pages
from shelfwright.plans.discovery import discover_searches
from shelfwright.plans.harvest import (
    drop_exhausted_searches,
    harvest_pages,
    get_pending_searches,
    get_pending_urls,
)
from shelfwright.plans.progress import Progress
from shelfwright.plans.refresh import ALL_PRODUCTS, ExportRules, refresh_catalog
from shelfwright.shop import RESULT_CAP
from shelfwright.sources.run_folder import RunFolder

logger = logging.getLogger(__name__)


class OpenSearchesError(RuntimeError):
    """Raised when a run is required to be complete but still has missing pages."""


def run_crawl(
    run: RunFolder,
    pages: DataFrame,
    *,
    maker_list: DataFrame | None = None,
    listings: DataFrame | None = None,
    cap: int = RESULT_CAP,
    workers: int = DEFAULT_WORKERS,
    rules: ExportRules = ALL_PRODUCTS,
    inherited: Progress | None = None,
    require_complete: bool = False,
    attempt_limit: int | None = None,
) -> DataFrame:
    """Resume the interrupted run in ``run`` or start a new one, and process it through to export.

    Searches come from the to-do lists, which discovery extends if ``maker_list`` and ``listings``
    are given. A new run uses only the to-do URLs from ``inherited`` and ignores its completed work.

    The number of searches still pending after the harvest is logged. With ``require_complete``,
    they abort the run before the snapshot is replaced. The run stays marked as interrupted and can
    be resumed once their pages have been fetched or have failed ``attempt_limit`` times.

    Pages of products missing from the previous snapshot are added to the next run's to-do lists.
    """
    if (maker_list is None) != (listings is None):
        raise ValueError("discovery needs both the maker list and the listings")
    resumed = run.begin()
    if inherited and not resumed:
        inherited = inherited.restarted()
    if listings is not None:
        discover_searches(
            run,
            maker_list,
            listings,
            cap=cap,
            workers=workers,
            shop=rules.shop,
            inherited=inherited,
        )
    harvest_pages(run, pages, inherited=inherited)
    progress = Progress.of_run(run, inherited)
    if attempt_limit is None:
        pending_searches = get_pending_urls(progress)
    else:
        pending_searches = drop_exhausted_searches(
            run, get_pending_searches(progress), pages, attempt_limit
        )
    if pending_count := pending_searches.count():
        if require_complete:
            raise OpenSearchesError(f"{pending_count} searches are still open")
        logger.warning(
            "%d searches are still open; the export lacks their products", pending_count
        )
    queue_product_pages(run, inherited)
    return refresh_catalog(run.output, run.snapshot, run.root, rules)
