"""Crawl planning queries: choose the searches to run and assign them to workers."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators import price_ranges, reports, worklists
from shelfwright.operators.cover import reduce_plan
from shelfwright.operators.segments import (
    CatalogSplit,
    maker_price_histogram,
    triage_makers,
)
from shelfwright.plans.discovery import discover_searches
from shelfwright.plans.frontier import Frontier, complete_makers, plan_next_requests
from shelfwright.plans.progress import Progress
from shelfwright.queries.common import (
    output_folder,
    read_listing_texts,
    read_listings,
    read_records,
)
from shelfwright.shop import RESULT_CAP
from shelfwright.sources.run_folder import RunFolder
from shelfwright.sources.tables import read_pages, read_table, save_table
from shelfwright.storage import Folder


def maker_triage(
    spark: SparkSession, data_dir: str, cap: int = RESULT_CAP
) -> DataFrame:
    """Classify each suggested maker as needing no search, one search, or a split."""
    suggestions_df = read_table(spark, data_dir, "maker_suggestions")
    return triage_makers(suggestions_df, read_listings(spark, data_dir), cap)


def price_band_counts(
    spark: SparkSession, data_dir: str, cap: int = RESULT_CAP
) -> DataFrame:
    """Count hits per price band for the makers that need to be split."""
    return CatalogSplit(read_listings(spark, data_dir), cap).bands()


def part_char_split(
    spark: SparkSession, data_dir: str, cap: int = RESULT_CAP
) -> DataFrame:
    """Count hits per part-number character within price bands that exceed the cap."""
    return CatalogSplit(read_listing_texts(spark, data_dir), cap).chars()


def kana_split(spark: SparkSession, data_dir: str, cap: int = RESULT_CAP) -> DataFrame:
    """Count hits per kana within part-number searches that still exceed the cap."""
    return CatalogSplit(read_listing_texts(spark, data_dir), cap).kanas()


def search_plan(
    spark: SparkSession,
    data_dir: str,
    cap: int = RESULT_CAP,
    output_dir: str | None = None,
) -> DataFrame:
    """Store all searches of the crawl; those that cannot be narrowed lie in ``over_full=true``."""
    segments_df = CatalogSplit(read_listing_texts(spark, data_dir), cap).segments()
    return save_table(
        segments_df, output_folder(spark, output_dir, "search_plan"), "over_full"
    )


def search_cover(
    spark: SparkSession,
    data_dir: str,
    cap: int = RESULT_CAP,
    output_dir: str | None = None,
) -> DataFrame:
    """Save a small subset of the planned searches that covers the same listings (set cover)."""
    cover_df = reduce_plan(CatalogSplit(read_listing_texts(spark, data_dir), cap))
    return save_table(cover_df, output_folder(spark, output_dir, "search_cover"))


def plan_uncovered(
    spark: SparkSession, data_dir: str, cap: int = RESULT_CAP
) -> DataFrame:
    """Return the listings that no planned search covers, with the reason for each."""
    return CatalogSplit(read_listing_texts(spark, data_dir), cap).uncovered()


def plan_overlap(
    spark: SparkSession, data_dir: str, cap: int = RESULT_CAP
) -> DataFrame:
    """Report the plan's request count and duplicate product fetches per maker."""
    return CatalogSplit(read_listing_texts(spark, data_dir), cap).overlap()


def adaptive_band_walk(
    spark: SparkSession, data_dir: str, cap: int = RESULT_CAP
) -> DataFrame:
    """Return the price ranges and requests adaptive probing needs for over-cap kana searches."""
    return CatalogSplit(read_listing_texts(spark, data_dir), cap).walk()


def price_halving(
    spark: SparkSession, data_dir: str, cap: int = RESULT_CAP
) -> DataFrame:
    """Plan disjoint searches by bisecting each maker's prices until every range fits the cap."""
    histogram_df = maker_price_histogram(read_listings(spark, data_dir))
    return price_ranges.bisect_ranges(histogram_df, ["maker"], cap)


def price_range_packing(
    spark: SparkSession, data_dir: str, cap: int = RESULT_CAP
) -> DataFrame:
    """Plan the fewest price searches by packing each maker's prices into ranges up to the cap."""
    histogram_df = maker_price_histogram(read_listings(spark, data_dir))
    return price_ranges.pack_ranges(histogram_df, ["maker"], cap)


def balanced_worker_assignment(
    spark: SparkSession, data_dir: str, workers: int = 8
) -> DataFrame:
    """Assign makers to workers, balancing the load by listing count."""
    return worklists.assign_workers_by_size(read_listings(spark, data_dir), workers)


def maker_crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the run's coverage of the shop's active catalogue per maker."""
    return reports.crawl_coverage(
        read_listings(spark, data_dir), read_records(spark, data_dir)
    )


def search_discovery(
    spark: SparkSession,
    data_dir: str,
    cap: int = RESULT_CAP,
    workers: int = worklists.DEFAULT_WORKERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Resume the archived crawl, adding searches for unfinished makers to the worklists."""
    return discover_searches(
        RunFolder(output_folder(spark, output_dir, "search_discovery")),
        worklists.build_maker_list(read_table(spark, data_dir, "maker_suggestions")),
        read_listing_texts(spark, data_dir),
        cap=cap,
        workers=workers,
        inherited=Progress.of_tables(spark, data_dir),
    )


def _plan_crawl_round(root: Folder, data_dir: str, resume: bool, **options) -> Frontier:
    spark = root.spark
    archived_progress = Progress.of_tables(spark, data_dir)
    return plan_next_requests(
        RunFolder(root),
        read_pages(spark, data_dir, missing_ok=True),
        read_table(spark, data_dir, "search_urls", missing_ok=True),
        worklists.build_maker_list(read_table(spark, data_dir, "maker_suggestions")),
        inherited=archived_progress if resume else archived_progress.restarted(),
        **options,
    )


def crawl_frontier(
    spark: SparkSession,
    data_dir: str,
    workers: int = worklists.DEFAULT_WORKERS,
    resume: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each worker's next requests; if ``resume`` is false, treat nothing as completed."""
    root = output_folder(spark, output_dir, "crawl_frontier")
    return _plan_crawl_round(root, data_dir, resume, workers=workers).requests


def crawl_close_out(
    spark: SparkSession,
    data_dir: str,
    attempt_limit: int | None = 1,
    workers: int = worklists.DEFAULT_WORKERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Stop retrying pages at ``attempt_limit``; report searches as open, done, partial or lost."""
    root = output_folder(spark, output_dir, "crawl_close_out")
    options = {"workers": workers, "attempt_limit": attempt_limit}
    return _plan_crawl_round(root, data_dir, resume=True, **options).searches


def maker_completion(
    spark: SparkSession,
    data_dir: str,
    workers: int = worklists.DEFAULT_WORKERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Track each maker's searches using the shop's responses and mark completed makers done."""
    return complete_makers(
        RunFolder(output_folder(spark, output_dir, "maker_completion")),
        read_pages(spark, data_dir, missing_ok=True),
        worklists.build_maker_list(read_table(spark, data_dir, "maker_suggestions")),
        workers=workers,
    )
