"""Queries over fetched result pages and their product cards."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators import cards, fetches, pages
from shelfwright.plans.harvest import harvest_pages
from shelfwright.plans.narrowing import narrow_searches
from shelfwright.plans.progress import Progress
from shelfwright.plans.refresh import export_pages
from shelfwright.queries.common import output_folder, read_snapshot
from shelfwright.schema import RECORD_FIELDS
from shelfwright.sources.run_folder import RunFolder
from shelfwright.sources.tables import read_pages, save_table
from shelfwright.storage import materialize


def cards_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each product card as a raw record with its sale status."""
    cards_df = cards.extract_cards(read_pages(spark, data_dir))
    return cards.deduplicate_cards(cards_df, *RECORD_FIELDS, "status")


def cards_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine cards with a missing element or label to detect layout changes early."""
    incomplete_df = cards.find_incomplete_cards(read_pages(spark, data_dir))
    return save_table(
        incomplete_df, output_folder(spark, output_dir, "cards_quarantine")
    )


def page_states(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each page's state and save the pages with a lost session for refetching."""
    classified_df = pages.with_state(read_pages(spark, data_dir))
    states_df = materialize(
        pages.deduplicate_pages(classified_df, "process_no", "request_url", "state")
    )
    save_table(
        pages.lost_sessions(states_df), output_folder(spark, output_dir, "page_states")
    )
    return states_df.drop("request_url")


def page_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's search key, page number, and reported hit and page counts."""
    hit_counts_df = pages.with_hit_counts(read_pages(spark, data_dir))
    return pages.deduplicate_pages(
        hit_counts_df, "search_key", "page_no", "total_hits", "page_count"
    )


def page_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each search's first page into the URLs of all the result pages it reports."""
    return pages.fan_out(read_pages(spark, data_dir))


def page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search outcome for each page: finished, next band, or split further."""
    return pages.search_outcomes(read_pages(spark, data_dir))


def next_searches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enqueue narrower searches for each search the shop rejected as over the result cap."""
    run = RunFolder(output_folder(spark, output_dir, "next_searches"))
    return narrow_searches(run, read_pages(spark, data_dir))


def pages_to_refetch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the list of result pages that failed or were never fetched."""
    missing_df = fetches.pages_to_refetch(read_pages(spark, data_dir))
    return save_table(missing_df, output_folder(spark, output_dir, "pages_to_refetch"))


def search_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each search's collected card count against its reported hit count."""
    return fetches.reconcile_searches(read_pages(spark, data_dir))


def discontinued_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot products that the shop most recently listed as discontinued."""
    return cards.find_discontinued_products(
        read_pages(spark, data_dir), read_snapshot(spark, data_dir)
    )


def page_harvest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume the archived crawl, writing new products from open searches to the worker output."""
    run = RunFolder(output_folder(spark, output_dir, "page_harvest"))
    archived_progress = Progress.of_tables(spark, data_dir)
    return harvest_pages(run, read_pages(spark, data_dir), inherited=archived_progress)


def pages_to_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the sellable catalogue directly from the pages and return the export's contents."""
    export_folder = output_folder(spark, output_dir, "pages_to_export")
    return export_pages(read_pages(spark, data_dir), export_folder)
