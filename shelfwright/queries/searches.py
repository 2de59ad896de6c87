"""Queries over the search URLs in the worklists."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators import searches
from shelfwright.queries.common import read_listing_texts
from shelfwright.scaling.sizes import repartition_if_needed
from shelfwright.shop import RESULT_CAP
from shelfwright.sources.tables import read_table


def _read_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "search_urls"), "url")


def url_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worklist URL's normalized form and the key shared by all pages of its search."""
    normalized_df = searches.with_normal_url(
        searches.with_search(_read_urls(spark, data_dir), "url")
    )
    return normalized_df.select("url_id", "normal_url", "search_key")


def url_unvisited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return worklist searches that no worker has requested under any equivalent URL."""
    urls_df = _read_urls(spark, data_dir)
    return searches.find_unvisited_searches(
        urls_df, read_table(spark, data_dir, "result_pages")
    )


def saved_search_hits(
    spark: SparkSession, data_dir: str, cap: int = RESULT_CAP
) -> DataFrame:
    """Count each worklist search's current hits and classify it as empty, reusable or too large."""
    listings_df = read_listing_texts(spark, data_dir)
    return searches.count_search_hits(_read_urls(spark, data_dir), listings_df, cap)


def searched_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each maker's price ranges not covered by a price band search in the worklists."""
    return searches.find_price_gaps(_read_urls(spark, data_dir))
