"""Track search progress from fetched pages, find missing pages and reconcile hit counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.cards import card_count
from shelfwright.operators.pages import (
    ANSWERED_STATES,
    deduplicate_pages,
    with_hit_counts,
    with_state,
)
from shelfwright.scaling.keyed import salted_join
from shelfwright.scaling.rows import explode_by_count
from shelfwright.storage import materialize

FETCH_COLUMNS = (
    "fetched_at",
    "search_key",
    "page_no",
    "page_count",
    "state",
    "answered",
)

_RECENCY = "struct(fetched_at, page_id)"


def describe_fetches(pages: DataFrame) -> DataFrame:
    """Add each page's state, counts and ``answered`` (whether the shop responded to the search)."""
    fetches = with_hit_counts(with_state(pages))
    return fetches.withColumn("answered", F.col("state").isin(*ANSWERED_STATES))


def materialize_fetches(pages: DataFrame) -> DataFrame:
    """Materialize each distinct page's worker, ``request_url`` and ``FETCH_COLUMNS``."""
    fetches = describe_fetches(pages)
    return materialize(
        deduplicate_pages(fetches, "process_no", "request_url", *FETCH_COLUMNS)
    )


def page_progress(fetches: DataFrame) -> DataFrame:
    """Aggregate ``answered`` and the maximum reported page count by search and page number.

    Duplicate fetches do not affect the result. Supports streaming DataFrames.
    """
    return fetches.groupBy("search_key", "page_no").agg(
        F.expr("bool_or(answered) AS answered"),
        F.expr("max(if(state = 'ok', page_count, NULL)) AS page_count"),
    )


def search_progress(progress: DataFrame) -> DataFrame:
    """Roll up :func:`page_progress` by search into expected and completed pages and ``done``."""
    expected = progress.groupBy("search_key").agg(
        F.expr("greatest(max(page_count), 1) AS pages_expected")
    )
    pages = salted_join(progress, expected, ["search_key"], spread_by="page_no")
    searches = pages.groupBy("search_key", "pages_expected").agg(
        F.expr(
            "count_if(answered AND page_no BETWEEN 1 AND pages_expected) AS pages_done"
        )
    )
    return searches.selectExpr("*", "pages_done = pages_expected AS done")


def pages_to_refetch(pages: DataFrame) -> DataFrame:
    """Return the unanswered pages of each search, based on its latest reported page count."""
    return find_unanswered_pages(materialize_fetches(pages))


def find_unanswered_pages(fetches: DataFrame) -> DataFrame:
    """Return each search's unanswered pages, given the output of :func:`materialize_fetches`."""
    sort_key = f"if(state = 'ok' AND page_count IS NOT NULL, {_RECENCY}, NULL)"
    searches = fetches.groupBy("search_key").agg(
        F.expr(f"greatest(max_by(page_count, {sort_key}), 1) AS pages")
    )
    page_attempts = fetches.groupBy("search_key", "page_no").agg(
        F.expr("count(*) AS attempts"),
        F.expr(f"max_by(state, {_RECENCY}) AS last_state"),
        F.expr("bool_or(answered) AS answered"),
    )
    return (
        explode_by_count(searches, "pages", "page_no")
        .join(page_attempts, ["search_key", "page_no"], "left")
        .filter("answered IS NOT TRUE")
        .selectExpr(
            "search_key", "page_no", "coalesce(attempts, 0) AS attempts", "last_state"
        )
    )


def reconcile_searches(pages: DataFrame) -> DataFrame:
    """Compare card counts with reported hits per search, using each page's latest 'ok' fetch."""
    fetches = (
        describe_fetches(pages).filter("state = 'ok'").withColumn("cards", card_count())
    )
    latest_fetches = fetches.groupBy("search_key", "page_no").agg(
        F.expr("max(struct(fetched_at, page_id, cards, total_hits)) AS page")
    )
    searches = latest_fetches.groupBy("search_key").agg(
        F.expr("count(*) AS pages_kept"),
        F.expr("sum(page.cards) AS cards"),
        F.expr(
            "max(if(page.total_hits IS NOT NULL, page, NULL)).total_hits AS announced"
        ),
    )
    return searches.selectExpr(
        "*",
        """CASE WHEN announced IS NULL THEN 'unknown'
                WHEN cards = announced THEN 'complete'
                WHEN cards < announced THEN 'short'
                ELSE 'surplus' END AS verdict""",
    )
