"""Derive the crawl frontier and per-maker completion from the shop's responses alone."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import urls
from shelfwright.operators.fetches import find_unanswered_pages
from shelfwright.operators.narrowing import (
    find_over_full_searches,
    search_keys,
    with_refined_url,
    with_refinements,
)
from shelfwright.operators.pages import with_state
from shelfwright.operators.searches import with_search
from shelfwright.operators.worklists import skip_done, filter_usable_urls
from shelfwright.scaling.keyed import first_per_key, salted_join
from shelfwright.shop import DEFAULT_SHOP, Shop
from shelfwright.storage import materialize, release

STATUSES = ("split", "stuck", "fitting", "empty", "open")


def maker_url(shop: Shop = DEFAULT_SHOP) -> Column:
    """Build the canonical search URL for all products of ``maker``."""
    return urls.build_url(
        F.lit(shop.host + shop.search_path), F.expr("map('maker_name', maker)")
    )


def build_pending_requests(
    fetches: DataFrame,
    worklist: DataFrame,
    done_urls: DataFrame,
    makers: DataFrame,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Return each ``search_key`` and ``page_no`` to fetch, with its ``url``, ``reason`` and worker.

    The reason is 'refetch' for an unanswered page of a previously requested search. For a new
    search it is the first that applies: 'finer' if it refines a search over the result limit,
    'listed' if it is a pending URL in ``worklist`` (``url_id, process_no, url``), or 'maker' if it
    is the seed search for one of ``makers`` (``maker, worker``). A search is excluded once it is an
    ``entry`` in ``done_urls`` and no equivalent URL is pending; its refinements remain eligible.

    ``fetches`` is the output of ``materialize_fetches`` for the crawl so far, and is used to derive
    ``attempts`` and ``last_state``.
    """
    requested = fetches.groupBy("search_key").agg(
        F.expr("max_by(process_no, page_id) process_no")
    )
    pending_urls = with_search(
        skip_done(filter_usable_urls(worklist), "url", done_urls), "url"
    )
    pending = materialize(pending_urls.select("search_key", "process_no", "url_id"))
    finished = search_keys(done_urls.select("entry")).toDF("search_key")
    finished = finished.join(
        pending.select("search_key").distinct(), "search_key", "left_anti"
    )

    candidates_by_reason = {
        "finer": with_refined_url(find_over_full_searches(fetches)).select(
            "url", "process_no", "page_id"
        ),
        "listed": pending,
        "maker": makers.select(maker_url(shop), "worker", F.lit(0)),
    }
    ranked = (
        df.toDF("search_key", "process_no", "place").selectExpr(
            "*", f"{rank} AS rank", f"'{reason}' AS reason"
        )
        for rank, (reason, df) in enumerate(candidates_by_reason.items())
    )
    candidates = reduce(DataFrame.union, ranked)
    new_requests = (
        first_per_key(candidates, ["search_key"], "rank", "place", "process_no")
        .join(requested, "search_key", "left_anti")
        .join(finished, "search_key", "left_anti")
        .selectExpr(
            "search_key", "1L AS page_no", "reason", "process_no", "0L AS attempts"
        )
    )
    unfinished = requested.join(finished, "search_key", "left_anti")
    retries = salted_join(
        find_unanswered_pages(fetches), unfinished, ["search_key"], spread_by="page_no"
    )
    requests = new_requests.unionByName(
        retries.selectExpr("*", "'refetch' AS reason"), allowMissingColumns=True
    )
    # A search key has exactly one '?', as any other is escaped.
    url = "if(page_no = 1, search_key, replace(search_key, '?', '?page=' || page_no || '&')) AS url"
    return requests.selectExpr(
        "search_key", "page_no", url, "reason", "process_no", "attempts", "last_state"
    )


def is_retry_exhausted(max_attempts: int | None) -> Column:
    """Check whether an unanswered page has reached ``max_attempts``; false if there is no limit."""
    if max_attempts is None:
        return F.lit(False)
    if max_attempts < 1:
        raise ValueError("a page needs at least one attempt")
    return F.col("attempts") >= max_attempts


def summarize_search_status(
    requests: DataFrame, fetches: DataFrame, max_attempts: int | None
) -> DataFrame:
    """Summarize every search that has ``fetches`` or unanswered pages in ``requests``.

    ``status`` is the first that applies: 'open' if a page is pending, 'done' if no page exhausted
    its retries, 'partial' if some pages were answered, and otherwise 'lost'.
    """
    is_exhausted = is_retry_exhausted(max_attempts)
    request_flags = requests.select(
        "search_key", (~is_exhausted).alias("pending"), is_exhausted.alias("given_up")
    )
    fetch_stats = fetches.groupBy("search_key", "page_no").agg(
        F.expr("bool_or(answered) AS good"), F.expr("count_if(NOT answered) AS failed")
    )
    searches = (
        request_flags.unionByName(fetch_stats, allowMissingColumns=True)
        .groupBy("search_key")
        .agg(
            *(
                F.count_if(flag).alias(f"{flag}_pages")
                for flag in ("good", "pending", "given_up")
            ),
            F.expr("coalesce(sum(failed), 0) AS failed_fetches"),
        )
    )
    status = """CASE WHEN pending_pages > 0 THEN 'open'
                     WHEN given_up_pages = 0 THEN 'done'
                     WHEN good_pages > 0 THEN 'partial'
                     ELSE 'lost' END AS status"""
    return searches.selectExpr("search_key", status, *searches.columns[1:])


def _answered_searches(pages: DataFrame) -> DataFrame:
    """Return each requested search's ``url``, ``status`` and a representative ``request_url``."""
    page_states = with_search(
        with_state(pages).select("request_url", "state"), "request_url"
    )
    searches = page_states.groupBy(F.col("search_key").alias("url")).agg(
        F.expr("collect_set(state) AS states"),
        F.expr("min(request_url) AS request_url"),
    )
    status = """CASE WHEN array_contains(states, 'over_full')
                          THEN nvl2(refinements, 'split', 'stuck')
                     WHEN array_contains(states, 'ok') THEN 'fitting'
                     WHEN array_contains(states, 'no_hit') THEN 'empty' END AS status"""
    return with_refinements(searches).selectExpr("url", "request_url", status)


def find_reachable_searches(
    makers: DataFrame, pages: DataFrame, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Return the ``url`` and ``status`` of every search reachable from each maker.

    ``makers`` must be distinct. Traversal starts at each maker's seed search and follows the
    refinements of every 'split' search. A search is 'stuck' if it exceeds the result limit and
    cannot be refined, 'fitting' if it returns products, 'empty' if it has no hits, and otherwise
    'open'. The searches form a tree, which is traversed breadth-first for all makers at once.
    Bisecting price ranges limits its depth to about two dozen levels regardless of data size.
    """
    statuses = materialize(_answered_searches(pages))
    split_searches = statuses.filter("status = 'split'").drop("status")
    levels = [materialize(makers.withColumn("url", maker_url(shop)))]
    while not levels[-1].isEmpty():
        parents = with_refinements(levels[-1].join(split_searches, "url").drop("url"))
        levels.append(
            materialize(with_refined_url(parents).select(*makers.columns, "url"))
        )
    searches = reduce(DataFrame.union, levels).join(statuses, "url", "left")
    reachable = materialize(
        searches.selectExpr(
            *makers.columns, "url", "coalesce(status, 'open') AS status"
        )
    )
    release(statuses, *levels)
    return reachable


def count_by_status(searches: DataFrame) -> DataFrame:
    """Count each maker's searches by status, and set ``done`` if none are open.

    ``searches`` is the output of :func:`find_reachable_searches`.
    """
    counts = (
        F.expr(f"count_if(status = '{status}') AS {status}_searches")
        for status in STATUSES
    )
    return (
        searches.groupBy("maker")
        .agg(*counts)
        .selectExpr("*", "open_searches = 0 AS done")
    )
