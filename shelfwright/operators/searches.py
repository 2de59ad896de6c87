"""Deduplicate listed search URLs, find unvisited searches and measure their coverage."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions import urls
from shelfwright.functions.text import ngrams, null_to_empty, parse_unsigned_int
from shelfwright.scaling.keyed import salted_join
from shelfwright.scaling.ordering import blocks_of, with_running_total
from shelfwright.scaling.rows import with_computed
from shelfwright.shop import MAX_PRICE, RESULT_CAP
from shelfwright.storage import materialize

_PRICE_DIGITS = 18
# Price bounds are never negative, so negative prices share one sentinel; nulls sort below it.
_NEGATIVE, _UNPRICED = -1, -2
_UNBOUNDED_PRICE = 10**_PRICE_DIGITS
# A maker's search terms are hashed into a fixed number of buckets to bound the summary's size.
_TERM_HASH_BUCKETS = 4096
_TERM_COLUMNS = ["maker", "part_number", "keyword"]


@cache
def _search_columns(url: str) -> tuple[Column, Column]:
    return urls.parameters(F.col(url)), urls.search_key(F.col(url), F.col("params"))


def with_params(df: DataFrame, url: str) -> DataFrame:
    """Add ``params``, the map of decoded parameters of the URL in column ``url``."""
    return with_computed(df, params=_search_columns(url)[0])


def with_search(df: DataFrame, url: str) -> DataFrame:
    """Add ``params`` and the ``search_key`` of the URL in column ``url``."""
    return with_computed(with_params(df, url), search_key=_search_columns(url)[1])


def with_normal_url(searches: DataFrame) -> DataFrame:
    """Add ``normal_url``, the canonical form of ``url``. Requires the ``params`` column."""
    return with_computed(
        searches, normal_url=urls.canonicalize_url(F.col("url"), F.col("params"))
    )


def find_unvisited_searches(listed_urls: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the usable listed searches that were never requested under any URL variant."""
    url_variants = (
        listed_urls.filter(urls.is_usable_url(F.col("url")))
        .groupBy("url")
        .agg(F.expr("min(url_id) AS url_id"), F.expr("count(*) AS entries"))
    )
    searches = (
        with_search(url_variants, "url")
        .groupBy("search_key")
        .agg(
            F.expr("min(url_id) AS first_url_id"),
            F.expr("sum(entries) AS entries"),
            F.expr("count(*) AS spellings"),
        )
    )
    requested = pages.select("request_url").distinct()
    visited = with_search(requested, "request_url").select("search_key").distinct()
    return searches.join(visited, "search_key", "left_anti")


def _with_conditions(searches: DataFrame) -> DataFrame:
    """Extract the search filters from ``params``, dropping searches without a maker.

    Missing terms become '' and unparseable price bounds become null.
    """
    conditions = {
        "maker": F.col("params.maker_name"),
        "part_number": null_to_empty("params.part_number"),
        "keyword": null_to_empty("params.keyword"),
        "price_lo": parse_unsigned_int(F.col("params.base_price_over"), _PRICE_DIGITS),
        "price_hi": parse_unsigned_int(F.col("params.base_price_under"), _PRICE_DIGITS),
    }
    return searches.withColumns(conditions).filter("maker IS NOT NULL").drop("params")


def find_price_gaps(listed_urls: DataFrame) -> DataFrame:
    """Return the searchable price ranges not covered by any of a maker's price-only searches."""
    searches = _with_conditions(
        with_params(listed_urls.filter(urls.is_usable_url(F.col("url"))), "url")
    )
    bands = searches.filter(
        "price_lo <= price_hi AND part_number = '' AND keyword = ''"
    )
    # A sentinel start just above the maximum price captures a trailing gap. With one row per start,
    # a maker's window partition is bounded by the number of prices, not the number of searches.
    sentinel = MAX_PRICE + 1
    starts_sql = f"explode(array(least(price_lo, {sentinel}), {sentinel})) AS lo"
    starts = (
        bands.selectExpr("*", starts_sql)
        .groupBy("maker", "lo")
        .agg(F.expr("max(price_hi) AS hi"))
    )
    preceding_window = (
        Window.partitionBy("maker")
        .orderBy("lo")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_uncovered = F.coalesce(F.max("hi").over(preceding_window) + 1, F.lit(0))
    gaps = starts.select(
        "maker", first_uncovered.alias("gap_lo"), F.expr("lo - 1 AS gap_hi")
    )
    return gaps.filter("gap_lo <= gap_hi")


def _term_hash(term: Column | str) -> Column:
    return F.pmod(F.hash(term), F.lit(_TERM_HASH_BUCKETS))


def _term_summary(term_col: str) -> Column:
    non_empty_term = F.nullif(term_col, F.lit(""))
    lengths = F.collect_set(F.length(non_empty_term)).alias("lengths")
    return F.struct(lengths, F.collect_set(_term_hash(term_col)).alias("marks")).alias(
        f"{term_col}s"
    )


def _candidate_terms(text_col: str, summary_col: str) -> Column:
    """Return the substrings matching the maker's term lengths and hashes, plus '' (no filter)."""
    substrings = F.flatten(
        F.transform(
            f"{summary_col}.lengths", lambda size: ngrams(null_to_empty(text_col), size)
        )
    )
    candidates = F.filter(
        substrings,
        lambda term: F.array_contains(f"{summary_col}.marks", _term_hash(term)),
    )
    return F.array_append(candidates, "")


def _count_listings_by_price(listings: DataFrame, searches: DataFrame) -> DataFrame:
    """Count ``listings`` per ``price`` for each term combination in ``searches``.

    Substrings of part numbers and names are joined to the search terms separately, so the cross
    product only includes terms that occur in both the listing and a search.
    """
    term_summaries = searches.groupBy("maker").agg(
        _term_summary("part_number"), _term_summary("keyword")
    )
    clamped_price = f"least(greatest(base_price, {_NEGATIVE}), {_UNBOUNDED_PRICE})"
    terms_by_field = F.array(
        _candidate_terms("part_no", "part_numbers"),
        _candidate_terms("name", "keywords"),
    )
    candidates = (
        salted_join(listings, term_summaries, ["maker"], spread_by="listing_id")
        .select(
            "listing_id",
            "maker",
            F.expr(f"if(base_price IS NULL, {_UNPRICED}, {clamped_price}) AS price"),
            F.posexplode(terms_by_field).alias("field", "term"),
        )
        .withColumn("term", F.explode_outer("term"))
    )
    search_terms = searches.selectExpr(
        "maker", "posexplode(array(part_number, keyword)) AS (field, term)"
    )
    return (
        salted_join(
            materialize(candidates),
            search_terms.distinct(),
            search_terms.columns,
            spread_by="listing_id",
        )
        .groupBy("listing_id", "maker", "price")
        .agg(
            F.expr("collect_list(if(field = 0, term, NULL)) AS part_number"),
            F.expr("collect_list(if(field = 1, term, NULL)) AS keyword"),
        )
        .withColumn("part_number", F.explode("part_number"))
        .withColumn("keyword", F.explode("keyword"))
        .groupBy(*_TERM_COLUMNS, "price")
        .agg(F.expr("count(*) AS listings"))
        .join(searches.select(_TERM_COLUMNS).distinct(), _TERM_COLUMNS, "left_semi")
    )


def _price_bounds(searches: DataFrame) -> DataFrame:
    """Emit two rows per search: inclusive lower (``sign`` -1) and exclusive upper (1) ``price``."""
    return searches.selectExpr(
        *_TERM_COLUMNS,
        "search_key",
        f"""stack(2, -1, coalesce(price_lo, if(price_hi IS NULL, {_UNPRICED}, {_NEGATIVE})),
                     1, coalesce(price_hi, {_UNBOUNDED_PRICE}) + 1) AS (sign, price)""",
    )


def count_search_hits(
    listed_urls: DataFrame, listings: DataFrame, cap: int = RESULT_CAP
) -> DataFrame:
    """Count the listings each search matches and classify the count against ``cap`` as ``verdict``.

    To avoid a range join between searches and listings, listings are counted by price and matching
    terms. A search's hits are the difference between the running totals at its two price bounds.
    """
    conditions = _with_conditions(with_search(listed_urls, "url"))
    searches = materialize(
        conditions.select(
            "search_key", *_TERM_COLUMNS, "price_lo", "price_hi"
        ).distinct()
    )
    bounds = _price_bounds(searches)
    join_keys = [*_TERM_COLUMNS, "price"]
    counts = _count_listings_by_price(listings, searches).union(
        bounds.selectExpr(*join_keys, "0")
    )
    histogram = materialize(
        counts.groupBy(*join_keys).agg(F.expr("sum(listings) AS listings"))
    )
    blocks = blocks_of(histogram, "price")
    running_totals = with_running_total(
        histogram,
        "cheaper",
        F.col("listings"),
        by=_TERM_COLUMNS,
        blocks=blocks,
        order=["price"],
    )
    hits = (
        salted_join(bounds, running_totals, join_keys, spread_by="search_key")
        .groupBy("search_key", "maker")
        .agg(F.expr("greatest(sum(sign * cheaper), 0) AS hits"))
    )
    verdict_sql = f"CASE WHEN hits = 0 THEN 'empty' WHEN hits <= {cap} THEN 'fits' ELSE 'over_full' END"
    return hits.withColumn("verdict", F.expr(verdict_sql))
