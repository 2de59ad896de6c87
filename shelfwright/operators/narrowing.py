"""Generate narrower searches when the shop rejects a search for having too many hits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import urls
from shelfwright.operators.pages import exceeds_price_limit, search_stage
from shelfwright.operators.searches import with_search
from shelfwright.scaling.keyed import first_per_key
from shelfwright.shop import KANA, MIN_PRICE_SPAN, PART_CHARS, build_price_bands

_NEXT_LEVEL = (
    "decode(stage, 'maker', 'band', 'band', 'char', 'char', 'kana', 'price') AS level"
)


def _price_range(low: int | str, high: int | str) -> str:
    return f"map('base_price_over', string({low}), 'base_price_under', string({high}))"


def _refinements() -> Column:
    """Return the parameter overrides for each refinement of a ``stage``, or null if it has none."""
    low, high = (
        rf"try_cast(regexp_extract(params.base_price_{bound}, r'\A[0-9]+\z', 0) AS bigint)"
        for bound in ("over", "under")
    )
    midpoint = f"({low} + {high}) DIV 2"
    return F.expr(f"""CASE WHEN stage = 'maker'
                 THEN array({", ".join(_price_range(*band) for band in build_price_bands())})
            WHEN stage = 'band'
                 THEN transform(split('{PART_CHARS}', ''), char -> map('part_number', char))
            WHEN stage = 'char'
                 THEN transform(split('{KANA}', ''),
                                kana -> map('keyword', kana, 'haiban', '1', 'keyword_pattern', '2'))
            WHEN {high} - {low} > {MIN_PRICE_SPAN}
                 THEN array({_price_range(low, midpoint)}, {_price_range(f"{midpoint} + 1", high)})
            END""")


def with_refinements(requests: DataFrame) -> DataFrame:
    """Add the search parsed from ``request_url``, its ``stage`` and its ``refinements``.

    ``refinements`` is null if the search cannot be narrowed: it has no maker, exceeds the price
    limit, or is at the kana stage with a price range that is unparseable or too narrow to bisect.
    """
    narrowable = F.col(
        "params.maker_name"
    ).isNotNull() & ~exceeds_price_limit().eqNullSafe(True)
    searches = with_search(requests, "request_url").withColumn("stage", search_stage())
    return searches.withColumn("refinements", F.when(narrowable, _refinements()))


def with_refined_url(searches: DataFrame) -> DataFrame:
    """Explode :func:`with_refinements` output to one row per refinement, with its ``url``."""
    overrides = F.col("changed")
    base_params = F.map_filter(
        "params",
        lambda name, _: (name != "page")
        & ~F.array_contains(F.map_keys(overrides), name),
    )
    url = urls.build_url(
        urls.extract_base_url(F.col("request_url")),
        F.map_concat(base_params, overrides),
    )
    refined = searches.withColumn("changed", F.explode("refinements"))
    return refined.withColumn("url", url).drop("changed", "refinements")


def find_over_full_searches(pages: DataFrame) -> DataFrame:
    """Return each search's first over-full page with its refinements. Requires ``state``."""
    over_full = pages.filter("state = 'over_full'").select(
        "page_id", "process_no", "request_url"
    )
    keyed = with_search(over_full, "request_url").drop("params")
    return with_refinements(
        first_per_key(keyed, ["search_key"], "page_id").drop("search_key")
    )


def search_keys(url_df: DataFrame) -> DataFrame:
    """Return the distinct search keys of a single-column DataFrame of URLs, as ``url``."""
    keyed = with_search(url_df.toDF("listed").distinct(), "listed")
    return keyed.selectExpr("search_key AS url").distinct()


def build_refined_searches(over_full: DataFrame, pages: DataFrame) -> DataFrame:
    """Return distinct refinements of :func:`find_over_full_searches` not requested in ``pages``."""
    refined = with_refined_url(over_full).select(
        "url",
        F.col("params.maker_name").alias("maker"),
        F.expr(_NEXT_LEVEL),
        F.col("page_id").alias("parent_page_id"),
        "process_no",
    )
    requested = search_keys(pages.select("request_url"))
    return first_per_key(refined, ["url"], "parent_page_id").join(
        requested, "url", "left_anti"
    )
