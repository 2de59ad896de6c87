"""Extract the state, search parameters and hit counts from fetched result pages.

Extraction is row-wise, so it supports streaming and avoids shuffling HTML. Redelivered pages are
deduplicated afterwards, on the few extracted columns.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import html, urls
from shelfwright.functions.text import (
    bind_once,
    null_to_empty,
    parse_unsigned_int,
    remove_whitespace,
)
from shelfwright.operators.searches import with_params, with_search
from shelfwright.scaling.rows import explode_by_count, with_computed
from shelfwright.shop import MAX_PRICE

# The shop's messages: session ended, too many hits, no hits.
LOGGED_OUT_MESSAGE = "ログアウトしました"
OVER_FULL_MESSAGE = "該当商品が多すぎるので検索条件を追加してください"
NO_HIT_MESSAGE = "該当商品がありませんでした"

# Selectors for a page's notices, hit counter and dialogs; dialog 99 reports an expired session.
NOTICES = "div.bl_coment-wrap"
HIT_COUNTER = "div.bl_hit-count"
DIALOG = "div.el_modal-wrap"
DIALOG_CLASS = "modal"
EXPIRY_DIALOG_INDEX = "99"

LOST_SESSION_STATES = ("logged_out", "expired")
FAILED_STATES = ("no_html", "bad_url")
ANSWERED_STATES = ("ok", "over_full", "no_hit")

# The crawler's next action for each search stage, as (too many hits, no hits, otherwise).
OUTCOMES = {
    "maker": ("価格検索開始", "取得不要", "価格検索不要"),
    "band": ("価格検索継続_品番検索追加", "価格検索継続", "価格検索継続"),
    "char": (
        "価格検索継続_商品名検索追加",
        "価格検索継続_品番検索追加",
        "価格検索継続",
    ),
    "kana": (
        "価格検索継続_商品名検索_減額",
        "価格検索継続_商品名検索_減額",
        "価格検索継続",
    ),
}
PRICE_LIMIT_OUTCOME = "価格検索限度額終了"


def with_markup(pages: DataFrame) -> DataFrame:
    """Add ``markup``, the HTML without comments and scripts, unless the column already exists."""
    if "markup" in pages.columns:
        return pages
    return with_computed(pages, markup=html.clean_markup(F.col("html")))


@cache
def _refusal_state() -> Column:
    """Return 'over_full' or 'no_hit' if the page contains that message, otherwise null."""

    def classify(text: Column) -> Column:
        over_full = F.when(text.contains(OVER_FULL_MESSAGE), "over_full")
        return over_full.when(text.contains(NO_HIT_MESSAGE), "no_hit")

    # Prefilter to skip tag stripping: most pages lack even the first character of either message.
    markup = F.col("markup")
    may_match = markup.contains("&#")
    for first_char in {OVER_FULL_MESSAGE[0], NO_HIT_MESSAGE[0]}:
        may_match |= markup.contains(first_char)
    return F.when(may_match, bind_once(html.text_of(markup), classify))


def _is_shown_expiry_dialog(tag: Column) -> Column:
    style = remove_whitespace(null_to_empty(html.get_attribute(tag, "style")))
    return (
        html.get_attribute(tag, "data-modalindex").eqNullSafe(EXPIRY_DIALOG_INDEX)
        & ~style.contains("display:none")
        & F.array_contains(
            F.split(html.get_attribute(tag, "class"), r"\s+"), DIALOG_CLASS
        )
    )


@cache
def _state() -> Column:
    markup = F.col("markup")
    first_notice = html.extract_first_content(
        F.array_join(html.extract_all_contents(markup, NOTICES), ""), "li"
    )
    url_state = F.when(urls.is_usable_url(F.col("landed_url")), "ok").otherwise(
        "bad_url"
    )
    return (
        F.when(null_to_empty("html") == "", "no_html")
        .when(html.text_of(first_notice).contains(LOGGED_OUT_MESSAGE), "logged_out")
        .when(
            F.exists(html.find_all_tags(markup, DIALOG), _is_shown_expiry_dialog),
            "expired",
        )
        .otherwise(F.coalesce(_refusal_state(), url_state))
    )


def with_state(pages: DataFrame) -> DataFrame:
    """Add ``state``: no_html, logged_out, expired, over_full, no_hit, bad_url or ok."""
    return with_computed(with_markup(pages), state=_state())


@cache
def _counter_numbers() -> Column:
    text = html.text_of(html.extract_first_content(F.col("markup"), HIT_COUNTER))
    normalized = F.translate(text, "０１２３４５６７８９", "0123456789")
    return F.regexp_extract_all(normalized, F.lit("[0-9]+"), 0)


def with_hit_counts(pages: DataFrame) -> DataFrame:
    """Add the URL's ``search_key`` and ``page_no``, plus ``total_hits`` and ``page_count``."""
    if not {"params", "search_key"} <= set(pages.columns):
        pages = with_search(with_markup(pages), "request_url")
    parsed = with_markup(pages).withColumn("_n", _counter_numbers())
    columns = {
        "page_no": F.coalesce(parse_unsigned_int(F.col("params.page"), 9), F.lit(1)),
        "total_hits": F.expr("try_cast(try_element_at(_n, 1) AS bigint)"),
        "page_count": F.expr("try_cast(try_element_at(_n, -1) AS bigint)"),
    }
    return parsed.withColumns(columns).drop("_n")


def deduplicate_pages(pages: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``page_id`` and ``columns``, deduplicated by ``page_id``."""
    return pages.select("page_id", *columns).dropDuplicates(["page_id"])


def lost_sessions(pages: DataFrame) -> DataFrame:
    """Return the requests to retry after logging in again. Requires ``state``."""
    lost_sessions = pages.filter(F.col("state").isin(*LOST_SESSION_STATES))
    return deduplicate_pages(lost_sessions, "process_no", "request_url", "state")


def search_stage() -> Column:
    """Derive the search's narrowing stage from ``params``: maker, band, char or kana."""
    return F.expr("""CASE WHEN params.base_price_under IS NULL THEN 'maker'
                WHEN params.part_number IS NULL THEN 'band'
                WHEN params.keyword IS NULL THEN 'char'
                ELSE 'kana' END""")


def exceeds_price_limit() -> Column:
    """Return whether the upper price bound in ``params`` exceeds ``MAX_PRICE``; null if unset."""
    upper_bound = F.col("params.base_price_under")
    return upper_bound.rlike(r"\A[0-9]+\z") & (
        upper_bound.try_cast("double") > MAX_PRICE
    )


def search_outcomes(pages: DataFrame) -> DataFrame:
    """Return the search ``stage`` and resulting ``outcome`` for each page."""
    outcome = F.when(F.isnull("html"), None).when(
        exceeds_price_limit(), PRICE_LIMIT_OUTCOME
    )
    for stage, (over_full, no_hit, default) in OUTCOMES.items():
        action = f"decode(refusal, 'over_full', '{over_full}', 'no_hit', '{no_hit}', '{default}')"
        outcome = outcome.when(F.col("stage") == stage, F.expr(action))
    parsed = with_params(with_markup(pages), "request_url")
    classified = parsed.withColumns(
        {"stage": search_stage(), "refusal": _refusal_state()}
    )
    return deduplicate_pages(classified, "stage", outcome.alias("outcome"))


def fan_out(pages: DataFrame) -> DataFrame:
    """Explode each search's first page to one row per ``target_page``, with its ``page_url``."""
    page_counts = deduplicate_pages(
        with_hit_counts(pages), "landed_url", "page_no", "page_count"
    )
    searches = page_counts.filter("page_no = 1").select(
        "page_id",
        "page_count",
        urls.remove_page_param(F.col("landed_url")).alias("url"),
    )
    pageable = searches.filter(F.col("url").contains(urls.RESULTS_MARKER))
    page_url = urls.set_page_param(F.col("url"), F.col("target_page")).alias("page_url")
    targets = explode_by_count(pageable, "page_count", "target_page")
    return targets.select("page_id", "target_page", page_url)
