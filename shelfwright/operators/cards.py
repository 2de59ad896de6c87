"""Parse product cards on search result pages into records."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import html
from shelfwright.functions.text import empty_to_null, replace, strip
from shelfwright.operators.pages import with_markup, with_state
from shelfwright.scaling.rows import with_computed
from shelfwright.schema import RECORD_FIELDS

# CSS selectors for a card and its parts.
CARD = ".bl_item-area"
PICTURE = "figure.el_item-img"
SPECIFICATION = "section.bl_item-spec"
TITLE = "h2.el_lv02headline-ver03"
CART_BUTTON = "button.cart_add"
# Field labels by list selector. If a line contains several labels, the first listed here applies.
LABELS = {
    "dl.el_info-list": {
        "order_no": "商品コード",
        "part_no": "品番",
        "jan": "JANコード",
    },
    "dl.bl_item-data": {
        "list_price": "定価",
        "cost": "仕切価格",
        "order_unit": "最低出荷単位",
    },
    "dl.bl_stock-quantity": {"stock": "在庫"},
}
# Titles have the format "maker／name".
TITLE_SEPARATOR = "／"
ADD_TO_CART = "カートに入れる"
# Card status values.
ON_SALE = "選択"
DISCONTINUED = "廃番"

_TEXT_PARTS = (TITLE, CART_BUTTON, *LABELS)
_PARTS = (*_TEXT_PARTS, PICTURE, SPECIFICATION)


def _value_after_label(text: Column, label: str, excluded_labels: list[str]) -> Column:
    """Return the line after the last one with ``label`` and no excluded label, or null."""
    exclusions = "".join(rf"(?![^\n]*{excluded})" for excluded in excluded_labels)
    pattern = rf"(?s)\A(?:.*\n)?(?=[^\n]*?{label}){exclusions}[^\n]*+(\n[^\n]*)?"
    return F.substr(empty_to_null(F.regexp_extract(text, pattern, 1)), F.lit(2))


@cache
def _card_fragments() -> Column:
    return html.extract_own_contents(F.col("markup"), CARD)


@cache
def _card_parts() -> Column:
    return html.extract_first_contents(F.col("card"), _PARTS)


@cache
def _part_texts() -> Column:
    return F.transform(F.slice("_parts", 1, len(_TEXT_PARTS)), html.text_of)


@cache
def _card_columns() -> dict[str, Column]:
    texts = {
        selector: F.col("_texts")[index] for index, selector in enumerate(_TEXT_PARTS)
    }
    columns = {
        field: _value_after_label(texts[selector], label, list(labels.values())[:rank])
        for selector, labels in LABELS.items()
        for rank, (field, label) in enumerate(labels.items())
    }

    def extract_url(selector: str, tag: str, attr: str) -> Column:
        return html.get_attribute(
            html.find_first_tag(F.col("_parts")[_PARTS.index(selector)], tag), attr
        )

    title_parts = F.split(replace(strip(texts[TITLE]), "\n"), TITLE_SEPARATOR, 2)
    is_on_sale = texts[CART_BUTTON].contains(ADD_TO_CART)
    return columns | {
        "list_price": replace(columns["list_price"], ","),
        "cost": replace(columns["cost"], ","),
        "maker": F.try_element_at(title_parts, F.lit(-2)),
        "name": F.try_element_at(title_parts, F.lit(-1)),
        "image_url": extract_url(PICTURE, "img", "src"),
        "item_url": extract_url(SPECIFICATION, "a", "href"),
        "status": F.when(is_on_sale, ON_SALE).otherwise(DISCONTINUED),
    }


def card_count() -> Column:
    """Count the cards in a page's ``markup``."""
    return F.array_size(html.find_all_tags(F.col("markup"), CARD))


def extract_cards(pages: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Return one row per card: page columns, ``card_no``, the eleven record fields and ``status``.

    Missing fields are null and are never read from another card, even one nested by an unclosed
    tag. Rows are not deduplicated, so a duplicate page produces duplicate cards. With
    ``keep_empty``, a page without cards produces one row with a null ``card_no``.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    cards = with_markup(pages).select(
        "*", explode(_card_fragments()).alias("card_no", "card")
    )
    parsed = with_computed(
        with_computed(cards, _parts=_card_parts()), _texts=_part_texts()
    )
    records = parsed.withColumns({"card_no": F.col("card_no") + 1, **_card_columns()})
    return records.drop("card", "_parts", "_texts")


def filter_on_sale(cards: DataFrame) -> DataFrame:
    """Keep cards that can be added to the cart, from pages whose ``state`` is 'ok'."""
    return cards.filter(f"state = 'ok' AND status = '{ON_SALE}'")


def deduplicate_cards(cards: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate on ``page_id`` and ``card_no``, returning those keys and ``columns``."""
    return cards.select("page_id", "card_no", *columns).dropDuplicates(
        ["page_id", "card_no"]
    )


def scan_pages(pages: DataFrame, *page_columns: str) -> DataFrame:
    """Return deduplicated cards, plus one row per page without cards. Requires ``state``.

    Persisting the result lets a job derive both records and rejected pages from one HTML pass.
    """
    columns = (
        "process_no",
        "request_url",
        "state",
        *page_columns,
        *RECORD_FIELDS,
        "status",
    )
    return deduplicate_cards(extract_cards(pages, keep_empty=True), *columns)


def find_incomplete_cards(pages: DataFrame) -> DataFrame:
    """Return incomplete cards with ``missing_fields``. A high count indicates a layout change."""
    missing = F.concat_ws(
        ",", *(F.expr(f"if({f} IS NULL, '{f}', NULL)") for f in RECORD_FIELDS)
    )
    cards = with_computed(extract_cards(pages), missing_fields=missing)
    return deduplicate_cards(
        cards.filter("missing_fields != ''"), "missing_fields", "status", "request_url"
    )


def find_discontinued_products(pages: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the snapshot's products, by order number, whose latest card is no longer on sale."""
    card_struct = "struct(status, jan, part_no, maker, fetched_at AS seen_at)"
    per_product = (
        extract_cards(with_state(pages).filter("state = 'ok'"))
        .filter("order_no != ''")
        .groupBy("order_no")
        .agg(
            F.expr(
                f"max_by({card_struct}, struct(fetched_at, page_id, card_no)) AS latest"
            ),
            F.expr(
                f"max(if(status = '{ON_SALE}', fetched_at, NULL)) AS last_on_sale_at"
            ),
        )
        .select("order_no", "latest.*", "last_on_sale_at")
    )
    discontinued = per_product.filter(F.col("status") == DISCONTINUED).drop("status")
    return discontinued.join(
        snapshot.select("order_no").distinct(), "order_no", "left_semi"
    )
