"""Clean raw records and check their profit margin."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import fields
from shelfwright.schema import RECORD_FIELDS, require_columns
from shelfwright.shop import DEFAULT_SHOP, Shop


@cache
def _cleaning_steps(shop: Shop) -> list[dict[str, Column]]:
    """Build three projections to apply in order; each reads the output of the previous one."""
    normalized = {field: fields.normalize_line_breaks(field) for field in RECORD_FIELDS}
    parsed = {
        "jan": fields.jan(F.col("jan")),
        "name": fields.clean_product_name(F.col("name")),
        "list_price_text": fields.list_price_text(F.col("list_price")),
        "cost_text": fields.cost_text(F.col("cost")),
        "made_to_order": fields.made_to_order(F.col("name")),
        "special_order": fields.special_order(F.col("stock")),
        "order_unit": fields.sold_in_lots_flag(F.col("order_unit")),
        "stock": fields.parse_quantity(F.col("stock")),
        "image_url": fields.image_url(F.col("image_url"), shop),
    }
    derived = {
        "list_price": fields.list_price(F.col("list_price_text")),
        "cost": fields.parse_cost(F.col("cost_text")),
        "stock": F.expr(
            "if(made_to_order || special_order || order_unit = '', stock, 0)"
        ),
        "proper_stock": F.expr(
            "CASE WHEN made_to_order != '' THEN 0"
            f" WHEN special_order != '' THEN {fields.SPECIAL_ORDER_QUANTITY} ELSE stock END"
        ),
    }
    return [normalized, parsed, derived]


def clean_fields(records: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Replace the eleven record fields with the fourteen catalogue columns, keeping every row.

    ``list_price`` and ``cost`` are parsed as numbers, with their text kept in ``list_price_text``
    and ``cost_text``. ``stock`` is the quantity that can ship immediately as single units, and
    ``proper_stock`` is the quantity available for regular sale. Other columns pass through.
    Supports streaming DataFrames.
    """
    require_columns(records, RECORD_FIELDS)
    for step in _cleaning_steps(shop):
        records = records.withColumns(step)
    return records


def clean_records(records: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Drop records whose raw JAN is null or empty, and clean the remaining records."""
    require_columns(records, RECORD_FIELDS)
    return clean_fields(records.filter("jan != ''"), shop)


def has_nonzero_jan() -> Column:
    """Check whether a cleaned record's JAN contains a nonzero digit."""
    return F.col("jan") != fields.MISSING_JAN


def has_margin() -> Column:
    """Check whether the cleaned list price exceeds the cost; null if either failed to parse."""
    return F.expr("list_price > cost")


def margin_verdict(*, reject_zero_cost: bool = False) -> Column:
    """Return the first reason a cleaned record fails the margin check, or 'kept' if it passes."""
    return F.expr(f"""CASE WHEN list_price IS NULL THEN 'no_price'
                 WHEN cost IS NULL THEN 'no_cost'
                 WHEN {reject_zero_cost} AND cost = 0 THEN 'zero_cost'
                 WHEN list_price <= cost THEN 'no_margin'
                 ELSE 'kept' END""")


def filter_profitable(clean: DataFrame) -> DataFrame:
    """Keep cleaned records that pass the margin check."""
    return clean.filter(has_margin())
