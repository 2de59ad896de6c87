"""Cleaning rules for record fields. Apply :func:`normalize_line_breaks` before any other rule."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwright.functions.text import (
    normalize_digits,
    extract_first_number,
    null_to_empty,
    replace,
    strip_leading,
)
from shelfwright.shop import Shop

JAN_LENGTH = 13
# Cleaned value of a JAN that contains no digits.
MISSING_JAN = "0" * JAN_LENGTH

# Values meaning that the maker sets no list price, and the sentinel that replaces them.
OPEN_PRICE_WORD = "OPEN"
OPEN_PRICE_TEXTS = ("", "0", " ", "\u3000", "ー", "-", "－")
OPEN_PRICE_SENTINEL = 999_999
# Sentinel for a cost given as a dash.
UNKNOWN_COST = -1

# Stock status of products that the wholesaler orders on demand.
SPECIAL_ORDER_STOCK = "取寄品"
# Values of the three export flags: made to order, special order, sold in lots.
MADE_TO_ORDER = "受注生産"
SPECIAL_ORDER = "取寄"
SOLD_IN_LOTS = "有"
# Regular-sale stock quantity reported for special orders.
SPECIAL_ORDER_QUANTITY = 999

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def normalize_line_breaks(field: Column | str) -> Column:
    """Replace line feeds with full-width spaces and remove carriage returns; null becomes ''."""
    return replace(replace(null_to_empty(field), "\n", "\u3000"), "\r")


def jan(text: Column) -> Column:
    """Remove spaces, extract the first ASCII digit run and zero-pad it to 13 without truncating."""
    digits = F.regexp_extract(replace(replace(text, " "), "\u3000"), "[0-9]+", 0)
    return F.concat(F.repeat(F.lit("0"), JAN_LENGTH - F.length(digits)), digits)


def clean_product_name(text: Column) -> Column:
    """Trim leading whitespace and one trailing space of each width; convert hyphens to ASCII."""
    for space in ("\u3000", " "):
        text = F.when(text.endswith(space), F.left(text, F.length(text) - 1)).otherwise(
            text
        )
    return strip_leading(replace(text, "－", "-"))


def list_price_text(text: Column) -> Column:
    """Return the sentinel for an open price, else the first number, falling back to the text."""
    text = replace(text, ",")
    number = extract_first_number(text)
    return (
        F.when(
            text.contains(OPEN_PRICE_WORD) | text.isin(*OPEN_PRICE_TEXTS),
            str(OPEN_PRICE_SENTINEL),
        )
        .when(number != "", number)
        .otherwise(text)
    )


def list_price(price_text: Column) -> Column:
    """Cast :func:`list_price_text` output to bigint; null if non-numeric or on overflow."""
    return F.when(price_text.rlike("[0-9]"), price_text.try_cast("bigint"))


def cost_text(text: Column) -> Column:
    """Remove commas from the cost and replace a lone dash with ``UNKNOWN_COST``."""
    text = replace(text, ",")
    return F.when(text == "-", str(UNKNOWN_COST)).otherwise(text)


def parse_cost(text: Column) -> Column:
    """Parse :func:`cost_text` output if it is a plain decimal; a cast alone would accept '12d'."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def _flag(condition: Column, value: str) -> Column:
    return F.when(condition, value).otherwise("")


def made_to_order(name: Column) -> Column:
    """Flag products whose name marks them as made to order."""
    return _flag(name.contains(MADE_TO_ORDER), MADE_TO_ORDER)


def special_order(stock: Column) -> Column:
    """Flag products that the wholesaler orders on demand."""
    return _flag(stock == SPECIAL_ORDER_STOCK, SPECIAL_ORDER)


def sold_in_lots_flag(order_unit: Column) -> Column:
    """Flag products with a minimum order quantity of two or more."""
    return _flag(~extract_first_number(order_unit).isin("", "0", "1"), SOLD_IN_LOTS)


def parse_quantity(stock: Column) -> Column:
    """Parse the first number in the stock text after normalising its digits, defaulting to 0."""
    number = F.concat(F.lit("0"), extract_first_number(normalize_digits(stock)))
    return F.coalesce(number.try_cast("bigint"), F.lit(0))


def image_url(path: Column, shop: Shop) -> Column:
    """Build the absolute image URL; '' for an empty path, spaces or tabs, or a placeholder."""
    url = F.concat(F.lit(shop.host), path)
    is_invalid = path == ""
    for substring in (
        " ",
        "\u3000",
        "\t",
        *(shop.host + image for image in shop.placeholder_images),
    ):
        is_invalid |= url.contains(substring)
    return F.when(is_invalid, "").otherwise(url)
