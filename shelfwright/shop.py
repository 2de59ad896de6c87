"""Configuration for the crawled shop: URLs and search form limits."""

from dataclasses import dataclass

# Maximum number of results the shop returns per search.
RESULT_CAP = 20
# Maximum price the search form accepts.
MAX_PRICE = 10_000_000
# Price ranges with a span at or below this value are not split further.
MIN_PRICE_SPAN = 10
# Characters used to refine a search, first by part number and then by name.
PART_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
KANA = "あいうえおかきくけこさしすせそたちつてとなにぬねのはひふへほまみむめもやゆよらりるれろわゐゑをん"


@dataclass(frozen=True)
class Shop:
    """The shop's host, search endpoint and placeholder image paths."""

    host: str = "https://shop.example"
    search_path: str = "/filtering_search"
    placeholder_images: tuple[str, ...] = ("/img/.jpg", "/img/0.jpg")


DEFAULT_SHOP = Shop()


def build_price_bands() -> list[tuple[int, int]]:
    """Return inclusive price bands from 0-50 up, multiplying the upper bound by 2, 3, 4, etc."""
    bands = [(0, 50)]
    while (upper_bound := bands[-1][1]) < MAX_PRICE:
        bands.append((upper_bound + 1, min(upper_bound * (len(bands) + 1), MAX_PRICE)))
    return bands
