"""Split the shop's catalogue into searches that stay within its result cap.

Searches are refined level by level: maker, price band, part-number character, kana in the name, and
finally bisection of the band. Refining never adds hits, so a search is planned exactly when it is
within the cap and its parent is not. Each level is thus a count, pre-aggregated before the shuffle.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import urls
from shelfwright.operators.price_ranges import (
    bisect_ranges,
    narrow_to_leaf_range,
    walk_ranges,
    with_bisection_path,
)
from shelfwright.scaling.keyed import salted_join
from shelfwright.scaling.sizes import (
    repartition_for_fanout,
    get_shuffle_partitions,
    get_source_size_bytes,
)
from shelfwright.shop import (
    DEFAULT_SHOP,
    KANA,
    MAX_PRICE,
    PART_CHARS,
    RESULT_CAP,
    Shop,
    build_price_bands,
)
from shelfwright.storage import materialize

_RANGE_KEYS = ["maker", "price_lo", "price_hi"]
# Use get() because Spark treats array[n] as non-nullable even when n is null.
_PART_CHAR = f"get(split('{PART_CHARS}', ''), char_no) AS part_char"
_KANA = f"get(split('{KANA}', ''), kana_no) AS kana"
# Prices in a bucket this wide share most of their bisection path and are aggregated in one task.
_NEARBY_PRICES = 4096
# About 100,000 listings with their bitmasks, each of which fans out to dozens of searches.
_BANDED_BYTES_PER_TASK = 2 << 20


def _price_bands_sql() -> str:
    bands = (
        f"struct({lo}L AS price_lo, {hi}L AS price_hi)"
        for lo, hi in build_price_bands()
    )
    return f"array({', '.join(bands)})"


def _triage_decision(cap: int) -> Column:
    return F.expr(
        f"CASE WHEN hits = 0 THEN 'skip' WHEN hits <= {cap} THEN 'whole' ELSE 'split' END"
    )


def filter_searchable_listings(listings: DataFrame) -> DataFrame:
    """Return the listings that a search by maker and price can find."""
    return listings.filter(
        f"maker IS NOT NULL AND base_price BETWEEN 0 AND {MAX_PRICE}"
    )


def maker_price_histogram(listings: DataFrame) -> DataFrame:
    """Count hits per maker and ``price``; ``price_lo..price_hi`` is the full searchable range."""
    counts = (
        filter_searchable_listings(listings)
        .groupBy("maker", F.expr("base_price AS price"))
        .count()
    )
    return counts.selectExpr(
        "maker", "price", "count AS hits", "0L AS price_lo", f"{MAX_PRICE}L AS price_hi"
    )


def triage_makers(
    suggestions: DataFrame, listings: DataFrame, cap: int = RESULT_CAP
) -> DataFrame:
    """Classify each suggested maker as 'skip', 'whole' or 'split' based on its hit count."""
    makers = suggestions.filter("maker != ''").select("maker").distinct()
    maker_counts = makers.join(listings.groupBy("maker").count(), "maker", "left")
    hits = maker_counts.selectExpr("maker", "coalesce(count, 0) AS hits")
    return hits.withColumn("decision", _triage_decision(cap))


def segment_url(shop: Shop = DEFAULT_SHOP) -> Column:
    """Build the canonical search URL for a segment of the plan."""
    params = F.expr("""map('maker_name', maker,
               'base_price_over', string(price_lo),
               'base_price_under', string(price_hi),
               'part_number', part_char,
               'keyword', kana,
               'haiban', nvl2(kana, '1', NULL),
               'keyword_pattern', nvl2(kana, '2', NULL))""")
    return urls.build_url(F.lit(shop.host + shop.search_path), params)


def _letter_bitmask(text_col: str, alphabet: str) -> str:
    """Build SQL for a bitmask in which bit n is set if the text contains ``alphabet[n]``."""
    letters = f"regexp_extract_all(coalesce({text_col}, ''), '[{min(alphabet)}-{max(alphabet)}]', 0)"
    bit = f"shiftleft(1L, instr('{alphabet}', letter)) DIV 2"
    return f"aggregate({letters}, 0L, (bits, letter) -> bits | {bit})"


def _kana_bitmask(condition: str) -> str:
    """Build SQL for a bitmask of the kana whose ``kana_hits`` entry satisfies ``condition``."""
    return f"aggregate(reverse(kana_hits), 0L, (bits, hits) -> bits * 2 + int(hits {condition}))"


def _explode_part_chars(listings: DataFrame) -> DataFrame:
    """Explode each listing into one row per ``char_no`` present in its part number."""
    char_no_sql = f"explode(sequence(0, {len(PART_CHARS) - 1})) AS char_no"
    return listings.selectExpr("*", char_no_sql).filter("getbit(chars, char_no) = 1")


def _count_hits(matches: DataFrame, *extra_keys: str) -> DataFrame:
    """Count ``hits`` per range and character; ``kana_hits`` holds 48 counts instead of 48 rows."""
    kana_sums = ", ".join(
        f"sum(getbit(kanas, {kana_no}))" for kana_no in range(len(KANA))
    )
    return matches.groupBy(*_RANGE_KEYS, "char_no", *extra_keys).agg(
        F.expr("count(*) AS hits"), F.expr(f"array({kana_sums}) AS kana_hits")
    )


def _explode_kana_counts(counts: DataFrame) -> DataFrame:
    """Explode the non-zero kana counts from :func:`_count_hits` into rows."""
    exploded = counts.drop("hits").selectExpr(
        "*", "posexplode_outer(kana_hits) AS (kana_no, hits)"
    )
    return exploded.filter("hits > 0").drop("kana_hits")


class CatalogSplit:
    """Build the levels of the search plan for a listings table; later levels reuse earlier ones."""

    def __init__(self, listings: DataFrame, cap: int = RESULT_CAP):
        if cap < 1:
            raise ValueError("the result cap must be at least 1")
        self.listings = listings
        self.cap = cap

    def _with_bands(self) -> DataFrame:
        """Return listings with their price band, if any, and ``chars`` and ``kanas`` bitmasks."""
        band_index = " + ".join(
            f"int(base_price > {hi})" for _, hi in build_price_bands()
        )
        band = F.expr(
            f"if(base_price >= 0, get({_price_bands_sql()}, {band_index}), NULL)"
        )
        return self.listings.withColumn("band", band).selectExpr(
            "listing_id",
            "maker",
            "base_price AS price",
            "band.*",
            f"{_letter_bitmask('part_no', PART_CHARS)} AS chars",
            f"{_letter_bitmask('name', KANA)} AS kanas",
        )

    @cached_property
    def _banded(self) -> DataFrame:
        """Banded listings, materialized so the text columns are scanned once for all levels."""
        return materialize(self._with_bands())

    @cached_property
    def _tasks(self) -> int:
        """Partition count for the stages that fan out each listing to its matching searches."""
        partitions_by_size = (
            get_source_size_bytes(self._banded) // _BANDED_BYTES_PER_TASK
        )
        return max(
            partitions_by_size, get_shuffle_partitions(self.listings.sparkSession)
        )

    @cached_property
    def _makers(self) -> DataFrame:
        return self._per_maker(self._banded)

    @staticmethod
    def _per_maker(banded: DataFrame) -> DataFrame:
        """Aggregate each maker's total ``hits`` and non-empty ``bands`` (at most nine)."""
        with_maker = banded.filter("maker IS NOT NULL")
        band_counts = with_maker.groupBy(*_RANGE_KEYS).agg(F.expr("count(*) AS hits"))
        return band_counts.groupBy("maker").agg(
            F.expr("sum(hits) AS hits"),
            F.expr(
                "collect_list(nvl2(price_lo, struct(price_lo, price_hi, hits), NULL)) AS bands"
            ),
        )

    def _crowded(self, listings: DataFrame) -> DataFrame:
        """Filter to listings in price ranges over the cap, the only ones finer levels need."""
        over_cap_ranges = (
            listings.groupBy(*_RANGE_KEYS)
            .count()
            .filter(f"count > {self.cap}")
            .select(_RANGE_KEYS)
        )
        return salted_join(
            listings, over_cap_ranges, _RANGE_KEYS, spread_by="listing_id"
        )

    @cached_property
    def _char_counts(self) -> DataFrame:
        return _count_hits(_explode_part_chars(self._crowded(self._banded)))

    @cached_property
    def _stored_char_counts(self) -> DataFrame:
        return materialize(self._char_counts)

    def _flagged(self, searches: DataFrame) -> DataFrame:
        return searches.selectExpr("*", f"hits > {self.cap} AS over_full")

    def bands(self) -> DataFrame:
        """Return hits and ``decision`` for all nine bands of each maker that exceeds the cap."""
        makers = (
            self._per_maker(self._with_bands())
            .filter(f"hits > {self.cap}")
            .selectExpr(
                "maker",
                "map_from_arrays(bands.price_lo, bands.hits) AS hits",
                f"inline({_price_bands_sql()})",
            )
        )
        hits = makers.selectExpr(*_RANGE_KEYS, "coalesce(hits[price_lo], 0) AS hits")
        return hits.withColumn("decision", _triage_decision(self.cap))

    def chars(self) -> DataFrame:
        """Count hits per part-number character within the bands that exceed the cap."""
        return self._flagged(
            self._char_counts.selectExpr(*_RANGE_KEYS, _PART_CHAR, "hits")
        )

    def kanas(self) -> DataFrame:
        """Count hits per kana within the character searches that exceed the cap."""
        counts = _explode_kana_counts(self._char_counts.filter(f"hits > {self.cap}"))
        return self._flagged(counts.selectExpr(*_RANGE_KEYS, _PART_CHAR, _KANA, "hits"))

    def _price_counts(self) -> DataFrame:
        """Count hits per price, only for the kana searches that still exceed the cap."""
        mask_entry = f"struct(char_no, {_kana_bitmask(f'> {self.cap}')})"
        over_cap_masks = (
            self._stored_char_counts.filter(f"array_max(kana_hits) > {self.cap}")
            .groupBy(*_RANGE_KEYS)
            .agg(F.expr(f"map_from_entries(collect_list({mask_entry})) AS wanted"))
        )
        matches = _explode_part_chars(
            salted_join(
                self._banded, over_cap_masks, _RANGE_KEYS, spread_by="listing_id"
            )
        )
        masked = matches.withColumn("kanas", F.expr("kanas & wanted[char_no]"))
        return _count_hits(masked.filter("kanas != 0"), "price")

    def walk(self) -> DataFrame:
        """Split the kana searches that exceed the cap by trial price steps instead of bisection."""
        band_cols = ("price_lo AS band_lo", "price_hi AS band_hi")
        counts = _explode_kana_counts(self._price_counts())
        histogram = counts.selectExpr(
            "maker", *band_cols, _PART_CHAR, _KANA, "price", "hits"
        )
        return walk_ranges(histogram, histogram.columns[:-2], self.cap, self._tasks)

    def segments(self) -> DataFrame:
        """The plan: every search that fits, and as ``over_full`` those that cannot be narrowed."""
        within_cap = f"hits <= {self.cap}"
        counts = self._stored_char_counts
        unbounded_band = (
            "array(struct(bigint(NULL) AS price_lo, bigint(NULL) AS price_hi, hits))"
        )
        coarse_levels = self._makers.selectExpr(
            "maker",
            f"if({within_cap}, 'maker', 'band') AS level",
            f"if({within_cap}, {unbounded_band}, bands) AS parts",
        )
        price_bucket = F.expr(f"price DIV {_NEARBY_PRICES}")
        prices = with_bisection_path(
            repartition_for_fanout(
                self._price_counts(), "maker", "char_no", price_bucket
            )
        )
        fine_levels = {
            "char": counts.filter(within_cap),
            "kana": _explode_kana_counts(counts.filter(f"NOT {within_cap}")).filter(
                within_cap
            ),
            "price": bisect_ranges(
                _explode_kana_counts(prices), ["maker", "char_no", "kana_no"], self.cap
            ),
        }
        plan = coarse_levels.selectExpr("maker", "level", "inline(parts)").filter(
            within_cap
        )
        for level, searches in fine_levels.items():
            labeled = searches.withColumn("level", F.lit(level))
            plan = plan.unionByName(labeled, allowMissingColumns=True)
        return self._flagged(
            plan.selectExpr(*_RANGE_KEYS, _PART_CHAR, _KANA, "level", "hits")
        )

    def matches(self, segments: DataFrame) -> DataFrame:
        """Join each segment that has a ``part_char`` to the listings it matches.

        Returns the segment's conditions, the ``listing_id``, and the lower bound of its ``band``.
        A listing joins only to the ranges on its bisection path. Each range encodes its searches as
        one bitmask per character, so the work per listing does not grow with the search count.
        """
        # Kana bit positions start at 1 because bit 0 is reserved for "no kana filter".
        char_index = f"instr('{PART_CHARS}', part_char) - 1"
        kana_bit = f"nvl(instr('{KANA}', kana), 0)"
        ranges = (
            segments.groupBy(*_RANGE_KEYS, F.expr(f"{char_index} AS char_no"))
            .agg(F.expr(f"bit_or(shiftleft(1L, {kana_bit})) AS wanted"))
            .groupBy(*_RANGE_KEYS)
            .agg(F.expr("collect_list(struct(char_no, wanted)) AS searches"))
        )
        listing_ranges = with_bisection_path(self._crowded(self._banded)).selectExpr(
            "listing_id",
            "maker",
            "chars",
            "kanas",
            "price_lo AS band",
            "inline(path) AS (price_lo, price_hi)",
        )
        key_cols = (*_RANGE_KEYS, "band", "listing_id")
        return (
            salted_join(listing_ranges, ranges, _RANGE_KEYS, spread_by="listing_id")
            .selectExpr(*key_cols, "chars", "kanas", "inline(searches)")
            .filter("getbit(chars, char_no) = 1")
            .selectExpr(*key_cols, "char_no", "wanted & (kanas * 2 + 1) AS found")
            .filter("found != 0")
            .selectExpr("*", f"explode(sequence(-1, {len(KANA) - 1})) AS kana_no")
            .filter("getbit(found, kana_no + 1) = 1")
            .selectExpr(*_RANGE_KEYS, _PART_CHAR, _KANA, "band", "listing_id")
        )

    def _out_of_reach(self) -> DataFrame:
        """Find listings in bands over the cap that even their narrowest searches cannot return.

        The narrowest searches filter by character and kana within a leaf price range or, for a
        listing that lacks either, by character within the whole band.
        """
        within_cap = f"<= {self.cap}"
        has_char_and_kana = "chars != 0 AND kanas != 0"
        band_listings = materialize(self._crowded(self._banded))
        leaf_listings = self._crowded(
            materialize(narrow_to_leaf_range(band_listings.filter(has_char_and_kana)))
        )

        def find_unmatched(
            listings: DataFrame, counts: DataFrame, condition: str
        ) -> DataFrame:
            search_struct = f"struct(char_no, {_kana_bitmask(within_cap)} AS kanas)"
            searches = counts.groupBy(*_RANGE_KEYS).agg(
                F.expr(f"collect_list({search_struct}) AS searches")
            )
            joined = salted_join(
                listings, searches, _RANGE_KEYS, "left", spread_by="listing_id"
            )
            has_match = (
                f"exists(searches, s -> getbit(chars, s.char_no) = 1 AND {condition})"
            )
            return joined.filter(f"{has_match} IS NOT TRUE").drop("searches")

        char_counts = _count_hits(_explode_part_chars(band_listings)).filter(
            f"hits {within_cap}"
        )
        return find_unmatched(
            band_listings.filter(f"NOT ({has_char_and_kana})"), char_counts, "true"
        ).unionByName(
            find_unmatched(
                leaf_listings,
                _count_hits(_explode_part_chars(leaf_listings)),
                "s.kanas & kanas != 0",
            )
        )

    def uncovered(self) -> DataFrame:
        """Return the listings that no planned search within the cap covers, with the ``reason``."""
        makers_within_cap = self._makers.filter(f"hits <= {self.cap}").select("maker")
        unbanded = self._banded.filter("maker IS NULL OR price_lo IS NULL")
        uncovered_unbanded = salted_join(
            unbanded, makers_within_cap, ["maker"], "left_anti", spread_by="listing_id"
        )
        uncovered_listings = uncovered_unbanded.unionByName(self._out_of_reach())
        return uncovered_listings.selectExpr(
            "listing_id",
            "maker",
            "price AS base_price",
            """CASE WHEN maker IS NULL THEN 'no_maker'
                    WHEN price_lo IS NULL THEN 'no_band'
                    WHEN chars = 0 THEN 'no_char'
                    WHEN kanas = 0 THEN 'no_kana'
                    ELSE 'over_full' END AS reason""",
        )

    def overlap(self) -> DataFrame:
        """Count the planned searches, fetched hits and distinct listings covered per maker."""
        segments_within_cap = self.segments().filter("NOT over_full")
        counts = (
            self._makers.selectExpr(
                "maker", "hits AS listings", "0 AS fetched", "0 AS lost"
            )
            .union(segments_within_cap.selectExpr("maker", "0", "hits", "0"))
            .union(
                self.uncovered()
                .filter("maker IS NOT NULL")
                .selectExpr("maker", "0", "0", "1")
            )
        )
        maker_totals = counts.groupBy("maker").agg(
            F.expr("sum(listings) AS listings"),
            F.expr("count_if(fetched > 0) AS searches"),
            F.expr("sum(fetched) AS fetched"),
            F.expr("sum(listings - lost) AS reached"),
        )
        return maker_totals.selectExpr(
            "*", "try_divide(fetched, reached) AS repeat_factor"
        )
