"""Approximate aggregations using fixed-size sketches, which avoid shuffling every value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.fields import MISSING_JAN
from shelfwright.operators.segments import filter_searchable_listings
from shelfwright.shop import RESULT_CAP

# A JAN that appears in more than this fraction of all records is treated as a placeholder.
HOT_JAN_SHARE = 0.002

# 2^14 HyperLogLog registers give a standard error of 0.8 %.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# A Bloom filter block is eight 64-bit words for 32 rows: 2 bytes per row, 0.1 % false positives.
_BLOCK_WORDS = 8
_ROWS_PER_BLOCK = 32
_BLOCKS_PER_FILE = 1_000_000


def estimate_distinct_products(cleaned: DataFrame) -> DataFrame:
    """Count records per maker and estimate its distinct non-missing JANs and part numbers."""

    def build_estimate_sql(value_sql: str) -> str:
        # A unioned sketch is estimated from its registers alone, so row order has no effect.
        sketch = f"hll_sketch_agg({value_sql}, {_HLL_BITS})"
        return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"

    return cleaned.groupBy("maker").agg(
        F.expr("count(*) AS records"),
        F.expr(build_estimate_sql(f"nullif(jan, '{MISSING_JAN}')")).alias(
            "jans_estimate"
        ),
        F.expr(build_estimate_sql("nullif(part_no, '')")).alias("part_nos_estimate"),
    )


def estimate_price_deciles(listings: DataFrame, cap: int = RESULT_CAP) -> DataFrame:
    """Estimate the nine price deciles of each maker with more than ``cap`` searchable listings."""
    deciles = F.percentile_approx(
        "base_price", [d / 10 for d in range(1, 10)], _QUANTILE_ACCURACY
    )
    return (
        filter_searchable_listings(listings)
        .groupBy("maker")
        .agg(F.expr("count(*) AS listings"), deciles.alias("prices"))
        .filter(f"listings > {cap}")
        .selectExpr("maker", "listings", "posexplode(prices) AS (at, price)")
        .selectExpr("maker", "at + 1 AS decile", "price", "listings")
    )


def find_hot_jans(cleaned: DataFrame, min_support: float = HOT_JAN_SHARE) -> DataFrame:
    """Return the JANs whose fraction of all records exceeds ``min_support``.

    A frequent-items sketch yields at most ``2 / min_support`` candidates; only those are counted.
    """
    jans = cleaned.select("jan")
    candidates = jans.freqItems(["jan"], min_support / 2).selectExpr(
        "explode(jan_freqItems) AS jan"
    )
    counts = (
        jans.join(F.broadcast(candidates), "jan", "left_semi").groupBy("jan").count()
    )
    hot_jans = counts.filter(
        F.col("count") > jans.selectExpr("count(*)").scalar() * min_support
    )
    return hot_jans.selectExpr("jan", "count AS records_estimate")


def _block_index(num_blocks: Column) -> Column:
    return F.pmod(F.expr("xxhash64(coalesce(part_no, ''))"), num_blocks).alias("block")


def _word_bitmask(word_index: int) -> str:
    return (
        f"shiftleft(1L, int(pmod(xxhash64({word_index}, coalesce(part_no, '')), 64)))"
    )


def build_part_filter(snapshot: DataFrame) -> DataFrame:
    """Build a split-block Bloom filter of the snapshot's part numbers, as a table of blocks.

    Each part number sets one bit in every word of one block. The table is built by an aggregation
    and probed by a join, so it never has to fit on one machine.
    """
    num_blocks = snapshot.count() // _ROWS_PER_BLOCK + 1
    num_blocks_lit = F.lit(num_blocks).cast("bigint")
    words = F.array(
        *(F.expr(f"bit_or({_word_bitmask(i)})") for i in range(_BLOCK_WORDS))
    )
    part_filter = snapshot.groupBy(_block_index(num_blocks_lit)).agg(
        num_blocks_lit.alias("blocks"), words.alias("words")
    )
    return part_filter.repartition(num_blocks // _BLOCKS_PER_FILE + 1, "block")


def probe_part_filter(parts: DataFrame, part_filter: DataFrame) -> DataFrame:
    """Add ``maybe_known`` to distinct part numbers; false means the part is definitely new."""
    num_blocks = part_filter.selectExpr("coalesce(max(blocks), 1)").scalar()
    all_bits_set = " AND ".join(
        f"(words[{i}] & {_word_bitmask(i)}) != 0" for i in range(_BLOCK_WORDS)
    )
    probed = parts.select("*", _block_index(num_blocks)).join(
        part_filter, "block", "left"
    )
    return probed.selectExpr(
        *parts.columns, f"coalesce({all_bits_set}, false) AS maybe_known"
    )
