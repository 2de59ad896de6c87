"""Three strategies for splitting a search into price ranges that fit the result cap.

All take a price histogram: ``keys``, ``price`` and ``hits``, with one row per key and price.
Listings are therefore pre-aggregated before any shuffle, and the row count per key is bounded by
the number of searchable prices, regardless of the number of listings.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwright.scaling.rows import with_computed
from shelfwright.scaling.sizes import get_shuffle_partitions
from shelfwright.shop import MIN_PRICE_SPAN

# Base step for the walk's cubic range growth and quadratic backoff.
WALK_STEP = 50

_ROWS_PER_BATCH = 10_000
_PRICES_PER_BLOCK = 2048
_WALK_COLUMNS = ("range_no", "price_lo", "price_hi", "hits", "requests")

# (keys, start offset of each key's prices, concatenated prices, cumulative hits)
Histograms = tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]

_ROOT_RANGE = "struct(price_lo AS lo, price_hi AS hi)"
# One step per level, up to the maximum bisection depth of the range.
_BISECTION_STEPS = (
    f"sequence(0, int(log2((price_hi - price_lo) DIV {MIN_PRICE_SPAN + 1} + 1)))"
)


def _is_splittable(node: str) -> str:
    return f"{node}.hi - {node}.lo > {MIN_PRICE_SPAN}"


def _containing_half(node: str) -> str:
    """Return a SQL expression for the half of the range that contains ``price``."""
    midpoint = f"({node}.lo + {node}.hi) DIV 2"
    lower = f"{node}.lo AS lo, {midpoint} AS hi"
    upper = f"{midpoint} + 1 AS lo, {node}.hi AS hi"
    return f"if(price <= {midpoint}, struct({lower}), struct({upper}))"


def narrow_to_leaf_range(df: DataFrame) -> DataFrame:
    """Replace ``price_lo..price_hi`` with the leaf of its bisection tree containing ``price``."""
    leaf_range = f"aggregate({_BISECTION_STEPS}, {_ROOT_RANGE}, (r, step) -> if({_is_splittable('r')}, {_containing_half('r')}, r))"
    narrowed = with_computed(df, _range=F.expr(leaf_range))
    bounds = {"price_lo": F.col("_range.lo"), "price_hi": F.col("_range.hi")}
    return narrowed.withColumns(bounds).drop("_range")


def with_bisection_path(df: DataFrame) -> DataFrame:
    """Add ``path``, the ranges that contain ``price`` as ``price_lo..price_hi`` is bisected.

    Callers that fan out rows before :func:`bisect_ranges` can add it first to avoid recomputation.
    """
    if "path" in df.columns:
        return df
    extended = (
        f"if({_is_splittable('p[0]')}, array({_containing_half('p[0]')}) || p, p)"
    )
    path = f"reverse(aggregate({_BISECTION_STEPS}, array({_ROOT_RANGE}), (p, step) -> {extended}))"
    return with_computed(df, path=F.expr(path))


def bisect_ranges(histogram: DataFrame, keys: Sequence[str], cap: int) -> DataFrame:
    """Bisect each key's ``price_lo..price_hi`` until every range fits the cap or cannot be split.

    Counts never increase with depth, so a range is a leaf exactly when its parent must be split and
    it need not be. This allows a single aggregation over all depths instead of a loop.
    """
    midpoint = "(node.lo + node.hi) DIV 2"
    nodes = (
        with_bisection_path(histogram)
        .selectExpr(*keys, "price", "hits", "posexplode_outer(path) AS (depth, node)")
        .filter(f"depth = 0 OR {_is_splittable('node')}")
        .groupBy(*keys, "depth", "node.lo", "node.hi")
        .agg(
            F.expr("sum(hits) AS hits"),
            F.expr(f"sum(if(price <= {midpoint}, hits, 0)) AS lower"),
        )
        .selectExpr("*", f"hits > {cap} AND hi - lo > {MIN_PRICE_SPAN} AS split")
    )
    candidates = nodes.filter("split OR depth = 0").selectExpr(
        *keys,
        """stack(3, lo, hi, depth, if(split, 0, hits),
                    lo, (lo + hi) DIV 2, depth + 1, if(split, lower, 0),
                    (lo + hi) DIV 2 + 1, hi, depth + 1, if(split, hits - lower, 0)
           ) AS (price_lo, price_hi, depth, hits)""",
    )
    leaves = candidates.filter(
        f"hits > 0 AND (hits <= {cap} OR price_hi - price_lo <= {MIN_PRICE_SPAN})"
    )
    return leaves.selectExpr("*", f"hits > {cap} AS over_full")


def pack_ranges(histogram: DataFrame, keys: Sequence[str], cap: int) -> DataFrame:
    """Greedily fill ranges up to the cap in ascending price order, minimizing the search count.

    The algorithm is sequential, but a block of prices depends on earlier blocks only through the
    fill level of the open range. Each block is therefore evaluated for every fill level, the block
    summaries are combined in a prefix scan per key, and the blocks are then packed independently.
    """
    blocks = histogram.groupBy(
        *keys, F.expr(f"price DIV {_PRICES_PER_BLOCK} AS block")
    ).agg(F.expr("sort_array(collect_list(struct(price, hits))) AS prices"))
    exit_states = f"""transform(sequence(1L, {cap}L), filling -> aggregate(
        prices, struct(0L AS ranges, filling AS filled),
        (s, p) -> if(s.filled + p.hits > {cap}, struct(s.ranges + 1 AS ranges, p.hits AS filled),
                     struct(s.ranges AS ranges, s.filled + p.hits AS filled))))"""
    prev_state = "element_at(entries, -1)"
    exit_state = f"b.exits[least({prev_state}.filled, {cap}) - 1]"
    prefix_scan = f"""aggregate(blocks, array(struct(0L AS ranges, {cap}L AS filled)), (entries, b) ->
        array_append(entries,
                     struct({prev_state}.ranges + {exit_state}.ranges AS ranges, {exit_state}.filled AS filled)))"""
    entry_states = (
        blocks.selectExpr(*keys, f"struct(block, {exit_states} AS exits) AS summary")
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(summary)) AS blocks"))
        .selectExpr(
            *keys, f"inline(arrays_zip(blocks.block, {prefix_scan})) AS (block, entry)"
        )
    )
    starts = f"""aggregate(prices, struct(entry.filled AS filled, array(-1L) AS starts), (s, p) ->
        if(s.filled + p.hits > {cap},
           struct(p.hits AS filled, array_append(s.starts, p.price) AS starts),
           struct(s.filled + p.hits AS filled, s.starts AS starts))).starts"""
    return (
        with_computed(
            blocks.join(entry_states, [*keys, "block"]), starts=F.expr(starts)
        )
        .selectExpr(*keys, "block", "entry.ranges", "starts", "inline(prices)")
        .selectExpr("*", "array_contains(starts, price) AS opens")
        .withColumn(
            "range_no",
            F.col("ranges")
            + F.count_if("opens").over(
                Window.partitionBy(*keys, "block").orderBy("price")
            ),
        )
        .groupBy(*keys, "range_no")
        .agg(
            F.expr("min(price) AS price_lo"),
            F.expr("max(price) AS price_hi"),
            F.expr("sum(hits) AS hits"),
        )
        .selectExpr("*", f"hits > {cap} AS over_full")
    )


def _walk_band(
    low: int, end: int, prices: Sequence[int], cum_hits: Sequence[int], cap: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield a band's ranges, run-length encoded as ``range_no, price_lo, width, requests, length``.

    ``prices`` is sorted ascending. ``cum_hits`` holds the cumulative hits before each price,
    followed by the total.
    """
    target_high, range_no = end // 2, 1
    while low <= end:
        min_high = min(low + MIN_PRICE_SPAN, end)
        overflow_idx = (
            bisect_right(cum_hits, cum_hits[bisect_left(prices, low)] + cap) - 1
        )
        max_high = (
            max(prices[overflow_idx] - 1, min_high)
            if overflow_idx < len(prices)
            else end
        )
        high = min(target_high, end)
        requests = 1
        length = 1
        while high > max_high:
            rejected_high = high
            high = high // 2 if range_no == 1 else high - WALK_STEP * requests**2
            requests += 1
        width = max(high, min_high) - low + 1
        if target_high >= end and requests > 1 and high <= min_high:
            # Later ranges also try the band's end first and back off through the same upper bounds,
            # until the last rejected bound fits the cap or falls within the minimum span.
            fit_idx = bisect_left(
                cum_hits, cum_hits[bisect_right(prices, rejected_high)] - cap
            )
            length += (min(prices[fit_idx - 1], rejected_high - width) - low) // width
        yield range_no, low, width, requests, length
        range_no = range_no + length
        low = low + length * width
        target_high = low - 1 + WALK_STEP * range_no**3


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[Histograms]:
    """Rebatch sorted input at key boundaries (``opens``) so that no key spans multiple batches."""
    buffer = []

    def buffer_rows(rows: pa.RecordBatch) -> None:
        value_columns = ["opens", "price", "hits"]
        keys = rows.drop_columns(value_columns).filter(rows["opens"])
        buffer.append((keys, *(np.array(rows[name]) for name in value_columns)))

    def flush() -> Histograms:
        keys, *value_chunks = zip(*buffer)
        buffer.clear()
        is_key_start, prices, hits = map(np.concatenate, value_chunks)
        offsets = np.append(np.flatnonzero(is_key_start), len(is_key_start))
        return (
            pa.Table.from_batches(keys),
            offsets,
            prices,
            np.append(0, np.cumsum(hits)),
        )

    for batch in batches:
        if (key_starts := np.flatnonzero(np.array(batch["opens"]))).size:
            buffer_rows(batch.slice(0, key_starts[-1]))
            yield flush()
            batch = batch.slice(key_starts[-1])
        buffer_rows(batch)
    if buffer:
        yield flush()


def _walk_partition(
    cap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Walk each key's band, then expand the runs into ranges and count their hits in batches."""
    for keys, offsets, prices, cum_hits in _rebatch_by_key(batches):
        lows = keys["band_lo"].to_numpy()
        ends = keys["band_hi"].to_numpy()
        bands = zip(lows.tolist(), ends.tolist(), pairwise(offsets.tolist()))
        runs = [
            (key, *run)
            for key, (low, end, (a, b)) in enumerate(bands)
            for run in _walk_band(
                low, end, prices.data[a:b], cum_hits.data[a : b + 1], cap
            )
        ]
        if not runs:
            continue
        key, range_no, low, width, requests, length = np.array(runs).T
        # Offset each key's prices into a disjoint interval so one binary search covers all keys.
        stride = np.ptp(np.concatenate([prices, lows, ends])) + 1
        shifted_prices = prices + np.repeat(
            np.arange(len(keys)) * stride, np.diff(offsets)
        )
        first_row = np.cumsum(length) - length
        total = length.sum()
        for start in range(0, total, _ROWS_PER_BATCH):
            rows = np.arange(start, min(start + _ROWS_PER_BATCH, total))
            run = np.searchsorted(first_row, rows, "right") - 1
            step = rows - first_row[run]
            lo = low[run] + step * width[run]
            hi = lo + width[run] - 1
            a, b = (
                np.searchsorted(shifted_prices, key[run] * stride + edge)
                for edge in (lo, hi + 1)
            )
            walk_arrays = [
                range_no[run] + step,
                lo,
                hi,
                cum_hits[b] - cum_hits[a],
                requests[run],
            ]
            names = [*keys.column_names, *_WALK_COLUMNS]
            yield from pa.table(
                [*keys.take(key[run]).columns, *walk_arrays], names
            ).to_batches()


def walk_ranges(
    histogram: DataFrame,
    keys: Sequence[str],
    cap: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Simulate a crawler that covers ``band_lo..band_hi`` without knowing the hit counts.

    ``keys`` must include both bounds. The crawler halves the upper bound until the first range
    fits. It then advances by a cubic step for each range found, and backs off by a quadratic step
    for each rejection. A range that exceeds the cap but is too narrow to split is flagged
    ``over_full`` and the walk continues, so the ranges, including empty ones, cover the band
    without gaps or overlaps. ``requests`` is the number of searches needed for a range.

    A few prices in a wide band can produce many thousands of ranges, so keys are hash-partitioned
    into a fixed ``num_partitions`` rather than coalesced by input size. Each task holds the prices
    of about one batch of rows, or of one key, in memory at a time.
    """
    window = Window.partitionBy("_key", *keys).orderBy("price")
    # Sorting by a numeric hash is faster than sorting by string keys that most rows share.
    keyed = histogram.withColumn("_key", F.xxhash64(*keys))
    partitioned = keyed.repartition(
        num_partitions or get_shuffle_partitions(histogram.sparkSession), "_key"
    )
    flagged = partitioned.withColumn("opens", F.row_number().over(window) == 1)
    walk_schema = StructType.fromDDL(
        ", ".join(f"{name} bigint" for name in _WALK_COLUMNS)
    )
    ranges = flagged.selectExpr(
        *keys, "opens", "bigint(price) AS price", "hits"
    ).mapInArrow(
        partial(_walk_partition, cap),
        StructType([*histogram.select(*keys).schema, *walk_schema]),
    )
    return ranges.selectExpr("*", f"hits > {cap} AS over_full")
