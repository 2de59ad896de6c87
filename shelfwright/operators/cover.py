"""Prune redundant searches from a crawl plan using set cover.

A listing matches every character of its part number and every kana of its name, so the full plan
fetches it many times, and each request adds seconds to the crawl.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.segments import CatalogSplit
from shelfwright.scaling.set_cover import ROWS_PER_TASK, greedy_cover
from shelfwright.storage import materialize

# Numeric segment ID within a maker. Sorts by price, then by character and kana code points.
_SEGMENT_ID = (
    "shiftleft(price_lo, 24) + shiftleft(ascii(part_char), 16) + nvl(ascii(kana), 0)"
)


def reduce_plan(split: CatalogSplit, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Greedily reduce the segments within the result limit to a subset covering the same listings.

    ``sole_hits`` counts the listings covered by no other selected segment, and is at least 1.
    Segments only overlap within a maker's price band, so each band is solved independently, and
    segments that span a whole maker or band are always selected.
    """
    plan = materialize(split.segments().filter("NOT over_full").drop("over_full"))
    coarse = plan.filter("part_char IS NULL")
    fine = plan.filter("part_char IS NOT NULL")
    memberships = split.matches(fine).selectExpr(
        "maker", "band", f"{_SEGMENT_ID} AS set_id", "listing_id AS element"
    )
    cover = greedy_cover(memberships, ["maker", "band"], rows_per_task)
    selected = fine.withColumn("set_id", F.expr(_SEGMENT_ID)).join(
        cover, ["maker", "set_id"]
    )
    return coarse.selectExpr("*", "hits AS sole_hits").union(
        selected.select(*plan.columns, "sole")
    )
