"""Build each product's list price and cost history from repeated observations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.operators.cleaning import has_nonzero_jan
from shelfwright.storage import materialize

_SLICE_KEYS = ["jan", "slice"]


def price_history(clean: DataFrame) -> DataFrame:
    """Return one SCD Type 2 row per run of a JAN's observations with the same list price and cost.

    A placeholder JAN can account for much of the table and change price on every observation. To
    handle this skew, observations are range-partitioned into evenly sized slices and sorted only
    within each slice. The slices are then linked using one summary row per JAN and slice.
    """
    order = ("jan", "scraped_at", "ingest_seq")
    observations = clean.filter(has_nonzero_jan()).selectExpr(
        *order, "struct(list_price, cost) AS offer"
    )
    partitioned = observations.repartitionByRange(*order).withColumn(
        "slice", F.spark_partition_id()
    )
    changes = materialize(_find_change_points(partitioned))
    linked = changes.join(_link_slices(changes), _SLICE_KEYS).filter(
        "run_no > 1 OR NOT continues"
    )
    versions = linked.selectExpr(
        "*",
        "rows_before + row_no AS start_row",
        "coalesce(rows_before + next_start.row_no, later_start.row_no, jan_rows + 1) AS end_row",
    )
    return versions.selectExpr(
        "jan",
        "versions_before + run_no - int(continues) AS version_no",
        "offer.*",
        "scraped_at AS valid_from",
        "coalesce(next_start.scraped_at, later_start.scraped_at) AS valid_to",
        "end_row - start_row AS sightings",
    )


def _find_change_points(observations: DataFrame) -> DataFrame:
    """Return observations that are first in their slice or change the list price or cost."""
    ordered_window = Window.partitionBy(*_SLICE_KEYS).orderBy(
        "scraped_at", "ingest_seq"
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = observations.withColumns(
        {
            "row_no": F.row_number().over(ordered_window).cast("bigint"),
            "slice_rows": F.count("*").over(full_window),
            "previous": F.lag("offer").over(ordered_window),
        }
    )
    changes = numbered.filter("offer IS DISTINCT FROM previous").withColumns(
        {
            "run_no": F.row_number().over(ordered_window),
            "next_start": F.lead(F.struct("row_no", "scraped_at")).over(ordered_window),
        }
    )
    return changes.drop("previous", "ingest_seq")


def _link_slices(changes: DataFrame) -> DataFrame:
    """Compute each slice's row and version offsets, and the next version start in a later slice.

    ``continues`` is true if the slice begins with the same version the previous slice ended with.
    """
    slices = changes.groupBy(*_SLICE_KEYS).agg(
        F.expr("count(*) AS runs"),
        F.expr(
            "min_by(struct(offer, scraped_at, next_start, slice_rows), run_no) AS head"
        ),
        F.expr("max_by(offer, run_no) AS last_offer"),
    )
    asc_window = Window.partitionBy("jan").orderBy("slice")
    row_count = F.col("head.slice_rows")
    linked = slices.withColumns(
        {
            "continues": F.col("head.offer").eqNullSafe(
                F.lag("last_offer").over(asc_window)
            ),
            "rows_before": F.sum(row_count).over(asc_window) - row_count,
            "jan_rows": F.sum(row_count).over(Window.partitionBy("jan")),
        }
    )
    version_count = F.expr("runs - int(continues)")
    first_start = F.expr(
        """CASE WHEN NOT continues THEN struct(rows_before + 1 AS row_no, head.scraped_at)
                WHEN runs > 1 THEN struct(
                    rows_before + head.next_start.row_no AS row_no, head.next_start.scraped_at)
           END"""
    )
    desc_window = Window.partitionBy("jan").orderBy(F.desc("slice"))
    later_slices_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    return linked.select(
        *_SLICE_KEYS,
        "continues",
        "rows_before",
        "jan_rows",
        (F.sum(version_count).over(asc_window) - version_count).alias(
            "versions_before"
        ),
        F.min(first_start).over(later_slices_window).alias("later_start"),
    )
