"""Deduplicate cleaned records by JAN using one of four policies, and audit duplicate JANs.

``order`` names the column or columns that define arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.scaling.keyed import first_per_key, salted_join
from shelfwright.storage import materialize


def keep_first(clean: DataFrame, *order: str) -> DataFrame:
    """Keep the first record for each JAN."""
    return first_per_key(clean, ["jan"], *order)


def keep_first_lot(clean: DataFrame, *order: str) -> DataFrame:
    """Keep the first record sold in lots for each JAN, falling back to its first record."""
    return first_per_key(clean, ["jan"], F.col("order_unit") == "", *order)


def _summarize_jan_records(clean: DataFrame, *order: str) -> DataFrame:
    """Return the first record for each JAN, with two summary columns.

    ``_agreed`` is true if all of the JAN's records share a name and part number. ``_last`` is the
    sort key of its last record.
    """
    value_columns = [column for column in clean.columns if column != "jan"]
    per_jan = clean.groupBy("jan").agg(
        F.min_by(F.struct(*value_columns), F.struct(*order)).alias("_row"),
        F.expr("min(name) = max(name) AND min(part_no) = max(part_no) AS _agreed"),
        F.max(F.struct(*order)).alias("_last"),
    )
    return per_jan.select("jan", "_row.*", "_agreed", "_last")


def keep_agreed(clean: DataFrame, *order: str) -> DataFrame:
    """Keep the first record for each JAN whose records all have the same name and part number."""
    return _summarize_jan_records(clean, *order).filter("_agreed").select(clean.columns)


def keep_legacy(clean: DataFrame, *order: str) -> DataFrame:
    """Apply the lossy deduplication used by older exports, for comparison during a migration.

    A JAN is treated as conflicting if its records differ in name or part number, or if it has the
    table's earliest exact duplicate. Only the earliest record across all conflicting JANs is kept.
    """
    sort_key = F.struct(*order)
    per_jan = materialize(_summarize_jan_records(clean, *order))
    # The last record of a repeated, consistent JAN is an exact duplicate, so it is an upper bound
    # for the earliest one. If there is no such JAN, every duplicate's JAN is already conflicting.
    upper_bound = per_jan.filter(F.col("_agreed") & (F.col("_last") > sort_key)).agg(
        F.min("_last")
    )
    record_keys = clean.select("jan", "name", "part_no", sort_key.alias("_at"))
    candidates = _with_first_match(
        materialize(record_keys.filter(F.col("_at") <= upper_bound.scalar())), "_at"
    )
    first_dup_jan = (
        candidates.filter("_at > first_alike").selectExpr("min_by(jan, _at)").first()[0]
    )

    has_conflict = ~F.col("_agreed") | F.col("jan").eqNullSafe(first_dup_jan)
    retained_jan = (
        per_jan.filter(has_conflict).select(F.min_by("jan", sort_key)).first()[0]
    )
    return per_jan.filter(~has_conflict | (F.col("jan") == retained_jan)).select(
        clean.columns
    )


POLICIES = {
    "first": keep_first,
    "prefer_lot": keep_first_lot,
    "strict": keep_agreed,
    "legacy": keep_legacy,
}


def _with_first_match(clean: DataFrame, order: str) -> DataFrame:
    """Add ``first_alike``, the minimum ``order`` of each duplicated (JAN, name, part number)."""
    keys = ["jan", "name", "part_no"]
    per_key = clean.groupBy(*keys).agg(
        F.min(order).alias("first_alike"), F.count("*").alias("copies")
    )
    duplicate_keys = per_key.filter("copies > 1").drop("copies")
    return salted_join(clean, duplicate_keys, keys, "left", spread_by=order)


def mark_duplicates(clean: DataFrame) -> DataFrame:
    """Label each record of a duplicated JAN as 'first', 'repeat' (exact match) or 'conflict'."""
    records = clean.select("ingest_seq", "jan", "name", "part_no")
    per_jan = records.groupBy("jan").agg(
        F.expr("count(*) AS jan_records"), F.expr("min(ingest_seq) AS first_seq")
    )
    duplicate_jans = per_jan.filter("jan_records > 1")
    duplicates = salted_join(records, duplicate_jans, ["jan"], spread_by="ingest_seq")
    return _with_first_match(materialize(duplicates), "ingest_seq").selectExpr(
        "ingest_seq",
        "jan",
        "jan_records",
        "first_seq",
        """CASE WHEN ingest_seq = first_seq THEN 'first'
                WHEN ingest_seq > first_alike THEN 'repeat'
                ELSE 'conflict' END AS kind""",
    )


def audit_duplicates(clean: DataFrame) -> DataFrame:
    """Report the record count, distinct value counts and value ranges for each duplicated JAN."""
    per_jan = clean.groupBy("jan").agg(
        F.expr("count(*) AS records"),
        F.expr("count(DISTINCT name) AS names"),
        F.expr("count(DISTINCT part_no) AS part_nos"),
        F.expr("count(DISTINCT maker) AS makers"),
        F.expr("min(cost) AS min_cost"),
        F.expr("max(cost) AS max_cost"),
        F.expr("min(ingest_seq) AS first_seq"),
        F.expr("max(ingest_seq) AS last_seq"),
    )
    return per_jan.filter("records > 1")
