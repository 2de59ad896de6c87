"""Crawl work lists: build the maker list, assign makers to workers and resume pending work."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import urls
from shelfwright.functions.csv_text import parse_csv_line
from shelfwright.scaling.keyed import first_per_key
from shelfwright.scaling.ordering import with_position, with_running_total
from shelfwright.storage import materialize

DEFAULT_WORKERS = 2
# Most makers tie on a small listing count, so ties are hashed into this many blocks to avoid skew.
_TIE_BLOCKS = 1024


def parse_list_entries(lines: DataFrame) -> DataFrame:
    """Parse headerless CSV lines into one ``entry`` per non-empty field; ``field_no`` is 1-based."""
    fields = lines.select(
        "*", F.posexplode(parse_csv_line(F.col("line"))).alias("field_no", "entry")
    )
    return (
        fields.filter("entry != ''")
        .withColumn("field_no", F.col("field_no") + 1)
        .drop("line")
    )


def parse_entries_after_header(lines: DataFrame, list_key: str) -> DataFrame:
    """Parse each line's first field as ``entry``, skipping each list's header and empty values."""
    headers = lines.groupBy(list_key).agg(F.expr("min(line_id) AS line_id"))
    return (
        lines.join(headers, [list_key, "line_id"], "left_anti")
        .select("line_id", list_key, parse_csv_line(F.col("line"))[0].alias("entry"))
        .filter("entry != ''")
    )


def parse_saved_list_entries(lines: DataFrame) -> DataFrame:
    """Parse the first column of each worker's list as ``entry`` with ``position``; skip headers."""
    entries = parse_entries_after_header(lines, "process_no")
    return with_position(entries, "position", order="line_id", by=["process_no"])


def deduplicate_in_order(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Keep the first row per non-empty ``key_col`` value and add its ``position`` in the result."""
    deduplicated = first_per_key(df.filter(F.col(key_col) != ""), [key_col], order_col)
    return with_position(deduplicated, "position", order=order_col).drop(order_col)


def build_maker_list(suggestions: DataFrame) -> DataFrame:
    """Return the distinct suggested makers with their ``position`` in first-seen order."""
    makers = deduplicate_in_order(suggestions, "maker", "suggestion_id")
    return makers.select("maker", "position", "typed_kana")


def assign_workers_by_range(
    maker_list: DataFrame, num_workers: int = DEFAULT_WORKERS
) -> DataFrame:
    """Assign each ``worker`` an equal range of positions; the last also gets the remainder."""
    if num_workers < 1:
        raise ValueError("at least one worker is needed")
    makers = materialize(maker_list)
    with_range_size = makers.withColumn(
        "_share", makers.selectExpr(f"count(*) DIV {num_workers}").scalar()
    )
    worker = F.expr(f"int(least(position DIV nullif(_share, 0), {num_workers - 1}))")
    return with_range_size.withColumn("worker", worker).drop("_share")


def assign_workers_by_size(listings: DataFrame, num_workers: int) -> DataFrame:
    """Assign each maker a ``worker``, balancing the listing counts across workers.

    A maker at or above the average load per worker gets a dedicated worker. The rest are sorted by
    descending size and split into equal ranges of their running total, so that no worker exceeds
    its target load by more than its smallest maker.
    """
    if num_workers < 1:
        raise ValueError("at least one worker is needed")
    with_maker = listings.filter("maker IS NOT NULL")
    maker_counts = materialize(
        with_maker.groupBy("maker").agg(F.expr("count(*) AS listings"))
    )
    total = maker_counts.agg(F.sum("listings")).first()[0] or 0
    is_large = f"listings * {num_workers} >= {total}"
    num_large, large_total = (
        maker_counts.filter(is_large)
        .selectExpr("count(*)", "coalesce(sum(listings), 0)")
        .first()
    )
    # Weight each large maker as exactly one worker's capacity; weights are scaled to stay integers.
    capacity = max(total - large_total, 1)
    running_totals = with_running_total(
        maker_counts,
        "before",
        F.expr(f"if({is_large}, {capacity}L, listings * {num_workers - num_large})"),
        blocks=[-F.col("listings"), F.pmod(F.xxhash64("maker"), F.lit(_TIE_BLOCKS))],
        order=["maker"],
    )
    return running_totals.selectExpr(
        "maker", "listings", f"int(before DIV {capacity}) AS worker"
    )


def skip_done(
    pending: DataFrame, key_col: str, completed: DataFrame, *, resume: bool = True
) -> DataFrame:
    """When resuming, drop the rows whose unique ``key_col`` is an ``entry`` in ``completed``."""
    if not resume:
        return pending
    return pending.join(
        completed.select(F.col("entry").alias(key_col)).distinct(), key_col, "left_anti"
    )


def filter_usable_urls(listed_urls: DataFrame) -> DataFrame:
    """Filter to URLs that lead to results and deduplicate them, keeping the first occurrence."""
    return first_per_key(
        listed_urls.filter(urls.is_usable_url(F.col("url"))), ["url"], "url_id"
    )
