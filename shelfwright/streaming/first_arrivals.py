"""Streaming deduplication that keeps the first row per key across batches and restarts.

``dropDuplicates`` would keep an arbitrary row of a batch and send all rows of a hot key to one
task. Here the state is a count per key, partially aggregated before the shuffle. A key is new if
its row count in the batch equals its running total in the state.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_arrivals(
    stream: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the stream's rows, plus one row with the running count for each key in the batch.

    ``transform`` may change the rows' columns; it adds no cost to the count aggregation.
    """
    totals = stream.groupBy(key).agg(F.expr("count(*) AS _total"))
    return transform(stream).unionByName(totals, allowMissingColumns=True)


def get_first_arrivals(batch: DataFrame, key: str, order: str) -> DataFrame:
    """Return the first row by ``order`` for each new key in a :func:`count_arrivals` batch."""
    columns = [column for column in batch.columns if column != "_total"]
    arrival_order = F.when(F.isnull("_total"), F.col(order))
    per_key = batch.groupBy(key).agg(
        F.min_by(F.struct(*columns), arrival_order).alias("_row"),
        F.expr("count_if(_total IS NULL) = max(_total) AS _new"),
    )
    return per_key.filter("_new").select("_row.*")


def track_min_order(stream: DataFrame, key: str, order: str) -> DataFrame:
    """Count rows like :func:`count_arrivals`, and also track each key's minimum ``order``."""
    totals = stream.groupBy(key).agg(
        F.expr("count(*) AS _total"), F.min(order).alias("_lowest")
    )
    return stream.unionByName(totals, allowMissingColumns=True)


def get_min_order_arrivals(batch: DataFrame, key: str, order: str) -> DataFrame:
    """Return the rows of a :func:`track_min_order` batch that hold their key's running minimum.

    ``supersedes`` is true if a row arrived out of order and replaces one from an earlier batch.
    """
    columns = batch.drop("_total", "_lowest").columns
    per_key = batch.groupBy(key).agg(
        F.min_by(F.struct(*columns), order).alias("_row"),
        F.expr("max(_lowest) AS _lowest"),
        F.expr("count_if(_total IS NULL) < max(_total) AS supersedes"),
    )
    return per_key.filter(f"_row.{order} = _lowest").select("_row.*", "supersedes")
