"""Row-wise helpers that operate on a DataFrame rather than a column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.scaling.sizes import repartition_for_fanout

_BLOCK_SIZE = 65_536


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    With ``withColumns``, predicate pushdown would inline the expression into every downstream
    filter on the column. A generator acts as an optimization barrier.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def explode_by_count(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row, with ``index_col`` running from 1 to the row's ``count_col`` value.

    The count may come from a scraped page and be very large, so it is exploded in blocks
    distributed across all tasks rather than as a single array.
    """
    block_starts = F.expr(f"explode(sequence(1L, {count_col}, {_BLOCK_SIZE}L))")
    blocks_df = df.filter(f"{count_col} >= 1").withColumn("_start", block_starts)
    repartitioned_df = repartition_for_fanout(blocks_df, *blocks_df.columns)
    indices = F.expr(
        f"explode(sequence(_start, _start + least({count_col} - _start, {_BLOCK_SIZE - 1})))"
    )
    return repartitioned_df.withColumn(index_col, indices).drop("_start")
