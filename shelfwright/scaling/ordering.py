"""Distributed running aggregates and row numbering for windows too large for a single task."""

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def blocks_of(df: DataFrame, column: str) -> list[Column]:
    """Return coarse-to-fine block keys: an integer's high bits or a struct's leading fields.

    A fine block spans 2^16 values, and no level has more than 2^24 blocks per parent.
    """
    data_type = df.schema[column].dataType
    if isinstance(data_type, StructType):
        return [F.col(column)[field] for field in data_type.names[:-1]]
    return [F.shiftright(F.col(column).cast("bigint"), bits) for bits in (40, 16)]


def _with_prefix_aggregate(
    df: DataFrame,
    output_col: str,
    value: Column,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    identity: Column,
    order: Sequence[Column | str],
    blocks: Sequence[Column],
    by: Sequence[str],
) -> DataFrame:
    """Add the ``aggregate`` of all preceding values; ``combine`` merges two partial aggregates."""

    def prefix_scan(
        level_df: DataFrame, keys: list[str], sort_keys: Sequence[Column | str]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*sort_keys)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        local_df = level_df.withColumn(
            output_col, F.coalesce(aggregate("_value").over(preceding_window), identity)
        )
        if len(keys) == len(by):
            return local_df
        totals_df = level_df.groupBy(*keys).agg(aggregate("_value").alias("_value"))
        offsets_df = prefix_scan(totals_df, keys[:-1], keys[-1:]).selectExpr(
            *keys, f"{output_col} AS _offset"
        )
        return local_df.join(offsets_df, keys).withColumn(
            output_col, combine(F.col(output_col), F.col("_offset"))
        )

    block_columns = {f"_block{depth}": block for depth, block in enumerate(blocks)}
    keyed_df = df.withColumns({**block_columns, "_value": value})
    return prefix_scan(keyed_df, [*by, *block_columns], order).select(
        *df.columns, output_col
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    *,
    order: Sequence[Column | str],
    blocks: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``weight`` over all preceding rows with the same non-null ``by`` values.

    Rows are ordered by ``blocks``, coarse to fine, and then by ``order``. They are only sorted
    within their finest block; each coarser level processes one subtotal per block.
    """
    return _with_prefix_aggregate(
        df, output_col, weight, F.sum, add, F.lit(0), order, blocks, by
    )


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value_col: str,
    *,
    order: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the maximum ``value_col`` over the ``by`` group's rows with lower ``order``, or null."""
    blocks = blocks_of(df, order)
    identity = F.lit(None)
    return _with_prefix_aggregate(
        df,
        output_col,
        F.col(value_col),
        F.max,
        F.greatest,
        identity,
        [order],
        blocks,
        by,
    )


def with_position(
    df: DataFrame, output_col: str, *, order: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive zero-based row numbers per ``by`` group, by the unique column ``order``."""
    blocks = blocks_of(df, order)
    return with_running_total(
        df, output_col, F.lit(1), order=[order], blocks=blocks, by=by
    )
