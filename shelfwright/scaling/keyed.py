"""Skew-resistant deduplication and joins for tables with hot keys.

Catalogue data always has hot keys, such as the empty part number, dummy JANs and the house brand.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.scaling.sizes import is_broadcastable, get_source_size_bytes

ROWS_PER_SALT = 20_000

_MAX_SALTS = 16_384
# Caps the broadcast at 160 KB. Any key beyond this limit has less than 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000
# Approximate number of rows sampled per salt to estimate key frequencies.
_SAMPLES_PER_SALT = 100
# Assumed row size. Inputs below one salt's worth of rows are small enough for a single task.
_ROW_BYTES = 200


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire first row according to ``order``.

    Map-side aggregation means each task shuffles at most one row per key.
    """
    value_columns = [column for column in rows.columns if column not in keys]
    first_row = F.min_by(
        F.struct(*value_columns), order[0] if len(order) == 1 else F.struct(*order)
    )
    columns = [
        column if column in keys else f"_row.{column}" for column in rows.columns
    ]
    return rows.groupBy(*keys).agg(first_row.alias("_row")).selectExpr(*columns)


def _estimate_salts_by_key(
    rows: DataFrame, key_hash_expr: str, rows_per_salt: int
) -> dict[int, int]:
    """Estimate the salt count for each hot key. Sampling error only affects load balance."""
    fraction = min(_SAMPLES_PER_SALT / rows_per_salt, 1.0)
    key_counts_df = (
        rows.selectExpr(key_hash_expr).sample(fraction, seed=0).groupBy("_key").count()
    )
    salt_counts_df = key_counts_df.selectExpr(
        "_key", f"ceil(count / {fraction * rows_per_salt}D) AS salts"
    )
    hot_keys = (
        salt_counts_df.filter("salts > 1").orderBy(F.desc("salts")).take(_MAX_HOT_KEYS)
    )
    return {key: min(num_salts, _MAX_SALTS) for key, num_salts in hot_keys}


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column | str,
    rows_per_salt: int | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Run ``rows.join(lookup, keys, how)`` with hot keys salted, for an inner or any left join.

    Keys with more than ``rows_per_salt`` rows are salted by a hash of ``spread_by``, and only their
    ``lookup`` rows are replicated. Adaptive query execution cannot handle this skew when ``lookup``
    is aggregated by the join key. Hot key detection eagerly scans the key columns, and is skipped
    if ``rows`` is small or Spark will broadcast ``lookup``.

    Spark estimates each side's size from its compressed files, ignoring exploded rows, and builds
    broadcasts on the driver. Set ``may_broadcast=False`` to shuffle both sides regardless.
    """

    def join(left_df: DataFrame, right_df: DataFrame, *join_keys: str) -> DataFrame:
        return left_df.join(
            right_df if may_broadcast else right_df.hint("merge"), list(join_keys), how
        )

    rows_per_salt = rows_per_salt or ROWS_PER_SALT
    if (
        get_source_size_bytes(rows) < rows_per_salt * _ROW_BYTES
        or may_broadcast
        and is_broadcastable(lookup)
    ):
        return join(rows, lookup, *keys)
    dtypes = dict(rows.dtypes)
    key_hash_expr = f"xxhash64({', '.join(f'cast({key} AS {dtypes[key]})' for key in keys)}) AS _key"
    salts_by_key = _estimate_salts_by_key(rows, key_hash_expr, rows_per_salt)
    if not salts_by_key:
        return join(rows, lookup, *keys)
    hot_keys_table = pa.table(
        {"_key": list(salts_by_key), "_salts": list(salts_by_key.values())}
    )
    hot_keys_df = F.broadcast(rows.sparkSession.createDataFrame(hot_keys_table))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.selectExpr("*", key_hash_expr).join(hot_keys_df, "_key", "left")
        return joined_df.withColumn("_salt", salt).drop("_key", "_salts")

    hashed_salt = F.coalesce(F.pmod(F.xxhash64(spread_by), "_salts"), F.lit(0))
    exploded_salts = F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    return join(
        with_salt(rows, hashed_salt), with_salt(lookup, exploded_salts), *keys, "_salt"
    ).drop("_salt")


# Use when both sides grow with the input, so neither is safe to broadcast through the driver.
shuffled_join = partial(salted_join, may_broadcast=False)
