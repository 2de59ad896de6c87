"""Range partitioning that shuffles only when the input layout requires it.

Each file in a queue covers a narrow key range, even if files overlap or are listed out of order.
Each task can therefore write its rows directly to a few ranges. Rows are shuffled first only
when tasks span so many ranges that they would write too many small files.
"""

from collections.abc import Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shelfwright.storage import materialize, release

_ROWS_PER_FILE = 500_000
# Boundaries are estimated from sampled keys. This sample size keeps range sizes within about 3%.
_SAMPLES_PER_RANGE = 1000
_MAX_SAMPLES = 1_000_000


def _find_range_index(
    key: Column, boundaries: pa.Table, key_type: StructType
) -> Column:
    """Count the ascending ``boundaries`` less than or equal to ``key``, using binary search."""
    boundary_arrays = {
        field.name: F.lit(boundaries[field.name].to_pylist()).cast(
            ArrayType(field.dataType)
        )
        for field in key_type
    }

    def advance(acc: Column, step: Column) -> Column:
        index = acc + step - 1
        boundary = F.struct(
            *(
                F.get(values, index).alias(name)
                for name, values in boundary_arrays.items()
            )
        )
        return F.when(
            (index < len(boundaries)) & (boundary <= key), acc + step
        ).otherwise(acc)

    steps = [1 << power for power in range(len(boundaries).bit_length(), -1, -1)]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def partition_by_range(
    df: DataFrame, order: Sequence[str], num_rows: int, num_ranges: int
) -> DataFrame:
    """Add a zero-based ``range`` column to ``num_rows`` stored rows, for a partitioned write.

    Ranges ascend by ``order``, nulls first, and are roughly equal in size. Rows with equal keys
    share a range, so some indices may be unused. Computing the boundaries takes one scan of ``df``.
    """
    key = F.struct(*order)
    key_type = df.select(*order).schema
    is_sampled = F.rand(seed=0) * num_rows < min(
        _SAMPLES_PER_RANGE * num_ranges, _MAX_SAMPLES
    )
    keys_df = df.select(F.spark_partition_id(), key, is_sampled).toDF(
        "task", "key", "is_probe"
    )
    task_stats_df = materialize(
        keys_df.groupBy("task").agg(
            F.expr("min(key) AS lowest"),
            F.expr("max(key) AS highest"),
            F.expr("collect_list(if(is_probe, key, NULL)) AS probes"),
        )
    )
    samples = task_stats_df.select(F.inline("probes")).orderBy(*order).toArrow()
    boundary_indices = [
        len(samples) * i // num_ranges for i in range(1, num_ranges) if len(samples)
    ]
    boundaries = samples.take(pa.array(boundary_indices, pa.int64()))

    first_range, last_range = (
        _find_range_index(F.col(bound), boundaries, key_type)
        for bound in ("lowest", "highest")
    )
    num_tasks, extra_files = (
        task_stats_df.agg(F.count("*"), F.sum(last_range - first_range))
        .fillna(0)
        .first()
    )
    release(task_stats_df)
    files_per_range = max(ceil(num_rows / num_ranges / _ROWS_PER_FILE), 1)
    assigned_df = df.withColumn("range", _find_range_index(key, boundaries, key_type))
    if extra_files <= num_tasks + num_ranges * files_per_range:
        return assigned_df
    file_index = F.pmod(F.xxhash64(*order), F.lit(files_per_range))
    return assigned_df.repartition(num_ranges * files_per_range, "range", file_index)
