"""Tests that range partitions are ordered and balanced, and that ordered input is not shuffled."""

from collections import Counter

import pytest

from shelfwright.scaling.ranges import partition_by_range
from tests.support import collect_rows, get_shuffled_tables

ROWS, RANGES = 60_000, 12


@pytest.mark.parametrize(
    "key, is_shuffled",
    [
        ("id", False),
        ("-id", False),
        ("id + pmod(xxhash64(id), 3000)", False),
        ("xxhash64(id)", True),
    ],
)
def test_shuffles_only_when_input_is_not_clustered_by_key(
    spark, folder, key, is_shuffled
):
    spark.range(ROWS, numPartitions=8).selectExpr("id", f"{key} AS key").write.parquet(
        path := (folder / "queue").path
    )
    partitioned_df = partition_by_range(spark.read.parquet(path), ["key"], ROWS, RANGES)
    assert bool(get_shuffled_tables(partitioned_df)) == is_shuffled
    rows = sorted(
        collect_rows(partitioned_df), key=lambda row: (row["key"], -row["range"])
    )
    range_ids = [row["range"] for row in rows]
    assert range_ids == sorted(range_ids) and sorted(row["id"] for row in rows) == list(
        range(ROWS)
    )
    assert set(range_ids) == set(range(RANGES))
    assert max(Counter(range_ids).values()) < 1.15 * ROWS / RANGES


def test_partitions_by_composite_key_with_nulls_and_ties(spark):
    keys_df = spark.range(900, numPartitions=3).selectExpr(
        "timestamp_micros(nullif(id % 4, 0)) AS at",
        "id % 4 AS micros",
        "int(id % 25) AS page",
    )
    rows = collect_rows(partition_by_range(keys_df, ["at", "page"], 900, 10))
    rows.sort(key=lambda row: (row["micros"], row["page"], -row["range"]))
    assert [row["range"] for row in rows] == [i // 90 for i in range(900)]


@pytest.mark.parametrize("n_rows, ranges", [(0, 3), (5, 1), (5, 4)])
def test_empty_input_or_constant_key_yields_at_most_one_range(spark, n_rows, ranges):
    rows = collect_rows(
        partition_by_range(
            spark.range(n_rows).selectExpr("7 AS key"), ["key"], n_rows, ranges
        )
    )
    assert len(rows) == n_rows and len({row["range"] for row in rows}) <= 1
