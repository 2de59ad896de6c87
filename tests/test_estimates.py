"""Test that sketches stay within error bounds and models outperform a baseline on held-out data."""

from math import isfinite
from statistics import mean, median

import pyarrow.parquet as pq
import pytest
from shelfwright.operators.sketches import estimate_distinct_products
from shelfwright.queries import sql
from tests import models
from tests.support import (
    assert_same_rows,
    collect_rows,
)


def read_quality_report(tmp_path) -> dict:
    return pq.read_table(tmp_path / "quality").to_pylist()[0]


def get_jan_split(jan: str) -> str:
    return "test" if jan[-1] in "05" else "train"


def test_distinct_estimates_are_independent_of_duplicates_and_row_order(spark):
    unique_df = spark.range(0, 60_000, 1, 1).selectExpr(
        "string(floor(log2(id + 1))) AS maker", "string(id) AS jan", "'' AS part_no"
    )
    expected = collect_rows(estimate_distinct_products(unique_df))
    assert all(
        row["jans_estimate"] == pytest.approx(row["records"], rel=0.03)
        for row in expected
    )
    for variant_df in (
        unique_df.union(unique_df).repartition(5),
        unique_df.sortWithinPartitions("jan"),
    ):
        assert_same_rows(
            estimate_distinct_products(variant_df).drop("records"), expected
        )
