"""Test skew-resistant joins, running totals and connected components against naive equivalents."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from shelfwright.scaling.components import connected_components
from shelfwright.scaling.keyed import first_per_key, salted_join
from shelfwright.scaling.ordering import blocks_of, with_running_total
from shelfwright.scaling.rows import explode_by_count
from shelfwright.storage import Folder, materialize, release, write_and_read
from tests import models
from tests.support import as_on_large_data, assert_same_rows, collect_rows, settings


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half of the rows have key 0 and a few have a null key."""
    return spark.range(4000).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 101, 7)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(120).selectExpr(
        "int(nullif(id % 60, 9)) AS key", "id AS value"
    )
    with as_on_large_data(spark):
        result_df = salted_join(
            skewed, lookup_df, ["key"], how, spread_by="id", rows_per_salt=15
        )
    assert_same_rows(result_df, collect_rows(skewed.join(lookup_df, "key", how)))


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        counts_df = skewed.groupBy("key").count()
        joined_df = salted_join(
            skewed, counts_df, ["key"], spread_by="id", rows_per_salt=50
        )
        partition_sizes = collect_rows(
            joined_df.groupBy(F.spark_partition_id()).agg(F.expr("count(*) AS rows"))
        )
    assert max(row["rows"] for row in partition_sizes) < 1000


def test_first_per_key_keeps_entire_row_including_nulls(spark):
    rows = [("a", 2, "late"), ("a", 1, None), (None, 3, "x"), (None, 4, "y")]
    df = spark.createDataFrame(rows, "key string, seq int, value string")
    assert set(map(tuple, first_per_key(df, ["key"], "seq").collect())) == set(
        rows[1:3]
    )


def test_running_total_accumulates_across_uneven_blocks(spark):
    rng = Random(3)
    ids = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (4, 17, 41, 63)
        for _ in range(100)
    }
    rows = [
        {"id": i, "group": rng.choice("aab"), "weight": rng.randrange(9)}
        for i in sorted(ids)
    ]
    expected = [
        {**row, "before": prefix_sum}
        for group in models.group_rows(rows, "group").values()
        for row, prefix_sum in zip(
            group, accumulate((row["weight"] for row in group), initial=0)
        )
    ]
    df = spark.createDataFrame(rows).repartition(5)
    result_df = with_running_total(
        df,
        "before",
        F.col("weight"),
        order=["id"],
        blocks=blocks_of(df, "id"),
        by=["group"],
    )
    assert_same_rows(result_df, expected)


def test_explode_by_count_numbers_rows_across_blocks(spark):
    counts_df = spark.createDataFrame(
        [(n,) for n in (None, 0, 1, 65_536, 200_001)], "n bigint"
    )
    totals_df = (
        explode_by_count(counts_df, "n", "i")
        .groupBy("n")
        .agg(F.count("i"), F.sum_distinct("i"))
    )
    assert sorted(map(tuple, totals_df.collect())) == [
        (n, n, n * (n + 1) // 2) for n in (1, 65_536, 200_001)
    ]


@pytest.mark.parametrize("links_per_part", [1, 10_000])
def test_connected_components_of_chain_star_and_cycle(spark, links_per_part):
    chain = Random(5).sample(range(40), 40)
    star = [(100, leaf) for leaf in range(101, 160)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-2, -1),
        (500, 500),
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_part
    )
    components = [
        sorted(r["node"] for r in rows)
        for rows in models.group_rows(collect_rows(labels_df), "label").values()
    ]
    assert sorted(components) == [[-3, -2, -1], list(range(40)), list(range(100, 160))]


@pytest.mark.parametrize("node", ["{}", "xxhash64({})"], ids=["ascending", "shuffled"])
def test_connected_components_labels_long_chains_with_min_node_id(spark, node):
    source_ids_df = spark.range(30_000).filter("id % 10000 != 9999")
    edges_df = source_ids_df.selectExpr(
        f"{node.format('id')} AS a", f"{node.format('id + 1')} AS b"
    )
    expected_df = spark.range(30_000).selectExpr(
        f"{node.format('id')} AS node",
        f"min({node.format('id')}) OVER (PARTITION BY id DIV 10000) AS label",
    )
    assert_same_rows(connected_components(edges_df), collect_rows(expected_df))


def test_release_deletes_temp_table_and_rejects_other_tables(spark, tmp_path):
    temp_df = materialize(spark.range(3))
    temp_file = Folder(spark, temp_df.inputFiles()[0])
    release(temp_df)
    assert not temp_file.exists()
    permanent_df = write_and_read(spark.range(3), str(tmp_path / "kept"))
    with pytest.raises(KeyError):
        release(permanent_df)
    assert permanent_df.count() == 3
