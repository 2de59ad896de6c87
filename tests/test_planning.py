"""Tests for planning queries that cannot be expressed in SQL, and for planning parameters."""

import re
from itertools import pairwise
from random import Random

import pytest

from shelfwright.operators.price_ranges import walk_ranges
from shelfwright.operators.segments import CatalogSplit
from shelfwright.operators.worklists import assign_workers_by_size
from shelfwright.queries import lines, planning, sql
from shelfwright.shop import build_price_bands
from shelfwright.sources.lists import read_maker_list, write_maker_list
from tests import models
from tests.support import assert_same_rows, collect_rows, settings


def test_price_band_boundaries():
    upper_bounds = [50, 100, 300, 1200, 6000, 36_000, 252_000, 2_016_000, 10_000_000]
    assert build_price_bands() == [
        (low + 1, high) for low, high in pairwise([-1, *upper_bounds])
    ]


@pytest.mark.parametrize(
    "name, cap", [("search_plan", 2), ("search_plan", 150), ("plan_uncovered", 150)]
)
def test_plans_match_sql_with_custom_cap(spark, odd, name, cap):
    expected = odd.sql(re.sub(r"\b20\b", str(cap), sql.build_statement(name)))
    assert_same_rows(getattr(planning, name)(spark, odd.dir, cap), expected)


def test_saved_plan_is_partitioned_by_over_full(spark, odd, folder):
    planning.search_plan(spark, odd.dir, output_dir=folder.path)
    assert folder.latest_version().names() == ["over_full=false", "over_full=true"]


def test_price_range_packing_matches_reference(spark, tables):
    expected = []
    for maker, listings in models.group_rows(tables["site_listings"], "maker").items():
        by_price = (
            models.group_rows(listings, "base_price") if maker is not None else {}
        )
        ranges = []
        for price in sorted(
            p for p in by_price if p is not None and 0 <= p <= 10_000_000
        ):
            if not ranges or len(ranges[-1]) + len(by_price[price]) > 20:
                ranges.append([])
            ranges[-1] += [price] * len(by_price[price])
        expected += [
            {
                "maker": maker,
                "range_no": range_no,
                "price_lo": prices[0],
                "price_hi": prices[-1],
            }
            | {"hits": len(prices), "over_full": len(prices) > 20}
            for range_no, prices in enumerate(ranges, 1)
        ]
    assert_same_rows(planning.price_range_packing(spark, tables.dir), expected)


def test_range_walk_covers_over_full_kana_searches_without_gaps_or_overlaps(
    spark, tables
):
    range_rows = collect_rows(
        planning.adaptive_band_walk(spark, tables.dir).orderBy("range_no")
    )
    by_search = models.group_rows(
        range_rows, "maker", "band_lo", "band_hi", "part_char", "kana"
    )
    over_full = (
        row for row in tables.sql(sql.build_statement("kana_split")) if row["over_full"]
    )
    assert set(by_search) == set(
        models.group_rows(
            over_full, "maker", "price_lo", "price_hi", "part_char", "kana"
        )
    )
    listings_by_maker = models.group_rows(tables["site_listings"], "maker")
    for (maker, low, high, char, kana), ranges in by_search.items():
        prices = [
            row["base_price"]
            for row in listings_by_maker[maker]
            if char in (row["part_no"] or "") and kana in (row["name"] or "")
        ]
        starts = [r["price_lo"] for r in ranges]
        ends = [r["price_hi"] + 1 for r in ranges]
        assert [*starts, high + 1] == [low, *ends]
        for row in ranges:
            hits = sum(
                p is not None and row["price_lo"] <= p <= row["price_hi"]
                for p in prices
            )
            assert (row["hits"], row["over_full"]) == (hits, hits > 20)
            assert hits <= 20 or row["price_hi"] - row["price_lo"] <= 10


def test_range_walk_halves_then_grows_cubically_and_shrinks_quadratically(spark):
    prices = [(301, 3000, price, 15) for price in (400, 1000, 1120, 2900)]
    histogram = spark.createDataFrame(
        prices, "band_lo long, band_hi long, price long, hits long"
    )
    ranges = walk_ranges(histogram, ["band_lo", "band_hi"], 20).orderBy("range_no")
    assert [
        tuple(row)
        for row in ranges.select("price_lo", "price_hi", "requests").collect()
    ] == [
        (301, 3000 // 4, 2),
        (751, 750 + 50 * 2**3 - 50, 2),
        (1101, 1100 + 50 * 3**3, 1),
        (2451, 3000, 1),
    ]


def test_quadratic_shrink_can_remove_more_than_half_of_narrow_range(spark):
    prices = [(101, 300, price, 15) for price in (170, 215)]
    histogram = spark.createDataFrame(
        prices, "band_lo long, band_hi long, price long, hits long"
    )
    ranges = walk_ranges(histogram, ["band_lo", "band_hi"], 20).orderBy("range_no")
    # Both 151-300 and 151-250 exceed the hit cap; shrinking by 200 clamps to the minimum width.
    assert [
        tuple(row)
        for row in ranges.select("price_lo", "price_hi", "requests").collect()
    ] == [
        (101, 150, 1),
        (151, 161, 3),
        (162, 172, 3),
        (173, 300, 1),
    ]


def test_range_walk_counts_all_listings_in_dense_search(spark):
    rng = Random(3)
    counts = {
        price: rng.choice([1, 1, 2, 30]) for price in rng.sample(range(301, 3001), 900)
    }
    prices = [(301, 3000, *entry) for entry in counts.items()]
    histogram = spark.createDataFrame(
        prices, "band_lo long, band_hi long, price long, hits long"
    )
    ranges = collect_rows(walk_ranges(histogram, ["band_lo", "band_hi"], 20))
    assert sum(row["hits"] for row in ranges) == sum(counts.values())
    for row in ranges:
        covered_prices = range(row["price_lo"], row["price_hi"] + 1)
        assert row["hits"] == sum(counts.get(price, 0) for price in covered_prices)
        assert row["hits"] <= 20 or len(covered_prices) <= 11


def test_overlap_report_scans_listings_once(spark, odd):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    listings = spark.read.parquet(f"{odd.dir}/site_listings.parquet")
    assert collect_rows(
        CatalogSplit(listings.mapInArrow(count_rows, listings.schema)).overlap()
    )
    assert rows_read.value == len(odd["site_listings"])


def assert_balanced(assignments: list[dict], num_workers: int) -> None:
    total = sum(row["listings"] for row in assignments)
    for worker, makers in models.group_rows(assignments, "worker").items():
        sizes = [maker["listings"] for maker in makers]
        assert 0 <= worker < num_workers
        assert (sum(sizes) - min(sizes)) * num_workers <= total


def test_worker_assignment_is_balanced(spark, tables):
    assignments = collect_rows(planning.balanced_worker_assignment(spark, tables.dir))
    sizes = {
        m: len(rows)
        for m, rows in models.group_rows(tables["site_listings"], "maker").items()
    }
    del sizes[None]
    assert sorted((row["maker"], row["listings"]) for row in assignments) == sorted(
        sizes.items()
    )
    assert_balanced(assignments, 8)


@pytest.mark.parametrize("sizes", [[5], [3] * 8, [1] * 9, [300, 90] + [2] * 150])
def test_assignment_avoids_idle_workers_under_skew_and_ignores_row_order(spark, sizes):
    rows = [(f"m{maker}",) for maker, size in enumerate(sizes) for _ in range(size)]
    assignments = collect_rows(
        assign_workers_by_size(spark.createDataFrame(rows, "maker string"), 8)
    )
    assert_balanced(assignments, 8)
    assert len({row["worker"] for row in assignments}) == min(len(sizes), 8)
    assert_same_rows(
        assign_workers_by_size(spark.createDataFrame(rows[::-1], "maker string"), 8),
        assignments,
    )


@pytest.mark.parametrize("workers", [1, 4, 1000])
def test_fresh_run_assigns_all_makers_in_contiguous_ranges(spark, odd, workers):
    makers = odd.sql(sql.build_statement("maker_list_build"))
    chunk_size = len(makers) // workers
    expected = [
        {
            **row,
            "worker": min(
                row["position"] // chunk_size if chunk_size else workers, workers - 1
            ),
        }
        for row in makers
    ]
    assert_same_rows(
        lines.resume_makers(spark, odd.dir, workers, resume=False), expected
    )


def test_fresh_run_includes_all_usable_urls(spark, odd):
    urls = [
        row["url"]
        for row in collect_rows(lines.resume_urls(spark, odd.dir, resume=False))
    ]
    assert sorted(urls) == sorted(
        filter(models.is_usable, {r["url"] for r in odd["search_urls"]})
    )


def test_maker_list_round_trip_preserves_order(spark, tables, folder):
    makers = collect_rows(
        lines.maker_list_build(spark, tables.dir, folder.path).orderBy("position")
    )
    saved = collect_rows(
        read_maker_list((folder / "list").latest_version()).orderBy("line_id")
    )
    expected = [
        row | {"saved_as": models.drop_unencodable_chars(row["maker"], "cp932")}
        for row in makers
    ]
    assert [row["maker"] for row in saved] == [row["saved_as"] for row in expected]
    altered_df = spark.read.parquet((folder / "altered").latest_version().path)
    assert_same_rows(
        altered_df, [row for row in expected if row["saved_as"] != row["maker"]]
    )


def test_maker_list_round_trip_preserves_line_breaks(spark, folder):
    names = ["改行", "改\n行", "改\r行", "改\r\n行", "\n", " ", '"a,b"\n', "name", "#1"]
    makers_df = spark.createDataFrame(
        list(enumerate(names)), "position bigint, maker string"
    )
    write_maker_list(makers_df, (folder / "list").path)
    saved = collect_rows(read_maker_list(folder / "list").orderBy("line_id"))
    assert [row["maker"] for row in saved] == names


def reference_range_walk(low: int, end: int, counts: dict[int, int]) -> list[dict]:
    ranges, target_high, requests = [], end // 2, 1
    while low <= end:
        high = min(max(target_high, low + 10), end)
        hits = sum(count for price, count in counts.items() if low <= price <= high)
        if hits > 20 and high - low > 10:
            target_high = high - 50 * requests**2 if ranges else high // 2
            requests = requests + 1
        else:
            row = {
                "range_no": len(ranges) + 1,
                "price_lo": low,
                "price_hi": high,
                "hits": hits,
            }
            ranges.append(row | {"requests": requests, "over_full": hits > 20})
            low, target_high, requests = high + 1, high + 50 * (len(ranges) + 1) ** 3, 1
    return ranges


def test_long_sparse_range_walks_are_distributed_and_match_reference(spark):
    rng, prices, expected = Random(4), [], []
    for end in range(36_000, 36_024):
        counts = {
            price: rng.choice([1, 4, 30]) for price in rng.sample(range(6001, end), 12)
        }
        prices += [(6001, end, *entry) for entry in counts.items()]
        band = {"band_lo": 6001, "band_hi": end}
        expected += [band | row for row in reference_range_walk(6001, end, counts)]
    histogram = spark.createDataFrame(
        prices, "band_lo long, band_hi long, price long, hits long"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        ranges = walk_ranges(histogram, ["band_lo", "band_hi"], 20)
        assert_same_rows(ranges, expected)
        task_counts = collect_rows(
            ranges.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    assert max(row["count"] for row in task_counts) < len(expected) / 2
