"""Test source mixing against hand-computed targets and check the resulting copy counts."""

from collections import Counter

import pytest

from shelfwright.llm import queries
from shelfwright.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from tests import models
from tests.llm.corpus import assert_passed_through, make_documents_df
from tests.support import as_on_large_data, collect_rows


def weights(spark, values_sql: str):
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS given(source, weight)")


def reference_targets(sizes: dict[str, int]) -> dict[str, float]:
    """Compute the query's expected targets by redistributing excess budget until none remains."""
    source_weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))
    }
    targets, excess = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values())
    while excess > 1e-6:
        below_cap = [source for source in sizes if targets[source] < 2 * sizes[source]]
        for source in below_cap:
            targets[source] += (
                excess
                * source_weights[source]
                / sum(map(source_weights.get, below_cap))
            )
        excess = sum(max(targets[source] - 2 * sizes[source], 0) for source in sizes)
        targets = {source: min(targets[source], 2 * sizes[source]) for source in sizes}
    return targets


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = ["", "Z", "a", "src10", "src2", "é", "\uffee", "😀", None]
    docs_df = make_documents_df(
        spark, [(1, "x", None, source) for source in sources[::-1] * 2]
    )
    actual = {
        row["source"]: row["weight"]
        for row in collect_rows(assign_cyclic_weights(docs_df, (5, 2, 1)))
    }
    assert actual == dict(zip(sources, (5, 2, 1) * 3))


@pytest.mark.parametrize(
    "given, targets",
    [
        # Both a and b hit the cap: a would get 937 of 1500 words, then b 867 of the remaining 1300.
        (
            "('a', 5), ('b', 2), (NULL, 1), ('blank', 9)",
            {"a": 200, "b": 600, None: 700},
        ),
        ("('a', 1), ('b', -1), ('unknown', 3)", {"a": 200, "b": 0, None: 0}),
        ("('a', 1), ('b', 2), ('b', 2), (NULL, 10)", {"a": 100, "b": 400, None: 1000}),
    ],
)
def test_excess_is_redistributed_until_targets_are_within_caps(spark, given, targets):
    sizes = {"a": 100, "b": 300, None: 600, "blank": 0}
    docs_df = make_documents_df(
        spark, [(1, "w " * size, None, source) for source, size in sizes.items()]
    )
    actual = collect_rows(compute_source_targets(docs_df, weights(spark, given)))
    assert {row["source"]: row["target"] for row in actual} == pytest.approx(
        targets | {"blank": 0}
    )


def test_copies_match_plan_regardless_of_partitioning(spark):
    rows = [(i, "w " * (i % 7), None, "hot" if i % 2 else None) for i in range(3000)]
    rows += [
        (None, None, None, "hot"),
        rows[1],
        (-1, "w " * 50_000, None, "long"),
        (-2, "", None, "blank"),
    ]
    docs_df = make_documents_df(spark, rows)
    weights_df = weights(spark, "('hot', 8), (NULL, 3), ('long', 110)")
    plan = collect_rows(plan_mix(docs_df, weights_df))
    assert len(plan) == len(rows)
    for source in ("hot", None):
        source_rows = [row for row in plan if row["source"] == source]
        sampling_rate = source_rows[0]["target"] / source_rows[0]["source_size"]
        assert {row["copies"] for row in source_rows} == {
            int(sampling_rate),
            int(sampling_rate) + 1,
        }
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert sampled_size == pytest.approx(source_rows[0]["target"], rel=0.08)
    with as_on_large_data(spark):
        mixed = collect_rows(mix_sources(docs_df.repartition(5), weights_df))
    assert Counter((row["doc_id"], row["copy_no"]) for row in mixed) == Counter(
        (row["doc_id"], copy_index + 1)
        for row in plan
        for copy_index in range(row["copies"])
    )
    assert_passed_through(mixed)
    assert_passed_through(plan, "size")
    reseeded = {
        row["doc_id"]: row["copies"]
        for row in collect_rows(plan_mix(docs_df, weights_df, MixConfig(seed=1)))
    }
    assert reseeded != {row["doc_id"]: row["copies"] for row in plan}


def test_source_mix_query_allocates_full_budget_within_caps(spark, crawl):
    mixed = collect_rows(queries.source_mix(spark, crawl.dir))
    sizes = {
        row["doc_id"]: len(row["text"].encode().split()) for row in crawl["documents"]
    }
    assert {row["doc_id"]: row["size"] for row in mixed} == sizes
    assert all(row["taken"] <= 2 * row["size"] for row in mixed)
    targets = [
        source_rows[0]["target"]
        for source_rows in models.group_rows(mixed, "source").values()
    ]
    assert sum(targets) == pytest.approx(1.5 * sum(sizes.values()))
    assert sum(row["taken"] for row in mixed) == pytest.approx(sum(targets), rel=0.05)
    rows_by_source = models.group_rows(mixed, "source")
    totals = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(totals).items():
        source_rows = rows_by_source[source]
        extra_copy_prob = target / source_rows[0]["source_size"] % 1
        stddev = (
            extra_copy_prob
            * (1 - extra_copy_prob)
            * sum(row["size"] ** 2 for row in source_rows)
        ) ** 0.5
        assert source_rows[0]["target"] == pytest.approx(target)
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            target, abs=4 * stddev + 1
        )


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(
        mix_sources(make_documents_df(spark, []), weights(spark, "('a', 1)"))
    )
