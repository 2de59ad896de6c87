"""Test set cover against a sequential reference and check the reduced plan's listing coverage."""

from collections import Counter
from random import Random

import pytest

from shelfwright.queries import planning, sql
from shelfwright.scaling.set_cover import greedy_cover
from tests import models
from tests.support import assert_same_rows, stored_steps


def sequential_cover(sets: list[set]) -> dict[int, int]:
    """Return a greedy set cover, mapping each set's index to its uniquely covered element count."""
    selected, uncovered = [], set().union(*sets)
    while uncovered:
        selected.append(max(range(len(sets)), key=lambda i: len(sets[i] & uncovered)))
        uncovered -= sets[selected[-1]]
    for i in sorted(selected, reverse=True):
        if sets[i] <= set().union(*(sets[j] for j in selected if j != i)):
            selected.remove(i)
    cover_counts = Counter(element for i in selected for element in sets[i])
    assert cover_counts.keys() == set().union(*sets)
    return {i: sum(cover_counts[element] == 1 for element in sets[i]) for i in selected}


@pytest.mark.parametrize(
    "rows_per_task", [0, 60, 10_000], ids=["rounds", "both", "tasks"]
)
def test_greedy_cover_matches_sequential_algorithm(spark, rows_per_task):
    rng = Random(1)
    # The first two selected sets each become redundant, but only one can be pruned.
    redundant_case = [
        {0, 1, 2, 3, 9},
        {4, 5, 6, 7, 9},
        *({n, 10 + n} for n in range(8)),
    ]
    random_cases = (
        [set(rng.sample(range(n), rng.randint(1, 5))) for _ in range(n)]
        for n in (6, 60)
    )
    members, expected = [], []
    for group, sets in enumerate([redundant_case, *random_cases]):
        members += [
            (group, i, element)
            for i, elements in enumerate(sets)
            for element in elements
        ]
        cover = sequential_cover(sets)
        expected += [
            {"part": group, "set_id": i, "sole": count} for i, count in cover.items()
        ]
    members_df = spark.createDataFrame(
        members, "part int, set_id bigint, element bigint"
    )
    assert_same_rows(greedy_cover(members_df, ["part"], rows_per_task), expected)


def test_greedy_cover_solves_single_task_groups_in_one_pass(spark):
    members = [(0, 1, 1), (0, 1, 2), (0, 2, 2), (0, 3, 3), (1, 1, 1)]
    members_df = spark.createDataFrame(
        members, "part int, set_id bigint, element bigint"
    )
    with stored_steps() as materialized_dfs:
        cover_df = greedy_cover(members_df, ["part"])
    assert sorted(map(tuple, cover_df.collect())) == [(0, 1, 2), (0, 3, 1), (1, 1, 1)]
    assert sum("element" in df.columns for df in materialized_dfs) == 1


def matches(segment: dict, listing: dict) -> bool:
    min_price = segment["price_lo"]
    price = listing["base_price"]
    return (
        (
            min_price is None
            or price is not None
            and min_price <= price <= segment["price_hi"]
        )
        and (segment["part_char"] or "") in (listing["part_no"] or "")
        and (segment["kana"] or "") in (listing["name"] or "")
    )


def test_search_cover_preserves_coverage_with_fewer_searches(spark, tables):
    plan = [
        row
        for row in tables.sql(sql.build_statement("search_plan"))
        if not row["over_full"]
    ]
    plan.sort(
        key=lambda row: (
            row["price_lo"] or 0,
            row["part_char"] or "",
            row["kana"] or "",
        )
    )
    listings = models.group_rows(tables["site_listings"], "maker")
    expected = []
    for maker, segments in models.group_rows(plan, "maker").items():
        sets = [
            {row["listing_id"] for row in listings[maker] if matches(s, row)}
            for s in segments
        ]
        expected += [
            segments[i] | {"sole_hits": n} for i, n in sequential_cover(sets).items()
        ]
    assert len(expected) < len(plan)
    assert_same_rows(planning.search_cover(spark, tables.dir), expected)
