"""Distributed greedy set cover that returns exactly the same result as the sequential algorithm.

The sequential algorithm repeatedly selects the set with the most uncovered elements. A set that
outranks every set it shares an uncovered element with is always selected, because the gain of
those sets can only decrease. Each round uses two window functions to select all such sets at once.

Distributed rounds only run while a group of overlapping sets is too large for one task. Groups that
fit in a task are solved sequentially. Both paths select the same sets.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from heapq import heappop, heappush
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.storage import materialize, release

ROWS_PER_TASK = 2_000_000

Sets = dict[int, set[int]]
# Maps (remaining memberships, grouping columns) to (selected sets, memberships not pruned).
Round = Callable[[DataFrame, list[str]], tuple[DataFrame, DataFrame]]


def _select_greedy_cover(sets: Sets) -> Iterator[int]:
    covered = set()
    heap = sorted((-len(elements), set_id) for set_id, elements in sets.items())
    while heap:
        neg_cached_gain, set_id = heappop(heap)
        uncovered = sets[set_id] - covered
        if len(uncovered) == -neg_cached_gain:
            covered |= uncovered
            yield set_id
        elif uncovered:
            heappush(heap, (-len(uncovered), set_id))


def _select_locally_best_sets(
    members: DataFrame, by: list[str]
) -> tuple[DataFrame, DataFrame]:
    gains_df = members.withColumn(
        "gain", F.count("*").over(Window.partitionBy(*by, "set_id"))
    )
    best_set_id = F.min_by("set_id", F.struct(-F.col("gain"), "set_id"))
    with_best_df = gains_df.withColumn(
        "best", best_set_id.over(Window.partitionBy(*by, "element"))
    )
    set_flags_df = with_best_df.groupBy(*by, "set_id").agg(
        F.expr("bool_and(set_id = best) AS wins")
    )
    return set_flags_df.filter("wins").drop("wins"), members


def _prune_redundant_sets(sets: Sets) -> Iterator[int]:
    cover_counts = Counter(
        element for elements in sets.values() for element in elements
    )
    for set_id in sorted(sets, reverse=True):
        if any(cover_counts[element] == 1 for element in sets[set_id]):
            yield set_id
        else:
            cover_counts.subtract(sets[set_id])


def _prune_locally_redundant_sets(
    members: DataFrame, by: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Run one distributed pruning round.

    Select sets that uniquely cover an element. Drop a redundant set if it has the highest
    ``set_id`` for each of its elements.
    """
    element_window = Window.partitionBy(*by, "element")
    coverage_df = members.withColumns(
        {
            "holders": F.count("*").over(element_window),
            "last": F.max("set_id").over(element_window),
        }
    )
    set_flags_df = coverage_df.groupBy(*by, "set_id").agg(
        F.expr("min(holders) = 1 AS needed"), F.expr("bool_and(set_id = last) AS loses")
    )
    redundant_df = set_flags_df.filter("loses AND NOT needed")
    remaining_df = members.join(redundant_df, [*by, "set_id"], "left_anti")
    return set_flags_df.filter("needed").select(*by, "set_id"), remaining_df


def _solve_per_group(
    members: DataFrame, by: list[str], solver: Callable[[Sets], Iterator[int]]
) -> DataFrame:
    def solve_group(table: pa.Table) -> pa.Table:
        sets, row_index_by_set = defaultdict(set), {}
        pairs = zip(
            table["set_id"].to_numpy().tolist(), table["element"].to_numpy().tolist()
        )
        for row_index, (set_id, element) in enumerate(pairs):
            sets[set_id].add(element)
            row_index_by_set[set_id] = row_index
        return table.select([*by, "set_id"]).take(
            [row_index_by_set[set_id] for set_id in solver(sets)]
        )

    return members.groupBy(*by).applyInArrow(
        solve_group, members.select(*by, "set_id").schema
    )


def _solve_small_groups(members: DataFrame, by: list[str]) -> DataFrame:
    """Compute :func:`greedy_cover` in a single shuffle for groups that each fit in one task."""

    def cover_group(table: pa.Table) -> pa.Table:
        grouped = table.group_by("set_id", use_threads=False).aggregate(
            [("element", "list")]
        )
        sets = dict(
            zip(
                grouped["set_id"].to_pylist(),
                map(set, _iter_lists(grouped["element_list"])),
            )
        )
        selected_ids = list(
            _prune_redundant_sets(
                {set_id: sets[set_id] for set_id in _select_greedy_cover(sets)}
            )
        )
        selected = table.filter(
            pc.is_in(table["set_id"], pa.array(selected_ids, table["set_id"].type))
        )
        coverage = selected.group_by("element", use_threads=False).aggregate(
            [("set_id", "count"), ("set_id", "min")]
        )
        uniquely_covered = coverage.filter(pc.equal(coverage["set_id_count"], 1))
        set_ids, unique_counts = pc.value_counts(
            uniquely_covered["set_id_min"]
        ).flatten()
        keys = {key: pa.repeat(table[key][0], len(unique_counts)) for key in by}
        return pa.table({**keys, "set_id": set_ids, "sole": unique_counts})

    schema = members.selectExpr(*by, "set_id", "0L AS sole").schema
    return members.groupBy(*by).applyInArrow(cover_group, schema)


def _iter_lists(column: pa.ChunkedArray) -> Iterator[list[int]]:
    """Yield each list in the column, avoiding the per-value Arrow scalars ``to_pylist`` creates."""
    for chunk in column.chunks:
        values = chunk.values.to_numpy(zero_copy_only=False).tolist()
        yield from (
            values[start:end]
            for start, end in pairwise(chunk.offsets.to_numpy().tolist())
        )


def _find_oversized_groups(
    members: DataFrame, by: list[str], rows_per_task: int
) -> DataFrame:
    return materialize(members.groupBy(*by).count().filter(f"count > {rows_per_task}"))


def _select_covering_sets(
    members: DataFrame,
    by: list[str],
    solver: Callable[[Sets], Iterator[int]],
    run_round: Round,
    rows_per_task: int,
) -> DataFrame:
    """Select sets until every element is covered and return their materialised memberships."""
    selected_dfs, uncovered_df = [], members
    while True:
        oversized_df = _find_oversized_groups(uncovered_df, by, rows_per_task)
        selected_dfs.append(
            materialize(
                _solve_per_group(
                    uncovered_df.join(oversized_df, by, "left_anti"), by, solver
                )
            )
        )
        to_release = (
            [oversized_df] if uncovered_df is members else [oversized_df, uncovered_df]
        )
        if oversized_df.isEmpty():
            break
        round_sets_df, remaining_df = run_round(
            uncovered_df.join(oversized_df, by, "left_semi"), by
        )
        selected_dfs.append(materialize(round_sets_df))
        covered_df = uncovered_df.join(selected_dfs[-1], [*by, "set_id"], "left_semi")
        uncovered_df = materialize(
            remaining_df.join(covered_df, [*by, "element"], "left_anti")
        )
        release(*to_release)
    sets = reduce(DataFrame.union, selected_dfs)
    selected_members_df = materialize(members.join(sets, [*by, "set_id"], "left_semi"))
    release(*to_release, *selected_dfs)
    return selected_members_df


def greedy_cover(
    members: DataFrame, by: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return a greedy set cover, with each set's count of uniquely covered elements in ``sole``.

    ``members`` has one row per integer ``(set_id, element)`` pair, with no nulls or duplicates.
    Each ``by`` group is solved independently. Groups can be any size, but each set, and the sets
    containing any one element, must fit in one task.

    Ties are broken by lowest ``set_id``. Redundant sets are then pruned from the selection in
    descending ``set_id`` order, so ``sole`` is at least 1.
    """
    by, members_df = list(by), materialize(members.select(*by, "set_id", "element"))
    oversized_df = _find_oversized_groups(members_df, by, rows_per_task)
    small_cover_df = materialize(
        _solve_small_groups(members_df.join(oversized_df, by, "left_anti"), by)
    )
    if oversized_df.isEmpty():
        release(members_df, oversized_df)
        return small_cover_df
    remaining_df = materialize(members_df.join(oversized_df, by, "left_semi"))
    release(members_df, oversized_df)
    selected_df = _select_covering_sets(
        remaining_df, by, _select_greedy_cover, _select_locally_best_sets, rows_per_task
    )
    pruned_cover_df = _select_covering_sets(
        selected_df,
        by,
        _prune_redundant_sets,
        _prune_locally_redundant_sets,
        rows_per_task,
    )
    release(remaining_df, selected_df)
    coverage_df = pruned_cover_df.groupBy(*by, "element").agg(
        F.expr("count(*) n"), F.expr("min(set_id) set_id")
    )
    large_cover_df = (
        coverage_df.filter("n = 1")
        .groupBy(*by, "set_id")
        .agg(F.expr("count(*) AS sole"))
    )
    return small_cover_df.unionByName(large_cover_df)
