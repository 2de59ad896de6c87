"""Connected components using alternating small-star and large-star steps.

Implements Kiveris et al. (SoCC 2014) in the partition-aware form of Park et al. (ICDM 2016). Each
node is assigned to a partition, and a component's nodes in one partition connect to its minimum
node through a single local root. A high-degree node therefore has one edge per partition rather
than one per neighbour.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.scaling.sizes import get_shuffle_partitions
from shelfwright.storage import materialize, release

EDGES_PER_PARTITION = 1_000_000

_STAR_SCHEMA = """child bigint, parent bigint, label bigint, child_part int, parent_part int,
            owned boolean, settled boolean"""


def _find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node index in each node's component, given edges ``src`` to ``dst``."""
    root = np.arange(num_nodes)
    while (is_unmerged := root[src] != root[dst]).any():
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _star_step(
    edges_df: DataFrame,
    partition_expr: Column,
    num_partitions: int,
    *,
    large: bool = False,
) -> DataFrame:
    """Partition the edges and rewrite each partition as stars with the same connectivity.

    In a ``large`` step, a partition holds all edges of the nodes it owns and leaves lower nodes
    from other partitions to their owners. It is ``settled`` if every cross-partition edge ends at
    a label node. Once all partitions are settled, the labels have converged.
    """

    def build_stars(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [table["child"].to_numpy(), table["parent"].to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        src, dst = node_indices.reshape(2, -1)
        root = _find_roots(len(nodes), src, dst)
        hashes = nodes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        partition_ids = (hashes % np.uint64(num_partitions)).astype(np.int32)
        is_owned = partition_ids == key[0].as_py()
        child = (
            np.union1d(np.flatnonzero(is_owned), src)
            if large
            else np.arange(len(nodes))
        )
        _, first_indices, group_ids = np.unique(
            root[child] * num_partitions + partition_ids[child],
            return_index=True,
            return_inverse=True,
        )
        local_root = child[first_indices][group_ids]
        parent = np.where(local_root == child, root[child], local_root)
        has_converged = (root[dst] == dst)[
            partition_ids[src] != partition_ids[dst]
        ].all()
        return pa.table(
            {
                "child": nodes[child],
                "parent": nodes[parent],
                "label": nodes[root[child]],
                "child_part": partition_ids[child],
                "parent_part": partition_ids[parent],
                "owned": is_owned[child],
                "settled": np.full(len(child), has_converged),
            }
        )

    assigned_df = edges_df.filter("child != parent").select(
        "child", "parent", partition_expr.alias("part")
    )
    return assigned_df.groupBy("part").applyInArrow(build_stars, _STAR_SCHEMA)


def connected_components(
    edges_df: DataFrame, edges_per_partition: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return ``node, label`` for edges ``a, b``, where the label is the component's minimum node.

    The number of iterations is logarithmic in the graph's diameter, and each task holds about
    ``edges_per_partition`` edges at a time. Edges with a null endpoint are ignored, and nodes with
    only self-loops are omitted.
    """
    oriented_df = edges_df.filter("a != b").selectExpr(
        "bigint(greatest(a, b)) AS child", "bigint(least(a, b)) AS parent"
    )
    materialized_df = materialize(oriented_df.distinct())
    num_partitions = max(
        get_shuffle_partitions(edges_df.sparkSession),
        ceil(materialized_df.count() / edges_per_partition),
    )
    # Hash-partition on both endpoints first to reduce skew from high-degree nodes at either end.
    stars_df = _star_step(
        materialized_df,
        F.pmod(F.xxhash64("child", "parent"), F.lit(num_partitions)),
        num_partitions,
    )
    endpoint_partitions = F.explode(
        F.array_distinct(F.array("child_part", "parent_part"))
    )
    while True:
        small_stars_df = _star_step(stars_df, F.col("child_part"), num_partitions)
        stars_df = materialize(
            _star_step(small_stars_df, endpoint_partitions, num_partitions, large=True)
        )
        release(materialized_df)
        materialized_df = stars_df
        if not stars_df.filter("NOT settled").count():
            return stars_df.filter("owned").selectExpr("child AS node", "label")
