"""An exact Jaccard self-join on word shingles, using prefix filtering with token combinations.

Shingles are sorted by document frequency. Two similar sets must overlap early in that order, so
only a prefix of each set is indexed. A rare shingle is a signature by itself. Frequent shingles,
such as boilerplate, would generate many false candidates; they are partitioned into classes and
indexed as combinations within their class, and the prefix is extended to compensate (Wang et al.,
"Local Similarity Search for Unstructured Text", SIGMOD 2016). Sets that share a signature are then
compared exactly, as sets of 64-bit hashes. Texts generated from the same template share many
signatures without being similar, so a bitmap filter bounds the overlap before any candidate pair is
shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import chain, combinations, pairwise
from math import ceil
from operator import xor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelfwright.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlock,
    BlockedCorpus,
    TokenizedTexts,
)
from shelfwright.llm.columns import (
    restore_passthrough_columns,
    rename_passthrough_columns,
)
from shelfwright.scaling.components import connected_components
from shelfwright.scaling.keyed import first_per_key, salted_join
from shelfwright.scaling.sizes import broadcast_if_small
from shelfwright.storage import materialize, release

_SET_SCHEMA = (
    "doc_id bigint, size bigint, digest binary, n_rare int, shared array<bigint>"
)
# Number of prefix shingles per class. More classes mean fewer combinations but a longer
# prefix.
_SHINGLES_PER_CLASS = 4
# Bitmap size in 64-bit words. Beyond about 1,000 shingles it saturates and prunes fewer pairs.
_BITMAP_WORDS = 16
# Distinguishes the shingle sets of rows with the same doc_id.
_SET_ID_SQL = "xxhash64(digest) AS set_id"
_SIZE_FILTER_SQL = "size <= other.max_partner AND other.size <= max_partner"


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for the Jaccard self-join. Only the first two affect the result.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words, split on ASCII
    whitespace and with A-Z lowercased; a shorter text is a single shingle. Two documents match if
    the Jaccard similarity of their sets is at least ``threshold``. A shingle that occurs in at
    least ``frequent_from`` documents is only indexed in combinations of ``combination_size``.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    frequent_from: int = 64
    combination_size: int = 2
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.combination_size < 2
        ):
            raise ValueError(f"settings out of range: {self}")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so boundary cases are compared in integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def _build_shingle_sets(block: DocumentBlock, shingle_words: int) -> list[np.ndarray]:
    tokens = TokenizedTexts([text.lower() for text in block.texts])
    sizes = np.diff(tokens.bounds)
    hashes = {
        size: tokens.windows(size)
        for size in set(np.clip(sizes, 1, shingle_words).tolist())
    }
    return [
        pd.unique(hashes[size][start : end - size + 1])
        for size, (start, end) in zip(
            np.clip(sizes, 1, shingle_words), pairwise(tokens.bounds)
        )
    ]


def _build_frequency_ordered_sets(
    block: DocumentBlock, join: JaccardJoinConfig
) -> pa.Table:
    """Return each set's size and its shared shingles, rarest first (null if too few to match)."""
    sets = _build_shingle_sets(block, join.shingle_words)
    sizes = [len(shingles) for shingles in sets]
    frequencies = np.split(
        block.occurrences(np.concatenate(sets)), np.cumsum(sizes)[:-1]
    )
    ratio = join.ratio

    def summarize_set(shingles: np.ndarray, doc_freq: np.ndarray) -> tuple:
        n_unique = np.count_nonzero(doc_freq == 1)
        if not len(shingles) or len(shingles) - n_unique < ceil(ratio * len(shingles)):
            return None, None, None
        ordered = shingles[np.lexsort((shingles, doc_freq))].view(np.int64)
        n_rare = np.count_nonzero((doc_freq > 1) & (doc_freq < join.frequent_from))
        return xxh3_128_digest(ordered.tobytes()), n_rare, ordered[n_unique:]

    digests, n_rare, shared = zip(*map(summarize_set, sets, frequencies))
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "size": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "n_rare": pa.array(n_rare, pa.int32()),
            "shared": pa.array(shared, pa.list_(pa.int64())),
        }
    )


def prefix_signatures(
    size: int, n_rare: int, shared: list[int], join: JaccardJoinConfig
) -> Iterator[tuple[int, int]]:
    """Yield a set's signatures, each with the maximum partner size if it is the first one shared.

    A partner that has none of the earlier signatures lacks every earlier rare shingle and all but
    k - 1 of each class, which bounds the overlap. The number of classes depends on the size of the
    pair's smaller set, rounded down to a power of two, so signatures are generated for every
    possible power.
    """
    numer, denom = join.ratio.as_integer_ratio()
    min_overlap = -(-size * numer // denom)

    def max_partner_size(max_overlap: int) -> int:
        return max_overlap * (numer + denom) // numer - size

    for position, shingle in enumerate(
        shared[: min(n_rare, len(shared) - min_overlap + 1)]
    ):
        yield shingle, max_partner_size(len(shared) - position)
    for power in range(min_overlap.bit_length() - 1, size.bit_length()):
        # Cap the class count so that a matching pair must share a full combination in some class.
        max_classes = 2**power * numer // (2 * denom * (join.combination_size - 1))
        n_classes = min(
            2**power * (denom - numer) // (denom * _SHINGLES_PER_CLASS), max_classes
        )
        n_others = join.combination_size - 1 if n_classes else 0
        shingles_by_class, max_overlap = defaultdict(list), len(shared) - n_rare
        for shingle in shared[n_rare:]:
            if max_overlap < min_overlap:
                break
            seen_in_class = shingles_by_class[shingle % max(n_classes, 1)]
            for others in combinations(seen_in_class, n_others):
                yield reduce(xor, others, shingle ^ power), max_partner_size(
                    max_overlap
                )
            max_overlap -= len(seen_in_class) >= n_others
            seen_in_class.append(shingle)


def _build_signature_index(
    docs: DataFrame, join: JaccardJoinConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``representative``, and the deduplicated sets with their signatures."""
    corpus = BlockedCorpus(docs, join.block_bytes)
    counts = corpus.count(
        lambda block: np.concatenate(_build_shingle_sets(block, join.shingle_words))
    )
    doc_sets = materialize(
        corpus.apply(
            partial(_build_frequency_ordered_sets, join=join), _SET_SCHEMA, counts
        )
    )

    @F.arrow_udf("array<struct<signature: bigint, max_partner: bigint>>")
    def compute_signatures(
        sizes: pa.Array, n_rare: pa.Array, shared: pa.Array
    ) -> pa.Array:
        shingle_lists = (shingles.values.to_numpy().tolist() for shingles in shared)
        signatures = [
            np.fromiter(chain.from_iterable(prefix_signatures(*row, join)), np.int64)
            for row in zip(sizes.to_pylist(), n_rare.to_pylist(), shingle_lists)
        ]
        flat = np.concatenate(signatures)
        entries = pa.StructArray.from_arrays(
            [flat[::2], flat[1::2]], ["signature", "max_partner"]
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, signatures)]) // 2, entries
        )

    eligible = doc_sets.where("digest IS NOT NULL AND doc_id IS NOT NULL")
    deduplicated = first_per_key(eligible, ["digest"], "doc_id")
    sets = materialize(
        deduplicated.withColumn(
            "signatures", compute_signatures("size", "n_rare", "shared")
        )
    )
    representatives = sets.selectExpr("digest", "doc_id AS first")
    members = materialize(
        salted_join(
            doc_sets, representatives, ["digest"], "left", spread_by="doc_id"
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "if(first < doc_id, first, doc_id) AS representative",
        )
    )
    release(doc_sets)
    return members, sets


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Materialize the candidate pairs ``a < b`` whose exact similarity meets the threshold."""
    pairs = materialize(
        candidates.where(f"doc_id != other.doc_id AND {_SIZE_FILTER_SQL}")
        .selectExpr(
            "least(doc_id, other.doc_id) AS a", "greatest(doc_id, other.doc_id) AS b"
        )
        .distinct()
    )
    joined = pairs
    for side in "ab":
        side_sets = sets.selectExpr(
            f"doc_id AS {side}", f"size AS size_{side}", f"shared AS shared_{side}"
        )
        joined = salted_join(joined, side_sets, [side], spread_by=F.xxhash64("a", "b"))
    numer, denom = join.ratio.as_integer_ratio()
    matches = materialize(
        joined.selectExpr(
            "*", "stack(1, size(array_intersect(shared_a, shared_b))) AS common"
        )
        .where(f"{denom}L * common >= {numer}L * (size_a + size_b - common)")
        .selectExpr("a", "b", "common / (size_a + size_b - common) AS similarity")
    )
    release(pairs)
    return matches


def _pair_with_leaders(sets: DataFrame) -> DataFrame:
    """Pair each posting with its signature's leader, the set with the fewest unique shingles.

    The number of pairs is linear in the group size.
    """
    postings = sets.selectExpr(
        "size - size(shared) AS n_unique",
        "n_rare",
        "doc_id",
        "size",
        "inline(signatures)",
    )
    leader_sql = "min(struct(n_unique, n_rare, doc_id, size, max_partner)) AS other"
    leaders = postings.groupBy("signature").agg(F.expr(leader_sql))
    members = postings.drop("n_unique", "n_rare")
    return salted_join(members, leaders, ["signature"], spread_by="doc_id")


def _build_bitmaps(sets: DataFrame) -> DataFrame:
    """Count the shingles unique to each set and hash the rest into the ``bits`` bitmap."""

    @F.arrow_udf("array<bigint>")
    def to_bitmap(shared: pa.Array) -> pa.Array:
        bits = np.zeros((len(shared), 64 * _BITMAP_WORDS), bool)
        row_idx = np.repeat(np.arange(len(shared)), shared.value_lengths().to_numpy())
        bits[row_idx, shared.flatten().to_numpy() % bits.shape[1]] = True
        offsets = np.arange(len(shared) + 1) * _BITMAP_WORDS
        return pa.ListArray.from_arrays(offsets, np.packbits(bits).view(np.int64))

    with_bitmaps = sets.withColumn("bits", to_bitmap("shared"))
    return with_bitmaps.selectExpr(
        "doc_id", _SET_ID_SQL, "size - size(shared) AS n_unique", "bits"
    )


def _pair_across_components(
    labelled: DataFrame, sets: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Generate candidate pairs from postings that share a signature but differ in ``label``.

    Postings with the signature's most common label are excluded from the probe side, so a large
    component is not joined with itself. The smaller set of a matching pair could also match a set
    of its own size, so two postings are never paired if neither allows that. Each bit that differs
    between two bitmaps implies a shingle that only one of the sets has, so pairs with too large a
    Hamming distance are pruned.
    """
    postings = labelled.selectExpr(
        "label", "doc_id", _SET_ID_SQL, "size", "inline(signatures)"
    )
    cross_signatures = (
        postings.groupBy("signature", "label")
        .count()
        .groupBy("signature")
        .agg(
            F.expr("max(struct(count, label)).label AS commonest"),
            F.expr("count(*) AS labels"),
        )
        .where("labels > 1")
    )
    cross_postings = materialize(
        salted_join(postings, cross_signatures, ["signature"], spread_by="doc_id")
    )
    candidate_ids = broadcast_if_small(cross_postings.select("doc_id").distinct())
    bitmaps = materialize(
        _build_bitmaps(sets.join(candidate_ids, "doc_id", "left_semi"))
    )
    with_bitmaps = cross_postings.join(bitmaps, ["doc_id", "set_id"])
    index_side = with_bitmaps.withColumn("roomy", F.expr("max_partner >= size"))
    probe_side = index_side.where("label != commonest").selectExpr(
        "signature",
        "struct(label, doc_id, size, max_partner, n_unique, bits) AS other",
        "explode(if(roomy, array(true, false), array(true))) AS roomy",
    )
    candidates = salted_join(
        index_side, probe_side, ["signature", "roomy"], spread_by="doc_id"
    )
    word_indices = range(_BITMAP_WORDS)
    hamming_sql = " + ".join(
        f"bit_count(bits[{i}] ^ other.bits[{i}])" for i in word_indices
    )
    numer, denom = join.ratio.as_integer_ratio()
    return candidates.where("label != other.label").where(
        f"({hamming_sql} + n_unique + other.n_unique) * {denom + numer}L"
        f" <= (size + other.size) * {denom - numer}L"
    )


def find_jaccard_groups(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Group near-duplicate documents into the connected components of their matching pairs.

    Returns for each row ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its group)
    and ``representative`` (the lowest id with an identical set). Other columns are ignored.

    The components are exact, but a group of near-duplicates is not expanded into all its pairs:
    each set is first compared with the leaders of its signatures, and then only with candidates
    from other components.

    A null or blank text has no shingles and matches nothing. A row with a null id also matches
    nothing and gets a null ``component_id``. Rows with the same id are treated as one document and
    belong to the same group.
    """
    members, sets = _build_signature_index(docs, join)
    leader_edges = _verify_candidates(_pair_with_leaders(sets), sets, join)
    initial_components = connected_components(leader_edges)
    labelled = sets.join(
        initial_components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = labelled.withColumn("label", F.coalesce("label", "doc_id"))
    cross_edges = _verify_candidates(
        _pair_across_components(labelled, sets, join), sets, join
    )
    edges = (
        cross_edges.select("a", "b")
        .union(initial_components)
        .union(members.select("doc_id", "representative"))
    )
    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    release(sets, leader_edges, cross_edges)
    return members.join(components, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(label, doc_id) AS component_id",
        "representative",
    )


def find_jaccard_pairs(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return each matching pair ``a < b`` of set representatives, with its ``similarity``.

    Intended for inspecting a subset: n near-duplicates produce up to n (n - 1) / 2 pairs.
    """
    members, sets = _build_signature_index(docs, join)
    singletons = sets.withColumn("label", F.col("doc_id"))
    matches = _verify_candidates(
        _pair_across_components(singletons, sets, join), sets, join
    )
    release(members, sets)
    return matches


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_jaccard_groups`.

    The row with the lowest id is kept, with ties broken by text and then by the other columns
    serialized as JSON. Rows with a null id are all kept.
    """
    groups = find_jaccard_groups(docs, join).where("doc_id IS NOT NULL")
    id_counts = groups.groupBy("doc_id", "component_id").count()
    duplicate_ids = materialize(id_counts.where("doc_id != component_id OR count > 1"))
    rows = rename_passthrough_columns(docs, "doc_id", "text")
    unique_rows = rows.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    tied_ids = duplicate_ids.where("doc_id = component_id").select("doc_id")
    tied_rows = rows.join(broadcast_if_small(tied_ids), "doc_id", "left_semi")
    deduplicated = first_per_key(
        tied_rows, ["doc_id"], "text", F.to_json(F.struct(*tied_rows.columns))
    )
    return restore_passthrough_columns(unique_rows.unionByName(deduplicated), docs)
