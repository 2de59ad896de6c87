"""Pack documents into few fixed-size training sequences with the minimum bin slack heuristic.

Each sequence takes the fullest combination of the remaining pieces (Gupta and Ho, 1999), found by
a bitset subset-sum search. Pieces of equal length are interchangeable, so the search only needs a
length histogram: at most ``capacity`` counts, regardless of corpus size. The resulting plan, a few
patterns with their repeat counts, is joined to the pieces by length and rank. The corpus is
therefore packed globally, which avoids underfilled sequences at the end of each partition.

    sequences = build_sequences(pack_pieces(tokenize_and_split(docs)))
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.batches import (
    sizes_to_offsets,
    unflatten_bytes,
    split_batches,
    segment_ids,
    segment_positions,
)
from shelfwright.llm.columns import (
    restore_passthrough_columns,
    rename_passthrough_columns,
)
from shelfwright.llm.vocabularies import (
    BYTE_BPE,
    ID_TYPE,
    distribute_encoder,
    vocabulary_path,
)
from shelfwright.scaling.ordering import with_running_total
from shelfwright.scaling.sizes import BROADCAST_ROWS
from shelfwright.storage import materialize

SEQUENCE_CAPACITY = 2048

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "repeats",
    "first_offset",
)
# Hash prefix lengths, in bits, of the nested blocks used to rank pieces of the same length.
_BLOCK_BITS = (6, 12)


class PackingPattern(NamedTuple):
    """The piece counts per length in one sequence, and how many sequences use that pattern."""

    pieces: Counter[int]
    repeats: int


def find_fullest_pattern(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Return the piece counts per length that best fill ``capacity``, given (length, count) pairs.

    Bit s of ``sums`` is set if a subset of the pieces seen so far sums to s. The search stops at
    the first exact fit, so it favours the lengths that come first.
    """
    sums, mask, steps = 1, (2 << capacity) - 1, []
    for length, count in length_counts:
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            # Binary decomposition: groups of 1, 2, 4, ... pieces can represent any count.
            group_size = min(group_size, remaining)
            steps.append((sums, length, group_size))
            sums |= (sums << length * group_size) & mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if sums >> capacity:
            break
    selected, total = Counter(), sums.bit_length() - 1
    for prev_sums, length, group_size in reversed(steps):
        if not prev_sums >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def pack_minimum_slack(
    counts: Mapping[int, int], capacity: int, *, around_longest: bool = False
) -> Iterator[PackingPattern]:
    """Yield the fullest pattern, repeated as often as ``counts`` allows, until no pieces remain.

    Long pieces are tried first, which saves the short ones for the last gaps. With
    ``around_longest``, each pattern must include the longest remaining piece (Fleszar and Hindi,
    2002).
    """
    remaining = Counter(counts)
    lengths = sorted(counts)
    while lengths:
        seed = Counter(lengths[-1:] if around_longest else [])
        free_capacity = capacity - sum(seed)
        candidates = reversed(lengths[: bisect_right(lengths, free_capacity)])
        pieces = seed + find_fullest_pattern(
            ((n, remaining[n] - seed[n]) for n in candidates), free_capacity
        )
        repeats = min(remaining[length] // count for length, count in pieces.items())
        for length, count in pieces.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                lengths.remove(length)
        yield PackingPattern(pieces, repeats)


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return the better plan of the two :func:`pack_minimum_slack` variants; neither dominates."""

    def count_sequences(plan: list[PackingPattern]) -> int:
        return sum(pattern.repeats for pattern in plan)

    plan = list(pack_minimum_slack(counts, capacity, around_longest=True))
    if (count_sequences(plan) - 1) * capacity < sum(
        length * n for length, n in counts.items()
    ):
        return plan
    return min(plan, list(pack_minimum_slack(counts, capacity)), key=count_sequences)


def _slots(plan: list[PackingPattern]) -> pa.Table:
    """Return the piece rank range, target sequences and offset for each length in each pattern."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pieces, repeats in plan:
        offset = 0
        for length, count in sorted(pieces.items(), reverse=True):
            rank_range = next_rank[length], next_rank[length] + count * repeats
            slots.append((length, *rank_range, sequence_id, repeats, offset))
            next_rank[length], offset = rank_range[1], offset + count * length
        sequence_id += repeats
    return pa.table(
        dict(
            zip(
                _SLOT_COLUMNS,
                np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T,
            )
        )
    )


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    vocabulary: str | None = None,
    *,
    end_id: int = 0,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, the 0-based ``piece`` index, its ``start`` token offset in the document, its
    ``length`` and its token ``ids`` as little-endian 32-bit integers. Only a document's first piece
    can be shorter than ``capacity``.

    ``vocabulary`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``. Special token strings
    are encoded as special tokens, unless ``special_as_text`` is set.

    A null or empty text yields one piece containing only ``end_id``. Every row is treated as a
    document, including duplicates and rows with a null id. Other columns are ignored, and empty
    input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    path = vocabulary_path(vocabulary, BYTE_BPE)
    load_encoder = distribute_encoder(
        docs.sparkSession, path, special_as_text=special_as_text
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches):
            encoder = encoder or load_encoder()
            ids, offsets = encoder.encode(batch["text"])
            n_extra_pieces, remainder = np.divmod(np.diff(offsets), capacity)
            row_idx = segment_ids(n_extra_pieces + 1)
            piece_idx = segment_positions(n_extra_pieces + 1)
            length = np.where(piece_idx == 0, remainder[row_idx] + 1, capacity)
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": remainder[row_idx] + 1 + piece_idx * capacity - length,
                    "length": length,
                    "ids": unflatten_bytes(
                        ids_with_eos, sizes_to_offsets(length) * ID_TYPE.itemsize
                    ).cast("binary"),
                }
            )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS text"
    )
    return texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Pack rows by ``length``, adding ``sequence_id`` and ``offset``, both contiguous from 0.

    Pieces of equal length are assigned to slots in the order of a hash of the whole row, so
    adjacent input rows are scattered and the result does not depend on input order or partitioning.
    Duplicate rows each get a slot. Other columns are passed through, and empty input produces empty
    output. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    rows = rename_passthrough_columns(pieces, "length")
    hashed = materialize(
        rows.withColumn("draw", F.xxhash64(F.to_json(F.struct(*rows.columns))))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(hashed.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    plan = _slots(plan_sequences(counts, capacity))
    slots = pieces.sparkSession.createDataFrame(plan)
    ranked = with_running_total(
        hashed,
        "rank",
        F.lit(1),
        by=["length"],
        blocks=[F.shiftright("draw", 64 - bits) for bits in _BLOCK_BITS],
        order=["draw"],
    )
    position_cols = {
        "sequence_id": F.expr("first_sequence + (rank - first_rank) % repeats"),
        "offset": F.expr("first_offset + (rank - first_rank) DIV repeats * length"),
    }
    packed = (
        ranked.join(
            F.broadcast(slots) if len(plan) <= BROADCAST_ROWS else slots, "length"
        )
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumns(position_cols)
    )
    return restore_passthrough_columns(packed, pieces, *position_cols)


def build_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces from :func:`tokenize_and_split` into one row per sequence.

    Each row has the sequence's ``length``, ``ids`` and ``pieces``. The pieces hold ``offset``,
    ``length``, ``doc_id`` and ``piece``, for building attention masks.
    """
    parts_sql = (
        "array_sort(collect_list(struct(offset, length, doc_id, piece, ids))) AS parts"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.expr("sum(length) AS length"), F.expr(parts_sql)
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.expr("aggregate(parts.ids, X'', (head, ids) -> concat(head, ids)) AS ids"),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )
