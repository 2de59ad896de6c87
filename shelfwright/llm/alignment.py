"""Align the output of two tokenizers over a corpus, for distillation or vocabulary transfer.

Tokenizers A and B both encode the text with a leading space. Tokens are split into groups at the
byte offsets where both end a token, and every A token in a group is linked to every B token in it.

Most groups are one-to-one. A run of these (a diagonal) appears as equal slices of the two arrays
of end offsets at the current index shift, and is skipped by comparing slices of doubling length.
Only the irregular group that follows is scanned token by token, which gives the next shift.

Encoding dominates the cost, so materialize the aligned tokens and reuse them downstream::

    aligned = materialize(align_tokens(docs))
    scores = score_alignments(aligned, count_links(aligned))
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.batches import (
    sizes_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    split_batches,
    segment_ids,
    segment_positions,
    chunk_slices,
)
from shelfwright.llm.vocabularies import (
    BYTE_BPE,
    PIECE_BPE,
    Encoder,
    distribute_encoder,
    vocabulary_path,
)
from shelfwright.scaling.keyed import salted_join
from shelfwright.scaling.sizes import BROADCAST_ROWS, broadcast_if_small
from shelfwright.storage import materialize, release

# The scan is vectorised across lanes of roughly this many tokens, which advance in lockstep.
_LANE_TOKENS = 64
# If one side of a group has more tokens than this, its ids are deduplicated and weighted by count.
_LONG_GROUP_THRESHOLD = 16
# An id pair is packed into one integer, leaving enough bits for a text's index within its chunk.
_ID_BITS = 21
_ID_MASK = (1 << _ID_BITS) - 1
# A serialised token holds its id and a one-bit group start flag.
_TOKEN_BYTES = 3

_ALIGNMENT_SCHEMA = "doc_id bigint, tokens_a binary, tokens_b binary"
_TOKEN_LIST_SCHEMA = """doc_id bigint, ids_a array<int>, ids_b array<int>,
             group_sizes_a array<int>, group_sizes_b array<int>"""
_SCORE_SCHEMA = """doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint,
             count_sum bigint, groups string"""


@dataclass(frozen=True)
class TokenizerPair:
    """Paths to two vocabulary files, each in ``tokenizers`` (byte-level) or SentencePiece format.

    The defaults are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """

    a: str | None = None
    b: str | None = None


def _diagonal_lengths(
    ends_a: np.ndarray,
    ends_b: np.ndarray,
    start: np.ndarray,
    shift: np.ndarray,
    stop: np.ndarray,
) -> np.ndarray:
    """Return each lane's run length from ``start`` where ``ends_a[i] == ends_b[i + shift]``.

    Each probe compares its whole slice, since offsets can diverge and realign at the same shift.
    """
    lengths = np.zeros_like(start)
    lanes = np.arange(len(start))
    width = 1
    while len(lanes):
        probe_a = (start[lanes] + lengths[lanes])[:, None] + np.arange(width)
        probe_b = probe_a + shift[lanes, None]
        matches = ends_a.take(probe_a, mode="clip") == ends_b.take(probe_b, mode="clip")
        matches &= probe_a < stop[lanes, None]
        all_match = matches.all(axis=1)
        lengths[lanes] += np.where(all_match, width, matches.argmin(axis=1))
        lanes, width = lanes[all_match], 2 * width
    return lengths


def find_group_bounds(
    ends_a: np.ndarray, ends_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each side's group boundaries as token indices.

    Both arrays of end offsets must be increasing and have the same last value.
    """
    is_bound_a = np.ones(len(ends_a) + 1, bool)
    is_bound_b = np.ones(len(ends_b) + 1, bool)
    last_a = np.arange(_LANE_TOKENS, len(ends_a), _LANE_TOKENS)
    last_b = np.searchsorted(ends_b, ends_a[last_a])
    is_shared = ends_b[last_b] == ends_a[last_a]
    pos = np.append(0, last_a[is_shared] + 1)
    shift = np.append(0, (last_b - last_a)[is_shared])
    stop = np.append(pos[1:], len(ends_a))
    while len(pos):
        pos = pos + _diagonal_lengths(ends_a, ends_b, pos, shift, stop)
        is_active = pos < stop
        a = pos[is_active]
        b = (pos + shift)[is_active]
        stop = stop[is_active]
        lanes = np.arange(len(a))
        while len(lanes):
            diff = ends_a[a[lanes]] - ends_b[b[lanes]]
            for cursor, is_bound, behind in (
                (a, is_bound_a, diff < 0),
                (b, is_bound_b, diff > 0),
            ):
                advancing = lanes[behind]
                cursor[advancing] += 1
                is_bound[cursor[advancing]] = False
            lanes = lanes[diff != 0]
        pos, shift = a + 1, b - a
    return np.flatnonzero(is_bound_a), np.flatnonzero(is_bound_b)


class Side(NamedTuple):
    """One tokenizer's ``ids`` for a batch of texts, with the offsets of each text and group."""

    ids: np.ndarray
    texts: np.ndarray
    groups: np.ndarray

    def packed(self) -> pa.Array:
        """Serialise each text's tokens to the binary format described in :func:`align_tokens`."""
        flagged = (self.ids << 1).astype("<u4")
        flagged[self.groups[:-1]] |= 1
        data = flagged.view(np.uint8).reshape(-1, 4)[:, :_TOKEN_BYTES].flatten()
        return unflatten_bytes(data, self.texts * _TOKEN_BYTES).cast("binary")

    @classmethod
    def unpacked(cls, tokens: pa.Array) -> "Side":
        """Deserialise the output of :meth:`packed`."""
        data, offsets = flatten_bytes(tokens)
        flagged = np.zeros(len(data) // _TOKEN_BYTES, "<u4")
        flagged.view(np.uint8).reshape(-1, 4)[:, :_TOKEN_BYTES] = data.reshape(
            -1, _TOKEN_BYTES
        )
        group_offsets = np.append(np.flatnonzero(flagged & 1), len(flagged))
        return cls(
            (flagged >> 1).astype(np.int64), offsets // _TOKEN_BYTES, group_offsets
        )

    def weighted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate ids within long groups and return the ids, weights and group offsets.

        Two tokenizers can stay misaligned through an entire run of one repeated character. Such a
        group would produce a quadratic number of links, but has few distinct ids.
        """
        sizes = np.diff(self.groups)
        weights = np.ones(len(self.ids), np.int64)
        long_groups = np.flatnonzero(sizes > _LONG_GROUP_THRESHOLD)
        if not len(long_groups):
            return self.ids, weights, self.groups
        group_idx = long_groups[segment_ids(sizes[long_groups])]
        token_idx = self.groups[group_idx] + segment_positions(sizes[long_groups])
        keys = group_idx << _ID_BITS | self.ids[token_idx]
        _, first_idx, counts = np.unique(keys, return_index=True, return_counts=True)
        weights[token_idx] = 0
        weights[token_idx[first_idx]] = counts
        keep_idx = np.flatnonzero(weights)
        return (
            self.ids[keep_idx],
            weights[keep_idx],
            np.searchsorted(keep_idx, self.groups),
        )


class Alignment:
    """The aligned tokens and groups for a batch of texts."""

    def __init__(self, a: Side, b: Side):
        self.a, self.b = a, b
        #: Text boundaries, as group indices.
        self.texts = np.searchsorted(a.groups, a.texts)

    @classmethod
    def of_texts(cls, texts: pa.Array, encoders: list[Encoder]) -> "Alignment":
        """Encode and align the texts; any that fail to round-trip on either side get no tokens."""
        encoded = []
        is_valid = pc.binary_length(texts).to_numpy() > len(b" ")
        for encoder in encoders:
            ids, text_offsets = encoder.encode(texts)
            data, token_offsets = flatten_bytes(encoder.spellings.take(ids))
            decoded = unflatten_bytes(data, token_offsets[text_offsets])
            is_valid &= pc.equal(decoded, texts).to_numpy(zero_copy_only=False)
            encoded.append((ids, np.diff(token_offsets), np.diff(text_offsets)))
        tokens, ends = [], []
        for ids, lengths, counts in encoded:
            mask = slice(None) if is_valid.all() else np.repeat(is_valid, counts)
            tokens.append(
                (ids[mask].astype(np.int64), sizes_to_offsets(counts * is_valid))
            )
            ends.append(np.cumsum(lengths[mask]))
        return cls(
            *(
                Side(*side, groups)
                for side, groups in zip(tokens, find_group_bounds(*ends))
            )
        )

    @cached_property
    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The packed id pairs, the link count of each, and each text's offsets into them."""
        (ids_a, weights_a, groups_a), (ids_b, weights_b, groups_b) = map(
            Side.weighted, self.sides
        )
        group_idx = segment_ids(np.diff(groups_a))
        fanout = np.diff(groups_b)[group_idx]
        a = segment_ids(fanout)
        offsets = sizes_to_offsets(fanout)
        b = (groups_b[group_idx] - offsets[:-1])[a] + np.arange(len(a))
        pairs = ids_a[a] << _ID_BITS | ids_b[b]
        return pairs, weights_a[a] * weights_b[b], offsets[groups_a[self.texts]]

    @property
    def sides(self) -> tuple[Side, Side]:
        return self.a, self.b

    def written(self, id_strs: pa.Array) -> pa.Array:
        """Format each text's groups as ``a1,a2|b1;a3|b2,b3``.

        ``id_strs`` maps each id to its decimal string followed by a comma.
        """
        a, b = self.sides
        bounds = np.column_stack(
            [a.groups[1:] + b.groups[:-1], a.groups[1:] + b.groups[1:]]
        )
        from_a = np.repeat(
            np.tile([True, False], len(bounds)), np.diff(bounds.ravel(), prepend=0)
        )
        ids = np.empty(len(from_a), np.int64)
        ids[from_a], ids[~from_a] = a.ids, b.ids
        data, token_offsets = flatten_bytes(id_strs.take(ids))
        data = data.copy()
        data[token_offsets[bounds] - 1] = ord("|"), ord(";")
        delimited = unflatten_bytes(data, token_offsets[a.texts + b.texts])
        return pc.binary_replace_slice(delimited, -1, 2**62, "").cast("string")


def align_tokens(
    docs: DataFrame, tokenizers: TokenizerPair = TokenizerPair()
) -> DataFrame:
    """Tokenize and align each row, returning ``doc_id`` and grouped ``tokens_a`` and ``tokens_b``.

    Each token is stored as three little-endian bytes: ``id << 1``, with the low bit set if it
    starts a group. Use :func:`unpack_tokens` to decode them.

    Special token strings are treated as plain text. A text gets no tokens if it is null or empty,
    or if either tokenizer fails to round-trip it byte for byte. Texts are never truncated, and
    duplicate rows and rows with a null id are processed like any other. Extra columns are ignored,
    and empty input produces empty output.
    """
    paths = vocabulary_path(tokenizers.a, BYTE_BPE), vocabulary_path(
        tokenizers.b, PIECE_BPE
    )
    loaders = [distribute_encoder(docs.sparkSession, path) for path in paths]

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = None
        for rows in split_batches(batches):
            encoders = encoders or [load() for load in loaders]
            if max(len(encoder.spellings) for encoder in encoders) > _ID_MASK:
                raise ValueError(f"a vocabulary has more than {_ID_MASK} ids")
            a, b = map(Side.packed, Alignment.of_texts(rows["text"], encoders).sides)
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "tokens_a": a, "tokens_b": b}
            )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(' ' || coalesce(text, '')) AS text"
    )
    return texts.mapInArrow(align_partition, _ALIGNMENT_SCHEMA)


def _map_alignments(
    aligned: DataFrame,
    func: Callable[[Iterator[tuple[pa.RecordBatch, Alignment]]], Iterator[dict]],
    schema: str,
    *extra_cols: str,
) -> DataFrame:
    """Stream each partition's chunks and alignments through ``func``, which yields column dicts."""

    def unpack(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
        for rows in (
            batch[span] for batch in batches for span in chunk_slices(batch["tokens_a"])
        ):
            yield rows, Alignment(
                Side.unpacked(rows["tokens_a"]), Side.unpacked(rows["tokens_b"])
            )

    tokens = aligned.select("doc_id", "tokens_a", "tokens_b", *extra_cols)
    return tokens.mapInArrow(
        lambda batches: map(pa.record_batch, func(unpack(batches))), schema
    )


def unpack_tokens(aligned: DataFrame) -> DataFrame:
    """Unpack each aligned row into ``doc_id``, ``ids_a``, ``ids_b`` and each side's group sizes."""

    def unpack_partition(
        chunks: Iterator[tuple[pa.RecordBatch, Alignment]],
    ) -> Iterator[dict]:
        def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(offsets, values.astype(np.int32))

        for rows, alignment in chunks:
            yield {
                "doc_id": rows["doc_id"],
                "ids_a": to_list_array(alignment.a.texts, alignment.a.ids),
                "ids_b": to_list_array(alignment.b.texts, alignment.b.ids),
                "group_sizes_a": to_list_array(
                    alignment.texts, np.diff(alignment.a.groups)
                ),
                "group_sizes_b": to_list_array(
                    alignment.texts, np.diff(alignment.b.groups)
                ),
            }

    return _map_alignments(aligned, unpack_partition, _TOKEN_LIST_SCHEMA)


def count_links(aligned: DataFrame) -> DataFrame:
    """Return a materialized table of linked ``id_a, id_b`` pairs and their document frequency.

    ``n_docs`` counts the rows that contain the pair. A pair is ``best`` if no other pair with the
    same ``id_a`` has a higher count. The best pairs map one vocabulary to the other.
    """

    def count_partition(
        chunks: Iterator[tuple[pa.RecordBatch, Alignment]],
    ) -> Iterator[dict]:
        for _, alignment in chunks:
            pairs, _, offsets = alignment.links
            pair_doc_keys = np.sort(pairs << _ID_BITS | segment_ids(np.diff(offsets)))
            deduped = pair_doc_keys[np.diff(pair_doc_keys, prepend=-1) != 0] >> _ID_BITS
            run_starts = np.flatnonzero(np.diff(deduped, prepend=-1))
            yield {
                "pair": deduped[run_starts],
                "n_docs": np.diff(run_starts, append=len(deduped)),
            }

    partial_counts = _map_alignments(
        aligned, count_partition, "pair bigint, n_docs bigint"
    )
    counts = partial_counts.groupBy("pair").agg(F.expr("sum(n_docs) AS n_docs"))
    id_exprs = (
        f"int(shiftright(pair, {_ID_BITS})) AS id_a",
        f"int(pair & {_ID_MASK}) AS id_b",
    )
    # Each window partition is bounded by the size of the other vocabulary.
    best_expr = "n_docs = max(n_docs) OVER (PARTITION BY id_a) AS best"
    return materialize(
        counts.selectExpr(*id_exprs, "n_docs").selectExpr("*", best_expr)
    )


def _with_rare_totals(
    aligned: DataFrame, pair_counts: DataFrame, get_common_pairs: Callable[[], pd.Index]
) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` subtotals for the links whose pairs were not broadcast."""

    def extract_rare_links(
        chunks: Iterator[tuple[pa.RecordBatch, Alignment]],
    ) -> Iterator[dict]:
        common_pairs = get_common_pairs()
        for rows, alignment in chunks:
            pairs, weights, offsets = alignment.links
            is_rare = common_pairs.get_indexer(pairs) < 0
            links = {
                "row": segment_ids(np.diff(offsets)),
                "pair": pairs,
                "links": weights,
            }
            grouped = (
                pa.table(links)
                .filter(is_rare)
                .group_by(["row", "pair"], use_threads=False)
            )
            summed = grouped.aggregate([("links", "sum")])
            row, pair, total = (column.combine_chunks() for column in summed.columns)
            yield {"doc": rows["doc"].take(row), "pair": pair, "links": total}

    keyed = aligned.selectExpr(
        "*", "struct(doc_id, unhex(sha2(tokens_a, 256)) AS digest) AS doc"
    )
    schema = (
        f"doc {keyed.schema['doc'].dataType.simpleString()}, pair bigint, links bigint"
    )
    rare_links = materialize(
        _map_alignments(keyed, extract_rare_links, schema, "doc").distinct()
    )
    totals = materialize(
        salted_join(rare_links, pair_counts, ["pair"], spread_by="doc")
        .groupBy("doc")
        .agg(
            F.expr("sum(if(best, links, 0)) AS n_best"),
            F.expr("sum(links * n_docs) count_sum"),
        )
    )
    release(rare_links)
    return keyed.join(broadcast_if_small(totals), "doc", "left").fillna(
        0, ["n_best", "count_sum"]
    )


def score_alignments(
    aligned: DataFrame, counts: DataFrame, *, broadcast_pairs: int = BROADCAST_ROWS
) -> DataFrame:
    """Score how common each document's links are, using ``counts`` from :func:`count_links`.

    For each row, returns ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is best), ``count_sum`` (``n_docs`` summed over all
    links) and ``groups`` formatted as ``a1,a2|b1;a3|b2,b3``. Rows from :func:`align_tokens` are
    scored independently; those without tokens get zeros and ''. Pairs missing from ``counts``
    count as 0.

    The ``broadcast_pairs`` most frequent pairs are broadcast. Links for any remaining pairs are
    extracted in an extra pass and joined, which gives the same result.
    """
    keyed = counts.selectExpr(
        f"shiftleft(bigint(id_a), {_ID_BITS}) | id_b pair", "n_docs", "best"
    )
    fits = counts.count() <= broadcast_pairs
    top_n = (
        keyed if fits else keyed.orderBy(F.desc("n_docs")).limit(broadcast_pairs)
    ).toArrow()
    lookup = counts.sparkSession.sparkContext.broadcast(
        [col.to_numpy() for col in top_n.columns]
    )

    def get_common_pairs() -> pd.Index:
        return pd.Index(lookup.value[0])

    def score_partition(
        chunks: Iterator[tuple[pa.RecordBatch, Alignment]],
    ) -> Iterator[dict]:
        common_pairs = get_common_pairs()
        id_strs = pa.array([], pa.large_binary())
        n_docs, best = (np.append(values, 0) for values in lookup.value[1:])
        for rows, alignment in chunks:
            pairs, weights, offsets = alignment.links
            idx = common_pairs.get_indexer(pairs)
            n_links, n_best, count_sum = (
                np.diff(sizes_to_offsets(weights * value)[offsets])
                for value in (1, best[idx], n_docs[idx])
            )
            max_id = max(side.ids.max(initial=0) for side in alignment.sides)
            if max_id >= len(id_strs):
                id_strs = pa.array(
                    [b"%d," % n for n in range(2 * max_id + 1)], pa.large_binary()
                )
            yield {
                "doc_id": rows["doc_id"],
                "n_a": np.diff(alignment.a.texts),
                "n_b": np.diff(alignment.b.texts),
                "n_groups": np.diff(alignment.texts),
                "n_links": n_links,
                "n_best": n_best + rows["n_best"].to_numpy(),
                "count_sum": count_sum + rows["count_sum"].to_numpy(),
                "groups": alignment.written(id_strs),
            }

    tokens = aligned.select("doc_id", "tokens_a", "tokens_b")
    if fits:
        tokens = tokens.selectExpr("*", "0L AS n_best", "0L AS count_sum")
    else:
        tokens = _with_rare_totals(tokens, keyed, get_common_pairs)
    return _map_alignments(
        tokens, score_partition, _SCORE_SCHEMA, "n_best", "count_sum"
    )
