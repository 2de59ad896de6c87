"""Test sequence packing against exhaustive search and check that documents round-trip."""

import zlib
from collections import Counter
from itertools import accumulate, combinations
from math import ceil
from random import Random

import numpy as np
import pytest

from shelfwright.llm import queries
from shelfwright.llm.packing import (
    build_sequences,
    tokenize_and_split,
    pack_minimum_slack,
    pack_pieces,
    plan_sequences,
)
from tests.llm.corpus import (
    assert_passed_through,
    make_documents_df,
    joined,
    generate_words,
)
from tests.llm.tokens import make_edge_case_texts, encode_byte_level, needs_vocabularies
from tests.models import group_rows
from tests.support import as_on_large_data, assert_same_rows, collect_rows


def assert_gapless(rows: list[dict], capacity: int) -> int:
    """Assert that sequences have contiguous IDs and offsets and fit ``capacity``; return their count."""
    sequences = group_rows(sorted(rows, key=lambda row: row["offset"]), "sequence_id")
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        *offsets, total = accumulate((row["length"] for row in pieces), initial=0)
        assert [row["offset"] for row in pieces] == offsets and total <= capacity
    return len(sequences)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    slack_per_bin = []
    for length in sorted(lengths, reverse=True):
        if candidates := [slack for slack in slack_per_bin if slack >= length]:
            slack_per_bin[slack_per_bin.index(min(candidates))] -= length
        else:
            slack_per_bin.append(capacity - length)
    return len(slack_per_bin)


@pytest.mark.parametrize("around_longest", [False, True])
def test_each_sequence_minimizes_slack_over_remaining_pieces(around_longest):
    rng = Random(1)
    for _ in range(300):
        capacity = rng.randint(1, 40)
        remaining = sorted(
            rng.choices([rng.randint(1, capacity) for _ in range(5)], k=10)
        )
        plan = pack_minimum_slack(
            Counter(remaining), capacity, around_longest=around_longest
        )
        for pieces, repeats in plan:
            for _ in range(repeats):
                seed_length, candidates = (
                    (remaining[-1], remaining[:-1])
                    if around_longest
                    else (0, remaining)
                )
                sums = {
                    seed_length + sum(c)
                    for n in range(len(candidates) + 1)
                    for c in combinations(candidates, n)
                }
                assert sum(pieces.elements()) == max(
                    total for total in sums if total <= capacity
                )
                for length in pieces.elements():
                    remaining.remove(length)
        assert not remaining


def test_uses_fewer_sequences_than_best_fit_decreasing():
    rng = Random(2)
    lengths = [rng.randint(300, 900) for _ in range(1500)]
    n_sequences = sum(repeats for _, repeats in plan_sequences(Counter(lengths), 2048))
    assert (
        n_sequences
        <= ceil(sum(lengths) / 2048) + 1
        < best_fit_decreasing(lengths, 2048)
    )


def test_plan_size_does_not_grow_with_corpus_size():
    rng = Random(3)
    counts = {
        length: rng.randrange(10**10, 10**11) // length for length in range(1, 513)
    }
    plan = plan_sequences(counts, 512)
    packed_counts = Counter()
    for pieces, repeats in plan:
        packed_counts.update(
            {length: count * repeats for length, count in pieces.items()}
        )
    assert packed_counts == counts and len(plan) < 3 * 512


@needs_vocabularies
def test_edge_case_documents_round_trip_through_sequences(spark):
    rows = list(
        enumerate(
            [
                None,
                "",
                joined(generate_words(1, 30_000)),
                "x" * 20_000,
                *make_edge_case_texts(150),
            ]
        )
    )
    rows += [(-n, " a" * n) for n in (62, 63, 64, 127, 128)] + [(None, "no id")]
    packed_df = pack_pieces(
        tokenize_and_split(make_documents_df(spark, rows), 64, end_id=7), 64
    )
    assert_gapless(collect_rows(packed_df), 64)
    unpacked_pieces = []
    for sequence in collect_rows(build_sequences(packed_df)):
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert len(ids) == sequence["length"]
        unpacked_pieces += [
            {**p, "ids": ids[p["offset"] :][: p["length"]]} for p in sequence["pieces"]
        ]
    pieces_by_doc = group_rows(
        sorted(unpacked_pieces, key=lambda piece: piece["piece"]), "doc_id"
    )
    for doc_id, text in rows:
        ids = [token_id for piece in pieces_by_doc[doc_id] for token_id in piece["ids"]]
        assert ids == [*encode_byte_level(text or "", False), 7]
        assert all(piece["length"] == 64 for piece in pieces_by_doc[doc_id][1:])


def test_packs_duplicate_rows_and_skewed_lengths_regardless_of_partitioning(spark):
    rows = (
        [(1, "same")] * 200
        + [(n, "x" * (n % 10 + 1)) for n in range(100)]
        + [(None, "abc")]
    )
    pieces_df = make_documents_df(spark, rows).selectExpr(
        "*", "length(text) AS length", "0 AS offset"
    )
    packed = collect_rows(pack_pieces(pieces_df, 16))
    assert_passed_through(packed)
    assert len(packed) == len(rows)
    assert assert_gapless(packed, 16) == ceil(sum(len(text) for _, text in rows) / 16)
    with as_on_large_data(spark):
        assert_same_rows(pack_pieces(pieces_df.repartition(7), 16), packed)


@needs_vocabularies
def test_empty_input_returns_no_sequences(spark):
    assert not collect_rows(
        build_sequences(pack_pieces(tokenize_and_split(make_documents_df(spark, []))))
    )


@pytest.mark.parametrize("length", ["0", "17", "bigint(NULL)"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack_pieces(spark.sql(f"SELECT {length} AS length"), 16)


@needs_vocabularies
def test_packed_sequences_query_keeps_all_tokens_and_is_near_optimal(spark, crawl):
    result_df = queries.packed_sequences(spark, crawl.dir)
    expected = []
    for doc in crawl["documents"]:
        ids = np.array([*encode_byte_level(doc["text"] or "", False), 0], "<u4")
        for piece_index, end in enumerate(sorted(range(len(ids), 0, -2048))):
            piece_tokens = ids[max(end - 2048, 0) : end]
            span = {
                "piece": piece_index,
                "start": end - len(piece_tokens),
                "length": len(piece_tokens),
            }
            expected.append(
                {"doc_id": doc["doc_id"], **span, "ids_crc32": zlib.crc32(piece_tokens)}
            )
    assert_same_rows(result_df.select(*expected[0]), expected)
    min_sequences = ceil(sum(row["length"] for row in expected) / 2048)
    assert assert_gapless(collect_rows(result_df), 2048) <= 1.01 * min_sequences
