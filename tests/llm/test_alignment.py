"""Test token alignment against a reference implementation that intersects token end offsets."""

from collections import Counter
from hashlib import sha256
from itertools import accumulate, product
from random import Random

import numpy as np
import pytest

from shelfwright.llm import queries
from shelfwright.llm.alignment import (
    Side,
    align_tokens,
    count_links,
    find_group_bounds,
    unpack_tokens,
    score_alignments,
)
from shelfwright.storage import materialize
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    joined,
    generate_words,
)
from tests.llm.tokens import (
    make_edge_case_texts,
    encode_byte_level,
    byte_tokenizer,
    needs_vocabularies,
    piece_ids,
    piece_model,
)
from tests.support import as_on_large_data, assert_same_rows, collect_rows

pytestmark = needs_vocabularies

_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
EDGE_CASE_ROWS = [
    *enumerate(
        [None, "", " ", "a▁b", "日本語の文章" * 900, "=" * 999, "ab" * 700, "a" * 3001]
    ),
    *enumerate(make_edge_case_texts(200), 10),
    *[
        (8, "a repeated row"),
        (8, "a repeated row"),
        (8, "its namesake"),
        (None, "no id"),
    ],
    (9, joined(generate_words(1, 20_000))),
]


def reference_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    def piece_to_bytes(token_id: int) -> bytes:
        piece = piece_model().id_to_piece(token_id)
        is_byte = piece_model().is_byte(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if is_byte
            else piece.replace("▁", " ").encode()
        )

    if not text:
        return []
    ids = encode_byte_level(f" {text}"), piece_ids(text)
    byte_level_tokens = (
        bytes(map(_CHAR_TO_BYTE.get, byte_tokenizer().id_to_token(n))) for n in ids[0]
    )
    token_bytes = list(byte_level_tokens), list(map(piece_to_bytes, ids[1]))
    if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
        return []
    ends = [list(accumulate(map(len, tokens))) for tokens in token_bytes]
    shared_ends = set(ends[0]) & set(ends[1])
    sides = ([[]], [[]])
    for groups, side_ids, side_ends in zip(sides, ids, ends):
        for token_id, end in zip(side_ids, side_ends):
            groups[-1].append(token_id)
            if end in shared_ends:
                groups.append([])
    return list(zip(*sides))[:-1]


def reference_scores(rows: list[tuple]) -> list[dict]:
    aligned = [reference_groups(text) for _, text in rows]
    links_by_doc = [
        Counter(pair for a, b in groups for pair in product(a, b)) for groups in aligned
    ]
    doc_counts = Counter(pair for links in links_by_doc for pair in links)
    max_counts = Counter()
    for (a, _), count in doc_counts.items():
        max_counts[a] = max(max_counts[a], count)
    return [
        {
            "doc_id": doc_id,
            "n_a": sum(len(a) for a, _ in groups),
            "n_b": sum(len(b) for _, b in groups),
            "n_groups": len(groups),
            "n_links": links.total(),
            "n_best": sum(
                n
                for pair, n in links.items()
                if doc_counts[pair] == max_counts[pair[0]]
            ),
            "count_sum": sum(n * doc_counts[pair] for pair, n in links.items()),
            "groups": ";".join(
                "|".join(",".join(map(str, ids)) for ids in g) for g in groups
            ),
        }
        for (doc_id, _), groups, links in zip(rows, aligned, links_by_doc)
    ]


def compute_scores(spark, rows: list[tuple], **options):
    aligned_df = materialize(align_tokens(make_documents_df(spark, rows)))
    return score_alignments(aligned_df, count_links(aligned_df), **options)


def test_group_bounds_match_shared_end_offsets():
    rng = Random(5)
    for _ in range(300):
        size, noise = rng.choice([1, 5, 300, 3000]), rng.choice([0, 0.002, 0.1, 0.5, 1])
        a = {end for end in range(1, size) if rng.random() < 0.5}
        b = a ^ {end for end in range(1, size) if rng.random() < noise}
        ends = [np.array([*sorted(offsets), size]) for offsets in (a, b)]
        for offsets, bounds in zip(ends, find_group_bounds(*ends)):
            assert bounds[0] == 0 and offsets[bounds[1:] - 1].tolist() == [
                *sorted(a & b),
                size,
            ]


def test_group_bounds_exclude_single_mismatch_in_aligned_run():
    a, b = np.arange(2, 42, 2), np.arange(2, 42, 2)
    b[9] -= 1
    assert 10 not in find_group_bounds(a, b)[0]


@pytest.mark.parametrize(
    "ids, texts, groups",
    [
        ([0, 2**21 - 1, 255, 256, 65536], [0, 0, 3, 3, 5], [0, 1, 3, 5]),
        ([], [0, 0], [0]),
    ],
)
def test_packed_tokens_round_trip(ids, texts, groups):
    side = Side(*(np.array(values, np.int64) for values in (ids, texts, groups)))
    assert [array.tolist() for array in Side.unpacked(side.packed())] == [
        ids,
        texts,
        groups,
    ]


def test_edge_case_tokens_and_groups_match_reference(spark):
    rows = [row for row in EDGE_CASE_ROWS if row[0] != 8]
    actual = collect_by_doc_id(
        unpack_tokens(align_tokens(make_documents_df(spark, rows)))
    )
    for doc_id, text in rows:
        groups = reference_groups(text)
        for i, side in enumerate("ab"):
            assert actual[doc_id][f"ids_{side}"] == [
                n for group in groups for n in group[i]
            ]
            assert actual[doc_id][f"group_sizes_{side}"] == [
                len(group[i]) for group in groups
            ]


@pytest.mark.parametrize("broadcast_pairs", [0, 40, 1_000_000])
def test_scores_are_independent_of_broadcast_limit(spark, broadcast_pairs):
    with as_on_large_data(spark):
        scores_df = compute_scores(
            spark, EDGE_CASE_ROWS, broadcast_pairs=broadcast_pairs
        )
        assert_same_rows(scores_df, reference_scores(EDGE_CASE_ROWS))


def test_very_large_group_is_scored_without_exploding_links(spark):
    text = "B" + "o" * 300_000
    [row], groups = collect_rows(compute_scores(spark, [(1, text)])), reference_groups(
        text
    )
    assert (
        row["count_sum"]
        == row["n_links"]
        == sum(len(a) * len(b) for a, b in groups)
        > 10**9
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(
        unpack_tokens(align_tokens(make_documents_df(spark, [])))
    ) + collect_rows(compute_scores(spark, []))


def test_token_alignment_query_matches_reference(spark, crawl):
    expected = reference_scores(
        [(doc["doc_id"], doc["text"]) for doc in crawl["documents"]]
    )
    for row in expected:
        groups = row.pop("groups")
        row["groups_sha256"] = groups and sha256(groups.encode()).hexdigest()
    result_df = queries.token_alignment(spark, crawl.dir)
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)
