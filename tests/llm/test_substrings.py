"""Test substring deduplication against a brute-force sliding-window reference."""

from random import Random

import pytest

from shelfwright.llm import queries, substrings
from shelfwright.llm.statements import REPEATED_PASSAGES_SQL
from shelfwright.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    joined,
    generate_words,
    run_duckdb_query,
)
from tests.support import assert_same_rows, collect_rows


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] or 0, (row[1] or "").encode())
    ):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        retained_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results.append(
            (str(doc_id), len(words), sorted(removed_positions), retained_words)
        )
    return sorted(results)


@pytest.mark.parametrize("window, shortest", [(20, 5), (13, 1), (1, 5)])
def test_removes_duplicate_windows_after_first_occurrence(spark, window, shortest):
    rng = Random(1)
    passage = generate_words(0, 45)
    long_passage = generate_words(1, 60_000)
    rows = [
        (
            doc_id,
            joined(
                generate_words(doc_id, doc_id % 9),
                passage[doc_id % 30 :],
                generate_words(-doc_id, 3),
            ),
        )
        for doc_id in range(2, 70)
    ]
    rows += [
        (doc_id, joined(rng.choices("ab", [9, 1], k=doc_id - 70)))
        for doc_id in range(70, 130)
    ]
    rows += [
        (-5, joined(passage[:19])),
        (200, joined(long_passage, long_passage[100:900])),
        (201, joined(long_passage)),
    ]
    rows += [
        (300, None),
        (301, ""),
        (302, " \t\v\n"),
        (None, joined(passage)),
        (None, None),
    ]
    rows += [(303, joined(generate_words(303, 25), "é\u00a0日本"))] * 2 + [
        (303, joined("A", generate_words(303, 30)))
    ]
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, rows), window, shortest=shortest, block_bytes=50_000
    )
    actual = []
    for row in collect_rows(deduplicated_df):
        removed_positions = [
            i for span in row["removed"] for i in range(span["start"], span["end"])
        ]
        assert row["n_removed"] == len(removed_positions)
        actual.append(
            (
                str(row["doc_id"]),
                row["n_words"],
                removed_positions,
                row["text"].encode().split(),
            )
        )
    assert sorted(actual) == reference_substring_dedup(rows, window)


@pytest.mark.parametrize("bits", [1, 9])
def test_pruning_hash_collisions_do_not_affect_results(spark, monkeypatch, bits):
    monkeypatch.setattr(substrings, "_PRUNING_BITS", bits)
    passage = generate_words(0, 45)
    rows = [
        (
            doc_id,
            joined(
                generate_words(doc_id, 60),
                passage[doc_id % 35 :],
                generate_words(-doc_id, 9),
            ),
        )
        for doc_id in range(1, 80)
    ]
    results = collect_rows(remove_repeated_passages(make_documents_df(spark, rows)))
    actual = {str(row["doc_id"]): row["text"].encode().split() for row in results}
    assert actual == {
        doc_id: words for doc_id, _, _, words in reference_substring_dedup(rows, 20)
    }


def test_preserves_remaining_whitespace_and_is_case_sensitive(spark):
    rows = [(1, "a b c"), (2, "x\n\na  b\tc y\nz"), (3, "A b c")]
    results = collect_by_doc_id(
        remove_repeated_passages(make_documents_df(spark, rows), 3)
    )
    assert [results[doc_id]["text"] for doc_id in (1, 2, 3)] == [
        "a b c",
        "x\n\ny\nz",
        "A b c",
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, joined(generate_words(2, 50)))]],
    ids=["empty", "unique"],
)
def test_removes_nothing_without_duplicate_candidates(spark, rows):
    results = collect_rows(remove_repeated_passages(make_documents_df(spark, rows)))
    assert [row["n_removed"] for row in results] == [0] * len(rows)


def test_query_matches_reference_sql(spark, crawl):
    result_df = queries.repeated_passages(spark, crawl.dir)
    assert_same_rows(result_df, run_duckdb_query(crawl, REPEATED_PASSAGES_SQL))
