"""Test Lyndon arrays and run detection against brute-force reference implementations."""

from itertools import product
from random import Random

import numpy as np
import pytest

from shelfwright.llm.periodic import (
    RunThresholds,
    collapse_runs,
    compute_lyndon_array,
    find_runs,
)
from tests.llm.corpus import (
    assert_passed_through,
    collect_by_doc_id,
    make_documents_df,
    joined,
    generate_words,
)
from tests.support import collect_rows

RULES = [RunThresholds(), RunThresholds(2, 2), RunThresholds(9, 3)]


def reference_runs(
    words: list, thresholds: RunThresholds = RunThresholds()
) -> list[tuple[int, int, int]]:
    """Find runs by trying periods in ascending order, so each run gets its smallest period."""
    symbols = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // thresholds.min_repeats + 1):
        matches = symbols[period:] == symbols[:-period]
        edges = np.flatnonzero(np.diff(matches, prepend=False, append=False)).tolist()
        for start, end in zip(edges[::2], edges[1::2]):
            if end + period - start >= max(
                thresholds.min_words, thresholds.min_repeats * period
            ):
                periods.setdefault((start, end + period - start), period)
    return sorted(((*span, q) for span, q in periods.items()), key=lambda run: run[::2])


def reference_remove_runs(words: list, runs: list[tuple[int, int, int]]) -> list:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def generate_nested_repeats(rng: Random, depth: int = 3) -> list[str]:
    if not depth:
        return rng.choices(["a", "b", "A", "é", "a\xa0b"], k=rng.randint(1, 2))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (unit * 6)[: rng.randint(len(unit), 6 * len(unit))]


def test_lyndon_words_end_at_the_next_smaller_suffix():
    rng = Random(1)
    texts = [
        list(symbols) for size in range(9) for symbols in product(range(3), repeat=size)
    ]
    texts += [rng.choices(range(rng.randint(2, 5)), k=80) for _ in range(300)]
    for text in texts:
        positions = range(len(text) + 1)
        ends = (
            next(j for j in positions[i + 1 :] if text[j:] < text[i:])
            for i in positions[:-1]
        )
        assert compute_lyndon_array(text) == [
            end - start for start, end in enumerate(ends)
        ]


@pytest.mark.parametrize("rule", RULES)
def test_runs_match_reference_for_short_texts_and_fibonacci_word(rule):
    shorter, longer = [0], [0, 1]
    while len(longer) < 600:
        shorter, longer = longer, longer + shorter
    for text in [
        longer,
        *(bits for size in range(12) for bits in product((0, 1), repeat=size)),
    ]:
        assert find_runs(np.array(text, int), rule) == reference_runs(text, rule)


@pytest.mark.parametrize("rule", RULES)
def test_collapses_nested_and_overlapping_runs(spark, rule):
    rng = Random(2)
    texts = [
        generate_nested_repeats(rng)
        + generate_words(n, n % 5)
        + generate_nested_repeats(rng, 2)
        for n in range(200)
    ]
    results = collect_by_doc_id(
        collapse_runs(
            make_documents_df(spark, list(enumerate(map(joined, texts)))), rule
        )
    )
    for doc_id, words in enumerate(texts):
        row, runs = results[doc_id], reference_runs(words, rule)
        expected_words = reference_remove_runs(words, runs)
        assert [tuple(run.values()) for run in row["runs"]] == runs
        assert row["text"].rstrip(" ") == joined(expected_words)
        assert (row["n_words"], row["n_dropped"]) == (
            len(words),
            len(words) - len(expected_words),
        )


def test_handles_null_blank_and_duplicate_rows(spark):
    repetitive_text = " intro\n\nha ha\tha ha\r\nha ha  end\n"
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "ha " * 5),
        (5, repetitive_text),
        (5, repetitive_text),
        (None, repetitive_text),
    ]
    results = collect_rows(
        collapse_runs(
            make_documents_df(spark, rows).selectExpr("*", "1 AS runs", "2 found")
        )
    )
    assert_passed_through(results)
    assert len(results) == len(rows)
    for row in results:
        has_run = row["doc_id"] in (5, None)
        assert row["text"] == (
            " intro\n\nha end\n" if has_run else dict(rows)[row["doc_id"]]
        )
        assert row["runs"] == [{"start": 1, "length": 6, "period": 1}] * has_run
    assert not collect_rows(collapse_runs(make_documents_df(spark, [])))


def test_collapses_very_long_runs(spark):
    unit = generate_words(1, 30_000, common=[])
    results = collect_by_doc_id(
        collapse_runs(
            make_documents_df(spark, [(1, "a " * 600_000), (2, joined(unit * 5))])
        )
    )
    assert results[1]["runs"] == [{"start": 0, "length": 600_000, "period": 1}]
    assert results[2]["runs"] == [{"start": 0, "length": 150_000, "period": 30_000}]
    assert (results[1]["text"], results[2]["text"].split()) == ("a ", unit)
