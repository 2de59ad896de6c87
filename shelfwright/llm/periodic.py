"""Detect and collapse periodic runs: spans in which a word sequence repeats consecutively.

Every run has a period that is the longest Lyndon word starting at its position, under one of two
opposite word orderings (Bannai et al., "The Runs Theorem", 2017). The grouping phase of Baier's
suffix sorting algorithm (CPM 2016) computes those longest Lyndon words without sorting suffixes.
Each is then extended in both directions while the text matches itself shifted by one period.

Each text is processed within a single task, so no shuffle is needed.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfwright.llm.batches import chunk_slices
from shelfwright.llm.blocks import TokenizedTexts
from shelfwright.llm.columns import (
    restore_passthrough_columns,
    rename_passthrough_columns,
)

_RESULT_SCHEMA = """n_words bigint, n_dropped bigint, collapsed binary,
            runs array<struct<start: bigint, length: bigint, period: bigint>>"""
_PRUNING_PASSES = 3


class PeriodicRun(NamedTuple):
    start: int
    length: int
    period: int


@dataclass(frozen=True)
class RunThresholds:
    """Minimum length (``min_words``) and period repetitions (``min_repeats``) for a run."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("a run holds its period at least twice")


def compute_lyndon_array(ranks: list[int]) -> list[int]:
    """Return the length of the longest Lyndon word at each position of the zero-based ``ranks``.

    Positions are grouped by the Lyndon word known to start there, initially a single symbol, and
    groups are finalized in descending order. A finalized position's word is appended to that of the
    nearest pending position to its left, which then moves to a new group just above its old one.
    """
    n_symbols = max(ranks, default=-1) + 1
    members = [[] for _ in range(n_symbols + 1)]
    for pos, rank in enumerate(ranks):
        members[rank].append(pos)
    prev_group = list(range(-1, n_symbols))
    next_group = list(range(1, n_symbols + 2))
    group_ids = list(ranks)
    lengths = [1] * len(ranks)
    prev_pending = list(range(-1, len(ranks)))

    group = n_symbols
    while (group := prev_group[group]) >= 0:
        child_counts = {}
        for pos in members[group]:
            if group_ids[pos] == group:
                parent = prev_pending[pos + lengths[pos]] = prev_pending[pos]
                if parent >= 0:
                    lengths[parent] += lengths[pos]
                    child_counts[parent] = child_counts.get(parent, 0) + 1
        members[group] = None
        subgroups = defaultdict(list)
        for parent, n_children in child_counts.items():
            subgroups[-n_children, group_ids[parent]].append(parent)
        # Positions extended by more words are moved first, so they end up in higher groups.
        for (_, old_group), positions in sorted(subgroups.items()):
            new_group = len(members)
            members.append(positions)
            prev_group.append(old_group)
            next_group.append(next_group[old_group])
            prev_group[next_group[old_group]] = new_group
            next_group[old_group] = new_group
            for pos in positions:
                group_ids[pos] = new_group
    return lengths


def _longest_common_extension(symbols: np.ndarray, first: int, second: int) -> int:
    """Return the common prefix length of two suffixes, comparing exponentially growing chunks."""
    n_matched, width = 0, 16
    while len(chunk := symbols[second + n_matched : second + n_matched + width]):
        mismatches = (
            chunk != symbols[first + n_matched : first + n_matched + len(chunk)]
        )
        if mismatches[idx := int(mismatches.argmax())]:
            return n_matched + idx
        n_matched = n_matched + len(chunk)
        width = 4 * width
    return n_matched


def find_runs(
    symbols: np.ndarray, thresholds: RunThresholds = RunThresholds()
) -> list[PeriodicRun]:
    """Return all qualifying runs in a numeric sequence, sorted by start and then period."""
    ranks = np.unique(symbols, return_inverse=True)[1]
    size = len(ranks)
    reversed_ranks = ranks[::-1]
    runs = set()
    for order in (ranks, ranks.max(initial=0) - ranks):
        lengths = np.array([*compute_lyndon_array(order.tolist()), 0])
        # A run with k repeats contains at least k - 1 consecutive complete Lyndon words.
        roots = np.arange(size)
        for repeat in range(1, thresholds.min_repeats - 1):
            roots = roots[lengths[roots + repeat * lengths[roots]] == lengths[roots]]
        end_by_period = {}
        for root, period in zip(roots.tolist(), lengths[roots].tolist()):
            if root + period > end_by_period.get(period, 0):
                start = root - _longest_common_extension(
                    reversed_ranks, size - root - period, size - root
                )
                end = (
                    root
                    + period
                    + _longest_common_extension(ranks, root, root + period)
                )
                end_by_period[period] = end
                if end - start >= max(
                    thresholds.min_words, thresholds.min_repeats * period
                ):
                    runs.add(PeriodicRun(start, end - start, period))
    return sorted(runs, key=lambda run: (run.start, run.period))


def _find_candidate_ranges(
    words: TokenizedTexts, thresholds: RunThresholds
) -> Iterator[tuple[int, int]]:
    """Return disjoint word ranges such that every run is contained in one of them.

    Each bigram in a run occurs at least ``min_repeats - 1`` times, so a text can be split at any
    less frequent bigram, and the same applies to the resulting segments. Bigrams are counted by
    hash; a collision only causes a missed split.
    """
    positions = np.flatnonzero(words.room > 1)
    bigram_hashes = words.windows(2)
    segment_ids = words.text[positions]
    for _ in range(_PRUNING_PASSES):
        bigram_ids = pd.factorize(
            bigram_hashes[positions] + segment_ids.astype(np.uint64)
        )[0]
        positions = positions[
            np.bincount(bigram_ids)[bigram_ids] >= thresholds.min_repeats - 1
        ]
        segment_ids = np.cumsum(np.diff(positions, prepend=-2) > 1)
    _, first_indices, n_bigrams = np.unique(
        segment_ids, return_index=True, return_counts=True
    )
    starts = positions[first_indices]
    is_long_enough = n_bigrams + 1 >= thresholds.min_words
    return zip(
        starts[is_long_enough].tolist(),
        (starts + n_bigrams + 1)[is_long_enough].tolist(),
    )


def _collapse_text(
    text: bytes, offsets: np.ndarray, runs: list[PeriodicRun]
) -> tuple[int, bytes]:
    """Drop the words after each run's first period; return their count and the remaining text."""
    drop_mask = np.zeros(len(offsets), bool)
    for start, length, period in runs:
        drop_mask[start + period : start + length] = True
    edges = np.flatnonzero(np.diff(drop_mask, prepend=False, append=False))
    bounds = [0, *np.append(offsets, len(text))[edges], len(text)]
    return int(drop_mask.sum()), b"".join(
        text[a:b] for a, b in zip(bounds[::2], bounds[1::2])
    )


def _analyze_texts(texts: list[bytes], thresholds: RunThresholds) -> Iterator[tuple]:
    """Yield a ``_RESULT_SCHEMA`` tuple per text, with null ``collapsed`` if it has no runs."""
    words = TokenizedTexts(texts)
    runs = defaultdict(list)
    for start, end in _find_candidate_ranges(words, thresholds):
        row = words.text[start]
        range_offset = start - words.bounds[row]
        for run in find_runs(words.codes[start:end], thresholds):
            runs[row].append(run._replace(start=range_offset + run.start))
    for row, text in enumerate(texts):
        offsets = words.offset[words.bounds[row] : words.bounds[row + 1]]
        collapsed = (
            _collapse_text(text, offsets, runs[row]) if row in runs else (0, None)
        )
        yield len(offsets), *collapsed, runs.get(row, [])


def collapse_runs(
    docs_df: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Collapse every periodic run in ``text`` to its first period.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of
    words, and its period is the smallest distance at which it repeats. Runs may overlap or nest.
    A word is dropped, along with its trailing whitespace, if it falls after the first period of
    any input run that contains it.

    Adds ``n_words`` (of the input), ``n_dropped`` and ``runs``. Each run has a ``start`` (zero-based
    word index), ``length`` and ``period``; runs are sorted by start and then period. Each row's full
    text is processed independently, regardless of ids or duplicates. Texts without runs, including
    null and empty ones, are unchanged. Other columns pass through; empty input gives empty output.
    """
    result_type = StructType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def analyze_batch(texts: pa.Array) -> pa.Array:
        chunks = (
            _analyze_texts(texts[span].to_pylist(), thresholds)
            for span in chunk_slices(texts)
        )
        return pa.array([row for chunk in chunks for row in chunk], arrow_type)

    result_col = analyze_batch(F.expr("binary(coalesce(text, ''))"))
    df = rename_passthrough_columns(docs_df, "text").withColumn("found", result_col)
    collapsed_df = df.select("*", "found.*").withColumn(
        "text", F.expr("coalesce(string(collapsed), text)")
    )
    return restore_passthrough_columns(
        collapsed_df, docs_df, "n_words", "n_dropped", "runs"
    )
