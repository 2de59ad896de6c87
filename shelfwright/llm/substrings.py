"""Exact substring deduplication across a corpus, using prefix doubling.

A window can be a duplicate only if both of its halves are. All short windows are therefore counted
first, then only the duplicated ones are doubled in length and counted again. Doubling stops when no
candidates remain or the target length is reached: a longer duplicate is the union of its windows.
The intermediate levels only prune candidates; the final level compares 128-bit hashes.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwright.llm.blocks import BLOCK_BYTES, DocumentBlock, BlockedCorpus
from shelfwright.llm.post import Post, message_schema, unpack_messages

# A false-positive candidate needs hash collisions on both halves, about one window in 400.
_PRUNING_BITS = 24
_FIRST_OCCURRENCE_DTYPES = {
    "high": np.uint64,
    "low": np.uint64,
    "doc_id": np.int64,
    "place": np.uint32,
}
_DUPLICATE_DTYPES = {"place": np.uint32}
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT_SCHEMA = """doc_id bigint, text binary, n_words bigint, n_removed bigint,
             removed array<struct<start: bigint, end: bigint>>"""


def _find_window_starts(block: DocumentBlock, length: int) -> np.ndarray:
    """Return the start positions of full-length windows in documents with a non-null id."""
    has_id = block.doc_ids.is_valid().to_numpy(zero_copy_only=False)
    return np.flatnonzero((block.words.room >= length) & has_id[block.words.text])


def _find_candidate_starts(block: DocumentBlock, length: int) -> np.ndarray:
    """Return the starts of windows whose halves both repeated at the previous level, if any."""
    if block.answers is None:
        return _find_window_starts(block, length)
    if not len(block.answers):
        return np.empty(0, np.int64)
    is_repeated = block.occurrences(block.words.windows((length + 1) // 2)) > 1
    starts = _find_window_starts(block, length)
    return starts[is_repeated[starts] & is_repeated[starts + length // 2]]


def _hashes_at(
    block: DocumentBlock, starts: np.ndarray, length: int, lane: int = 0
) -> np.ndarray:
    return (
        block.words.windows(length, lane)[starts]
        if len(starts)
        else np.empty(0, np.uint64)
    )


def _candidate_hashes(block: DocumentBlock, length: int) -> np.ndarray:
    return _hashes_at(block, _find_candidate_starts(block, length), length)


def _is_duplicate_hash(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return pd.DataFrame({"high": high, "low": low}).duplicated().to_numpy()


def _find_first_occurrences(block: DocumentBlock, length: int) -> pa.Table:
    """Return each distinct candidate's first occurrence in the block, packed by hash bucket."""
    starts = _find_candidate_starts(block, length)
    high, low = (_hashes_at(block, starts, length, lane) for lane in (0, 1))
    first_idx = np.flatnonzero(~_is_duplicate_hash(high, low))
    first_idx = first_idx[np.argsort(block.bucket_of(high[first_idx]), kind="stable")]
    high, low, starts = (
        high[first_idx],
        low[first_idx],
        starts[first_idx].astype(np.uint32),
    )
    doc_ids = block.doc_ids.fill_null(0).to_numpy()[block.words.text[starts]]
    buckets = block.bucket_of(high)
    return block.post.pack(
        block.number, buckets, high=high, low=low, doc_id=doc_ids, place=starts
    )


def _find_cross_block_duplicates(first_occurrences: DataFrame, post: Post) -> DataFrame:
    """Return each block's first occurrences that appear in an earlier document of another block."""

    def find_duplicates(bucket: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
        block_ids, high, low, doc_ids, starts = unpack_messages(
            messages, **_FIRST_OCCURRENCE_DTYPES
        )
        doc_order = np.argsort(doc_ids)
        duplicate_idx = np.sort(
            doc_order[_is_duplicate_hash(high[doc_order], low[doc_order])]
        )
        return post.pack(
            bucket[0].as_py(), block_ids[duplicate_idx], place=starts[duplicate_idx]
        )

    buckets = post.deliver(first_occurrences, _FIRST_OCCURRENCE_DTYPES).groupBy(
        "receiver"
    )
    return post.deliver(
        buckets.applyInArrow(find_duplicates, message_schema(_DUPLICATE_DTYPES)),
        _DUPLICATE_DTYPES,
    )


def _cut(block: DocumentBlock, length: int) -> pa.Table:
    """Remove windows that occur earlier in this block or, per ``block.answers``, in another."""
    words = block.words
    starts = _find_window_starts(block, length)
    is_local_duplicate = _is_duplicate_hash(
        *(_hashes_at(block, starts, length, lane) for lane in (0, 1))
    )
    duplicate_starts = np.sort(
        np.concatenate(
            [
                starts[is_local_duplicate],
                unpack_messages(block.answers, place=np.uint32)[1],
            ]
        )
    )
    is_new_span = (np.diff(duplicate_starts) > length) | (
        np.diff(words.text[duplicate_starts]) > 0
    )
    spans = [[] for _ in block.texts]
    for run in filter(len, np.split(duplicate_starts, np.flatnonzero(is_new_span) + 1)):
        row = words.text[run[0]]
        spans[row].append(
            (run[0] - words.bounds[row], run[-1] + length - words.bounds[row])
        )

    def remove_spans(row: int, text: bytes) -> bytes:
        offsets = np.append(
            words.offset[words.bounds[row] : words.bounds[row + 1]], len(text)
        )
        boundaries = [0, *offsets[np.ravel(spans[row])], len(text)]
        return b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    texts = [
        remove_spans(row, text) if spans[row] else text
        for row, text in enumerate(block.texts)
    ]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "text": pa.array(texts, pa.binary()),
            "n_words": np.diff(words.bounds),
            "n_removed": pa.array(
                [sum(end - start for start, end in doc_spans) for doc_spans in spans],
                pa.int64(),
            ),
            "removed": pa.array(spans, pa.list_(_SPAN_TYPE)),
        }
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    *,
    shortest: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a lower ``doc_id``, or at a lower position in the same one.
    Words are split on ASCII whitespace and compared without normalisation; all windows are
    evaluated against the original input. Doubling starts from at least ``shortest`` words.

    Returns, for each row, ``doc_id``, the remaining ``text``, the input's ``n_words``,
    ``n_removed`` and the ``removed`` word ranges (zero-based, end-exclusive). Whitespace following
    a removed word is also removed. Other columns are ignored.

    Null text is returned as an empty string, and text shorter than a window is unchanged. Rows with
    the same id are ordered by text, so duplicate rows are deduplicated against the first one. Rows
    with a null id cannot be ordered: they are left intact and cause no removals from other rows.
    """
    if window < 1 or shortest < 1:
        raise ValueError("window and shortest must be at least 1")
    lengths = [window]
    while lengths[0] > (half := (lengths[0] + 1) // 2) >= shortest:
        lengths.insert(0, half)

    blocks = BlockedCorpus(docs, block_bytes, _PRUNING_BITS)
    repeat_counts = None
    for length in lengths[:-1]:
        repeat_counts = blocks.count(
            partial(_candidate_hashes, length=length), repeat_counts, up_to=2
        )
    first_occurrences = blocks.apply(
        partial(_find_first_occurrences, length=window),
        message_schema(_FIRST_OCCURRENCE_DTYPES),
        repeat_counts,
    )
    duplicates = _find_cross_block_duplicates(first_occurrences, blocks.post)
    result = blocks.apply(partial(_cut, length=window), _RESULT_SCHEMA, duplicates)
    return result.withColumn("text", result["text"].cast("string"))
