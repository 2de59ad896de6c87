"""Count word n-grams across a corpus without creating a row per n-gram.

Documents are partitioned into blocks of a few MB. Each block hashes its n-grams and sends each
distinct hash once, batched by destination bucket. Each bucket sums the counts and returns the
totals to the blocks, which rehash their text to look them up. Even a passage found in a third of
all documents is therefore sent only once per block, and an n-gram costs about four shuffle bytes.

All passes of a query reuse the same shuffle of the text. Blocks depend only on their rows, so a
lost task is recomputed deterministically.
"""

from collections.abc import Callable
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelfwright.llm.post import Post, message_schema, unpack_messages
from shelfwright.scaling.sizes import get_shuffle_partitions

# A task needs about 30 times this much memory.
BLOCK_BYTES = 4 << 20

_ROW_BYTES = 32
_COUNT_DTYPES = {"key": np.uint32, "count": np.uint32}
_HALF_BITS = np.uint64(32)


class TokenizedTexts:
    """UTF-8 texts split on ASCII whitespace, with words indexed consecutively across all texts."""

    def __init__(self, texts: list[bytes]):
        joined = np.frombuffer(b" ".join(texts), np.uint8)
        in_word = (joined != ord(" ")) & ((joined < ord("\t")) | (joined > ord("\r")))
        edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])

        #: Index of each text's first word, followed by the total word count.
        self.bounds = np.searchsorted(starts, text_starts)
        #: Per word: text index, byte offset in that text, and words remaining in it (inclusive).
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.offset = starts - text_starts[self.text]
        self.room = self.bounds[self.text + 1] - np.arange(len(starts))

        buffers = [np.concatenate([[0], np.cumsum(ends - starts)]), joined[in_word]]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
        ).dictionary_encode()
        digests = b"".join(
            map(xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False))
        )
        self._vocabulary = np.frombuffer(digests, np.uint64).reshape(-1, 2)
        #: Dictionary code of each word; two words share a code if and only if they are equal.
        self.codes = encoded.indices.to_numpy()

    def windows(self, length: int, lane: int = 0) -> np.ndarray:
        """Return a 64-bit hash of the n-gram of ``length`` words starting at each word.

        Lanes 0 and 1 give independent hashes. Each n-gram is hashed recursively from its two
        halves. The hash is not valid where ``room`` is less than ``length``.
        """
        if length == 1:
            return self._vocabulary[:, lane][self.codes]
        half_hashes = self.windows((length + 1) // 2, lane)
        mixed = half_hashes * np.uint64(0x9E3779B97F4A7C15) + np.roll(
            half_hashes, -(length // 2)
        )
        mixed ^= mixed >> _HALF_BITS
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> _HALF_BITS)


class DocumentBlock:
    """One block's documents, sorted by id and then text, and the responses from the buckets."""

    def __init__(
        self,
        number: int,
        router: Post,
        key_bits: int,
        rows: pa.Table,
        responses: pa.Table | None,
    ):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = number
        self.post = router
        self._key_mask = np.uint64(2**key_bits - 1)
        self.doc_ids = rows["doc_id"].combine_chunks()
        self.texts = rows["text"].to_pylist()
        self.answers = responses

    @cached_property
    def words(self) -> TokenizedTexts:
        return TokenizedTexts(self.texts)

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the destination bucket for each hash."""
        return (hashes >> _HALF_BITS) * np.uint64(self.post.nodes) >> _HALF_BITS

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return self.bucket_of(hashes) << _HALF_BITS | hashes & self._key_mask

    def report(self, hashes: np.ndarray) -> pa.Table:
        """Count the hashes locally and pack the partial counts into messages for the buckets."""
        slots, counts = np.unique(self._slots(hashes), return_counts=True)
        fields = {"key": slots.astype(np.uint32), "count": counts.astype(np.uint32)}
        return self.post.pack(self.number, slots >> _HALF_BITS, **fields)

    def occurrences(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the corpus-wide count of each hash that this block reported.

        Hashes are identified by their bucket plus ``key_bits`` bits, so collisions can only
        overcount, and all blocks see the same count. About one count in 5,000 is too high with
        32 bits, and one in 20 with 24 bits.
        """
        buckets, keys, counts = unpack_messages(self.answers, **_COUNT_DTYPES)
        repeated = np.append(
            buckets.astype(np.uint64) << _HALF_BITS | keys, ~np.uint64(0)
        )
        slots = self._slots(hashes)
        idx = np.searchsorted(repeated, slots)
        return np.where(
            repeated[idx] == slots, np.append(counts, np.uint32(1))[idx], np.uint32(1)
        )


class BlockedCorpus:
    """A corpus partitioned into blocks of about ``block_bytes``; rows with equal ids share a block.

    Counting shuffles ``key_bits`` bits of each hash. A bucket receives as many hashes as a block
    contains, so the collision rate for a given key width is independent of corpus size.
    """

    def __init__(
        self, docs: DataFrame, block_bytes: int = BLOCK_BYTES, key_bits: int = 32
    ):
        if not 1 <= key_bits <= 32:
            raise ValueError("a key has from 1 to 32 bits")
        self._key_bits = key_bits
        texts = docs.selectExpr(
            "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS text"
        )
        size = texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
        #: Routes messages between the blocks and an equal number of buckets.
        self.post = Post.between(
            max(ceil(size / block_bytes), get_shuffle_partitions(docs.sparkSession))
        )
        block_id = f"int(pmod(xxhash64(doc_id, if(doc_id IS NULL, text, NULL)), {self.post.nodes}))"
        self._rows = texts.selectExpr(block_id, "doc_id", "text")

    def apply(
        self,
        func: Callable[[DocumentBlock], pa.Table],
        schema: str,
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block, cogrouped with any ``responses`` addressed to it."""
        router, key_bits = self.post, self._key_bits

        def map_group(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            return func(DocumentBlock(key[0].as_py(), router, key_bits, rows, None))

        def map_cogroup(
            key: tuple[pa.Scalar, ...], rows: pa.Table, messages: pa.Table
        ) -> pa.Table:
            return func(DocumentBlock(key[0].as_py(), router, key_bits, rows, messages))

        # Re-alias the columns to avoid ambiguity, since the responses derive from the same rows.
        blocks = self._rows.toDF("block", "doc_id", "text").groupBy("block")
        if responses is None:
            return blocks.applyInArrow(map_group, schema)
        return blocks.cogroup(responses.groupBy("receiver")).applyInArrow(
            map_cogroup, schema
        )

    def count(
        self,
        get_hashes: Callable[[DocumentBlock], np.ndarray],
        responses: DataFrame | None = None,
        *,
        up_to: int = 2**32 - 1,
    ) -> DataFrame:
        """Count hashes corpus-wide, capped at ``up_to``, for :meth:`DocumentBlock.occurrences`."""
        router = self.post
        schema = message_schema(_COUNT_DTYPES)

        def sum_counts(bucket: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
            blocks, keys, counts = unpack_messages(messages, **_COUNT_DTYPES)
            key_idx = np.unique(keys, return_inverse=True)[1]
            totals = np.minimum(np.bincount(key_idx, counts), up_to).astype(np.uint32)[
                key_idx
            ]
            is_dup = totals > 1
            return router.pack(
                bucket[0].as_py(),
                blocks[is_dup],
                key=keys[is_dup],
                count=totals[is_dup],
            )

        partials = self.apply(
            lambda block: block.report(get_hashes(block)), schema, responses
        )
        totals = (
            router.deliver(partials, _COUNT_DTYPES)
            .groupBy("receiver")
            .applyInArrow(sum_counts, schema)
        )
        return router.deliver(totals, _COUNT_DTYPES)
