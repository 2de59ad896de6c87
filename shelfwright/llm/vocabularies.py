"""Run publicly available tokenizers inside Spark tasks.

The vocabulary file is read on the driver and broadcast, so executors do not need a local copy.

Most tokenizers never merge a word with the space or punctuation after it. When the vocabulary file
guarantees this, texts are split at word boundaries and each distinct word is encoded once, which
produces the same ids several times faster. Other tokenizers encode whole texts.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property
from itertools import chain, compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfwright.functions.text import WHITE_SPACE
from shelfwright.llm.batches import sizes_to_offsets, unflatten_bytes, flatten_bytes

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
# Binary storage format of token ids.
ID_TYPE = np.dtype("<u4")

# The space marker in a SentencePiece vocabulary.
_PIECE_SPACE = "▁"
# A word boundary lies between an ASCII letter and one of these characters, or between a
# non-whitespace character and a space or line feed.
_PUNCTUATION = ",.:;!?"
_WORD_END = re.compile(
    f"[A-Za-z][{_PUNCTUATION}]|[^{WHITE_SPACE}{_PIECE_SPACE}][ \n{_PIECE_SPACE}]"
)
# A space followed by Latin, Greek or Cyrillic letters: one pre-token for a byte-level tokenizer.
_PLAIN_WORD = "^ [A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]{1,64}$"
# No piece contains this character, so it separates the model's dummy prefix space from the text.
_SENTINEL = chr(0xFFFF)
# A task clears its cache of encoded words once it reaches roughly this size.
_CACHE_BYTES = 96 << 20
_ENTRY_BYTES = 130


def vocabulary_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise the file ``default_name`` in ``$TOKENIZER_DIR``."""
    if path:
        return Path(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a vocabulary file, or set TOKENIZER_DIR to where {default_name} is"
        )
    return Path(os.environ["TOKENIZER_DIR"]) / default_name


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which words end in UTF-8 text."""
    before, after = data[:-1], data[1:]
    space_offsets = (
        np.flatnonzero(
            ((after == ord(" ")) | (after == ord("\n"))) & (before > ord(" "))
        )
        + 1
    )
    multibyte_idx = np.flatnonzero(data[space_offsets - 1] >= 0x80)
    whitespace_codes = [
        int.from_bytes(char.encode()) for char in WHITE_SPACE + _PIECE_SPACE
    ]
    last_three = data.take(
        space_offsets[multibyte_idx, None] - [3, 2, 1], mode="clip"
    ) @ [1 << 16, 1 << 8, 1]
    after_whitespace = np.isin(last_three, whitespace_codes) | np.isin(
        last_three & 0xFFFF, whitespace_codes
    )
    punct_idx = np.flatnonzero(
        np.logical_or.reduce([after == byte for byte in _PUNCTUATION.encode()])
    )
    after_letter = np.char.isalpha(before[punct_idx].view("S1"))
    return np.concatenate(
        [
            np.delete(space_offsets, multibyte_idx[after_whitespace]),
            punct_idx[after_letter] + 1,
        ]
    )


class Encoder(ABC):
    """Base class for tokenizers that encode arrays of texts."""

    def __init__(self, by_word: bool):
        self.by_word = by_word
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    @property
    @abstractmethod
    def spellings(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""

    @abstractmethod
    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        """Encode each text with the underlying tokenizer, without adding any tokens."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and each text's offsets into it.

        Invalid UTF-8 bytes are decoded as U+FFFD.
        """
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self.by_word:
            is_boundary[_find_word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, encoding and storing any cache misses."""
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        cached = pa.array(list(map(self._known.get, words)), pa.large_binary())
        is_miss = cached.is_null()
        misses = list(compress(words, is_miss.to_numpy(zero_copy_only=False).tolist()))
        encoded = (
            self._encode_each([word.decode(errors="replace") for word in misses])
            if misses
            else []
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        packed = unflatten_bytes(
            ids, sizes_to_offsets(list(map(len, encoded))) * ID_TYPE.itemsize
        )
        self._known.update(zip(misses, packed.to_numpy(zero_copy_only=False)))
        self._known_bytes += (
            sum(map(len, misses)) + ids.nbytes + len(misses) * _ENTRY_BYTES
        )
        return pc.replace_with_mask(cached, is_miss, packed)


class _JsonEncoder(Encoder):
    """Encoder backed by a Hugging Face ``tokenizers`` JSON file."""

    def __init__(self, content: bytes, special_as_text: bool):
        # Disable parallelism because each Spark task has a single core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = special_as_text
        config = json.loads(content)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        super().__init__(
            by_word=not config.get("normalizer")
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not any(
                token["rstrip"]
                or token["single_word"]
                or _WORD_END.search(token["content"])
                for token in config["added_tokens"]
            )
        )
        self._merger = self._merger_of_plain_words(config) if self.by_word else None

    def _merger_of_plain_words(self, config: dict) -> tiktoken.Encoding | None:
        """Build a ``tiktoken`` encoding if it is guaranteed to give plain words the same ids.

        ``tiktoken`` merges any adjacent pair that forms a vocabulary token, lowest id first,
        whereas the file lists BPE merges in order. The two agree if ids increase in merge order and
        every token encodes to itself: a token can then only be formed by its own merge pair.
        """
        model = config["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        added_tokens = (token["content"].strip() for token in config["added_tokens"])
        if "merges" not in model or any(map(model.get, unsupported_options)):
            return None
        if any(not content or content.isalpha() for content in added_tokens):
            return None
        vocab = model["vocab"]
        tokenize = self._tokenizer.model.tokenize
        base_tokens = [token for token in vocab if len(token) == 1]
        merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
        if len(base_tokens) != 256 or any(
            vocab[a] >= vocab[b] for a, b in pairwise(merged_tokens)
        ):
            return None
        if any(len(tokenize(token)) > 1 for token in merged_tokens):
            return None
        token_bytes = self.spellings.to_numpy(zero_copy_only=False)
        ranks = {
            token_bytes[vocab[token]]: vocab[token]
            for token in base_tokens + merged_tokens
        }
        return tiktoken.Encoding(
            "", pat_str=" [^ ]+", mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _opens_word(self) -> np.ndarray:
        return pc.starts_with(self.spellings, " ").to_numpy(zero_copy_only=False)

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Encode all plain words in one ``tiktoken`` call, which is faster than caching them."""
        if self._merger is None:
            return super()._look_up(distinct_words)
        is_plain = pc.match_substring_regex(
            distinct_words.view(pa.large_string()), _PLAIN_WORD
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        text = flatten_bytes(distinct_words.filter(is_plain))[0].tobytes().decode()
        ids = np.array(self._merger.encode_ordinary(text), ID_TYPE)
        offsets = np.append(np.flatnonzero(self._opens_word[ids]), len(ids))
        fallback_ids = super()._look_up(distinct_words.filter(~is_plain))
        combined = pa.concat_arrays(
            [fallback_ids, unflatten_bytes(ids, offsets * ID_TYPE.itemsize)]
        )
        positions = np.where(
            is_plain, len(fallback_ids) + np.cumsum(is_plain), np.cumsum(~is_plain)
        )
        return combined.take(positions - 1)

    @cached_property
    def spellings(self) -> pa.Array:
        # Byte-level vocabularies keep printable bytes as is and map the rest to U+0100 onwards.
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        codepoint_to_byte = dict(enumerate(remapped_bytes, 256))
        vocab = self._tokenizer.get_vocab()
        token_bytes = [b""] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            token_bytes[token_id] = token.translate(codepoint_to_byte).encode(
                "latin-1", "ignore"
            )
        return pa.array(token_bytes, pa.large_binary())

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class _PieceEncoder(Encoder):
    """Encoder backed by a SentencePiece model, omitting its dummy prefix space."""

    def __init__(self, content: bytes):
        self._model = model = SentencePieceProcessor(model_proto=content)
        self._pieces = model.id_to_piece(list(range(len(model))))
        preserves_spaces = model.decode(model.encode("a  b ")) == "a  b "
        super().__init__(
            by_word=preserves_spaces and not any(map(_WORD_END.search, self._pieces))
        )

    @cached_property
    def spellings(self) -> pa.Array:
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(token_id)
                else piece.replace(_PIECE_SPACE, " ").encode()
            )
            for token_id, piece in enumerate(self._pieces)
        ]
        return pa.array(token_bytes, pa.large_binary())

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        prefixed_ids = self._model.encode(
            [_SENTINEL + text for text in texts], num_threads=1
        )
        prefix_length = len(self._model.encode(_SENTINEL))
        return [ids[prefix_length:] for ids in prefixed_ids]


def distribute_encoder(
    spark: SparkSession, path: Path, *, special_as_text: bool = True
) -> Callable[[], Encoder]:
    """Broadcast a ``tokenizers`` (``.json``) or SentencePiece file and return an encoder factory.

    Tasks call the factory to load the encoder. If ``special_as_text`` is false, special-token
    strings in the text are encoded as special tokens, provided the tokenizer's library does so.
    """
    content = spark.sparkContext.broadcast(path.read_bytes())
    if path.suffix == ".json":
        return lambda: _JsonEncoder(content.value, special_as_text)
    return lambda: _PieceEncoder(content.value)
