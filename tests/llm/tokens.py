"""Reference tokenizers from the upstream libraries, and synthetic edge-case texts."""

import os
from functools import cache
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfwright.functions.text import WHITE_SPACE
from shelfwright.llm.vocabularies import BYTE_BPE, PIECE_BPE, vocabulary_path

needs_vocabularies = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="set TOKENIZER_DIR to the vocabulary files' folder",
)

_TEXT_FRAGMENTS = [
    *[" "] * 25,
    *WHITE_SPACE,
    *",.:;!?\n" * 3,
    *"the international tokenization Zebulon 2024 3.14 's 'll ' ... -- é ß 日本語 🌸 мир".split()
    * 3,
    *["<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>"],
    *["\0", "\x1c", chr(0x200B), chr(0x180E), "▁"],
]


def make_edge_case_texts(count: int) -> list[str]:
    rng = Random(3)
    return [
        "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(count)
    ]


@cache
def byte_tokenizer(special_as_text: bool = True, name: str = BYTE_BPE) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(vocabulary_path(None, name)))
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer


@cache
def piece_model() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(vocabulary_path(None, PIECE_BPE)))


def encode_byte_level(
    text: str, special_as_text: bool = True, name: str = BYTE_BPE
) -> list[int]:
    return (
        byte_tokenizer(special_as_text, name).encode(text, add_special_tokens=False).ids
    )


def piece_ids(text: str) -> list[int]:
    return piece_model().encode(text)
