"""Test that per-word encoding produces the same token IDs as the reference tokenizers."""

import json
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfwright.llm import batches, vocabularies
from shelfwright.llm.vocabularies import (
    BYTE_BPE,
    PIECE_BPE,
    distribute_encoder,
    vocabulary_path,
)
from tests.llm.tokens import (
    make_edge_case_texts,
    encode_byte_level,
    needs_vocabularies,
    piece_ids,
)

pytestmark = needs_vocabularies


def encode_texts(encoder: vocabularies.Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["left out", *texts], pa.binary())[1:])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("as_text", [False, True])
def test_byte_level_ids_match_reference(spark, as_text):
    encoder = distribute_encoder(
        spark, vocabulary_path(None, BYTE_BPE), special_as_text=as_text
    )()
    texts = make_edge_case_texts(4000)
    assert encoder.by_word
    assert encode_texts(encoder, texts) == [
        encode_byte_level(text, as_text) for text in texts
    ]


def test_encodes_arbitrary_characters_and_every_vocabulary_token(spark):
    encoder = distribute_encoder(spark, vocabulary_path(None, BYTE_BPE))()
    rng = Random(1)
    tokens = [
        token.decode(errors="ignore").strip() for token in encoder.spellings.to_pylist()
    ]
    texts = [f" {token} {token}{rng.choice(tokens)}" for token in tokens]
    texts += [f" a{chr(codepoint)}b {chr(codepoint) * 2}" for codepoint in range(0x600)]
    texts += [" " + "".join(rng.choices("aab", k=length)) for length in range(1, 80)]
    assert encode_texts(encoder, texts) == [
        encode_byte_level(text, True) for text in texts
    ]
    assert encode_texts(encoder, [b" a\xffb \xc3"]) == [
        encode_byte_level(" a\ufffdb \ufffd", True)
    ]
    for single_text in ("", " plain words"):
        assert encoder.encode(pa.array([single_text]))[0].tolist() == encode_byte_level(
            single_text, True
        )


@pytest.mark.parametrize(
    "merges, entries",
    [
        ([["b", "c"], ["a", "b"], ["ab", "c"]], ["bc", "ab", "abc"]),
        ([["b", "c"], ["a", "b"]], ["ab", "bc"]),
    ],
    ids=[
        "an entry that its merges never reach",
        "ids in another order than the merges",
    ],
)
def test_irregular_merges_are_applied_in_rank_order(spark, tmp_path, merges, entries):
    config = json.loads(vocabulary_path(None, BYTE_BPE).read_bytes()) | {
        "added_tokens": []
    }
    base_tokens = [token for token in config["model"]["vocab"] if len(token) == 1]
    vocab = {token: token_id for token_id, token in enumerate(base_tokens + entries)}
    config["model"] |= {"vocab": vocab, "merges": merges}
    (path := tmp_path / "irregular.json").write_text(json.dumps(config))
    expected = Tokenizer.from_file(str(path)).encode(" abc").ids
    assert encode_texts(distribute_encoder(spark, path)(), [" abc"]) == [expected]


def test_sentencepiece_ids_match_reference_after_cache_eviction(spark, monkeypatch):
    monkeypatch.setattr(vocabularies, "_CACHE_BYTES", 1000)
    encoder = distribute_encoder(spark, vocabulary_path(None, PIECE_BPE))()
    texts = [text for text in make_edge_case_texts(4000) if text]
    assert encoder.by_word
    for batch in (texts[:2500], texts[1500:]):
        assert encode_texts(encoder, [f" {text}" for text in batch]) == list(
            map(piece_ids, batch)
        )


def test_normalizing_tokenizer_disables_per_word_encoding(spark):
    name = "word_bpe_49k.json"
    texts = make_edge_case_texts(300)
    encoder = distribute_encoder(spark, vocabulary_path(None, name))()
    assert not encoder.by_word
    assert encode_texts(encoder, texts) == [
        encode_byte_level(text, True, name) for text in texts
    ]


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        vocabulary_path(None, BYTE_BPE)


def test_chunks_cover_all_texts_without_splitting_them(monkeypatch):
    monkeypatch.setattr(batches, "PORTION_BYTES", 10)
    texts = pa.array(["", "a" * 9, "b", "c" * 35, "", "d" * 4, "e"])
    assert [len(texts[chunk]) for chunk in batches.chunk_slices(texts)] == [3, 1, 3]
    assert not list(batches.chunk_slices(texts[:0]))
