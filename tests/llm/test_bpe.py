from __future__ import annotations

import random

import numpy as np
import tiktoken

from roadtally.llm import bpe

SIGNS = [" ", "  ", "\n", "\t", "a", "the", "é", "'s", "'", "1", "²", "\x1c", "\x85", "　", "\0", "!", "😀", "\xa0", "THE", "́"]


def test_ids_are_those_of_tiktoken_and_decode_exactly():
    ranks = bpe.read_ranks()
    reference = tiktoken.Encoding("reference", pat_str=bpe.PIECE.pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    texts = ["".join(rng.choices(SIGNS, k=rng.randint(0, 25))) for _ in range(3000)]
    texts += ["", "ab" * 2000, " " * 3000, "x" * 1001 + " y", "<|endoftext|>", "aaaa" * 200]
    codec = bpe.Codec(ranks)
    for text, (ids, decoded) in zip(texts, codec.round_trip(texts)):
        assert ids == np.array(reference.encode_ordinary(text), "<u4").tobytes()
        assert decoded == text.encode()


def test_documents_round_trip(documents):
    texts = [None, "", "some words", "some words", "über " * 20_000]
    ranks = bpe.read_ranks()
    encoded = bpe.encode_documents(documents(texts), ranks)
    decoded = {r.doc_id: bytes(r.decoded).decode() for r in bpe.decode_documents(encoded, ranks).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(texts)}


def test_empty_table(documents):
    assert bpe.encode_and_decode(documents([])).count() == 0


def test_slices_cover_all_texts_in_order(monkeypatch):
    monkeypatch.setattr(bpe, "SLICE_CHARACTERS", 5)
    texts = ["ab", "cde", "", "f", "longer than a slice", "", "g"]
    parts = [texts[part] for part in bpe.text_slices(texts)]
    assert parts == [["ab", "cde", ""], ["f"], ["longer than a slice"], ["", "g"]]
