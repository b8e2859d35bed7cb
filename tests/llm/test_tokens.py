"""Encodings against the tokenizer libraries, and what every packing must satisfy. Texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from beatwise.llm import packing, pieces


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    odd = ["", " ", "a  b", "a\nb \n c", "ﬁ é é", "x▁y", "<s>hi</s>", "😀 日本語", "\x00a", "1234567 89", "ab" * 500, None,
           "<|endoftext|> end", "word " * 6000, "a\u00a0\u2003b", "a\x85\x85b \u3000c", "a\x1c\x1db"]
    return odd + ["".join(rng.choice("ab the  éin\n\t<▁0x>😀1ß日") for _ in range(rng.randrange(80))) for _ in range(300)]


def test_pieces_equal_the_library(texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        encoder = pieces.Encoder(file.read())
    given = [text or "" for text in texts]
    for text, (ids, decoded) in zip(given, encoder.encode(given)):
        expected = library.encode(text)
        assert ids == ",".join(map(str, expected))
        assert decoded == library.decode(expected)


@pytest.mark.parametrize("letters", ["etaoinshrdlu", "ab", "a", " ", "aZ9+/x", "日本語é"])
def test_long_words_equal_the_library(letters):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        encoder = pieces.Encoder(file.read())
    rng = random.Random(1)
    text = "".join(rng.choice(letters) for _ in range(400_000)) + "the end"
    assert pieces.encode_ids(encoder, text) == SentencePieceProcessor(model_file=path).encode(text)


def test_packing(spark, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = packing.pack(packing.cut(documents, os.path.join(folder, "byte_bpe_50k.tiktoken"))).toPandas()
    for i, own in packed.groupby("doc_id"):
        ids = np.array(library.encode(texts[i] or "", add_special_tokens=False).ids + [0], "<u4")
        own = own.sort_values("piece")
        assert own["length"].sum() == len(ids) and (own["length"].iloc[1:] == 2048).all()
        for piece in own.itertuples():
            assert zlib.crc32(ids[piece.start:piece.start + piece.length].tobytes()) == piece.ids_crc32
    assert packed["doc_id"].nunique() == len(texts)
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["length"].sum() <= 2048
        assert sequence["offset"].tolist() == [0, *np.cumsum(sequence["length"])[:-1]]
    assert packed["sequence_id"].nunique() <= -(-packed["length"].sum() // 2048) + 1


def test_crossover_keeps_every_piece():
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 60, 300)
    parents = [packing.evolve(sizes, [], 100, seed) for seed in (1, 2)]
    child = packing.crossover(*parents, sizes, 100, rng)
    assert len(child) == 300 and np.bincount(child, sizes).max() <= 100 and np.bincount(child).min() > 0
