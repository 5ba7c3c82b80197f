"""Chunked encoding gives the tokens of whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starsales.llm.text_arrays import texts_of
from starsales.llm.token_chunks import encoder_for

FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up fragments that tokenizers treat in special ways: kinds of white space, special tokens,
# contractions, letters of one to four bytes.
FRAGMENTS = [" ", " ", "  ", "a", "bc", "é", "ñ", "\n", "\t", "\r\n", "<|endoftext|>", "<s>", "</s>",
             "▁", "　", " ", " ", "1", "'s", ".", "日本", "😀", "\x85", "\x0b",
             "the", "The", "\x00", "<unk>", "​", "ﬁ"]


def whole_texts(name: str, texts: list[str]) -> list[list[int]]:
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/{name}").encode(texts)
    model = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    return [e.ids for e in model.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.tiktoken"])
def test_chunks_give_the_tokens_of_whole_texts(name):
    chosen = random.Random(3)
    texts = ["".join(chosen.choice(FRAGMENTS) for _ in range(chosen.randrange(14)))
             for _ in range(20_000)] + [None, "", " ", "word " * 5_000]
    ids, counts = encoder_for(f"{FOLDER}/{name}").tokens(texts_of(pa.array(texts)))
    found = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == whole_texts(name, [t or "" for t in texts])


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.tiktoken"])
@pytest.mark.parametrize("character", [" ", "\n", "x"])
def test_one_character_repeated_five_million_times(name, character):
    text = f"before {character * 5_000_000}after it"
    ids, _ = encoder_for(f"{FOLDER}/{name}").tokens(texts_of(pa.array([text, "another"])))
    assert ids.tolist() == sum(whole_texts(name, [text, "another"]), [])
