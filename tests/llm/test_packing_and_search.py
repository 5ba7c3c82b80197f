"""Packed pieces put together again, closest fillings, and exact nearest vectors."""

from __future__ import annotations

import itertools
import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starsales.llm.packing import closest_fill, pack, token_pieces
from starsales.llm.tables import saved
from starsales.llm.token_counts import count_tokens
from starsales.llm.vector_search import nearest
from tests.llm.corpus import documents, made_up_texts

FOLDER = os.environ["TOKENIZER_DIR"]


def test_closest_fill_is_the_best_of_all():
    chosen = random.Random(2)
    for _ in range(200):
        counts = {chosen.randrange(1, 30): chosen.randrange(1, 4) for _ in range(4)}
        room = chosen.randrange(1, 60)
        fill = closest_fill(counts, room)
        sums = {sum(n * c for n, c in zip(counts, each))
                for each in itertools.product(*(range(c + 1) for c in counts.values()))}
        assert all(fill[n] <= counts[n] for n in fill)
        assert sum(n * c for n, c in fill.items()) == max(s for s in sums if s <= room)


def test_pieces_hold_every_token_once_and_fill_their_windows(spark):
    texts = made_up_texts(150) + ["<|endoftext|> inside"]
    pieces = saved(token_pieces(documents(spark, texts).dropDuplicates(["doc_id"]), f"{FOLDER}/byte_bpe_50k.tiktoken",
                                capacity=64, with_ids=True))
    found = pack(pieces, capacity=64).collect()
    model = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    by_doc, by_window = defaultdict(dict), defaultdict(dict)
    for row in found:
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes()) and len(row.ids) == row.length
        by_doc[row.doc_id][row.start] = row.ids
        by_window[row.sequence_id][row.offset] = row.length
    for doc, text in enumerate(texts):
        ids = list(itertools.chain.from_iterable(ids for _, ids in sorted(by_doc[doc].items())))
        assert ids == model.encode(text or "", add_special_tokens=False).ids + [0]
    for window in by_window.values():
        ends = list(itertools.accumulate(length for _, length in sorted(window.items())))
        assert sorted(window) == [0, *ends[:-1]] and ends[-1] <= 64
    total = sum(row.length for row in found)
    assert len(by_window) <= math.ceil(total / 64 * 1.02) + 1 and sorted(by_window) == list(range(len(by_window)))


def test_token_counts_are_those_of_whole_texts(spark):
    texts = made_up_texts(50)
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    found = {r.doc_id: (r.n_bytes, r.n_tokens)
             for r in count_tokens(documents(spark, texts), f"{FOLDER}/piece_bpe_32k.model").collect()}
    assert found == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(texts)}


def test_nearest_vectors_equal_a_full_comparison(spark):
    chosen = np.random.default_rng(4)
    made = chosen.normal(size=(5000, 12)).round(2)
    made[100:140] = made[60:100]  # equal vectors, which tie
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    rows += [(5000, None), (5050, [1.0, float("nan")]), (5100, [None, 1.0]), (5150, []), (5200, [2.0]), (5250, [math.inf])]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, 5)
    used = {i: np.pad(np.floor(256 * np.array(v)), (0, 12 - len(v))) for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    ids, table = np.array(list(used)), np.array(list(used.values()))
    wanted = []
    for query in ids[ids % 50 == 0]:
        scores = table @ used[query]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:5]
        wanted += [(int(query), rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(order, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_scores_beyond_53_bits_are_exact(spark):
    made = [[1_000_000.0 + i / 256, 3.0 * i] for i in range(9)]
    found = nearest(spark.createDataFrame(list(enumerate(made)), "vec_id long, embedding array<double>"), F.col("vec_id") == 0, 3)
    whole = [[int(256 * c) for c in v] for v in made]
    wanted = sorted(((sum(a * b for a, b in zip(whole[0], v)), -i) for i, v in enumerate(whole) if i), reverse=True)[:3]
    assert [(r["score"], -r["vec_id"]) for r in found.orderBy("rank").collect()] == wanted and wanted[0][0] > 2**53
