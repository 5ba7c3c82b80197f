"""Text likelihoods: exact counts and base scores, and a model that predicts unseen texts better."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsales.llm import text_likelihood
from starsales.llm.class_model import ClassModel, Places, add_rows, class_scores, context_rows, learn_from
from starsales.llm.text_likelihood import is_held_out, score_texts, vocabulary
from tests.llm.corpus import documents, made_up_texts, words

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def tokens(text: str | None) -> list[str]:
    return words((text or "").translate(LOWER)) + [""]


@pytest.mark.parametrize("known", [1 << 20, 50])
def test_counts_and_base_scores_are_exact(spark, monkeypatch, known):
    monkeypatch.setattr(text_likelihood, "KNOWN_WORDS", known)
    texts = made_up_texts(60) + ["\x00 odd", "unheard-of"]
    docs = documents(spark, texts).withColumns({"count": F.lit(5), "word": F.lit("x"), "row": F.lit(1)})
    held = {r["doc_id"]: r["held"] for r in docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held")).collect()}
    rows = list(enumerate(texts)) + [(len(texts) - 1, texts[-1])]
    counts = Counter(t for i, text in rows if not held[i] for t in tokens(text))
    total = sum(counts.values())
    got = score_texts(docs, is_held_out(F.col("doc_id"))).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(i for i, _ in rows)
    for r in got:
        own = tokens(texts[r["doc_id"]])
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held[r["doc_id"]], len(own), sum(t in counts for t in own), total)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert r["base_score"] == pytest.approx(base, rel=1e-9)
        assert r["score"] < 0


def test_the_driver_gets_no_words(spark):
    """8 MB of made-up long words, of which the driver needs a code and a count each."""
    counts = spark.range(64).select(F.concat("id", F.repeat(F.lit("x"), 1 << 17)).alias("word"), F.lit(2).cast("long").alias("count"))
    tracemalloc.start()
    try:
        found = vocabulary(counts)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(set(found.codes.tolist())) == 64 and found.tokens == 128
    assert most < 4 << 20


def test_the_model_predicts_held_out_texts_better_than_frequencies(spark):
    """Words of two made-up languages that never mix: the words before tell which one comes next."""
    chosen = random.Random(4)
    kinds = [[f"{kind}{i}" for i in range(8)] for kind in "ab"]
    texts = [" ".join(chosen.choices(kinds[i % 2], k=60)) for i in range(400)]
    got = score_texts(documents(spark, texts), is_held_out(F.col("doc_id"))).where("held_out").agg(
        F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert got[0] - got[1] > 0.15 * got[2]


def test_probabilities_of_different_texts_do_not_exceed_one(spark):
    """All texts of up to two words, new ones included, of a small training vocabulary."""
    training = ["a b a b a", "b a c", "c"]
    vocabulary = ["a", "b", "c", "new"]
    texts = ["", *vocabulary, *(f"{v} {w}" for v in vocabulary for w in vocabulary)]
    docs = spark.createDataFrame(list(enumerate(training)) + [(10 + i, t) for i, t in enumerate(texts)],
                                 "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in score_texts(docs, F.col("doc_id") >= 10).collect()}
    assert 0.3 < sum(10 ** score for doc_id, score in got.items() if doc_id >= 10) < 1


def test_class_probabilities_sum_to_one_and_learning_raises_them():
    chosen = np.random.default_rng(2)
    codes = chosen.integers(0, 30, 3000).astype(np.uint64)
    starts = np.array([0, 1, 2, 1000])
    classes = (np.roll(codes, 1) % 5).astype(np.int64)
    model = ClassModel.new(np.log(np.full(5, 0.2)), 512)
    features = context_rows(codes, starts, 512)
    before = class_scores(model, features, classes).mean()
    learn_from(model, features, classes)
    assert class_scores(model, features, classes).mean() > before + 0.3
    total = sum(10 ** class_scores(model, features, np.full(3000, c)) for c in range(5))
    assert np.allclose(total, 1, atol=1e-5)


def test_a_token_needs_few_scores_of_many_classes():
    """Of each context feature's row: the scores of the groups, and of the classes in the token's group."""
    model = ClassModel.new(np.log(np.full(128, 1 / 128)), 512)
    learn_from(model, np.array([[1, 2, 3]]), np.array([77]))
    assert 0 < np.count_nonzero(model.table) <= 3 * 2 * 16


def test_contexts_stay_within_a_text():
    codes = np.array([5, 6, 7, 5, 6, 7, 9, 5, 6], np.uint64)
    rows = context_rows(codes, np.array([0, 3, 6, 7]), 1 << 20)
    assert rows[0].tolist() == rows[3].tolist() == rows[6].tolist() == rows[7].tolist()
    assert rows[1].tolist() == rows[4].tolist() == rows[8].tolist() and rows[2].tolist() == rows[5].tolist()


def test_rows_named_often_are_all_added():
    at = np.array([3, 1, 3, 3, 0, 3, 1] + [2] * 20)
    table, rows, factors = np.zeros((5, 2)), np.arange(54.0).reshape(27, 2), np.arange(5.0)
    wanted = np.zeros((5, 2))
    np.add.at(wanted, at, rows)
    wanted[:4] *= factors[:4, None]
    add_rows(table, Places.of(at), rows, factors[:4])
    assert table.tolist() == wanted.tolist()


def test_without_training_texts_and_without_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in score_texts(docs, F.lit(True)).collect()}
    assert (got[1]["n_tokens"], got[1]["n_known"], got[1]["train_tokens"], got[1]["base_score"]) == (3, 0, 0, 0)
    assert got[2]["n_tokens"] == 1 and -1 < got[2]["score"] <= 0
    assert score_texts(docs.limit(0), F.lit(False)).collect() == []
