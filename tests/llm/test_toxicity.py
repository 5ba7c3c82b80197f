"""The field's marginals against all labelings, and held-out accuracy on made-up texts."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa

from starsales.llm.label_chain import Chains, marginals
from starsales.llm.toxicity import learn, score_documents, training_sample
from tests.llm.corpus import made_up_texts


def test_marginals_equal_a_sum_over_all_labelings():
    chosen = np.random.default_rng(3)
    row = np.repeat([0, 1, 2, 3], [5, 1, 3, 5])
    scores, moves = chosen.normal(size=len(row)), chosen.normal(size=(2, 2))
    found = marginals(scores, moves, Chains.of(row))
    for sequence in range(4):
        own = scores[row == sequence]
        weights = {labels: np.exp(own @ labels + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
                   for labels in itertools.product((0, 1), repeat=len(own))}
        wanted = sum(w * np.array(labels) for labels, w in weights.items()) / sum(weights.values())
        assert np.allclose(found[row == sequence], wanted)


def labelled(count: int, seed: int) -> list[tuple[str, int]]:
    """Made-up texts; the toxic half holds invented insults, which share their beginnings."""
    chosen, out = random.Random(seed), []
    for number, text in enumerate(made_up_texts(count, seed)[:count]):
        listed = text.split(" ")
        if number % 2:
            for _ in range(3):
                listed.insert(chosen.randrange(len(listed) + 1), chosen.choice(("grumblor", "snarfik")) + chosen.choice("aeiou") + chosen.choice("xyz"))
        out.append((" ".join(listed), number % 2))
    return out


def test_scores_and_spans_on_unseen_texts(spark):
    seen, unseen = labelled(300, 1), labelled(100, 2)
    model = learn(pa.table({"text": [t for t, _ in seen], "toxic": [k for _, k in seen]}))
    odd = [(None, 0), ("", 0), ("grumblorux", 1)]
    rows = [(i, text) for i, (text, _) in enumerate(unseen + odd)]
    found = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    right = [(found[i].score >= 0.7) == bool(kind) for i, (_, kind) in enumerate(unseen)]
    assert np.mean(right) >= 0.95
    for doc, text in rows[:100]:
        for span in found[doc].spans:
            assert any(word in text[span.first:span.end] for word in ("grumblor", "snarfik"))
    assert found[100].score == found[101].score < 0.5 and found[100].spans == []


def test_without_labels_nothing_is_toxic(spark):
    assert learn(pa.table({"text": pa.array(["a"], pa.string()), "toxic": pa.array([0])})) is None
    assert score_documents(spark.createDataFrame([(1, "a")], "doc_id long, text string"), None).first().score == 0


def test_long_documents_are_learnt_from_too(spark):
    docs = spark.range(8).selectExpr("id as doc_id", "repeat('word ', if(id < 2, 20000, 4000)) as text")
    labels = spark.range(8).selectExpr("id as doc_id", "int(id % 2) as toxic")
    assert sorted(r.toxic for r in training_sample(docs, labels).collect()) == [0] * 4 + [1] * 4
    # Two texts of 20 kB fit for each kind; the text of 100 kB doesn't, and takes no place.
    assert sorted((len(r.text), r.toxic) for r in training_sample(docs, labels, 50_000).collect()) == [
        (20_000, 0), (20_000, 0), (20_000, 1), (20_000, 1)]


def test_documents_may_have_columns_of_the_labels(spark):
    docs = spark.range(4).selectExpr("id as doc_id", "'word' as text", "'x' as toxic", "1 as score", "2 as size")
    labels = spark.range(4).selectExpr("id as doc_id", "int(id % 2) as toxic")
    assert sorted(r.toxic for r in training_sample(docs, labels).collect()) == [0, 0, 1, 1]
    assert score_documents(docs, None).count() == 4
