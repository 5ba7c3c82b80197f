"""Groups of near duplicates against a comparison of every pair."""

from __future__ import annotations

import itertools

import pytest

from starsales.llm import near_duplicates
from tests.llm.corpus import documents, made_up_texts, words

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text, width):
    found = [w.translate(LOWER) for w in words(text)]
    return {tuple(found[i:i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def expected(texts, width, percent):
    sets = [shingles(t, width) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i: (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_those_of_all_pairs(spark, width, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 3)
    texts = made_up_texts(250, seed=width)
    found = near_duplicates.near_duplicates(documents(spark, texts), width).collect()
    assert len(found) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected(texts, width, 80)


def test_no_documents(spark):
    assert near_duplicates.near_duplicates(documents(spark, [None]).limit(0)).count() == 0
