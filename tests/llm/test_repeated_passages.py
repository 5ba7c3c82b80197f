"""Repeated windows against a count of every window, with and without crowded buckets."""

from __future__ import annotations

from collections import Counter

import pytest

from starsales.llm.repeated_passages import remove_repeats
from tests.llm.corpus import documents, made_up_texts, words


def expected(texts, window):
    listed = [words(t) for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in [*listed, listed[-1]] for i in range(len(w) - window + 1))
    out = {}
    for doc, found in enumerate(listed):
        gone = {j for i in range(len(found) - window + 1) if seen[tuple(found[i:i + window])] > 1
                for j in range(i, i + window)}
        out[doc] = (len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone))
    return out


@pytest.mark.parametrize("window, bucket_runs", [(12, 20_000), (12, 2), (35, 20_000), (3, 5)])
def test_removes_what_a_full_count_finds(spark, window, bucket_runs):
    texts = made_up_texts(120)
    found = remove_repeats(documents(spark, texts), window, bucket_runs).collect()
    assert len(found) == len(texts) + 1
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected(texts, window)


def test_workers_keep_no_more_powers_than_their_texts_need():
    from starsales.llm import text_arrays
    assert text_arrays.powers(7, 1000)[:3].tolist() == [1, 7, 49]
    assert len(text_arrays._known_powers[7]) < 2000
