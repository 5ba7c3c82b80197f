"""Shared lines against a plain count, through insertions and deletions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starsales.llm.cuckoo_filter import CuckooFilter
from starsales.llm.line_index import LineIndex, deduplicate_lines

SPACE = " \t\n\x0b\f\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(texts: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders: dict[str, set[int]] = {}
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(doc)
    out = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if min(holders.get(key(line), {doc})) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def found(rows) -> dict[int, tuple[int, int, str]]:
    return {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in rows.collect()}


def made_up_texts(count: int) -> dict[int, str | None]:
    """Documents made up of few lines, so that most repeat; some are odd on purpose."""
    lines = ["", " ", "short", "exactly10!", "  Exactly10! \t", "a line that many share", "A LINE that many share\r",
             "é" * 10, "é" * 9, "ÉÉ in capitals stays", "éé in capitals stays", "one more shared line"]
    chosen = random.Random(5)
    texts = {i: "\n".join(chosen.choice(lines + [f"only in {i} and {i // 7}", f"told in {i // 3} again"])
                          for _ in range(chosen.randrange(1, 9))) for i in range(count)}
    return texts | {count: None, count + 1: "", count + 2: "\n\n", count + 3: "long line " * 30_000}


def table(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string")


def test_shared_lines_stay_in_the_first_document(spark):
    texts = made_up_texts(200)
    assert found(deduplicate_lines(table(spark, texts).repartition(5))) == expected(texts)


def test_deleting_documents_restores_the_lines_of_others(spark, scratch):
    texts = made_up_texts(60)
    index = LineIndex(spark, f"{scratch}/index")
    index.insert(table(spark, {i: t for i, t in texts.items() if i % 2}))
    index.insert(table(spark, {i: t for i, t in texts.items() if not i % 2}))
    index.delete(table(spark, {i: "" for i in range(0, 30)}))
    left = {i: t for i, t in texts.items() if i >= 30}
    assert found(index.deduplicate(table(spark, left))) == expected(left)
    # Opened again from its folder, the index takes the documents back.
    index = LineIndex(spark, f"{scratch}/index", version=index.version)
    index.insert(table(spark, {i: t for i, t in texts.items() if i < 30}))
    assert found(index.deduplicate(table(spark, texts))) == expected(texts)


def test_the_index_gets_more_shards_as_it_grows(spark, scratch):
    texts = made_up_texts(300)
    index = LineIndex(spark, f"{scratch}/growing", shard_lines=5)
    parts = [range(0, 20), range(20, 260), range(260, 304)]
    for part in parts:
        index.insert(table(spark, {i: texts[i] for i in part}))
    assert found(index.deduplicate(table(spark, texts))) == expected(texts)
    shards = [max(r.shards for r in spark.read.parquet(f"{scratch}/growing/filters/{i}").collect()) for i in (1, 2, 3)]
    assert shards[0] < shards[1] == shards[2]
    # Taken out twice with a return in between, documents leave the others' lines as they are.
    for _ in range(2):
        index.delete(table(spark, {i: "" for i in parts[0]}))
        left = {i: text for i, text in texts.items() if i not in parts[0]}
        assert found(index.deduplicate(table(spark, left))) == expected(left)
        index.insert(table(spark, {i: texts[i] for i in parts[0]}))
    assert found(index.deduplicate(table(spark, texts))) == expected(texts)


def test_an_empty_table_gives_no_rows(spark):
    assert deduplicate_lines(table(spark, {})).count() == 0


@pytest.mark.parametrize("count", [1, 2, 1000, 50_000])
def test_filter_holds_what_was_added_until_it_is_removed(count):
    codes = np.random.default_rng(1).integers(0, 2**64, 2 * count, dtype=np.uint64)
    held = CuckooFilter.of(codes[:count])
    assert held.holds(codes[:count]).all()
    assert held.holds(codes[count:]).mean() <= max(0.001, 1 / count if count < 3 else 0)
    held = CuckooFilter.loaded(held.stored())
    held.remove(codes[:count // 2])
    assert held.holds(codes[count // 2:count]).all()
    assert held.holds(codes[:count // 2]).mean() < 0.01 if count > 1 else True


def test_removing_one_of_several_equal_codes_keeps_the_others():
    codes = np.repeat(np.arange(1, 200, dtype=np.uint64), 3)
    held = CuckooFilter.of(codes)
    held.remove(codes[::3])
    assert held.holds(codes).all() and np.count_nonzero(held.table) == 2 * 199
    held.remove(np.concatenate([codes[::3], codes[::3]]))
    assert not held.table.any()
