"""The tree of conversation openings against plain sets of sequences."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest

from starsales.llm import shared_openings
from starsales.llm.radix_tree import RadixTree
from starsales.llm.shared_openings import branched, opening_tree, turns_by_conversation

SCHEMA = "conv_id long, turn long, role string, text string, key string, stretch int"
FIGURES = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_tree(conversations: dict[int, tuple]) -> set[tuple]:
    """Each opening's figures, from the list of all conversations that begin with it."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = defaultdict(set)
    for opening in members:
        if opening:
            children[opening[:-1]].add(opening)
    leaves, saved = defaultdict(int), defaultdict(int)
    for opening, held in members.items():
        own = (len(held) - 1) * len(opening[-1][1].encode()) if opening else 0
        for depth in range(len(opening) + 1):
            saved[opening[:depth]] += own
            leaves[opening[:depth]] += not children[opening]
    return {(held[0], len(o), members[o[:-1]][0] if o else None, len(held), len(children[o]), leaves[o], saved[o],
             sha256(",".join(map(str, ends[o])).encode()).hexdigest()) for o, held in members.items()}


def made_up_turns() -> list[tuple]:
    """Made-up chat turns: shared openings, a frequent conversation, odd texts."""
    chosen = random.Random(3)
    words = ["hello", "", None, "é 😀", "how are you", "x" * 700, "fine"]
    rows = []
    for conv_id in range(300):
        length = chosen.choice((1, 2, 3, 5, 12))
        same = conv_id % 3 == 1
        rows += [(conv_id, turn or None, ("user", "assistant", None)[turn % 3],
                  "often said" if same else chosen.choice(words), "k", 1) for turn in range(3 if same else length)]
    return rows


def by_conversation(rows: list[tuple]) -> dict[int, tuple]:
    found = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        found[conv_id].append((-1 if turn is None else turn, (role or "", text or "")))
    return {conv_id: tuple(t for _, t in sorted(turns, key=lambda t: t[0])) for conv_id, turns in found.items()}


def figures(tree) -> list[tuple]:
    return [tuple(r[f] for f in FIGURES) for r in tree.collect()]


@pytest.mark.parametrize("stretch", [20_000, 40, 7])
def test_openings_equal_those_of_plain_sets(spark, monkeypatch, stretch):
    monkeypatch.setattr(shared_openings, "STRETCH_CONVERSATIONS", stretch)
    rows = made_up_turns()
    found = figures(opening_tree(turns_by_conversation(spark.createDataFrame(rows, SCHEMA).repartition(5))))
    assert len(found) == len(set(found))
    assert set(found) == plain_tree(by_conversation(rows))


def test_groups_branch_off_their_first_conversation(spark, monkeypatch):
    monkeypatch.setattr(shared_openings, "STRETCH_CONVERSATIONS", 30)
    rows = [r for r in made_up_turns() if r[0] not in (10, 25)]
    own = by_conversation(rows)
    taken = {c: zlib.crc32(str(c).encode()) % 9 for c in own}
    wanted = {c: own.get(c - c % 5, ())[:taken[c]] + turns[taken[c]:] for c, turns in own.items()}
    assert () in wanted.values()
    found = figures(opening_tree(branched(turns_by_conversation(spark.createDataFrame(rows, SCHEMA)))))
    assert sorted(found, key=str) == sorted(plain_tree(wanted), key=str)


def test_repeated_rows_are_turns_and_rows_without_conversation_are_not(spark):
    rows = [(1, 0, "user", "a", "", 0)] * 2 + [(None, 0, "user", "b", "", 0)]
    found = opening_tree(turns_by_conversation(spark.createDataFrame(rows, SCHEMA)))
    assert sorted((r["depth"], r["n_convs"]) for r in found.collect()) == [(0, 1), (1, 1), (2, 1)]


def test_no_conversations(spark):
    assert opening_tree(branched(turns_by_conversation(spark.createDataFrame([], SCHEMA)))).collect() == []


def test_radix_tree_keeps_keys_in_order_through_all_layouts():
    chosen = random.Random(9)
    keys = {bytes(chosen.choice((0, 1, 255, chosen.randrange(256))) for _ in range(chosen.randrange(6))) for _ in range(4000)}
    tree, found, key = RadixTree(), [], b""
    for k in chosen.sample(sorted(keys), len(keys)):
        tree.insert(k, k)
    for above, added, values in tree.walk():
        key = key[:above] + added
        assert set(values) <= {key}
        found += values
    assert found == sorted(keys)
