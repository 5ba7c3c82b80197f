"""Customers under several ids, against a comparison of all pairs.  All people here are made up."""

from __future__ import annotations

import random
import re

from starsales.operators.identities import customer_identity_matches


def expected(rows):
    def key(name):
        return " ".join(sorted(re.findall(r"\w+", name.lower())))

    def near(a, b):
        if a == b:
            return True
        if min(len(a), len(b)) < 8 or abs(len(a) - len(b)) > 1:
            return False
        at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a[at + 1:] == b[at + 1:] or a[at + 1:] == b[at:] or a[at:] == b[at + 1:]

    people = {(i, key(name), re.sub(r"\W", "", place).upper()) for i, name, place in rows if i and name and place}
    people = {p for p in people if p[1] and p[2]}
    label = {i: i for i, _, _ in people}
    changed = True
    while changed:
        changed = False
        for a in people:
            for b in people:
                if a[2] == b[2] and near(a[1], b[1]) and label[a[0]] > label[b[0]]:
                    label[a[0]], changed = label[b[0]], True
    sizes = [list(label.values()).count(one) for one in label.values()]
    return {(i, one, size) for (i, one), size in zip(label.items(), sizes) if size > 1}


def found(spark, rows):
    table = spark.createDataFrame(rows, "customer_id string, customer_name string, postal_code string")
    return {tuple(r) for r in customer_identity_matches(table).collect()}


def test_one_person_under_several_ids(spark):
    rows = [("A1", "Anna Berglund", "01234"), ("A2", "BERGLUND, Anna ", "01234"), ("A3", "Ana Berglund", "01234"),
            ("A4", "Anna Berglund", "99999"), ("A3", "Ana Berglund", "99999"),  # A3 moved, which leads to A4
            ("B1", "Anna Berglund", "55555"), ("C1", "林陈", "01234"), ("C2", "林明", "01234"), ("C3", "林陈", "01234"),
            ("D1", None, "01234"), ("D2", None, "01234"), ("E1", "Otto Maurer", None), ("E2", "Otto Maurer", None),
            ("F1", " - ", "01234"), ("F2", "?", "01234"), (None, "Anna Berglund", "01234"), ("A1", "Anna Berglund", "01234")]
    assert found(spark, rows) == {(i, "A1", 4) for i in ("A1", "A2", "A3", "A4")} | {("C1", "C1", 2), ("C3", "C1", 2)}
    assert found(spark, rows) == expected(rows)
    assert found(spark, []) == set()


def test_against_all_pairs(spark):
    chosen = random.Random(3)
    rows = []
    for number in range(400):
        name = list(chosen.choice(["mira solvang", "otto maurer", "lee wu", "ines da costa", "mara solvang"]))
        for _ in range(chosen.randrange(3)):
            name[chosen.randrange(len(name))] = chosen.choice(["", "x", "É", "a"])
        rows.append((f"K{number % 330:03d}", "".join(name), f"{chosen.randrange(12)} 0"))
    assert found(spark, rows) == expected(rows)
