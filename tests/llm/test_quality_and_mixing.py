"""Quality measures, policies and ablations; shares and order of the source mix."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starsales.llm import mixing, quality_rules
from tests.llm.corpus import documents, made_up_texts, words


def test_measures_equal_a_plain_count(spark):
    texts = made_up_texts(80) + ["a | b\n\n a | b\n$$ ** a | b\n" * 6, "WHY!! OH!! NO!! " * 10]
    found = {r.doc_id: r for r in quality_rules.rule_ledger(documents(spark, texts)).collect()}
    for doc, text in enumerate(texts):
        listed = words(text)
        windows = Counter(tuple(listed[i:i + 8]) for i in range(len(listed) - 7))
        repeated = {j for i in range(len(listed) - 7) if windows[tuple(listed[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        row = found[doc]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words, row.n_symbols) == (
            len(listed), sum(map(len, listed)), len(lines) - len(set(lines)), len(repeated),
            sum((text or "").count(c) for c in "#*$%&|<>"))


def test_policies_and_ablations_read_the_same_bits(spark):
    texts = made_up_texts(60) + ["$$ ** && word " * 20, "SHOUTING WORDS " * 3]
    ledger = quality_rules.rule_ledger(documents(spark, texts), "source")
    bits = [r.failed_rules for r in ledger.collect()]
    found = {r.rule: (r.n_failed, r.n_failed_alone) for r in quality_rules.ablations(ledger).collect()}
    assert found == {name: (sum(bool(b & bit) for b in bits), sum(b == bit for b in bits))
                     for name, bit in quality_rules.BITS.items() if any(b & bit for b in bits)}
    rejected = ledger.where(quality_rules.fails(1)).count()
    assert rejected == sum(bool(b & 3) for b in bits) and "source" in ledger.columns


def targets(sizes: dict) -> dict:
    """Shares by weight, again and again until none exceeds three times its source."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    capped: dict = {}
    while True:
        rest = sum(sizes.values()) - sum(capped.values())
        open_ = [s for s in names if s not in capped]
        share = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s: 3 * sizes[s] for s in open_ if share[s] > 3 * sizes[s] + 1e-9}
        if not over:
            return capped | share
        capped |= over


def test_sources_come_near_their_targets_and_fade_as_planned(spark):
    sizes = {"a": 40, "b": 5000, "c": 3000, "d": 900, None: 700, "e": 0}
    rows = [(i, name, size) for i, (name, size) in enumerate(
        (name, 0 if not total else 1 + i % 9) for name, total in sizes.items() for i in range(max(total // 5, 2)))]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(3)
    found = mixing.mix(table).collect()
    taken, real, moments = defaultdict(int), defaultdict(int), defaultdict(list)
    for row in found:
        taken[row.source] += row.taken
        real[row.source] += row.size
        moments[row.source] += row.moments
        assert row.taken == len(row.moments) * row.size <= 3 * row.size
    wanted = targets(real)
    assert len(found) == len(rows) and set(wanted) == set(sizes)
    for row in found:
        assert abs(row.target - wanted[row.source]) < 1e-6 and row.source_size == real[row.source]
    assert all(abs(taken[s] - wanted[s]) <= 9 for s in sizes)
    early = lambda name: sum(m < 0.5 for m in moments[name]) / len(moments[name])
    assert early("d") > 0.58 and abs(early("b") - 0.5) < 0.05 and early("c") < 0.42
    assert sorted(map(tuple, mixing.mix(table.repartition(2)).select("doc_id", "taken").collect())) == sorted(
        (r.doc_id, r.taken) for r in found)


def test_empty_tables(spark):
    empty = documents(spark, [None]).limit(0)
    assert quality_rules.rule_ledger(empty).count() == 0
    assert mixing.mix(empty.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))).count() == 0
