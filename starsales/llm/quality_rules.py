"""Text quality rules: measured once, stored as failure bits, judged by versioned policies.

Measuring reads whole texts and is the expensive part.  The ledger keeps its outcome: the measures
and one bit for every rule that a document fails.  Trying another set of rules then only compares
bits, and needs no text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.llm.tables import read_table
from starsales.llm.text_arrays import SPACE

#: Words in a repeated window.
WINDOW_WORDS = 8

#: What each rule tests, on the measured columns.  A rule's place gives its bit; add new ones last.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 and 2 * n_dup_lines > n_lines",
    "stuttering": "10 * n_stutters > 3 * n_words",
    "capitals": "10 * n_capitals > 4 * word_chars",
    "exclamations": "10 * n_exclamations > 3 * n_words",
    "long_words": "word_chars > 40 * n_words",
}
MEASURES = ("n_words", "word_chars", "n_lines", "n_symbols", "n_capitals", "n_exclamations", "n_dup_lines",
            "n_stutters", "n_repeat_words")
BITS = {name: 1 << place for place, name in enumerate(RULES)}

#: The rules that each version of the policy enforces.
POLICIES = {
    1: ("few_words", "repeated_windows"),
    2: tuple(RULES),
}
CURRENT_POLICY = 2


def _measures(docs: DataFrame) -> DataFrame:
    """Every measure of every text, by array functions within its own row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.regexp_replace(text, f"^{SPACE}+|{SPACE}+\\z", "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{SPACE}+"))
    read = docs.select(
        "*",
        F.transform(words, lambda word: F.xxhash64(word)).alias("codes"), lines.alias("lines"),
        (F.char_length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long").alias("word_chars"),
        *(F.regexp_count(text, F.lit(pattern)).cast("long").alias(name) for name, pattern in
          (("n_symbols", "[#*$%&|<>]"), ("n_capitals", "[A-Z]"), ("n_exclamations", "!"))))
    codes, count = F.col("codes"), F.size("codes")
    window = F.transform(F.sequence(F.lit(1), count - WINDOW_WORDS + 1),
                         lambda at: F.xxhash64(F.slice(codes, at, WINDOW_WORDS)))
    counted = read.select(
        "*", count.cast("long").alias("n_words"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(codes, lambda code, at: code == F.get(codes, at - 1))).cast("long").alias("n_stutters"),
        F.when(count >= WINDOW_WORDS, window).otherwise(F.array().cast("array<bigint>")).alias("windows"),
    ).drop("codes", "lines")
    # Most texts repeat no window; only the others have theirs sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.array_sort(F.transform("windows", lambda code, at: F.struct(code.alias("code"), at.alias("at"))))
    ordered = counted.select("*", F.when(repeats, placed).alias("placed")).drop("windows")
    same = lambda one, other: F.coalesce(one["code"] == other["code"], F.lit(False))
    again = F.filter("placed", lambda one, at: same(one, F.get("placed", at - 1)) | same(one, F.get("placed", at + 1)))
    starts = ordered.select("*", F.array_sort(F.transform(again, lambda one: one["at"])).alias("starts")).drop("placed")
    new_words = F.transform("starts", lambda start, at: F.least(
        F.lit(WINDOW_WORDS), F.coalesce(F.get("starts", at + 1) - start, F.lit(WINDOW_WORDS))))
    return starts.select("*", F.coalesce(F.aggregate(new_words, F.lit(0).cast("long"), lambda a, b: a + b),
                                         F.lit(0).cast("long")).alias("n_repeat_words")).drop("starts")


def rule_ledger(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the columns ``keep``, the measures and ``failed_rules``.

    Bit ``n`` of ``failed_rules`` is set where rule ``n`` of ``RULES`` fails.  A null text is an
    empty one, which fails for having few words; repeated rows each get a row.
    """
    # Unfolding one struct holds back filters on the measures; moved before the steps above, a filter
    # would repeat each step for every element that a later one looks at.
    measured = _measures(docs.select("doc_id", "text", *keep)).select(
        "doc_id", *keep, F.inline(F.array(F.struct(*MEASURES))))
    bits = [F.when(F.expr(test), F.lit(BITS[name])).otherwise(0) for name, test in RULES.items()]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed.cast("long"))


def fails(version: int) -> Column:
    """Whether a ledger row fails any rule that this version of the policy enforces."""
    return F.col("failed_rules").bitwiseAND(sum(BITS[name] for name in POLICIES[version])) != 0


def ablations(ledger: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that no other rule rejects.

    Documents are first counted by their bits, so the rules are compared over a few rows.
    """
    mask = sum(BITS[name] for name in POLICIES[version])
    counts = ledger.groupBy(F.col("failed_rules").bitwiseAND(mask).alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(BITS[name]).alias("bit"))
                                for name in POLICIES[version])))
    hit = counts.select("*", rules.alias("of")).where(F.col("bits").bitwiseAND(F.col("of.bit")) != 0)
    return hit.groupBy("of.rule").agg(
        F.sum("count").alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("of.bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"))


def document_quality_job(spark: SparkSession, source: str) -> DataFrame:
    """Measures of every document and the verdict of the current policy."""
    ledger = rule_ledger(read_table(spark, source, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         fails(1).alias("base_failed"), (~fails(CURRENT_POLICY)).alias("kept"),
                         "failed_rules")
