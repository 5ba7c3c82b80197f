"""How likely texts are under a language model that is trained on the same corpus.

The model tells the next word in two steps: its class from the words before it
(``class_model``), then the word within its class by frequency.  Every frequent word is a class of
its own, other repeated words share classes, and one class stands for all words that are as good as
new.  The exact counts of all words stay a table.  Only the most frequent words go to every task; the
rare rest, which no text holds often, looks its counts up in that table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.llm.class_model import ClassModel, Places, add_rows, class_scores, context_rows, learn_from
from starsales.llm.tables import read_table, saved
from starsales.llm.text_arrays import Texts, byte_slices, mixed, ranges, span_hashes, texts_of, words_of

#: Classes of words, and rows of the table of context features at most: together the size of the model.
CLASSES, TABLE_ROWS = 128, 1 << 17
#: Tokens of the training text for each row of a smaller table.
ROW_TOKENS = 8
#: Words whose counts every task holds at most (16 bytes each).
KNOWN_WORDS = 1 << 20
#: The training documents are learned from in this many parts; tasks exchange what they learned after each.
PARTS = 2
#: Bytes of text that a training task takes at least.
TASK_BYTES = 64 << 20
#: Bytes of text whose words a task counts before it passes them on.
COUNT_BYTES = 4 << 20
#: Bytes of text that a task scores, or learns from, at a time, beside the model that it holds.
MODEL_BYTES = 1 << 20
#: The code of the token that ends every text.  As a word it is the empty string, which no text holds.
END = 0x2E


_indexes: dict[str, object] = {}


class Tokens(NamedTuple):
    """The tokens of several texts: code, text number, and the text's first token for each text."""

    codes: np.ndarray
    row: np.ndarray
    starts: np.ndarray


class Vocabulary(NamedTuple):
    """Codes (sorted) and counts of the words that tasks know, and figures of the whole training text.

    ``mass`` has the tokens of each class; class 0 holds the words that ``codes`` lacks.  ``new_share`` is
    the probability that a word of class 0 never occurred in training.
    """

    codes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    mass: np.ndarray
    tokens: int
    words: int
    new_share: float

    def entries(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class and count of each token; both are 0 for words that tasks don't know."""
        at = self.index().get_indexer(codes)
        return np.append(self.classes, np.int16(0))[at].astype(np.int64), np.append(self.counts, 0)[at]

    def index(self) -> pd.Index:
        """The codes as a hash index, built once by each worker."""
        if _indexes.get("codes") is not self.codes:
            _indexes.update(codes=self.codes, index=pd.Index(self.codes))
        return _indexes["index"]


def tokens_of(texts: Texts) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """All words and the end of every text; also where each token's bytes begin and end."""
    words = words_of(texts)
    ends = np.cumsum(np.bincount(words.row, minlength=len(texts.starts) - 1))
    codes = np.insert(span_hashes(texts.data, words.first, words.end), ends, np.uint64(END))
    row = np.insert(words.row, ends, np.arange(len(ends)))
    starts = np.append(0, ends[:-1] + np.arange(1, len(ends)))[:len(ends)]
    return Tokens(codes, row, starts), np.insert(words.first, ends, 0), np.insert(words.end, ends, 0)


def _strings(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.Array:
    """The bytes of each stretch as a string."""
    sizes = end - first
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data[ranges(first, sizes)]))


def is_held_out(doc_id: Column) -> Column:
    """A seventh of all documents, by id, that the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``count`` for every word of ``text`` in lower case; the end of a text is the empty word."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", COUNT_BYTES):
            texts = texts_of(batch.column("text"), lower=True)
            tokens, first, end = tokens_of(texts)
            which, different = pd.factorize(tokens.codes)
            at, counts = np.zeros(len(different), np.int64), np.bincount(which)
            at[which] = np.arange(len(which))
            yield pa.RecordBatch.from_arrays([_strings(texts.data, first[at], end[at]), pa.array(counts)], ["word", "count"])

    return docs.select("text").mapInArrow(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The code of each word instead of the word, which may be long."""
    for batch in byte_slices(batches, "word"):
        texts = texts_of(batch.column("word"))
        codes = span_hashes(texts.data, texts.starts[:-1], texts.starts[1:])
        codes[texts.starts[:-1] == texts.starts[1:]] = END
        yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), batch.column("count")], ["code", "count"])


def vocabulary(counts: DataFrame) -> Vocabulary:
    """What every task needs to know about the words of ``counts``.

    Tasks turn the words into codes, so that only two numbers a word pass through Spark's driver.
    """
    once, twice = F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)
    tokens, words, new, known = counts.agg(F.sum("count"), F.count("*"), once, twice).first()
    frequent = (counts.where(F.col("count") > 1).orderBy(F.desc("count"), "word").limit(KNOWN_WORDS)
                .mapInArrow(_coded, "code long, count long").toArrow())
    codes, held = frequent.column("code").to_numpy().view(np.uint64), frequent.column("count").to_numpy()
    single = CLASSES // 2
    classes = single + 1 + (mixed(codes) % np.uint64(CLASSES - single - 1)).astype(np.int16)
    classes[:single] = np.arange(1, len(classes[:single]) + 1)
    mass = np.bincount(classes, held, CLASSES)
    mass[0] = (tokens or 0) - held.sum()
    order = np.argsort(codes)
    return Vocabulary(codes[order], held[order], classes[order], mass, tokens or 0, words,
                      (new + 1) / (new + 2 * known + 2))


#: What tasks tell of the rows that they changed.
CHANGES = "row int, uses binary, change binary"


def train(docs: DataFrame, words: Vocabulary) -> ClassModel:
    """Learn the classes' contexts from every text of ``docs`` (``doc_id``, ``text``).

    Each task learns on from the common model over its own texts and returns the rows of the table
    that it changed.  A row's new scores are the mean of the tasks' scores, weighted by their uses of them.
    Only the table, whose size is fixed, passes through Spark's driver.
    """
    # Class 0 always stays possible, for words that no training text has.
    mass = np.maximum(words.mass, np.arange(CLASSES) == 0)
    rows = min(TABLE_ROWS, 1 << (words.tokens // ROW_TOKENS).bit_length())
    model = ClassModel.new(np.where(mass > 0, np.log(np.maximum(mass, 1) / mass.sum()), -1e9), rows).packed()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = 1 + min(size // PARTS // TASK_BYTES, 2 * docs.sparkSession.sparkContext.defaultParallelism)
    for part in range(PARTS):
        chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)) == part).select("text").coalesce(tasks)
        # Sent by itself, so that the tasks' copies can go as soon as the part is learned.
        sent = docs.sparkSession.sparkContext.broadcast((model, words))
        found = chosen.mapInArrow(_learner(sent), CHANGES)
        merged = found.repartition("row").mapInArrow(_merger(model.table.shape), CHANGES)
        # One partition after the other, so that Spark's driver never holds all changes beside the table.
        for row, uses, change in merged.toLocalIterator():
            model.table[row] += np.frombuffer(change, np.float16).reshape(model.base.shape)
            model.uses[row] += np.frombuffer(uses, np.int64)
        sent.destroy()
    # Scores need no counts of uses, so that tasks needn't hold them.
    return model._replace(uses=np.zeros((0, model.uses.shape[1]), np.int64))


def _changes(batch: pa.RecordBatch, shape: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of a table of that shape, their uses and their changes."""
    held = lambda name, kind: np.frombuffer(b"".join(batch.column(name).to_pylist()), kind)
    return (batch.column("row").to_numpy(), held("uses", np.int64).reshape(-1, shape[1]),
            held("change", np.float16).reshape(-1, *shape[1:]).astype(np.float32))


def _changed_rows(uses: np.ndarray, change: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The rows that were used, with the change that each has, worked out for a few rows at a time."""
    used = np.flatnonzero(uses.any(1))
    binary = lambda rows: pa.array([row.tobytes() for row in rows], pa.binary())
    for first in range(0, len(used), 8192):
        at = used[first:first + 8192]
        yield pa.RecordBatch.from_arrays(
            [pa.array(at.astype(np.int32)), binary(uses[at]), binary(change(at).astype(np.float16))], ["row", "uses", "change"])


def _learner(sent: Broadcast):
    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words = sent.value
        own = model.copy()
        for batch in byte_slices(batches, "text", MODEL_BYTES):
            tokens, _, _ = tokens_of(texts_of(batch.column("text"), lower=True))
            learn_from(own, context_rows(tokens.codes, tokens.starts, len(own.table)), words.entries(tokens.codes)[0])
        yield from _changed_rows(own.uses - model.uses, lambda at: own.table[at] - model.table[at])

    return learn


def _merger(shape: tuple[int, int, int]):
    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change, uses = np.zeros(shape, np.float32), np.zeros(shape[:2], np.int64)
        for batch in batches:
            at, used, changed = _changes(batch, shape)
            places = Places.of(at)
            changed *= used[:, :, None]
            for table, rows in (uses, used), (change.reshape(len(change), -1), changed.reshape(len(at), -1)):
                add_rows(table, places, rows, np.ones(len(places.named)))
        yield from _changed_rows(uses, lambda at: change[at] / np.maximum(uses[at], 1)[:, :, None])

    return merge


PARTIAL = "row long, doc_id long, word string, n_tokens long, times long, base_score double, score double"


def _scorer(sent: Broadcast):
    """Scores each text's known words at once, and lists its other words with what their contexts say."""
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words = sent.value
        own, total = model.copy(), words.tokens + words.words + 1
        for batch in byte_slices(batches, "text", MODEL_BYTES):
            texts = texts_of(batch.column("text"), lower=True)
            tokens, first, end = tokens_of(texts)
            classes, counts = words.entries(tokens.codes)
            likely = class_scores(own, context_rows(tokens.codes, tokens.starts, len(own.table)), classes)
            known, count = counts > 0, batch.num_rows
            likely[known] += np.log10(counts[known] / words.mass[classes[known]])
            add = lambda values: np.bincount(tokens.row[known], values, count)
            rest = np.flatnonzero(~known)
            pairs = mixed(tokens.codes[rest]) + tokens.row[rest].astype(np.uint64)
            _, at, which = np.unique(pairs, return_index=True, return_inverse=True)
            at, some = rest[at], len(at)
            held = tokens.row[at]
            column = lambda name: pa.concat_arrays([batch.column(name), batch.column(name).take(pa.array(held))])
            yield pa.RecordBatch.from_arrays(
                [column("row"), column("doc_id"),
                 pa.concat_arrays([pa.nulls(count, pa.string()), _strings(texts.data, first[at], end[at])]),
                 pa.array(np.append(np.bincount(tokens.row, minlength=count), np.zeros(some, np.int64))),
                 pa.array(np.append(np.bincount(tokens.row[known], minlength=count), np.bincount(which, minlength=some))),
                 pa.array(np.append(add(np.log10((counts[known] + 1) / total)), np.zeros(some))),
                 pa.array(np.append(add(likely[known]), np.bincount(which, likely[rest], some)))],
                ["row", "doc_id", "word", "n_tokens", "times", "base_score", "score"])

    return score


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """The log10 probability of every text under a model of all texts that aren't held out.

    ``docs`` has ``doc_id`` and ``text`` and is read several times; pass a stored table.  Words are runs of
    visible characters in lower case, and the end of a text is a token too, so that an empty or null text
    has one.  Repeated rows are texts of their own, other columns are ignored, and an empty table gives no
    rows.  Without training texts every token counts as a new word.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (by smoothed word frequencies alone) and ``score`` (by the model).  Both are distributions
    over all training words and one event for any new word.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    training = docs.where(~held_out)
    counts = saved(word_counts(training))
    words = vocabulary(counts)
    model = train(training, words)
    # A worker loads what is sent by itself once for all its tasks.
    sent = docs.sparkSession.sparkContext.broadcast((model, words))
    partial = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(_scorer(sent), PARTIAL)
    # A text's own row has no word to look up.  It gets a key that no word can have and that is never frequent.
    partial = partial.withColumn("word", F.coalesce("word", F.concat(F.lit(" "), F.col("row").cast("string"))))
    found = partial.join(counts, "word", "left")
    rare, c = F.col("n_tokens") == 0, F.coalesce("count", F.lit(0))
    is_new, times = rare & (c == 0), F.col("times")
    total = float(words.tokens + words.words + 1)
    old_share = (1 - words.new_share) / max(float(words.mass[0]), 1.0)
    within = F.when(~rare, 0.0).when(is_new, float(np.log10(words.new_share))).otherwise(F.log10(c * old_share))
    return (found.groupBy("row", "doc_id")
            .agg(F.sum("n_tokens").alias("n_tokens"), F.sum(F.when(is_new, 0).otherwise(times)).alias("n_known"),
                 F.sum(F.col("base_score") + F.when(rare, times * F.log10((c + 1) / total)).otherwise(0.0)).alias("base_score"),
                 F.sum(F.col("score") + times * within).alias("score"))
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                    F.lit(words.tokens).cast("long").alias("train_tokens"), "base_score", "score"))


def text_likelihood_job(spark: SparkSession, source: str) -> DataFrame:
    """The likelihood of every stored document, a seventh of which the model never saw."""
    return score_texts(read_table(spark, source, "documents"), is_held_out(F.col("doc_id")))
