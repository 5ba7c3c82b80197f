"""Toxic passages and document scores from a conditional random field over words.

Only whole documents are labelled.  Words get their labels from them: a toxic document must hold
something that clean ones lack, so the fewest word features that together explain the toxic documents
mark the toxic words.  The field then learns from these words in their lines.  Its marginals give
the passages, and their sum gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.llm.label_chain import LIMIT, Chains, fit, marginals
from starsales.llm.tables import read_table, saved
from starsales.llm.text_arrays import Spans, Texts, byte_slices, mixed, span_hashes, texts_of, words_of

#: Labelled documents of each kind that the model learns from at most, and the bytes of all their texts.
#: Together they bound the memory of the fit; scoring has no such bounds.
SAMPLE_DOCUMENTS = 750
SAMPLE_BYTES = 9_000_000
#: Lines that the field learns from, for each line with a toxic word.
CLEAN_LINES = 3
#: Bytes of the word beginnings that are features beside the whole word.
PREFIXES = (4, 5, 6, 7, 8)
TOXIC_SCORE = 0.7
#: A word feature marks toxic words if chance would hardly put it into toxic documents only.
CHANCE = 1e-9
#: How much a feature's clean documents count against it, and the toxic ones it must explain.
CLEAN_WEIGHT, LEAST_EXPLAINED = 3.0, 3.0
#: Expected toxic words that count as none.
LEAST = 1e-6

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = True


class Model(NamedTuple):
    """Weights by feature code (sorted), the weight of every word, moves, and the terms of the score."""

    codes: np.ndarray
    weights: np.ndarray
    base: float
    moves: np.ndarray
    scale: np.ndarray


def word_features(texts: Texts, words: Spans) -> np.ndarray:
    """Codes of each word's features: the word without edge punctuation, and its beginnings."""
    first, end = words.first.copy(), words.end.copy()
    for _ in range(3):
        first += (first < end - 1) & _PUNCTUATION[texts.data[first]]
        end -= (first < end - 1) & _PUNCTUATION[texts.data[end - 1]]
    whole = span_hashes(texts.data, first, end)
    parts = [mixed(span_hashes(texts.data, first, np.minimum(end, first + size)) + np.uint64(size)) for size in PREFIXES]
    return np.stack([whole, *parts], 1)


def lines_of_words(texts: Texts, words: Spans) -> np.ndarray:
    """A number for the line that each word stands in, different for different texts."""
    feeds = np.append(0, np.cumsum(texts.data == 0x0A))
    return feeds[words.first] + words.row


def _telling_features(features: np.ndarray, row: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The features that mark toxic words, from the documents that hold them.

    Each turn takes the feature that explains the most toxic documents still unexplained, less what
    its share of the clean ones would explain by chance.  Features that chance would not place in
    toxic documents alone are added at the end.
    """
    codes, number = np.unique(features, return_inverse=True)
    pairs = np.unique(row.repeat(features.shape[1]).astype(np.int64) * len(codes) + number.ravel())
    doc, feature = np.divmod(pairs, len(codes))
    bad = np.bincount(feature[toxic[doc]], minlength=len(codes))
    good = np.bincount(feature[~toxic[doc]], minlength=len(codes))
    share = toxic.mean()
    by_chance = CLEAN_WEIGHT * good * share / (1 - share)
    chosen, open_ = np.zeros(len(codes), bool), toxic.copy()
    doc, feature = doc[toxic[doc]], feature[toxic[doc]]
    while len(doc):
        explains = np.bincount(feature, minlength=len(codes)) - by_chance
        best = int(np.lexsort((bad, explains))[-1])
        if explains[best] < LEAST_EXPLAINED:
            break
        chosen[best] = True
        open_[doc[feature == best]] = False
        doc, feature = doc[open_[doc]], feature[open_[doc]]
    chosen |= (good == 0) & (bad * np.log(max(share, 1e-9)) < np.log(CHANCE))
    return codes[chosen]


def learn(sample: pa.Table, toxic_share: float | None = None) -> Model | None:
    """Fit the field and the document score to labelled texts (``text``, ``toxic``).

    ``toxic_share`` is the share of toxic documents outside the sample, if it differs.  A sample of
    one kind teaches nothing; it gives no model.
    """
    toxic = sample.column("toxic").to_numpy().astype(bool)
    if not toxic.any() or toxic.all():
        return None
    texts = texts_of(pa.concat_arrays(sample.column("text").chunks), lower=True)
    words = words_of(texts)
    features = word_features(texts, words)
    marked = np.isin(features, _telling_features(features, words.row, toxic)).any(1)
    labels = (marked & toxic[words.row]).astype(np.int64)
    line = lines_of_words(texts, words)
    held = np.bincount(line, labels) > 0
    spread = mixed(np.arange(len(held), dtype=np.uint64)) / 2.0**64
    used = (held | (spread < CLEAN_LINES * held.sum() / max(1, (~held).sum())))[line]
    codes, number = np.unique(features[used], return_inverse=True)
    number = np.column_stack([number.reshape(-1, features.shape[1]), np.full(used.sum(), len(codes))])
    weights, moves = fit(number, len(codes) + 1, labels[used], Chains.of(line[used]))
    strong = np.abs(weights[:-1]) > 0.05
    model = Model(codes[strong], weights[:-1][strong], float(weights[-1]), moves, np.zeros(3))
    scale = _logistic(evidence(word_marginals(model, features, line), words.row, len(toxic)), toxic)
    share = toxic_share or toxic.mean()
    scale[-1] += np.log(share / (1 - share)) - np.log(toxic.mean() / (1 - toxic.mean()))
    return model._replace(scale=scale)


def evidence(likely: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """What a document's score is based on: the expected number of toxic words, and the length."""
    return np.column_stack([np.log(np.bincount(row, likely, rows) + LEAST),
                            np.log(np.bincount(row, minlength=rows) + 1), np.ones(rows)])


def probability(terms: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(terms @ scale, -LIMIT, LIMIT)))


def _logistic(terms: np.ndarray, toxic: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method; the penalty keeps it finite for separable data."""
    scale = np.zeros(terms.shape[1])
    for _ in range(30):
        likely = probability(terms, scale)
        slope = terms.T @ (likely - toxic) + penalty * scale
        curve = (terms.T * (likely * (1 - likely) + 1e-6)) @ terms + penalty * np.eye(len(scale))
        scale = scale - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return scale


def word_marginals(model: Model, features: np.ndarray, line: np.ndarray) -> np.ndarray:
    """The probability that each word is toxic, given its line."""
    scores = np.full(len(line), model.base)
    if len(model.codes):
        for column in features.T:
            at = np.minimum(np.searchsorted(model.codes, column), len(model.codes) - 1)
            scores += np.where(model.codes[at] == column, model.weights[at], 0.0)
    return marginals(scores, model.moves, Chains.of(line))


def score_documents(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``score`` and ``spans`` for every row of ``docs`` (``doc_id``, ``text``).

    ``spans`` lists the toxic passages as code point offsets, the end excluded.  Texts without words
    have no toxic words and a low score.  Without a model, every score is 0.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text"):
            texts = texts_of(batch.column("text"), lower=True)
            words, rows = words_of(texts), batch.num_rows
            likely = np.zeros(len(words.row))
            result = np.zeros(rows)
            if model:
                likely = word_marginals(model, word_features(texts, words), lines_of_words(texts, words))
                result = probability(evidence(likely, words.row, rows), model.scale)
            at = np.flatnonzero(likely >= 0.5)
            joins = np.append(False, (np.diff(at) == 1) & (np.diff(words.row[at]) == 0))[:len(at)]
            first, last = at[~joins], at[np.append(~joins[1:], True)[:len(at)]]
            points = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))
            base = points[texts.starts[:-1]][words.row[first]]
            spans = pa.StructArray.from_arrays(
                [pa.array(points[words.first[first]] - base), pa.array(points[words.end[last]] - base)], ["first", "end"])
            ends = np.append(0, np.cumsum(np.bincount(words.row[first], minlength=rows)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(result), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)],
                ["doc_id", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, "
               "spans array<struct<first: long, end: long>>")


def is_held_out(doc_id: Column) -> Column:
    """A third of all documents, by id, whose labels are only for measuring the model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels that a model may learn from."""
    return labels.where(F.col("toxic").isin(0, 1) & ~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")


def training_sample(docs: DataFrame, usable: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """``text`` and ``toxic`` of a bounded, repeatable choice of labelled documents.

    A document that no longer fits into ``sample_bytes`` leaves its place to the next ones.
    """
    sized = saved(docs.select("doc_id", F.octet_length("text").alias("size"))
                  .where(F.col("size") <= sample_bytes).join(usable, "doc_id"))
    chosen = {}
    for kind in (0, 1):
        left = sample_bytes
        for doc_id, size in (sized.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id", "size")
                             .select("doc_id", "size").limit(SAMPLE_DOCUMENTS).collect()):
            if size <= left:
                chosen[doc_id, kind] = True
                left -= size
    # The choice has a fixed size, so it goes to the texts and not the texts to it.
    ids = docs.sparkSession.createDataFrame(list(chosen), sized.select("doc_id", "toxic").schema)
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "toxic")


def document_toxicity_job(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity, with the passages that give it away."""
    docs = read_table(spark, source, "documents")
    usable = training_labels(read_table(spark, source, "labels"))
    model = learn(training_sample(docs, usable).toArrow(), usable.agg(F.avg("toxic")).first()[0])
    return (score_documents(docs, model)
            .select("doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "spans"))
