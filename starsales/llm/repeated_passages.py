"""Removal of passages that occur more than once in a corpus, wherever they stand.

A window is a fixed number of consecutive words.  The smallest hash among a window's short word
groups is its minimiser; equal windows have equal minimisers, and neighbouring windows mostly share
theirs.  Such a run of windows travels as one packed string to the bucket of its minimiser, where
sorting the windows shows which occur again.  Runs whose minimiser occurs nowhere else cannot hold a
repeated window and stay at home.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.llm.tables import read_table
from starsales.llm.text_arrays import (
    Spans, Texts, byte_slices, mixed, powers, ranges, span_hashes, texts_of, words_of)

WINDOW_WORDS = 35
#: Words in a group that can be a minimiser.
GROUP_WORDS = 8
#: Runs that one bucket takes.  A minimiser with more has its windows counted one by one instead,
#: by an aggregation that joins equal windows before they travel.
BUCKET_RUNS = 20_000
#: Packed text that a task sorts at a time; a bucket stays whole.
SORTED_BYTES = 2 << 20

_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)
_PLACE = np.uint64(2**28 - 1)


def window_codes(hashes: np.ndarray, count: int, base: int) -> np.ndarray:
    """A code for each ``count`` consecutive word hashes, the same wherever they stand."""
    if len(hashes) < count:
        return np.zeros(0, np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers(base, len(hashes)), dtype=np.uint64))
    back = powers(pow(base, -1, 2**64), len(hashes) - count + 1)
    return mixed((sums[count:] - sums[:-count]) * back)


def _hashed_words(texts: Texts) -> tuple[Spans, np.ndarray, np.ndarray]:
    """The words, their hashes, and the number of words from each one to the end of its text."""
    words = words_of(texts)
    per_row = np.bincount(words.row, minlength=len(texts.starts) - 1)
    left = np.cumsum(per_row)[words.row] - np.arange(len(words.row))
    return words, span_hashes(texts.data, words.first, words.end), left


def _sliding_least(values: np.ndarray, count: int) -> np.ndarray:
    """The least of each ``count`` consecutive values."""
    width = 1
    while 2 * width <= count:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    rest = count - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def runs_of(texts: Texts, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share one place of their minimiser: row, first word, windows, minimiser.

    Within a run the minimiser stands at another offset in every window, so no two are equal.
    """
    words, hashes, left = _hashed_words(texts)
    if len(hashes) < window:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    group = min(GROUP_WORDS, window)
    codes = window_codes(hashes, group, _BASES[0])
    places = (codes & ~_PLACE) | np.arange(len(codes), dtype=np.uint64)
    place = (_sliding_least(places, window - group + 1) & _PLACE).astype(np.int64)
    at = np.flatnonzero(left[:len(place)] >= window)
    place, row = place[at], words.row[at]
    new = np.ones(len(at), bool)
    new[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
    begin = np.flatnonzero(new)
    row_start = np.searchsorted(words.row, row[begin])
    return row[begin], at[begin] - row_start, np.diff(np.append(begin, len(at))), codes[place[begin]]


def _sightings(window: int) -> Callable:
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text"):
            row, start, windows, minimiser = runs_of(texts_of(batch.column("text")), window)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(row)), pa.array(start), pa.array(windows),
                 pa.array(minimiser.view(np.int64))], ["key", "start", "windows", "minimiser"])
    return find


def _list_parts(column: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """For a column of lists of structs: the row of each entry, and each field."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(sizes)), sizes), [
        f.to_numpy(zero_copy_only=False) for f in column.flatten().flatten()]


def _packed_runs(window: int) -> Callable:
    """Cut the listed runs out of each text, white space between the words included."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text"):
            texts = texts_of(batch.column("text"))
            words = words_of(texts)
            row, (start, windows, minimiser) = _list_parts(batch.column("runs"))
            word = np.searchsorted(words.row, row) + start
            first, end = words.first[word], words.end[word + windows + window - 2]
            packed = pa.LargeStringArray.from_buffers(
                len(row), pa.py_buffer(np.append(0, np.cumsum(end - first))),
                pa.py_buffer(texts.data[ranges(first, end - first)]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(minimiser), batch.column("key").take(pa.array(row)), pa.array(start),
                 packed.cast(pa.string())], ["minimiser", "key", "start", "packed"])
    return cut


def _single_windows(window: int) -> Callable:
    """The code of every window in the listed runs."""
    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text"):
            words, hashes, _ = _hashed_words(texts_of(batch.column("text")))
            row, (start, windows, _) = _list_parts(batch.column("runs"))
            at = ranges(np.searchsorted(words.row, row) + start, windows)
            codes = [window_codes(hashes, window, base)[at].view(np.int64) for base in _BASES]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(np.repeat(row, windows))),
                 pa.array(ranges(start, windows)), *map(pa.array, codes)], ["key", "start", "code_a", "code_b"])
    return code


def repeated_in(texts: Texts, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows that occur again among the texts: row, first word, word after the last."""
    words, hashes, left = _hashed_words(texts)
    at = np.flatnonzero(left >= window)
    one, two = (window_codes(hashes, window, base)[at] for base in _BASES)
    order = np.argsort(one)
    equal = (one[order][1:] == one[order][:-1]) & (two[order][1:] == two[order][:-1])
    again = np.zeros(len(at), bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    at = at[again]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (words.row[at][1:] != words.row[at][:-1])
    begin = np.flatnonzero(new)
    row = words.row[at[begin]]
    first = at[begin] - np.searchsorted(words.row, row)
    return row, first, first + np.diff(np.append(begin, len(at))) + window - 1


def _sorted_buckets(window: int) -> Callable:
    """Find repeated windows in rows that come sorted by minimiser, some whole buckets at a time."""
    def found(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        texts = texts_of(pa.concat_arrays(rows.column("packed").chunks))
        row, first, end = repeated_in(texts, window)
        start = rows.column("start").to_numpy()[row]
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays(rows.column("key").chunks).take(pa.array(row)), pa.array(start + first),
             pa.array(start + end)], ["key", "first", "end"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in byte_slices(batches, "packed", SORTED_BYTES):
            bucket = batch.column("minimiser").to_numpy()
            if held and sum(b.nbytes for b in held) >= SORTED_BYTES:
                last = held[-1].column("minimiser")[-1].as_py()
                change = int(np.searchsorted(bucket != last, True)) if bucket[0] == last else 0
                if change < len(bucket):
                    yield found(pa.Table.from_batches([*held, batch.slice(0, change)]))
                    held, batch = [], batch.slice(change)
            held.append(batch)
        if held:
            yield found(pa.Table.from_batches(held))
    return search


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words of the listed stretches from each text; one space joins the others."""
    for batch in byte_slices(batches, "text"):
        texts = texts_of(batch.column("text"))
        words = words_of(texts)
        row, (first, end) = _list_parts(batch.column("repeats"))
        begin = np.searchsorted(words.row, row)
        depth = (np.bincount(begin + first, minlength=len(words.row) + 1)
                 - np.bincount(begin + end, minlength=len(words.row) + 1))
        kept = np.cumsum(depth)[:-1] == 0
        sizes = (words.end - words.first)[kept] + 1
        data = np.append(texts.data, np.uint8(0))[ranges(words.first[kept], sizes)]
        data[np.cumsum(sizes) - 1] = 0x20
        rows = len(texts.starts) - 1
        total = np.bincount(words.row, minlength=rows)
        left = np.bincount(words.row[kept], minlength=rows)
        closing = np.cumsum(np.bincount(words.row[kept], sizes, rows).astype(np.int64))
        held = memoryview(data)
        text = [str(held[a:b - 1], "utf-8") if b > a else ""
                for a, b in zip([0, *closing[:-1].tolist()], closing.tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(total), pa.array(total - left), pa.array(text, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, bucket_runs: int = BUCKET_RUNS) -> DataFrame:
    """Remove every word that lies in a window of words which also starts anywhere else.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` for every row of ``docs``
    (``doc_id``, ``text``).  "Anywhere else" includes the same text; all windows are judged on the
    input.  Words are separated by ASCII white space and compared unchanged.  A null text has no
    words.  A ``doc_id`` names one text: rows that repeat both are copies of each other, so all
    their windows go.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("key"), "doc_id", "text")
    runs = texts.select("key", "text").mapInArrow(
        _sightings(window), "key long, start long, windows long, minimiser long")
    shared = runs.groupBy("minimiser").agg(F.count("*").alias("runs_here")).where("runs_here > 1")
    listed = (runs.join(shared, "minimiser").groupBy("key").agg(*(
        F.collect_list(F.when(rule, F.struct("start", "windows", "minimiser"))).alias(name)
        for name, rule in (("few", F.col("runs_here") <= bucket_runs), ("many", F.col("runs_here") > bucket_runs)))))
    # Both joins need the same columns of the texts, so that these are exchanged once.
    with_runs = lambda name: (texts.join(listed.where(F.size(name) > 0).select("key", F.col(name).alias("runs")), "key"))
    packed = with_runs("few").mapInArrow(
        _packed_runs(window), "minimiser long, key long, start long, packed string")
    in_buckets = packed.repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(
        _sorted_buckets(window), "key long, first long, end long")
    single = with_runs("many").mapInArrow(
        _single_windows(window), "key long, start long, code_a long, code_b long")
    again = single.groupBy("code_a", "code_b").agg(F.count("*").alias("seen")).where("seen > 1").drop("seen")
    one_by_one = single.join(again, ["code_a", "code_b"]).select(
        "key", F.col("start").alias("first"), (F.col("start") + window).alias("end"))
    repeats = (in_buckets.union(one_by_one).groupBy("key")
               .agg(F.collect_list(F.struct("first", "end")).alias("repeats")))
    return texts.join(repeats, "key", "left").mapInArrow(
        _without, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept_text string")


def repeated_passages_job(spark: SparkSession, source: str) -> DataFrame:
    """What is left of every document once repeated passages of 35 words are gone."""
    return remove_repeats(read_table(spark, source, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
