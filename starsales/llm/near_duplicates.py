"""Groups of near-duplicate documents by the overlap of their word shingles.

1. Each document's set of shingles gets a similarity sketch.  Rounds of hashing throw the shingles
   into the sketch's bins until every bin holds one; from a certain round on, each round fills one
   bin for sure.  Two sets agree in a bin with the probability of their similarity.
2. Documents with equal sets are taken together.  The others meet where a band of bins agrees.
3. Pairs that met are compared on their full sets, and links join into components.

A component of thousands of copies has millions of pairs.  So each document is first compared with
the one that it met most often among the first ones of its buckets.  Documents still apart from a
component that they met are then held against all of it.  No pair that met is left out, unless its two
documents are in one component already.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.functions.components import connected
from starsales.llm.tables import read_table, saved
from starsales.llm.text_arrays import Texts, byte_slices, mixed, ranges, span_hashes, texts_of, words_of

#: Bands and the bins in each.  Sets with a similarity of 0.8 miss each other in all bands with a
#: probability of 0.00001.
BANDS, BAND_BINS = 50, 7
#: Documents of each side that one task compares at a time.
BLOCK_DOCUMENTS = 2000

_EMPTY = np.uint64(2**64 - 1)
_STEP = 0x9E3779B97F4A7C15


def shingles_of(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as 64-bit codes, sorted, and the number for each text.

    A text with fewer than ``width`` words has one shingle, its whole sequence; one without words
    has none.
    """
    words = words_of(texts)
    hashes = span_hashes(texts.data, words.first, words.end)
    per_row = np.bincount(words.row, minlength=len(texts.starts) - 1)
    left = (np.cumsum(per_row)[words.row] - np.arange(len(hashes))) if len(hashes) else per_row[:0]
    code = np.zeros(len(hashes), np.uint64)
    for shift in range(width):
        inside = left > shift
        follower = np.where(inside, np.roll(hashes, -shift), np.uint64(0))
        code = mixed(code * np.uint64(3) + follower + np.uint64(shift))
    starts = (left >= width) | ((left == per_row[words.row]) & (left < width))
    code, row = code[starts], words.row[starts]
    order = np.lexsort((code, row))
    code, row = code[order], row[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (row[1:] != row[:-1])
    return code[new], np.bincount(row[new], minlength=len(texts.starts) - 1)


def sketches_of(codes: np.ndarray, sizes: np.ndarray, bins: int) -> np.ndarray:
    """A sketch of ``bins`` values for each set; ``codes`` holds the sets one after the other.

    In each of the first ``bins`` rounds every element picks a bin and a value by its hash; in round
    ``bins + n`` all go to bin ``n``.  A bin keeps the smallest value of its earliest round.  Sets
    drop out once they are full, so large sets take one or two rounds.
    """
    out = np.full((len(sizes), bins), _EMPTY)
    row, codes = np.repeat(np.arange(len(sizes)), sizes), codes
    for turn in range(2 * bins):
        drawn = mixed(codes + np.uint64(_STEP * (turn + 1) % 2**64))
        at = ((drawn >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        if turn >= bins:
            at[:] = turn - bins
        np.minimum.at(out.reshape(-1), row * bins + at,
                      (np.uint64(turn) << np.uint64(32)) | (drawn & np.uint64(2**32 - 1)))
        active = np.unique(row)
        open_rows = np.zeros(len(sizes), bool)
        open_rows[active] = (out[active] == _EMPTY).any(1)
        going = open_rows[row]
        if not going.any():
            break
        codes, row = codes[going], row[going]
    return out


def band_codes(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit code for each band of each sketch, different for different bands."""
    parts = sketches.reshape(len(sketches), BANDS, BAND_BINS)
    code = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for bin_ in range(BAND_BINS):
        code = mixed(code * np.uint64(3) + parts[:, :, bin_])
    return code


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                                    pa.array(values.view(np.int64)))


def sketched(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, two codes that stand for the whole set, and the codes of its bands."""
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text"):
            codes, sizes = shingles_of(texts_of(batch.column("text"), lower=True), width)
            ends = np.cumsum(sizes)
            whole = []
            for salt in (1, 2):
                sums = np.append(np.uint64(0), np.cumsum(mixed(codes ^ np.uint64(salt)), dtype=np.uint64))
                whole.append((sums[ends] - sums[ends - sizes]).view(np.int64))
            bands = band_codes(sketches_of(codes, sizes, BANDS * BAND_BINS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), *map(pa.array, whole),
                 _lists(bands.reshape(-1), np.full(len(sizes), BANDS))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc`` and its full set of shingles."""
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text"):
            codes, sizes = shingles_of(texts_of(batch.column("text"), lower=True), width)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), _lists(codes, sizes)], ["doc", "shingles"])

    return docs.mapInArrow(sets, "doc long, shingles array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``hub``, ``doc``) whose sets overlap by ``percent`` of their union or more."""
    hubs = sets.select(F.col("doc").alias("hub"), F.col("shingles").alias("hub_shingles"))
    shared = F.size(F.array_intersect("shingles", "hub_shingles"))
    return (pairs.join(sets, "doc").join(hubs, "hub")
            .where(100 * shared >= percent * (F.size("shingles") + F.size("hub_shingles") - shared))
            .select("hub", "doc"))


def _links(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links that connect every component of the documents that met in a bucket.

    ``met`` has ``bucket``, ``doc`` and ``first``, the bucket's smallest.
    """
    shared = met.where("doc != first").groupBy("doc", "first").agg(F.count("*").alias("buckets"))
    nearest = shared.groupBy("doc").agg(F.max_by("first", F.struct("buckets", -F.col("first"))).alias("hub"))
    links = saved(confirmed(nearest.select("hub", "doc"), sets, percent))
    labels = connected(links).withColumnsRenamed({"node": "doc"})
    labelled = met.join(labels, "doc", "left").select("bucket", "doc", F.coalesce("component", "doc").alias("component"))
    leaders = labelled.groupBy("bucket").agg(F.min("component").alias("leading"), F.max("component").alias("other"))
    apart = labelled.join(leaders.where("leading != other").drop("other"), "bucket")
    return links.union(links_in_blocks(apart, sets, percent))


def links_in_blocks(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """A confirmed link for each document outside its bucket's leading component, where there is one.

    ``apart`` has ``doc``, its ``component`` and the ``leading`` one.  The documents outside are held
    against all that share a bucket with that leading component, a block of each at a time.  Pairs are
    never rows: a task counts the shared shingles and returns one link for each component reached.
    """
    present = apart.select("leading", "component", "doc").distinct()
    outside = F.col("component") != F.col("leading")
    blocks = lambda count: F.ceil(count / BLOCK_DOCUMENTS).cast("int")
    present = saved(present.join(present.groupBy("leading").agg(
        blocks(F.count("*")).alias("all_blocks"), blocks(F.count_if(outside)).alias("outer_blocks")), "leading"))
    place = lambda count: F.pmod(F.xxhash64("doc"), F.col(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    key = ["leading", "outer_block", "block"]
    outer = present.where(outside).select(
        "leading", "component", "doc", place("outer_blocks").alias("outer_block"), each("all_blocks").alias("block"))
    all_ = present.select(
        "leading", "component", "doc", place("all_blocks").alias("block"), each("outer_blocks").alias("outer_block"))

    def compare(ones: pa.Table, others: pa.Table) -> pa.Table:
        hubs, docs = [], []
        codes, owner, sizes = _flat_sets(others)
        order = np.argsort(codes)
        codes, owner = codes[order], owner[order]
        ids, groups = others.column("doc").to_numpy(), others.column("component").to_numpy()
        own_codes, _, own_sizes = _flat_sets(ones)
        ends = np.cumsum(own_sizes)
        for doc, group, begin, end in zip(ones.column("doc").to_pylist(), ones.column("component").to_pylist(),
                                          ends - own_sizes, ends):
            first, last = (np.searchsorted(codes, own_codes[begin:end], side=side) for side in ("left", "right"))
            shared = np.bincount(owner[ranges(first, last - first)], minlength=len(ids))
            linked = (100 * shared >= percent * (sizes + (end - begin) - shared)) & (groups != group)
            _, one_each = np.unique(groups[linked], return_index=True)
            hubs.extend(ids[linked][one_each].tolist())
            docs.extend([doc] * len(one_each))
        return pa.table({"hub": pa.array(hubs, pa.int64()), "doc": pa.array(docs, pa.int64())})

    # Aliases tell the columns of the two sides apart, which come from the same tables.
    with_sets = lambda docs: docs.join(sets, "doc").select(
        *(F.col(c).alias(c) for c in (*key, "component", "doc", "shingles"))).groupBy(*key)
    return (with_sets(outer).cogroup(with_sets(all_))
            .applyInArrow(compare, "hub long, doc long"))


def _flat_sets(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All shingles of some sets, the number of the set that each is in, and the sizes of the sets."""
    sizes = pc.list_value_length(rows.column("shingles")).to_numpy().astype(np.int64)
    return pc.list_flatten(rows.column("shingles")).to_numpy(), np.repeat(np.arange(len(sizes)), sizes), sizes


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Texts are compared by their sets of ``width``-word shingles, ASCII letters in lower case.  Two
    documents are linked if the sets share at least ``percent`` of their union; ``component_id`` is
    the smallest ``doc_id`` reachable over links, and that document is ``kept``.  Texts without words,
    null ones included, have no shingles and no links.  Repeated rows share a ``doc_id``, so they are
    kept or not together.  A null ``doc_id`` is never linked and kept.
    """
    sketches = saved(sketched(docs, width))
    whole_set = ["set_a", "set_b", "n_shingles"]
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    leaders = usable.groupBy(*whole_set).agg(F.min("doc_id").alias("leader"), F.any_value("bands").alias("bands"))
    banded = leaders.select(F.explode("bands").alias("bucket"), F.col("leader").alias("doc"))
    crowded = (banded.groupBy("bucket").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
               .where("first != last").drop("last"))
    met = saved(banded.join(crowded, "bucket"))
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
             .join(met.select("doc").distinct(), "doc", "left_semi"))
    sets = saved(shingle_sets(texts, width).dropDuplicates(["doc"]))
    found = connected(_links(met, sets, percent)).withColumnRenamed("node", "leader")
    copies = usable.groupBy(*whole_set).agg(F.min("doc_id").alias("leader"))
    resolved = copies.join(found, "leader", "left").select(
        *(F.col(c).alias(f"of_{c}") for c in whole_set), F.coalesce("component", "leader").alias("component"))
    same_set = [F.col(c) == F.col(f"of_{c}") for c in whole_set]
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    return (sketches.join(resolved, same_set, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_documents_job(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles."""
    return near_duplicates(read_table(spark, source, "documents"), width=2)
