"""Exact nearest vectors by inner product, with most components never read."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsales.llm.tables import read_table

#: Candidates in a shard and queries in a block: what one task holds.
SHARD_VECTORS = 8192
BLOCK_QUERIES = 8192
#: Candidates scored between two looks at the score to beat.
STRIDE = 1024
#: Components become integers in units of one part in this many.
SCALE = 256
FOUND = "query_id long, vec_id long, score long"


def matrix_of(column: pa.ListArray) -> np.ndarray:
    """One row of integers per vector, shorter ones filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def search_shard(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ``k`` best vectors of a shard for each query: its id, their ids and scores.

    A term is a dimension with a sign; its postings are the vectors whose component has that sign,
    which are those that the term lifts.  Terms whose bounds together stay below the score to beat
    are not essential: a vector in no essential posting cannot reach it.  The others are scored on
    essential terms first, and on the rest while their bound still reaches the score to beat.
    """
    blocks = [slice(a, a + STRIDE) for a in range(0, len(ids), STRIDE)]
    postings = [(np.ascontiguousarray(vectors[b].T), vectors[b].max(0), vectors[b].min(0)) for b in blocks]
    for query, own in zip(queries, query_ids):
        scores, found, least = np.zeros(0, vectors.dtype), np.zeros(0, np.int64), -np.inf
        for block, (components, most, fewest) in zip(blocks, postings):
            bounds = np.maximum(np.maximum(query * most, query * fewest), 0)
            order = np.argsort(bounds)
            reach = np.cumsum(bounds[order])
            split = int(np.searchsorted(reach, least, side="left"))
            essential = order[split:]
            near = np.flatnonzero(((components[essential] * query[essential, None]) > 0).any(0)
                                  if split else ids[block] == ids[block])
            near = near[ids[block][near] != own]
            partial = query[essential] @ components[np.ix_(essential, near)]
            for upto in range(split, 0, -8):
                alive = partial + reach[upto - 1] >= least
                near, partial = near[alive], partial[alive]
                some = order[max(0, upto - 8):upto]
                partial = partial + query[some] @ components[np.ix_(some, near)]
            scores, found = np.append(scores, partial), np.append(found, ids[block][near])
            best = np.lexsort((found, -scores))[:k]
            scores, found = scores[best], found[best]
            least = scores[-1] if len(scores) == k else -np.inf
        yield own, found, scores


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for every query row.

    ``vectors`` has ``vec_id`` and ``embedding``.  Components become ``floor(256 * x)``.  Rows whose
    vector is null or holds a null or non-finite component take no part; a shorter vector counts as
    filled up with zeros; ties go to the smaller id.  A row is no candidate for queries of its id.
    Scores are exact and must fit 64 bits.

    Queries meet the candidates in blocks: every pair of a query block and a shard is one task, and
    the shards' best rows are merged.  Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = (vectors.where(F.col("vec_id").isNotNull() & finite)
             .select(F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("asks"),
                     F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")))
    sizes = whole.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = 1 + sizes[0] // SHARD_VECTORS, 1 + sizes[1] // BLOCK_QUERIES
    place = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    asked = (whole.where("asks").select("vec_id", "vector", place(blocks).alias("block"),
                                        every(shards).alias("shard")))
    held = whole.select("vec_id", "vector", place(shards).alias("shard"), every(blocks).alias("block"))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ask, rows = (t.column("vector").combine_chunks() for t in (queries, candidates))
        ask, rows = (matrix_of(v.chunk(0) if isinstance(v, pa.ChunkedArray) else v) for v in (ask, rows))
        width = max(ask.shape[1], rows.shape[1])
        ask, rows = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (ask, rows))
        # Floating point is faster, and exact as long as no score can pass 53 bits.
        most = width * np.prod([max(int(m.max(initial=0)), -int(m.min(initial=0))) for m in (ask, rows)], dtype=object)
        ask, rows = (m.astype(np.float64 if most < 2**53 else np.int64) for m in (ask, rows))
        found = list(search_shard(ask, queries.column("vec_id").to_numpy(), rows,
                                  candidates.column("vec_id").to_numpy(), k)) if len(rows) else []
        return pa.table({
            "query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64),
            "vec_id": np.concatenate([f[1] for f in found] or [np.zeros(0, np.int64)]),
            "score": np.concatenate([f[2] for f in found] or [np.zeros(0)]).astype(np.int64)})

    merged = asked.groupBy("block", "shard").cogroup(held.groupBy("block", "shard")).applyInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, source: str) -> DataFrame:
    """The five nearest vectors of every row whose id is divisible by 50."""
    return nearest(read_table(spark, source, "embeddings"), F.col("vec_id") % 50 == 0, 5)
