"""Packing of tokenized documents into fixed windows with the least unused room."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsales.llm.tables import read_table, saved
from starsales.llm.text_arrays import byte_slices, ranges, texts_of
from starsales.llm.token_chunks import encoder_for

#: Tokens in a training sequence.
WINDOW_TOKENS = 1024
#: The id that ends every document.
END_ID = 0
#: Pieces of one length are numbered in this many groups, so that no task numbers them all.
NUMBERING_GROUPS = 256

#: Pieces in a stretch of the training order at least; a stretch is packed by itself.  With few pieces to choose
#: from, windows would stay emptier.
STRETCH_PIECES = 1000
#: Stretches that the training order is cut into at most.
STRETCHES = 256

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class Slot(NamedTuple):
    """Where pieces of one length go, from the ``rank``-th of that length on.

    ``each`` of them share a window: the first one stands at ``offset`` of window ``sequence``, and the same
    holds for the next ones in as many ``windows``.
    """

    length: int
    rank: int
    each: int
    sequence: int
    offset: int
    windows: int


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = WINDOW_TOKENS,
                 with_ids: bool = False, *kept: str) -> DataFrame:
    """Tokenize every text, end it with the id 0 and cut it into pieces of ``capacity`` tokens.

    The last piece of a document holds what is left.  A null text is an empty one, which gives one
    piece of one token.  ``with_ids`` adds the token ids of each piece as ``ids``, and ``kept`` names whole
    number columns of the documents that their pieces keep.
    """
    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer)
        for batch in byte_slices(batches, "text"):
            ids, counts = encoder.tokens(texts_of(batch.column("text")))
            ids = np.insert(ids, np.cumsum(counts), END_ID).astype("<u4")
            counts += 1
            number = -(-counts // capacity)
            row = np.repeat(np.arange(len(counts)), number)
            start = ranges(np.zeros(len(number), np.int64), number) * capacity
            length = np.minimum(capacity, counts[row] - start)
            begin = (np.cumsum(counts) - counts)[row] + start
            held = memoryview(ids).cast("B")
            crc = [zlib.crc32(held[4 * a:4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length),
                       pa.array(crc, pa.int64()), pa.array(counts[row])]
            columns += [batch.column(name).take(pa.array(row)) for name in kept]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *kept]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(
                    pa.array(np.append(begin, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *kept).mapInArrow(
        pieces, ", ".join([PIECES, *(f"{name} long" for name in kept), *(["ids array<int>"] if with_ids else [])]))


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of the given lengths whose sum comes closest to ``room`` from below.

    Subset sums are the bits of one integer; ``counts`` bounds the copies of each length.  The bits
    after every step are kept, and the chosen copies are read back from them.
    """
    mask, reached, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left:
            copies = min(copies, left)
            steps.append((length, copies, reached))
            reached |= (reached << (length * copies)) & mask
            left, copies = left - copies, 2 * copies
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + copies
            total -= length * copies
    return chosen


def plan_windows(counts: dict[int, int], capacity: int) -> list[Slot]:
    """Fill windows one after the other, each with the least slack that the lengths left allow.

    Every window starts with the longest length left.  A filling is used for as many windows as the
    counts allow, so the work depends on the number of distinct lengths, not of pieces.
    """
    left, used, slots, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        window = closest_fill(rest, capacity - longest)
        window[longest] = window.get(longest, 0) + 1
        times, offset = min(left[length] // each for length, each in window.items()), 0
        for length, each in sorted(window.items(), reverse=True):
            slots.append(Slot(length, used[length], each, sequence, offset, times))
            used[length] += times * each
            left[length] -= times * each
            offset += length * each
            if not left[length]:
                del left[length]
        sequence += times
    return slots


def pack(pieces: DataFrame, capacity: int = WINDOW_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``doc_id``, ``start``, ``length`` up to ``capacity``).

    With a column ``stretch``, only pieces of one stretch share a window, and the windows of one stretch are
    numbered after those of the stretches before it.  Only the plan reaches the driver: where pieces of each
    length go, ``STRETCHES`` times.  Pieces of one length are interchangeable, so each takes the place of
    its rank among them.  ``pieces`` is read more than once; pass a saved table.  Repeated pieces each get
    a place.
    """
    if "stretch" not in pieces.columns:
        return pack(pieces.withColumn("stretch", F.lit(0)), capacity).drop("stretch")

    def plan(lengths: pa.Table) -> pa.Table:
        stretch, length, count = (lengths.column(c).to_pylist() for c in ("stretch", "length", "count"))
        slots = plan_windows(dict(zip(length, count)), capacity)
        return pa.table([*map(list, zip(*slots)), stretch[:1] * len(slots)], names=names)

    names = [*Slot._fields, "stretch"]
    lengths = pieces.groupBy(*(F.col(c).cast("long").alias(c) for c in ("stretch", "length"))).count()
    found = lengths.groupBy("stretch").applyInArrow(plan, ", ".join(f"{name} long" for name in names)).toArrow()
    found = found.sort_by([(name, "ascending") for name in ("stretch", "length", "rank")])
    slots = {name: found.column(name).to_numpy() for name in names}
    span = 1 + (slots["rank"] + slots["each"] * slots["windows"]).max(initial=0)
    keys = (slots["stretch"] * (capacity + 1) + slots["length"]) * span + slots["rank"]
    used = np.zeros(1 + slots["stretch"].max(initial=0), np.int64)
    np.maximum.at(used, slots["stretch"], slots["sequence"] + slots["windows"])
    first_window = (np.cumsum(used) - used)[slots["stretch"]] + slots["sequence"]

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stretch, size, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("stretch", "length", "rank"))
            at = np.searchsorted(keys, (stretch.astype(np.int64) * (capacity + 1) + size) * span + rank, side="right") - 1
            window, place = np.divmod(rank - slots["rank"][at], slots["each"][at])
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(first_window[at] + window), pa.array(slots["offset"][at] + place * size)],
                [*kept.schema.names, "sequence_id", "offset"])

    group = ["stretch", "length", "numbering"]
    grouped = pieces.withColumn("numbering", F.pmod(F.xxhash64("doc_id"), F.lit(NUMBERING_GROUPS)))
    before = (grouped.groupBy(*group).agg(F.count("*").alias("size"))
              .withColumn("before", F.sum("size").over(Window.partitionBy("stretch", "length").orderBy("numbering"))
                          - F.col("size")).drop("size"))
    ranked = (grouped.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy("doc_id", "start")) - 1)
              .join(before, group)
              .select(*pieces.columns, (F.col("rank") + F.col("before")).alias("rank")))
    return ranked.mapInArrow(placed, f"{_ddl(pieces)}, sequence_id long, offset long")


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)


def packed_documents_job(spark: SparkSession, source: str) -> DataFrame:
    """Every document's tokens laid out in training sequences of 1024, one row per piece."""
    return pack_documents(read_table(spark, source, "documents"))


def pack_documents(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Tokenize with the 50k byte-level vocabulary and pack, keeping a checksum of each piece's ids.

    ``with_ids`` keeps the token ids too, as ``ids``.
    """
    return pack(saved(token_pieces(docs, _vocabulary(), with_ids=with_ids)))


def pack_in_order(docs: DataFrame, position: str) -> DataFrame:
    """Pack documents so that the windows follow the order of ``position``, whole numbers from 0.

    The order is cut into stretches, each of which is packed by itself, so a piece moves within its stretch
    only.  A document may stand at several positions; ``position`` stays in the result and tells its copies
    apart.  Token ids are kept as ``ids``.
    """
    pieces = saved(token_pieces(docs, _vocabulary(), WINDOW_TOKENS, True, position))
    count, last = pieces.agg(F.count("*"), F.max(position)).first()
    stretches = min(STRETCHES, 1 + count // STRETCH_PIECES)
    stretch = F.floor(F.col(position) * stretches / F.lit((last or 0) + 1))
    return pack(pieces.withColumn("stretch", stretch)).drop("stretch")


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
