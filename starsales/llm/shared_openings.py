"""The tree of conversation openings: which turns conversations share, and what sharing saves.

Every turn has an id of fixed width, so a conversation is one byte string and its openings are the
string's beginnings at whole turns.  Conversations are dealt out in the order of these strings.  Each
task holds a stretch of that order in a radix tree, which gives it all openings in the stretch with
their figures.  Only openings that reach over the edge of a stretch are put together from several.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starsales.llm.radix_tree import RadixTree, common_length
from starsales.llm.tables import read_table, saved

#: Bytes of a turn's id: the size of its text as a big-endian number, then a digest of role and text.
TURN_BYTES, SIZE_BYTES = 16, 4
#: Conversations in a stretch, and bytes of their ids: what one task holds.
STRETCH_CONVERSATIONS, STRETCH_BYTES = 20_000, 32 << 20
#: Openings that leave a task at a time.
BATCH_ROWS = 4096
#: Conversations of a group that branch off its first one, and the most turns that they take from it.
GROUP_CONVERSATIONS, MOST_SHARED_TURNS = 5, 8

FIGURES = "depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"
NODES = f"path binary, parent binary, stretch int, conv_id long, parent_conv_id long, {FIGURES}, ends string"


@dataclass(slots=True)
class Opening:
    """A node of the tree: the last turn's size, the conversations that end here, and figures of all below."""

    depth: int
    size: int
    above: Opening | None
    ends: list[int] = field(default_factory=list)
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    inner: bool = False
    path: bytes | None = None


def turn_id(role: Column, text: Column) -> Column:
    """The id of a turn in hexadecimal digits; a null role or text is an empty one."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.lpad(F.hex(F.octet_length(text)), 2 * SIZE_BYTES, "0"),
                    F.substring(digest, 1, 2 * (TURN_BYTES - SIZE_BYTES)))


def turns_by_conversation(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, the ids of its turns in order.

    Null turns come first; turns of one number stand in the order of their ids, and repeated rows are
    turns of their own.  Rows without a ``conv_id`` belong to no conversation.  Texts stay where they
    are: a turn moves as 16 bytes.
    """
    return (conversations.where(F.col("conv_id").isNotNull())
            .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", turn_id(F.col("role"), F.col("text")).alias("id"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "id")))["id"].alias("turns")))


def branched(conversations: DataFrame) -> DataFrame:
    """Let the conversations of a group continue from the opening of the group's first one.

    Each takes its first turns, up to eight by a hash of its id, from the conversation with the
    group's lowest possible id, and keeps its own turns after as many.
    """
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (MOST_SHARED_TURNS + 1)
    first = F.col("conv_id") % GROUP_CONVERSATIONS == 0
    openings = conversations.where(first).select(F.col("conv_id").alias("group"),
                                                 F.slice("turns", 1, MOST_SHARED_TURNS).alias("opening"))
    return (conversations.withColumns({"group": F.col("conv_id") - F.col("conv_id") % GROUP_CONVERSATIONS,
                                       "taken": taken.cast("int")})
            .join(openings, "group", "left")
            .select("conv_id", F.concat(F.slice(F.coalesce("opening", F.array().cast("array<string>")), 1, F.col("taken")),
                                        F.slice("turns", F.col("taken") + 1, F.size("turns"))).alias("turns")))


def _paths(key: bytes, depth: int) -> Iterator[bytes]:
    """A short name for each opening of a conversation, from no turns up to ``depth`` turns."""
    digest = hashlib.blake2b(digest_size=16)
    for turn in range(depth + 1):
        yield digest.digest()
        digest.update(key[turn * TURN_BYTES:(turn + 1) * TURN_BYTES])


def _openings(tree: RadixTree) -> tuple[list[Opening], list[Opening], bytes]:
    """All openings in a tree, each before those below it; then those of the last conversation, and its key.

    A node of the radix tree can end within a turn's id.  Only whole turns are openings.
    """
    found = [Opening(0, 0, None)]
    line, key = found[:], bytearray()
    for above, added, values in tree.walk():
        del key[above:], line[above // TURN_BYTES + 1:]
        key += added
        for depth in range(len(line), len(key) // TURN_BYTES + 1):
            begin = (depth - 1) * TURN_BYTES
            found.append(Opening(depth, int.from_bytes(key[begin:begin + SIZE_BYTES]), line[-1]))
            line.append(found[-1])
        line[-1].ends.extend(values)
    return found, line, bytes(key)


def stretch_openings(rows: list[tuple[bytes, int]], before: int, after: int) -> list[Opening]:
    """The openings in a stretch of conversations (key and ``conv_id``) with their figures.

    ``before`` is the number of turns that the first conversation shares with the one before the
    stretch, and ``after`` the same for the last one and the one after it; -1 if there is none.
    Openings of that many turns or fewer reach over the edge: they get a ``path``, and their figures are
    this stretch's part.  For the parts to add up, the first stretch that holds an opening counts it
    as a child, and the last one as a leaf.
    """
    tree = RadixTree()
    for key, conv_id in rows:
        tree.insert(key, conv_id)
    found, last, key = _openings(tree)
    # The first conversation's openings lead the list.
    for opening, path in chain(zip(found, _paths(min(rows)[0], before)), zip(last, _paths(key, after))):
        opening.path = path
    for number in range(len(found) - 1, -1, -1):
        here, new = found[number], number > before
        here.ends.sort()
        here.n_convs += len(here.ends)
        here.conv_id = min(c for c in (here.conv_id, *here.ends[:1]) if c is not None)
        here.saved_tokens += (here.n_convs - new) * here.size
        if not here.inner:
            here.n_leaves = int(here is not last[-1] or here.depth > after)
        if above := here.above:
            above.inner = True
            above.conv_id = here.conv_id if above.conv_id is None else min(above.conv_id, here.conv_id)
            above.n_convs += here.n_convs
            above.n_children += new
            above.n_leaves += here.n_leaves
            above.saved_tokens += here.saved_tokens
    return found


def _ids(ends: list[int]) -> str:
    return ",".join(map(str, ends))


def _rows(openings: list[Opening], stretch: int) -> Iterator[dict]:
    """Openings as rows of ``NODES``; ``ends`` has the ids themselves where others may follow."""
    for o in openings:
        above = o.above
        yield {"path": o.path, "parent": above and above.path, "stretch": stretch, "conv_id": o.conv_id,
               "parent_conv_id": above.conv_id if above and not above.path else None, "depth": o.depth,
               "n_convs": o.n_convs, "n_children": o.n_children, "n_leaves": o.n_leaves,
               "saved_tokens": o.saved_tokens,
               "ends": _ids(o.ends) if o.path else hashlib.sha256(_ids(o.ends).encode()).hexdigest()}


def _in_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while batch := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch, schema)


def _put_together(parts: Iterable[dict]) -> Iterator[dict]:
    """One row for each path from its parts, which follow each other in the order of the stretches.

    The ids that end at an opening pass through a digest one part after the other, so that a
    conversation repeated without end needs no room.
    """
    for _, same in groupby(parts, itemgetter("path")):
        total, digest, filled = None, hashlib.sha256(), False
        for part in same:
            if part["ends"]:
                digest.update((b"," if filled else b"") + part["ends"].encode())
                filled = True
            if total is None:
                total = part
                continue
            total["conv_id"] = min(total["conv_id"], part["conv_id"])
            for figure in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                total[figure] += part[figure]
        yield total | {"ends": digest.hexdigest()}


def _shared_turns(bounds: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounds:
        shared = [-1 if a is None else common_length(a, b) // TURN_BYTES
                  for a, b in zip(batch.column("previous").to_pylist(), batch.column("first").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("stretch"), pa.array(shared, pa.int32())], ["stretch", "shared"])


def opening_tree(conversations: DataFrame) -> DataFrame:
    """Every opening that conversations (``conv_id``, ``turns``) begin with, with figures.

    An opening is a sequence of turns from the start, the empty one included; conversations without
    turns have only that one.  ``turns`` holds ids made by ``turn_id``.  A table without conversations
    has no openings.  Returns ``conv_id`` (the smallest that begins so), ``depth`` in turns,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (openings below that nothing continues),
    ``saved_tokens`` (bytes of text that storing shared turns once saves, below and including this one)
    and ``ends_sha256`` (digest of the ascending ids of the conversations that end here).
    """
    keys = saved(conversations.select("conv_id", F.unhex(F.array_join("turns", "")).alias("key")))
    size = keys.agg(F.count("*"), F.sum(F.octet_length("key"))).first()
    stretches = 1 + max(size[0] // STRETCH_CONVERSATIONS, (size[1] or 0) // STRETCH_BYTES)
    # Equal conversations are told apart by their ids, so that a frequent one spreads over stretches.
    dealt = saved(keys.repartitionByRange(stretches, "key", "conv_id").withColumn("stretch", F.spark_partition_id()))
    bounds = (dealt.groupBy("stretch").agg(F.min("key").alias("first"), F.max("key").alias("last"))
              .withColumn("previous", F.lag("last").over(Window.orderBy("stretch"))))
    shared = {r[0]: r[1] for r in bounds.mapInArrow(_shared_turns, "stretch int, shared int").collect()}
    following = dict(zip(sorted(shared), [shared[s] for s in sorted(shared)][1:] + [-1]))
    spark = conversations.sparkSession
    schema = to_arrow_schema(spark.createDataFrame([], NODES).schema)

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(b.column(c).to_pylist() for c in ("stretch", "key", "conv_id"))) for b in batches)
        for stretch, held in groupby(rows, itemgetter(0)):
            openings = stretch_openings([row[1:] for row in held], shared[stretch], following[stretch])
            yield from _in_batches(_rows(openings, stretch), schema)

    def put_together(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(_put_together(chain.from_iterable(b.to_pylist() for b in batches)), schema)

    nodes = saved(dealt.mapInArrow(build, NODES))
    over_edges = saved(nodes.where(F.col("path").isNotNull()).repartition("path")
                       .sortWithinPartitions("path", "stretch").mapInArrow(put_together, NODES))
    # A node with a known parent looks for none; its own id keeps such nodes from meeting in one task.
    parents = over_edges.select(F.hex("path").alias("parent_path"), F.col("conv_id").alias("edge_conv_id"))
    parent_path = F.coalesce(F.hex("parent"), F.concat(F.lit("-"), F.col("conv_id").cast("string")))
    return (nodes.where(F.col("path").isNull()).unionByName(over_edges).withColumn("parent_path", parent_path)
            .join(parents, "parent_path", "left")
            .select("conv_id", "depth", F.coalesce("edge_conv_id", "parent_conv_id").alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256")))


def shared_openings_job(spark: SparkSession, source: str) -> DataFrame:
    """The openings that the stored conversations share once those of a group branch off its first one."""
    return opening_tree(branched(turns_by_conversation(read_table(spark, source, "conversations"))))
