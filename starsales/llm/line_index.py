"""Removal of lines that several documents share, kept up as documents come and go.

The index counts, for every line, the documents that hold it and the smallest id among them.  Lines
are dealt to shards by their key, more of them as the index grows.  Each insertion leaves a cuckoo
filter of its lines in every shard: a line that no filter holds is new for sure and is only written;
the exact table is read for the others alone.  Deleting documents restores the counts and takes lines
that are gone out of the filters, so their next document keeps them.

A table is a list of versions, one folder for each change.  The newest row of a line counts.  A
change that stops half-way leaves no trace, because its version is never handed out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsales.llm.cuckoo_filter import CuckooFilter
from starsales.llm.tables import read_table, saved
from starsales.llm.text_arrays import Spans, Texts, byte_slices, mixed, rows_at, span_hashes, texts_of, words_of
from starsales.session import scratch_dir

#: Code points that a line's key needs; shorter lines stay, wherever they repeat.
KEY_LENGTH = 10
#: Lines of one insertion that a shard takes, about; a task holds one shard's lines and filters.
SHARD_LINES = 1 << 20

KEY = ["key_a", "key_b"]
TABLES = {
    "holders": "key_a long, key_b long, doc_id long",
    "counts": "key_a long, key_b long, n_docs long, first_doc long",
    "filters": "layer int, shards int, shard int, filter binary",
    "deleted": "doc_id long",
}


def lines_of(texts: Texts) -> Spans:
    """Every stretch of a text between line feeds, empty ones included; an empty text has one."""
    feeds = np.flatnonzero(texts.data == 0x0A)
    first = np.sort(np.append(texts.starts[:-1], feeds + 1), kind="stable")
    # A feed that ends a text is followed by one more, empty line of the same text.
    row = np.sort(np.append(np.arange(len(texts.starts) - 1), rows_at(texts, feeds)), kind="stable")
    last = np.append(row[1:] != row[:-1], True)[:len(row)]
    end = np.where(last, texts.starts[1:][row], np.append(first[1:], 0) - 1)
    return Spans(first, end, row)


def line_keys(texts: Texts, lines: Spans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two codes for each line's key, and whether the key is long enough to count.

    The key is the line without white space at its ends; ``texts`` has ASCII letters in lower case.
    """
    words = words_of(texts)
    begin, stop = np.searchsorted(words.first, lines.first), np.searchsorted(words.first, lines.end)
    filled = begin < stop
    first, end = lines.first.copy(), lines.first.copy()
    first[filled], end[filled] = words.first[begin[filled]], words.end[stop[filled] - 1]
    points = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))
    code = span_hashes(texts.data, first, end)
    again = span_hashes(texts.data ^ np.uint8(0x5A), first, end)
    return code.view(np.int64), again.view(np.int64), points[end] - points[first] >= KEY_LENGTH


def _held_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in byte_slices(batches, "text"):
        texts = texts_of(batch.column("text"), lower=True)
        lines = lines_of(texts)
        one, two, counts = line_keys(texts, lines)
        yield pa.RecordBatch.from_arrays(
            [pa.array(one[counts]), pa.array(two[counts]),
             batch.column("doc_id").take(pa.array(lines.row[counts]))], [*KEY, "doc_id"])


def _without_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop each text's lines whose keys are listed in ``dropped``; other columns stay."""
    for batch in byte_slices(batches, "text"):
        column = batch.column("text")
        texts, lowered = texts_of(column), texts_of(column, lower=True)
        lines = lines_of(texts)
        listed = batch.column("dropped")
        sizes = listed.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        in_row = lambda code, row: mixed(mixed(code.view(np.uint64)) + row.astype(np.uint64))
        gone = np.isin(in_row(line_keys(lowered, lines)[0], lines.row),
                       in_row(listed.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(sizes)), sizes)))
        data, kept = memoryview(texts.data), [[] for _ in sizes]
        for row, first, end in zip(*(part[~gone].tolist() for part in (lines.row, lines.first, lines.end))):
            kept[row].append(str(data[first:end], "utf-8"))
        rows = len(sizes)
        others = batch.drop_columns(["text", "dropped"])
        yield pa.RecordBatch.from_arrays(
            [*others.columns, pa.array(np.bincount(lines.row, minlength=rows)),
             pa.array(np.bincount(lines.row[gone], minlength=rows)),
             pa.array(["\n".join(part) for part in kept], pa.string())],
            [*others.schema.names, "n_lines", "n_dropped", "kept_text"])


class LineIndex:
    """The lines of a growing and shrinking set of documents, stored under ``path``.

    ``version`` is the last finished change, 0 for a new index; keep it to open the index again.
    An insertion has as many shards as its lines need at ``shard_lines`` each, and no fewer than those before.
    """

    def __init__(self, spark: SparkSession, path: str, version: int = 0, shard_lines: int = SHARD_LINES):
        self.spark, self.path, self.version, self.shard_lines = spark, path.rstrip("/"), version, shard_lines

    def _part(self, name: str, version: int) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(f"{self.path}/{name}/{version}")

    def _none(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], TABLES[name])

    def _log(self, name: str) -> DataFrame:
        """All rows of a table up to the current version, with the version that wrote them."""
        parts = [self._part(name, version).withColumn("version", F.lit(version))
                 for version in range(1, self.version + 1)]
        return reduce(DataFrame.union, parts or [self._none(name).withColumn("version", F.lit(0))])

    def _write(self, name: str, rows: DataFrame) -> DataFrame:
        """Store a table's part of the coming version, over what a stopped attempt may have left."""
        rows.write.mode("overwrite").parquet(f"{self.path}/{name}/{self.version + 1}")
        return self._part(name, self.version + 1)

    def holders(self) -> DataFrame:
        """``key_a``, ``key_b``, ``doc_id``: which documents hold each line now."""
        deleted = self._log("deleted").withColumnsRenamed({"version": "until", "doc_id": "gone"})
        held = self._log("holders")
        return held.join(deleted, (held["doc_id"] == deleted["gone"]) & (held["version"] < deleted["until"]),
                         "left_anti").drop("version")

    def counts(self) -> DataFrame:
        """``key_a``, ``key_b``, ``n_docs``, ``first_doc`` for every line that a document holds now."""
        return self._newest(self._log("counts")).where("n_docs > 0")

    @staticmethod
    def _newest(log: DataFrame) -> DataFrame:
        return log.groupBy(*KEY).agg(F.max_by(F.struct("n_docs", "first_doc"), "version").alias("row")).select(
            *KEY, "row.*")

    def _filters(self) -> DataFrame:
        """The newest filter of every shard of every insertion, or ``layer``."""
        return self._log("filters").groupBy("layer", "shards", "shard").agg(F.max_by("filter", "version").alias("filter"))

    def _shards_for(self, lines: int) -> int:
        """Shards for a coming insertion: a power of two, so that each lies within one shard of any earlier one."""
        before = self._log("filters").agg(F.max("shards")).first()[0] or 1
        least = max(before, int(self.spark.conf.get("spark.sql.shuffle.partitions")), -(-lines // self.shard_lines))
        return 1 << (least - 1).bit_length()

    @staticmethod
    def _shard(shards: Column) -> Column:
        return F.pmod("key_a", shards).cast("int").alias("shard")

    def insert(self, docs: DataFrame) -> None:
        """Add documents (``doc_id``, ``text``) that the index doesn't hold.

        Rows that repeat a ``doc_id`` are one document; rows without one are left out.
        """
        layer = self.version + 1
        held = self._write("holders", docs.where("doc_id is not null")
                           .select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                           .mapInArrow(_held_lines, TABLES["holders"]).distinct())
        shards = self._shards_for(held.count())
        # A shard of an earlier insertion covers several of these, and its filter goes to each.
        earlier = self._filters().select(
            F.explode(F.sequence("shard", F.lit(shards - 1), "shards")).alias("shard"), "filter")
        arrived = held.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc"))

        def screen(lines: pa.Table, filters: pa.Table) -> pa.Table:
            """Mark lines that an earlier filter holds, and add the filter of these lines."""
            codes = lines.column("key_a").to_numpy().view(np.uint64)
            met = np.zeros(len(codes), bool)
            for stored in filters.column("filter"):
                met |= CuckooFilter.loaded(stored.as_py()).holds(codes)
            marked = lines.append_column("met", pa.array(met)).append_column(
                "filter", pa.nulls(len(codes), pa.binary()))
            if not len(codes):
                return marked
            made = {name: pa.nulls(1, marked.schema.field(name).type) for name in marked.schema.names}
            made |= {"shard": lines.column("shard").slice(0, 1),
                     "filter": pa.array([CuckooFilter.of(codes).stored()], pa.binary())}
            return pa.concat_tables([marked, pa.table(made, marked.schema)])

        marked = saved(arrived.select(self._shard(F.lit(shards)), *arrived.columns).groupBy("shard")
                       .cogroup(earlier.groupBy("shard"))
                       .applyInArrow(screen, f"shard int, {TABLES['counts']}, met boolean, filter binary"))
        lines = marked.where("filter is null").select(*KEY, "n_docs", "first_doc", "met")
        met = lines.where("met").drop("met")
        known = self._newest(self._log("counts").join(met.select(*KEY), KEY, "left_semi")).where("n_docs > 0")
        merged = met.union(known).groupBy(*KEY).agg(
            F.sum("n_docs").alias("n_docs"), F.min("first_doc").alias("first_doc"))
        self._write("counts", lines.where("not met").drop("met").union(merged))
        self._write("filters", marked.where("filter is not null").select(
            F.lit(layer).alias("layer"), F.lit(shards).alias("shards"), "shard", "filter"))
        self._write("deleted", self._none("deleted"))
        self.version += 1

    def delete(self, doc_ids: DataFrame) -> None:
        """Forget documents (``doc_id``); lines that they held first pass to the next holder."""
        gone = doc_ids.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
        holders = self.holders()
        touched = holders.join(gone, "doc_id", "left_semi").select(*KEY).distinct()
        left = (holders.join(gone, "doc_id", "left_anti").join(touched, KEY, "left_semi").groupBy(*KEY)
                .agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc")))
        counts = touched.join(left, KEY, "left").select(*KEY, F.coalesce("n_docs", F.lit(0)).alias("n_docs"), "first_doc")
        # Filters hold a line once for each insertion since it was last gone.
        last_gone = F.max(F.when(F.col("n_docs") == 0, F.col("version"))).over(Window.partitionBy(*KEY))
        lost = (self._log("counts").join(counts.where("n_docs = 0").select(*KEY), KEY, "left_semi")
                .withColumn("last_gone", F.coalesce(last_gone, F.lit(0))).where("version > last_gone")
                .join(self._filters().select(F.col("layer").alias("version"), "shards").distinct(), "version"))

        def take_out(lines: pa.Table, filters: pa.Table) -> pa.Table:
            if not (lines.num_rows and filters.num_rows):
                return filters.slice(0, 0)
            held = CuckooFilter.loaded(filters.column("filter")[0].as_py())
            held.remove(lines.column("key_a").to_numpy().view(np.uint64))
            return filters.set_column(filters.schema.get_field_index("filter"), "filter", pa.array([held.stored()], pa.binary()))

        filters = (lost.select(F.col("version").alias("layer"), self._shard(F.col("shards")), "key_a").groupBy("layer", "shard")
                   .cogroup(self._filters().groupBy("layer", "shard")).applyInArrow(take_out, TABLES["filters"]))
        for name, rows in (("counts", counts), ("filters", filters), ("deleted", gone),
                           ("holders", self._none("holders"))):
            self._write(name, rows)
        self.version += 1

    def deduplicate(self, docs: DataFrame, *keep: str) -> DataFrame:
        """Keep each shared line in the smallest document that holds it, and in no other.

        ``docs`` (``doc_id``, ``text``) are documents of the index.  Returns ``doc_id``, the columns
        ``keep``, ``n_lines``, ``n_dropped`` and ``kept_text`` for every row.  A null text is one empty
        line.  A row without a ``doc_id`` keeps all its lines.
        """
        shared = self.counts().where("n_docs > 1")
        dropped = (self.holders().join(shared, KEY).where("doc_id > first_doc")
                   .groupBy("doc_id").agg(F.collect_list("key_a").alias("dropped")))
        read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *keep, "text")
        kept = "".join(f"`{name}` {kind}, " for name, kind in read.dtypes[:-1])
        return read.join(dropped, "doc_id", "left").mapInArrow(
            _without_lines, f"{kept}n_lines long, n_dropped long, kept_text string")


def deduplicate_lines(docs: DataFrame, *keep: str, insertions: int = 2) -> DataFrame:
    """Build an index of all documents, in several insertions of about equal size, and apply it.

    Every document goes in by one of the insertions.  Returns what ``LineIndex.deduplicate`` does.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, scratch_dir(spark, "line-index"))
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(insertions))
    for number in range(insertions):
        index.insert(docs.where(turn == number))
    return index.deduplicate(docs, *keep)


def shared_lines_job(spark: SparkSession, source: str) -> DataFrame:
    """What is left of every document once lines that an earlier document holds are gone."""
    return deduplicate_lines(read_table(spark, source, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
