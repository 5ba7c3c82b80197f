"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads what the one before it kept, decides, and applies its decisions.  All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsales.llm.line_index import deduplicate_lines
from starsales.llm.mixing import mix, word_count
from starsales.llm.near_duplicates import near_duplicates
from starsales.llm.packing import pack_in_order
from starsales.llm.quality_rules import CURRENT_POLICY, fails, rule_ledger
from starsales.llm.tables import read_table, saved
from starsales.session import scratch_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _whole(docs: DataFrame) -> DataFrame:
    """Each document as one value beside the columns that decide on it, so that no names clash."""
    return docs.select("doc_id", "text", "source", F.struct(*COLUMNS).alias("document"))


def quality_stage(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that no rule of the current policy rejects."""
    return rule_ledger(_whole(docs), "document").where(~fails(CURRENT_POLICY)).select("document.*")


def line_stage(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds too."""
    kept = deduplicate_lines(docs, "lang", "source")
    return kept.select("doc_id", F.col("kept_text").alias("text"), "lang", "source",
                       F.char_length("kept_text").cast("long").alias("n_chars"))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of near duplicates, and all that have none."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.select(*COLUMNS).join(dropped, "doc_id", "left_anti").select(*COLUMNS)


def mixing_stage(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The documents in the order of the training, each as often as the mix takes it."""
    sized = _whole(docs).select("doc_id", "source", word_count(F.col("text")).alias("size"), "document")
    return (mix(sized).select("document", F.explode("moments").alias("moment"))
            .orderBy("moment").select("document.*"))


def _in_stored_order(docs: DataFrame) -> DataFrame:
    """Add ``position``, each row's number in the stored table.

    Files carry the number of their part, and rows have their number within a file.  So only the files are
    counted in order, not the rows.
    """
    rows = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    files = saved(rows.groupBy("file").count())
    before = Window.orderBy(F.length("file"), "file")
    starts = files.select("file", (F.sum("count").over(before) - F.col("count")).alias("start"))
    return rows.join(starts, "file").select("doc_id", "text", (F.col("start") + F.col("row")).alias("position"))


def packing_stage(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The training sequences, in the order of the training that ``docs``, a stored table, has.

    A row is a piece of a document's tokens with its ids and its place.  A document that the mix takes more
    than once has its pieces at each ``position``.
    """
    return pack_in_order(_in_stored_order(docs), "position")


STAGES = [
    ("quality rules", quality_stage),
    ("line deduplication", line_stage),
    ("near duplicates", near_duplicate_stage),
    ("source mixing", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents stored under ``sf_dir``; each result is a table of its own."""
    folder = scratch_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, start=1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
