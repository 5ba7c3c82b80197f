"""Token counts of documents, without keeping the tokens."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsales.llm.tables import read_table
from starsales.llm.text_arrays import byte_slices, texts_of
from starsales.llm.token_chunks import encoder_for

#: Context length that a document is held against.
TOKEN_LIMIT = 4096


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` for every row of ``docs`` (``doc_id``, ``text``).

    Arrow batches are cut to about equal bytes of text and texts at safe boundaries, so a task's
    memory depends neither on the number of rows in a batch nor on the longest text.  Only lengths
    return to Spark.  A null text counts as empty; repeated rows are each counted; other columns
    are ignored.

    :param tokenizer: path of a ``.model`` or ``.tiktoken`` file that every executor can open
    """
    def lengths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer)
        for batch in byte_slices(batches, "text"):
            texts = texts_of(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts.starts[1:] - texts.starts[:-1]),
                 pa.array(encoder.counts(texts))], ["doc_id", "n_bytes", "n_tokens"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(lengths, schema)


def document_token_counts_job(spark: SparkSession, source: str) -> DataFrame:
    """Tokens of every document under the 32k piece vocabulary, and which exceed the context."""
    counted = count_tokens(read_table(spark, source, "documents"),
                           os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
