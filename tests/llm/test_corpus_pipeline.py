"""Every stage returns what the next one reads, and its decisions take effect."""

from __future__ import annotations

import os
from collections import defaultdict

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import SCHEMA, documents, made_up_texts


def test_stages_in_turn(spark, scratch):
    texts = made_up_texts(120) + ["$$ ** && || " * 30]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        kept.append(docs.count())
    assert len(texts) > kept[0] >= kept[1] > kept[2] > 0 and kept[3] > 0
    packed = corpus_pipeline.packing_stage(spark, docs, scratch)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_the_whole_run(spark, scratch):
    documents(spark, made_up_texts(40)).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() > 0


def test_packed_documents_keep_their_token_ids(spark, scratch):
    docs = documents(spark, made_up_texts(40)).dropDuplicates(["doc_id"])
    docs.write.parquet(f"{scratch}/texts")
    found = defaultdict(dict)
    for row in corpus_pipeline.packing_stage(spark, spark.read.parquet(f"{scratch}/texts"), scratch).collect():
        found[row.doc_id][row.start] = row.ids
    model = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    for doc in docs.collect():
        ids = [i for _, piece in sorted(found[doc.doc_id].items()) for i in piece]
        assert ids == model.encode(doc.text or "", add_special_tokens=False).ids + [0]


def test_sequences_follow_the_order_of_the_documents(spark, scratch):
    """Documents in the order of their ids, over several files, some of them taken twice."""
    texts = made_up_texts(1500)
    rows = [(i, text, "en", "s", len(text or "")) for i, text in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, SCHEMA).repartitionByRange(7, "doc_id").sortWithinPartitions("doc_id")
    docs.write.parquet(f"{scratch}/texts")
    found = corpus_pipeline.packing_stage(spark, spark.read.parquet(f"{scratch}/texts"), scratch).toPandas()
    assert not found.duplicated(["doc_id", "position", "start"]).any()
    assert found.position.nunique() == len(rows) and found.sort_values("position").doc_id.is_monotonic_increasing
    assert found.position.corr(found.sequence_id) > 0.9
    assert found.length.sum() > 0.99 * 1024 * (found.sequence_id.max() + 1)
    filled = found.groupby("sequence_id").length.sum()
    assert len(filled) == found.sequence_id.max() + 1 and filled.max() <= 1024
