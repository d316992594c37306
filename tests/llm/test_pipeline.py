"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline
from corpus import documents, prose
from pyspark.sql import functions as F


def test_near_copies_leave_one_document(spark):
    words = prose(21, 150).split()
    edited = [f"new{i}" if i in (30, 70, 110) else w for i, w in enumerate(words)]  # 0.81 on five words, 0.849 on four
    docs = documents(spark, [" ".join(words), " ".join(edited), prose(22, 150)])
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each_class(spark, docs, "").collect()} == {0, 2}


def test_documents_without_an_id_stay(spark, scratch):
    good = [prose(i, 80) for i in range(60)]
    texts = [t if i % 3 else " | ".join(t.split()) for i, t in enumerate(good)]
    docs = documents(spark, [*texts, prose(90, 80), prose(90, 80), texts[1], " | ".join(prose(91, 80).split())])
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") < 60, F.col("doc_id")))
    labels = docs.where("doc_id IS NOT NULL").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    labels.write.parquet(f"{scratch}/labels.parquet")
    scored = corpus_pipeline.keep_by_model(spark, docs, scratch)
    assert sorted(r.text for r in scored.where("doc_id IS NULL").collect()) == sorted([prose(90, 80), prose(90, 80), texts[1]])
    single = corpus_pipeline.keep_one_of_each_class(spark, scored, scratch)
    assert [r.text for r in single.where("doc_id IS NULL").collect()] == [prose(90, 80)]
