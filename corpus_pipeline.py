"""Corpus preparation from raw documents to token ids, one stage after the other.

Each stage takes the documents that the one before it kept, as a Parquet table in the shared folder, and all but the
last return the columns of ``documents``. Documents without a ``doc_id`` take part in every stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import bpe, decontaminate, jaccard_join, quality_model, quality_rules
from shoplake.llm.columns import row_key
from shoplake.session import work_dir

# Looser than the join's defaults: of two texts this alike, a corpus needs only one.
NEAR_COPIES = jaccard_join.JoinRules(shingle=5, percent=80)


def _id() -> Column:
    """``doc_id``, or for a document without one a number made from its text, far above the usual ids."""
    made = F.shiftrightunsigned(row_key("text"), 2).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(F.col("doc_id").cast("long"), made)


def keep_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the line-frequency rules keep, without their host's boilerplate lines."""
    return quality_rules.filter_documents(docs)


def keep_by_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, trained on the labels among them, scores at 0.5 or more."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    good = quality_model.score(docs.withColumn("doc_id", _id()), quality_model.trained_on(docs, labels)).where("score >= 0.5")
    return docs.withColumn("_id", _id()).join(good.select(F.col("doc_id").alias("_id")), "_id", "left_semi").drop("_id")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id."""
    classes = jaccard_join.similarity_classes(docs.withColumn("doc_id", _id()), NEAR_COPIES)
    first = classes.where("doc_id = component_id").select(F.col("doc_id").alias("_id")).distinct()
    # Equal texts without an id share the made one, so one of them is picked here.
    single = docs.where("doc_id IS NOT NULL").unionByName(docs.where("doc_id IS NULL").dropDuplicates(["text"]))
    return single.withColumn("_id", _id()).join(first, "_id", "left_semi").drop("_id")


def remove_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages; contaminated ones go, stray passages are cut out."""
    return decontaminate.remove_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and their number."""
    coded = bpe.encode_documents(docs, bpe.default_vocabulary())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_model),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", remove_benchmarks),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
