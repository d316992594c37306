"""The text classifiers on held-out rows of made-up corpora, and on odd texts."""

from __future__ import annotations

import numpy as np
from corpus import CLASHING, ODD, documents, prose
from pyspark.sql import functions as F
from shoplake.llm import language, quality_model, toxicity
from shoplake.llm.samples import labelled_sample


def _right(scores, wanted) -> float:
    rows = scores.collect()
    return sum((r.score >= 0.5) == wanted(r.doc_id) for r in rows) / len(rows)


def test_toxicity_finds_learned_words_in_new_texts(spark):
    texts = [prose(i, 80) + (" you total dimwit" if i % 4 == 0 else "") for i in range(400)]
    docs = documents(spark, texts, **CLASHING)
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.train(labelled_sample(docs.select("doc_id", "text"), labels, "toxic", 1000))
    assert _right(toxicity.score(docs.where("doc_id >= 300"), model), lambda i: i % 4 == 0) > 0.95
    assert len(model.indices) < 5000
    assert toxicity.score(documents(spark, ODD), model).where("score between 0 and 1").count() == len(ODD)


def test_quality_learns_structure(spark):
    texts = [prose(i, 80) if i % 3 else " | ".join(prose(i, 80).split()) for i in range(300)]
    docs = documents(spark, texts, **CLASHING)
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    model = quality_model.trained_on(docs.select("doc_id", "text", "n_chars"), labels)
    assert _right(quality_model.score(docs.where("doc_id >= 200"), model), lambda i: i % 3 != 0) > 0.95
    assert quality_model.score(documents(spark, ODD), model).where("score between 0 and 1").count() == len(ODD)


def test_long_texts_count_in_pieces_as_in_one():
    for text in ["", "a", "É", "日本語 😀 tout près de l'eau " * 40 + "x"]:
        data = np.frombuffer(text.encode(), np.uint8)
        whole = sum(np.bincount(found, minlength=1 << language.BITS) for found, _ in language.ngrams(data, np.array([0, len(data)])))
        for block in (1, 2, 7, 100, 10000):
            assert (language.bucket_counts(data, block) == whole).all()


def test_languages(spark):
    sentences = {"en": "the house and the water were there with this", "de": "das haus und der bach waren nicht weit für uns",
                 "fr": "la maison était près de l'eau où nous étions"}
    rows = []
    for i in range(240):
        lang = list(sentences)[i % 3]
        words = sentences[lang].split()
        rows.append((i, " ".join(words[(i * 7 + k * (i % 5 + 1)) % len(words)] for k in range(12)), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 180"))
    got = language.predict(docs, model).join(docs, "doc_id").where("doc_id >= 180")
    assert got.where("lang = lang_pred").count() >= 57
    odd = {r.doc_id: r for r in language.predict(documents(spark, ODD, **CLASHING), model).collect()}
    assert [odd[i].lang_pred for i in range(3)] == ["und"] * 3 and odd[5].lang_pred != "und"
    long = [(" ".join(words.split()) + " ") * 40000 for words in sentences.values()]
    assert [r.lang_pred for r in language.predict(documents(spark, long), model).orderBy("doc_id").collect()] == list(sentences)
    assert language.predict(docs.where("false"), model).isEmpty()
    assert language.predict(docs, language.train(docs.where("false"))).where("lang_pred = 'und'").count() == 240
