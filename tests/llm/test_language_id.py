"""Language identification: held-out accuracy and odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pitchlens.llm.language_id import identify_languages, learn_dictionaries
from pitchlens.llm.queries import document_languages


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    got = document_languages(spark, folder).join(truth, "doc_id").where("held_out")
    right, total, kept = got.agg(
        F.sum((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*"), F.sum(F.col("accepted").cast("int"))
    ).first()
    assert right >= 0.97 * total
    assert kept >= 0.97 * total


def test_odd_rows(spark):
    rows = [(1, "the cat sat on the mat", "en", "x"), (2, "le chat est sur la table", "fr", "x"), (3, None, "en", "x"),
            (4, "", None, "x"), (5, "123 !?", "fr", "x"), (None, "THE CAT!!", None, None), (1, "the cat sat on the mat", "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, language string")
    dictionaries = learn_dictionaries(docs)
    assert set(dictionaries) == {"en", "fr"}
    got = [(r.doc_id, r.identified.language, r.identified.accepted) for r in identify_languages(docs, dictionaries).collect()]
    assert got == [(1, "en", True), (2, "fr", True), (3, "und", False), (4, "und", False), (5, "und", False), (None, "en", True), (1, "en", True)]
    assert {r.identified.language for r in identify_languages(docs, learn_dictionaries(docs.limit(0))).collect()} == {"und"}


def test_narrow_margin_is_rejected(spark):
    dictionaries = {"a": b"one two three four", "b": b"one two three four"}
    docs = spark.createDataFrame([("one two three four " * 10,), ("one",)], "text string")
    assert [r.identified.accepted for r in identify_languages(docs, dictionaries).collect()] == [False, True]
