"""Jobs that return the columns of their documents leave all of them as they were, whatever their names."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitchlens.llm.decontamination import decontaminate
from pitchlens.llm.language_id import identify_languages
from pitchlens.llm.line_dedup import dedup_lines
from pitchlens.llm.simhash_groups import keep_one_per_group, simhash_groups

NAMES = ["copy", "Found", "repeating_doc", "repeated_lines", "identified", "_id", "_copy", "_gone", "h", "line"]


def test_extra_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a line of text that is long enough"), (2, "nothing to see here, move along now")], "doc_id long, text string")
    docs = docs.withColumns({name: F.lit(name) for name in NAMES})
    want = sorted(map(tuple, docs.collect()))
    benchmark = spark.createDataFrame([("b", "one two three four")], "item_id string, text string")
    for kept in (dedup_lines(docs), keep_one_per_group(docs, simhash_groups(docs)), decontaminate(docs, benchmark), decontaminate(docs, benchmark, "spans")):
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect())) == want


def test_signs_without_letters_have_no_language(spark):
    texts = spark.createDataFrame([(1, "½"), (2, "²³ 12"), (3, "½ the")], "doc_id long, text string")
    found = identify_languages(texts, {"en": b"the and of to in", "de": b"der die und das"})
    assert [r.identified.language == "und" for r in found.orderBy("doc_id").collect()] == [True, True, False]
