"""Corpus preparation end to end: from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), where docs is what the stage before it kept
and sf_dir the folder of the tables, and returns a DataFrame. All but the last
return the columns of docs. `run` writes each stage's result before the next reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.llm.columns import unused_name
from pitchlens.llm.decontamination import decontaminate
from pitchlens.llm.language_id import identify_languages, learn_dictionaries
from pitchlens.llm.line_dedup import dedup_lines
from pitchlens.llm.packing import pack_sequences, token_pieces
from pitchlens.llm.simhash_groups import keep_one_per_group, simhash_groups
from pitchlens.plans.storage import fresh_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    result = unused_name(docs, "identified")
    found = identify_languages(docs, learn_dictionaries(docs), result_col=result)
    return found.where(F.col(result)["accepted"]).select(*docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that nearly repeat an earlier one, and documents left empty by that."""
    return dedup_lines(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_per_group(docs, simhash_groups(docs))


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return decontaminate(docs, spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of what is left into training sequences."""
    return pack_sequences(token_pieces(docs))


STAGES = [
    ("language ID", known_language),
    ("line dedup", new_lines),
    ("near-duplicates", one_of_each),
    ("decontamination", no_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table of `sf_dir`; the packed pieces."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
