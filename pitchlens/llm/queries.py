"""Corpus jobs over the tables of one folder: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.llm import (
    decontamination,
    filter_audit,
    language_id,
    line_dedup,
    packing,
    personal_data,
    repeated_bytes,
    simhash_groups,
    text_scores,
    text_tree,
    vector_codes,
)
from pitchlens.plans.storage import stored


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def id_remainder(divisor: int) -> F.Column:
    """CRC32 of the document id's digits modulo `divisor`, which splits off held-out documents."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(id_remainder(4) == 2, F.lit(False))
    dictionaries = language_id.learn_dictionaries(docs.where(~held_out))
    found = language_id.identify_languages(docs.select("doc_id", "text"), dictionaries)
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("identified.language").alias("lang_pred"),
        F.col("identified.score").alias("score"),
        F.col("identified.margin").alias("margin"),
        F.col("identified.accepted").alias("accepted"),
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred earlier."""
    left = repeated_bytes.remove_repeats(read_table(spark, folder, "documents"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> F.Column:
        return F.filter("spans", lambda s: s["kind"] == kind)

    base = F.filter("spans", lambda s: s["kind"] != personal_data.FOUND)
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, packed into sequences of 2,048."""
    return packing.pack_sequences(packing.token_pieces(read_table(spark, folder, "documents")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold 10-word passages of benchmark items, and of which."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read_table(spark, folder, "benchmark"))
    hits, items = F.col("contamination.hits"), F.col("contamination.items")
    n_hit = F.aggregate(hits, F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"] + 1)
    return found.select(
        "doc_id",
        F.col("contamination.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size(hits) > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all documents that nearly repeat an earlier line."""
    return line_dedup.repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Tree fingerprint of every document, and how it tells an edit from another text."""
    trees = text_tree.compare_with_next(read_table(spark, folder, "documents"))
    tree, edited = F.col("tree"), F.col("edited_tree")
    own = tree["root"], text_tree.pieces_of(tree)
    return trees.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        text_tree.fingerprint(tree).alias("fingerprint"),
        text_tree.fingerprint(edited).alias("edited_fingerprint"),
        text_tree.likeness(*own, edited["root"], text_tree.pieces_of(edited)).alias("near_edited"),
        text_tree.likeness(*own, F.col("next_root"), F.col("next_pieces")).alias("near_next"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to models learned from six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(id_remainder(7) == 2, F.lit(False))
    scores = text_scores.score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    groups = simhash_groups.simhash_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language, in every order of the filters.

    A document fails A under 200 words, B if less than half of its words are different ones,
    C if over 3% of its characters are capitals A-Z, D if it holds a character of `#$%&*|`,
    and E if a document of smaller id has the same text.
    """
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    n_words, n_distinct = F.size(words).cast("long"), F.size(F.array_distinct(words)).cast("long")
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long")
    tests = {
        "A": n_words < 200,
        "B": 100 * n_distinct < 50 * n_words,
        "C": 100 * capitals > 3 * F.length("text").cast("long"),
        "D": F.rlike("text", F.lit("[#$%&*|]")),
    }
    docs = read_table(spark, folder, "documents").select("doc_id", F.col("lang").alias("part"), "text")
    labels = read_table(spark, folder, "labels")
    labelled = {"good_lost": labels.where("quality = 1"), "toxic_lost": labels.where("toxic = 1")}
    return filter_audit.audit_orders(docs, tests, "E", labelled)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all embeddings, with their errors and those of their labels."""
    coded = vector_codes.encode_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    rows = stored(coded.rows.select("id", F.col("row.label").alias("label"), code.alias("code"), "error"), "vector_codes")
    # A label may hold a large part of all vectors, so each sum is joined to several groups of them.
    groups = 64
    share = F.pmod(F.xxhash64("id"), F.lit(groups))
    sums = rows.groupBy("label").agg(F.sum("error").alias("label_error"))
    sums = sums.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    sums = sums.withColumnRenamed("label", "summed")
    same = F.col("label").eqNullSafe(F.col("summed")) & (F.col("share") == F.col("group"))
    return rows.withColumn("group", share).join(sums, same).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(coded.codebooks_sha256()).alias("codebooks_sha256")
    )
