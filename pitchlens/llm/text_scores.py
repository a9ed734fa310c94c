"""Scores of documents under language models learned from part of a corpus.

The context tree gives a text's chance byte by byte; the frequency of its words gives
a plain score to hold that against. Both models stay in tables that grow with the
corpus. Documents are packed into compressed blocks. A block asks for each of its words
and strings once, part by part of the models, and the answers come back in the order of
the questions, so that neither texts nor strings travel more than needed.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.llm.context_tree import count_grams, distinct_grams, log10_of_texts, part_of, short_contexts
from pitchlens.plans.storage import stored

_STRINGS_PER_PART = 300_000
_BLOCKS_PER_SHARE = 64  # that ask one task


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over the `text` (binary) of all rows, split at ASCII white space."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words: Counter[bytes] = Counter()
            for text in batch["text"]:
                words.update(text.split())
            yield pd.DataFrame({"word": list(words), "n": list(words.values())})

    return texts.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pack(rows: DataFrame, block_bytes: int) -> DataFrame:
    """(block, packed): the rows as compressed Arrow tables of about `block_bytes`, numbered and stored."""

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink, table = pa.BufferOutputStream(), pa.Table.from_batches(held).combine_chunks()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(table)
        return pa.RecordBatch.from_pydict({"packed": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                held.append(batch.slice(at, 100))
                size += held[-1].nbytes
                if size >= block_bytes:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)

    return stored(rows.mapInArrow(pack, "packed binary").select(F.monotonically_increasing_id().alias("block"), "packed"), "text_blocks")


def _questions(texts: list[bytes], parts: int) -> Iterator[tuple[int, list[bytes], np.ndarray]]:
    """(part, words, grams) of `texts`, each once, always in the same order."""
    words: dict[int, list[bytes]] = {}
    for word in sorted({word for text in texts for word in text.split()}):
        words.setdefault(zlib.crc32(word) % parts, []).append(word)
    grams = distinct_grams(texts)
    part = part_of(grams, parts)
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    for number in range(parts):
        own = grams[order[ends[number] : ends[number + 1]]]
        if len(own) or number in words:
            yield number, words.get(number, []), own


def score_texts(
    docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 16_000_000
) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of `docs`.

    Both models learn from all of `training`, with A-Z in lower case and null texts
    empty; every text ends in one more token. base_score adds log10((c+1)/(N+V+1))
    over the tokens, of which training has N, V different, and c like this one; n_known
    have c > 0. score is log10 of the text's chance in the context tree. Ids may be null
    or repeat. A block holds about `block_bytes` of texts, or one longer text.
    """

    def lowered(rows: DataFrame) -> DataFrame:
        text = F.translate(F.coalesce(F.col(text_col), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
        return rows.select(F.col(id_col).alias("doc_id"), text.cast("binary").alias("text"))

    learned, rows = lowered(training), lowered(docs)
    ends = learned.count()
    words, grams = stored(count_words(learned), "word_counts"), stored(count_grams(learned), "context_tree")
    total, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    parts = (different + grams.count()) // _STRINGS_PER_PART + 8
    total, different = total + ends, different + (ends > 0)
    short = short_contexts(grams, parts)

    blocks = _pack(rows, block_bytes)
    shares = blocks.count() // _BLOCKS_PER_SHARE + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch["block"], batch["packed"]):
                texts = pa.ipc.open_stream(packed.as_buffer()).read_all()["text"].to_pylist()
                for part, own, strings in _questions(texts, parts):
                    # Sorted numbers are stored as steps, which compress well.
                    row = {"block": block.as_py(), "part": part, "words": b" ".join(own), "grams": np.diff(strings, prepend=0).tobytes()}
                    yield pa.RecordBatch.from_pylist([row])

    share = F.pmod(F.xxhash64("block"), F.lit(shares)).alias("share")
    asked = blocks.mapInArrow(ask, "block long, part long, words binary, grams binary").select("*", share)
    known = words.select((F.crc32("word") % parts).alias("part"), "word", F.lit(None).cast("long").alias("gram"), "n").union(
        grams.select(part_of(F.col("gram"), parts), F.lit(None).cast("binary"), "gram", "n")
    )
    known = known.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        own, tree = known.filter(known["word"].is_valid()), known.filter(known["gram"].is_valid())
        count = dict(zip(own["word"].to_pylist(), own["n"].to_pylist()))
        strings = [np.cumsum(np.frombuffer(steps, np.int64)) for steps in asked["grams"].to_pylist()]
        different = np.unique(np.concatenate([np.zeros(0, np.int64), *strings]))
        prices = short.log10_of(different, tree["gram"].to_numpy(), tree["n"].to_numpy()).astype(np.float32)
        return pa.table({
            "block": asked["block"],
            "part": asked["part"],
            "counts": pa.array([np.array([count.get(w, 0) for w in line.split()], np.int64).tobytes() for line in asked["words"].to_pylist()], pa.binary()),
            "prices": pa.array([prices[np.searchsorted(different, g)].tobytes() for g in strings], pa.binary()),
        })

    answers = asked.groupBy("part", "share").cogroup(known.groupBy("part", "share")).applyInArrow(
        answer, "block long, part long, counts binary, prices binary"
    )

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        table = pa.ipc.open_stream(block["packed"][0].as_buffer()).read_all()
        texts, count, strings, prices = table["text"].to_pylist(), {}, [], []
        found = {row["part"]: row for row in answers.to_pylist()}
        for part, own, grams in _questions(texts, parts):
            count.update(zip(own, np.frombuffer(found[part]["counts"], np.int64).tolist()))
            strings.append(grams)
            prices.append(np.frombuffer(found[part]["prices"], np.float32))
        seen = [np.array([*(count[word] for word in text.split()), ends], np.float64) for text in texts]
        return pa.table({
            "doc_id": table["doc_id"],
            "n_tokens": pa.array([len(n) for n in seen], pa.int64()),
            "n_known": pa.array([int((n > 0).sum()) for n in seen], pa.int64()),
            "log_counts": pa.array([float(np.log10(n + 1).sum()) for n in seen], pa.float64()),
            "score": log10_of_texts(texts, np.concatenate(strings), np.concatenate(prices)),
        })

    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, log_counts double, score double"
    )
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(float(total + different + 1)))).alias("base_score"),
        "score",
    )
