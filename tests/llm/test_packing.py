"""Packing: exact tokens, gapless sequences, close to the fewest."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from pitchlens.llm.packing import pack_lengths, pack_sequences, token_pieces


def _check(rows, texts, capacity):
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for doc, text in texts.items():
        ids = np.array([*exact.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own, at = sorted(pieces[doc], key=lambda r: r.piece), 0
        for n, r in enumerate(own):
            assert (r.piece, r.start, r.ids_crc32) == (n, at, zlib.crc32(ids[at : at + r.length]))
            assert 0 < r.length <= capacity and (n == 0 or r.length == capacity)
            at += r.length
        assert at == len(ids)
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= capacity
    total = sum(r.length for r in rows)
    assert len(sequences) <= 1.02 * total / capacity + 1


def test_documents_come_back_whole(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text")
    extra = [(10_001, None), (10_002, ""), (10_003, "a  b \n\n c\t"), (10_004, "<|endoftext|> it's"), (10_005, "é" * 5000), (10_006, "don't   ")]
    docs = docs.union(spark.createDataFrame(extra, docs.schema))
    _check(pack_sequences(token_pieces(docs)).collect(), dict(docs.collect()), 2048)
    assert pack_sequences(token_pieces(docs.limit(0))).collect() == []


def test_few_bins_and_nothing_lost():
    rng = np.random.default_rng(5)
    for capacity in (10, 50, 2048):
        for _ in range(20):
            lengths = rng.integers(1, capacity // 2 + 2, rng.integers(1, 60))
            bins = pack_lengths(lengths, capacity)
            assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
            assert all(lengths[b].sum() <= capacity for b in bins)
            assert len(bins) <= -(-int(lengths.sum()) // capacity) + 1
