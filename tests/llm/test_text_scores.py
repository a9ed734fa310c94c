"""Language-model scores: exact word counts, proper chances, held-out gain."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlens.llm.context_tree import count_grams, short_contexts
from pitchlens.llm.queries import document_scores
from pitchlens.llm.text_scores import score_texts


@pytest.mark.parametrize("block_bytes", [1, 1000])
def test_word_score_matches_plain_count(spark, block_bytes):
    rows = [(1, "The cat the\ndog"), (2, "a CAT É é"), (3, None), (4, ""), (5, "new words the"), (None, "the " * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tokens = lambda t: [w.decode() for w in (t or "").encode().lower().split()] + ["<end>"]
    seen = Counter(w for i, t in rows[:4] for w in tokens(t))
    n, v = sum(seen.values()), len(seen)
    for r in score_texts(docs, docs.where("doc_id < 5"), block_bytes=block_bytes).collect():
        own = tokens(dict(rows)[r.doc_id])
        want = sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), n)
        assert r.base_score == pytest.approx(want) and r.score < 0


def _mixture(texts: list[bytes], context: bytes, byte: int, depth: int = 5) -> float:
    """log10 of a byte's chance by the definition: one node at a time, longer contexts by recursion."""
    counts, longer = {}, {}
    for text in texts:
        data = bytes(depth) + text + b"\0"
        for at in range(depth, len(data)):
            for i in range(8):
                for d in range(depth + 1):
                    node = (i, (data[at] | 256) >> (8 - i), data[at - d : at])
                    n, yes = counts.get(node, (0, 0))
                    counts[node] = n + 1, yes + (data[at] >> (7 - i) & 1)
                    if d:
                        longer.setdefault((*node[:2], node[2][1:]), set()).add(node)

    def own(node):
        n, yes = counts[node]
        return math.lgamma(n - yes + 0.5) + math.lgamma(yes + 0.5) - math.log(math.pi) - math.lgamma(n + 1)

    def stay_and_all(node):
        if len(node[2]) == depth:
            return 1.0, own(node)
        below = sum(stay_and_all(child)[1] for child in longer[node])
        both = np.logaddexp(own(node), below)
        return math.exp(own(node) - both), both - math.log(2)

    total = 0.0
    for i in range(8):
        chance, rest = 0.0, 1.0
        for d in range(depth + 1):
            node = (i, (byte | 256) >> (8 - i), context[len(context) - d :])
            if node not in counts:
                break
            stay, (n, yes) = stay_and_all(node)[0], counts[node]
            chance, rest = chance + rest * stay * (yes + 0.5) / (n + 1), rest * (1 - stay)
        yes = chance / (1 - rest) if rest < 1 else 0.5
        total += math.log10(yes if byte >> (7 - i) & 1 else 1 - yes)
    return total


def _prices(spark, texts, grams):
    counts = count_grams(spark.createDataFrame([(bytearray(t),) for t in texts], "text binary"))
    known = counts.toPandas()
    return dict(zip(grams, short_contexts(counts, 3).log10_of(np.array(grams), known["gram"].to_numpy(), known["n"].to_numpy())))


def test_mixture_matches_its_definition(spark):
    texts = [b"abracadabra " * 3, b"banana", b"", b"\xc3\xa9"]
    asked = [(b"abrac", b"a"), (b"zzzra", b"c"), (b"\0\0\0\0\0", b"b"), (b"anana", b"\0"), (b"qqqqq", b"q"), (b"cadab", b"z")]
    got = _prices(spark, texts, [int.from_bytes(c + b, "big") for c, b in asked])
    for context, byte in asked:
        assert got[int.from_bytes(context + byte, "big")] == pytest.approx(_mixture(texts, context, byte[0]), abs=1e-5)


def test_chances_of_all_bytes_add_up(spark):
    contexts = [int.from_bytes(c, "big") << 8 for c in (b"cabra", b"\0\0\0\0\0", b"anana", b"zzzzz", b"yzbra")]
    got = _prices(spark, [b"abracadabra " * 9, b"banana"], [c + byte for c in contexts for byte in range(256)])
    for context in contexts:
        assert sum(10 ** got[context + byte] for byte in range(256)) == pytest.approx(1)


def test_no_training_text(spark):
    docs = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    row = score_texts(docs, docs.limit(0)).first()
    assert row.score == pytest.approx(24 * math.log10(0.5)) and row.base_score == 0 and row.n_known == 0
    assert score_texts(docs.limit(0), docs).collect() == []


def test_held_out_texts_score_better_than_by_words(spark, data_dir):
    got = document_scores(spark, os.path.join(data_dir, "sf0.1")).where("held_out")
    tree, words = got.agg(F.sum("score"), F.sum("base_score")).first()
    assert tree > words
