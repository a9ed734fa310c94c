"""Removal of repeated byte strings against a set of all strings seen before."""

from __future__ import annotations

import random

import pytest

from pitchlens.llm.repeated_bytes import remove_repeats


def _brute(texts, window):
    seen, out = set(), {}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        gone = [False] * len(data)
        for a in range(len(data) - window + 1):
            part = data[a : a + window]
            if part in seen:
                gone[a : a + window] = [True] * window
            seen.add(part)
        out[doc] = bytes(b for b, g in zip(data, gone) if not g), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
    return out


@pytest.mark.parametrize("window,alphabet", [(100, "abcdefgé "), (100, "ab"), (12, "abc"), (5, "ab")])
def test_matches_brute_force(spark, window, alphabet):
    rng = random.Random(window)
    text = lambda n: "".join(rng.choices(alphabet, k=n))
    shared = [text(window * 2 + i) for i in range(5)]
    texts = {i * 3 - 20: text(rng.randint(0, 150)) + rng.choice(shared)[rng.randint(0, 40) :] + text(rng.randint(0, 90)) for i in range(40)}
    texts |= {500: None, 501: "", 502: "x" * 700, 503: "ab" * 300, 504: texts[-20], 505: shared[0] * 3}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (bytes(r.kept), len(r.spans)) for r in remove_repeats(docs, window=window).collect()}
    assert got == _brute(texts, window)


def test_null_ids_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a" * 60), (1, "b" * 20), (1, "b" * 20)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, len(r.kept)) for r in remove_repeats(docs, window=20).collect())
    assert got == [(0, 60), (1, 20), (1, 20)]
    assert remove_repeats(docs.limit(0)).collect() == []
