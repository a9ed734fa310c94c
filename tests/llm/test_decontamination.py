"""Decontamination against a comparison of word lists."""

from __future__ import annotations

import random
import re

import pytest

from pitchlens.llm.decontamination import decontaminate, find_contamination


def _brute(text, items, size=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        passage = words(passage)
        n = min(size, len(passage))
        for i in range(len(passage) - n + 1) if n else ():
            for j in range(len(own) - n + 1):
                if own[j : j + n] == passage[i : i + n]:
                    hit |= set(range(j, j + n))
                    found.add(str(item))
    return len(own), sorted(hit), sorted(found)


@pytest.mark.parametrize("block", [2_000_000, 12])
def test_hits_match_brute_force(spark, block):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice(["a", "B", "é", "É", "7"]) + rng.choice([" ", ", ", "-", "\n"]) for _ in range(n))
    items = [(i, text(rng.randint(8, 16))) for i in range(8)] + [(20, "b b b b é é"), (21, None), (22, " .")]
    rows = [(i, text(rng.randint(0, 80)) + (rng.choice(items)[1] or "") + text(5)) for i in range(40)] + [(90, None), (91, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for row in find_contamination(docs, bench, max_broadcast_words=block).collect():
        got = row.contamination
        hit = [n for run in got.hits for n in range(run.first, run.last + 1)]
        assert (got.n_words, hit, got["items"]) == _brute(row.text, items)


def test_removal(spark):
    leak = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"Before. {leak.title()}! After.", 1), (2, "clean", 1), (3, None, 1)], "doc_id long, text string, hits int")
    bench = spark.createDataFrame([(1, leak)], "item_id long, text string")
    assert [r.doc_id for r in decontaminate(docs, bench).collect()] == [2, 3]
    assert [r.text for r in decontaminate(docs, bench, remove="spans").collect()] == ["Before. ! After.", "clean", None]
    assert decontaminate(docs, bench.limit(0)).count() == 3
