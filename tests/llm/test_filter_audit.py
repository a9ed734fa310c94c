"""The filter audit against a count over every order of the filters."""

from __future__ import annotations

import random
from itertools import permutations

from pyspark.sql import functions as F

from pitchlens.llm.filter_audit import audit_orders

DOCS = "doc_id long, part string, text string, removed int, filter string, after int"
TESTS = {"x": "text like '%x%'", "y": "text like '%y%'", "long": "length(text) > 3"}


def conditions():
    return {name: F.expr(test) for name, test in TESTS.items()}


def expected(rows, labelled):
    """The same figures, counted document by document."""
    first, docs = {}, {}
    for doc, part, text in rows:
        first[text or ""] = min(doc, first.get(text or "", doc))
    for doc, part, text in rows:
        text = text or ""
        fails = {n for n, f in (("x", "x" in text), ("y", "y" in text), ("long", len(text) > 3), ("again", first[text] < doc)) if f}
        old = docs.get(doc, (part or "", set()))
        docs[doc] = (min(old[0], part or ""), old[1] | fails)
    out, totals = {}, {}
    for part in {p for p, _ in docs.values()}:
        inside = {d: f for d, (p, f) in docs.items() if p == part}
        for order in permutations([*TESTS, "again"]):
            left = set(inside)
            for step, name in enumerate(order, 1):
                gone = {d for d in left if name in inside[d]}
                left -= gone
                failing = sum(name in f for f in inside.values())
                alone = sum(f == {name} for f in inside.values())
                out[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), alone, len(gone & labelled)]
                totals[part, name] = totals.get((part, name), 0) + len(gone)
        for order in permutations([*TESTS, "again"]):
            for step, name in enumerate(order, 1):
                out[part, "".join(order), step].append(totals[part, name])
    return out


def test_every_order_equals_a_count(spark):
    rng = random.Random(5)
    texts = [None, "", "x", "y", "xy", "abcd", "abcdx", "xyxyxy", "é" * 4, "b"]
    rows = [(rng.randint(0, 150), rng.choice(["en", "de", None, ""]), rng.choice(texts)) for _ in range(200)]
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows] + [(None, "fr", "x", 1, "x", 2)], DOCS)
    good = {d for d in range(0, 150, 3)}
    labels = spark.createDataFrame([(d, "q") for d in [*good, 0, 999, None]], "doc_id long, removed string")
    got = audit_orders(docs, conditions(), "again", {"good_lost": labels})
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "shapley"]
    assert {(r.part, r.filter_order, r.step): [r[n] for n in names] for r in got.collect()} == expected(rows, good)


def test_no_documents_and_no_failures(spark):
    docs = spark.createDataFrame([(1, "en", "b")], "doc_id long, part string, text string")
    assert audit_orders(docs.limit(0), conditions(), "again", {}).collect() == []
    rows = audit_orders(docs, conditions(), None, {}).collect()
    assert len(rows) == 18 and {(r.kept, r.removed, r.shapley) for r in rows} == {(1, 0, 0)}
