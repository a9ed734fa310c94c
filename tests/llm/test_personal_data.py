"""Personal data: formats against Python's re, and identifiers found by context."""

from __future__ import annotations

import os
import random
import re

from pitchlens.llm.personal_data import find_personal_data

FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, match):
    digits = [int(c) for c in match if c.isascii() and c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def _brute(text):
    return [(k, m.start(), m.end()) for k, p in FORMATS.items() for m in re.finditer(p, text or "") if _valid(k, m[0])]


def test_formats_match_plain_patterns(spark, data_dir):
    rng = random.Random(8)
    # Made-up scraps that look like addresses and numbers.
    parts = ["a@b.c", "+d@e.f", "@", ".", "1.2.3.4", "256.1.1.1", "0007.0.0.255", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-0199",
             "+", "9", " ", "-", "é", "😀", "x", "\n"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(1, 14)))) for i in range(500)]
    rows += [(900, None), (901, ""), (902, "1" * 30_000), (903, "a" * 30_000), (904, "1 " * 9_000), (None, "a@b.c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.union(spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).selectExpr("doc_id + 1000", "text"))
    texts = dict(docs.collect())
    for row in find_personal_data(docs).collect():
        assert [tuple(s) for s in row.spans if s.kind != "context"] == _brute(texts[row.doc_id]), texts[row.doc_id]


def test_context_finds_unseen_identifiers(spark):
    # Made-up addresses; the last one is no valid IP address, but stands where they stand.
    rows = [(i, f"login from 10.0.0.{i}0 today") for i in range(1, 20)] + [(50, "login from 10.0.0.999, today"), (51, "about 123456.7.8.9 things")]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[50] == [("context", 11, 21)]
    assert got[51] == [] and got[3] == [("ip", 11, 20)]


def test_context_finds_new_formats(spark):
    # Made-up identifiers: numbers with spaces and addresses show what "account" announces,
    # and the account numbers found by that show what "ledger" does.
    texts = [f"my account +1 (555) 010-01{i} is open" for i in range(10, 100)] + [f"his account: user{i}@example.com is open" for i in "abc"]
    texts += [f"an account 12-34567{i} is open" for i in range(5)] + [f"see ledger 12-34567{i} there" for i in range(5)]
    texts += ["see ledger AB/7654321 there", "about 12-999999 things"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {texts[r.doc_id][s.start : s.end] for r in find_personal_data(docs).collect() for s in r.spans if s.kind == "context"}
    assert got == {f"12-34567{i}" for i in range(5)} | {"AB/7654321"}
