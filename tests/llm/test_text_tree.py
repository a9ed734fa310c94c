"""Merkle trees: equality, located edits and the edited neighbour text."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pitchlens.llm.text_tree import changed_paragraphs, compare_with_next, fingerprint, likeness, merkle_tree, pieces_of


def test_roots_and_located_edits(spark):
    old = "Title\n\nfirst line\nsecond line\n\nlast part"
    rows = [(1, old, old), (2, old, old.replace("second", "other")), (3, "a\n\n\nb", "a\n\nb"), (4, None, ""), (5, "x" * 40, "y" * 40)]
    docs = spark.createDataFrame(rows, "id int, a string, b string").select("id", merkle_tree(F.col("a")).alias("a"), merkle_tree(F.col("b")).alias("b"))
    near = likeness(F.col("a.root"), pieces_of(F.col("a")), F.col("b.root"), pieces_of(F.col("b")))
    got = {r.id: r for r in docs.select("id", (fingerprint(F.col("a")) == fingerprint(F.col("b"))).alias("same"), near.alias("near"),
                                       changed_paragraphs(F.col("a"), F.col("b")).alias("where")).collect()}
    assert [got[i].same for i in range(1, 6)] == [True, False, False, True, False]
    assert [tuple(p) for p in got[2]["where"]] == [(1, 1)]
    assert got[1].near == 1 and 0.5 < got[2].near < 1 and got[5].near == 0 and got[1]["where"] == []


def test_edited_text_follows_the_order_of_ids(spark):
    rng = random.Random(2)
    texts = {rng.randint(-999, 9999): "".join(rng.choices("aé😀\n", k=rng.randint(0, 40))) for _ in range(50)}
    texts[10_000] = None
    docs = spark.createDataFrame([*texts.items(), (None, "left out")], "doc_id long, text string").repartition(4)
    ids, want = sorted(texts), {}
    for doc, following in zip(ids, ids[1:] + ids[:1]):
        text, n = texts[doc] or "", len(texts[doc] or "") // 4
        want[doc] = (len(text), text[: len(text) - n] + (texts[following] or "")[:n])
    assert {r.doc_id: (r.n_chars, r.edited) for r in compare_with_next(docs).collect()} == want
    assert [r.edited for r in compare_with_next(docs.where("doc_id = 10000")).collect()] == [""]
    assert compare_with_next(docs.limit(0)).collect() == []
