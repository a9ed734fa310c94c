"""Line deduplication against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pitchlens.llm.line_dedup import candidate_pairs, dedup_lines, edit_distance_within, repeated_lines, similar_lines


def _edited(rng: random.Random, text: str, edits: int) -> str:
    chars = list(text)
    for _ in range(edits):
        at, kind = rng.randint(0, len(chars)), rng.random()
        if kind < 0.4 or at == len(chars):
            chars.insert(at, rng.choice("abü"))
        elif kind < 0.7:
            chars.pop(at)
        else:
            chars[at] = rng.choice("abü")
    return "".join(chars)


@pytest.mark.parametrize("edits", [0, 1, 3, 6])
def test_edit_distance_matches_levenshtein(spark, edits):
    rng = random.Random(edits)
    words = ["".join(rng.choices("abü", k=rng.randint(0, 12))) for _ in range(400)]
    pairs = spark.createDataFrame([(w, _edited(rng, w, rng.randint(0, 6))) for w in words], "a string, b string")
    plain = F.levenshtein("a", "b")
    wrong = pairs.where(~edit_distance_within(F.col("a"), F.col("b"), edits).eqNullSafe(F.when(plain <= edits, plain)))
    assert wrong.count() == 0


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_all_similar_pairs_are_found(spark, edits):
    rng = random.Random(edits)
    texts = set()
    for _ in range(80):
        base = "".join(rng.choices("abcde", k=rng.randint(6, 12)))
        texts |= {base, _edited(rng, base, 1), _edited(rng, base, 3)}
    lines = spark.createDataFrame([(t, len(t)) for t in texts if len(t) > edits], "line string, chars int")
    lines = lines.withColumn("h", F.xxhash64("line", "chars"))
    a, b = lines.select(F.col("h").alias("a"), F.col("line").alias("x")), lines.select(F.col("h").alias("b"), F.col("line").alias("y"))
    want = a.join(b, F.col("a") < F.col("b")).select("a", "b", F.levenshtein("x", "y").alias("d")).where(F.col("d") <= edits)
    assert sorted(map(tuple, similar_lines(lines, edits).collect())) == sorted(map(tuple, want.collect()))


def test_many_copies_that_differ_by_a_word(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(40)]
    texts = {" ".join(words)}
    for _ in range(300):
        at = rng.randint(0, 40)
        texts.add(" ".join([*words[:at], "".join(rng.choices("abcdefgh", k=4)), *words[at:]]))
    texts |= {_edited(rng, text, 2) for text in sorted(texts)[:40]}
    lines = spark.createDataFrame([(t, len(t)) for t in texts], "line string, chars int").withColumn("h", F.xxhash64("line", "chars"))
    a, b = lines.select(F.col("h").alias("a"), F.col("line").alias("x")), lines.select(F.col("h").alias("b"), F.col("line").alias("y"))
    want = a.join(b, F.col("a") < F.col("b")).select("a", "b", F.levenshtein("x", "y").alias("d")).where(F.col("d") <= 2).collect()
    assert sorted(map(tuple, similar_lines(lines, 2).collect())) == sorted(map(tuple, want))
    assert len(want) >= 40
    # Not one for each two of the copies, but a few for each.
    assert candidate_pairs(lines, 2, crowd=8).count() < len(want) + 8 * len(texts)


def test_repeats_and_what_stays(spark):
    line, near, other = "All rights are reserved by us.", "All rights are reserved by us!!", "Another line that says much more."
    rows = [(1, f"{line}\nshort\n{other}", 0), (2, f"short\n{near}\nnew and long enough to be judged", 0), (3, line, 0),
            (4, None, 0), (5, "", 0), (None, line, 0), (-7, "x\n" + other, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line_no int")
    got = {tuple(r) for r in repeated_lines(docs).collect()}
    assert got == {(1, 2, -7, 1, 0, 0), (2, 0, 1, 1, 0, 0), (2, 1, 1, 0, 2, 1), (3, 0, 1, 0, 0, 1)}
    kept = {r.doc_id: r.text for r in dedup_lines(docs).collect()}
    assert kept == {1: f"{line}\nshort", 2: "new and long enough to be judged", 4: None, 5: "", None: line, -7: "x\n" + other}
    assert dedup_lines(docs.limit(0)).collect() == []


def test_nothing_is_left_of_a_copy_with_short_lines(spark):
    text = "Contents\n\nA first line that is long enough.\nyes\n \nno"
    rows = [(1, text), (2, text), (3, "yes\n\nyet\n\nNo")]
    kept = {r.doc_id: r.text for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: text, 3: "\nyet\n\nNo"}
