"""Removal of lines that nearly repeat an earlier line of the corpus.

Two lines at most t edits apart share one of t+1 segments unchanged: the edits can't
touch them all. Every distinct line is indexed by its segments and probes the index
with those of its own substrings that could be such a segment of a line of equal or
smaller length. Lines that meet there become a pair; where many lines share a segment,
only those of nearly the same text do. Pairs are verified with a bit-parallel edit
distance that only looks at the band of t cells around the diagonal.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.llm.columns import unused_name
from pitchlens.plans.storage import materialize, stored

MAX_EDITS = 30  # the band fits in a long


def _place() -> Column:
    """Where a line stands, as one number that sorts by document, then line."""
    return F.col("doc_id").cast("decimal(38,0)") * F.lit(2**31).cast("decimal(10,0)") + F.col("line_no")


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, line_no, line, chars, h) of the lines that hold more than white space."""
    return (
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("doc_id"), F.posexplode(F.split(text_col, "\n", -1)).alias("line_no", "line"))
        .where(F.col("line").rlike(r"\S"))
        .withColumn("chars", F.length("line"))
        .withColumn("h", F.xxhash64("line", "chars"))
    )


def _segment_keys(edits: int) -> list[Column]:
    """Index keys of a line's own segments, then keys of the substrings it probes with.

    Segment i of n characters spans [n*i//k, n*(i+1)//k) with k = edits + 1. A probe
    for a line shorter by d looks for segment i near its place there: i edits at most
    lie before it, and edits - i after it.
    """
    k, n = edits + 1, F.col("chars")

    def key(i: int, shorter: int, shift: int) -> Column:
        m = n - shorter
        start, end = F.floor(m * i / k), F.floor(m * (i + 1) / k)
        part = F.substring(F.col("line"), (start + shift + 1).cast("int"), (end - start).cast("int"))
        inside = (start + shift >= 0) & (end + shift <= n)
        return F.when(inside, F.xxhash64(part, m, F.lit(i)))

    own = [key(i, 0, 0) for i in range(k)]
    probes = [
        key(i, d, shift)
        for d in range(k)
        for i in range(k)
        for shift in range(max(-i, d - (edits - i)), min(i, d + (edits - i)) + 1)
    ]
    return own + probes


def _odd_letters() -> Column:
    """Bit c % 64 tells whether a line's characters of code c come to an odd number.

    An edit changes two of these bits at most.
    """
    one, start = F.lit(1).cast("long"), F.lit(0).cast("long")
    return F.aggregate(F.split("line", ""), start, lambda bits, c: bits.bitwiseXOR(F.call_function("shiftleft", one, F.ascii(c))))


def edit_distance_within(a: Column, b: Column, edits: int) -> Column:
    """Edit distance of two strings, or null if it is over `edits` (up to 30).

    Column j of the distance matrix is a band of 2*edits+1 bits around the diagonal:
    `up` and `down` mark where the distance grows or falls from the row above.
    """
    if not 0 <= edits <= MAX_EDITS:
        raise ValueError(f"edits is {edits}, not 0 to {MAX_EDITS}")
    width = 2 * edits + 1
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def inverse(bits: Column) -> Column:
        return bits.bitwiseXOR(F.lit((1 << width) - 1).cast("long"))

    def bit(bits: Column, at: int) -> Column:
        return F.shiftright(bits, at).bitwiseAND(one)

    def state(up: Column, down: Column, diagonal: Column) -> Column:
        return F.struct(up.alias("up"), down.alias("down"), diagonal.alias("diagonal"))

    def bind(value: Column, use: Callable[[Column], Column]) -> Column:
        """`use(value)` with the value computed once, wherever lambdas repeat it."""
        return F.transform(F.array(value), use)[0]

    def distance(s: Column) -> Column:
        gap = s["gap"]

        def equal_bits(char: Column, j: Column) -> Column:
            rows = [F.when(F.get(s["rows"], j + (r - edits)) == char, F.lit(1 << r).cast("long")).otherwise(zero) for r in range(width)]
            return reduce(lambda x, y: x.bitwiseOR(y), rows)

        def step(last: Column, equal: Column) -> Column:
            up, down = last["up"], last["down"]

            def column(same: Column) -> Column:
                right_up, right_down = down.bitwiseOR(inverse(same.bitwiseOR(up))), same.bitwiseAND(up)
                lower = F.shiftright(same, 1)
                return state(
                    right_down.bitwiseOR(inverse(lower.bitwiseOR(right_up))),
                    lower.bitwiseAND(right_up),
                    last["diagonal"] + one - bit(same, edits),
                )

            same = (equal.bitwiseAND(up) + up).bitwiseXOR(up).bitwiseOR(equal).bitwiseOR(down)
            return F.when(last["diagonal"] > edits + gap, last).otherwise(
                bind(same.bitwiseAND(F.lit((1 << width) - 1).cast("long")), column)
            )

        start = state(F.lit(((1 << (edits + 1)) - 1) << edits).cast("long"), zero, zero)
        end = F.aggregate(F.transform(s["cols"], equal_bits), start, step)

        def corner(last: Column) -> Column:
            below = [F.when(gap > r, bit(last["up"], edits + r) - bit(last["down"], edits + r)).otherwise(zero) for r in range(edits)]
            return reduce(lambda x, y: x + y, below, last["diagonal"])

        return F.when(gap <= edits, bind(end, corner))

    def chars(text: Column) -> Column:
        return F.when(F.length(text) > 0, F.split(text, "")).otherwise(F.array().cast("array<string>"))

    first = F.length(a) >= F.length(b)
    sides = F.struct(
        chars(F.when(first, a).otherwise(b)).alias("rows"),
        chars(F.when(first, b).otherwise(a)).alias("cols"),
        F.abs(F.length(a) - F.length(b)).alias("gap"),
    )
    return bind(bind(sides, distance), lambda d: F.when(d <= edits, d.cast("int")))


def candidate_pairs(lines: DataFrame, edits: int, crowd: int = 32, shares: int = 8) -> DataFrame:
    """(a, b): pairs of distinct lines that hold every pair 1 to `edits` edits apart, once each.

    Lines that share a segment are a pair. That is too weak a test for a segment that over
    `crowd` lines have, such as those of a long line of which many copies differ by a word:
    they would make rows by the square of their number. Lines that meet in such a segment
    bring their texts instead and are compared there, in `shares` parts for each segment,
    so that only lines within `edits` become rows.
    """
    segment_keys, k = _segment_keys(edits), edits + 1
    own = lines.select("h", F.explode(F.array(*segment_keys[:k])).alias("key"))
    held = own.groupBy("key").agg(F.count("*").alias("n"), F.min("h").alias("low"), F.max("h").alias("high"))
    crowded = stored(held.where((F.col("n") > crowd) & (F.col("low") != F.col("high"))).select("key"), "crowded_segments")

    pair = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    keys = lines.select("h", F.array(*segment_keys).alias("keys")).groupBy("h").agg(F.first("keys").alias("keys"))
    indexed = keys.select(F.col("h").alias("a"), F.explode(F.slice("keys", 1, k)).alias("key"))
    probing = keys.select(F.col("h").alias("b"), F.explode(F.slice("keys", k + 1, 10_000)).alias("probe")).where("probe is not null")
    # A crowded segment stands in the index once, without a line: who looks for it is noted as (b, b).
    indexed = indexed.join(crowded, "key", "left_anti").select("a", "key").union(crowded.select(F.lit(None).cast("long"), "key"))
    other = F.col("a").isNull() | (F.col("a") != F.col("b"))
    met = materialize(indexed.join(probing, (F.col("key") == F.col("probe")) & other).select(*pair).distinct())
    pairs = met.where("a <> b")
    if crowded.isEmpty():
        return pairs

    meeting = stored(met.where("a = b").select(F.col("a").alias("h")), "lines_in_crowds")
    texts = materialize(
        lines.join(meeting, "h", "left_semi").groupBy("h").agg(F.first("line").alias("line"), F.first("chars").alias("chars"))
    )
    keys = texts.select("h", "line", F.array(*segment_keys).alias("keys"))
    indexed = keys.select(F.col("h").alias("a"), F.col("line").alias("x"), F.explode(F.slice("keys", 1, k)).alias("key"))
    probing = keys.select(F.col("h").alias("b"), F.col("line").alias("y"), F.explode(F.slice("keys", k + 1, 10_000)).alias("key"))
    indexed = indexed.join(crowded, "key", "left_semi").withColumn("share", F.pmod("a", F.lit(shares)).cast("int"))
    probing = probing.join(crowded, "key", "left_semi").withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    indexed, probing = indexed.alias("i"), probing.alias("p")
    together = (F.col("i.key") == F.col("p.key")) & (F.col("i.share") == F.col("p.share"))
    alike = (F.col("a") != F.col("b")) & (F.levenshtein("x", "y", edits) >= 0)
    return materialize(pairs.union(indexed.join(probing, together & alike).select(*pair)).distinct())


def similar_lines(lines: DataFrame, edits: int, broadcast_rows: int = 200_000, pairs_per_task: int = 2_000) -> DataFrame:
    """(a, b, distance): the pairs of distinct lines 1 to `edits` edits apart, once each.

    `lines` has a line's identity h, its text and its length in characters; repeated
    lines count once. Only the texts of lines in some candidate pair are fetched, and
    only pairs of nearly the same letters are aligned.
    """
    pairs = candidate_pairs(lines, edits)
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("h")).distinct())
    if wanted.count() <= broadcast_rows:
        wanted = F.broadcast(wanted)
    texts = lines.join(wanted, "h", "left_semi").groupBy("h").agg(F.first("line").alias("line"))
    texts = materialize(texts.select("h", "line", _odd_letters().alias("odd")))
    tasks = pairs.count() // pairs_per_task + 1  # few bytes but much work: not to be merged into one task
    return (
        pairs.join(texts.select(F.col("h").alias("a"), F.col("line").alias("x"), F.col("odd").alias("odd_a")), "a")
        .join(texts.select(F.col("h").alias("b"), F.col("line").alias("y"), F.col("odd").alias("odd_b")), "b")
        .where(F.bit_count(F.col("odd_a").bitwiseXOR(F.col("odd_b"))) <= 2 * edits)
        .repartition(tasks)
        .select("a", "b", edit_distance_within(F.col("x"), F.col("y"), edits).alias("distance"))
        .where("distance is not null")
    )


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int = 2, min_chars: int = 20
) -> DataFrame:
    """The lines of `docs` that repeat an earlier one up to `max_edits` edits.

    (doc_id, line_no, like_doc_id, like_line_no, distance, n_like): the line, counted
    from 0, the earliest line like it, by document id, then line number, and how many
    other line texts are within `max_edits` of it but not equal. Lines are judged
    on the input, so a line may be like one that goes itself. Lines under `min_chars`
    characters repeat only equal ones: a few edits make another word of them. Lines of
    white space part the others and are never repeats. Null texts have no lines;
    documents with a null id are left out. Rows that share an id are one document of
    which equal line numbers stand in one place.
    """
    lines = _lines(docs, id_col, text_col)
    firsts = materialize(lines.groupBy("h").agg(F.min(_place()).alias("place")))
    links = materialize(similar_lines(lines.where(F.col("chars") >= min_chars), max_edits))
    both = links.select(F.col("a").alias("h"), F.col("b").alias("like"), "distance").union(links.select("b", "a", "distance"))
    nearest = (
        both.join(firsts.select(F.col("h").alias("like"), F.col("place").alias("like_place")), "like")
        .groupBy("h")
        .agg(F.min("like_place").alias("like_place"), F.min_by("distance", "like_place").alias("distance"), F.count("*").alias("n_like"))
    )
    origin = firsts.join(nearest, "h", "left").select(
        "h",
        F.least("place", "like_place").alias("origin"),
        F.when(F.col("like_place") < F.col("place"), F.col("distance")).otherwise(0).alias("distance"),
        F.coalesce("n_like", F.lit(0)).alias("n_like"),
    )
    unit = F.lit(2**31).cast("decimal(10,0)")
    number = F.pmod(F.col("origin"), unit).cast("int")
    return (
        lines.select("doc_id", "line_no", "h", _place().alias("place"))
        .join(origin, "h")
        .where("origin < place")
        .select(
            "doc_id",
            "line_no",
            ((F.col("origin") - number) / unit).cast("long").alias("like_doc_id"),
            number.alias("like_line_no"),
            "distance",
            "n_like",
        )
    )


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """`docs` without its repeated lines (see `repeated_lines`), in the same columns.

    Documents of which nothing is left but white space go, unless they came so.
    """
    doc, numbers = unused_name(docs, "repeating_doc"), unused_name(docs, "repeated_lines")
    gone = (
        repeated_lines(docs, id_col, text_col, **options)
        .groupBy(F.col("doc_id").alias(doc))
        .agg(F.collect_set("line_no").alias(numbers))
    )
    # The lambdas name the split text, so that it is split once and not for every line.
    kept = F.transform(
        F.array(F.split(text_col, "\n", -1)),
        lambda lines: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(numbers)), lambda n: F.get(lines, n)
        ),
    )[0]
    return (
        docs.join(gone, F.col(id_col) == F.col(doc), "left")
        .withColumn(text_col, F.when(F.col(numbers).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
        .where(F.col(numbers).isNull() | F.col(text_col).rlike(r"\S"))
        .select(*docs.columns)
    )
