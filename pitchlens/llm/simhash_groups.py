"""Near-duplicate documents by SimHash, with pigeonring candidate filtering.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles. Documents whose fingerprints differ in few bits are
linked, and linked documents form groups.

Finding the links: cut the 64 bits into a ring of m segments. If two fingerprints
differ in at most t bits, then from some segment on, every chain of l consecutive
segments differs in at most l*t/m bits. While that budget is under one bit the
chain is equal, which gives an equality join; the longer chains prune its pairs
before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations
from operator import and_, or_

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.llm.columns import unused_name
from pitchlens.llm.components import connected_components
from pitchlens.plans.storage import materialize

BITS = 64
SEED = 42
_STEP = 100_000  # shingles whose bits are counted at a time


def _simhash(text: str | None, shingle_words: int) -> int:
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    k = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest, n = xxhash.xxh64_digest, len(words) - k + 1
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, n, _STEP):
        to = min(n, at + _STEP)
        hashes = b"".join([digest(joined[a : b - 1], SEED) for a, b in zip(starts[at:to], ends[at + k - 1 : to + k - 1])])
        set_bits += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > n).tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """64-bit fingerprint (as a signed long) of the words of a text column.

    Words are split at ASCII white space, A-Z in lower case. Texts of fewer words
    than a shingle count as one shingle; null and wordless texts give zero.
    """

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprint(text)


def _chain_mask(start: int, length: int, segments: int) -> int:
    """Bits (as a signed long) of `length` segments of the ring from `start` on."""
    edges = [BITS * i // segments for i in range(segments + 1)]
    mask = 0
    for i in range(start, start + length):
        lo, hi = edges[i % segments], edges[i % segments + 1]
        mask |= (1 << hi) - (1 << lo)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _differing(mask: int) -> Column:
    return F.bit_count(F.col("x").bitwiseXOR(F.col("y")).bitwiseAND(F.lit(mask)))


def link_fingerprints(fingerprints: DataFrame, max_bits: int = 2, pair_bucket: int = 64) -> DataFrame:
    """Links (x, y) that connect all `fingerprints` (x, distinct longs) at most `max_bits` apart.

    Fingerprints that share no equal chain with another drop out first. In buckets
    of up to `pair_bucket` members every pair within the budgets is compared. In
    larger ones pairs would grow with the square, so members meet at the values
    between them instead: two fingerprints are at most t bits apart exactly if some
    value is within t/2 of both, and those that meet there are linked to one of
    them. Both ways are exact; the second leaves out links that others imply.
    """
    if max_bits < 1:
        return fingerprints.select("x", F.col("x").alias("y")).limit(0)
    segments = 2 * max_bits + 1
    equal = next(n for n in range(segments, 0, -1) if n * max_bits < segments)
    chains = fingerprints.select(
        "x",
        F.posexplode(
            F.array(*[F.col("x").bitwiseAND(F.lit(_chain_mask(i, equal, segments))) for i in range(segments)])
        ).alias("ring", "part"),
    )
    sizes = chains.groupBy("ring", "part").agg(F.count("*").alias("members")).where("members > 1")
    shared = materialize(chains.join(sizes, ["ring", "part"]))

    small = shared.where(F.col("members") <= pair_bucket).select("ring", "part", "x")
    # The last chain is the whole ring: the full comparison.
    within = [
        (F.col("ring") == i)
        & reduce(and_, [_differing(_chain_mask(i, n, segments)) <= n * max_bits // segments for n in range(equal + 1, segments + 1)])
        for i in range(segments)
    ]
    pairs = (
        small.join(small.withColumnRenamed("x", "y"), ["ring", "part"])
        .where((F.col("x") < F.col("y")) & reduce(or_, within))
        .select("x", "y")
    )

    near, far = max_bits // 2, (max_bits + 1) // 2
    flips = [(sum(1 << b for b in bits), n <= near) for n in range(far + 1) for bits in combinations(range(BITS), n)]
    signed = [(m - (1 << BITS) if m >> (BITS - 1) else m, inner) for m, inner in flips]
    table = F.array(*[F.struct(F.lit(m).cast("long").alias("flip"), F.lit(i).alias("inner")) for m, i in signed])
    meeting = (
        shared.where(F.col("members") > pair_bucket)
        .select("x")
        .distinct()
        .select("x", F.explode(table).alias("f"))
        .groupBy(F.col("x").bitwiseXOR(F.col("f.flip")).alias("z"))
        .agg(F.min(F.when(F.col("f.inner"), F.col("x"))).alias("y"), F.collect_list("x").alias("xs"))
        .where(F.size("xs") > 1)
        .select(F.explode("xs").alias("x"), "y")
        .where("x <> y")
        .distinct()
    )
    return pairs.union(meeting)


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs`.

    component_id is the smallest id reachable over links of at most `max_bits`
    differing bits. Ids are integers; rows with a null id get a fingerprint but
    neither link nor lead, and take the group of an equal fingerprint if there is
    one, else null. Repeated rows repeat in the result.
    """
    marked = materialize(docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col), shingle_words).alias("x")))
    classes = materialize(marked.where("doc_id is not null").groupBy("x").agg(F.min("doc_id").alias("first")))
    links = link_fingerprints(classes.select("x"), max_bits)
    firsts = links.join(classes.withColumnRenamed("first", "a"), "x").join(
        classes.select(F.col("x").alias("y"), F.col("first").alias("b")), "y"
    )
    groups = connected_components(firsts.select("a", "b"))
    named = classes.join(groups, classes["first"] == groups["node"], "left").select(
        "x", F.coalesce("component", "first").alias("component_id")
    )
    return marked.join(named, "x", "left").select(
        "doc_id", F.col("x").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """`docs` without the rows that are near-duplicates of another.

    Of each group in `groups` (see `simhash_groups`) the document with the smallest
    id stays, once even if its row is repeated. Rows with a null id all stay.
    """
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).distinct()
    number = unused_name(docs, "copy")
    copy = F.row_number().over(Window.partitionBy(id_col).orderBy(id_col))
    return (
        docs.join(others, id_col, "left_anti")
        .withColumn(number, copy)
        .where((F.col(number) == 1) | F.col(id_col).isNull())
        .select(*docs.columns)
    )
