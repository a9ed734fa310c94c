"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.plans.storage import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node of `links` (a, b), two columns of one type.

    The component is the smallest node reachable. Links with a null end or equal
    ends say nothing; repeated ones count once. Alternates two steps until nothing
    changes: every node hands its larger neighbours to its smallest one, then its
    smaller neighbours and itself. Rounds grow with the logarithm of the nodes;
    each is written to the checkpoint folder, so lost executors don't undo them.
    """
    ends = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    links = links.select("a", "b").where("a <> b").select(*ends).distinct()
    links = materialize(links)  # from here on a > b
    before = _state(links)
    for _ in range(max_rounds):
        both = links.select("a", "b").union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m"))
        links = (
            links.select(F.col("b").alias("a"), F.col("a").alias("v"))
            .join(smallest, "a")
            .select(F.col("v").alias("a"), F.least("a", "m").alias("b"))
            .distinct()
        )
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        links = (
            links.join(smallest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
            .select("l.a", "l.b")
            .where("a <> b")
            .distinct()
        )
        links = materialize(links)
        after = _state(links)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components not settled after {max_rounds} rounds")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
