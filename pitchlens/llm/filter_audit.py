"""What each filter of a corpus removes, in every order in which the filters may run.

Each filter has its own relation of the ids that fail it, stored once. What a filter removes
after others are the ids in its relation that are in none of theirs: a left-anti join for
each of the others. One join serves all prefixes that hold a filter: every row enters it
twice, once to be tested and once to pass, and remembers what it was tested against.
Left-semi joins with the ids of labelled documents tell which labels are lost.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.plans.storage import fresh_dir, stored


def failing_ids(docs: DataFrame, tests: dict[str, Column], repeats: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The ids that fail each filter (`filter`, `doc_id`, `part`), and all ids with their part.

    Each filter has its own table. `docs` holds `doc_id`, `part` and `text`; `tests` says when a document fails a filter,
    and `repeats` names a filter that any document fails whose text a smaller id has.
    Rows that share an id are one document, which fails what any of them fails and belongs
    to their smallest part. Rows without an id are left out. A missing part or text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.coalesce("part", F.lit("")).alias("part"), text.alias("text")
    )
    failed = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()]))
    read = stored(rows.select("doc_id", "part", F.sha2("text", 256).alias("digest"), failed.alias("failed")), "filter_tests")
    failing = read.select("doc_id", "part", F.explode("failed").alias("filter"))
    if repeats is not None:
        first = read.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        again = read.join(first, ["doc_id", "digest"], "left_anti")
        failing = failing.unionByName(again.select("doc_id", "part", F.lit(repeats).alias("filter")))
    parts = read.groupBy("doc_id").agg(F.min("part").alias("part"))
    failing = failing.select("doc_id", "filter").distinct().join(parts, "doc_id")
    path = fresh_dir(docs.sparkSession, "failing_ids")
    failing.write.partitionBy("filter").parquet(path)
    return docs.sparkSession.read.schema(failing.schema).parquet(path), parts


def removed_after(failing: DataFrame, filters: list[str], labelled: dict[str, DataFrame]) -> DataFrame:
    """How many ids each filter removes after any set of the others.

    One row per `part`, `filter` and set with a removal; `after` has the bit of each filter
    of the set, in the order of `filters`. `removed` counts all ids, and one column for each
    name in `labelled` those that its `doc_id`s hold.
    """
    relation = {name: failing.where(F.col("filter") == name) for name in filters}
    rows = failing.withColumn("label", F.lit("removed"))
    for label, ids in labelled.items():
        found = failing.join(ids.select("doc_id"), "doc_id", "left_semi")
        rows = rows.unionByName(found.withColumn("label", F.lit(label)))
    rows = rows.withColumn("after", F.lit(0))
    for bit, name in enumerate(filters):
        ways = F.when(F.col("filter") == name, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
        entered = rows.withColumn("tested", F.explode(ways))
        ids = relation[name].select(F.col("doc_id").alias("failing_id"))
        left = entered.join(ids, F.col("tested") & (F.col("doc_id") == F.col("failing_id")), "left_anti")
        rows = left.withColumn("after", F.col("after") + F.when(F.col("tested"), 1 << bit).otherwise(0)).drop("tested")
    names = ["removed", *labelled]
    return rows.groupBy("part", "filter", "after").agg(*[F.count_if(F.col("label") == n).alias(n) for n in names])


def audit_orders(docs: DataFrame, tests: dict[str, Column], repeats: str | None, labelled: dict[str, DataFrame]) -> DataFrame:
    """One row per part, order of the filters and step, with zeros where nothing happens.

    `kept` and `removed` say what is left after the step and what goes there, `redundant`
    which failing documents were gone before, `unique_fails` which fail no other filter,
    `shapley` what the filter removes summed over all orders, and one column for each name
    in `labelled` how many of its ids go. Arguments are those of `failing_ids` and
    `removed_after`; other columns of `docs` are ignored. No documents, no rows. The number
    of orders is the factorial of the number of filters, so this is for a handful of them.
    """
    filters = [*tests, *([repeats] if repeats is not None else [])]
    failing, parts = failing_ids(docs, tests, repeats)
    counts = stored(removed_after(failing, filters, labelled), "filter_removals")
    bits = {name: 1 << n for n, name in enumerate(filters)}
    everything = sum(bits.values())
    steps = docs.sparkSession.createDataFrame(
        [
            ("".join(order), step + 1, name, sum(bits[n] for n in order[:step]), everything - bits[name])
            for order in permutations(filters)
            for step, name in enumerate(order)
        ],
        "filter_order string, step int, filter string, after int, others int",
    )
    # A grid of all parts and all sets of filters, so that steps which remove nothing count as well.
    totals = parts.groupBy("part").agg(F.count(F.lit(1)).alias("total"))
    grid = totals.withColumn("filter", F.explode(F.array(*[F.lit(f) for f in filters])))
    grid = grid.withColumn("after", F.explode(F.sequence(F.lit(0), F.lit(everything))))
    names = ["removed", *labelled]
    known = grid.join(counts, ["part", "filter", "after"], "left").fillna(0, subset=names)
    alone = known.select("part", "filter", F.col("after").alias("others"), F.col("removed").alias("unique_fails"))
    failed = known.where("after = 0").select("part", "filter", F.col("removed").alias("failed"))
    rows = steps.join(known, ["filter", "after"]).join(alone, ["part", "filter", "others"]).join(failed, ["part", "filter"])
    so_far = F.sum("removed").over(Window.partitionBy("part", "filter_order").orderBy("step"))
    return rows.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - so_far).alias("kept"),
        "removed",
        (F.col("failed") - F.col("removed")).alias("redundant"),
        "unique_fails",
        *labelled,
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
