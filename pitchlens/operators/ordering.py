"""Order-dependent operators that stay distributed.

A window with no partition key, or with a key that may hold a third of all
rows, runs in a single task. Both operators here split the order into ranges
of about equally many rows, whatever gaps the order has: the work inside a range
is an ordinary partitioned window, and only one summary row per range crosses
range borders. There are a few ranges for each shuffle partition, so the summary
step is bounded by the size of the cluster, not by that of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_PARTITION = 4


def range_of(df: DataFrame, order_col: str, source: DataFrame | None = None) -> Column | None:
    """The number of the range that a row's `order_col` falls into, or None if there are no rows.

    The borders are approximate quantiles from one small aggregate over `source`, a cheaper
    table that holds about the same values of `order_col`, or over `df` itself.
    """
    ranges = RANGES_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [n / ranges for n in range(1, ranges)]
    rows = df if source is None else source
    borders = rows.agg(F.percentile_approx(order_col, shares)).first()[0]
    if borders is None:
        return None
    # A binary search: each step moves on by half as many borders as the one before.
    steps = [1 << n for n in reversed(range(len(borders).bit_length()))]
    listed = F.split(F.lit(",".join(map(str, borders))), ",").cast("array<bigint>")

    def step(passed: Column, more: Column) -> Column:
        border = F.get(listed, passed + more - 1)
        return F.when(border.isNotNull() & (F.col(order_col) >= border), passed + more).otherwise(passed)

    return F.aggregate(F.array(*[F.lit(n) for n in steps]), F.lit(0), step)


def without_copies(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row for each distinct combination of `keys` and `order`, nulls being equal.

    The rows of each group of `keys` are sorted by `order`, so that copies are neighbors.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    marked = df.withColumn("_before", F.lag(F.struct(*order)).over(w))
    return marked.where(~F.col("_before").eqNullSafe(F.struct(*order))).drop("_before")


def with_neighbors(
    df: DataFrame, order_col: str, cols: list[str], source: DataFrame | None = None
) -> DataFrame:
    """Add `prev_<c>` and `next_<c>` for each column in `cols`: the values of the
    row just before and just after in global `order_col` order (null at the ends).

    `order_col` must be a unique and non-null integer; `source` as in `range_of`. Equivalent to `lag`/`lead` over an
    unpartitioned window, without moving every row into one task.
    """
    place = range_of(df, order_col, source)
    if place is None:
        out = df
        for c in cols:
            out = out.withColumn(f"prev_{c}", F.lit(None).cast(df.schema[c].dataType))
            out = out.withColumn(f"next_{c}", F.lit(None).cast(df.schema[c].dataType))
        return out
    d = df.withColumn("_r", place)
    w = Window.partitionBy("_r").orderBy(order_col)
    d = d.withColumn("_has_prev", F.lag(F.lit(True)).over(w)).withColumn("_has_next", F.lead(F.lit(True)).over(w))
    for c in cols:
        d = d.withColumn(f"_lag_{c}", F.lag(c).over(w)).withColumn(f"_lead_{c}", F.lead(c).over(w))
    vals = F.struct(*[F.col(c) for c in cols])
    # One row per non-empty range: a few per shuffle partition, so ordering them in
    # one task and broadcasting the result are bounded.
    edges = d.groupBy("_r").agg(
        F.min_by(vals, F.col(order_col)).alias("_first"), F.max_by(vals, F.col(order_col)).alias("_last")
    )
    ew = Window.orderBy("_r")
    edges = edges.select(
        "_r", F.lag("_last").over(ew).alias("_prev_last"), F.lead("_first").over(ew).alias("_next_first")
    )
    d = d.join(F.broadcast(edges), "_r", "left")
    for c in cols:
        d = d.withColumn(
            f"prev_{c}", F.when(F.col("_has_prev").isNotNull(), F.col(f"_lag_{c}")).otherwise(F.col("_prev_last")[c])
        ).withColumn(
            f"next_{c}", F.when(F.col("_has_next").isNotNull(), F.col(f"_lead_{c}")).otherwise(F.col("_next_first")[c])
        )
    drop = ["_r", "_has_prev", "_has_next", "_prev_last", "_next_first"]
    drop += [f"_lag_{c}" for c in cols] + [f"_lead_{c}" for c in cols]
    return d.drop(*drop)


def running_totals(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    value_cols: list[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Add `run_<v>`: the sum of `v` over rows of the same `keys` whose `order_col`
    is at most this row's (rows tied on `order_col` within a key count together).

    A running sum over a key that may hold a third of all rows would otherwise
    sort that key in one task. Here each (key, range) is summed on its own, the
    per-range totals (one per range at most) give each range its starting
    offset, and offsets are joined back on (key, range).
    """
    place = range_of(df, order_col, source)
    if place is None:
        out = df
        for v in value_cols:
            out = out.withColumn(f"run_{v}", F.lit(None).cast("long"))
        return out
    d = df.withColumn("_r", place)
    inner = Window.partitionBy(*keys, "_r").orderBy(order_col).rangeBetween(Window.unboundedPreceding, 0)
    for v in value_cols:
        d = d.withColumn(f"_in_{v}", F.sum(v).over(inner))
    totals = d.groupBy(*keys, "_r").agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    before = Window.partitionBy(*keys).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_r", *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols]
    )
    d = d.join(offsets, [*keys, "_r"], "left")
    for v in value_cols:
        d = d.withColumn(f"run_{v}", F.col(f"_off_{v}") + F.col(f"_in_{v}"))
    return d.drop("_r", *[f"_in_{v}" for v in value_cols], *[f"_off_{v}" for v in value_cols])
