"""Exact removal of long byte strings that already occurred earlier in the corpus.

A suffix array would bring equal strings together by sorting; at corpus size only
the start of it is wanted, up to the length that counts as a repeat. Every position
gets a bucket for the bytes it starts: buckets of single bytes are refined by those of
the next offset, these by the buckets two bytes on, then four, and so on, each round
reusing the last. Instead of all positions, only runs of windows with one smallest
bucket are sorted across the corpus: equal windows have equal smallest buckets. Runs
that are equal as a whole are settled there; where a bucket holds different runs, its
windows are refined to their full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.plans.storage import materialize

_ODD = np.uint64(0x9E3779B97F4A7C15)
_PLACES = "bucket long, class long, doc_id long, start long, stop long, inner boolean, sure boolean"


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each `width` values in a row, by doubling."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return pick(values[: len(values) - rest], values[rest:])


def _refined(bucket: np.ndarray, offset: int) -> np.ndarray:
    """Buckets of longer strings: each refined by the bucket `offset` bytes on."""
    bucket = (bucket[:-offset] ^ (bucket[:-offset] >> np.uint64(29))) * _ODD + bucket[offset:]
    return bucket ^ (bucket >> np.uint64(32))


def _window_buckets(data: np.ndarray, window: int) -> np.ndarray:
    """The bucket of each whole window, by doubling; the last step overlaps."""
    length, bucket = 1, (data.astype(np.uint64) + np.uint64(1)) * _ODD
    while length < window:
        step = min(length, window - length)
        bucket = _refined(bucket, step)
        length += step
    return bucket


def _smallest_buckets(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of `window` bytes, the smallest bucket of the strings inside.

    These strings have the largest power of two of bytes up to a third of the window.
    Also returns the buckets that are smallest at two places in a row: only there can
    windows next to each other be equal.
    """
    length, bucket = 1, (data.astype(np.uint64) + np.uint64(1)) * _ODD
    while 2 * length <= max(1, window // 3):
        bucket = _refined(bucket, length)
        length *= 2
    inside = window - length + 1
    smallest = _slide(bucket, inside, np.minimum)
    around = np.concatenate([np.zeros(inside - 1, np.uint64), smallest, np.zeros(inside - 1, np.uint64)])
    chosen = bucket[bucket == _slide(around, inside, np.maximum)]
    return smallest, np.unique(chosen[1:][chosen[1:] == chosen[:-1]])


def _merged(spans: pd.DataFrame) -> pd.DataFrame:
    """(doc_id, start, stop) without overlaps."""
    spans = spans.sort_values(["doc_id", "start"])
    reach = spans.groupby("doc_id")["stop"].cummax().shift()
    new = (spans["doc_id"] != spans["doc_id"].shift()) | (spans["start"] > reach)
    return spans.groupby(new.cumsum(), sort=False).agg(doc_id=("doc_id", "first"), start=("start", "first"), stop=("stop", "max"))


def _first_places(rows: pd.DataFrame) -> pd.DataFrame:
    """The first place of each class in `rows`; later ones become spans that are `sure` to go.

    So a string that a third of all documents hold is sent on once for each batch.
    """
    rows = rows.drop_duplicates().sort_values(["doc_id", "start"], kind="stable")
    again = rows.duplicated(["bucket", "class"])
    sure = _merged(rows.loc[again, ["doc_id", "start", "stop"]])
    key = sure["doc_id"].to_numpy(np.uint64) * _ODD + sure["start"].to_numpy(np.uint64)
    sure = sure.assign(bucket=key.view(np.int64), inner=False, sure=True, **{"class": 0})
    return pd.concat([rows[~again].assign(sure=False), sure])[["bucket", "class", "doc_id", "start", "stop", "inner", "sure"]]


def _frame(parts: list[tuple]) -> pd.DataFrame:
    """One frame of places from (buckets, classes, doc_id, starts, stops, inner) for each text."""
    columns = ["bucket", "class", "doc_id", "start", "stop", "inner"]
    kinds = [np.int64] * 5 + [bool]
    sizes = [len(part[0]) for part in parts]
    joined = {}
    for name, kind, values in zip(columns, kinds, zip(*parts) if parts else [()] * 6):
        if name == "doc_id":
            joined[name] = np.repeat(np.array(values, kind), sizes)
        else:
            joined[name] = np.concatenate([np.zeros(0, kind), *values]).astype(kind)
    return pd.DataFrame(joined)


def repeated_spans(docs: DataFrame, window: int = 100) -> DataFrame:
    """(doc_id, start, stop): byte spans of `docs` (doc_id, data) that make up all repeats.

    A repeat is a string of `window` bytes that starts earlier too: in a document with
    a smaller id, or further up in the same one. Spans of a document may overlap.
    """

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc, data in zip(batch["doc_id"], batch["data"]):
                if len(data) < window:
                    continue
                smallest, close = _smallest_buckets(np.frombuffer(data, np.uint8), window)
                edges = np.concatenate([[0], np.flatnonzero(smallest[1:] != smallest[:-1]) + 1, [len(smallest)]])
                starts, stops, buckets = edges[:-1], edges[1:] - 1 + window, smallest[edges[:-1]]
                classes = np.array([xxhash.xxh64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), stops.tolist())], np.uint64)
                inner = np.isin(buckets, close) if len(close) else np.zeros(len(buckets), bool)
                parts.append((buckets.view(np.int64), classes.view(np.int64), doc, starts, stops, inner))
            yield _first_places(_frame(parts))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc, data, places in zip(batch["doc_id"], batch["data"], batch["places"]):
                buckets = _window_buckets(np.frombuffer(data, np.uint8), window).view(np.int64)
                starts = np.concatenate([np.arange(p["start"], p["stop"] - window + 1) for p in places])
                none = np.zeros(len(starts), np.int64)
                parts.append((buckets[starts], none, doc, starts, starts + window, none))
            yield _first_places(_frame(parts))

    earlier = F.rank().over(Window.partitionBy("bucket", "class").orderBy("doc_id", "start"))
    whole = Window.partitionBy("bucket")
    sorted_runs = materialize(
        docs.mapInPandas(runs, _PLACES)
        .withColumn("mixed", F.min("class").over(whole) != F.max("class").over(whole))
        .withColumn("nth", earlier)  # its classes lie together already
        .where("sure or nth > 1 or mixed or inner")
        .select("doc_id", "start", "stop", (F.col("sure") | (F.col("nth") > 1)).alias("repeat"))
    )
    unsettled = sorted_runs.where("not repeat").groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("places"))
    settled = docs.join(unsettled, "doc_id").select("doc_id", "data", "places").mapInPandas(windows, _PLACES)
    return (
        sorted_runs.where("repeat")
        .select("doc_id", "start", "stop")
        .union(settled.withColumn("nth", earlier).where("sure or nth > 1").select("doc_id", "start", "stop"))
    )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 100) -> DataFrame:
    """(doc_id, n_bytes, spans, kept): what is left of each text's UTF-8 bytes.

    Every byte inside a repeat (see `repeated_spans`) goes; `spans` are the maximal
    runs removed, `kept` the other bytes joined. What is left may cut a character.
    Null texts are empty. Ids are integers; rows with a null id stay whole, and rows
    that share id and text are one document.
    """
    data = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data")
    )
    spans = repeated_spans(data.where("doc_id is not null"), window)
    gone = spans.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("gone"))

    @F.pandas_udf("spans array<struct<start: long, stop: long>>, kept binary")
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = []
        for text, removed in zip(texts, places):
            runs: list[dict] = []
            for span in removed if removed is not None else ():
                if runs and span["start"] <= runs[-1]["stop"]:
                    runs[-1]["stop"] = max(runs[-1]["stop"], span["stop"])
                else:
                    runs.append({"start": span["start"], "stop": span["stop"]})
            edges = [0, *(e for run in runs for e in (run["start"], run["stop"])), len(text)]
            rows.append((runs, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))))
        return pd.DataFrame(rows, columns=["spans", "kept"])

    left = data.join(gone, "doc_id", "left").withColumn("cut", cut("data", "gone"))
    return left.select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"), "cut.spans", "cut.kept")
