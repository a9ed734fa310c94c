"""Product codes of vectors: each part of a vector becomes the index of a codebook entry.

All arithmetic is on integers, so the result is the same however the rows are dealt out.
The vectors' parts are sorted along a Hilbert curve and stored in flat blocks of near
points, each with its bounding box and its sums. In every round the distances from a box to
the codebook's entries leave a short list that can hold the nearest entry of any point in
the block. A list of one settles the block by its sums; otherwise the points are compared
with the entries on the list. What the driver holds is the codebook, whose size is fixed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.plans.storage import stored

BLOCK_POINTS = 256
_POINTS = "part int, place long, id long, digest long, point binary"
_BLOCKS = "part int, ids binary, digests binary, points binary, low binary, high binary, sums binary"
_SUMS = "part int, entry int, n long, sums array<long>"
_NEAREST = "id long, digest long, part int, entry int, distance long"


@dataclass(frozen=True)
class VectorCodes:
    """`rows` holds `id`, `row` (the other columns), `codes` and `error`; `codebooks` is [part][entry][position]."""

    rows: DataFrame
    codebooks: np.ndarray

    def codebooks_sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def hilbert_places(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of `points`, whose coordinates have `bits` bits."""
    x = points.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the turns of the cubes, from the largest
        for axis in x:
            inside = (axis & q) == 0
            swap = np.where(inside, (x[0] ^ axis) & (q - 1), 0)
            x[0] ^= np.where(inside, swap, q - 1)
            axis ^= swap
        q >>= 1
    for n in range(1, len(x)):
        x[n] ^= x[n - 1]
    flips = np.zeros_like(x[0])
    q = top
    while q > 1:
        flips ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flips
    place = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in x:
            place = (place << 1) | ((axis >> bit) & 1)
    return place


def _squares(diff: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", diff, diff)


def shortlists(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """For each box, which entries can be nearest to a point in it: [box][entry]."""
    low, high = low[:, None], high[:, None]
    nearest = _squares(np.maximum(np.maximum(low - book, book - high), 0))
    farthest = _squares(np.maximum(np.abs(book - low), np.abs(book - high)))
    return nearest <= farthest.min(axis=1, keepdims=True)


def nearest_entries(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to each point's nearest entry, the first of equals; exact."""
    largest = max(int(np.abs(points).max()), int(np.abs(book).max()))
    if 4 * points.shape[1] * largest**2 < 2**53:  # doubles hold all the integers that occur
        points, book = points.astype(np.float64), book.astype(np.float64)
    distance = _squares(points)[:, None] - 2 * (points @ book.T) + _squares(book)
    entry = distance.argmin(axis=1)
    return entry, distance[np.arange(len(points)), entry].astype(np.int64)


def _scaled(batch: pa.RecordBatch, dims: int, scale: int) -> np.ndarray:
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return np.floor(flat.astype(np.float64) * scale).astype(np.int64).reshape(-1, dims)


def _places(dims: int, parts: int, scale: int, books: np.ndarray):
    """Rows of parts with their place on the curve, over a grid that spans the codebook."""
    size = dims // parts
    bits = max(1, min(16, 63 // size))
    low, high = books.min(axis=1), books.max(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _scaled(batch, dims, scale).reshape(-1, parts, size)
            for part in range(parts if len(vectors) else 0):
                points = vectors[:, part]
                cells = (points - low[part]) * (1 << bits) // (high[part] - low[part] + 1)
                place = hilbert_places(np.clip(cells, 0, (1 << bits) - 1)[:, :63], bits)
                data = [p.tobytes() for p in points]
                columns = [pa.array(np.full(len(points), part, np.int32)), place, batch.column("id"), batch.column("digest"), pa.array(data, pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "place", "id", "digest", "point"])

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flat blocks of consecutive points of one part, with their boxes and sums."""
    for batch in batches:
        parts, ids, digests = (batch.column(n).to_numpy() for n in ("part", "id", "digest"))
        points = np.frombuffer(b"".join(batch.column("point").to_pylist()), np.int64).reshape(len(parts), -1) if len(parts) else ids
        rows = []
        for part in np.unique(parts):
            own = np.flatnonzero(parts == part)
            for at in np.split(own, range(BLOCK_POINTS, len(own), BLOCK_POINTS)):
                block = points[at]
                box = block.min(axis=0), block.max(axis=0), block.sum(axis=0)
                rows.append((int(part), *(a.tobytes() for a in (ids[at], digests[at], block, *box))))
        if rows:
            types = [pa.int32()] + [pa.binary()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], _names(_BLOCKS))


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _listed(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple]:
    """Each block of a batch: its part, sums, ids, digests, points and short list of entries."""
    size = books.shape[2]
    column = {n: batch.column(n).to_pylist() for n in _names(_BLOCKS)}
    parts = np.array(column["part"])
    low, high, sums = (np.frombuffer(b"".join(column[n]), np.int64).reshape(-1, size) for n in ("low", "high", "sums"))
    for part in np.unique(parts):
        own = np.flatnonzero(parts == part)
        for n, able in zip(own, shortlists(low[own], high[own], books[part])):
            ids, digests, points = (np.frombuffer(column[c][n], np.int64) for c in ("ids", "digests", "points"))
            yield part, sums[n], ids, digests, points.reshape(-1, size), np.flatnonzero(able)


def _entry_sums(books: np.ndarray):
    """For each part and entry: how many points are nearest to it, and their sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(books.shape[:2], np.int64), np.zeros_like(books)
        for batch in batches:
            for part, sums, ids, _, points, able in _listed(batch, books):
                if len(able) == 1:
                    count[part, able[0]] += len(ids)
                    total[part, able[0]] += sums
                else:
                    entry = able[nearest_entries(points, books[part][able])[0]]
                    np.add.at(count[part], entry, 1)
                    np.add.at(total[part], entry, points)
        part, entry = np.nonzero(count)
        arrays = [part.astype(np.int32), entry.astype(np.int32), count[part, entry], pa.array(list(total[part, entry]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], _names(_SUMS))

    return run


def _assigned(books: np.ndarray):
    """Each point's nearest entry and its distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, ids, digests, points, able in _listed(batch, books):
                entry, distance = nearest_entries(points, books[part][able])
                arrays = [ids, digests, np.full(len(ids), part, np.int32), able[entry].astype(np.int32), distance]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], _names(_NEAREST))

    return run


def encode_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> VectorCodes:
    """Learn a codebook for each of `parts` equal parts of the vectors, and encode all vectors.

    A component x counts as the integer floor(scale * x). The codebooks start as the parts of
    the vectors with the smallest ids; each round replaces an entry by the mean, rounded down,
    of the parts nearest to it, and leaves unused entries as they are. `error` is a vector's
    squared distance from its entries.

    Left out are vectors that are null, hold a null or non-finite component, have another
    length than most, or are so large that squared distances would overflow 64 bits. Rows
    without an id are encoded, and start no codebook before the others. Repeated rows count
    and return each time. With fewer vectors than entries the codebooks are smaller; without
    any, they and the result are empty. Vectors must be of `parts` times some length.
    """
    others = [F.col(f"`{c}`") for c in vectors.columns if c not in (id_col, vector_col)]
    rows = vectors.select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.struct(F.lit(0).alias("_"), *others).alias("row"), F.col(f"`{vector_col}`").alias("vector")
    )
    rows = rows.where(F.size("vector") > 0)
    length = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = length["dims"] if length else parts
    if dims % parts:
        raise ValueError(f"vectors of {dims} components can't be cut into {parts} equal parts")
    limit = isqrt(2**61 // dims) / scale
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    rows = rows.where((F.size("vector") == dims) & usable)

    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    scaled = np.floor(np.array([r.vector for r in first], np.float64) * scale).astype(np.int64)
    books = scaled.reshape(-1, parts, dims // parts).swapaxes(0, 1)
    if not first:
        none = F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")
        return VectorCodes(rows.select("id", "row", *none), books)

    # Rows are told apart by id and vector, as ids may repeat.
    keyed = rows.select("*", F.coalesce("id", F.lit(0)).alias("key"), F.xxhash64("vector").alias("digest"))
    points = keyed.select(F.col("key").alias("id"), "digest", "vector").mapInArrow(_places(dims, parts, scale, books), _POINTS)
    # The id keeps copies of one vector from gathering in one task.
    order = ["part", "place", "id"]
    near = points.repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = stored(near.mapInArrow(_blocks, _BLOCKS), "vector_blocks")
    for _ in range(rounds):
        sums = blocks.mapInArrow(_entry_sums(books), _SUMS).groupBy("part", "entry")
        totals = [F.sum(F.col("sums")[n]).alias(str(n)) for n in range(dims // parts)]
        books = books.copy()
        for part, entry, n, *total in sums.agg(F.sum("n"), *totals).collect():
            books[part, entry] = [t // n for t in total]

    nearest = blocks.mapInArrow(_assigned(books), _NEAREST).groupBy(F.col("id").alias("key"), "digest")
    found = nearest.agg(F.sort_array(F.collect_set(F.struct("part", "entry", "distance"))).alias("parts")).select(
        "key",
        "digest",
        F.col("parts.entry").alias("codes"),
        F.aggregate("parts.distance", F.lit(0).cast("long"), lambda total, d: total + d).alias("error"),
    )
    return VectorCodes(keyed.join(found, ["key", "digest"]).select("id", "row", "codes", "error"), books)
