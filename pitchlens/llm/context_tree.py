"""A byte-level language model: context-tree weighting learned from a whole corpus.

Every byte is eight yes-or-no decisions. For each decision, and each context of the 0
to 5 bytes before it, the model knows how often the corpus went either way. A node's
Krichevsky-Trofimov estimate comes from its counts; how much it weighs against those
of longer contexts comes from how well each explains the corpus, from the longest
contexts up to none.

Spark counts every string of 6 bytes once and deals the counts out by the last two
bytes of context: all longer contexts of such a pair form a tree of their own, which
a task builds alone to price the strings that stand in it. Only contexts of no or one byte,
some thousands, are put together outside. The tree has a node for every context seen,
so it grows with the corpus; no task and no broadcast holds all of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEPTH = 5
_TOP = 2  # contexts shorter than this are put together at the end
_CHUNK = 1_000_000  # bytes looked at together


def _grams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, context and byte) of every byte of `texts`, each ended by a zero byte.

    The bytes before it and the byte itself make one number; zeros precede a text.
    """
    numbers, grams, held = [], [], 0
    for number, text in enumerate(texts):
        for at in range(0, len(text) + 1, _CHUNK):
            part = bytes(DEPTH)[: max(0, DEPTH - at)] + text[max(0, at - DEPTH) : at + _CHUNK] + b"\0" * (at + _CHUNK > len(text))
            data = np.frombuffer(part, np.uint8).astype(np.int64)
            gram = data[DEPTH:].copy()
            for back in range(1, DEPTH + 1):
                gram |= data[DEPTH - back : len(data) - back] << (8 * back)
            numbers.append(np.full(len(gram), number))
            grams.append(gram)
            held += len(gram)
            if held >= _CHUNK:
                yield np.concatenate(numbers), np.concatenate(grams)
                numbers, grams, held = [], [], 0
    if held:
        yield np.concatenate(numbers), np.concatenate(grams)


def _mask(depth: int) -> int:
    """The bits of a node's number that hold `depth` bytes of context and the decisions."""
    return (1 << (8 * depth + 8)) - 1


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, six steps up from x, where it is exact to ten digits."""
    y, below = x + 6, x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(below)


@dataclass
class _Level:
    """All nodes of one depth for one of a byte's decisions, in order of their numbers.

    `node` holds the context's bytes, then the decisions before this one behind a
    leading 1. `all` is the log probability of what the corpus decided there, mixed
    over this context and longer ones; `stay` is this context's share in the mixture.
    """

    node: np.ndarray
    n: np.ndarray
    yes: np.ndarray
    all: np.ndarray
    stay: np.ndarray

    @classmethod
    def of(cls, node: np.ndarray, n: np.ndarray, yes: np.ndarray, below: np.ndarray | None = None) -> _Level:
        """`below` is the log probability that the longer contexts give, if there are any."""
        own = _log_gamma(n - yes + 0.5) + _log_gamma(yes + 0.5) - math.log(math.pi) - _log_gamma(n + 1)
        if below is None:
            return cls(node, n, yes, own, np.ones(len(node)))
        both = np.logaddexp(own, below)
        return cls(node, n, yes, both - math.log(2), np.exp(own - both))

    def shorter(self, depth: int) -> _Level:
        """The level of contexts of `depth` bytes, above this one."""
        node, up = np.unique(self.node & _mask(depth), return_inverse=True)
        return _Level.of(node, *(np.bincount(up, values, len(node)) for values in (self.n, self.yes, self.all)))


def _mix(levels: list[_Level], depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(weight, chance) for the nodes of each level, the first of which is at `depth`.

    `weight` is the share that the contexts from the first level to this node have in
    the mixture, `chance` that of a yes among them.
    """
    above = None
    for level in levels:
        estimate = (level.yes + 0.5) / (level.n + 1)
        if above is None:
            total, rest = np.zeros(len(estimate)), np.ones(len(estimate))
        else:
            up = np.searchsorted(above.node, level.node & _mask(depth - 1))
            total, rest = total[up], rest[up]
        total, rest = total + rest * level.stay * estimate, rest * (1 - level.stay)
        weight = 1 - rest
        yield weight, np.where(weight > 1e-9, total / np.maximum(weight, 1e-9), estimate)
        above, depth = level, depth + 1


def _levels(grams: np.ndarray, counts: np.ndarray) -> Iterator[list[_Level]]:
    """For each of a byte's decisions, the levels from `_TOP` to `DEPTH` bytes of context."""
    context, byte = grams >> 8 << 8, grams & 255
    for i in range(8):
        node, place = np.unique(context | ((byte | 256) >> (8 - i)), return_inverse=True)
        yes = np.bincount(place, counts * (byte >> (7 - i) & 1), len(node))
        levels = [_Level.of(node, np.bincount(place, counts, len(node)), yes)]
        for depth in range(DEPTH - 1, _TOP - 1, -1):
            levels.insert(0, levels[0].shorter(depth))
        yield levels


def _up(level: _Level) -> pd.DataFrame:
    """What a pair's shortest level adds to the nodes above it."""
    node, up = np.unique(level.node & _mask(_TOP - 1), return_inverse=True)
    return pd.DataFrame({"node": node} | {c: np.bincount(up, getattr(level, v), len(node)) for c, v in (("n", "n"), ("yes", "yes"), ("below", "all"))})


@dataclass
class ShortContexts:
    """The mixture over contexts of no and one byte, by node; 1 MB whatever the corpus."""

    weights: np.ndarray
    chances: np.ndarray

    @classmethod
    def of(cls, nodes: pd.DataFrame) -> ShortContexts:
        """From (node, n, yes, below) of the contexts of one byte."""
        weights, chances = np.zeros(1 << (8 * _TOP)), np.full(1 << (8 * _TOP), 0.5)
        if len(nodes):
            nodes = nodes.sort_values("node")
            level = _Level.of(nodes["node"].to_numpy(), *(nodes[c].to_numpy(float) for c in ("n", "yes", "below")))
            levels = [level.shorter(0), level]
            for level, (weight, chance) in zip(levels, _mix(levels, 0)):
                # What no context says holds after every byte that has no node of its own.
                known = level.node if level is levels[1] else np.concatenate([level.node | c << 8 for c in range(256)])
                weights[known], chances[known] = np.resize(weight, len(known)), np.resize(chance, len(known))
        return cls(weights, chances)

    def log10_of(self, asked: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 of the chance of each asked gram's byte after its context.

        `grams` and `counts` are all of the corpus that share a pair with one that is asked.
        """
        byte, total = asked & 255, np.zeros(len(asked))
        for i, levels in enumerate(_levels(grams, counts) if len(grams) else [[]] * 8):
            node = (asked >> 8 << 8) | ((byte | 256) >> (8 - i))
            weight, chance = np.zeros(len(asked)), np.zeros(len(asked))
            for depth, (level, mixed) in enumerate(zip(levels, _mix(levels, _TOP)), _TOP):
                wanted = node & _mask(depth)
                at = np.minimum(np.searchsorted(level.node, wanted), len(level.node) - 1)
                known = level.node[at] == wanted  # the longest known context is the last to stay
                weight[known], chance[known] = (values[at[known]] for values in mixed)
            top = node & _mask(_TOP - 1)
            short, long = self.weights[top], (1 - self.weights[top]) * weight
            # What waits for contexts that the model doesn't know has no say.
            mixed = (short * self.chances[top] + long * chance) / np.maximum(short + long, 1e-30)
            mixed = np.clip(np.where(short + long > 1e-30, mixed, np.where(weight > 0, chance, self.chances[top])), 1e-7, 1 - 1e-7)
            total += np.log10(np.where(byte >> (7 - i) & 1, mixed, 1 - mixed))
        return total


def distinct_grams(texts: list[bytes]) -> np.ndarray:
    """Every string of context and byte that stands in `texts`, once, in order."""
    found = np.zeros(0, np.int64)
    for _, grams in _grams(texts):
        found = np.union1d(found, pd.unique(grams))
    return found


def log10_of_texts(texts: list[bytes], grams: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """log10 of the chance of each text and its end, from the prices of all their grams."""
    order, scores = np.argsort(grams), np.zeros(len(texts))
    grams, prices = grams[order], prices[order]
    for numbers, found in _grams(texts):
        codes, seen = pd.factorize(found)
        scores += np.bincount(numbers, prices[np.searchsorted(grams, seen)][codes], len(texts))
    return scores


def part_of(gram: Column | np.ndarray, parts: int) -> Column | np.ndarray:
    """Which of `parts` a gram belongs to; those with the same last two bytes of context stay together."""
    if isinstance(gram, Column):
        return F.shiftright(gram, 8).bitwiseAND(F.lit((1 << (8 * _TOP)) - 1).cast("long")) % parts
    return (gram >> 8 & ((1 << (8 * _TOP)) - 1)) % parts


def count_grams(texts: DataFrame) -> DataFrame:
    """(gram, n) over the `text` (binary) of all rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, grams in _grams(batch["text"].tolist()):
                codes, seen = pd.factorize(grams)
                yield pd.DataFrame({"gram": seen, "n": np.bincount(codes, minlength=len(seen))})

    return texts.select("text").mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def short_contexts(counts: DataFrame, parts: int) -> ShortContexts:
    """The top of the tree from `counts` (gram, n), worked out in `parts` parts."""

    def add_up(rows: pa.Table) -> pa.Table:
        nodes = [_up(levels[0]) for levels in _levels(rows["gram"].to_numpy(), rows["n"].to_numpy())]
        return pa.Table.from_pandas(pd.concat(nodes).astype({"n": "int64"}), preserve_index=False)

    nodes = counts.groupBy(part_of(F.col("gram"), parts).alias("part")).applyInArrow(add_up, "node long, n long, yes double, below double")
    return ShortContexts.of(nodes.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("n", "yes", "below")]).toPandas())  # 65,536 rows at most
