"""Removal of benchmark passages from a training corpus.

Test items are normalised to words and cut into n-grams. These go to every task as
a hash set, against which the word windows of the training texts are looked up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.llm.columns import unused_name
from pitchlens.plans.storage import materialize

# Words are runs of digits, letters and non-ASCII characters, A-Z in lower case.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")
_RESULT = "n_words long, hits array<struct<first: int, last: int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split() if text else []


class NgramSet:
    """The distinct n-grams of some test items, with the items that hold them.

    An item of fewer words than `size`, but not none, is one n-gram of all its words.
    """

    def __init__(self, size: int):
        self.size = size
        self.vocabulary: dict[bytes, int] = {}
        self.items: dict[bytes, set[str]] = {}
        self.lengths: set[int] = set()

    def add(self, item: str, words: list[bytes]) -> None:
        known = self.vocabulary
        ids = np.array([known.setdefault(w, len(known)) for w in words], np.int32)
        length = min(self.size, len(ids))
        if length:
            self.lengths.add(length)
            for i in range(len(ids) - length + 1):
                self.items.setdefault(ids[i : i + length].tobytes(), set()).add(item)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which of `words` lie in an n-gram of the set, and the items hit."""
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int32, len(words))
        unknown = np.concatenate([[0], np.cumsum(ids < 0)])
        hit, items = np.zeros(len(ids), bool), set()
        for length in self.lengths:
            for i in np.flatnonzero(unknown[length:] == unknown[:-length]) if len(ids) >= length else ():
                if found := self.items.get(ids[i : i + length].tobytes()):
                    hit[i : i + length] = True
                    items |= found
        return hit, items


def ngram_sets(benchmark: DataFrame, id_col: str, text_col: str, size: int, max_words: int) -> Iterator[NgramSet]:
    """The benchmark's n-grams in blocks of items, each of about `max_words` words at most."""
    block, held = NgramSet(size), 0
    for row in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        words = words_of(row[1])
        if held and held + len(words) > max_words:
            yield block
            block, held = NgramSet(size), 0
        block.add(row[0] or "", words)
        held += len(words)
    yield block


def _scan(docs: DataFrame, ngrams: NgramSet, text_col: str, result_col: str, earlier: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(ngrams)

    @F.pandas_udf(_RESULT)
    def scan(texts: pd.Series, hits: pd.Series, items: pd.Series) -> pd.DataFrame:
        rows = []
        for text, old_hits, old_items in zip(texts, hits, items):
            words = words_of(text)
            hit, found = shared.value.find(words)
            for run in old_hits if old_hits is not None else ():
                hit[run["first"] : run["last"] + 1] = True
            edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
            runs = [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]
            rows.append((len(words), runs, sorted(found.union(old_items if old_items is not None else ()))))
        return pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    old = F.col(result_col) if earlier else F.lit(None).cast(f"struct<{_RESULT.replace(' long', ': long').replace(' array', ': array')}>")
    return docs.withColumn(result_col, scan(F.col(text_col), old["hits"], old["items"]))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    ngram_words: int = 10,
    max_broadcast_words: int = 2_000_000,
    result_col: str = "contamination",
) -> DataFrame:
    """Add `contamination`: struct (n_words, hits, items) for each row of `docs`.

    `hits` are runs of word positions covered by benchmark n-grams, `items` the ids
    of the items that these belong to, sorted. Null and wordless texts on either
    side match nothing, items with a null id count under the empty id. What is
    broadcast holds `max_broadcast_words` words at most (or one item, if longer): a
    larger benchmark is looked up in blocks, with a pass over the documents each.
    """
    found = docs
    for n, block in enumerate(ngram_sets(benchmark, item_id_col, item_text_col, ngram_words, max_broadcast_words)):
        found = _scan(materialize(found) if n else found, block, text_col, result_col, earlier=n > 0)
    return found


def without_hits(text: Column, hits: Column) -> Column:
    """The text without the characters from the first to the last word of each hit."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.Series:
        def one(value: str | None, hit: list | None) -> str | None:
            if value is None or hit is None or not len(hit):
                return value
            data = value.encode()
            places = [m.span() for m in _WORD.finditer(data.translate(_WORD_BYTES))]
            kept, at = [], 0
            for run in hit:
                kept.append(data[at : places[run["first"]][0]])
                at = places[run["last"]][1]
            return b"".join([*kept, data[at:]]).decode()

        return pd.Series([one(t, r) for t, r in zip(texts, runs)], dtype=object)

    return cut(text, hits)


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", text_col: str = "text", **options) -> DataFrame:
    """`docs` without benchmark passages, in the same columns.

    `remove` is "documents" (rows with any hit go) or "spans" (only the passages go).
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove is {remove!r}, not documents or spans")
    result = unused_name(docs, "found")
    found = find_contamination(docs, benchmark, text_col=text_col, result_col=result, **options)
    hits = F.col(result)["hits"]
    if remove == "documents":
        return found.where(F.size(hits) == 0).select(*docs.columns)
    return found.withColumn(text_col, without_hits(F.col(text_col), hits)).select(*docs.columns)
