"""Packing of tokenized documents into training sequences of a fixed length.

Documents start best-fit: longest first, each into the fullest sequence that still
takes it. Then documents are exchanged between sequences with room: one for one,
two for one, or one for nothing, always from the emptier to the fuller, so that the
sum of squared fills grows until the emptiest sequences are gone.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.plans.storage import materialize

# How byte-level BPE vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _encoder(definition: str, ranks: bytes):
    """A function from a text to its token ids.

    `definition` is a tokenizers JSON file, `ranks` the same vocabulary as tiktoken
    ranks, which encode several times faster to the same ids. Texts that spell out
    a special token go to the former, which knows those.
    """
    import tiktoken
    from tokenizers import Tokenizer

    exact = Tokenizer.from_str(definition)
    special = [t["content"] for t in json.loads(definition)["added_tokens"]]
    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})

    def encode(text: str) -> list[int]:
        if any(s in text for s in special):
            return exact.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def token_pieces(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_tokens: int = 2048,
    end_id: int = 0,
    vocabulary: str = "byte_bpe_50k",
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's tokens, cut to fit.

    A document is its text's ids (null: none) and `end_id`. One longer than
    `max_tokens` is cut so that only the first piece may be shorter. `start` counts
    the ids before a piece; `ids_crc32` is that of its little-endian 32-bit ids.
    `tokenizer_dir`, by default the environment's TOKENIZER_DIR, is read here only.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, f"{vocabulary}.json"), encoding="utf-8") as f:
        definition = f.read()
    with open(os.path.join(folder, f"{vocabulary}.tiktoken"), "rb") as f:
        files = docs.sparkSession.sparkContext.broadcast((definition, f.read()))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoder(*files.value)
        for batch in batches:
            out = []
            for row, text in enumerate(batch["text"]):
                ids = np.array([*(encode(text) if text else ()), end_id], "<u4")
                first = len(ids) % max_tokens or max_tokens
                edges = [0, *range(first, len(ids) + 1, max_tokens)]
                out += [(row, n, a, b - a, zlib.crc32(ids[a:b])) for n, (a, b) in enumerate(zip(edges, edges[1:]))]
            pieces = pd.DataFrame(out, columns=["row", "piece", "start", "length", "ids_crc32"])
            pieces.insert(0, "doc_id", batch["doc_id"].take(pieces.pop("row")).reset_index(drop=True))
            yield pieces

    return rows.mapInPandas(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def _best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest first, each into the fullest bin with room for it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        by_room[room - length].append(at)
        rooms |= 1 << (room - length)
    return bins


def _best_exchange(giver: list[int], taker: list[int], room: int, size: list[int]) -> tuple[int, list[int], list[int]]:
    """(tokens won by the taker, items given, items given back); 0 if none fits."""
    best: tuple[int, list[int], list[int]] = (0, [], [])
    gifts = [[a] for a in giver] + [[a, b] for i, a in enumerate(giver) for b in giver[i + 1 :]]
    for gift in gifts:
        total = sum(size[i] for i in gift)
        for back in [[], *([b] for b in taker)] if len(gift) == 1 else [[b] for b in taker]:
            won = total - sum(size[i] for i in back)
            if best[0] < won <= room:
                best = (won, gift, back)
                if won == room:
                    return best
    return best


def pack_lengths(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers with at most `capacity` in each, as few as the search finds."""
    bins = _best_fit(lengths, capacity)
    size = lengths.tolist()
    room = [capacity - sum(size[i] for i in b) for b in bins]
    open_bins = sorted((n for n, r in enumerate(room) if r), key=lambda n: -room[n])
    while open_bins:
        giver, takers = open_bins[0], open_bins[1:]
        if sum(room[n] for n in takers) < capacity - room[giver]:
            break  # all the room there is can't hold the emptiest bin
        moved = False
        for taker in sorted(takers, key=lambda n: -room[n]):
            won, gift, back = _best_exchange(bins[giver], bins[taker], room[taker], size)
            if won:
                moved = True
                bins[giver] = [i for i in bins[giver] if i not in gift] + back
                bins[taker] = [i for i in bins[taker] if i not in back] + gift
                room[giver] += won
                room[taker] -= won
            if not bins[giver]:
                break
        if not bins[giver] or not moved:
            open_bins.pop(0)
        open_bins = sorted((n for n in open_bins if room[n]), key=lambda n: -room[n])
    return [b for b in bins if b]


def pack_sequences(pieces: DataFrame, capacity: int = 2048, pieces_per_task: int = 50_000) -> DataFrame:
    """Add sequence_id and offset to `pieces` (with a `length` of 1 to `capacity`).

    Every task packs about `pieces_per_task` pieces dealt at random, so that the work
    spreads and memory stays bounded; each leaves less than one sequence part empty
    when there are short documents to fill up with.
    """
    pieces = materialize(pieces)
    tasks = max(1, -(-pieces.count() // pieces_per_task))
    names = pieces.columns

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=names), *batches], ignore_index=True)
        lengths = rows["length"].to_numpy(np.int64)
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for n, items in enumerate(pack_lengths(lengths, capacity)):
            sequence[items] = n
            offset[items] = np.cumsum(lengths[items]) - lengths[items]
        first = TaskContext.get().partitionId() << 32
        if len(rows):
            yield rows.assign(sequence_id=sequence + first, offset=offset)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(tasks).mapInPandas(pack, f"{kinds}, sequence_id long, offset long")
