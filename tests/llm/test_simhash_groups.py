"""SimHash groups against plain Python over all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from pitchlens.llm.components import connected_components
from pitchlens.llm.simhash_groups import keep_one_per_group, link_fingerprints, simhash_groups


def _groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if linked(a, b):
                a_, b_ = sorted((find(a), find(b)))
                root[b_] = a_
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("max_bits,bucket", [(1, 64), (2, 64), (2, 1), (1, 1), (3, 64)])
def test_links_connect_what_all_pairs_connect(spark, max_bits, bucket):
    rng = random.Random(max_bits)
    values = set()
    for _ in range(30):
        base = rng.getrandbits(64)
        for _ in range(6):
            values.add(base)
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    apart = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    links = link_fingerprints(spark.createDataFrame([(v,) for v in values], "x long"), max_bits, bucket).collect()
    assert all(apart(*link) <= max_bits for link in links)
    got = _groups(values, lambda a, b, l={frozenset(x) for x in links}: frozenset((a, b)) in l)
    assert got == _groups(values, lambda a, b: apart(a, b) <= max_bits)


def test_fingerprint_and_groups(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(5, text), (3, text.upper()), (9, text), (9, text), (4, "one two"), (8, None), (7, " \n"), (None, text), (2, "a b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.fingerprint % 2**64, r.component_id) for r in simhash_groups(docs).collect()))
    assert (4, xxhash.xxh64_intdigest(b"one two", 42), 4) in got
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d")]
    assert (2, hashes[0] & hashes[1], 2) in got
    assert [(g[0], g[2]) for g in got] == [(0, 3), (2, 2), (3, 3), (4, 4), (5, 3), (7, 7), (8, 7), (9, 3), (9, 3)]
    assert sorted(r.doc_id or 0 for r in keep_one_per_group(docs, simhash_groups(docs)).collect()) == [0, 2, 3, 4, 7]
    assert simhash_groups(docs.limit(0)).collect() == []


def test_components_of_paths_and_stars(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(7, 7), (None, 3), (9, 2), (2, 9)]
    rng.shuffle(links)
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 540)}, 2: 2, 9: 2}
