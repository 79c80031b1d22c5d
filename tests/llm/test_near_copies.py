"""Links between fingerprints, against a comparison of all pairs."""

import random

import pytest

from tillpoint.llm import simhash
from tillpoint.llm.components import smallest_reachable
from tillpoint.llm.simhash import similar_fingerprints


def _groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("crowd, distance", [(500, 3), (10, 3), (10, 2)])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, crowd, distance):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    draw = random.Random(distance)
    flipped = lambda value, bits: value ^ sum(1 << b for b in draw.sample(range(64), bits))
    # A large group of near copies around one fingerprint, chains that leave it, and others.
    centre = draw.getrandbits(64)
    prints = {centre, *(flipped(centre, draw.randint(1, 3)) for _ in range(250)), *(draw.getrandbits(64) for _ in range(100))}
    for start in draw.sample(sorted(prints), 30):
        for _ in range(3):
            start = flipped(start, draw.randint(1, 4))
            prints.add(start)
    prints = dict(enumerate(draw.sample(sorted(prints), len(prints))))
    pairs = {(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= distance}
    signed = [(n, p - (1 << 64) if p >> 63 else p) for n, p in prints.items()]
    links = similar_fingerprints(spark.createDataFrame(signed, "node long, fingerprint long").repartition(3), distance).collect()
    found = {tuple(sorted(r)) for r in links}
    assert found <= pairs and (crowd < 500 or found == pairs)
    roots = {r["node"]: r["root"] for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {n: roots.get(n, n) for n in prints} == _groups(prints, pairs)
