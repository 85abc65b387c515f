"""Fingerprints, ranked search and the manifest against plain readings of the same rules."""

import itertools

import numpy as np
import plain
import pytest

from tickflow.llm import jobs, manifest, search, simhash


def parts_of(prints, distance=4):
    """Smallest place that near fingerprints lead to."""
    part = list(range(len(prints)))
    for a, b in itertools.combinations(range(len(prints)), 2):
        if (int(prints[a]) ^ int(prints[b])).bit_count() <= distance and part[a] != part[b]:
            old, new = max(part[a], part[b]), min(part[a], part[b])
            part = [new if x == old else x for x in part]
    return part


@pytest.fixture(scope="module")
def crowd():
    """Made-up fingerprints: random ones, and many at all distances around three centres."""
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 3, dtype=np.uint64)
    near = [c ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, k, False))) for c in centres for k in (*range(9), 3, 5) for _ in range(9)]
    return np.unique(np.concatenate([rng.integers(0, 1 << 63, 100, dtype=np.uint64), np.array(near, np.uint64)]))


@pytest.mark.parametrize("front", [4, 1 << 18])
def test_tries_find_all_near_fingerprints(crowd, front, monkeypatch):
    monkeypatch.setattr(simhash, "FRONT", front)
    tries = simhash.Tries(np.zeros(len(crowd)), crowd)
    for distance in (1, 2, 3, 4):
        tries.join(distance)
        assert tries.part.tolist() == parts_of(crowd, distance)


@pytest.mark.parametrize("block", [7, 1 << 14])
def test_large_groups_are_joined_in_blocks(spark, crowd, block, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", block)
    signed = [(int(x),) for x in crowd.view(np.int64)]
    links = simhash.near_links(spark.createDataFrame(signed, "print bigint")).collect()
    place = {x: i for i, (x,) in enumerate(signed)}
    part = simhash.united(np.arange(len(crowd)), *np.array([(place[r["a"]], place[r["b"]]) for r in links]).T)
    assert part.tolist() == parts_of(crowd)


def test_shared_sets_hold_each_term_once():
    queries = [[0, 1, 2, 3, 4, 4], [1, 2, 3, 4], [5], [], [0, 1, 2, 3, 4, 4], [6, 3, 1, 2]]
    rounds, written = search.shared_sets(queries, 7)
    terms = [[x] for x in range(7)]
    for pairs in rounds:
        terms += [terms[a] + terms[b] for a, b in pairs]
    assert [sorted(x for node in query for x in terms[node]) for query in written] == [sorted(x) for x in queries]
    assert written[0] == written[4] and len(written[0]) == 1  # equal queries are worked out once
