from __future__ import annotations

import random

import numpy as np
import xxhash

from txmonitor.llm import simhash
from txmonitor.llm.components import components, star_roots


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).replace("\x0b", " ")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\x0c", " ").replace("\r", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def roots_by_search(values: list[int], distance: int) -> dict[int, int]:
    roots = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= distance and roots[b] < roots[a]:
                    roots[a], changed = roots[b], True
    return roots


def scattered(count: int, seed: int) -> list[int]:
    """Made-up fingerprints: some alone, some in chains of small steps."""
    draw = random.Random(seed)
    values = set()
    while len(values) < count:
        value = draw.getrandbits(64)
        for _ in range(draw.choice([1, 1, 6])):
            values.add(value)
            for _ in range(draw.randint(1, 3)):
                value ^= 1 << draw.randrange(64)
    return sorted(values)


def test_fingerprint_follows_the_majority_of_shingle_hashes():
    texts = ["", " \n", "One", "one two", "A b\tC d\x0be", "the the the the the", "Ünï CÖDE wörds here and there", "x y z " * 50]
    assert [simhash.fingerprint(t) & (2**64 - 1) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_trie_join_finds_exactly_the_near_pairs():
    values = np.array(scattered(400, 1), "uint64")
    found = {tuple(sorted(p)) for a, b in simhash.trie_links(values, 1, 3) for p in zip(a.tolist(), b.tolist())}
    top = values >> np.uint64(63)
    expected = {
        (i, j)
        for i in range(len(values))
        for j in range(i + 1, len(values))
        if int(values[i] ^ values[j]).bit_count() <= 3 and top[i] == top[j]
    }
    assert found == expected


def test_near_fingerprints_connect_what_a_search_of_all_pairs_connects(spark):
    values = scattered(300, 2)
    signed = [v - (v >> 63 << 64) for v in values]
    distinct = spark.createDataFrame([(v,) for v in signed], "f long")
    expected = roots_by_search(signed, 2)
    expected = {v: r for v, r in expected.items() if list(expected.values()).count(r) > 1}
    for group_rows in (1 << 16, 3):  # the small limit divides groups a second time
        links = simhash.near_fingerprints(distinct, 2, group_rows)
        assert {r.node: r.root for r in components(links).collect()} == expected


def test_components_of_paths_stars_and_loops(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(500, 500 + i) for i in range(1, 50)]
    rows = path + star + [(7, 7), (3, 9), (9, 3), (-5, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {500 + i: 500 for i in range(50)} | {3: -5, 9: -5, -5: -5}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
    assert star_roots(np.array([1, 2]), np.array([2, 3]), 5).tolist() == [0, 1, 1, 1, 4]


def test_near_duplicates_of_odd_rows(spark):
    base = "the quick brown fox jumps over the lazy dog and runs away " * 20
    rows = [(4, base, "x"), (2, base.upper(), None), (9, None, "x"), (8, " ", "x"), (7, "", "x"), (5, "alone here", "x"), (5, "alone here", "x")]
    rows += [(None, base, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = sorted((r.doc_id or -1, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(-1, 2), (2, 2), (4, 2), (5, 5), (5, 5), (7, 7), (8, 7), (9, 7)]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [2, 5, 7]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
