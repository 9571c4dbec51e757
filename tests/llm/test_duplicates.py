"""SimHash groups, vector groups, repeated passages and components against brute force."""
import random
import re

import numpy as np
import xxhash

from nordscreen.llm.components import connected_components
from nordscreen.llm.pivots import vector_groups
from nordscreen.llm.simhash import fingerprint_links, hash_spans, simhash_groups


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def test_span_hashes_equal_the_library():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 3000).astype(np.uint8)
    starts = rng.integers(0, 2900, 800)
    ends = starts + rng.integers(0, 70, 800)
    assert hash_spans(data, starts, ends).tolist() == [xxhash.xxh64_intdigest(data[a:b].tobytes(), 42) for a, b in zip(starts, ends)]


def test_components_of_long_chains_and_odd_links(spark):
    rng = random.Random(2)
    ids = rng.sample(range(1000), 120)
    links = list(zip(ids[:60], ids[1:60])) + [(rng.choice(ids[60:]), rng.choice(ids[60:])) for _ in range(30)]
    got = connected_components(spark.createDataFrame(links + [(None, 5), (ids[0], ids[1])], "a long, b long"))
    want = smallest_reachable(ids, links)
    linked = {i for a, b in links if a != b for i in (a, b)}
    assert sorted(tuple(r) for r in got.collect()) == sorted((i, want[i]) for i in linked)


def test_simhash_groups_equal_brute_force(odd_docs, odd_rows, no_docs):
    prints = {r[0]: fingerprint(r[1]) for r in odd_rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = smallest_reachable(prints, links)
    got = {r[0]: (r[1], r[2]) for r in simhash_groups(odd_docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert simhash_groups(no_docs).count() == 0


def test_fingerprint_links_lose_no_pair(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(30)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centres for _ in range(8)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    got = fingerprint_links(spark.createDataFrame(signed, "fingerprint long")).count()
    assert got == sum((a ^ b).bit_count() <= 3 for a in prints for b in prints if a < b)


def test_vector_groups_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 16))
    vectors = np.concatenate([centres + rng.normal(0, s, centres.shape) for s in (0, 0.05, 0.1, 0.3, 2)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)] + [(2000, rows[0][1]), (2001, rows[0][1])]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i < 1000 or i >= 2000}
    links = [(a, b) for a in usable for b in usable if a < b and usable[a] @ usable[b] >= 0.95]
    want = smallest_reachable([i for i, _ in rows], links)
    got = {r[0]: tuple(r)[1:] for r in vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    found = sum(g[0] for g in got.values()) / 2
    assert 0.9 * len(links) <= found <= len(links)
    assert sum(got[i][1] == want[i] for i in want) >= 0.95 * len(want)
    assert all(got[1000 + i] == (0, 1000 + i, True) for i in range(len(odd)))
    assert vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_of_each_length_are_compared(spark):
    rows = [(i, [1.0, float(i % 3)]) for i in range(9)] + [(20, [1.0, 0.0, 0.0]), (21, [2.0, 0.0, 0.0]), (22, [5.0]), (23, [0.0, 1.0, 0.0])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got[20] == got[21] == (1, 20) and got[22] == (0, 22) and got[23] == (0, 23)
    assert got[0] == got[3] == got[6] == (2, 0) and got[8][1] == got[2][1]
