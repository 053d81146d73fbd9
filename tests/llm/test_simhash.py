import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from feedlens.llm import simhash
from feedlens.llm.components import connected_components


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    """Smallest reachable position for each of ``prints``, by comparing all pairs."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    values = np.array(prints, dtype=np.uint64)
    for i, x in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(values[:i] ^ x) <= distance):
            a, b = find(i), find(int(j))
            root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(prints))]


def check(docs, path):
    rows = simhash.near_duplicates(docs, path).collect()
    texts = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    prints = [fingerprint(r.text) for r in texts]
    expected = Counter((t.doc_id, p, texts[c].doc_id) for t, p, c in zip(texts, prints, components(prints, 4), strict=True))
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in rows) == expected
    return rows


def test_matches_all_pairs(spark, sf_mid, scratch):
    rows = check(spark.read.parquet(f"{sf_mid}/documents.parquet"), scratch)
    assert len({r.component_id for r in rows}) < len(rows) - 20


def test_odd_documents(odd_docs, no_docs, scratch):
    check(odd_docs, f"{scratch}/a")
    assert check(no_docs, f"{scratch}/b") == []


def test_one_row_of_each_group_stays(odd_docs, no_docs, scratch):
    rows = odd_docs.collect()
    prints = [fingerprint(r.text) for r in rows]
    groups = {}
    for r, c in zip(rows, components(prints, 4), strict=True):
        groups.setdefault(c, []).append(r.doc_id)
    kept = simhash.keep_one_per_group(odd_docs, f"{scratch}/a")
    assert kept.columns == odd_docs.columns
    smallest = [min((i for i in ids if i is not None), default=None) for ids in groups.values()]
    assert Counter(r.doc_id for r in kept.collect()) == Counter(smallest)
    assert simhash.keep_one_per_group(no_docs, f"{scratch}/b").count() == 0


@pytest.mark.parametrize("distance", [1, 4, 7])
def test_no_link_is_lost(spark, scratch, distance):
    """Families of fingerprints with a few bits flipped, one of them large, among unrelated ones."""
    rng = random.Random(distance)
    prints = [rng.getrandbits(64) for _ in range(400)]
    for size in [3] * 60 + [600]:
        base = rng.getrandbits(64)
        for _ in range(size):
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, distance + 1)))
            prints.append(base)
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    links = simhash.find_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), distance)
    found = {r.node: r.root for r in connected_components(links, scratch).collect()}
    expected = components([p % (1 << 64) for p in prints], distance)
    assert [found.get(p, p) for p in prints] == [prints[c] for c in expected]


def test_thresholds_follow_the_pigeonhole_rule():
    skewed = np.full((64, 64), 250.0) + np.diag(np.full(64, 250.0))
    for n in (1000, 10**6, 10**10):
        for distance in range(0, 9):
            plan = simhash.plan_search(skewed * n / 1000, n, distance)
            assert sum(t + 1 for _, t in plan) == distance + 1
    assert len(simhash.plan_search(skewed * 10**7, 10**10, 4)) == 2


def test_long_chain_is_one_component(spark, scratch):
    chain = spark.range(1, 300).selectExpr("id * 7 % 300 AS a", "(id - 1) * 7 % 300 AS b")
    assert {r.root for r in connected_components(chain, scratch).collect()} == {0}
