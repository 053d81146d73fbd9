import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedlens.llm.mixing import mix_sources, sampling_weight, source_targets
from feedlens.llm.quality import text_measures


def targets(sizes, share=1.5, weights=(5, 2, 1), most=2):
    """Hand out the words by weight; cap sources that get too much and share their excess again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped, left, free = {}, share * sum(sizes.values()), set(sizes)
    while True:
        unit = left / sum(weight[s] for s in free) if free else 0
        over = {s for s in free if unit * weight[s] > most * sizes[s]}
        if not over:
            return capped | {s: unit * weight[s] for s in free}
        for s in over:
            capped[s] = most * sizes[s]
            left -= capped[s]
        free -= over


def check(docs, path):
    rows = mix_sources(docs, path).select("doc.*", "size", "source_size", "target", "copies").collect()
    assert len(rows) == docs.count()
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert 0 <= r.copies <= 2
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        longest[r.source] = max(longest[r.source], r["size"])
    wanted = targets(sizes) if rows else {}
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(wanted[r.source])
    for s in sizes:
        assert abs(taken[s] - wanted[s]) <= longest[s]
    return rows


def test_sources_reach_their_targets(spark, sf_mid, scratch):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    first = check(docs, f"{scratch}/a")
    again = check(docs.repartition(7), f"{scratch}/b")
    assert {(r.doc_id, r.copies) for r in first} == {(r.doc_id, r.copies) for r in again}


def test_odd_documents(odd_docs, no_docs, scratch):
    check(odd_docs, f"{scratch}/a")
    check(no_docs, f"{scratch}/b")


def test_excess_goes_to_other_sources(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 20, None: 3000}
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), 1.5, (5, 2, 1), 2)
    expected = targets(sizes)
    assert {r.source: pytest.approx(r.target) for r in rows.collect()} == expected


def test_poor_texts_are_drawn_less_often(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    texts = {"clean": clean, "one rule, its strictest cutoff": clean + " #" * 10, "symbols": "#* " * 60, "repeated": "a b c " * 30, "empty": ""}
    rows = spark.createDataFrame(list(texts.items()), "name string, text string").select("name", text_measures(F.col("text")).alias("m"))
    weights = {r.name: r.weight for r in rows.select("name", "m.w.*", "m.l.*", "m.n_symbols").select(
        "name", sampling_weight().alias("weight")).collect()}
    assert weights["clean"] == weights["empty"] == 4 and weights["symbols"] == weights["repeated"] == 1
    assert 1 < weights["one rule, its strictest cutoff"] < 4
