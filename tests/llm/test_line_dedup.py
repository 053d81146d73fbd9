import re
from collections import defaultdict

from pyspark.sql import functions as F

from feedlens.llm.line_dedup import LineRuns, drop_repeated_lines, found_in
from tests.llm.conftest import LONG_LINE


def brute(rows, min_chars=40, min_docs=5):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    number = lambda r: -(1 << 63) if r.doc_id is None else r.doc_id
    holders = defaultdict(set)
    for r in rows:
        for line in (r.text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(number(r))
    out = []
    for r in rows:
        lines = (r.text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_docs or number(r) == max(holders[key(x)])]
        out.append((r.doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def found(df, path):
    result = drop_repeated_lines(df, path).select("doc.doc_id", "n_lines", "n_dropped", "kept_text")
    return sorted(map(tuple, result.collect()), key=str)


def test_matches_brute_force(spark, sf_mid, scratch):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    expected = brute(docs.collect())
    assert found(docs, scratch) == expected
    assert sum(n for _, _, n, _ in expected) > 100


def test_odd_documents(odd_docs, no_docs, scratch):
    assert found(odd_docs, f"{scratch}/a") == brute(odd_docs.collect())
    assert found(no_docs, f"{scratch}/b") == []


def test_runs_hold_each_line_once_and_are_compacted(spark, scratch):
    for newest in (9, 7, 5, 3, 1):
        runs = LineRuns(spark, scratch, runs_per_level=2)  # opened again each time
        rows = [(bytes([i]), newest - i % 2) for i in range(newest, newest + 5)]
        runs.add(spark.createDataFrame(rows, "line binary, doc long"))
    assert len(runs.levels) == 3 and all(len(level) < 2 for level in runs.levels)
    keepers = {r.line[0]: r.keeper for r in runs.all().collect()}
    assert runs.all().count() == len(keepers) == 13
    assert keepers[9] == 8 and keepers[8] == 7 and keepers[1] == 0


def test_later_documents_lose_lines_known_from_earlier_ones(spark, scratch):
    # Made-up documents: "old" repeats in the first delivery, "new" in the second, "rare" in neither.
    old, new, rare = (f"{word} {LONG_LINE}" for word in ("old", "new", "rare"))

    def deliver(ids, lines, name):
        docs = spark.createDataFrame([(i, "\n".join([f"{i}", *lines])) for i in ids], "doc_id long, text string")
        result = drop_repeated_lines(docs, f"{scratch}/{name}", runs=f"{scratch}/kept").select("doc.doc_id", "kept_text")
        return {r.doc_id: r.kept_text.split("\n")[1:] for r in result.collect()}

    assert deliver(range(5), [old], "a") == {0: [], 1: [], 2: [], 3: [], 4: [old]}
    assert deliver([10], [old, new, rare], "b") == {10: [new, rare]}
    assert deliver(range(20, 25), [new, old], "c") == {20: [], 21: [], 22: [], 23: [], 24: [new]}
    assert deliver([4, 30], [old, new], "d") == {4: [old], 30: []}


def test_binary_search_in_dropped_lines(spark):
    for held in ([], [5], [1, 3], list(range(0, 130, 2))):
        rows = spark.range(-1, 132).withColumn("held", F.array(*map(F.lit, held)).cast("array<bigint>"))
        assert {r.id for r in rows.where(found_in(F.col("id"), F.col("held"))).collect()} == set(held)
