import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedlens.llm import vector_search
from feedlens.llm.vector_search import nearest_vectors


def brute(rows, asks, k):
    usable = [(i, np.array(v)) for i, v in rows if i is not None and v and None not in v and all(map(math.isfinite, v)) and any(v)]
    out = {}
    for q, x in usable:
        if asks(q):
            near = sorted(((-float((x * v).sum()), i) for i, v in usable if i != q and len(v) == len(x)))[:k]
            out[q] = [(i, -s) for s, i in near]
    return out


def found(df, is_query, **options):
    out = defaultdict(list)
    for r in sorted(nearest_vectors(df, is_query, **options).collect()):
        assert r.rank == len(out[r.query_id]) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def test_recall_on_embeddings(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    expected = brute([(r.vec_id, r.embedding) for r in df.collect()], lambda i: i % 20 == 0, 20)
    got = found(df, F.col("vec_id") % 20 == 0, vector_block=700, query_block=40)
    assert set(got) == set(expected)
    exact = {q: dict(v) for q, v in expected.items()}
    hits = sum(i in exact[q] and math.isclose(s, exact[q][i], rel_tol=1e-12) for q in got for i, s in got[q])
    assert hits >= 0.98 * sum(map(len, expected.values()))


def test_odd_vectors(spark):
    """Ties, repeated ids, and vectors that cannot be compared."""
    rows = [(0, [1.0, 0.0, 0.0]), *((i, [0.5, 0.5, 0.0]) for i in range(30, 1, -1)), (31, None), (32, []), (33, [0.0, 0.0, 0.0]),
            (34, [1.0, None, 0.0]), (35, [float("nan"), 1.0, 1.0]), (36, [float("inf"), 1.0, 1.0]), (37, [9.0, 9.0]), (None, [1.0, 1.0, 1.0]),
            (38, [-1.0, 0.0, 0.0])]
    df = spark.createDataFrame([(*r, 1, 2.0) for r in rows], "vec_id long, embedding array<double>, rank int, score double")
    expected = brute([r for r in rows if r[0] != 37], lambda i: i % 19 == 0, 5)
    assert found(df, F.col("vec_id") % 19 == 0, k=5, vector_block=7) == expected
    assert found(df.where("vec_id = 0 OR vec_id = 38"), F.col("vec_id") == 0) == {0: [(38, -1.0)]}
    assert found(df.limit(0), F.col("vec_id") == 0) == {}
    twice = found(df.where("vec_id = 0").union(df.where("vec_id < 4")), F.col("vec_id") == 0, k=5)
    assert {i for i, _ in twice[0]} == {2, 3}


def test_codes_spare_most_comparisons(data_root, monkeypatch):
    table = pq.read_table(f"{data_root}/sf0.1/embeddings.parquet").to_pylist()
    ids, vectors = np.array([r["vec_id"] for r in table]), np.array([r["embedding"] for r in table], dtype=float)
    compared, chosen = [], vector_search.worth_comparing
    monkeypatch.setattr(vector_search, "worth_comparing", lambda *args: compared.append(chosen(*args)) or compared[-1])
    asks = ids % 20 == 0
    found = vector_search.search_block(vectors[asks], ids[asks], vectors, ids, *vector_search.encode(vectors, 5), 20, 2.5, 5)
    assert sum(map(len, compared)) < 0.4 * len(ids) * len(found)


def test_very_large_and_small_components(spark):
    rng = np.random.default_rng(2)
    for scale in (1e30, 1e-30):
        rows = [(i, (rng.normal(size=16) * scale).tolist()) for i in range(300)]
        expected = brute(rows, lambda i: i % 20 == 0, 10)
        got = found(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=10)
        hits = sum(len({i for i, _ in got[q]} & {i for i, _ in near}) for q, near in expected.items())
        assert hits >= 0.98 * 10 * len(expected)
