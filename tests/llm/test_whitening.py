import math
from fractions import Fraction

import numpy as np
import pytest

from feedlens.llm import jobs, whitening

SCHEMA = "vec_id long, embedding array<float>, deviation int, part int"


def check(rows, vectors, components=32):
    """``rows`` hold (vec_id, component, n, deviation, whitened, explained, identity_error) of the given (id, vector) pairs."""
    x = [[math.floor(64 * float(c)) + 1_000_000 for c in v] for _, v in vectors]
    n, sums = len(x), [sum(c) for c in zip(*x, strict=True)]
    centred = np.array([[float(Fraction(n * c - s, n)) for c, s in zip(v, sums, strict=True)] for v in x])
    covariance = centred.T @ centred / n
    variances = np.linalg.eigvalsh(covariance)[::-1]
    kept = min(components, int((variances > 1e-11 * variances[0]).sum()))
    deviations = sorted((i, sum((n * c - s) ** 2 for c, s in zip(v, sums, strict=True))) for (i, _), v in zip(vectors, x, strict=True))
    for k in range(1, kept + 1):
        mine = [r for r in rows if r[1] == k]
        assert sorted((r[0], r[3]) for r in mine) == deviations
        assert all(r[2] == n and r[6] < 1e-9 and r[5] == pytest.approx(variances[k - 1] / variances.sum(), rel=1e-6) for r in mine)
    assert len(rows) == kept * n
    white = np.array([r[4] for r in sorted(rows, key=lambda r: (r[1], r[0], r[3]))]).reshape(kept, n).T
    order = sorted(range(n), key=lambda i: (vectors[i][0], deviations_of(x[i], n, sums)))
    # Projecting back on the whitened columns gives each component's direction, whose variance must be the eigenvalue.
    directions = np.linalg.lstsq(centred[order], white, rcond=None)[0]
    for k in range(kept):
        unit = directions[:, k] / np.linalg.norm(directions[:, k])
        assert np.abs(centred[order] @ unit / math.sqrt(variances[k])) == pytest.approx(np.abs(white[:, k]), abs=1e-6)
        assert covariance @ unit == pytest.approx(variances[k] * unit, abs=1e-6 * variances[0])


def deviations_of(v, n, sums):
    return sum((n * c - s) ** 2 for c, s in zip(v, sums, strict=True))


def flat(spark, vectors, **choices):
    model = whitening.fit(vectors, **choices)
    error = model.identity_error(vectors)
    return [(r.vec_id, k + 1, model.n, r.deviation, w, model.explained[k], error)
            for r in model.whiten(vectors).collect() for k, w in enumerate(r.whitened)]


def test_job_on_all_embeddings(spark, sf_small):
    vectors = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()]
    check([tuple(r) for r in jobs.whitened_embeddings(spark, sf_small).collect()], [v for v in vectors if v[1]])


def test_odd_vectors(spark):
    rng = np.random.default_rng(1)
    good = [(i, [float(np.float32(c)) for c in (*row, 5.0, row[0])]) for i, row in enumerate(rng.normal(3, [1, 20, 300], (60, 3)))]
    good += [good[3], (3, good[4][1])]
    bad = [(90, None), (91, []), (92, [1.0] * 4), (93, [1.0, None, 2.0, 3.0, 4.0]), (94, [math.nan] * 5), (95, [math.inf] + [0.0] * 4)]
    vectors = spark.createDataFrame([(*row, 1, 2) for row in good + bad], SCHEMA)
    check(flat(spark, vectors), good)
    check(flat(spark, vectors, components=2), good, 2)


def test_huge_entries(spark):
    """Sums that fit no 64-bit integer stay exact; a deviation that does not fit is null."""
    rows = [(0, [1e12, 1.0]), (1, [-1e12, 2.0]), (2, [3e12, 5.0]), (3, [0.0, -4.0])]
    vectors = spark.createDataFrame([(*row, 1, 2) for row in rows], SCHEMA)
    model = whitening.fit(vectors)
    x = np.array([v for _, v in rows])[:, 0].astype(np.float32)
    white = {r.vec_id: r for r in model.whiten(vectors).collect()}
    assert [abs(white[i].whitened[0]) for i in range(4)] == pytest.approx(np.abs(x - x.mean()) / x.std(), rel=1e-5)
    assert all(r.deviation is None for r in white.values())


def test_nothing_to_fit(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert whitening.fit(empty) is None
    one = spark.createDataFrame([(1, [1.0, 2.0], 1, 2)], SCHEMA)
    assert whitening.fit(one).whiten(one).first().whitened == []
