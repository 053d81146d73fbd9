"""Nearest neighbours by largest inner product, with one-bit codes.

Every vector is turned by a random rotation and reduced to the signs of its
components, with two correction scalars: its length and how well the signs
match its direction. From these, inner products with a query are estimated
along with an error bound. Only vectors whose bound reaches the best exact
products found so far are compared exactly.

Queries and vectors meet in blocks of bounded size, spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@lru_cache(maxsize=4)
def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same wherever it is computed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Euclidean length of each row, however large or small its components."""
    largest = np.maximum(np.abs(vectors).max(axis=1), np.finfo(float).tiny)
    return largest * np.sqrt(((vectors / largest[:, None]) ** 2).sum(axis=1))


def encode(vectors: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, lengths and fits (inner product of direction and normalised signs) of the rows."""
    length = lengths(vectors)
    turned = (vectors / length[:, None]) @ rotation(vectors.shape[1], seed)
    return np.packbits(turned > 0, axis=1), length, np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def worth_comparing(estimate: np.ndarray, error: np.ndarray, exact: Callable[[np.ndarray], np.ndarray], others: int, k: int) -> np.ndarray:
    """Which rows may be among the ``k`` nearest.

    The ``k``-th best exact product among the ten times as many best estimates
    is the bar that a row's estimate and error must reach. Rows with an estimate
    of minus infinity are not candidates; ``others`` is the number that are.
    """
    tried = min(10 * k, others)
    first = np.argpartition(estimate, len(estimate) - tried)[len(estimate) - tried:]
    bar = np.partition(exact(first), tried - min(k, tried))[tried - min(k, tried)]
    near = estimate + error >= bar - 1e-5  # room for rounding, as estimates have 32 bits
    near[first] = True
    return np.flatnonzero(near & np.isfinite(estimate))


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 codes: np.ndarray, length: np.ndarray, fit: np.ndarray, k: int, doubt: float, seed: int) -> list:
    """The ``k`` nearest of ``vectors`` (sorted by id) for each query: (query id, ids, scores) each."""
    size = vectors.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    # Estimates are relative to the query's length and the block's greatest length, so they always fit 32 bits.
    longest = length.max()
    scale = (length / longest / (fit * np.sqrt(size))).astype(np.float32)
    error = (length / longest * doubt * np.sqrt(np.maximum(1 - fit ** 2, 0) / max(size - 1, 1)) / fit).astype(np.float32)
    reach = lengths(queries)
    turned = ((queries / reach[:, None]) @ rotation(size, seed)).astype(np.float32)
    own = np.searchsorted(ids, query_ids, "left"), np.searchsorted(ids, query_ids, "right")
    out = []
    for start in range(0, len(queries), 64):
        estimates = (turned[start:start + 64] @ signs.T) * scale
        for i, estimate in enumerate(estimates, start):
            estimate[own[0][i]:own[1][i]] = -np.inf
            others = len(ids) - (own[1][i] - own[0][i])
            if not others:
                continue
            near = worth_comparing(estimate, error, lambda rows: (vectors[rows] * queries[i]).sum(axis=1) / reach[i] / longest, others, k)
            scores = (vectors[near] * queries[i]).sum(axis=1)
            order = np.lexsort((ids[near], -scores))[:k]
            out.append((query_ids[i], ids[near][order], scores[order]))
    return out


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, doubt: float = 2.5, seed: int = 5,
                    query_block: int = 32_768, vector_block: int = 8_192) -> DataFrame:
    """The ``k`` rows of ``vectors`` (``vec_id``, ``embedding``) nearest to each row where ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score, the exact inner product
    in double precision; ties go to the smaller vec_id. ``doubt`` is the error
    bound in standard deviations: higher finds more and compares more.

    Vectors that are null, all zero, or hold null or non-finite components take
    no part, nor do rows without an id or of another than the most common length. Rows sharing a
    query's id are never its neighbours. Fewer than ``k`` candidates are all
    returned. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    totals = rows.agg(F.mode(F.size("embedding")), F.count("*"), F.count_if("asks")).first()
    size, vector_blocks, query_blocks = totals[0], -(-totals[1] // vector_block) or 1, -(-totals[2] // query_block) or 1
    rows = rows.where(F.size("embedding") == F.lit(size))

    def build(batches):
        for batch in batches:
            if len(batch):
                codes, length, fit = encode(np.stack(batch["embedding"]).astype(np.float64), seed)
                yield pd.DataFrame({"vec_id": batch["vec_id"], "code": [c.tobytes() for c in codes], "length": length,
                                    "fit": fit, "embedding": batch["embedding"]})

    index = rows.select("vec_id", "embedding").mapInPandas(
        build, "vec_id long, code binary, length double, fit double, embedding array<double>")

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))

    asked = dealt(rows.where("asks").select("vec_id", "embedding"), "q", query_blocks, "v", vector_blocks)
    stored = dealt(index, "v", vector_blocks, "q", query_blocks)

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(block):
            block = block.sort_values("vec_id")
            codes = np.frombuffer(b"".join(block["code"]), np.uint8).reshape(len(block), -1)
            found = search_block(np.stack(queries["embedding"]), queries["vec_id"].to_numpy(), np.stack(block["embedding"]),
                                 block["vec_id"].to_numpy(), codes, block["length"].to_numpy(), block["fit"].to_numpy(),
                                 k, doubt, seed)
        if not found:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        return pd.DataFrame({"query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
                             "vec_id": np.concatenate([f[1] for f in found]), "score": np.concatenate([f[2] for f in found])})

    hits = asked.groupBy("q", "v").cogroup(stored.groupBy("q", "v")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    best_first = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
