"""Near-duplicate documents by SimHash.

Documents whose 64-bit fingerprints differ in few bits are linked, and linked
documents form components. Links are found by the generalised pigeonhole
principle: the bits are split into groups, correlated bits together, and each
group i gets a threshold t_i such that the sum of (t_i + 1) is one more than
the allowed distance. Two fingerprints within that distance then agree to
within t_i bits in at least one group. Dynamic programming picks the thresholds
that are expected to give the fewest candidates; every candidate is verified on
all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.components import connected_components
from feedlens.plans.workspace import write_table

BITS = 64
ROW_COST = 50  # comparing fingerprints costs about this many times less than shuffling one
SMALL_BUCKET = 8


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of the text's word shingles, repeats included; 0 for a text without words.

    A bit is set if it is set in more than half of the shingles' XXH64 (seed 42).
    A text shorter than one shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: folds and splits at ASCII only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words)))), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 8192):
        block = hashes[start:start + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int) -> Column:
    """The fingerprint of each text as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return run(text)


def _unpacked(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_statistics(prints: DataFrame) -> np.ndarray:
    """How often bits i and j are both set, over all ``prints``: a 64 x 64 matrix (the diagonal counts single bits)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            bits = _unpacked(batch["fingerprint"].to_numpy()).astype(np.float32)
            both += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(BITS * BITS), "n": both.ravel()})

    sums = prints.select("fingerprint").mapInPandas(run, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    matrix = np.zeros(BITS * BITS)
    for row in sums.collect():  # always 4,096 rows
        matrix[row.cell] = row.n
    return matrix.reshape(BITS, BITS)


def group_bits(correlation: np.ndarray, groups: int) -> list[list[int]]:
    """Split the bits into ``groups`` of nearly equal size, putting strongly correlated bits together."""
    free, out = set(range(BITS)), []
    for g in range(groups):
        group = [max(free, key=lambda b: (correlation[b, list(free)].sum(), -b))]
        free.remove(group[0])
        while len(group) < (BITS - sum(map(len, out))) // (groups - g):
            group.append(max(free, key=lambda b: (correlation[b, group].sum(), -b)))
            free.remove(group[-1])
        out.append(sorted(group))
    return out


def _within(differ: np.ndarray, most: int) -> float:
    """Chance that at most ``most`` of the bits differ, given each bit's chance to differ."""
    ways = np.zeros(most + 1)
    ways[0] = 1
    for p in differ:
        ways = ways * (1 - p) + np.concatenate([[0], ways[:-1]]) * p
    return float(ways.sum())


def allocate(differ: np.ndarray, groups: list[list[int]], distance: int, n: int) -> tuple[float, list[int]]:
    """Cheapest thresholds (-1: group not searched, up to 2) for the groups, and their expected cost."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        keys = {-1: 0, 0: 1, 1: 1 + len(group) / 2, 2: 1 + len(group)}
        cost = {t: n * keys[t] * ROW_COST + (n * n / 2 * _within(differ[group], t) if t >= 0 else 0) for t in keys}
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (total, chosen) in best.items():
            for t, c in cost.items():
                if total + c < step.get(spent + t + 1, (inf,))[0]:
                    step[spent + t + 1] = (total + c, [*chosen, t])
        best = step
    return best.get(distance + 1, (inf, []))


def plan_search(both: np.ndarray, n: int, distance: int) -> list[tuple[list[int], int]]:
    """Bit groups with their thresholds, for ``n`` fingerprints with these bit statistics."""
    rate = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(rate * (1 - rate), 1e-9))
    correlation = np.abs(both / max(n, 1) - np.outer(rate, rate)) / np.outer(spread, spread)
    differ = 2 * rate * (1 - rate)
    plans = []
    for groups in (group_bits(correlation, m) for m in range(2, max(5, distance // 3 + 3))):
        cost, thresholds = allocate(differ, groups, distance, n)
        if thresholds:
            plans.append((cost, [(g, t) for g, t in zip(groups, thresholds, strict=True) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def bucket_keys(prints: np.ndarray, group: list[int], threshold: int) -> list[np.ndarray]:
    """Bucket keys such that fingerprints within ``threshold`` (0 to 2) bits in ``group`` share a bucket.

    Threshold 0 needs the group's bits alone. For 1, each fingerprint also goes
    where one of its zero bits is set; for 2, where any one bit is flipped, as
    two fingerprints two bits apart meet halfway.
    """
    own = prints & np.uint64(sum(1 << b for b in group))
    keys = [own]
    if threshold:
        for b in group:
            keys.append(own ^ np.uint64(1 << b) if threshold == 2 else own | np.uint64(1 << b))
    return keys


def spanning_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``distance`` of each other, without listing every pair.

    Grows one component at a time; a fingerprint is compared only with those not
    reached yet, so a dense group takes few passes.
    """
    left, ends = np.unique(prints), []
    while left.size:
        reached, left = [left[:1]], left[1:]
        while reached and left.size:
            found = reached.pop()
            for x in found:
                near = np.bitwise_count(left ^ x) <= distance
                if near.any():
                    ends.append((np.full(int(near.sum()), x), left[near]))
                    reached.append(left[near])
                    left = left[~near]
    if not ends:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return np.concatenate([a for a, _ in ends]), np.concatenate([b for _, b in ends])


def _bucket_links(part: np.ndarray, key: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within the buckets of sorted rows: small buckets by shifted comparison, others one by one."""
    starts = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (key[1:] != key[:-1])])
    sizes = np.diff(np.r_[starts, len(key)])
    bucket = np.repeat(np.arange(len(starts)), sizes)
    small = np.flatnonzero(sizes[bucket] <= SMALL_BUCKET)
    for shift in range(1, SMALL_BUCKET):
        a, b = small[:-shift], small[shift:]
        a, b = (x[bucket[a] == bucket[b]] for x in (a, b))
        if not a.size:
            break
        near = np.bitwise_count(prints[a] ^ prints[b]) <= distance
        yield prints[a[near]], prints[b[near]]
    for i in np.flatnonzero(sizes > SMALL_BUCKET):
        yield spanning_links(prints[starts[i]:starts[i] + sizes[i]], distance)


def find_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct ``prints`` (``fingerprint``) exactly as all pairs within ``distance`` would."""
    n = prints.count()
    search = plan_search(bit_statistics(prints), n, distance)

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for part, (group, threshold) in enumerate(search):
                for i, key in enumerate(bucket_keys(values, group, threshold)):
                    # With threshold 1 a bit already set leads back to the own bucket.
                    new = slice(None) if i == 0 or threshold == 2 else key != values & np.uint64(sum(1 << b for b in group))
                    yield pd.DataFrame({"part": part, "key": key[new].view(np.int64), "fingerprint": values[new].view(np.int64)})

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: list[np.ndarray]) -> pd.DataFrame:
            ends = [*_bucket_links(*rows, distance)] or [(np.empty(0, np.uint64),) * 2]
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*ends, strict=True))
            return pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)})

        open_rows: list[list[np.ndarray]] = []  # rows of a bucket that the next batch may continue
        for batch in batches:
            if batch.empty:
                continue
            rows = [batch["part"].to_numpy(), batch["key"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)]
            last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
            cut = last[-1] + 1 if last.size else 0
            if open_rows and (cut or open_rows[0][0][0] != rows[0][0] or open_rows[0][1][0] != rows[1][0]):
                head = [np.concatenate(x) for x in zip(*open_rows, [r[:cut] for r in rows], strict=True)]
                open_rows = []
                yield links(head)
            elif cut:
                yield links([r[:cut] for r in rows])
            open_rows.append([r[cut:] for r in rows])
        if open_rows:
            yield links([np.concatenate(x) for x in zip(*open_rows, strict=True)])

    probes = prints.select("fingerprint").mapInPandas(probe, "part int, key long, fingerprint long")
    buckets = probes.repartition("part", "key").sortWithinPartitions("part", "key")
    return buckets.mapInPandas(verify, "a long, b long").distinct()


def _groups(docs: DataFrame, carry: list[str], path: str, shingle: int, distance: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fingerprinted rows, the root of each fingerprint, and the first row of each root's component."""
    rows = docs.select(F.struct(*(docs[c] for c in carry)).alias("doc"), F.col("doc_id").alias("number"),
                       fingerprint_column(F.col("text"), shingle).alias("fingerprint"))
    prints = write_table(rows.withColumn("place", F.monotonically_increasing_id()), f"{path}/fingerprints")
    first = F.min(F.struct(F.col("number").isNull().alias("unnamed"), "number", "place")).alias("first")
    distinct = write_table(prints.groupBy("fingerprint").agg(first), f"{path}/distinct")
    members = connected_components(find_links(distinct, distance), f"{path}/components")
    roots = distinct.join(members, distinct.fingerprint == members.node, "left").select(
        F.col("fingerprint").alias("print"), "first", F.coalesce("root", "fingerprint").alias("root"))
    return prints, roots, roots.groupBy("root").agg(F.min("first").alias("first"))


def near_duplicates(docs: DataFrame, path: str, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint and component of every row of ``docs`` (``doc_id``, ``text``).

    Returns doc_id, fingerprint (signed 64-bit) and component_id, the smallest
    doc_id that can be reached over links between fingerprints of at most
    ``distance`` differing bits. Work tables go to ``path``.

    Null, empty and blank texts have fingerprint 0 and are linked like any
    other. Repeated rows belong to the same component. A null doc_id never names
    a component; if a component has no other, its id is null. Other columns are
    ignored.
    """
    prints, roots, firsts = _groups(docs, ["doc_id"], path, shingle, distance)
    named = roots.drop("first").join(firsts, "root").select("print", F.col("first.number").alias("component_id"))
    return prints.join(named, F.col("fingerprint") == F.col("print")).select("doc.doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, path: str, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``docs`` with all columns, one per component of ``near_duplicates``: that with the smallest doc_id.

    Of rows that share this doc_id, one stays. Rows without a doc_id stay only
    if their component has no other.
    """
    prints, _, firsts = _groups(docs, docs.columns, path, shingle, distance)
    return prints.join(firsts.select("first.place"), "place", "left_semi").select("doc.*")
