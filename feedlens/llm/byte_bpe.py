"""Byte-level BPE: texts to token ids and back, by a file of token ranks.

A text is cut into words, and each word's bytes are merged pair by pair, the
pair of lowest rank first and the leftmost of equal ones. A segment tree over
the byte positions holds the ranks of all neighbouring pairs, so that the next
merge is at its root and every merge updates three leaves. A word of a million
letters therefore takes little longer per letter than a short one.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Python counts the controls 1C to 1F as white space; the vocabularies, like Unicode, do not.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# A space ahead of anything but white space always begins a word, so texts fall apart there.
GAP = re.compile(r" (?=[\S\x1c-\x1f])")
BATCH_IDS = 4 << 20


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of ``word``'s tokens after all merges."""
    n = len(word)
    leaves = max(n - 1, 1)
    none = len(ranks) * leaves  # above every rank
    after, before = list(range(1, n + 2)), list(range(-1, n))
    # A leaf holds rank and position of the pair that starts there, so the least one is the leftmost of lowest rank.
    tree = [none] * (2 * leaves)
    rank_of = ranks.get
    for i in range(n - 1):
        rank = rank_of(word[i:i + 2])
        if rank is not None:
            tree[leaves + i] = rank * leaves + i
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    while tree[1] < none:
        start = tree[1] % leaves
        gone = after[start]
        end = after[start] = after[gone]
        before[end] = start
        changed = [(gone, none)] if gone < n - 1 else []
        rank = rank_of(word[start:after[end]]) if end < n else None
        changed.append((start, none if rank is None else rank * leaves + start))
        if start:
            left = before[start]
            rank = rank_of(word[left:end])
            changed.append((left, none if rank is None else rank * leaves + left))
        for leaf, value in changed:
            node = leaves + leaf
            while tree[node] != value:
                tree[node] = value
                if node == 1:
                    break
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1

    ids, start = [], 0
    while start < n:
        ids.append(ranks[word[start:after[start]]])
        start = after[start]
    return ids


class Codec:
    """Encodes and decodes with a file of ranks: a base64 token and its id on each line.

    Pieces of text seen before are looked up; ``most_pieces`` bounds that memory.
    """

    def __init__(self, path: str, most_pieces: int = 1_000_000):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.most_pieces = most_pieces
        self.known: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            data = word.encode()
            whole = self.ranks.get(data)
            ids = self._keep(word, merge(data, self.ranks) if whole is None else [whole])
        return ids

    def _keep(self, piece: str, ids: list[int]) -> bytes:
        packed = array("i", ids).tobytes()
        if len(piece) < 100:
            if len(self.known) >= self.most_pieces:
                self.known.clear()
            self.known[piece] = packed
        return packed

    def _piece(self, piece: str) -> bytes:
        """Ids of text that starts where a word does."""
        words = WORDS.findall(piece)
        if len(words) == 1:
            return self._word(piece)
        ids = b"".join(map(self._word, words))
        if len(piece) < 100:
            self.known[piece] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text``; none for a null text."""
        if not text:
            return np.zeros(0, dtype="int32")
        first, *rest = GAP.split(text)
        pieces = [first, *(f" {piece}" for piece in rest)]
        ids = list(map(self.known.get, pieces))
        for i, found in enumerate(ids):
            if found is None:
                ids[i] = self._piece(pieces[i])
        return np.frombuffer(b"".join(ids), dtype="int32")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec for ``path``, kept for as long as the Python worker lives."""
    return Codec(path)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row of ``docs`` (``doc_id``, ``text``).

    ``path`` names a file of token ranks that every machine has. A null or empty
    text has no ids. Repeated rows and rows without an id are encoded each on
    their own, a text of any length as a whole. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(path).encode
        for batch in batches:
            start, ids, held = 0, [], 0
            for row, text in enumerate(batch["text"], 1):
                ids.append(encode(text.as_py()))
                held += len(ids[-1])
                if held > BATCH_IDS or row == batch.num_rows:
                    places = np.cumsum([0, *map(len, ids)], dtype="int32")
                    yield pa.record_batch({"doc_id": batch["doc_id"][start:row],
                                           "ids": pa.ListArray.from_arrays(places, np.concatenate(ids))})
                    start, ids, held = row, [], 0

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decoded(ids: Column, path: str) -> Column:
    """The bytes that ``ids`` (array of int) stand for; null for null."""
    @F.arrow_udf("binary")
    def run(rows: pa.Array) -> pa.Array:
        decode = codec(path).decode
        return pa.array([None if row is None else decode(row.values.to_numpy()) for row in rows], pa.binary())

    return run(ids)
