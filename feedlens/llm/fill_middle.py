"""Fill-in-the-middle: documents rearranged so that a model learns to write a missing passage.

A document is cut after whole lines into prefix, middle and suffix, and the
middle is put last. The cuts are found on the bytes of many documents at once:
these are read as 64-bit words, arithmetic marks the line feeds in each word,
their counts are summed up, and the word that holds a wanted line feed is
looked up in the sums.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = "<[PSM]>"

LOW_BITS = np.uint64(0x7F7F7F7F7F7F7F7F)
LINE_FEEDS = np.uint64(0x0A0A0A0A0A0A0A0A)
ONE = np.uint64(1)
CUTS = StructType().add("n", "long").add("first", "long").add("second", "long")


class LineFeeds:
    """The line feeds of a buffer of UTF-8, numbered from 1."""

    def __init__(self, data: np.ndarray):
        padded = np.zeros(len(data) // 8 * 8 + 8, dtype=np.uint8)
        padded[:len(data)] = data
        other = padded.view("<u8") ^ LINE_FEEDS  # a byte is zero where there is a line feed
        self.marks = ~(((other & LOW_BITS) + LOW_BITS) | other | LOW_BITS)  # its highest bit, and no other
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)])

    def count(self, places: np.ndarray) -> np.ndarray:
        """How many lie ahead of each byte position."""
        word, bits = places // 8, (places % 8 * 8).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.marks[word] & ((ONE << bits) - ONE))

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """The byte position of each numbered line feed."""
        word = np.searchsorted(self.before, numbers) - 1
        marks, skip = self.marks[word], numbers - self.before[word] - 1
        for passed in range(7):
            marks = np.where(skip > passed, marks & (marks - ONE), marks)
        lowest = marks & (~marks + ONE)
        return word * 8 + np.bitwise_count(lowest - ONE) // 8


def cut_lines(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines in each text, and the bytes ahead of its two cuts.

    ``first`` and ``second`` are random numbers; each is reduced to a count of
    lines, from none to all, and the smaller count is the first cut.
    """
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    start, end = bounds[:-1] - bounds[0], bounds[1:] - bounds[0]
    values = texts.buffers()[2]
    data = np.frombuffer(values, dtype=np.uint8)[bounds[0]:bounds[-1]] if values else np.zeros(0, dtype=np.uint8)
    feeds = LineFeeds(data)
    known = feeds.count(start)
    closed = feeds.count(end) - known
    open_end = np.zeros(len(texts), dtype=bool)
    filled = end > start
    open_end[filled] = data[end[filled] - 1] != ord("\n")
    n = closed + open_end

    def cut(lines: np.ndarray) -> np.ndarray:
        place = np.where(lines > 0, end, start)
        inside = (lines > 0) & (lines <= closed)
        place[inside] = feeds.find((known + lines)[inside]) + 1
        return place - start

    first, second = first % (n + 1), second % (n + 1)
    return n, cut(np.minimum(first, second)), cut(np.maximum(first, second))


@F.arrow_udf(CUTS)
def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    if not len(texts):
        return pa.array([], pa.struct([(name, pa.int64()) for name in CUTS.names]))
    found = cut_lines(texts, first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False))
    return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in found], CUTS.names)


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) rearranged for training.

    Returns doc (all input columns), n (lines), form, prefix_chars, middle_chars
    and output. Form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first)
    or ``plain``, the text as it was. ``rate`` percent of the documents are
    rearranged, ``suffix_first`` percent of these as ``spm``. All choices follow
    from ``seed`` and the document's id, so reruns agree and repeated rows come
    out alike; rows without an id share one draw.

    A null text counts as empty. Empty texts and those that contain a marker
    stay plain and have null lengths.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"),
                       F.coalesce("text", F.lit("")).alias("text"), *draws)
    rows = rows.withColumn("cuts", _cuts("text", "draw0", "draw1"))
    text, first, second = F.col("text"), F.col("cuts.first").cast("int"), F.col("cuts.second").cast("int")
    plain = (text == "") | text.rlike(MARKERS) | (F.col("draw2") % 100 >= rate)
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first, "spm").otherwise("psm")
    data = text.cast("binary")
    parts = rows.select("doc", "text", F.col("cuts.n").alias("n"), form.alias("form"),
                        F.substring(data, F.lit(1), first).cast("string").alias("prefix"),
                        F.substring(data, first + 1, second - first).cast("string").alias("middle"),
                        F.substring(data, second + 1, F.octet_length(text)).cast("string").alias("suffix"))
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle"))
              .otherwise(F.col("text")))
    moved = F.col("form") != "plain"
    return parts.select("doc", "n", "form", F.when(moved, F.length("prefix")).cast("long").alias("prefix_chars"),
                        F.when(moved, F.length("middle")).cast("long").alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, MARKERS, -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
