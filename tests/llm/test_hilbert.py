import glob
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from feedlens.llm.hilbert import curve_index, text_checksum, write_shards


def test_neighbours_on_the_curve_touch(spark):
    cells = spark.range(8 ** 3).select(*((F.floor(F.col("id") / 8 ** i) % 8).cast("long").alias(f"x{i}") for i in range(3)))
    rows = cells.select("*", curve_index([F.col("x0"), F.col("x1"), F.col("x2")], 3).alias("at")).collect()
    path = [tuple(r)[:3] for r in sorted(rows, key=lambda r: r["at"])]
    assert sorted(r["at"] for r in rows) == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(p, q, strict=True)) == 1 for p, q in zip(path, path[1:], strict=False))


def check(docs, path, shards):
    written = write_shards(docs, path, shards)
    rows, texts = written.withColumn("text_crc32", text_checksum(F.col("doc.text"))).collect(), docs.collect()
    assert Counter(tuple(r.doc) for r in rows) == Counter(map(tuple, texts))
    assert Counter((r.doc.doc_id, r["size"], r.text_crc32) for r in rows) == Counter(
        (d.doc_id, len((d.text or "").encode()) + 16, zlib.crc32((d.text or "").encode())) for d in texts)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(texts)
    return rows


def test_shards_are_even_and_prunable(spark, sf_mid, scratch):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    rows = check(docs, f"{scratch}/a", 40)
    shards_with = lambda column: sum(len({r.shard for r in rows if r.doc[column] == v}) for v in {r.doc[column] for r in rows})
    assert shards_with("source") < 20 * 12  # each of 20 sources lies in a few of the 40 shards
    assert spark.read.parquet(f"{scratch}/a/shards").where("shard = 3").count() == 25
    for file in glob.glob(f"{scratch}/a/shards/shard=*/*.parquet"):
        slots = [r.slot for r in spark.read.parquet(file).select("slot").collect()]
        assert slots == sorted(slots)


def test_odd_documents(odd_docs, no_docs, scratch):
    check(odd_docs, f"{scratch}/a", 40)
    check(odd_docs, f"{scratch}/b", 3)
    check(no_docs, f"{scratch}/c", 40)
    clashing = odd_docs.selectExpr("*", "doc_id AS size", "text AS cell", "1 AS slot", "lang AS shard", "2 AS position", "3 AS total")
    check(clashing, f"{scratch}/d", 3)
