"""Results do not depend on how the input is split or how many shuffle partitions run."""

import os
from collections import Counter

import pytest

from feedlens.operators import bus as bus_ops
from feedlens.operators import corpus as corpus_ops
from feedlens.operators import search, trends


def rows(df):
    return Counter(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else
                         tuple(sorted(v.items())) if isinstance(v, dict) else
                         tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


JOBS = {
    "count": lambda b, c: search.count_occurrences(b, "the"),
    "by_author": lambda b, c: search.search_by_author(b, "the"),
    "dedupe": lambda b, c: bus_ops.dedupe_deliveries(b),
    "activity": lambda b, c: bus_ops.author_post_activity(b),
    "heavy": lambda b, c: bus_ops.heavy_tokens(b),
    "hashtags": lambda b, c: trends.trending_hashtags(b),
    "mentions": lambda b, c: trends.mention_graph(b),
    "pairs": lambda b, c: bus_ops.direct_message_pairs(b),
    "frequencies": lambda b, c: corpus_ops.token_frequencies(c),
    "top_terms": lambda b, c: corpus_ops.top_terms_per_class(c, ["the", "a"], spread=3),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_rows_for_any_partitioning(spark, data_root, name):
    tables = os.path.join(data_root, "odd")
    bus = spark.read.parquet(os.path.join(tables, "bus_messages.parquet"))
    corpus = spark.read.parquet(os.path.join(tables, "labeled_tweets.parquet"))
    job = JOBS[name]
    baseline = rows(job(bus, corpus))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert rows(job(bus.repartition(5), corpus.repartition(7))) == baseline
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        assert rows(job(bus.coalesce(1), corpus.coalesce(1))) == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
