"""Results of many micro-batches: few folders, unchanged sums, and nothing counted twice after a crash."""

import pytest
from pyspark.sql import functions as F

from feedlens.streaming.results import LevelledResults, add_up, carry, landed_results

SCHEMA = "word STRING, n BIGINT"


@pytest.mark.parametrize("fan", [2, 3, 8])
def test_folders_stay_few_over_many_batches(fan, monkeypatch):
    monkeypatch.setattr(LevelledResults, "_write_head", lambda *args: None)
    results = LevelledResults(None, "unused", None, fan)
    live, covered, used = [], [], set()
    for batch in range(5000):
        taken, level = carry([at for at, _ in live], fan)
        batches = sum(covered[len(covered) - taken:], 0) + 1
        path = results.next_folder(level)
        assert path not in {p for _, p in live}  # nothing that counts is written over
        live[len(live) - taken:], covered[len(covered) - taken:] = [(level, path)], [batches]
        used.add(path)
        assert sum(covered) == batch + 1
        if batch == 999:
            after_thousand = len(used)
    levels = 1 + max(level for level, _ in live)
    assert len(live) <= (fan - 1) * levels and len(used) <= 2 * fan * levels
    assert len(used) - after_thousand <= 2 * fan * 3


def counts(spark, folder):
    return {r.word: r.n for r in add_up("word")(landed_results(spark, folder, SCHEMA)).collect()}


def test_sums_over_batches_retries_and_restarts(spark, scratch):
    want = {}
    results = LevelledResults(spark, scratch, add_up("word"), fan=3)
    assert counts(spark, scratch) == {}
    for batch in range(20):
        rows = [("all", 1), (f"w{batch % 4}", batch)] if batch % 5 else []
        result = spark.createDataFrame(rows, SCHEMA).coalesce(1)
        if batch in (6, 8, 17):  # stopped right after landing, before the stream noted it: the batch comes again
            results.land(result, batch)
            results = LevelledResults(spark, scratch, add_up("word"), fan=3)
        if batch == 11:  # stopped before the batch counted
            result.write.parquet(f"{scratch}/{results.next_folder(0)}", mode="overwrite")
            results = LevelledResults(spark, scratch, add_up("word"), fan=3)
        results.land(result, batch)
        for word, n in rows:
            want[word] = want.get(word, 0) + n
        assert counts(spark, scratch) == want
    assert len(landed_results(spark, scratch, SCHEMA).select(F.input_file_name()).distinct().collect()) <= 6
