"""Training files whose texts hold line breaks are read by many tasks, value for value as written."""

import csv
import random
from collections import Counter

import pytest

from feedlens.sources.csv_lines import CORPUS_SCHEMA, NULL_MARK, quoted_records, read_corpus_files

# Made-up texts with everything that could be mistaken for the end of a field or record.
TEXTS = ["plain", "", None, "two\nlines", "\n\n\n", '"', '""\n"', 'a "quoted\nword", here', "comma, \r\n and return\r", ",\n,", "é 💬\n",
         '"4","1","d","q","u","x"\n"0"', "long " * 500, " spaced ", "back\\slash\\", "\\\"\n"]


def write(path, rows):
    quoted = ['""' if v == "" else "" if v is None else '"' + str(v).replace('"', '""') + '"' for row in rows for v in row]
    with open(path, "w", encoding="utf-8", newline="") as f:
        for i in range(0, len(quoted), 6):
            f.write(",".join(quoted[i:i + 6]) + "\n")


@pytest.fixture
def small_pieces(spark):
    names = {"spark.sql.files.maxPartitionBytes": "3000", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_one_file_is_read_in_many_pieces(spark, scratch, small_pieces):
    rng = random.Random(4)
    rows = [(rng.choice([0, 4, None]), i, "d", None, "", rng.choice(TEXTS)) for i in range(1500)]
    write(f"{scratch}/a.csv", rows[:1400])
    write(f"{scratch}/b.csv", rows[1400:])
    assert spark.read.text(f"{scratch}/a.csv").rdd.getNumPartitions() > 50
    read = read_corpus_files(spark, scratch)
    assert Counter(map(tuple, read.collect())) == Counter(rows)
    as_one = spark.read.csv(scratch, schema=CORPUS_SCHEMA, quote='"', escape='"', multiLine=True, lineSep="\n",
                            nullValue=NULL_MARK, emptyValue="", mode="FAILFAST")
    assert read.schema == as_one.schema and Counter(map(tuple, as_one.collect())) == Counter(rows)
    with open(f"{scratch}/b.csv", encoding="utf-8", newline="") as f:
        assert len(list(csv.reader(f))) == quoted_records(spark, f"{scratch}/b.csv").count() == 100


def test_empty_file_and_blank_lines(spark, scratch):
    open(f"{scratch}/a.csv", "w").close()
    assert read_corpus_files(spark, scratch).count() == 0
    with open(f"{scratch}/b.csv", "w") as f:
        f.write('﻿"4","1","d","q","u","x"\n\n"0","2","d","q","u","no line feed at the end"')
    assert {(r.label, r.id, r.text) for r in read_corpus_files(spark, scratch).collect()} == {
        (4, 1, "x"), (0, 2, "no line feed at the end")}
