"""Small hand-built cases for the column functions, including odd rows."""

import pytest
from pyspark.sql import functions as F

from feedlens.functions import cleaning, hashing, text

STOP_WORDS = ["not", "don", "t", "a", "i", "the", "no", ""]


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")


def column_values(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


CLEANER_CASES = [
    ("RT @bob: I love Spark #fun http://t.co/x1", ["love", "spark"]),
    ("smart phone", ["smaphone"]),
    ("good\nday", ["goodday"]),
    ("not good", ["good"]),
    ("see http//a.b/c later", ["see", "later"]),
    ("see https://a.b/c?q=word", ["see", "q", "word"]),
    ("htt://a.b ok", ["ok"]),
    ("httphttp://a://b ok", ["ok"]),
    ("mail bob@site.com", ["mail", "bob", "com"]),
    ("gr8 snake_case café", ["caf"]),
    ("don't stop", ["stop"]),
    ("go go go", ["go", "go", "go"]),
    ("", []),
    (None, None),
]


def test_cleaner_cases(spark):
    df = one_column(spark, [c[0] for c in CLEANER_CASES])
    got = column_values(df, cleaning.clean_tokens("v", STOP_WORDS))
    assert got == [c[1] for c in CLEANER_CASES]
    joined = column_values(df, cleaning.join_tokens(cleaning.clean_tokens("v", STOP_WORDS)))
    assert joined[0] == "lovespark" and joined[-2] == "" and joined[-1] is None


def test_word_safe_cleaner(spark):
    df = one_column(spark, ["smart phone", "good\nday", "RT @bob: hi there", "ért x"])
    got = column_values(df, cleaning.clean_tokens("v", ["there"], word_safe=True))
    assert got[:3] == [["smart", "phone"], ["good", "day"], ["hi"]]
    # 'é' is not a word character, so the marker after it is deleted.
    assert got[3] == ["x"]


def test_tokenizer_cases(spark):
    cases = [("Good DAY!", ["good", "day!"]), ("a  b", ["a", "", "b"]), (" a", ["", "a"]),
             ("a  ", ["a"]), ("a\tb\nc", ["a", "b", "c"]), ("", [""]), (" ", []),
             ("a \n", ["a"]), ("x\x0by", ["x", "y"]), (None, None)]
    df = one_column(spark, [c[0] for c in cases])
    assert column_values(df, text.whitespace_tokens("v")) == [c[1] for c in cases]


def test_space_tokens(spark):
    cases = [("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a  ", ["a"]), ("  ", []),
             ("", [""]), ("a\tb c\n", ["a\tb", "c\n"]), ("a  \n", ["a", "", "\n"]), (None, None)]
    df = one_column(spark, [c[0] for c in cases])
    assert column_values(df, text.space_tokens("v")) == [c[1] for c in cases]


def test_split_nonword(spark):
    cases = [("café ok", ["caf", "ok"]), ("", [""]), ("!a!", ["", "a"]), ("!!!", []),
             ("gr8 x_y", ["gr8", "x_y"])]
    df = one_column(spark, [c[0] for c in cases])
    assert column_values(df, cleaning.split_nonword("v")) == [c[1] for c in cases]


def test_search_counts(spark):
    cases = [("Apple pineapple APPLE!", "aPPle", 3), ("appleapple", "apple", 1),
             ("apple\napple", "apple", 1), ("red apple", "red apple", 0), ("a.c abc", "a.c", 1),
             (None, "apple", 0), ("100% 50%", "%", 2)]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, v string")
    for i, (_, word, expected) in enumerate(cases):
        got = df.where(F.col("i") == i).select(text.word_occurrences("v", word)).first()[0]
        assert got == expected, cases[i]


@pytest.mark.parametrize("word", [None, ""])
def test_search_rejects_empty_word(word):
    with pytest.raises(ValueError):
        text.word_occurrences("v", word)


def test_decode_utf8(spark):
    df = spark.createDataFrame([(0, bytearray(b"a\xff")), (1, bytearray(b"")), (2, None),
                                (3, bytearray("é\n".encode()))], "i int, v binary")
    assert column_values(df, text.decode_utf8("v")) == ["a\ufffd", "", None, "é\n"]


def test_hash_buckets(spark):
    terms = ["", "a", "bad", "good", "happy", "été"]
    current = [249180, 107107, 145380, 113432, 183411, 207973]
    legacy = [249180, 227410, 96638, 113432, 86293, 217940]
    df = spark.createDataFrame([(i, [t]) for i, t in enumerate(terms)], "i int, v array<string>")
    feats = hashing.with_term_features(df, "v")
    got = [r[0][0]["bucket"] for r in feats.orderBy("i").select(hashing.sparse_entries("features")).collect()]
    assert got == current
    got_legacy = [r[0] for r in df.orderBy("i").select(hashing.legacy_bucket(F.col("v")[0])).collect()]
    assert got_legacy == legacy

