"""The cleaner and the classifier tokenizer against plain-Python versions, on random texts.

The texts are made up for the test from the characters the rules care about
(markers, schemes, separators, digits, non-ASCII letters), so every pass fires often.
"""

import random
import re

from feedlens.functions import cleaning, text

ALPHABET = list("rtRT @#:/htps.-%_x19é İ\n\t\r\x0b\f,") + ["http", "https", "htt", "rt ", "@ann", "#tag", "://", "//"]
STOP_WORDS = ["a", "the", "not", "t", ""]
WS = "[ \t\n\x0b\f\r]"


def python_clean(s):
    if s is None:
        return None
    t = s.lower().replace("\n", "")
    for p in [r"rt" + WS + "+", WS + r"+@\w+", r"@\w+", WS + r"+#\w+", r"#\w+",
              r"htt(ps?)?://[\w/%.-]+", r"htt(ps?)?://[\w/%.-]+" + WS + "+",
              r"htt(ps?)?//[\w/%.-]+" + WS + "+", r"htt(ps?)?//[\w/%.-]+"]:
        t = re.sub(p, "", t, flags=re.ASCII)
    if t == "":
        pieces = [""]
    else:
        pieces = re.split(r"\W+", t, flags=re.ASCII)
        while pieces and pieces[-1] == "":
            pieces.pop()
    return [p for p in pieces if re.fullmatch(r"[A-Za-z]+", p) and p not in STOP_WORDS]


def python_tokens(s):
    if s is None:
        return None
    t = s.lower()
    if t == "":
        return [""]
    t = re.sub(WS + r"+\Z", "", t)
    return [] if t == "" else re.split(WS, t)


def test_random_texts_match_python(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 30))) for _ in range(600)] + [None, "", " "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = df.select("i", cleaning.clean_tokens("v", STOP_WORDS).alias("c"), text.whitespace_tokens("v").alias("w")).collect()
    by_id = {r.i: (r.c, r.w) for r in got}
    for i, t in enumerate(texts):
        assert by_id[i][0] == python_clean(t), repr(t)
        assert by_id[i][1] == python_tokens(t), repr(t)


def test_random_space_tokens_match_java_split(spark):
    from tests.brute import java_split

    rng = random.Random(11)
    pieces = [" ", "  ", "a", "B", "\t", "\n", "é", ".", "the"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 12))) for _ in range(400)] + [None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", text.space_tokens("v").alias("t")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == (None if t is None else java_split(t, " ")), repr(t)
