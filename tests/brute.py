"""Plain-Python versions of the feed rules, for checking the Spark jobs row by row."""

import os

import pyarrow.parquet as pq


def load(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def decode(data):
    return None if data is None else bytes(data).decode("utf-8", "replace")


def java_split(text, sep):
    """Java's String.split on a literal separator: trailing empty pieces dropped."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def occurrences(text, word):
    if text is None:
        return 0
    w = word.lower()
    return sum(1 for t in text.lower().split(" ") if w in t)


def attrs(row):
    return dict(row["attributes"]) if row["attributes"] is not None else None


def get(row, key):
    a = attrs(row)
    return None if a is None else a.get(key)


def parse_int(text):
    import re

    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2 ** 31) <= v < 2 ** 31 else None
