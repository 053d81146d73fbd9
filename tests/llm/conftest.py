import pytest

LONG_LINE = "this line is long enough to be compared with other lines"
DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, line string, drops string, key string, part int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for these tests: nulls, repeated rows and ids, blank and very long texts, clashing column names."""
    shared = f"{LONG_LINE}\n"
    texts = [None, "", " \t\r\n\x0b ", "one", "İstanbul Straße one two three four", "long " * 30_000, "a b c " * 400,
             *(f"{shared}own text {i} follows here" for i in range(7)), f"  {LONG_LINE.upper()} \r\n{LONG_LINE}\n",
             "\n".join(f"line {i} of a document with many different lines" for i in range(3000)), "\n\n\n"]
    rows = [(i, t, "en" if i % 3 else None, None if i % 5 == 0 else f"s{i % 2}", 1, "x", "y", "z", i) for i, t in enumerate(texts)]
    rows += [rows[8], rows[8], (None, shared, None, None, None, None, None, None, None), (None, None, *[None] * 7), (3, "other text", *[None] * 7)]
    return spark.createDataFrame(rows, DOC_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOC_SCHEMA)
