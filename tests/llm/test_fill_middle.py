import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.llm import fill_middle, jobs


def by_hand(doc_id, text, rate=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return doc_id, len(lines), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.text(st.sampled_from("\n\n\n\x0b\x0a\x8aĊaé漢👍"), max_size=40), st.integers(0, 99), st.integers(0, 99)), min_size=1), st.integers(0, 3))
def test_cuts(rows, skipped):
    skipped = min(skipped, len(rows) - 1)
    texts = pa.array([r[0] for r in rows])[skipped:]
    rows = rows[skipped:]
    found = fill_middle.cut_lines(texts, np.array([r[1] for r in rows]), np.array([r[2] for r in rows]))
    for (text, first, second), n, a, b in zip(rows, *map(np.ndarray.tolist, found), strict=True):
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        low, high = sorted((first % (len(lines) + 1), second % (len(lines) + 1)))
        assert (n, a, b) == (len(lines), len("".join(lines[:low]).encode()), len("".join(lines[:high]).encode()))


@pytest.mark.parametrize("choices", [{}, {"rate": 30, "suffix_first": 80}])
def test_documents(spark, odd_docs, no_docs, choices):
    marked = [(100, "a\n<S>\nb"), (101, "<\nS>\n<"), (102, "x<S\n>y<"), (103, "P>\nM>"), (104, "\n" * 50)]
    docs = odd_docs.unionByName(spark.createDataFrame(marked, "doc_id long, text string"), allowMissingColumns=True)
    moved = fill_middle.fill_in_middle(docs, **choices)
    rows = moved.select("*", fill_middle.restored(moved.output, moved.form).alias("again")).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.doc.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == by_hand(r.doc.doc_id, r.doc.text, **choices)
        assert r.again == (r.doc.text or "")
    assert not fill_middle.fill_in_middle(no_docs).collect()


def test_rearranging_job(spark, sf_small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    rows = jobs.middle_filled_documents(spark, sf_small).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} >= {"psm", "spm"}
    for r in rows:
        *expected, output = by_hand(r.doc_id, texts[r.doc_id])
        assert [r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars] == expected
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
