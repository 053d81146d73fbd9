import hashlib
import os
from collections import Counter

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.llm import byte_bpe, jobs

CODEC = byte_bpe.Codec(jobs.ranks_path(), most_pieces=50)
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TIKTOKEN = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=CODEC.ranks, special_tokens={})


@settings(max_examples=500, deadline=None)
@given(st.lists(st.one_of(st.sampled_from([" ", "  ", "\n", " \n ", "\t", "\x1c", "\x85", "\xa0", "　", "it's", "'ll", "river", "Größe", "12", "!?", "漢字", "👩‍👩‍👧"]),
                          st.text(max_size=8))))
def test_same_ids_as_tiktoken(parts):
    text = "".join(parts)
    ids = CODEC.encode(text)
    assert ids.tolist() == TIKTOKEN.encode_ordinary(text)
    assert CODEC.decode(ids) == text.encode()


@pytest.mark.parametrize("word", ["a", "ab" * 20_000, "x" * 30_001, "é" * 999, "abcdefghij" * 500])
def test_long_words(word):
    assert CODEC.encode(word).tolist() == TIKTOKEN.encode_ordinary(word)


def test_documents(spark, odd_docs, no_docs):
    encoded = byte_bpe.encode_documents(odd_docs, jobs.ranks_path())
    rows = encoded.select("doc_id", "ids", byte_bpe.decoded(encoded.ids, jobs.ranks_path()).alias("data")).collect()
    docs = odd_docs.collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in rows) == Counter((d.doc_id, tuple(TIKTOKEN.encode_ordinary(d.text or ""))) for d in docs)
    assert Counter((r.doc_id, bytes(r.data)) for r in rows) == Counter((d.doc_id, (d.text or "").encode()) for d in docs)
    assert not byte_bpe.encode_documents(no_docs, jobs.ranks_path()).collect()


def test_encoding_job(spark, sf_small):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(sf_small, "documents.parquet")).collect()}
    rows = jobs.byte_encoded_documents(spark, sf_small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = TIKTOKEN.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
