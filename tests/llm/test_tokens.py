import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedlens.llm import jobs, packing, token_store
from feedlens.llm.tokens import Encoder

PATH = jobs.tokenizer_path()
WHOLE = Tokenizer.from_file(PATH)
ENCODER = Encoder(PATH, most_words=50)


def ids(text):
    return WHOLE.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(["it's", "don't,", "a.", "...", "É.", "x.,", "<|endoftext|>", "<|ENDOFTEXT|>", "Don'T", "<|endoftext|>.", "9,", "'s.",
                                           "é,", "́", "ΑΣ", "straße", "Façade,", "œuf", "İ.", "\t", " ", " ", "|>,"]), st.text(max_size=6))),
       st.sampled_from([" ", "\n", "  ", ""]))
def test_word_by_word_equals_whole_text(parts, between):
    text = between.join(parts)
    assert np.frombuffer(ENCODER(text), "<u4").tolist() == ids(text)


def test_vocabularies_that_keep_white_space_encode_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "Two  words, and\nmore."
    assert not Encoder(path).by_word
    assert np.frombuffer(Encoder(path)(text), "<u4").tolist() == Tokenizer.from_file(path).encode(text).ids


def expected(docs):
    return Counter((r.doc_id, tuple(ids(r.text) + [2])) for r in docs.collect())


def check_store(spark, docs, path):
    token_store.write_tokens(docs, path, PATH)
    rows = token_store.read_tokens(spark, path).collect()
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == expected(docs)
    rows.sort(key=lambda r: r.start)
    place = 0
    for r in rows:
        assert r.start == place and r.n_tokens == len(r.ids) // 4
        place += r.n_tokens
    order = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert order == sorted(order)


def test_store_round_trip(spark, sf_small, scratch):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    check_store(spark, docs, scratch)
    one = token_store.read_tokens(spark, scratch).where("doc_id = 17").collect()
    assert len(one) == 1 and zlib.crc32(one[0].ids) == zlib.crc32(np.array(ids(docs.where("doc_id = 17").first().text) + [2], "<u4").tobytes())


def test_store_odd_documents(spark, odd_docs, no_docs, scratch):
    check_store(spark, odd_docs, f"{scratch}/a")
    check_store(spark, no_docs, f"{scratch}/b")


def test_store_refuses_another_dictionary(spark, sf_small, scratch):
    token_store.write_tokens(spark.read.parquet(f"{sf_small}/documents.parquet"), scratch, PATH)
    with open(f"{scratch}/dictionary", "ab") as f:
        f.write(b"x")
    with pytest.raises(Exception, match="another dictionary"):
        token_store.read_tokens(spark, scratch).collect()


def check_pieces(docs):
    rows = packing.pack_documents(docs, PATH).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert [r.length for r in sorted(rows, key=lambda r: r.sequence_id)] == sorted(r.length for r in rows)
    assert all(r.length & (r.length - 1) == 0 and r.length <= 4096 and len(r.ids) == 4 * r.length for r in rows)
    # Pieces come out document by document, so equal ids of repeated rows stay apart.
    whole, current = [], []
    for r in rows:
        assert r.start == sum(len(p) for p in current) // 4
        current.append(r.ids)
        if r.start + r.length == r.doc_tokens:
            whole.append((r.doc_id, tuple(np.frombuffer(b"".join(current), "<u4").tolist())))
            current = []
    assert not current and Counter(whole) == expected(docs)


def test_every_id_is_packed_once(spark, sf_small):
    check_pieces(spark.read.parquet(f"{sf_small}/documents.parquet"))


def test_pack_odd_documents(odd_docs, no_docs):
    check_pieces(odd_docs)
    check_pieces(no_docs)


def test_buckets_hold_equal_lengths(spark, odd_docs, scratch):
    packed = packing.write_buckets(packing.pack_documents(odd_docs, PATH), f"{scratch}/pieces")
    assert Counter(bytes(r.ids) for r in packed.collect()) == Counter(bytes(r.ids) for r in packing.pack_documents(odd_docs, PATH).collect())
    for folder in os.listdir(f"{scratch}/pieces"):
        if folder.startswith("length="):
            ids = spark.read.parquet(f"{scratch}/pieces/{folder}").collect()
            assert {len(r.ids) // 4 for r in ids} == {int(folder.removeprefix("length="))}


@given(st.integers(1, 10**6))
def test_pieces_are_powers_of_two(n):
    lengths = packing.piece_lengths(n, 4096)
    assert sum(lengths) == n and all(x & (x - 1) == 0 for x in lengths) and sum(x < 4096 for x in lengths) <= 12
