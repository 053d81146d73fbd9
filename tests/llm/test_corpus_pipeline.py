import numpy as np
import pytest

import corpus_pipeline
from feedlens.llm.simhash import fingerprint

# The stage that packs returns sequences, all others return documents.
FILTERS = corpus_pipeline.STAGES[:-1]


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES])
def test_stages_take_odd_documents(spark, odd_docs, no_docs, sf_small, stage):
    for docs in (odd_docs, no_docs):
        result = stage(spark, docs, sf_small)
        assert result.count() <= 2 * docs.count() or stage is corpus_pipeline.pack
        if stage is not corpus_pipeline.pack:
            assert result.schema.simpleString() == docs.schema.simpleString()


def test_decisions_take_effect(spark, sf_mid):
    """Each stage's documents, followed through the pipeline."""
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    for name, stage in FILTERS:
        docs = spark.createDataFrame(stage(spark, docs, sf_mid).collect(), docs.schema)
        rows = docs.collect()
        after = {r.doc_id: r for r in rows}
        if name == "quality rules":
            assert all(len(r.text.split()) >= 50 for r in rows) and len(rows) > 500
        elif name == "line dedup":
            assert set(after) == set(before)
            assert 0 < sum(r.text != before[r.doc_id].text for r in rows) < len(rows)
            assert all(r.n_chars == len(r.text) for r in rows if r.text != before[r.doc_id].text)
        elif name == "near duplicates":
            prints = np.array([fingerprint(r.text) for r in rows], dtype=np.uint64)
            assert all((np.bitwise_count(prints ^ p) <= 4).sum() == 1 for p in prints) and len(rows) < len(before)
        else:
            words = lambda rs: sum(len(r.text.split()) for r in rs)
            assert words(rows) == pytest.approx(1.5 * words(before.values()), rel=0.1)
        assert all(after[i] == before[i] for i in after) or name == "line dedup"
        before = after
