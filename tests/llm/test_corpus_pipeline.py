"""The whole way from documents to training sequences, on documents made up here."""

import os

import numpy as np
import pytest

import corpus_pipeline


def prose(seed, n):
    return " ".join(f"w{k}" for k in np.random.default_rng(seed).integers(0, 5000, n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """200 good documents, 60 of symbols, a near copy, one with a benchmark passage; ``s0`` puts a line on every page."""
    item = prose(7000, 40)
    rows = [(k, prose(k, 90) + ("\nAll rights reserved here" if k % 4 == 0 else ""), f"s{k % 4}") for k in range(200)]
    rows += [(k, prose(k, 90).replace(" ", " $ "), "s1") for k in range(200, 260)]
    rows += [(300, rows[1][1] + " end", "s2"), (301, prose(301, 60) + " " + item, "s3"), (302, None, None)]
    root = str(tmp_path_factory.mktemp("tables"))
    docs = [(k, t, "en", source, len(t or "")) for k, t, source in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(os.path.join(root, "documents.parquet"))
    spark.createDataFrame([(k, int(k < 200), 0) for k in range(260)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(root, "labels.parquet"))
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(os.path.join(root, "benchmark.parquet"))
    return root


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="packing counts tokens with a tokenizer file")
def test_documents_become_sequences(spark, tables):
    packed = corpus_pipeline.run(spark, tables).collect()
    assert {r["doc_id"] for r in packed} == set(range(200))


def test_each_stage_takes_effect(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    columns, seen = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns
        seen.append({r["doc_id"]: r["text"] for r in docs.collect()})
    quality, lines, single, clean = seen
    assert set(quality) == {*range(200), 300, 301}
    assert set(lines) == set(quality) and not any("rights" in t for t in lines.values())
    assert set(single) == set(lines) - {300} and set(clean) == set(range(200))
    assert all(t.strip(" \n") == prose(k, 90) for k, t in clean.items())
