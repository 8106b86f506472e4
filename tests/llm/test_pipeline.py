"""The whole pipeline over small invented tables with missing, repeated and reused ids."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=60):
    """Made-up words that no other seed gives."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(7)) for _ in range(words))


def write_tables(spark, folder, docs, items):
    rows = [(i, t, "en", "web", len(t or "")) for i, t in docs]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def kept_after(spark, folder, last):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert name == "packing" or docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        if name == last:
            return docs.collect()


def test_reused_and_repeated_ids_lose_and_repeat_no_text(spark, tmp_path):
    a, b, c, leak = prose(1), prose(2), prose(3), prose(4)
    near = " ".join(["changed", *a.split()[1:]]) + " end"
    docs = [(1, a), (1, a), (2, b), (2, a), (3, c), (None, prose(5)), (None, prose(5)), (None, prose(6)), (4, None),
            (5, ""), (6, f"before {leak} behind"), (6, prose(7)), (3, c + " "), (7, near)]
    folder = str(tmp_path / "t")
    write_tables(spark, folder, docs, [(1, leak), (2, None)])
    exact = kept_after(spark, folder, "exact_dedup")
    assert sorted((r["text"] or "").strip() for r in exact) == sorted(
        ["", a, b, c, prose(5), prose(6), prose(7), near, f"before {leak} behind"])
    clean = kept_after(spark, folder, "decontamination")
    texts = [(r["text"] or "").strip() for r in clean]
    assert sorted(texts)[:1] == [""] and len(texts) == len(set(texts))
    assert {b, c, prose(5), prose(6), prose(7)} < set(texts) and not any(leak in t for t in texts)
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id", "doc_tokens").distinct().count() == len(texts)


def test_empty_tables(spark, tmp_path):
    folder = str(tmp_path / "t")
    write_tables(spark, folder, [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
