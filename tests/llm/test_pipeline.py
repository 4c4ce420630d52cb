"""The pipeline as a whole, from documents to packed ids."""

import binascii

import corpus_pipeline
import numpy as np

WORDS = "the river runs past old stone houses and a small green garden near our quiet harbour".split()


def text(seed: int, size: int = 80) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(f"{draw.choice(WORDS)}{draw.integers(9) or ''}" for _ in range(size)) + "."


def written(spark, folder, rows, labels):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_documents_become_packed_ids(spark, tmp_path):
    rows = [(i, text(i), "en", "ab"[i % 2], 1) for i in range(60)] + [(100, text(3), "en", "a", 1), (101, None, None, "b", None)]
    folder = written(spark, tmp_path, rows, [(i, 1, 0) for i in range(30)])
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p["doc_id"] for p in pieces} <= set(range(60))
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"] and binascii.crc32(p["ids"]) == p["ids_crc32"]


def test_labels_of_one_kind_drop_nothing(spark, tmp_path):
    folder = written(spark, tmp_path, [(i, text(i), "en", "a", 1) for i in range(40)] + [(90, None, None, None, None)],
                     [(i, 1, 1) for i in range(40)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, folder).count() == 41
