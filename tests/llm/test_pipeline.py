"""The stages of the corpus pipeline, on documents made up for the tests."""

import pytest

import corpus_pipeline
from tests.llm.test_text_jobs import ITEM

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, weight string"
PROSE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    (1, PROSE), (1, PROSE), (2, PROSE + " end"), (3, "Mail ann.lee7@mail.example today"), (4, f"Begin {ITEM} end"),
    (5, None), (6, ""), (None, "no key but some words"), (7, "A text of its own"), (7, "Other words, same key"),
]


@pytest.fixture
def tables(spark, tmp_path):
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, "s", 0, "x", None) for i, t in rows], SCHEMA)


def test_stages_take_effect_and_keep_clean_documents(spark, tables):
    documents(spark, TEXTS).write.parquet(f"{tables}/documents.parquet")
    docs, kept = documents(spark, TEXTS), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.write_table(stage(spark, docs, tables), f"{tables}/{name}")
        assert docs.columns == documents(spark, []).columns
        kept[name] = sorted(r.doc_id or 0 for r in docs.collect())
    assert kept == {"quality": [0, 1, 1, 2, 3, 4, 7, 7], "near_copies": [0, 1, 3, 4, 7, 7],
                    "benchmark_leaks": [0, 1, 3, 7, 7], "personal_data": [0, 1, 3, 7, 7]}
    mail = docs.where("doc_id = 3").first()
    assert "ann.lee7" not in mail.text and mail.n_chars == len(mail.text)
    encoded = corpus_pipeline.run(spark, tables)
    assert encoded.count() == 5 and encoded.where("n_tokens = 0").count() == 0


def test_an_empty_table_stays_empty(spark, tables):
    documents(spark, []).write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).count() == 0
