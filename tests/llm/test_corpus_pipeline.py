import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from keyranges.llm.storage import kept


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages_keep_the_columns_and_their_decisions(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{data}/documents.parquet")
    n = docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = kept(stage(spark, docs, data), "stage")
        assert docs.columns == list(corpus_pipeline.COLUMNS) and 0 < docs.count() < n, name
        n = docs.count()
    for name, stage in corpus_pipeline.STAGES[3:]:
        docs = kept(stage(spark, docs, data), "stage")
    assert {"shard", "slot", "text", "doc_id"} <= set(docs.columns)
    assert docs.where("text is null").isEmpty()


def test_empty_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = kept(stage(spark, docs, sf0001), "stage")
        assert docs.count() == 0


def test_null_and_shared_ids(spark, sf0001):
    """Each text stays once, and each row that holds a benchmark item goes, whatever its doc_id."""
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").where("length(text) > 60").orderBy("item_id").first()["text"]
    texts = [" ".join(f"{name}{k * k % 31}" for k in range(60)) for name in ("sun", "tide", "moon")]
    rows = [(None, texts[0]), (None, texts[0]), (7, texts[0]), (7, texts[1]), (7, texts[2]), (None, texts[2]),
            (None, f"{texts[1]} {item}"), (8, item), (8, texts[1])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    clean = corpus_pipeline.drop_contaminated(spark, docs, sf0001)
    assert clean.count() == 7 and clean.where(F.col("text").contains(item)).isEmpty()
    single = corpus_pipeline.keep_one_copy(spark, kept(clean, "stage"), sf0001)
    assert sorted(r["text"] for r in single.collect()) == sorted(texts)
    assert single.columns == list(corpus_pipeline.COLUMNS)
