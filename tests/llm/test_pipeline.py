import os

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_does_its_work(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    items = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = corpus_pipeline.stage_parquet(stage(spark, docs, folder), "stage-test")
        rows = docs.collect()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        if name == "quality classifier":
            good = {doc for doc, quality in labels.items() if quality == 1}
            assert len(good & {r.doc_id for r in rows}) > 0.97 * len(good)
            assert sum(labels.get(r.doc_id) == 0 for r in rows) < 0.05 * len(labels)
        elif name == "near duplicates":
            texts = [r.text for r in rows if r.text]
            assert len(set(texts)) == len(texts) < before
        elif name == "benchmark decontamination":
            assert not any(item in (r.text or "") for r in rows for item in items)
    name, stage = corpus_pipeline.STAGES[-1]
    assert stage(spark, docs, folder).count() == docs.count()
