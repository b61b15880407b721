import os

import corpus_pipeline
from sparktally.llm import pieces


def test_stages_keep_clean_documents_and_drop_copies(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    long = {r["doc_id"] for r in docs.selectExpr("doc_id", "size(split(text, ' ')) n").where("n > 80").collect()}
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, folder)
        assert after.dtypes == docs.dtypes
        after = after.checkpoint()
        ids = {r["doc_id"] for r in before.select("doc_id").collect()}, {r["doc_id"] for r in after.select("doc_id").collect()}
        if name.startswith("quality"):
            good = {i for i in ids[0] & long if labels.get(i) == 1}
            assert len(good & ids[1]) >= 0.98 * len(good)
        if name == "source_mixture":
            assert ids[0] == ids[1] and after.count() > len(ids[0])
        before = after
    encoded = corpus_pipeline.STAGES[-1][1](spark, before, folder)
    assert encoded.count() == before.count()
    text = {r["doc_id"]: r["text"] for r in before.collect()}
    assert all(r["text"] == text[r["doc_id"]] for r in pieces.decode(encoded, pieces.read_model()).collect())


def test_stages_take_empty_and_odd_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    kind = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    for rows in ([], [(None, None, None, None, None), (1, "", "en", None, 0), (1, "", "en", None, 0)]):
        docs = spark.createDataFrame(rows, kind)
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, folder).count() <= 2 * len(rows)


def test_stages_keep_columns_of_any_name(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    names = ["mix_pass", "row", "ROW_", "mix_source", "digest", "node", "component_id"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", *(f"doc_id as {n}" for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.dtypes == docs.dtypes and after.count()
        assert not after.where(" or ".join(f"{n} <> doc_id" for n in names)).count()
