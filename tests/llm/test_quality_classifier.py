import os

import numpy as np

from sparktally.llm import quality_classifier as qc


def test_model_separates_classes_it_only_saw_mixed():
    rng = np.random.default_rng(1)
    good, bad = rng.normal(0, 1, (3000, 4)), rng.normal(4, 1, (600, 4))
    model = qc.fit_positive_unlabelled(good[:1500], np.concatenate([good[1500:], bad[:300]]), 1500 / 1800)
    assert (model.scores(good) >= 0.7).mean() > 0.97
    assert (model.scores(bad[300:]) >= 0.7).mean() < 0.05


def test_held_out_labels_are_predicted(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = qc.document_scores(spark, folder).where("held_out").join(labels, "doc_id").where("quality is not null").toPandas()
    good, bad = got[got.quality == 1], got[got.quality == 0]
    assert len(bad) > 50
    assert (good.predicted == 1).mean() > 0.97
    assert (bad.predicted == 0).mean() > 0.9


def test_odd_rows(spark, documents):
    rows = [(None, "Some words here."), (1, None), (2, ""), (2, ""), (3, "x" * 100_000)]
    labels = spark.createDataFrame([(3, 1), (4, None), (None, 1)], "doc_id bigint, quality int")
    model = qc.train(documents(rows), labels)
    got = qc.score_quality(documents(rows), model).collect()
    assert len(got) == 5 and all(0 <= r["score"] <= 1 and r["held_out"] is not None for r in got)
    empty = spark.createDataFrame([], "doc_id bigint, text string, good int, score int")
    assert qc.score_quality(empty, qc.train(empty, labels)).count() == 0
