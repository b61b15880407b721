import numpy as np
from pyspark.sql import functions as F

from sparktally.llm import nearest


def test_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_CANDIDATES", 300)
    monkeypatch.setattr(nearest, "CELL_QUERIES", 20)
    x = np.random.default_rng(2).normal(size=(900, 8))
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    bad = [(1000, None), (1020, [0.0] * 8), (1040, [1.0] * 7 + [float("nan")]), (1060, [None] + [1.0] * 7), (1080, []), (1100, [1.0]), (None, [9.0] * 8)]
    frame = spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<double>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in nearest.nearest(frame, F.col("vec_id") % 20 == 0, 5).collect()}
    assert len(got) == 45 * 5
    for q in range(0, 900, 20):
        score = (x * x[q]).sum(1)
        order = [i for i in np.lexsort((np.arange(900), -score)) if i != q][:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, score[i]) for i in order]
    assert nearest.nearest(frame.limit(0), F.lit(True)).count() == 0
