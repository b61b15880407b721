import re
from collections import Counter

import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from sparktally.llm import mixing


def test_power_meets_its_target():
    shares = [0.7, 0.2, 0.07, 0.03]
    power = mixing.find_power(shares, 3.0)
    assert abs(max(mixing.passes(shares, power)) - 3) < 1e-6 and min(mixing.passes(shares, power)) == 1
    power = mixing.find_power(shares, None, 1.2)
    assert abs(mixing.entropy(mixing.tempered(shares, power)) - 1.2) < 1e-6


def test_mixture_keeps_every_document_and_its_weights(spark):
    rows = [(i, "w " * 10, "big" if i % 10 else None, i) for i in range(6000)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string, mix_block bigint")
    mixed = mixing.mix_sources(frame, 2.5)
    got = mixed.collect()
    times = Counter(r["doc_id"] for r in got)
    assert len(times) == 6000 and max(times.values()) == 3
    assert all(times[i] == 1 for i in range(6000) if i % 10)
    share = sum(r["source"] is None for r in got) / len(got)
    assert abs(share - got[0]["mix_weight"]) < 0.02 or abs(1 - share - got[0]["mix_weight"]) < 0.02
    assert mixed.columns[:4] == frame.columns
    assert mixing.mix_sources(frame.limit(0)).count() == 0


def test_words_are_counted_without_listing_them(spark):
    texts = [None, "", " \t\n\x0b\x0c\r ", "one", " one  two\r\nthree ", "$1 \\ $", "\u00a0 \U0001f600\U0001f600 e\u0301\tx", "w " * 20_000]
    frame = spark.createDataFrame([(text,) for text in texts], "text string").select("text", mixing.word_count(F.col("text")).alias("n"))
    assert [r["n"] for r in frame.collect()] == [len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for text in texts]
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" in plan and "regexp_extract_all" not in plan


@pytest.mark.parametrize("kind, sources", [("string", "'a', NULL, 'b'"), ("string", "NULL"), ("int", "3, NULL")])
def test_mixing_sends_no_rows_through_python_workers(spark, monkeypatch, kind, sources):
    monkeypatch.delattr(RDD, "_to_java_object_rdd")
    choices = f"array({sources})"
    rows = spark.range(60).selectExpr("id AS doc_id", "'some text' AS text", f"CAST({choices}[id % size({choices})] AS {kind}) AS source")
    mixed = mixing.mix_sources(rows)
    assert mixed.schema["source"].dataType == rows.schema["source"].dataType
    assert {r["source"] for r in mixed.collect()} == {r["source"] for r in rows.collect()}
