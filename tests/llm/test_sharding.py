import random
import zlib

from sparktally.llm import sharding


def test_shards_have_equal_bytes_and_gapless_slots(documents, spark):
    rng = random.Random(3)
    texts = ["copy " * 40] * 900 + ["é" * rng.randrange(800) for _ in range(1500)] + [None, "", "", "long " * 2000]
    rows = sharding.assign_shards(documents(texts), 7).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    by_shard = {}
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        by_shard.setdefault(r["shard"], []).append(r)
    assert sorted(by_shard) == list(range(7))
    sizes = [sum(r["size"] for r in s) for s in by_shard.values()]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    for s in by_shard.values():
        assert sorted(r["slot"] for r in s) == list(range(len(s)))


def test_odd_rows_and_written_shards(spark, documents, work_dir):
    rows = [(None, "a"), (1, "a"), (1, "a"), (2, None)]
    assert sharding.assign_shards(documents(rows), 3).count() == 4
    frame = spark.createDataFrame([(1, "a", 5, "x"), (2, "b", 6, None)], "doc_id bigint, text string, shard int, key string")
    sharding.write_shards(frame, f"{work_dir}/shards", 2)
    back = spark.read.parquet(f"{work_dir}/shards").select("carried.*")
    assert sorted(map(tuple, back.collect())) == [(1, "a", 5, "x"), (2, "b", 6, None)]
    assert sharding.assign_shards(frame.limit(0), 3).count() == 0
