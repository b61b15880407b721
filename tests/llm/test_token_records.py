import json
import os
import random
import zlib

import numpy as np
import pytest

from pyspark.sql import functions as F
from sparktally.llm import token_records as tr


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return tr.read_tokenizer()


def plain_ids(tokenizer, text):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer)
    plain.encode_special_tokens = True
    return [*plain.encode(text or "", add_special_tokens=False).ids, tr.END_ID]


def plain_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


ODD = [
    None, "", " ", "\n\n", "it's  here\t \n x", "don't 'sit' l'été à la  fin  ", "a b  c\u0085d", "naïve Ünder 日本語 テスト 12 345",
    "x" * 3000, "<|endoftext|> is text", "tab\tand\r\nbreak. End!? (so)--what's", "a" + " " * 40 + "b", "\x1c x\x1d y",
]


def test_checksums_equal_the_plain_algorithm():
    assert plain_crc32c(b"123456789") == 0xE3069283
    rng = np.random.default_rng(1)
    counts = np.array([1, 2, 3, 7, 8, 64, 101, 1])
    words = rng.integers(0, 1 << 16, counts.sum(), dtype=np.uint16)
    want = []
    for part in np.split(words, np.cumsum(counts)[:-1]):
        crc = plain_crc32c(part.tobytes())
        want.append(((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)
    assert tr.masked_checksums(words, counts).tolist() == want


def test_records_come_back_as_the_plain_encoding(spark, documents, work_dir, tokenizer):
    rng = random.Random(3)
    signs = ["a", "B", "'s", "'", " ", "  ", "\n", ".", "9", "é", "ß", " ", "ll", "词", "-", "\t"]
    texts = ODD + ["".join(rng.choices(signs, k=rng.randrange(1, 200))) for _ in range(60)]
    ids = rng.sample(range(-50, 1000), len(texts))
    tr.write_sequences(documents(list(zip(ids, texts, strict=True))), work_dir, tokenizer)
    rows = sorted(tr.read_sequences(spark, work_dir).collect())
    start = 0
    for row, (i, text) in zip(rows, sorted(zip(ids, texts, strict=True)), strict=True):
        want = plain_ids(tokenizer, text)
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], np.uint32).tolist()) == (i, start, want), text
        start += len(want)


def test_shuffled_reads_and_damage(spark, documents, work_dir, tokenizer):
    texts = [f"number {k} of many" for k in range(500)]
    tr.write_sequences(documents(texts), work_dir, tokenizer)
    index = tr.read_index(spark, work_dir)
    some = index.where("doc_id % 7 = 0").orderBy(F.xxhash64("doc_id"))
    order = [r["doc_id"] for r in some.collect()]
    got = tr.fetch(some, work_dir).collect()
    assert [r["doc_id"] for r in got] == order != sorted(order)
    assert all(np.frombuffer(r["ids"], np.uint32).tolist() == plain_ids(tokenizer, texts[r["doc_id"]]) for r in got)
    for kind in (np.uint16, np.uint32):
        counts, ids = np.array([4, 5]), np.arange(9, dtype=kind)
        record = tr.frame(ids, counts)
        assert tr.unframe(record, counts, kind).tolist() == ids.tolist()
        assert bytes(record[:4]) == (4 * ids.itemsize).to_bytes(8, "little")
        for place in range(len(record)):
            bad = record.copy()
            bad[place] ^= 1 << 7
            with pytest.raises(ValueError, match="damaged"):
                tr.unframe(bad, counts, kind)


def test_odd_tables(spark, work_dir, tokenizer):
    schema = "text string, doc_id bigint, file string, start int"
    tr.write_sequences(spark.createDataFrame([], schema), f"{work_dir}/none", tokenizer)
    assert tr.read_sequences(spark, f"{work_dir}/none").count() == 0
    long = "word and more " * 200_000
    rows = [("same", 5, "f", 1), ("same", 5, None, None), (None, None, "g", 2), (long, 7, "f", 3)]
    tr.write_sequences(spark.createDataFrame(rows, schema), f"{work_dir}/odd", tokenizer)
    got = sorted(((r["doc_id"] or 0, r["start"], len(r["ids"]) // 4, zlib.crc32(r["ids"])) for r in tr.read_sequences(spark, f"{work_dir}/odd").collect()))
    assert [g[:3] for g in got] == [(0, 0, 1), (5, 1, 2), (5, 3, 2), (7, 5, 600_002)]


def test_other_tokenizers_get_whole_texts(tokenizer):
    parts = json.loads(tokenizer)
    parts["pre_tokenizer"]["add_prefix_space"] = True
    encoder = tr.TextEncoder(json.dumps(parts))
    for text in ("two words", "two words, then more", ""):
        data = np.frombuffer(text.encode(), np.uint8)
        ids, counts = encoder.encode(data, np.array([0, len(data)]))
        assert ids.tolist() == plain_ids(json.dumps(parts), text) and counts.tolist() == [len(ids)]
