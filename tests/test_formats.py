"""Round trips through the text formats and the writing jobs."""

from __future__ import annotations

import os

import pytest

from rows import duck_rows, same_rows
from sparktally.plans import links
from sparktally.sources import text_files


def _write_files(folder: str, files: dict[str, list[str]]) -> None:
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
            handle.write("".join(line + "\n" for line in lines))


def test_read_lines_keeps_positions_across_blocks(spark, work_dir):
    # Made-up files: one large enough to be split into several blocks.
    big = [f"title {i}\twith tab" if i % 7 else "" for i in range(20000)]
    _write_files(f"{work_dir}/in", {"a.txt": big, "b.txt": ["x", "", "z"]})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = text_files.read_lines(spark, f"{work_dir}/in")
        assert got.rdd.getNumPartitions() >= 1
        rows = {(r.file_name, r.line_no): r.line for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows[("b.txt", 1)] == "x" and rows[("b.txt", 2)] == "" and rows[("b.txt", 3)] == "z"
    assert len(rows) == 20003
    assert all(rows[("a.txt", i + 1)] == big[i] for i in range(len(big)))


def test_counts_reader_skips_malformed_lines(spark, work_dir):
    # Made-up lines: no tab, non-integer count, value with a second tab.
    _write_files(f"{work_dir}/kv", {"part": ["a\t1", "b", "c\tx", "d\t2\t3", "e\t-4", "\t5"]})
    rows = sorted(tuple(r) for r in text_files.read_counts(spark, f"{work_dir}/kv").collect())
    assert rows == [("", 5), ("a", 1), ("e", -4)]


def test_link_job_quarantines_or_fails(spark, odd, work_dir):
    edges = links.link_edges_job(spark, odd, f"{work_dir}/links")
    same_rows(edges, duck_rows(odd, links.LINK_EDGES_SQL))
    bad = spark.read.parquet(f"{work_dir}/links/quarantine")
    same_rows(bad, duck_rows(odd, links.MALFORMED_LINK_LINES_SQL))
    with pytest.raises(links.MalformedInputError):
        links.link_edges_job(spark, odd, f"{work_dir}/again", fail_on_malformed=True)


def test_top_popular_links_job(spark, sf001, work_dir):
    top = links.top_popular_links_job(spark, sf001, f"{work_dir}/pop", n=3)
    same_rows(top, duck_rows(sf001, links.TOP_POPULAR_LINKS_SQL.replace("LIMIT 10", "LIMIT 3")))
    lines = [r.value for r in spark.read.text(f"{work_dir}/pop/top").collect()]
    assert lines == [f"{r.page}\t{r.cnt}" for r in top.orderBy("pos").collect()][::-1]
