import glob
import gzip

from pyspark.sql import functions as F

from sparktally.llm import fixity


def test_damaged_records_are_located(spark, work_dir, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE_BYTES", 2000)
    monkeypatch.setattr(fixity, "VOLUME_BYTES", 50_000)
    rows = [(i, f"http://h/{i}", f"<p>page {i}</p>\r\n\r\n" + "é" * (i % 90)) for i in range(900)] + [(900, None, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    fixity.write_warc(pages, f"{work_dir}/a")
    # Damage made up for the test: one letter of every hundredth page.
    fixity.write_warc(pages, f"{work_dir}/b", damage=F.when(F.col("page_id") % 100 == 7, F.translate("html", "p", "q")))
    found = fixity.audit_replicas(spark, f"{work_dir}/a", f"{work_dir}/b").collect()
    assert sorted(r["record_id"] for r in found) == sorted(f"urn:page:{i}" for i in range(7, 900, 100))
    assert {r["state"] for r in found} == {"changed"}
    for r in found:
        (name,) = glob.glob(f"{work_dir}/a/volume={r['volume']}/*.gz")
        data = gzip.open(name).read()[r["start"] :]
        assert data.startswith(b"WARC/1.0\r\n") and r["record_id"].encode() in data[:200]
    assert fixity.audit_replicas(spark, f"{work_dir}/a", f"{work_dir}/a").count() == 0


def test_missing_records(spark):
    kind = "volume int, start bigint, size bigint, record_id string, hash string"
    rows = [(0, k * 70_000, 70_000, f"r{k}", f"h{k}") for k in range(40)]
    whole, part = spark.createDataFrame(rows, kind), spark.createDataFrame(rows[:30], kind)
    assert {(r["record_id"], r["state"]) for r in fixity.audit(whole, part).collect()} == {(f"r{k}", "missing") for k in range(30, 40)}
    assert fixity.audit(whole, whole.limit(0)).count() == 40
    assert fixity.audit(whole.limit(0), whole.limit(0)).count() == 0


def test_damage_that_moves_later_records_is_located(spark, work_dir, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE_BYTES", 2000)
    rows = [(i, f"http://h/{i}", f"<p>page {i}</p>" + "x" * (i % 90)) for i in range(300)] + [(None, None, "same")] * 3
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    fixity.write_warc(pages, f"{work_dir}/a")
    # Damage made up for the test: one record lost, one cut short, one made longer.
    damage = F.when(F.col("page_id") == 50, F.lit("<p>")).when(F.col("page_id") == 90, F.concat("html", F.lit("more")))
    fixity.write_warc(pages, f"{work_dir}/b", damage=damage, lost=F.col("page_id") == 20)
    state = lambda a, b: {(r["record_id"], r["state"]) for r in fixity.audit_replicas(spark, f"{work_dir}/{a}", f"{work_dir}/{b}").collect()}
    changed = {("urn:page:50", "changed"), ("urn:page:90", "changed")}
    assert state("a", "b") == changed | {("urn:page:20", "missing")}
    assert state("b", "a") == changed | {("urn:page:20", "added")}


def test_records_without_a_readable_id_match_by_offset(spark):
    kind = "volume int, start bigint, size bigint, record_id string, hash string"
    whole = spark.createDataFrame([(0, 0, 9, "r0", "h0"), (0, 9, 9, "r1", "h1")], kind)
    # A header made up for the test whose id cannot be read.
    torn = spark.createDataFrame([(0, 0, 9, "r0", "h0"), (0, 9, 9, "", "h2")], kind)
    assert [tuple(r) for r in fixity.audit(whole, torn).collect()] == [(0, 9, "r1", "changed")]
    other = spark.createDataFrame([(0, 0, 9, "r0", "h0"), (0, 9, 9, "r2", "h2")], kind)
    assert {tuple(r) for r in fixity.audit(whole, other).collect()} == {(0, 9, "r1", "missing"), (0, 9, "r2", "added")}


def test_pages_may_quote_records(spark, work_dir):
    # Records inside pages, made up for the test: a bare start, and a whole record with its own length.
    inner = "WARC/1.0\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rows = [(1, "u", "see WARC/1.0\r\n here"), (2, "u", f"<p>{inner}</p>"), (3, "u", "plain"), (4, "u", f"é{inner}{inner}WARC/1.0\r\n")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    fixity.write_warc(pages, f"{work_dir}/a")
    fixity.write_warc(pages, f"{work_dir}/b", damage=F.when(F.col("page_id") == 2, F.translate("html", "abc", "abd")))
    records = fixity.read_records(spark, f"{work_dir}/a").collect()
    assert sorted(r["record_id"] for r in records) == [f"urn:page:{k}" for k in (1, 2, 3, 4)]
    found = fixity.audit_replicas(spark, f"{work_dir}/a", f"{work_dir}/b").collect()
    assert [(r["record_id"], r["state"]) for r in found] == [("urn:page:2", "changed")]
