"""Fixity audit of WARC replicas by Merkle trees.

Pages are written as WARC files, one per volume. To audit two replicas, every
record is hashed where it lies, records are grouped into ranges of file
offsets, and the hashes of a range's records, in order, are hashed again; so
are the ranges, up to one root per volume. Equal roots settle a volume. Where
roots differ, only the branches that differ are followed down to the damaged
records, so the comparison costs little when replicas agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.session import checkpointed

VOLUME_BYTES = 32 << 20
#: Bytes of a file that one leaf range covers, and children per node above.
RANGE_BYTES = 1 << 16
FANOUT = 16
_START, _BREAK = "WARC/1.0\r\n", "\r\n"


def write_warc(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", damage: Column | None = None, lost: Column | None = None) -> None:
    """Write ``page_id, url, html`` as gzipped WARC files, ``volume=N`` folders under ``path``.

    Rows keep their order by id within a volume; NULL html is an empty record.
    ``damage`` replaces the html that is stored without changing the header, and
    records where ``lost`` is true are left out, which is how a test makes a
    faulty replica.
    """
    html = F.coalesce("html", F.lit(""))
    total = pages.agg(F.sum(F.octet_length(html))).first()[0] or 0
    header = [
        ("WARC-Type", F.lit("resource")), ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">"))),
        ("WARC-Target-URI", F.coalesce("url", F.lit("about:blank"))), ("WARC-Date", F.lit(date)),
        ("Content-Type", F.lit("text/html")), ("Content-Length", F.octet_length(html).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(_BREAK)) for name, value in header]
    record = F.concat(F.lit(_START), *lines, F.lit(_BREAK), html if damage is None else F.coalesce(damage, html))
    volumes = total // VOLUME_BYTES + 1
    volume = F.pmod(F.xxhash64("page_id"), F.lit(volumes))
    kept = pages if lost is None else pages.where(~F.coalesce(lost, F.lit(False)))
    rows = kept.select(volume.alias("volume"), "page_id", F.xxhash64("url", "html").alias("tie"), record.alias("value"))
    rows = rows.repartition(volumes, "volume").sortWithinPartitions("volume", "page_id", "tie").select("volume", "value")
    # A record ends with two line breaks, which the text writer puts after each row.
    rows.write.partitionBy("volume").option("lineSep", 2 * _BREAK).option("compression", "gzip").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``volume, start, size, record_id, hash`` of every record under ``path``.

    ``start`` is the record's offset in its unzipped volume. A record is as long
    as its header says if another one starts there or the volume ends, so pages may
    quote the start of a record. Otherwise it is damaged and ends at the next start.
    """
    rows = spark.read.option("lineSep", _START).text(path).select(
        "volume", "value", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")
    )
    head = F.substring_index("value", 2 * _BREAK, 1)
    content = F.regexp_extract(head, r"Content-Length: ([0-9]{1,18})", 1).try_cast("bigint")
    rows = rows.select(
        "volume", "block", "row", (F.octet_length(head) + len(_START + 4 * _BREAK) + content).alias("told"), (F.octet_length("value") + len(_START)).cast("bigint").alias("size"),
        F.regexp_extract("value", r"WARC-Record-ID: <([^>]*)>", 1).alias("record_id"), F.sha2(F.col("value").cast("binary"), 256).alias("hash"),
    )
    # Only sizes and hashes are sorted, a volume of a few ten thousand records at a time.
    order = Window.partitionBy("volume").orderBy("block", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum("size").over(order), F.lit(0)) - len(_START))
    placed = checkpointed(placed.where("start >= 0").select("volume", "start", "size", "told", "record_id", "hash"))
    # Parts of a record that quotes another one's start are joined again.
    quoting = placed.where(F.col("told") > F.col("size")).select("volume", "start", (F.col("start") + F.col("told")).alias("end"))
    quoting = quoting.join(placed.select("volume", (F.col("start") + F.col("size")).alias("end")), ["volume", "end"])
    earlier = Window.partitionBy("volume").orderBy("start")
    inside = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1)) > F.col("start")
    parts = placed.join(quoting, ["volume", "start"], "left").withColumn("first", F.when(~F.coalesce(inside, F.lit(False)), F.col("start")))
    parts = parts.withColumn("first", F.last("first", True).over(earlier))
    hashes = F.transform(F.sort_array(F.collect_list(F.struct("start", "hash"))), lambda part: part["hash"])
    whole = parts.groupBy("volume", "first").agg(F.sum("size").alias("size"), F.min_by("record_id", "start").alias("record_id"), hashes.alias("hashes"))
    joined = F.when(F.size("hashes") == 1, F.get("hashes", 0)).otherwise(F.sha2(F.concat_ws(",", "hashes"), 256))
    return whole.select("volume", F.col("first").alias("start"), "size", "record_id", joined.alias("hash"))


def _parents(nodes: DataFrame, place: Column) -> DataFrame:
    """Hash the ordered hashes of every node's children."""
    ordered = F.sort_array(F.collect_list(F.struct("start", "hash")))
    joined = F.concat_ws(",", F.transform(ordered, lambda c: F.concat_ws(":", c["start"], c["hash"])))
    return nodes.groupBy("volume", F.floor(place).alias("node")).agg(F.sha2(joined, 256).alias("hash")).withColumn("start", F.col("node"))


def merkle_tree(records: DataFrame) -> list[DataFrame]:
    """Levels from the leaf ranges up to one root per volume: ``volume, node, hash``."""
    levels = [checkpointed(_parents(records, F.col("start") / RANGE_BYTES))]
    while (levels[-1].agg(F.max("node")).first()[0] or 0) > 0:
        levels.append(checkpointed(_parents(levels[-1], F.col("node") / FANOUT)))
    return levels


def audit(replica: DataFrame, other: DataFrame) -> DataFrame:
    """``volume, start, record_id, state`` of each record that the replicas do not share.

    Both frames come from :func:`read_records`. ``state`` is ``changed``, or
    ``missing`` and ``added`` for records that ``other`` lacks or has more.
    A record that only moved, as others before it changed their length, is shared.
    ``start`` is the offset in ``replica``, for added records that in ``other``.
    """
    replica, other = checkpointed(replica), checkpointed(other)
    trees = merkle_tree(replica), merkle_tree(other)
    # A replica that lost a volume's end may have a lower tree: start where both have nodes.
    height = min(map(len, trees))
    differ: DataFrame | None = None
    for mine, theirs in zip(trees[0][height - 1 :: -1], trees[1][height - 1 :: -1], strict=True):
        sides = [level.select("volume", "node", F.col("hash").alias(name)) for level, name in ((mine, "a"), (theirs, "b"))]
        if differ is not None:
            above = differ.select("volume", F.col("node").alias("above"))
            sides = [s.withColumn("above", F.floor(F.col("node") / FANOUT)).join(above, ["volume", "above"], "left_semi").drop("above") for s in sides]
        both = reduce(lambda a, b: a.join(b, ["volume", "node"], "full"), sides)
        differ = checkpointed(both.where(~F.col("a").eqNullSafe(F.col("b"))).select("volume", "node"))
    inside = [
        r.withColumn("node", F.floor(F.col("start") / RANGE_BYTES)).join(differ, ["volume", "node"], "left_semi")
        .select("volume", "start", "record_id", "hash", F.lit(side).alias("side"))
        for r, side in ((replica, "a"), (other, "b"))
    ]
    return _unshared(inside[0].unionByName(inside[1]))


def _unshared(records: DataFrame) -> DataFrame:
    """Match the records of both sides by id and hash, then by id, then by offset; see :func:`audit`."""
    at = [F.min(F.when(F.col("side") == side, F.col("start"))).alias(side) for side in "ab"]
    one_side = F.min("side") == F.max("side")
    # What lies in place is settled first, so that only moved records are numbered.
    moved = records.groupBy("volume", "start", "record_id", "hash").agg(F.min("side").alias("side"), one_side.alias("alone")).where("alone").drop("alone")
    # Records may repeat: the first of one side matches the first of the other, and so on.
    nth = F.row_number().over(Window.partitionBy("volume", "record_id", "hash", "side").orderBy("start"))
    left = moved.withColumn("nth", nth).groupBy("volume", "record_id", "hash", "nth").agg(
        F.min("start").alias("start"), F.min("side").alias("side"), one_side.alias("alone")
    ).where("alone")
    # A record whose id is lost can only be matched by its offset.
    left = left.withColumn("lost_id", F.when(F.col("record_id") == "", F.struct("side", "start")))
    nth = F.row_number().over(Window.partitionBy("volume", "record_id", "lost_id", "side").orderBy("start"))
    named = left.withColumn("nth", nth).groupBy("volume", "record_id", "lost_id", "nth").agg(*at)
    single = F.col("a").isNull() | F.col("b").isNull()
    least = F.min(F.when(single, F.col("record_id"))).over(Window.partitionBy("volume", "start"))
    named = named.withColumn("start", F.coalesce("a", "b")).withColumn("pair", F.when(single & (least == ""), F.lit("")).otherwise(F.col("record_id")))
    place = named.groupBy("volume", "start", "pair", F.when(F.col("pair") != "", F.col("nth")).alias("nth"))
    found = place.agg(F.min("a").alias("a"), F.min("b").alias("b"), F.max("record_id").alias("record_id"))
    state = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "added").otherwise("changed")
    return found.select("volume", "start", "record_id", state.alias("state"))


def audit_replicas(spark: SparkSession, path: str, other: str) -> DataFrame:
    """Audit the WARC files under ``other`` against those under ``path``."""
    return audit(read_records(spark, path), read_records(spark, other))
