"""Shards of near equal bytes, cut at sampled splitters.

Documents are ordered by a key that keeps equal texts side by side. A sample
in which a document's chance grows with its size gives the quantiles of that
order by bytes; they cut the documents into ranges small enough for one task.
Ranges that still hold too much are cut again by a sample of their own. Exact
sizes of the ranges, a small table, then place every document at its byte
offset in the whole order, and the offset decides the shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.llm import tables
from sparktally.session import checkpointed

SHARDS = 40
#: Bytes that a document's record takes besides its text.
RECORD_BYTES = 16
#: Documents that a range should hold; one task orders a range.
RANGE_ROWS = 500_000
RANGES_PER_SHARD = 4
SAMPLES_PER_RANGE = 20
#: Times its due size from which a range is cut again.
OVERFULL = 2
_MAX_CUTS = 8


def _range_of(splitters: np.ndarray):
    @F.pandas_udf("long")
    def place(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), side="right"))

    return place


def _quantiles(rows: DataFrame, cuts: int, seed: int) -> np.ndarray:
    """Cut points of ``rows`` by bytes, from a size-weighted sample of fixed size.

    Each row waits an exponential time with its size as rate; the first to
    arrive are a weighted sample without replacement.
    """
    luck = (F.abs(F.xxhash64("key", "doc_id", F.lit(seed)) % (1 << 40)) + 1) / F.lit(float((1 << 40) + 1))
    drawn = rows.select((-F.log(luck) / F.col("size")).alias("wait"), "key").orderBy("wait", "key").limit(cuts * SAMPLES_PER_RANGE)
    keys = np.sort(np.array([r["key"] for r in drawn.collect()], np.int64))
    return keys[np.linspace(0, len(keys), cuts + 1)[1:-1].astype(int)] if len(keys) else keys


def assign_shards(documents: DataFrame, shards: int = SHARDS, carry: Column | None = None) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row of ``documents``.

    ``size`` is the text's UTF-8 bytes plus ``RECORD_BYTES``; NULL text counts
    as empty. Shards are 0 to ``shards - 1`` and differ in bytes by about one
    document. ``slot`` numbers the rows of a shard from 0 without gaps. Equal
    texts get neighbouring slots, over several shards if they need them.
    ``carry`` is a column to take along under the name ``carried``.
    """
    text = F.coalesce("text", F.lit(""))
    crc = F.crc32(text.cast("binary"))
    rows = documents.select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("bigint").alias("size"), crc.alias("text_crc32"),
        F.shiftleft(crc, 31).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 31) - 1))).alias("key"),
        *([carry.alias("carried")] if carry is not None else []),
    )
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(shards * RANGES_PER_SHARD, -(-count // RANGE_ROWS))
    splitters = np.unique(_quantiles(rows, ranges, 0))
    for attempt in range(1, _MAX_CUTS + 1):
        placed = rows.withColumn("range", _range_of(splitters)("key"))
        sizes = placed.groupBy("range").agg(
            F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"), F.min("key").alias("low"), F.max("key").alias("high"),
        ).orderBy("range").toPandas()
        due = total / ranges
        over = sizes[(sizes["bytes"] > OVERFULL * due) & (sizes["low"] < sizes["high"]) & (sizes["rows"] > 1)]
        if over.empty or attempt == _MAX_CUTS:
            break
        inside = placed.where(F.col("range").isin([int(r) for r in over["range"]]))
        more = _quantiles(inside, 2 * int(over["bytes"].sum() / due) + 2, attempt)
        grown = np.union1d(splitters, more)
        if len(grown) == len(splitters):
            break
        splitters = grown
    sizes["bytes_before"] = sizes["bytes"].cumsum() - sizes["bytes"]
    sizes["rows_before"] = sizes["rows"].cumsum() - sizes["rows"]
    # One row per range: as many as the splitters, so it fits every task.
    before = documents.sparkSession.createDataFrame(
        sizes[["range", "bytes_before", "rows_before"]].astype("int64"), "range long, bytes_before long, rows_before long"
    )
    order = Window.partitionBy("range").orderBy("key", "doc_id", "size")
    middle = F.col("bytes_before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    numbered = checkpointed(
        placed.join(F.broadcast(before), "range")
        .withColumn("shard", F.least(F.floor(middle * shards / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int"))
        .withColumn("place", F.col("rows_before") + F.row_number().over(order))
        .drop("range", "key", "bytes_before", "rows_before")
    )
    first = numbered.groupBy("shard").agg(F.min("place").alias("first"))
    return numbered.join(F.broadcast(first), "shard").select(
        *[c for c in numbered.columns if c not in ("shard", "place")], "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write all columns of ``documents`` as folders ``shard=0``, ``shard=1``, ... in slot order."""
    rows = assign_shards(documents, shards, F.struct(*[documents[c] for c in documents.columns]))
    rows = rows.select("carried", "shard", "slot").repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    rows.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table in ``SHARDS`` shards of near equal bytes."""
    placed = assign_shards(tables.read(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
