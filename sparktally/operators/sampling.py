"""Dense row numbering and seeded sampling with replacement.

A global ``row_number()`` sorts everything in one task. Instead the table is
range-partitioned on the ordering key and sorted within partitions; each row
then knows its partition and its place in it, and a table of per-partition
counts (one row per partition) turns those into global numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.functions.draws import draw_row
from sparktally.session import checkpointed, shuffle_partitions

# monotonically_increasing_id() keeps the record number in its low 33 bits.
_LOCAL_BITS = 33


def number_rows(
    df: DataFrame,
    order_by: str | list[Column],
    out: str = "row_no",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: 0..R-1 in ascending order of ``order_by``, which must be unique.

    ``order_by`` is a column name or a list of ascending sort columns. The
    result is checkpointed, so its numbers stay fixed even if tasks are re-run
    on other executors.
    """
    spark = df.sparkSession
    parts = partitions or shuffle_partitions(spark)
    keys = [F.col(order_by)] if isinstance(order_by, str) else list(order_by)
    ranged = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    tagged = checkpointed(
        ranged.withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: small by construction, so always broadcast. It
    # is checkpointed too, so reading the numbers again (as a stream does on
    # every trigger) does not recount the whole table.
    offsets = checkpointed(
        sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    )
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select(*df.columns, (F.col("_offset") + F.col("_local")).cast("bigint").alias(out))


def seeded_draws(spark: SparkSession, numbered: DataFrame, n: int, seed: str, row_no: str = "row_no") -> DataFrame:
    """``n`` draws with replacement from a numbered table, repeatable from ``seed``.

    Draw ``i`` picks row ``hash(seed:i) mod R``. Returns ``draw`` plus the
    picked row's columns; a row drawn k times appears k times.
    """
    row_count = numbered.count()
    if row_count == 0 or n <= 0:
        return numbered.limit(0).select(F.lit(None).cast("bigint").alias("draw"), *numbered.columns).drop(row_no)
    draws = spark.range(n).select(
        F.col("id").alias("draw"), draw_row(seed, F.col("id"), row_count).alias(row_no)
    )
    return draws.join(numbered, row_no).drop(row_no)
