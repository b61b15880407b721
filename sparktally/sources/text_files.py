"""Plain-text line files: reading with positions, key/value lines, writers.

Lines end with a line feed only, so tabs and carriage returns inside a line
survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.functions.ids import parse_id
from sparktally.session import broadcast_if_small, checkpointed

LINE_SEP = "\n"
_LOCAL_BITS = 33


def write_lines(df: DataFrame, line: Column | str, folder: str, mode: str = "errorifexists") -> None:
    """Write one text line per row. ``mode`` is ``errorifexists`` or ``overwrite``."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(F.coalesce(col, F.lit("")).alias("value")).write.mode(mode).option(
        "lineSep", LINE_SEP
    ).text(folder)


def kv_line(key: Column | str, value: Column | str) -> Column:
    """``key<TAB>value`` with the value in plain decimal text."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat_ws("\t", k.cast("string"), v.cast("string"))


def write_kv(df: DataFrame, key: str, value: str, folder: str, mode: str = "errorifexists") -> None:
    write_lines(df, kv_line(key, value), folder, mode)


def read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file in ``folder`` as ``line``."""
    return spark.read.option("lineSep", LINE_SEP).text(folder).withColumnRenamed("value", "line")


def split_kv(lines: DataFrame, line: str = "line") -> DataFrame:
    """Split each line at its first tab into ``key`` and ``value`` (NULL if no tab)."""
    pos = F.instr(F.col(line), "\t")
    return lines.select(
        F.when(pos > 0, F.substring(F.col(line), F.lit(1), pos - 1)).alias("key"),
        F.when(pos > 0, F.expr(f"substring({line}, instr({line}, '\t') + 1)")).alias("value"),
    )


def read_counts(spark: SparkSession, folder: str, key: str = "word", value: str = "cnt") -> DataFrame:
    """Read ``key<TAB>integer`` lines; lines without a tab or integer are skipped."""
    kv = split_kv(read_raw_lines(spark, folder))
    typed = kv.select(
        F.col("key").alias(key),
        F.when(F.col("value").rlike(r"^-?[0-9]+\z"), F.col("value").try_cast("bigint")).alias(value),
    )
    return typed.where(F.col(key).isNotNull() & F.col(value).isNotNull())


def read_id_values(spark: SparkSession, folder: str, value_type: str = "bigint") -> DataFrame:
    """Read ``id<TAB>value`` lines as ``id bigint`` and a typed ``value``."""
    kv = split_kv(read_raw_lines(spark, folder))
    return kv.select(
        parse_id(F.col("key")).alias("id"), F.col("value").try_cast(value_type).alias("value")
    ).where(F.col("id").isNotNull())


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of text files as ``file_name, line_no, line``.

    ``line_no`` is the 1-based position of the line in its file. Spark splits
    large files into blocks read by different tasks; each line's place in its
    block comes from ``monotonically_increasing_id`` (consecutive within a
    task), and a small per-block table of line counts supplies each block's
    offset within its file. Nothing but that table is aggregated. It is
    checkpointed (one row per file block) and broadcast when its size check
    allows, so the lines are numbered where they were read instead of being
    shuffled to one task per file. In folders ``file_name=<name>``, as a
    partitioned writer lays them out, the folder names the file.
    """
    raw = spark.read.option("lineSep", LINE_SEP).text(folder)
    tagged = raw.select(
        (F.col("file_name").cast("string") if "file_name" in raw.columns else F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    blocks = tagged.groupBy("file_name", "block_start").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    by_file = Window.partitionBy("file_name").orderBy("block_start")
    offsets = checkpointed(
        blocks.select(
            "file_name", "block_start", "_first",
            (F.sum("_n").over(by_file) - F.col("_n")).alias("_offset"),
        )
    )
    joined = tagged.join(broadcast_if_small(offsets), ["file_name", "block_start"])
    line_no = F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1
    return joined.select("file_name", line_no.cast("int").alias("line_no"), "line")
