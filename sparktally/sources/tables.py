"""Reading the named Parquet tables the jobs start from.

A *tables folder* holds one ``<name>.parquet`` per table. Readers select only
the columns a job needs so the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, keeping only ``columns``."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def read_table_in_file_order(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table without redistributing it, so rows keep their stored order."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def link_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "link_lines", "line_id", "file_name", "line_no", "line")


def title_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "title_lines", "line_id", "file_name", "line_no", "line")


def sentence_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sentence_events", "event_id", "emitted_at", "task_id", "sentence")


def friend_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "friend_lines", "line_id", "line")


def road_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "road_lines", "line_id", "line")


def car_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "car_lines", "line_id", "line")


def sample_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sample_lines", "line_id", "split", "line")


def cell_puts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(
        spark, folder, "cell_puts",
        "put_id", "batch_no", "written_at", "row_key", "family", "qualifier", "value",
    )


def side_lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "side_lists", "list_name", "entry")
