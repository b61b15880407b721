"""Session helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have before it is joined with a
# shuffle instead of being broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000
# The same for its bytes, measured as JSON text.
BROADCAST_BYTE_LIMIT = 128 << 20


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables (iterations, staged outputs)
    put them under this folder so that every executor can read them and a
    lost executor does not lose them.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base:
            spark.sparkContext.setCheckpointDir(base)
            base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "the whole cluster before running this job"
        )
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below :func:`shared_dir` for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder of any file system Spark can read; none if there is no such folder."""
    files, place = _file_system(spark, path)
    return [entry.getPath().getName() for entry in files.listStatus(place)] if files.exists(place) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with all it holds. Only for folders that the calling job made in the same run."""
    files, place = _file_system(spark, path)
    files.delete(place, True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after measuring that ``df`` has at most ``limit`` rows and ``BROADCAST_BYTE_LIMIT`` bytes.

    Beyond either limit the side is returned unchanged, so the planner picks a
    shuffled join instead of shipping an unbounded table to every task.
    """
    size = F.octet_length(F.to_json(F.struct("*"))).cast("bigint")
    rows, total = df.select(size.alias("size")).limit(limit + 1).agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    return F.broadcast(df) if rows <= limit and total <= BROADCAST_BYTE_LIMIT else df


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpointed_as_dealt(df: DataFrame) -> DataFrame:
    """Like :func:`checkpointed`, but later joins know how ``df`` was partitioned and leave it in place.

    Adaptive execution may regroup partitions and so forgets what they hold; it is
    off while ``df`` is written.
    """
    conf, name = df.sparkSession.conf, "spark.sql.adaptive.enabled"
    before = conf.get(name)
    conf.set(name, "false")
    try:
        return checkpointed(df.select("*"))
    finally:
        conf.set(name, before)
