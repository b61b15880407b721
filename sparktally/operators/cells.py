"""A wide-column profile table kept as Parquet: cells keyed by (row, family, qualifier).

Writes are *puts* carrying a ``batch_no`` version; a cell's value is that of
its winning put (highest ``batch_no``, ties to the highest ``put_id``), and a
winning NULL means the cell is absent. Winners are found with a grouped
``max_by``, which aggregates partially before the shuffle, so a row key that
receives a large share of all puts does not overload one task. Arrival order
does not matter and replaying puts changes nothing.

A table on disk is a folder holding

* ``families/``  the declared column families (kept even while empty),
* ``puts/``      accepted puts, partitioned by ``family`` so a scan of one
  family reads only that family's files,
* ``rejected/``  puts naming an undeclared family,
* ``compactions/`` the folder of each compacted log that took the place of ``puts/``.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.session import broadcast_if_small

PUT_COLUMNS = ["put_id", "batch_no", "row_key", "family", "qualifier", "value"]
CELL_KEY = ["row_key", "family", "qualifier"]


def split_puts(puts: DataFrame, families: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) puts; families compare case-sensitively."""
    side = broadcast_if_small(families.select("family").distinct())
    accepted = puts.join(side, "family", "left_semi").select(*puts.columns)
    rejected = puts.join(side, "family", "left_anti").select(*puts.columns)
    return accepted, rejected


def current_cells(puts: DataFrame) -> DataFrame:
    """``row_key, family, qualifier, value, batch_no`` of every present cell."""
    order = F.struct("batch_no", "put_id")
    winners = puts.groupBy(*CELL_KEY).agg(F.max_by(F.struct("value", "batch_no"), order).alias("w"))
    return winners.select(*CELL_KEY, F.col("w.value").alias("value"), F.col("w.batch_no").alias("batch_no")).where(
        F.col("value").isNotNull()
    )


def winning_puts(puts: DataFrame) -> DataFrame:
    """The winning put of every cell, all columns kept.

    A winning NULL stays, as it must still beat an older batch that arrives later.
    """
    rest = [c for c in puts.columns if c not in CELL_KEY]
    winners = puts.groupBy(*CELL_KEY).agg(F.max_by(F.struct(*rest), F.struct("batch_no", "put_id")).alias("w"))
    return winners.select(*CELL_KEY, "w.*").select(*puts.columns)


def scan_columns(cells: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per row key with any requested cell; one column per request.

    ``columns`` maps an output name to its ``(family, qualifier)``. A single
    grouped aggregation with conditional ``max`` builds all columns at once.
    """
    wanted = None
    for family, qualifier in columns.values():
        cond = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        wanted = cond if wanted is None else wanted | cond
    picked = cells.where(wanted) if wanted is not None else cells.limit(0)
    aggs = [
        F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.col("value"))).alias(name)
        for name, (fam, qual) in columns.items()
    ]
    return picked.groupBy("row_key").agg(*aggs)


def family_map(cells: DataFrame, family: str) -> DataFrame:
    """``row_key, cells``: a map from qualifier to value for one family.

    A row holds at most one value per qualifier, so each map is as small as
    the family's qualifier set.
    """
    return (
        cells.where(F.col("family") == family)
        .groupBy("row_key")
        .agg(F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells"))
    )


def states(puts: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """``row_key, batch_no, next_batch`` and ``columns``: each row as it stood after every batch that wrote to it.

    ``columns`` maps a name to its family and qualifier; other cells do not count. Within a
    batch the later put wins. A row's batches are few once its puts are grouped by them.
    """
    is_cell = {name: (F.col("family") == f) & (F.col("qualifier") == q) for name, (f, q) in columns.items()}
    wanted = puts.where(reduce(or_, is_cell.values()))
    written = [F.max(F.when(cell, F.struct("put_id", "value"))).alias(name) for name, cell in is_cell.items()]
    batches = wanted.groupBy("row_key", "batch_no").agg(*written)
    order = Window.partitionBy("row_key").orderBy("batch_no")
    # A cell that a batch leaves alone keeps what it had; a written NULL is a value of its own.
    held = [F.last(name, ignorenulls=True).over(order)["value"].alias(name) for name in columns]
    return batches.select("row_key", "batch_no", F.lead("batch_no").over(order).alias("next_batch"), *held)


def plain_text(df: DataFrame, column: str) -> Column:
    """A column as text; doubles without an exponent and always with a fraction."""
    text = F.col(column).cast("string")
    if df.schema[column].dataType.typeName() not in ("double", "float"):
        return text
    # The point moves within the digits, so the text still reads back as the same number.
    sign, power = F.regexp_extract(text, "^-?", 0), F.regexp_extract(text, r"E(-?[0-9]+)\z", 1).try_cast("int")
    digits = F.regexp_replace(F.translate(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), ".", ""), r"(?<=.)0+\z", "")
    zeros = lambda n: F.repeat(F.lit("0"), F.greatest(n, F.lit(0)))
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(F.left(digits, power + 1), zeros(power + 1 - F.length(digits)), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(F.lit("0."), zeros(-power - 1), digits)
    return F.when(power.isNull(), text).otherwise(F.concat(sign, F.when(power < 0, small).otherwise(large)))


def _read_if_any(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet folder, or no rows if nothing was written to it yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class CellTable:
    """A profile table stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, path: str, families: list[str]) -> CellTable:
        """Create the table with its declared families; refuses an existing table."""
        fams = spark.createDataFrame([(f,) for f in families], "family string")
        fams.coalesce(1).write.mode("errorifexists").parquet(f"{path.rstrip('/')}/families")
        return cls(spark, path)

    def families(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/families")

    def put(self, puts: DataFrame) -> None:
        """Append accepted puts and set aside rejected ones."""
        accepted, rejected = split_puts(puts.select(*PUT_COLUMNS), self.families())
        accepted.write.mode("append").partitionBy("family").parquet(self._log()[1])
        rejected.write.mode("append").parquet(f"{self.path}/rejected")

    def load(self, wide: DataFrame, row_key: Column, columns: dict[str, tuple[str, str]]) -> None:
        """Put every filled column of a wide table as a cell, older than any later put."""
        cells = [
            F.struct(F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"), plain_text(wide, name).alias("value"))
            for name, (family, qualifier) in columns.items()
        ]
        rows = wide.select(row_key.alias("row_key"), F.explode(F.array(*cells)).alias("c")).select("row_key", "c.*")
        order = F.lit(0).cast("bigint")
        self.put(rows.where("value is not null").select(order.alias("put_id"), order.alias("batch_no"), "*"))

    def _log(self) -> tuple[int, str]:
        """Number and folder of the put log in use: the last compacted one, or the first."""
        done = _read_if_any(self.spark, f"{self.path}/compactions", "number int, folder string")
        last = done.orderBy(F.desc("number")).first()
        return (last.number, f"{self.path}/{last.folder}") if last else (0, f"{self.path}/puts")

    def compact(self) -> None:
        """Go on with a log that holds only the winning put of each cell.

        The new log takes over once it is whole, by one small write; if the
        job fails before, the old log stays in use. Replaced logs are left on
        disk for their owner to delete. No put may run at the same time.
        """
        number, folder = self._log()[0] + 1, f"puts-{uuid.uuid4().hex}"
        winning_puts(self._puts()).write.partitionBy("family").parquet(f"{self.path}/{folder}")
        taken = self.spark.createDataFrame([(number, folder)], "number int, folder string")
        taken.coalesce(1).write.mode("append").parquet(f"{self.path}/compactions")

    def _puts(self) -> DataFrame:
        schema = "put_id bigint, batch_no bigint, row_key string, qualifier string, value string, family string"
        return _read_if_any(self.spark, self._log()[1], schema)

    def rejected(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/rejected")

    def cells(self) -> DataFrame:
        return current_cells(self._puts())

    def scan(self, columns: dict[str, tuple[str, str]]) -> DataFrame:
        return scan_columns(self.cells(), columns)

    def family(self, family: str) -> DataFrame:
        return family_map(self.cells(), family)
