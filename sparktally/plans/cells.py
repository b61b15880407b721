"""Profile-table jobs over the ``cell_puts`` log of writes.

Declared families are ``personal`` and ``professional``; puts to any other
family are rejected. :func:`profile_table` runs the whole job against a
table on disk; the other functions compute the same views straight from the
put log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.operators import cells as C
from sparktally.session import new_work_dir
from sparktally.sources import tables

DECLARED_FAMILIES = ["personal", "professional"]
DEFAULT_SCAN = {
    "hero": ("personal", "hero"),
    "power": ("personal", "power"),
    "name": ("professional", "name"),
    "xp": ("professional", "xp"),
}


PROFILE_COLUMNS = DEFAULT_SCAN | {"city": ("personal", "city"), "team": ("professional", "team")}


def _families(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(f,) for f in DECLARED_FAMILIES], "family string")


def _split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    puts = tables.cell_puts(spark, folder).select(*C.PUT_COLUMNS)
    return C.split_puts(puts, _families(spark))


def rejected_cell_puts(spark: SparkSession, folder: str) -> DataFrame:
    """Puts that name an undeclared family."""
    return _split(spark, folder)[1].select("put_id", "row_key", "family", "qualifier", "batch_no")


def cell_current_values(spark: SparkSession, folder: str) -> DataFrame:
    """The current value of every present cell, newest batch winning."""
    return C.current_cells(_split(spark, folder)[0])


def cell_scan_columns(spark: SparkSession, folder: str, columns: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    return C.scan_columns(cell_current_values(spark, folder), columns or DEFAULT_SCAN)


def cell_family_map(spark: SparkSession, folder: str, family: str = "personal") -> DataFrame:
    return C.family_map(cell_current_values(spark, folder), family)


def cells_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile as it stood after each batch that wrote to it, until ``next_batch``."""
    states = C.states(_split(spark, folder)[0], PROFILE_COLUMNS)
    return states.select("row_key", "batch_no", "next_batch", "hero", "power", "city", "name", "xp", "team")


def cell_put_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted put with its place in its cell, and whether it came late or repeated one."""
    puts = tables.read_table(spark, folder, "cell_puts")
    puts = C.split_puts(puts, _families(spark))[0]
    cell = Window.partitionBy(*C.CELL_KEY)
    before = cell.orderBy("put_id").rowsBetween(Window.unboundedPreceding, -1)
    same = Window.partitionBy(*C.CELL_KEY, "batch_no", "value").orderBy("put_id")
    return puts.select(
        "put_id", "row_key", "family", "qualifier", "batch_no", "written_at", "value",
        F.row_number().over(cell.orderBy(F.desc("batch_no"), F.desc("put_id"))).alias("pos"),
        F.coalesce(F.max("batch_no").over(before) > F.col("batch_no"), F.lit(False)).alias("late"),
        (F.row_number().over(same) > 1).alias("repeated"),
    )


def compact_cell_puts(spark: SparkSession, folder: str) -> DataFrame:
    """The accepted puts that later reads and writes still need: the winner of each cell.

    :meth:`CellTable.compact` does the same to the log of a table on disk.
    """
    puts = C.split_puts(tables.read_table(spark, folder, "cell_puts"), _families(spark))[0]
    return C.winning_puts(puts).select("put_id", "batch_no", "written_at", *C.CELL_KEY, "value")


CUSTOMER_COLUMNS = {
    "c_name": ("personal", "name"),
    "c_nationkey": ("personal", "nation"),
    "c_acctbal": ("professional", "balance"),
    "c_mktsegment": ("professional", "segment"),
}


def bulk_load_cells(
    spark: SparkSession,
    folder: str,
    table_path: str | None = None,
    columns: dict[str, tuple[str, str]] | None = None,
    families: list[str] | None = None,
) -> DataFrame:
    """Create a cell table from the wide customer table, one cell per filled column.

    ``columns`` maps a customer column to its ``(family, qualifier)``. An
    existing table and a column of an undeclared family are refused.
    """
    columns, families = columns or CUSTOMER_COLUMNS, DECLARED_FAMILIES if families is None else families
    stray = sorted({family for family, _ in columns.values()} - set(families))
    if stray:
        raise ValueError(f"columns of undeclared families: {', '.join(stray)}")
    table = C.CellTable.create(spark, table_path or new_work_dir(spark, "customer-table"), families)
    table.load(tables.read_table(spark, folder, "customer"), F.concat(F.lit("row"), F.col("c_custkey")), columns)
    return table.cells().select(*C.CELL_KEY, "value")


def profile_table(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Create the profile table, apply every put, then scan ``personal:hero``.

    Without ``table_path`` the table is created in a fresh folder under the
    shared checkpoint folder.
    """
    path = table_path or new_work_dir(spark, "profile-table")
    table = C.CellTable.create(spark, path, DECLARED_FAMILIES)
    table.put(tables.cell_puts(spark, folder))
    return table.scan({"hero": ("personal", "hero")}).select("row_key", "hero")


_SQL_CELLS = """
acc AS (SELECT * FROM cell_puts WHERE family IN ('personal', 'professional')),
win AS (
  SELECT row_key, family, qualifier, value, batch_no FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                 ORDER BY batch_no DESC, put_id DESC) AS rn FROM acc)
  WHERE rn = 1 AND value IS NOT NULL)
"""

REJECTED_CELL_PUTS_SQL = (
    "SELECT put_id, row_key, family, qualifier, batch_no FROM cell_puts "
    "WHERE family NOT IN ('personal', 'professional')"
)
CELL_CURRENT_VALUES_SQL = "WITH" + _SQL_CELLS + "SELECT * FROM win"
CELL_SCAN_COLUMNS_SQL = "WITH" + _SQL_CELLS + """
SELECT row_key,
  max(value) FILTER (WHERE family = 'personal' AND qualifier = 'hero') AS hero,
  max(value) FILTER (WHERE family = 'personal' AND qualifier = 'power') AS power,
  max(value) FILTER (WHERE family = 'professional' AND qualifier = 'name') AS name,
  max(value) FILTER (WHERE family = 'professional' AND qualifier = 'xp') AS xp
FROM win WHERE (family, qualifier) IN (('personal', 'hero'), ('personal', 'power'),
                                       ('professional', 'name'), ('professional', 'xp'))
GROUP BY row_key"""
CELL_FAMILY_MAP_SQL = "WITH" + _SQL_CELLS + """
SELECT row_key, map_from_entries(list((qualifier, value))) AS cells
FROM win WHERE family = 'personal' GROUP BY row_key"""
PROFILE_TABLE_SQL = "WITH" + _SQL_CELLS + """
SELECT row_key, value AS hero FROM win WHERE family = 'personal' AND qualifier = 'hero'"""
_AS_OF = ", ".join(
    f"(list(value ORDER BY s.batch_no DESC, put_id DESC) FILTER (family = '{f}' AND qualifier = '{q}'))[1] AS {q}"
    for f, q in (("personal", "hero"), ("personal", "power"), ("personal", "city"), ("professional", "name"), ("professional", "xp"), ("professional", "team"))
)
CELLS_AS_OF_SQL = f"""
WITH six AS (SELECT * FROM cell_puts WHERE (family = 'personal' AND qualifier IN ('hero', 'power', 'city'))
             OR (family = 'professional' AND qualifier IN ('name', 'xp', 'team'))),
b AS (SELECT row_key, batch_no, lead(batch_no) OVER (PARTITION BY row_key ORDER BY batch_no) AS next_batch
      FROM (SELECT DISTINCT row_key, batch_no FROM six))
SELECT b.row_key, b.batch_no, next_batch, {_AS_OF}
FROM b JOIN six s ON s.row_key = b.row_key AND s.batch_no <= b.batch_no GROUP BY ALL"""
