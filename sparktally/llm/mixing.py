"""Mix sources to target weights by temperature.

Raising each source's share of tokens to a power below 1 and normalising
favours small sources. The power is found by bisection, from a limit on how
often a source may be repeated or from a wanted entropy of the weights. The
weights then become passes over each source's documents: whole passes, each a
new permutation of its blocks, and a last one that stops at the budget. The
budget is the least that uses every document once, so none is lost.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparktally.llm import tables
from sparktally.session import broadcast_if_small, checkpointed

#: Most passes over any source.
MAX_PASSES = 2.0
BLOCK_TOKENS = 1_000_000
LEAST_BLOCKS = 64


def tempered(shares: list[float], power: float) -> list[float]:
    """Shares raised to ``power`` and normalised."""
    raised = [s**power for s in shares]
    return [r / sum(raised) for r in raised]


def entropy(weights: list[float]) -> float:
    return -sum(w * math.log(w) for w in weights if w > 0)


def passes(shares: list[float], power: float) -> list[float]:
    """Passes over each source if the one least repeated is used once."""
    ratio = [w / s for w, s in zip(tempered(shares, power), shares, strict=True)]
    return [r / min(ratio) for r in ratio]


def find_power(shares: list[float], max_passes: float | None = MAX_PASSES, target_entropy: float | None = None) -> float:
    """The smallest power from 0 to 1 that keeps ``max_passes`` and does not exceed ``target_entropy``."""

    def fits(power: float) -> bool:
        return (max_passes is None or max(passes(shares, power)) <= max_passes) and (
            target_entropy is None or entropy(tempered(shares, power)) <= target_entropy
        )

    low, high = 0.0, 1.0
    if not shares or fits(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def word_count(text: Column) -> Column:
    """Words of a text, 0 for NULL.

    Only the first character of each word is kept and counted. A list of all words
    of every long text would take far more memory.
    """
    firsts = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+|([^\x20\x09-\x0D])[^\x20\x09-\x0D]*", "$1")
    return F.length(firsts)


def mix_sources(documents: DataFrame, max_passes: float | None = MAX_PASSES, target_entropy: float | None = None) -> DataFrame:
    """Rows of ``documents`` as often as the mixture uses them, with their place in it.

    Adds ``mix_pass`` (from 1), ``mix_weight`` (the source's weight) and
    ``mix_position`` (0 to 1: reading in this order keeps the weights all the
    way). Tokens are words; documents without any count as one. Documents
    without a source form a source of their own. One row per source reaches
    the driver.
    """
    source = F.struct(F.col("source").alias("s"))
    luck = F.xxhash64("doc_id", F.length("text"))
    sizes = documents.select(source.alias("mix_source"), F.greatest(word_count(F.col("text")), F.lit(1)).cast("bigint").alias("t"), luck.alias("mix_luck"))
    sizes = checkpointed(sizes)  # read twice below, and far smaller than the texts
    totals = sizes.groupBy("mix_source").agg(F.sum("t").alias("t")).orderBy("mix_source").collect()
    shares = [r["t"] / sum(x["t"] for x in totals) for r in totals]
    power = find_power(shares, max_passes, target_entropy)
    plan = [
        (r["mix_source"]["s"], max(LEAST_BLOCKS, r["t"] // BLOCK_TOKENS), float(p), float(w), r["t"])
        for r, p, w in zip(totals, passes(shares, power) if shares else [], tempered(shares, power) if shares else [], strict=True)
    ]
    kind = documents.schema["source"].dataType.simpleString()
    schema = StructType.fromDDL(f"s {kind}, mix_blocks bigint, mix_passes double, mix_weight double, mix_tokens bigint")
    # An Arrow table reaches the executors without starting Python workers there.
    table = pa.table({name: [row[k] for row in plan] for k, name in enumerate(schema.names)})
    wanted = documents.sparkSession.createDataFrame(table, schema).withColumn("mix_source", F.struct("s")).drop("s")
    wanted = F.broadcast(wanted)  # one row per source, as collected above
    block = F.pmod("mix_luck", "mix_blocks").alias("mix_block")
    blocks = sizes.join(wanted, "mix_source").groupBy("mix_source", block).agg(
        F.sum("t").alias("t"), *[F.first(c).alias(c) for c in ("mix_passes", "mix_weight", "mix_tokens")]
    )
    each = blocks.withColumn("mix_pass", F.explode(F.sequence(F.lit(1), F.ceil(F.col("mix_passes") - 1e-9).cast("int"))))
    order = Window.partitionBy("mix_source", "mix_pass").orderBy(F.xxhash64("mix_block", "mix_pass"), "mix_block")
    middle = F.sum("t").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("t") / 2
    done = F.col("mix_pass") - 1 + middle / F.col("mix_tokens")
    placed = each.withColumn("done", done).where("mix_pass = 1 or done <= mix_passes").select(
        "mix_source", "mix_block", "mix_pass", "mix_weight", (F.col("done") / F.col("mix_passes")).alias("mix_position")
    )
    rows = documents.select(F.struct("*").alias("mix_row"), source.alias("mix_source"), luck.alias("mix_luck"))
    rows = rows.join(wanted.select("mix_source", "mix_blocks"), "mix_source").withColumn("mix_block", block)
    return rows.join(broadcast_if_small(checkpointed(placed)), ["mix_source", "mix_block"]).select("mix_row.*", "mix_pass", "mix_weight", "mix_position")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture of all sources of ``documents``: which document, which pass, where."""
    documents = tables.read(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(documents).select("doc_id", "source", "mix_pass", "mix_weight", "mix_position")
