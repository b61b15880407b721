"""The best partners of every item: those that share most groups with it.

Items are listed in groups: friends of a person, words of a title. Writing out
all pairs of a group costs its size squared, which very large groups do not
allow. The largest groups therefore become bits of a mask that every item
carries:

* Pairs of the other groups are counted one by one, and the masks of both items
  add how many large groups they share.
* Pairs that share large groups only all look alike to a mask, so masks are
  compared instead of items. For each mask, the best partners are listed once,
  as far down as an item needs them. Items of which too many listed partners are
  ruled out ask again for a longer list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.session import broadcast_if_small, checkpointed

#: At most so many groups become bits, so there are at most ``2**MASK_GROUPS`` masks.
MASK_GROUPS = 12
#: Groups of up to so many items never become bits.
SMALL_GROUP = 100
#: How much longer a list of partners is at each further attempt.
LONGER = 8
#: Parts of an item's partners that are ranked on their own first.
_SLICES = 16


def _best(rows: DataFrame, n: int, by: str, order: list[Column]) -> DataFrame:
    """The first ``n`` rows of each ``by`` with ``pos``; no task ranks more than a part of a very long one."""
    part = Window.partitionBy(by, F.pmod(F.hash("partner"), F.lit(_SLICES))).orderBy(*order)
    kept = rows.withColumn("pos", F.row_number().over(part)).where(F.col("pos") <= n)
    return kept.withColumn("pos", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("pos") <= n)


def _mask_partners(masks: DataFrame, asked: DataFrame, length: int, order: list[Column]) -> DataFrame:
    """``mask, partner, common, pos``: the ``length`` best partners of each mask in ``asked``."""
    bits = lambda mask: F.explode(F.filter(F.sequence(F.lit(0), F.lit(MASK_GROUPS - 1)), lambda b: F.getbit(mask, b) == 1))
    sizes = checkpointed(masks.groupBy("mask").agg(F.count(F.lit(1)).alias("items")))
    other = sizes.select(F.col("mask").alias("other"), "items", bits(F.col("mask")).alias("bit"))
    pairs = asked.select("mask", bits(F.col("mask")).alias("bit")).join(other, "bit")
    common = F.bit_count(F.col("mask").bitwiseAND(F.col("other"))).cast("bigint")
    pairs = pairs.select("mask", "other", "items", common.alias("common")).distinct()
    # Masks that share fewer groups matter only if those that share more are too few.
    better = Window.partitionBy("mask").orderBy(F.col("common").desc()).rangeBetween(Window.unboundedPreceding, -1)
    pairs = pairs.withColumn("before", F.coalesce(F.sum("items").over(better), F.lit(0))).where(F.col("before") < length)
    items = _best(masks.select("mask", F.col("item").alias("partner"), F.lit(0).alias("common")), length, "mask", order)
    items = items.select(F.col("mask").alias("other"), "partner")
    return _best(pairs.join(items, "other").select("mask", "partner", "common"), length, "mask", order)


def top_partners(members: DataFrame, n: int, excluded: DataFrame | None = None, later_wins: bool = False) -> DataFrame:
    """``item, pos, partner, common``: the ``n`` items that share most groups with each item.

    ``members`` has distinct rows ``group, item``. ``excluded`` holds pairs
    ``item, partner`` that do not count, each both ways round. Ties go to the
    smaller partner, or the larger one with ``later_wins``. Items without partners
    have no rows. Groups beyond the ``MASK_GROUPS`` largest write out their pairs.
    """
    order = [F.col("common").desc(), F.col("partner").desc() if later_wins else F.col("partner")]
    members = checkpointed(members.select("group", "item"))
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("items")).where(F.col("items") > SMALL_GROUP)
    large = sizes.orderBy(F.col("items").desc(), "group").limit(MASK_GROUPS)
    bits = checkpointed(large.select("group", F.row_number().over(Window.orderBy("group")).alias("bit")))
    bits = F.broadcast(bits)  # at most MASK_GROUPS rows
    mask = F.expr("bit_or(shiftleft(1L, bit - 1))").alias("mask")
    masks = checkpointed(members.join(bits, "group").groupBy("item").agg(mask))

    small = members.join(bits, "group", "left_anti")
    pairs = small.join(small.withColumnRenamed("item", "partner"), "group").where(F.col("item") < F.col("partner"))
    pairs = pairs.groupBy("item", "partner").agg(F.count(F.lit(1)).alias("common"))
    seen = broadcast_if_small(masks)
    pairs = pairs.join(seen, "item", "left").join(seen.select(F.col("item").alias("partner"), F.col("mask").alias("other")), "partner", "left")
    both = F.coalesce(F.bit_count(F.col("mask").bitwiseAND(F.col("other"))), F.lit(0))
    pairs = pairs.select("item", "partner", (F.col("common") + both).alias("common"))
    ways = F.array(F.struct("item", "partner"), F.struct(F.col("partner").alias("item"), F.col("item").alias("partner")))
    offers = pairs.select(F.explode(ways).alias("way"), "common").select("way.*", "common")
    if excluded is not None:
        excluded = checkpointed(excluded.select("item", "partner"))
        offers = offers.join(excluded, ["item", "partner"], "left_anti")

    asking, length = masks, n + 1
    while not asking.isEmpty():
        lists = checkpointed(_mask_partners(masks, asking.select("mask").distinct(), length, order))
        found = asking.join(broadcast_if_small(lists), "mask").where(F.col("item") != F.col("partner")).select("item", "partner", "common")
        if excluded is not None:
            found = found.join(excluded, ["item", "partner"], "left_anti")
        found = checkpointed(found)
        # Who is short of partners asks again, unless the list was already complete.
        served = found.groupBy("item").agg(F.count(F.lit(1)).alias("found")).where(F.col("found") >= n)
        cut = lists.where(F.col("pos") == length).select("mask")
        again = checkpointed(asking.join(served, "item", "left_anti").join(F.broadcast(cut), "mask", "left_semi").select("item", "mask"))
        offers = offers.unionByName(found.join(again, "item", "left_anti"))
        asking, length = again, length * LONGER
    # A pair found both ways has its full number in the first.
    offers = offers.groupBy("item", "partner").agg(F.max("common").alias("common"))
    return _best(offers, n, "item", order).select("item", F.col("pos").cast("int").alias("pos"), "partner", "common")
