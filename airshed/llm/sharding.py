"""Put rows into shards by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.sources.workspace import checkpointed


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a key.

    From shard b, a key next jumps to floor((b + 1) / u), where u in (0, 1] is
    drawn from the key and b; its shard is the last one below ``shards`` that
    it lands in. No ring or table is kept. With one more shard a key either
    stays or moves into the new shard, with chance 1 / (``shards`` + 1).
    Equal keys, nulls included, get equal shards.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(b: Column, _: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, b), 11) + 1) * F.lit(2.0**-53)
        to = F.floor((b + 1) / u)
        return F.when(to < shards, to).otherwise(b)

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), F.lit(0).cast("long"), jump).cast("int")


def assign_shards(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", shards: int = 24) -> DataFrame:
    """Per row its shard, its slot within the shard, and its shard if there were one more.

    Returns ``key_col``, size (UTF-8 bytes of the text plus 8), text_crc32,
    law, shard, slot and grown_shard. Slots count from 0 without gaps. A null
    text counts as empty. Repeated rows share a shard and get slots of their
    own. Other columns of ``docs`` are ignored.

    Slots come from the place of a row within its partition plus the counts of
    earlier partitions, so a shard or a key that holds most rows is never
    brought together in one task.
    """
    key, text = F.col(key_col), F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        key,
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        jump_hash(key, shards).alias("shard"),
        jump_hash(key, shards + 1).alias("grown_shard"),
    )
    rows = checkpointed(rows.sortWithinPartitions("shard").withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33).alias("part")
    runs = rows.groupBy(part, "shard").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("part", "shard", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.withColumn("part", part).join(starts, ["part", "shard"]).select(
        key_col, "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("place") + F.col("shift")).alias("slot"), "grown_shard"
    )
