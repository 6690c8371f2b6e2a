"""Sharding by a weighted hash tree of regions, racks and shards.

A row descends from the root.  At each level every child draws a hash of the
row's key and the child's path, scaled by the child's weight, and the best draw
wins.  A child wins in proportion to its weight, and the draws of the others
don't depend on it, so a changed weight moves rows only into or out of its own
subtree.  Nothing is looked up or shuffled to place a row.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.text import whole

ROWS_PER_CHUNK = 5_000


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> list[Shard]:
    """Shards 0 to `shards` - 1 of equal weight, dealt to racks and regions in order."""
    per_region = racks_per_region * shards_per_rack
    return [Shard(s // per_region, s // shards_per_rack, s) for s in range(shards)]


def with_new_region(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own.

    Only the new region's draw is new, so rows move into the new shard alone.
    """
    return [*tree, Shard(max(s.region for s in tree) + 1, max(s.rack for s in tree) + 1,
                         max(s.shard for s in tree) + 1, weight)]


def _draw(key: Column, path: str, weight: float) -> Column:
    """An exponential waiting time with rate `weight`; the least one wins."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(2 ** 53))) / F.lit(float(weight))


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The shard of each key; a null key is a key of its own."""
    def descend(shards: Sequence[Shard], level: int, path: str) -> Column:
        if level == 3:
            return F.lit(shards[0].shard)
        children = sorted({s[level] for s in shards})
        below = {c: [s for s in shards if s[level] == c] for c in children}
        if len(children) == 1:
            return descend(shards, level + 1, f"{path}/{children[0]}")
        best = F.array_min(F.array(*[
            F.struct(_draw(key, f"{path}/{c}", sum(s.weight for s in below[c])).alias("draw"),
                     F.lit(c).alias("child")) for c in children]))["child"]
        chosen = F.lit(None).cast("int")
        for c in children:
            chosen = F.when(best == c, descend(below[c], level + 1, f"{path}/{c}")).otherwise(chosen)
        return chosen

    usable = [s for s in tree if s.weight > 0]
    if not usable:
        raise ValueError("a shard tree needs a shard with a positive weight")
    return descend(usable, 0, "")


def shard_documents(documents: DataFrame, tree: Sequence[Shard], key: str = "doc_id",
                    text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Each document's shard and its slot, gapless from 0 within the shard.

    Returns the key, the `carry` columns, size (UTF-8 bytes of the text plus
    1), text_crc32, shard and slot.  A carried column with one of these names comes
    back as given_<name>.  Rows of one key share a shard; equal rows
    take neighbouring slots.  Slots follow (chunk, key), where a chunk is a
    hash range of keys: a shard of any size is numbered by many tasks, each
    over about ROWS_PER_CHUNK rows.  An empty table gives no rows.
    """
    chunks = documents.count() // (ROWS_PER_CHUNK * len(tree)) + 1
    body = whole(text)
    own = ("size", "text_crc32", "shard", "slot")
    carried = {c: f"given_{c}" if c in own else c for c in carry}
    placed = documents.select(
        F.col(key), *[F.col(c).alias(name) for c, name in carried.items()], (F.octet_length(body).cast("long") + 1).alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        shard_of(F.col(key), tree).alias("shard"),
        F.pmod(F.xxhash64(F.lit("chunk"), F.col(key)), F.lit(chunks)).alias("__chunk"))
    starts = (documents.select(shard_of(F.col(key), tree).alias("shard"),
                               F.pmod(F.xxhash64(F.lit("chunk"), F.col(key)), F.lit(chunks)).alias("__chunk"))
              .groupBy("shard", "__chunk").count()
              .withColumn("__start", F.sum("count").over(
                  Window.partitionBy("shard").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)))
              .select("shard", "__chunk", F.coalesce("__start", F.lit(0)).alias("__start")))
    order = Window.partitionBy("shard", "__chunk").orderBy(key, "size", "text_crc32")
    return (placed.withColumn("__rank", F.row_number().over(order))
            .join(starts, ["shard", "__chunk"])
            .withColumn("slot", F.col("__start") + F.col("__rank") - 1)
            .select(key, *carried.values(), "size", "text_crc32", "shard", "slot"))
