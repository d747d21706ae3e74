"""Sharding by a hierarchical weighted hash tree.

Regions hold racks and racks hold shards.  Each shard draws a number from the row's key and its
own, scaled by its weight.  A rack draws the best number of its shards and a region that of its
racks, and the row goes down to wherever the highest draw came from.  Draws don't depend on
siblings, so when the weight of a shard, a rack or a region changes, rows move only into or out
of that subtree, and one more shard takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsight.session import saved

_BUCKET_ROWS = 10_000

Shard = tuple[int, float]  # number and weight
Tree = list["Tree | Shard"]


def even_tree(n_shards: int, weights: dict[int, float] | None = None, racks: int = 2, shards: int = 2) -> Tree:
    """``n_shards`` shards in racks of ``shards`` and regions of ``racks``, of weight 1 unless ``weights`` tells otherwise."""
    leaves: Tree = [(shard, (weights or {}).get(shard, 1.0)) for shard in range(n_shards)]
    in_racks = [leaves[i : i + shards] for i in range(0, n_shards, shards)]
    return [in_racks[i : i + racks] for i in range(0, len(in_racks), racks)]


def scaled(tree: Tree | Shard, factor: float) -> Tree | Shard:
    """``tree`` with the weights of all its shards times ``factor``."""
    return [scaled(child, factor) for child in tree] if isinstance(tree, list) else (tree[0], tree[1] * factor)


def shard_of(key: str, tree: Tree) -> Column:
    """The shard that the column ``key`` descends to; rows with a null key share one shard."""
    return _best(key, tree)["shard"]


def _best(key: str, node: Tree | Shard) -> Column:
    """The highest draw below a node and the shard that made it."""
    if isinstance(node, list):
        return F.greatest(*(_best(key, child) for child in node)) if len(node) > 1 else _best(key, node[0])
    shard, weight = node
    if weight <= 0:
        raise ValueError(f"shard {shard} has weight {weight}; leave it out instead")
    # The logarithm of a number between 0 and 1 that key and shard fix.
    draw = F.log((F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53))
    return F.struct((draw / weight).alias("draw"), F.lit(shard).alias("shard"))


def assign_shards(docs: DataFrame, n_shards: int, weights: dict[int, float] | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot, grown_shard) for each row of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes plus 1, ``grown_shard`` the place with one more shard.
    ``slot`` numbers a shard's rows from 0 without gaps.  The rows of a shard are dealt into
    buckets of some ten thousand, numbered there, and moved up by the rows of earlier
    buckets, so that no task holds a whole shard.  A null text has size 1 and no checksum.
    """
    n_buckets = max(1, docs.count() // _BUCKET_ROWS)
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        shard_of("doc_id", even_tree(n_shards, weights)).alias("shard"),
        shard_of("doc_id", even_tree(n_shards + 1, weights)).alias("grown_shard"),
        # The row's place in the files parts even rows that are alike in everything.
        F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(n_buckets)).alias("bucket"),
    )
    rows = saved(rows, "shards")
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    starts = starts.select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    here = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32"))
    numbered = rows.withColumn("slot", here - 1).join(starts, ["shard", "bucket"])
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("slot")).alias("slot"), "grown_shard"
    )
