"""Dealing documents to shards by a weighted hash tree of regions, racks and shards.

Every node has a draw for each document: for a shard, an exponential draw hashed from
the document's id and the shard's name, scaled by its weight; for a rack or region, the
smallest draw beneath it, which is distributed by the node's total weight. A document
descends to the child with the smallest draw. The weight of a rack or region multiplies
those of the shards beneath it. A shard's draws depend on nothing but its
name and these weights, so when a weight changes, documents only enter or leave what it covers.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hackney.session import work_dir


@dataclass(frozen=True)
class Node:
    """A shard (with its number) or a group of nodes, and its weight."""

    children: tuple[Node, ...] = ()
    shard: int | None = None
    weight: float = 1.0


def shard_tree(shards: int, per_rack: int = 4, racks_per_region: int = 3) -> Node:
    """Equal shards filled rack by rack and region by region."""
    leaves = [Node(shard=i) for i in range(shards)]
    racks = [Node(tuple(leaves[i:i + per_rack])) for i in range(0, shards, per_rack)]
    return Node(tuple(Node(tuple(racks[i:i + racks_per_region])) for i in range(0, len(racks), racks_per_region)))


def place(key: Column, node: Node, above: float = 1.0) -> Column:
    """A struct of the node's draw for the key and the shard that the key descends to.

    ``above`` is the product of the weights of the groups that hold the node.
    """
    weight = float(node.weight * above)
    if node.shard is not None:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"shard {node.shard}")), 12)
        draw = -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 52))) / F.lit(weight)
        return F.struct(draw.alias("draw"), F.lit(node.shard).alias("shard"))
    own = [place(key, child, weight) for child in node.children]
    return own[0] if len(own) == 1 else F.least(*own)


def shard_documents(docs: DataFrame, shards: int = 24, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """The shard and place of every row, and the shard it would have if there were one more.

    Columns: doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, law, shard, slot
    (0, 1, 2, ... within the shard) and grown_shard. Rows with equal ids share a shard, as
    do all rows with a NULL id. A NULL text has no bytes. Other columns are ignored.

    Slots are numbered within each shard's part of each input split, then shifted by the
    counts of the splits before it, so no task ever holds a whole shard.
    """
    spark = docs.sparkSession
    key, text = F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    path = work_dir(spark, "sharding", uuid.uuid4().hex)
    docs.select(key.alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
                F.crc32(text).alias("text_crc32"), place(key, shard_tree(shards))["shard"].alias("shard"),
                place(key, shard_tree(shards + 1))["shard"].alias("grown_shard"),
                F.spark_partition_id().alias("split")).write.parquet(path)
    dealt = spark.read.parquet(path)
    earlier = Window.partitionBy("shard").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy("shard", "split").count().select(
        "shard", "split", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("shard", "split").orderBy("doc_id", "text_crc32", "size")
    return (dealt.withColumn("row", F.row_number().over(within) - 1).join(bases, ["shard", "split"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("base") + F.col("row")).alias("slot"), "grown_shard"))
