"""Saved intermediate tables, connected components and comparison tiles.

The similarity operators share three needs: to cut lineage where a lost
executor would otherwise repeat a long job, to turn links into groups, and
to compare the rows of a large group without holding the group in one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.session import checkpoint_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and read it from there."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def drawn(order: str | Column, rows: int, wanted: int) -> Column:
    """Whether a row is in a sample of about ``wanted`` of ``rows`` rows, by the whole 64-bit hash of ``order``.

    A table of at most ``wanted`` rows is taken whole, and no table is too large to give a sample.
    """
    if rows <= wanted:
        return F.lit(True)
    return F.xxhash64(order) < F.lit(wanted * 2**64 // rows - 2**63)


LAST_LINKS = 20_000
"""Links that one task joins at the end; more are contracted further by all tasks first."""


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One node of its component for every node of at most ``LAST_LINKS`` links."""
    parent: dict[int, int] = {}

    def top(node: int) -> int:
        parent.setdefault(node, node)
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for batch in batches:
        for src, dst in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            parent[top(src)] = top(dst)
    yield pa.record_batch(
        [pa.array(list(parent), pa.int64()), pa.array([top(node) for node in parent], pa.int64())], names=["node", "parent"]
    )


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (src, dst): one row ``node, component`` per linked node.

    ``component`` is the smallest node id reachable.  Each round lets every
    node join the neighbour that comes first in a hashed order and contracts
    the graph, so that long chains also shrink by a constant factor a round.
    The last ``LAST_LINKS`` links are joined in one step.
    Self-links and repeated links are ignored; without links the result is empty.
    """
    edges = saved(
        links.select(F.col("src").cast("long"), F.col("dst").cast("long")).where("src <> dst").distinct(), "links"
    )
    rounds = []
    while edges.count() > LAST_LINKS:
        both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        first = F.min(F.struct(F.xxhash64("dst").alias("rank"), F.col("dst").alias("id"))).alias("best")
        own = F.struct(F.xxhash64("src").alias("rank"), F.col("src").alias("id"))
        hooks = saved(
            both.groupBy("src").agg(first).select(F.col("src").alias("node"), F.least("best", own)["id"].alias("parent")),
            "hooks",
        )
        rounds.append(hooks)
        ends = edges
        for end in ("src", "dst"):
            ends = ends.join(hooks.select(F.col("node").alias(end), F.col("parent").alias(f"new_{end}")), end)
        edges = saved(
            ends.select(F.least("new_src", "new_dst").alias("src"), F.greatest("new_src", "new_dst").alias("dst"))
            .where("src <> dst").distinct(),
            "links",
        )
    rounds.append(edges.coalesce(1).mapInArrow(_joined, "node long, parent long"))
    labels = rounds[-1]
    for hooks in reversed(rounds[:-1]):
        later = labels.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
        labels = hooks.join(later, "parent", "left").select("node", F.coalesce("root", "parent").alias("parent"))
    labels = saved(labels, "labels")
    smallest = labels.groupBy("parent").agg(F.min("node").alias("component"))
    return labels.join(smallest, "parent").select("node", "component")


def tiled(
    rows: DataFrame, group: str, row_id: str, weight: Column, max_rows: int, max_weight: int, needed: Column | None = None
) -> DataFrame:
    """Deal the rows of each group to tiles so that every two rows of a group meet in a tile.

    A group within both bounds is one tile.  A larger one is split by hash
    into blocks, and each row goes to the tiles of its block with every
    block; ``low`` and ``high`` name a tile's blocks and ``block`` the row's own.
    Groups of one row are left out, and so are those where ``needed`` holds for none.
    """
    wanted = F.max(needed) if needed is not None else F.lit(True)
    sizes = rows.groupBy(group).agg(F.count("*").alias("rows"), F.sum(weight).alias("weight"), wanted.alias("wanted"))
    sizes = sizes.where("rows > 1 and wanted").select(
        group, F.greatest(F.ceil(F.col("rows") / max_rows), F.ceil(F.col("weight") / max_weight), F.lit(1)).alias("blocks")
    )
    dealt = rows.join(sizes, group).withColumn("block", F.pmod(F.xxhash64(row_id), F.col("blocks")))
    return (
        dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .drop("other", "blocks")
    )
