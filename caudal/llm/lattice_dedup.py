"""Near-duplicate embeddings by lattice hashing.

A table of the hash projects unit vectors at random to two blocks of eight
dimensions and rounds each block to the nearest point of the E8 lattice, the
densest packing there is in eight dimensions.  A vector is filed under its
own pair of lattice points and under those got by moving one block to a
neighbouring point near it.  Vectors that share a cell are compared by
cosine in double precision.  Links join them to groups, and within a group
every pair is then counted.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.text_hashes import mixed
from caudal.llm.workspace import components, saved, tiled

TABLES = 20
"""Independent hash tables."""

PROBES = 4
"""Neighbouring lattice points tried in each block."""

SCALE = 0.75
"""Lattice steps per unit of distance; a larger value makes smaller cells, for very large collections."""

TILE_ROWS = 500


def _shortest_vectors() -> np.ndarray:
    """The 240 lattice vectors that lead to a neighbouring point of E8."""
    whole = []
    for i, j in itertools.combinations(range(8), 2):
        for a, b in itertools.product((1, -1), repeat=2):
            vector = np.zeros(8)
            vector[[i, j]] = a, b
            whole.append(vector)
    halves = [v for v in itertools.product((0.5, -0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0]
    return np.array(whole + [np.array(v) for v in halves])


NEIGHBOURS = _shortest_vectors()


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row of eight numbers."""

    def even(x: np.ndarray) -> np.ndarray:
        """Nearest whole numbers with an even sum."""
        found = np.rint(x)
        odd = np.flatnonzero(found.sum(axis=1) % 2)
        off = x[odd] - found[odd]
        worst = np.abs(off).argmax(axis=1)
        found[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
        return found

    whole, half = even(points), even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision from lists of one length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _cells(vectors: np.ndarray, scale: float) -> Iterator[tuple[np.ndarray, bool]]:
    """Cell of every vector, table by table: first its own, then the probed ones."""
    random = np.random.default_rng(vectors.shape[1])
    for table in range(TABLES):
        points, steps, keys = [], [], []
        for _ in range(2):
            projected = vectors @ random.normal(scale=scale, size=(vectors.shape[1], 8))
            point = nearest_lattice_point(projected)
            # The nearest neighbours are those whose direction fits the remainder best.
            gain = 2 * (projected - point) @ NEIGHBOURS.T
            steps.append(np.argpartition(-gain, PROBES, axis=1)[:, :PROBES])
            points.append(point)
        weights = random.integers(1, 2**62, (2, 8)).astype(np.uint64) | np.uint64(1)
        for block in range(2):
            keys.append(((2 * points[block]).astype(np.int64).view(np.uint64) * weights[block]).sum(axis=1))
        base = keys[0] + keys[1] + np.uint64(table + 1000 * vectors.shape[1])
        yield mixed(base), True
        for block in range(2):
            moves = ((2 * NEIGHBOURS).astype(np.int64).view(np.uint64) * weights[block]).sum(axis=1)
            for probe in range(PROBES):
                yield mixed(base + moves[steps[block][:, probe]]), False


def _filed(scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                for at in range(0, rows.num_rows, 2000):
                    some = rows.slice(at, 2000)
                    for cells, home in _cells(_matrix(some.column(1)), scale):
                        yield pa.record_batch(
                            [pa.array(cells.view(np.int64)), some.column(0), pa.array(np.full(len(cells), home))],
                            names=["cell", "vec_id", "home"],
                        )

    return run


def spanning_links(vectors: np.ndarray, cosine: float) -> list[tuple[int, int]]:
    """Links that join what pairs of at least ``cosine`` connect, as row positions."""
    rest, links = np.arange(len(vectors)), []
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            i = waiting.pop()
            near = vectors[rest] @ vectors[i] >= cosine
            links += [(i, j) for j in rest[near]]
            waiting += list(rest[near])
            rest = rest[~near]
    return links


def _verified(cosine: float):
    """Links within the tiles of rows that come sorted by tile; tiles may run over several batches."""

    def links(table: pa.Table) -> pa.RecordBatch:
        tiles, ids = table.column("tile").to_numpy(), table.column("vec_id").to_numpy()
        cuts = np.flatnonzero(np.append(True, tiles[1:] != tiles[:-1]))
        src, dst = [], []
        for start, stop in zip(cuts, np.append(cuts[1:], len(tiles))):
            if stop - start > 1:
                for i, j in spanning_links(_matrix(table.column("embedding").slice(start, stop - start)), cosine):
                    src.append(ids[start + i])
                    dst.append(ids[start + j])
        return pa.record_batch([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            tiles = batch.column(0).to_numpy()
            last = int(np.searchsorted(tiles, tiles[-1]))
            if last or (kept and kept[-1].column(0)[-1].as_py() != tiles[0]):
                yield links(pa.Table.from_batches([*kept, batch.slice(0, last)]))
                kept = []
            kept.append(batch.slice(last))
        if kept:
            yield links(pa.Table.from_batches(kept))

    return run


def _counted(cosine: float):
    """Similar rows of each row in a tile, copies included; pairs of one block are counted in its own tile only."""

    def run(tile: pa.Table) -> pa.Table:
        vectors, copies = _matrix(tile.column("embedding")), tile.column("copies").to_numpy()
        block, inner = tile.column("block").to_numpy(), tile.column("low")[0] == tile.column("high")[0]
        found = np.zeros(len(vectors), dtype=np.int64)
        for start in range(0, len(vectors), 1024):
            near = vectors[start:start + 1024] @ vectors.T >= cosine
            rows = np.arange(len(near))
            near[rows, start + rows] = False
            if not inner:
                near &= block[start:start + 1024, None] != block
            found[start:start + 1024] = near @ copies
        return pa.table({"first_id": tile.column("vec_id"), "links": found})

    return run


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.95, scale: float = SCALE, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``cosine``.

    Returns ``vec_id, n_links, component_id, kept`` for every row:
    the number of other vectors linked directly, the smallest id reachable by
    links, and whether the row is that one.  Vectors that are null, empty or
    zero or hold null or non-finite components have no links; vectors of
    different length are never linked.  Equal vectors, and repeated rows, are
    links of each other.  Only the two named columns are read.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    keys = [F.xxhash64("embedding").alias("key_a"), F.xxhash64("embedding", F.lit(1)).alias("key_b")]
    keyed = rows.select("vec_id", *keys, usable.alias("usable"), "embedding")
    classes = saved(
        keyed.where("usable").groupBy("key_a", "key_b").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")
        ), "vectors",
    )
    filed = saved(classes.select("vec_id", "embedding").mapInArrow(_filed(scale), "cell long, vec_id long, home boolean"), "cells")
    tiles = tiled(filed, "cell", "vec_id", F.lit(1), TILE_ROWS, TILE_ROWS, F.col("home"))
    bodies = classes.select("vec_id", "copies", "embedding").dropDuplicates(["vec_id"])
    compared = tiles.select(F.xxhash64("cell", "low", "high").alias("tile"), "vec_id").join(bodies, "vec_id")
    groups = components(
        compared.select("tile", "vec_id", "embedding").repartition("tile").sortWithinPartitions("tile")
        .mapInArrow(_verified(cosine), "src long, dst long")
    )
    members = groups.select(F.col("node").alias("vec_id"), "component")
    counts = (
        tiled(members, "component", "vec_id", F.lit(1), TILE_ROWS, TILE_ROWS).join(bodies, "vec_id")
        .groupBy("component", "low", "high").applyInArrow(_counted(cosine), "first_id long, links long")
        .groupBy("first_id").agg(F.sum("links").alias("links"))
    )
    found = (
        classes.select("key_a", "key_b", F.col("vec_id").alias("first_id"), "copies", F.lit(True).alias("usable"))
        .join(counts, "first_id", "left").join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
    )
    result = keyed.drop("embedding").join(found, ["key_a", "key_b", "usable"], "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "first_id", "vec_id").alias("component_id"),
    )
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
