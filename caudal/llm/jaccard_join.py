"""Similarity join of documents by the Jaccard index of their word shingles.

1. Equal shingle sets are one class; from here on a class is one set.
2. Sets that agree on a min-hash key are possible partners.  The number of
   keys follows from the threshold so that a pair just at it is missed with a
   chance below ``MISS``.  Each batch passes on one set per key, however
   many hold it, and chains the others to it, so a common key stays cheap.
3. The sets of a group of possible partners meet in tiles.  A large group is
   split into size bands (sets that differ more in size can't be similar) and
   each band into blocks.  Each set first meets those of its own block, then a
   few sets of each block meet, and only sets which are still in different
   groups are compared after that.  A group with millions of near copies thus
   takes about one pass over its texts, and no pair of groups is left out.
4. In a tile, bitmaps of hashed shingles bound the overlap of two sets from
   above by counting bits, and what remains is decided by exact intersection
   of the sorted shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.llm.text_hashes import mixed, shingle_sets
from caudal.llm.workspace import components, saved

KEY_HASHES = 6
"""Min-hashes that two sets must share to agree on a key."""

MISS = 1e-8
"""Chance that no key joins two sets which are just similar enough."""

TILE_ROWS, TILE_BYTES = 1000, 24_000_000

ENVOYS = 20
"""Sets of a large group that meet those of other blocks before all others do."""

CELLS = 1 << 20
"""Cells that document ids are hashed to, to tell early which texts can't have a partner."""

SKETCHES = "doc_id long, n_shingles long, set_a long, set_b long, keys binary"


def key_count(percent: int) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** KEY_HASHES))


def _sketched(words: int, percent: int):
    keys = key_count(percent)
    random = np.random.default_rng(11)
    factors = random.integers(1, 2**32, keys * KEY_HASHES, dtype=np.uint32) | np.uint32(1)
    shifts = random.integers(0, 2**32, keys * KEY_HASHES, dtype=np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in shingle_sets(batch.column(1), words):
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                full = np.flatnonzero(sizes)
                digests = np.zeros((2, len(sets)), dtype=np.uint64)
                blobs = np.full(len(sets), b"", dtype=object)
                if len(full):
                    values = np.concatenate(sets)
                    starts = (np.cumsum(sizes) - sizes)[full]
                    digests[0, full] = np.add.reduceat(values, starts)
                    digests[1, full] = np.add.reduceat(mixed(values), starts)
                    short = (values >> np.uint64(32)).astype(np.uint32)
                    least = np.empty((keys * KEY_HASHES, len(full)), dtype=np.uint64)
                    for k, (factor, shift) in enumerate(zip(factors, shifts)):
                        least[k] = np.minimum.reduceat(short * factor + shift, starts)
                    joined = np.zeros((keys, len(full)), dtype=np.uint64)
                    for k in range(KEY_HASHES):
                        joined = mixed(joined + least[k::KEY_HASHES] + np.uint64(k + 1))
                    joined = np.ascontiguousarray(mixed(joined + np.arange(keys, dtype=np.uint64)[:, None]).T)
                    blobs[full] = [k.tobytes() for k in joined]
                yield pa.record_batch(
                    [batch.column(0).slice(row, len(sets)), pa.array(sizes), pa.array(digests[0].view(np.int64)),
                     pa.array(digests[1].view(np.int64)), pa.array(list(blobs), type=pa.binary())],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "keys"],
                )

    return run


def _chained(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One id for each key, and links that join all ids of a key."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    same = np.append(False, keys[1:] == keys[:-1]) if len(keys) else np.zeros(0, dtype=bool)
    links = np.unique(np.stack([ids[:-1][same[1:]], ids[1:][same[1:]]]), axis=1) if same.any() else np.zeros((2, 0), dtype=np.int64)
    return keys[~same], ids[~same], links[0], links[1]


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blobs = batch.column(1).to_pylist()
        if not blobs:
            continue
        keys = np.frombuffer(b"".join(blobs), dtype=np.int64)
        ids = np.repeat(batch.column(0).to_numpy(), len(blobs[0]) // 8)
        keys, ids, src, dst = _chained(keys, ids)
        yield pa.record_batch(
            [pa.array(np.append(keys, src)), pa.array(np.append(ids, src)),
             pa.concat_arrays([pa.nulls(len(keys), pa.int64()), pa.array(dst)])],
            names=["key", "id", "link"],
        )


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the neighbours of a key in rows sorted by key; links found before pass through."""
    last_key, last_id = None, None
    for batch in batches:
        link = batch.column(2)
        found = link.is_valid().to_numpy(zero_copy_only=False)
        keys, ids = batch.column(0).to_numpy()[~found], batch.column(1).to_numpy()[~found]
        src, dst = [batch.column(1).to_numpy()[found]], [link.drop_null().to_numpy()]
        if len(keys):
            same = keys[1:] == keys[:-1]
            src.append(ids[:-1][same])
            dst.append(ids[1:][same])
            if last_key == keys[0]:
                src.append(np.array([last_id]))
                dst.append(ids[:1])
            last_key, last_id = keys[-1], ids[-1]
        yield pa.record_batch([pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))], names=["src", "dst"])


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bits for each set, about two for each shingle of a middling set."""
    bits = 1 << int(np.clip(np.ceil(np.log2(2 * np.median([len(s) for s in sets]))), 8, 14))
    maps = np.zeros((len(sets), bits // 8), dtype=np.uint8)
    for row, shingles in zip(maps, sets):
        marked = np.zeros(bits, dtype=bool)
        marked[(shingles & np.uint64(bits - 1)).astype(np.int64)] = True
        row[:] = np.packbits(marked)
    return maps.view(np.uint64)


def similar_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join exactly the sets which similar pairs connect, as positions in ``sets``."""
    sizes, maps = np.array([len(s) for s in sets], dtype=np.int64), _bitmaps(sets)
    rest, links = np.arange(len(sets)), []
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            i = waiting.pop()
            need = -(-percent * (sizes[i] + sizes[rest]) // (100 + percent))
            alike = np.flatnonzero(np.minimum(sizes[i], sizes[rest]) >= need)
            other = maps[rest[alike]]
            only_i = np.bitwise_count(maps[i] & ~other).sum(axis=1, dtype=np.int64)
            only_other = np.bitwise_count(other & ~maps[i]).sum(axis=1, dtype=np.int64)
            most = np.minimum(sizes[i] - only_i, sizes[rest[alike]] - only_other)
            hit = []
            for k in alike[most >= need[alike]]:
                small, large = sorted((sets[i], sets[rest[k]]), key=len)
                at = np.searchsorted(large, small)
                common = np.count_nonzero(large[np.minimum(at, len(large) - 1)] == small)
                if 100 * common >= percent * (len(small) + len(large) - common):
                    hit.append(k)
            links += [(i, rest[k]) for k in hit]
            waiting += [rest[k] for k in hit]
            rest = np.delete(rest, hit)
    return links


def _compared(words: int, percent: int):
    def run(tile: pa.Table) -> pa.Table:
        ids = tile.column("doc_id").to_numpy()
        sets = [s for _, found in shingle_sets(tile.column("text").combine_chunks(), words) for s in found]
        links = np.array(similar_links(sets, percent), dtype=np.int64).reshape(-1, 2)
        return pa.table({"src": ids[links[:, 0]], "dst": ids[links[:, 1]]})

    return run


def _blocks(rows: Column, weight: Column) -> Column:
    return F.greatest(F.ceil(rows / TILE_ROWS), F.ceil(weight / TILE_BYTES), F.lit(1))


def _sizes(members: DataFrame, *group: str) -> DataFrame:
    found = members.groupBy(*group).agg(F.count("*").alias("rows"), F.sum(F.col("n_shingles") * 8).alias("weight"))
    return found.withColumn("blocks", _blocks(F.col("rows"), F.col("weight")))


def _band(percent: int) -> Column:
    """Sets that are similar enough lie in the same band of sizes or in neighbouring ones."""
    return F.floor(F.log(F.col("n_shingles")) / math.log(100 / percent)).cast("long")


def _own_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Each set in one tile: that of its group, or of its block where the group is large."""
    dealt = members.join(_sizes(members, "component").select("component", "blocks"), "component")
    band = F.when(F.col("blocks") > 1, _band(percent))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    return dealt.select(F.struct("component", band.alias("band")).alias("part"), block.alias("low"), block.alias("high"), "doc_id")


def _envoys(grouped: DataFrame) -> DataFrame:
    """``ENVOYS`` sets of each group that has as many, to join the blocks of near copies early."""
    order = Window.partitionBy("component", "group").orderBy(F.xxhash64("doc_id"))
    few = grouped.withColumn("place", F.row_number().over(order)).where(F.col("place") <= ENVOYS)
    enough = few.where(F.col("place") == ENVOYS).select("component", "group")
    few = few.join(enough, ["component", "group"], "left_semi")
    return few.select(F.struct("component").alias("part"), "group", "doc_id", "n_shingles")


def _in_bands(percent: int):
    def run(grouped: DataFrame) -> DataFrame:
        """All sets, each in its own band and the one below."""
        band = F.explode(F.array(_band(percent), _band(percent) - 1))
        return grouped.withColumn("band", band).select(F.struct("component", "band").alias("part"), "group", "doc_id", "n_shingles")

    return run


def _between_groups(rows: DataFrame) -> DataFrame:
    """Tiles in which every two sets of a part meet, but for those both in its largest group.

    The largest group's blocks are numbered after those of the other sets and
    meet only these.  A part that is all one group needs no tile.
    """
    sizes = _sizes(rows, "part", "group").groupBy("part").agg(
        F.max(F.struct("rows", "weight", "group")).alias("largest"), F.sum("rows").alias("rows"), F.sum("weight").alias("weight")
    )
    rest = _blocks(F.col("rows") - F.col("largest.rows"), F.col("weight") - F.col("largest.weight"))
    sizes = sizes.where("rows > largest.rows").select(
        "part", F.col("largest.group").alias("largest"), rest.alias("rest"),
        _blocks(F.col("largest.rows"), F.col("largest.weight")).alias("settled"),
    )
    place, joined = F.xxhash64("doc_id"), F.col("group") == F.col("largest")
    dealt = rows.join(sizes, "part").withColumn(
        "block", F.when(joined, F.col("rest") + F.pmod(place, F.col("settled"))).otherwise(F.pmod(place, F.col("rest")))
    )
    last = F.when(joined, F.col("rest") - 1).otherwise(F.col("rest") + F.col("settled") - 1)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return dealt.select("part", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id")


def _tile_links(tiles: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Links found in the tiles (part, low, high, doc_id), whose texts come from ``rows``."""
    tiles = saved(tiles, "tiles")
    # Most texts are in no tile.  A table of at most ``CELLS`` numbers keeps them out of the shuffle.
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).alias("cell")
    texts = rows.select("*", cell).join(F.broadcast(tiles.select(cell).distinct()), "cell", "left_semi").drop("cell")
    texts = texts.join(tiles.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    links = tiles.join(texts, "doc_id").groupBy("part", "low", "high").applyInArrow(_compared(words, percent), "src long, dst long")
    return saved(links, "links")


def jaccard_groups(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents that links of at least ``percent`` per cent Jaccard similarity connect.

    Returns ``doc_id, n_shingles, component_id`` for every row, where
    ``component_id`` is the smallest id of its group.  A null text and one
    without words have no shingles and are linked with nothing.  Repeated rows
    come back repeated.  An empty table gives an empty result.  Only the two
    named columns are read.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = saved(rows.mapInArrow(_sketched(words, percent), SKETCHES), "sketches")
    classes = saved(
        sketches.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first_id")), "classes"
    )
    firsts = classes.select(F.col("first_id").alias("doc_id"), "n_shingles").distinct()
    keys = sketches.select("doc_id", "keys").join(firsts, "doc_id", "left_semi").mapInArrow(_keyed, "key long, id long, link long")
    near = keys.repartition("key").sortWithinPartitions("key", "id").mapInArrow(_joined, "src long, dst long")
    partners = components(near)
    members = saved(partners.select(F.col("node").alias("doc_id"), "component").join(firsts, "doc_id"), "members")
    links = _tile_links(_own_blocks(members, percent), rows, words, percent)
    groups = components(links)
    large = saved(members.join(_sizes(members, "component").where("blocks > 1"), "component", "left_semi"), "large")
    if not large.isEmpty():
        for chosen in (_envoys, _in_bands(percent)):
            grouped = large.join(groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group")), "doc_id", "left")
            grouped = grouped.withColumn("group", F.coalesce("group", "doc_id"))
            links = links.union(_tile_links(_between_groups(saved(chosen(grouped), "grouped")), rows, words, percent))
            groups = components(links)
    grouped = classes.join(groups, classes.first_id == groups.node, "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "first_id").alias("group_id")
    )
    return sketches.drop("keys").join(grouped, ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("group_id", "doc_id").alias("component_id")
    )
