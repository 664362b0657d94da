"""Groups of similar sets: candidate keys, size-banded tiles, bitmap bounds, exact overlap.

Two sets are similar when 100 * |A ∩ B| >= percent * |A ∪ B|. Items come with a few keys of
which similar sets share at least one; how the keys arise is up to the caller. The search

1. puts the items of each key into tiles, sorted by size,
2. compares bitmaps of similar sizes within a tile; counting their bits bounds the overlap from above, so no
   similar pair is lost, and few others are left,
3. joins what is left into loose groups, each of which holds whole groups of similar items,
4. reads the texts of the loose groups' members and intersects their sorted sets exactly.

A key that many items share is common text, such as a licence. Where similar items have most of
their keys in common, such a key only brings items together half of whose keys are common:
others, when similar, share rarer keys too. Tiles and groups
too large for a task are cut into blocks, and every pair of blocks is compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatefold.llm.components import components
from estatefold.llm.text import SLICE_BYTES
from estatefold.llm.workspace import Workspace

COMMON_KEY = 50
"""A key of more items than this counts as common."""
TILE_ITEMS = 4000
"""Items of a block of a tile."""
BLOCK_ELEMENTS = 2_000_000
"""Set elements of a block of a loose group."""
PAIR_WORDS = 1 << 17
"""64-bit words of bitmaps compared at once: they stay in the processor's cache."""


def bitmap_width(size: int) -> int:
    """Bits for a set: a power of two, four to eight times the set's size."""
    return max(64, 1 << (4 * size - 1).bit_length())


def bitmap_places(elements: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
    """The bit that each element sets in a bitmap of so many bits."""
    return ((elements >> np.uint64(24)) & np.asarray(widths - 1, np.uint64)).astype(np.int64)


def bitmap(elements: np.ndarray, width: int) -> bytes:
    """Hash a set of 64-bit hashes onto ``width`` bits."""
    bits = np.zeros(width, bool)
    bits[bitmap_places(elements, width)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """The number of common elements of two sorted arrays without repeats."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))


class Tile:
    """Items to compare with each other; with ``sets`` exactly, else by the bounds alone."""

    def __init__(self, percent: int, sizes: list[int], bitmaps: list[bytes], sets: list[np.ndarray] | None = None):
        self.percent, self.sizes, self.sets = percent, sizes, sets
        self.widths = [8 * len(b) for b in bitmaps]
        full = [int.from_bytes(b, "little") for b in bitmaps]
        low = min(self.widths)
        folded = []
        for bits, width in zip(full, self.widths, strict=True):
            while width > low:
                width //= 2
                bits = (bits >> width) | (bits & ((1 << width) - 1))
            folded.append(bits)
        self.full = list(zip(full, [b.bit_count() for b in full], strict=True))
        self.folded = list(zip(folded, [b.bit_count() for b in folded], strict=True))

    def similar(self, x: int, others: list[int]) -> list[int]:
        """Those of the other items that are, or by the bounds may be, similar to item x."""
        percent, sizes, widths, sets = self.percent, self.sizes, self.widths, self.sets
        size, width, found = sizes[x], widths[x], []
        for y in others:
            other = sizes[y]
            if 100 * min(size, other) < percent * max(size, other):
                continue
            bits = self.full if widths[y] == width else self.folded
            (a, ones_a), (b, ones_b) = bits[x], bits[y]
            both = (a & b).bit_count()
            most = min(size - ones_a, other - ones_b) + both
            if 100 * most < percent * (size + other - most):
                continue
            if sets is not None:
                common = overlap(sets[x], sets[y])
                if 100 * common < percent * (size + other - common):
                    continue
            found.append(y)
        return found

    def forest(self) -> Iterator[tuple[int, int]]:
        """Pairs that join exactly the items which chains of similar items connect."""
        left = list(range(len(self.sizes)))
        while left:
            reached = [left.pop()]
            for x in reached:
                if not left:
                    break
                found = self.similar(x, left)
                if found:
                    yield from ((x, y) for y in found)
                    reached += found
                    gone = set(found)
                    left = [y for y in left if y not in gone]


def _edges(ids: list[int], pairs: Iterator[tuple[int, int]]) -> tuple[list[int], list[int]]:
    found = [(ids[x], ids[y]) for x, y in pairs]
    return [u for u, _ in found], [v for _, v in found]


def _edge_batch(u: list[int] | np.ndarray, v: list[int] | np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])


def _join(roots: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The root of every item, once items x and y are joined pair by pair."""
    while len(x):
        a, b = roots[x], roots[y]
        apart = a != b
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, above := roots[roots]):
            roots = above
    return roots


def loose_pairs(percent: int, tiles: np.ndarray, sizes: np.ndarray, bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect all items of equal tiles which, by the bounds of their bitmaps, may be similar.

    Items come sorted by tile and size. Each is compared with the next one, the one after it and
    so on, for all items at once, as far as sizes allow; items that are connected are not compared.
    """
    offsets = np.frombuffer(bitmaps.buffers()[1], np.int64, len(bitmaps) + 1, 8 * bitmaps.offset)
    data = np.frombuffer(bitmaps.buffers()[2], np.uint64)
    widths = np.diff(offsets) // 8
    roots = np.arange(len(tiles))
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero((widths == width) | (widths == 2 * width))
        wide = widths[rows] > width
        bits = np.empty((len(rows), width), np.uint64)
        bits[~wide] = data[(offsets[rows[~wide]] // 8)[:, None] + np.arange(width)]
        halves = data[(offsets[rows[wide]] // 8)[:, None] + np.arange(2 * width)]
        bits[wide] = halves[:, :width] | halves[:, width:]
        tile, size = tiles[rows], sizes[rows]
        hidden = size - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        x, step, new_x, new_y = np.flatnonzero(~wide), 0, [], []
        while True:
            step += 1
            x = x[x + step < len(rows)]
            x = x[(tile[x] == tile[x + step]) & (100 * size[x] >= percent * size[x + step])]
            if not len(x):
                break
            apart = x[roots[rows[x]] != roots[rows[x + step]]]
            for part in np.array_split(apart, len(apart) * width // PAIR_WORDS + 1):
                other = part + step
                most = np.minimum(hidden[part], hidden[other]) + np.bitwise_count(bits[part] & bits[other]).sum(axis=1, dtype=np.int64)
                near = 100 * most >= percent * (size[part] + size[other] - most)
                new_x.append(rows[part[near]])
                new_y.append(rows[other[near]])
            if step & (step - 1) == 0 or step % 32 == 0:
                roots = _join(roots, np.concatenate(new_x), np.concatenate(new_y))
                new_x, new_y = [], []
        if new_x:
            roots = _join(roots, np.concatenate(new_x), np.concatenate(new_y))
    linked = np.flatnonzero(roots != np.arange(len(roots)))
    return linked, roots[linked]


def _by_tile(compare: Callable[[pa.Table], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``compare`` to whole tiles, many at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by tile; the last tile of a batch may go on in the next."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            tiles = batch.column("tile").to_numpy()
            last = int(np.searchsorted(tiles, tiles[-1]))
            if held and held[0].column("tile")[0].as_py() == tiles[-1]:
                held.append(batch)
                continue
            if held or last:
                yield compare(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = [batch.slice(last)]
        if held:
            yield compare(pa.Table.from_batches(held))

    return run


def _loose_edges(percent: int) -> Callable[[pa.Table], pa.RecordBatch]:
    def compare(rows: pa.Table) -> pa.RecordBatch:
        ids, tiles, sizes = (rows.column(c).to_numpy() for c in ("id", "tile", "size"))
        x, y = loose_pairs(percent, tiles, sizes, rows.column("bits").cast(pa.large_binary()).combine_chunks())
        return _edge_batch(ids[x], ids[y])

    return compare


def _exact_edges(percent: int, sets_of: Callable[[pa.Array], list[np.ndarray]]) -> Callable[[pa.Table], pa.RecordBatch]:
    def compare(rows: pa.Table) -> pa.RecordBatch:
        tiles, ids = rows.column("tile").to_numpy(), rows.column("id").to_numpy()
        once = np.append(True, (tiles[1:] != tiles[:-1]) | (ids[1:] != ids[:-1]))  # several tasks may have read a text
        rows, tiles, ids = rows.filter(pa.array(once)), tiles[once], ids[once].tolist()
        cuts = np.append(np.flatnonzero(np.append(True, tiles[1:] != tiles[:-1])), len(tiles))
        upto = np.append(0, np.cumsum(pc.binary_length(rows.column("text")).to_numpy()))[cuts]
        u, v, first = [], [], 0
        while first < len(cuts) - 1:
            last = max(int(np.searchsorted(upto, upto[first] + SLICE_BYTES, "right")) - 1, first + 1)
            start = int(cuts[first])
            sets = sets_of(rows.column("text").slice(start, int(cuts[last]) - start))
            for a, b in zip(cuts[first:last].tolist(), cuts[first + 1:last + 1].tolist(), strict=True):
                if b - a > 1:
                    own = sets[a - start:b - start]
                    sizes = [len(s) for s in own]
                    width = bitmap_width(max(sizes))
                    more_u, more_v = _edges(ids[a:b], Tile(percent, sizes, [bitmap(s, width) for s in own], own).forest())
                    u += more_u
                    v += more_v
            first = last
        return _edge_batch(u, v)

    return compare


def _block_pairs(blocks: Column) -> Column:
    """Every pair of blocks that an item takes part in, when its group is cut into so many."""
    own = F.pmod(F.xxhash64("id"), blocks)
    return F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.struct(F.least(i, own), F.greatest(i, own)))


def _loose_pairs(items: DataFrame, percent: int, work: Workspace, mostly_shared: bool) -> DataFrame:
    """Pairs (u, v) that join items which share a key and, by the bounds, may be similar."""
    if not mostly_shared:
        return _pairs_of_posts(items, percent, work)
    posts = items.select("id", F.explode("keys").alias("key"))
    holders = posts.groupBy("key").agg(F.count(F.lit(1)).alias("holders"), F.min("id").alias("least"), F.max("id").alias("most"))
    shared = work.write(holders.where("least < most").select("key", "holders"), "shared-keys")
    of_item = posts.join(shared, "key").groupBy("id").agg(F.collect_set(F.struct("key", "holders")).alias("shared"))
    common = F.size(F.filter("shared", lambda k: k["holders"] > COMMON_KEY))
    rare = F.filter("shared", lambda k: k["holders"] <= COMMON_KEY)
    useful = F.when(2 * common >= F.size("keys"), F.col("shared")).otherwise(rare)
    found = items.join(of_item, "id").select("id", "size", "bits", F.explode(useful).alias("post"))
    pairs = _compared(found.select("id", "size", "bits", "post.*"), percent, work)
    work.drop(shared)
    return pairs


def _pairs_of_posts(items: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """``_loose_pairs`` over all shared keys. ``items`` may name the ``task`` that met an item, else each comes once."""
    copy = ["id", "task"] if "task" in items.columns else ["id"]
    of_key = Window.partitionBy("key")
    posts = items.select(*copy, F.explode("keys").alias("key")).select(
        "*", F.count(F.lit(1)).over(of_key).alias("holders"), F.min("id").over(of_key).alias("least"), F.max("id").over(of_key).alias("most")
    )
    shared = posts.where("least < most").select(*copy, "key", "holders")
    return _compared(shared.join(items.select(*copy, "size", "bits"), copy), percent, work)


def _compared(posts: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """The loose pairs among the items of each key: id, size, bits, key and its number of holders."""
    tiles = (
        posts.withColumn("pair", F.explode(_block_pairs(F.ceil(F.col("holders") / TILE_ITEMS).cast("int"))))
        .select(F.xxhash64("key", "pair").alias("tile"), "id", "size", "bits")
        .repartition("tile").sortWithinPartitions("tile", "size")
    )
    return work.write(tiles.mapInArrow(_by_tile(_loose_edges(percent)), "u long, v long"), "loose-pairs")


def similar_groups(
    items: DataFrame,
    texts: DataFrame,
    sets_of: Callable[[pa.Array], list[np.ndarray]],
    percent: int,
    work: Workspace,
    mostly_shared: bool = True,
    keys_at_once: int | None = None,
) -> DataFrame:
    """Label items that chains of similar items connect.

    ``items`` has id long, size long (of the set), keys array<long> without repeats and
    bits binary (see ``bitmap``), and may repeat an item; ``texts`` has id and text, from which ``sets_of`` makes the
    sorted sets again. ``mostly_shared`` says that similar items share more than half of their
    keys, which spares comparisons over common ones. With ``keys_at_once`` the keys are searched
    in steps of so many, which takes less disk space at a time. Items without keys are similar to none. Returns (node, component), the
    smallest id of each group, for the items that are similar to at least one other.
    """
    steps = [items]
    if keys_at_once:
        most = items.agg(F.coalesce(F.max(F.size("keys")), F.lit(0))).first()[0]
        steps = [
            items.withColumn("keys", F.slice("keys", first, keys_at_once)) for first in range(1, max(most, 1) + 1, keys_at_once)
        ]
    found = [_loose_pairs(step, percent, work, mostly_shared) for step in steps]
    loose = components(reduce(DataFrame.unionByName, found), work)

    sizes = items.select(F.col("id").alias("node"), "size")
    blocks = loose.join(sizes, "node").groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_ELEMENTS).cast("int").alias("blocks"))
    members = (
        loose.join(blocks, "component").withColumnRenamed("node", "id").join(texts, "id")
        .withColumn("pair", F.explode(_block_pairs(F.col("blocks"))))
        .select(F.xxhash64("component", "pair").alias("tile"), "id", "text")
        .repartition("tile").sortWithinPartitions("tile", "id")
    )
    edges = members.mapInArrow(_by_tile(_exact_edges(percent, sets_of)), "u long, v long")
    exact = components(edges, work)
    work.drop(loose, *found)
    return exact
