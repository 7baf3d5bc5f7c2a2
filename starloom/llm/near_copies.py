"""Near copies by n-gram Jaccard similarity, exactly.

A text's set holds the hashes of its distinct word n-grams; two texts link when
``100 * common >= percent * united``.  Three steps leave no link out:

1. In hash order, two linked sets share a known number of their lowest hashes
   (prefix filter).  Sets that share too few with all others are done.
2. What is left meets in tiles: groups of candidates of similar size.  In a
   tile, the parity bits of hashed bitmap signatures bound every pair's overlap
   from above.
3. The sorted hash arrays of the pairs that pass are intersected, unless other
   links have connected the two already.

A group too large for one tile is grouped again by the rarest n-grams of its
whole sets, so that a passage in many texts does not hold it together.  What
stays large is first compared with a few of its own members; sets that these
already connect are not compared with each other again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.components import KEYED, KEYED_ROWS, connected_components, keyed_batches, rows_with_shared_keys
from starloom.llm.storage import stored
from starloom.llm.textbuf import LOWER, mix, slices, span_hashes, words
from starloom.operators.joins import lookup_side

PERCENT = 80
WORDS = 5
# Rows and n-grams of one tile's side, on average; a tile compares them with as many others.
TILE = 1024
TILE_GRAMS = 1 << 21
# Members of a large group, per size band, that all its sets are compared with first.
PIVOTS = 64
FILTER_BITS = 22


def shingle_sets(column: pa.Array, n: int = WORDS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, hashes, bounds)`` per slice: each text's distinct
    n-gram hashes in ascending order.  A text with fewer words has one, of the
    whole sequence; one without words has none."""
    for first, end, data, offsets in slices(column):
        starts, ends, bounds = words(data, offsets)
        hashes = span_hashes(LOWER[data], starts, ends)
        count = np.diff(bounds)
        size = np.where(count >= n, count - n + 1, np.minimum(count, 1))
        row = np.repeat(np.arange(end - first), size)
        begin = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + bounds[:-1][row]
        reach = np.minimum(count, n)[row]
        grams = np.zeros(len(row), np.uint64)
        padded = np.append(hashes, np.zeros(n, np.uint64))
        for k in range(n):
            grams = mix(grams + np.where(k < reach, padded[np.minimum(begin + k, len(hashes))], np.uint64(k)))
        order = np.lexsort((grams, row))
        grams, row = grams[order], row[order]
        fresh = np.ones(len(row), bool)
        fresh[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
        grams, row = grams[fresh], row[fresh]
        yield first, end, grams, np.searchsorted(row, np.arange(end - first + 1))


def set_ids(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit id per set; equal sets have equal ids."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def _least_common(n, percent: int = PERCENT):
    """Fewest n-grams that a set of ``n`` shares with any set it links to."""
    return -(-n * percent // 100)


def _extra(n):
    """By how many hashes the prefix is longer than a prefix filter needs; as
    many are then common to the prefixes of two linked sets of this size."""
    return np.maximum(1, n // 8)


def _prefixes(batches) -> Iterator[pa.RecordBatch]:
    def parts():
        met: set[int] = set()
        for b in batches:
            for _, _, grams, bounds in shingle_sets(b.column(0)):
                n, ids = np.diff(bounds), set_ids(grams, bounds)
                new = n > 0
                for i in np.flatnonzero(new):  # equal sets stand for each other
                    new[i] = ids[i] not in met
                    met.add(ids[i])
                if len(met) > 100_000:
                    met.clear()
                size = np.where(new, n - _least_common(n) + _extra(n), 0)
                row = np.repeat(np.arange(len(n)), size)
                at = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + bounds[:-1][row]
                yield grams[at], ids[row], n[row]

    return keyed_batches(parts())


def _least_shared():
    """``_least_common`` of the column ``info``."""
    return F.ceil(F.col("info") * PERCENT / 100)


def _rarest(rows: DataFrame, often: DataFrame, need) -> DataFrame:
    """``key`` and ``node`` of each node's rarest shared keys: all but ``need - 1`` of them.

    ``often`` has how many rows a shared key (``of``) has.  A node has a key only
    once, so no key has more rows than there are nodes, and one join suits all keys."""
    own = Window.partitionBy("node")
    ranked = rows.join(often, F.col("key") == F.col("of")).withColumns({
        "r": F.row_number().over(own.orderBy("often", "key")), "c": F.count("*").over(own)})
    return ranked.where(F.col("r") <= F.col("c") - need + 1).select("key", "node")


def _grouped(rows: DataFrame, need) -> DataFrame:
    """``node`` and ``root``: nodes grouped so that any two with ``need`` common keys share a root.

    ``rows`` has ``key``, ``node`` and ``info``.  Its rarest shared keys are all
    that a node needs to meet such partners."""
    often = rows.groupBy(F.col("key").alias("of")).agg(F.count("*").alias("often")).where("often > 1")
    rare = stored(_rarest(rows, often, need), "near-rare")
    heads = rare.groupBy(F.col("key").alias("of")).agg(F.min("node").alias("b"))
    edges = rare.join(heads, F.col("key") == F.col("of"))
    return connected_components(edges.select(F.col("node").alias("a"), "b"))


def _candidates(docs: DataFrame, text: str) -> DataFrame:
    """``node`` and ``root``: set ids grouped so that linked sets share a root."""
    rows = stored(rows_with_shared_keys(docs.select(text).mapInArrow(_prefixes, KEYED)), "near-keys")
    need = F.greatest(F.lit(1), F.floor(_least_shared() / 8))
    few = rows.groupBy("node").agg(F.count("*").alias("c"), F.first("info").alias("info")).where(F.col("c") >= need)
    return _grouped(rows.join(few.select("node"), "node"), need)


def _membership(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has the bit of every ``node``; others may hit it by chance."""
    bits = ids.select(F.expr(f"int(node & {(1 << FILTER_BITS) - 1})").alias("bit")).distinct().toArrow()
    out = np.zeros(1 << FILTER_BITS, bool)
    out[bits["bit"].to_numpy()] = True
    return np.packbits(out)


def _tile_links(sides: np.ndarray, nodes: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links of a tile that connect its rows as all its links would.

    ``sides`` is 0 or 1; when both occur, only pairs across are compared."""
    n = np.array([len(s) for s in sets])
    width = 1 << int(np.clip(int(n.max()).bit_length() + 1, 9, 14))
    signatures = np.zeros((len(sets), width // 64), np.uint64)
    for i, s in enumerate(sets):
        odd = np.bincount((s >> np.uint64(20)).astype(np.int64) & (width - 1), minlength=width) & 1
        signatures[i] = np.packbits(odd.astype(bool)).view(np.uint64)
    left = np.flatnonzero(sides == 0)
    right = np.flatnonzero(sides == 1)
    across = len(left) > 0 and len(right) > 0
    pairs = []
    for i in left if across else range(len(sets)):
        others = right if across else np.arange(i + 1, len(sets))
        # Each n-gram that only one set has flips one bit.
        apart = np.bitwise_count(signatures[others] ^ signatures[i]).sum(1, dtype=np.int64)
        both = n[others] + n[i]
        ok = (100 + PERCENT) * (both - apart) >= 2 * PERCENT * both
        pairs += zip(apart[ok].tolist(), [int(i)] * int(ok.sum()), others[ok].tolist())
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links = []
    for _, i, j in sorted(pairs):
        a, b = find(i), find(j)
        if a == b:
            continue
        common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        if 100 * common >= PERCENT * (n[i] + n[j] - common):
            root[a] = b
            links.append((int(nodes[i]), int(nodes[j])))
    return links


def _links(batches) -> Iterator[pa.RecordBatch]:
    held, current = [], None

    def found() -> pa.RecordBatch:
        sides, nodes, sets = zip(*held)
        links = _tile_links(np.array(sides), np.array(nodes), [np.frombuffer(s, np.uint64) for s in sets]) if len(held) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    for b in batches:
        tiles = b.column("tile").to_pylist()
        for tile, *row in zip(tiles, *(b.column(c).to_pylist() for c in ("side", "node", "grams"))):
            if tile != current and held:
                yield found()
                held = []
            current = tile
            held.append(row)
    if held:
        yield found()


def _each_gram(batches) -> Iterator[pa.RecordBatch]:
    """One row per n-gram of every set."""
    for b in batches:
        node, n = (b.column(c).to_numpy() for c in ("node", "n"))
        cuts = np.flatnonzero(np.diff(np.cumsum(n) // KEYED_ROWS, prepend=-1))
        for first, end in zip(cuts, np.append(cuts[1:], len(n))):
            grams = np.frombuffer(b"".join(b.column("grams").slice(first, end - first).to_pylist()), np.int64)
            size = n[first:end]
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams), pa.array(np.repeat(node[first:end], size)), pa.array(np.repeat(size, size))], ["key", "node", "info"])


def _members(groups: DataFrame) -> DataFrame:
    """``groups`` with a row for each root too."""
    return groups.union(groups.select(F.col("root").alias("node"), "root").distinct())


def _band():
    """Number of the size band: a band reaches from a size to 100/80 of it, so
    links stay within a band or join two neighbours."""
    return F.floor(F.log(F.col("n")) / float(np.log(100 / PERCENT))).cast("int")


def _blocks(of):
    """How many blocks the rows of a group that meet ``of`` are dealt into."""
    return F.ceil(F.greatest(F.count_if(of) / TILE, F.coalesce(F.sum(F.when(of, F.col("n"))), F.lit(0)) / TILE_GRAMS)).cast("int")


def _pivot_tiles(sets: DataFrame) -> DataFrame:
    """Each set in one tile, with some members of its group from its own size band and the one below."""
    sets = sets.withColumn("band", _band())
    blocks = sets.groupBy("root", "band").agg(_blocks(F.lit(True)).alias("own"))
    above = blocks.select("root", (F.col("band") - 1).alias("band"), F.col("own").alias("up"))
    sets = sets.join(blocks, ["root", "band"]).join(above, ["root", "band"], "left")
    every = lambda count, band: F.transform(F.sequence(F.lit(1), count), lambda k: F.struct(band.alias("band"), (k - 1).alias("block")))
    mine = F.array(F.struct(F.col("band"), F.pmod("node", "own").cast("int").alias("block")))
    pivot = F.pmod(F.xxhash64("node"), F.col("own") * max(1, TILE // PIVOTS)) == 0
    also = F.when(F.col("up") > 0, F.concat(every(F.col("own"), F.col("band")), every(F.col("up"), F.col("band") + 1)))
    tiles = F.when(pivot, F.array_union(mine, F.coalesce(also, every(F.col("own"), F.col("band"))))).otherwise(mine)
    rows = sets.select("root", "node", "grams", F.explode(tiles).alias("t"))
    return rows.select(F.concat_ws(":", "root", "t.band", "t.block").alias("tile"), F.lit(0).alias("side"), "node", "grams")


def _tiles(sets: DataFrame) -> DataFrame:
    """Deal the sets of each candidate group (``root``) into tiles.

    A large size band is cut into blocks; each pair of blocks that may hold
    links is one tile.  Sets that are ``settled`` are connected with each other
    already: they have blocks of their own, which don't meet."""
    sets = sets.withColumn("band", _band())
    blocks = stored(sets.groupBy("root", "band").agg(_blocks(~F.col("settled")).alias("open"), _blocks(F.col("settled")).alias("closed")), "near-blocks")
    for name, shift in (("own", 0), ("up", 1), ("down", -1)):
        side = blocks.select("root", (F.col("band") - shift).alias("band"), F.struct("open", "closed").alias(name))
        sets = sets.join(side, ["root", "band"], "left")
    mine = F.when(F.col("settled"), F.col("own.open") + F.pmod("node", F.greatest("own.closed", F.lit(1)))).otherwise(
        F.pmod("node", F.greatest("own.open", F.lit(1)))).cast("int")
    tile = lambda low, a, b, side: F.struct(F.lit(low).alias("step"), a.alias("i"), b.alias("j"), side.cast("int").alias("side"))

    def some(name, f):
        count = F.col(f"{name}.open") + F.when(F.col("settled"), 0).otherwise(F.col(f"{name}.closed"))
        each = F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1)), F.lit(1)), lambda k: f(k - 1))
        return F.when(count > 0, each).otherwise(F.array().cast("array<struct<step:int,i:int,j:int,side:int>>"))

    all_tiles = F.concat(
        some("own", lambda k: tile(0, F.least(k, mine), F.greatest(k, mine), mine > k)),
        some("up", lambda k: tile(1, mine, k, F.lit(0))),
        some("down", lambda k: tile(-1, k, mine, F.lit(1))))
    rows = sets.select("root", "band", "node", "grams", F.explode(all_tiles).alias("t"))
    low = F.when(F.col("t.step") == -1, F.col("band") - 1).otherwise(F.col("band"))
    name = F.concat_ws(":", "root", low, F.col("t.step") != 0, F.col("t.i"), F.col("t.j"))
    return rows.select(name.alias("tile"), F.col("t.side").alias("side"), "node", "grams")


def _compared(tiles: DataFrame) -> DataFrame:
    """The links found in each tile."""
    return stored(tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(_links, "a long, b long"), "near-links")


def _links_of_groups(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links that connect ``sets`` (``node``, ``n``, ``grams``) as all their links would."""
    crowded = groups.groupBy("root").agg(F.count("*").alias("c")).where(F.col("c") >= TILE).select("root")
    named = sets.join(_members(groups), "node").withColumn("settled", F.lit(False))
    if crowded.isEmpty():
        return _compared(_tiles(named))
    crowded = lookup_side(stored(crowded, "near-crowded"))
    large = stored(named.join(crowded, "root", "left_semi").select("node", "n", "grams"), "near-crowds")
    again = _grouped(large.mapInArrow(_each_gram, "key long, node long, info long"), _least_shared())
    large = stored(large.join(_members(again), "node"), "near-regrouped")
    first = _compared(_pivot_tiles(large))
    joined = connected_components(first).select("node", F.col("root").alias("joined"))
    large = large.join(joined, "node", "left").withColumn("joined", F.coalesce("joined", "node"))
    most = large.groupBy("root", "joined").agg(F.count("*").alias("c")).groupBy("root").agg(F.max_by("joined", F.struct("c", "joined")).alias("most"))
    large = large.join(stored(most, "near-most"), "root").withColumn("settled", F.col("joined") == F.col("most"))
    columns = ["root", "node", "n", "grams", "settled"]
    rest = named.join(crowded, "root", "left_anti").select(columns).union(large.select(columns))
    return first.union(_compared(_tiles(rest)))


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest key that links reach, the row's own
    included.  A null text or one without words has no n-grams and no links.
    Equal sets link at once; groups of any size are compared in bounded tiles.
    """
    groups = stored(_candidates(docs, text), "near-groups")
    member = _membership(_members(groups))

    def describe(batches) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(member).astype(bool)
        for b in batches:
            for first, end, grams, bounds in shingle_sets(b.column(1)):
                ids, n = set_ids(grams, bounds), np.diff(bounds)
                hit = wanted[(ids & np.uint64(len(wanted) - 1)).astype(np.int64)] & (n > 0)
                sets = [grams[bounds[i] : bounds[i + 1]].tobytes() if hit[i] else None for i in range(end - first)]
                yield pa.RecordBatch.from_arrays([
                    b.column(0).slice(first, end - first).cast(pa.int64()), pa.array(n, pa.int64()),
                    pa.array(ids.view(np.int64)), pa.array(sets, pa.binary())], ["key", "n", "node", "grams"])

    rows = stored(docs.select(key, text).mapInArrow(describe, "key long, n long, node long, grams binary"), "near-sets")
    sets = rows.where("grams is not null").dropDuplicates(["node"]).select("node", "n", "grams")
    roots = connected_components(_links_of_groups(sets, groups))
    rows = rows.select("key", "n", "node").join(lookup_side(roots), "node", "left")
    rows = rows.withColumn("group", F.when(F.col("n") > 0, F.coalesce("root", "node")))
    least = rows.where("group is not null").groupBy(F.col("group").alias("g")).agg(F.min("key").alias("least"), F.count("*").alias("c")).where("c > 1")
    out = rows.join(least, F.col("group") == F.col("g"), "left")
    return out.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("least", "key").alias("component_id"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows that link to a row of smaller ``key``, directly
    or through others.  Rows with a null key stay."""
    copies = stored(near_copies(docs, key, text).where(F.col("component_id") < F.col(key)).select(F.col(key).alias("_c")).distinct(), "near-drop")
    return docs.join(lookup_side(copies), F.col(key) == F.col("_c"), "left_anti")
