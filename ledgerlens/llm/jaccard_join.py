"""Exact set-similarity join of documents on their word shingles.

Shingles are put in one global order, rare ones first. Two sets that are similar
enough must then share a shingle among their first few, so only those prefixes are
joined. Length, positional and suffix filters discard most candidates, and each
remaining pair is verified once on its full sets.

Frequencies come from counting all documents into a fixed number of buckets: any
order gives exact results, and buckets are enough to push common passages back.
Equal sets are one entry of the join. Inside the list of documents that share a
shingle, neighbours by size are compared first; only lists that still hold several
components afterwards are compared pair by pair, and only across components. Long lists
are dealt out in pairs of blocks, and a bitmap of each set tells most pairs apart inside
the task. A first pass links each set with the closest one of another component, so that
few pairs are left for the second, which passes on all that may still link.

The prefixes of all documents are the largest thing that is shuffled. They go in turns, each
with its own share of the shingles, so that disks hold one share at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.shingles import shingle_set
from ledgerlens.runtime import broadcast_if_small, freeze, release

PERCENT = 75
FREQUENCY_BUCKETS = 1 << 18
SUFFIX_CELLS = 32
#: 64-bit words of a set's bitmap. It tells sets of up to about as many shingles as bits apart.
BITMAP_WORDS = 16
#: Entries of one shingle's list that are compared with as many others in one group.
BLOCK = 2_000
#: Pairs whose bitmaps are compared at once.
PAIRS_AT_ONCE = 200_000
#: Sets a task remembers in order not to repeat the prefix of an equal set.
REMEMBERED = 500_000
#: Shares of the prefix shingles that are shuffled one after another. Texts are read once for each.
TURNS = 2


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(20)).astype(np.int64) % FREQUENCY_BUCKETS


def _set_key(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _bitmap(shingles: np.ndarray, words: int = BITMAP_WORDS) -> np.ndarray:
    """One bit per hash value, flipped by each shingle that falls on it."""
    flips = np.bincount((shingles & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _wide_bitmap(shingles: np.ndarray) -> np.ndarray | None:
    """For large sets, a bitmap of at least two bits a shingle; its length in words is a power of two."""
    words = 1 << (max(1, len(shingles) // 32) - 1).bit_length()
    return _bitmap(shingles, words) if words > BITMAP_WORDS else None


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        yield doc, shingle_set(text.as_py())


def _measure(batches):
    """Per row its doc_id, set size, key and bitmap; then one row with the task's filled frequency buckets."""
    counts = np.zeros(FREQUENCY_BUCKETS, np.int64)
    for batch in batches:
        sizes, keys, bits, wide, filled = [], [], [], [], [np.empty(0, np.int64)]
        for _, s in _rows(batch):
            sizes.append(len(s))
            keys.append(_set_key(s))
            bits.append(_bitmap(s))
            wide.append(_wide_bitmap(s))
            filled.append(_bucket(s))
        counts += np.bincount(np.concatenate(filled), minlength=FREQUENCY_BUCKETS)
        yield _measured(batch.column(0), sizes, keys, bits, wide, pa.nulls(len(sizes), pa.binary()))
    yield _measured(pa.nulls(1, pa.int64()), [None], [None], [None], [None], pa.array([zlib.compress(counts.tobytes(), 1)]))


def _measured(docs: pa.Array, sizes, keys, bits, wide, counts: pa.Array) -> pa.RecordBatch:
    bitmaps = [pa.array(b, pa.list_(pa.int64())) for b in (bits, wide)]
    columns = [docs, pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), *bitmaps, counts]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "key", "bits", "wide", "counts"])


def _summed(batches):
    total = np.zeros(FREQUENCY_BUCKETS, np.int64)
    for batch in batches:
        for counts in batch.column(0):
            total += np.frombuffer(zlib.decompress(counts.as_py()), np.int64)
    yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(total.tobytes(), 1)])], ["counts"])


def _frequencies(measured: DataFrame) -> np.ndarray:
    """Shingles per bucket over all tasks, added up on the cluster first."""
    parts = measured.where("counts IS NOT NULL").select("counts").mapInArrow(_summed, "counts binary")
    few = parts.repartition(4).mapInArrow(_summed, "counts binary").collect()
    return sum(np.frombuffer(zlib.decompress(r.counts), np.int64) for r in few)


def _prefixes(percent: int, frequency: np.ndarray, turn: int):
    """The entries of each set's prefix whose shingles belong to this turn."""

    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            parts = []
            for _, s in _rows(batch):
                key = _set_key(s)
                if not len(s) or key in seen:
                    continue
                if len(seen) < REMEMBERED:
                    seen.add(key)
                n = len(s)
                keep = n - -(-percent * n // 100) + 1
                rank = frequency[_bucket(s)]
                first = s[np.lexsort((s, rank))[:keep]]
                pos = np.flatnonzero(first % np.uint64(TURNS) == turn)
                parts.append((first[pos].view(np.int64), np.full(len(pos), key), np.full(len(pos), n, np.int32), pos.astype(np.int32)))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], ["shingle", "key", "n", "pos"])

    return run


def _sets(batches):
    seen: set[int] = set()
    for batch in batches:
        keys, sets, cells = [], [], []
        for _, s in _rows(batch):
            if (key := _set_key(s)) in seen:  # rows without a doc_id or with the same one
                continue
            seen.add(key)
            keys.append(key)
            sets.append(s.view(np.int64))
            cells.append(np.bincount((s >> np.uint64(59)).astype(np.int64), minlength=SUFFIX_CELLS).astype(np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sets, pa.list_(pa.int64())), pa.array(cells, pa.list_(pa.int32()))], ["key", "shingles", "cells"])


def _shared(prefixes: DataFrame) -> DataFrame:
    """Entries whose shingle is in several sets, each with the entry ``before`` it by size."""
    listed = Window.partitionBy("shingle").orderBy("n", "key")
    before = F.lag(F.struct("key", "n", "pos")).over(listed)
    entries = prefixes.select("*", before.alias("before"), F.lead("key").over(listed).alias("after"))
    entries = entries.where("before is not null or after is not null").drop("after")
    return entries.where("before.key is null or before.key <> key")


def _may_link(percent: int):
    """Length and positional filters for entries (n1, pos1) and (n2, pos2) of one shared shingle."""
    need = f"ceil({percent}D * (n1 + n2) / {100 + percent})"
    return F.expr(
        f"100L * least(n1, n2) >= {percent}L * greatest(n1, n2) AND "
        f"least(pos1, pos2) + 1 + least(n1 - pos1, n2 - pos2) - 1 >= {need} - 1e-6"
    )


def _across(g: dict[str, np.ndarray], percent: int, closest: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of pairs of different components in one group that pass all filters.

    Each bit that differs between two bitmaps stands for a shingle that only one set has.
    With ``closest``, a set is paired only with the one whose bitmap is closest to its own.
    """
    key, n, pos, component, bits = g["key"], g["n"].astype(np.int64), g["pos"], g["component"], g["bits"]
    step = max(1, PAIRS_AT_ONCE // len(key))
    for at in range(0, len(key), step):
        i = np.arange(at, min(at + step, len(key)))[:, None]
        overlap = np.minimum(pos[i], pos) + np.minimum(n[i] - pos[i], n - pos)
        may = (component[i] != component) & (g["block"][i] == g["other"]) & (g["other"][i] == g["block"])
        may &= (100 + percent) * overlap >= percent * (n[i] + n)
        may &= 100 * np.minimum(n[i], n) >= percent * np.maximum(n[i], n)
        if not closest:
            may &= key[i] < key
        x, y = np.nonzero(may)
        x += at
        differ = np.bitwise_count(bits[x] ^ bits[y]).sum(axis=1, dtype=np.int64)
        near = (100 + percent) * differ <= (100 - percent) * (n[x] + n[y])
        x, y, differ = x[near], y[near], differ[near]
        if closest:
            order = np.lexsort((key[y], differ / (n[x] + n[y]), x))
            order = order[np.unique(x[order], return_index=True)[1]]
            x, y = x[order], y[order]
        yield np.minimum(key[x], key[y]), np.maximum(key[x], key[y])


def _compare(percent: int, closest: bool):
    """Candidate pairs of lists that arrive sorted by group."""
    names = ["group", "key", "n", "pos", "component", "block", "other"]

    def run(batches):
        rest: dict[str, np.ndarray] = {}

        def pairs(g, starts):
            found = [(np.empty(0, np.int64),) * 2]
            component = g["component"]
            for lo, hi in zip(starts, starts[1:]):
                if hi - lo > 2 and (component[lo:hi] != component[lo]).any() or hi - lo == 2 and component[lo] != component[lo + 1]:
                    found += _across({c: v[lo:hi] for c, v in g.items()}, percent, closest)
            both = np.unique(np.stack([np.concatenate(c) for c in zip(*found)], axis=1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            g = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in names}
            g["bits"] = batch.column("bits").flatten().to_numpy().view(np.uint64).reshape(-1, BITMAP_WORDS)
            if rest:
                g = {c: np.concatenate([rest[c], v]) for c, v in g.items()}
            starts = np.flatnonzero(np.diff(g["group"], prepend=~g["group"][0]))
            yield pairs(g, starts)
            rest = {c: v[starts[-1] :] for c, v in g.items()}
        if rest:
            yield pairs(rest, np.array([0, len(rest["key"])]))

    return run


def _candidates(lists: DataFrame, joined: DataFrame, bitmaps: DataFrame, percent: int, closest: bool) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of different components that share a listed shingle and may link, and the lists that hold them.

    Lists of two are left out: their entries are neighbours, which have been compared.
    """
    lists = lists.join(joined.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    sizes = lists.groupBy("shingle").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("entries")
    )
    sizes = sizes.where("lo <> hi AND entries > 2").select("shingle", F.ceil(F.col("entries") / BLOCK).alias("blocks"))
    still_open = freeze(lists.join(sizes, "shingle"))
    dealt = (
        still_open.withColumn("block", F.expr("pmod(xxhash64(key), blocks)"))
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .withColumn("group", F.xxhash64("shingle", F.least("block", "other"), F.greatest("block", "other")))
        .join(bitmaps.select("key", "bits"), "key")
    )
    dealt = dealt.select("group", "key", "n", "pos", "component", "block", "other", "bits")
    found = dealt.repartition("group").sortWithinPartitions("group").mapInArrow(_compare(percent, closest), "a long, b long").distinct()
    return found, still_open.select("shingle", "key", "n", "pos")


def _plausible(pairs: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """(a, b, apart) for the pairs (a, b) whose bitmaps leave room for a link.

    ``apart`` is the share of both sets that differs at least. Sets that may link have bitmaps of
    one length, or one of them is twice as long and is folded in the middle.
    """
    widest = F.coalesce("wide", "bits")
    for side in ("a", "b"):
        pairs = pairs.join(bitmaps.select(F.col("key").alias(side), F.col("n").alias(f"n_{side}"), widest.alias(f"bits_{side}")), side)

    def folded(x: str, y: str) -> str:
        half = f"size(bits_{y})"
        return f"IF(size(bits_{x}) > {half}, zip_with(slice(bits_{x}, 1, {half}), slice(bits_{x}, {half} + 1, {half}), (x, y) -> x ^ y), bits_{x})"

    differ = f"aggregate(zip_with({folded('a', 'b')}, {folded('b', 'a')}, (x, y) -> bit_count(x ^ y)), 0, (t, x) -> t + x)"
    pairs = pairs.where(f"100L * least(n_a, n_b) >= {percent}L * greatest(n_a, n_b)")
    pairs = pairs.select("a", "b", F.expr("n_a + n_b").alias("both"), F.expr(differ).alias("differ")).where(f"{100 + percent} * differ <= {100 - percent} * both")
    return pairs.select("a", "b", (F.col("differ") / F.col("both")).alias("apart"))


def _closest(pairs: DataFrame) -> DataFrame:
    """The pair of each set with the one that seems closest to it."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("key"), F.struct("apart", "a", "b").alias("pair"))
    return ends.groupBy("key").agg(F.min("pair").alias("pair")).select("pair.a", "pair.b").distinct()


def _open(pairs: DataFrame, joined: DataFrame) -> DataFrame:
    """The pairs whose sets are not in one component yet."""
    for side in ("a", "b"):
        pairs = pairs.join(joined.toDF(side, f"in_{side}"), side, "left")
    return pairs.where("coalesce(in_a, a) <> coalesce(in_b, b)").select("a", "b")


def _verified(pairs: DataFrame, docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose full sets are similar enough."""
    keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    one = freeze(members.groupBy("key").agg(F.min("doc_id").alias("one")).join(keys, "key", "left_semi").select("one"))
    text = docs.join(broadcast_if_small(one, 1_000_000), F.col("doc_id").eqNullSafe(F.col("one")), "left_semi").select("doc_id", "text")
    sets = freeze(text.mapInArrow(_sets, "key long, shingles array<long>, cells array<int>"))
    a = sets.select(F.col("key").alias("a"), F.col("shingles").alias("s1"), F.col("cells").alias("c1"))
    b = sets.select(F.col("key").alias("b"), F.col("shingles").alias("s2"), F.col("cells").alias("c2"))
    both = "(size(s1) + size(s2))"
    # cells split the shingles by value: sets whose counts differ this much cannot overlap enough
    apart = "aggregate(zip_with(c1, c2, (x, y) -> abs(x - y)), 0, (t, x) -> t + x)"
    enough = "CASE WHEN {p} * {b} > {q} * ({b} - {d}) / 2 THEN false ELSE {q}L * size(array_intersect(s1, s2)) >= {p}L * {b} END".format(
        p=percent, q=100 + percent, b=both, d=apart
    )
    links = freeze(pairs.join(a, "a").join(b, "b").where(F.expr(enough)).select("a", "b"))
    release(one, sets)
    return links


def _first() -> Column:
    """What the first row of a group is chosen by: the smallest doc_id, rows without one last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")


def similar_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per document of (doc_id, text): ``n_shingles`` and ``component_id``.

    Documents are linked when ``100 * intersection >= percent * union`` of their shingle
    sets; the component is the smallest doc_id reachable over links. Texts that are null or
    hold no words have no shingles and are linked with nothing. Further columns are ignored;
    repeated rows of one document give repeated results. Rows without a doc_id are linked like
    others; a group of such rows only has no component_id. An empty table gives an empty result.
    """
    linked = linked_rows(docs, percent)
    component = F.when(F.col("n_shingles") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id"))
    return linked.select("doc_id", "n_shingles", component.alias("component_id"))


def without_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of similar documents: the one with the smallest doc_id.

    All columns and all texts without words stay. Of rows that repeat the doc_id and the words of
    the one that stays, one stays.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    linked = freeze(linked_rows(named, percent))
    extra = freeze(linked.where((F.col("n_shingles") > 0) & (F.col("first") != _first())).select("doc_id").distinct())
    unclear = freeze(linked.groupBy("doc_id").agg(F.count("*").alias("rows")).where("doc_id IS NULL OR rows > 1").select("doc_id"))

    def matching(ids: DataFrame) -> tuple[DataFrame, Column]:
        return broadcast_if_small(ids.toDF("_near_copies_id"), 1_000_000), F.col("doc_id").cast("long").eqNullSafe(F.col("_near_copies_id"))

    clear = docs.join(*matching(unclear.union(extra)), "left_anti")
    if unclear.isEmpty():
        return clear
    # rows that their doc_id does not tell apart get a number
    number, key = "_near_copies_row", "_near_copies_key"
    rows = freeze(docs.join(*matching(unclear), "left_semi").withColumn(number, F.monotonically_increasing_id()))
    keyed = rows.select(number, "text").mapInArrow(_keys, f"{number} long, key long").join(rows.select(number, F.col("doc_id").cast("long").alias("doc_id")), number)
    stay = linked.where("n_shingles > 0").select(F.col("first").alias(key)).distinct()
    first = keyed.join(stay, _first().eqNullSafe(F.col(key))).groupBy(key).agg(F.min(number).alias(number)).select(number)
    wordless = keyed.where("key IS NULL").select(number)
    return clear.unionByName(rows.join(first.union(wordless), number, "left_semi").drop(number))


def _keys(batches):
    """The set key of each numbered text; null without words."""
    for batch in batches:
        keys = [_set_key(s) if len(s) else None for _, s in _rows(batch)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.int64())], ["number", "key"])


def linked_rows(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, key, first) for every row of (doc_id, text).

    ``key`` stands for a text's shingles and ``first`` holds the doc_id and key of the first row
    of its group; it is null for texts without shingles.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = freeze(docs.mapInArrow(_measure, "doc_id long, n long, key long, bits array<long>, wide array<long>, counts binary"))
    frequency = _frequencies(measured)
    members = measured.where("counts IS NULL").select("doc_id", "n", "key")
    sized = members.where("n > 0")

    entry = "shingle long, key long, n int, pos int"
    turns = [freeze(_shared(docs.mapInArrow(_prefixes(percent, frequency, turn), entry))) for turn in range(TURNS)]
    shared = reduce(DataFrame.union, turns)
    close = shared.where("before is not null").select(
        F.least("key", "before.key").alias("a"), F.greatest("key", "before.key").alias("b"),
        F.col("n").alias("n1"), F.col("pos").alias("pos1"), F.col("before.n").alias("n2"), F.col("before.pos").alias("pos2"),
    )
    bitmaps = freeze(measured.where("n > 0").select("key", "n", "bits", "wide").dropDuplicates(["key"]))
    close = close.where(_may_link(percent)).select("a", "b").distinct()
    pairs = freeze(_plausible(close, bitmaps, percent))
    # most sets find their group through the closest one, which leaves few pairs to compare in full
    links = _verified(freeze(_closest(pairs)), docs, sized, percent)
    joined = components(links)
    links = links.union(_verified(freeze(_open(pairs, joined)), docs, sized, percent))
    joined = components(links)
    pairs = pairs.select("a", "b")

    lists = shared.select("shingle", "key", "n", "pos")
    for closest in (True, False):
        found, lists = _candidates(lists, joined, bitmaps, percent, closest)  # components only grow, so closed lists stay closed
        rest = freeze(found.join(pairs, ["a", "b"], "left_anti"))
        more = _verified(freeze(_plausible(rest, bitmaps, percent).select("a", "b")), docs, sized, percent)
        if not more.isEmpty():
            pairs, links = pairs.union(rest), links.union(more)
            joined = components(links)
    release(*turns, bitmaps)

    first = sized.groupBy("key").agg(F.min(_first()).alias("first"))
    grouped = first.join(joined.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("first"))
    by_key = grouped.drop("first").join(smallest, "component").select("key", "first")
    linked = members.join(by_key, "key", "left")
    return linked.select("doc_id", F.col("n").alias("n_shingles"), "key", F.when(F.col("n") > 0, F.col("first")).alias("first"))
