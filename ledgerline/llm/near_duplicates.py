"""Near-duplicate documents: a Jaccard join on word shingles by T-occurrence search."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import raw_texts, slices
from ledgerline.llm.components import connected_components
from ledgerline.llm.shingles import WHITE_SPACE, shingle_hashes, words_of
from ledgerline.sources.writer import materialize

#: Shingles that one task counts at a time, and entries (of a byte each) of the table of frequencies.
_BUCKET, _TABLE_BITS = 2_000_000, 25
#: Parts into which sets are dealt to see whether what a set shares can come from a single other one.
_CROWDS = 32
#: Bytes of a shingle's hash that are stored to compare sets.
_WIDTH = 6
#: Documents that one task compares with each other.
BLOCK = 2_000


def shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a text of fewer words is one shingle."""
    words = words_of(texts, WHITE_SPACE)
    all_hashes = shingle_hashes(words.hashes, size)
    for first, last in zip(words.bounds[:-1], words.bounds[1:]):
        if last - first >= size:
            yield np.unique(all_hashes[first : last - size + 1])
        else:
            yield shingle_hashes(words.hashes[first:last], last - first) if last > first else np.zeros(0, "uint64")


def _key(found: np.ndarray) -> int:
    """A number that stands for a set; equal sets have the same."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes()))))


def _shown(size: int, share: int, bits: int):
    """The lowest shingles of each set, dealt over ranges; ``owners`` are the sets' places in ``keys``, which goes to one range."""
    shown = 100 - share * 4 // 5

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            for start in range(0, batch.num_rows, 1 << 16):
                sets = {_key(x): x for x in shingle_sets(raw_texts(batch.column("text").slice(start, 1 << 16)), size) if len(x)}
                lengths = np.array([len(x) for x in sets.values()], "int64")
                lowest = -(-lengths * shown // 100)
                hashes = np.concatenate([np.zeros(0, "uint64"), *(x[:n] for x, n in zip(sets.values(), lowest))])
                ranges = (hashes & np.uint64((1 << bits) - 1)).astype("uint32")
                order = np.argsort(ranges, kind="stable")
                ends = np.searchsorted(ranges[order], np.arange((1 << bits) + 1))
                hashes = (hashes[order] >> np.uint64(bits)).astype("<u4")
                owners = np.repeat(np.arange(len(sets)), lowest)[order].astype("<u2")
                keys = np.array(list(sets), "<i8").tobytes()
                # Of two similar sets, each has that many of its lowest shingles among the lowest of the other.
                needed = (-(-lengths * (share - 100 + shown) // 100)).astype("<u4").tobytes()
                part = xxhash.xxh3_64_intdigest(keys) >> 1
                rows = [
                    (i, part, hashes[a:b].tobytes(), owners[a:b].tobytes(), *((keys, needed) if i == part % (1 << bits) else (None, None)))
                    for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist()))
                    if b > a or i == part % (1 << bits)
                ]
                types = (pa.int32(), pa.int64(), *[pa.binary()] * 4)
                names = ["range", "part", "hashes", "owners", "keys", "needed"]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

    return read


def _met_again(rows: pa.Table) -> pa.Table:
    """The owners of those shingles of a range that several sets show, and the crowds of the other sets that show them.

    Every set belongs to one of 32 crowds. A set similar to another shares enough shingles with that one alone,
    so with one crowd; phrases that it shares with many different texts are spread over the crowds.
    """
    hashes = np.frombuffer(b"".join(rows["hashes"].to_pylist()), "<u4").astype("uint64")
    lists = [np.frombuffer(data, "<u2") for data in rows["owners"].to_pylist()]
    lengths = np.array([len(own) for own in lists])
    owners = np.concatenate([np.zeros(0, "<u2"), *lists])
    crowds = (owners + np.repeat(rows["part"].to_numpy(), lengths) % _CROWDS).astype("uint64") % np.uint64(_CROWDS)
    shown = hashes * np.uint64(_CROWDS) + crowds
    order = np.argsort(shown)
    shown = shown[order]
    own = np.uint32(1) << crowds[order].astype("uint32")
    starts = np.flatnonzero(np.diff(shown // np.uint64(_CROWDS), prepend=shown[:1] // np.uint64(_CROWDS) + np.uint64(1)))
    every = np.repeat(np.bitwise_or.reduceat(own, starts), np.diff(np.append(starts, len(shown)))) if len(shown) else own
    equal = np.diff(shown) == 0
    crowded = np.append(equal, False) | np.insert(equal, 0, False)
    others = np.empty(len(shown), "<u4")
    others[order] = np.where(crowded, every, every & ~own)
    ends = np.cumsum(lengths)
    kept = [(owners[a:b][others[a:b] > 0].tobytes(), others[a:b][others[a:b] > 0].tobytes()) for a, b in zip(ends - lengths, ends)]
    columns = {name: pa.array([row[i] for row in kept], pa.binary()) for i, name in enumerate(("owners", "crowds"))}
    return pa.table({"part": rows["part"], **columns, "keys": rows["keys"], "needed": rows["needed"]})


def _similar_somewhere(rows: pa.Table) -> pa.Table:
    """The keys of the sets that share enough shingles with one crowd to be similar to a set in it."""
    known = [(keys, needed) for keys, needed in zip(rows["keys"].to_pylist(), rows["needed"].to_pylist()) if keys is not None]
    keys, needed = np.frombuffer(known[0][0], "<i8"), np.frombuffer(known[0][1], "<u4")
    owners = np.frombuffer(b"".join(rows["owners"].to_pylist()), "<u2")
    crowds = np.frombuffer(b"".join(rows["crowds"].to_pylist()), "<u4")
    similar = np.zeros(len(keys), bool)
    for crowd in range(_CROWDS):
        similar |= np.bincount(owners[crowds >> np.uint32(crowd) & np.uint32(1) > 0], minlength=len(keys)) >= needed
    return pa.table({"set_key": keys[similar]})


def _bitmap(keys: DataFrame, bits: int) -> np.ndarray:
    """A bit for each value of the first ``bits`` of a key, set where a key has it."""
    entry = F.shiftrightunsigned("set_key", 64 - bits) + 1
    buckets = keys.groupBy(F.bitmap_bucket_number(entry).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(entry)).alias("bits"))
    found = np.zeros((1 << bits) // 8, "uint8")
    for bucket, data in buckets.toLocalIterator():
        found[(bucket - 1) * len(data) : bucket * len(data)] = np.frombuffer(data, "uint8")
    return found


def _sets(size: int, similar, bits: int):
    """Size and key of each document's set, and the set itself where ``similar`` has its key, once in a task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), shingle_sets(raw_texts(batch.column("text")), size)):
                key = _key(found) if len(found) else None
                entry = (key or 0) % (1 << 64) >> 64 - bits
                wanted = key is not None and key not in seen and similar.value[entry >> 3] >> (entry & 7) & 1
                if wanted:
                    seen.add(key)
                rows.append((doc_id, len(found), key, _packed(found, 0, _WIDTH) if wanted else None))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=["doc_id", "n_shingles", "set_key", "shingles"])

    return read


def _packed(hashes: np.ndarray, bits: int, width: int = 5) -> bytes:
    """The ``width`` bytes of each hash that follow the first ``bits``."""
    return (hashes << np.uint64(bits) >> np.uint64(64 - 8 * width)).astype("<u8").view("uint8").reshape(-1, 8)[:, :width].tobytes()


def _unpacked(data: bytes, width: int = 5) -> np.ndarray:
    wide = np.zeros((len(data) // width, 8), "uint8")
    wide[:, :width] = np.frombuffer(data, "uint8").reshape(-1, width)
    return wide.view("<u8").ravel()


def _stored(data: bytes) -> np.ndarray:
    """The shingles of stored sets, in the upper bits as they were."""
    return _unpacked(data, _WIDTH) << np.uint64(64 - 8 * _WIDTH)


def _counts(bits: int):
    """For each range of hashes: those in one set of the slice, and those in more with their counts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shingles", 8 << 20):
            hashes, counts = np.unique(_stored(b"".join(batch.column("shingles").to_pylist())), return_counts=True)
            ranges = np.arange(1 << bits, dtype="uint64")
            ends = np.append(np.searchsorted(hashes, ranges << np.uint64(64 - bits)) if bits else [0], len(hashes))
            rows = []
            for i, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
                if end > start:
                    part, n = hashes[start:end], counts[start:end]
                    rows.append((i, _packed(part[n == 1], bits), _packed(part[n > 1], bits), n[n > 1].astype("<u4").tobytes()))
            types = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=["range", "single", "repeated", "counts"])

    return read


def _frequencies(bits: int, table_bits: int):
    """A part of the table: 0 where every shingle of an entry is in one document, else the magnitude of the largest count."""

    def count(rows: pa.Table) -> pa.Table:
        single = _unpacked(b"".join(rows["single"].to_pylist()))
        hashes = np.concatenate([single, _unpacked(b"".join(rows["repeated"].to_pylist()))])
        counts = np.concatenate([np.ones(len(single), "int64"), np.frombuffer(b"".join(rows["counts"].to_pylist()), "<u4")])
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        first = np.flatnonzero(np.diff(hashes, prepend=hashes[0] ^ np.uint64(1)))
        totals = np.add.reduceat(counts[order], first)
        entries = np.zeros(1 << (table_bits - bits), "uint8")
        np.maximum.at(entries, hashes[first] >> np.uint64(40 - table_bits + bits), np.ceil(np.log2(totals)).astype("uint8"))
        return pa.table({"range": rows["range"][:1], "entries": [entries.tobytes()]})

    return count


def _rarest(share: int, table, table_bits: int):
    """The rarest shingles of each set that other sets may have too; none of sets that are similar to no other."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = table.value
        for batch in slices(batches, "shingles"):
            rare = []
            for data in batch.column("shingles").to_pylist():
                found = _stored(data)
                # A similar set shares at least share % of this one, so also one of the rarest n - that + 1.
                needed = len(found) + (-len(found) * share // 100) + 1
                often = entries[found >> np.uint64(64 - table_bits)]
                rarest = np.lexsort((found, often))[:needed]
                rare.append([] if np.count_nonzero(often == 0) >= needed else found[rarest[often[rarest] > 0]].view("int64"))
            yield pa.RecordBatch.from_arrays([batch.column("set_key"), pa.array(rare, pa.list_(pa.int64()))], names=["set_key", "rare"])

    return read


def linked_sets(sets: list[np.ndarray], share: int = 75, sides: list[int] | None = None) -> list[tuple[int, int]]:
    """Links that join all sets whose Jaccard similarity reaches ``share`` %, directly or through others.

    T-occurrence search with DivideSkip. Sets are taken by size. For each, the
    inverted lists of its members are split: the short ones are merged in order,
    and a set that occurs there often enough is looked up in the long ones by
    binary search. Sets that are connected already are not looked up again.
    ``sides``: only sets of different sides are compared.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    lengths = np.array([len(sets[i]) for i in order])
    owners, members = np.repeat(np.arange(len(order)), lengths), np.concatenate([*(sets[i] for i in order), np.zeros(0, "uint64")])
    by_member = np.argsort(members, kind="stable")
    posted, ordered = owners[by_member], members[by_member]
    starts = np.flatnonzero(np.diff(ordered, prepend=ordered[:1] ^ np.uint64(1)))
    ends = np.append(starts[1:], len(ordered))
    list_of = np.empty(len(members), "int64")
    list_of[by_member] = np.repeat(np.arange(len(starts)), ends - starts)
    side = np.array([sides[i] for i in order]) if sides else None
    parent = np.arange(len(order))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    links, offsets = [], np.concatenate([[0], np.cumsum(lengths)])
    for i, n in enumerate(lengths.tolist()):
        own = list_of[offsets[i] : offsets[i + 1]]
        own = own[posted[starts[own]] < i]
        needed = -(-n * share // 100)
        if not n or len(own) < needed:
            continue
        own = own[np.argsort(ends[own] - starts[own], kind="stable")]
        longest = int(ends[own[-1]] - starts[own[-1]])
        aside = min(needed - 1, int(needed / (0.01 * log2(longest + 1) + 1)))
        short, long = own[: len(own) - aside], own[len(own) - aside :]
        merged = np.sort(np.concatenate([posted[starts[x] : ends[x]] for x in short]), kind="stable")
        merged = merged[: np.searchsorted(merged, i)]
        at = np.flatnonzero(np.diff(merged, prepend=-1))
        counts = np.diff(np.append(at, len(merged)))
        near = merged[at]
        fits = (counts >= needed - aside) & (100 * lengths[near] >= share * n)
        if side is not None:
            fits &= side[near] != side[i]
        near, counts = near[fits], counts[fits]
        if len(near):
            apart = np.array([root(x) for x in near.tolist()]) != root(i)
            near, counts = near[apart], counts[apart]
        for x in long if len(near) else ():
            posts = posted[starts[x] : ends[x]]
            counts = counts + (posts[np.minimum(np.searchsorted(posts, near), len(posts) - 1)] == near)
        for x in near[(100 + share) * counts >= share * (n + lengths[near])].tolist():
            if root(x) != root(i):
                parent[root(x)] = root(i)
                links.append((order[i], order[x]))
    return links


def _links(share: int):
    def search(rows: pa.Table) -> pa.Table:
        keys = rows["set_key"].to_pylist()
        sides = rows["side"].to_pylist()
        links = linked_sets([_stored(x) for x in rows["shingles"].to_pylist()], share, sides if len(set(sides)) > 1 else None)
        return pa.table({"a": pa.array([keys[i] for i, _ in links], pa.int64()), "b": pa.array([keys[j] for _, j in links], pa.int64())})

    return search


def _magnitude(number: float, low: int, high: int) -> int:
    """The bits that ``number`` values take, within bounds."""
    return min(high, max(low, ceil(log2(max(1, number)))))


def near_duplicates(docs: DataFrame, size: int = 5, share: int = 75, block: int = BLOCK) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of at least ``share`` % of their word shingles.

    1. Of each document's shingles, those with the lowest hashes are compared
       with those of all others. The others are dealt into crowds; a document that
       shares too few with every single crowd is linked with none.
    2. For the sets of the rest, count in how many each shingle stands. The counts
       go into a table of at most 32 MB; where shingles share an entry, the largest
       holds. Linked sets share one of their rarest shingles by that table.
    3. Sets that share a rare shingle, directly or through others, form a
       candidate group. Equal sets are searched once.
    4. Within a group, T-occurrence search finds the links (:func:`linked_sets`).
       A group of more than ``block`` sets is cut into blocks, and each pair of
       blocks is a task; only links that connect something new are returned.

    ``docs`` needs doc_id and text; other columns are ignored. Words end at white
    space, A-Z counts as a-z, and a text of fewer than ``size`` words is one
    shingle. Null and empty texts have none and are linked with nothing. Rows that
    repeat are equal sets.

    Returns one row per row of ``docs``: doc_id, n_shingles and component_id, the
    smallest doc_id that links reach.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits, key_bits = _magnitude(volume / 16 / _BUCKET, 0, 20), _magnitude(volume / 64, 15, 28)
    shown = docs.mapInArrow(_shown(size, share, bits), "range int, part long, hashes binary, owners binary, keys binary, needed binary")
    again = shown.groupBy("range").applyInArrow(_met_again, "part long, owners binary, crowds binary, keys binary, needed binary")
    similar = _bitmap(again.groupBy("part").applyInArrow(_similar_somewhere, "set_key long"), key_bits)
    schema = "doc_id long, n_shingles long, set_key long, shingles binary"
    found = materialize(docs.mapInArrow(_sets(size, spark.sparkContext.broadcast(similar), key_bits), schema), "shingle-sets")
    # A set that several tasks met is there several times until sets are compared; that only makes its shingles more frequent.
    sets = found.where("shingles is not null").select("set_key", "shingles")

    members = (sets.agg(F.sum(F.octet_length("shingles"))).first()[0] or 0) / _WIDTH
    bits = _magnitude(members / _BUCKET, 0, 20)
    table_bits = min(_TABLE_BITS, bits + 18)
    counts = sets.select("shingles").mapInArrow(_counts(bits), "range int, single binary, repeated binary, counts binary")
    parts = counts.groupBy("range").applyInArrow(_frequencies(bits, table_bits), "range int, entries binary").toArrow()
    entries = np.zeros((1 << bits, 1 << (table_bits - bits)), "uint8")
    for i, part in zip(parts["range"].to_pylist(), parts["entries"].to_pylist()):
        entries[i] = np.frombuffer(part, "uint8")
    rarest = sets.mapInArrow(_rarest(share, spark.sparkContext.broadcast(entries.ravel()), table_bits), "set_key long, rare array<long>")
    rare = materialize(rarest.select("set_key", F.explode("rare").alias("shingle")), "rare-shingles")

    first = rare.groupBy("shingle").agg(F.min("set_key").alias("first"))
    groups = connected_components(rare.join(first, "shingle").select(F.col("set_key").alias("a"), F.col("first").alias("b")).distinct())
    groups = groups.union(groups.select(F.col("root").alias("node"), "root").distinct())
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    tasks = max(1, groups.count() // (block // 2))
    own, other = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"), F.col("other")
    cells = (
        sets.join(groups, sets["set_key"] == groups["node"]).dropDuplicates(["set_key"]).join(sizes, "root")
        .withColumn("side", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        # Small groups share a task; what they hold has nothing in common.
        .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(tasks))).otherwise(F.col("root")))
        .select("set_key", "shingles", "side", "task", "blocks", F.least("side", other).alias("low"), F.greatest("side", other).alias("high"))
    )
    links = cells.groupBy("task", F.col("blocks") > 1, "low", "high").applyInArrow(_links(share), "a long, b long")
    joined = connected_components(materialize(links, "near-duplicate-links"))

    group = F.coalesce("root", "set_key").alias("group")
    linked = found.where("set_key is not null").select("doc_id", "n_shingles", "set_key").join(joined, F.col("set_key") == F.col("node"), "left").select("doc_id", "n_shingles", group)
    smallest = linked.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    alone = found.where("set_key is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return alone.union(linked.join(smallest, "group").select("doc_id", "n_shingles", "component_id"))
