"""Joining documents whose word-shingle sets have a high Jaccard similarity, by PartEnum signatures.

Two sets with at most ``k`` differing shingles agree in one of ``k // 2 + 1`` parts of the shingle
domain but for a single shingle; cut that part in three, and two of the thirds are equal. So each set
gets, for every part, a signature of each pair of thirds, and similar sets share one. A few more parts
make up for signatures that say too little. ``k`` follows
from the similarity and from the set sizes, hence sets are handled in bands of like size.

The result is exact:

* Equal sets form a class, found by their digest, and only classes are compared.
* Parities of their shingles, a bit for each, rule out most pairs before whole sets are moved.
* Where few classes share a signature, all pairs left are compared.
* Where many do, they form a group with the others that share signatures with the same class, the centre. Blocks of
  a group meet in tasks of their own. There parities are held against each other once more, and whole sets are compared
  only if they seem similar and are not connected yet. So a group gives no more links than it has classes.
* Shingle sets are compared whole, and components are followed to their smallest document id.

A document without words has an empty set and links with nothing. Rows that share an id count as one
node; a null id joins its class but never names a component. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm import documents, hashing
from tarmac.operators.graphs import component_roots
from tarmac.session import stored

#: Parts that each part of the domain is cut into; a signature leaves one of them out.
THIRDS = 3
#: One part in so many is added to those needed, so that signatures of few shingles can be left out.
SPARE = 4
#: A size band ends at this many times its first size.
BAND = 1.5
#: Bits of the fixed-size filter that keeps most documents without candidates from being hashed again.
FILTER_BITS = 2**26
#: About as many signatures are searched for shared ones at once.
BUCKET = 2**19
#: Bytes by which signatures of one bucket are told apart.
KEY_BYTES = 5
#: Bytes of text that are hashed at once; workers need about 30 times as much memory.
SLICE = 1_000_000
#: Up to so many classes with one signature, all pairs of them are looked at.
FEW = 32
#: Shingles in a block of a group.
BLOCK = 2**20


@cache
def bands(size: int, percent: int) -> list[tuple[int, int, int]]:
    """For each size band that a set must be found in: the band's first size, its parts, and how many are spare.

    A set belongs to its own band, and to the next if sets there may be similar to it.
    """
    low, found = 1, []
    while low * percent <= size * 100:
        above = max(low + 1, int(low * BAND))
        most_differing = 2 * (above - 1) * (100 - percent) // (100 + percent)
        if size < above and most_differing:
            needed = most_differing // 2 + 1
            found.append((low, needed + needed // SPARE + 1, needed // SPARE + 1))
        low = above
    return found


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of one set of shingle hashes.

    Similar sets agree, but for one shingle, in more parts than are spare. So a set may go without the signatures
    of as many parts, and it leaves out those of the fewest shingles: unlike sets often agree in one or none. Equal
    signatures stand for equally many shingles, so of two sets, the one that leaves out more still has one in common.
    """
    found = [shingles[:0]]
    for low, parts, spare in bands(len(shingles), percent):
        third = ((shingles >> hashing.HALF) % np.uint64(parts * THIRDS)).astype(np.int64)
        # bincount() adds floats; halves of the hashes keep the sums exact.
        halves = [np.bincount(third, half.astype(np.float64), parts * THIRDS).astype(np.uint64)
                  for half in (shingles & np.uint64(0xFFFFFFFF), shingles >> hashing.HALF)]
        sums = (halves[0] + (halves[1] << hashing.HALF)).reshape(parts, THIRDS)
        kept = (sums.sum(axis=1, keepdims=True) - sums).ravel()
        places = np.arange(parts * THIRDS, dtype=np.uint64) + (np.uint64(low) << hashing.HALF)
        counts = np.bincount(third, minlength=parts * THIRDS).reshape(parts, THIRDS)
        held = counts.sum(axis=1, keepdims=True) - counts
        enough = held >= np.partition(held.min(axis=1), spare)[spare]
        found.append(hashing.mix(kept ^ hashing.mix(places))[enough.ravel()])
    return np.concatenate(found)


def parity(shingles: np.ndarray, slots: int = 0) -> bytes:
    """For each slot that shingles fall into, a bit that tells whether their number is odd.

    Slots are a power of two and, unless given, as many as shingles, at least. Two sets differ in as many shingles as
    bits, or more.
    """
    slots = slots or max(64, 1 << (len(shingles) - 1).bit_length())
    counts = np.bincount((shingles % np.uint64(slots)).astype(np.int64), minlength=slots)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def _folded(bits: bytes, size: int) -> int:
    """A parity as a number, with as few slots as one of ``size`` bytes has."""
    whole, slots = int.from_bytes(bits, "little"), 8 * len(bits)
    while slots > 8 * size:
        slots //= 2
        whole = (whole >> slots) ^ (whole & ((1 << slots) - 1))
    return whole


def possible(pairs: DataFrame, parities: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` but for those that, by their parities, differ in too many shingles to be similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for n_a, a, n_b, b in zip(*(batch.column(c).to_pylist() for c in ("n_a", "a_parity", "n_b", "b_parity"))):
                size = min(len(a), len(b))
                differing = max(abs(n_a - n_b), (_folded(a, size) ^ _folded(b, size)).bit_count())
                kept.append(differing * (100 + percent) <= (n_a + n_b) * (100 - percent))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    both = (pairs.select("a", "b").join(parities.toDF("a", "n_a", "a_parity"), "a")
            .join(parities.toDF("b", "n_b", "b_parity"), "b"))
    return both.mapInArrow(run, "a long, b long").distinct()


def sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``digest`` and ``parity`` of the whole set, and ``n_signatures`` at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in documents.slices(batches, SLICE):
            sets = hashing.shingle_sets(documents.text_bytes(batch), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.array([parity(s) if len(s) else None for s in sets], pa.binary()),
                 pa.array([THIRDS * sum(parts for _, parts, _ in bands(len(s), percent)) for s in sets], pa.int64())],
                ["doc_id", "n_shingles", "digest", "parity", "n_signatures"])

    return documents.id_and_text(docs).mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, parity binary, n_signatures long")


def _slot(node: Column) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(FILTER_BITS))


def _from_sets(docs: DataFrame, nodes: DataFrame, size: int, schema: str,
               rows: Callable[[pa.Array, list[np.ndarray]], pa.RecordBatch]) -> DataFrame:
    """What ``rows`` makes of ids and shingle sets, for at least the documents whose id is in ``nodes``.

    A bit filter of fixed size, sent to all workers, drops most other documents before their text
    is hashed. It lets a few others through.
    """
    slot = _slot(F.col("node"))
    maps = (nodes.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    if not maps:
        return docs.sparkSession.createDataFrame([], schema)
    bits = np.zeros((FILTER_BITS // (8 * len(maps[0].bits)) + 1, len(maps[0].bits)), np.uint8)  # buckets count from 0
    for row in maps:
        bits[row.bucket] = np.frombuffer(row.bits, np.uint8)
    sent = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in documents.slices(batches, SLICE):
            bucket, bit = (batch.column(c).to_numpy() for c in ("bucket", "bit"))
            chosen = sent.value[bucket, bit >> 3] >> (bit & 7) & 1
            batch = batch.filter(pa.array(chosen.astype(bool)))
            yield rows(batch.column("doc_id"), hashing.shingle_sets(documents.text_bytes(batch), size))

    placed = documents.id_and_text(docs).where("doc_id is not null").withColumns({
        "bucket": F.bitmap_bucket_number(_slot(F.col("doc_id"))), "bit": F.bitmap_bit_position(_slot(F.col("doc_id")))})
    return placed.mapInArrow(run, schema)


def shingle_sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``node`` and ``shingles`` of at least the documents whose id is in ``nodes``."""
    return _from_sets(docs, nodes, size, "node long, shingles array<long>", lambda ids, sets: pa.RecordBatch.from_arrays(
        [ids, documents.list_column([s.tobytes() for s in sets], "<i8")], ["node", "shingles"]))


def _planes(numbers: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of 64-bit numbers: first all lowest bytes, then all second ones, and so on.

    Like bytes lie side by side that way, so ids compress to little more than their lowest bytes.
    """
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _numbers(planes: bytes, width: int) -> np.ndarray:
    """The numbers that ``_planes`` was given, as far as their bytes were kept."""
    parts = np.frombuffer(planes, np.uint8).reshape(width, -1)
    whole = np.zeros((parts.shape[1], 8), np.uint8)
    whole[:, :width] = parts.T
    return whole.view("<u8").ravel()


def shared_signatures(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """``key`` and ``node`` for each signature that classes share, and whether it is ``crowded``: more than ``FEW`` do.

    Almost all signatures have one class only, and there are hundreds to a text. So they travel packed, many to
    a row, to the bucket that their value names, and only shared ones become rows of their own. Buckets grow in
    number, not in size. Within one, ``KEY_BYTES`` of a signature do: the few that agree by chance cost a comparison.
    """
    total = classes.agg(F.sum("n_signatures")).first()[0] or 0
    buckets = total // BUCKET + 1

    def pack(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        signed = [signatures(s, percent) for s in sets]
        keys = np.concatenate([np.zeros(0, np.uint64), *signed])
        nodes = np.repeat(ids.to_numpy(), [len(s) for s in signed])
        bucket = keys % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        found, starts = np.unique(bucket[order], return_index=True)
        parts = np.split(order, starts[1:]) if len(found) else []
        return pa.RecordBatch.from_arrays(
            [pa.array(found.astype(np.int64)), pa.array([_planes(keys[p] // np.uint64(buckets), KEY_BYTES) for p in parts], pa.binary()),
             pa.array([_planes(nodes[p], 8) for p in parts], pa.binary())], ["bucket", "keys", "nodes"])

    def unpack(bucket: pa.Table) -> pa.Table:
        keys = np.concatenate([_numbers(k, KEY_BYTES) for k in bucket["keys"].to_pylist()])
        nodes = np.concatenate([_numbers(n, 8) for n in bucket["nodes"].to_pylist()]).view(np.int64)
        order = np.argsort(keys)
        keys, nodes = keys[order], nodes[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        shared = np.repeat(np.minimum.reduceat(nodes, starts) != np.maximum.reduceat(nodes, starts), sizes)
        crowded = np.repeat(sizes > FEW, sizes)
        place = np.uint64(bucket["bucket"][0].as_py()) << np.uint64(8 * KEY_BYTES)
        return pa.table({"key": (keys[shared] | place).view(np.int64), "node": nodes[shared], "crowded": crowded[shared]})

    packed = _from_sets(docs, classes.select("node"), size, "bucket long, keys binary, nodes binary", pack)
    found = packed.groupBy("bucket").applyInArrow(unpack, "key long, node long, crowded boolean")
    return found.join(classes.select("node"), "node", "left_semi").select("key", "node", "crowded")


def _all_pairs(members: DataFrame, grouped: DataFrame) -> DataFrame:
    """All pairs ``a`` < ``b`` of classes that share a key, for keys of few classes.

    Keys whose classes all meet in one group of ``grouped`` anyway are left out.
    """
    home = grouped.groupBy("node").agg(F.min("centre").alias("home"))
    apart = (F.count("home") < F.count("*")) | (F.min("home") < F.max("home"))
    groups = (members.join(home, "node", "left").groupBy("key")
              .agg(F.array_sort(F.collect_set("node")).alias("nodes"), apart.alias("apart"))
              .where("apart").select("nodes").distinct())
    first = groups.select("nodes", F.posexplode("nodes").alias("place", "a"))
    return first.select("a", F.explode(F.slice("nodes", F.col("place") + 2, FEW)).alias("b")).distinct()


def groups(members: DataFrame) -> DataFrame:
    """``centre`` and ``node``, so that any two classes that share a key share a centre.

    A key's centre is the one of its classes that shares most keys. Like texts mostly agree on it, so few
    classes belong to more than one.
    """
    keys = F.count("*").over(Window.partitionBy("node"))
    centres = (members.withColumn("keys", keys).groupBy("key").agg(F.min(F.struct(-F.col("keys"), "node")).alias("centre"))
               .select("key", F.col("centre.node").alias("centre")))
    return members.join(centres, "key").select("centre", "node").distinct()


def forest(nodes: np.ndarray, sets: list[np.ndarray], first: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between similar sets, enough to connect all that similar pairs connect.

    Only pairs are looked at whose first set is marked in ``first`` and whose second is not, or all if every set is marked.
    Parities with many slots tell almost exactly in how many shingles two sets differ. So those whole sets are
    compared that seem similar and are not connected yet, the most similar first.
    """
    sizes = np.array([len(s) for s in sets])
    slots = max(64, 4 << int(sizes.max() - 1).bit_length())
    bits = np.frombuffer(b"".join(parity(s, slots) for s in sets), np.uint64).reshape(len(sets), -1)
    second, root, found = np.flatnonzero(~first), np.arange(len(sets)), []
    for i in np.flatnonzero(first):
        others = second if len(second) else np.arange(i + 1, len(sets))
        others = others[root[others] != root[i]]
        differing = np.maximum(np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64), abs(sizes[others] - sizes[i]))
        possible = differing * (100 + percent) <= (sizes[others] + sizes[i]) * (100 - percent)
        others = others[possible][np.argsort(differing[possible], kind="stable")]
        while len(others):
            j, others = others[0], others[1:]
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                found.append((int(nodes[i]), int(nodes[j])))
                root[root == root[j]] = root[i]
                others = others[root[others] != root[i]]
    return found


def partnered(sizes: np.ndarray, parities: list[bytes], first: np.ndarray, percent: int) -> np.ndarray:
    """Marks the sets that, by their parities, may be similar to another; ``first`` is as for ``forest``."""
    lengths, found, across = np.array([len(p) for p in parities]), np.zeros(len(sizes), bool), not first.all()
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        longer = np.flatnonzero((lengths > length) & (sizes * percent <= sizes[own].max() * 100))
        order = np.concatenate([own, longer])
        folded = np.array([np.bitwise_xor.reduce(np.frombuffer(parities[i], np.uint64).reshape(-1, length // 8)) for i in order])
        for place, i in enumerate(own):
            rest = order[place + 1:]
            differing = np.maximum(np.bitwise_count(folded[place + 1:] ^ folded[place]).sum(axis=1, dtype=np.int64),
                                   abs(sizes[rest] - sizes[i]))
            possible = differing * (100 + percent) <= (sizes[rest] + sizes[i]) * (100 - percent)
            if across:
                possible &= first[rest] != first[i]
            found[rest[possible]] = True
            found[i] |= possible.any()
    return found


def _tiles(grouped: DataFrame, values: DataFrame) -> GroupedData:
    """The classes of each group with their ``values``, dealt so that any two of them meet in a task.

    A group has blocks of about ``BLOCK`` shingles, and each two blocks meet in a tile of their own.
    """
    blocks = (grouped.join(values.select("node", "n_shingles"), "node").groupBy("centre")
              .agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("blocks")))
    block = F.pmod(F.xxhash64("node"), "blocks")
    placed = grouped.join(blocks, "centre").select(
        "centre", "node", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    placed = placed.select("centre", "node", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                           (F.col("block") <= F.col("other")).alias("first"))
    return placed.join(values, "node").groupBy("centre", "low", "high")


def with_partners(grouped: DataFrame, parities: DataFrame, percent: int) -> DataFrame:
    """The rows of ``grouped`` but for classes that, by parities, are similar to none of their group."""
    def run(tile: pa.Table) -> pa.Table:
        return tile.select(["centre", "node"]).filter(pa.array(partnered(
            tile["n_shingles"].to_numpy(), tile["parity"].to_pylist(), tile["first"].to_numpy(), percent)))

    return _tiles(grouped, parities.withColumnRenamed("doc_id", "node")).applyInArrow(run, "centre long, node long").distinct()


def linked(grouped: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect, within each group of ``grouped``, what its similar pairs connect."""
    def run(tile: pa.Table) -> pa.Table:
        sets = [s.values.to_numpy().view(np.uint64) for s in tile["shingles"]]
        found = forest(tile["node"].to_numpy(), sets, tile["first"].to_numpy(), percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return _tiles(grouped, sets.withColumn("n_shingles", F.size("shingles"))).applyInArrow(run, "a long, b long")


def links(docs: DataFrame, classes: DataFrame, parities: DataFrame, size: int, percent: int) -> DataFrame:
    """Enough links between classes to connect all that similar pairs connect: ``node`` and ``root``.

    ``classes`` has ``node``, the id of a document with the class's set, and ``n_signatures``. ``parities`` has the
    id, number of shingles and parity of all documents.
    """
    members = stored(shared_signatures(docs, classes, size, percent), "members")
    grouped = stored(groups(members.where("crowded")), "groups")
    few = stored(possible(_all_pairs(members.where("not crowded"), grouped), parities, percent), "pairs")
    grouped = stored(with_partners(grouped, parities, percent), "groups")
    asked = grouped.select("node").union(few.select("a")).union(few.select("b")).distinct()
    sets = stored(shingle_sets(docs, asked, size), "shingles")
    similar = compared(few, sets, percent).where("similar").select("a", "b")
    return component_roots(similar.unionByName(linked(grouped, sets, percent)), "a", "b")


def compared(pairs: DataFrame, sets: DataFrame, percent: int, centres: DataFrame | None = None) -> DataFrame:
    """Adds both sets of the pairs ``a``, ``b``, and whether they share at least ``percent`` of their union.

    ``centres`` may give the sets of all ``a``, with more columns to add.
    """
    # Where pairs are few, they are sent to the sets, and only the sets they ask for are moved.
    asked = sets.toDF("b", "b_set").join(pairs.select("b"), "b", "left_semi")
    centres = (centres or sets.toDF("a", "a_set")).join(pairs.select("a"), "a", "left_semi")
    both = (pairs.join(centres, "a").join(asked, "b")
            .withColumn("shared", F.size(F.array_intersect("a_set", "b_set"))))
    return both.withColumn("similar", 100 * F.col("shared") >= percent * (
        F.size("a_set") + F.size("b_set") - F.col("shared")))


def components(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id it is connected to."""
    sketched = stored(sketches(docs, size, percent), "sketches")
    classes = (sketched.where("digest is not null and doc_id is not null").groupBy("digest")
               .agg(F.min("doc_id").alias("node"), F.first("n_signatures").alias("n_signatures")))
    parities = sketched.where("parity is not null and doc_id is not null").select("doc_id", "n_shingles", "parity").distinct()
    roots = links(docs, classes, parities, size, percent)
    named = (classes.select("digest", "node").join(roots, "node", "left")
             .select("digest", F.coalesce("root", "node").alias("component_id")))
    return (sketched.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all documents by the similarity of their three-word shingles."""
    return components(documents.read(spark, tables_dir))


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows and columns of ``docs`` without near duplicates: of each component, one row stays.

    That is the row with the smallest id. Rows are told apart by numbers of their own, so a repeated or null id
    neither saves a copy nor costs another text its place. Texts without words all stay.
    """
    # Numbers depend on how rows are dealt to tasks, so they are written once.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", docs["doc_id"].cast("long").alias("_given"),
                              F.struct(*[docs[f"`{name}`"] for name in docs.columns if name != "text"]).alias("_row")), "numbered")
    found = stored(components(rows.select("doc_id", "text"), size, percent).select("doc_id", "component_id"), "components")
    groups = found.groupBy("component_id").agg(F.count("*").alias("rows")).where("rows > 1").select("component_id")
    grouped = stored(found.join(groups, "component_id").join(rows.select("doc_id", "_given"), "doc_id"), "grouped")
    first = grouped.groupBy("component_id").agg(F.min(F.struct(F.isnull("_given"), "_given", "doc_id")).alias("first"))
    copies = grouped.join(first, "component_id").where("doc_id != first.doc_id").select("doc_id")
    columns = [F.col("text") if name == "text" else F.col("_row")[name].alias(name) for name in docs.columns]
    return _without(rows, copies).select(columns)


def _without(rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is not in ``numbers``.

    All workers get a bit for each row, so that text never moves, however many rows go. Row numbers follow each other within
    a task, hence few bits are unused.
    """
    bucket, bit = F.bitmap_bucket_number(F.col("doc_id")), F.bitmap_bit_position(F.col("doc_id"))
    maps = numbers.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    octet = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    gone = F.getbit(octet, (bit % 8).cast("int")) == 1
    return rows.join(F.broadcast(maps), bucket == F.col("_bucket"), "left").where(~F.coalesce(gone, F.lit(False))).select(rows.columns)
