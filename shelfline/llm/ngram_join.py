"""Exact Jaccard similarity join of documents on word n-grams.

A document is the set of its distinct word n-grams (hashed to 64 bits).  Two
documents link when their sets' Jaccard similarity reaches a whole
percentage.  The join is exact and works in these steps:

1. Equal sets are one node, whatever the number of copies.
2. Two similar sets differ in a bounded number of n-grams.  Cut by hash into
   more groups than that, they agree on a whole group, so an equi-join on the
   groups' hashes brings all pairs that can link together: all sets that own
   one hash are in the star of the smallest of them.
3. N-grams are hashed into groups and a set is the point of its
   counts per group.  The distance of two points is at most the number of
   n-grams in which the sets differ, so most pairs of a star are ruled out
   without their texts.  Larger sets have more groups: in groups of many n-grams
   the counts of unrelated sets are alike.  What the others connect is a region; sets that merely share
   a passage are in none and go no further.
4. Pairs of a region are verified on the n-grams themselves, except where both
   are connected already.  Upper corners of the counts of LEAF_ROWS sets
   rule out many at once.

Larger stars and regions are dealt into blocks of bounded size, and each
pair of blocks is compared apart, so no task ever holds more.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.hashing import SPACED, distinct, mix, pieces, released, shingles, small_batches, utf8, words
from shelfline.llm.membership import membership, possible
from shelfline.operators.graph import connected_components, stored

DIMENSIONS = 64
MOST_DIMENSIONS = 4096
GROUP_NGRAMS = 4
LEAF_ROWS = 512
LEAF_NGRAMS = 1 << 19
BLOCK_NGRAMS = 1 << 20
BLOCK_POINTS = 1 << 13
POINT_NGRAMS = 1 << 10
HELD_KEYS = 1 << 20
KEY_BYTES = 6
LINKS = "a bigint, b bigint"


class Agreement:
    """Keys that any two sets of at least ``percent`` similarity have in common."""

    def __init__(self, percent: int):
        if not 65 <= percent <= 100:
            raise ValueError("similarity must be 65 to 100 %: less similar sets need not agree on any group")
        self.percent = percent
        self.tops, self.differing = [1], [0]
        while self.tops[-1] < 1 << 40:
            top = self.tops[-1] * 3 // 2 + 1
            self.tops.append(top)
            self.differing.append((100 - percent) * (top + top * 100 // percent) // (100 + percent))

    def keys(self, ngrams: np.ndarray) -> np.ndarray:
        """``ngrams``: the set, sorted.

        Sets are ranked by size.  A set uses the cuts of its own rank and of all
        smaller ranks that a similar set may have.  Sets that differ in at
        most d n-grams agree on one of d + 1 groups; only a group with n-grams
        makes a key, so ever finer cuts follow until d + 1 groups have some.
        """
        size = len(ngrams)
        rank = bisect_left(self.tops, size)
        ranks = [rank]
        while ranks[-1] > 0 and self.percent * size <= 100 * self.tops[ranks[-1] - 1]:
            ranks.append(ranks[-1] - 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(mix(ngrams), out=sums[1:])
        found = [np.zeros(0, np.uint64)]
        for rank in ranks:
            needed = self.differing[rank] + 1
            groups = needed + needed // 32 + 1
            while needed > 1:
                edges = np.arange(1, groups, dtype=np.uint64) * np.uint64((1 << 64) // groups)
                cuts = np.concatenate([[0], np.searchsorted(ngrams, edges), [size]])
                cuts = cuts[np.flatnonzero(np.diff(cuts, append=-1))]
                found.append(mix(np.diff(sums[cuts]) + np.uint64(rank << 50 | groups)))
                if len(cuts) > needed:
                    break
                groups += groups // 8 + 1
        return np.concatenate(found)


def ngram_sets(text: pa.Array, size: int):
    """The sorted distinct n-gram hashes of each row."""
    hashes, offsets = shingles(*words(*utf8(text), SPACED), size)
    return (distinct(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:]))


def _digest(ngrams: np.ndarray) -> int:
    return int.from_bytes(blake2b(ngrams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _tile(ngrams: np.ndarray) -> int:
    """The set's counts in four coarse groups as one number, so that sets with similar counts sort together."""
    cuts = np.searchsorted(ngrams, np.arange(1, 4, dtype=np.uint64) << np.uint64(62))
    return sum(int(c) << 16 * k for k, c in enumerate(np.minimum(np.diff(cuts, prepend=0), 32767)))


def _point(ngrams: np.ndarray) -> bytes:
    """The set's counts in DIMENSIONS groups, each cut in halves until it has GROUP_NGRAMS n-grams on average or there are MOST_DIMENSIONS.

    Counts beyond a byte are cut to it, which brings points nearer and loses no pair.
    """
    groups = DIMENSIONS
    while groups * GROUP_NGRAMS < len(ngrams) and groups < MOST_DIMENSIONS:
        groups *= 2
    own = (ngrams >> np.uint64(65 - groups.bit_length())).astype(np.int64)
    return np.minimum(np.bincount(own, minlength=groups), 255).astype(np.uint8).tobytes()


def _sketches(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: its set's size, digest, tile and point, and the agreement keys.

    Of equal sets in one batch only the first carries keys.  Further bigint columns come along.
    """
    def sketch(batches):
        agreement = Agreement(percent)
        for batch in pieces(batches):
            sizes, digests, tiles, points, keys, seen = [], [], [], [], [], set()
            for ngrams in ngram_sets(batch.column(1), size):
                sizes.append(len(ngrams))
                digests.append(_digest(ngrams) if len(ngrams) else None)
                tiles.append(_tile(ngrams))
                new = len(ngrams) and digests[-1] not in seen
                points.append(_point(ngrams) if new else None)
                keys.append(agreement.keys(ngrams) if new else ngrams[:0])
                seen.add(digests[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), pa.array(tiles, pa.int64()),
                 pa.array(points, pa.binary()), pa.array([k.tobytes() for k in keys], pa.binary()), *batch.columns[2:]],
                ["doc_id", "n_shingles", "digest", "tile", "point", "keys", *batch.schema.names[2:]])

    kept = "".join(f", {c} bigint" for c in documents.columns[2:])
    return documents.mapInArrow(released(sketch), f"doc_id bigint, n_shingles bigint, digest bigint, tile bigint, point binary, keys binary{kept}")


def _deal(parts: int):
    """Rows (digest, keys) to rows (part, keys, owners): all keys of one range of values have the same part."""
    def block(keys, owners):
        keys, owners = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(keys)
        keys, owners = keys[order], owners[order]
        cuts = np.searchsorted(keys, np.arange(1, parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts))
        cuts = np.concatenate([[0], cuts, [len(keys)]])
        low = np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES])
        rows = [(p, low[a:b].tobytes(), owners[a:b].tobytes()) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                                          ["part", "keys", "owners"])

    def deal(batches):
        keys, owners, held = [], [], 0
        for batch in batches:
            for digest, own in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(np.frombuffer(own.as_py(), np.uint64))
                owners.append(np.full(len(keys[-1]), digest, np.int64))
                held += len(keys[-1])
                if held >= HELD_KEYS:
                    yield block(keys, owners)
                    keys, owners, held = [], [], 0
        if held:
            yield block(keys, owners)

    return deal


def _stars(batches):
    """Rows (part, keys, owners) in order of parts to (star, digest) for all owners of a key that several sets have.

    The star is the smallest owner, so keys with the same owners make the same rows.  One part is held at a time.
    """
    def shared(keys, owners):
        same = keys[1:] == keys[:-1]
        several = (np.append(same, False) | np.append(False, same))[:len(keys)]
        return keys[several], owners[several]

    def solve(keys, owners):
        low = np.frombuffer(b"".join(keys), np.uint8).reshape(-1, KEY_BYTES)
        whole = np.zeros((len(low), 8), np.uint8)
        whole[:, :KEY_BYTES] = low
        keys, owners = whole.view("<u8").ravel(), np.frombuffer(b"".join(owners), np.int64)
        order = np.argsort(keys)
        keys, owners = shared(keys[order], owners[order])
        order = np.lexsort((owners, keys))
        keys, owners = keys[order], owners[order]
        new = (np.diff(keys, prepend=~keys[:1]) != 0) | (np.diff(owners, prepend=~owners[:1]) != 0)
        keys, owners = shared(keys[new], owners[new])
        starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
        first = np.repeat(np.minimum.reduceat(owners, starts), np.diff(starts, append=len(keys))) if len(keys) else owners
        order = np.lexsort((owners, first))
        first, owners = first[order], owners[order]
        new = (np.diff(first, prepend=~first[:1]) != 0) | (np.diff(owners, prepend=~owners[:1]) != 0)
        return pa.RecordBatch.from_arrays([pa.array(first[new]), pa.array(owners[new])], ["star", "digest"])

    part, keys, owners = None, [], []
    for batch in batches:
        for own, key, owner in zip(*(column.to_pylist() for column in batch.columns)):
            if own != part and keys:
                yield solve(keys, owners)
                keys, owners = [], []
            part = own
            keys.append(key)
            owners.append(owner)
    if keys:
        yield solve(keys, owners)


def _in_blocks(rows: DataFrame, group: str, weight: Column, most: int) -> DataFrame:
    """``rows`` with low, high and block: a row for each pair of blocks of its group that it takes part in.

    A group of a weight up to ``most`` is one block.
    """
    large = rows.groupBy(group).agg(F.ceil(F.sum(weight) / most).cast("int").alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    return rows.join(large, group, "left").withColumn("block", F.pmod(F.xxhash64("digest"), blocks).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))) \
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("blocks", "other")


def _near_points(percent: int):
    """Rows (star, low, high, block, n_shingles, digest, point), those of a pair of blocks together in order of size.

    Returns pairs of sets whose points leave room for a link, enough of them to connect all such pairs.
    Points of different sizes are compared in the groups of the smaller one.
    """
    def connect(block, sizes, digests, points, across):
        count, found = len(sizes), []
        root, ends = np.arange(count), np.searchsorted(sizes, sizes * 100 // percent, "right")
        groups = np.array([len(p) for p in points])
        for first in np.flatnonzero(np.diff(groups, prepend=0)):
            last = np.searchsorted(groups, groups[first], "right")
            counts = np.stack([p.reshape(groups[first], -1).sum(1, dtype=np.int16) for p in points[first:ends[last - 1]]])
            for i in range(first, last):
                rest = i + 1 + np.flatnonzero(root[i + 1:ends[i]] != root[i])
                if across:
                    rest = rest[block[rest] != block[i]]
                if len(rest):
                    apart = np.abs(counts[rest - first] - counts[i - first]).sum(1, dtype=np.int64)
                    for j in rest[(100 + percent) * apart <= (100 - percent) * (sizes[rest] + sizes[i])]:
                        if root[j] != root[i]:
                            found.append((digests[i], digests[j]))
                            root[root == root[j]] = root[i]
        return found

    def solve(numbers, points):
        cuts = np.flatnonzero(np.append(True, (numbers[1:, :3] != numbers[:-1, :3]).any(1)))
        found = []
        for a, b in zip(cuts, np.append(cuts[1:], len(numbers))):
            if b - a > 1:
                found += connect(*numbers[a:b, 3:].T, points[a:b], numbers[a, 1] != numbers[a, 2])
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    def compare(batches):
        numbers, points = np.zeros((0, 6), np.int64), []
        for batch in batches:
            own = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(6)], 1)
            numbers = np.concatenate([numbers, own])
            points += [np.frombuffer(p, np.uint8) for p in batch.column(6).to_pylist()]
            last = len(numbers) and int(np.argmax((numbers[:, :3] == numbers[-1, :3]).all(1)))
            if last:
                yield solve(numbers[:last], points[:last])
                numbers, points = numbers[last:], points[last:]
        if len(numbers):
            yield solve(numbers, points)

    return compare


def _regions(sketches: DataFrame, percent: int) -> DataFrame:
    """(region, digest, row_key, n_shingles, tile) of the sets that may link with another, those that may link in one region.

    Keys travel as blocks of bytes, dealt into as many ranges as keep each small.  Only their lower
    KEY_BYTES bytes are compared: two keys taken for one make a star larger, and no link is lost.
    """
    keyed = sketches.where("octet_length(keys) > 0")
    parts = 1 + (keyed.agg(F.sum(F.octet_length("keys").cast("bigint"))).first()[0] or 0) // (8 * HELD_KEYS)
    dealt = keyed.select("digest", "keys").mapInArrow(released(_deal(parts)), "part int, keys binary, owners binary")
    stars = stored(dealt.repartition("part").sortWithinPartitions("part").mapInArrow(released(_stars), "star bigint, digest bigint")
                   .distinct(), "stars")
    first = keyed.groupBy("digest").agg(F.min(F.struct("row_key", "n_shingles", "tile", "point")).alias("first"))
    members = stored(first.join(stars.select("digest").distinct(), "digest").select("digest", "first.*"), "members")
    key = ["star", "low", "high"]
    sized = stars.join(members.select("digest", "n_shingles"), "digest")
    # A point takes at most half a byte for each n-gram, so blocks of long sets have fewer of them.
    weight = F.least(F.greatest("n_shingles", F.lit(POINT_NGRAMS)), F.lit(2 * MOST_DIMENSIONS))
    pairs = _in_blocks(sized, "star", weight, BLOCK_POINTS * POINT_NGRAMS).join(members.select("digest", "point"), "digest") \
        .select(*key, "block", "n_shingles", "digest", "point").repartition(*key).sortWithinPartitions(*key, "n_shingles")
    regions = stored(connected_components(pairs.mapInArrow(released(_near_points(percent)), LINKS))
                     .select(F.col("node").alias("digest"), F.col("component").alias("region")), "regions")
    return members.drop("point").join(regions, "digest")


class _Sets:
    """Sets with their count vectors; ``links`` finds a spanning part of the links among them."""

    def __init__(self, digests: list[int], sets: list[np.ndarray], percent: int):
        self.digests, self.sets, self.percent = digests, sets, percent
        self.sizes = np.array([len(s) for s in sets])
        edges = np.arange(1, DIMENSIONS, dtype=np.uint64) * np.uint64((1 << 64) // DIMENSIONS)
        cuts = [np.searchsorted(s, edges) for s in sets]
        self.counts = np.diff(np.array(cuts), prepend=0, append=self.sizes[:, None], axis=1).astype(np.int32)

    def links(self, leaf: np.ndarray, side: np.ndarray | None = None) -> list[tuple[int, int]]:
        """Links between sets that those found before don't connect yet.

        ``leaf`` is each set's leaf, in ascending order.  With ``side``, only sets of different sides are compared.
        """
        count, found = len(self.sets), []
        starts = np.concatenate([[0], np.cumsum(self.sizes)])
        _, ids = np.unique(np.concatenate(self.sets), return_inverse=True)
        root, own = np.arange(count), np.zeros(len(ids), bool)
        firsts = np.flatnonzero(np.diff(leaf, prepend=-1))
        corners, lows = np.maximum.reduceat(self.counts, firsts), np.minimum.reduceat(self.sizes, firsts)
        for i in range(count - 1):
            rest = i + 1 + np.flatnonzero(root[i + 1:] != root[i])
            rest = rest[self._near(corners, lows, i)[leaf[rest]]]
            if side is not None:
                rest = rest[side[rest] != side[i]]
            rest = rest[self._near(self.counts[rest], self.sizes[rest], i)]
            if not len(rest):
                continue
            own[ids[starts[i]:starts[i + 1]]] = True
            for j in rest:
                if root[j] == root[i]:
                    continue
                overlap = np.count_nonzero(own[ids[starts[j]:starts[j + 1]]])
                if 100 * overlap >= self.percent * (self.sizes[i] + self.sizes[j] - overlap):
                    found.append((self.digests[i], self.digests[j]))
                    root[root == root[j]] = root[i]
            own[ids[starts[i]:starts[i + 1]]] = False
        return found

    def _near(self, corners: np.ndarray, sizes: np.ndarray, i: int) -> np.ndarray:
        """Whether the summed smaller coordinates leave room for a link with set i."""
        most = np.minimum(corners, self.counts[i]).sum(1)
        return (100 + self.percent) * most >= self.percent * (sizes + self.sizes[i])


def _compared(size: int, percent: int):
    """Rows (region, low, high, block, text), those of a pair of blocks together and similar counts near each other, to their links.

    One pair of blocks is held at a time; equal sets count once.
    """
    def solve(key, blocks, digests, sets):
        held = np.cumsum([len(s) for s in sets]) // LEAF_NGRAMS + np.arange(len(sets)) // LEAF_ROWS
        side = None if key[1] == key[2] else np.array(blocks)
        found = _Sets(digests, sets, percent).links(np.cumsum(np.diff(held, prepend=0) > 0), side)
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    def compare(batches):
        key, blocks, digests, sets = None, [], [], []
        for batch in pieces(batches, 4):
            keys = zip(*(batch.column(k).to_pylist() for k in range(3)))
            for own, block, ngrams in zip(keys, batch.column(3).to_pylist(), ngram_sets(batch.column(4), size)):
                if own != key:
                    if len(sets) > 1:
                        yield solve(key, blocks, digests, sets)
                    key, blocks, digests, sets = own, [], [], []
                digest = _digest(ngrams)
                if not digests or digests[-1] != digest:
                    blocks.append(block)
                    digests.append(digest)
                    sets.append(ngrams)
        if len(sets) > 1:
            yield solve(key, blocks, digests, sets)

    return compare


def _links(documents: DataFrame, sketches: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b): links between different sets, enough of them to connect all that are linked."""
    members = stored(_regions(sketches, percent), "region_members")
    wanted = membership(members.select("row_key"))

    def needed(batches):
        for batch in batches:
            yield batch.filter(pa.array(possible(wanted, batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))))

    # Texts are shuffled, not their n-grams: they compress to a fraction of the size.
    texts = documents.select("row_key", "text").mapInArrow(released(needed), "row_key bigint, text string")
    dealt = _in_blocks(members, "region", F.col("n_shingles"), BLOCK_NGRAMS)
    key = ["region", "low", "high"]
    return texts.join(dealt, "row_key").repartition(*key).sortWithinPartitions(*key, "n_shingles", "tile", "digest") \
        .select(*key, "block", "text").mapInArrow(released(_compared(size, percent)), LINKS)


def _grouped(documents: DataFrame, size: int, percent: int, row: Column) -> DataFrame:
    """Every document's sketch with first, the smallest ``row`` of its component; null for most that link with nothing."""
    Agreement(percent)
    small_batches(documents.sparkSession)
    documents = documents.withColumn("row_key", F.xxhash64("doc_id", "text"))
    sketches = stored(_sketches(documents, size, percent), "sketches")
    linked = connected_components(_links(documents, sketches, size, percent)).withColumnRenamed("node", "digest")
    smallest = sketches.where("digest is not null").groupBy("digest").agg(F.min(row).alias("first"), F.count("*").alias("copies"))
    named = stored(smallest.join(linked, "digest", "left"), "named_sets")
    groups = named.where("component is not null").groupBy("component").agg(F.min("first").alias("smallest"))
    names = stored(named.join(groups, "component", "left").where("copies > 1 or component is not null")
                   .select("digest", F.coalesce("smallest", "first").alias("first")), "names")
    return sketches.drop("row_key", "tile", "point", "keys").join(names, "digest", "left")


def ngram_components(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` % (65 to 100).

    ``documents`` has doc_id and text; other columns are ignored.  Returns one row per
    document: doc_id, n_shingles (size of its set) and component_id, the smallest doc_id
    that links reach from it, itself included.  Words are separated by ASCII white space and
    compared with A-Z in lower case.  A text of fewer than ``size`` words is one n-gram; a
    null text or one without words has none and links with nothing.  Repeated rows are kept, each
    with its result; a null doc_id is kept and never names a component that has another.
    """
    return _grouped(documents.select("doc_id", "text"), size, percent, F.col("doc_id")) \
        .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, text_key) of all documents but one in each group of ``ngram_components``; text_key is xxhash64 of the text.

    The one left out has the smallest doc_id, or none if no document of the group has one.  Documents
    are told apart by id and text, so one id may stand on different texts.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    grouped = _grouped(documents.select("doc_id", "text", F.xxhash64("text").alias("text_key")), size, percent, row)
    return grouped.where(F.col("first").isNotNull() & (F.col("first") != row)).select("doc_id", "text_key").distinct()


def four_word_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: sets of four-word shingles that agree by 85 % or more."""
    return ngram_components(spark.read.parquet(f"{folder}/documents.parquet"), 4, 85)
