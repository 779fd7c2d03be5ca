"""Removal of byte strings that occur more than once in a corpus.

Every window of ``length`` bytes that also starts anywhere else is removed.
The suffixes to sort are chosen by content: each window elects the smallest
hash among its substrings of GRAM bytes as its anchor, so equal windows have
equal anchors at equal places, and one suffix per anchor stands for the run of
windows that elected it (about 70).

1. Anchors are counted.  Most occur once and are done with.
2. Where all runs of an anchor have the same bytes, all their windows repeat.
3. The other runs meet in suffix arrays, sorted from the anchor on by a
   mergesort that compares two suffixes by binary search over prefix hashes.
   Windows repeat where suffixes agree far enough to the right and equal
   hashes say the same of the bytes to the left.  Agreement found by hashes is
   verified on the bytes.
4. An anchor with more different runs than one suffix array takes has its
   windows counted by hash instead, which any number of tasks can share.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.hashing import mix, pieces, powers_for, released, signed, utf8
from shelfline.llm.membership import membership, possible
from shelfline.operators.graph import stored

GRAM = 64
BLOCK = 1 << 18
ARRAY_RUNS = 4096
ARRAY_BYTES = 1 << 21


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = powers_for(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return sums, down


def runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of windows with a common anchor, as arrays: first window, bytes covered, place of the anchor, its key, hash of the bytes."""
    found = [[np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2]
    wide = length - GRAM + 1
    inside = np.zeros(len(data) + 1, np.int32)
    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    np.add.at(inside, offsets[:-1], 1)
    np.add.at(inside, ends, -1)
    inside = np.cumsum(inside[:-1]) > 0
    for at in range(0, max(len(data) - length + 1, 0), BLOCK):
        part = data[at:at + BLOCK + length - 1]
        sums, down = _prefix_sums(part)
        grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[:len(part) - GRAM + 1])
        least = (grams & np.uint64(~0xFFFFF & (1 << 64) - 1)) | np.arange(len(grams), dtype=np.uint64)
        reach = 1
        while reach * 2 <= wide:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < wide:
            least = np.minimum(least[:reach - wide], least[wide - reach:])
        starts = np.flatnonzero(inside[at:at + len(least)])
        if not len(starts):
            continue
        anchors = (least[starts] & np.uint64(0xFFFFF)).astype(np.int64)
        new = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
        first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
        whole = mix((sums[last + length] - sums[first]) * down[first])
        found.append([first + at, last - first + length, anchors[new] - first, grams[anchors[new]], whole])
    return [np.concatenate(x) for x in zip(*found)]


def _text_key(text: bytes) -> int:
    return int.from_bytes(sha256(text).digest()[:8], "little", signed=True)


def _column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    data, offsets = utf8(column)
    view = data.tobytes()
    return data, offsets, [view[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


def _count_rows(length: int):
    """(whole, key, content): a row for each run, and one for each text of at least ``length`` bytes."""
    def rows(batches):
        for batch in pieces(batches):
            data, offsets, texts = _column_bytes(batch.column(1))
            _, _, _, keys, contents = runs(data, offsets, length)
            own = np.array([_text_key(t) for t in texts if len(t) >= length], np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(len(keys) + len(own)) >= len(keys)), pa.array(np.concatenate([signed(keys), own])),
                pa.array(np.concatenate([signed(contents), own]))], ["whole", "key", "content"])

    return rows


RUNS = "text_key bigint, key bigint, content bigint, start bigint, size int, lead int, bytes binary"


def _shared_rows(length: int, shared, mixed):
    """The runs whose anchor may occur again; with their bytes where the anchor's runs may differ."""
    def rows(batches):
        for batch in pieces(batches):
            data, offsets, texts = _column_bytes(batch.column(1))
            first, size, lead, keys, contents = runs(data, offsets, length)
            text_keys = np.array([_text_key(t) for t in texts] or [0], np.int64)
            owner = np.searchsorted(offsets, first, "right") - 1
            once = np.zeros(len(text_keys), bool)
            once[np.unique(text_keys, return_index=True)[1]] = True
            keep = np.flatnonzero(possible(shared, keys) & once[owner])
            _, carrier = np.unique(contents[keep], return_index=True)
            carries = np.zeros(len(keep), bool)
            carries[carrier] = True
            carries &= possible(mixed, keys[keep])
            view = data.tobytes()
            parts = [view[a:a + n] if c else None for a, n, c in zip(first[keep], size[keep], carries)]
            yield pa.RecordBatch.from_arrays([
                pa.array(text_keys[owner[keep]]), pa.array(signed(keys[keep])), pa.array(signed(contents[keep])),
                pa.array((first - offsets[owner])[keep]), pa.array(size[keep], pa.int32()), pa.array(lead[keep], pa.int32()),
                pa.array(parts, pa.binary())], ["text_key", "key", "content", "start", "size", "lead", "bytes"])

    return rows


class Suffixes:
    """Suffixes of one byte string, compared through prefix hashes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self.data, self.starts, self.sizes = np.append(data, 0), starts, sizes
        self.sums, self.down = _prefix_sums(data)

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For how many bytes the suffixes numbered a and b agree: a binary search over equal hashes."""
        low, high = np.zeros(len(a), np.int64), np.minimum(self.sizes[a], self.sizes[b])
        i, j = self.starts[a], self.starts[b]
        left, right = self.down[i], self.down[j]
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high + 1) >> 1
            same = (self.sums[i + middle] - self.sums[i]) * left == (self.sums[j + middle] - self.sums[j]) * right
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Negative, zero or positive as suffix a sorts before, with or after suffix b."""
        same = self.extension(a, b)
        x, y = (np.where(same < self.sizes[k], self.data[self.starts[k] + same].astype(np.int16), -1) for k in (a, b))
        return x - y

    def order(self) -> np.ndarray:
        """Mergesort of all runs of a level at once: each suffix finds its rank in the sibling run by binary search."""
        order, width = np.arange(len(self.starts)), 1
        places = np.arange(len(order))
        while width < len(order):
            run = places // width
            base = (run ^ 1) * width
            low, high = np.zeros(len(order), np.int64), np.clip(len(order) - base, 0, width)
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) >> 1
                sign = self.compare(order[base[open_] + middle], order[open_])
                before = (sign < 0) | ((sign == 0) & (run[open_] & 1 == 1))
                low[open_] = np.where(before, middle + 1, low[open_])
                high[open_] = np.where(before, high[open_], middle)
            merged = np.empty_like(order)
            merged[(run & ~1) * width + places % width + low] = order
            order, width = merged, width * 2
        return order

    def common(self, order: np.ndarray) -> np.ndarray:
        """How far each suffix agrees with the one before it in ``order``, verified on the bytes."""
        common = np.zeros(len(order), np.int64)
        common[1:] = self.extension(order[:-1], order[1:])
        at = np.repeat(np.arange(len(order)), common)
        within = np.arange(len(at)) - np.repeat(np.cumsum(common) - common, common)
        wrong = np.flatnonzero(self.data[self.starts[order[at]] + within] != self.data[self.starts[order[at - 1]] + within])
        np.minimum.at(common, at[wrong], within[wrong])
        return common


def repeated_windows(texts: list[bytes], leads: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each run that also occurs in another one; the first is -1 where none does.

    ``leads``: where each run's anchor starts.  Windows are numbered from the run's first byte.
    """
    sizes = np.array([len(t) for t in texts])
    bases = np.cumsum(sizes) - sizes
    suffixes = Suffixes(np.frombuffer(b"".join(texts), np.uint8), bases + leads, sizes - leads)
    order = suffixes.order()
    common = suffixes.common(order)
    anchors, leads, last = suffixes.starts[order], leads[order], (sizes - length)[order]
    low, high = np.full(len(texts), -1), np.full(len(texts), -1)
    for left in range(int(leads.max(initial=-1)), min(-1, int((leads - last).min(initial=0)) - 1), -1):
        own = np.flatnonzero((left <= leads) & (leads - left <= last))
        if len(own) < 2:
            continue
        agree = np.cumsum(common < length - left)[own].astype(np.uint64)
        before = (suffixes.sums[anchors[own]] - suffixes.sums[anchors[own] - left]) * suffixes.down[anchors[own] - left]
        _, group, count = np.unique(mix(before) + mix(agree), return_inverse=True, return_counts=True)
        again = own[count[group] > 1]
        low[order[again]] = np.where(low[order[again]] < 0, leads[again] - left, low[order[again]])
        high[order[again]] = leads[again] - left
    return low, high


COVERED = "key bigint, content bigint, low int, high int"


def _sort_runs(length: int):
    """Rows (key, content, lead, bytes) in order of keys; a key's rows always meet in the same suffix array."""
    def solve(rows):
        low, high = repeated_windows([r[3] for r in rows], np.array([r[2] for r in rows]), length)
        keep = np.flatnonzero(low >= 0)
        return pa.RecordBatch.from_arrays([
            pa.array([rows[k][0] for k in keep], pa.int64()), pa.array([rows[k][1] for k in keep], pa.int64()),
            pa.array(low[keep], pa.int32()), pa.array(high[keep], pa.int32())], ["key", "content", "low", "high"])

    def cover(batches):
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held >= ARRAY_BYTES and row[0] != rows[-1][0]:
                    yield solve(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[3])
        if rows:
            yield solve(rows)

    return cover


def _window_rows(length: int):
    """(window, key, content, at): the hash of every window of each run."""
    def rows(batches):
        for batch in batches:
            for key, content, _, text in zip(*(c.to_pylist() for c in batch.columns)):
                sums, down = _prefix_sums(np.frombuffer(text, np.uint8))
                count = len(text) - length + 1
                windows = mix((sums[length:] - sums[:count]) * down[:count])
                yield pa.RecordBatch.from_arrays([
                    pa.array(signed(windows)), pa.array(np.full(count, key)), pa.array(np.full(count, content)),
                    pa.array(np.arange(count, dtype=np.int32))], ["window", "key", "content", "at"])

    return rows


def repeated_spans(documents: DataFrame, length: int) -> DataFrame:
    """(text_key, spans): what repeats in each different text, as [start, end) pairs of bytes that may overlap."""
    counts = documents.mapInArrow(released(_count_rows(length)), "whole boolean, key bigint, content bigint")
    shared = stored(counts.groupBy("whole", "key").agg(
        F.count("*").alias("n"), (F.min("content") == F.max("content")).alias("same")).where("n > 1").drop("n"), "shared_anchors")
    copies = shared.where("whole").select(F.col("key").alias("text_key"))
    anchors = shared.where("not whole").select("key", "same")
    found = stored(documents.mapInArrow(released(_shared_rows(length, membership(anchors.select("key")),
                                                     membership(anchors.where("not same").select("key")))), RUNS)
                   .join(anchors, "key"), "shared_runs")
    different = stored(found.where("not same").groupBy("key", "content").agg(
        F.count("*").alias("n"), F.first("lead").alias("lead"), F.max("bytes").alias("bytes")), "different_runs")
    many = stored(different.groupBy("key").agg(F.count("*").alias("runs")).where(F.col("runs") > ARRAY_RUNS), "frequent_anchors")
    narrow = ["key", "content", "lead", "bytes"]
    few = different.join(many, "key", "left_anti").select(narrow).repartition("key").sortWithinPartitions("key") \
        .mapInArrow(released(_sort_runs(length)), COVERED)
    windows = different.join(many, "key", "left_semi").select(narrow) \
        .mapInArrow(released(_window_rows(length)), "window bigint, key bigint, content bigint, at int")
    again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    counted = windows.join(again, "window").groupBy("key", "content").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    twice = different.where("n > 1").select("key", "content", F.lit(0).alias("low"), F.lit(None).cast("int").alias("high"))
    covered = stored(few.unionByName(counted).unionByName(twice).groupBy("key", "content").agg(
        F.min("low").alias("low"), F.max(F.coalesce("high", F.lit(1 << 30))).alias("high")), "covered_runs")
    plain = found.where("same").select("text_key", "start", F.expr("start + size").alias("end"))
    partial = found.where("not same").join(covered, ["key", "content"]).select(
        "text_key", F.expr("start + low").alias("start"), F.expr(f"start + least(high + {length}, size)").alias("end"))
    spans = plain.unionByName(partial).join(copies, "text_key", "left_anti").groupBy("text_key") \
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    whole = copies.select("text_key", F.expr("array(struct(0L as start, cast(null as bigint) as end))").alias("spans"))
    return stored(spans.unionByName(whole), "repeated_spans")


def remove_repeats(documents: DataFrame, length: int = 200, texts: bool = False) -> DataFrame:
    """Every row with the bytes removed that a string of ``length`` bytes covers which also starts elsewhere.

    ``documents`` has text; its other columns are kept.  Strings are judged on the input, so all
    occurrences go, in the same text or another; they never span two texts and may overlap.  Adds n_bytes,
    n_removed, n_spans (maximal removed runs), kept_sha256 and kept (binary: the remaining bytes; with ``texts``
    for every row, else at least where something was removed).  A null text counts as empty; repeated rows repeat
    each other.  Columns that have one of these names already are replaced.
    """
    spans = repeated_spans(documents.select(F.lit(None).cast("bigint").alias("none"), "text"), length)
    wanted = membership(spans.select("text_key"))
    others = [c for c in documents.columns if c not in ("text", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")]
    facts = "text_key bigint, n_bytes bigint, sha256 string, body binary"

    def measure(batches):
        for batch in pieces(batches):
            _, _, found = _column_bytes(batch.column(1))
            hashes = [sha256(t) for t in found]
            keys = np.array([int.from_bytes(h.digest()[:8], "little", signed=True) for h in hashes] or [0], np.int64)
            touched = possible(wanted, keys.view(np.uint64))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(keys[:len(found)]), pa.array(map(len, found), pa.int64()),
                pa.array([h.hexdigest() for h in hashes], pa.string()),
                pa.array([t if x or texts else None for t, x in zip(found, touched)], pa.binary())],
                ["row", "text_key", "n_bytes", "sha256", "body"])

    def cut(batches):
        for batch in pieces(batches, 4):
            out = {"n_removed": [], "n_spans": [], "kept_sha256": [], "kept": []}
            for size, digest, body, spans in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4, 5))):
                kept, at, removed, count = [], 0, 0, 0
                for start, end in sorted((s["start"], size if s["end"] is None else s["end"]) for s in spans or ()):
                    if start > at or not count:
                        kept.append(body[at:start])
                        count += 1
                        removed += end - start
                    else:
                        removed += max(end - at, 0)
                    at = max(at, end)
                rest = b"".join([*kept, body[at:]]) if count else body
                for name, value in zip(out, (removed, count, sha256(rest).hexdigest() if count else digest, rest)):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(out["n_removed"], pa.int64()), pa.array(
                out["n_spans"], pa.int64()), pa.array(out["kept_sha256"], pa.string()), pa.array(out["kept"], pa.binary())],
                ["row", "n_bytes", *out])

    row = documents.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), "text")
    kind = row.schema["row"].dataType.simpleString()
    measured = row.mapInArrow(released(measure), f"row {kind}, {facts}")
    result = measured.join(spans, "text_key", "left").select("row", "text_key", "n_bytes", "sha256", "body", "spans") \
        .mapInArrow(released(cut), f"row {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
    return result.select("row.*", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the strings of 200 bytes that occur more than once."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(documents, 200).drop("kept")
