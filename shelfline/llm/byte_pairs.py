"""Byte-level BPE encoding and decoding with numpy.

Texts are split by a pattern; each different piece is encoded once and
remembered.  New pieces of equal length form a matrix of token ids.  In each
round every row merges its leftmost pair of the smallest rank, found in a hash
table of pairs, and closes the gap; rows without a pair to merge leave.
"""

from __future__ import annotations

import heapq
import os
from base64 import b64decode

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.hashing import mix, pieces, released, small_batches

#: The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)
#: Different pieces that a task remembers before it starts anew: about 15 MB.
REMEMBERED = 1 << 16
MATRIX_BYTES = 1024


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file of base64 tokens with their ranks."""
    with open(path, "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PairTable:
    """The rank of the token that two neighbouring tokens make, by hash with linear probing."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[t[:k]] << 32 | ranks[t[k:]], r) for t, r in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        keys, values = np.array(pairs, np.int64).reshape(-1, 2).T
        self.bits = max(4, int(len(keys) * 4).bit_length())
        self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, NONE, np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] < 0
            _, first = np.unique(slots, return_index=True)
            first = first[free[first]]
            self.keys[slots[first]], self.values[slots[first]] = keys[first], values[first]
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, values, slots = keys[rest], values[rest], (slots[rest] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.view(np.uint64)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._slots(keys)
        out = np.where(self.keys[slots] == keys, self.values[slots], NONE)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            held = self.keys[slots[open_]]
            hit = open_[held == keys[open_]]
            out[hit] = self.values[slots[hit]]
            open_ = open_[(held != keys[open_]) & (held >= 0)]
        return out.reshape(left.shape)


class Encoder:
    """Encodes texts to token ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.split, self.pairs = ranks, regex.compile(pattern).findall, PairTable(ranks)
        self.bytes_ = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.places, self.ids = np.zeros((0, 2), np.int64), np.zeros(0, np.int32)

    def _merge(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge a matrix of byte tokens; gives the matrix and each row's number of tokens."""
        done, sizes = ids.copy(), np.full(len(ids), ids.shape[1])
        rows, ranks = np.arange(len(ids)), self.pairs.find(ids[:, :-1], ids[:, 1:])
        while ranks.shape[1]:
            column = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), column]
            stop = best == NONE
            done[rows[stop], :ids.shape[1]], sizes[rows[stop]] = ids[stop], ids.shape[1]
            go = ~stop
            rows, ids, ranks, column, best = rows[go], ids[go], ranks[go], column[go], best[go]
            if not len(rows):
                return done, sizes
            each, width = np.arange(len(rows)), ids.shape[1]
            ids[each, column] = best
            later = np.arange(width - 1)
            ids = np.take_along_axis(ids, later + (later > column[:, None]), 1)
            later = np.arange(width - 2)
            ranks = np.take_along_axis(ranks, later + (later >= column[:, None]), 1)
            for own, at in ((np.flatnonzero(column > 0), column - 1), (np.flatnonzero(column < width - 2), column)):
                ranks[own, at[own]] = self.pairs.find(ids[own, at[own]], ids[own, at[own] + 1])
        done[rows, :1], sizes[rows] = ids, 1
        return done, sizes

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, with a heap of pairs."""
        ids = self.bytes_[np.frombuffer(piece, np.uint8)]
        ranks = self.pairs.find(ids[:-1], ids[1:])
        ids, after, before = ids.tolist(), list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(int(ranks[k]), int(k)) for k in np.flatnonzero(ranks != NONE)]
        heapq.heapify(heap)
        rank = lambda a, b: int(self.pairs.find(np.array([ids[a]]), np.array([ids[b]]))[0])
        while heap:
            best, k = heapq.heappop(heap)
            other = after[k]
            if ids[k] < 0 or other >= len(ids) or rank(k, other) != best:
                continue
            ids[k], ids[other], after[k] = best, -1, after[other]
            if after[k] < len(ids):
                before[after[k]] = k
            for a, b in ((before[k], k), (k, after[k])):
                if a >= 0 and b < len(ids) and (found := rank(a, b)) != NONE:
                    heapq.heappush(heap, (found, a))
        return np.array([i for i in ids if i >= 0], np.int32)

    def _learn(self, new: list[str]) -> None:
        """Encode pieces that are not known yet, by length."""
        by_size: dict[int, list[tuple[int, bytes]]] = {}
        found: list = [None] * len(new)
        for k, piece in enumerate(new):
            data = piece.encode()
            if (rank := self.ranks.get(data)) is not None:
                found[k] = np.array([rank], np.int32)
            elif len(data) > MATRIX_BYTES:
                found[k] = self._merge_long(data)
            else:
                by_size.setdefault(len(data), []).append((k, data))
        for size, group in by_size.items():
            for at in range(0, len(group), step := max(1, (1 << 20) // size)):
                part = group[at:at + step]
                ids, sizes = self._merge(self.bytes_[np.frombuffer(b"".join(d for _, d in part), np.uint8).reshape(-1, size)])
                for (k, _), row, n in zip(part, ids, sizes):
                    found[k] = row[:n]
        sizes = np.array([len(x) for x in found])
        self.places = np.concatenate([self.places, np.stack([len(self.ids) + np.cumsum(sizes) - sizes, sizes], 1)])
        self.ids = np.concatenate([self.ids, *found])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and each text's offsets among them."""
        if len(self.known) > REMEMBERED:
            self._forget()
        known, before = self.known, len(self.known)
        numbers = [[known.setdefault(p, len(known)) for p in self.split(text)] for text in texts]
        if len(known) > before:
            self._learn(list(known)[before:])
        counts = np.array([len(n) for n in numbers])
        places = self.places[np.fromiter((x for n in numbers for x in n), np.int64, int(counts.sum()))]
        ends = np.cumsum(places[:, 1])
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(places[:, 0] - ends + places[:, 1], places[:, 1])
        return self.ids[at], np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]


class Decoder:
    """Decodes token ids to bytes; needs only the tokens, without what encoding looks up."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(t) for t in tokens])
        self.starts, self.flat = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, and each id's end among them."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - ends + sizes, sizes)], ends


def _mapped(table: DataFrame, column: str, added: str, kind: str, convert, codec) -> DataFrame:
    """``table`` with a column made by ``convert``, which uses ``codec``, from batches of ``column``; a column of the same name gives way."""
    others = [F.col(f"`{c}`") for c in table.columns if c != added]
    rows = table.select(F.struct(*others).alias("row"), F.col(column).alias("source"))
    small_batches(table.sparkSession)

    def run(batches):
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), convert(batch.column(1))], ["row", "made"])
        codec(False)

    row = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(released(run), f"row {row}, made {kind}").select("row.*", F.col("made").alias(added))


def _codec(table: DataFrame, rank_file: str, kind: type):
    """An Encoder or Decoder per task, until it is not wanted any more; made from ranks that the driver read (one vocabulary, a few MB)."""
    ranks, made = table.sparkSession.sparkContext.broadcast(read_ranks(rank_file)), []

    def codec(wanted: bool = True) -> Encoder | Decoder | None:
        if not wanted:
            made.clear()
        elif not made:
            made.append(kind(ranks.value))
        return made[0] if made else None

    return codec


def encode(documents: DataFrame, rank_file: str) -> DataFrame:
    """``documents`` with ids: its text's token ids as little-endian unsigned 32-bit integers.

    There are no special tokens.  A null or empty text has no ids.  Whole texts are encoded, however long.
    """
    codec = _codec(documents, rank_file, Encoder)

    def convert(texts: pa.Array) -> pa.Array:
        ids, offsets = codec().encode(texts.fill_null("").to_pylist())
        data = ids.astype("<u4").tobytes()
        return pa.array([data[4 * a:4 * b] for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())

    return _mapped(documents, "text", "ids", "binary", convert, codec)


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with decoded: the bytes that its ids stand for."""
    codec = _codec(encoded, rank_file, Decoder)

    def convert(column: pa.Array) -> pa.Array:
        rows = column.fill_null(b"").to_pylist()
        data, ends = codec().decode(np.frombuffer(b"".join(rows), "<u4").astype(np.int64))
        cuts = np.concatenate([[0], ends])[np.cumsum([0, *(len(r) // 4 for r in rows)])]
        data = data.tobytes()
        return pa.array([data[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())

    return _mapped(encoded, "ids", "decoded", "binary", convert, codec)


def token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes decoded from them."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = encode(documents, ranks).drop("text")
    return decode(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
