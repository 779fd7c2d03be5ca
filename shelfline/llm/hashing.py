"""Vectorised hashing of UTF-8 text in Arrow buffers.

Every hash here is a polynomial over the bytes (or words) modulo 2**64,
finished by a mixing step.  Prefix sums make the hash of any substring a
difference of two of them, so a whole batch is hashed in a few numpy passes.
"""

from __future__ import annotations

import ctypes
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i up to ``size``."""
    steps = np.ones((2, size + 1), np.uint64)
    steps[0, 1:], steps[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
    out = np.cumprod(steps, axis=1)
    return out[0], out[1]


def powers_for(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers; sizes are rounded up so that few tables exist."""
    return powers(max(BLOCK, 1 << int(size).bit_length()))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows in them; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def small_batches(spark: SparkSession) -> None:
    """Bound what Spark hands to a task's Python function at once by bytes: texts may be long.

    A session that sets its own limit keeps it.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(name, spark.conf.get(name, "8m"))


def give_back() -> None:
    """Return freed memory to the system.  Spark keeps a task's Python process for later tasks, with all it holds."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def released(run):
    """The same function over batches, giving memory back at its end."""
    def wrapped(batches):
        try:
            yield from run(batches)
        finally:
            give_back()

    return wrapped


def pieces(batches, column: int = 1, size: int = 1 << 20):
    """The same rows in batches of about ``size`` bytes of text, one row at least.

    Small arrays stay in the processor's cache and reuse the same memory.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths) // size
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    hashes = np.sort(hashes)
    return hashes[np.diff(hashes, prepend=~hashes[:1]) != 0]


def word_table(is_word) -> np.ndarray:
    """For each byte, 0 where it separates words and its lower-case form elsewhere."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 255  # no byte of UTF-8
    table[[b for b in range(256) if not is_word(b)]] = 0
    return table


#: Words between ASCII white space.
SPACED = word_table(lambda b: b not in b" \t\n\v\f\r")
#: Words of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = word_table(lambda b: b >= 128 or chr(b).isalnum())


def word_spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray):
    """Blocks of at most about BLOCK bytes, cut between words, with the starts and ends of their words.

    Yields (start of the block, table values of its bytes, starts, ends),
    starts and ends relative to the block.  A word never spans two rows.
    """
    at, size = 0, len(data)
    while at < size:
        to = min(at + BLOCK, size)
        low = table[data[at:to]]
        if to < size:
            row = offsets[np.searchsorted(offsets, to, "right") - 1]
            if row <= at:
                gaps = np.flatnonzero(low == 0)
                if len(gaps):
                    row = at + gaps[-1] + 1
                else:
                    to = int(offsets[np.searchsorted(offsets, to)])
                    low, row = table[data[at:to]], to
            to = int(row)
            low = low[:to - at]
        inside = low != 0
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        rows = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, to)] - at
        first[rows] = inside[rows]
        rows = rows[rows > 0]
        last[rows - 1] = inside[rows - 1]
        yield at, low, np.flatnonzero(first), np.flatnonzero(last) + 1
        at = to


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the offsets of the rows among the words."""
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for at, low, first, last in word_spans(data, offsets, table):
        up, down = powers_for(len(low))
        sums = np.zeros(len(low) + 1, np.uint64)
        np.cumsum(low * up[:len(low)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        starts.append(first + at)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``size`` words, and the rows' offsets among them.

    A row of fewer words, but at least one, has its whole sequence as its only run.
    """
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for k, factor in enumerate(factors):
        total += padded[k:k + len(hashes)] * factor
    valid = np.ones(len(hashes), bool)
    starts, lengths = offsets[:-1], np.diff(offsets)
    for k in range(1, size):
        valid[(offsets[1:] - k)[lengths >= k]] = False
    short = (lengths > 0) & (lengths < size)
    valid[starts[short]] = True
    total[starts[short]] = 0
    for k in range(size - 1):
        own = starts[short & (lengths > k)]
        total[own] += hashes[own + k] * factors[k]
    counts = np.where(short, 1, np.maximum(lengths - size + 1, 0))
    return mix(total[valid]), np.concatenate([[0], np.cumsum(counts)])


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's bigint."""
    return x.view(np.int64)
