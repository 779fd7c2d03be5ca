"""Benchmark passages in training documents, found with a positional inverted index.

The index is split by document: each task indexes the words of its own
documents (a posting is a place in the text) and answers all benchmark windows
from it, so no posting is ever shuffled.  A window is answered from its rarest
word's postings: each gives a place where the window may start, and the other
words' lists, shifted by their offsets, thin these places out, rarer words
first.  The benchmark goes to the tasks in blocks of a fixed size.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.hashing import ALPHANUMERIC, pieces, released, utf8, words
from shelfline.operators.graph import stored

BLOCK_BYTES = 16 << 20
HITS = "n_words bigint, hits array<int>, items array<bigint>"


class Windows:
    """The windows of some benchmark items, as rows of term numbers (-1 beyond a short item's end)."""

    def __init__(self, ids: list, texts: list, size: int):
        hashes, offsets = words(*utf8(pa.array(texts, pa.string())), ALPHANUMERIC)
        self.vocabulary, terms = np.unique(hashes, return_inverse=True)
        rows, items = [np.zeros((0, size), np.int64)], [np.zeros(0, np.int64)]
        for item, a, b in zip(ids, offsets[:-1], offsets[1:]):
            own = terms[a:b]
            if 0 < len(own) < size:
                own = np.append(own, np.full(size - len(own), -1))
            if len(own):
                rows.append(np.unique(np.lib.stride_tricks.sliding_window_view(own, size), axis=0))
                items.append(np.full(len(rows[-1]), item))
        self.terms, self.items = np.concatenate(rows), np.concatenate(items)
        self.sizes = (self.terms >= 0).sum(1)

    def find(self, hashes: np.ndarray, offsets: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """(window, first word) of all occurrences within one row of ``offsets``.

        With ``slack``, a word may stand up to so many places from where the rarest word puts it.
        """
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.terms) or not len(hashes):
            return none
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        text = np.where(self.vocabulary[at] == hashes, at, -2)
        known = np.flatnonzero(text >= 0)
        postings = known[np.argsort(text[known], kind="stable")]
        counts = np.bincount(text[known], minlength=len(self.vocabulary))
        firsts = np.cumsum(counts) - counts
        frequency = np.where(self.terms >= 0, counts[self.terms], len(hashes) + 1)
        alive = np.flatnonzero((frequency > 0).all(1))
        if not len(alive):
            return none
        columns = np.argsort(frequency[alive], axis=1, kind="stable")
        rarest = self.terms[alive, columns[:, 0]]
        many = counts[rarest]
        window = np.repeat(np.arange(len(alive)), many)
        start = postings[np.repeat(firsts[rarest] - np.cumsum(many) + many, many) + np.arange(len(window))] - columns[window, 0]
        row_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        sizes = self.sizes[alive]
        inside = (start >= 0) & (start + sizes[window] <= len(text))
        window, start = window[inside], start[inside]
        inside = row_of[start] == row_of[start + sizes[window] - 1]
        window, start = window[inside], start[inside]
        for k in range(1, self.terms.shape[1]):
            column = columns[window, k]
            term = self.terms[alive[window], column]
            here = term < 0
            for shift in range(-slack, slack + 1):
                place = np.clip(start + column + shift, 0, len(text) - 1)
                here |= (text[place] == term) & (row_of[place] == row_of[start])
            window, start = window[here], start[here]
        return alive[window], start


def _search(index, slack: int):
    """Adds the hits of one block of the benchmark to each row; a hit is the number of a word."""
    def search(batches):
        for batch in pieces(batches, 1, 4 << 20):
            hashes, offsets = words(*utf8(batch.column(1)), ALPHANUMERIC)
            windows = index.value
            window, start = windows.find(hashes, offsets, slack)
            covered = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(covered, start, 1)
            np.add.at(covered, start + windows.sizes[window], -1)
            places = np.flatnonzero(np.cumsum(covered[:-1]))
            row = np.searchsorted(offsets, start, "right") - 1
            pairs = np.unique(np.stack([row, windows.items[window]], 1), axis=0)
            hits = np.split(places - offsets[np.searchsorted(offsets, places, "right") - 1], np.searchsorted(places, offsets[1:-1]))
            items = np.split(pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(1, batch.num_rows)))
            for found, column in ((hits, 3), (items, 4)):
                for k, old in enumerate(batch.column(column).to_pylist() if batch.num_columns > 2 else ()):
                    found[k] = np.union1d(found[k], np.array(old, np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(np.diff(offsets)), pa.array(hits, pa.list_(pa.int32())),
                pa.array(items, pa.list_(pa.int64()))], ["row", "text", "n_words", "hits", "items"])

    return search


def _digest(batches):
    """Lower-case hex SHA-256 of the item ids, sorted as strings and joined by commas."""
    for batch in batches:
        lists = batch.column(batch.num_columns - 1).to_pylist()
        hashes = [sha256(",".join(sorted(map(str, x))).encode()).hexdigest() for x in lists]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hashes, pa.string())], [*batch.schema.names, "items_sha256"])


def contamination(documents: DataFrame, benchmark: DataFrame, size: int = 10, slack: int = 0) -> DataFrame:
    """Every document with the benchmark items it contains.

    ``documents`` has text; its other columns are kept.  ``benchmark`` has item_id and text.  Words are runs
    of ASCII letters (compared in lower case), digits and characters beyond ASCII.  A window is ``size``
    consecutive words of an item, or all of a shorter one.  Adds n_words, hits (the numbers of the words inside
    any occurrence of a window) and items (the item_ids with such windows).  Null texts have no words;
    items without an id are left out; repeated rows are kept.  Columns that have one of these names already are replaced.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("item_id is not null and text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("text", "n_words", "hits", "items")]
    found = documents.select(F.struct(*others).alias("row"), "text")
    kind = found.schema["row"].dataType.simpleString()
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        index = spark.sparkContext.broadcast(Windows([r.item_id for r in block], [r.text for r in block], size))
        found = found.mapInArrow(released(_search(index, slack)), f"row {kind}, text string, {HITS}")
        found = stored(found, "searched") if k < blocks - 1 else found
    return found.select("row.*", "text", "n_words", "hits", "items")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in ten-word passages of benchmark items, and of which items."""
    documents, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    found = contamination(documents.select("doc_id", "text"), benchmark).select(
        "doc_id", "n_words", F.size("hits").cast("bigint").alias("n_hit"), F.size("items").cast("bigint").alias("n_items"), "items")
    return found.mapInArrow(released(_digest), "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items array<bigint>, items_sha256 string") \
        .select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", (F.col("n_hit") > 0).alias("contaminated"))
