"""Text quality by gradient-boosted trees over document statistics.

The trees are grown in numpy on histograms of binned statistics, all to the
same depth, and kept as arrays: a whole batch walks down one level of all
trees with a few array lookups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.hashing import SPACED, distinct, pieces, utf8, word_table, words
from shelfline.llm.labelled import fold, training_sample

#: Bytes counted together; letters, digits, spaces and what is beyond ASCII come first.
MARKS = [*b"\n.,!?|#$%&*/\\_-:;=+~^<>()[]{}'\"@"]
LINES = word_table(lambda b: b != 10)
SAMPLE = 6000
BINS, DEPTH, TREES = 64, 4, 80


def _classes() -> np.ndarray:
    table = np.full(256, 5, np.int64)
    for k, own in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t\r\v\f", range(128, 256))):
        table[list(own)] = k
    table[MARKS] = 6 + np.arange(len(MARKS))
    return table


CLASSES = _classes()


def statistics(text: pa.Array) -> np.ndarray:
    """A row of numbers for each text: sizes, shares of kinds of characters, and how much repeats."""
    data, offsets = utf8(text)
    rows, width = len(offsets) - 1, 6 + len(MARKS)
    owner = np.repeat(np.arange(rows) * width, np.diff(offsets))
    kinds = np.bincount(owner + CLASSES[data], minlength=rows * width).reshape(rows, width)
    out = [kinds / np.maximum(np.diff(offsets), 1)[:, None], np.log1p(np.diff(offsets))[:, None]]
    for table in (SPACED, LINES):
        hashes, ends = words(data, offsets, table)
        count = np.diff(ends)
        different = np.array([len(distinct(hashes[a:b])) for a, b in zip(ends[:-1], ends[1:])])
        out += [np.log1p(count)[:, None], (different / np.maximum(count, 1))[:, None],
                (np.diff(offsets) / np.maximum(count, 1))[:, None]]
    return np.concatenate(out, 1)


class Forest:
    """Boosted trees of one depth: node n of a tree has the children 2n + 1 and 2n + 2."""

    def __init__(self, start: float = 0.0):
        self.start = start
        self.columns = np.zeros((0, (1 << DEPTH) - 1), np.int64)
        self.cuts = np.zeros((0, (1 << DEPTH) - 1))
        self.leaves = np.zeros((0, 1 << DEPTH))

    def score(self, x: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.leaves))
        node = np.zeros((len(x), len(trees)), np.int64)
        rows = np.arange(len(x))[:, None]
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, self.columns[trees, node]] > self.cuts[trees, node])
        total = self.start + self.leaves[trees, node - (1 << DEPTH) + 1].sum(1)
        return 1 / (1 + np.exp(-total))

    def fit(self, x: np.ndarray, y: np.ndarray, rate: float = 0.15, smoothing: float = 1.0, least: float = 2.0) -> None:
        """Second-order boosting on the logistic loss; splits are chosen among the quantiles of each statistic."""
        edges = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS)) for column in x.T]
        binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], 1)
        total = np.full(len(y), self.start)
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-total))
            slope, bend = chance - y, np.maximum(chance * (1 - chance), 1e-6)
            node, columns, cuts = np.zeros(len(y), np.int64), np.zeros((1 << DEPTH) - 1, np.int64), np.full((1 << DEPTH) - 1, np.inf)
            for level in range(DEPTH):
                first, count = (1 << level) - 1, 1 << level
                best = np.full(count, 1e-9)
                for c, own in enumerate(edges):
                    place = (node - first) * BINS + binned[:, c]
                    g, h = (np.bincount(place, w, count * BINS).reshape(count, BINS).cumsum(1) for w in (slope, bend))
                    left, right = (g ** 2 / (h + smoothing), (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + smoothing))
                    gain = left + right - (g[:, -1:] ** 2 / (h[:, -1:] + smoothing))
                    gain[(h < least) | (h[:, -1:] - h < least)] = 0
                    gain = gain[:, :len(own)]
                    if not gain.shape[1]:
                        continue
                    cut = gain.argmax(1)
                    better = np.flatnonzero(gain[np.arange(count), cut] > best)
                    best[better] = gain[better, cut[better]]
                    columns[first + better], cuts[first + better] = c, own[cut[better]]
                node = 2 * node + 1 + (x[np.arange(len(y)), columns[node]] > cuts[node])
            leaf = node - (1 << DEPTH) + 1
            g, h = (np.bincount(leaf, w, 1 << DEPTH) for w in (slope, bend))
            values = -rate * g / (h + smoothing)
            total += values[leaf]
            self.columns, self.cuts = np.vstack([self.columns, columns]), np.vstack([self.cuts, cuts])
            self.leaves = np.vstack([self.leaves, values])


def train(sample: DataFrame) -> Forest:
    """Fit to ``sample`` (text and y, bounded by its maker); tasks compute the statistics, the driver gets only those."""
    def measure(batches):
        for batch in pieces(batches, 0):
            yield pa.RecordBatch.from_arrays([pa.array(list(statistics(batch.column(0))), pa.list_(pa.float64())), batch.column(1)], ["x", "y"])

    rows = sorted((r.x, r.y) for r in sample.select("text", "y").mapInArrow(measure, "x array<double>, y int").collect())
    y = np.array([r[1] for r in rows], np.float64)
    share = (y.sum() + 0.5) / (len(y) + 1)
    forest = Forest(float(np.log(share / (1 - share))))
    if 0 < y.sum() < len(y):
        forest.fit(np.array([r[0] for r in rows]), y)
    return forest


def quality(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """``documents`` with score (0 to 1, higher: likelier good), from the whole text alone.

    Null texts score as empty ones.  Without both classes in ``sample`` all texts score alike.
    """
    forest = documents.sparkSession.sparkContext.broadcast(train(sample))
    others = [F.col(f"`{c}`") for c in documents.columns if c != "score"]
    rows = documents.select(F.struct(*others).alias("row"), "text")

    def rate(batches):
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(forest.value.score(statistics(batch.column(1))))], ["row", "score"])

    return rows.mapInArrow(rate, f"row {rows.schema['row'].dataType.simpleString()}, score double").select("row.*", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones."""
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    documents = documents.select("doc_id", "text")
    sample = training_sample(documents, labels, "quality", fold(5) != 0, SAMPLE)
    return quality(documents, sample).select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                                             (F.col("score") >= 0.3).cast("int").alias("predicted"))
