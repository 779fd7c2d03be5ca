"""Toxicity of texts by a small convolutional network, trained and applied by tasks in numpy.

A word's vector is the sum of two hashed embeddings, of the word and of its
first four bytes, so that inflected forms share what is known of their stem.
Filters over one, two and three words slide over the whole text; the largest
answer of each filter feeds a logistic output.  All labelled rows train it: they
are dealt into parts, each part trains a copy of the network, and the copies are
averaged.  Once trained, each filter's
answer to each embedding is a table, and scoring a text is looking up and
adding table rows.
"""

from __future__ import annotations

from copy import deepcopy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.hashing import ALPHANUMERIC, mix, pieces, powers_for, released, small_batches, utf8, word_spans, words
from shelfline.llm.labelled import fold, labelled
from shelfline.operators.graph import stored

WORD_BITS, STEM_BITS, STEM_BYTES = 17, 14, 4
WIDTHS = (1, 2, 3)
SIZE, FILTERS = 8, 4
EMBEDDINGS = (1 << WORD_BITS) + (1 << STEM_BITS)
#: Words of the rows that one copy of the network is trained on, and of the rows worked on at once.
PART_WORDS, BATCH_WORDS = 1 << 22, 1 << 17
#: How often the copies are averaged and trained further.
ROUNDS = 2
PRIOR = 5.0
#: Scores are counted in steps of 1/FINE of their log-odds.
FINE = 100


def tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding numbers of each word and of its stem, and the rows' offsets among the words."""
    data, offsets = utf8(text)
    hashes, rows = words(data, offsets, ALPHANUMERIC)
    stems = [np.zeros(0, np.uint64)]
    for _, low, first, last in word_spans(data, offsets, ALPHANUMERIC):
        padded = np.append(low, np.zeros(STEM_BYTES, np.uint8)).astype(np.uint64)
        stem = np.zeros(len(first), np.uint64)
        for k in range(STEM_BYTES):
            stem = stem << np.uint64(8) | np.where(first + k < last, padded[first + k], np.uint64(0))
        stems.append(mix(stem))
    return ((hashes >> np.uint64(64 - WORD_BITS)).astype(np.int32),
            (np.concatenate(stems) >> np.uint64(64 - STEM_BITS)).astype(np.int32) + (1 << WORD_BITS), rows)


def cuts(lengths: np.ndarray, rows: int) -> np.ndarray:
    """Where to cut rows into batches of at most ``rows`` and about BATCH_WORDS words, one row at least."""
    marks = np.arange(len(lengths)) // rows, np.cumsum(lengths) // BATCH_WORDS
    return np.flatnonzero(sum(np.diff(m, prepend=-1, append=-1) != 0 for m in marks))


def unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``tokens`` gave, from lists with both numbers of a word in one."""
    codes = column.flatten().to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(column).to_numpy(zero_copy_only=False))]).astype(np.int64)
    return codes >> STEM_BITS, (codes & ((1 << STEM_BITS) - 1)) + (1 << WORD_BITS), offsets


class Network:
    """Weights of the network; every text has one empty word in front, so an empty text has a score too."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.embeddings = draw.normal(0, 0.05, (EMBEDDINGS, SIZE)).astype(np.float32)
        self.filters = [draw.normal(0, 0.3, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.bias = np.zeros(FILTERS * len(WIDTHS), np.float32)
        self.output = draw.normal(0, 0.3, FILTERS * len(WIDTHS)).astype(np.float32)
        self.constant = np.float32(0)

    def start_from_counts(self, seen: np.ndarray, toxic: np.ndarray, share: float) -> None:
        """Set each embedding's first value to the log-odds of its documents being toxic, drawn to the mean where few have it."""
        rate = (toxic + PRIOR * share) / (seen + PRIOR)
        self.embeddings[:, 0] = np.log(rate / (1 - rate)) - np.log(share / (1 - share))
        for kernel in self.filters:
            kernel[:, 0, 0] = 0.5
        self.output[::FILTERS] = 0.5

    def weights(self) -> np.ndarray:
        """All weights, in rows of SIZE; those of the embeddings come first."""
        flat = np.concatenate([self.embeddings.ravel(), *(f.ravel() for f in self.filters), self.bias, self.output, [self.constant]])
        return np.pad(flat, (0, -len(flat) % SIZE)).reshape(-1, SIZE)

    def set_weights(self, rows: np.ndarray) -> None:
        flat, at = rows.ravel(), 0
        for own in (self.embeddings, *self.filters, self.bias, self.output):
            own[...] = flat[at:at + own.size].reshape(own.shape)
            at += own.size
        self.constant = np.float32(flat[at])

    def pool(self, word: np.ndarray, stem: np.ndarray, offsets: np.ndarray, tables=None):
        """Largest answer of each filter in each row, and a function that finds where it came from."""
        if tables is None:
            vectors = self.embeddings[word] + self.embeddings[stem]
            answers = [vectors @ kernel[k] for kernel in self.filters for k in range(len(kernel))]
        else:
            whole = tables[word] + tables[stem]
            answers = [whole[:, k * FILTERS:(k + 1) * FILTERS] for k in range(whole.shape[1] // FILTERS)]
        ends = np.repeat(offsets[1:], np.diff(offsets))
        out, parts, at = [], [], 0
        filled = np.flatnonzero(np.diff(offsets))
        for width in WIDTHS:
            total = answers[at].copy()
            for k in range(1, width):
                total[:-k] += np.where((np.arange(k, len(ends)) < ends[:-k])[:, None], answers[at + k][k:], 0)
            at += width
            best = np.zeros((len(offsets) - 1, FILTERS), np.float32)
            if len(filled):
                best[filled] = np.maximum.reduceat(total, offsets[:-1][filled], axis=0)
            out.append(best)
            parts.append(total)
        return np.concatenate(out, 1), parts

    def log_odds(self, pooled: np.ndarray) -> np.ndarray:
        return np.clip((np.maximum(pooled + self.bias, 0) @ self.output + self.constant).astype(np.float64), -50, 50)

    def score(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(pooled)))

    def tables(self) -> np.ndarray:
        return np.concatenate([self.embeddings @ kernel[k] for kernel in self.filters for k in range(len(kernel))], 1)

    def fit(self, word: np.ndarray, stem: np.ndarray, offsets: np.ndarray, y: np.ndarray, steps: int = 250, rate: float = 0.02) -> None:
        """Gradient descent (Adagrad) on the logistic loss, for about ``steps`` batches of up to 128 texts and over all texts at least once.

        Only each filter's best place in a text passes a gradient on.
        """
        draw, weights, lengths = np.random.default_rng(1), [self.bias, self.output, *self.filters], np.diff(offsets)
        sums, spread = [np.full_like(w, 1e-3) for w in weights], np.full(len(self.embeddings), 1e-3, np.float32)
        for _ in range(1 + steps // (len(cuts(lengths, 128)) - 1)):
            order = draw.permutation(len(y))
            ends = cuts(lengths[order], 128)
            for batch in (order[a:b] for a, b in zip(ends[:-1], ends[1:])):
                own = np.concatenate([[0], np.cumsum(lengths[batch])])
                at = np.arange(own[-1]) + np.repeat(offsets[batch] - own[:-1], lengths[batch])
                self._step(word[at], stem[at], own, y[batch], weights, sums, spread, rate)

    def _step(self, word, stem, offsets, y, weights, sums, spread, rate: float) -> None:
        """One batch's change of all weights; ``sums`` and ``spread`` hold the squares of earlier gradients."""
        pooled, parts = self.pool(word, stem, offsets)
        error = (self.score(pooled) - y).astype(np.float32) / len(y)
        hidden = np.maximum(pooled + self.bias, 0)
        back = error[:, None] * self.output * (hidden > 0)
        slopes = [back.sum(0), hidden.T @ error, *(np.zeros_like(f) for f in self.filters)]
        self.constant -= np.float32(rate * 10 * error.sum())
        owner, touched, changes = np.repeat(np.arange(len(y)), np.diff(offsets)), [], []
        for part, (total, kernel) in enumerate(zip(parts, self.filters)):
            for f in range(FILTERS):
                column = part * FILTERS + f
                places = np.flatnonzero(total[:, f] == pooled[owner, column])
                rows, first = np.unique(owner[places], return_index=True)
                live = back[rows, column] != 0
                rows, best = rows[live], places[first][live]
                for k in range(len(kernel)):
                    inside = best + k < offsets[rows + 1]
                    at, slope = best[inside] + k, back[rows[inside], column]
                    slopes[2 + part][k, :, f] = slope @ (self.embeddings[word[at]] + self.embeddings[stem[at]])
                    touched += [word[at], stem[at]]
                    changes += [slope[:, None] * kernel[k, :, f]] * 2
        touched, changes = np.concatenate(touched), np.concatenate(changes)
        for w, total, slope in zip(weights, sums, slopes):
            total += slope * slope
            w -= rate * slope / np.sqrt(total)
        np.add.at(spread, touched, (changes ** 2).mean(1))
        np.subtract.at(self.embeddings, touched, rate * changes / np.sqrt(spread[touched])[:, None])


def _threshold(steps: np.ndarray, seen: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the widest gap among the cuts with the best F1; ``steps`` are log-odds times FINE, with their numbers of rows."""
    steps, place = np.unique(-steps, return_inverse=True)
    seen, toxic = np.bincount(place, seen), np.bincount(place, toxic)
    scores = 1 / (1 + np.exp(steps / FINE))
    f1 = 2 * np.cumsum(toxic) / (np.cumsum(seen) + toxic.sum())
    lower = np.append(scores[1:], 0.0)
    best = np.flatnonzero(f1 >= f1.max() - 1e-12)
    gap = best[np.argmax((scores - lower)[best])]
    return float((scores[gap] + lower[gap]) / 2)


def _numbered(known: DataFrame) -> DataFrame:
    """Labelled rows as lists of numbered words, with a number drawn for each row by hash."""
    def number(batches):
        for batch in pieces(batches, 0):
            word, stem, offsets = tokens(batch.column(0))
            codes = word << STEM_BITS | stem - (1 << WORD_BITS)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(codes, pa.int32()))
            yield pa.RecordBatch.from_arrays([lists, *batch.columns[1:]], ["words", "lang", "y", "draw"])

    rows = known.select("text", F.coalesce("lang", F.lit("")).alias("lang"), "y", F.xxhash64("doc_id", "text").alias("draw"))
    return rows.mapInArrow(released(number), "words array<int>, lang string, y int, draw bigint")


def _counts(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each embedding, the number of rows that have it, and of toxic ones among them."""
    def count(batches):
        seen = np.zeros((2, EMBEDDINGS))
        for batch in batches:
            word, stem, offsets = unpacked(batch.column(0))
            y = batch.column(1).to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(y)) * EMBEDDINGS, np.diff(offsets))
            for numbers in (word, stem):
                row, number = np.divmod(np.unique(owner + numbers), EMBEDDINGS)
                seen += [np.bincount(number, minlength=EMBEDDINGS), np.bincount(number, y[row], EMBEDDINGS)]
        some = np.flatnonzero(seen[0])
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(s[some].astype(np.int64)) for s in seen)], ["place", "seen", "toxic"])

    found = rows.select("words", "y").mapInArrow(released(count), "place bigint, seen bigint, toxic bigint") \
        .groupBy("place").agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")).toArrow()
    seen = np.zeros((2, EMBEDDINGS))
    seen[:, found["place"].to_numpy()] = found["seen"].to_numpy(), found["toxic"].to_numpy()
    return seen[0], seen[1]


def _fit(network: Network, rows: DataFrame, parts: int) -> None:
    """Train a copy of the network on each part of the rows; each weight becomes the mean over the copies that changed it."""
    start, values = rows.sparkSession.sparkContext.broadcast(network), [f"v{k}" for k in range(SIZE)]

    def improve(part: pa.Table) -> pa.Table:
        part = part.sort_by("draw").combine_chunks()
        own = deepcopy(start.value)
        own.fit(*unpacked(part["words"].combine_chunks()), part["y"].to_numpy().astype(np.float64))
        weights = own.weights()
        changed = np.flatnonzero((weights != start.value.weights()).any(1))
        return pa.table([pa.array(changed), *(pa.array(v) for v in weights[changed].T.astype(np.float64))], ["place", *values])

    found = rows.select("words", "y", "draw", F.pmod(F.xxhash64("draw"), F.lit(parts)).alias("part")).groupBy("part") \
        .applyInArrow(improve, "place bigint, " + ", ".join(f"{v} double" for v in values)) \
        .groupBy("place").agg(*(F.avg(v).alias(v) for v in values)).toArrow()
    weights = network.weights()
    weights[found["place"].to_numpy()] = np.stack([found[v].to_numpy() for v in values], 1)
    network.set_weights(weights)


def train(known: DataFrame) -> tuple[np.ndarray, Network, dict]:
    """The network's tables, the network, and a threshold for each language with at least 20 toxic rows (None: for all others).

    ``known`` has doc_id, text, lang and y; all its rows are learnt from.  A fifth of them, kept from the fit,
    sets the thresholds; where that fifth has too few toxic rows, all rows serve for both.  The driver gets
    only sums: of rows by embedding, of weights, and of rows by score.
    """
    rows = stored(_numbered(known), "numbered")
    apart = F.pmod("draw", F.lit(5)) == 0
    size = rows.agg(F.count("*").alias("n"), F.sum("y").alias("toxic"), F.sum(F.size("words")).alias("words"),
                    F.count_if(apart & (F.col("y") == 1)).alias("apart")).first()
    network = Network()
    if not 0 < (size.toxic or 0) < size.n:
        network.constant = np.float32(3 if size.toxic else -3)
        return network.tables(), network, {None: 0.5}
    fitted, judged = (rows.where(~apart), rows.where(apart)) if size.apart >= 20 else (rows, rows)
    network.start_from_counts(*_counts(fitted), size.toxic / size.n)
    for _ in range(ROUNDS):
        _fit(network, fitted, 1 + size.words // PART_WORDS)
    tables = network.tables()
    shared = rows.sparkSession.sparkContext.broadcast((tables, network))

    def judge(batches):
        tables, network = shared.value
        for batch in batches:
            ends = cuts(pc.list_value_length(batch.column(0)).to_numpy(zero_copy_only=False), len(batch))
            for part in (batch.slice(a, b - a) for a, b in zip(ends[:-1], ends[1:])):
                steps = np.round(FINE * network.log_odds(network.pool(*unpacked(part.column(0)), tables)[0]))
                yield pa.RecordBatch.from_arrays([pa.array(steps.astype(np.int32)), *part.columns[1:]], ["step", "lang", "y"])

    found = judged.select("words", "lang", "y").mapInArrow(released(judge), "step int, lang string, y int") \
        .groupBy("lang", "step").agg(F.count("*").alias("seen"), F.sum("y").alias("toxic")).toArrow()
    langs = np.array(found["lang"].to_pylist(), object)
    steps, seen, toxic = (found[c].to_numpy() for c in ("step", "seen", "toxic"))
    thresholds = {None: _threshold(steps, seen, toxic)}
    for lang in set(langs):
        own = langs == lang
        if toxic[own].sum() >= 20:
            thresholds[lang] = _threshold(steps[own], seen[own], toxic[own])
    return tables, network, thresholds


def toxicity(documents: DataFrame, known: DataFrame) -> DataFrame:
    """``documents`` with score (0 to 1, higher: likelier toxic) and toxic (at or above its language's threshold).

    ``known`` are the labelled documents to learn from: doc_id, text, lang and y (0 or 1).

    The score depends on the text alone; lang only picks the threshold and may be null.  Null texts
    score as empty ones.  Without both classes in ``known`` all texts score alike.
    """
    small_batches(documents.sparkSession)
    tables, network, thresholds = train(known)
    network.embeddings = None
    shared = documents.sparkSession.sparkContext.broadcast((tables, network))
    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("score", "toxic")]
    rows = documents.select(F.struct(*others).alias("row"), "text")

    def rate(batches):
        tables, network = shared.value
        for batch in pieces(batches):
            word, stem, offsets = tokens(batch.column(1))
            scores = network.score(network.pool(word, stem, offsets, tables)[0])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["row", "score"])

    scored = rows.mapInArrow(released(rate), f"row {rows.schema['row'].dataType.simpleString()}, score double").select("row.*", "score")
    limit = F.lit(thresholds.pop(None))
    for lang, own in thresholds.items():
        limit = F.when(F.col("lang") == lang, own).otherwise(limit)
    return scored.withColumn("toxic", F.col("score") >= limit)


def toxic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    documents = documents.select("doc_id", "text", "lang")
    known = labelled(documents, labels, "toxic", fold(3) != 1)
    return toxicity(documents, known).select("doc_id", (fold(3) == 1).alias("held_out"), "score",
                                              (F.col("score") >= 0.7).cast("int").alias("predicted"), "toxic")
