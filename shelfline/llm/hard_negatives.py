"""Hard negatives for contrastive training, mined exactly by inner product with cover trees.

A coordinate is added to every candidate that gives all of them the same norm, so
that a high inner product means a small distance.  Each node of a cover tree has
a centre and a radius that covers what lies below it; with them the inner products
below a node are bounded from both sides.  Nodes are visited best first, those that
can't reach an anchor's window or its best finds so far are skipped, and leaves are
compared exactly.

Candidates are dealt to cells around a few centres, and large cells to blocks, each
with a tree in one task.  An anchor only goes to cells that may hold something
better than what a small sample of all rows already offers it.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.graph import stored

SAMPLE, CELLS = 4096, 256
BLOCK_ROWS, LEAST_ROWS, FEWEST_BLOCKS = 1 << 16, 1 << 10, 32
LEAF, WIDEST_LEAF, CHILDREN, ANCHORS = 256, 4096, 32, 256


def augmented(vectors: np.ndarray, peak: float) -> np.ndarray:
    """The vectors with a coordinate that gives each the squared norm ``peak``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(peak - (vectors ** 2).sum(1), 0))])


class CoverTree:
    """Nodes as (centre, radius, children, rows); each node's radius covers all rows below it."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, peak: float):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.points = augmented(vectors, peak)
        self.nodes: list[tuple[int, float, list[int], np.ndarray | None]] = []
        self.top = [self._node(np.arange(len(ids)))] if len(ids) else []
        waiting = list(self.top)
        while waiting:
            at = waiting.pop()
            centre, radius, children, rows = self.nodes[at]
            if len(rows) > LEAF and radius > 0:
                parts = self._net(rows, radius / 2)
                if max(map(len, parts)) <= 0.9 * len(rows):
                    children += [self._node(part) for part in parts]
            if not children and len(rows) > WIDEST_LEAF:
                children += [self._node(part) for part in np.array_split(rows, -(-len(rows) // WIDEST_LEAF))]
                self.nodes[at] = (centre, radius, children, None)
            elif children:
                self.nodes[at] = (centre, radius, children, None)
                waiting += children

    def _node(self, rows: np.ndarray) -> int:
        self.nodes.append((int(rows[0]), float(self._distances(rows, rows[0]).max()), [], rows))
        return len(self.nodes) - 1

    def _distances(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.linalg.norm(self.points[rows] - self.points[centre], axis=1)

    def _net(self, rows: np.ndarray, radius: float) -> list[np.ndarray]:
        """Balls of ``radius`` whose centres lie further apart than that, and one part with all rows beyond them."""
        parts = []
        while len(rows) and len(parts) < CHILDREN:
            near = self._distances(rows, rows[0]) <= radius
            parts.append(rows[near])
            rows = rows[~near]
        return parts + [rows] if len(rows) else parts


class Search:
    """The ``most`` best candidates of a block of anchors in each of their windows.

    Without ``wanted`` an anchor has one window: all others of its label.  With ``wanted`` (scores of its positives,
    NaN where it has fewer) each is a window: other labels' rows at ``low`` to ``high`` % of that score.
    ``floor``: scores that an anchor can do better than.
    """

    def __init__(self, ids, labels, vectors, wanted, floor, most: int, low: int, high: int, peak: float):
        self.ids, self.labels, self.vectors, self.wanted, self.most, self.low, self.high = ids, labels, vectors, wanted, most, low, high
        windows = 1 if wanted is None else wanted.shape[1]
        self.floor = np.full((len(ids), windows), -np.inf) if floor is None else floor
        self.scores = np.full((len(ids), windows, most), -np.inf)
        self.found = np.full((len(ids), windows, most), np.iinfo(np.int64).max)
        self.reach = np.linalg.norm(vectors, axis=1)
        self.slack = 1e-9 * (1 + self.reach * np.sqrt(peak))

    def least(self) -> np.ndarray:
        return np.maximum(self.floor, self.scores[:, :, -1])

    def open(self, centres: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each anchor may find something in each node, and the highest score possible there."""
        middle, width = self.vectors @ centres.T, self.reach[:, None] * radii + self.slack[:, None]
        high, low = middle + width, middle - width
        alive = high[:, None, :] >= self.least()[:, :, None]
        if self.wanted is not None:
            wanted = self.wanted[:, :, None]
            edge = 1e-9 * np.abs(wanted)
            alive &= (high[:, None, :] >= wanted * self.low / 100 - edge) & (low[:, None, :] <= wanted * self.high / 100 + edge)
        return alive.any(1), high

    def run(self, tree: CoverTree) -> Search:
        order, number = [], count()

        def add(nodes: list[int]) -> None:
            centres = np.array([tree.nodes[k][0] for k in nodes])
            alive, high = self.open(tree.vectors[centres], np.array([tree.nodes[k][1] for k in nodes]))
            for column, node in enumerate(nodes):
                if alive[:, column].any():
                    heapq.heappush(order, (-high[alive[:, column], column].max(), next(number), node))

        if tree.top:
            add(tree.top)
        while order:
            centre, radius, children, rows = tree.nodes[heapq.heappop(order)[2]]
            if children:
                add(children)
                continue
            own = np.flatnonzero(self.open(tree.vectors[[centre]], np.array([radius]))[0][:, 0])
            if len(own):
                self._verify(own, tree, rows)
        return self

    def _verify(self, own: np.ndarray, tree: CoverTree, rows: np.ndarray) -> None:
        scores = self.vectors[own] @ tree.vectors[rows].T
        same = self.labels[own][:, None] == tree.labels[rows]
        for window in range(self.scores.shape[1]):
            if self.wanted is None:
                allowed = same & (self.ids[own][:, None] != tree.ids[rows])
            else:
                wanted = self.wanted[own, window][:, None]
                allowed = ~same & (self.low * wanted <= 100 * scores) & (100 * scores <= self.high * wanted)
            valid = np.where(allowed, scores, -np.inf)
            least = self.least()[own, window]
            if len(rows) > self.most:
                least = np.maximum(least, np.partition(valid, len(rows) - self.most, axis=1)[:, len(rows) - self.most])
            a, b = np.nonzero(allowed & (valid >= least[:, None]))
            if not len(a):
                continue
            better = np.unique(a)
            anchor = np.concatenate([a, np.repeat(better, self.most)])
            score = np.concatenate([valid[a, b], self.scores[own[better], window].ravel()])
            ids = np.concatenate([tree.ids[rows[b]], self.found[own[better], window].ravel()])
            sorted_ = np.lexsort((ids, -score, anchor))
            starts = np.flatnonzero(np.diff(anchor[sorted_], prepend=-1))
            first = sorted_[(starts[:, None] + np.arange(self.most)).ravel()]
            self.scores[own[better], window] = score[first].reshape(-1, self.most)
            self.found[own[better], window] = ids[first].reshape(-1, self.most)


def _numbers(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), width)


def _anchors(table: pa.Table, width: int):
    """ids, labels, vectors, wanted and floor of rows (id, label, vector, wanted, floor); the last two may be null."""
    columns = [table.column(k) for k in range(table.num_columns)]
    windows = lambda c: None if not len(c) or c.null_count else _numbers(c, len(c[0].as_py()) // 8)
    return columns[0].to_numpy(), columns[1].to_numpy(), _numbers(columns[2], width), windows(columns[3]), windows(columns[4])


class Miner:
    """Rows dealt to cells, with what tasks need to know of them."""

    def __init__(self, vectors: DataFrame, low: int, high: int):
        self.low, self.high = low, high
        whole = "vec_id is not null and label is not null and size(embedding) > 0 and " \
                "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
        rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
                              F.col("embedding").cast("array<double>").alias("embedding")).where(whole)
        one = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
        one = stored(one, "labelled_vectors")
        norm = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
        total, width, peak = one.agg(F.count("*"), F.max(F.size("embedding")), F.max(norm)).first()
        self.width, self.peak = width or 1, peak or 0.0
        padded = one.withColumn("embedding", F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(self.width) - F.size("embedding"))))
        known = padded.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
        sample = np.array(known.column("embedding").to_pylist(), np.float64).reshape(-1, self.width)
        rows_each = min(BLOCK_ROWS, max(LEAST_ROWS, -(-total // FEWEST_BLOCKS)))
        points = augmented(sample, self.peak)
        chosen, far = [0] if total else [], np.full(len(sample), np.inf)
        while total and len(chosen) < min(CELLS, -(-total // rows_each), len(sample)):
            far = np.minimum(far, np.linalg.norm(points - points[chosen[-1]], axis=1))
            chosen.append(int(far.argmax()))
        self.shared = vectors.sparkSession.sparkContext.broadcast(
            (known.column("vec_id").to_numpy(), known.column("label").to_numpy(), sample, points[chosen]))
        self.placed = stored(padded.select("vec_id", "label", "embedding").mapInArrow(
            self._place(), "cell int, away double, id bigint, label bigint, vector binary"), "placed_vectors")
        cells = self.placed.groupBy("cell").agg(F.max("away").alias("radius"), F.ceil(F.count("*") / rows_each).cast("int").alias("blocks")).orderBy("cell")
        self.cells = [tuple(r) for r in cells.collect()]
        self.blocks = F.broadcast(vectors.sparkSession.createDataFrame([(c, b) for c, _, b in self.cells], "cell int, blocks int"))

    def _place(self):
        shared, width, peak = self.shared, self.width, self.peak

        def place(batches):
            centres = shared.value[3]
            for batch in batches:
                if not batch.num_rows:
                    continue
                vectors = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                points = augmented(vectors, peak)
                away = np.full(len(points), np.inf)
                cell = np.zeros(len(points), np.int32)
                for k, centre in enumerate(centres):
                    to = np.linalg.norm(points - centre, axis=1)
                    cell[to < away], away = k, np.minimum(to, away)
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(away), batch.column(0), batch.column(1),
                                                  pa.array([v.tobytes() for v in vectors], pa.binary())], ["cell", "away", "id", "label", "vector"])

        return place

    def best(self, anchors: DataFrame, most: int) -> DataFrame:
        """(anchor_id, place, rank, id, score): the ``most`` best rows in each window of ``anchors`` (id, label, vector, wanted)."""
        shared, width, peak, low, high, cells = self.shared, self.width, self.peak, self.low, self.high, self.cells
        search = lambda rows: Search(*_anchors(rows, width), most, low, high, peak)

        def send(batches):
            ids, labels, sample, centres = shared.value
            tree = CoverTree(ids, labels, sample, peak)
            numbers, radii = np.array([c for c, _, _ in cells], np.int32), np.array([r for _, r, _ in cells])
            for batch in batches:
                for at in range(0, batch.num_rows, ANCHORS):
                    part = batch.slice(at, ANCHORS)
                    known = search(pa.Table.from_batches([part]).append_column("floor", pa.nulls(part.num_rows, pa.binary()))).run(tree)
                    row, cell = np.nonzero(known.open(centres[numbers, :-1], radii)[0])
                    floor = pa.array([v.tobytes() for v in known.least()], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(numbers[cell]), *[c.take(pa.array(row)) for c in (*part.columns, floor)]],
                                                     ["cell", "id", "label", "vector", "wanted", "floor"])

        def mine(batches):
            key, tree, candidates, waiting = None, None, [], []

            def answer():
                nonlocal tree, candidates, waiting
                if tree is None:
                    rows = pa.Table.from_batches(candidates)
                    tree, candidates = CoverTree(rows.column(0).to_numpy(), rows.column(1).to_numpy(), _numbers(rows.column(2), width), peak), []
                done = search(pa.Table.from_batches(waiting)).run(tree)
                waiting = []
                row, window, place = np.nonzero(done.scores > -np.inf)
                return pa.RecordBatch.from_arrays([pa.array(done.ids[row]), pa.array(window.astype(np.int32)), pa.array(done.found[row, window, place]),
                                                   pa.array(done.scores[row, window, place])], ["anchor_id", "place", "id", "score"])

            for batch in batches:
                marks = np.column_stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)])
                edges = np.append(np.flatnonzero(np.any(np.diff(marks, axis=0, prepend=-1), axis=1)), len(marks)) if len(marks) else [0]
                if len(marks) and edges[0]:
                    edges = np.append(0, edges)
                for a, b in zip(edges[:-1], edges[1:]):
                    if key != tuple(marks[a, :2]):
                        if waiting:
                            yield answer()
                        key, tree, candidates = tuple(marks[a, :2]), None, []
                    own = pa.RecordBatch.from_arrays(batch.columns[3:], batch.schema.names[3:]).slice(a, b - a)
                    if marks[a, 2] == 0:
                        candidates.append(own)
                        continue
                    for at in range(0, own.num_rows, ANCHORS):
                        waiting.append(own.slice(at, ANCHORS))
                        if sum(w.num_rows for w in waiting) >= ANCHORS:
                            yield answer()
            if waiting:
                yield answer()

        none = F.lit(None).cast("binary")
        sent = anchors.mapInArrow(send, "cell int, id bigint, label bigint, vector binary, wanted binary, floor binary").join(self.blocks, "cell") \
            .select("cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("anchor"), "id", "label", "vector", "wanted", "floor")
        candidates = self.placed.join(self.blocks, "cell").select(
            "cell", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), F.lit(0).alias("anchor"), "id", "label", "vector", none.alias("wanted"), none.alias("floor"))
        found = candidates.unionByName(sent).repartition("cell", "block").sortWithinPartitions("cell", "block", "anchor") \
            .mapInArrow(mine, "anchor_id bigint, place int, id bigint, score double")
        return found.selectExpr("*", "row_number() over (partition by anchor_id, place order by score desc, id) rank").where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """The best rows of other labels that stay clearly behind a positive, for each anchor and positive.

    ``vectors`` has vec_id, label and embedding; ``anchors`` is a condition on vec_id and label.  Scores are inner products, in
    double precision (exact for whole numbers up to 2**53); higher ones come first, ties by smaller vec_id.  An anchor's positives are the
    first ``positives`` other rows of its label, and a positive's negatives the first ``negatives`` rows of other labels
    with ``low`` to ``high`` % of its score.  Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  Rows with a null or non-finite value take no part; of rows that repeat a vec_id the one with the
    smallest label and vector counts; shorter vectors are filled up with zeros.
    """
    miner = Miner(vectors, low, high)
    own = miner.placed.withColumnRenamed("id", "vec_id").where(anchors) \
        .select(F.col("vec_id").alias("id"), "label", "vector", F.lit(None).cast("binary").alias("wanted"))
    own = stored(own, "anchors")
    first = stored(miner.best(own, positives).select("anchor_id", F.col("id").alias("positive_id"), "rank", F.col("score").alias("positive_score")), "positives")
    scores = first.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "positive_score"))).alias("found"))

    def pack(batches):
        for batch in batches:
            wanted = [np.array([*x, *[np.nan] * (positives - len(x))]).tobytes() for x in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(wanted, pa.binary())], ["id", "label", "vector", "wanted"])

    asking = own.join(scores, own["id"] == scores["anchor_id"]).select("id", "label", "vector", F.col("found.positive_score")) \
        .mapInArrow(pack, "id bigint, label bigint, vector binary, wanted binary")
    second = miner.best(asking, negatives).select("anchor_id", (F.col("place") + 1).alias("of"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return second.join(first.withColumnRenamed("rank", "of"), ["anchor_id", "of"]) \
        .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
