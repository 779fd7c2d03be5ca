"""How far the sources of a language differ in their vocabulary, and which terms set each of them apart.

Texts are factored into chunks between white space.  Chunks are counted where the
documents lie, so a common word costs one row per block of text.  Equal chunks meet
in one task, which cuts each distinct chunk into terms once and joins the terms to
its counts; equal terms meet in another.

Whether a term is in enough documents is decided exactly with little data: a row
carries the numbers of its documents only until there are enough of them.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.hashing import SPACED, pieces, utf8
from shelfline.operators.graph import stored

#: Letters of ASCII and everything beyond it.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Bytes of text whose chunks are counted together, and cells of the tables in which sources are compared.
COUNTED_BYTES, CELLS = 16 << 20, 1 << 21
#: Stands for a list of enough documents.
ENOUGH = -1

COUNTS = "lang int, word string, docs array<bigint>, sources array<int>, n array<bigint>"
NAMES = ["lang", "word", "docs", "sources", "n"]


def _chunks(text: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row of each run of bytes other than ASCII white space, and the runs, A-Z in lower case."""
    data, offsets = utf8(text)
    low = SPACED[data]
    inside = low != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    filled = offsets[:-1][np.diff(offsets) > 0]
    first[filled] = inside[filled]
    starts = np.flatnonzero(first)
    bytes_ = low[inside]
    bytes_[bytes_ == SPACED[0]] = 0
    ends = np.append(np.cumsum(inside)[starts] - 1, len(bytes_)).astype(np.int64)
    return np.searchsorted(offsets, starts, "right") - 1, pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(bytes_))


def _numbers(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    coded = column.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def _lists(owner: np.ndarray, values: np.ndarray, rows: int) -> pa.Array:
    """One list for each row, of the values that it owns; ``owner`` ascends."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(owner, minlength=rows))), pa.int32()), pa.array(values))


def _tally(lang: np.ndarray, words: pa.Array, row: np.ndarray, doc: np.ndarray, at: np.ndarray, source: np.ndarray, n: np.ndarray, least: int) -> pa.RecordBatch:
    """Rows of COUNTS: distinct documents ``doc`` of ``row``, ascending, and occurrences ``n`` summed by (``at``, ``source``)."""
    order = np.lexsort((source, at))
    at, source, n = at[order], source[order], n[order]
    starts = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(source, prepend=-1) != 0))
    enough = np.bincount(row, minlength=len(lang)) >= least
    enough[row[doc == ENOUGH]] = True
    first = np.diff(row, prepend=-1) != 0
    kept = first | ~enough[row]
    doc = np.where(enough[row], ENOUGH, doc)
    sums = np.add.reduceat(n, starts) if len(starts) else n
    return pa.RecordBatch.from_arrays([pa.array(lang.astype(np.int32)), words.cast(pa.string()), _lists(row[kept], doc[kept], len(lang)),
                                       _lists(at[starts], source[starts].astype(np.int32), len(lang)), _lists(at[starts], sums, len(lang))], NAMES)


def _count(groups: dict[tuple[str, str], tuple[int, int]], least: int):
    """Rows (lang, source, text) to counts of their chunks."""
    def count(batches):
        partition, before = TaskContext.get().partitionId() << 40, 0
        for batch in pieces(batches, 2, COUNTED_BYTES):
            doc, chunks = _chunks(batch.column(2))
            chunk, texts = _numbers(chunks)
            own = np.array([groups[pair] for pair in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())], np.int64)
            pair, n = np.unique(doc * max(len(texts), 1) + chunk, return_counts=True)
            doc, chunk = np.divmod(pair, max(len(texts), 1))
            key, row = np.unique(own[doc, 0] * len(texts) + chunk, return_inverse=True)
            order = np.argsort(row, kind="stable")
            if len(key):
                lang, chunk = np.divmod(key, len(texts))
                yield _tally(lang, texts.take(pa.array(chunk)), row[order], partition + before + doc[order], row, own[doc, 1], n, least)
            before += batch.num_rows

    return count


def _merge(rows: pa.Table, least: int) -> pa.RecordBatch:
    """One row for each run of rows with equal lang and word."""
    lang, word = rows.column(0).to_numpy(), rows.column(1).combine_chunks()
    starts = np.flatnonzero((np.diff(lang, prepend=-1) != 0) | (np.diff(_numbers(word)[0], prepend=-1) != 0))
    run = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(lang)))
    docs, sources, n = (rows.column(k).combine_chunks() for k in (2, 3, 4))
    owner = lambda lists: np.repeat(run, lists.value_lengths().to_numpy(zero_copy_only=False))
    row, doc = owner(docs), docs.flatten().to_numpy()
    order = np.lexsort((doc, row))
    row, doc = row[order], doc[order]
    new = (np.diff(row, prepend=-1) != 0) | (np.diff(doc, prepend=ENOUGH) != 0)
    return _tally(lang[starts], word.take(pa.array(starts)), row[new], doc[new], owner(sources), sources.flatten().to_numpy(), n.flatten().to_numpy(), least)


def _merged(batches, least: int):
    """Rows in order of lang and word, merged; only one row is ever held back, however often a word comes."""
    held = []
    for batch in batches:
        if batch.num_rows:
            rows = _merge(pa.Table.from_batches([*held, batch]), least)
            yield rows.slice(0, rows.num_rows - 1)
            held = [rows.slice(rows.num_rows - 1)]
    yield from held


def _factor(least: int):
    """Counts of chunks, in order, to counts of their terms."""
    def factor(batches):
        for rows in _merged(batches, least):
            chunk, texts = _numbers(rows.column(1))
            terms = [TERM.findall(text) for text in texts.to_pylist()]
            found = [terms[k] for k in chunk]
            row = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
            columns = [c.take(row) for c in rows.columns]
            columns[1] = pa.array([term for own in found for term in own], pa.string())
            yield pa.RecordBatch.from_arrays(columns, NAMES)

    return factor


def _keep(least: int):
    """Counts of terms, in order, to those of the terms in enough documents."""
    def keep(batches):
        for rows in _merged(batches, least):
            docs = rows.column(2)
            first = docs.flatten().to_numpy()[np.append(0, np.cumsum(docs.value_lengths().to_numpy(zero_copy_only=False)))[:-1]] if rows.num_rows else np.zeros(0)
            yield rows.filter(pa.array(first == ENOUGH))

    return keep


class Vocabulary:
    """The terms in at least ``least`` documents of their language, with their occurrences in each source.

    The report below has a row for each pair of sources of a language, so the list of
    sources that the driver holds is as small as the square root of the result.
    """

    def __init__(self, documents: DataFrame, least: int):
        clean = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
        self.sources = [tuple(r) for r in clean.select("lang", "source").distinct().orderBy("lang", "source").collect()]
        self.langs = sorted({lang for lang, _ in self.sources})
        groups = {pair: (self.langs.index(pair[0]), k) for k, pair in enumerate(self.sources)}
        by_word = lambda rows: rows.repartition("word").sortWithinPartitions("word", "lang")
        chunks = clean.mapInArrow(_count(groups, least), COUNTS)
        self.terms = stored(by_word(by_word(chunks).mapInArrow(_factor(least), COUNTS)).mapInArrow(_keep(least), COUNTS).drop("docs"), "terms")


def term_counts(documents: DataFrame, least: int = 10) -> DataFrame:
    """Occurrences n of each term in each (lang, source), for terms in at least ``least`` documents of the language.

    Terms are runs of letters (see TERM) with A-Z in lower case.  Every row of ``documents`` is a document, repeated
    ones included; null lang, source and text read as ''.  Other columns are ignored.
    """
    words = Vocabulary(documents, least)
    names = documents.sparkSession.createDataFrame([(k, *pair) for k, pair in enumerate(words.sources)], "number int, lang string, source string")
    return words.terms.select("word", F.explode(F.arrays_zip("sources", "n")).alias("x")).join(F.broadcast(names), F.col("x.sources") == F.col("number")) \
        .select("lang", "source", F.col("word").alias("term"), "x.n")


def share(n: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(10**9 * (n + 2) / (total + 2 * terms)), three digits at a time so that it never leaves 64 bits."""
    whole = total + 2 * terms
    out, rest = np.divmod(n + 2, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + digits
    return out + 1


def _measure(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(sources: list[tuple[str, str]], langs: list[str], totals: np.ndarray, terms: np.ndarray, top: int):
    """Rows (lang, word, sources, n) to (source number, part, item, value): sums over these terms, and each source's best of them."""
    own = [np.array([k for k, (lang, _) in enumerate(sources) if lang == name]) for name in langs]
    place = np.concatenate([np.arange(len(x)) for x in own]) if own else np.zeros(0, np.int64)

    def part(rows: pa.RecordBatch, lang: int, total: np.ndarray):
        groups, lists, n = own[lang], rows.column(2), rows.column(3)
        row = np.repeat(np.arange(rows.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
        counts = np.zeros((len(groups), rows.num_rows), np.int64)
        counts[place[lists.flatten().to_numpy()], row] = n.flatten().to_numpy()
        p = share(counts, totals[groups][:, None], terms[lang])
        for k in range(len(groups) - 1):
            total[k, k + 1:] += _measure(p[k + 1:], p[k]).sum(1)
        q = share(counts.sum(0), totals[groups].sum(), terms[lang])
        group, row = np.nonzero((counts > 0) & (p > q))
        found = pa.table({"source": groups[group], "value": _measure(p[group, row], q[row]), "item": rows.column(1).take(pa.array(row))})
        found = found.sort_by([("source", "ascending"), ("value", "descending"), ("item", "ascending")])
        at = found.column("source").to_numpy()
        return found.filter(pa.array(np.arange(len(at)) - np.searchsorted(at, at) < top))

    def rows_of(source, part_, item, value):
        return pa.RecordBatch.from_arrays([pa.array(source, pa.int32()), pa.array([part_] * len(source), pa.string()), item, value], ["number", "part", "item", "value"])

    def compare(batches):
        sums = [np.zeros((len(x), len(x)), np.int64) for x in own]
        for batch in batches:
            lang = batch.column(0).to_numpy()
            for k in np.unique(lang):
                mine = batch.filter(pa.array(lang == k))
                size = max(1, CELLS // len(own[k]))
                for at in range(0, mine.num_rows, size):
                    for found in part(mine.slice(at, size), k, sums[k]).to_batches():
                        yield rows_of(found.column(0).to_numpy().astype(np.int32), "term", found.column(2), found.column(1))
        for groups, total in zip(own, sums):
            a, b = np.nonzero(total)
            both = np.concatenate([groups[a], groups[b]]).astype(np.int32), np.concatenate([groups[b], groups[a]])
            yield rows_of(both[0], "pair", pa.array([sources[k][1] for k in both[1]], pa.string()), pa.array(np.concatenate([total[a, b]] * 2)))

    return compare


def source_divergence(documents: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """Vocabulary distance between the sources of each language, and each source's ``top`` most typical terms.

    Returns lang, source, part, item, value and rank (from 1 per source and part, highest value first, ties by item).
    Part 'pair': item is another source of the language, value the sum over all terms of (p - q)^2 / (p + q), cut to
    whole numbers term by term.  Part 'term': item is a term that the source has more often than its language, value
    the same measure of it.  p and q are smoothed shares in billionths.  The language's terms are those of
    ``term_counts``; a language without any gives pairs of value 0.  An empty table gives no rows.
    """
    spark, words = documents.sparkSession, Vocabulary(documents, least)
    totals, terms = np.zeros(len(words.sources), np.int64), np.zeros(len(words.langs), np.int64)
    for number, total in words.terms.select(F.explode(F.arrays_zip("sources", "n")).alias("x")).groupBy("x.sources").agg(F.sum("x.n")).collect():
        totals[number] = total
    for number, size in words.terms.groupBy("lang").count().collect():
        terms[number] = size
    names = spark.createDataFrame([(k, *pair) for k, pair in enumerate(words.sources)], "number int, lang string, source string")
    found = words.terms.mapInArrow(_compare(words.sources, words.langs, totals, terms, top), "number int, part string, item string, value bigint") \
        .join(F.broadcast(names), "number").select("lang", "source", "part", "item", "value")
    none = names.join(names.select("lang", F.col("source").alias("item")), "lang").where("source <> item") \
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("bigint").alias("value"))
    return found.unionByName(none).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")) \
        .selectExpr("*", "row_number() over (partition by lang, source, part order by value desc, item) rank") \
        .where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Differences in vocabulary between the sources of all documents."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
