"""Token ids in Arrow files of equal-length sequences.

The ids of all documents form one stream, in ascending order of doc_id.  Each
task writes its part of the stream as Arrow IPC files whose batches hold
fixed-size lists: LENGTH ids (of 16 bits where the vocabulary allows), and a mask
that is false where the last sequence of a file is padded.  Fixed-size lists are one flat buffer, so any sequence is a
slice of the mapped file, found by its number alone.  An index table says where
each document starts.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from itertools import compress, islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.files import new_file, open_file
from shelfline.llm.hashing import pieces
from shelfline.operators.graph import stored
from shelfline.session import scratch_location

LENGTH = 2048
SEQUENCES = 512
FILE_IDS = 1 << 27
REMEMBERED = 1 << 19
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def _numbers() -> defaultdict:
    """A dictionary that numbers its keys in the order in which they are first looked up."""
    known = defaultdict()
    known.default_factory = known.__len__
    return known


class WordEncoder:
    """Encodes texts with a tokenizer that ignores case and keeps white space, letters and punctuation apart.

    Each different word is encoded once, without the punctuation that follows it.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.kind = np.uint16 if len(vocabulary) <= 1 << 16 else np.uint32
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[number for token, number in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.words, self.parts = _numbers(), _numbers()
        self.split = np.zeros((0, 2), np.int64)
        self.places, self.ids = np.zeros((0, 2), np.int64), np.zeros(0, self.kind)

    def _learn(self, words: list[str]) -> None:
        before, split = len(self.parts), []
        for word in words:
            word = word.lower() if word.isascii() else word
            stem = word.rstrip(PUNCTUATION)
            # in lower case a letter may end in a mark, which belongs to the punctuation after it
            if not stem or not stem.lower()[-1].isalnum():
                stem = word
            split += self.parts[stem], self.parts[word[len(stem):]]
        self.split = np.concatenate([self.split, np.array(split, np.int64).reshape(-1, 2)])
        self._encode_parts(list(islice(self.parts, before, None)))

    def _encode_parts(self, parts: list[str]) -> None:
        """Add the ids of new parts, and the place and number of each one's ids.

        Runs of letters go to the tokenizer as one text, which is then cut after the tokens that close a word.
        """
        alone = np.array([not part.isalpha() for part in parts], bool)
        joined = np.array(self.tokenizer.encode_batch_fast([" ".join(filter(str.isalpha, parts))], add_special_tokens=False)[0].ids, self.kind)
        ends = np.flatnonzero(self.closes[joined]) + 1
        if len(ends) != np.count_nonzero(~alone):
            alone[:], joined, ends = True, joined[:0], ends[:0]
        rest = [x.ids for x in self.tokenizer.encode_batch_fast([*compress(parts, alone)], add_special_tokens=False)]
        sizes = np.concatenate([np.diff(ends, prepend=0), np.array([len(x) for x in rest], np.int64)])
        places = np.empty((len(parts), 2), np.int64)
        places[np.argsort(alone, kind="stable")] = np.stack([len(self.ids) + np.cumsum(sizes) - sizes, sizes], 1)
        self.places = np.concatenate([self.places, places])
        self.ids = np.concatenate([self.ids, joined, np.array([i for x in rest for i in x], self.kind)])

    def encode(self, texts: list[str], end: int) -> list[np.ndarray]:
        """Each text's ids, closed by the id ``end``."""
        if len(self.words) > REMEMBERED:
            self._forget()
        before = len(self.words)
        numbers = [np.array([*map(self.words.__getitem__, text.replace("\n", " ").replace("\t", " ").split(" "))]) for text in texts]
        self._learn(list(islice(self.words, before, None)))
        out, last = [], np.array([end], self.kind)
        for words in numbers:
            first, size = self.places[self.split[words].ravel()].T
            at = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
            out.append(np.concatenate([self.ids[at], last]))
        return out


class _Writer:
    """One file of sequences, filled from a stream of ids."""

    def __init__(self, folder: str, kind: type):
        self.name, self.file = new_file(folder, ".arrow")
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), LENGTH)), ("mask", pa.list_(pa.bool_(), LENGTH))])
        self.out, self.waiting, self.held, self.total = pa.ipc.new_file(self.file, self.schema), [], 0, 0

    def _put(self, ids: np.ndarray) -> None:
        count = -(-len(ids) // LENGTH) * LENGTH
        padded, mask = np.zeros(count, ids.dtype), np.zeros(count, bool)
        padded[:len(ids)], mask[:len(ids)] = ids, 1
        self.out.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), LENGTH) for x in (padded, mask)], schema=self.schema))

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        self.total += len(ids)
        if self.held >= LENGTH * SEQUENCES:
            ids = np.concatenate(self.waiting)
            full = len(ids) // (LENGTH * SEQUENCES) * LENGTH * SEQUENCES
            for at in range(0, full, LENGTH * SEQUENCES):
                self._put(ids[at:at + LENGTH * SEQUENCES])
            self.waiting, self.held = [ids[full:]], len(ids) - full

    def close(self) -> None:
        if self.held:
            self._put(np.concatenate(self.waiting))
        self.out.close()
        self.file.close()


def write_tokens(documents: DataFrame, tokenizer_file: str, folder: str, end: int = 1) -> DataFrame:
    """Write the ids of all documents (doc_id, text) below ``folder``; returns the index.

    The index has doc_id, file, first (the document's place among the file's ids), n_tokens (with the end
    id that closes each document) and start (ids of all documents before it).  A null text counts as empty.  Rows
    with one doc_id follow each other in order of their texts; null ids come first.
    """
    with open(tokenizer_file, encoding="utf-8") as lines:
        definition = documents.sparkSession.sparkContext.broadcast(lines.read())

    def write(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, writer, part, at = WordEncoder(definition.value), None, TaskContext.get().partitionId(), 0
        for batch in pieces(batches):
            files, firsts, sizes, places = [], [], [], []
            for ids in encoder.encode(batch.column(1).fill_null("").to_pylist(), end):
                if writer is None or writer.total >= FILE_IDS:
                    if writer:
                        writer.close()
                    writer = _Writer(folder, encoder.kind)
                files.append(writer.name)
                firsts.append(writer.total)
                sizes.append(len(ids))
                places.append(at)
                writer.add(ids)
                at += len(ids)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(files, pa.string()), pa.array(firsts, pa.int64()), pa.array(sizes, pa.int64()),
                pa.array([part] * len(files), pa.int32()), pa.array(places, pa.int64())], ["doc_id", "file", "first", "n_tokens", "part", "at"])
        if writer:
            writer.close()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id", "text").sortWithinPartitions("doc_id", "text")
    index = stored(ordered.mapInArrow(write, "doc_id bigint, file string, first bigint, n_tokens bigint, part int, at bigint"), "token_index")
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts = np.cumsum([0, *(r.n for r in totals)]).tolist()
    bases = documents.sparkSession.createDataFrame([(r.part, s) for r, s in zip(totals, starts)], "part int, base bigint")
    return index.join(F.broadcast(bases), "part").select("doc_id", "file", "first", "n_tokens", (F.col("base") + F.col("at")).alias("start"))


class TokenFile:
    """Random access to a written file without copying more than is asked for."""

    def __init__(self, folder: str, name: str):
        self.reader = pa.ipc.open_file(open_file(folder, name))
        self.number, self.batch = -1, None

    def _flat(self, number: int, column: int = 0) -> np.ndarray:
        if number != self.number:
            self.number, self.batch = number, self.reader.get_batch(number)
        return self.batch.column(column).values.to_numpy(zero_copy_only=column == 0)

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of one sequence."""
        at = number % SEQUENCES * LENGTH
        return tuple(self._flat(number // SEQUENCES, column)[at:at + LENGTH] for column in (0, 1))

    def ids(self, first: int, count: int):
        """A stretch of the stream, as one array for each batch that it touches."""
        size = LENGTH * SEQUENCES
        while count > 0:
            part = self._flat(first // size)[first % size:first % size + count]
            yield part
            first, count = first + len(part), count - len(part)


def read_digests(index: DataFrame, folder: str) -> DataFrame:
    """The index with ids_crc32: the checksum of each document's ids as read back from the files."""
    def read(batches):
        name, file = None, None
        for batch in batches:
            sums = []
            for own, first, count in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
                if own != name:
                    name, file = own, TokenFile(folder, own)
                total = 0
                for part in file.ids(first, count):
                    total = crc32(np.ascontiguousarray(part, "<u4"), total)
                sums.append(total)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.int64())], [*batch.schema.names, "ids_crc32"])

    return index.select("doc_id", "file", "first", "n_tokens", "start").mapInArrow(
        read, "doc_id bigint, file string, first bigint, n_tokens bigint, start bigint, ids_crc32 bigint")


def token_stream(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document lies in the written token stream, with the checksum of its ids."""
    definition = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = scratch_location(spark, "token_files")
    index = write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), definition, out)
    return read_digests(index, out).select("doc_id", "start", "n_tokens", "ids_crc32")
