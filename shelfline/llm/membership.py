"""A filter of fixed size that tells tasks which keys may matter, so that the rest is never shuffled."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.hashing import released

BITS = 27
SLICES = 64


def membership(keys: DataFrame) -> Broadcast:
    """A bitmap of 2**BITS bits (16 MB, whatever the number of keys) over the only column of ``keys``.

    The keys are 64-bit hashes held as bigint.  Each task fills its slice of
    the bitmap; the driver joins the slices.  Where keys outnumber the bits,
    more rows pass than need to, and the exact join that follows every use
    drops them: a full bitmap costs time, never rows.
    """
    spark, name = keys.sparkSession, keys.columns[0]
    part = F.shiftrightunsigned(F.col(name), 64 - 6).cast("int").alias("part")

    def fill(batches):
        parts = {}
        for batch in batches:
            slots = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64) >> np.uint64(64 - BITS)
            for p in np.unique(batch.column(0).to_numpy(zero_copy_only=False)):
                bits = parts.setdefault(int(p), np.zeros((1 << BITS) // SLICES, bool))
                own = slots[(slots >> np.uint64(BITS - 6)) == p]
                bits[(own & np.uint64((1 << BITS) // SLICES - 1)).astype(np.int64)] = True
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(parts.keys(), pa.int32()), pa.array(
                [np.packbits(x, bitorder="little").tobytes() for x in parts.values()], pa.binary())], ["part", "bits"])

    filled = keys.where(F.col(name).isNotNull()).select(part, name).repartition(SLICES, "part") \
        .mapInArrow(released(fill), "part int, bits binary").collect()
    whole = np.zeros(((SLICES, (1 << BITS) // SLICES // 8)), np.uint8)
    for row in filled:
        whole[row.part] = np.frombuffer(row.bits, np.uint8)
    return spark.sparkContext.broadcast(whole.ravel())


def possible(filter_: Broadcast, keys: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit key may be among those the filter was made from."""
    slots = (keys >> np.uint64(64 - BITS)).astype(np.int64)
    return (filter_.value[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
