"""Exchange of packed arrays between blocks of documents and buckets of hashes.

Statistics over every word sequence of a corpus (how often is it there, who has it
first) concern billions of keys.  One Spark row per key would cost far more than
the key itself.  So documents are grouped into blocks of a few megabytes, each block
boils its own keys down to sorted arrays, and sends one row per bucket of the hash
range.  A bucket merges what the blocks sent and answers each of them.  A key that is in every
document costs one entry per block, so no key makes a bucket large.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
PACKED = "bucket int, block int, keys binary, more binary"


def in_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """``docs`` with a column ``block`` that deals them out evenly, and the exponent of the number of buckets.

    The number of blocks follows the bytes of text, so that a block always fits into one task.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = max(least, -(-size // BLOCK_BYTES))
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int")), max(1, (n - 1).bit_length())


def packed_rows(block: int, buckets: np.ndarray, keys: np.ndarray, more: np.ndarray) -> pa.Table:
    """One row per bucket of what a block sends; ``buckets`` ascend."""
    cuts = np.flatnonzero(np.diff(buckets)) + 1
    starts, ends = np.r_[0, cuts].astype(int), np.r_[cuts, len(buckets)].astype(int)
    if not len(buckets):
        starts = ends = starts[:0]
    return pa.table({
        "bucket": pa.array(buckets[starts].astype(np.int32)),
        "block": pa.array(np.full(len(starts), block, np.int32)),
        "keys": pa.array([keys[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary()),
        "more": pa.array([more[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary()),
    })


def unpacked(table: pa.Table, column: str, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The arrays of all rows one after another, and the bounds of each row's part."""
    parts = [np.frombuffer(x.as_buffer(), dtype) for x in table[column]]
    bounds = np.cumsum([0, *map(len, parts)])
    return (np.concatenate(parts) if parts else np.empty(0, dtype)), bounds


def key_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort order of ``keys``, where each distinct key starts in it, and the number of the key at each sorted place."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    return order, np.flatnonzero(new), np.cumsum(new) - 1
