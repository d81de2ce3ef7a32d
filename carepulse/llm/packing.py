"""Packing of documents into training sequences of a few permitted lengths.

Documents are cut where they exceed the longest sequence, and the pieces packed by best fit in descending order: a piece
goes into the open sequence that it fills best.  If none has room, a new one is opened, of the length with the least cost
for the tokens it can be expected to hold.  In the end every sequence shrinks to the shortest length that holds its contents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.byte_bpe import count_tokens
from carepulse.session import run_dir

CAPACITIES = (512, 1024, 2048, 4096)
SEQUENCE_COST = 16  # fixed cost of a sequence, in tokens
GROUP_ROWS = 100_000


def token_lengths(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row: the tokens of its text by the vocabulary in ``folder`` and one end token; null and empty texts have the end alone."""
    return count_tokens(docs, folder).withColumn("n_tokens", F.col("n_tokens") + 1)


def best_fit(lengths: np.ndarray, capacities: tuple[int, ...] = CAPACITIES) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, and the capacity of each sequence.  No piece may exceed the largest capacity."""
    order = np.argsort(-lengths, kind="stable")
    falling = lengths[order]
    rest = np.r_[np.cumsum(falling[::-1])[::-1], 0]  # tokens of a piece and all shorter ones
    fits = {c: np.searchsorted(-falling, falling - c, "left") for c in capacities}  # the longest piece that fits beside each piece
    room: list[list[int]] = [[] for _ in range(max(capacities) + 1)]  # open sequences by the room they have left
    some, filled, where = 0, [], np.empty(len(lengths), np.int64)
    for i, size in enumerate(falling.tolist()):
        if later := some >> size:  # bit k of ``some``: a sequence with room for k tokens is open
            left = size + (later & -later).bit_length() - 1
            to = room[left].pop()
            if not room[left]:
                some ^= 1 << left
        else:
            cost, left = min(((c + SEQUENCE_COST) / (size + min(c - size, int(rest[max(i + 1, fits[c][i])]))), c) for c in capacities if c >= size)
            to = len(filled)
            filled.append(0)
        where[order[i]] = to
        filled[to] += size
        left -= size
        if left:
            room[left].append(to)
            some |= 1 << left
    sizes = np.sort(np.array(capacities))
    return where, sizes[np.searchsorted(sizes, np.array(filled, np.int64))]


def pack_sequences(lengths: DataFrame, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Where every token of every row goes.

    ``lengths`` has ``doc_id`` and ``n_tokens``.  One row per piece: tokens ``start`` to ``start + n_tokens`` of the document stand at
    ``offset`` of sequence ``sequence_id``, which is ``capacity`` long.  Repeated rows are packed as often as they occur; rows
    without tokens have no piece.
    """
    spark, longest = lengths.sparkSession, max(capacities)
    path = run_dir(spark, "token_lengths")
    lengths.select("doc_id", "n_tokens").write.parquet(path)
    lengths = spark.read.parquet(path)
    groups = max(1, -(-lengths.count() // GROUP_ROWS))  # each is large enough to fill its sequences and small enough for a task

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("n_tokens", "ascending")])  # the same plan in every run
        total = table["n_tokens"].to_numpy()
        pieces = -(-total // longest)
        row = np.repeat(np.arange(len(total)), pieces)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * longest
        size = np.minimum(total[row] - start, longest)
        where, capacity = best_fit(size, capacities)
        by = np.argsort(where, kind="stable")
        before = np.cumsum(size[by]) - size[by]
        new = np.diff(where[by], prepend=-1) > 0
        offset = before - before[new][np.cumsum(new) - 1] if len(by) else before
        return pa.table({
            "doc_id": table["doc_id"].take(pa.array(row[by])), "start": start[by], "n_tokens": size[by], "sequence_id": where[by] + (table["part"][0].as_py() << 32),
            "offset": offset, "capacity": capacity[where[by]]})

    part = F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(groups))
    return lengths.filter("n_tokens > 0").withColumn("part", part).groupBy("part").applyInArrow(
        pack, "doc_id bigint, start bigint, n_tokens bigint, sequence_id bigint, offset bigint, capacity bigint")


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The plan of training sequences for all documents."""
    return pack_sequences(token_lengths(spark.read.parquet(f"{root}/documents.parquet")))
