"""Conversations as rows of turns in order, cut into parts of bounded size.

Turns are dealt by ranges of (conversation, turn), so a conversation of any length is spread over as many tasks as it needs.  Most
conversations are one part.  Those that may have another part in a neighbouring slice are marked, and only they move again where a result
needs a conversation from end to end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, count, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType, _parse_datatype_string

PART_BYTES = 32 << 20


def _repeats(rows: pa.Table, before: pa.Table | None) -> pa.Array:
    """Whether each row equals the one before it in all of the columns that order turns."""
    both = rows if before is None else pa.concat_tables([before, rows])
    same = np.ones(max(0, len(both) - 1), bool)
    for name in ("conv_id", "turn", "role", "text"):
        column = both[name].combine_chunks()
        known = pc.equal(column[1:], column[:-1]).fill_null(False).to_numpy(zero_copy_only=False)
        missing = column.is_null().to_numpy(zero_copy_only=False)
        same &= known | (missing[1:] & missing[:-1])
    return pa.array(same if before is not None else np.r_[False, same])


def _parts(rows: pa.Table, starts: list[int], edges: list[bool], numbers: Iterator[int]) -> pa.RecordBatch:
    """One row for each conversation that begins at ``starts``."""
    fields = [rows.schema.field(x) for x in rows.column_names if x != "conv_id"]
    turns = pa.StructArray.from_arrays([rows[f.name].combine_chunks() for f in fields], fields=fields)
    return pa.RecordBatch.from_arrays([
        rows["conv_id"].combine_chunks().take(pa.array(starts)), pa.array([next(numbers) for _ in starts], pa.int64()), pa.array(edges),
        pa.ListArray.from_arrays(pa.array([*starts, len(rows)], pa.int32()), turns)], ["conv_id", "part", "at_edge", "turns"])


def _cut(batches: Iterator[pa.RecordBatch], part_bytes: int) -> Iterator[pa.RecordBatch]:
    numbers = count(TaskContext.get().partitionId() << 40)
    held = last = None  # the latest conversation, which may go on, and the latest row
    edge = True  # whether a part before ``held`` may belong to the same conversation
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if not len(rows):
            continue
        rows, last = rows.append_column("again", _repeats(rows, last)), rows.slice(len(rows) - 1)
        rows = (rows if held is None else pa.concat_tables([held, rows])).combine_chunks()
        starts = [0, *pc.run_end_encode(rows["conv_id"].combine_chunks()).run_ends.to_pylist()[:-1]]
        if len(starts) > 1:
            yield _parts(rows.slice(0, starts[-1]), starts[:-1], [edge] + [False] * (len(starts) - 2), numbers)
            edge = False
        held = rows.slice(starts[-1])
        if held.nbytes > part_bytes:
            yield _parts(held.combine_chunks(), [0], [True], numbers)
            held, edge = None, True
    if held is not None:
        yield _parts(held.combine_chunks(), [0], [True], numbers)


def in_parts(turns: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Conversations with their ``turns`` in order of turn (nulls first), then role and text.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``, and may have further columns, which stay.  Result: ``conv_id``, the number
    ``part``, which grows along a conversation, ``at_edge``, which is true if the conversation may have other parts, and the array ``turns``.
    A part ends soon after ``part_bytes``.  In it, ``again`` marks a turn that equals the one before in number, role and text.  Turns without a ``conv_id`` form one conversation.
    """
    fields = [f for f in turns.schema if f.name != "conv_id"]
    schema = StructType([StructField("conv_id", LongType()), StructField("part", LongType()), StructField("at_edge", BooleanType()),
                         StructField("turns", ArrayType(StructType([*fields, StructField("again", BooleanType())])))])
    ranges = turns.repartitionByRange(F.col("conv_id"), F.col("turn"), F.col("role"), F.substring("text", 1, 100))
    return ranges.select("conv_id", *(f.name for f in fields)).sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(lambda batches: _cut(batches, part_bytes), schema)


def fold(parts: DataFrame, summarise: Callable[[Iterator[dict]], tuple], columns: str) -> DataFrame:
    """One row for each conversation: ``conv_id`` and what ``summarise`` makes of its parts, which it gets one after the other.

    ``columns`` declares the values of ``summarise``.  Only conversations at an edge are moved.
    """
    edges = parts.filter("at_edge").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    declared = _parse_datatype_string(f"conv_id bigint, {columns}")
    kinds = to_arrow_schema(declared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable((dict(zip(batch.schema.names, (x.as_py() for x in row))) for row in zip(*batch.columns)) for batch in batches)
        done = []
        for conv_id, own in groupby(rows, lambda row: row["conv_id"]):
            done.append((conv_id, *summarise(own)))
            if len(done) == 5000:
                yield as_batch(done)
                done = []
        yield as_batch(done)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(kinds.names, row)) for row in rows], schema=kinds)

    return parts.filter("not at_edge").union(edges).mapInArrow(run, declared)
