"""Repair of conversations whose turns are missing, repeated, empty or cut off.

A good conversation is an optional system turn, then user and assistant in turn, ending with the assistant.  The cheapest edits
towards it are found by dynamic programming over the places in this pattern.  Up to a constant, only a few vectors of remaining costs exist, so
the step of each vector over every block of ``BLOCK`` turns is tabulated once.  A conversation is worked through backward by one lookup
for each block, and its blocks are then expanded to trace the edits forward.  For a part of a long conversation the tables tell what
it does to every vector and place, so parts are worked through apart and only these short summaries meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.conversations import fold, in_parts
from carepulse.session import run_dir

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3  # costs; the last is added to a truncated turn that stays
BLOCK = 4
WHITE = " \t\n\x0b\f\r"
FAULTS = ("", "blank", "duplicate", "truncated")
ROLES = {"s": 0, "u": 1, "a": 2}  # by initial; 3 is any other
_MUST_GO = 8  # turns are coded by role, plus 4 if truncated; this one stands for blank and repeated turns
_START, _SYSTEM, _USER, _ASSISTANT = range(4)  # what the repaired conversation ends with so far
_NEXT = [_USER, _USER, _ASSISTANT, _USER]  # what an inserted or changed turn is there


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Least remaining costs by place, if turns may be inserted first."""
    for _ in range(3):
        costs = [min(x, INSERT + costs[_NEXT[q]]) for q, x in enumerate(costs)]
    return tuple(costs)


def _moves(code: int, q: int) -> list[tuple[str, int, int]]:
    """Edit, cost and next place of what may be done with a turn, in the order of the edits' initials."""
    moves = [("D", DELETE, q)]
    if code != _MUST_GO:
        role, more = code % 4, TRUNCATED * (code // 4)
        if (role, q) == (ROLES["s"], _START):
            moves.append(("K", KEEP + more, _SYSTEM))
        elif role == (ROLES["a"] if _NEXT[q] == _ASSISTANT else ROLES["u"]):
            moves.append(("K", KEEP + more, _NEXT[q]))
        moves.append(("R", REROLE + more, _NEXT[q]))
    return moves


class Tables(NamedTuple):
    """Steps over one turn, by code and by the vector of costs behind it, and over blocks of turns."""

    vector: np.ndarray  # the vector before the turn
    place: np.ndarray  # the place after it, by the place before
    edits: dict[tuple[int, int, int], str]  # insertions and the turn's own edit, by code, vector and place
    tail: list[str]  # insertions after the last turn, by place
    block_vector: np.ndarray
    block_place: np.ndarray


@cache
def tables() -> Tables:
    """All tables; vector 0 is that of a conversation's end."""
    far = 10**6
    end = _with_inserts([0, far, far, 0])
    vectors, todo = {end: 0}, [end]
    vector, place, edits = {}, {}, {}
    for after in todo:
        for code in range(_MUST_GO + 1):
            moves = [_moves(code, q) for q in range(4)]
            before = _with_inserts([min(cost + after[to] for _, cost, to in m) for m in moves])
            least = tuple(x - min(before) for x in before)
            if least not in vectors:
                vectors[least] = len(vectors)
                todo.append(least)
            v = vectors[after]
            vector[code, v] = vectors[least]
            for first in range(4):
                q, done = first, ""
                while not done or done[-1] == "I":  # the least letter that keeps the cost least
                    options = [*moves[q], ("I", INSERT + before[_NEXT[q]], _NEXT[q])]
                    step, to = min((step, to) for step, cost, to in options if cost + (0 if step == "I" else after[to]) == before[q])
                    done, q = done + step, to
                edits[code, v, first], place[code, v, first] = done, q
    codes, n = _MUST_GO + 1, len(vectors)
    one = np.array([[vector[c, v] for v in range(n)] for c in range(codes)])
    moved = np.array([[[place[c, v, q] for q in range(4)] for v in range(n)] for c in range(codes)])
    tail = ["", "II", "I", ""]
    vectors_of, places_of = one, moved
    for _ in range(BLOCK - 1):  # put one more turn before each block
        before = np.stack([one[c][vectors_of] for c in range(codes)])
        places_of = np.stack([np.take_along_axis(places_of, moved[c][vectors_of], 2) for c in range(codes)]).reshape(-1, n, 4)
        vectors_of = before.reshape(-1, n)
    return Tables(one, moved, edits, tail, vectors_of, places_of)


def _blocks(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The turns before the first whole block, and the numbers of the blocks."""
    odd = len(codes) % BLOCK
    return codes[:odd], codes[odd:].reshape(-1, BLOCK) @ (_MUST_GO + 1) ** np.arange(BLOCK - 1, -1, -1)


def summary(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What some turns make of every vector behind them: the vector before, and the place after by the place before."""
    t = tables()
    first, blocks = _blocks(codes)
    vector = np.arange(t.vector.shape[1])
    place = np.tile(np.arange(4), (len(vector), 1))
    for steps, to, numbers in ((t.block_vector, t.block_place, blocks), (t.vector, t.place, first)):
        for x in numbers[::-1].tolist():
            place = np.take_along_axis(place, to[x][vector], 1)
            vector = steps[x][vector]
    return vector, place


def trace(codes: np.ndarray, vector: int = 0, place: int = _START, last: bool = True) -> list[str]:
    """The edits of each turn, insertions before it included, and at the end those after the last turn.

    ``vector`` is that behind these turns, ``place`` the one before them; ``last`` says whether the conversation ends here.
    """
    t = tables()
    first, blocks = _blocks(codes)
    behind = [vector]
    for x in blocks[::-1].tolist():
        behind.append(int(t.block_vector[x, behind[-1]]))
    done: list[str] = []
    spans = [(0, len(first)), *((i, i + BLOCK) for i in range(len(first), len(codes), BLOCK))]
    for (low, high), v in zip(spans, reversed(behind)):
        inner = []  # the vector behind each turn of the block
        for code in codes[low:high][::-1].tolist():
            inner.append((code, v))
            v = int(t.vector[code, v])
        for code, v in reversed(inner):
            done.append(t.edits[code, v, place])
            place = int(t.place[code, v, place])
    return [*done, t.tail[place] if last else ""]


def _fault(turns: DataFrame) -> Column:
    """The first fault of a turn as a place in FAULTS, but for exact copies that stand side by side."""
    text = F.rtrim("text", F.lit(WHITE))
    return F.when(text == "", 1).when(F.col("_later"), 2).when(~F.right(text, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0).cast("int")


def _coded(turns: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Fault and code of every turn."""
    fault, role, again = (pc.struct_field(turns, x).to_numpy(zero_copy_only=False) for x in ("fault", "initial", "again"))
    fault = np.where(again.astype(bool) & (fault != 1), 2, fault)
    return fault, np.where((fault == 1) | (fault == 2), _MUST_GO, role + 4 * (fault == 3))


def _with_faults(turns: DataFrame) -> DataFrame:
    """Turns in parts, with their faults and the initials of their roles as numbers."""
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("digest", F.sha2("text", 256)).withColumn("at", F.struct(F.col("turn").isNotNull(), "turn"))
    seen = turns.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("first"), F.count("*").alias("n")).filter("n > 1")
    a, b = turns.alias("a"), seen.alias("b")
    both = a.join(b, F.col("a.conv_id").eqNullSafe(F.col("b.conv_id")) & (F.col("a.role") == F.col("b.role")) & (F.col("a.digest") == F.col("b.digest")), "left")
    marked = both.select("a.*", F.coalesce(F.col("at") > F.col("first"), F.lit(False)).alias("_later"))
    initial = F.coalesce(*(F.when(F.left("role", F.lit(1)) == x, k) for x, k in ROLES.items()), F.lit(3))
    return in_parts(marked.select("conv_id", "turn", "role", "text", _fault(marked).alias("fault"), initial.alias("initial")))


def _meet(parts: DataFrame) -> DataFrame:
    """For each ``part`` of conversations that may have several: the vector behind it, the place before it, and whether it is the last."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [summary(_coded(x.values)[1]) for x in batch["turns"]]
            yield pa.RecordBatch.from_arrays([
                batch["conv_id"], batch["part"], pa.array([v.tolist() for v, _ in rows], pa.list_(pa.int32())), pa.array([q.ravel().tolist() for _, q in rows], pa.list_(pa.int32()))],
                ["conv_id", "part", "vectors", "places"])

    def chain(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("part")
        vector, behind = 0, []
        for steps in reversed(own["vectors"].tolist()):
            behind.append(vector)
            vector = int(steps[vector])
        behind.reverse()
        place, before = _START, []
        for steps, v in zip(own["places"], behind):
            before.append(place)
            place = int(steps[4 * v + place])
        return pd.DataFrame({"number": own["part"], "behind": behind, "place": before, "last": [False] * (len(own) - 1) + [True]})

    short = parts.filter("at_edge").mapInArrow(summarise, "conv_id bigint, part bigint, vectors array<int>, places array<int>")
    return short.groupBy("conv_id").applyInPandas(chain, "number bigint, behind int, place int, last boolean")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that give every conversation its proper order of roles.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; order and ties are those of :func:`in_parts`.  A turn's fault is
    the first that holds: ``blank`` (white space alone), ``duplicate`` (role and text seen earlier in the conversation), ``truncated`` (no end mark).  Blank
    and repeated turns are deleted.  Null roles and texts count as empty.  Of equally cheap ways the one whose edits come first in the alphabet is taken.

    Result: ``conv_id``, ``part`` and ``at_edge`` of :func:`in_parts`, and the array ``turns``: every turn as it was, its ``fault``, its ``edit``
    (K keep, R new role, D delete, I insert) and ``new_role``, null if it goes.  Inserted turns have an empty text.
    """
    spark, path = turns.sparkSession, run_dir(turns.sparkSession, "conversation_parts")
    _with_faults(turns).write.parquet(path)
    parts = spark.read.parquet(path)
    edges = parts.filter("at_edge").join(_meet(parts), F.col("part") == F.col("number")).drop("number")
    whole = parts.filter("not at_edge").withColumns({"behind": F.lit(0), "place": F.lit(_START), "last": F.lit(True)})
    kind = pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string()), ("edit", pa.string()), ("new_role", pa.string())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["turns"]
            rows = lists.flatten()
            fault, codes = _coded(rows)
            source, edit, new_role, bounds = [], [], [], [0]
            low, old = 0, pc.struct_field(rows, "role").to_pylist()
            for n, behind, place, last in zip(lists.value_lengths().to_pylist(), *(batch[x].to_pylist() for x in ("behind", "place", "last"))):
                number = count(low)
                for letter in "".join(trace(codes[low:low + n], behind, place, last)):
                    at = None if letter == "I" else next(number)
                    source.append(at)
                    edit.append(letter)
                    if letter == "D":
                        new_role.append(None)
                        continue
                    place = _SYSTEM if letter == "K" and codes[at] % 4 == ROLES["s"] else _NEXT[place]
                    new_role.append(old[at] if letter == "K" else "assistant" if place == _ASSISTANT else "user")
                low += n
                bounds.append(len(edit))
            taken = rows.take(pa.array(source, pa.int64()))
            columns = [pc.struct_field(taken, "turn"), pc.struct_field(taken, "role"), pc.struct_field(taken, "text").fill_null(""),
                       pa.array([FAULTS[x] for x in fault], pa.string()).take(pa.array(source, pa.int64())), pa.array(edit, pa.string()), pa.array(new_role, pa.string())]
            turns = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(kind)))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["part"], batch["at_edge"], turns], ["conv_id", "part", "at_edge", "turns"])

    return whole.unionByName(edges).mapInArrow(
        repair, "conv_id bigint, part bigint, at_edge boolean, turns array<struct<turn: bigint, role: string, text: string, fault: string, edit: string, new_role: string>>")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its edits, and a digest of the repaired turns.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow each other.  ``conversations`` may give all ``conv_id``
    that are expected; one without turns has zeros, no edits and the digest of nothing.
    """

    def summarise(parts: Iterator[dict]) -> tuple:
        found = dict.fromkeys(FAULTS, 0)
        numbers = illegal = cost = 0
        low = high = before = None
        audit, repaired, joint = [], hashlib.sha256(), ""
        for part in parts:
            for x in part["turns"]:
                audit.append(x["edit"])
                cost += {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[x["edit"]]
                if x["edit"] != "D":
                    cost += TRUNCATED * (x["fault"] == "truncated")
                    repaired.update(f"{joint}{x['new_role']}:{x['text']}".encode())
                    joint = "\n"
                if x["edit"] != "I":
                    found[x["fault"]] += 1
                    illegal += before is not None and before + x["role"][:1] not in ("su", "ua", "au")
                    before = x["role"][:1]
                    if x["turn"] is not None and x["turn"] != high:
                        low, high, numbers = x["turn"] if low is None else low, x["turn"], numbers + 1
        gaps = 0 if low is None else high - low + 1 - numbers
        return gaps, found["blank"], found["duplicate"], found["truncated"], illegal, cost, "".join(audit), repaired.hexdigest()

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    report = fold(repair_conversations(turns), summarise, ", ".join(f"{x} bigint" for x in counts) + ", audit string, repaired_sha256 string")
    if conversations is None:
        return report
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    nothing = dict.fromkeys(counts, 0) | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(report, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(F.col("id").alias("conv_id"), *(F.coalesce(x, F.lit(y)).alias(x) for x, y in nothing.items()))
