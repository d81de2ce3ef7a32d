"""Removal of word passages that an earlier document already has.

A passage is found by its windows of consecutive words.  Comparing all windows of a
corpus exactly would move several times the corpus, and nearly all windows are unique.  So
the first pass only counts them in a count-min sketch: every block of documents fills a
sketch of its own, and the merged sketches give for each window an estimate that is never too
low.  The second pass compares just the windows estimated to be repeated, by full hash and
document id.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.blocks import PACKED, in_blocks, key_groups, packed_rows, unpacked
from carepulse.llm.words import sequence_hashes, split_words

WINDOW = 13
_NO_ID = np.iinfo(np.int64).max  # documents without an id come after all others


def _ids(table: pa.Table) -> np.ndarray:
    return table["doc_id"].combine_chunks().cast(pa.int64()).fill_null(_NO_ID).to_numpy(zero_copy_only=False)


def _windows(table: pa.Table, window: int):
    words = split_words(table["text"])
    hashes, at = sequence_hashes(words, window)
    doc = _ids(table)[np.searchsorted(words.first, at, "right") - 1]
    return words, hashes, at, doc


def _first_ids(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window the smallest id of this block's documents that have it; and one place of each distinct window."""
    order, starts, group = key_groups(hashes)
    least = np.empty_like(doc)
    if len(order):
        least[order] = np.minimum.reduceat(doc[order], starts)[group]
    return least, order[starts]


def repeated_words(docs: DataFrame, window: int = WINDOW) -> tuple[GroupedData, GroupedData]:
    """The documents' blocks joined with the windows that documents outside the block have first.

    Returns the blocks and, for each block, the hashes found elsewhere under a smaller id.
    """
    blocks, bits = in_blocks(docs)
    by_block = blocks.groupBy("block")

    def sketch(table: pa.Table) -> pa.Table:
        _, hashes, _, _ = _windows(table, window)
        cells = np.sort(hashes >> np.uint64(32 - bits))
        new = np.ones(len(cells), bool)
        new[1:] = cells[1:] != cells[:-1]
        at = np.flatnonzero(new)
        several = np.diff(np.r_[at, len(cells)]) > 1
        cells = cells[at]
        return packed_rows(table["block"][0].as_py(), cells >> np.uint64(32), cells.astype(np.uint32), several)

    def merge(table: pa.Table) -> pa.Table:
        cells, bounds = unpacked(table, "keys", np.uint32)
        count = unpacked(table, "more", np.bool_)[0] + np.uint32(1)
        order, starts, group = key_groups(cells)
        total = np.empty(len(cells), np.uint32)
        total[order] = np.add.reduceat(count[order], starts)[group]
        often = [cells[s:e][total[s:e] > 1] for s, e in zip(bounds, bounds[1:])]
        return pa.table({"bucket": table["bucket"], "block": table["block"], "keys": pa.array([x.tobytes() for x in often], pa.binary()), "more": pa.array([b""] * len(often), pa.binary())})

    def candidates(table: pa.Table, often: pa.Table) -> pa.Table:
        if not table.num_rows or not often.num_rows:
            return packed_rows(0, *[np.empty(0, np.int64)] * 3)
        cells, bounds = unpacked(often, "keys", np.uint32)
        cells = np.sort(np.repeat(often["bucket"].to_numpy().astype(np.uint64) << np.uint64(32), np.diff(bounds)) | cells)
        _, hashes, _, doc = _windows(table, window)
        own = hashes >> np.uint64(32 - bits)
        if len(cells):
            found = cells[np.minimum(np.searchsorted(cells, own), len(cells) - 1)] == own
        else:
            found = np.zeros(len(own), bool)
        hashes, doc = hashes[found], doc[found]
        least, one = _first_ids(hashes, doc)
        one.sort()  # text order keeps equal ids together, which compresses well
        one = one[np.argsort(hashes[one] >> np.uint64(64 - bits), kind="stable")]
        return packed_rows(table["block"][0].as_py(), hashes[one] >> np.uint64(64 - bits), hashes[one], least[one])

    def compare(table: pa.Table) -> pa.Table:
        hashes, bounds = unpacked(table, "keys", np.uint64)
        ids = unpacked(table, "more", np.int64)[0]
        least, _ = _first_ids(hashes, ids)
        later = [hashes[s:e][least[s:e] < ids[s:e]] for s, e in zip(bounds, bounds[1:])]
        return pa.table({"bucket": table["bucket"], "block": table["block"], "keys": pa.array([x.tobytes() for x in later], pa.binary()), "more": pa.array([b""] * len(later), pa.binary())})

    often = by_block.applyInArrow(sketch, PACKED).groupBy("bucket").applyInArrow(merge, PACKED)
    exact = by_block.cogroup(often.groupBy("block")).applyInArrow(candidates, PACKED)
    return by_block, exact.groupBy("bucket").applyInArrow(compare, PACKED).groupBy("block")


def _kept(table: pa.Table, elsewhere: pa.Table, window: int):
    """The words of a block and which of them stay."""
    words, hashes, at, doc = _windows(table, window)
    known = np.sort(unpacked(elsewhere, "keys", np.uint64)[0])
    gone = _first_ids(hashes, doc)[0] < doc
    if len(known):
        gone |= known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
    edges = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(edges, at[gone], 1)
    np.add.at(edges, at[gone] + window, -1)
    return words, np.cumsum(edges[:-1]) == 0


def _joined(words, kept: np.ndarray) -> list[bytes]:
    """Per text its kept words joined by one space."""
    data, out = words.data.tobytes(), []
    for low, high in zip(words.first, words.first[1:]):
        at = np.flatnonzero(kept[low:high]) + low
        out.append(b" ".join([data[s:e] for s, e in zip(words.start[at].tolist(), words.end[at].tolist())]))
    return out


def removal_report(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its words, how many of them repeat an earlier document, and a digest of the rest.

    A word goes if it lies in a window of ``window`` consecutive words that also starts in a document with
    a smaller ``doc_id``.  Null and empty texts have no words.  Rows with equal ids don't
    count as earlier than each other; rows without an id come last.
    """
    def report(table: pa.Table, elsewhere: pa.Table) -> pa.Table:
        words, kept = _kept(table, elsewhere, window)
        total = np.diff(words.first)
        left = np.diff(np.r_[0, np.cumsum(kept)][words.first])
        return pa.table({"doc_id": table["doc_id"], "n_words": total, "n_removed": total - left, "kept_sha256": [hashlib.sha256(x).hexdigest() for x in _joined(words, kept)]})

    blocks, elsewhere = repeated_words(docs.select("doc_id", "text"), window)
    return blocks.cogroup(elsewhere).applyInArrow(report, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; see :func:`removal_report` for what repeats.

    Only texts that lose words change: their remaining words are joined by one space.  A text that loses all its
    words becomes empty.  All rows and all other columns stay as they are.
    """
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")]  # numbered, since they may have any name
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("first"), *others).alias("others"))

    def cut(table: pa.Table, elsewhere: pa.Table) -> pa.Table:
        words, kept = _kept(table, elsewhere, window)
        whole = np.diff(np.r_[0, np.cumsum(~kept)][words.first]) == 0
        texts = [old if same else new.decode() for old, same, new in zip(table["text"].to_pylist(), whole, _joined(words, kept))]
        return pa.table({"doc_id": table["doc_id"], "text": pa.array(texts, pa.string()), "others": table["others"]})

    blocks, elsewhere = repeated_words(packed, window)
    out = blocks.cogroup(elsewhere).applyInArrow(cut, packed.schema)
    return out.select([F.col(c) if c in ("doc_id", "text") else F.col(f"others.c{i}").alias(c) for i, c in enumerate(docs.columns)])


def document_removals(spark: SparkSession, root: str) -> DataFrame:
    """Which share of every document repeats passages of earlier ones."""
    return removal_report(spark.read.parquet(f"{root}/documents.parquet"))
