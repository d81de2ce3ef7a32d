"""Join of near-duplicate texts: word shingles with a Jaccard similarity above a threshold.

Each text has a signature of min-hashes, cut into several rows of hashes.  Each row is a path in a prefix tree, and similar texts share long
prefixes in some of the trees.  The matched prefix is shortened from the whole row until the expected recall at the threshold is
reached; texts under one node are candidates.

All texts that meet in a node are compared by their exact shingle sets.  A node can hold any number of texts, so they are not paired as rows:
each text belongs to a block of bounded size around the most central text it meets, and two blocks that meet in a node are compared as
a whole.  A comparison gives one row per text, with the number of its links and a text they connect it with.  The links join the texts into classes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.words import mix, sequence_hashes, split_words
from carepulse.session import run_dir

SHINGLE, SIMILARITY = 5, 0.8
TREES, DEPTH, RECALL = 16, 8, 0.99
BLOCK = 512  # texts around the same central text that are compared at once
GROUP_ROWS = 2000
COLUMNS = 4096
_SEEDS = np.random.default_rng(11).integers(1, 2**63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest prefix at which texts of that similarity meet in one of the trees with the wanted probability."""
    length = DEPTH
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes in text order, the place of each text's first one, and a 64-bit key of each text's words.

    A text shorter than a shingle has one made of all its words; a text without words has none.
    """
    words = split_words(texts)
    place = np.arange(len(words.hash)) - np.repeat(words.first[:-1], np.diff(words.first))
    keys = np.r_[np.uint64(0), np.cumsum(mix(words.hash + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))]
    keys = mix(keys[words.first[1:]] - keys[words.first[:-1]])
    hashes, at = sequence_hashes(words, SHINGLE)
    text = np.searchsorted(words.first, at, "right") - 1
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    text, hashes = np.r_[text, short], np.r_[hashes, keys[short]]
    by = np.argsort(text, kind="stable")
    return hashes[by], np.searchsorted(text[by], np.arange(len(texts) + 1)), keys


def _signatures(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``words`` (a key of the word sequence, null without words) and ``nodes``, one per tree, of every row."""
    def sign(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                hashes, first, keys = _shingles(batch["text"])
                some = np.flatnonzero(np.diff(first))
                least = np.empty((len(some), TREES, length), np.uint64)
                for k in range(TREES * length):
                    if len(some):
                        least[:, k // length, k % length] = np.minimum.reduceat(hashes * _SEEDS[k], first[:-1][some])
                nodes = np.tile(np.arange(TREES, dtype=np.uint64), (len(some), 1))
                for k in range(length):
                    nodes = mix(nodes * np.uint64(3) + least[:, :, k])
                empty = np.diff(first) == 0
                size = pa.array(np.r_[0, np.cumsum(~empty)] * TREES, pa.int32())
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(keys.view(np.int64), mask=empty), pa.ListArray.from_arrays(size, nodes.ravel().view(np.int64))], ["doc_id", "words", "nodes"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id bigint, words bigint, nodes array<bigint>")


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """The distinct ``shingles`` of every text whose key is ``words``, with its ``id``, ``block`` and ``meetings``."""
    def collect(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                hashes, first, keys = _shingles(batch["text"])
                rows = np.flatnonzero(keys.view(np.int64) == batch["words"].to_numpy())  # rows of one id can have different texts
                sets = [np.unique(hashes[first[i]:first[i + 1]]).view(np.int64) for i in rows]
                kept = batch.select(["id", "words", "block", "meetings"]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sets, pa.list_(pa.int64()))], [*kept.schema.names, "shingles"])

    return docs.select("id", "words", "block", "meetings", "text").mapInArrow(collect, "id bigint, words bigint, block bigint, meetings array<bigint>, shingles array<bigint>")


def common_elements(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets have in common."""
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    some = shared[column]
    owner, column = np.repeat(np.arange(len(sets)), [len(x) for x in sets])[some], (np.cumsum(shared) - 1)[column[some]]
    by = np.argsort(column, kind="stable")
    owner, column = owner[by], column[by]
    common = np.zeros((len(sets), len(sets)))
    for low in range(0, int(shared.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        held = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - low)), np.float32)
        held[owner[part], column[part] - low] = 1
        common += held @ held.T
    return common


def _block_links(sets: list[np.ndarray], block: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The number of links of each text, and the first text that they connect it with; between two blocks only links from one to the other count."""
    common, size = common_elements(sets), np.array([len(x) for x in sets])
    linked = common >= similarity * (size[:, None] + size - common)
    np.fill_diagonal(linked, False)
    if (block != block[0]).any():
        linked &= block[:, None] != block
    root, old = np.arange(len(sets)), None
    while old is None or (root != old).any():
        old = root
        root = np.minimum(root, np.where(linked, root, len(sets)).min(axis=1))
        root = root[root]
    return linked.sum(axis=1), root


def _meetings(members: DataFrame) -> DataFrame:
    """``id``, ``words`` and ``block`` of every text in ``members``, and as ``meetings`` a key for each block that it shares a node with, its own included."""
    company = members.groupBy("words").agg(F.sum("size").alias("company"))
    centres = members.join(company, "words").groupBy("node").agg(F.max(F.struct("company", "words")).alias("centre"))
    homes = _stored(members.join(centres, "node").groupBy("id", "words").agg(F.max("centre").alias("centre")).select("id", "words", F.col("centre.words").alias("home")), "text_centres")
    parts = homes.groupBy("home").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    blocks = homes.join(parts, "home").select("words", F.xxhash64("home", F.pmod("words", "parts")).alias("block"))
    placed = _stored(members.join(blocks, "words").select("id", "words", "node", "block"), "node_blocks")
    met = placed.groupBy("node").agg(F.collect_set("block").alias("blocks"))
    near = placed.join(met, "node").groupBy("id", "words", "block").agg(F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("blocks"))
    return near.select("id", "words", "block", F.transform("blocks", lambda x: F.xxhash64(F.least(x, "block"), F.greatest(x, "block"))).alias("meetings"))


def _verified_links(docs: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """Per text and meeting of blocks ``id``, the number ``n`` of its links there and an id ``other`` that they connect it with."""
    near = _stored(_meetings(members), "block_meetings")
    groups = (near.agg(F.sum(F.size("meetings"))).first()[0] or 0) // GROUP_ROWS + 1

    def link(table: pa.Table) -> pa.Table:
        meeting, words, block, ids = (table[k].to_numpy() for k in ("meeting", "words", "block", "id"))
        shingles = table["shingles"].combine_chunks()
        bounds, values = shingles.offsets.to_numpy(), shingles.values.to_numpy()
        order = np.lexsort((words, meeting))
        order = order[np.r_[True, (np.diff(meeting[order]) != 0) | (np.diff(words[order]) != 0)]]  # repeated rows count once
        out = []
        for rows in np.split(order, np.flatnonzero(np.diff(meeting[order])) + 1):
            if len(rows) > 1:
                n, root = _block_links([values[bounds[i]:bounds[i + 1]] for i in rows], block[rows], similarity)
                out.append(np.stack([ids[rows], ids[rows][root], n])[:, n > 0])
        found = np.concatenate(out, axis=1) if out else np.empty((3, 0), np.int64)
        return pa.table(dict(zip(("id", "other", "n"), found)))

    own = docs.select(F.col("doc_id").alias("id"), "text").join(near.hint("merge"), "id")  # the ids grow with the corpus, so no broadcast
    sets = _shingle_sets(own).select("id", "words", "block", F.explode("meetings").alias("meeting"), "shingles")
    return sets.groupBy(F.pmod("meeting", F.lit(groups))).applyInArrow(link, "id bigint, other bigint, n bigint")


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """The smallest ``id`` that each ``id`` is connected with, as ``root``, over the undirected ``links`` (``a``, ``b``).

    Each round takes the smallest root among the neighbours and then follows the roots one step, so the rounds grow with the logarithm of a chain.
    """
    both = _stored(links.select(F.col("a").alias("id"), F.col("b").alias("other")).union(links.select("b", "a")).distinct(), "links")
    roots = _stored(both.groupBy("id").agg(F.least("id", F.min("other")).alias("root")), "roots")
    while True:
        near = both.join(roots.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("root").alias("near"))
        lower = roots.join(near, "id").select("id", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        moved = _stored(lower.join(jump, "root").select("id", "old", F.least("root", "next").alias("root")), "roots")
        roots = moved.select("id", "root")
        if moved.filter("root < old").isEmpty():
            return roots


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id``, ``text_id`` and ``n_links``.

    ``text_id`` is the smallest id with exactly the same words, ``class_id`` the smallest of all texts that links connect with this one, and ``n_links`` counts
    the different texts that are similar to this one.  Texts without words are alike to nothing, and rows without an id
    are not compared.
    """
    signed = _stored(_signatures(docs, prefix_length(similarity)), "signatures")
    texts = signed.filter("words is not null and doc_id is not null").groupBy("words").agg(F.min("doc_id").alias("id"), F.first("nodes").alias("nodes"))
    members = texts.select("id", "words", F.explode("nodes").alias("node"))
    crowded = members.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
    members = _stored(members.join(crowded, "node"), "node_members")
    found = _stored(_verified_links(docs, members, similarity), "verified_links")
    links = found.select(F.col("id").alias("a"), F.col("other").alias("b"))
    n_links = found.groupBy(F.col("id").alias("text_id")).agg(F.sum("n").alias("n_links"))
    classes = connected(links).withColumnRenamed("id", "text_id").join(n_links, "text_id")
    copies = signed.filter("words is not null and doc_id is not null").groupBy("words").agg(F.min("doc_id").alias("text_id"), F.count("*").alias("n")).filter("n > 1").select("words", "text_id")
    same = F.when(F.col("doc_id").isNotNull(), F.coalesce("text_id", "doc_id"))
    rows = signed.select("doc_id", "words").join(copies, "words", "left").select("doc_id", same.alias("text_id")).join(classes, "text_id", "left")
    return rows.select("doc_id", F.coalesce("root", "text_id").alias("class_id"), "text_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"))


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class, that with the smallest id; rows without an id stay, rows with equal ids stay or go together.

    Texts without words are alike to nothing, so they stay.
    """
    gone = _stored(near_duplicate_classes(docs, similarity).filter("doc_id <> class_id").select("doc_id").distinct(), "near_duplicates")
    return docs.join(gone, "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are nearly the same."""
    return near_duplicate_classes(spark.read.parquet(f"{root}/documents.parquet"))
