"""Text quality from boosted trees over document statistics.

Every text is boiled down to a row of numbers once.  Trees are grown on histograms of those numbers over a bounded sample of labelled
rows, and stored as flat arrays, so that scoring walks all rows of a batch down a tree at the same time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.words import mix, split_words, text_buffer
from carepulse.session import run_dir

SAMPLE_ROWS = 50_000  # most labelled rows that the trees are fitted on
TREES, DEPTH, BINS, RATE = 80, 4, 64, 0.15
HELD_OUT = "crc32(coalesce(cast(doc_id as string), '')) % 5 = 0"
THRESHOLD = 0.3

STATISTICS = (
    "log_bytes", "log_words", "word_length", "longest_word", "distinct_words", "distinct_pairs", "repeated_neighbours", "commonest_word",
    "lower", "upper", "digits", "spaces", "lines", "stops", "marks", "brackets", "other_signs", "controls", "non_ascii")
_KINDS = 11
_KIND = np.full(256, 10)
_KIND[:128] = 8
for _kind, _chars in enumerate(["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:'-", "!?", "()[]{}<>|/\\\""]):
    _KIND[list(_chars.encode())] = _kind
_KIND[[*range(9), 11, 12, *range(14, 32), 127]] = 9


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of :data:`STATISTICS` per text; null counts as empty, which has zeros."""
    data, bounds = text_buffer(texts)
    words = split_words(texts)
    n, size, count = len(texts), np.diff(bounds), np.diff(words.first)
    kinds = np.zeros((n, _KINDS))
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        kinds[i] = np.bincount(_KIND[data[low:high]], minlength=_KINDS)
    text, length = words.text, words.end - words.start
    some = np.maximum(count, 1)

    def runs(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many distinct values each text has, and how often its commonest occurs."""
        keys = np.sort((text.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
        at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        of, most = (keys[at] >> np.uint64(40)).astype(np.int64), np.zeros(n)
        np.maximum.at(most, of, np.diff(np.r_[at, len(keys)]))
        return np.bincount(of, minlength=n), most

    distinct, most = runs(words.hash, text)
    same = text[1:] == text[:-1]
    pairs, _ = runs(mix(words.hash[:-1] * np.uint64(3) + words.hash[1:])[same], text[1:][same])
    again = np.bincount(text[1:][same & (words.hash[1:] == words.hash[:-1])], minlength=n)
    longest = np.zeros(n)
    np.maximum.at(longest, text, length)
    share = kinds / np.maximum(size, 1)[:, None]
    return np.column_stack([
        np.log1p(size), np.log1p(count), np.bincount(text, length, n) / some, np.log1p(longest), distinct / some, pairs / np.maximum(count - 1, 1), again / some, most / some, share])


@dataclass
class Trees:
    """Complete binary trees; node ``i`` of a tree has the children ``2i+1`` and ``2i+2``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boosted trees for the labels ``y``, 0 or 1; without rows every probability is one half."""
    inner = 2**DEPTH - 1
    share = (y.sum() + 0.5) / (len(y) + 1)
    out = Trees(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)), float(np.log(share / (1 - share))))
    if not len(y):
        return out
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower").T
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)])
    margin = np.full(len(y), out.start)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = p - y, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            cells = [(node - first) * BINS + column for column in binned]
            g = np.stack([np.bincount(c, slope, width * BINS) for c in cells]).reshape(-1, width, BINS).cumsum(2)
            h = np.stack([np.bincount(c, bend, width * BINS) for c in cells]).reshape(-1, width, BINS).cumsum(2)
            g_all, h_all = g[..., -1:], h[..., -1:]
            gain = g**2 / (h + 1) + (g_all - g)**2 / (h_all - h + 1) - g_all**2 / (h_all + 1)
            gain[(h < 2) | (h_all - h < 2)] = 0
            for k in range(width):
                f, b = np.unravel_index(gain[:, k].argmax(), gain[:, k].shape)
                if gain[f, k, b] > 1e-6:
                    out.feature[t, first + k], out.threshold[t, first + k] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), out.feature[t, node]] > out.threshold[t, node])
        leaf = node - inner
        out.leaf[t] = -RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        margin += out.leaf[t][leaf]
    return out


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``statistics`` of every whole text, written once and read back."""
    def measure(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(list(text_statistics(batch["text"])), pa.list_(pa.float64()))], ["doc_id", "statistics"])

    path = run_dir(docs.sparkSession, "text_statistics")
    docs.select("doc_id", "text").mapInArrow(measure, "doc_id bigint, statistics array<double>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: str = HELD_OUT) -> DataFrame:
    """The probability that each text is of good quality, learnt from ``labels.quality``.

    Rows where the SQL condition ``held_out`` holds are never learnt from.  The trees see at most :data:`SAMPLE_ROWS` labelled rows, chosen by a hash of
    their id.  ``predicted`` is 1 from a score of :data:`THRESHOLD`.  Null and empty texts are scored too.
    """
    found = document_statistics(docs).withColumn("held_out", F.expr(held_out))
    known = found.filter("not held_out").join(labels.filter("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(SAMPLE_ROWS).select("statistics", "quality").toArrow()
    x = sample["statistics"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
    trees = fit_trees(x, sample["quality"].to_numpy().astype(float))

    def score(batches):
        for batch in batches:
            x = batch["statistics"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            p = trees.probability(x)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(p), pa.array((p >= THRESHOLD).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    return found.select("doc_id", "held_out", "statistics").mapInArrow(score, "doc_id bigint, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learnt from four fifths of the labelled ones."""
    return quality_scores(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
