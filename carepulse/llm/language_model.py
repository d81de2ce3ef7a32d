"""Scoring of texts with an n-gram language model learnt from the corpus itself.

The model is a weighted automaton.  A state stands for the last words read, an arc for a
word seen after them in training; where there is no such arc, a failure arc leads to
the state that forgets the oldest word, at a price.  The root state knows every word.  Dirichlet smoothing sets the
weights, so from every state the probabilities of all words sum to one.

The automaton grows with the corpus and fits into no single task.  A block of documents needs only
the part that its own texts can reach: it sends its n-grams to buckets, which add up the training
counts of all blocks and answer with the totals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.blocks import PACKED, in_blocks, key_groups, packed_rows, unpacked
from carepulse.llm.words import mix, split_words

ORDER = 2
PRIOR = 2000.0  # weight of the shorter context, in observations
_END = np.uint64(0x5851F42D4C957F2D)
HELD_OUT = "crc32(coalesce(cast(doc_id as string), '')) % 10 = 0"


def _ngrams(texts: pa.ChunkedArray, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the n-grams that end at each token, shortest first (0: none), and each text's first token."""
    words = split_words(texts, lower=True)
    tokens = np.insert(words.hash, words.first[1:], _END)
    first = words.first + np.arange(len(words.first))
    grams = [tokens]
    for n in range(2, order + 1):
        longer = np.zeros(len(tokens), np.uint64)
        longer[1:] = np.where(grams[-1][:-1] != 0, mix(grams[-1][:-1] * np.uint64(3) + tokens[1:]), 0)
        longer[first[:-1]] = 0
        grams.append(longer)
    return grams, first


def _keys(grams: np.ndarray, n: int, bits: int) -> np.ndarray:
    """What n-grams are counted by: words by their full hash, longer ones by 32 bits besides those of the bucket."""
    return grams if n == 1 else grams >> np.uint64(32 - bits)


def _traverse(arcs: list[np.ndarray], fails: list[np.ndarray], seen: list[np.ndarray], first: np.ndarray) -> np.ndarray:
    """Log probability of each text, read from left to right; all texts of a block take a step at a time.

    The state is how many of the last words it stands for.  ``arcs[n]``, ``fails[n]`` and ``seen[n]`` belong to states of n words.
    """
    length = np.diff(first)
    by_length = np.argsort(-length, kind="stable")
    ends = np.searchsorted(-length[by_length], -np.arange(length.max(initial=0)), "left")  # texts that have a token at each step
    start, state, score = first[:-1][by_length], np.zeros(len(length), np.int64), np.zeros(len(length))
    for step, active in enumerate(ends.tolist()):
        at, now, total = start[:active] + step, state[:active], score[:active]
        for n in range(len(arcs) - 1, 0, -1):
            fail = (now == n) & ~seen[n][at]
            total += np.where(fail, fails[n][at], 0)
            now -= fail
        for n, arc in enumerate(arcs):
            total += np.where(now == n, arc[at], 0)
        np.minimum(now + 1, len(arcs) - 1, out=now)
    out = np.empty(len(length))
    out[by_length] = score
    return out


def language_model_scores(docs: DataFrame, held_out: str = HELD_OUT, order: int = ORDER, prior: float = PRIOR) -> DataFrame:
    """Log10 probability of every text under a model learnt from the rows where the SQL condition ``held_out`` is false.

    Tokens are words (A-Z count as a-z) and one end per text, so an empty or null text has the end alone.  ``base_score`` is
    that of single words with additive smoothing, ``score`` that of the automaton of ``order`` words.
    """
    blocks, bits = in_blocks(docs.select("doc_id", "text", F.expr(held_out).alias("held_out")))
    by_block = blocks.groupBy("block")

    def count(table: pa.Table) -> pa.Table:
        grams, first = _ngrams(table["text"], order)
        train = np.repeat(~table["held_out"].to_numpy(), np.diff(first))
        out = []
        for n, hashes in enumerate(grams, 1):
            there = hashes != 0
            keys = _keys(hashes[there], n, bits)
            by, starts, _ = key_groups(keys)
            total = np.add.reduceat(train[there][by].astype(np.uint32), starts) if len(by) else np.empty(0, np.uint32)
            keys = keys[by[starts]]
            bucket = keys >> np.uint64(64 - bits if n == 1 else 32)
            out.append(packed_rows(table["block"][0].as_py(), bucket.astype(np.int64) + ((n - 1) << bits), keys if n == 1 else keys.astype(np.uint32), total.astype(np.uint32)))
        return pa.concat_tables(out)

    def add_up(table: pa.Table) -> pa.Table:
        single = table["bucket"][0].as_py() < 1 << bits
        keys, bounds = unpacked(table, "keys", np.uint64 if single else np.uint32)
        counts = unpacked(table, "more", np.uint32)[0]
        by, starts, group = key_groups(keys)
        sums = np.add.reduceat(counts[by].astype(np.int64), starts)
        total = np.empty(len(keys), np.int64)
        total[by] = sums[group]
        answers = [total[s:e].tobytes() for s, e in zip(bounds, bounds[1:])]
        known = [int(sums.sum()), int((sums > 0).sum())] if single else [0, 0]
        return pa.table({
            "bucket": pa.array([*table["bucket"].to_pylist(), -1], pa.int32()), "block": pa.array([*table["block"].to_pylist(), -1], pa.int32()),
            "totals": pa.array([*answers, b""], pa.binary()), "tokens": pa.array([0] * len(answers) + known[:1], pa.int64()), "distinct": pa.array([0] * len(answers) + known[1:], pa.int64())})

    totals = by_block.applyInArrow(count, PACKED).groupBy("bucket").applyInArrow(add_up, "bucket int, block int, totals binary, tokens bigint, distinct bigint")
    corpus = totals.filter("bucket < 0").agg(F.sum("tokens").alias("tokens"), F.sum("distinct").alias("distinct"))  # one row
    answers = totals.filter("bucket >= 0").select("bucket", "block", "totals").crossJoin(F.broadcast(corpus))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        grams, first = _ngrams(table["text"], order)
        answers = answers.sort_by("bucket")
        tokens, distinct = answers["tokens"][0].as_py(), answers["distinct"][0].as_py()
        rows, counts = answers["bucket"].to_numpy() >> bits, []
        for n, hashes in enumerate(grams, 1):
            total, _ = unpacked(answers.filter(pa.array(rows == n - 1)), "totals", np.int64)
            there = hashes != 0
            by, _, group = key_groups(_keys(hashes[there], n, bits))
            found = np.empty(len(by), np.int64)
            found[by] = total[group]
            counts.append(np.zeros(len(hashes), np.int64))
            counts[-1][there] = found
        chance = (counts[0] + 0.1) / (tokens + 0.1 * (distinct + 1))
        base = np.log10(chance)
        arcs, fails, seen = [base], [np.zeros(0)], [np.ones(0, bool)]
        for n in range(1, order):
            context = np.r_[0, counts[n - 1][:-1]] * (grams[n] != 0)
            chance = (counts[n] + prior * chance) / (context + prior)
            arcs.append(np.log10(chance))
            fails.append(np.log10(prior / (context + prior)))
            seen.append(counts[n] > 0)
        n_known = np.add.reduceat(counts[0] > 0, first[:-1], dtype=np.int64)
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": np.diff(first), "n_known": n_known, "train_tokens": np.full(table.num_rows, tokens),
            "base_score": np.add.reduceat(base, first[:-1]), "score": _traverse(arcs, fails, seen, first)})

    return by_block.cogroup(answers.groupBy("block")).applyInArrow(score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is, given nine tenths of the corpus."""
    return language_model_scores(spark.read.parquet(f"{root}/documents.parquet"))
