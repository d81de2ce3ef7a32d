import os

import numpy as np
import pytest

from carepulse.llm.quality import document_quality, fit_trees, quality_scores, text_statistics


def auc(score, y):
    order = np.argsort(score, kind="stable")
    ranks = np.empty(len(y))
    for v in np.unique(score):
        ranks[score == v] = np.flatnonzero(score[order] == v).mean() + 1
    n = y.sum()
    return (ranks[y == 1].sum() - n * (n + 1) / 2) / (n * (len(y) - n))


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(6000, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 2] > 0.5)).astype(float)
    trees = fit_trees(x[:4000], y[:4000])
    assert auc(trees.probability(x[4000:]), y[4000:]) > 0.97


def test_held_out_quality(spark, testdata):
    root = os.path.join(testdata, "sf0.1")
    rows = document_quality(spark, root).filter("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").collect()
    y, score = np.array([r.quality for r in rows]), np.array([r.score for r in rows])
    print(len(y), y.mean(), auc(score, y), np.mean([r.predicted == r.quality for r in rows]))
    assert auc(score, y) > 0.95 and np.mean([r.predicted == r.quality for r in rows]) > 0.93


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (2, "", 0), (None, "a b", 0), (4, "x" * 50_000, 0), (5, "\x00 é \n", 0), (6, "word " * 60_000, 0)], "doc_id bigint, text string, statistics int")
    for labels in ([], [(1, 0, 0), (6, 1, None), (None, 1, 1), (6, None, 0)]):
        got = quality_scores(docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")).collect()
        assert len(got) == 7 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert quality_scores(docs.limit(0), spark.createDataFrame([], "doc_id bigint, quality int")).count() == 0


def test_statistics_of_one_text():
    import pyarrow as pa
    from carepulse.llm.quality import STATISTICS
    got = dict(zip(STATISTICS, text_statistics(pa.array(["zz", "ab ab CD\n9!"]))[1]))
    assert got["word_length"] == pytest.approx(2) and got["distinct_words"] == 0.75 and got["repeated_neighbours"] == 0.25
    assert got["commonest_word"] == 0.5 and got["upper"] == pytest.approx(2 / 11) and got["lines"] == pytest.approx(1 / 11)
