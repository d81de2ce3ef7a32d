"""Distributed ranks, quantiles and rank tests against brute force on small data."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepulse.functions.ranks import exact_quantiles, prefix_sums
from carepulse.operators import evaluation as V
from carepulse.operators.records import global_rank


def _values(n, seed):
    rnd = random.Random(seed)
    # rounded values give many ties, including ties across bucket edges
    return [round(rnd.gauss(0, 1), 1) for _ in range(n)]


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_exact_quantiles_match_numpy(spark, partitions):
    vals = _values(501, 1) + _values(40, 2)
    df = spark.createDataFrame([("a" if i < 501 else "b", v) for i, v in enumerate(vals)], "g string, v double")
    got = {(r["g"], r["q"]): r["value"] for r in exact_quantiles(df, ["g"], "v", [0.0, 0.25, 0.5, 0.9, 1.0], partitions).collect()}
    for g, part in (("a", vals[:501]), ("b", vals[501:])):
        for q in (0.0, 0.25, 0.5, 0.9, 1.0):
            assert got[(g, q)] == pytest.approx(float(np.quantile(part, q)))


def test_prefix_sums_descending(spark):
    df = spark.createDataFrame([(1, float(v), 1) for v in range(100)], "g int, v double, c int")
    out = {r["v"]: r["cum_c"] for r in prefix_sums(df, ["g"], "v", ["c"], partitions=5, descending=True).collect()}
    assert out[99.0] == 1 and out[0.0] == 100 and out[50.0] == 50


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    num = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return num / (len(pos) * len(neg))


def _brute_ap(scores, labels):
    thresholds = sorted(set(scores), reverse=True)
    P = sum(labels)
    ap, prev_r = 0.0, 0.0
    for t in thresholds:
        sel = [y for s, y in zip(scores, labels) if s >= t]
        r = sum(sel) / P
        ap += (r - prev_r) * (sum(sel) / len(sel))
        prev_r = r
    return ap


def test_auroc_and_ap_match_brute_force(spark):
    rnd = random.Random(5)
    labels = [rnd.random() < 0.4 for _ in range(300)]
    scores = [round(min(1, max(0, 0.3 * y + rnd.random() * 0.7)), 1) for y in labels]
    rows = spark.createDataFrame([("m", "1", s, int(y)) for s, y in zip(scores, labels)],
                                 "model_name string, model_version string, probability double, y int")
    auc = V.auroc(rows).first()
    assert auc["auroc"] == pytest.approx(_brute_auc(scores, [int(y) for y in labels]))
    ap = V.average_precision(rows).first()
    assert ap["ap"] == pytest.approx(_brute_ap(scores, [int(y) for y in labels]))
    one_class = rows.withColumn("y", F.lit(1))
    assert V.auroc(one_class).first()["auroc"] is None


def test_global_rank_is_a_total_order(spark):
    rnd = random.Random(11)
    df = spark.createDataFrame([(i, float(rnd.randint(0, 5))) for i in range(500)], "patient_id long, s double")
    ranked = global_rank(df, [F.col("s").desc(), F.col("patient_id")], partitions=7).collect()
    expect = sorted(((-r["s"], r["patient_id"]) for r in ranked))
    by_id = {r["patient_id"]: r["rank"] for r in ranked}
    assert [by_id[pid] for _, pid in expect] == list(range(1, 501))
