"""Approximate queries stay within their stated error bounds against exact answers."""

import numpy as np
from pyspark.sql import functions as F

from carepulse.functions.exprs import norm
from carepulse.plans import quality_reports
from carepulse.sources.tables import read_table
from oracle_util import data_dir


def test_lab_percentiles_rank_error_within_one_percent(spark):
    root = data_dir("sf0.01")
    got = quality_reports.approx_lab_quantiles(spark, root).collect()
    labs = read_table(spark, root, "lab_results").dropDuplicates(["result_id"]).filter(F.col("value").isNotNull()) \
        .select(norm("test_type").alias("t"), "value").toPandas()
    for r in got:
        vals = np.sort(labs.loc[labs["t"] == r["test_type"], "value"].to_numpy())
        n = len(vals)
        assert r["n"] == n
        lo, hi = np.searchsorted(vals, r["value"], "left"), np.searchsorted(vals, r["value"], "right")
        target = r["q"] * n
        assert r["value"] in vals
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_daily_distinct_patients_within_five_percent(spark):
    root = data_dir("sf0.01")
    got = {r["day"]: (r["patients"], r["readings"]) for r in quality_reports.approx_daily_patients(spark, root).collect()}
    exact = read_table(spark, root, "wearable_readings").groupBy(F.to_date("event_timestamp").alias("day")).agg(
        F.countDistinct("patient_id").alias("p"), F.count(F.lit(1)).alias("n")).collect()
    assert len(got) == len(exact)
    for r in exact:
        est, readings = got[r["day"]]
        assert readings == r["n"]
        assert abs(est - r["p"]) <= 0.05 * r["p"]
