"""The wearables feature view against pandas, and late readings against a full build."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from carepulse.operators.wearables import SIGNALS, daily_view, refreshed_view
from carepulse.plans.feature_store import wearable_feature_job
from carepulse.sources.tables import Tables


def sorted_view(df):
    return df.toPandas().sort_values(["patient_id", "event_timestamp"], ignore_index=True)


def test_view_equals_pandas(spark, testdata, out_dir):
    readings = Tables(spark, f"{testdata}/sf0.001").wearable_readings
    got = sorted_view(wearable_feature_job(spark, f"{testdata}/sf0.001", out_dir))
    rows = readings.toPandas().drop_duplicates("reading_id")
    rows["day"] = rows["event_timestamp"].dt.floor("D")
    want = []
    for patient, own in rows.groupby("patient_id"):
        for day in sorted(own["day"].unique()):
            part = own[(own["day"] <= day) & (own["day"] > day - pd.Timedelta(days=7))]
            want.append([patient, day + pd.Timedelta(days=1), len(part), *(part[s].astype(float).mean() for s in SIGNALS), part["created_timestamp"].max()])
    want = pd.DataFrame(want, columns=got.columns)
    pd.testing.assert_frame_equal(got, want, check_dtype=False, rtol=1e-12)


def test_late_readings_change_only_their_days(spark, testdata):
    readings = Tables(spark, f"{testdata}/sf0.001").wearable_readings
    late = readings.filter("created_timestamp > '2024-08-01' or reading_id % 17 = 3").checkpoint()
    early = daily_view(readings.join(late.select("reading_id"), "reading_id", "left_anti"))
    full, mended = sorted_view(daily_view(readings)), sorted_view(refreshed_view(early, readings, late))
    pd.testing.assert_frame_equal(mended, full, rtol=1e-12)
    assert early.count() < len(full)


def test_unknown_values(spark):
    rows = [(1, 1, None, 0.0), (2, 1, float("nan"), 5.0), (2, 1, float("nan"), 5.0)]
    frame = spark.createDataFrame(rows, "reading_id int, patient_id int, hrv_rmssd double, hrv_sdnn double").withColumns(
        {s: F.lit(None).cast("int") for s in SIGNALS[2:]} | {"event_timestamp": F.timestamp_seconds(F.col("reading_id")), "created_timestamp": F.timestamp_seconds(F.lit(9))})
    r = daily_view(frame).collect()
    assert len(r) == 1 and r[0].readings == 2 and r[0].hrv_rmssd is None and r[0].hrv_sdnn == 2.5 and np.all([r[0][s] is None for s in SIGNALS[2:]])
