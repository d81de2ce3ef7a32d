"""Point-in-time join against brute force, including a patient with a long history."""

import random

from carepulse.operators import feature_store as FS
from carepulse.plans import feature_store as plans
from helpers import rows_by, table, ts, write_tables


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(3)
    readings = []
    rid = 0
    for pid, n in ((1, 400), (2, 30), (3, 5)):  # patient 1 is "hot"
        for _ in range(n):
            rid += 1
            t = ts("2024-01-01 00:00:00").replace(day=1 + rnd.randrange(28), hour=rnd.randrange(24))
            readings.append({"reading_id": rid, "patient_id": pid, "event_timestamp": t,
                             "resting_heart_rate": rnd.randrange(50, 90),
                             "hrv_rmssd": None if rnd.random() < 0.3 else rnd.random()})
    w = table(spark, "wearable_readings", readings)
    ents_rows = [(pid, ts("2024-01-01 00:00:00").replace(day=1 + rnd.randrange(28), hour=rnd.randrange(24)))
                 for pid in (1, 1, 1, 2, 2, 3, 4) for _ in range(3)]
    ents_rows += [(1, readings[0]["event_timestamp"])]  # an entity exactly at a reading's time
    ents = spark.createDataFrame(ents_rows, "patient_id long, event_timestamp timestamp").distinct()
    got = {(r["patient_id"], r["event_timestamp"]): (r["wearables__resting_heart_rate"], r["wearables__hrv_rmssd"])
           for r in FS.point_in_time(ents, {"wearable_readings": w}, [("wearables", "resting_heart_rate"), ("wearables", "hrv_rmssd")]).collect()}
    for pid, t in set(ents_rows):
        cands = [r for r in readings if r["patient_id"] == pid and r["event_timestamp"] <= t
                 and (t - r["event_timestamp"]).total_seconds() <= 7 * 86400]
        best = max(cands, key=lambda r: (r["event_timestamp"], r["reading_id"])) if cands else None
        expect = (best["resting_heart_rate"], best["hrv_rmssd"]) if best else (None, None)
        assert got[(pid, t)] == expect


def test_ttl_edge_counts(spark):
    lab = table(spark, "lab_features", [
        {"patient_id": 1, "event_timestamp": ts("2024-01-01 00:00:00"), "cholesterol_total": 250.0},
    ])
    ents = spark.createDataFrame([(1, ts("2024-03-31 00:00:00")), (1, ts("2024-03-31 00:00:01"))],
                                 "patient_id long, event_timestamp timestamp")
    got = {r["event_timestamp"]: r["labs__cholesterol_total"]
           for r in FS.point_in_time(ents, {"lab_features": lab}, [("labs", "cholesterol_total")]).collect()}
    assert got[ts("2024-03-31 00:00:00")] == 250.0  # exactly 90 days old still counts
    assert got[ts("2024-03-31 00:00:01")] is None


def lab_root(spark, folder, rows):
    return write_tables(spark, folder, {
        "demographics_features": [], "lifestyle_features": [], "wearable_readings": [],
        "lab_features": [{"patient_id": p, "event_timestamp": ts(t), "glucose_fasting": g, "hba1c": h} for p, t, g, h in rows]})


def test_runs_merge_without_losing_newer_rows(spark, tmp_path, out_dir):
    root = lab_root(spark, str(tmp_path / "in"), [
        (1, "2024-02-01", 90.0, 5.0), (1, "2024-09-01", 95.0, None), (2, "2024-02-01", 80.0, 5.5)])
    late = plans.feature_materialize(spark, root, "2024-06-01", "2025-01-01", out_dir=out_dir)
    assert {r["patient_id"] for r in late.collect()} == {1}
    merged = rows_by(plans.feature_materialize(spark, root, "2024-01-01", "2024-05-01", out_dir=out_dir), "patient_id", "field")
    assert merged[(1, "glucose_fasting")]["value"] == "95.0"
    assert merged[(1, "hba1c")]["value"] is None  # not filled from the older row
    assert merged[(2, "hba1c")]["value"] == "5.5"


def test_backfill_runs_in_any_order(spark, testdata, out_dir):
    root = f"{testdata}/sf0.001"

    def rows(runs):
        return sorted(map(tuple, plans.online_snapshot_merge(spark, root, runs, out_dir).drop("run").fillna("-", ["value"]).collect()))

    first, second = plans.BACKFILL_RUNS
    both = rows([first, second])
    assert both == rows([second, first]) == rows([first, second, second])
    assert len(both) == len({r[:3] for r in both}) > 0
