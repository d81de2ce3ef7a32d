"""Streams over chunked input with a restart give the batch result exactly once."""

import datetime as dt
import os

from pyspark.sql import functions as F

from carepulse.sources.tables import read_table
from carepulse.streaming import pipelines as P
from carepulse.streaming import replay as R
from carepulse.streaming.replay import differences, monthly_differences, replay
from helpers import table, ts, write_tables
from oracle_util import data_dir


def _chunks(spark, table, folder, n):
    rows = read_table(spark, data_dir("sf0.001"), table)
    parts = rows.randomSplit([1.0] * n, seed=7)
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/chunk{i}")
    # one chunk re-delivers rows that already arrived
    parts[0].limit(20).coalesce(1).write.mode("overwrite").parquet(f"{folder}/chunk{n}")
    return rows


def _feed(src, dest, names):
    os.makedirs(dest, exist_ok=True)
    for name in names:
        for f in os.listdir(f"{src}/{name}"):
            if f.endswith(".parquet"):
                os.link(f"{src}/{name}/{f}", f"{dest}/{name}-{f}")


def test_prediction_log_stream_restart_equals_batch(spark, tmp_path):
    src, inbox, out = str(tmp_path / "src"), str(tmp_path / "inbox"), str(tmp_path / "out")
    rows = _chunks(spark, "prediction_log", src, 4)
    _feed(src, inbox, ["chunk0", "chunk1"])
    P.stream_prediction_log(spark, inbox, out, files="*.parquet", max_files_per_trigger=1)
    _feed(src, inbox, ["chunk2", "chunk3", "chunk4"])
    got = P.stream_prediction_log(spark, inbox, out, files="*.parquet", max_files_per_trigger=1)
    expect = P.score_requests(rows.dropDuplicates(["prediction_id"])).filter("_parsed")
    assert got.count() == expect.count() == got.select("prediction_id").distinct().count()
    diff = got.join(expect.select("prediction_id", F.col("risk_score").alias("r2")), "prediction_id") \
        .filter(F.abs(F.col("risk_score") - F.col("r2")) > 1e-12)
    assert diff.count() == 0


def test_feature_push_keeps_newest_reading(spark, tmp_path):
    src, inbox, out = str(tmp_path / "src"), str(tmp_path / "inbox"), str(tmp_path / "out")
    rows = _chunks(spark, "wearable_readings", src, 3)
    _feed(src, inbox, ["chunk2"])  # newer and older readings arrive out of order
    P.stream_feature_push(spark, inbox, out, files="*.parquet")
    _feed(src, inbox, ["chunk0", "chunk1", "chunk3"])
    got = {r["patient_id"]: r["reading_id"]
           for r in P.stream_feature_push(spark, inbox, out, files="*.parquet", max_files_per_trigger=1).collect()}
    expect = {r["patient_id"]: r["r"]["reading_id"] for r in rows.groupBy("patient_id").agg(
        F.max_by(F.struct("reading_id"), F.struct("event_timestamp", "reading_id")).alias("r")).collect()}
    assert got == expect


def test_monitoring_stream_counts_equal_batch(spark, tmp_path):
    src, inbox, out = str(tmp_path / "src"), str(tmp_path / "inbox"), str(tmp_path / "out")
    rows = _chunks(spark, "prediction_log", src, 3)
    _feed(src, inbox, ["chunk1", "chunk3"])
    P.stream_monitoring(spark, inbox, out, files="*.parquet")
    _feed(src, inbox, ["chunk0", "chunk2"])  # late rows for earlier windows
    got = {(r["model_name"], r["window_start"]): (r["n"], r["tp"], r["tn"])
           for r in P.stream_monitoring(spark, inbox, out, files="*.parquet", max_files_per_trigger=1).collect()}
    batch = P.window_counts(rows.dropDuplicates(["prediction_id"]).withColumn(
        "window_start", F.window("prediction_date", "4 hours").start))
    expect = {(r["model_name"], r["window_start"]): (r["n"], r["tp"], r["tn"]) for r in batch.collect()}
    assert got == expect


def test_snapshots_in_use_do_not_grow_with_batches(spark, tmp_path):
    src, inbox, out = str(tmp_path / "src"), str(tmp_path / "inbox"), str(tmp_path / "out")
    _chunks(spark, "wearable_readings", src, 5)
    _feed(src, inbox, [f"chunk{i}" for i in range(6)])
    P.stream_feature_push(spark, inbox, out, files="*.parquet", max_files_per_trigger=1)
    assert len(os.listdir(f"{P.stream_home(spark, 'feature_push', inbox, out)}/snapshots")) == 2


def test_streams_over_an_empty_table(spark, tmp_path):
    root = write_tables(spark, str(tmp_path / "in"), {"prediction_log": [], "wearable_readings": []})
    for run in (P.stream_prediction_log, P.stream_feature_push, P.stream_monitoring):
        assert run(spark, root, str(tmp_path / "out")).count() == 0


def test_replayed_streams_equal_the_batch_job(spark, tmp_path):
    rows = read_table(spark, data_dir("sf0.001"), "prediction_log").filter("logged_at >= '2024-09-01'")
    for name in ("stream_prediction_log", "stream_monitoring"):
        found = replay(spark, name, rows, ("2024-10-01", "2024-12-01"), str(tmp_path / "out"))
        assert sum(r[2] for r in found) == rows.count() and len(found) >= 4
        assert [r[4] for r in found] == [0] * len(found) and all(r[3] > 0 for r in found)


def test_differences_count_repeats(spark):
    a, b = (spark.createDataFrame([(x,) for x in xs], "x int") for xs in ([1, 1, 2, None], [1, 3, None]))
    assert differences(a, b) == (4, 3)


def test_replay_works_out_the_batch_results_of_all_months_in_one_pass(spark, tmp_path, monkeypatch):
    # made-up requests and readings as (id, patient, day of the event, day of arrival); the last but one is late, the last a second copy
    events = [(1, 1, "2024-01-05", "2024-01-05"), (2, 2, "2024-01-06", "2024-01-06"), (3, 1, "2024-02-03", "2024-02-03"),
              (4, 1, "2024-01-05", "2024-03-01"), (2, 2, "2024-01-06", "2024-03-02")]
    rows = [{"prediction_id": i, "reading_id": i, "patient_id": patient, "prediction_date": ts(at), "event_timestamp": ts(at), "logged_at": ts(came),
             "created_timestamp": ts(came), "model_name": "m", "input_features": '{"age": 50}', "probability": 0.7, "ground_truth": i % 2 + 0.0}
            for i, patient, at, came in events]
    expected = {"stream_prediction_log": [2, 3, 4], "stream_monitoring": [2, 3, 3], "stream_feature_push": [2, 2, 2]}
    for name, sizes in expected.items():
        stream, calls = R.STREAMS[name], []
        monkeypatch.setitem(R.STREAMS, name, stream._replace(batch=lambda *a, batch=stream.batch: calls.append(1) or batch(*a)))
        found = replay(spark, name, table(spark, stream.table, rows), ("2024-02-01",), str(tmp_path / "out of replay"))
        assert found == [(name, dt.date(2024, i + 1, 1), n, size, 0) for i, (n, size) in enumerate(zip([2, 1, 2], sizes))]
        assert len(calls) == 1


def test_monthly_differences_end_when_the_row_comes(spark):
    result, expected = (spark.createDataFrame(rows, "x int, month int") for rows in ([(1, 1), (2, 2)], [(1, 1), (2, 1), (3, 3)]))
    assert monthly_differences(result, expected, [1, 2, 3], appends=True) == [(1, 1), (2, 0), (2, 1)]
    assert monthly_differences(result, expected, [1, 2, 3]) == [(1, 1), (1, 1), (0, 1)]
