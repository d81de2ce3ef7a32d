"""Snapshots keep their columns, streams read any table, models follow their data, drift sees new and missing values."""

from helpers import table, ts, write_tables
from carepulse.operators import records as R
from carepulse.plans import cardio, records
from carepulse.streaming.pipelines import stream_prediction_log


def test_stream_reads_a_file_and_a_folder(spark, testdata, tmp_path):
    source = f"{testdata}/sf0.001"
    log = spark.read.parquet(f"{source}/prediction_log.parquet")
    log.repartition(3).write.parquet(f"{tmp_path}/in/prediction_log.parquet")
    one = stream_prediction_log(spark, source, out_dir=f"{tmp_path}/a")
    many = stream_prediction_log(spark, f"{tmp_path}/in", out_dir=f"{tmp_path}/b")
    assert one.count() == many.count() > 0


def test_model_version_follows_the_data(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), {n: [] for n in cardio.TRAINING_TABLES})
    first = cardio.data_version(spark, root)
    assert cardio.data_version(spark, root) == first
    table(spark, "prediction_log", [{"prediction_id": 1}]).write.mode("append").parquet(f"{root}/prediction_log.parquet")
    assert cardio.data_version(spark, root) != first


def test_newest_hba1c_without_value_fires_nothing(spark, tmp_path):
    labs = [{"result_id": 1, "patient_id": 1, "test_type": "hba1c", "value": 9.0, "test_date": ts("2024-01-01")},
            {"result_id": 2, "patient_id": 1, "test_type": "hba1c", "value": None, "test_date": ts("2024-02-01")}]
    log = [{"prediction_id": 1, "patient_id": 1, "prediction_date": ts("2024-01-01"), "probability": 0.1, "input_features": "{}"}]
    root = write_tables(spark, str(tmp_path), {"lab_results": labs, "prediction_log": log})
    assert records.care_actions(spark, root).count() == 0


def test_filters_reach_the_scan(spark, testdata):
    log = spark.read.parquet(f"{testdata}/sf0.001/prediction_log.parquet")
    patients = spark.read.parquet(f"{testdata}/sf0.001/patients.parquet")
    for frame, column in ((R.predictions_in_range(log, "2024-01-01", None), "prediction_date"), (R.high_risk_patients(log, patients), "probability")):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert f"GreaterThanOrEqual({column}" in plan
