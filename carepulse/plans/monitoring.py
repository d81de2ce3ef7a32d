"""Model monitoring reports: evaluation, stored metric history, prediction statistics."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.exprs import minus_days, safe_corr
from carepulse.functions.ranks import exact_quantiles
from carepulse.operators import evaluation as V
from carepulse.session import AS_OF, append_run, output_root
from carepulse.sources.tables import Tables


def parse_feature_payload(spark: SparkSession, root: str) -> DataFrame:
    """Typed long rows (prediction_id, feature, value, raw) from each logged JSON payload."""
    return V.parse_feature_payload(Tables(spark, root).prediction_log)


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and threshold metrics per model version."""
    rows = V.labelled(Tables(spark, root).prediction_log)
    return V.classification_metrics(rows).select(
        "model_name", "model_version", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall",
        "specificity", "f1")


def auroc(spark: SparkSession, root: str) -> DataFrame:
    """Rank AUROC per model version (ties count one half)."""
    return V.auroc(V.labelled(Tables(spark, root).prediction_log))


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Step-wise average precision per model version."""
    return V.average_precision(V.labelled(Tables(spark, root).prediction_log))


def calibration(spark: SparkSession, root: str) -> DataFrame:
    """Ten-bin reliability curve and unweighted calibration error per model version."""
    return V.calibration(V.labelled(Tables(spark, root).prediction_log)).select(
        "model_name", "model_version", "bin", "n", "mean_predicted", "fraction_positive", "error")


def metric_grades(spark: SparkSession, root: str) -> DataFrame:
    """Grades and advice for the newest test evaluation of each model version."""
    return V.metric_grades(Tables(spark, root).model_performance)


def degradation_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Evaluations whose accuracy or AUROC dropped more than 0.05 below the previous one."""
    return V.degradation_alerts(Tables(spark, root).model_performance)


def metric_delta(spark: SparkSession, root: str) -> DataFrame:
    """Newest value and change of each stored model metric."""
    return V.metric_delta(Tables(spark, root).model_performance).select(
        "model_name", "dataset_type", "metric_name", "model_version", "evaluation_date", "latest", "delta")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights over labelled logged predictions."""
    return V.class_weights(Tables(spark, root).prediction_log)


def model_evaluation_job(spark: SparkSession, root: str, out_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """Evaluate every model version on its labelled predictions; append to the history.

    Rows are added to ``<output>/model_performance_history`` with the
    evaluation time and dataset type 'test', once for each ``run_id``; the returned frame reads back
    this run's rows.
    """
    rows = V.labelled(Tables(spark, root).prediction_log, prob_in_unit=True)
    result = V.evaluation_rows(rows)
    stamped = result.withColumn("evaluation_date", F.current_timestamp()).withColumn(
        "dataset_type", F.lit("test"))
    history = f"{output_root(spark, out_dir)}/model_performance_history"
    return append_run(stamped, history, run_id).select("model_name", "model_version", "metric_name", "metric_value", "sample_size")


def prediction_stats(spark: SparkSession, root: str, as_of: str = AS_OF, days_back: int = 7) -> DataFrame:
    """Volume, daily rate, class counts, high-risk share and probability statistics."""
    rows = Tables(spark, root).prediction_log.filter(
        (F.col("prediction_date") >= minus_days(as_of, days_back))
        & (F.col("prediction_date") <= F.to_timestamp(F.lit(as_of)))).dropDuplicates(["prediction_id"])
    pv = F.col("prediction_value")
    g = rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(pv == "high_risk", 1)).alias("n_high"),
        F.count(F.when(pv == "medium_risk", 1)).alias("n_medium"),
        F.count(F.when(pv == "low_risk", 1)).alias("n_low"),
        F.avg("probability").alias("prob_mean"), F.stddev_pop("probability").alias("prob_std"),
        F.min("probability").alias("prob_min"), F.max("probability").alias("prob_max"),
    )
    med = exact_quantiles(rows.withColumn("_g", F.lit(1)), ["_g"], "probability", [0.5])
    med_v = med.first()
    median = med_v["value"] if med_v is not None else None
    return g.select(
        "total", (F.col("total") / F.lit(float(days_back))).alias("per_day"), "n_high", "n_medium", "n_low",
        F.when(F.col("total") == 0, F.lit(0.0)).otherwise(100.0 * F.col("n_high") / F.col("total")).alias("high_risk_pct"),
        "prob_mean", "prob_std", "prob_min", "prob_max", F.lit(median).cast("double").alias("prob_median"))


LIFESTYLE_NUMERIC = ["steps_daily", "sleep_hours", "heart_rate_avg", "activity_level", "stress_level",
                     "exercise_minutes", "calories_burned", "weight", "bp_systolic", "bp_diastolic", "mood_score"]


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric lifestyle column."""
    rows = Tables(spark, root).lifestyle_data
    longf = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in LIFESTYLE_NUMERIC
    ])).alias("kv")).select("kv.*")
    basic = longf.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(longf, ["column"], "value", [0.25, 0.5, 0.75]).groupBy("column").agg(
        *[F.max(F.when(F.col("q") == p, F.col("value"))).alias(n) for p, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))])
    cols = spark.createDataFrame([(c,) for c in LIFESTYLE_NUMERIC], "column string")
    out = cols.join(basic, "column", "left").join(q, "column", "left")
    return out.select("column", F.coalesce("count", F.lit(0).cast("long")).alias("count"), "mean", "std",
                      "min", "p25", "p50", "p75", "max")


def daily_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per prediction day: volume, labelled volume, RMSE and R squared, cumulative volume."""
    rows = Tables(spark, root).prediction_log.dropDuplicates(["prediction_id"]).withColumn(
        "day", F.to_date("prediction_date"))
    lab = F.col("ground_truth").isNotNull() & F.col("probability").isNotNull()
    y = F.when(lab, F.col("ground_truth"))
    err2 = F.when(lab, F.pow(F.col("probability") - F.col("ground_truth"), 2))
    g = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("volume"), F.count(F.when(lab, 1)).alias("labelled"),
        F.sum(err2).alias("sse"), F.var_pop(y).alias("_vy"))
    sst = F.col("_vy") * F.col("labelled")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return g.select(
        "day", "volume", "labelled",
        F.when(F.col("labelled") > 0, F.sqrt(F.col("sse") / F.col("labelled"))).alias("rmse"),
        F.when((F.col("labelled") > 0) & (sst > 0), F.lit(1.0) - F.col("sse") / sst).alias("r2"),
        F.sum("volume").over(w).alias("cumulative_volume"))


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise Pearson r of the numeric payload features (ordered pairs)."""
    wide = V.payload_wide(Tables(spark, root).prediction_log.dropDuplicates(["prediction_id"]))
    feats = V.PAYLOAD_FEATURES
    aggs = []
    for a, b in combinations(feats, 2):
        n = F.count(F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), 1))
        aggs += [F.when(n >= 2, safe_corr(F.col(a), F.col(b))).alias(f"r__{a}__{b}"), n.alias(f"n__{a}__{b}")]
    g = wide.agg(*aggs)
    pairs = []
    for a, b in combinations(feats, 2):
        for x, y in ((a, b), (b, a)):
            pairs.append(F.struct(F.lit(x).alias("feature_a"), F.lit(y).alias("feature_b"),
                                  F.col(f"r__{a}__{b}").alias("r"), F.col(f"n__{a}__{b}").alias("n")))
    return g.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def monitoring_status(spark: SparkSession, root: str) -> DataFrame:
    """Active alerts per severity and the system status from the worst one."""
    a = Tables(spark, root).alerts.filter(F.col("status") == "active")
    sev = F.lower(F.trim(F.col("severity")))
    g = a.agg(*[F.count(F.when(sev == s, 1)).alias(f"n_{s}") for s in ("critical", "high", "medium", "low")],
              F.count(F.lit(1)).alias("n_active"))
    status = (F.when(F.col("n_critical") > 0, "critical").when(F.col("n_high") > 0, "degraded")
              .when(F.col("n_medium") > 0, "warning").otherwise("healthy"))
    return g.withColumn("status", status)


def dashboard_overview(spark: SparkSession, root: str, newest: int = 20, high_risk: float = 0.7) -> DataFrame:
    """Dashboard bundle as (section, rank, item) rows, item a JSON object.

    Sections: high_risk (every prediction at or above the threshold, highest
    first), newest_predictions, active_alerts (newest first), model_metrics
    (newest value and change per stored metric), data_quality (missing-cell
    share per table) and row_counts per table.
    """
    from carepulse.operators import records as R
    from carepulse.plans.quality_reports import missing_share

    t = Tables(spark, root)
    pred = t.prediction_log.dropDuplicates(["prediction_id"])

    def section(name: str, df: DataFrame, order) -> DataFrame:
        # numbered with the distributed rank: the high-risk and alert lists grow with the data
        order = [F.col(o) if isinstance(o, str) else o for o in order]
        ranked = R.global_rank(df, order, "_rank")
        return ranked.select(F.lit(name).alias("section"), F.col("_rank").cast("int").alias("rank"),
                             F.to_json(F.struct(*df.columns)).alias("item"))

    hr = R.high_risk_patients(t.prediction_log, t.patients, high_risk)
    parts = [
        section("high_risk", hr, [F.col("probability").desc(), F.col("prediction_id")]),
        section("newest_predictions",
                R.newest_n(pred.select("prediction_id", "patient_id", "prediction_value", "probability",
                                       "prediction_date", "model_version"), newest,
                           [F.col("prediction_date").desc(), F.col("prediction_id").desc()]),
                [F.col("prediction_date").desc(), F.col("prediction_id").desc()]),
        section("active_alerts", t.alerts.filter(F.col("status") == "active").select(
            "alert_id", "patient_id", "alert_type", "severity", "title", "triggered_at"),
            [F.col("triggered_at").desc(), F.col("alert_id").desc()]),
        section("model_metrics", V.metric_delta(t.model_performance),
                ["model_name", "dataset_type", "metric_name"]),
        section("data_quality", missing_share(spark, root), ["table_name"]),
    ]
    counts = None
    for name in ["patients", "lab_results", "lifestyle_data", "wearable_readings", "prediction_log",
                 "model_performance", "alerts"]:
        c = getattr(t, name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    parts.append(section("row_counts", counts, ["table_name"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
