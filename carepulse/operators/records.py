"""Log queries, newest-row lookups, patient profiles and cohort scoring.

"Newest row per key" is an aggregation (``max_by`` over a (time, id) struct),
which partially aggregates before the shuffle, so a patient with millions of
rows costs one partial row per task.  "Newest n per key" uses ``row_number``
with a rank filter, which Spark turns into a map-side ``WindowGroupLimit``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.exprs import band3, minus_days, norm
from carepulse.operators.scorecards import linear_score
from carepulse.session import AS_OF, checkpoint_root

LAB_DEFAULTS = [
    # test, default value used when the patient's recent labs lack it
    ("cholesterol", 200.0), ("hdl", 50.0), ("ldl", 120.0),
    ("triglycerides", 150.0), ("glucose", 90.0), ("hba1c", 5.5),
]


def equality_filter(df: DataFrame, **filters) -> DataFrame:
    """Keep rows equal to every given (non-None) value."""
    for col, value in filters.items():
        if value is not None:
            df = df.filter(F.col(col) == F.lit(value))
    return df


def alert_log_query(alerts: DataFrame, status: str | None = "active", severity: str | None = None,
                    alert_type: str | None = None, patient_id: int | None = None) -> DataFrame:
    rows = equality_filter(alerts, status=status, severity=severity, alert_type=alert_type,
                           patient_id=patient_id)
    return rows.select("alert_id", "patient_id", "alert_type", "severity", "status", "triggered_at") \
        .orderBy(F.col("triggered_at").desc(), F.col("alert_id").desc())


def predictions_in_range(pred: DataFrame, start: str | None, end: str | None) -> DataFrame:
    rows = pred
    if start is not None:
        rows = rows.filter(F.col("prediction_date") >= F.to_timestamp(F.lit(start)))
    if end is not None:
        rows = rows.filter(F.col("prediction_date") <= F.to_timestamp(F.lit(end)))
    # copies are identical, so they may go last and the filters reach the scan
    return rows.dropDuplicates(["prediction_id"]).select(
        "prediction_id", "patient_id", "probability", "prediction_value", "prediction_date", "model_version") \
        .orderBy(F.col("prediction_date").desc(), F.col("prediction_id").desc())


def newest_n(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """Global top-k (TakeOrderedAndProject: each task keeps k, one merge)."""
    return df.orderBy(*order).limit(k)


def newest_per_key(df: DataFrame, keys: Sequence[str], n: int, order: Sequence[Column],
                   rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def latest_row(df: DataFrame, keys: Sequence[str], cols: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Whole newest row per key as an aggregation (nulls come from that row only)."""
    return df.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_r")
    ).select(*keys, "_r.*")


def newest_distinct_per_key(df: DataFrame, keys: Sequence[str], n: int, order: Sequence[Column], id_col: str,
                            rank_col: str = "rank") -> DataFrame:
    """Newest ``n`` distinct rows per key when exact copies share ``id_col``.

    Copies tie on the (time, id) order, so ``dense_rank`` ranks them together;
    the rank filter is applied map-side before the shuffle by key, and the
    copies are dropped afterwards inside the key partitioning -- no separate
    shuffle by id to de-duplicate the whole table first.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    top = df.withColumn(rank_col, F.dense_rank().over(w)).filter(F.col(rank_col) <= n)
    return top.dropDuplicates([*keys, id_col])


def newest_labs(labs: DataFrame, n: int = 10, tests: Sequence[str] | None = None) -> DataFrame:
    rows = labs.withColumn("test_type", norm("test_type"))
    if tests is not None:
        rows = rows.filter(F.col("test_type").isin(list(tests)))
    ranked = newest_distinct_per_key(rows, ["patient_id"], n,
                                     [F.col("test_date").desc(), F.col("result_id").desc()], "result_id")
    return ranked.select("patient_id", "rank", "result_id", "test_type", "value", "test_date")


def latest_labs(labs: DataFrame, patients: DataFrame) -> DataFrame:
    """Newest value per test among each patient's ten newest lab rows, with defaults."""
    top = newest_labs(labs, 10)
    g = top.groupBy("patient_id").agg(
        *[F.min_by(F.col("value"), F.when((F.col("test_type") == t) & F.col("value").isNotNull(),
                                          F.col("rank"))).alias(t) for t, _ in LAB_DEFAULTS],
        F.max("test_date").alias("last_test_date"),
    )
    out = patients.select("patient_id").join(g, "patient_id", "left")
    return out.select("patient_id", *[F.coalesce(F.col(t), F.lit(d)).alias(t) for t, d in LAB_DEFAULTS],
                      "last_test_date")


LIFESTYLE_SNAPSHOT = ["record_id", "recorded_date", "steps_daily", "sleep_hours", "heart_rate_avg", "stress_level"]


def latest_lifestyle(lifestyle: DataFrame, cols: Sequence[str] = LIFESTYLE_SNAPSHOT) -> DataFrame:
    return latest_row(lifestyle, ["patient_id"], cols, ["recorded_date", "record_id"])


def high_risk_patients(pred: DataFrame, patients: DataFrame, threshold: float = 0.7) -> DataFrame:
    rows = pred.filter(F.col("probability") >= threshold).dropDuplicates(["prediction_id"])
    out = rows.join(patients.select("patient_id", "name", "age", "gender"), "patient_id", "left")
    return out.select("prediction_id", "patient_id", "probability", "prediction_date", "name", "age", "gender") \
        .orderBy(F.col("probability").desc(), F.col("prediction_id"))


def recent_predictions(pred: DataFrame, patients: DataFrame, k: int = 5) -> DataFrame:
    rows = pred.dropDuplicates(["prediction_id"]).join(
        patients.select("patient_id", "name"), "patient_id", "inner")
    return newest_n(rows, k, [F.col("prediction_date").desc(), F.col("prediction_id").desc()]).select(
        "prediction_id", "patient_id", "name", "prediction_value", "probability", "prediction_date")


def patient_profile(canon: DataFrame, labs: DataFrame, lifestyle: DataFrame) -> DataFrame:
    ll = latest_labs(labs, canon)
    life = latest_row(lifestyle, ["patient_id"],
                      ["steps_daily", "sleep_hours", "heart_rate_avg", "bp_systolic", "bp_diastolic", "recorded_date"],
                      ["recorded_date", "record_id"])
    out = canon.select("patient_id", "age", "gender").join(ll, "patient_id", "left") \
        .join(life.withColumn("_has", F.lit(True)), "patient_id", "left")
    return out.select(
        "patient_id",
        F.struct("age", "gender").alias("demographics"),
        F.struct(*[t for t, _ in LAB_DEFAULTS], "last_test_date").alias("labs"),
        F.when(F.col("_has"), F.struct("steps_daily", "sleep_hours", "heart_rate_avg", "bp_systolic",
                                       "bp_diastolic", "recorded_date")).alias("lifestyle"),
    )


def patient_summary(patients: DataFrame, labs: DataFrame, lifestyle: DataFrame, pred: DataFrame,
                    alerts: DataFrame, as_of: str = AS_OF) -> DataFrame:
    top5 = newest_distinct_per_key(labs, ["patient_id"], 5,
                                   [F.col("test_date").desc(), F.col("result_id").desc()], "result_id", "_rk")
    recent_labs = top5.groupBy("patient_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("_rk"), F.struct("test_type", "value", "test_date").alias("s")))).alias("_l")) \
        .select("patient_id", F.transform("_l", lambda x: x["s"]).alias("recent_labs"))
    life7 = lifestyle.filter(
        (F.col("recorded_date") >= minus_days(as_of, 7)) & (F.col("recorded_date") <= F.to_timestamp(F.lit(as_of)))) \
        .dropDuplicates(["record_id"])
    life7 = life7.groupBy("patient_id").agg(F.sort_array(F.collect_list(F.struct(
        "recorded_date", "record_id", F.struct("recorded_date", "steps_daily", "sleep_hours").alias("s")))).alias("_l")) \
        .select("patient_id", F.transform("_l", lambda x: x["s"]).alias("lifestyle_7d"))
    latest = pred.groupBy("patient_id").agg(
        F.max_by("probability", F.struct("prediction_date", "prediction_id")).alias("latest_probability"))
    act = alerts.filter(F.col("status") == "active").groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("active_alerts"))
    out = patients.select("patient_id").join(recent_labs, "patient_id", "left") \
        .join(life7, "patient_id", "left").join(latest, "patient_id", "left").join(act, "patient_id", "left")
    lab_t = "array<struct<test_type:string,value:double,test_date:timestamp>>"
    life_t = "array<struct<recorded_date:timestamp,steps_daily:int,sleep_hours:double>>"
    return out.select(
        "patient_id",
        F.coalesce(F.col("recent_labs"), F.array().cast(lab_t)).alias("recent_labs"),
        F.coalesce(F.col("lifestyle_7d"), F.array().cast(life_t)).alias("lifestyle_7d"),
        "latest_probability",
        F.coalesce(F.col("active_alerts"), F.lit(0).cast("long")).alias("active_alerts"),
    )


# ------------------------------------------------------------- cohort scoring

def cohort_scores(canon: DataFrame, pred: DataFrame) -> DataFrame:
    """Reuse each patient's newest stored probability, else score with the linear rule.

    Patients with age, cholesterol and bp all missing get the 0.3 fallback,
    labelled Medium (kept as in the source system, with ``source='fallback'``).
    """
    stored = pred.filter(F.col("probability").isNotNull()).groupBy("patient_id").agg(
        F.max_by("probability", F.struct("prediction_date", "prediction_id")).alias("stored"))
    scored = canon.withColumn("family", F.lit(0)).withColumn("risk_score", linear_score())
    base = scored.select("patient_id", "age", "cholesterol", "bp", "risk_score").join(stored, "patient_id", "left")
    unscorable = F.col("age").isNull() & F.col("cholesterol").isNull() & F.col("bp").isNull()
    source = F.when(F.col("stored").isNotNull(), "stored").when(unscorable, "fallback").otherwise("scored")
    score = F.when(F.col("stored").isNotNull(), F.col("stored")).when(unscorable, F.lit(0.3)) \
        .otherwise(F.col("risk_score"))
    out = base.select("patient_id", score.alias("risk_score"), source.alias("source"))
    band = F.when(F.col("source") == "fallback", F.lit("Medium")).otherwise(band3(F.col("risk_score")))
    return out.select("patient_id", "risk_score", band.alias("band"), "source")


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Dense 1-based positions in a total order without a single-task window.

    Rows are range-partitioned on the order (sampled bounds), numbered inside
    each partition, and shifted by the row counts of earlier partitions (a
    table with one row per partition).  The range-partitioned frame is
    checkpointed so the partition ids are fixed before they are reused.
    """
    checkpoint_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parted = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    counts = parted.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select("_pid", (F.sum("_c").over(Window.orderBy("_pid")) - F.col("_c")).alias("_off"))
    w = Window.partitionBy("_pid").orderBy(*order)
    numbered = parted.withColumn("_i", F.row_number().over(w))
    return numbered.join(F.broadcast(offsets), "_pid").withColumn(
        rank_col, (F.col("_i") + F.col("_off")).cast("long")).drop("_pid", "_i", "_off")


def cohort_summary(scores: DataFrame) -> DataFrame:
    bands = scores.sparkSession.createDataFrame([("High", 1), ("Medium", 2), ("Low", 3)], "band string, o int")
    g = scores.groupBy("band").agg(F.count(F.lit(1)).alias("count"), F.avg("risk_score").alias("mean"))
    allrow = scores.agg(F.count(F.lit(1)).alias("count"), F.avg("risk_score").alias("mean")) \
        .select(F.lit("All").alias("band"), F.lit(4).alias("o"), "count", "mean")
    per = bands.join(g, "band", "left").select("band", "o", F.coalesce("count", F.lit(0).cast("long")).alias("count"), "mean")
    rows = per.unionByName(allrow)
    # four rows: the total is read off the 'All' row with a window over them
    rows = rows.withColumn("total", F.max(F.when(F.col("band") == "All", F.col("count"))).over(Window.partitionBy()))
    pct = F.when(F.col("total") == 0, F.lit(0.0)).otherwise(F.round(F.lit(100.0) * F.col("count") / F.col("total"), 1))
    return rows.select("band", "count", pct.alias("percentage"), F.round("mean", 3).alias("mean_risk"), "o") \
        .orderBy("o").drop("o")


# -------------------------------------------------------------- distributions

def score_histogram(pred: DataFrame, bins: int = 20) -> DataFrame:
    rows = pred.dropDuplicates(["prediction_id"]).filter(
        (F.col("probability") >= 0) & (F.col("probability") <= 1))
    b = F.lit(1)
    for k in range(1, bins):
        b = b + F.when(F.col("probability") >= F.lit(k / bins), 1).otherwise(0)
    counts = rows.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spark = pred.sparkSession
    edges = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        ((F.col("id") - 1) / F.lit(float(bins))).alias("lower"),
        (F.col("id") / F.lit(float(bins))).alias("upper"),
    )
    return edges.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("count", F.lit(0).cast("long")).alias("count")).orderBy("bin")
