"""Model evaluation over logged predictions and the stored evaluation history.

Threshold metrics are conditional counts in one grouped aggregation.  Rank
metrics (AUROC, average precision) are computed from counts per distinct
probability and distributed prefix sums, so no model version's predictions
ever have to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.exprs import norm
from carepulse.functions.ranks import prefix_sums

MODEL_KEYS = ["model_name", "model_version"]

NUMERIC_VARIANT = (
    "schema_of_variant(v) IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') "
    "OR schema_of_variant(v) LIKE 'DECIMAL%'"
)


def parse_feature_payload(pred: DataFrame) -> DataFrame:
    """JSON feature payload to long typed rows (prediction_id, feature, value, raw).

    Numbers keep their value, booleans become 1/0, anything else (JSON null,
    text such as "unknown", arrays, objects) has a NULL value.  Payloads that
    are NULL or not a JSON object give no rows.
    """
    m = F.from_json(F.col("input_features"), "map<string,variant>")
    text = F.from_json(F.col("input_features"), "map<string,string>")
    rows = pred.dropDuplicates(["prediction_id"]).select(
        "prediction_id", text.alias("_text"), F.explode(m).alias("feature", "v")
    )
    value = F.expr(
        f"CASE WHEN {NUMERIC_VARIANT} THEN variant_get(v, '$', 'double') "
        "WHEN schema_of_variant(v) = 'BOOLEAN' THEN "
        "CASE WHEN variant_get(v, '$', 'boolean') THEN 1.0D ELSE 0.0D END END"
    )
    # numbers keep their written form (35.0 stays 35.0); other values are rendered as JSON
    raw = F.expr(f"CASE WHEN {NUMERIC_VARIANT} THEN _text[feature] ELSE to_json(v) END")
    return rows.select("prediction_id", "feature", value.alias("value"), raw.alias("raw"))


PAYLOAD_FEATURES = ["age", "cholesterol", "blood_pressure", "bmi", "diabetes", "smoking",
                    "family_history", "exercise_frequency"]


def payload_value(key: str) -> Column:
    """Typed value of one key of the parsed payload column ``_m`` (same rules as the long form)."""
    v = f"_m['{key}']"
    return F.expr(
        f"CASE WHEN schema_of_variant({v}) IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') "
        f"OR schema_of_variant({v}) LIKE 'DECIMAL%' THEN variant_get({v}, '$', 'double') "
        f"WHEN schema_of_variant({v}) = 'BOOLEAN' THEN "
        f"CASE WHEN variant_get({v}, '$', 'boolean') THEN 1.0D ELSE 0.0D END END"
    )


def payload_wide(pred: DataFrame, features=PAYLOAD_FEATURES, keep=("prediction_id",)) -> DataFrame:
    """One row per input row with one typed column per payload feature.

    Parsing in place keeps each prediction on its own row, so no shuffle is
    needed to pivot the long form back.  ``_parsed`` tells whether the payload
    was a JSON object.
    """
    m = pred.select(*keep, F.from_json(F.col("input_features"), "map<string,variant>").alias("_m"))
    return m.select(*keep, F.col("_m").isNotNull().alias("_parsed"),
                    *[payload_value(f).alias(f) for f in features])


def labelled(pred: DataFrame, prob_in_unit: bool = False) -> DataFrame:
    """Distinct predictions with a ground truth and a probability; y and yhat added."""
    rows = pred.filter(F.col("ground_truth").isNotNull() & F.col("probability").isNotNull()) \
        .dropDuplicates(["prediction_id"])
    if prob_in_unit:
        rows = rows.filter((F.col("probability") >= 0) & (F.col("probability") <= 1))
    return rows.withColumn("y", (F.col("ground_truth") == 1).cast("int")).withColumn(
        "yhat", (F.col("probability") > 0.5).cast("int")
    )


def _div0(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)


def classification_metrics(rows: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    y, yh = F.col("y"), F.col("yhat")
    g = rows.groupBy(*keys).agg(
        F.count(F.when((y == 1) & (yh == 1), 1)).alias("tp"),
        F.count(F.when((y == 0) & (yh == 1), 1)).alias("fp"),
        F.count(F.when((y == 0) & (yh == 0), 1)).alias("tn"),
        F.count(F.when((y == 1) & (yh == 0), 1)).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    g = g.withColumn("accuracy", _div0(tp + tn, tp + fp + tn + fn))
    g = g.withColumn("precision", _div0(tp, tp + fp)).withColumn("recall", _div0(tp, tp + fn))
    g = g.withColumn("specificity", _div0(tn, tn + fp))
    pr, rc = F.col("precision"), F.col("recall")
    return g.withColumn("f1", F.when(pr + rc == 0, F.lit(0.0)).otherwise(2 * pr * rc / (pr + rc)))


def _score_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys, "probability").agg(
        F.sum("y").cast("long").alias("pos"),
        F.sum(F.lit(1) - F.col("y")).cast("long").alias("neg"),
    )


def auroc(rows: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Rank AUC: P(pos score > neg score) + 0.5 P(tie); NULL with one class."""
    ranked = prefix_sums(_score_counts(rows, keys), keys, "probability", ["neg", "pos"])
    contrib = F.col("pos") * ((F.col("cum_neg") - F.col("neg")) + F.lit(0.5) * F.col("neg"))
    g = ranked.groupBy(*keys).agg(
        F.sum(contrib).alias("_u"), F.first("tot_pos").alias("n_pos"), F.first("tot_neg").alias("n_neg")
    )
    return g.select(
        *keys,
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_u") / (F.col("n_pos") * F.col("n_neg")).cast("double")).alias("auroc"),
        "n_pos", "n_neg",
    )


def average_precision(rows: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Step-wise AP: sum over distinct thresholds (descending) of recall gain x precision."""
    counts = _score_counts(rows, keys).withColumn("cnt", F.col("pos") + F.col("neg"))
    ranked = prefix_sums(counts, keys, "probability", ["pos", "cnt"], descending=True)
    contrib = F.try_divide(F.col("pos"), F.col("tot_pos")) * F.try_divide(F.col("cum_pos"), F.col("cum_cnt"))
    g = ranked.groupBy(*keys).agg(F.sum(contrib).alias("_ap"), F.first("tot_pos").alias("_p"))
    return g.select(*keys, F.when(F.col("_p") > 0, F.col("_ap")).alias("ap"))


def calibration_bin(p: Column, bins: int = 10) -> Column:
    """Bin 1 is [0, 1/n]; bin k is ((k-1)/n, k/n].  Compared against literal edges."""
    b = F.lit(1)
    for k in range(1, bins):
        b = b + F.when(p > F.lit(k / bins), 1).otherwise(0)
    return b


def calibration(rows: DataFrame, keys: Sequence[str] = MODEL_KEYS, bins: int = 10) -> DataFrame:
    inunit = rows.filter((F.col("probability") >= 0) & (F.col("probability") <= 1))
    g = inunit.groupBy(*keys, calibration_bin(F.col("probability"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("probability").alias("mean_predicted"),
        F.avg(F.col("y").cast("double")).alias("fraction_positive"),
    )
    w = Window.partitionBy(*keys)
    return g.withColumn(
        "error", F.avg(F.abs(F.col("fraction_positive") - F.col("mean_predicted"))).over(w)
    )


def evaluation_rows(rows: DataFrame, keys: Sequence[str] = MODEL_KEYS, undefined: bool = False) -> DataFrame:
    """All evaluation metrics as long rows (metric_name, metric_value, sample_size).

    A metric without a value has no row, or with ``undefined`` a row with a null; where all labels are the same, ``auroc`` and ``auprc`` have none.
    """
    cm = classification_metrics(rows, keys).withColumn("n", F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn"))
    au = auroc(rows, keys).select(*keys, "auroc")
    ap = average_precision(rows, keys).select(*keys, F.col("ap").alias("auprc"))
    cal = calibration(rows, keys).groupBy(*keys).agg(F.first("error").alias("calibration_error"))
    wide = cm.join(au, list(keys), "left").join(ap, list(keys), "left").join(cal, list(keys), "left")
    wide = wide.withColumn("auprc", F.when(F.col("auroc").isNotNull(), F.col("auprc")))
    names = [("accuracy", "accuracy"), ("precision", "precision"), ("recall", "recall"),
             ("specificity", "specificity"), ("f1_score", "f1"), ("auroc", "auroc"),
             ("auprc", "auprc"), ("calibration_error", "calibration_error")]
    longf = wide.select(
        *keys, F.col("n").cast("int").alias("sample_size"),
        F.explode(F.array(*[
            F.struct(F.lit(n).alias("metric_name"), F.col(c).cast("double").alias("metric_value"))
            for n, c in names
        ])).alias("m"),
    ).select(*keys, "m.metric_name", "m.metric_value", "sample_size")
    return longf if undefined else longf.filter(F.col("metric_value").isNotNull())


# ------------------------------------------------------------ stored history

GRADED = ["auroc", "auprc", "recall", "specificity", "calibration_error"]


def latest_test_metrics(perf: DataFrame) -> DataFrame:
    """Newest value of each metric per model version on the test set."""
    t = perf.filter(norm("dataset_type") == "test")
    g = t.groupBy("model_name", "model_version", "metric_name").agg(
        F.max_by("metric_value", F.struct("evaluation_date", "evaluation_id")).alias("v")
    )
    return g.groupBy("model_name", "model_version").agg(
        *[F.max(F.when(F.col("metric_name") == m, F.col("v"))).alias(m) for m in GRADED]
    )


def metric_grades(perf: DataFrame) -> DataFrame:
    w = latest_test_metrics(perf)

    def disc(c: str) -> Column:
        v = F.col(c)
        return F.when(v > 0.8, "Excellent").when(v > 0.7, "Good").when(v.isNotNull(), "Fair")

    def rate(c: str) -> Column:
        v = F.col(c)
        return F.when(v > 0.8, "High").when(v > 0.6, "Medium").when(v.isNotNull(), "Low")

    cal = F.col("calibration_error")
    advice = F.array_compact(F.array(
        F.when(F.col("recall") < 0.7, F.lit("sensitivity")),
        F.when(F.col("specificity") < 0.7, F.lit("specificity")),
        F.when(cal > 0.15, F.lit("calibration")),
        F.when(F.col("auroc") < 0.75, F.lit("discrimination")),
    ))
    return w.select(
        "model_name", "model_version",
        disc("auroc").alias("auroc_grade"), disc("auprc").alias("auprc_grade"),
        rate("recall").alias("sensitivity_grade"), rate("specificity").alias("specificity_grade"),
        F.when(cal < 0.1, "Well").when(cal < 0.2, "Moderate").when(cal.isNotNull(), "Poor").alias("calibration_grade"),
        advice.alias("advice"),
    )


def degradation_alerts(perf: DataFrame, drop: float = 0.05) -> DataFrame:
    """Evaluations whose accuracy/AUROC fell more than ``drop`` below the previous one."""
    rows = perf.filter(
        F.col("metric_name").isin("accuracy", "auroc") & (norm("dataset_type") == "test")
        & ~((F.col("metric_name") == "auroc") & (F.col("metric_value").isNull() | (F.col("metric_value") == 0)))
    )
    w = Window.partitionBy("model_name", "metric_name").orderBy("evaluation_date", "evaluation_id")
    rows = rows.withColumn("previous", F.lag("metric_value").over(w))
    out = rows.filter(F.col("metric_value") < F.col("previous") - F.lit(drop))
    return out.select(
        "evaluation_id", "model_name", "model_version", "metric_name", "evaluation_date",
        "metric_value", "previous", (F.col("previous") - F.col("metric_value")).alias("drop"),
        F.lit("warning").alias("severity"),
    )


def metric_delta(perf: DataFrame) -> DataFrame:
    """Newest value per (model, dataset type, metric) and its change from the previous row."""
    keys = ["model_name", "dataset_type", "metric_name"]
    order = F.struct("evaluation_date", "evaluation_id")
    w = Window.partitionBy(*keys).orderBy(F.col("evaluation_date").desc(), F.col("evaluation_id").desc())
    top2 = perf.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 2)
    g = top2.groupBy(*keys).agg(
        F.max_by(F.struct("metric_value", "evaluation_date", "model_version"), order).alias("last"),
        F.min_by("metric_value", order).alias("prev_v"),
        F.count(F.lit(1)).alias("n"),
    )
    return g.select(
        *keys, "last.model_version", "last.evaluation_date",
        F.col("last.metric_value").alias("latest"),
        F.when(F.col("n") > 1, F.col("last.metric_value") - F.col("prev_v")).alias("delta"),
    )


def class_weights(pred: DataFrame) -> DataFrame:
    rows = pred.dropDuplicates(["prediction_id"]).filter(F.col("ground_truth").isNotNull())
    g = rows.groupBy(F.col("ground_truth").cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("n_class")
    )
    total = F.sum("n_class").over(Window.partitionBy())
    return g.withColumn("weight", total / (F.lit(2.0) * F.col("n_class")))
