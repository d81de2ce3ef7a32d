"""Risk models on logged prediction inputs: training, quarterly retraining, and explanations by their scores."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.ranks import exact_medians_wide
from carepulse.operators import model as M
from carepulse.operators.any_model import PipelineScores, local_surrogates, scorer, shapley_values
from carepulse.operators.evaluation import PAYLOAD_FEATURES, auroc, payload_wide
from carepulse.session import append_run, files_stamp, latest_run, output_root, run_dir
from carepulse.sources.tables import Tables, table_path


def labelled_inputs(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The inputs of each prediction whose outcome is known, once, with its ``label`` and the columns ``keep``."""
    rows = log.filter(F.col("ground_truth").isin(0.0, 1.0)).dropDuplicates(["prediction_id"])
    return payload_wide(rows, keep=("prediction_id", "ground_truth", *keep)).filter("_parsed").drop("_parsed").withColumnRenamed("ground_truth", "label")


def newest_inputs(log: DataFrame) -> DataFrame:
    """The inputs of each patient's newest prediction that has any."""
    rows = payload_wide(log, keep=("patient_id", "prediction_date", "prediction_id")).filter("_parsed")
    newest = F.max_by(F.struct(*PAYLOAD_FEATURES), F.struct("prediction_date", "prediction_id"))
    return rows.groupBy("patient_id").agg(newest.alias("r")).select("patient_id", "r.*")


def fit_risk_model(train: DataFrame) -> PipelineModel:
    """Logistic regression without penalty; the first stage gives unknown values the training rows' medians."""
    medians = exact_medians_wide(train, PAYLOAD_FEATURES).first()
    fill = ", ".join(f"coalesce({x}, {float((medians and medians[x]) or 0.0)!r}D) AS {x}" for x in PAYLOAD_FEATURES)
    stages = [SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(PAYLOAD_FEATURES)}), {fill} FROM __THIS__"),
              VectorAssembler(inputCols=PAYLOAD_FEATURES, outputCol="features"), LogisticRegression(maxIter=500, tol=1e-10)]
    return Pipeline(stages=stages).fit(train)


def risk_model(spark: SparkSession, root: str, out_dir: str | None = None) -> PipelineModel | None:
    """The saved risk model for the present prediction log, trained and saved first if there is none; None without labelled inputs."""
    job = f"models/risk_logistic/{files_stamp(spark, [table_path(root, 'prediction_log')])}"
    path = latest_run(spark, job, out_dir, marker="metadata/_SUCCESS")
    if path is None:
        train = labelled_inputs(Tables(spark, root).prediction_log)
        if train.isEmpty():
            return None
        path = run_dir(spark, job, out_dir)
        fit_risk_model(train).write().save(path)
    return PipelineModel.load(path)


def _inputs(spark: SparkSession, root: str, model: PipelineModel) -> tuple[PipelineScores, DataFrame, DataFrame]:
    """The model's scores of filled rows, then the rows to explain and the training rows, both filled, from the shared folder."""
    log, found = Tables(spark, root).prediction_log, []
    for name, rows in (("explained", newest_inputs(log)), ("background", labelled_inputs(log))):
        path = run_dir(spark, f"model_inputs_{name}")
        model.stages[0].transform(rows).write.parquet(path)
        found.append(spark.read.parquet(path))
    return scorer(PipelineModel(model.stages[1:])), found[0], found[1]


def saved_model_surrogate(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """A linear model near every patient's newest prediction, fitted to the saved risk model's scores."""
    model = risk_model(spark, root, out_dir)
    if model is None:
        return spark.createDataFrame([], "patient_id bigint, feature string, coefficient double, intercept double, r2 double")
    score, rows, background = _inputs(spark, root, model)
    return local_surrogates(score, rows, background, PAYLOAD_FEATURES, "patient_id", "prediction_id")


def saved_model_explanation_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Attributions of the saved risk model's probability for every patient's newest prediction.

    Attributions and local surrogates are written under ``<output>/saved_model_explanations``.
    """
    model = risk_model(spark, root, out_dir)
    if model is None:
        return spark.createDataFrame([], "patient_id bigint, feature string, value double, probability double, phi double, base_value double")
    score, rows, background = _inputs(spark, root, model)
    path = run_dir(spark, "saved_model_explanations", out_dir)
    local_surrogates(score, rows, background, PAYLOAD_FEATURES, "patient_id", "prediction_id").write.parquet(f"{path}/surrogates")
    shapley_values(score, rows, background, PAYLOAD_FEATURES, "patient_id", "prediction_id") \
        .withColumnRenamed("score", "probability").write.parquet(f"{path}/attributions")
    return spark.read.parquet(f"{path}/attributions").select("patient_id", "feature", "value", "probability", "phi", "base_value")


CUTOFFS = ("2024-04-01", "2024-07-01", "2024-10-01", "2025-01-01")
RETRAINED = "risk_gbt"
RETRAINING_TREES = dict(maxIter=20, maxDepth=6, stepSize=0.1, minWeightFractionPerNode=0.02)


def model_retraining_job(spark: SparkSession, root: str, cutoffs: tuple[str, ...] = CUTOFFS, out_dir: str | None = None) -> DataFrame:
    """Train a candidate at every cut-off and promote it if it ranks the last three months' predictions better than the model in production.

    A candidate sees only what was logged before its cut-off.  All candidates are saved, with a registry of their stages (``production``, ``retired`` or
    ``rejected``), under ``<output>/model_registry``; their validation metrics enter the performance history.
    """
    path = run_dir(spark, "model_registry", out_dir)
    keep = ("patient_id", "prediction_date", "logged_at")
    inputs = labelled_inputs(Tables(spark, root).prediction_log, keep)
    inputs.select("label", *keep, *(F.col(x).alias(f"x_{x}") for x in PAYLOAD_FEATURES)).write.parquet(f"{path}/inputs")
    rows = spark.read.parquet(f"{path}/inputs")

    def quality(model: PipelineModel | None, held: DataFrame) -> float | None:
        """AUROC on ``held``; None without a model or with one label only."""
        if model is None:
            return None
        scored = M.score(model, held).select("probability", F.col("label").cast("int").alias("y"), F.lit(1).alias("all"))
        found = auroc(scored, ["all"]).first()
        return found and found["auroc"]

    production, stages, report = None, {}, []
    for cutoff in cutoffs:
        end = F.to_timestamp(F.lit(cutoff))
        usable = rows.filter((F.col("logged_at") < end) & (F.col("prediction_date") < end)).withColumn("held", F.col("prediction_date") >= F.add_months(end, -3))
        train, held = usable.filter("not held"), usable.filter("held")
        n_train, n_held = train.count(), held.count()
        candidate = M.fit_gbt(train, val_share=0, params=RETRAINING_TREES, features=PAYLOAD_FEATURES) if n_train else None
        if candidate:
            candidate.write().save(f"{path}/models/{cutoff}")
        new, old = quality(candidate, held), quality(production and production[1], held)
        promoted = new is not None and (old is None or old < new)
        if candidate:
            stages[cutoff] = "production" if promoted else "rejected"
        if promoted:
            if production:
                stages[production[0]] = "retired"
            production = (cutoff, candidate)
        report.append((cutoff, n_train, n_held, new, old, promoted))
    spark.createDataFrame(list(stages.items()), "version string, stage string").write.parquet(f"{path}/registry")
    result = spark.createDataFrame(report, "cutoff string, train_rows bigint, validation_rows bigint, candidate_auroc double, production_auroc double, promoted boolean")
    measured = result.filter("candidate_auroc is not null").select(
        F.lit(RETRAINED).alias("model_name"), F.col("cutoff").alias("model_version"), F.lit("auroc").alias("metric_name"), F.col("candidate_auroc").alias("metric_value"),
        F.col("validation_rows").cast("int").alias("sample_size"), F.current_timestamp().alias("evaluation_date"), F.lit("validation").alias("dataset_type"))
    append_run(measured, f"{output_root(spark, out_dir)}/model_performance_history", path.rsplit("/", 1)[-1])
    return result.withColumn("cutoff", F.to_date("cutoff"))
