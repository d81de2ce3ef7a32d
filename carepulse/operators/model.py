"""Cardiovascular boosted-tree model: training set, split, preprocessing, fit, score.

Training rows are point-in-time features of prediction entities with the rule
label.  Preprocessing statistics (exact medians, means, population standard
deviations) are computed distributed on the training part and frozen into a
``SQLTransformer`` stage, so the saved ``PipelineModel`` carries its imputer
and scaler and scoring is a plain ``transform``.
"""

from __future__ import annotations

import hashlib

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.exprs import norm
from carepulse.functions.ranks import exact_medians_wide
from carepulse.operators.records import global_rank

MODEL_NAME = "cardio_gbt"
NUMERIC = [
    "demographics__age", "demographics__bmi", "labs__cholesterol_total", "labs__hba1c",
    "labs__glucose_fasting", "labs__systolic_bp", "lifestyle__steps_per_day",
    "lifestyle__sleep_hours_per_night", "wearables__resting_heart_rate", "wearables__hrv_rmssd",
]
FEATURES = NUMERIC + ["sex_code", "smoking_code"]
# Depth 6, learning rate 0.1; the minimum weight per node keeps the heavily
# up-weighted rare positives from being fitted one by one.
GBT_PARAMS = dict(maxDepth=6, stepSize=0.1, maxIter=40, subsamplingRate=0.8, featureSubsetStrategy="0.8", minWeightFractionPerNode=0.06,
                  seed=42, maxBins=32)
MIN_TREES = 10


def encode(features: DataFrame) -> DataFrame:
    """Numeric model inputs: numbers as double, sex and smoking status as ordinal codes."""
    sex = F.try_element_at(F.create_map(F.lit("f"), F.lit(0.0), F.lit("m"), F.lit(1.0), F.lit("other"), F.lit(2.0)),
                           norm("demographics__sex"))
    smoke = F.try_element_at(
        F.create_map(F.lit("never"), F.lit(0.0), F.lit("former"), F.lit(1.0), F.lit("current"), F.lit(2.0)),
        norm("lifestyle__smoking_status"))
    return features.select("*", *[F.col(c).cast("double").alias(f"x_{c}") for c in NUMERIC],
                           sex.alias("x_sex_code"), smoke.alias("x_smoking_code"))


def hash_unit(key: str, seed: int) -> F.Column:
    """Deterministic uniform number in [0, 1) from a key and a seed (independent of partitioning)."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000)) / F.lit(1_000_000.0)


def assign_split(df: DataFrame, seed: int = 42, test_share: float = 0.2, key: str = "patient_id") -> DataFrame:
    """'test' for a hash-chosen share of patients, else 'train'; all rows of a patient together."""
    return df.withColumn("split", F.when(hash_unit(key, seed) < test_share, "test").otherwise("train"))


def assign_folds(df: DataFrame, k: int = 5, seed: int = 42, key: str = "patient_id", label: str = "label") -> DataFrame:
    """Folds stratified by label: patients with a positive row, and those without, are dealt out in turn, each with all its rows."""
    people = df.groupBy(key).agg(F.max(label).alias("_positive"))
    ranked = global_rank(people, [F.col("_positive"), hash_unit(key, seed + 7), F.col(key)], "_place")
    return df.join(ranked.select(key, (F.col("_place") % k).cast("int").alias("fold")), key)


def preprocessing_stage(train: DataFrame, features: list[str] = FEATURES) -> SQLTransformer:
    """Impute with exact training medians, then scale with training mean and population std."""
    xcols = [f"x_{c}" for c in features]
    med = exact_medians_wide(train, xcols).first()
    medians = {c: (med[c] if med is not None and med[c] is not None else 0.0) for c in xcols}
    filled = train.select(*[F.coalesce(F.col(c), F.lit(medians[c])).alias(c) for c in xcols])
    st = filled.agg(*[F.avg(c).alias(f"m_{c}") for c in xcols], *[F.stddev_pop(c).alias(f"s_{c}") for c in xcols]).first()
    exprs = []
    for c in xcols:
        m, s = st[f"m_{c}"] or 0.0, st[f"s_{c}"] or 0.0
        filled_c = f"coalesce(`{c}`, CAST({medians[c]!r} AS DOUBLE))"
        scaled = f"({filled_c} - CAST({m!r} AS DOUBLE))" + (f" / CAST({s!r} AS DOUBLE)" if s > 0 else "")
        exprs.append(f"{scaled} AS `f_{c[2:]}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def class_weight_col(train: DataFrame, label: str = "label") -> F.Column:
    """Balanced weights n / (2 n_class) from the training part's class counts."""
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    w1 = n / (2.0 * counts[1]) if counts.get(1) else 1.0
    w0 = n / (2.0 * counts[0]) if counts.get(0) else 1.0
    return F.when(F.col(label) == 1, F.lit(w1)).otherwise(F.lit(w0))


def leading_trees(model: GBTClassificationModel, n: int) -> GBTClassificationModel:
    """The ensemble of the first ``n`` trees, which is what a fit with ``maxIter`` of ``n`` and the same seed gives."""
    sc = SparkContext._active_spark_context
    trees = sc._gateway.new_array(sc._jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, n)
    weights = sc._gateway.new_array(sc._jvm.double, n)
    for i, (tree, weight) in enumerate(zip(model.trees[:n], model.treeWeights)):
        trees[i], weights[i] = tree._java_obj, float(weight)
    cut = GBTClassificationModel(sc._jvm.org.apache.spark.ml.classification.GBTClassificationModel(model.uid, trees, weights, model.numFeatures, model.numClasses))
    cut._resetUid(model.uid)
    model._copyValues(cut)
    return cut._set(maxIter=n)


def fit_gbt(train: DataFrame, seed: int = 42, val_share: float = 0.1, params: dict | None = None,
            features: list[str] = FEATURES) -> PipelineModel:
    """Fit the preprocessing + GBT pipeline on the ``x_`` columns, with early stopping on held-out validation patients.

    With a ``val_share`` of 0 the ensemble has exactly ``maxIter`` trees.  Otherwise a hash-chosen share of the training patients is kept out of the fit.  The
    ensemble is grown to ``maxIter`` trees, the validation log-loss after each
    tree is read with ``evaluateEachIteration``, and the pipeline keeps its
    leading trees up to the best count (at least ``MIN_TREES``).
    """
    p = dict(GBT_PARAMS, **(params or {}))
    rows = train.withColumn("is_val", hash_unit("patient_id", seed + 1) < val_share) \
        .withColumn("weight", class_weight_col(train)).withColumn("label", F.col("label").cast("double"))
    fit_rows = rows.filter(~F.col("is_val"))
    pre = preprocessing_stage(fit_rows, features)
    assembler = VectorAssembler(inputCols=[f"f_{c}" for c in features], outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", weightCol="weight", **p)
    model = Pipeline(stages=[pre, assembler, gbt]).fit(fit_rows)
    if not val_share:
        return model
    val = assembler.transform(pre.transform(rows.filter(F.col("is_val"))))
    if val.limit(1).count() == 0:
        return model
    losses = model.stages[-1].evaluateEachIteration(val)
    start = min(MIN_TREES, len(losses)) - 1
    best = start + min(range(len(losses) - start), key=lambda i: losses[start + i]) + 1
    return model if best >= p["maxIter"] else PipelineModel([*model.stages[:-1], leading_trees(model.stages[-1], best)])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds probability (positive class) and margin (log-odds) columns."""
    out = model.transform(rows)
    raw = vector_to_array("rawPrediction")
    return out.withColumn("probability", vector_to_array("probability")[1]) \
        .withColumn("margin", F.lit(2.0) * raw[1]).drop("features", "rawPrediction", "prediction")


def model_version(root: str, params: dict | None = None) -> str:
    key = repr((root.rstrip("/"), sorted(dict(GBT_PARAMS, **(params or {})).items()), FEATURES))
    return "gbt-" + hashlib.sha1(key.encode()).hexdigest()[:10]


def tree_nodes(spark, model: PipelineModel, model_path: str) -> DataFrame:
    """Every node of every tree of a saved pipeline's GBT stage, with the tree weight."""
    gbt = model.stages[-1]
    stage = f"{model_path}/stages/{len(model.stages) - 1}_{gbt.uid}"
    nodes = spark.read.parquet(f"{stage}/data").select("treeID", "nodeData.*")
    weights = spark.createDataFrame([(i, float(w)) for i, w in enumerate(gbt.treeWeights)],
                                    "treeID int, tree_weight double")
    return nodes.join(weights, "treeID")
