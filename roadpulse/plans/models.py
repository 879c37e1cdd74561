"""Model jobs: training data, the two models, the saved bundle and scoring.

Training writes one bundle version below ``<work>/roadpulse/models``: both
fitted models, the ordinal codes, the lookup bundle, the threshold and the
metrics.  Each finished stage leaves a marker, so a stopped run resumes where
it stopped; the pointer to the latest version, one per incident export, moves
only after every stage is written, so scoring never reads a half-written bundle and a failed run
leaves the previous version in use.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from functools import reduce
from operator import and_

from py4j.protocol import Py4JJavaError
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.numeric import round_half_even
from roadpulse.operators import evaluation, training
from roadpulse.operators.feedback import calibration_bins
from roadpulse.operators.training import CATEGORICAL_INPUTS, LABEL, NUMERIC_INPUTS
from roadpulse.plans.history import IncidentPipeline
from roadpulse.session import materialize, read_marker, work_path, write_marker

FEATURE_COLUMNS = [f"{c}_code" for c in CATEGORICAL_INPUTS] + NUMERIC_INPUTS
CLOSURE_PARAMS = {"maxIter": 40, "maxDepth": 5, "stepSize": 0.1, "subsamplingRate": 0.8,
                  "maxBins": 64}
# Squared loss estimates the mean of the log target; its median is the imputed value nearly everywhere.
# Few inputs tell much about it, so the trees are shallow with large leaves; deeper ones did worse than the
# plain mean on incidents held out from training.
CLEARANCE_PARAMS = {"maxIter": 30, "maxDepth": 2, "minInstancesPerNode": 100, "stepSize": 0.05,
                    "subsamplingRate": 0.8, "maxBins": 64}
MODEL_SEED = 42


# ---------------------------------------------------------------- training data

def usable_rows(p: IncidentPipeline) -> DataFrame:
    return materialize(lambda: training.training_rows(p.history_full), p.spark, "training_rows",
                       p.key)


def category_codes(p: IncidentPipeline) -> DataFrame:
    return materialize(lambda: training.ordinal_codes(usable_rows(p)), p.spark, "ordinal_codes", p.key)


def _oof_history(p: IncidentPipeline) -> DataFrame:
    def build():
        # Whether a row can be used is judged by its own inputs, before the out-of-fold rates replace some.
        complete = reduce(and_, [F.col(c).isNotNull() for c in training.MODEL_INPUTS + [LABEL]])
        return training.out_of_fold_rates(training.assign_folds(p.history_full.withColumn("is_usable", complete)))
    return materialize(build, p.spark, "out_of_fold_history", p.key)


def model_frame(p: IncidentPipeline) -> DataFrame:
    """Training rows with out-of-fold rates and hotspots, codes, split flags and clearance target."""
    def build():
        usable = usable_rows(p)
        is_test = training.below_share(usable)
        is_validation = training.below_share(usable.filter(~is_test), seed=training.VALIDATION_SEED)
        df = training.out_of_fold_hotspots(_oof_history(p), p.feature_config).filter("is_usable").drop("is_usable")
        df = training.encode_categoricals(df, category_codes(p))
        # Fits draw their samples row by row: laid out by id, they do not depend on the export's files.
        parts = int(p.spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(parts, "id").sortWithinPartitions("id")
        return df.withColumns({
            "is_test": is_test, "is_test_reg": training.below_share(usable, stratify=False),
            "is_validation": ~is_test & is_validation, **training.clearance_targets(),
            "label": F.col(LABEL).cast("double")})
    return materialize(build, p.spark, "model_frame", p.key)


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features", handleInvalid="keep")


# ---------------------------------------------------------------- bundle storage

def _params_key(p: IncidentPipeline) -> str:
    blob = json.dumps([p.key, CLOSURE_PARAMS, CLEARANCE_PARAMS, MODEL_SEED], sort_keys=True)
    return hashlib.sha1(blob.encode()).hexdigest()[:12]


def models_root(spark: SparkSession) -> str:
    return work_path(spark, "models")


def _latest_marker(spark: SparkSession, export_path: str) -> str:
    return f"{models_root(spark)}/_latest/{hashlib.sha1(export_path.encode()).hexdigest()[:16]}"


def latest_version(spark: SparkSession, export_path: str) -> str | None:
    """The newest complete version trained on an export, whatever its contents were."""
    v = read_marker(spark, _latest_marker(spark, export_path))
    return v.strip() if v else None


def stage_done(spark: SparkSession, version_dir: str, stage: str) -> bool:
    return bool(read_marker(spark, f"{version_dir}/{stage}/_DONE"))


def new_attempt(stage: str) -> str:
    """A fresh folder for one attempt at a stage; a finished attempt is named in _DONE."""
    return f"{stage}/attempt-{uuid.uuid4().hex[:12]}"


def done_folder(spark: SparkSession, stage: str) -> str:
    return f"{stage}/{read_marker(spark, f'{stage}/_DONE').strip()}"


def finish(spark: SparkSession, stage: str, attempt: str) -> None:
    write_marker(spark, f"{stage}/_DONE", attempt.rsplit("/", 1)[1])


def write_json(spark: SparkSession, path: str, payload: dict) -> None:
    write_marker(spark, path, json.dumps(payload, sort_keys=True))


def _fit_closure(p: IncidentPipeline, frame: DataFrame, version_dir: str) -> dict:
    spark = p.spark
    stage = f"{version_dir}/closure"
    if not stage_done(spark, version_dir, "closure"):
        out = new_attempt(stage)
        train = frame.filter(~F.col("is_test"))
        fit_part = train.filter(~F.col("is_validation"))
        weights = training.class_weights(train.select(LABEL, "is_test"))
        pos_w = F.coalesce(weights.select("pos_weight").scalar(), F.lit(1.0))
        fit_part = fit_part.withColumn("weight", F.when(F.col(LABEL), pos_w).otherwise(F.lit(1.0)))
        gbt = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                            seed=MODEL_SEED, checkpointInterval=10, **CLOSURE_PARAMS)
        model = Pipeline(stages=[assembler(), gbt]).fit(fit_part)
        model.write().save(f"{out}/model")
        model = PipelineModel.load(f"{out}/model")
        # Scores are written once and read back, so the metrics see fixed inputs.
        closure_scores(model, train.filter(F.col("is_validation"))).select("score", "label") \
            .write.parquet(f"{out}/validation_scores")
        closure_scores(model, frame.filter(F.col("is_test"))).select("score", "label") \
            .write.parquet(f"{out}/test_scores")
        val = spark.read.parquet(f"{out}/validation_scores")
        test = spark.read.parquet(f"{out}/test_scores")
        sweep = evaluation.threshold_sweep(val, "score", "label")
        best = sweep.filter("is_best").select("threshold").first()
        threshold = F.lit(float(best[0]) if best else evaluation.DEFAULT_THRESHOLD)
        rep = evaluation.classification_report(test, threshold, "score", "label").first()
        metrics = {k: rep[k] for k in ["roc_auc", "average_precision", "f1", "precision", "recall",
                                       "threshold"]}
        metrics["train_rows"] = train.count()
        metrics["test_rows"] = frame.filter(F.col("is_test")).count()
        write_json(spark, f"{out}/metrics.json", metrics)
        finish(spark, stage, out)
    return json.loads(read_marker(spark, f"{done_folder(spark, stage)}/metrics.json"))


def _fit_clearance(p: IncidentPipeline, frame: DataFrame, version_dir: str) -> dict:
    spark = p.spark
    stage = f"{version_dir}/clearance"
    if not stage_done(spark, version_dir, "clearance"):
        out = new_attempt(stage)
        train = frame.filter(~F.col("is_test_reg"))
        gbt = GBTRegressor(featuresCol="features", labelCol="log_hours_to_clear", seed=MODEL_SEED,
                           checkpointInterval=10, **CLEARANCE_PARAMS)
        model = Pipeline(stages=[assembler(), gbt]).fit(train)
        model.write().save(f"{out}/model")
        model = PipelineModel.load(f"{out}/model")
        model.transform(frame.filter(F.col("is_test_reg"))).select(
            "prediction", "log_hours_to_clear").write.parquet(f"{out}/test_predictions")
        test = spark.read.parquet(f"{out}/test_predictions")
        rep = evaluation.regression_hours_report(test, "prediction", "log_hours_to_clear").first()
        mean_target = train.agg(F.avg("log_hours_to_clear")).first()[0]
        log_errors = test.select(
            evaluation.rmse(F.col("prediction"), F.col("log_hours_to_clear")).alias("rmse_log"),
            evaluation.rmse(F.lit(mean_target), F.col("log_hours_to_clear")).alias("baseline_rmse_log")).first()
        metrics = {**rep.asDict(), **log_errors.asDict(), "train_rows": train.count(), "test_rows": rep["rows"]}
        del metrics["rows"]
        write_json(spark, f"{out}/metrics.json", metrics)
        finish(spark, stage, out)
    return json.loads(read_marker(spark, f"{done_folder(spark, stage)}/metrics.json"))


def closure_scores(model: PipelineModel, df: DataFrame) -> DataFrame:
    out = model.transform(df)
    return out.withColumn("score", vector_to_array(F.col("probability"))[1])


def train_version(p: IncidentPipeline, frame: DataFrame) -> tuple[str, dict, dict]:
    """Train both models on a model frame of this history build and save them as one version, not yet in use."""
    spark = p.spark
    version = _params_key(p)
    version_dir = f"{models_root(spark)}/{version}"
    closure = _fit_closure(p, frame, version_dir)
    clearance = _fit_clearance(p, frame, version_dir)
    if not stage_done(spark, version_dir, "bundle"):
        out = new_attempt(f"{version_dir}/bundle")
        category_codes(p).write.parquet(f"{out}/codes")
        p.lookups.write.parquet(f"{out}/lookups")
        write_json(spark, f"{out}/threshold.json", {"threshold": closure.get("threshold")})
        finish(spark, f"{version_dir}/bundle", out)
    return version, closure, clearance


def version_in_use(p: IncidentPipeline) -> str:
    """The version that scores events for this history build: its own, unless a retrained one replaced it."""
    own = _params_key(p)
    return (read_marker(p.spark, f"{models_root(p.spark)}/{own}/_IN_USE") or own).strip()


def put_in_use(p: IncidentPipeline, version: str) -> None:
    """Let a complete version score events for this history build."""
    write_marker(p.spark, f"{models_root(p.spark)}/{_params_key(p)}/_IN_USE", version)
    write_marker(p.spark, _latest_marker(p.spark, p.export_path), version)


def train_and_publish(p: IncidentPipeline) -> tuple[str, dict, dict]:
    """Train both models for this history build and publish them as one version."""
    trained = train_version(p, model_frame(p))
    write_marker(p.spark, _latest_marker(p.spark, p.export_path), version_in_use(p))
    return trained


class ModelBundle:
    """A complete saved version: models, codes, lookups and threshold."""

    def __init__(self, spark: SparkSession, version: str):
        root = f"{models_root(spark)}/{version}"
        bundle = done_folder(spark, f"{root}/bundle")
        self.version = version
        self.closure = PipelineModel.load(f"{done_folder(spark, f'{root}/closure')}/model")
        self.clearance = PipelineModel.load(f"{done_folder(spark, f'{root}/clearance')}/model")
        self.codes = spark.read.parquet(f"{bundle}/codes")
        self.lookups = spark.read.parquet(f"{bundle}/lookups")
        self.threshold = 0.5
        try:
            t = json.loads(read_marker(spark, f"{bundle}/threshold.json") or "{}")
            if t.get("threshold") is not None:
                self.threshold = float(t["threshold"])
        except (ValueError, TypeError, AttributeError, Py4JJavaError):  # damaged or unreadable
            self.threshold = 0.5

    @classmethod
    def latest(cls, spark: SparkSession, export_path: str) -> "ModelBundle | None":
        v = latest_version(spark, export_path)
        return cls(spark, v) if v else None


def score_events(bundle: ModelBundle, enriched: DataFrame) -> DataFrame:
    """Closure probability, decision and ETA for resolved, enriched events."""
    df = training.encode_categoricals(enriched, bundle.codes)
    prob = vector_to_array(F.col("probability"))[1]
    scored = bundle.closure.transform(df).withColumn("_p", prob).drop(
        "features", "rawPrediction", "probability", "prediction")
    scored = bundle.clearance.transform(scored).withColumn("_eta", F.expm1("prediction")).drop(
        "features", "prediction")
    will = F.col("_p") >= F.lit(bundle.threshold)
    return scored.withColumns({
        "closure_probability": round_half_even(F.col("_p"), 4),
        "will_close": will,
        "will_close_int": will.cast("int"),
        "will_close_label": F.when(will, "yes").otherwise("no"),
        "eta_hours": round_half_even(F.col("_eta"), 2),
    })


def model_metrics_rows(closure: dict, clearance: dict) -> list[tuple[str, str, float]]:
    rows = [("closure", k, float(v) if v is not None else None) for k, v in sorted(closure.items())]
    rows += [("clearance", k, float(v) if v is not None else None)
             for k, v in sorted(clearance.items())]
    return rows


# ---------------------------------------------------------------- jobs

def _pipe(spark: SparkSession, tables_dir: str) -> IncidentPipeline:
    return IncidentPipeline.for_tables(spark, tables_dir)


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_rows(_pipe(spark, tables_dir)).select("id", LABEL)


def category_ordinal_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinal codes over all training rows (saved with each model version)."""
    return category_codes(_pipe(spark, tables_dir))


def encoded_model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _pipe(spark, tables_dir)
    df = training.encode_categoricals(usable_rows(p), category_codes(p))
    return df.select("id", training.input_array(df).alias("inputs"),
                     F.col(LABEL).cast("double").alias("label"))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.stratified_split(usable_rows(_pipe(spark, tables_dir))).select(
        "id", LABEL, "is_test")


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.class_weights(stratified_split(spark, tables_dir))


def out_of_fold_closure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    from roadpulse.operators.features import RATE_FEATURES
    return _oof_history(_pipe(spark, tables_dir)).select("id", "fold", *RATE_FEATURES.keys())


def _standin_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_rows(_pipe(spark, tables_dir)).select(
        F.col("cause_closure_rate").alias("score"), F.col(LABEL).alias("label"))


def closure_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold sweep over stand-in scores (each row's cause closure rate)."""
    return evaluation.threshold_sweep(_standin_scores(spark, tables_dir))


def closure_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = _standin_scores(spark, tables_dir)
    threshold = evaluation.chosen_threshold(evaluation.threshold_sweep(scores))
    return evaluation.classification_report(scores, threshold).select(
        "roc_auc", "average_precision", "threshold", "f1", "precision", "recall", "rows")


def clearance_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _pipe(spark, tables_dir)
    return training.clearance_target(usable_rows(p), p.current)


def clearance_error_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of a stand-in predictor: the mean log target of the row's cause."""
    p = _pipe(spark, tables_dir)
    t = training.clearance_target(usable_rows(p), p.current).join(
        usable_rows(p).select("id", "event_cause"), "id")
    means = t.groupBy("event_cause").agg(F.avg("log_hours_to_clear").alias("pred"))
    df = t.join(means, "event_cause")
    return evaluation.regression_hours_report(df, "pred", "log_hours_to_clear")


def train_closure_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _pipe(spark, tables_dir)
    _, closure, _ = train_and_publish(p)
    return spark.createDataFrame(
        [tuple(closure.get(k) for k in ["roc_auc", "average_precision", "f1", "precision", "recall",
                                         "threshold", "train_rows", "test_rows"])],
        "roc_auc double, average_precision double, f1 double, precision double, recall double, "
        "threshold double, train_rows bigint, test_rows bigint")


def closure_model_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted against observed closure rate per probability bin, on incidents held out from training."""
    version, _, _ = train_and_publish(_pipe(spark, tables_dir))
    saved = done_folder(spark, f"{models_root(spark)}/{version}/closure")
    scores = spark.read.parquet(f"{saved}/test_scores").select(
        F.col("score").alias("predicted_closure_probability"), F.col("label").alias("actual_required_closure"))
    return calibration_bins(scores).withColumnRenamed("entries", "rows")


def train_clearance_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _pipe(spark, tables_dir)
    _, _, clearance = train_and_publish(p)
    return spark.createDataFrame(
        [tuple(clearance.get(k) for k in ["mae", "median_ae", "median_true_hours", "rmse_log",
                                           "baseline_rmse_log", "train_rows", "test_rows"])],
        "mae double, median_ae double, median_true_hours double, rmse_log double, "
        "baseline_rmse_log double, train_rows bigint, test_rows bigint")


def train_and_publish_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full training run; one (model, metric, value) row per reported metric."""
    p = _pipe(spark, tables_dir)
    p.cleaned, p.history_full, p.lookups  # written before the fits
    _, closure, clearance = train_and_publish(p)
    return spark.createDataFrame(model_metrics_rows(closure, clearance),
                                 "model string, metric string, value double")


def ensure_bundle(spark: SparkSession, tables_dir: str) -> ModelBundle:
    """The bundle in use for this history build, training it when missing."""
    p = _pipe(spark, tables_dir)
    version = _params_key(p)
    if not stage_done(spark, f"{models_root(spark)}/{version}", "bundle"):
        train_and_publish(p)
    return ModelBundle(spark, version_in_use(p))
