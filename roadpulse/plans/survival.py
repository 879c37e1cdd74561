"""Clearance times learned from open incidents too.

Most incidents have no close time.  Giving them a default duration teaches a model the
default; here they count as lasting at least until they were last seen.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.survival import concordance, known_durations
from roadpulse.operators.training import encode_categoricals
from roadpulse.plans.history import IncidentPipeline
from roadpulse.plans.models import (FEATURE_COLUMNS, category_codes, done_folder, finish, model_frame, models_root,
                                    new_attempt, stage_done)
from roadpulse.session import materialize

# The model is linear, so inputs with few categories also get a column for each.
FEW_CATEGORIES = ["event_cause", "zone", "priority", "event_type"]
SETTINGS = {"maxIter": 60}


class SurvivalModel:
    """The saved model of an incident history with its codes, fitted when missing."""

    def __init__(self, p: IncidentPipeline):
        blob = json.dumps([p.key, FEW_CATEGORIES, SETTINGS])
        self.root = f"{models_root(p.spark)}/survival-{hashlib.sha1(blob.encode()).hexdigest()[:12]}"
        self.rows = materialize(lambda: known_durations(model_frame(p)), p.spark, "known_durations", p.key)
        if not stage_done(p.spark, self.root, "model"):
            out = new_attempt(f"{self.root}/model")
            train = self.rows.filter("not is_test_reg").withColumn("event", F.col("cleared").cast("double"))
            self._estimator().fit(train).write().save(f"{out}/model")
            category_codes(p).write.parquet(f"{out}/codes")
            finish(p.spark, f"{self.root}/model", out)
        saved = done_folder(p.spark, f"{self.root}/model")
        self.model, self.codes = PipelineModel.load(f"{saved}/model"), p.spark.read.parquet(f"{saved}/codes")

    @staticmethod
    def _estimator() -> Pipeline:
        indexed, columns = ([f"{c}_{kind}" for c in FEW_CATEGORIES] for kind in ("index", "columns"))
        return Pipeline(stages=[
            StringIndexer(inputCols=FEW_CATEGORIES, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=columns),
            VectorAssembler(inputCols=[*FEATURE_COLUMNS, *columns], outputCol="features"),
            AFTSurvivalRegression(labelCol="hours", censorCol="event", predictionCol="expected_hours", **SETTINGS)])

    def expected_hours(self, encoded: DataFrame) -> DataFrame:
        """Adds ``expected_hours`` to rows whose categories are encoded."""
        columns = encoded.columns
        return self.model.transform(encoded).select(*columns, "expected_hours")

    def score_events(self, enriched: DataFrame) -> DataFrame:
        """Adds ``expected_hours`` to new events with their lookup features."""
        return self.expected_hours(encode_categoricals(enriched, self.codes))


def train_clearance_survival_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many incidents of each kind the model learned from, and how well it orders held-out ones."""
    model = SurvivalModel(IncidentPipeline.for_tables(spark, tables_dir))
    counts = model.rows.agg(*[F.count_if((F.col("is_test_reg") == tested) & (F.col("cleared") == cleared)).alias(name)
                              for name, tested, cleared in (("train_cleared", False, True), ("train_open", False, False),
                                                            ("test_cleared", True, True), ("test_open", True, False))])
    tested = model.expected_hours(model.rows.filter("is_test_reg"))
    return counts.withColumn("concordance", concordance(tested, F.log("expected_hours")).scalar())
