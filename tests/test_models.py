from pyspark.sql import functions as F

from roadpulse.operators import features, training
from roadpulse.plans import models
from roadpulse.plans.history import IncidentPipeline


def test_split_shares_per_class(spark, tiny):
    split = models.stratified_split(spark, tiny).groupBy("requires_road_closure").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_test").alias("t")).collect()
    for r in split:
        assert abs(r.t - 0.2 * r.n) <= max(1, 0.01 * r.n)


def test_own_label_never_reaches_own_inputs(spark, tiny):
    history = IncidentPipeline.for_tables(spark, tiny).history_full
    one = history.orderBy("id").first()["id"]
    flipped = history.withColumn("requires_road_closure",
                                 F.col("requires_road_closure") != (F.col("id") == one))

    def inputs(rows):
        rated = training.out_of_fold_rates(training.assign_folds(rows))
        return training.out_of_fold_hotspots(rated).filter(F.col("id") == one).select(
            *training.MODEL_INPUTS).first()

    assert inputs(history) == inputs(flipped)


def test_clearance_model_is_no_worse_than_the_mean(spark, tiny):
    """With 700 training rows there is little to learn; what is learned must do no harm."""
    r = models.train_clearance_model(spark, tiny).first()
    assert r.rmse_log < 1.02 * r.baseline_rmse_log and r.train_rows > r.test_rows > 0


def test_out_of_fold_rates_count_the_history_once(spark, tiny):
    history = IncidentPipeline.for_tables(spark, tiny).history_full
    rated = training.out_of_fold_rates(training.assign_folds(history))
    # One aggregate, of the global rates per fold, is left: the joins of the five rates read finished counts.
    assert rated._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [fold") == 1


def test_lookups_joined_with_a_shuffle_give_the_same_rates(spark, tiny, monkeypatch):
    history = IncidentPipeline.for_tables(spark, tiny).history_full
    columns = ["id", "fold", *features.RATE_FEATURES]
    small = training.out_of_fold_rates(training.assign_folds(history)).select(columns)
    monkeypatch.setattr(features, "BROADCAST_ROW_LIMIT", 0)
    large = training.out_of_fold_rates(training.assign_folds(history)).select(columns)
    assert small.exceptAll(large).count() == 0 and small.count() == large.count() == history.count()
