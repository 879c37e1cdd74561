"""Model evaluation: threshold sweep, ranking metrics and regression errors.

Ranking metrics aggregate by distinct score first and then use distributed
running totals (range partitioning plus per-partition offsets), so neither
the scored rows nor the distinct scores pass through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.numeric import round_half_even
from roadpulse.operators.stats import exact_percentiles, running_totals

SWEEP_LOW, SWEEP_HIGH = 10, 89
DEFAULT_THRESHOLD = 0.5


def threshold_index(score: F.Column) -> F.Column:
    """Largest i with i/100 <= score (each i/100 compared as the double it is)."""
    j0 = F.floor(score * 100.0).cast("int")
    up = F.when(score >= (j0 + 1).cast("double") / 100.0, 1).otherwise(0)
    down = F.when(score < j0.cast("double") / 100.0, 1).otherwise(0)
    return j0 + up - down


def threshold_sweep(scored: DataFrame, score_col: str = "score", label_col: str = "label"
                    ) -> DataFrame:
    """One row per threshold i/100, i = 10..89, with tp, fp, fn, precision, recall, f1, is_best.

    Rows are counted into the largest threshold they pass (a tiny table of at
    most ~100 rows), and cumulative sums over that table give every threshold.
    """
    spark = scored.sparkSession
    y = F.col(label_col).cast("boolean")
    idx = F.least(F.greatest(threshold_index(F.col(score_col)), F.lit(SWEEP_LOW - 1)),
                  F.lit(SWEEP_HIGH + 1))
    per_bin = scored.groupBy(idx.alias("i")).agg(
        F.count_if(y).cast("bigint").alias("pos"), F.count_if(~y).cast("bigint").alias("neg"))
    grid = spark.range(SWEEP_LOW, SWEEP_HIGH + 1).select(F.col("id").cast("int").alias("t_i"))
    pos_total = scored.agg(F.count_if(y)).scalar()
    # Each threshold sums the bins at or above it: a join of two tables of ~100 rows.
    joined = grid.join(F.broadcast(per_bin), F.col("i") >= F.col("t_i"), "left")
    agg = joined.groupBy("t_i").agg(F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("tp"),
                                    F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("fp"))
    tp, fp = F.col("tp"), F.col("fp")
    prec = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0))
    rec = F.when(F.lit(pos_total) > 0, tp / F.lit(pos_total)).otherwise(F.lit(0.0))
    out = agg.select((F.col("t_i") / 100.0).alias("threshold"), "tp", "fp",
                     (F.lit(pos_total) - tp).cast("bigint").alias("fn"),
                     prec.alias("precision"), rec.alias("recall"))
    out = out.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall")
                                      / (F.col("precision") + F.col("recall"))).otherwise(0.0))
    best = out.filter(F.col("f1") > 0).agg(
        F.min_by("threshold", F.struct(-F.col("f1"), F.col("threshold")))).scalar()
    return out.withColumn("is_best", F.coalesce(F.col("threshold") == best, F.lit(False)))


def chosen_threshold(sweep: DataFrame) -> F.Column:
    """Scalar: the best threshold of a sweep, or 0.5 when every F1 is 0."""
    return F.coalesce(sweep.filter("is_best").agg(F.max("threshold")).scalar(),
                      F.lit(DEFAULT_THRESHOLD))


def ranking_metrics(scored: DataFrame, score_col: str = "score", label_col: str = "label"
                    ) -> DataFrame:
    """One row: roc_auc (ties count one half) and average precision.

    Null when a class is empty.
    """
    y = F.col(label_col).cast("boolean")
    per_score = scored.groupBy(F.col(score_col).alias("s")).agg(
        F.count_if(y).cast("bigint").alias("pos"), F.count_if(~y).cast("bigint").alias("neg"))
    totals = per_score.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    p_tot = totals.select("P").scalar()
    n_tot = totals.select("N").scalar()
    cum = running_totals(per_score, [F.col("s").desc()], ["pos", "neg"])
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    # Aggregates hold no scalar subquery; the class totals are applied afterwards.
    out = cum.agg(F.sum(F.col("pos") * (tp / (tp + fp))).alias("ap_sum"),
                  F.sum(F.col("pos") * F.col("cum_neg")).alias("pos_x_negabove"),
                  F.sum(F.col("pos") * F.col("neg")).alias("pos_x_negtie"))
    # Negatives strictly below a score: N - (negatives at or above it).
    auc_num = (p_tot * n_tot - F.col("pos_x_negabove") + 0.5 * F.col("pos_x_negtie"))
    valid = (p_tot > 0) & (n_tot > 0)
    return out.select(
        F.when(valid, auc_num / (p_tot * n_tot)).alias("roc_auc"),
        F.when(valid, F.col("ap_sum") / p_tot).alias("average_precision"))


def threshold_metrics(scored: DataFrame, threshold: F.Column, score_col: str = "score",
                      label_col: str = "label") -> DataFrame:
    y = F.col(label_col).cast("boolean")
    pred = F.col(score_col) >= threshold
    c = scored.agg(F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
                   F.count_if(~pred & y).alias("fn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    prec = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0)
    rec = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(0.0)
    return c.select(prec.alias("precision"), rec.alias("recall")).withColumn(
        "f1", F.when(F.col("precision") + F.col("recall") > 0,
                     2 * F.col("precision") * F.col("recall")
                     / (F.col("precision") + F.col("recall"))).otherwise(0.0))


def classification_report(scored: DataFrame, threshold: F.Column, score_col: str = "score",
                          label_col: str = "label") -> DataFrame:
    """roc_auc, average_precision, threshold (4 dp), f1, precision, recall, rows."""
    rank = ranking_metrics(scored, score_col, label_col)
    at = threshold_metrics(scored, threshold, score_col, label_col)
    has_both = scored.agg((F.count_if(F.col(label_col).cast("boolean")) > 0)
                          & (F.count_if(~F.col(label_col).cast("boolean")) > 0)).scalar()
    rows = scored.agg(F.count(F.lit(1))).scalar()
    return rank.select(
        "roc_auc", "average_precision",
        round_half_even(threshold, 4).alias("threshold"),
        F.when(has_both, at.select("f1").scalar()).alias("f1"),
        F.when(has_both, at.select("precision").scalar()).alias("precision"),
        F.when(has_both, at.select("recall").scalar()).alias("recall"),
        rows.cast("bigint").alias("rows"))


def rmse(predicted: Column, target: Column) -> Column:
    """Root mean squared error (4 dp), an aggregate."""
    return round_half_even(F.sqrt(F.avg((predicted - target) ** 2)), 4)


def regression_hours_report(df: DataFrame, pred_col: str, target_col: str) -> DataFrame:
    """mae, median_ae, median_true_hours (4 dp) and rows, in hours after expm1."""
    hours = df.select(F.expm1(F.col(target_col)).alias("y"), F.expm1(F.col(pred_col)).alias("yhat"))
    hours = hours.withColumn("ae", F.abs(F.col("yhat") - F.col("y"))).withColumn("_g", F.lit(0))
    mae = hours.agg(F.avg("ae")).scalar()
    med_ae = exact_percentiles(hours, ["_g"], "ae", {"m": 0.5}).select("m").scalar()
    med_y = exact_percentiles(hours, ["_g"], "y", {"m": 0.5}).select("m").scalar()
    rows = hours.agg(F.count(F.lit(1))).scalar()
    return df.sparkSession.range(1).select(
        round_half_even(mae, 4).alias("mae"), round_half_even(med_ae, 4).alias("median_ae"),
        round_half_even(med_y, 4).alias("median_true_hours"), rows.cast("bigint").alias("rows"))
