"""Training data: usable rows, ordinal codes, input vectors, splits, weights
and out-of-fold target encodings.

Splits and folds are functions of the incident id: a seeded 64-bit hash of
the id is compared with per-class cut-offs (quantiles of the hash), so the
same id always lands in the same part whatever the partitioning, while each
part holds the intended share of every class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.timeparse import hours_between
from roadpulse.operators import features
from roadpulse.operators.features import FREQUENCY_FEATURES, RATE_FEATURES
from roadpulse.operators.stats import kth_cutoffs
from roadpulse.session import work_root

CATEGORICAL_INPUTS = ["event_cause", "corridor", "police_station", "zone", "priority", "event_type",
                      "rush_X_weekday", "cause_X_corridor", "rush_X_zone", "priority_X_cause",
                      "geo_sector"]
NUMERIC_INPUTS = ["hour", "weekday", "is_weekend", "is_rush_hour", "month", "hour_sin", "hour_cos",
                  "weekday_sin", "weekday_cos", *FREQUENCY_FEATURES.keys(), *RATE_FEATURES.keys(),
                  "hotspot_score"]
MODEL_INPUTS = CATEGORICAL_INPUTS + NUMERIC_INPUTS
LABEL = "requires_road_closure"

SPLIT_SEED = "roadpulse-split-42"
FOLD_SEED = "roadpulse-fold-42"
VALIDATION_SEED = "roadpulse-validation-42"
TEST_SHARE = 0.2
N_FOLDS = 5
# Default clearance when a close time is missing, and the clipping range (hours).
IMPUTED_CLEARANCE_HOURS = 0.82
CLEARANCE_CLIP = (0.05, 12.0)


def training_rows(history: DataFrame) -> DataFrame:
    """History rows with every model input present."""
    return history.dropna(subset=MODEL_INPUTS + [LABEL])


def id_hash(seed: str, id_col: str = "id") -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col))


def ordinal_codes(rows: DataFrame) -> DataFrame:
    """(feature, value, code): sorted distinct values per categorical input, 0-based.

    The window partitions by feature over distinct values only, whose number is
    bounded by each input's vocabulary.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"))
                                for c in CATEGORICAL_INPUTS]))
    distinct = rows.select(pairs.alias("p")).select("p.*").filter(F.col("value").isNotNull()) \
        .distinct()
    w = Window.partitionBy("feature").orderBy("value")
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def encode_categoricals(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace each categorical input by its code (-1 when unseen), as ``<name>_code``."""
    sizes = {r["feature"]: r["count"] for r in codes.groupBy("feature").count().collect()}
    for c in CATEGORICAL_INPUTS:
        part = codes.filter(F.col("feature") == c).select(F.col("value").alias(f"_v_{c}"),
                                                           F.col("code").alias(f"{c}_code"))
        part = features.dealt(part, sizes.get(c, 0))
        df = df.join(part, df[c] == part[f"_v_{c}"], "left").drop(f"_v_{c}")
        df = df.withColumn(f"{c}_code", F.coalesce(F.col(f"{c}_code"), F.lit(-1)))
    return df


def input_array(df: DataFrame) -> Column:
    """The 34 inputs in fixed order as array<double>."""
    return F.array(*[F.col(f"{c}_code").cast("double") for c in CATEGORICAL_INPUTS],
                   *[F.col(c).cast("double") for c in NUMERIC_INPUTS])


def stratified_split(rows: DataFrame, stratify: bool = True, seed: str = SPLIT_SEED,
                     share: float = TEST_SHARE) -> DataFrame:
    """Adds ``is_test``: hash of id below the class's ``share`` cut-off."""
    return rows.withColumn("is_test", below_share(rows, stratify, seed, share))


def below_share(rows: DataFrame, stratify: bool = True, seed: str = SPLIT_SEED, share: float = TEST_SHARE) -> Column:
    """Whether the hash of an id lies below the ``share`` cut-off of its class, or of all ``rows``."""
    group = F.col(LABEL) if stratify else F.lit(True)
    hashed = rows.select(group.alias("_g"), id_hash(seed).alias("_h"))
    cuts = {r["_g"]: r["cutoffs"][0] for r in kth_cutoffs(hashed, ["_g"], "_h", [share]).collect()}
    return F.coalesce(*[F.when(group == g, id_hash(seed) <= cut) for g, cut in cuts.items()], F.lit(False))


def assign_folds(rows: DataFrame, n_folds: int = N_FOLDS, seed: str = FOLD_SEED) -> DataFrame:
    """Adds ``fold`` in 0..n-1 from quantile cut-offs of the id hash (equal shares)."""
    hashed = rows.select(F.lit(0).alias("_g"), id_hash(seed).alias("_h"))
    found = kth_cutoffs(hashed, ["_g"], "_h", [i / n_folds for i in range(1, n_folds)]).first()
    above = [F.when(id_hash(seed) > cut, 1).otherwise(0) for cut in (found["cutoffs"] if found else [])]
    return rows.withColumn("fold", sum(above, F.lit(0)).cast("int"))


def out_of_fold_rates(base: DataFrame, smoothing: float = 12.0) -> DataFrame:
    """Five smoothed closure rates per row, fitted on the other folds only.

    Per (fold, key) counts come from one unpivoted aggregate; subtracting them
    from the all-row counts gives the out-of-fold counts.  A key absent outside
    the row's fold (or a null key) gets that fold's global rate.
    """
    y = F.col(LABEL).cast("int")
    keys = sorted(set(RATE_FEATURES.values()))
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("key_column"),
                                         F.col(k).cast("string").alias("key")) for k in keys]))
    melted = base.select("fold", pairs.alias("p"), y.alias("y")).select("fold", "p.*", "y") \
        .filter(F.col("key").isNotNull())
    per_fold = melted.groupBy("fold", "key_column", "key").agg(F.count(F.lit(1)).alias("nf"),
                                                               F.sum("y").alias("pf"))
    totals = per_fold.groupBy("key_column", "key").agg(F.sum("nf").alias("nt"),
                                                       F.sum("pf").alias("pt"))
    fold_tot = base.groupBy("fold").agg(F.count(F.lit(1)).alias("Nf"), F.sum(y).alias("Pf"))
    all_n = base.agg(F.count(F.lit(1))).scalar()
    all_p = base.agg(F.sum(y)).scalar()
    g = fold_tot.select("fold", ((all_p - F.col("Pf")) / (all_n - F.col("Nf"))).alias("g_f"))
    oof = per_fold.join(totals, ["key_column", "key"]).join(F.broadcast(g), "fold").select(
        "fold", "key_column", "key",
        ((F.col("pt") - F.col("pf") + F.lit(smoothing) * F.col("g_f"))
         / (F.col("nt") - F.col("nf") + F.lit(smoothing))).alias("rate"))
    # Counted once: each join below would otherwise count all rows again for its own key column.
    work_root(base.sparkSession)
    oof = oof.checkpoint(eager=True)
    sizes = {r["key_column"]: r["count"] for r in oof.groupBy("key_column").count().collect()}
    out = base.join(F.broadcast(g), "fold")
    for feature, key_col in RATE_FEATURES.items():
        part = oof.filter(F.col("key_column") == key_col).select(
            F.col("fold").alias(f"_f_{feature}"), F.col("key").alias(f"_k_{feature}"),
            F.col("rate").alias(f"_r_{feature}"))
        part = features.dealt(part, sizes.get(key_col, 0))
        cond = (out["fold"] == part[f"_f_{feature}"]) & (out[key_col].cast("string")
                                                         == part[f"_k_{feature}"])
        out = out.join(part, cond, "left").withColumn(
            feature, F.coalesce(F.col(f"_r_{feature}"), F.col("g_f"))).drop(
            f"_f_{feature}", f"_k_{feature}", f"_r_{feature}")
    return out.drop("g_f")


def out_of_fold_hotspots(rows: DataFrame, config: features.FeatureConfig = features.DEFAULT_FEATURES
                         ) -> DataFrame:
    """Hotspot and impact scores from the out-of-fold rates.

    The scale is the largest raw hotspot of the row's own fold.  Its rates come
    from the other folds, so no row's label reaches that row's own scores.
    """
    rows = rows.withColumn("raw_hotspot", features.raw_hotspot(config))
    scale = rows.groupBy("fold").agg(F.max("raw_hotspot").alias("_m")).select(
        "fold", F.when(F.col("_m") > 0, F.col("_m")).otherwise(F.lit(1.0)).alias("_m"))
    return rows.join(F.broadcast(scale), "fold").withColumns(features.score_columns(
        F.col("raw_hotspot"), F.col("_m"), F.col("priority"), config)).drop("_m")


def clearance_targets() -> dict[str, Column]:
    """Log target with the imputed default and clipping, plus the observed-only variant."""
    h = F.coalesce(hours_between(F.col("closed_datetime"), F.col("start_datetime")),
                   F.lit(IMPUTED_CLEARANCE_HOURS))
    lo, hi = CLEARANCE_CLIP
    return {"log_hours_to_clear": F.log1p(F.least(F.greatest(h, F.lit(lo)), F.lit(hi))),
            "observed_target": F.when(F.col("has_valid_clearance"), F.log1p("clearance_time_hr"))}


def clearance_target(rows: DataFrame, current: DataFrame) -> DataFrame:
    """The clearance targets of ``rows`` from the times in ``current``."""
    times = current.select("id", "start_datetime", "closed_datetime", "has_valid_clearance",
                           "clearance_time_hr")
    return rows.select("id").join(times, "id", "left").select(
        "id", *[c.alias(name) for name, c in clearance_targets().items()])


def class_weights(split: DataFrame) -> DataFrame:
    train = split.filter(~F.col("is_test"))
    c = train.agg(F.count_if(~F.col(LABEL)).cast("bigint").alias("train_negatives"),
                  F.count_if(F.col(LABEL)).cast("bigint").alias("train_positives"))
    neg, pos = F.col("train_negatives"), F.col("train_positives")
    total = neg + pos
    return c.select("train_negatives", "train_positives",
                    F.when(pos > 0, neg / pos).alias("pos_weight"),
                    F.when((neg > 0) & (pos > 0), total / (2 * neg)).alias("negative_weight"),
                    F.when((neg > 0) & (pos > 0), total / (2 * pos)).alias("positive_weight"))
