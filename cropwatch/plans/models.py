"""Model jobs: per-session tree ensembles, their validation and stored-model scoring,
the pooled MLlib models, and the full forecasting run that saves every table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from cropwatch.config import (
    FEATURE_COLUMNS, GRADIENT_BOOST, RANDOM_FOREST, BoostingConfig, CleaningConfig, EvaluationConfig,
    ForecastConfig, ForestConfig,
)
from cropwatch.operators import cleaning, daily as daily_ops, ensembles, metrics, trend as trend_ops, validation
from cropwatch.operators import trees as T
from cropwatch.operators.ordering import order_readings
from cropwatch.plans.readings import daily_frame, typed_readings
from cropwatch.runtime import materialize, path_exists, round_doubles, ship_package, spread, work_dir
from cropwatch.sources.results_store import ResultStore, new_run_id

SESSION_KEYS = ("store", "session")


ENSEMBLES = (validation.Forest(), validation.Boosting())


def _all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_ops.daily_features(daily_frame(spark, data_dir))


def eligible_features(spark: SparkSession, data_dir: str, min_rows: int = 3) -> DataFrame:
    """Daily features of the sessions with enough days to train.

    Training reads them several times, so the few daily rows are kept rather than cleaned anew from all readings.
    """
    feats = materialize(_all_features(spark, data_dir))
    ok = daily_ops.ml_eligible_sessions(feats, min_rows).where("eligible").select(*SESSION_KEYS)
    return feats.join(ok, list(SESSION_KEYS), "left_semi")


def _fit_summary(parts: DataFrame, model: str) -> DataFrame:
    preds = ensembles.predictions_from_parts(parts).where(F.col("eval_type") == "train")
    trees = (parts.where(F.col("record") == "model").groupBy(*SESSION_KEYS)
             .agg(F.count(F.lit(1)).alias("parts")))
    fit = preds.groupBy(*SESSION_KEYS).agg(
        F.count(F.lit(1)).alias("days"), F.avg(F.abs(F.col("y") - F.col("y_hat"))).alias("train_mae"),
        F.min("y_hat").alias("min_prediction"), F.max("y_hat").alias("max_prediction"))
    return fit.join(trees, list(SESSION_KEYS)).select(*SESSION_KEYS, F.lit(model).alias("model"), "days",
                                                      "train_mae", "min_prediction", "max_prediction", "parts")


def fit_random_forest_job(spark: SparkSession, data_dir: str, cfg: ForestConfig = ForestConfig()) -> DataFrame:
    """A 500-tree forest per eligible session: fit summary of the full-data model."""
    parts = materialize(ensembles.forest_parts(eligible_features(spark, data_dir), cfg, loo=False))
    return round_doubles(_fit_summary(parts, RANDOM_FOREST))


def fit_gradient_boosting_job(spark: SparkSession, data_dir: str,
                              cfg: BoostingConfig = BoostingConfig()) -> DataFrame:
    """A 300-stage boosted model per eligible session: fit summary of the full-data model."""
    parts = materialize(ensembles.boosting_parts(eligible_features(spark, data_dir), cfg, loo=False))
    return round_doubles(_fit_summary(parts, GRADIENT_BOOST))


def ensemble_parts(features: DataFrame, forest: ForestConfig = ForestConfig(),
                   boosting: BoostingConfig = BoostingConfig(), loo: bool = True) -> DataFrame:
    return ensembles.forest_parts(features, forest, loo).unionByName(
        ensembles.boosting_parts(features, boosting, loo))


def loo_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and leave-one-out predictions of both ensembles for every eligible session."""
    parts = materialize(ensemble_parts(eligible_features(spark, data_dir)))
    return round_doubles(ensembles.predictions_from_parts(parts))


def next_day_forecast_validation_job(spark: SparkSession, data_dir: str,
                                     features: Sequence[str] = validation.KNOWN_BEFORE,
                                     models: Sequence[validation.Model] = ENSEMBLES) -> DataFrame:
    """Predict each session day from models that know earlier days only, with what is known the day before."""
    return validation.held_out_predictions(materialize(_all_features(spark, data_dir)), models, features)


def next_day_gas_forecast_job(spark: SparkSession, data_dir: str, features: Sequence[str] = validation.KNOWN_BEFORE,
                              models: Sequence[validation.Model] = (*ENSEMBLES, validation.Linear())) -> DataFrame:
    """Tomorrow's mean gas of every session by each model, and which one predicted the past days best."""
    daily = materialize(daily_frame(spark, data_dir))
    ahead = validation.next_day_features(daily)
    feats = daily_ops.daily_features(ahead)
    found = materialize(validation.held_out_predictions(feats, models, features))
    dates = ahead.select(*SESSION_KEYS, "day_index", "date")
    tested, future = found.where("y is not null"), found.where("y is null")
    chosen = validation.best_models(tested, future.join(dates, [*SESSION_KEYS, "day_index"]), models)
    return chosen.select(*SESSION_KEYS, "model", "date", "tested_days", "mae", "y_hat", "chosen")


def feature_importances_job(spark: SparkSession, data_dir: str, cfg: ForestConfig = ForestConfig(),
                            min_rows: int = 3) -> DataFrame:
    """Ranked impurity importances of each session's full-data forest; zeros when untrained."""
    feats = materialize(_all_features(spark, data_dir))
    ok = daily_ops.ml_eligible_sessions(feats, min_rows).where("eligible").select(*SESSION_KEYS)
    parts = materialize(ensembles.forest_parts(feats.join(ok, list(SESSION_KEYS), "left_semi"), cfg, loo=False))
    imp = ensembles.importances_from_parts(parts, feats.select(*SESSION_KEYS))
    return round_doubles(ensembles.rank_features(imp).select(*SESSION_KEYS, "feature", "importance", "rank"))


KFOLD_SCHEMA = StructType([
    StructField("store", StringType()), StructField("session", StringType()), StructField("model", StringType()),
    StructField("fold", IntegerType()), StructField("day_index", IntegerType()), StructField("y", DoubleType()),
    StructField("y_hat", DoubleType()),
])


def kfold_predictions(features: DataFrame, k: int = 5, scheme: str = "contiguous",
                      forest: ForestConfig = ForestConfig(), boosting: BoostingConfig = BoostingConfig()) -> DataFrame:
    """Held-out predictions of both ensembles with ``k`` folds per session.

    ``contiguous`` folds are runs of consecutive days; ``hashed`` folds spread days
    by a hash of the day index.  One task per session and fold fits both models on
    the other folds.
    """
    from pyspark.sql import Window

    ship_package(features.sparkSession)

    pos = F.row_number().over(Window.partitionBy(*SESSION_KEYS).orderBy("day_index")) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy(*SESSION_KEYS))
    fold = (F.floor(pos * F.lit(k) / n) if scheme == "contiguous"
            else F.pmod(F.xxhash64(F.col("day_index")), F.lit(k))).cast("int")
    tagged = features.withColumn("_own", fold)
    plan = tagged.select(*SESSION_KEYS, F.col("_own").alias("_fold")).distinct()
    rows = spread(tagged.join(plan, list(SESSION_KEYS)), *SESSION_KEYS, "_fold")

    def run(key, pdf):
        pdf = pdf.sort_values("day_index")
        x = pdf[list(FEATURE_COLUMNS)].to_numpy(dtype=float)
        y = pdf["label"].to_numpy(dtype=float)
        days = pdf["day_index"].to_numpy()
        test = (pdf["_own"] == pdf["_fold"]).to_numpy()
        f = int(pdf["_fold"].iloc[0])
        train_idx = np.nonzero(~test)[0]
        out = []
        if len(train_idx) == 0:
            return pd.DataFrame(out, columns=KFOLD_SCHEMA.fieldNames())
        seed = ensembles.session_seed(key[0], key[1], forest.seed)
        rng = np.random.default_rng([seed, 4, f])
        picks = rng.choice(train_idx, size=(forest.n_trees, len(train_idx)), replace=True)
        w = np.zeros((forest.n_trees, len(y)))
        np.add.at(w, (np.repeat(np.arange(forest.n_trees), len(train_idx)), picks.ravel()), 1.0)
        sorted_rows = T.SortedRows.of(x)
        rf = T.grow(sorted_rows, np.broadcast_to(y, w.shape), w, forest.max_depth, forest.min_samples_split)
        rf_pred = T.predict(rf, x).mean(axis=0)
        gb_pred = np.full(len(y), (y[train_idx]).mean())
        n_sub = max(1, int(np.floor(boosting.subsample * len(train_idx))))
        for stage in range(boosting.n_stages):
            srng = np.random.default_rng([seed, 5, f, stage])
            ws = np.zeros((1, len(y)))
            ws[0, srng.choice(train_idx, size=n_sub, replace=False)] = 1.0
            g = T.grow(sorted_rows, (y - gb_pred)[None, :], ws, boosting.max_depth)
            gb_pred = gb_pred + boosting.learning_rate * g["value"][0, g["leaf"][0]]
        for model, pred in ((RANDOM_FOREST, rf_pred), (GRADIENT_BOOST, gb_pred)):
            for i in np.nonzero(test)[0]:
                out.append({"store": key[0], "session": key[1], "model": model, "fold": f,
                            "day_index": int(days[i]), "y": float(y[i]), "y_hat": float(pred[i])})
        return pd.DataFrame(out, columns=KFOLD_SCHEMA.fieldNames())

    return rows.groupBy(*SESSION_KEYS, "_fold").applyInPandas(run, KFOLD_SCHEMA)


def kfold_ensemble_validation_job(spark: SparkSession, data_dir: str, k: int = 5,
                                  scheme: str = "contiguous") -> DataFrame:
    """Per-fold held-out predictions and absolute errors of both ensembles (sessions with >= k days)."""
    feats = eligible_features(spark, data_dir, min_rows=k)
    preds = kfold_predictions(feats, k, scheme)
    return round_doubles(preds.withColumn("abs_error", F.abs(F.col("y") - F.col("y_hat"))))


def pooled_gas_model_job(spark: SparkSession, data_dir: str, forest: ForestConfig = ForestConfig(),
                         boosting: BoostingConfig = BoostingConfig()) -> DataFrame:
    """One forest and one boosted model over all sessions' daily features, with MLlib.

    Returns every feature row with both models' in-sample predictions.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

    feats = daily_ops.daily_features(daily_frame(spark, data_dir))
    data = materialize(VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features").transform(feats))
    rf = RandomForestRegressor(labelCol="label", numTrees=forest.n_trees, featureSubsetStrategy="all",
                               maxDepth=30, seed=forest.seed, predictionCol="rf_hat")
    gb = GBTRegressor(labelCol="label", maxIter=boosting.n_stages, stepSize=boosting.learning_rate,
                      maxDepth=boosting.max_depth, subsamplingRate=boosting.subsample, seed=boosting.seed,
                      predictionCol="gb_hat")
    scored = gb.fit(data).transform(rf.fit(data).transform(data))
    rows = scored.select(*SESSION_KEYS, "day_index", F.col("label").alias("y"), F.inline(F.array(
        F.struct(F.lit(RANDOM_FOREST).alias("model"), F.col("rf_hat").alias("y_hat")),
        F.struct(F.lit(GRADIENT_BOOST).alias("model"), F.col("gb_hat").alias("y_hat")))))
    return round_doubles(rows)


# ---------------------------------------------------------------- the full forecasting run


def forecast_sessions(store: ResultStore, typed: DataFrame, forecast: ForecastConfig = ForecastConfig(),
                      cleaning_cfg: CleaningConfig = CleaningConfig(), forest: ForestConfig = ForestConfig(),
                      boosting: BoostingConfig = BoostingConfig(),
                      evaluation: EvaluationConfig = EvaluationConfig(), run_id: str | None = None) -> str:
    """Clean, roll up, build features, validate both ensembles, fit the trend and save all.

    Every table is appended to ``store`` under one run id, and the sessions are
    marked finished last.  Returns the run id.
    """
    run_id = run_id or new_run_id()
    stages = cleaning.cleaning_stages(order_readings(typed), cleaning_cfg, typed=typed).persist()
    try:
        clean = cleaning.drop_incomplete(stages).select(*cleaning.CLEAN_COLUMNS)
        store.append("clean_readings", clean, run_id, cluster=False)
        store.append("removal_counts", cleaning.removal_counts(stages), run_id)
        daily = materialize(daily_ops.daily_means(clean))
    finally:
        stages.unpersist()
    feats = daily_ops.daily_features(daily)
    eligible = daily_ops.ml_eligible_sessions(feats, forecast.min_rows)
    trained = feats.join(eligible.where("eligible").select(*SESSION_KEYS), list(SESSION_KEYS), "left_semi")
    parts = materialize(ensemble_parts(trained, forest, boosting))
    preds = ensembles.predictions_from_parts(parts)
    trend = trend_ops.gas_trend_fit(daily)
    crossings = trend_ops.forecast_crossings(trend, forecast)
    for name, df in (("daily", daily), ("features", feats), ("predictions", preds),
                     ("models", ensembles.models_from_parts(parts)),
                     ("importances", ensembles.importances_from_parts(parts, feats)),
                     ("metrics", metrics.prediction_metrics(preds, metrics.GROUP_KEYS, evaluation)),
                     ("trend", trend), ("forecast", trend_ops.gas_forecast_curve(trend, forecast.horizon)),
                     ("crossings", crossings)):
        store.append(name, df, run_id)
    raw = typed.groupBy(*SESSION_KEYS).agg(F.count(F.lit(1)).alias("raw_rows"))
    profile = daily_ops.session_profile(raw, clean, daily)
    days_at = crossings.groupBy(*SESSION_KEYS).agg(
        F.max(F.when(F.col("level") == "warning", F.col("day"))).alias("warning_day"),
        F.max(F.when(F.col("level") == "critical", F.col("day"))).alias("critical_day"))
    sessions = (profile.join(eligible.select(*SESSION_KEYS, F.col("eligible").alias("ml_available")),
                             list(SESSION_KEYS), "left")
                .join(days_at, list(SESSION_KEYS), "left")
                .select(*SESSION_KEYS, "raw_rows", "clean_rows", "days", "first_date",
                        F.coalesce("ml_available", F.lit(False)).alias("ml_available"),
                        F.lit(float(forecast.warning)).alias("warning_ppm"),
                        F.lit(float(forecast.critical)).alias("critical_ppm"), "warning_day", "critical_day",
                        F.localtimestamp().alias("saved_at")))
    store.append("sessions", sessions, run_id)
    store.mark_finished(typed.select(*SESSION_KEYS).distinct(), run_id)
    return run_id


def stored_forecasts(spark: SparkSession, data_dir: str, out_path: str | None = None,
                     names: list[tuple[str, str]] | None = None, forest: ForestConfig = ForestConfig(),
                     boosting: BoostingConfig = BoostingConfig()) -> ResultStore:
    """The store at ``out_path`` with a finished run of every named session, by default of all.

    Only sessions without one for the same readings and settings are trained.
    """
    store = ResultStore(spark, out_path or work_dir(spark, "forecast_sessions"))
    typed = typed_readings(spark, data_dir)
    if names is not None:
        typed = typed.join(_named(spark, names), list(SESSION_KEYS), "left_semi")
    run_id = new_run_id()
    missing = store.claim_changed(typed, run_id, f"{forest} {boosting}")
    if missing.limit(1).count() or not path_exists(spark, store.path("sessions")):
        forecast_sessions(store, typed.join(missing, list(SESSION_KEYS), "left_semi"), forest=forest, boosting=boosting, run_id=run_id)
    return store


def _named(spark: SparkSession, names: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame([tuple(n) for n in names], "store string, session string")


def forecast_sessions_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The full forecasting run for every session; returns the saved session rows."""
    store = ResultStore(spark, out_path or work_dir(spark, "forecast_sessions"))
    forecast_sessions(store, typed_readings(spark, data_dir))
    return round_doubles(store.current("sessions").drop("saved_at"))


def predict_sessions(store: ResultStore) -> DataFrame:
    """Re-score each saved session's stored feature rows with its stored models.

    Training predictions come from the stored trees; leave-one-out predictions are
    the stored ones, since refitting is what produced them.
    """
    rescored = ensembles.score_stored_models(store.current("models"), store.current("features"))
    loo = store.current("predictions").where(F.col("eval_type") == "loo").select(*rescored.columns)
    return rescored.unionByName(loo)


def predict_sessions_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Re-score the saved sessions of the store at ``out_path`` with their models; train those it lacks first."""
    return round_doubles(predict_sessions(stored_forecasts(spark, data_dir, out_path)))


def session_detail(store: ResultStore) -> DataFrame:
    """One record per stored session: sizes, trend, crossing days, model scores and feature importances.

    ``scores`` has an entry per model and evaluation type, ``importances`` one per feature, the largest
    first; sessions without models have no scores and importances of 0.
    """
    keys = list(SESSION_KEYS)
    scores = store.current("metrics").groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("model", "eval_type", "mae", "r2"))).alias("scores"))
    order = F.struct((-F.col("importance")).alias("by"), "position", "feature", "importance")
    ranked = F.transform(F.sort_array(F.collect_list(order)), lambda x: F.struct(x["feature"].alias("feature"), x["importance"].alias("importance")))
    importances = store.current("importances").groupBy(*keys).agg(ranked.alias("importances"))
    untrained = F.array(*[F.struct(F.lit(name).alias("feature"), F.lit(0.0).alias("importance")) for name in FEATURE_COLUMNS])
    return (store.current("sessions").join(store.current("trend").select(*keys, "g0", "b", "trend"), keys, "left")
            .join(scores, keys, "left").join(importances, keys, "left")
            .select(*keys, "raw_rows", "clean_rows", "days", "ml_available", "g0", "b", "trend", "warning_day", "critical_day",
                    F.coalesce("scores", F.array().cast("array<struct<model:string,eval_type:string,mae:double,r2:double>>")).alias("scores"),
                    F.coalesce("importances", untrained).alias("importances")))


def session_detail_job(spark: SparkSession, data_dir: str, names: list[tuple[str, str]] | None = None,
                       out_path: str | None = None) -> DataFrame:
    """The record of every named session, by default of all, from the store at ``out_path``; train those it lacks first."""
    detail = session_detail(stored_forecasts(spark, data_dir, out_path, names))
    return detail if names is None else detail.join(_named(spark, names), list(SESSION_KEYS), "left_semi")
