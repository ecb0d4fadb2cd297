"""Forecast jobs: daily features, gas trend, forecast curve and crossing days.

The headline result is :func:`spoilage_forecast_job`: for every storage session,
the day and date on which the fitted exponential gas curve first stays at the
warning and critical levels for ``streak`` days.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropwatch.config import CleaningConfig, EvaluationConfig, ForecastConfig
from cropwatch.operators import cleaning, daily as daily_ops, metrics, trend as trend_ops
from cropwatch.operators.ordering import order_readings
from cropwatch.plans.readings import daily_frame, typed_readings
from cropwatch.plans.sql_parts import DAILY_CHAIN, TREND, curve_cte, levels_cte, with_ctes
from cropwatch.runtime import materialize, path_exists, round_doubles, work_dir
from cropwatch.sources.results_store import ResultStore, new_run_id
from cropwatch.sources.tables import load_table

SESSION_KEYS = ("store", "session")
CROSSING_COLUMNS = ("store", "session", "level", "threshold", "day", "date")

FEATURES_CTE = """feat0 AS (
  SELECT store, session, day_index, avg_gas AS label,
    CAST(day_index AS DOUBLE) AS f_day,
    lag(avg_gas, 1) OVER w AS f_lag1, lag(avg_gas, 2) OVER w AS f_lag2, lag(avg_gas, 3) OVER w AS f_lag3,
    avg(avg_gas) OVER p AS f_roll3_mean, coalesce(stddev_samp(avg_gas) OVER p, 0) AS f_roll3_std,
    coalesce(avg_gas - lag(avg_gas) OVER w, 0) AS f_d_gas,
    coalesce(avg_temp - lag(avg_temp) OVER w, 0) AS f_d_temp,
    coalesce(avg_hum - lag(avg_hum) OVER w, 0) AS f_d_hum
  FROM daily
  WINDOW w AS (PARTITION BY store, session ORDER BY day_index),
         p AS (PARTITION BY store, session ORDER BY day_index ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)),
features AS (
  SELECT store, session, day_index,
    coalesce(f_lag1, f_day) AS lag1,
    coalesce(f_lag2, f_lag1, f_day) AS lag2,
    coalesce(f_lag3, f_lag2, f_lag1, f_day) AS lag3,
    coalesce(f_roll3_mean, f_lag3, f_lag2, f_lag1, f_day) AS roll3_mean,
    f_roll3_std AS roll3_std, f_d_gas AS d_gas, f_d_temp AS d_temp, f_d_hum AS d_hum, label
  FROM feat0)"""

FEATURE_CHAIN = DAILY_CHAIN + (FEATURES_CTE,)
TREND_CHAIN = DAILY_CHAIN + (TREND,)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_ops.daily_features(daily_frame(spark, data_dir))


def daily_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine model features and the label of every session day."""
    return round_doubles(_features(spark, data_dir))


DAILY_FEATURES_SQL = with_ctes(*FEATURE_CHAIN) + """
SELECT store, session, day_index, round(lag1, 6) AS lag1, round(lag2, 6) AS lag2, round(lag3, 6) AS lag3,
  round(roll3_mean, 6) AS roll3_mean, round(roll3_std, 6) AS roll3_std, round(d_gas, 6) AS d_gas,
  round(d_temp, 6) AS d_temp, round(d_hum, 6) AS d_hum, round(label, 6) AS label FROM features"""


def ml_eligible_sessions_job(spark: SparkSession, data_dir: str, min_rows: int = 3) -> DataFrame:
    """Sessions with enough daily rows to train and validate the tree models."""
    return daily_ops.ml_eligible_sessions(_features(spark, data_dir), min_rows)


ML_ELIGIBLE_SESSIONS_SQL = with_ctes(*FEATURE_CHAIN) + """
SELECT store, session, count(*) AS days, count(*) >= 3 AS eligible FROM features GROUP BY store, session"""


def _trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_ops.gas_trend_fit(daily_frame(spark, data_dir))


def gas_trend_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchor, growth rate, doubling time and direction of each session's gas trend."""
    return round_doubles(_trend(spark, data_dir))


GAS_TREND_FIT_SQL = with_ctes(*TREND_CHAIN) + """
SELECT store, session, first_date, days, round(g0, 6) AS g0, round(b, 6) AS b,
  CASE WHEN b = 0 THEN 'Infinity'::DOUBLE WHEN b IS NOT NULL THEN round(ln(2) / b, 6) END AS doubling_time,
  CASE WHEN b > 0 THEN 'accumulating' WHEN b < 0 THEN 'removing' WHEN b = 0 THEN 'stable' END AS trend
FROM trend"""


def gas_forecast_curve_job(spark: SparkSession, data_dir: str, horizon: int = 180) -> DataFrame:
    """Day-by-day projection of each session's gas trend over the horizon."""
    return round_doubles(trend_ops.gas_forecast_curve(_trend(spark, data_dir), horizon))


GAS_FORECAST_CURVE_SQL = with_ctes(*TREND_CHAIN, curve_cte(180)) + """
SELECT store, session, day, CAST(first_date + day AS DATE) AS date, round(gas, 6) AS gas FROM curve"""


def crossings_sql(fallback: bool = False, streak: int = 3) -> str:
    """SQL statement of the forecast crossing days, with or without the fallback."""
    run = f"""runs AS (
  SELECT c.store, c.session, l.level, l.threshold, c.day,
    sum(CASE WHEN c.gas >= l.threshold THEN 1 ELSE 0 END) OVER f AS ok, count(*) OVER f AS len,
    c.gas >= l.threshold AS hit
  FROM curve c JOIN levels l ON true
  WINDOW f AS (PARTITION BY c.store, c.session, l.level ORDER BY c.day
               ROWS BETWEEN CURRENT ROW AND {streak - 1} FOLLOWING)),
found AS (
  SELECT store, session, level, min(day) FILTER (WHERE ok = {streak} AND len = {streak}) AS run_day,
    min(day) FILTER (WHERE hit) AS single_day
  FROM runs GROUP BY store, session, level)"""
    day = "coalesce(f.run_day, f.single_day)" if fallback else "f.run_day"
    extra = (", CASE WHEN f.run_day IS NOT NULL THEN true WHEN f.single_day IS NOT NULL THEN false END "
             "AS sustained") if fallback else ""
    return with_ctes(*TREND_CHAIN, curve_cte(180), levels_cte(), run) + f"""
SELECT t.store, t.session, l.level, l.threshold, CAST({day} AS INTEGER) AS day,
  CAST(t.first_date + {day} AS DATE) AS date{extra}
FROM trend t JOIN levels l ON true
LEFT JOIN found f ON f.store = t.store AND f.session = t.session AND f.level = l.level"""


def spoilage_forecast_frame(spark: SparkSession, data_dir: str,
                            cfg: ForecastConfig = ForecastConfig(), fallback: bool = False) -> DataFrame:
    trend = _trend(spark, data_dir)
    return trend_ops.forecast_crossings(trend, cfg, fallback=fallback)


def spoilage_forecast_job(spark: SparkSession, data_dir: str, out_path: str | None = None,
                          cfg: ForecastConfig = ForecastConfig(),
                          cleaning_cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """The headline forecast for every session, saved to a result store.

    Cleaned readings, removal counts, daily means, trend, forecast curve and
    crossings are written per session; a later run of a session replaces its
    earlier results as a whole.  Returns the current crossings of the store.
    """
    store = ResultStore(spark, out_path or work_dir(spark, "forecast_store"))
    run_forecast_batch(store, typed_readings(spark, data_dir), cfg, cleaning_cfg)
    return round_doubles(store.current("crossings").select(*CROSSING_COLUMNS))


def run_forecast_batch(store: ResultStore, typed: DataFrame, cfg: ForecastConfig = ForecastConfig(),
                       cleaning_cfg: CleaningConfig = CleaningConfig(), run_id: str | None = None) -> str:
    """Clean, roll up, fit and forecast the sessions of ``typed``; save every table.

    The staged cleaning frame and the daily table are persisted so each is computed
    once for all the tables written from them.  The session rows of ``_finished`` are
    written last.
    """
    run_id = run_id or new_run_id()
    stages = cleaning.cleaning_stages(order_readings(typed), cleaning_cfg, typed=typed).persist()
    try:
        clean = cleaning.drop_incomplete(stages).select(*cleaning.CLEAN_COLUMNS)
        store.append("clean_readings", clean, run_id, cluster=False)
        store.append("removal_counts", cleaning.removal_counts(stages), run_id)
        daily = daily_ops.daily_means(clean).persist()
        try:
            trend = trend_ops.gas_trend_fit(daily)
            store.append("daily", daily, run_id)
            store.append("trend", trend, run_id)
            store.append("forecast", trend_ops.gas_forecast_curve(trend, cfg.horizon), run_id)
            store.append("crossings", trend_ops.forecast_crossings(trend, cfg), run_id)
            store.mark_finished(typed.select(*SESSION_KEYS).distinct(), run_id)
        finally:
            daily.unpersist()
    finally:
        stages.unpersist()
    return run_id


SPOILAGE_FORECAST_SQL = crossings_sql(False)


def spoilage_forecast_fallback_job(spark: SparkSession, data_dir: str,
                                   cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Crossing days falling back to the first single day at the level."""
    return round_doubles(spoilage_forecast_frame(spark, data_dir, cfg, fallback=True))


SPOILAGE_FORECAST_FALLBACK_SQL = crossings_sql(True)


def store_threshold_forecast_job(spark: SparkSession, data_dir: str,
                                 cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Headline crossing days with each facility's own warning and critical levels."""
    trend = _trend(spark, data_dir)
    levels = trend_ops.store_levels(trend, load_table(spark, data_dir, "store_profiles"), cfg)
    return round_doubles(trend_ops.forecast_crossings(trend, cfg, thresholds=levels))


STORE_THRESHOLD_FORECAST_SQL = with_ctes(*TREND_CHAIN, curve_cte(180)) + """
lv AS (
  SELECT t.store, t.session, x.level, x.threshold
  FROM trend t LEFT JOIN store_profiles p ON p.store = t.store,
  LATERAL (VALUES ('warning', coalesce(p.warning_ppm, 220.0)), ('critical', coalesce(p.critical_ppm, 260.0)))
    AS x(level, threshold)),
runs AS (
  SELECT c.store, c.session, l.level, c.day,
    sum(CASE WHEN c.gas >= l.threshold THEN 1 ELSE 0 END) OVER f AS ok, count(*) OVER f AS len
  FROM curve c JOIN lv l ON l.store = c.store AND l.session = c.session
  WINDOW f AS (PARTITION BY c.store, c.session, l.level ORDER BY c.day ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
found AS (
  SELECT store, session, level, min(day) FILTER (WHERE ok = 3 AND len = 3) AS run_day
  FROM runs GROUP BY store, session, level)
SELECT l.store, l.session, l.level, round(l.threshold, 6) AS threshold, CAST(f.run_day AS INTEGER) AS day,
  CAST(t.first_date + f.run_day AS DATE) AS date
FROM lv l JOIN trend t ON t.store = l.store AND t.session = l.session
LEFT JOIN found f ON f.store = l.store AND f.session = l.session AND f.level = l.level""".replace(
    "\nlv AS", ",\nlv AS", 1)


def observed_threshold_crossings_job(spark: SparkSession, data_dir: str,
                                     cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Where observed daily means first stay at each level for three daily rows."""
    return round_doubles(trend_ops.observed_crossings(daily_frame(spark, data_dir), cfg))


OBSERVED_THRESHOLD_CROSSINGS_SQL = with_ctes(*DAILY_CHAIN, levels_cte()) + """,
runs AS (
  SELECT d.store, d.session, l.level, d.day_index, d.date,
    sum(CASE WHEN d.avg_gas >= l.threshold THEN 1 ELSE 0 END) OVER f AS ok, count(*) OVER f AS len
  FROM daily d JOIN levels l ON true
  WINDOW f AS (PARTITION BY d.store, d.session, l.level ORDER BY d.day_index
               ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
found AS (
  SELECT store, session, level, arg_min(day_index, day_index) FILTER (WHERE ok = 3 AND len = 3) AS day_index,
    arg_min(date, day_index) FILTER (WHERE ok = 3 AND len = 3) AS date
  FROM runs GROUP BY store, session, level)
SELECT s.store, s.session, l.level, l.threshold, CAST(f.day_index AS INTEGER) AS day_index, f.date
FROM (SELECT DISTINCT store, session FROM daily) s JOIN levels l ON true
LEFT JOIN found f ON f.store = s.store AND f.session = s.session AND f.level = l.level"""


def daily_risk_classes_job(spark: SparkSession, data_dir: str,
                           cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Safe, Warning or Critical for every session day from its mean gas."""
    return round_doubles(daily_ops.daily_risk_classes(daily_frame(spark, data_dir), cfg))


DAILY_RISK_CLASSES_SQL = with_ctes(*DAILY_CHAIN) + """
SELECT store, session, date, day_index, round(avg_gas, 6) AS avg_gas,
  CASE WHEN avg_gas >= 260 THEN 2 WHEN avg_gas >= 220 THEN 1 ELSE 0 END AS risk_class,
  CASE WHEN avg_gas >= 260 THEN 'Critical' WHEN avg_gas >= 220 THEN 'Warning' ELSE 'Safe' END AS label
FROM daily"""


def baseline_forecast_metrics_job(spark: SparkSession, data_dir: str,
                                  cfg: EvaluationConfig = EvaluationConfig(), min_rows: int = 3) -> DataFrame:
    """Metrics of two naive forecasts, previous day and three-day mean, per session."""
    feats = _features(spark, data_dir)
    eligible = daily_ops.ml_eligible_sessions(feats, min_rows).where("eligible")
    rows = feats.join(eligible.select(*SESSION_KEYS), list(SESSION_KEYS), "left_semi")
    stand_in = rows.select(*SESSION_KEYS, F.col("label").alias("y"), F.inline(F.array(
        F.struct(F.lit("lag1").alias("model"), F.col("lag1").alias("y_hat")),
        F.struct(F.lit("roll3_mean").alias("model"), F.col("roll3_mean").alias("y_hat")))))
    out = metrics.prediction_metrics(stand_in, (*SESSION_KEYS, "model"), cfg)
    return round_doubles(out)


BASELINE_FORECAST_METRICS_SQL = with_ctes(*FEATURE_CHAIN) + """,
rows AS (
  SELECT store, session, label AS y, unnest([{'model': 'lag1', 'y_hat': lag1},
                                             {'model': 'roll3_mean', 'y_hat': roll3_mean}], recursive := true)
  FROM features JOIN (SELECT store, session FROM features GROUP BY store, session HAVING count(*) >= 3) e
    USING (store, session))
SELECT store, session, model, count(*) AS n,
  round(avg(abs(y - y_hat)), 6) AS mae, round(sqrt(avg((y - y_hat) ^ 2)), 6) AS rmse,
  round(CASE WHEN count(*) < 2 THEN NULL
       WHEN min(y) = max(y) THEN CASE WHEN max(abs(y - y_hat)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum((y - y_hat) ^ 2) / (var_pop(y) * count(*)) END, 6) AS r2,
  round(100 * avg(CASE WHEN abs(y - y_hat) <= greatest(abs(y) * 0.05, 1) THEN 1.0 ELSE 0.0 END), 6) AS reg_acc,
  round(100 * avg(CASE WHEN y <> 0 THEN abs((y - y_hat) / y) END), 6) AS mape,
  round(100 * avg(CASE WHEN (CASE WHEN y >= 260 THEN 2 WHEN y >= 220 THEN 1 ELSE 0 END)
                          = (CASE WHEN y_hat >= 260 THEN 2 WHEN y_hat >= 220 THEN 1 ELSE 0 END)
                     THEN 1.0 ELSE 0.0 END), 6) AS cls_acc
FROM rows GROUP BY store, session, model"""


def resume_forecast_after_stop_job(spark: SparkSession, data_dir: str, out_path: str | None = None,
                                   batches: int = 4, cfg: ForecastConfig = ForecastConfig(),
                                   stop_after: int | None = None,
                                   on_batch: Callable[[int], None] | None = None) -> DataFrame:
    """The headline forecast run in session batches that a restart can resume.

    Sessions are split into ``batches`` groups by a hash of their key.  A batch's
    results are visible only once its ``_finished`` rows are written; a restart with
    the same ``out_path`` skips finished sessions and redoes the others as a whole.
    ``stop_after`` ends the run after that many batches, to stand for a stop.
    """
    store = ResultStore(spark, out_path or work_dir(spark, "forecast_resume"))
    typed = typed_readings(spark, data_dir)
    bucket = F.pmod(F.xxhash64(*SESSION_KEYS), F.lit(batches))
    done = 0
    for b in range(batches):
        pending = (typed.where(bucket == b)
                   .join(store.finished().select(*SESSION_KEYS), list(SESSION_KEYS), "left_anti"))
        if pending.select(*SESSION_KEYS).limit(1).count() == 0:
            continue
        if stop_after is not None and done >= stop_after:
            break
        run_forecast_batch(store, pending, cfg)
        done += 1
        if on_batch:
            on_batch(b)
    return round_doubles(store.current("crossings").select(*CROSSING_COLUMNS))


RESUME_FORECAST_AFTER_STOP_SQL = SPOILAGE_FORECAST_SQL


def crossing_forecast_backtest_job(spark: SparkSession, data_dir: str,
                                   cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Every session's spoilage forecast as of each of its days, beside the day the gas really got there."""
    return trend_ops.replayed_crossings(materialize(daily_frame(spark, data_dir)), cfg)


CROSSING_FORECAST_BACKTEST_SQL = with_ctes(*DAILY_CHAIN, levels_cte()) + """,
fits AS (
  SELECT store, session, date AS as_of, count(*) OVER w AS known_days, first_value(avg_gas) OVER w AS g0,
    regr_slope(ln(greatest(avg_gas, 1e-9)), CAST(day_index AS DOUBLE)) OVER w AS b
  FROM daily
  WINDOW w AS (PARTITION BY store, session ORDER BY day_index ROWS UNBOUNDED PRECEDING)),
ahead AS (
  SELECT store, session, as_of, level, min(day) AS forecast_day
  FROM fits, levels, range(0, 179) AS days(day)
  WHERE known_days > 1 AND g0 * exp(b * day) >= threshold AND g0 * exp(b * (day + 1)) >= threshold
    AND g0 * exp(b * (day + 2)) >= threshold
  GROUP BY ALL),
streaks AS (
  SELECT store, session, level, day_index,
    sum(CASE WHEN avg_gas >= threshold THEN 1 ELSE 0 END) OVER (
      PARTITION BY store, session, level ORDER BY day_index ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS ok
  FROM daily, levels),
seen AS (SELECT store, session, level, min(day_index) AS observed_day FROM streaks WHERE ok = 3 GROUP BY ALL)
SELECT store, session, level, as_of, threshold, known_days, CAST(forecast_day AS INTEGER) AS forecast_day, observed_day,
  CAST(forecast_day - observed_day AS INTEGER) AS error_days
FROM fits CROSS JOIN levels LEFT JOIN ahead USING (store, session, as_of, level) LEFT JOIN seen USING (store, session, level)
WHERE known_days > 1"""


def refresh_forecasts(store: ResultStore, typed: DataFrame, cfg: ForecastConfig = ForecastConfig(),
                      cleaning_cfg: CleaningConfig = CleaningConfig()) -> str:
    """Forecast the sessions whose readings or settings differ from those of their stored run; leave the others alone.

    Returns the run id; the sessions it forecast are its rows of the store's table ``inputs``.
    """
    run_id = new_run_id()
    changed = store.claim_changed(typed, run_id, f"{cfg} {cleaning_cfg}")
    if changed.limit(1).count() or not path_exists(typed.sparkSession, store.path("crossings")):
        run_forecast_batch(store, typed.join(changed, list(SESSION_KEYS), "left_semi"), cfg, cleaning_cfg, run_id)
    return run_id


def refresh_forecasts_job(spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 7, 1),
                          out_path: str | None = None, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Forecast what was received before ``cutoff`` (UTC), then again only the sessions that later lines touch.

    Returns the crossing days of all sessions, with those of the first run beside them.
    """
    store = ResultStore(spark, out_path or work_dir(spark, "refreshed_forecasts"))
    typed = typed_readings(spark, data_dir)
    first = refresh_forecasts(store, typed.where(F.col("received_at") < F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz")), cfg)
    second = refresh_forecasts(store, typed, cfg)
    levels = [*SESSION_KEYS, "level"]
    touched = store.of_run("inputs", second).select(*SESSION_KEYS, F.lit(True).alias("refreshed"))
    now = store.current("crossings")
    before = store.of_run("crossings", first).select(*levels, F.col("day").alias("previous_day"), F.col("date").alias("previous_date"))
    return round_doubles(now.join(touched, list(SESSION_KEYS), "left").join(before, levels, "left").select(
        *CROSSING_COLUMNS, F.coalesce("refreshed", F.lit(False)).alias("refreshed"), "previous_day", "previous_date"))


REFRESH_FORECASTS_SQL = f"""
WITH present AS ({SPOILAGE_FORECAST_SQL}),
earlier AS ({SPOILAGE_FORECAST_SQL.replace("FROM sensor_readings)", "FROM sensor_readings WHERE received_at < TIMESTAMP '2026-07-01')")}),
touched AS (SELECT DISTINCT store, session FROM sensor_readings WHERE received_at >= TIMESTAMP '2026-07-01')
SELECT p.*, t.store IS NOT NULL AS refreshed, e.day AS previous_day, e.date AS previous_date
FROM present p LEFT JOIN touched t USING (store, session) LEFT JOIN earlier e USING (store, session, level)"""


def trend_fit_residuals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each session's observed daily gas lies from its fitted exponential trend."""
    daily = daily_frame(spark, data_dir)
    return round_doubles(trend_ops.trend_residuals(daily, trend_ops.gas_trend_fit(daily)))


TREND_FIT_RESIDUALS_SQL = with_ctes(*TREND_CHAIN) + """
SELECT d.store, d.session, d.date, d.day_index, round(d.avg_gas, 6) AS avg_gas,
  round(CASE WHEN t.b IS NOT NULL THEN t.g0 * exp(t.b * d.day_index) END, 6) AS fitted_gas,
  round(d.avg_gas - CASE WHEN t.b IS NOT NULL THEN t.g0 * exp(t.b * d.day_index) END, 6) AS residual
FROM daily d LEFT JOIN trend t ON t.store = d.store AND t.session = d.session"""


def storage_condition_effects_job(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Per crop, whether gas grows faster in warmer or damper storage, each session counting once."""
    daily = materialize(daily_frame(spark, data_dir))
    means = (daily.groupBy(*SESSION_KEYS).agg(F.count("*").alias("rows"), F.avg("avg_temp").alias("temp"),
                                              F.avg("avg_hum").alias("hum")).where(F.col("rows") >= min_days))
    crops = load_table(spark, data_dir, "store_profiles").select("store", "crop")
    sessions = (means.join(trend_ops.gas_trend_fit(daily).select(*SESSION_KEYS, "b"), list(SESSION_KEYS))
                .join(crops, "store", "left"))

    def correlation(x: str) -> Column:
        varies = (F.min(x) < F.max(x)) & (F.min("b") < F.max("b"))
        return F.when(varies, F.corr("b", x)).alias(f"r_{x}")

    return round_doubles(sessions.groupBy("crop").agg(
        F.count("*").alias("sessions"), F.avg("b").alias("mean_b"), F.avg("temp").alias("mean_temp"),
        F.avg("hum").alias("mean_hum"), correlation("temp"), correlation("hum")))


STORAGE_CONDITION_EFFECTS_SQL = with_ctes(*TREND_CHAIN) + """,
means AS (
  SELECT store, session, avg(avg_temp) AS temp, avg(avg_hum) AS hum FROM daily
  GROUP BY store, session HAVING count(*) >= 3)
SELECT crop, count(*) AS sessions, round(avg(b), 6) AS mean_b, round(avg(temp), 6) AS mean_temp,
  round(avg(hum), 6) AS mean_hum,
  CASE WHEN min(temp) < max(temp) AND min(b) < max(b) THEN round(corr(b, temp), 6) END AS r_temp,
  CASE WHEN min(hum) < max(hum) AND min(b) < max(b) THEN round(corr(b, hum), 6) END AS r_hum
FROM means JOIN trend USING (store, session) LEFT JOIN store_profiles USING (store) GROUP BY crop"""
