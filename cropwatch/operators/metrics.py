"""Error metrics, confusion matrices and the cross-store model leaderboard.

Metrics group by ``(store, session, model, eval_type)`` with ``e = y - y_hat``; each
is a plain aggregate, so Spark combines partial results before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropwatch.config import EvaluationConfig
from cropwatch.functions.risk import composite_score, risk_class

SESSION_KEYS = ("store", "session")
GROUP_KEYS = ("store", "session", "model", "eval_type")
METRIC_COLUMNS = ("n", "mae", "rmse", "r2", "reg_acc", "mape", "cls_acc")
EVAL_ORDER = {"loo": 0, "train": 1}


def latest_saves(saves: DataFrame, keys=SESSION_KEYS) -> DataFrame:
    """The latest save row of every session; copies of a retried save count once."""
    latest = saves.groupBy(*keys).agg(F.max_by(F.struct(*saves.columns), "saved_at").alias("_s"))
    return latest.select("_s.*")


def current_predictions(saves: DataFrame, predictions: DataFrame, keys=SESSION_KEYS) -> DataFrame:
    """Distinct prediction rows of each session's latest save."""
    latest = saves.groupBy(*keys).agg(F.max("saved_at").alias("saved_at"))
    return predictions.join(latest, [*keys, "saved_at"], "left_semi").distinct()


def scored_rows(predictions: DataFrame) -> DataFrame:
    """Rows that can be scored: a present, non-NaN prediction."""
    y_hat = F.col("y_hat")
    return predictions.where(y_hat.isNotNull() & ~F.isnan(y_hat))


def prediction_metrics(rows: DataFrame, group_keys=GROUP_KEYS,
                       cfg: EvaluationConfig = EvaluationConfig()) -> DataFrame:
    """n, MAE, RMSE, R2, tolerance accuracy, MAPE and risk-class accuracy per group.

    R2 is ``1 - SSE/SST``; for a constant actual it is 1 when every error is 0 and 0
    otherwise, and NULL with fewer than two rows.  MAPE skips zero actuals and is NULL
    when none remain.
    """
    y, y_hat = F.col("y"), F.col("y_hat")
    e = y - y_hat
    tol = F.greatest(F.abs(y) * F.lit(cfg.tolerance_pct / 100.0), F.lit(cfg.min_tolerance))
    same_class = (risk_class(y, cfg.warning, cfg.critical)
                  == risk_class(y_hat, cfg.warning, cfg.critical))
    agg = rows.groupBy(*group_keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("_sse"),
        F.var_pop(y).alias("_var"),
        F.min(y).alias("_ymin"), F.max(y).alias("_ymax"),
        F.max(F.abs(e)).alias("_emax"),
        (F.lit(100.0) * F.avg(F.when(F.abs(e) <= tol, 1.0).otherwise(0.0))).alias("reg_acc"),
        (F.lit(100.0) * F.avg(F.when(y != 0, F.abs(e / y)))).alias("mape"),
        (F.lit(100.0) * F.avg(F.when(same_class, 1.0).otherwise(0.0))).alias("cls_acc"),
    )
    r2 = (F.when(F.col("n") < 2, F.lit(None).cast("double"))
          .when(F.col("_ymin") == F.col("_ymax"), F.when(F.col("_emax") == 0, 1.0).otherwise(0.0))
          .otherwise(F.lit(1.0) - F.col("_sse") / (F.col("_var") * F.col("n"))))
    return agg.select(*group_keys, "n", "mae", "rmse", r2.alias("r2"), "reg_acc", "mape", "cls_acc")


def confusion_matrix(rows: DataFrame, group_keys=GROUP_KEYS,
                     cfg: EvaluationConfig = EvaluationConfig()) -> DataFrame:
    """Nine cells per group: rows by actual and predicted risk class, zeros included."""
    t = risk_class(F.col("y"), cfg.warning, cfg.critical)
    p = risk_class(F.col("y_hat"), cfg.warning, cfg.critical)
    aggs, cells = [], []
    for i in range(3):
        for j in range(3):
            aggs.append(F.count_if((t == i) & (p == j)).alias(f"_c{i}{j}"))
            cells.append(F.struct(F.lit(i).alias("true_class"), F.lit(j).alias("pred_class"),
                                  F.col(f"_c{i}{j}").alias("n")))
    return rows.groupBy(*group_keys).agg(*aggs).select(*group_keys, F.inline(F.array(*cells)))


def confusion_row_percent(confusion: DataFrame, group_keys=GROUP_KEYS) -> DataFrame:
    """Each cell as a percentage of its true-class row; 0 when the row is empty."""
    row_total = F.sum("n").over(Window.partitionBy(*group_keys, "true_class"))
    return confusion.withColumn(
        "pct", F.when(row_total > 0, F.lit(100.0) * F.col("n") / row_total).otherwise(F.lit(0.0)))


def prediction_range(rows: DataFrame, pad: float = 5.0, group_keys=GROUP_KEYS) -> DataFrame:
    """Padded joint range of actual and predicted values per group."""
    return rows.groupBy(*group_keys).agg(
        (F.min(F.least("y", "y_hat")) - F.lit(pad)).alias("lo"),
        (F.max(F.greatest("y", "y_hat")) + F.lit(pad)).alias("hi"))


def actual_vs_predicted(current: DataFrame, group_keys=GROUP_KEYS) -> DataFrame:
    """Actual and predicted value by day with a gap-free 0-based position per group."""
    w = Window.partitionBy(*group_keys).orderBy("day_index")
    y_hat = F.col("y_hat")
    return current.select(
        *group_keys, (F.row_number().over(w) - 1).cast("int").alias("position"), "day_index", "y",
        F.when(~F.isnan(y_hat), y_hat).alias("y_hat"))


def preferred_metrics(metrics: DataFrame, keys=SESSION_KEYS) -> DataFrame:
    """Per session and model: the leave-one-out row when present, else the training row."""
    priority = F.when(F.col("eval_type") == "loo", 0).when(F.col("eval_type") == "train", 1).otherwise(2)
    cols = ["eval_type", *METRIC_COLUMNS]
    return (metrics.where(F.col("eval_type").isin("loo", "train"))
            .groupBy(*keys, "model")
            .agg(F.min_by(F.struct(*cols), priority).alias("_m"))
            .select(*keys, "model", *[F.col(f"_m.{c}").alias(c) for c in cols]))


def leaderboard(preferred: DataFrame, keys=SESSION_KEYS) -> DataFrame:
    """Rounded metrics, composite score and 1-based rank of every session model.

    The score uses unrounded metrics; ranking is by the rounded score, ties by key.
    The rank is computed without a single-partition window: rounded scores lie in
    [0, 1] at four places, so there are at most 10,001 distinct values.  Rows are
    counted per score value, a running sum over that bounded table gives each
    value's first rank, and ties are numbered by a window per score value.
    """
    score = composite_score(F.col("r2"), F.col("cls_acc"), F.col("reg_acc"), F.col("mae"))
    board = preferred.select(
        *keys, "model", "eval_type",
        F.round("mae", 3).alias("mae"), F.round("rmse", 3).alias("rmse"), F.round("r2", 4).alias("r2"),
        F.round("reg_acc", 2).alias("reg_acc"), F.round("cls_acc", 2).alias("cls_acc"),
        F.round("mape", 2).alias("mape"), F.round(score, 4).alias("score"))
    per_score = board.groupBy("score").agg(F.count(F.lit(1)).alias("_k"))
    before = Window.orderBy(F.col("score").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_score.withColumn("_off", F.coalesce(F.sum("_k").over(before), F.lit(0))).drop("_k")
    within = Window.partitionBy("score").orderBy(*keys, "model")
    return (board.join(F.broadcast(offsets), board["score"].eqNullSafe(offsets["score"]))
            .drop(offsets["score"])
            .withColumn("rank", (F.col("_off") + F.row_number().over(within)).cast("int"))
            .drop("_off"))


def top_models(board: DataFrame, k: int = 3) -> DataFrame:
    """Leaderboard rows with rank at most ``k``."""
    return board.where(F.col("rank") <= k).select("store", "session", "model", "eval_type", "score", "rank")


def leaderboard_normalised(board: DataFrame, keys=SESSION_KEYS) -> DataFrame:
    """Metrics min-max scaled over all entries; MAE inverted so lower error scores higher.

    The minima and maxima are one aggregate row, joined on a constant key.
    """
    cols = ("r2", "cls_acc", "reg_acc", "mae", "score")
    stats = board.agg(*[F.min(c).alias(f"_lo_{c}") for c in cols],
                      *[F.max(c).alias(f"_hi_{c}") for c in cols]).withColumn("_one", F.lit(1))

    def scaled(c: str) -> F.Column:
        return (F.col(c) - F.col(f"_lo_{c}")) / (F.col(f"_hi_{c}") - F.col(f"_lo_{c}") + F.lit(1e-9))

    return (board.withColumn("_one", F.lit(1)).join(F.broadcast(stats), "_one")
            .select(*keys, "model", scaled("r2").alias("n_r2"), scaled("cls_acc").alias("n_cls_acc"),
                    scaled("reg_acc").alias("n_reg_acc"), (F.lit(1.0) - scaled("mae")).alias("n_mae"),
                    scaled("score").alias("n_score")))
