"""Daily roll-ups of cleaned readings and the features the tree models train on.

All windows here run over one row per session and day, so a year-long session
contributes a few hundred rows to its window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropwatch.config import FEATURE_COLUMNS, ForecastConfig
from cropwatch.functions.risk import risk_class, risk_label

SESSION_KEYS = ("store", "session")
DAILY_COLUMNS = ("store", "session", "date", "day_index", "n", "avg_temp", "avg_hum", "avg_gas")


def daily_means(clean: DataFrame, keys=SESSION_KEYS) -> DataFrame:
    """One row per session and observed date: channel means, row count and day index.

    Rows without a time are left out; dates without rows stay absent.  The day
    index counts calendar days from the session's first date.
    """
    daily = (clean.where(F.col("ts").isNotNull())
             .groupBy(*keys, F.to_date("ts").alias("date"))
             .agg(F.count(F.lit(1)).alias("n"),
                  F.avg("temp").alias("avg_temp"), F.avg("hum").alias("avg_hum"),
                  F.avg("gas").alias("avg_gas")))
    first = F.min("date").over(Window.partitionBy(*keys))
    return daily.withColumn("day_index", F.datediff("date", first).cast("int")).select(*DAILY_COLUMNS)


def calendar_gaps(daily: DataFrame, keys=SESSION_KEYS) -> DataFrame:
    """Dates strictly inside each session's range that have no daily row."""
    span = daily.groupBy(*keys).agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    inside = (span.where(F.datediff("_last", "_first") > 1)
              .select(*keys, "_first",
                      F.explode(F.sequence(F.date_add("_first", 1), F.date_sub("_last", 1))).alias("date")))
    return (inside.join(daily.select(*keys, "date"), [*keys, "date"], "left_anti")
            .select(*keys, "date", F.datediff("date", "_first").cast("int").alias("day_index")))


def session_profile(raw_counts: DataFrame, clean: DataFrame, daily: DataFrame,
                    keys=SESSION_KEYS) -> DataFrame:
    """Raw and clean sizes, date range and day count of every session of the raw input.

    ``raw_counts`` holds ``keys`` and ``raw_rows``.
    """
    clean_counts = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("clean_rows"))
    day_stats = daily.groupBy(*keys).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"), F.max("day_index").alias("max_day_index"))
    return (raw_counts.join(clean_counts, list(keys), "left").join(day_stats, list(keys), "left")
            .select(*keys, F.col("raw_rows").cast("long"),
                    F.coalesce("clean_rows", F.lit(0)).cast("long").alias("clean_rows"),
                    "first_date", "last_date",
                    F.coalesce("days", F.lit(0)).cast("long").alias("days"),
                    F.col("max_day_index").cast("int")))


def daily_features(daily: DataFrame, keys=SESSION_KEYS) -> DataFrame:
    """The nine model features and the label of every daily row.

    Lags, the rolling mean and deviation of the up to three previous rows and the
    day-on-day changes count rows, not calendar days.  A missing feature then takes
    the nearest value to its left in the order day_index, lag1, ..., d_hum.  Note
    that ``lag1 + d_gas`` equals the label on every row but the first, so scores on
    these features do not measure forecasting skill.
    """
    w = Window.partitionBy(*keys).orderBy("day_index")
    prev3 = w.rowsBetween(-3, -1)
    g = F.col("avg_gas")
    raw = {
        "day_index": F.col("day_index").cast("double"),
        "lag1": F.lag(g, 1).over(w),
        "lag2": F.lag(g, 2).over(w),
        "lag3": F.lag(g, 3).over(w),
        "roll3_mean": F.avg(g).over(prev3),
        "roll3_std": F.coalesce(F.stddev_samp(g).over(prev3), F.lit(0.0)),
        "d_gas": F.coalesce(g - F.lag(g, 1).over(w), F.lit(0.0)),
        "d_temp": F.coalesce(F.col("avg_temp") - F.lag("avg_temp", 1).over(w), F.lit(0.0)),
        "d_hum": F.coalesce(F.col("avg_hum") - F.lag("avg_hum", 1).over(w), F.lit(0.0)),
    }
    staged = daily.select(*keys, F.col("day_index").alias("_day"), g.alias("label"),
                          *[expr.alias(f"_{name}") for name, expr in raw.items()])
    filled = []
    for i, name in enumerate(FEATURE_COLUMNS):
        left = [F.col(f"_{FEATURE_COLUMNS[j]}") for j in range(i, -1, -1)]
        right = [F.col(f"_{FEATURE_COLUMNS[j]}") for j in range(i + 1, len(FEATURE_COLUMNS))]
        filled.append(F.coalesce(*left, *right).alias(name))
    return staged.select(*keys, F.col("_day").alias("day_index"), *filled[1:], "label")


def ml_eligible_sessions(features: DataFrame, min_rows: int = 3, keys=SESSION_KEYS) -> DataFrame:
    """Sessions with feature rows; ``eligible`` when they have at least ``min_rows`` days."""
    return (features.groupBy(*keys).agg(F.count(F.lit(1)).alias("days"))
            .withColumn("eligible", F.col("days") >= F.lit(min_rows)))


def daily_risk_classes(daily: DataFrame, cfg: ForecastConfig = ForecastConfig(),
                       keys=SESSION_KEYS) -> DataFrame:
    """Safe, Warning or Critical for every daily row from its mean gas."""
    cls = risk_class(F.col("avg_gas"), cfg.warning, cfg.critical)
    return daily.select(*keys, "date", "day_index", "avg_gas", cls.alias("risk_class"),
                        risk_label(cls).alias("label"))
