"""Typing, ingest and raw-quality reports of uploaded sensor lines.

One row of ``sensor_readings`` is one line of an uploaded CSV.  A storage session is
one ``(store, session)`` pair.  A line loaded twice is an exact copy, so
``(source_file, seq)`` identifies a line.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropwatch.config import CHANNELS, DEFAULT_LIMITS
from cropwatch.functions.timeparse import nan_to_null, with_reading_time, with_times_by_order

SESSION_KEYS = ("store", "session")
LINE_KEYS = ("source_file", "seq")

TYPED_COLUMNS = ("store", "session", "source_file", "seq", "ts", "temp", "hum", "gas",
                 "received_at")


def type_readings(raw: DataFrame) -> DataFrame:
    """Parse ``ts_raw`` into ``ts`` and turn NaN channel values into NULL.

    Every line is kept, repeated and unparseable ones included; out-of-range values
    stay for the cleaning chain to judge.
    """
    return with_reading_time(raw).select(
        "store", "session", "source_file", "seq", "ts",
        *[nan_to_null(F.col(c)).alias(c) for c in CHANNELS],
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
    )


def upload_date_orders(raw: DataFrame) -> DataFrame:
    """Which date order each uploaded file writes its reading times in, from the votes of all its lines.

    A line such as 04-07-2026 names two dates.  It votes for the one nearer to the time at which it
    was received, so a few lines past the 12th of a month are not needed to tell.  ``misdated`` counts
    the lines of month-first files that reading line by line puts on another date.
    """
    times = (with_times_by_order(raw.select(*LINE_KEYS, "ts_raw", "received_at")).dropDuplicates(list(LINE_KEYS))
             .select("source_file", "times.*", F.col("received_at").cast("timestamp_ntz").alias("_at")))
    day, month = F.col("day_first"), F.col("month_first")

    def distance(time: Column) -> Column:
        return F.abs(F.timestamp_diff("MICROSECOND", time, F.col("_at")))

    def votes(own: Column, other: Column) -> Column:
        return F.count_if(own.isNotNull() & (other.isNull() | F.coalesce(distance(own) < distance(other), F.lit(False))))

    files = times.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), votes(day, month).alias("day_votes"), votes(month, day).alias("month_votes"),
        F.count("year_first").alias("year_first"),
        F.count_if(F.coalesce("day_first", "month_first", "year_first").isNull()).alias("unread"),
        F.count_if(F.to_date(day) != F.to_date(month)).alias("_two_dates"))
    order = (F.when(F.col("unread") == F.col("lines"), F.lit(None))
             .when(F.col("year_first") > F.col("day_votes") + F.col("month_votes"), "year-first")
             .when(F.col("month_votes") > F.col("day_votes"), "month-first").otherwise("day-first"))
    return (files.withColumn("date_order", order)
            .withColumn("misdated", F.when(F.col("date_order") == "month-first", F.col("_two_dates")).otherwise(0))
            .drop("_two_dates"))


def type_readings_by_file(raw: DataFrame, orders: DataFrame) -> DataFrame:
    """Typed readings, each file read in its ``date_order``; lines that it doesn't fit take the first order that does."""
    t = F.col("times")
    usual = F.coalesce(t["day_first"], t["month_first"], t["year_first"])
    ts = F.when(F.col("date_order") == "month-first", F.coalesce(t["month_first"], usual)).otherwise(usual)
    rows = with_times_by_order(raw).join(orders.select("source_file", "date_order"), "source_file", "left")
    return rows.select("store", "session", "source_file", "seq", ts.alias("ts"),
                       *[nan_to_null(F.col(c)).alias(c) for c in CHANNELS],
                       F.col("received_at").cast("timestamp_ntz").alias("received_at"))


def write_typed_readings(typed: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write typed readings as Parquet partitioned by store and session.

    The data is clustered by session, file and blocks of a million lines, so each
    task writes few files and no task writes a whole long session; rows are sorted
    by line so Parquet statistics can skip row groups by file.  The default refuses
    to write over an existing folder; ``append`` adds to one.
    """
    (typed.repartition(*SESSION_KEYS, "source_file", F.floor(F.col("seq") / F.lit(1_000_000)))
     .sortWithinPartitions(*SESSION_KEYS, *LINE_KEYS)
     .write.mode(mode)
     .partitionBy(*SESSION_KEYS)
     .parquet(path))


def unparsed_time_counts(typed: DataFrame) -> DataFrame:
    """Per session, how many lines have no parseable time."""
    return typed.groupBy(*SESSION_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ts").isNull()).alias("bad_ts"),
    )


def _out_of_range(c: str, limits: dict[str, tuple[float, float]]) -> F.Column:
    lo, hi = limits[c]
    v = F.col(c)
    return (~F.isnan(v)) & ((v < F.lit(lo)) | (v > F.lit(hi)))


def reading_quality_report(raw: DataFrame,
                           limits: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Per session, defect counts of raw lines before any cleaning.

    ``repeated_rows`` is rows minus distinct lines; it comes from a per-line count
    that is pre-aggregated on the map side, so a hot session is never gathered into
    one task.
    """
    limits = limits or DEFAULT_LIMITS
    ts = F.col("ts")
    per_line = with_reading_time(raw).groupBy(*SESSION_KEYS, *LINE_KEYS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(ts.isNull()).alias("bad_ts"),
        *[F.count_if(F.col(c).isNull() | F.isnan(F.col(c))).alias(f"missing_{c}") for c in CHANNELS],
        *[F.count_if(F.coalesce(_out_of_range(c, limits), F.lit(False))).alias(f"out_of_range_{c}")
          for c in CHANNELS],
    )
    return per_line.groupBy(*SESSION_KEYS).agg(
        F.sum("copies").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum("bad_ts").alias("bad_ts"),
        *[F.sum(f"missing_{c}").alias(f"missing_{c}") for c in CHANNELS],
        *[F.sum(f"out_of_range_{c}").alias(f"out_of_range_{c}") for c in CHANNELS],
    )


def distinct_lines(typed: DataFrame) -> DataFrame:
    """One row per ``(source_file, seq)``; copies of a line are identical."""
    return typed.dropDuplicates(list(LINE_KEYS))


def late_arrivals_report(raw: DataFrame, allowance_seconds: float = 3600.0) -> DataFrame:
    """Per session, how late lines reach the store compared with their reading time."""
    lines = distinct_lines(with_reading_time(raw).select(
        *SESSION_KEYS, *LINE_KEYS, "ts", F.col("received_at").cast("timestamp_ntz").alias("received_at"),
    )).where(F.col("ts").isNotNull())
    # Both times have no zone; the difference is taken without any zone conversion.
    lateness = F.expr("cast(cast(received_at - ts as interval second) as decimal(18, 6))").cast("double")
    return (lines.withColumn("lateness_s", lateness)
            .groupBy(*SESSION_KEYS)
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("lateness_s") > F.lit(float(allowance_seconds))).alias("late_lines"),
                 F.max("lateness_s").alias("max_lateness_s"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def store_activity_summary(profiles: DataFrame, raw: DataFrame) -> DataFrame:
    """Per facility, its sessions, distinct lines and reading-time span.

    Facilities without readings keep a row with zero counts.  The line-level
    de-duplication is a shuffle on ``(source_file, seq)``, which spreads a hot session
    over many tasks; the per-store aggregate that follows is pre-aggregated.
    """
    lines = (with_reading_time(raw).select("store", "session", *LINE_KEYS, "ts")
             .dropDuplicates(["store", *LINE_KEYS]))
    per_session = lines.groupBy("store", "session").agg(
        F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))
    per_store = per_session.groupBy("store").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("readings").alias("readings"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    return (profiles.select("store", "crop", "critical_ppm")
            .join(per_store, "store", "left")
            .select("store", "crop", "critical_ppm",
                    F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
                    F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
                    "first_ts", "last_ts"))


def file_stem(path: F.Column) -> F.Column:
    """Base name of a path (after the last '/' or backslash) without its last extension."""
    base = F.regexp_extract(path, r"([^/\\]*)$", 1)
    return F.regexp_replace(base, r"^(.*[^.].*)\.[^.]*$", "$1")


def default_session_names(raw: DataFrame, run_time: datetime) -> DataFrame:
    """Default run name of every uploaded file: ``<stem>_HHmmss`` for the run time.

    A file with an empty stem gets ``Session_yyyyMMdd_HHmmss`` instead.
    """
    files = raw.select("source_file").distinct()
    clock = run_time.strftime("%H%M%S")
    stamp = run_time.strftime("%Y%m%d_%H%M%S")
    stem = file_stem(F.col("source_file"))
    return files.select(
        "source_file", stem.alias("stem"),
        F.when(stem == "", F.lit(f"Session_{stamp}"))
         .otherwise(F.concat(stem, F.lit(f"_{clock}"))).alias("default_name"))
