"""Reading jobs: ingest, ordering, cleaning steps, daily roll-ups and raw reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropwatch.config import CleaningConfig
from cropwatch.operators import cleaning, daily as daily_ops
from cropwatch.operators.ordering import order_readings
from cropwatch.plans.sql_parts import (
    CLEAN_CHAIN, DAILY_CHAIN, FILLED, FORWARD_FILL, HARD, IQR, ORDERED, PARSED_TS, QUARTILES,
    SPIKE, SPIKE_INPUT, TIME_TEXT, TYPED, rounded, with_ctes,
)
from cropwatch.runtime import round_doubles, work_dir
from cropwatch.sources import sensor
from cropwatch.sources.tables import SENSOR_READINGS, load_table

SESSION_KEYS = ("store", "session")


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor.type_readings(load_table(spark, data_dir, "sensor_readings"))


def ordered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_readings(typed_readings(spark, data_dir))


def clean_readings_frame(spark: SparkSession, data_dir: str,
                         cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    typed = typed_readings(spark, data_dir)
    return cleaning.clean_readings(order_readings(typed), cfg, typed=typed)


def cleaning_stages_frame(spark: SparkSession, data_dir: str, cfg: CleaningConfig = CleaningConfig(),
                          through: str = "fill") -> DataFrame:
    """Every cleaning step with its flags; quartiles come from the unordered rows."""
    typed = typed_readings(spark, data_dir)
    return cleaning.cleaning_stages(order_readings(typed), cfg, through=through, typed=typed)


def daily_frame(spark: SparkSession, data_dir: str, cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    typed = typed_readings(spark, data_dir)
    values = order_readings(typed).drop("source_file", "seq", "received_at")
    return daily_ops.daily_means(cleaning.drop_incomplete(cleaning.cleaning_stages(values, cfg, typed=typed)))


# ---------------------------------------------------------------- ingest


def ingest_sensor_readings_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Type the uploaded lines with the fixed schema and write them partitioned by session.

    Returns the written table.  The per-session count of unparsed times is written
    beside it as ``<out>/_unparsed``.
    """
    out_path = out_path or work_dir(spark, "typed_readings")
    typed = typed_readings(spark, data_dir)
    sensor.write_typed_readings(typed, f"{out_path}/readings")
    written = spark.read.schema(typed.schema).parquet(f"{out_path}/readings")
    (sensor.unparsed_time_counts(written).coalesce(1)
     .write.mode("errorifexists").parquet(f"{out_path}/_unparsed"))
    return round_doubles(written.select(*sensor.TYPED_COLUMNS))


INGEST_SENSOR_READINGS_SQL = with_ctes(TYPED) + """
SELECT store, session, source_file, seq, ts, round(temp, 6) AS temp, round(hum, 6) AS hum,
  round(gas, 6) AS gas, received_at FROM typed"""


def repair_upload_dates_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Find the date order of every uploaded file and write all typed readings on the dates it means.

    The readings go to ``<out>/readings``; the votes behind each file's order, returned here, to ``<out>/orders``.
    """
    out_path = out_path or work_dir(spark, "repaired_readings")
    raw = load_table(spark, data_dir, "sensor_readings")
    found = sensor.upload_date_orders(raw)
    found.write.parquet(f"{out_path}/orders")
    orders = spark.read.schema(found.schema).parquet(f"{out_path}/orders")
    sensor.write_typed_readings(sensor.type_readings_by_file(raw, orders), f"{out_path}/readings")
    return orders


REPAIR_UPLOAD_DATES_SQL = f"""
WITH lines AS (
  SELECT DISTINCT source_file, seq, received_at,
    try_strptime({TIME_TEXT}, ['%d-%m-%Y %H:%M:%S', '%d-%m-%Y %H:%M']) AS d,
    try_strptime({TIME_TEXT}, ['%m-%d-%Y %H:%M:%S', '%m-%d-%Y %H:%M']) AS m,
    try_strptime({TIME_TEXT}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS y
  FROM sensor_readings),
votes AS (
  SELECT source_file, count(*) AS lines,
    count_if(d IS NOT NULL AND (m IS NULL OR abs(epoch_us(d) - epoch_us(received_at)) < abs(epoch_us(m) - epoch_us(received_at)))) AS day_votes,
    count_if(m IS NOT NULL AND (d IS NULL OR abs(epoch_us(m) - epoch_us(received_at)) < abs(epoch_us(d) - epoch_us(received_at)))) AS month_votes,
    count(y) AS year_first, count_if(coalesce(d, m, y) IS NULL) AS unread,
    count(*) FILTER (WHERE CAST(d AS DATE) <> CAST(m AS DATE)) AS two_dates
  FROM lines GROUP BY source_file),
orders AS (
  SELECT *, CASE WHEN unread = lines THEN NULL WHEN year_first > day_votes + month_votes THEN 'year-first'
                 WHEN month_votes > day_votes THEN 'month-first' ELSE 'day-first' END AS date_order
  FROM votes)
SELECT source_file, lines, day_votes, month_votes, year_first, unread, date_order,
  CASE WHEN date_order = 'month-first' THEN two_dates ELSE 0 END AS misdated
FROM orders"""


def order_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings in session order with their 0-based position ``pos``."""
    return round_doubles(ordered_readings(spark, data_dir).select(
        "store", "session", "pos", "source_file", "seq", "ts", "temp", "hum", "gas"))


ORDER_READINGS_SQL = with_ctes(TYPED, ORDERED) + """
SELECT store, session, pos, source_file, seq, ts, round(temp, 6) AS temp, round(hum, 6) AS hum,
  round(gas, 6) AS gas FROM ordered"""


# ---------------------------------------------------------------- cleaning steps


def hard_limit_mask_job(spark: SparkSession, data_dir: str,
                        cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Readings with out-of-range values nulled and the per-channel hard flags."""
    out = cleaning.hard_limit_mask(ordered_readings(spark, data_dir), cfg.limits)
    return round_doubles(out.select("store", "session", "pos", "ts", "temp", "hum", "gas",
                                    "hard_temp", "hard_hum", "hard_gas"))


HARD_LIMIT_MASK_SQL = with_ctes(TYPED, ORDERED, HARD) + """
SELECT store, session, pos, ts, round(temp, 6) AS temp, round(hum, 6) AS hum, round(gas, 6) AS gas,
  hard_temp, hard_hum, hard_gas FROM hard"""


def iqr_outlier_mask_job(spark: SparkSession, data_dir: str,
                         cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Hard-masked readings with values outside the session's interquartile fence nulled."""
    hard = cleaning.hard_limit_mask(ordered_readings(spark, data_dir), cfg.limits)
    q = cleaning.session_quartiles(hard, SESSION_KEYS, cfg.exact_quartiles)
    out = cleaning.iqr_outlier_mask(hard, q, cfg.iqr_fence)
    return round_doubles(out.select("store", "session", "pos", "ts", "temp", "hum", "gas",
                                    "iqr_temp", "iqr_hum", "iqr_gas"))


IQR_OUTLIER_MASK_SQL = with_ctes(TYPED, ORDERED, HARD, QUARTILES, IQR) + """
SELECT store, session, pos, ts, round(temp, 6) AS temp, round(hum, 6) AS hum, round(gas, 6) AS gas,
  iqr_temp, iqr_hum, iqr_gas FROM iqr"""


def neighbour_spike_mask_job(spark: SparkSession, data_dir: str,
                             cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Fenced readings with single-row spikes nulled and the spike flags."""
    out = cleaning_stages_frame(spark, data_dir, cfg, through="spike")
    return round_doubles(out.select("store", "session", "pos", "ts", "temp", "hum", "gas",
                                    "spike_temp", "spike_hum", "spike_gas"))


NEIGHBOUR_SPIKE_MASK_SQL = with_ctes(TYPED, ORDERED, HARD, QUARTILES, IQR, SPIKE_INPUT, SPIKE) + """
SELECT store, session, pos, ts, round(temp, 6) AS temp, round(hum, 6) AS hum, round(gas, 6) AS gas,
  spike_temp, spike_hum, spike_gas FROM spk"""


def gap_fill_readings_job(spark: SparkSession, data_dir: str,
                          cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Masked readings with short gaps filled from the nearest rows, nothing dropped."""
    out = cleaning_stages_frame(spark, data_dir, cfg, through="fill")
    return round_doubles(out.select("store", "session", "pos", "ts", "temp", "hum", "gas"))


GAP_FILL_READINGS_SQL = with_ctes(*CLEAN_CHAIN[:-1]) + """
SELECT store, session, pos, ts, round(temp, 6) AS temp, round(hum, 6) AS hum, round(gas, 6) AS gas
FROM filled"""


def clean_readings_job(spark: SparkSession, data_dir: str, out_path: str | None = None,
                       cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Run the whole cleaning chain; write cleaned readings and removal counts.

    The staged frame is computed once: cleaned rows go to ``<out>/clean``
    partitioned by store and session, counts to ``<out>/removal_counts``.  The
    returned frame reads the written cleaned table.
    """
    out_path = out_path or work_dir(spark, "clean_readings")
    stages = cleaning_stages_frame(spark, data_dir, cfg).persist()
    try:
        clean = cleaning.drop_incomplete(stages).select(*cleaning.CLEAN_COLUMNS)
        (clean.write.mode("errorifexists")
         .partitionBy(*SESSION_KEYS).parquet(f"{out_path}/clean"))
        cleaning.removal_counts(stages).write.mode("errorifexists").parquet(f"{out_path}/removal_counts")
    finally:
        stages.unpersist()
    written = spark.read.schema(clean.schema).parquet(f"{out_path}/clean")
    return round_doubles(written.select(*cleaning.CLEAN_COLUMNS))


CLEAN_READINGS_SQL = with_ctes(*CLEAN_CHAIN) + """
SELECT store, session, pos, source_file, seq, ts, round(temp, 6) AS temp, round(hum, 6) AS hum,
  round(gas, 6) AS gas FROM clean"""


def removal_counts_job(spark: SparkSession, data_dir: str,
                       cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Per session, channel and rule, the cells the cleaning chain removed."""
    return cleaning.removal_counts(cleaning_stages_frame(spark, data_dir, cfg))


REMOVAL_COUNTS_SQL = with_ctes(*CLEAN_CHAIN[:7]) + """
SELECT store, session, split_part(cr, '_', 1) AS channel, split_part(cr, '_', 2) AS rule, n FROM (
  SELECT store, session,
    count_if(hard_temp) AS temp_hard, count_if(iqr_temp) AS temp_iqr, count_if(spike_temp) AS temp_neighbour,
    count_if(hard_hum) AS hum_hard, count_if(iqr_hum) AS hum_iqr, count_if(spike_hum) AS hum_neighbour,
    count_if(hard_gas) AS gas_hard, count_if(iqr_gas) AS gas_iqr, count_if(spike_gas) AS gas_neighbour
  FROM spk GROUP BY store, session)
UNPIVOT (n FOR cr IN (temp_hard, temp_iqr, temp_neighbour, hum_hard, hum_iqr, hum_neighbour,
                      gas_hard, gas_iqr, gas_neighbour))"""


def approx_session_quartiles_job(spark: SparkSession, data_dir: str,
                                 cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Approximate per-session quartiles and median of each hard-masked channel."""
    hard = cleaning.hard_limit_mask(ordered_readings(spark, data_dir), cfg.limits)
    return cleaning.approx_session_quartiles(hard)


# ---------------------------------------------------------------- daily roll-ups


def daily_means_job(spark: SparkSession, data_dir: str, cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """One row per session and observed date of the cleaned readings."""
    return round_doubles(daily_frame(spark, data_dir, cfg))


DAILY_MEANS_SQL = with_ctes(*DAILY_CHAIN) + """
SELECT store, session, date, day_index, n, round(avg_temp, 6) AS avg_temp, round(avg_hum, 6) AS avg_hum,
  round(avg_gas, 6) AS avg_gas FROM daily"""


def calendar_gaps_job(spark: SparkSession, data_dir: str, cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Calendar days missing inside each session's observed date range."""
    return daily_ops.calendar_gaps(daily_frame(spark, data_dir, cfg))


CALENDAR_GAPS_SQL = with_ctes(*DAILY_CHAIN) + """
SELECT s.store, s.session, CAST(d AS DATE) AS date, CAST(CAST(d AS DATE) - s.first AS INTEGER) AS day_index
FROM (SELECT store, session, min(date) AS first, max(date) AS last FROM daily GROUP BY store, session) s,
     LATERAL unnest(generate_series(CAST(s.first AS TIMESTAMP) + INTERVAL 1 DAY,
                                    CAST(s.last AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS t(d)
WHERE NOT EXISTS (SELECT 1 FROM daily x WHERE x.store = s.store AND x.session = s.session
                  AND x.date = CAST(d AS DATE))"""


def session_profile_job(spark: SparkSession, data_dir: str, cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Raw and clean sizes, date range and day count of every session's cleaning run."""
    raw = load_table(spark, data_dir, "sensor_readings")
    raw_counts = raw.groupBy(*SESSION_KEYS).agg(F.count(F.lit(1)).alias("raw_rows"))
    clean = clean_readings_frame(spark, data_dir, cfg)
    return daily_ops.session_profile(raw_counts, clean, daily_ops.daily_means(clean))


SESSION_PROFILE_SQL = with_ctes(*DAILY_CHAIN) + """
SELECT r.store, r.session, r.raw_rows, coalesce(c.clean_rows, 0) AS clean_rows,
  d.first_date, d.last_date, coalesce(d.days, 0) AS days, d.max_day_index
FROM (SELECT store, session, count(*) AS raw_rows FROM sensor_readings GROUP BY ALL) r
LEFT JOIN (SELECT store, session, count(*) AS clean_rows FROM clean GROUP BY ALL) c USING (store, session)
LEFT JOIN (SELECT store, session, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
             max(day_index) AS max_day_index FROM daily GROUP BY ALL) d USING (store, session)"""


# ---------------------------------------------------------------- raw reports


def reading_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, defect counts of the raw lines before cleaning."""
    return sensor.reading_quality_report(load_table(spark, data_dir, "sensor_readings"))


READING_QUALITY_REPORT_SQL = f"""
SELECT store, session, count(*) AS rows,
  count(*) - count(DISTINCT (source_file, seq)) AS repeated_rows,
  count_if({PARSED_TS} IS NULL) AS bad_ts,
  count_if(temp IS NULL OR (NOT isfinite(temp) AND NOT isinf(temp))) AS missing_temp,
  count_if(hum IS NULL OR (NOT isfinite(hum) AND NOT isinf(hum))) AS missing_hum,
  count_if(gas IS NULL OR (NOT isfinite(gas) AND NOT isinf(gas))) AS missing_gas,
  count_if(NOT (NOT isfinite(temp) AND NOT isinf(temp)) AND (temp < 0 OR temp > 50)) AS out_of_range_temp,
  count_if(NOT (NOT isfinite(hum) AND NOT isinf(hum)) AND (hum < 0 OR hum > 100)) AS out_of_range_hum,
  count_if(NOT (NOT isfinite(gas) AND NOT isinf(gas)) AND (gas < 0 OR gas > 999)) AS out_of_range_gas
FROM sensor_readings GROUP BY store, session"""


def late_arrivals_report_job(spark: SparkSession, data_dir: str, allowance_seconds: float = 3600.0) -> DataFrame:
    """Per session, how late distinct lines reached the store after their reading time."""
    return round_doubles(sensor.late_arrivals_report(load_table(spark, data_dir, "sensor_readings"),
                                                     allowance_seconds))


LATE_ARRIVALS_REPORT_SQL = f"""
SELECT store, session, count(*) AS lines,
  count_if(lateness > 3600) AS late_lines, round(max(lateness), 6) AS max_lateness_s,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT store, session, source_file, seq, ts,
        epoch_us(received_at) / 1e6 - epoch_us(ts) / 1e6 AS lateness
      FROM (SELECT *, {PARSED_TS} AS ts FROM sensor_readings))
WHERE ts IS NOT NULL GROUP BY store, session"""


def store_activity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per storage facility: sessions, distinct lines and time span, idle facilities too."""
    return round_doubles(sensor.store_activity_summary(load_table(spark, data_dir, "store_profiles"),
                                                       load_table(spark, data_dir, "sensor_readings")))


STORE_ACTIVITY_SUMMARY_SQL = f"""
SELECT p.store, p.crop, round(p.critical_ppm, 6) AS critical_ppm,
  coalesce(a.sessions, 0) AS sessions, coalesce(a.readings, 0) AS readings, a.first_ts, a.last_ts
FROM store_profiles p LEFT JOIN (
  SELECT store, count(DISTINCT session) AS sessions, count(DISTINCT (source_file, seq)) AS readings,
    min(ts) AS first_ts, max(ts) AS last_ts
  FROM (SELECT *, {PARSED_TS} AS ts FROM sensor_readings) GROUP BY store) a USING (store)"""

# Run time used by the default-name report when none is given.
DEFAULT_RUN_TIME = datetime(2026, 6, 1, 14, 5, 9)


def default_session_names_job(spark: SparkSession, data_dir: str,
                              run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Default run name of every uploaded file for the given run time."""
    return sensor.default_session_names(load_table(spark, data_dir, "sensor_readings"), run_time)


DEFAULT_SESSION_NAMES_SQL = """
SELECT source_file, stem,
  CASE WHEN stem = '' THEN 'Session_20260601_140509' ELSE stem || '_140509' END AS default_name
FROM (SELECT source_file,
        regexp_replace(regexp_extract(source_file, '([^/\\\\]*)$', 1), '^(.*[^.].*)\\.[^.]*$', '\\1') AS stem
      FROM (SELECT DISTINCT source_file FROM sensor_readings))"""
