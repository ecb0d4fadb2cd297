"""Reusable SQL pieces that state the results of the reading jobs.

Each piece is one named common table expression over the input tables, written in
the SQL dialect DuckDB accepts.  ``with_ctes`` joins them into one WITH clause.
"""

from __future__ import annotations

from cropwatch.config import DEFAULT_LIMITS


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def rounded(expr: str, places: int = 6) -> str:
    return f"round({expr}, {places})"


# Reading time layouts, in the order they are tried.
TIME_FORMATS = ("'%d-%m-%Y %H:%M:%S'", "'%d-%m-%Y %H:%M'", "'%m-%d-%Y %H:%M:%S'",
                "'%m-%d-%Y %H:%M'", "'%Y-%m-%d %H:%M:%S'", "'%Y-%m-%d %H:%M'")

TIME_TEXT = "replace(trim(ts_raw, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '/', '-')"
PARSED_TS = f"try_strptime({TIME_TEXT}, [{', '.join(TIME_FORMATS)}])"

TYPED = f"""typed AS (
  SELECT store, session, source_file, seq, {PARSED_TS} AS ts,
    CASE WHEN (NOT isfinite(temp) AND NOT isinf(temp)) THEN NULL ELSE temp END AS temp,
    CASE WHEN (NOT isfinite(hum) AND NOT isinf(hum)) THEN NULL ELSE hum END AS hum,
    CASE WHEN (NOT isfinite(gas) AND NOT isinf(gas)) THEN NULL ELSE gas END AS gas,
    received_at
  FROM sensor_readings)"""

ORDERED = """ordered AS (
  SELECT store, session,
    row_number() OVER (PARTITION BY store, session ORDER BY ts ASC NULLS LAST, source_file, seq) - 1 AS pos,
    source_file, seq, ts, temp, hum, gas
  FROM typed)"""


def _in_range(c: str) -> str:
    lo, hi = DEFAULT_LIMITS[c]
    return f"({c} BETWEEN {lo} AND {hi})"


HARD = f"""hard AS (
  SELECT store, session, pos, source_file, seq, ts,
    {', '.join(f"CASE WHEN {_in_range(c)} THEN {c} END AS {c}" for c in ('temp', 'hum', 'gas'))},
    {', '.join(f"NOT coalesce({_in_range(c)}, false) AS hard_{c}" for c in ('temp', 'hum', 'gas'))}
  FROM ordered)"""

QUARTILES = """quart AS (
  SELECT store, session,
    quantile_cont(temp, 0.25) AS q1_temp, quantile_cont(temp, 0.75) AS q3_temp,
    quantile_cont(hum, 0.25) AS q1_hum, quantile_cont(hum, 0.75) AS q3_hum,
    quantile_cont(gas, 0.25) AS q1_gas, quantile_cont(gas, 0.75) AS q3_gas
  FROM hard GROUP BY store, session)"""


def _outside(c: str, fence: float = 3.5) -> str:
    return (f"({c} < q1_{c} - {fence} * (q3_{c} - q1_{c}) OR {c} > q3_{c} + {fence} * (q3_{c} - q1_{c}))")


IQR = f"""iqr AS (
  SELECT h.store, h.session, pos, source_file, seq, ts,
    hard_temp, hard_hum, hard_gas,
    {', '.join(f"CASE WHEN {_outside(c)} THEN NULL ELSE {c} END AS {c}" for c in ('temp', 'hum', 'gas'))},
    {', '.join(f"coalesce({_outside(c)}, false) AS iqr_{c}" for c in ('temp', 'hum', 'gas'))}
  FROM hard h JOIN quart q ON h.store = q.store AND h.session = q.session)"""


def _spike(c: str) -> str:
    return (f"coalesce({c} IS NOT NULL AND p_{c} IS NOT NULL AND n_{c} IS NOT NULL AND s_{c} IS NOT NULL "
            f"AND abs({c} - p_{c}) > 3 * s_{c} AND abs({c} - n_{c}) > 3 * s_{c}, false)")


SPIKE_INPUT = f"""spk0 AS (
  SELECT *,
    {', '.join(f"lag({c}) OVER w AS p_{c}, lead({c}) OVER w AS n_{c}, "
               f"CASE WHEN count({c}) OVER f >= 3 THEN stddev_samp({c}) OVER f END AS s_{c}"
               for c in ('temp', 'hum', 'gas'))}
  FROM iqr
  WINDOW w AS (PARTITION BY store, session ORDER BY pos),
         f AS (PARTITION BY store, session ORDER BY pos ROWS BETWEEN 5 PRECEDING AND 4 FOLLOWING))"""

SPIKE = f"""spk AS (
  SELECT store, session, pos, source_file, seq, ts, hard_temp, hard_hum, hard_gas, iqr_temp, iqr_hum, iqr_gas,
    {', '.join(f"{_spike(c)} AS spike_{c}" for c in ('temp', 'hum', 'gas'))},
    {', '.join(f"CASE WHEN {_spike(c)} THEN NULL ELSE {c} END AS {c}" for c in ('temp', 'hum', 'gas'))}
  FROM spk0)"""

FORWARD_FILL = f"""ff AS (
  SELECT store, session, pos, source_file, seq, ts,
    {', '.join(f"last_value({c} IGNORE NULLS) OVER (PARTITION BY store, session ORDER BY pos "
               f"ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS {c}" for c in ('temp', 'hum', 'gas'))}
  FROM spk)"""

FILLED = f"""filled AS (
  SELECT store, session, pos, source_file, seq, ts,
    {', '.join(f"first_value({c} IGNORE NULLS) OVER (PARTITION BY store, session ORDER BY pos "
               f"ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS {c}" for c in ('temp', 'hum', 'gas'))}
  FROM ff)"""

CLEAN = """clean AS (
  SELECT * FROM filled WHERE temp IS NOT NULL AND hum IS NOT NULL AND gas IS NOT NULL)"""

DAILY = """daily AS (
  SELECT store, session, date, CAST(date - min(date) OVER (PARTITION BY store, session) AS INTEGER) AS day_index,
    n, avg_temp, avg_hum, avg_gas
  FROM (SELECT store, session, CAST(ts AS DATE) AS date, count(*) AS n,
          avg(temp) AS avg_temp, avg(hum) AS avg_hum, avg(gas) AS avg_gas
        FROM clean WHERE ts IS NOT NULL GROUP BY store, session, CAST(ts AS DATE)))"""

CLEAN_CHAIN = (TYPED, ORDERED, HARD, QUARTILES, IQR, SPIKE_INPUT, SPIKE, FORWARD_FILL, FILLED, CLEAN)
DAILY_CHAIN = CLEAN_CHAIN + (DAILY,)

TREND = """trend AS (
  SELECT store, session, min(date) AS first_date, count(*) AS days,
    arg_min(avg_gas, day_index) AS g0,
    CASE WHEN count(*) >= 2 THEN regr_slope(ln(greatest(avg_gas, 1e-9)), CAST(day_index AS DOUBLE)) END AS b
  FROM daily GROUP BY store, session)"""


def curve_cte(horizon: int = 180) -> str:
    return f"""curve AS (
  SELECT store, session, CAST(day AS INTEGER) AS day, first_date, g0 * exp(b * day) AS gas
  FROM (SELECT *, unnest(range(0, {horizon + 1})) AS day FROM trend WHERE b IS NOT NULL))"""


def levels_cte(warning: float = 220.0, critical: float = 260.0) -> str:
    return f"""levels AS (
  SELECT * FROM (VALUES ('warning', {float(warning)}), ('critical', {float(critical)})) AS l(level, threshold))"""
