"""Daily roll-ups, features, trend and crossings on the onion sample and hand-built series."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from cropwatch.operators import cleaning, daily
from cropwatch.operators.ordering import order_readings
from cropwatch.sources.sensor import type_readings
from tests.samples import RAW_COLUMNS, onion_raw_rows


@pytest.fixture(scope="module")
def onion_daily(spark):
    raw = spark.createDataFrame(onion_raw_rows(), RAW_COLUMNS)
    typed = type_readings(raw)
    clean = cleaning.clean_readings(order_readings(typed))
    assert clean.count() == 30
    return daily.daily_means(clean).persist()


def test_sample_daily_means(onion_daily):
    rows = onion_daily.orderBy("day_index").collect()
    assert [r["day_index"] for r in rows] == [0, 1, 2, 3, 4]
    assert [round(r["avg_gas"], 6) for r in rows] == [122.833333, 134.5, 151.333333, 171.333333, 192.0]
    assert [round(r["avg_temp"], 6) for r in rows] == [28.783333, 29.8, 30.966667, 32.366667, 34.166667]


def test_sample_features_fill_sideways(onion_daily):
    f = {r["day_index"]: r for r in daily.daily_features(onion_daily).collect()}
    assert [f[0][c] for c in ("lag1", "lag2", "lag3", "roll3_mean", "roll3_std", "d_gas")] == [0, 0, 0, 0, 0, 0]
    assert round(f[1]["lag2"], 6) == round(f[1]["lag1"], 6) == 122.833333
    assert round(f[2]["lag3"], 6) == round(f[2]["lag2"], 6) == 122.833333
    assert round(f[3]["roll3_std"], 6) == 14.327841
    assert round(f[4]["roll3_mean"], 6) == 152.388889
    assert round(f[4]["d_hum"], 6) == -1.783333


def _daily(spark, gas_by_day: dict[int, float]):
    rows = [("st", "s", date.fromordinal(date(2026, 3, 1).toordinal() + d), d, 1, 20.0, 50.0, g)
            for d, g in gas_by_day.items()]
    return spark.createDataFrame(rows, "store string, session string, date date, day_index int, n long, "
                                       "avg_temp double, avg_hum double, avg_gas double")


def test_calendar_gap_counts_rows_for_lags(spark):
    d = _daily(spark, {0: 100.0, 1: 110.0, 4: 130.0})
    f = {r["day_index"]: r for r in daily.daily_features(d).collect()}
    assert f[4]["lag1"] == 110.0
    gaps = [r["day_index"] for r in daily.calendar_gaps(d).orderBy("date").collect()]
    assert gaps == [2, 3]


def test_risk_classes(spark):
    d = _daily(spark, {0: 219.9, 1: 220.0, 2: 260.0})
    got = [r["label"] for r in daily.daily_risk_classes(d).orderBy("day_index").collect()]
    assert got == ["Safe", "Warning", "Critical"]
    assert d.where(F.col("avg_gas") > 0).count() == 3


def test_stopped_forecast_resumes_without_gaps_or_repeats(spark, data_root, scratch):
    import os

    from cropwatch.plans import forecast as jobs

    data_dir = os.path.join(data_root, "sf0.001")
    done = []
    first = jobs.resume_forecast_after_stop_job(spark, data_dir, out_path=f"{scratch}/store", batches=3,
                                                stop_after=1, on_batch=done.append)
    assert len(done) == 1
    partial = {(r["store"], r["session"]) for r in first.collect()}
    final = jobs.resume_forecast_after_stop_job(spark, data_dir, out_path=f"{scratch}/store", batches=3,
                                                on_batch=done.append)
    rows = [tuple(r) for r in final.collect()]
    expected = [tuple(r) for r in jobs.round_doubles(jobs.spoilage_forecast_frame(spark, data_dir)).collect()]
    assert sorted(rows, key=str) == sorted(expected, key=str)
    assert len(rows) == len(set((r[0], r[1], r[2]) for r in rows))
    assert partial < {(r[0], r[1]) for r in rows}
    assert done[0] not in done[1:]
