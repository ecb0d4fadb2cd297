"""Cleaning rules on hand-built readings, and chunked windows against a whole-session window."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cropwatch.config import CleaningConfig
from cropwatch.functions.timeparse import parse_reading_time, with_reading_time
from cropwatch.operators import cleaning
from cropwatch.operators.ordering import order_readings
from tests.samples import typed_rows


def _values(df, col="gas"):
    return [r[col] for r in df.orderBy("pos").collect()]


def test_time_layouts_day_first_then_month_first(spark):
    # Made-up reading times, including deliberately broken ones.
    texts = ["07-04-2025 09:30", "04-25-2025 09:30", "31-02-2025 09:30", " 2026-03-05 10:00:00 ",
             "09/12/2026 16:54:51", "NaT", "unknown", "", None, "12-13-2026 25:00"]
    df = spark.createDataFrame([(t,) for t in texts], "ts_raw string")
    staged = [r["ts"] for r in with_reading_time(df).collect()]
    single = [r["ts"] for r in df.select(parse_reading_time(F.col("ts_raw")).alias("ts")).collect()]
    expected = [datetime(2025, 4, 7, 9, 30), datetime(2025, 4, 25, 9, 30), None, datetime(2026, 3, 5, 10, 0),
                datetime(2026, 12, 9, 16, 54, 51), None, None, None, None, None]
    assert staged == expected
    assert single == expected


def test_hard_limits_keep_ends_and_count_missing(spark):
    df = typed_rows(spark, [0.0, 50.0, 50.1, None], channel="temp")
    out = cleaning.hard_limit_mask(order_readings(df)).orderBy("pos").collect()
    assert [r["temp"] for r in out] == [0.0, 50.0, None, None]
    assert sum(r["hard_temp"] for r in out) == 2


def test_quartiles_interpolate_linearly(spark):
    df = typed_rows(spark, [1.0, 2.0, 4.0, 8.0])
    q = cleaning.session_quartiles(cleaning.hard_limit_mask(df)).first()
    assert (q["q1_gas"], q["q3_gas"]) == (1.75, 5.0)


def test_zero_iqr_removes_values_off_the_quartile(spark):
    df = order_readings(typed_rows(spark, [100.0] * 9 + [101.0]))
    out = cleaning.cleaning_stages(df, through="spike")
    flags = [r["iqr_gas"] for r in out.orderBy("pos").collect()]
    assert flags == [False] * 9 + [True]


def test_single_spike_is_removed_but_double_spike_is_not(spark):
    # The spike rule on its own; in the full chain the interquartile fence already
    # removes these values, since the quartiles of a flat line coincide.
    one = [100.0] * 21
    one[10] = 200.0
    out = cleaning.neighbour_spike_mask(order_readings(typed_rows(spark, one)))
    assert [r["pos"] for r in out.where("spike_gas").collect()] == [10]
    assert _values(out)[10] is None
    two = [100.0] * 21
    two[10] = two[11] = 200.0
    out2 = cleaning.neighbour_spike_mask(order_readings(typed_rows(spark, two)))
    assert out2.where("spike_gas").count() == 0


def test_long_gap_keeps_its_middle_row_empty(spark):
    df = order_readings(typed_rows(spark, [1.0] + [None] * 7 + [9.0]))
    filled = cleaning.gap_fill(df, 3)
    assert _values(filled) == [1.0, 1.0, 1.0, 1.0, None, 9.0, 9.0, 9.0, 9.0]


def test_ties_are_ordered_by_file_and_line_whatever_the_partitioning(spark):
    rows = [("st", "s", "/f/b.csv", i, datetime(2026, 1, 1, 10, 0), 20.0, 50.0, float(i), datetime(2026, 1, 1))
            for i in range(6)]
    rows += [("st", "s", "/f/a.csv", i, datetime(2026, 1, 1, 10, 0), 20.0, 50.0, 100.0 + i, datetime(2026, 1, 1))
             for i in range(3)]
    rows += [("st", "s", "/f/a.csv", 9, None, 20.0, 50.0, 999.0, datetime(2026, 1, 1))]
    schema = ("store string, session string, source_file string, seq long, ts timestamp_ntz, temp double, "
              "hum double, gas double, received_at timestamp_ntz")
    base = spark.createDataFrame(rows, schema)
    expected = [100.0, 101.0, 102.0, 0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 999.0]
    for parts in (1, 3, 7):
        shuffled = base.repartition(parts).orderBy(F.rand(parts))
        assert _values(order_readings(shuffled)) == expected


def test_chunked_windows_equal_one_window_per_session(spark):
    import random

    rng = random.Random(7)
    values = []
    for i in range(400):
        v = 100.0 + rng.gauss(0, 3)
        if rng.random() < 0.05:
            v = None
        if rng.random() < 0.03:
            v = 400.0
        values.append(v)
    df = order_readings(typed_rows(spark, values, session="a").unionByName(typed_rows(spark, values[::-1], session="b")))
    small = CleaningConfig(chunk_rows=16)
    whole = CleaningConfig(chunk_rows=1 << 20)
    cols = ["session", "pos", "temp", "hum", "gas", "spike_gas", "iqr_gas", "hard_gas"]
    a = sorted(tuple(r) for r in cleaning.cleaning_stages(df, small).select(*cols).collect())
    b = sorted(tuple(r) for r in cleaning.cleaning_stages(df, whole).select(*cols).collect())
    assert a == b
    assert len(a) == 800


def test_cleaning_plan_shuffles_by_session_chunk_for_the_windows(spark):
    df = order_readings(typed_rows(spark, [1.0, 2.0, 3.0]))
    plan = cleaning.cleaning_stages(df)._jdf.queryExecution().executedPlan().toString()
    assert "_chunk" in plan and "hashpartitioning(store" in plan


@pytest.mark.parametrize("exact", [True, False])
def test_removal_counts_have_nine_rows_per_session(spark, exact):
    df = order_readings(typed_rows(spark, [100.0, 2000.0, None, 100.0, 100.0]))
    counts = cleaning.removal_counts(cleaning.cleaning_stages(df, CleaningConfig(exact_quartiles=exact)))
    got = {(r["channel"], r["rule"]): r["n"] for r in counts.collect()}
    assert len(got) == 9
    assert got[("gas", "hard")] == 2


def test_neighbour_steps_follow_their_definition_without_window_frames(spark):
    import random
    from statistics import stdev

    rng = random.Random(3)
    gas = [None if rng.random() < 0.3 else 100.0 + rng.random() + 80.0 * (rng.random() < 0.1) for _ in range(300)]
    rows = order_readings(typed_rows(spark, gas)).localCheckpoint()
    cfg = CleaningConfig(spike_multiplier=1.5)

    def spike(i: int) -> bool:
        near = [v for v in gas[max(i - 5, 0):i + 5] if v is not None]
        if not 0 < i < len(gas) - 1 or None in gas[i - 1:i + 2] or len(near) < 3:
            return False
        return min(abs(gas[i] - gas[i - 1]), abs(gas[i] - gas[i + 1])) > 1.5 * stdev(near)

    def fill(values: list) -> list:
        return [next((v for v in values[max(i - 3, 0):i + 1][::-1] if v is not None), None) for i in range(len(values))]

    masked = cleaning.neighbour_spike_mask(rows, cfg)
    expected = [spike(i) for i in range(len(gas))]
    assert any(expected) and _values(masked, "spike_gas") == expected
    left = [None if hit else v for v, hit in zip(gas, expected)]
    filled = cleaning.gap_fill(masked, 3)
    assert _values(filled) == fill(fill(left)[::-1])[::-1]
    assert "Window" not in filled._jdf.queryExecution().executedPlan().toString()


def test_reading_times_are_assembled_once_per_row(spark):
    df = with_reading_time(spark.createDataFrame([("30-02-2026 10:00",), ("02-30-2026 10:00",), ("02-28-2026 10:00",)], "ts_raw string"))
    assert [r["ts"] for r in df.collect()] == [None, None, datetime(2026, 2, 28, 10, 0)]
    assert df._jdf.queryExecution().optimizedPlan().toString().count("make_timestamp") == 1
