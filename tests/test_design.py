"""Design operators on the five-design sample and hand-built studies."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cropwatch.config import DESIGN_INPUTS, DESIGN_OUTPUTS
from cropwatch.operators import design as ops
from tests.samples import NOZZLE_SAMPLE

DESIGN_SCHEMA = "design_id long, study string, " + ", ".join(f"{c} double" for c in (*DESIGN_INPUTS, *DESIGN_OUTPUTS))
SETTINGS_SCHEMA = ("study string, variable string, role string, lo double, hi double, weight double, "
                   "direction string, unit string")
BOUNDS = {"angle": (15, 50), "protrusion": (60, 130), "small_dia": (32, 65), "big_dia": (55, 85), "hole_dia": (18, 25)}
WEIGHTS = {"max_vel": 0.15, "avg_vel": 0.35, "flow_uniformity": 0.25, "pressure_drop": 0.20, "volume_flow": 0.05}


def _designs(spark, rows=NOZZLE_SAMPLE, study="sample"):
    return spark.createDataFrame([(i, study, *map(float, r)) for i, r in enumerate(rows)], DESIGN_SCHEMA)


def _settings(spark, study="sample", weights=WEIGHTS, bounds=BOUNDS):
    rows = [(study, x, "input", float(lo), float(hi), None, None, "mm") for x, (lo, hi) in bounds.items()]
    rows += [(study, y, "output", None, None, w, "min" if y == "pressure_drop" else "max", None)
             for y, w in weights.items()]
    return spark.createDataFrame(rows, SETTINGS_SCHEMA)


def test_sample_correlations(spark):
    r = {(x["input"], x["output"]): x["r"] for x in ops.design_sensitivity(_designs(spark)).collect()}
    assert round(r[("big_dia", "pressure_drop")], 6) == -0.969899
    assert round(r[("hole_dia", "volume_flow")], 6) == -0.932959
    assert len(r) == 25


def test_short_design_file_keeps_its_rows_and_quarantines_missing_values(spark):
    rows = [r for r in NOZZLE_SAMPLE[:3]]
    df = _designs(spark, rows).unionByName(
        spark.createDataFrame([(9, "sample", *([1.0] * 9), None)], DESIGN_SCHEMA))
    good, bad = ops.split_designs(df)
    assert good.count() == 3
    assert bad.first()["failed_column"] == "volume_flow"


def test_missing_columns_are_reported_by_group(spark):
    with pytest.raises(ValueError, match="missing input columns: angle.*missing output columns: avg_vel"):
        ops.check_design_columns([c for c in (*DESIGN_INPUTS, *DESIGN_OUTPUTS) if c not in ("angle", "avg_vel")])


def test_bad_weights_and_bounds_are_rejected(spark):
    bad_w = dict(WEIGHTS, volume_flow=0.0)
    bad_b = dict(BOUNDS, angle=(50, 15))
    settings = (_settings(spark, "ok").unionByName(_settings(spark, "w", weights=bad_w))
                .unionByName(_settings(spark, "b", bounds=bad_b))
                .unionByName(_settings(spark, "wb", weights=bad_w, bounds=bad_b)))
    got = {r["study"]: (r["valid"], r["reason"]) for r in ops.validate_study_settings(settings).collect()}
    assert got == {"ok": (True, None), "w": (False, "weights"), "b": (False, "bounds"),
                   "wb": (False, "weights,bounds")}


def test_constant_objective_scales_to_zero_or_one(spark):
    rows = [(i, "c", *([1.0] * 5), 1.0, 1.0, 1.0, 1.0, 1.0) for i in range(3)]
    df = spark.createDataFrame(rows, DESIGN_SCHEMA)
    scored = ops.scaled_objectives(df, ops.study_objectives(_settings(spark, "c")), {y: y for y in DESIGN_OUTPUTS})
    r = scored.first()
    assert r["s_pressure_drop"] == 1.0 and r["s_avg_vel"] == 0.0
    assert round(r["score"], 9) == 0.2


def test_reliability_rules_differ_at_the_boundary(spark):
    row = {"study": "r", "candidate_id": 0}
    for y in DESIGN_OUTPUTS:
        row[f"{y}_mean"], row[f"{y}_std"] = 1.0, 0.2
    flags = ops.reliability_flags(spark.createDataFrame([row])).collect()
    assert {f["overall"] for f in flags} == {"Low uncertainty"}
    assert {f["exported_status"] for f in flags} == {"Verify"}
    assert {f["displayed_status"] for f in flags} == {"Verify"}


def test_latin_hypercube_has_one_point_per_stratum(spark):
    n = 500
    studies = spark.createDataFrame([("a",), ("b",)], "study string")
    bounds = ops.study_bounds(_settings(spark, "a").unionByName(_settings(spark, "b")))
    cands = ops.latin_hypercube(studies, bounds, n, seed=42)
    for x, (lo, hi) in BOUNDS.items():
        strata = cands.select("study", F.floor((F.col(x) - lo) / (hi - lo) * n).alias("k"))
        per = strata.groupBy("study").agg(F.countDistinct("k").alias("d"), F.min("k").alias("lo"),
                                          F.max("k").alias("hi")).collect()
        assert all((r["d"], r["lo"], r["hi"]) == (n, 0, n - 1) for r in per)
    again = ops.latin_hypercube(studies.repartition(5), bounds.repartition(3), n, seed=42)
    assert sorted(map(tuple, cands.collect())) == sorted(map(tuple, again.collect()))


def test_candidates_are_ranked_by_their_hash_without_sorting_them_in_spark(spark):
    bounds = ops.study_bounds(_settings(spark, "é"))
    found = ops.latin_hypercube(spark.createDataFrame([("é",)], "study string"), bounds, 40, seed=7)
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()
    expected = spark.range(40).withColumnRenamed("id", "candidate_id")
    for d, (x, (lo, hi)) in enumerate(BOUNDS.items()):
        columns = [F.lit(7), F.lit("é"), F.lit(d), F.col("candidate_id")]
        offset = F.pmod(F.xxhash64(*columns, F.lit("offset")), F.lit(1 << 52)) / F.lit(float(1 << 52))
        place = F.row_number().over(Window.orderBy(F.xxhash64(*columns))) - 1
        expected = expected.withColumn(x, lo + (place + 0.001 + 0.998 * offset) / 40 * (hi - lo))
    for got, want in zip(found.orderBy("candidate_id").collect(), expected.orderBy("candidate_id").collect()):
        assert got[1] == want[0] and got[2:] == pytest.approx(want[1:], abs=1e-9)
