"""The reports of the design search on the five-design sample, with few candidates."""

import csv
import glob

import pytest
from pyspark.sql import functions as F

from cropwatch.config import DESIGN_INPUTS, DESIGN_OUTPUTS, DesignConfig
from cropwatch.operators import design as ops
from cropwatch.plans import design
from tests.samples import NOZZLE_SAMPLE
from tests.test_design import DESIGN_SCHEMA, _settings

CFG = DesignConfig(n_candidates=60, surface_steps=3, histogram_bins=8, jitter=0.0, grid_points=9)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    # In the study "twins" two designs have the same inputs, which no surrogate can fit without jitter.
    rows = [(i, "sample", *map(float, r)) for i, r in enumerate(NOZZLE_SAMPLE)]
    rows += [(10 + i, "twins", *map(float, r)) for i, r in enumerate([NOZZLE_SAMPLE[0], (*NOZZLE_SAMPLE[0][:5], 1, 2, 3, 4, 5)])]
    (spark.createDataFrame(rows, DESIGN_SCHEMA).withColumn("run_at", F.lit("2026-01-01 00:00:00").cast("timestamp_ntz"))
     .withColumn("remarks", F.lit(None).cast("string")).write.parquet(f"{folder}/design_runs.parquet"))
    _settings(spark, "sample").unionByName(_settings(spark, "twins")).write.parquet(f"{folder}/study_settings.parquet")
    return folder


@pytest.fixture(scope="module")
def search(spark, data_dir):
    return design.design_search(spark, data_dir, CFG)


def test_studies_without_a_fit_are_reported(spark, data_dir):
    found = {r.study: r for r in design.optimise_designs_job(spark, data_dir, CFG).collect()}
    assert found["sample"].unfit_outputs == [] and found["sample"].score is not None and found["sample"].n_designs == 5
    assert found["twins"].unfit_outputs == sorted(DESIGN_OUTPUTS) and found["twins"].score is None


def test_the_best_candidate_has_the_highest_score(search):
    best, scored = search.best.collect(), search.scored.orderBy(F.desc("score"), "candidate_id").first()
    assert [(r.study, r.candidate_id, r.score) for r in best] == [("sample", scored.candidate_id, scored.score)]
    tied = search.scored.withColumn("score", F.lit(0.5))
    assert ops.best_candidate(tied, ["candidate_id"]).first().candidate_id == tied.agg(F.min("candidate_id")).first()[0]


def test_tasks_return_only_the_candidates_that_decide(search):
    ends = search.predicted(search.blocks, deviations=False, reduce=lambda points, _: ops.extreme_values(points, design.MEANS))
    assert ends.count() == 2 * search.blocks.count()
    assert search.ranges.collect() == ops.value_ranges(search.scored, design.MEANS).collect()


def test_the_optimum_keeps_its_deviations(search):
    best = search.best.first()
    same = search.candidates.where(F.col("candidate_id") == best.candidate_id).first()
    for y in DESIGN_OUTPUTS:
        assert best[f"{y}_mean"] == pytest.approx(same[f"{y}_mean"]) and best[f"{y}_std"] == pytest.approx(same[f"{y}_std"], abs=1e-6)


def test_the_histogram_counts_every_candidate(search):
    scores = [r.score for r in search.scored.select("score").collect()]
    rows = ops.score_histogram(search.scored, 8).collect()
    low, width = min(scores), (max(scores) - min(scores)) / 8
    counts = [0] * 8
    for score in scores:
        counts[min(int((score - low) / width), 7)] += 1
    assert len(rows) == 8 and sorted(counts) == sorted(next(v for k, v in r.asDict().items() if k in ("n", "count", "candidates")) for r in rows)


def test_ratios_compare_with_the_first_design(search):
    rows = {r.output: r for r in design.optimum_baseline_ratio(search, CFG).collect()}
    assert set(rows) == set(DESIGN_OUTPUTS)
    for place, output in enumerate(DESIGN_OUTPUTS):
        assert rows[output].baseline == pytest.approx(NOZZLE_SAMPLE[0][5 + place], abs=1e-6)
        assert rows[output].ratio == pytest.approx(rows[output].optimum / rows[output].baseline)


def test_the_surface_lies_around_the_optimum(search):
    best, points = search.best.first(), design.response_surface(search, CFG).orderBy("point_id").collect()
    assert [(p.angle, p.protrusion) for p in points] == [
        (pytest.approx(best.angle + a), pytest.approx(best.protrusion + b)) for a in (-10, 0, 10) for b in (-20, 0, 20)]
    assert points[4].avg_vel_mean == pytest.approx(best.avg_vel_mean)


def test_points_are_made_in_the_tasks_that_predict_them(search):
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (search.candidates, design.response_surface(search, CFG))]
    assert "Window" not in plans[0] and "Generate" not in plans[1]


def test_three_tables_are_exported(spark, search, scratch):
    design.export_optimum(search, _settings(spark, "sample"), f"{scratch}/out")
    tables = {name: [row for path in glob.glob(f"{scratch}/out/{name}/*.csv") for row in csv.DictReader(open(path))]
              for name in ("parameters", "performance", "summary")}
    assert {(r["variable"], r["unit"]) for r in tables["parameters"]} == {(x, "mm") for x in DESIGN_INPUTS}
    assert {r["status"] for r in tables["performance"]} <= {"Reliable", "Verify"} and len(tables["performance"]) == 5
    verify = sum(r["status"] == "Verify" for r in tables["performance"])
    assert [int(r["outputs_to_verify"]) for r in tables["summary"]] == [verify]


def test_grades_follow_the_held_out_fit(spark, data_dir):
    rows = [r for r in design.surrogate_fit_grades_job(spark, data_dir, CFG).collect() if r.study == "sample"]
    assert len(rows) == 5 and all(r.loo_r2 is None or r.loo_r2 <= 1 for r in rows)
    for r in rows:
        r2 = -1 if r.loo_r2 is None else r.loo_r2
        assert r.grade == ("Good" if r2 > 0.85 else "Marginal" if r2 > 0.7 else "Needs more runs")
