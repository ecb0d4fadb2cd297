"""Design-search jobs: validate studies, describe observed designs, fit surrogates,
sample and score candidates, and report each study's optimum.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropwatch.config import DESIGN_INPUTS, DESIGN_OUTPUTS, DesignConfig
from cropwatch.functions.risk import fit_grade
from cropwatch.operators import design as ops
from cropwatch.operators import surrogate as gp
from cropwatch.runtime import materialize, round_doubles, work_dir
from cropwatch.sources.tables import load_table

INPUTS = ", ".join(DESIGN_INPUTS)
OUTPUTS = ", ".join(DESIGN_OUTPUTS)
VALUES = [*DESIGN_INPUTS, *DESIGN_OUTPUTS]


def _r(c: str) -> str:
    return f"round({c}, 6) AS {c}"


def _nan(c: str) -> str:
    return f"(NOT isfinite({c}) AND NOT isinf({c}))"


DESIGNS_CTE = f"""designs AS (
  SELECT DISTINCT design_id, study, {INPUTS}, {OUTPUTS} FROM design_runs
  WHERE {' AND '.join(f'{c} IS NOT NULL AND NOT {_nan(c)}' for c in VALUES)})"""

VALIDITY_CTE = """validity AS (
  SELECT study, weight_sum, NOT bad_w AND NOT bad_b AS valid,
    CASE WHEN bad_w AND bad_b THEN 'weights,bounds' WHEN bad_w THEN 'weights' WHEN bad_b THEN 'bounds' END AS reason
  FROM (
    SELECT study, sum(weight) FILTER (WHERE role = 'output') AS weight_sum,
      (sum(weight) FILTER (WHERE role = 'output') IS NULL
       OR abs(sum(weight) FILTER (WHERE role = 'output') - 1) > 0.01
       OR count(*) FILTER (WHERE role = 'output' AND weight IS NULL) > 0) AS bad_w,
      count(*) FILTER (WHERE role = 'input' AND (lo IS NULL OR hi IS NULL OR hi <= lo)) > 0 AS bad_b
    FROM study_settings GROUP BY study))"""


def _designs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.split_designs(load_table(spark, data_dir, "design_runs"))[0]


def _settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "study_settings")


def ingest_design_runs_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Keep complete distinct designs and quarantine the rest; write both tables."""
    out_path = out_path or work_dir(spark, "designs")
    good, bad = ops.split_designs(load_table(spark, data_dir, "design_runs"))
    good.write.mode("errorifexists").parquet(f"{out_path}/designs")
    bad.write.mode("errorifexists").parquet(f"{out_path}/quarantine")
    return round_doubles(spark.read.schema(good.schema).parquet(f"{out_path}/designs"))


INGEST_DESIGN_RUNS_SQL = f"WITH {DESIGNS_CTE}\nSELECT design_id, study, " + ", ".join(_r(c) for c in VALUES) + \
    " FROM designs"


def validate_study_settings_job(spark: SparkSession, data_dir: str, out_path: str | None = None,
                                tolerance: float = 0.01) -> DataFrame:
    """Per study, whether the design search can use its bounds and weights; writes rejects."""
    out_path = out_path or work_dir(spark, "study_validity")
    v = ops.validate_study_settings(_settings(spark, data_dir), tolerance)
    v.where(~F.col("valid")).write.mode("errorifexists").parquet(f"{out_path}/rejected")
    return round_doubles(v)


VALIDATE_STUDY_SETTINGS_SQL = f"WITH {VALIDITY_CTE}\nSELECT study, round(weight_sum, 6) AS weight_sum, valid, reason " \
    "FROM validity"


def _valid_designs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    settings = _settings(spark, data_dir)
    valid = ops.valid_studies(settings)
    designs = _designs(spark, data_dir).join(valid, "study", "left_semi")
    return designs, settings


def normalise_design_inputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid design's inputs scaled to its study's search bounds."""
    designs, settings = _valid_designs(spark, data_dir)
    out = ops.normalise_inputs(designs, ops.study_bounds(settings))
    return round_doubles(out.select("design_id", "study", *gp.NORMALISED))


def _bounds_cte() -> str:
    cols = ", ".join(f"max(lo) FILTER (WHERE variable = '{x}') AS lo_{x}, max(hi) FILTER (WHERE variable = '{x}') AS hi_{x}"
                     for x in DESIGN_INPUTS)
    return f"bounds AS (SELECT study, {cols} FROM study_settings WHERE role = 'input' GROUP BY study)"


NORMALISE_DESIGN_INPUTS_SQL = f"WITH {DESIGNS_CTE},\n{VALIDITY_CTE},\n{_bounds_cte()}\n" + \
    "SELECT d.design_id, d.study, " + ", ".join(
        f"round((d.{x} - b.lo_{x}) / (b.hi_{x} - b.lo_{x}), 6) AS {x}_n" for x in DESIGN_INPUTS) + \
    " FROM designs d JOIN bounds b USING (study) JOIN validity v USING (study) WHERE v.valid"


def design_sensitivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every input with every output within each study."""
    return round_doubles(ops.design_sensitivity(_designs(spark, data_dir)))


DESIGN_SENSITIVITY_SQL = f"WITH {DESIGNS_CTE},\n" + "pairs AS (\n" + "\nUNION ALL\n".join(
    f"  SELECT study, '{x}' AS input, '{y}' AS output, {x} AS x, {y} AS y FROM designs"
    for x in DESIGN_INPUTS for y in DESIGN_OUTPUTS) + ")\n" + """
SELECT study, input, output, count(*) AS n,
  round(CASE WHEN count(*) >= 2 AND min(x) <> max(x) AND min(y) <> max(y)
             THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END, 6) AS r
FROM pairs GROUP BY study, input, output"""


def _objectives_cte() -> str:
    cols = ", ".join(f"max(weight) FILTER (WHERE variable = '{y}') AS w_{y}, "
                     f"bool_or(direction = 'min') FILTER (WHERE variable = '{y}') AS min_{y}"
                     for y in DESIGN_OUTPUTS)
    return f"objectives AS (SELECT study, {cols} FROM study_settings WHERE role = 'output' GROUP BY study)"


def rank_observed_designs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed designs of valid studies scored by weighted objectives and ranked."""
    designs, settings = _valid_designs(spark, data_dir)
    return round_doubles(ops.rank_observed_designs(designs, ops.study_objectives(settings)))


def pareto_designs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count for every design the designs of its study that beat it; none beats a Pareto design."""
    return ops.pareto_designs(_designs(spark, data_dir), _settings(spark, data_dir))


def _no_worse(y: str) -> str:
    return f"CASE WHEN m.{y} THEN a.{y} <= b.{y} ELSE a.{y} >= b.{y} END"


PARETO_DESIGNS_SQL = f"WITH {DESIGNS_CTE},\nminimised AS (SELECT study, " + ", ".join(
    f"bool_or(variable = '{y}' AND direction = 'min') AS {y}" for y in DESIGN_OUTPUTS) + f"""
  FROM study_settings GROUP BY study),
beaten AS (
  SELECT b.design_id, count(*) AS n FROM designs b JOIN designs a USING (study) LEFT JOIN minimised m USING (study)
  WHERE {' AND '.join(_no_worse(y) for y in DESIGN_OUTPUTS)}
    AND ({' OR '.join(f'a.{y} <> b.{y}' for y in DESIGN_OUTPUTS)})
  GROUP BY b.design_id)
SELECT design_id, study, coalesce(n, 0) AS beaten_by, n IS NULL AS pareto FROM designs LEFT JOIN beaten USING (design_id)"""


def _scaled(y: str) -> str:
    s = (f"coalesce(CASE WHEN max({y}) OVER (PARTITION BY study) > min({y}) OVER (PARTITION BY study) "
         f"THEN ({y} - min({y}) OVER (PARTITION BY study)) / "
         f"(max({y}) OVER (PARTITION BY study) - min({y}) OVER (PARTITION BY study)) END, 0)")
    return f"w_{y} * CASE WHEN min_{y} THEN 1 - {s} ELSE {s} END"


RANK_OBSERVED_DESIGNS_SQL = f"WITH {DESIGNS_CTE},\n{VALIDITY_CTE},\n{_objectives_cte()},\n" + \
    "scored AS (SELECT design_id, study, " + " + ".join(_scaled(y) for y in DESIGN_OUTPUTS) + \
    " AS score FROM designs JOIN objectives USING (study) JOIN validity USING (study) WHERE valid)\n" + \
    """SELECT design_id, study, round(score, 6) AS score,
  CAST(row_number() OVER (PARTITION BY study ORDER BY score DESC, design_id) AS INTEGER) AS rank FROM scored"""


def replicate_design_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of designs in a study that repeat the same inputs."""
    return round_doubles(ops.replicate_design_summary(_designs(spark, data_dir)))


REPLICATE_DESIGN_SUMMARY_SQL = f"WITH {DESIGNS_CTE}\n" + f"""
SELECT study, {', '.join(_r(x) for x in DESIGN_INPUTS)}, count(*) AS n_designs,
  list_sort(list(design_id)) AS design_ids, round(max(avg_vel) - min(avg_vel), 6) AS avg_vel_spread
FROM designs GROUP BY study, {INPUTS} HAVING count(*) >= 2"""


def design_bounds_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every design input outside its study's search bounds."""
    runs = load_table(spark, data_dir, "design_runs").select("design_id", "study", *DESIGN_INPUTS)
    return round_doubles(ops.bounds_violations(runs.dropDuplicates(["design_id"]), _settings(spark, data_dir)))


DESIGN_BOUNDS_VIOLATIONS_SQL = "WITH runs AS (SELECT DISTINCT design_id, study, " + INPUTS + " FROM design_runs),\n" + \
    "long AS (\n" + "\nUNION ALL\n".join(
        f"  SELECT design_id, study, '{x}' AS variable, {x} AS value FROM runs" for x in DESIGN_INPUTS) + ")\n" + \
    f"""SELECT l.design_id, l.study, l.variable, round(l.value, 6) AS value, round(s.lo, 6) AS lo, round(s.hi, 6) AS hi
FROM long l JOIN study_settings s ON s.study = l.study AND s.variable = l.variable AND s.role = 'input'
WHERE l.value IS NOT NULL AND NOT {_nan('l.value')} AND s.hi > s.lo AND (l.value < s.lo OR l.value > s.hi)"""


def candidate_latin_hypercube_job(spark: SparkSession, data_dir: str, n: int = 20000, seed: int = 42) -> DataFrame:
    """Latin-hypercube candidates within each valid study's bounds."""
    settings = _settings(spark, data_dir)
    return ops.latin_hypercube(ops.valid_studies(settings), ops.study_bounds(settings), n, seed)


# ---------------------------------------------------------------- surrogate search


MEANS = {y: f"{y}_mean" for y in DESIGN_OUTPUTS}


@dataclass
class SearchTables:
    """The search's tables.  Candidates are far more than studies, so they are never stored: every
    table built on them predicts them anew.  For ranges and optima, tasks return only the few candidates
    that decide them; deviations are predicted where they are reported."""

    designs: DataFrame
    designs_n: DataFrame
    bounds: DataFrame
    objectives: DataFrame
    models: DataFrame
    blocks: DataFrame
    cfg: DesignConfig

    def predicted(self, blocks: DataFrame, **how) -> DataFrame:
        return gp.predict_surrogates(blocks, self.models, "candidate_id", self.cfg,
                                     expand=partial(ops.hypercube_points, n=self.cfg.n_candidates), **how)

    @cached_property
    def candidates(self) -> DataFrame:
        """Every candidate with the mean and deviation of its outputs."""
        return self.predicted(self.blocks)

    @cached_property
    def ranges(self) -> DataFrame:
        """The lowest and highest predicted mean of every output per study."""
        ends = self.predicted(self.blocks, deviations=False, reduce=lambda points, _: ops.extreme_values(points, MEANS))
        return materialize(ops.value_ranges(ends, MEANS))

    def _scored(self, points: DataFrame) -> DataFrame:
        return ops.scaled_objectives(points, F.broadcast(self.objectives), MEANS, ranges=F.broadcast(self.ranges))

    @cached_property
    def scored(self) -> DataFrame:
        """The candidates' predicted means with their scaled objectives and score."""
        return self._scored(self.predicted(self.blocks, deviations=False))

    @cached_property
    def best(self) -> DataFrame:
        """Each study's optimum."""
        goals = self.blocks.join(self.ranges, "study").join(self.objectives, "study")
        leaders = self._scored(self.predicted(
            goals, deviations=False, reduce=lambda points, given: ops.leading_point(points, given, MEANS, "candidate_id")))
        optima = materialize(ops.best_candidate(leaders, ["candidate_id", *DESIGN_INPUTS, *MEANS.values(), "score"]))
        deviations = gp.predict_surrogates(_normalised(optima, self.bounds), self.models, "candidate_id", self.cfg)
        columns = [f"{y}_{s}" for y in DESIGN_OUTPUTS for s in ("mean", "std")]
        return materialize(optima.join(deviations.select("study", *[f"{y}_std" for y in DESIGN_OUTPUTS]), "study")
                           .select("study", "candidate_id", *DESIGN_INPUTS, *columns, "score"))


def _normalised(df: DataFrame, bounds: DataFrame) -> DataFrame:
    return ops.normalise_inputs(df, bounds)


def design_search(spark: SparkSession, data_dir: str, cfg: DesignConfig = DesignConfig()) -> SearchTables:
    """Fit surrogates, sample and predict candidates, score them and pick each optimum.

    The models, the outputs' ranges and the optima are checkpointed, so the reports
    built on them do not refit.
    """
    designs, settings = _valid_designs(spark, data_dir)
    bounds, objectives = ops.study_bounds(settings), ops.study_objectives(settings)
    designs_n = _normalised(designs, bounds)
    models = materialize(gp.fit_surrogates(designs_n, cfg))
    with_models = models.where(F.col("status") == "ok").groupBy("study").agg(F.count(F.lit(1)).alias("_m")) \
        .where(F.col("_m") == len(DESIGN_OUTPUTS)).select("study")
    blocks = ops.hypercube_blocks(with_models, bounds, cfg.n_candidates, cfg.seed)
    return SearchTables(designs, designs_n, bounds, objectives, models, blocks, cfg)


def fit_surrogates_job(spark: SparkSession, data_dir: str, cfg: DesignConfig = DesignConfig()) -> DataFrame:
    """One GP per valid study and output: length scale, fit status and likelihood."""
    designs, settings = _valid_designs(spark, data_dir)
    models = gp.fit_surrogates(_normalised(designs, ops.study_bounds(settings)), cfg)
    return round_doubles(models.select("study", "output", "n", "status", "length_scale", "log_ml", "y_mean",
                                       "y_std"))


def _loo(spark: SparkSession, data_dir: str, cfg: DesignConfig) -> DataFrame:
    designs, settings = _valid_designs(spark, data_dir)
    return gp.surrogate_loo_r2(_normalised(designs, ops.study_bounds(settings)), cfg)


def surrogate_loo_r2_job(spark: SparkSession, data_dir: str, cfg: DesignConfig = DesignConfig()) -> DataFrame:
    """Leave-one-out R2 of each study's surrogate per output."""
    return round_doubles(_loo(spark, data_dir, cfg))


def surrogate_fit_grades_job(spark: SparkSession, data_dir: str, cfg: DesignConfig = DesignConfig()) -> DataFrame:
    """Good, Marginal or Needs more runs for each study's surrogate per output."""
    loo = _loo(spark, data_dir, cfg)
    return round_doubles(loo.withColumn("grade", fit_grade(F.col("loo_r2"))))


def predict_surrogates_job(spark: SparkSession, data_dir: str, cfg: DesignConfig = DesignConfig()) -> DataFrame:
    """Posterior mean and deviation of every output at every candidate of each study."""
    return round_doubles(design_search(spark, data_dir, cfg).candidates)


def normalise_candidate_objectives_job(spark: SparkSession, data_dir: str,
                                       cfg: DesignConfig = DesignConfig()) -> DataFrame:
    """Candidates with each predicted output min-max scaled per study and the weighted score."""
    scored = design_search(spark, data_dir, cfg).scored
    return round_doubles(scored.select("study", "candidate_id", *[f"s_{y}" for y in DESIGN_OUTPUTS], "score"))


def best_candidate_job(spark: SparkSession, data_dir: str, cfg: DesignConfig = DesignConfig()) -> DataFrame:
    """Each study's highest-scoring candidate with predictions and deviations."""
    return round_doubles(design_search(spark, data_dir, cfg).best)


def reliability_flags_job(spark: SparkSession, data_dir: str, cfg: DesignConfig = DesignConfig()) -> DataFrame:
    """Overall, exported and displayed uncertainty verdicts of each study's optimum."""
    return round_doubles(ops.reliability_flags(design_search(spark, data_dir, cfg).best))


def candidate_score_histogram_job(spark: SparkSession, data_dir: str,
                                  cfg: DesignConfig = DesignConfig()) -> DataFrame:
    """80-bin histogram of each study's candidate scores."""
    return round_doubles(ops.score_histogram(design_search(spark, data_dir, cfg).scored, cfg.histogram_bins))


def optimum_baseline_ratio(search: SearchTables, cfg: DesignConfig = DesignConfig()) -> DataFrame:
    """Per study and output: optimum prediction over the prediction at the first design.

    The first design is the study's smallest ``design_id``; a zero baseline becomes 1e-9.
    """
    first = (search.designs.groupBy("study").agg(F.min_by(F.struct(*DESIGN_INPUTS), "design_id").alias("_f"),
                                                 F.min("design_id").alias("design_id"))
             .select("study", "design_id", "_f.*"))
    base = gp.predict_surrogates(_normalised(first, search.bounds), search.models, "design_id", cfg)
    def entries(prefix: str) -> F.Column:
        return F.array(*[F.struct(F.lit(y).alias("output"), F.col(f"{y}_mean").alias(prefix))
                         for y in DESIGN_OUTPUTS])

    opt = search.best.select("study", F.inline(entries("optimum")))
    ref = base.select("study", F.inline(entries("baseline")))
    safe = F.when(F.col("baseline") == 0, F.lit(1e-9)).otherwise(F.col("baseline"))
    return (opt.join(ref, ["study", "output"])
            .select("study", "output", "optimum", "baseline", (F.col("optimum") / safe).alias("ratio")))


def optimum_baseline_ratio_job(spark: SparkSession, data_dir: str, cfg: DesignConfig = DesignConfig()) -> DataFrame:
    """Each study's optimum relative to the surrogate's prediction at its first design."""
    return round_doubles(optimum_baseline_ratio(design_search(spark, data_dir, cfg), cfg))


def response_surface(search: SearchTables, cfg: DesignConfig = DesignConfig()) -> DataFrame:
    """Average velocity predicted on a grid around each optimum in two inputs.

    The first axis spans its optimum value plus or minus its half-width, the second
    likewise; other inputs stay at the optimum.  Ends are included and not clipped.
    """
    optima = search.best.select("study", *DESIGN_INPUTS).join(search.bounds, "study").withColumn("point_id", F.lit(0).cast("long"))
    pred = gp.predict_surrogates(optima, search.models, "point_id", cfg, expand=partial(ops.surface_points, cfg=cfg))
    return pred.select("study", "point_id", *[x for x, _ in cfg.surface_axes], "avg_vel_mean", "avg_vel_std")


def response_surface_job(spark: SparkSession, data_dir: str, cfg: DesignConfig = DesignConfig()) -> DataFrame:
    """The 60 x 60 average-velocity surface around each study's optimum."""
    return round_doubles(response_surface(design_search(spark, data_dir, cfg), cfg))


def optimise_designs_job(spark: SparkSession, data_dir: str, cfg: DesignConfig = DesignConfig()) -> DataFrame:
    """The design search per study: optimum inputs, predictions, score and fit quality.

    A study with an output that no surrogate fits keeps its row, without an optimum; ``unfit_outputs`` names them.
    """
    search = design_search(spark, data_dir, cfg)
    loo = gp.surrogate_loo_r2(search.designs_n, cfg)
    quality = loo.groupBy("study").agg(F.min("loo_r2").alias("min_loo_r2"),
                                       F.count_if(F.col("loo_r2") > 0.85).alias("good_outputs"))
    flags = ops.reliability_flags(search.best).groupBy("study").agg(F.first("overall").alias("uncertainty"))
    n = search.designs.groupBy("study").agg(F.count(F.lit(1)).alias("n_designs"))
    unfit = search.models.groupBy("study").agg(F.sort_array(F.collect_set(
        F.when(F.col("status") != "ok", F.col("output")))).alias("unfit_outputs"))
    optimum = unfit.select("study").join(search.best, "study", "left")
    return round_doubles(optimum.join(n, "study").join(quality, "study", "left").join(flags, "study", "left").join(unfit, "study"))


def export_optimum(search: SearchTables, settings: DataFrame, out_path: str) -> DataFrame:
    """Write each study's optimum as parameters, performance and summary tables.

    Returns the summary.  Tables are CSV with a header under ``out_path``.
    """
    units = settings.select("study", "variable", "unit")
    params = (search.best.select("study", F.inline(F.array(*[
        F.struct(F.lit(x).alias("variable"), F.col(x).alias("value")) for x in DESIGN_INPUTS])))
        .join(units, ["study", "variable"], "left"))
    perf = (ops.reliability_flags(search.best)
            .join(units.withColumnRenamed("variable", "output"), ["study", "output"], "left")
            .select("study", "output", "unit", F.col("mean").alias("predicted"), F.col("std").alias("uncertainty"),
                    F.col("exported_status").alias("status")))
    summary = (search.best.select("study", "candidate_id", "score")
               .join(perf.groupBy("study").agg(F.count_if(F.col("status") == "Verify").alias("outputs_to_verify")),
                     "study", "left"))
    for name, df in (("parameters", params), ("performance", perf), ("summary", summary)):
        df.write.mode("errorifexists").option("header", True).csv(f"{out_path}/{name}")
    return summary


def export_optimum_job(spark: SparkSession, data_dir: str, out_path: str | None = None,
                       cfg: DesignConfig = DesignConfig()) -> DataFrame:
    """Export every study's optimum as three CSV tables; return the summary."""
    out_path = out_path or work_dir(spark, "optimum_export")
    summary = export_optimum(design_search(spark, data_dir, cfg), _settings(spark, data_dir), out_path)
    return round_doubles(summary)
