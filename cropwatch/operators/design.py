"""Design-experiment operators: validation, normalisation, sensitivity, ranking,
candidate sampling and objective scoring.

A study is a table of simulated nozzle designs with five inputs and five outputs,
plus its settings: search bounds of the inputs and objective weights and
directions of the outputs.  Studies are small by nature (each surrogate fit is
cubic in its designs), so per-study windows and groups stay small; the work grows
with the number of studies and candidates, which Spark spreads.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropwatch.config import DESIGN_INPUTS, DESIGN_OUTPUTS, DesignConfig
from cropwatch.runtime import materialize, ship_package, spread

DESIGN_COLUMNS = ("design_id", "study", *DESIGN_INPUTS, *DESIGN_OUTPUTS)


def check_design_columns(columns: list[str]) -> None:
    """Raise when required input or output columns are missing, naming each group."""
    missing_in = [c for c in DESIGN_INPUTS if c not in columns]
    missing_out = [c for c in DESIGN_OUTPUTS if c not in columns]
    problems = []
    if missing_in:
        problems.append(f"missing input columns: {', '.join(missing_in)}")
    if missing_out:
        problems.append(f"missing output columns: {', '.join(missing_out)}")
    if problems:
        raise ValueError("; ".join(problems))


def _bad(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def split_designs(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct designs with all ten values present, and the quarantined rest.

    Rows repeated under one ``design_id`` count once.  A quarantined row keeps its
    values and names its first failing column in ``failed_column`` and all of them in
    ``failed_columns``.
    """
    check_design_columns(runs.columns)
    value_cols = [*DESIGN_INPUTS, *DESIGN_OUTPUTS]
    distinct = runs.select(*DESIGN_COLUMNS).dropDuplicates(["design_id"])
    failed = F.array_compact(F.array(*[F.when(_bad(c), F.lit(c)) for c in value_cols]))
    tagged = distinct.withColumn("failed_columns", failed)
    good = tagged.where(F.size("failed_columns") == 0).drop("failed_columns")
    bad = (tagged.where(F.size("failed_columns") > 0)
           .withColumn("failed_column", F.col("failed_columns")[0]))
    return good, bad


def validate_study_settings(settings: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per study: weight sum, whether the search can use its settings, and why not."""
    is_out = F.col("role") == "output"
    is_in = F.col("role") == "input"
    agg = settings.groupBy("study").agg(
        F.sum(F.when(is_out, F.col("weight"))).alias("weight_sum"),
        F.count_if(is_out & F.col("weight").isNull()).alias("_null_w"),
        F.count_if(is_in & (F.col("lo").isNull() | F.col("hi").isNull() | (F.col("hi") <= F.col("lo"))))
         .alias("_bad_b"))
    bad_w = (F.col("weight_sum").isNull() | (F.abs(F.col("weight_sum") - F.lit(1.0)) > F.lit(tolerance))
             | (F.col("_null_w") > 0))
    bad_b = F.col("_bad_b") > 0
    reason = F.concat_ws(",", F.when(bad_w, F.lit("weights")), F.when(bad_b, F.lit("bounds")))
    return agg.select("study", "weight_sum", (~bad_w & ~bad_b).alias("valid"),
                      F.when(bad_w | bad_b, reason).alias("reason"))


def study_bounds(settings: DataFrame) -> DataFrame:
    """One row per study with ``lo_<x>`` and ``hi_<x>`` of every input."""
    inputs = settings.where(F.col("role") == "input")
    aggs = []
    for x in DESIGN_INPUTS:
        aggs += [F.max(F.when(F.col("variable") == x, F.col("lo"))).alias(f"lo_{x}"),
                 F.max(F.when(F.col("variable") == x, F.col("hi"))).alias(f"hi_{x}")]
    return inputs.groupBy("study").agg(*aggs)


def study_objectives(settings: DataFrame) -> DataFrame:
    """One row per study with ``w_<y>`` and ``min_<y>`` (true when minimised) of every output."""
    outputs = settings.where(F.col("role") == "output")
    aggs = []
    for y in DESIGN_OUTPUTS:
        aggs += [F.max(F.when(F.col("variable") == y, F.col("weight"))).alias(f"w_{y}"),
                 F.max(F.when(F.col("variable") == y, F.col("direction") == "min")).alias(f"min_{y}")]
    return outputs.groupBy("study").agg(*aggs)


def valid_studies(settings: DataFrame, tolerance: float = 0.01) -> DataFrame:
    return validate_study_settings(settings, tolerance).where("valid").select("study")


def normalise_inputs(designs: DataFrame, bounds: DataFrame, suffix: str = "_n") -> DataFrame:
    """Inputs scaled to their study's bounds, ``(x - lo) / (hi - lo)``, not clipped."""
    joined = designs.join(bounds, "study")
    out = joined
    for x in DESIGN_INPUTS:
        out = out.withColumn(f"{x}{suffix}", (F.col(x) - F.col(f"lo_{x}")) / (F.col(f"hi_{x}") - F.col(f"lo_{x}")))
    return out.drop(*[c for c in bounds.columns if c != "study"])


def design_sensitivity(designs: DataFrame) -> DataFrame:
    """Pearson correlation of every input with every output within each study.

    NULL when the study has fewer than two designs or either column is constant.
    """
    pairs = F.array(*[F.struct(F.lit(x).alias("input"), F.lit(y).alias("output"),
                               F.col(x).alias("x"), F.col(y).alias("y"))
                      for x in DESIGN_INPUTS for y in DESIGN_OUTPUTS])
    long = designs.select("study", F.inline(pairs))
    agg = long.groupBy("study", "input", "output").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("_cov"),
        F.stddev_samp("x").alias("_sx"), F.stddev_samp("y").alias("_sy"),
        F.min("x").alias("_x0"), F.max("x").alias("_x1"), F.min("y").alias("_y0"), F.max("y").alias("_y1"))
    defined = (F.col("n") >= 2) & (F.col("_x0") != F.col("_x1")) & (F.col("_y0") != F.col("_y1"))
    r = F.when(defined, F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy")))
    return agg.select("study", "input", "output", "n", r.alias("r"))


def value_ranges(df: DataFrame, value_cols: dict[str, str], group: str = "study") -> DataFrame:
    """One row per study with the lowest and highest value of every output."""
    return df.groupBy(group).agg(*[F.min(c).alias(f"_lo_{y}") for y, c in value_cols.items()],
                                 *[F.max(c).alias(f"_hi_{y}") for y, c in value_cols.items()])


def scaled_objectives(df: DataFrame, objectives: DataFrame, value_cols: dict[str, str],
                      group: str = "study", ranges: DataFrame | None = None) -> DataFrame:
    """Min-max scale each output over its study, invert minimised ones, and add ``score``.

    ``value_cols`` maps each output to the column holding its value.  A constant
    output scales to 0, or 1 when minimised.  Weights are used as given.  ``ranges``
    are the :func:`value_ranges` of ``df``, if they are known already.
    """
    stats = value_ranges(df, value_cols, group) if ranges is None else ranges
    out = df.join(stats, group).join(objectives, group)
    score = F.lit(0.0)
    for y, c in value_cols.items():
        lo, hi = F.col(f"_lo_{y}"), F.col(f"_hi_{y}")
        s = F.coalesce(F.when(hi > lo, (F.col(c) - lo) / (hi - lo)), F.lit(0.0))
        s = F.when(F.col(f"min_{y}"), F.lit(1.0) - s).otherwise(s)
        out = out.withColumn(f"s_{y}", s)
        score = score + F.col(f"w_{y}") * F.col(f"s_{y}")
    drop = [f"_lo_{y}" for y in value_cols] + [f"_hi_{y}" for y in value_cols]
    drop += [c for c in objectives.columns if c != group]
    return out.withColumn("score", score).drop(*drop)


def extreme_values(points: pd.DataFrame, value_cols: dict[str, str]) -> pd.DataFrame:
    """Two rows with the lowest and the highest value of every output, for :func:`value_ranges` to merge."""
    ends = points.iloc[[0, 0]].copy()
    for c in value_cols.values():
        ends[c] = [points[c].min(), points[c].max()]
    return ends


def leading_point(points: pd.DataFrame, goals: pd.DataFrame, value_cols: dict[str, str], id_col: str) -> pd.DataFrame:
    """The point of one study with the highest score, the lowest id on ties.

    ``goals`` starts with the study's objectives and value ranges; the score is that of
    :func:`scaled_objectives`, step by step, so both agree to the last bit.
    """
    goal, score = goals.iloc[0], np.zeros(len(points))
    for y, c in value_cols.items():
        lo, hi = goal[f"_lo_{y}"], goal[f"_hi_{y}"]
        s = (points[c].to_numpy() - lo) / (hi - lo) if hi > lo else np.zeros(len(points))
        s = 1.0 - s if goal[f"min_{y}"] else s
        score = score + goal[f"w_{y}"] * s
    return points.iloc[np.lexsort((points[id_col].to_numpy(), -score))[:1]]


def rank_observed_designs(designs: DataFrame, objectives: DataFrame) -> DataFrame:
    """Observed designs scored by their study's weighted objectives and ranked."""
    scored = scaled_objectives(designs, objectives, {y: y for y in DESIGN_OUTPUTS})
    w = Window.partitionBy("study").orderBy(F.desc("score"), "design_id")
    return scored.select("design_id", "study", "score", F.row_number().over(w).cast("int").alias("rank"))


def replicate_design_summary(designs: DataFrame) -> DataFrame:
    """Groups of a study's designs with identical inputs, with their ids and velocity spread."""
    return (designs.groupBy("study", *DESIGN_INPUTS)
            .agg(F.count(F.lit(1)).alias("n_designs"),
                 F.sort_array(F.collect_list("design_id")).alias("design_ids"),
                 (F.max("avg_vel") - F.min("avg_vel")).alias("avg_vel_spread"))
            .where(F.col("n_designs") >= 2))


def bounds_violations(designs: DataFrame, settings: DataFrame) -> DataFrame:
    """Every present input value outside its study's bounds; ends are inside."""
    entries = F.array(*[F.struct(F.lit(x).alias("variable"), F.col(x).alias("value")) for x in DESIGN_INPUTS])
    long = (designs.select("design_id", "study", F.inline(entries))
            .where(F.col("value").isNotNull() & ~F.isnan("value")))
    b = settings.where((F.col("role") == "input") & (F.col("hi") > F.col("lo"))).select("study", "variable", "lo", "hi")
    return (long.join(b, ["study", "variable"])
            .where((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi")))
            .select("design_id", "study", "variable", "value", "lo", "hi"))


HASH_PRIMES = tuple(np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _rotated(h: np.ndarray, bits: int) -> np.ndarray:
    return (h << np.uint64(bits)) | (h >> np.uint64(64 - bits))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * HASH_PRIMES[1]
    h = (h ^ (h >> np.uint64(29))) * HASH_PRIMES[2]
    return h ^ (h >> np.uint64(32))


def hashed_ids(key: int, ids: np.ndarray) -> np.ndarray:
    """``F.xxhash64(..., id)`` of many ids, where ``key`` is the hash of the columns before the id."""
    p1, p2, _, p4, p5 = HASH_PRIMES
    h = np.array([key]).view(np.uint64) + p5 + np.uint64(8)
    return _mixed(_rotated(h ^ _rotated(ids.astype(np.uint64) * p2, 31) * p1, 27) * p1 + p4)


def hashed_offsets(hashes: np.ndarray) -> np.ndarray:
    """``F.xxhash64(..., "offset")``, where ``hashes`` are those of the columns before that word."""
    p1, p2, p3, _, p5 = HASH_PRIMES
    start, rest = (np.frombuffer(part, kind).astype(np.uint64) for part, kind in ((b"offs", np.uint32), (b"et", np.uint8)))
    h = _rotated((hashes + p5 + np.uint64(6)) ^ start * p1, 23) * p2 + p3
    for letter in rest * p5:
        h = _rotated(h ^ letter, 11) * p1
    return _mixed(h)


HYPERCUBE_BLOCK = 50_000     # candidates that a task makes at once


def hypercube_blocks(studies: DataFrame, bounds: DataFrame, n: int = 20000, seed: int = 42) -> DataFrame:
    """Each study's bounds, once for every block of candidates; ``candidate_id`` is the block's first."""
    keys = [F.xxhash64(F.lit(seed), F.col("study"), F.lit(d)).alias(f"key_{x}") for d, x in enumerate(DESIGN_INPUTS)]
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"), F.lit(HYPERCUBE_BLOCK).cast("long")))
    return studies.select("study").distinct().join(bounds, "study").select("*", *keys, first.alias("candidate_id"))


def hypercube_points(blocks: pd.DataFrame, n: int) -> pd.DataFrame:
    """The candidates of some :func:`hypercube_blocks`, with their inputs and the inputs scaled to the bounds."""
    found = []
    for block in blocks.to_dict("records"):
        ids = np.arange(block["candidate_id"], min(block["candidate_id"] + HYPERCUBE_BLOCK, n))
        points = {"study": block["study"], "candidate_id": ids}
        for x in DESIGN_INPUTS:
            hashes = hashed_ids(block[f"key_{x}"], np.arange(n))
            stratum = np.empty(n)
            stratum[np.argsort(hashes.view(np.int64))] = np.arange(n)       # ids of one key never share a hash
            unit = (hashed_offsets(hashes[ids]) & np.uint64((1 << 52) - 1)) / float(1 << 52)
            lo, hi = block[f"lo_{x}"], block[f"hi_{x}"]
            points[x] = lo + (stratum[ids] + (0.001 + 0.998 * unit)) / n * (hi - lo)
            points[f"{x}_n"] = (points[x] - lo) / (hi - lo)
        found.append(pd.DataFrame(points))
    return pd.concat(found, ignore_index=True)


def latin_hypercube(studies: DataFrame, bounds: DataFrame, n: int = 20000, seed: int = 42) -> DataFrame:
    """``n`` candidates per study with exactly one point per stratum in every input.

    For each input, the strata are a permutation of ``0..n-1``: candidate ids ranked
    by a seeded hash within the study.  The point lies inside its stratum at a
    hashed offset kept 0.1 % away from the stratum's edges, so rounding never moves
    it to a neighbour.  Every value depends only on (seed, study, input, id), so the
    sample does not depend on partitioning, and tasks make their candidates from the
    study's bounds alone: no candidate is shuffled or sorted by Spark.
    """
    ship_package(studies.sparkSession)
    columns = ["study", "candidate_id", *DESIGN_INPUTS]

    def sample(batches):
        for blocks in batches:
            for i in range(len(blocks)):
                yield hypercube_points(blocks.iloc[i:i + 1], n)[columns]

    return spread(hypercube_blocks(studies, bounds, n, seed), "study", "candidate_id", per_core=4).mapInPandas(
        sample, "study string, candidate_id long, " + ", ".join(f"{x} double" for x in DESIGN_INPUTS))


def best_candidate(scored: DataFrame, keep: list[str]) -> DataFrame:
    """Per study, the highest-scoring row; the lowest ``candidate_id`` wins ties.

    Tasks first keep the best row of each study in every batch, so few rows are sorted by study.
    """
    rows = scored.select("study", *dict.fromkeys(["candidate_id", "score", *keep]))

    def leaders(batches):
        for batch in batches:
            yield batch.sort_values(["score", "candidate_id"], ascending=[False, True]).drop_duplicates("study")

    order = F.struct(F.col("score"), (-F.col("candidate_id")).alias("_neg_id"))
    return (rows.mapInPandas(leaders, rows.schema).groupBy("study").agg(F.max_by(F.struct(*keep), order).alias("_b"))
            .select("study", "_b.*"))


def surface_points(optima: pd.DataFrame, cfg: DesignConfig) -> pd.DataFrame:
    """The grid around each optimum in two inputs, with the inputs scaled to the study's bounds."""
    ids = np.arange(cfg.surface_steps ** 2)
    found = []
    for optimum in optima.to_dict("records"):
        points = {"study": optimum["study"], "point_id": ids} | {x: np.full(len(ids), optimum[x]) for x in DESIGN_INPUTS}
        for (x, half), step in zip(cfg.surface_axes, np.divmod(ids, cfg.surface_steps)):
            points[x] = points[x] - half + step / (cfg.surface_steps - 1) * (2 * half)
        for x in DESIGN_INPUTS:
            points[f"{x}_n"] = (points[x] - optimum[f"lo_{x}"]) / (optimum[f"hi_{x}"] - optimum[f"lo_{x}"])
        found.append(pd.DataFrame(points))
    return pd.concat(found, ignore_index=True)


def reliability_flags(best: DataFrame) -> DataFrame:
    """Three uncertainty verdicts of each study's optimum, per output and overall.

    Overall: high uncertainty when any output has ``std > 0.2 |mean|``.  Exported:
    Reliable when ``std < 0.2 |mean|``, else Verify.  Displayed: on
    ``std / max(|mean|, 1e-9)``, Reliable below 0.05, Marginal below 0.20, else Verify.
    """
    entries = F.array(*[F.struct(F.lit(y).alias("output"), F.col(f"{y}_mean").alias("mean"),
                                 F.col(f"{y}_std").alias("std")) for y in DESIGN_OUTPUTS])
    long = best.select("study", F.inline(entries))
    ratio = F.col("std") / F.greatest(F.abs(F.col("mean")), F.lit(1e-9))
    flagged = long.select(
        "study", "output", "mean", "std", ratio.alias("ratio"),
        (F.col("std") > F.lit(0.2) * F.abs(F.col("mean"))).alias("_high"),
        F.when(F.col("std") < F.lit(0.2) * F.abs(F.col("mean")), F.lit("Reliable")).otherwise(F.lit("Verify"))
         .alias("exported_status"),
        F.when(ratio < 0.05, F.lit("Reliable")).when(ratio < 0.20, F.lit("Marginal")).otherwise(F.lit("Verify"))
         .alias("displayed_status"))
    overall = flagged.groupBy("study").agg(F.bool_or("_high").alias("_any"))
    return (flagged.join(overall, "study")
            .withColumn("overall", F.when(F.col("_any"), F.lit("High uncertainty")).otherwise(F.lit("Low uncertainty")))
            .drop("_high", "_any"))


def score_histogram(scored: DataFrame, bins: int = 80) -> DataFrame:
    """Equal-width score histogram per study, all bins listed, last bin closed.

    A zero-width range is widened by 0.5 on each side.
    """
    rng = scored.groupBy("study").agg(F.min("score").alias("_lo0"), F.max("score").alias("_hi0"))
    rng = rng.select("study",
                     F.when(F.col("_hi0") > F.col("_lo0"), F.col("_lo0")).otherwise(F.col("_lo0") - 0.5).alias("lo"),
                     F.when(F.col("_hi0") > F.col("_lo0"), F.col("_hi0")).otherwise(F.col("_hi0") + 0.5).alias("hi"))
    rng = materialize(rng)
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = F.least(F.floor((F.col("score") - F.col("lo")) / width).cast("int"), F.lit(bins - 1))
    counts = scored.join(F.broadcast(rng), "study").groupBy("study", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = rng.select("study", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return (all_bins.join(counts, ["study", "bin"], "left")
            .select("study", "bin", (F.col("lo") + F.col("bin") * w).alias("bin_lo"),
                    (F.col("lo") + (F.col("bin") + 1) * w).alias("bin_hi"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def pareto_designs(designs: DataFrame, settings: DataFrame) -> DataFrame:
    """For each design, how many designs of its study are at least as good in all outputs and better in one.

    Outputs count as better when higher, unless the study's settings minimise them.
    """
    minimised = (settings.where(F.col("direction") == "min").groupBy("study")
                 .agg(F.collect_set("variable").alias("minimised")))
    lower = lambda y: F.coalesce(F.array_contains("minimised", y), F.lit(False))
    goals = designs.join(minimised, "study", "left").select(
        "design_id", "study", *[F.when(lower(y), -F.col(y)).otherwise(F.col(y)).alias(y) for y in DESIGN_OUTPUTS])

    def count_better(study: pd.DataFrame) -> pd.DataFrame:
        values = study[list(DESIGN_OUTPUTS)].to_numpy()
        beaten = [int(((values >= v).all(axis=1) & (values > v).any(axis=1)).sum()) for v in values]
        return study[["design_id", "study"]].assign(beaten_by=beaten)

    found = goals.groupBy("study").applyInPandas(count_better, "design_id long, study string, beaten_by long")
    return found.withColumn("pareto", F.col("beaten_by") == 0)
