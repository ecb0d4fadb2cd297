"""The reading-cleaning chain: hard limits, interquartile fence, neighbour spikes,
short gap fill and the drop of incomplete rows.

Hard limits and the fence are per-cell tests.  The spike rule and the gap fill look
at neighbouring rows of the session order, as array operations over sorted rows.  To keep one
long session from landing in a single task, the session order is cut into chunks of
``chunk_rows`` positions and each chunk borrows ``halo_rows`` rows from both
neighbours; the neighbourhood of a chunk's own rows is then complete, and the
borrowed rows are dropped afterwards.  Quartiles come from a pre-aggregated
``(value, count)`` table, so their buffers hold distinct values, not rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from cropwatch.config import CHANNELS, CleaningConfig
from cropwatch.runtime import ship_package

SESSION_KEYS = ("store", "session")
CLEAN_COLUMNS = ("store", "session", "pos", "source_file", "seq", "ts", "temp", "hum", "gas")
RULES = ("hard", "iqr", "neighbour")


def hard_limit_mask(df: DataFrame, limits: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Null every channel value outside its inclusive valid range; keep every row.

    ``hard_<c>`` is true when the value is NULL after the step, values that were
    already missing included.
    """
    limits = limits or CleaningConfig().limits
    out = df
    for c in CHANNELS:
        lo, hi = limits[c]
        keep = F.coalesce(F.col(c).between(F.lit(lo), F.lit(hi)), F.lit(False))
        out = out.withColumn(f"hard_{c}", ~keep).withColumn(c, F.when(keep, F.col(c)))
    return out


def _channel_values(df: DataFrame, keys) -> DataFrame:
    stacked = ", ".join(f"'{c}', `{c}`" for c in CHANNELS)
    return df.select(*keys, F.expr(f"stack({len(CHANNELS)}, {stacked}) as (channel, value)"))


def session_quartiles(masked: DataFrame, keys=SESSION_KEYS, exact: bool = True) -> DataFrame:
    """Per session: row count and the 25th and 75th percentiles of every channel.

    Exact quartiles interpolate linearly between closest ranks.  Values are first
    counted per ``(session, channel, value)``, a map-side combined aggregate, and the
    percentile is then taken with those counts as frequencies.
    """
    values = _channel_values(masked, keys)
    if exact:
        counted = values.groupBy(*keys, "channel", "value").agg(F.count(F.lit(1)).alias("_n"))
        aggs = [F.sum(F.when(F.col("channel") == CHANNELS[0], F.col("_n"))).alias("rows")]
        for c in CHANNELS:
            v = F.when(F.col("channel") == c, F.col("value"))
            aggs.append(F.percentile(v, F.array(F.lit(0.25), F.lit(0.75)), F.col("_n")).alias(f"_q_{c}"))
        q = counted.groupBy(*keys).agg(*aggs)
    else:
        aggs = [F.count_if(F.col("channel") == CHANNELS[0]).alias("rows")]
        for c in CHANNELS:
            v = F.when(F.col("channel") == c, F.col("value"))
            aggs.append(F.percentile_approx(v, [0.25, 0.75], 10000).alias(f"_q_{c}"))
        q = values.groupBy(*keys).agg(*aggs)
    cols = [*keys, "rows"]
    for c in CHANNELS:
        cols += [F.col(f"_q_{c}")[0].alias(f"q1_{c}"), F.col(f"_q_{c}")[1].alias(f"q3_{c}")]
    return q.select(*cols)


def approx_session_quartiles(masked: DataFrame, keys=SESSION_KEYS, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and median per session and channel from mergeable sketches.

    Each quantile is one of the values, and its rank is within ``n / accuracy`` of the
    target rank.  The sketches merge across tasks, so no session is gathered.
    """
    values = _channel_values(masked, keys).where(F.col("value").isNotNull())
    return (values.groupBy(*keys, "channel")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
            .select(*keys, "channel", "n", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")))


def iqr_outlier_mask(df: DataFrame, quartiles: DataFrame, fence: float = 3.5,
                     join_keys=SESSION_KEYS) -> DataFrame:
    """Null values strictly outside ``[q1 - fence*iqr, q3 + fence*iqr]`` of their session.

    ``iqr_<c>`` marks values nulled here.  ``join_keys`` lets chunked callers join on
    ``(session, chunk)`` so the window partitioning that follows is reused.
    """
    q_cols = [f"{p}_{c}" for c in CHANNELS for p in ("q1", "q3")]
    out = df.join(quartiles.select(*join_keys, *q_cols), list(join_keys))
    for c in CHANNELS:
        q1, q3 = F.col(f"q1_{c}"), F.col(f"q3_{c}")
        iqr = q3 - q1
        lo, hi = q1 - F.lit(fence) * iqr, q3 + F.lit(fence) * iqr
        v = F.col(c)
        flag = F.coalesce(v.isNotNull() & ((v < lo) | (v > hi)), F.lit(False))
        out = out.withColumn(f"iqr_{c}", flag).withColumn(c, F.when(~flag, v))
    return out.drop(*q_cols)


def add_chunks(df: DataFrame, chunk_rows: int, halo_rows: int) -> DataFrame:
    """Give every row its chunk, and copy the rows near a chunk edge into the neighbour.

    ``_core`` is true for the copy that belongs to its own chunk.
    """
    if halo_rows >= chunk_rows:
        raise ValueError("chunk_rows must exceed halo_rows")
    pos = F.col("pos")
    chunk = F.floor(pos / F.lit(chunk_rows)).cast("long")
    r = pos - chunk * F.lit(chunk_rows)
    targets = F.array_compact(F.array(
        chunk,
        F.when((r < F.lit(halo_rows)) & (chunk > 0), chunk - 1),
        F.when(r >= F.lit(chunk_rows - halo_rows), chunk + 1),
    ))
    return (df.withColumn("_home", chunk)
            .withColumn("_chunk", F.explode(targets))
            .withColumn("_core", F.col("_chunk") == F.col("_home"))
            .drop("_home"))


def quartiles_per_chunk(quartiles: DataFrame, chunk_rows: int, keys=SESSION_KEYS) -> DataFrame:
    """Repeat each session's quartiles once per chunk of its session order."""
    n_chunks = F.greatest(F.ceil(F.col("rows") / F.lit(chunk_rows)), F.lit(1)).cast("long")
    return quartiles.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)))


def spike_flags(values: np.ndarray, present: np.ndarray, cfg: CleaningConfig = CleaningConfig()) -> np.ndarray:
    """Which values of some channels, in session order along the last axis, are single-row spikes."""
    n = values.shape[-1]
    around = ((0, 0), (cfg.spike_before, cfg.spike_after))
    near, known = np.pad(values, around), np.pad(present, around)
    count, mean, squares = (np.zeros(values.shape) for _ in range(3))
    with np.errstate(divide="ignore", invalid="ignore"):
        for k in range(cfg.spike_before + cfg.spike_after + 1):     # Welford's running deviation
            there = known[:, k:k + n]
            count += there
            delta = near[:, k:k + n] - mean
            step = delta / count
            mean += np.where(there, step, 0.0)
            squares += np.where(there, delta * (delta - step), 0.0)
        reach = cfg.spike_multiplier * np.sqrt(squares / (count - 1.0))
        jumps = np.abs(np.diff(values))
        flags = np.zeros(values.shape, dtype=bool)
        flags[:, 1:-1] = (present[:, :-2] & present[:, 1:-1] & present[:, 2:]
                          & (jumps[:, :-1] > reach[:, 1:-1]) & (jumps[:, 1:] > reach[:, 1:-1]))
    return flags & (count >= max(cfg.spike_min_values, 2))


def filled_gaps(values: np.ndarray, present: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Values after a forward, then a backward fill of up to ``limit`` rows, and where there are any."""
    rows = np.arange(values.shape[-1])
    for _ in range(2):
        last = np.maximum.accumulate(np.where(present, rows, -1), axis=-1)
        present = (last >= 0) & (rows - last <= limit)
        values = np.take_along_axis(values, np.where(present, last, rows), axis=-1)
        values, present = values[:, ::-1], present[:, ::-1]
    return values, present


def _in_session_order(df: DataFrame, part_keys, cfg: CleaningConfig, spikes: bool, fill: bool) -> DataFrame:
    """Run the steps that look at neighbouring rows, one task call for each group of ``part_keys``.

    A step costs a few array operations a group; window functions would go through every row's frame anew.
    """
    ship_package(df.sparkSession)
    flags = [f"spike_{c}" for c in CHANNELS] if spikes else []
    schema = StructType([*df.schema.fields, *[StructField(name, BooleanType()) for name in flags]])

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.take(np.argsort(rows["pos"].to_numpy(), kind="stable"))
        present = np.stack([rows[c].is_valid().to_numpy() for c in CHANNELS])
        values = np.stack([rows[c].fill_null(0.0).to_numpy() for c in CHANNELS])
        if spikes:
            found = spike_flags(values, present, cfg)
            present = present & ~found
            for name, flag in zip(flags, found):
                rows = rows.append_column(name, pa.array(flag))
        if fill:
            values, present = filled_gaps(values, present, cfg.fill_limit)
        for c, value, there in zip(CHANNELS, values, present):
            rows = rows.set_column(rows.column_names.index(c), c, pa.array(value, mask=~there))
        return rows

    return df.groupBy(*part_keys).applyInArrow(run, schema)


def neighbour_spike_mask(df: DataFrame, cfg: CleaningConfig = CleaningConfig(),
                         part_keys=SESSION_KEYS) -> DataFrame:
    """Null single-row spikes that differ from both neighbours by more than m deviations.

    The deviation is the sample standard deviation of the non-null values from
    ``spike_before`` rows before to ``spike_after`` rows after, defined with at least
    ``spike_min_values`` of them.  All flags are computed from the values before the step.
    """
    return _in_session_order(df, part_keys, cfg, spikes=True, fill=False)


def gap_fill(df: DataFrame, limit: int = 3, part_keys=SESSION_KEYS) -> DataFrame:
    """Forward fill up to ``limit`` rows, then backward fill the rest up to ``limit`` rows."""
    return _in_session_order(df, part_keys, CleaningConfig(fill_limit=limit), spikes=False, fill=True)


def cleaning_stages(ordered: DataFrame, cfg: CleaningConfig = CleaningConfig(),
                    keys=SESSION_KEYS, quartiles: DataFrame | None = None,
                    through: str = "fill", typed: DataFrame | None = None) -> DataFrame:
    """All cleaning steps on ordered readings, one row per reading, with every flag.

    ``through`` stops after ``"spike"`` or runs the gap fill too (``"fill"``).  Rows
    are not dropped here; see :func:`clean_readings`.  Quartiles need no order, so
    when the unordered ``typed`` readings are given they are computed from those, in
    a branch that does not wait for the ordering shuffle.
    """
    hard = hard_limit_mask(ordered, cfg.limits)
    if quartiles is None:
        quartiles = session_quartiles(hard_limit_mask(typed, cfg.limits) if typed is not None else hard,
                                      keys, cfg.exact_quartiles)
    part = (*keys, "_chunk")
    # Cluster by (session, chunk) explicitly: a partitioning by session alone would
    # also satisfy the steps below and would put a long session into one task.
    # The count is given so adaptive execution does not merge these CPU-heavy
    # partitions by size; spark.sql.shuffle.partitions is sized for the cluster's data.
    n_parts = int(ordered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunked = add_chunks(hard, cfg.chunk_rows, cfg.halo_rows).repartition(n_parts, *part)
    # Build the join's hash table from the small quartile side, so the readings keep
    # their (session, chunk) partitioning for the steps below.
    per_chunk = quartiles_per_chunk(quartiles, cfg.chunk_rows, keys).hint("shuffle_hash")
    out = iqr_outlier_mask(chunked, per_chunk, cfg.iqr_fence, join_keys=part)
    out = _in_session_order(out, part, cfg, spikes=True, fill=through == "fill")
    return out.where(F.col("_core")).drop("_chunk", "_core")


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows whose three channels are all present."""
    return df.dropna(subset=list(CHANNELS))


def clean_readings(ordered: DataFrame, cfg: CleaningConfig = CleaningConfig(),
                   keys=SESSION_KEYS, typed: DataFrame | None = None) -> DataFrame:
    """Cleaned readings: every step with its defaults, then incomplete rows dropped."""
    return drop_incomplete(cleaning_stages(ordered, cfg, keys, typed=typed)).select(*CLEAN_COLUMNS)


def removal_counts(stages: DataFrame, keys=SESSION_KEYS) -> DataFrame:
    """Nine rows per session: cells nulled by each rule in each channel, zeros included."""
    aggs = []
    entries = []
    for c in CHANNELS:
        for rule, prefix in zip(RULES, ("hard", "iqr", "spike")):
            name = f"_{rule}_{c}"
            aggs.append(F.count_if(F.col(f"{prefix}_{c}")).alias(name))
            entries.append(F.struct(F.lit(c).alias("channel"), F.lit(rule).alias("rule"),
                                    F.col(name).alias("n")))
    return (stages.groupBy(*keys).agg(*aggs)
            .select(*keys, F.inline(F.array(*entries))))
