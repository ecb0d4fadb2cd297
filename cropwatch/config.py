"""Default parameters of every job, as frozen dataclasses.

Every job takes its config as an argument so a caller can change any of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Sensor channels in their fixed order.
CHANNELS: tuple[str, ...] = ("temp", "hum", "gas")

# Physical valid ranges per channel, inclusive: temp in deg C, hum in % RH, gas in ppm.
DEFAULT_LIMITS: dict[str, tuple[float, float]] = {
    "temp": (0.0, 50.0),
    "hum": (0.0, 100.0),
    "gas": (0.0, 999.0),
}

# The nine model features, in the order the sideways fill walks them.
FEATURES: tuple[str, ...] = (
    "lag1", "lag2", "lag3", "roll3_mean", "roll3_std", "d_gas", "d_temp", "d_hum",
)
FEATURE_COLUMNS: tuple[str, ...] = ("day_index",) + FEATURES

# Model names as stored with saved sessions.
RANDOM_FOREST = "Random Forest"
GRADIENT_BOOST = "Gradient Boost"


@dataclass(frozen=True)
class CleaningConfig:
    """Parameters of the reading-cleaning chain."""

    limits: dict[str, tuple[float, float]] = field(default_factory=lambda: dict(DEFAULT_LIMITS))
    iqr_fence: float = 3.5
    spike_multiplier: float = 3.0
    spike_before: int = 5          # rows before the tested row in the deviation window
    spike_after: int = 4           # rows after it
    spike_min_values: int = 3      # deviation needs at least this many values
    fill_limit: int = 3            # forward, then backward fill reach in rows
    chunk_rows: int = 4_000        # session rows that a task looks at together
    exact_quartiles: bool = True

    @property
    def halo_rows(self) -> int:
        """Rows a chunk borrows from each neighbour so every window sees whole frames.

        A filled value at row i reads spike flags up to ``fill_limit`` rows away, and a
        spike flag reads values ``spike_before`` rows back and ``spike_after`` forward.
        """
        return self.fill_limit + max(self.spike_before, self.spike_after, 1) + 2


@dataclass(frozen=True)
class ForecastConfig:
    """Thresholds and horizon of the spoilage forecast."""

    warning: float = 220.0
    critical: float = 260.0
    streak: int = 3
    horizon: int = 180
    min_rows: int = 3

    def levels(self) -> list[tuple[str, float]]:
        return [("warning", float(self.warning)), ("critical", float(self.critical))]


@dataclass(frozen=True)
class EvaluationConfig:
    """Thresholds and tolerance of the model evaluation."""

    warning: float = 220.0
    critical: float = 260.0
    tolerance_pct: float = 5.0
    min_tolerance: float = 1.0
    range_pad: float = 5.0


@dataclass(frozen=True)
class ForestConfig:
    """Random forest hyperparameters."""

    n_trees: int = 500
    max_depth: int | None = None
    min_samples_split: int = 2
    seed: int = 42


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters."""

    n_stages: int = 300
    learning_rate: float = 0.05
    max_depth: int = 3
    subsample: float = 0.8
    seed: int = 42


# Nozzle design variables: inputs, outputs and output directions.
DESIGN_INPUTS: tuple[str, ...] = ("angle", "protrusion", "small_dia", "big_dia", "hole_dia")
DESIGN_OUTPUTS: tuple[str, ...] = ("max_vel", "avg_vel", "flow_uniformity", "pressure_drop", "volume_flow")

# Default search bounds of the inputs (angle in degrees, the rest in mm).
DEFAULT_BOUNDS: dict[str, tuple[float, float]] = {
    "angle": (15.0, 50.0),
    "protrusion": (60.0, 130.0),
    "small_dia": (32.0, 65.0),
    "big_dia": (55.0, 85.0),
    "hole_dia": (18.0, 25.0),
}

# Default objective weights; pressure_drop is minimised, the rest maximised.
DEFAULT_WEIGHTS: dict[str, float] = {
    "avg_vel": 0.35,
    "flow_uniformity": 0.25,
    "pressure_drop": 0.20,
    "max_vel": 0.15,
    "volume_flow": 0.05,
}


@dataclass(frozen=True)
class DesignConfig:
    """Parameters of the surrogate design search."""

    n_candidates: int = 20000
    seed: int = 42
    weight_tolerance: float = 0.01
    length_scale_bounds: tuple[float, float] = (1e-5, 1e5)
    grid_points: int = 41            # coarse grid over log length scale
    jitter: float = 1e-10
    folds_per_task: int = 8          # leave-one-out fits of a study and output in one task
    candidates_per_task: int = 5000  # candidate rows scored per model copy
    surface_steps: int = 60
    surface_axes: tuple[tuple[str, float], tuple[str, float]] = (("angle", 10.0), ("protrusion", 20.0))
    histogram_bins: int = 80
