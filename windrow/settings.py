"""Column groups, physical constants and default job parameters."""

import math
from dataclasses import dataclass
from datetime import date

POINT_COLUMNS = ("latitude", "longitude")
READING_KEY = ("valid_time", *POINT_COLUMNS)
FORECAST_KEY = ("model_name", "init_time", "step", *POINT_COLUMNS)
# Partition column of date-partitioned tables, derived from ``valid_time``.
VALID_DATE = "valid_date"

WIND_COLUMNS = ("u10", "v10")
MODELLED_COLUMNS = ("t2m", "u10", "v10", "msl")
MEASURED_COLUMNS = (*MODELLED_COLUMNS, "sp", "d2m")
STATIC_COLUMNS = ("z", "lsm")

# Maps each modelled column to the short name used by weather models.
SHORT_NAMES = {"t2m": "2t", "u10": "10u", "v10": "10v", "msl": "msl"}

# Standard gravity in m/s2, used to convert geopotential to height.
GRAVITY = 9.80665
# Degrees between neighbouring grid points.
GRID_SPACING = 0.25

# The training loss weights wind errors by 1, and temperature and pressure (in units of 500 Pa)
# errors by 0.1.
SECONDARY_LOSS_WEIGHT = 0.1
PRESSURE_LOSS_UNIT = 500.0

# Epochs without improvement before early stopping, and the cosine schedule's final learning rate.
EARLY_STOPPING_PATIENCE = 15
MIN_LEARNING_RATE = 1e-6

SPLITS = ("train", "val", "test")


@dataclass(frozen=True)
class SplitFractions:
    """The last ``test`` fraction of timestamps is held out; ``train`` is a fraction of the rest."""

    test: float = 0.15
    train: float = 0.7

    def __post_init__(self):
        if not (0 <= self.test <= 1 and 0 <= self.train <= 1):
            raise ValueError(f"shares must lie between 0 and 1: {self}")


@dataclass(frozen=True)
class WindowShape:
    """The layout of a sample window, in positions on the time axis.

    A window has two inputs: *past* at its start and *now* ``history`` positions later. Targets
    follow every ``stride`` positions, up to ``horizon`` positions after *now*.
    """

    history: int = 24
    stride: int = 1
    horizon: int = 12
    batch_size: int = 2

    def __post_init__(self):
        if min(self.history, self.stride, self.horizon, self.batch_size) < 1:
            raise ValueError(f"window lengths must be positive: {self}")

    @property
    def steps(self) -> int:
        return max(1, self.horizon // self.stride)

    @property
    def span(self) -> int:
        """Offset of the last target from the window start."""
        return self.history + self.stride * self.steps

    @property
    def target_offsets(self) -> range:
        """Offsets of the targets from the window start."""
        return range(self.history + self.stride, self.span + 1, self.stride)


@dataclass(frozen=True)
class ComparisonModels:
    """Names of the fine-tuned model under evaluation and its base model in the forecast table."""

    tuned: str = "tuned"
    base: str = "base"


@dataclass(frozen=True)
class AxisRange:
    """Evenly spaced coordinates from ``start`` to ``stop``, inclusive."""

    start: float
    stop: float
    spacing: float = GRID_SPACING

    def __post_init__(self):
        if self.spacing <= 0:
            raise ValueError(f"spacing must be positive: {self}")

    @property
    def size(self) -> int:
        return max(0, math.ceil((self.stop - self.start) / self.spacing + 0.5))


@dataclass(frozen=True)
class Region:
    """A regular grid; defaults to the Iberian Peninsula."""

    latitudes: AxisRange = AxisRange(36.0, 44.0)
    longitudes: AxisRange = AxisRange(-10.0, 4.0)


@dataclass(frozen=True)
class Period:
    """The inclusive date range to load, requested in blocks of ``block_days`` days."""

    start: date = date(2024, 1, 1)
    end: date = date(2025, 12, 31)
    block_days: int = 32

    def __post_init__(self):
        if self.end < self.start or self.block_days < 1:
            raise ValueError(f"the period holds no block: {self}")

    @property
    def blocks(self) -> int:
        return (self.end - self.start).days // self.block_days + 1


@dataclass(frozen=True)
class Phase:
    """A training phase that sweeps ``learning_rates`` on rollouts of ``steps`` steps."""

    name: str
    steps: int
    learning_rates: tuple[float, ...]
    max_epochs: int
    min_delta: float


# Training schedule: each phase uses longer rollouts and lower learning rates.
PHASES = (
    Phase(
        "fase1",
        steps=1,
        learning_rates=(2e-4, 1e-4, 5e-5),
        max_epochs=100,
        min_delta=0.0001,
    ),
    Phase(
        "fase2",
        steps=6,
        learning_rates=(5e-5, 1e-5, 5e-6),
        max_epochs=100,
        min_delta=0.01,
    ),
    Phase(
        "fase3",
        steps=12,
        learning_rates=(1e-5, 5e-6, 1e-6),
        max_epochs=25,
        min_delta=0.1,
    ),
)
