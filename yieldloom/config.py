"""Business rules that can be configured per deployment."""

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class Settings:
    """Thresholds shared by sensor selection, validation and feature engineering.

    Attributes:
        n_sensors: Maximum number of raw sensors to select. None selects all eligible sensors.
        min_sensors: Minimum number of eligible sensors. A load fails if there are fewer.
        max_missing: A sensor is eligible only if its missing rate is strictly below this.
        gap_threshold: An interval between runs strictly longer than this is a freshness gap.
        pass_code: Raw outcome code of a passed run. Every other code counts as a failure.
        fail_code: Raw outcome code of a run that is known to have failed.
        iqr_multiplier: Distance from the quartiles to the outlier bounds, in interquartile ranges.
        n_feature_sensors: Number of top-ranked sensors that get rolling features.
        window_rows: Rolling window size in runs, including the current run.
        min_periods: Minimum number of non-null readings in a window to compute a rolling mean.
        record_fills: Whether each fact row records which of its readings were imputed.
    """

    n_sensors: int | None = 12
    min_sensors: int = 1
    max_missing: float = 0.02
    gap_threshold: timedelta = timedelta(hours=6)
    pass_code: int = -1
    fail_code: int = 1
    iqr_multiplier: float = 3.0
    n_feature_sensors: int = 4
    window_rows: int = 10
    min_periods: int = 1
    record_fills: bool = False

    def __post_init__(self) -> None:
        if self.n_sensors is not None and self.n_sensors < 1:
            raise ValueError("n_sensors must be positive")
        if not 0 <= self.min_sensors <= (self.n_sensors or self.min_sensors):
            raise ValueError("min_sensors must lie between 0 and n_sensors")
        if self.n_feature_sensors < 0:
            raise ValueError("n_feature_sensors must not be negative")
        if not 0 < self.max_missing <= 1:
            raise ValueError("max_missing must be a share above 0 and at most 1")
        if self.gap_threshold <= timedelta(0):
            raise ValueError("gap_threshold must be positive")
        if self.iqr_multiplier < 0:
            raise ValueError("iqr_multiplier must not be negative")
        if not 1 <= self.min_periods <= self.window_rows:
            raise ValueError("min_periods must lie between 1 and window_rows")

    @property
    def gap_micros(self) -> int:
        """The gap threshold in microseconds."""
        return self.gap_threshold // timedelta(microseconds=1)

    @property
    def lookback(self) -> int:
        """The number of preceding runs needed to compute a run's rolling features."""
        return max(1, self.window_rows - 1)


DEFAULTS = Settings()
