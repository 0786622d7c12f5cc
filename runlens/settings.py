"""Filters and thresholds for identifying runs, detecting incidents and scoring model health."""

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class Settings:
    """Configurable filters and thresholds for a deployment."""

    # A statement counts as a run when its query tag matches this app and one of these types.
    app: str = "dbt"
    resource_types: tuple[str, ...] = ("model", "test", "seed", "snapshot")

    # A run is flagged when it is strictly above these thresholds.
    slow_seconds: float = 300
    critical_seconds: float = 600
    queue_wait_seconds: float = 30

    # Lookback window for the initial load of an empty staging table.
    lookback: timedelta = timedelta(days=30)

    # The health score is the success rate minus these penalties.
    slowdown_ratio: float = 1.25
    slowdown_penalty: float = 5
    spill_penalty: float = 10


DEFAULTS = Settings()
