"""Fixed-point sums and means that are independent of row order.

Durations have millisecond precision and scanned gigabytes have two decimals, but both are stored as
doubles. Summing them as integer units keeps ties, thresholds and rankings deterministic. The sum is
exact up to 2 ** 53 units (285,000 years in milliseconds) and cannot overflow.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide


@dataclass(frozen=True)
class FixedPoint:
    """Exact aggregates of doubles that are multiples of `1 / scale`, given as SQL expressions."""

    scale: int

    def nearest(self, value: str) -> Column:
        """Round to the nearest unit, half away from zero, avoiding `round`'s decimal conversion."""
        return expr(
            f"bigint(({value}) * {self.scale} + signum({value}) / 2) / {self.scale}"
        )

    def total_units(self, value: str) -> Column:
        """Return the sum of the non-null values in whole units of `1 / scale`."""
        return expr(self._total_units(value))

    def sum(self, value: str) -> Column:
        """Return the sum of the non-null values, or null if there are none."""
        return expr(f"{self._total_units(value)} / {self.scale}")

    def mean(self, value: str) -> Column:
        """Return the mean of the non-null values, or null if there are none."""
        return self.mean_of(self._total_units(value), f"count({value})")

    def mean_of(self, units: str, count: str) -> Column:
        """Return the mean of `count` values that sum to `units`, or null if `count` is 0."""
        return expr(f"try_divide({units}, ({count}) * {self.scale})")

    def _total_units(self, value: str) -> str:
        return f"sum(rint(({value}) * {self.scale}))"


SECONDS = FixedPoint(1000)
GIGABYTES = FixedPoint(100)


def format_decimal(value: Column, places: int) -> Column:
    """Format `value` with exactly `places` decimal places, rounding half away from zero."""
    return value.cast(f"decimal(38,{places})").cast("string")


def percent_change(value: Column, baseline: Column) -> Column:
    """Return the percent change from `baseline` to `value`, or null if `baseline` is 0."""
    return (try_divide(value, baseline) - 1) * 100
