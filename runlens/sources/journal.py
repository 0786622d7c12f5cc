"""Key-value state persisted between job runs, such as high-water marks and counters."""

import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from runlens.sources.files import write_text_atomic, exists, read_text


@dataclass(frozen=True)
class MetadataLog:
    """A directory of versioned JSON snapshots, with the latest as current. Updates are atomic."""

    spark: SparkSession
    path: str

    def read(self) -> dict[str, Any]:
        """Return the current state, or an empty dict before the first update."""
        return self._values(self._length())

    def update(self, **changes: Any) -> None:
        """Merge `changes` into the current state, skipping the write if nothing changes."""
        num_entries = self._length()
        state = self._values(num_entries)
        if state | changes != state:
            write_text_atomic(
                self.spark, self._entry(num_entries), json.dumps(state | changes)
            )

    def _values(self, num_entries: int) -> dict[str, Any]:
        return (
            json.loads(read_text(self.spark, self._entry(num_entries - 1)))
            if num_entries
            else {}
        )

    def _length(self) -> int:
        """Count entries by binary search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._entry(version))

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=is_missing
        )

    def _entry(self, version: int) -> str:
        return f"{self.path}/{version}.json"
