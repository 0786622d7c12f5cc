"""Track pending work between pipeline steps so that no step has to scan old partitions.

Before writing, a step records the earliest start time it will write. The downstream step reads
from that timestamp and clears it only when done, so pending work survives a crash at any point.
"""

from dataclasses import dataclass
from datetime import datetime

from runlens.functions.times import to_naive_utc
from runlens.sources.store import Store

ALL_TIME = datetime.min


@dataclass(frozen=True)
class Backlog:
    """Tracks the rows of a date-partitioned table that a step has not yet processed."""

    name: str

    def extend(self, store: Store, since: datetime) -> None:
        """Mark rows at or after `since` as pending."""
        if to_naive_utc(since) < (self.since(store) or datetime.max):
            store.progress.update(**{self.name: to_naive_utc(since).isoformat()})

    def since(self, store: Store) -> datetime | None:
        """Return the earliest pending time, if any. All rows are pending until the step has run."""
        pending_since = store.progress.read().get(self.name, ALL_TIME.isoformat())
        return pending_since and datetime.fromisoformat(pending_since)

    def clear(self, store: Store) -> None:
        """Mark all pending rows as processed."""
        store.progress.update(**{self.name: None})


UNENRICHED_RUNS = Backlog("unenriched_since")
UNINDEXED_INCIDENTS = Backlog("unindexed_since")
UNAGGREGATED_RUNS = Backlog("unsummed_since")
