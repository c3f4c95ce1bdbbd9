"""The catalog of counters included in the report."""

from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

# Each counter becomes a report column, so the catalog is treated as configuration rather than data.
MAX_LISTED_SOURCES = 1_000


class CounterSource(NamedTuple):
    source: str
    area: str
    kind: str


@dataclass(frozen=True)
class CounterCatalog:
    """The report's counters, sorted bytewise by name."""

    entries: tuple[CounterSource, ...]

    @classmethod
    def load(cls, counter_sources: DataFrame) -> Self:
        rows = counter_sources.select(*CounterSource._fields).take(
            MAX_LISTED_SOURCES + 1
        )
        if len(rows) > MAX_LISTED_SOURCES:
            raise ValueError(
                f"A report cannot list more than {MAX_LISTED_SOURCES} counters."
            )
        return cls(tuple(sorted(CounterSource(*row) for row in rows)))

    @property
    def sources(self) -> list[str]:
        return [entry.source for entry in self.entries]

    @property
    def queues(self) -> list[str]:
        """Names of the backlog counters."""
        return list(self.queue_areas)

    @property
    def queue_areas(self) -> dict[str, str]:
        return {
            entry.source: entry.area
            for entry in self.entries
            if entry.kind == "backlog"
        }

    @property
    def running_totals(self) -> list[str]:
        """Names of the cumulative counters, which increase monotonically between resets."""
        return [entry.source for entry in self.entries if entry.kind == "total"]
