"""The shape of a readings workload: key columns, date column, measures and trailing horizons."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Horizon:
    """A trailing window ``date >= as_of - days``; ``name`` is the suffix of the result column."""

    name: str
    days: int


# The four measures of a dam reading, in the order the summary tables store them.
MEASURES: tuple[str, ...] = ("storage_volume", "percentage_full", "storage_inflow", "storage_release")

# The three trailing horizons: a "year" is 365 days, so 5 and 20 years are 1825 and 7300 days.
HORIZONS: tuple[Horizon, ...] = (
    Horizon("12_months", 365),
    Horizon("5_years", 1825),
    Horizon("20_years", 7300),
)


@dataclass(frozen=True)
class ReadingSpec:
    """Column names of a readings table and the horizons to summarise it over."""

    key: str = "dam_id"
    date: str = "date"
    measures: tuple[str, ...] = MEASURES
    horizons: tuple[Horizon, ...] = HORIZONS
    # Columns that order writes of the same (key, date): the greatest tuple is the last write.
    write_order: tuple[str, ...] = ("snapshot_id", "position")

    @property
    def longest(self) -> Horizon:
        return max(self.horizons, key=lambda h: h.days)

    def average_columns(self) -> list[str]:
        """Result columns ``avg_{measure}_{horizon}``, measure-major."""
        return [f"avg_{m}_{h.name}" for m in self.measures for h in self.horizons]


DEFAULT_SPEC = ReadingSpec()
