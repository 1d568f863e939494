"""Reporting periods.

A monthly report names a current month ``cm``; the retrospective also reads
the previous month ``pm`` and the one before it ``bpm``, and the monthly
filters stop before the next month ``nm``. Everything is an explicit,
validated calendar month in UTC.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Period:
    """The calendar month a report is about."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"month must be 1..12, got {self.month}")
        if not 1 <= self.year <= 9999:
            raise ValueError(f"year out of range: {self.year}")

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse ``yyyy-MM``."""
        parts = text.strip().split("-")
        if len(parts) != 2:
            raise ValueError(f"expected yyyy-MM, got {text!r}")
        return cls(int(parts[0]), int(parts[1]))

    @classmethod
    def for_month_number(cls, month: int, as_of: date) -> "Period":
        """A bare month number as a monthly command takes it.

        The year is that of ``as_of``, except that December always means the
        December before ``as_of``'s year, the month a January run reports on.
        """
        year = as_of.year - 1 if month == 12 else as_of.year
        return cls(year, month)

    def shift(self, months: int) -> "Period":
        index = self.year * 12 + (self.month - 1) + months
        return Period(index // 12, index % 12 + 1)

    @property
    def start(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def next_start(self) -> date:
        return self.shift(1).start

    @property
    def label(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @property
    def name(self) -> str:
        """English month name, e.g. ``March``."""
        return calendar.month_name[self.month]

    @property
    def cm(self) -> str:
        return self.label

    @property
    def pm(self) -> str:
        return self.shift(-1).label

    @property
    def bpm(self) -> str:
        return self.shift(-2).label

    @property
    def nm(self) -> str:
        return self.shift(1).label

    @property
    def retro_months(self) -> list[str]:
        """The three report months, oldest first: bpm, pm, cm."""
        return [self.bpm, self.pm, self.cm]

    @property
    def lookback_start(self) -> date:
        """First day of ``bpm``: the retrospective reads partitions from here on."""
        return self.shift(-2).start


# DuckDB CTE ``period`` for reference SQL: the latest month with usage (UTC)
# as the report month, with its first day, the next month's first day, the
# lookback start and the three month labels.
LATEST_PERIOD_SQL = """period AS (
    SELECT cm_start,
           CAST(cm_start + INTERVAL 1 MONTH AS DATE) AS nm_start,
           CAST(cm_start - INTERVAL 2 MONTH AS DATE) AS bpm_start,
           strftime(cm_start - INTERVAL 2 MONTH, '%Y-%m') AS bpm,
           strftime(cm_start - INTERVAL 1 MONTH, '%Y-%m') AS pm,
           strftime(cm_start, '%Y-%m') AS cm
    FROM (SELECT CAST(date_trunc('month', max(usage_start_time) AT TIME ZONE 'UTC') AS DATE) AS cm_start
          FROM billing_lines)
)"""
