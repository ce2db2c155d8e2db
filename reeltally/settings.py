"""Run settings and the reporting periods derived from the run date."""

from __future__ import annotations

import calendar
import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta
from typing import NamedTuple


class DateRange(NamedTuple):
    """An inclusive range of calendar days."""

    first: date
    last: date

    @property
    def length(self) -> int:
        return (self.last - self.first).days + 1

    def days(self) -> list[date]:
        return [self.first + timedelta(days=offset) for offset in range(self.length)]


def to_date_ranges(days: Iterable[date]) -> list[DateRange]:
    """Merge dates into the fewest contiguous ranges that cover exactly those dates."""
    date_ranges: list[DateRange] = []
    for day in sorted(set(days)):
        is_consecutive = date_ranges and date_ranges[-1].last == day - timedelta(days=1)
        date_ranges.append(
            DateRange(date_ranges.pop().first if is_consecutive else day, day)
        )
    return date_ranges


def parse_day(text: str) -> date:
    """Parse a YYYY-MM-DD date, rejecting any other format."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {text!r}")
    return date.fromisoformat(text)


def shift_months(day: date, months: int) -> date:
    """Shift a date by whole months, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


@dataclass(frozen=True)
class Settings:
    """Configuration for a run, excluding its input tables.

    Attributes:
        as_of: The run date. The report covers the previous day.
        price: Revenue per charge, since payment records have no amount.
        cohorts: Number of oldest cohorts averaged to predict lifetime revenue.
        horizon: Number of payment months included in a cohort's lifetime.
        playback_cutoff: If given, the report uses only playbacks that start strictly after it.
    """

    as_of: date = field(default_factory=date.today)
    price: int = 299
    cohorts: int = 11
    horizon: int = 6
    playback_cutoff: datetime | None = None

    def __post_init__(self) -> None:
        for name in ("price", "cohorts", "horizon"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive, got {getattr(self, name)}")
        if self.playback_cutoff and self.playback_cutoff.tzinfo is not None:
            raise ValueError(
                "playback_cutoff is a wall-clock time and takes no time zone"
            )

    def anchor(self, months_back: int) -> date:
        """Return the report day for a run `months_back` months earlier.

        The months are subtracted before the day, so a run on 1 March compares the last day of
        February with 31 January.
        """
        return shift_months(self.as_of, -months_back) - timedelta(days=1)

    def month(self, months_back: int = 0) -> DateRange:
        """Return the calendar month `months_back` months before the run date."""
        first = shift_months(self.as_of.replace(day=1), -months_back)
        return DateRange(first, shift_months(first, 1) - timedelta(days=1))

    @property
    def midnight(self) -> datetime:
        """The timestamp at the start of the run date."""
        return datetime.combine(self.as_of, time())

    @property
    def window(self) -> DateRange:
        """The date range of the trend charts, from the comparison day to the report day."""
        return DateRange(self.anchor(1), self.anchor(0))


# Named queries default to a fixed run date so that results are reproducible for the same input.
PINNED_SETTINGS = Settings(
    as_of=date(2024, 11, 10), playback_cutoff=datetime(2024, 9, 16)
)
