"""Default job parameters and the date window used by most jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import col

MARKET_TIME_ZONE = "America/New_York"
LOOKBACK_DAYS = 29
TRAIN_RATIO = 0.8
SEED = 11

# Floating-point tolerance: computed values with a smaller magnitude are treated as zero.
EPSILON = 1e-9

_EPOCH = date(1970, 1, 1)


def market_today() -> date:
    """Return the current date in the exchange's time zone."""
    return datetime.now(ZoneInfo(MARKET_TIME_ZONE)).date()


@dataclass(frozen=True)
class DateWindow:
    """An inclusive range of calendar dates."""

    start: date
    end: date

    @classmethod
    def ending(
        cls, today: date, days: int = LOOKBACK_DAYS, param_name: str = "lookback_days"
    ) -> DateWindow:
        """Create a window of ``days`` days ending on ``today``. ``param_name`` is used in validation errors."""
        if days < 1:
            raise ValueError(f"{param_name} must be at least 1, got {days}")
        return cls(today - timedelta(days=days - 1), today)

    def holds(self, column: str = "date") -> Column:
        """Return a predicate that is true when ``column`` falls within the window."""
        return col(column).between(self.start, self.end)

    def days(self) -> list[date]:
        """Return all dates in the window in ascending order."""
        return [self.start + timedelta(days=offset) for offset in range(len(self))]

    def epoch_days(self) -> tuple[int, int]:
        """Return the start and end dates as days since 1970-01-01."""
        return (self.start - _EPOCH).days, (self.end - _EPOCH).days

    def __len__(self) -> int:
        return (self.end - self.start).days + 1

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"
