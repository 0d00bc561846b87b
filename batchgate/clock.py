"""The as-of timestamp and lookback window of a gate run."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

DEFAULT_LOOKBACK_DAYS = 3


@dataclass(frozen=True)
class GateClock:
    """A fixed as-of time shared by the lookback window, deadline checks and trigger timestamps."""

    as_of: datetime
    lookback_days: int = DEFAULT_LOOKBACK_DAYS

    def __post_init__(self) -> None:
        if self.as_of.utcoffset() is None:
            raise ValueError(f"The clock needs a time zone: {self.as_of}")
        if self.lookback_days < 0:
            raise ValueError(f"The lookback cannot be negative: {self.lookback_days}")

    @classmethod
    def now(cls, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> GateClock:
        return cls(datetime.now(UTC), lookback_days)

    @property
    def today(self) -> date:
        """The UTC date of ``as_of``."""
        return self.as_of.astimezone(UTC).date()

    @property
    def since(self) -> date:
        """The earliest business date in the lookback window. The window has no upper bound."""
        return self.today - timedelta(days=self.lookback_days)

    def later(self, elapsed: timedelta) -> GateClock:
        return GateClock(self.as_of.astimezone(UTC) + elapsed, self.lookback_days)


def parse_batch_date(text: str) -> date:
    """Parse a business date, raising ``ValueError`` unless it is a valid ``YYYY-MM-DD`` date."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"A batch date must be written YYYY-MM-DD: {text!r}")
    return date.fromisoformat(text)
