"""An inclusive range of calendar dates."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date

from orderloom.errors import InvalidArgument


@dataclass(frozen=True)
class Period:
    """The dates from ``start`` to ``end``, inclusive. ``start`` must not be after ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if not (isinstance(self.start, date) and isinstance(self.end, date)):
            raise InvalidArgument(
                "a period is made of two dates; use Period.parse for text"
            )
        if self.start > self.end:
            raise InvalidArgument(
                f"the period starts on {self.start}, after its end {self.end}"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> Period:
        """Parse a period from two ``YYYY-MM-DD`` strings."""
        return cls(_parse_day(start), _parse_day(end))

    @classmethod
    def month(cls, month: str) -> Period:
        """Return the period covering a full ``YYYY-MM`` month."""
        first_day = _parse_day(f"{month}-01")
        return cls(
            first_day,
            first_day.replace(
                day=calendar.monthrange(first_day.year, first_day.month)[1]
            ),
        )

    def as_text(self) -> dict[str, str]:
        """Return the bounds as ISO date strings, as stored in manifests."""
        return {"inicio": self.start.isoformat(), "fim": self.end.isoformat()}


def _parse_day(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise InvalidArgument(f"{text!r} is not a YYYY-MM-DD date") from None
