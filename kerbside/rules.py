"""Business rules that determine which trips are included in the reports."""

from dataclasses import dataclass
from datetime import datetime


@dataclass(frozen=True)
class TripRules:
    """Reporting period and maximum valid trip distance.

    Both period bounds are inclusive wall-clock timestamps, so a period that ends at midnight
    includes only that instant of its last day. ``max_distance`` is in miles.
    """

    period_start: datetime = datetime(2015, 1, 15)
    period_end: datetime = datetime(2015, 2, 15)
    max_distance: float = 65.0

    def __post_init__(self) -> None:
        if self.period_start.tzinfo or self.period_end.tzinfo:
            raise ValueError("the period is in wall-clock time and takes no time zone")
        if self.period_end < self.period_start:
            raise ValueError(f"the period ends ({self.period_end}) before it starts")
        if not self.max_distance > 0:
            raise ValueError(f"max_distance must be positive, not {self.max_distance}")


DEFAULT_RULES = TripRules()
