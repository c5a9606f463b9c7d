"""Business defaults shared by the reports. Each can be overridden per call."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Period:
    """A date range that includes both its first and last day."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(f"period ends before it starts: {self}")

    def __str__(self) -> str:
        return f"{self.first_day}..{self.last_day}"

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse a period in the format ``2017-01-01..2017-03-31``."""
        first_day, last_day = text.split("..")
        return cls(date.fromisoformat(first_day), date.fromisoformat(last_day))


# The store's home market, and the two periods compared to measure churn.
HOME_COUNTRY = "USA"
OPENING_PERIOD = Period(date(2017, 1, 1), date(2017, 3, 31))
CLOSING_PERIOD = Period(date(2020, 11, 1), date(2020, 12, 31))

# Months without a purchase after which a customer counts as inactive.
INACTIVE_MONTHS = 3

# Attribution window: days after a campaign response in which a purchase is attributed to it.
ATTRIBUTION_DAYS = 7
