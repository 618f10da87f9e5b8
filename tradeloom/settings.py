"""Job settings that make a run reproducible."""

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from tradeloom.risk.model import RiskModel


@dataclass(frozen=True)
class DaySpan:
    """An inclusive range of calendar dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the span ends on {self.last}, before it starts on {self.first}"
            )

    def __len__(self) -> int:
        return (self.last - self.first).days + 1


@dataclass(frozen=True)
class Settings:
    """Run parameters. Jobs use no system clock or unseeded RNG, so the same inputs and settings give the same tables.

    Attributes:
        as_of: the timestamp that jobs use as the current time.
        seed: the seed for all random values.
        first_day: the first day to generate trades for; defaults to two days before `as_of`.
        days_ahead: the number of days to generate after the first.
        allocations_per_day: the number of allocations to generate per day.
        shift_months: the number of months to shift historical data forward.
        withdrawn_share: the fraction of shifted allocations sampled to have their confirmation removed.
        dropped_lei_share: the fraction of master rows whose LEI is removed.
        dedupe_registry: whether to keep only the last registry record per LEI and legal name before building.
        recent_registry_share: if set, use only this fraction of registry records, most recently updated first.
        risk: the risk scoring model.
    """

    as_of: datetime = datetime(2024, 6, 14, 12)
    seed: int = 42
    first_day: date | None = None
    days_ahead: int = 60
    allocations_per_day: int = 32_400
    shift_months: int = 11
    withdrawn_share: float = 0.5
    dropped_lei_share: float = 0.05
    dedupe_registry: bool = False
    recent_registry_share: float | None = None
    risk: RiskModel = field(default_factory=RiskModel)

    @property
    def today(self) -> date:
        return self.as_of.date()

    @property
    def horizon(self) -> DaySpan:
        """The date range covered by generated trades and the risk outlook."""
        start_date = self.first_day or self.today - timedelta(days=2)
        return DaySpan(start_date, start_date + timedelta(days=self.days_ahead))


DEFAULTS = Settings()
