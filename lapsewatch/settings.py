"""Run configuration: reference time, billing codes, report corrections and email headers."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

# Look-ahead horizon for the calendars and equipment planning.
YEAR_AHEAD_DAYS = 365


@dataclass(frozen=True)
class BillingCodes:
    """Billing system codes that identify the records to monitor."""

    active_state: int = 1
    physical_address_type: int = 1
    # End date attributes: one code for contracts, two type IDs for devices.
    contract_end_attr: str = "END_DATE_OF_CONTRACT"
    device_end_attr_types: tuple[int, ...] = (4849932501, 4849932601)
    # Cyrillic abbreviations that prefix staff group names.
    staff_prefixes: tuple[str, ...] = ("АО", "КМ", "УРП")


@dataclass(frozen=True)
class Corrections:
    """Opt-in fixes for quirks in the legacy report behavior."""

    # Show the customer's account code on an addendum instead of its contract number.
    fix_addendum_account: bool = False
    # On device reports, count subscriptions with a future end as active, not just open-ended ones.
    count_future_subscriptions: bool = False
    # Deduplicate report rows, even if the input contains duplicates.
    dedupe: bool = False
    # Split recipient strings into individual addresses when building a section's mailing list.
    split_addresses: bool = False


@dataclass(frozen=True)
class Settings:
    """Reference time and business rules for one run.

    ``now`` is a naive datetime in the billing system's local time. It is captured once per run, so
    all reports use the same date even when the run crosses midnight.
    """

    now: datetime
    day_shift: int = 120
    codes: BillingCodes = BillingCodes()
    corrections: Corrections = Corrections()

    def __post_init__(self) -> None:
        if self.now.tzinfo is not None:
            raise ValueError(
                "now must be the billing system's local time, without a time zone"
            )
        if self.day_shift < 0:
            raise ValueError(f"day_shift must not be negative, got {self.day_shift}")

    @property
    def today(self) -> date:
        return self.now.date()

    @property
    def due_day(self) -> date:
        """The due date covered by today's notices."""
        return self.days_ahead(self.day_shift)

    def days_ahead(self, days: int) -> date:
        return self.today + timedelta(days=days)

    def on_later_day(self, now: datetime) -> Settings:
        """Return a copy of these settings for a run on a later date."""
        if now.date() <= self.today:
            raise ValueError(f"{now.date()} is not after {self.today}")
        return replace(self, now=now)


@dataclass(frozen=True)
class Mail:
    """Email headers. ``desk`` receives the daily digest and is the fallback recipient."""

    subject: str = "Уведомления об окончании сроков"
    sender: str = "notices@billing.example"
    desk: str = "desk@billing.example"


# The default reference time is fixed so that calls without settings are deterministic.
# Scheduled runs pass their own time; the CLI uses the system clock.
DEFAULT_SETTINGS = Settings(now=datetime(2024, 1, 1, 9))
# Fixed default reference time for the later of two runs or extracts.
LATER_NOW = datetime(2024, 2, 1, 9)
