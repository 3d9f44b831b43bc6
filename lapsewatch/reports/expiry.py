"""The five expiry reports, each with an exact-day and a date-range variant.

The exact-day variant is for daily scheduling: it reports each item once, ``day_shift`` days ahead.
The date-range variant is for planning: it lists items that end between now and a given number of
days from today. Every row includes the staff groups responsible for its customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.plans.watched import within_days
from lapsewatch.reports.layout import (
    CONTRACTS,
    CONTRACTS_BY_ATTR,
    DEVICES,
    DEVICES_BY_ATTR,
    SUBSCRIPTIONS,
)
from lapsewatch.settings import DEFAULT_SETTINGS, YEAR_AHEAD_DAYS, Settings
from lapsewatch.sources.tables import TableSource, Tables


def expiring_contracts(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return active contracts and their active addenda whose own end date is the due day.

    An addendum is reported for its contract's customers, even if that contract has already ended.
    """
    return CONTRACTS.rows(Tables.open(spark, source), settings)


def expiring_contracts_by_attr(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return active contracts whose end-date attribute is the due day, and their active addenda."""
    return CONTRACTS_BY_ATTR.rows(Tables.open(spark, source), settings)


def expiring_subscriptions(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return top-level subscriptions that end on the due day, with their customer and document.

    Subscriptions without a matching customer or document are excluded. Duplicate input rows produce
    duplicate output rows.
    """
    return SUBSCRIPTIONS.rows(Tables.open(spark, source), settings)


def expiring_devices(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return devices whose main physical address expires on the due day.

    Each device is listed with the documents of its owner's open-ended subscriptions on it.
    """
    return DEVICES.rows(Tables.open(spark, source), settings)


def expiring_devices_by_attr(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return devices whose end-date attribute is the due day.

    Each device is listed with the documents of its owner's open-ended subscriptions on it.
    """
    return DEVICES_BY_ATTR.rows(Tables.open(spark, source), settings)


def contracts_ending_within(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    days: int | None = None,
) -> DataFrame:
    """Return contracts and addenda whose own end date is within ``days`` (default ``day_shift``)."""
    return CONTRACTS.rows(
        Tables.open(spark, source), settings, within_days(settings, days)
    )


def contracts_by_attr_ending_within(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    days: int | None = None,
) -> DataFrame:
    """Return contracts whose end-date attribute is within ``days``, and their active addenda."""
    return CONTRACTS_BY_ATTR.rows(
        Tables.open(spark, source), settings, within_days(settings, days)
    )


def subscriptions_ending_within(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    days: int | None = None,
) -> DataFrame:
    """Return top-level subscriptions that end within ``days`` (default ``day_shift``)."""
    return SUBSCRIPTIONS.rows(
        Tables.open(spark, source), settings, within_days(settings, days)
    )


def devices_ending_within(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = YEAR_AHEAD_DAYS,
) -> DataFrame:
    """Return devices whose main physical address expires within ``days``."""
    return DEVICES.rows(
        Tables.open(spark, source), settings, within_days(settings, days)
    )


def devices_by_attr_ending_within(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = YEAR_AHEAD_DAYS,
) -> DataFrame:
    """Return devices whose end-date attribute is within ``days``."""
    return DEVICES_BY_ATTR.rows(
        Tables.open(spark, source), settings, within_days(settings, days)
    )
