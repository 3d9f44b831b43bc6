"""Subscriptions over time: renewals, overlaps and continuous coverage periods."""

from lapsewatch.terms.coverage import (
    running_subscriptions_by_day,
    service_coverage_periods,
    service_survival,
    short_terms_without_notice,
)
from lapsewatch.terms.renewals import (
    expiring_without_renewal,
    overlapping_subscriptions,
    subscription_renewals,
)

__all__ = [
    "expiring_without_renewal",
    "overlapping_subscriptions",
    "running_subscriptions_by_day",
    "service_coverage_periods",
    "service_survival",
    "short_terms_without_notice",
    "subscription_renewals",
]
