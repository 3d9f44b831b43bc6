"""The five expiry reports, their variants and their exports."""

from lapsewatch.reports.backfill import missed_days_backfill
from lapsewatch.reports.corrected import (
    device_report_fanout,
    expiring_contracts_corrected,
    expiring_devices_corrected,
)
from lapsewatch.reports.expiry import (
    contracts_by_attr_ending_within,
    contracts_ending_within,
    devices_by_attr_ending_within,
    devices_ending_within,
    expiring_contracts,
    expiring_contracts_by_attr,
    expiring_devices,
    expiring_devices_by_attr,
    expiring_subscriptions,
    subscriptions_ending_within,
)
from lapsewatch.reports.export import labelled_report_export
from lapsewatch.reports.stored import due_services_by_parameter

__all__ = [
    "contracts_by_attr_ending_within",
    "contracts_ending_within",
    "device_report_fanout",
    "devices_by_attr_ending_within",
    "devices_ending_within",
    "due_services_by_parameter",
    "expiring_contracts",
    "expiring_contracts_by_attr",
    "expiring_contracts_corrected",
    "expiring_devices",
    "expiring_devices_by_attr",
    "expiring_devices_corrected",
    "expiring_subscriptions",
    "labelled_report_export",
    "missed_days_backfill",
    "subscriptions_ending_within",
]
