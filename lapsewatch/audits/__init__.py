"""Data quality checks for billing data issues that cause incorrect or missing notices."""

from lapsewatch.audits.end_dates import (
    contract_date_conflicts,
    device_attr_display_audit,
    document_attributes_wide,
    subscriptions_outliving_cover,
)
from lapsewatch.audits.integrity import repeated_rows_audit, unmatched_references
from lapsewatch.audits.routing import misnamed_staff_groups, unrouted_customers
from lapsewatch.audits.unannounced import unannounced_expiries

__all__ = [
    "contract_date_conflicts",
    "device_attr_display_audit",
    "document_attributes_wide",
    "misnamed_staff_groups",
    "repeated_rows_audit",
    "subscriptions_outliving_cover",
    "unannounced_expiries",
    "unmatched_references",
    "unrouted_customers",
]
