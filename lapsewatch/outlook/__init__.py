"""Planning views of upcoming expiries."""

from lapsewatch.outlook.calendar import (
    expiry_calendar,
    live_expiry_items,
    reminder_ladder,
)
from lapsewatch.outlook.customers import customer_next_expiry, legal_entity_expiries
from lapsewatch.outlook.estimates import (
    approx_customers_in_lookahead,
    approx_days_left_quantiles,
    approx_heavy_customers,
    approx_report_overlap,
)
from lapsewatch.outlook.workload import (
    group_workload_totals,
    mailbox_notice_load,
    top_customers_per_group,
)

__all__ = [
    "approx_customers_in_lookahead",
    "approx_days_left_quantiles",
    "approx_heavy_customers",
    "approx_report_overlap",
    "customer_next_expiry",
    "expiry_calendar",
    "group_workload_totals",
    "legal_entity_expiries",
    "live_expiry_items",
    "mailbox_notice_load",
    "reminder_ladder",
    "top_customers_per_group",
]
