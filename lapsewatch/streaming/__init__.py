"""Structured Streaming jobs that consume the subscription change feed.

Each job stores its checkpoint and tables in ``target`` and resumes when rerun with that ``target``.
The final result is unaffected by out-of-order or late changes, batch boundaries and restarts.
"""

from lapsewatch.streaming.alerts import (
    stream_customer_change_bursts,
    stream_due_alerts,
    stream_replaced_subscriptions,
)
from lapsewatch.streaming.views import (
    stream_expiry_calendar,
    stream_hourly_changes,
    stream_subscription_mirror,
)

__all__ = [
    "stream_customer_change_bursts",
    "stream_due_alerts",
    "stream_expiry_calendar",
    "stream_hourly_changes",
    "stream_replaced_subscriptions",
    "stream_subscription_mirror",
]
