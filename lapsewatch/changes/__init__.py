"""Batch jobs that process the subscription change data capture (CDC) feed."""

from lapsewatch.changes.history import (
    change_feed_conflicts,
    due_subscriptions_as_known,
    subscription_end_history,
)
from lapsewatch.changes.notices import (
    notice_corrections,
    notice_ledger_merge,
    notice_ledger_run,
)

__all__ = [
    "change_feed_conflicts",
    "due_subscriptions_as_known",
    "notice_corrections",
    "notice_ledger_merge",
    "notice_ledger_run",
    "subscription_end_history",
]
