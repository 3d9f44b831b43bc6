"""HTML report digests, their mailing lists, and the outbox consumed by the mailer."""

from lapsewatch.digest.addressees import (
    customer_recipient_lists,
    report_counts_by_recipients,
    report_mailboxes,
)
from lapsewatch.digest.drill import outbox_rerun_after_stop
from lapsewatch.digest.personal import mailbox_digest_pages, recipient_digests

__all__ = [
    "customer_recipient_lists",
    "mailbox_digest_pages",
    "outbox_rerun_after_stop",
    "recipient_digests",
    "report_counts_by_recipients",
    "report_mailboxes",
]
