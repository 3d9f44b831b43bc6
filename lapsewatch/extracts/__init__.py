"""Jobs that compare two full extracts of the billing tables taken at different times."""

from lapsewatch.extracts.moved_notices import notice_handover, snapshot_differences

__all__ = ["notice_handover", "snapshot_differences"]
