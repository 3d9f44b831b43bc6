"""Machine learning and statistical jobs based on the billing history."""

from lapsewatch.models.forecast import expiry_volume_forecast
from lapsewatch.models.renewal import (
    renewal_prediction,
    renewal_scores,
    renewals_at_risk,
)
from lapsewatch.models.segments import customer_expiry_segments
from lapsewatch.models.typos import suspect_end_dates

__all__ = [
    "customer_expiry_segments",
    "expiry_volume_forecast",
    "renewal_prediction",
    "renewal_scores",
    "renewals_at_risk",
    "suspect_end_dates",
]
