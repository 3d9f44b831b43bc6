"""Spark jobs that generate expiry notices for a billing system.

Every job is a function ``job(spark, source, ...) -> DataFrame``, where ``source`` is a folder of
Parquet tables or a :class:`Tables` object. The sub-packages group the jobs by topic.
"""

from lapsewatch.settings import BillingCodes, Corrections, Mail, Settings
from lapsewatch.sources.tables import Tables

__all__ = ["BillingCodes", "Corrections", "Mail", "Settings", "Tables"]
