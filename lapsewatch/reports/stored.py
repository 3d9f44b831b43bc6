"""Reports defined as parameterized Spark SQL queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.joins import union_by_name
from lapsewatch.settings import DEFAULT_SETTINGS, Settings
from lapsewatch.sources.tables import TableSource, Tables

DUE_SERVICES_SQL = """
    WITH due AS (
        SELECT DISTINCT subscription_id, customer_id, service_name
        FROM {subscriptions}
        WHERE parent_subscription_id IS NULL
          AND end_ts > CAST(:now AS TIMESTAMP_NTZ)
          AND end_ts >= CAST(DATE(:now) + :day_shift AS TIMESTAMP_NTZ) - INTERVAL 1 SECOND
          AND end_ts < CAST(DATE(:now) + :day_shift + 1 AS TIMESTAMP_NTZ) - INTERVAL 1 SECOND
    )
    SELECT :day_shift AS day_shift,
           service_name,
           DATE(:now) + :day_shift AS due_date,
           count(*) AS subscription_count,
           count(DISTINCT customer_id) AS customer_count
    FROM due
    GROUP BY service_name
"""


def run_stored_query(
    spark: SparkSession,
    source: TableSource,
    query: str,
    parameters: Mapping[str, object],
) -> DataFrame:
    """Run a Spark SQL query in which ``{name}`` is a billing table and ``:name`` a parameter.

    Values are bound, never interpolated. A ``datetime`` is bound as an ISO string for the query to
    cast to ``TIMESTAMP_NTZ``; binding it directly would convert it using the system time zone.
    """
    tables = Tables.open(spark, source)
    referenced_tables = {
        name: tables[name] for _, name, _, _ in Formatter().parse(query) if name
    }
    bind_values = {
        name: value.isoformat(sep=" ") if isinstance(value, datetime) else value
        for name, value in parameters.items()
    }
    return spark.sql(query, args=bind_values, **referenced_tables)


def due_services_by_parameter(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    day_shifts: Sequence[int] = (30, 120, 365),
) -> DataFrame:
    """Count due subscriptions and distinct customers per service for each look-ahead in days."""
    tables = Tables.open(spark, source)
    return union_by_name(
        run_stored_query(
            spark, tables, DUE_SERVICES_SQL, {"now": settings.now, "day_shift": days}
        )
        for days in dict.fromkeys(day_shifts)
    )
