"""Checks for orphaned foreign keys and duplicates, which silently drop or repeat report rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators.copies import count_distinct_rows, replicate_rows
from lapsewatch.operators.joins import skew_join, union_by_name
from lapsewatch.session import run_concurrently
from lapsewatch.settings import DEFAULT_SETTINGS, Settings
from lapsewatch.sinks.scratch import (
    OutputPath,
    materialize_with_count,
    resolve_output_folder,
)
from lapsewatch.sinks.versions import DatedVersionStore
from lapsewatch.sources.schemas import BILLING_SCHEMAS
from lapsewatch.sources.tables import TableSource, Tables, nullify_empty_strings


class ForeignKey(NamedTuple):
    """A column that references the first column of the ``target`` table."""

    table: str
    column: str
    target: str


FOREIGN_KEYS = (
    ForeignKey("group_members", "customer_id", "customers"),
    ForeignKey("group_members", "group_id", "manager_groups"),
    ForeignKey("billing_docs", "parent_doc_id", "billing_docs"),
    ForeignKey("doc_parties", "doc_id", "billing_docs"),
    ForeignKey("doc_parties", "customer_id", "customers"),
    ForeignKey("doc_attrs", "doc_id", "billing_docs"),
    ForeignKey("device_owners", "device_id", "devices"),
    ForeignKey("device_owners", "customer_id", "customers"),
    ForeignKey("device_addresses", "device_id", "devices"),
    ForeignKey("device_attrs", "device_id", "devices"),
    ForeignKey("subscriptions", "customer_id", "customers"),
    ForeignKey("subscriptions", "device_id", "devices"),
    ForeignKey("subscriptions", "doc_id", "billing_docs"),
    ForeignKey("subscriptions", "parent_subscription_id", "subscriptions"),
)

# Maximum number of missing IDs to broadcast per table (about 100 MB as a hash table).
MAX_BROADCAST_IDS = 2_000_000


def unmatched_references(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    target: OutputPath = None,
    broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Validate all foreign keys between the billing tables and quarantine the orphan rows.

    The quarantine has one folder per table, containing each orphan row in full along with its
    ``table_name`` and the ``column_name`` that failed. Returns the counts for each foreign key.

    Validation reads only the ID columns, with one aggregation per referenced table. Full rows are
    read only to fetch the orphans, using a broadcast join if there are at most ``broadcast_ids``
    missing IDs and a shuffle join otherwise.
    """
    tables = Tables.open(spark, source)
    target_tables = list(dict.fromkeys(fk.target for fk in FOREIGN_KEYS))
    results = run_concurrently(
        spark,
        lambda name: materialize_with_count(_count_references(tables, name)),
        target_tables,
    )
    reference_counts = {name: df for name, (df, _) in zip(target_tables, results)}
    shuffle_targets = {
        name
        for name, (_, count) in zip(target_tables, results)
        if count > broadcast_ids
    }

    quarantine = DatedVersionStore(
        resolve_output_folder(spark, target, "quarantine"), "run_date"
    )
    with quarantine[settings.today].draft() as folder:

        def quarantine_orphans(table: str) -> None:
            _find_orphan_rows(
                tables, table, reference_counts, shuffle_targets
            ).write.parquet((folder / table).path)

        run_concurrently(
            spark, quarantine_orphans, dict.fromkeys(fk.table for fk in FOREIGN_KEYS)
        )

    values_sql = ", ".join(f"('{fk.table}', '{fk.column}', 0L)" for fk in FOREIGN_KEYS)
    zero_counts_df = spark.sql(
        f"VALUES {values_sql} AS links (table_name, column_name, uses)"
    )
    return (
        union_by_name([*reference_counts.values(), zero_counts_df])
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("sum(uses) AS row_count"),
            F.expr("sum(IF(NOT found AND missing_id IS NULL, uses, 0)) AS null_count"),
            F.expr("sum(IF(missing_id IS NULL, 0, uses)) AS unmatched_count"),
            F.expr("count(missing_id) AS unmatched_id_count"),
        )
    )


def _count_references(tables: Tables, target: str) -> DataFrame:
    """Count the references to ``target`` per foreign key.

    ``uses`` is reported separately for each ``missing_id``, for nulls and for all ``found`` IDs.
    """
    foreign_keys = dict(enumerate(fk for fk in FOREIGN_KEYS if fk.target == target))
    target_ids_df = tables[target].selectExpr(
        f"{BILLING_SCHEMAS[target].names[0]} AS id"
    )
    reference_dfs = (
        tables[fk.table].selectExpr(f"{fk.column} AS id", f"{i} AS link_no")
        for i, fk in foreign_keys.items()
    )
    stack_args = ", ".join(
        f"'{fk.table}', '{fk.column}', uses_{i}" for i, fk in foreign_keys.items()
    )
    return (
        union_by_name([*reference_dfs, target_ids_df])
        .groupBy("id")
        .agg(
            F.expr("bool_or(link_no IS NULL) AS found"),
            *(F.expr(f"count_if(link_no = {i}) AS uses_{i}") for i in foreign_keys),
        )
        .groupBy("found", F.expr("IF(found, NULL, id) AS missing_id"))
        .agg(*(F.expr(f"sum(uses_{i}) AS uses_{i}") for i in foreign_keys))
        .selectExpr(
            f"stack({len(foreign_keys)}, {stack_args}) AS (table_name, column_name, uses)",
            "found",
            "missing_id",
        )
        .filter("uses > 0")
    )


def _find_orphan_rows(
    tables: Tables,
    table: str,
    reference_counts: dict[str, DataFrame],
    shuffle_targets: set[str],
) -> DataFrame:
    """Return the orphan rows of a table, once for each foreign key they violate.

    ``shuffle_targets`` are the referenced tables with too many missing IDs to broadcast.
    """
    foreign_keys = [fk for fk in FOREIGN_KEYS if fk.table == table]
    needs_shuffle = any(fk.target in shuffle_targets for fk in foreign_keys)
    df = count_distinct_rows(tables.raw(table)) if needs_shuffle else tables.raw(table)
    for _, column, target in foreign_keys:
        missing_ids_df = (
            reference_counts[target]
            .filter(f"table_name = '{table}' AND column_name = '{column}'")
            .selectExpr(f"missing_id AS {column}", f"column_name AS failed_{column}")
        )
        if target not in shuffle_targets:
            missing_ids_df = F.broadcast(missing_ids_df)
        df = skew_join(df, missing_ids_df, column, "left")

    failure_cols = [f"failed_{fk.column}" for fk in foreign_keys]
    orphans_df = df.filter(F.coalesce(*failure_cols).isNotNull())
    return (replicate_rows(orphans_df) if needs_shuffle else orphans_df).select(
        F.lit(table).alias("table_name"),
        F.explode(F.array_compact(F.array(*failure_cols))).alias("column_name"),
        *BILLING_SCHEMAS[table].names,
    )


def repeated_rows_audit(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return exact duplicate row counts per billing table, treating empty strings as null."""
    tables = Tables.open(spark, source)
    return union_by_name(
        count_distinct_rows(nullify_empty_strings(tables.raw(table), table)).selectExpr(
            f"'{table}' AS table_name",
            "coalesce(sum(copies), 0) AS row_count",
            "count(*) AS distinct_count",
            "count_if(copies > 1) AS repeated_count",
            "coalesce(max(copies), 0) AS most_copies",
        )
        for table in BILLING_SCHEMAS
    )
