"""The item register: all monitored items that have not yet expired, in one narrow DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import due_by, due_date
from lapsewatch.operators.joins import semi_join, skew_join, union_by_name
from lapsewatch.plans import watched
from lapsewatch.plans.watched import DuePredicate, any_time
from lapsewatch.settings import Settings
from lapsewatch.sources.tables import Tables

ITEM_KINDS = ("contract", "contract_attr", "subscription", "device", "device_attr")

# Returns the due items of one or more kinds, with the customer IDs linked to each.
ItemFinder = Callable[[Tables, Settings, DuePredicate], DataFrame]


def _union_items(
    item_id_col: str, join_key: str, **dfs_by_kind: DataFrame
) -> DataFrame:
    """Union the inputs as ``kind``, ``item_id``, ``end_ts`` and the key that links to customers."""
    return union_by_name(
        df.selectExpr(
            f"'{kind}' AS kind", f"{item_id_col} AS item_id", "end_ts", join_key
        )
        for kind, df in dfs_by_kind.items()
    )


def document_items(tables: Tables, settings: Settings, due: DuePredicate) -> DataFrame:
    undated_docs = watched.get_undated_documents(tables, settings.codes)
    attr_end_dates = watched.get_due_contract_attr_ends(tables, settings, due)
    documents = _union_items(
        "doc_id",
        "contract_id",
        contract=watched.get_documents_due_by_own_end(tables, settings, due),
        contract_attr=skew_join(undated_docs, attr_end_dates, "contract_id"),
    )
    return watched.join_contract_parties(documents, tables, settings.codes)


def subscription_items(
    tables: Tables, settings: Settings, due: DuePredicate
) -> DataFrame:
    expiring = watched.get_expiring_subscriptions(tables, settings, due)
    expiring = expiring.select(
        "subscription_id", "customer_id", "doc_id", "end_ts"
    ).distinct()
    billed = semi_join(expiring, tables["billing_docs"], "doc_id")
    return _union_items("subscription_id", "customer_id", subscription=billed)


def device_items(tables: Tables, settings: Settings, due: DuePredicate) -> DataFrame:
    devices = _union_items(
        "device_id",
        "device_id",
        device=watched.get_due_device_address_ends(tables, settings, due),
        device_attr=watched.get_due_device_attr_ends(tables, settings, due),
    )
    return skew_join(
        devices.distinct(), tables["device_owners"].distinct(), "device_id"
    )


def get_candidate_items(
    tables: Tables,
    settings: Settings,
    due: DuePredicate = any_time,
    finders: Sequence[ItemFinder] = (document_items, subscription_items, device_items),
) -> DataFrame:
    """Return the register without filtering out parties and owners that are not known customers.

    Jobs that aggregate per customer start here and apply that filter afterwards, on fewer rows.
    """
    return union_by_name(finder(tables, settings, due) for finder in finders).select(
        "kind", "customer_id", "item_id", "end_ts", due_date("end_ts").alias("due_date")
    )


def filter_known_customers(df: DataFrame, tables: Tables) -> DataFrame:
    return semi_join(df, tables["customers"], "customer_id")


def get_live_items(
    tables: Tables, settings: Settings, due: DuePredicate = any_time
) -> DataFrame:
    """Return one row per ``kind``, ``customer_id``, ``item_id`` and ``end_ts``, with ``due_date``."""
    return filter_known_customers(get_candidate_items(tables, settings, due), tables)


def due_on_or_before_day(settings: Settings) -> DuePredicate:
    """Return a predicate for items that today's run or an earlier one should have reported."""
    return lambda end: due_by(end, settings.due_day)


def counts_by_kind() -> list[Column]:
    """Return one ``<kind>_count`` aggregate per kind, in :data:`ITEM_KINDS` order."""
    return [F.expr(f"count_if(kind = '{kind}') AS {kind}_count") for kind in ITEM_KINDS]
