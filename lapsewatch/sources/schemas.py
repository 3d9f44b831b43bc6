"""Schemas of the billing tables and the subscription change feed."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BILLING_SCHEMAS = {
    "customers": _build_schema(customer_id=ID, legal_name=TEXT, account_code=TEXT),
    "manager_groups": _build_schema(group_id=ID, group_name=TEXT, group_code=TEXT),
    "group_members": _build_schema(customer_id=ID, group_id=ID),
    "billing_docs": _build_schema(
        doc_id=ID,
        parent_doc_id=ID,
        doc_code=TEXT,
        remark=TEXT,
        state_id=ID,
        end_ts=TIME,
    ),
    "doc_parties": _build_schema(doc_id=ID, customer_id=ID),
    "doc_attrs": _build_schema(doc_id=ID, attr_code=TEXT, date_value=TIME),
    "devices": _build_schema(device_id=ID, device_name=TEXT),
    "device_owners": _build_schema(device_id=ID, customer_id=ID),
    "device_addresses": _build_schema(
        device_id=ID, addr_type_id=ID, is_main=TEXT, end_ts=TIME
    ),
    "device_attrs": _build_schema(
        device_id=ID, attr_type_id=ID, date_value=TIME, display_value=TEXT
    ),
    "subscriptions": _build_schema(
        subscription_id=ID,
        customer_id=ID,
        device_id=ID,
        doc_id=ID,
        parent_subscription_id=ID,
        device_label=TEXT,
        service_name=TEXT,
        begin_ts=TIME,
        end_ts=TIME,
    ),
}

CHANGE_FEED_TABLE = "subscription_changes"
_CHANGE_METADATA_SCHEMA = _build_schema(
    change_id=ID, change_type=TEXT, changed_ts=TIME, received_ts=TIME
)

SCHEMAS = {
    **BILLING_SCHEMAS,
    CHANGE_FEED_TABLE: StructType(
        [*_CHANGE_METADATA_SCHEMA, *BILLING_SCHEMAS["subscriptions"]]
    ),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def text_columns(table: str) -> list[str]:
    return [field.name for field in SCHEMAS[table] if field.dataType == TEXT]


def find_schema_errors(table: str, actual_schema: StructType) -> list[str]:
    """Return an error message per missing or mistyped column. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in SCHEMAS[table]:
        expected = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{table}.{field.name} is missing")
        elif actual_types[field.name] != expected:
            errors.append(
                f"{table}.{field.name} is {actual_types[field.name]}, not {expected}"
            )
    return errors
