"""Storage-independent access to the billing tables of one extract."""

from __future__ import annotations

from collections.abc import Callable, Collection
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.sources.schemas import SCHEMAS, text_columns

# String columns only compared with constants. Left unmodified to allow predicate pushdown.
_CODE_COLUMNS = {"attr_code", "is_main", "change_type"}


def table_path(folder: str | PathLike[str], table: str) -> str:
    return f"{folder}/{table}.parquet"


def nullify_empty_strings(
    df: DataFrame, table: str, but: Collection[str] = ()
) -> DataFrame:
    """Select the declared columns, converting empty strings to null except in columns ``but``."""
    string_columns = set(text_columns(table)).difference(but)
    return df.selectExpr(
        *(
            f"nullif({c}, '') AS {c}" if c in string_columns else c
            for c in SCHEMAS[table].names
        )
    )


class Tables:
    """Provides input tables by name, each with its declared schema.

    The billing database does not distinguish empty strings from null, so ``tables[name]`` converts
    empty strings to null. ``tables.raw(name)`` returns the stored values unchanged.
    """

    def __init__(self, read: Callable[[str], DataFrame]):
        """``read`` takes a table name and returns a DataFrame with exactly its declared columns."""
        self._read = read
        self._raw: dict[str, DataFrame] = {}
        self._cleaned: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, source: TableSource) -> Tables:
        """Open a folder of ``<table>.parquet`` datasets, or return a ``Tables`` instance as is."""
        if isinstance(source, Tables):
            return source
        return cls(
            lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                table_path(source, name)
            )
        )

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = self._read(name)
        return self._raw[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cleaned:
            self._cleaned[name] = nullify_empty_strings(
                self.raw(name), name, but=_CODE_COLUMNS
            )
        return self._cleaned[name]


TableSource = str | PathLike[str] | Tables
