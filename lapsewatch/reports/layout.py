"""Report definitions: output columns, labels and sort order."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.copies import replicate_rows
from lapsewatch.plans import report_lines
from lapsewatch.plans.report_lines import DueItems, join_report_details
from lapsewatch.plans.watched import DuePredicate, on_due_day
from lapsewatch.settings import Settings
from lapsewatch.sources.tables import Tables

# Column labels in display order. The misspelled ``doc_code`` label is kept because staff are used to it.
COLUMN_LABELS = {
    "legal_name": "Юр.лицо",
    "account_code": "Абонент",
    "doc_code": "Договр",
    "remark": "Юр.договор",
    "device_name": "Оборудование",
    "service_name": "Подписка",
    "end_ts": "Дата окончания",
    "group_names": "Группа",
    "group_emails": "E-mail",
}


@dataclass(frozen=True)
class Report:
    finder: Callable[[Tables, Settings, DuePredicate], DueItems]
    item_id: str
    sort_by: str
    hidden: tuple[str, ...] = ()
    # Whether the report can contain duplicate rows.
    repeats: bool = True

    @property
    def cells(self) -> list[str]:
        return [column for column in COLUMN_LABELS if column not in self.hidden]

    @property
    def labels(self) -> list[str]:
        return [COLUMN_LABELS[column] for column in self.cells]

    def findings(
        self, tables: Tables, settings: Settings, due: DuePredicate | None = None
    ) -> DueItems:
        """Return the items matching ``due``, which defaults to the current run's due day."""
        due_items = self.finder(tables, settings, due or on_due_day(settings))
        if settings.corrections.dedupe:
            due_items.shown["copies"] = F.least(due_items.shown["copies"], F.lit(1))
        return due_items

    def lines(
        self, tables: Tables, settings: Settings, due: DuePredicate | None = None
    ) -> DataFrame:
        """Return the unsorted report lines, each with its ``copies`` count."""
        df, output_exprs = self.findings(tables, settings, due)
        return (
            join_report_details(df, tables, settings.codes)
            .withColumns(output_exprs)
            .filter("copies > 0")
        )

    def rows(
        self, tables: Tables, settings: Settings, due: DuePredicate | None = None
    ) -> DataFrame:
        """Return the final sorted report, with each line replicated ``copies`` times.

        The tie-breakers also let the sort split a skewed end time or customer across partitions.
        """
        columns = ["customer_id", self.item_id, *self.cells]
        sort_cols = dict.fromkeys(
            [self.sort_by, "customer_id", self.item_id, "end_ts", "doc_code"]
        )
        lines = self.lines(tables, settings, due)
        if not self.repeats:
            return lines.select(*columns).orderBy(*sort_cols)
        return (
            replicate_rows(lines.select(*columns, "copies"))
            .orderBy(*sort_cols, "copy_no")
            .drop("copy_no")
        )


_DEVICE_AND_SERVICE_COLUMNS = ("device_name", "service_name")
_SERVICE_COLUMNS = ("service_name",)

CONTRACTS = Report(
    report_lines.due_contracts,
    "doc_id",
    "end_ts",
    _DEVICE_AND_SERVICE_COLUMNS,
    repeats=False,
)
CONTRACTS_BY_ATTR = Report(
    report_lines.due_contracts_by_attr,
    "doc_id",
    "customer_id",
    _DEVICE_AND_SERVICE_COLUMNS,
    repeats=False,
)
SUBSCRIPTIONS = Report(report_lines.due_subscriptions, "subscription_id", "end_ts")
DEVICES = Report(report_lines.due_devices, "device_id", "customer_id", _SERVICE_COLUMNS)
DEVICES_BY_ATTR = Report(
    report_lines.due_devices_by_attr, "device_id", "customer_id", _SERVICE_COLUMNS
)
