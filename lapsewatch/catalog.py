"""Registry of all jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from lapsewatch import (
    audits,
    changes,
    digest,
    extracts,
    links,
    models,
    outlook,
    reports,
    streaming,
    terms,
)
from lapsewatch.sources.snapshot import billing_snapshot_load

_PACKAGES = (
    digest,
    reports,
    outlook,
    audits,
    terms,
    changes,
    extracts,
    streaming,
    links,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    "billing_snapshot_load": billing_snapshot_load,
    **{
        name: getattr(package, name)
        for package in _PACKAGES
        for name in package.__all__
    },
}
