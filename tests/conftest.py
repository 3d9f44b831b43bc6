from __future__ import annotations

import pytest

from lapsewatch.operators.heavy import SMALL_GROUP_ROWS_CONF
from lapsewatch.session import build_session, overridden
from tests.handmade import HANDMADE_TABLES
from tests.support import assert_matches_definition, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # A zone whose clocks change, to show up any code that lets it touch a local time.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def sliced(spark):
    """Make small data behave like large: heavy groups are split, and partitions stay apart."""
    conf = {
        SMALL_GROUP_ROWS_CONF: "0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, conf):
        yield


@pytest.fixture(scope="session")
def handmade(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("handmade"), **HANDMADE_TABLES)


@pytest.fixture
def result_of(spark, tmp_path):
    """Runs a job on the given rows. Its plain SQL has to agree with it as well."""

    def run(job, **tables):
        result = job(spark, write_tables(tmp_path, **tables))
        result = spark.createDataFrame(result.toArrow(), result.schema)
        assert_matches_definition(result, job.__name__, tmp_path)
        return result

    return run
