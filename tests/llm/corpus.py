"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import accumulate

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, sample_folder

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "identity doc score predicted kept size copies copy_no key entry fingerprint label lot origin "
    "spans match no position content payload"
).split()


@cache
def _build_vocabulary(letters: str) -> tuple[list[str], list[float]]:
    rng = random.Random(letters)
    vocabulary = [
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(4000)
    ]
    return vocabulary, list(
        accumulate(1 / (rank + 3) for rank in range(len(vocabulary)))
    )


def words(rng: random.Random, count: int, letters: str = "etaoinshrdlu") -> list[str]:
    """Sample words from a synthetic vocabulary with a Zipf-like frequency distribution."""
    vocabulary, cum_weights = _build_vocabulary(letters)
    return rng.choices(vocabulary, cum_weights=cum_weights, k=count)


def prose(rng: random.Random, count: int, letters: str = "etaoinshrdlu") -> str:
    return " ".join(words(rng, count, letters))


LONG_TEXT = prose(random.Random(0), 350_000)

# (doc_id, text) rows: nulls, blanks, unusual characters, a very long text, duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "x"),
    (9005, "Ёлка 📡 İstanbul ß\xa0ﬁn 日本語 \x00 \x1c é"),
    (9006, LONG_TEXT),
    (9007, "twice the same row"),
    (9007, "twice the same row"),
    (9008, "one id"),
    (9008, "for two texts"),
    (None, "a row without an id"),
    (None, "another row without one"),
    (None, None),
    (-(2**63), "12 34 !!"),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, ``extra_schema`` and the conflicting columns."""
    return add_conflicting_columns(
        make_df(
            spark,
            rows,
            f"doc_id long, text string{extra_schema and ', '}{extra_schema}",
        )
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns).coalesce(3)


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(sample_folder(scale) / f"{table}.parquet").to_pylist()
