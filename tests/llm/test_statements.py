import duckdb
import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.statements import ARCHIVED_PAGES_SQL, EXACT_DUPLICATES_SQL
from tests.support import DUCKDB_TO_SPARK_TYPES, assert_same_rows, sample_folder


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.exact_copies, EXACT_DUPLICATES_SQL, "documents"),
        (queries.archived_pages, ARCHIVED_PAGES_SQL, "pages"),
    ],
    ids=["exact copies", "archived pages"],
)
def test_query_matches_duckdb_on_sample_data(spark, query, statement, table):
    folder = sample_folder("sf0.01")
    result_df = query(spark, folder)
    with duckdb.connect() as conn:
        conn.read_parquet(str(folder / f"{table}.parquet")).create_view(table)
        cursor = conn.execute(statement)
        assert result_df.dtypes == [
            (column[0], DUCKDB_TO_SPARK_TYPES[str(column[1])])
            for column in cursor.description
        ]
        assert_same_rows(result_df, cursor.fetchall())
