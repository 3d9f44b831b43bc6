"""Write and read CSV files with custom headers, preserving values and row order.

As elsewhere in the billing data, empty strings are treated as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lapsewatch.operators.scans import SlicedWindowScan, sum_before
from lapsewatch.sinks.folders import Folder

# Each file must fit in a spreadsheet, and multiline CSV is not splittable, so one task reads it.
ROWS_PER_FILE = 1_000_000

# Quotes are escaped by doubling (RFC 4180), so backslashes are literal. Whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(
    sorted_df: DataFrame,
    headers: Sequence[str],
    folder: Folder,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write sorted rows so that reading the files in name order preserves the sort order."""
    writer = sorted_df.toDF(*headers).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=rows_per_file
    )
    writer.mode("append").csv(folder.path)


def read_csv(folder: Folder, schema: StructType, headers: Sequence[str]) -> DataFrame:
    """Read CSV files using ``schema``, adding ``line_no`` as the row number across all files.

    The read fails on a malformed row or a header that does not match ``headers``.
    """
    csv_schema = StructType(
        [StructField(header, f.dataType) for header, f in zip(headers, schema)]
    )
    reader = folder.spark.read.schema(csv_schema).options(**_CSV_OPTIONS)
    df = (
        reader.csv(folder.path, multiLine=True, enforceSchema=False, mode="FAILFAST")
        .select("*", "_metadata.file_name", F.monotonically_increasing_id())
        .toDF(*schema.names, "file_name", "position")
    )
    counts = df.groupBy("file_name").agg(F.count("*").alias("file_rows"))
    offsets = SlicedWindowScan([]).along(
        counts, ["file_name"], rows_before=sum_before("file_rows")
    )
    file_row_number = F.row_number().over(
        Window.partitionBy("file_name").orderBy("position")
    )
    return df.join(offsets, "file_name").select(
        (F.col("rows_before") + file_row_number).alias("line_no"), *schema.names
    )
