"""Bulk load files for an external warehouse, replacing row-by-row inserts."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from millrace.schemas import WAREHOUSE_ROW

# CSV follows RFC 4180. Nulls are written as empty fields and empty strings as "".
_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
}
FILE_FORMATS = tuple(_OPTIONS)

# Multiline CSV files are not splittable, so cap their size.
_ROWS_PER_FILE = 1_000_000


def export_load_files(
    warehouse_rows: DataFrame, folder: str, file_formats: Sequence[str] = FILE_FORMATS
) -> None:
    """Write the rows to one new folder per format, in UTF-8 and in the table's column order."""
    for file_format in file_formats:
        writer = warehouse_rows.select(*WAREHOUSE_ROW.names).write.format(file_format)
        writer.options(maxRecordsPerFile=_ROWS_PER_FILE, **_OPTIONS[file_format])
        writer.save(f"{folder}/{file_format}")


def read_load_files(spark: SparkSession, folder: str, file_format: str) -> DataFrame:
    """Read an export in the given format, returning exactly the rows that were written."""
    reader = (
        spark.read.format(file_format)
        .schema(WAREHOUSE_ROW)
        .options(**_OPTIONS[file_format])
    )
    if file_format == "csv":
        # Spark reads an empty field as nullValue, then converts any nullValue to null. The default
        # would also turn empty strings into nulls, so use a sentinel that is not in the data.
        reader = reader.options(multiLine=True, nullValue=uuid4().hex)
    return reader.option("mode", "FAILFAST").load(f"{folder}/{file_format}")
