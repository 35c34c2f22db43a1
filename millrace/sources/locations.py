"""Input and output locations, as defined in a job's configuration."""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from millrace.schemas import PUBLISHED_RECORD
from millrace.sources.external import CatalogTable, Connector
from millrace.sources.storage import Storage
from millrace.sources.tables import FolderTable, Sink
from millrace.sources.versioned import VersionedTable

_MIN_TASK_ROWS = 10_000

# Column mappings from each topic format to the topic record schema. A file-backed topic has no
# offsets, so each file is treated as a partition and the row index is used as the offset.
_BROKER_COLUMNS = {
    "topic": "topic",
    "partition_no": "CAST(partition AS BIGINT)",
    "log_offset": "offset",
    "key_bytes": "key",
    "value_bytes": "value",
    "sent_at": "timestamp",
}
_FILE_POSITION = {
    "partition_no": "shiftrightunsigned(xxhash64(_metadata.file_name), 1)",
    "log_offset": "_metadata.row_index",
}
_TOPIC_COLUMNS = {"kafka": _BROKER_COLUMNS, "topic": _BROKER_COLUMNS | _FILE_POSITION}


@dataclass(frozen=True)
class Location:
    """A path, a catalog table, or a connector with its options.

    ``format`` is any Spark data source, or ``topic`` for a directory written by the publish job.
    ``schema`` is a DDL string for files that do not use a built-in table schema. ``select`` maps
    target column names to SQL expressions, for sources with different column names or types.

    ``spread`` repartitions a single Parquet file across the available cores if it has too few row
    groups to use them. Larger inputs already have enough splits and are never repartitioned.

    ``batch_column`` is the column in which a catalog table or connector stores each row's batch ID.
    """

    path: str | None = None
    table: str | None = None
    format: str = "parquet"
    options: Mapping[str, Any] = field(default_factory=dict)
    schema: str | None = None
    select: Mapping[str, str] = field(default_factory=dict)
    spread: bool = False
    batch_column: str | None = None

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read the location's current contents as a batch DataFrame."""
        if self.path and (versioned_table := VersionedTable(spark, self.path)).exists():
            return self._project(versioned_table.read_as_stored())
        return self._load(spark.read, self.path, schema)

    def stream(
        self, spark: SparkSession, schema: StructType | None = None
    ) -> DataFrame:
        """Read existing and newly arriving data as a streaming DataFrame."""
        path = self.path
        if path and VersionedTable(spark, path).exists():
            raise ValueError(
                f"{path} can be rewritten, so it cannot be read as a stream"
            )
        if path and Storage(spark, path).is_file():
            # The file stream source rejects a single file path, so use a glob matching only it.
            directory, filename = posixpath.split(path)
            path = posixpath.join(directory, f"{{{filename}}}")
        return self._load(spark.readStream, path, schema)

    def sink(self, spark: SparkSession, table_class: type[FolderTable]) -> Sink:
        """Return a sink for this location, using ``table_class`` for Parquet and topic paths."""
        if self.table:
            return CatalogTable(spark, self.table, self.batch_column)
        if self.format in ("parquet", "topic"):
            return table_class(spark, self.path)
        path_option = {"path": self.path} if self.path else {}
        return Connector(
            spark, self.format, {**self.options, **path_option}, self.batch_column
        )

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        path: str | None,
        schema: StructType | None,
    ) -> DataFrame:
        reader = reader.options(**self.options)
        if self.table:
            return self._project(reader.table(self.table))
        if self.format == "topic":
            return self._project(reader.schema(PUBLISHED_RECORD).parquet(path))
        read_schema = self.schema or (None if self._expressions() else schema)
        df = self._project(reader.load(path, format=self.format, schema=read_schema))
        return self._spread(df) if self.spread and self.format == "parquet" else df

    def _spread(self, df: DataFrame) -> DataFrame:
        storage = Storage(df.sparkSession, self.path)
        if not storage.is_file():
            return df
        n_rows, n_row_groups = storage.parquet_size()
        n_tasks = min(
            df.sparkSession.sparkContext.defaultParallelism, n_rows // _MIN_TASK_ROWS
        )
        return df.repartition(n_tasks) if n_tasks > 2 * n_row_groups else df

    def _expressions(self) -> Mapping[str, str]:
        return self.select or _TOPIC_COLUMNS.get(self.format, {})

    def _project(self, df: DataFrame) -> DataFrame:
        projection = [
            F.expr(sql).alias(name) for name, sql in self._expressions().items()
        ]
        return df.select(projection) if projection else df
