"""External sinks: catalog tables and Spark connectors."""

from abc import abstractmethod
from collections.abc import Mapping
from functools import cached_property
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.sources.scratch import cached
from millrace.sources.tables import Batch, ParquetTable, Sink, quoted


class ExternalSink(Sink):
    """A sink that cannot store commit markers alongside its data.

    If the sink is readable and commits atomically, add a trailing string column and pass its name
    as ``batch_column`` to make appends idempotent. Each row then records its batch ID, so a batch
    replayed after a crash is skipped. Without that column, a replayed batch is written again.
    """

    def __init__(self, spark: SparkSession, batch_column: str | None):
        self.spark = spark
        self.batch_column = batch_column

    def append(self, df: DataFrame, batch: Batch | None = None) -> bool:
        if self.batch_column:
            batch_id = F.lit(str(batch) if batch else None).cast("string")
            if (
                not self.read()
                .filter(F.col(quoted(self.batch_column)) == batch_id)
                .isEmpty()
            ):
                return False
            df = df.withColumn(self.batch_column, batch_id)
        self._write(df)
        return True

    def append_counted(self, df: DataFrame, batch: Batch | None = None) -> int:
        # Not every connector reports observed metrics, so cache and count the rows instead.
        with cached(df):
            self.append(df, batch)
            return df.count()

    def stored_schema(self) -> StructType:
        return StructType(
            [col for col in self.read().schema if col.name != self.batch_column]
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the sink."""

    @abstractmethod
    def _write(self, df: DataFrame) -> None: ...


class CatalogTable(ExternalSink):
    """An existing table identified as ``catalog.schema.table``, written by column position.

    An unbucketed Parquet table needs no ``batch_column`` for idempotent appends. Commit markers
    are stored in its directory, as for a :class:`~millrace.sources.tables.ParquetTable`.
    """

    def __init__(self, spark: SparkSession, name: str, batch_column: str | None = None):
        super().__init__(spark, batch_column)
        self.name = name

    def append(self, df: DataFrame, batch: Batch | None = None) -> bool:
        if batch and self._folder and not self.batch_column:
            is_new = self._folder.append(df.toDF(*self._folder.schema.names), batch)
            if self._folder.partition_by:
                self.spark.catalog.recoverPartitions(self.name)
        else:
            is_new = super().append(df, batch)
        # Streaming queries write through a cloned session, so this one's file listing goes stale.
        self.spark.catalog.refreshTable(self.name)
        return is_new

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def prepare(self) -> None:
        self.stored_schema()

    def _write(self, df: DataFrame) -> None:
        df.write.insertInto(self.name)

    @cached_property
    def _folder(self) -> ParquetTable | None:
        desc_rows = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(?)", [self.name]
        ).collect()
        details = dropwhile(
            lambda row: row.col_name != "# Detailed Table Information", desc_rows
        )
        metadata = {row.col_name: row.data_type for row in details}
        if (
            metadata.get("Provider", "").lower() != "parquet"
            or "Num Buckets" in metadata
        ):
            return None
        table = ParquetTable(self.spark, metadata["Location"], self.stored_schema())
        columns = self.spark.catalog.listColumns(self.name)
        table.partition_by = tuple(
            column.name for column in columns if column.isPartition
        )
        return table


class Connector(ExternalSink):
    """A sink for any Spark data source, such as a broker or warehouse. Options are forwarded."""

    def __init__(
        self,
        spark: SparkSession,
        source_format: str,
        options: Mapping[str, str],
        batch_column: str | None = None,
    ):
        super().__init__(spark, batch_column)
        self.format = source_format
        self.options = options

    def read(self) -> DataFrame:
        return self.spark.read.format(self.format).options(**self.options).load()

    def _write(self, df: DataFrame) -> None:
        df.write.format(self.format).options(**self.options).mode("append").save()
