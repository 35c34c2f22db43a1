"""The sink interface and append-only Parquet tables."""

import json
import posixpath
from abc import ABC, abstractmethod
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from millrace.functions.identifiers import table_folder
from millrace.sources.scratch import NO_SUCCESS_MARKER
from millrace.sources.storage import DataFile, Storage

# Renames are slow on object stores, so run them concurrently.
_CONCURRENT_MOVES = 32


class Batch(NamedTuple):
    """The idempotency key of a write, used to detect batches replayed after a restart."""

    writer: str
    number: int

    def __str__(self) -> str:
        return f"{self.writer}-{self.number}"


class Sink(ABC):
    """A destination that a job can append rows to."""

    @abstractmethod
    def append(self, df: DataFrame, batch: Batch | None = None) -> bool:
        """Append rows, or return False without evaluating them if the batch was already written."""

    @abstractmethod
    def append_counted(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Append rows and return the row count, evaluating the DataFrame only once."""

    @abstractmethod
    def stored_schema(self) -> StructType:
        """Return the schema that the existing table accepts. Raise if it does not exist."""

    def prepare(self) -> None:
        """Fail fast, before the first write, if the sink is known to be unusable."""


class FolderTable(Sink):
    """A table stored as a Parquet directory. Subclasses declare the schema and partitioning."""

    schema: StructType | None = None
    partition_by: tuple[str, ...] = ()

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.storage = Storage(spark, path)
        if schema is not None:
            self.schema = (
                DataType.fromDDL(schema) if isinstance(schema, str) else schema
            )

    @abstractmethod
    def create(self) -> Self:
        """Create an empty table if it does not exist."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table's current contents, which are empty before the first write."""

    def derived_columns(self) -> dict[str, Column]:
        """Return expressions for the partition columns derived from the input rows."""
        return {}

    def prepare(self) -> None:
        self.storage.make_folder()

    def append_counted(self, df: DataFrame, batch: Batch | None = None) -> int:
        observation = Observation()
        if self.append(df.observe(observation, F.count("*").alias("n_rows")), batch):
            return observation.get.get("n_rows", 0)
        return df.count()

    def _conform(self, df: DataFrame) -> DataFrame:
        df = df.withColumns(self.derived_columns())
        if self.schema is None:
            return df
        return df.select(*(quoted(name) for name in self.schema.names)).to(self.schema)

    def _arrange(self, df: DataFrame) -> DataFrame:
        # Rebalance to avoid small files while still splitting skewed partitions.
        df = self._conform(df)
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _write(self, df: DataFrame, folder: str) -> None:
        writer = df.write.partitionBy(*self.partition_by).mode("append")
        writer.options(**NO_SUCCESS_MARKER).parquet(self.storage.locate(folder))


class ParquetTable(FolderTable):
    """An append-only directory of plain Parquet files, usable by any batch or streaming reader.

    Spark's built-in file sink would hide existing rows and those added by other jobs. Instead,
    each micro-batch is written to a hidden staging directory, a commit marker records that the
    write is complete, and only then are the files moved into the table. Replaying a committed
    batch only completes any moves that were interrupted by a crash.
    """

    def create(self) -> Self:
        if not self.storage.exists():
            self.append(empty_dataframe(self.spark, self.schema))
        return self

    def stored_schema(self) -> StructType:
        if not self.storage.exists():
            raise FileNotFoundError(f"the table {self.path} does not exist")
        if schema_files := self.storage.data_files("_columns"):
            schema_json = self.storage.read_text(f"_columns/{max(schema_files).path}")
            return StructType.fromJson(json.loads(schema_json))
        return self.spark.read.parquet(self.path).schema

    def add_columns(self, new_fields: StructType) -> None:
        """Add columns without rewriting the table. Existing rows read as null in the new columns.

        The evolved schema is saved to a metadata file, so later jobs need not read every footer.
        """
        current_schema = self.stored_schema()
        missing_fields = [
            field for field in new_fields if field.name not in current_schema.names
        ]
        self.schema = StructType([*current_schema, *missing_fields])
        if missing_fields:
            self.storage.create_text(
                f"_columns/{len(self.schema):06d}.json", self.schema.json()
            )
            self.append(empty_dataframe(self.spark, self.schema))

    def read(self) -> DataFrame:
        schema = self.schema or self.stored_schema()
        if not self.storage.exists():
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path).to(schema)

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read the rows written by the given batch without opening other files."""
        reader = self.spark.read.option("pathGlobFilter", f"{batch}-*")
        return reader.schema(self.schema or self.stored_schema()).parquet(self.path)

    def append(self, df: DataFrame, batch: Batch | None = None) -> bool:
        if self.storage.exists("_spark_metadata"):
            raise ValueError(
                f"{self.path} belongs to a file sink, which would hide added rows"
            )
        if batch is None:
            self._write(self._arrange(df), "")
            return True
        commit_marker = f"_receipts/{batch}"
        if self.storage.exists(commit_marker):
            self._move_in(self.storage.read_text(commit_marker), batch)
            return False
        staging_dir = self.storage.new_folder("_staged/")
        self._write(self._arrange(df), staging_dir)
        self.storage.create_text(commit_marker, staging_dir)
        self._move_in(staging_dir, batch)
        self.storage.remove_own(staging_dir)
        return True

    def _move_in(self, staging_dir: str, batch: Batch) -> None:
        def move_file(file: DataFile) -> None:
            partition_dir, filename = posixpath.split(file.path)
            destination = posixpath.join(
                self._final_folder(partition_dir), f"{batch}-{filename}"
            )
            self.storage.move(f"{staging_dir}/{file.path}", destination)

        with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
            list(pool.map(move_file, self.storage.data_files(staging_dir)))

    def _final_folder(self, partition_dir: str) -> str:
        return partition_dir


class TableSet(ParquetTable):
    """Sibling Parquet tables that share a schema and are written in a single pass per batch."""

    # The input column that holds each row's target table name.
    table_column: str
    partition_by = ("table_folder",)

    def table(self, folder: str) -> ParquetTable:
        """Return the table in ``folder``. Plain lowercase table names equal their folder names."""
        return ParquetTable(self.spark, self.storage.locate(folder), self.schema)

    def read(self) -> DataFrame:
        """Read the union of all tables in the set."""
        if not self.storage.exists():
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> bool:
        return super().append(df, batch or Batch(uuid4().hex, 0))

    def _arrange(self, df: DataFrame) -> DataFrame:
        partition_col = table_folder(F.col(self.table_column)).alias("table_folder")
        return df.select(*self.schema.names, partition_col)

    def _final_folder(self, partition_dir: str) -> str:
        return partition_dir.removeprefix("table_folder=")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"
