"""Input tables and scratch storage for a single query."""

import posixpath
from collections.abc import Callable
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from millrace.schemas import INPUT_TABLES
from millrace.sources.external import CatalogTable
from millrace.sources.locations import Location
from millrace.sources.scratch import shared_storage
from millrace.sources.tables import FolderTable
from millrace.streaming.replay import MAX_BATCH_ROWS, backlog_stream, drain_with_restart
from millrace.streaming.runner import Schedule

# Load timestamp for queries whose output must be deterministic.
FIXED_LOAD_TS = "2024-02-01 10:07:05.123"
# Keyed changelog topic that holds successive versions of each user.
USER_TOPIC = "user-records"
# Number of input batches for queries whose result must not depend on batching.
N_BATCHES = 3
# Config key for the namespace (catalog.schema) where queries create their catalog tables.
NAMESPACE_SETTING = "spark.millrace.namespace"


class Workspace:
    """A directory of input tables plus a scratch directory on shared storage for a run's output.

    The scratch directory is kept until the application exits because query results are read from it.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir)

    def input_path(self, name: str) -> str:
        return posixpath.join(self.data_dir, f"{name}.parquet")

    def read(self, name: str, *, spread: bool = False) -> DataFrame:
        """Read an input table. ``spread`` distributes it across cores for parse-heavy queries."""
        location = Location(self.input_path(name), spread=spread)
        return location.read(self.spark, INPUT_TABLES.get(name))

    def stream(self, name: str, *, spread: bool = False) -> DataFrame:
        """Stream an input table directly from its files."""
        schema = INPUT_TABLES.get(name) or self.read(name).schema
        return Location(self.input_path(name), spread=spread).stream(self.spark, schema)

    def backlog(
        self,
        name: str,
        *columns: str,
        where: Column | str = "true",
        max_rows: int = MAX_BATCH_ROWS,
    ) -> DataFrame:
        """Stream an input table in several micro-batches, optionally selecting ``columns``."""
        schema = INPUT_TABLES[name]
        schema = StructType([schema[column] for column in columns or schema.names])
        return backlog_stream(
            self.spark, self.input_path(name), schema, N_BATCHES, where, max_rows
        )

    def path(self, name: str) -> str:
        return posixpath.join(self._folder, name)

    def table[Table: FolderTable](
        self, kind: type[Table], name: str = "target", schema: StructType | None = None
    ) -> Table:
        """Return a scratch table for this run. It is empty until a job writes to it."""
        path = self.path(name)
        return (
            kind(self.spark, path) if schema is None else kind(self.spark, path, schema)
        )

    def copy[Table: FolderTable](self, name: str, kind: type[Table]) -> Table:
        """Copy an input table into a scratch table and return the copy."""
        table = self.table(kind, name)
        table.append(self.read(name))
        return table

    def catalog_table(self, name: str, df: DataFrame) -> CatalogTable:
        """Save ``df`` as a new table for this run in the session's configured namespace."""
        namespace = self.spark.conf.get(NAMESPACE_SETTING, "spark_catalog.default")
        qualified_name = f"{namespace}.{name}_{uuid4().hex}"
        df.write.saveAsTable(qualified_name, "parquet", path=self.path(name))
        return CatalogTable(self.spark, qualified_name)

    def schedule(self, job_name: str = "job") -> Schedule:
        """Return a schedule that drains available input and checkpoints under ``job_name``."""
        n_cores = self.spark.sparkContext.defaultParallelism
        return Schedule(
            self.path(f"checkpoints/{job_name}"), drain=True, state_partitions=n_cores
        )

    def run_with_restart(
        self, job: Callable[..., StreamingQuery], *args, **kwargs
    ) -> None:
        """Run ``job(*args, schedule, **kwargs)`` to completion, restarting after its first batch."""
        drain_with_restart(
            lambda schedule: job(*args, schedule, **kwargs), self.schedule()
        )

    @cached_property
    def _folder(self) -> str:
        storage = shared_storage(self.spark)
        scratch_dir = storage.new_folder("query-")
        storage.make_folder(scratch_dir)
        storage.remove_own(scratch_dir, at_exit=True)
        return storage.locate(scratch_dir)
