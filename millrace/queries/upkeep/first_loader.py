"""Queries that reproduce, audit and repair the legacy loader's output."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import product
from millrace.plans import legacy
from millrace.plans.warehouse import CountedWarehouse
from millrace.queries.workspace import Workspace


def batch_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Cartesian product of names, event ids and timestamps in each staged batch."""
    return product.batch_product(Workspace(spark, data_dir).read("staged_messages"))


def audit_product_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each legacy load's source messages and whether the load was complete."""
    return legacy.audit_product_loads(Workspace(spark, data_dir).read("legacy_rows"))


def repair_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the legacy rows that match a published message to a new table and return it."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table(CountedWarehouse)
    records_df = workspace.read("topic_records", spread=True)
    legacy.repair_product_rows(workspace.read("legacy_rows"), records_df, target)
    return target.read()


def salvage_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each name's timestamp and event id where possible, using only the legacy table."""
    return legacy.salvage_product_rows(Workspace(spark, data_dir).read("legacy_rows"))


def audit_unsafe_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged batches containing text that would break unescaped INSERT statements."""
    return legacy.audit_unsafe_batches(
        Workspace(spark, data_dir).read("staged_messages")
    )
