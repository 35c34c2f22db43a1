"""Tests that ingest jobs write to catalog tables without duplicating rows after a crash."""

from uuid import uuid4

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from millrace.jobs import start_job
from millrace.schemas import ENVELOPE, STRING, columns
from millrace.sources.external import CatalogTable
from millrace.streaming import ingest, redeliveries
from tests.support import FileStreamInput, envelope, failing, delete_last_commit

# Each job's output tables and their expected final row counts.
_JOBS = {
    ingest.ingest: {ingest.WarehouseTable: 5},
    ingest.ingest_with_ledger: {ingest.BatchedMessageTable: 5, ingest.Ledger: 2},
    ingest.ingest_with_quarantine: {ingest.MessageTable: 4, ingest.RejectTable: 1},
    redeliveries.ingest_once: {redeliveries.DeliveryTable: 3},
    redeliveries.ingest_once_with_quarantine: {
        ingest.WarehouseTable: 2,
        ingest.RejectTable: 1,
    },
    redeliveries.ingest_once_within: {redeliveries.DeliveryTable: 3},
}


def create(spark, schema, layout):
    table_name = f"t{uuid4().hex}"
    batch_column = "loaded_by" if layout == "orc" else None
    table_schema = columns(schema, loaded_by=STRING) if batch_column else schema
    using_clause = {"partitioned": f"parquet PARTITIONED BY ({schema.names[-1]})"}.get(
        layout, layout
    )
    spark.sql(
        f"CREATE TABLE {table_name} ({table_schema.toDDL()}) USING {using_clause}"
    )
    return CatalogTable(spark, f"spark_catalog.default.{table_name}", batch_column)


@pytest.mark.parametrize(
    ("job", "layout"),
    [
        *((job, "parquet") for job in _JOBS),
        (ingest.ingest_with_quarantine, "partitioned"),
        (ingest.ingest, "orc"),
    ],
)
def test_crash_recovery_does_not_duplicate_rows(spark, tmp_path, schedule, job, layout):
    inbox = FileStreamInput(spark, tmp_path / "inbox", ENVELOPE)
    tables = [create(spark, table_cls.schema, layout) for table_cls in _JOBS[job]]

    def run_job():
        job(inbox.stream(), *tables, schedule).awaitTermination()

    inbox.add(envelope("1"), envelope("1"), envelope("2", b"not json"))
    with failing(tables[-1], "append"), pytest.raises(StreamingQueryException):
        run_job()
    run_job()
    delete_last_commit(schedule)
    inbox.add(envelope("1"), envelope("3"))
    run_job()
    assert [spark.table(table.name).count() for table in tables] == list(
        _JOBS[job].values()
    )


def test_catalog_tables_are_resolved_from_settings_and_must_exist(spark, tmp_path):
    inbox = FileStreamInput(spark, tmp_path / "inbox", ENVELOPE)
    inbox.add(envelope("1"))
    target = create(spark, ingest.WarehouseTable.schema, "parquet")
    settings = {
        "envelopes": str(inbox.folder),
        "rejects": {"table": create(spark, ingest.RejectTable.schema, "parquet").name},
        "checkpoint": str(tmp_path / "checkpoint"),
        "drain": True,
    }

    def load_into(table_name):
        job_settings = settings | {"target": {"table": table_name}}
        start_job(spark, "ingest_once_with_quarantine", job_settings).awaitTermination()

    with pytest.raises(AnalysisException):
        load_into("spark_catalog.default.missing")
    load_into(target.name)
    assert spark.table(target.name).count() == 1
