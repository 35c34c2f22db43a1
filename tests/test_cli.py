import tomllib
from functools import partial
from pathlib import Path

import pytest

from millrace import cli
from millrace.jobs import JOBS, start_job
from millrace.plans.log_upkeep import LogByDay
from millrace.queries.expected import expected_sql
from millrace.queries.upkeep.tables import archive_expired_records
from millrace.settings import SettingsError
from millrace.streaming import ingest, publish
from millrace.streaming.ingest import WarehouseTable
from tests.support import (
    assert_rows_equal,
    fetch_duckdb_rows,
    collect_normalized_rows,
    run_duckdb,
)

_EXAMPLE_SETTINGS_PATH = Path(__file__).parents[1] / "examples" / "settings.toml"
_INGEST_SETTINGS = {"envelopes": "in", "target": "out", "checkpoint": "checkpoint"}


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ([], "a job name is required"),
        (["digest"], "unknown job 'digest'"),
        (["ingest"], "missing settings: checkpoint, envelopes, target"),
        (["ingest", "--set", "target"], "not of the form key=value"),
        (["ingest", "--settings", "no-such-file.toml"], "no-such-file.toml"),
    ],
)
def test_rejects_invalid_arguments(capsys, arguments, complaint):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"interval": 5}, "unknown settings: interval"),
        ({"row_format": {"nulls": ""}}, "unknown settings: row_format.nulls"),
        ({"target": {"path": "out", "layout": "by_hour"}}, "unknown layout 'by_hour'"),
        ({"envelopes": 7}, "envelopes must be a path or a table"),
        ({"drain": "no"}, "drain cannot be 'no'"),
        (
            {"row_format": {"keep": "message_id"}},
            "row_format.keep cannot be 'message_id'",
        ),
    ],
)
def test_rejects_invalid_top_level_and_nested_settings(change, complaint):
    with pytest.raises(SettingsError, match=complaint):
        JOBS["ingest"].check(_INGEST_SETTINGS | change)


def test_overrides_parse_types_and_expand_path_shorthand():
    overrides = [
        "drain=true",
        "envelopes.options.maxFilesPerTrigger=5",
        "target=/a b/c",
    ]
    assert cli.apply_overrides(_INGEST_SETTINGS, overrides) == {
        "envelopes": {"path": "in", "options": {"maxFilesPerTrigger": 5}},
        "target": "/a b/c",
        "checkpoint": "checkpoint",
        "drain": True,
    }


def test_lists_all_jobs_with_their_settings(capsys):
    cli.main(["--list"])
    stdout = capsys.readouterr().out
    assert all(f"{name}: {job.summary}" in stdout for name, job in JOBS.items())
    assert "envelopes target checkpoint [row_format]" in stdout


def test_example_settings_are_valid():
    sections = tomllib.loads(_EXAMPLE_SETTINGS_PATH.read_text(encoding="utf-8"))
    for name in sections.keys() - {"spark"}:
        JOBS[name].check(sections[name])


def test_publish_and_ingest_have_separate_default_trigger_intervals(
    spark, new_table, monkeypatch
):
    for module in (publish, ingest):
        monkeypatch.setattr(
            module, "start", lambda *arguments: arguments[-1].interval_seconds
        )
    path = new_table(WarehouseTable).create().path
    publish_settings = {"outbox": path, "destination": path, "checkpoint": path}
    assert start_job(spark, "publish", publish_settings) == 2
    assert (
        start_job(spark, "publish", publish_settings | {"interval_seconds": 0.5}) == 0.5
    )
    assert start_job(spark, "ingest", dict.fromkeys(_INGEST_SETTINGS, path)) == 10


def run(job: str, *arguments: str, **settings: object) -> None:
    overrides = (f"--set={name}={value}" for name, value in settings.items())
    cli.main([job, *overrides, *arguments])


@pytest.fixture
def drain(tmp_path):
    return lambda job, **settings: run(
        job, checkpoint=tmp_path / job, drain="true", **settings
    )


def test_merge_table_export_requires_layout(spark, made_up_dir, tmp_path, drain):
    table = tmp_path / "table"
    export = tmp_path / "export"
    drain("upsert_latest", envelopes=f"{made_up_dir}/envelopes.parquet", target=table)
    with pytest.raises(ValueError, match="is a merge table"):
        run("read_table", table=table)
    run(
        "read_table",
        f"--output={export}",
        table=f"{{path='{table}', layout='latest_events'}}",
    )
    query = "SELECT DISTINCT record_event FROM messages WHERE record_event NOT IN ('', 'null')"
    assert_rows_equal(
        spark.read.parquet(str(export)).select("record_event"),
        fetch_duckdb_rows(query, made_up_dir),
    )


def test_end_to_end_from_outbox_to_warehouse_and_report(
    spark, made_up_dir, tmp_path, drain
):
    topic, subscription, target, report = (tmp_path / name for name in "abcd")
    run("create_warehouse", target=target)
    drain("publish", outbox=f"{made_up_dir}/outbox.parquet", destination=topic)
    drain(
        "relay",
        topic_records=f"{{path='{topic}', format='topic'}}",
        subscription=subscription,
    )
    drain("ingest", envelopes=subscription, target=target)
    run("batch_counts", f"--output={report}", envelopes=subscription)

    expected = fetch_duckdb_rows(
        "SELECT message_name, old_stamp FROM stamped_outbox", made_up_dir
    )
    assert_rows_equal(
        spark.read.parquet(str(target)).select("record_name", "record_ts"), expected
    )
    assert_rows_equal(
        spark.read.parquet(str(report)).select("n_records"), [(len(expected),)]
    )


def test_retention_writes_log_then_archives_expired_records(
    spark, made_up_dir, tmp_path
):
    store_paths = {name: tmp_path / name for name in ("live", "archive")}
    run_retention = partial(
        run, "apply_retention", topic_routes=f"{made_up_dir}/topic_routes.parquet"
    )
    records_path = f"{made_up_dir}/topic_records.parquet"
    run_retention(
        as_of="2023-10-28T00:00:00Z", topic_records=records_path, **store_paths
    )
    run_retention(as_of="2023-11-06T00:00:00Z", **store_paths)
    expected = collect_normalized_rows(
        run_duckdb(expected_sql(archive_expired_records), made_up_dir)
    )
    for name, path in store_paths.items():
        daily_sizes_df = LogByDay(spark, str(path)).daily_sizes()
        assert_rows_equal(
            daily_sizes_df, [row[1:] for row in expected if row[0] == name]
        )
