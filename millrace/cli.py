"""Command-line interface: ``python -m millrace JOB --settings FILE``."""

import argparse
import logging
import tomllib
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.jobs import JOBS, find_job
from millrace.settings import Job, SettingsError, as_settings_dict, is_required


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run a job to completion. Invalid arguments exit with status 2 before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.list:
        print(_format_job_list(jobs))
        return
    try:
        job = find_job(args.job, jobs)
        settings_path = args.settings
        sections = (
            tomllib.loads(settings_path.read_text(encoding="utf-8"))
            if settings_path
            else {}
        )
        settings = apply_overrides(sections.get(args.job, {}), args.set)
        job.check(settings)
    except (SettingsError, OSError, tomllib.TOMLDecodeError) as error:
        parser.error(f"{error} (--list shows the jobs and their settings)")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"millrace {args.job}")
    spark = builder.config(map=sections.get("spark", {})).getOrCreate()
    _handle_result(job.start(spark, settings), args.output)


def apply_overrides(
    settings: Mapping[str, Any], overrides: Sequence[str]
) -> dict[str, Any]:
    """Apply ``key=value`` overrides, parsed as TOML. String values may be unquoted."""
    for override in overrides:
        key, separator, raw_value = override.partition("=")
        if not separator:
            raise SettingsError(f"{override!r} is not of the form key=value")
        try:
            updates = tomllib.loads(override)
        except tomllib.TOMLDecodeError:
            updates = tomllib.loads(f"{key} = '''{raw_value}'''")
        settings = _merge_settings(settings, updates)
    return dict(settings)


def _merge_settings(
    settings: Mapping[str, Any], updates: Mapping[str, Any]
) -> dict[str, Any]:
    merged = dict(settings)
    for name, value in updates.items():
        is_nested = isinstance(value, dict) and name in merged
        merged[name] = (
            _merge_settings(as_settings_dict(name, merged[name]), value)
            if is_nested
            else value
        )
    return merged


def _handle_result(result: Any, output_path: str | None) -> None:
    match result:
        case StreamingQuery():
            result.awaitTermination()
        case DataFrame() if output_path:
            result.write.parquet(output_path)
        case DataFrame():
            result.show(truncate=60)
        case list():
            for item in result:
                print(item)


def _format_job_list(jobs: Mapping[str, Job]) -> str:
    lines = []
    for name, job in jobs.items():
        settings = sorted(job.settings().values(), key=is_required, reverse=True)
        labels = (s.name if is_required(s) else f"[{s.name}]" for s in settings)
        lines.append(f"{name}: {job.summary}\n    {' '.join(labels)}")
    return "\n".join(lines)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="millrace", description="Run one job on Spark."
    )
    parser.add_argument("job", nargs="?", help="the job's name, as --list shows it")
    parser.add_argument(
        "--list", action="store_true", help="show all jobs and their settings"
    )
    parser.add_argument(
        "--settings", type=Path, help="a TOML file with one section per job"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override one setting",
    )
    parser.add_argument(
        "--output", help="a new Parquet folder for a report; else it is previewed"
    )
    return parser
