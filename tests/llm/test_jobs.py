import pytest

from millrace import cli
from millrace.llm.jobs import JOBS
from tests.llm.corpus import documents
from tests.support import assert_rows_equal, make_dataframe


def test_cli_lists_all_jobs_with_their_settings(capsys):
    cli.main(["--list"], JOBS)
    output = capsys.readouterr().out
    assert (
        all(f"{name}: " in output for name in JOBS)
        and "docs benchmark [matching]" in output
    )


def test_job_accepts_input_tables_and_nested_settings(spark, tmp_path):
    documents(spark, [(1, "a b c d"), (2, "a b d")]).write.parquet(f"{tmp_path}/docs")
    benchmark_df = make_dataframe(spark, "item_id long, text string", [(7, "b c d e")])
    benchmark_df.write.parquet(f"{tmp_path}/items")
    job_args = [
        "drop_contaminated",
        f"--set=docs={tmp_path}/docs",
        f"--set=benchmark={tmp_path}/items",
    ]
    with pytest.raises(SystemExit):
        cli.main([*job_args, "--set=matching.window=3"], JOBS)

    matching_args = ["--set=matching.window_words=3", "--set=matching.shingle_words=2"]
    cli.main([*job_args, *matching_args, f"--output={tmp_path}/kept"], JOBS)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/kept"), [(2, "a b d")])
