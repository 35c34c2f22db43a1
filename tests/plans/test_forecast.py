from collections import defaultdict
from statistics import fmean

from pyspark.sql import functions as F

from millrace.functions.times import HOUR
from millrace.plans.traffic import forecast_hourly_traffic
from millrace.schemas import TOPIC_RECORD
from tests.support import (
    make_timestamp,
    assert_rows_equal,
    fetch_duckdb_rows,
    make_topic_record,
    collect_normalized_rows,
    make_dataframe,
)


def test_forecast_error_is_bounded_relative_to_mean_baseline(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    forecast_df = forecast_hourly_traffic(
        spark.read.parquet(f"{data_dir}/topic_records.parquet")
    )
    holdout_by_topic = defaultdict(list)
    for topic, _, actual, predicted in collect_normalized_rows(forecast_df):
        holdout_by_topic[topic].append((actual, predicted))
    training_stats_sql = """
        SELECT topic, count(*), count(*) / any_value(last - 71 - first)
        FROM (
            SELECT topic, epoch_us(sent_at) // 3600000000 AS slot,
                min(slot) OVER () AS first, max(slot) OVER () AS last
            FROM log
        )
        WHERE slot <= last - 72 GROUP BY topic HAVING count(*) >= 1000
    """
    for topic, n_training_records, mean in fetch_duckdb_rows(
        training_stats_sql, data_dir
    ):
        forecast_mae = fmean(
            abs(actual - predicted) for actual, predicted in holdout_by_topic[topic]
        )
        baseline_mae = fmean(
            abs(actual - mean) for actual, _ in holdout_by_topic[topic]
        )
        assert (
            forecast_mae
            <= (0.8 if n_training_records >= 20_000 else 1.25) * baseline_mae
        )


def test_holdout_counts_do_not_leak_into_training(spark):
    def run_forecast(records: list[tuple]):
        return forecast_hourly_traffic(
            make_dataframe(spark, TOPIC_RECORD, records)
        ).drop("actual")

    base_records = [make_topic_record(n, n * n % 200 * HOUR) for n in range(500)] + [
        make_topic_record(500, 200 * HOUR)
    ]
    spike_records = [
        make_topic_record(n, 129 * HOUR, topic=topic)
        for n in range(600, 900)
        for topic in ("t", "new")
    ]
    forecast_df = run_forecast(base_records + spike_records)
    assert_rows_equal(
        forecast_df.filter(F.col("topic") == "t"),
        collect_normalized_rows(run_forecast(base_records)),
    )
    assert_rows_equal(
        forecast_df.filter(F.col("topic") == "new").select("predicted"), [(0.0,)] * 72
    )


def test_forecasts_future_hours_without_holdout(spark):
    log_df = make_dataframe(
        spark, TOPIC_RECORD, [make_topic_record(n, n // 2 * HOUR) for n in range(96)]
    )
    forecast_df = forecast_hourly_traffic(log_df, horizon_hours=2, hold_out=False)
    assert_rows_equal(
        forecast_df,
        [("t", make_timestamp(hour * HOUR), None, 2.0) for hour in (48, 49)],
    )
