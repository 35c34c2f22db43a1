"""Approximate queries backed by bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import estimates
from millrace.queries.workspace import Workspace


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct events per topic and day, per topic and overall, from stored sketches."""
    workspace = Workspace(spark, data_dir)
    sketches = workspace.table(estimates.EventSketches, "sketches")
    return estimates.sketch_events(
        workspace.read("topic_records", spread=True), sketches, "whole-log"
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of creation-to-publish latency for each topic."""
    envelopes = Workspace(spark, data_dir).read("envelopes", spread=True)
    return estimates.approx_delay_quantiles(envelopes)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that account for roughly 1% or more of their topic's keyed records."""
    return estimates.approx_hot_keys(Workspace(spark, data_dir).read("topic_records"))


def approx_already_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each delivered event may already be loaded, using a membership filter."""
    workspace = Workspace(spark, data_dir)
    event_filter = workspace.table(estimates.LoadedEventFilter, "summary")
    estimates.summarize_loaded_events(workspace.read("warehouse_rows"), event_filter)
    return estimates.screen_events(
        workspace.read("envelopes", spread=True), event_filter
    )
