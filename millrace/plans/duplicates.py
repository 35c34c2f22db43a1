"""Detect likely duplicate messages, linked transitively through replays and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.identifiers import is_usable_id
from millrace.functions.payloads import digest
from millrace.operators.components import connected_components
from millrace.operators.joins import LookupTable
from millrace.operators.parsing import with_fields
from millrace.sources.scratch import materialize


def suspected_duplicate_groups(envelopes: DataFrame) -> DataFrame:
    """Return each suspected duplicate with its group's minimum message id and size.

    Messages match if they share an event id, or both a name and a timestamp. Groups are the
    connected components of these matches.
    """
    anchors = materialize(_anchors(envelopes))
    edges = anchors.select("anchor", "other_anchor").toDF("node", "other")
    components = LookupTable(
        connected_components(edges).toDF("anchor", "component"), ["anchor"]
    )
    component = F.coalesce("component", "anchor").alias("component")
    joined = components.join(anchors, spread_by=["message_id"])
    members = materialize(joined.select("message_id", component))
    groups = members.groupBy("component").agg(
        F.min("message_id").alias("group_id"), F.count("*").alias("group_size")
    )
    groups = LookupTable(materialize(groups), ["component"])
    return groups.join(members, spread_by=["message_id"]).drop("component")


def _anchors(envelopes: DataFrame) -> DataFrame:
    """Return the anchors of the one or two match keys that each message shares with others.

    An anchor is the minimum message id for a match key (``link``). Linking to the anchor instead
    of pairwise keeps the cost linear for a heavily repeated event id, and reduces the graph to the
    few messages whose two anchors differ.
    """
    name = F.col("record_name")
    event_id = F.col("record_event")
    timestamp = F.col("record_ts")
    has_content = name.isNotNull() & timestamp.isNotNull()
    event_key = F.when(is_usable_id(event_id), digest(F.concat(F.lit("id:"), event_id)))
    content_key = F.when(
        has_content, digest(F.concat_ws(":", F.length(name), name, timestamp))
    )
    parsed = with_fields(envelopes, "record_data")
    messages = parsed.select(
        "message_id", event_key.alias("event"), content_key.alias("content")
    )
    match_key = F.explode(F.array("event", "content")).alias("link")
    match_keys = (
        materialize(messages.distinct()).select("message_id", match_key).dropna()
    )

    shared_keys = (
        match_keys.groupBy("link")
        .agg(F.min("message_id").alias("anchor"), F.count("*").alias("n_holders"))
        .filter(F.col("n_holders") > 1)
        .drop("n_holders")
    )
    return (
        LookupTable(materialize(shared_keys), ["link"])
        .join(match_keys, spread_by=["message_id"], how="inner")
        .groupBy("message_id")
        .agg(F.min("anchor").alias("anchor"), F.max("anchor").alias("other_anchor"))
    )
