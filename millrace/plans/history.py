"""Build an SCD Type 2 history of a topic's keys for point-in-time queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import MINUTE, to_time_bucket
from millrace.operators.ordered import with_preceding_max
from millrace.operators.records import to_keyed_changes
from millrace.schemas import BINARY, TIMESTAMP, columns
from millrace.sources.scratch import materialize
from millrace.sources.versioned import VersionedTable


class KeyHistory(VersionedTable):
    """Each key's value over ``[valid_from, valid_to)``. Current rows have a null ``valid_to``."""

    schema = columns(
        key_bytes=BINARY, valid_from=TIMESTAMP, valid_to=TIMESTAMP, value_bytes=BINARY
    )


def load_key_history(topic_records: DataFrame, target: KeyHistory, topic: str) -> None:
    """Overwrite the target with every version of a keyed topic's values and its validity interval.

    A tombstone closes a version without opening a new one. For changes to a key with the same
    timestamp, only the last is kept, so the open versions exactly match the topic's mirror table.
    """
    latest_value = F.max(F.struct("partition_no", "log_offset", "value_bytes"))[
        "value_bytes"
    ]
    changes = (
        to_keyed_changes(topic_records.filter(F.col("topic") == topic))
        .groupBy("key_bytes", F.col("sent_at").alias("valid_from"))
        .agg(latest_value.alias("value_bytes"))
    )
    # With timestamps negated, the preceding maximum corresponds to the key's next change.
    with_next_change = with_preceding_max(
        materialize(changes).withColumn("countdown", -F.unix_micros("valid_from")),
        "next_countdown",
        F.col("countdown"),
        keys=["key_bytes"],
        order="countdown",
        block=-to_time_bucket("valid_from", MINUTE),
    )
    versions = with_next_change.withColumn(
        "valid_to", F.timestamp_micros(-F.col("next_countdown"))
    )
    target.replace(target.folders(), versions.filter(F.col("value_bytes").isNotNull()))
