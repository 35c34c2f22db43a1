"""Producer jobs that publish rows to a topic and relay a topic to a subscription."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.conventions import DEFAULT_TOPIC
from millrace.operators.records import MessageFormat, to_envelopes, to_published_records
from millrace.schemas import MESSAGE
from millrace.sources.tables import Sink, quoted
from millrace.streaming.runner import Schedule, start


def publish(
    outbox: DataFrame,
    destination: Sink,
    schedule: Schedule,
    topic: str = DEFAULT_TOPIC,
    message_format: MessageFormat = MessageFormat(),
) -> StreamingQuery:
    """Format each outbox row as a message and publish it as a keyed JSON record."""
    messages = message_format.messages(outbox)
    return publish_rows(
        messages, destination, schedule, topic, "record_key", MESSAGE.names
    )


def publish_rows(
    rows: DataFrame,
    destination: Sink,
    schedule: Schedule,
    topic: str,
    key: str,
    payload_columns: Sequence[str] | None = None,
) -> StreamingQuery:
    """Publish rows of any schema as JSON records keyed by the ``key`` column.

    The payload contains ``payload_columns``, or all columns by default. A null key produces an
    unkeyed record.
    """
    destination.prepare()
    payload = [quoted(name) for name in payload_columns or rows.columns]
    records = to_published_records(rows, topic, quoted(key), payload)
    return start(records, destination.append, schedule)


def relay(
    topic_records: DataFrame, subscription: Sink, schedule: Schedule
) -> StreamingQuery:
    """Forward each topic record to a subscription with its original payload and a stable ID."""
    subscription.prepare()
    return start(to_envelopes(topic_records), subscription.append, schedule)
