"""File-backed topics and subscriptions, for running without a message broker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.payloads import decode_utf8
from millrace.schemas import ENVELOPE, PUBLISHED_RECORD
from millrace.sources.locations import Location
from millrace.sources.tables import ParquetTable


class TopicFolder(ParquetTable):
    """A file-backed topic, with the schema that a broker's Spark connector expects."""

    schema = PUBLISHED_RECORD

    def stream(self) -> DataFrame:
        """Stream the topic's records, each with a stable partition and offset."""
        return Location(self.path, format="topic").stream(self.spark)

    def read_text(self) -> DataFrame:
        """Read the published records with the key and value decoded as UTF-8."""
        return self.read().select(
            "topic",
            decode_utf8(F.col("key")).alias("record_key"),
            decode_utf8(F.col("value")).alias("payload"),
        )


class SubscriptionFolder(ParquetTable):
    """A file-backed subscription that stores message envelopes."""

    schema = ENVELOPE

    def stream(self) -> DataFrame:
        return Location(self.path).stream(self.spark, self.schema)


def envelopes_as_text(envelopes: DataFrame) -> DataFrame:
    """Return each envelope's message ID, hex-encoded payload and publish time."""
    return envelopes.select(
        "message_id", F.hex("record_data").alias("data_hex"), "publish_time"
    )
