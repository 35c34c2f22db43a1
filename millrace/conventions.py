"""Constants that existing producers, loaders and stored data depend on.

Changing any of them changes the wire format or how existing rows are interpreted.
"""

# Top-level JSON keys of a message, in serialization order.
MESSAGE_KEYS = ("name", "eventId", "ingestionTs")
# Keys of the optional connector envelope around a message.
CONNECTOR_SCHEMA_KEY = "schema"
CONNECTOR_PAYLOAD_KEY = "payload"
# A message name is this prefix followed by the creation time in epoch milliseconds.
NAME_PREFIX = "FastMessage_"
# The topic that messages are published to.
DEFAULT_TOPIC = "fast-messages"
# Record keys are decimal integers in the range [0, KEY_SPACE).
KEY_SPACE = 2**31

# Timestamp format of the legacy producers and loaders. "ms" is minute and second, not milliseconds.
LEGACY_TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss.ms"
# The corrected timestamp format and the transport's publish time format.
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"
PUBLISH_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
# Sentinel that the legacy loader stored for missing values.
NULL_TEXT = "null"

# Batch intervals for publishing and loading, in seconds.
PUBLISH_INTERVAL = 2
LOAD_INTERVAL = 10
