"""Recovering wrapped messages. The damaged payloads are made up for the tests."""

from base64 import b64encode

from millrace.plans.recovery import RecoveredTable, redrive_rejects
from millrace.schemas import ENVELOPE
from millrace.streaming.ingest import RejectTable
from tests.support import assert_rows_equal, envelope, payload, make_dataframe

_UTF8_BOM = "\ufeff".encode()


def quoted_with_numeric_escapes(data: bytes) -> bytes:
    return b'"' + data.replace(b"\\", b"\\u005c").replace(b'"', b"\\u0022") + b'"'


def make_wrapped_payload(wrap, n_layers: int) -> bytes:
    return wrap(make_wrapped_payload(wrap, n_layers - 1)) if n_layers else payload()


def test_decodes_nested_encodings_and_rejects_arrays_with_trailing_data(
    spark, new_table
):
    json_array = b"[" + payload() + b"]"
    recoverable = {
        "array": json_array + b" \n",
        "marks": _UTF8_BOM * 100_000 + payload(),
        "quotes": make_wrapped_payload(quoted_with_numeric_escapes, 150),
        "base64": make_wrapped_payload(lambda data: b64encode(_UTF8_BOM + data), 25),
    }
    suffixes = [b',"next":null}', b',"end":[]}', b',"items":' + json_array, b"}", b","]
    unrecoverable = {
        f"tail {n}": json_array + suffix for n, suffix in enumerate(suffixes)
    }
    recovered = new_table(RecoveredTable)
    rejects = new_table(RejectTable)
    envelopes_df = make_dataframe(
        spark,
        ENVELOPE,
        [envelope(*item) for item in (recoverable | unrecoverable).items()],
    )
    redrive_rejects(envelopes_df, recovered, rejects)
    assert_rows_equal(
        recovered.read(), [(message_id, 0, "n", "e", "t") for message_id in recoverable]
    )
    assert_rows_equal(rejects.read().select("message_id"), zip(unrecoverable))
