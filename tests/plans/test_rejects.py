"""Grouping rejected payloads. All faults here are made up for the test."""

import json
from base64 import b64encode

from millrace.plans.rejects import cluster_rejected_payloads
from millrace.schemas import ENVELOPE
from tests.support import envelope, payload, make_dataframe

_PAYLOAD_CORRUPTIONS = {
    "no payload": lambda data: None,
    "blank": lambda data: b" " * (len(data) % 3),
    "object cut short": lambda data: data[: len(data) // 2],
    "malformed object": lambda data: data.replace(b",", b";"),
    "byte order mark": lambda data: b"\xef\xbb\xbf" + data,
    "binary": lambda data: bytes(byte ^ 0x80 for byte in data),
    "JSON inside a string": lambda data: json.dumps(data.decode()).encode(),
    "JSON in Base64": b64encode,
    "array": lambda data: b"[" + data + b"]",
    "bare value": lambda data: b"%d" % len(data),
    "text &=": lambda data: b"name=a&size=%d" % len(data),
    "eventId is spelled event_id": lambda data: data.replace(b"eventId", b"event_id"),
    "name is missing": lambda data: data.replace(b"name", b"extra%d" % len(data)),
    "ingestionTs is null": lambda data: data.replace(b'"t"', b"null"),
    "other object {body}": lambda data: b'{"body":' + data + b"}",
}


def test_groups_rejects_by_corruption_type_with_matching_examples(spark):
    valid_payloads = [payload("n" * size, f"event-{size}") for size in range(1, 50, 7)]
    envelopes = [
        envelope(f"good/{n}", data) for n, data in enumerate(valid_payloads)
    ] + [
        envelope(f"{shape}/{n}", corrupt(data))
        for shape, corrupt in _PAYLOAD_CORRUPTIONS.items()
        for n, data in enumerate(valid_payloads)
    ]
    groups = cluster_rejected_payloads(
        make_dataframe(spark, ENVELOPE, envelopes * 2)
    ).collect()
    assert {group.shape: group.n_messages for group in groups} == dict.fromkeys(
        _PAYLOAD_CORRUPTIONS, len(valid_payloads)
    )
    for group in groups:
        assert [example_id.split("/")[0] for example_id in group.example_ids] == [
            group.shape
        ] * 3
