"""Generate small input tables with frequent ties, boundary values, nulls and corrupt records.

All data is synthetic, including the corrupted payloads and the user records.
"""

import base64
import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.schemas import DOUBLE, INPUT_TABLES, LONG, STRING, TIMESTAMP_NTZ, columns

SCHEMAS = INPUT_TABLES | {
    "events": columns(
        event_id=LONG,
        ts=TIMESTAMP_NTZ,
        user_id=LONG,
        event_type=STRING,
        value=DOUBLE,
        props=STRING,
    )
}
EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        "null",
        "NULL",
        " ",
        " padded ",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "it's",
        "#hash",
    ),
    *(
        "\\",
        "\\N",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        "\t",
        "\x00",
        "a\x01\x1f\x7f",
        "/",
    ),
    *(
        "\ufeffmark",
        "é",
        "e\u0301",
        "\uff46",
        "\U0001f6f0",
        "\u2028",
        "{}",
        "long " * 3000,
    ),
]
ROUTES = [
    ("fast-messages", "main", True, 168),
    ("Fast-Messages", "Main", True, 0),
    ("a/b=c %20*", "../escape", True, None),
    ("", "", True, 1),
    ("user-records", None, True, 2**31 - 1),
    ("007", "paused", False, 24),
    ("undecided", "undecided", None, None),
    ("without-records", "main", True, 1),
]
_TOPICS = (
    ["fast-messages"] * 5
    + ["user-records", "unrouted"]
    + [route[0] for route in ROUTES[:-1]]
)
# Midnights, date parameter boundaries, and daylight saving time fall-back transitions.
_HOURS = [(10, 25, 0), (10, 28, 0), (10, 29, 1), (10, 30, 0), (11, 5, 4), (11, 5, 23)]
_BASE_TIMESTAMPS = [
    datetime(2023, month, day, hour, tzinfo=UTC) for month, day, hour in _HOURS
]
_OFFSET_SECONDS = [0, 0, 10, 30, 60, 90, 300, 600, 1800, 2400, 3600, -60, -600]
_MICROSECOND_OFFSETS = [0, 0, 0, 1, -1, 1000, 999_500]


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> None:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")


def generate_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table, enforcing only the constraints real tables guarantee."""
    return _RowGenerator(seed).tables()


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.messages = [self.message() for _ in range(150)]

    def tables(self) -> dict[str, list[tuple]]:
        records = self.topic_records()
        return {
            "outbox": [self.outbox_row(outbox_id) for outbox_id in range(-3, 240, 3)],
            "topic_records": records,
            "envelopes": self.envelopes(records),
            "staged_messages": [self.staged_row() for _ in range(100)],
            "warehouse_rows": [self.warehouse_row() for _ in range(200)],
            "legacy_rows": [row for _ in range(40) for row in self.legacy_load()],
            "offset_commits": [self.commit(self.pick(records)) for _ in range(200)],
            "topic_routes": ROUTES,
            "events": [self.event() for _ in range(60)] * 2,
        }

    def sometimes(self, probability: float, edge_cases: list, default):
        return self.pick(edge_cases) if self.random.random() < probability else default

    def near(self, timestamp: datetime) -> datetime:
        return timestamp + timedelta(
            seconds=self.pick(_OFFSET_SECONDS),
            microseconds=self.pick(_MICROSECOND_OFFSETS),
        )

    def instant(self) -> datetime:
        return self.near(self.pick(_BASE_TIMESTAMPS))

    def stamp(self, timestamp: datetime) -> str | None:
        malformed = [
            None,
            "",
            "null",
            "2023-02-30 10:00:00.00",
            "2023-10-25 24:00:00",
            "2023-10-25",
        ]
        return self.sometimes(
            0.12, malformed, f"{timestamp:%F %T}.{self.pick(['75', '123', ''])}"
        )

    def message(self) -> tuple:
        timestamp = self.instant() + timedelta(
            days=self.sometimes(0.2, [1, -1, 4000, -9000], 0)
        )
        epoch_millis = (timestamp - datetime.fromtimestamp(0, UTC)) // timedelta(
            milliseconds=1
        )
        edge_case_names = [
            f"FastMessage_{suffix}" for suffix in ("", "7", "-1", "1\n", "1" * 14, "٣")
        ]
        name = self.sometimes(
            0.2, edge_case_names + EDGE_CASE_STRINGS, f"FastMessage_{epoch_millis}"
        )
        event_id = f"{self.random.randrange(110):08x}-0000-4000-8000-00000000000a"
        event_id = self.sometimes(
            0.15, [None, "", "null", event_id.upper(), f"{event_id}\n"], event_id
        )
        offset_seconds = self.pick(
            [0, 1, 2, -1, 450, -450, 900, 19_800, 50_400, 50_401, -50_400, 51_300]
        )
        return name, event_id, self.stamp(timestamp + timedelta(seconds=offset_seconds))

    def mixed_message(self) -> tuple:
        """Replay a known message, occasionally with a field from another to simulate a correction."""
        field_pairs = zip(self.pick(self.messages), self.pick(self.messages))
        return tuple(
            self.sometimes(0.03, [replacement], original)
            for original, replacement in field_pairs
        )

    def message_json(self) -> str:
        fields = dict(zip(["name", "eventId", "ingestionTs"], self.mixed_message()))
        schema_variants = [
            {"schemaVersion": 2, "channel": None},
            {
                "schemaVersion": "2",
                "hops": [{"via": "a", "cost": 1.5}, {"via": None}, [], [[7]]],
            },
            {
                "eventid": "x",
                "": {"a.b": True, "a": {"b": False}},
                "é": '{"not":["nested"]}',
            },
            {"name": {"k": [1, "2"]}, "ingestionTs": 17},
        ]
        format_options = self.sometimes(
            0.3, [{}, {"indent": 1}], {"separators": (",", ":")}
        )
        return json.dumps(
            fields | self.sometimes(0.2, schema_variants, {}), **format_options
        )

    def user_json(self) -> str:
        user = {
            "id": self.pick([1, -2, 2**63 - 1, 2**63, "3", 4.0, None, True, [5], ""]),
            "email": self.pick(["someone@example.test", 7, {"a": 1}]),
            "company": self.pick(EDGE_CASE_STRINGS),
            "country": "Nowhere",
            "created_at": self.pick(
                [
                    "2021-03-04T05:06:07.890Z",
                    "2021-03-04T05:06:07Z",
                    "2021-03-04",
                    1614834367,
                    "",
                ]
            ),
            "tags": self.pick(
                [[], ["a", None, "a"], [1, {"b": 2}], '["a"]', {"a": [1]}, None]
            ),
            "plan": self.pick(
                [
                    {"seats": "x", "tier": "a"},
                    {"tier": 1, "seats": 2},
                    '{"seats":1}',
                    [{}],
                    {},
                ]
            ),
        }
        return json.dumps(
            dict(self.random.sample(list(user.items()), self.pick([5, 7])))
        )

    def damage(self, text: str) -> bytes | None:
        data = text.encode()
        corrupt_payloads = [
            *(None, None, b"", b" \n", b"{}", b"null", b"12", b"ping"),
            b"a\xffb\xed\xa0\x80\xe2\x82",
            data[: self.random.randrange(1, len(data))],
            data.replace(b"Fast", b"F\xe4st"),
            b'{"name":"draft",' + data[1:],
            data.replace(b"eventId", self.pick([b"eventid", b"Event_ID"])),
            json.dumps(
                {"schema": None, "payload": self.pick([text, json.loads(text)])}
            ).encode(),
            b"{'name':'a','eventId':'b','ingestionTs':'c'}",
            b"\xef\xbb\xbf" + data,
            json.dumps(json.dumps(text)).encode(),
            base64.b64encode(b"\xef\xbb\xbf" + json.dumps(f"[{text}]").encode()),
            f"[{text},null,{json.dumps(text)},{text}]".encode(),
        ]
        return self.sometimes(0.25, corrupt_payloads, data)

    def topic_records(self) -> list[tuple]:
        offsets, records = {}, []
        for _ in range(600):
            topic = self.pick(_TOPICS)
            partition = self.pick([0, 0, 1])
            start = self.pick([0, 2**16 - 9, 2**40])
            step = self.sometimes(0.1, [2, 5, 2**16, 2**20], 1)
            offsets[topic, partition] = offset = (
                offsets.get((topic, partition), start) + step
            )
            text = self.user_json() if topic == "user-records" else self.message_json()
            key = self.sometimes(
                0.6, [None, b"", b"\xff", b"hot", b"hot"], b"%d" % (offset % 40)
            )
            records.append(
                (topic, partition, offset, key, self.damage(text), self.instant())
            )
        return self.random.sample(records, len(records))

    def envelopes(self, records: list[tuple]) -> list[tuple]:
        envelopes = []
        for message_id in range(700):
            topic, partition, offset, _, value, sent_at = self.pick(records)
            ts = self.near(sent_at)
            edge_case_times = [
                "",
                "soon",
                f"{ts:%F %T}Z",
                f"{ts:%FT%T}+00:00",
                "2023-02-30T00:00:00Z",
            ]
            iso_timestamp = self.pick(
                [f"{ts:%FT%T.%f}Z", f"{ts:%FT%T.%f}999Z", f"{ts:%FT%T}Z"]
            )
            envelope = (
                str(message_id),
                self.sometimes(0.05, [self.damage(self.message_json())], value),
                self.sometimes(0.08, edge_case_times, iso_timestamp),
                *(
                    self.sometimes(0.04, [None], field)
                    for field in (topic, partition, offset)
                ),
            )
            envelopes += [envelope] * self.sometimes(0.15, [2, 2, 3, 12], 1)
        return self.random.sample(envelopes, len(envelopes))

    def outbox_row(self, outbox_id: int) -> tuple:
        edge_case_times = [
            None,
            datetime(1969, 12, 31, 23, 59, 59, 999_500, UTC),
            datetime(2023, 3, 12, 2, 30, tzinfo=UTC),
        ]
        time_zones = [
            None,
            "",
            "UTC",
            "utc",
            "+01:00",
            "Nowhere/Base",
            "Europe/Berlin",
            "EST",
        ]
        return (
            outbox_id,
            self.pick([None, 1, -2]),
            self.sometimes(0.3, edge_case_times, self.instant()),
            self.pick([*time_zones, "Asia/Kathmandu", "America/St_Johns"]),
            self.pick(EDGE_CASE_STRINGS),
            self.pick(
                [None, Decimal("0.00"), Decimal("-0.50"), Decimal("9999999999.99")]
            ),
            self.pick([None, True, False]),
            self.pick([None, [], ["b", None, "a"]]),
            self.pick(
                [None, {"model": None, "build": None}, {"model": "m", "build": 1}]
            ),
        )

    def staged_row(self) -> tuple:
        batch_id = self.sometimes(0.4, [0], self.random.randrange(30))
        return batch_id, *(self.pick(EDGE_CASE_STRINGS[:-1]) for _ in range(3))

    def warehouse_row(self) -> tuple:
        fields = self.pick(self.messages[:90])
        mutated_fields = (
            self.sometimes(0.1, [None, "null", "edited"], field) for field in fields
        )
        return *mutated_fields, self.stamp(self.instant())

    def legacy_load(self) -> list[tuple]:
        batch = [self.mixed_message() for _ in range(self.pick([1, 1, 2, 3, 4]))]
        load_ts = self.stamp(self.instant())
        rows = [
            (a[0], b[1], c[2], load_ts) for a in batch for b in batch for c in batch
        ]
        written_rows = rows[: self.sometimes(0.2, [1, 2, 8], len(rows))]
        return [
            tuple("null" if value is None else value for value in row)
            for row in written_rows
        ]

    def commit(self, record: tuple) -> tuple:
        topic, partition, offset = record[:3]
        return (
            self.pick(["loader", "loader", "Loader", "relay"]),
            topic,
            self.sometimes(0.05, [9], partition),
            self.sometimes(0.15, [None], offset),
            self.instant(),
        )

    def event(self) -> tuple:
        edge_case_floats = [
            None,
            0.1,
            -0.0,
            1e300,
            5e-324,
            float("nan"),
            float("inf"),
            float("-inf"),
        ]
        return (
            self.random.randrange(40),
            self.pick([None, datetime(2023, 3, 12, 2, 30, 0, 1), datetime(1500, 1, 1)]),
            self.pick([None, 7]),
            self.pick(EDGE_CASE_STRINGS),
            self.pick(edge_case_floats),
            self.pick(['{"k": 1}', '{"k":', *EDGE_CASE_STRINGS]),
        )
